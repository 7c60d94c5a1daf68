"""Builders of small document tables for the corpus tests."""

from __future__ import annotations

import os

import pytest

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Make a documents table from texts, or from (doc_id, text, lang, source) tuples."""

    def make(rows):
        rows = [(i, r, "en", "s") if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in rows], DOCS)

    return make


@pytest.fixture(scope="session")
def word_tokenizer():
    from tokenizers import Tokenizer

    from stockroom.llm.common import tokenizer_file

    path = tokenizer_file("word_bpe_49k.json")
    return path, Tokenizer.from_file(path)


# Made up for the tests: blanks, control characters, special strings, scripts, one endless word.
ODD_TEXTS = [
    None, "", " \n\t ", "It's a don't <|endoftext|>x <|ENDOFTEXT|> naïve", "Ｆｕｌｌ éte İstanbul ΣΑΣ 漢字 12,345.67 (a)b ...", "x" * 5000,
    "\x00\x1f a", "l'été's 're '", "ªº² ¼ 🙂🙂", "one two three four", "one two three four", "same words " * 40, " a b",
]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
