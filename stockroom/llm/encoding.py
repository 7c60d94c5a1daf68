"""Encode texts with a tokenizer file, doing the work once per distinct word.

When a tokenizer drops white space and never joins what it separates, a text's
ids are its words' ids in a row.  The encoder tests that on samples and then asks
the library for each distinct word only; other tokenizers get whole texts.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa

from stockroom.functions.shipping import ship_by_value
from stockroom.llm.words import LOWER, Words, ragged, split_words

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(f"[{LETTERS}]+")
# Byte-level vocabularies write bytes as characters: printable Latin-1 as itself, the rest from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}


def byte_name(text: str) -> str:
    """``text`` as a byte-level vocabulary spells it."""
    return text if text.isascii() else text.encode().decode("latin-1").translate(BYTE_NAMES)


def distinct_words(texts: pa.Array) -> tuple[Words, list[str], np.ndarray]:
    """The texts' words, the distinct ones and each word's place among those, for tokenizers that ignore case.

    Case is kept where special tokens may occur, since those are told apart by it, and where
    combining marks do (U+0300 to U+036F), since some join a small letter but not its capital.
    """
    words = split_words(texts, part_marks=True)
    letters = words.letters.tobytes()
    if not any(sign in letters for sign in (b"<|", b"\xcc", b"\xcd")):
        words.letters = LOWER[words.letters]
    coded = words.strings().dictionary_encode()
    return words, coded.dictionary.to_pylist(), coded.indices.to_numpy()


class TextEncoder:
    """Ids of texts as the tokenizer gives them without added special tokens."""

    def __init__(self, path: str, remember: int = 400_000):
        from tokenizers import Tokenizer

        # Spark's tasks use the cores already; the library's own threads would each hold memory
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.remember = remember
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        samples = ["Of", "reading", ",", "it's", "Émile.", "x", "42", "$$a"]
        one_by_one = [i for word in samples for i in self._encode([word])[0]]
        # does it drop white space and case, and is a word of letters one piece to its model?
        spaced = self._encode([" \n".join(["", *samples, ""]).upper()])[0]
        self.by_word = spaced == one_by_one == [i for e in self._encode([s.upper() for s in samples]) for i in e]
        self.direct = self.by_word and all(self._letters(w) == self._encode([w])[0] for w in ("Of", "Émile", "reading", "Überß"))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(byte_name(word.lower()))]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Each word's ids as 32-bit integers.  Words seen lately are remembered, at most twice ``remember / 2``."""
        if len(self.known) > self.remember // 2:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        rest = []
        for word in words:
            if word not in known:
                if word in older:
                    known[word] = older[word]
                elif self.direct and PLAIN.fullmatch(word):
                    known[word] = array("I", self._letters(word)).tobytes()
                else:
                    rest.append(word)
        known.update(zip(rest, (array("I", ids).tobytes() for ids in self._encode(rest))))
        return [known[word] for word in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text (NULL counts as empty), and the number of ids of each text."""
        if not self.by_word:
            found = self._encode([t or "" for t in texts.to_pylist()])
            return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(f) for f in found], np.int64)
        words, distinct, place = distinct_words(texts)
        found = self._word_ids(distinct)
        sizes = np.array([len(f) for f in found], np.int64) // 4
        table = np.frombuffer(b"".join(found), np.uint32)
        per_word = sizes[place]
        ids = table[ragged((np.cumsum(sizes) - sizes)[place], per_word)]
        totals = np.append(0, np.cumsum(per_word))[words.first]
        return ids, np.diff(totals)


ship_by_value(__name__)
