"""Token counts and token-id files against the tokenizer library itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stockroom.llm.encoding import TextEncoder
from stockroom.llm.token_counts import PrefixCounter, count_prefixes, longest_prefix
from stockroom.llm.token_files import SECTION_END, TokenSection, build_section, pack_blocks, read_documents, write_token_files


def texts_of(spark, location, odd_texts):
    return odd_texts + [r.text for r in spark.read.parquet(f"{location}/documents.parquet").select("text").collect()]


def test_encoder_gives_the_librarys_ids(spark, small, odd_texts, word_tokenizer):
    path, library = word_tokenizer
    texts = texts_of(spark, small, odd_texts)
    ids, counts = TextEncoder(path).encode(pa.array(texts))
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == sum(expected, [])


def test_every_prefix_has_its_exact_count(spark, small, odd_texts, documents, word_tokenizer):
    path, library = word_tokenizer
    texts = texts_of(spark, small, odd_texts)
    rows = {r.doc_id: r for r in count_prefixes(documents(texts), path).collect()}
    draw = random.Random(4)
    for i, text in enumerate(texts):
        text = text or ""
        assert (rows[i].n_bytes, rows[i].n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
        if not text:
            continue
        counts = np.frombuffer(rows[i].prefix_tokens, "<u4")
        for end in range(1, len(text) + 1) if len(text) < 100 else [draw.randrange(1, len(text) + 1) for _ in range(10)]:
            cut = text[:end]
            assert counts[len(cut.encode()) - 1] == len(library.encode(cut, add_special_tokens=False).ids)
        kept = text.encode()[: longest_prefix(text.encode(), rows[i].prefix_tokens, 50)].decode()
        assert len(library.encode(kept, add_special_tokens=False).ids) <= 50
    assert longest_prefix(b"", b"", 5) == 0


# Made up for the test: scripts, quotes, contractions, marks that join letters, and special tokens, whole and cut.
MIXED_TEXTS = [
    "Привет", "漢字かな交じり文、空白なし。" * 5, "“It’s” we're, they'll've ''re 'll'really a!'s 've", "e\u0301te\u0301 'r e\u0301 're\u0301 J\u030c T\u0308x H\u0331",
    "\u1112\u1161\u11ab\u1100\u1173\u11af 한글", "हिन्दी में ا\u0654ب か\u3099き\u3099", "a\u00a0b\u3000\u3000c\u2003 d\u0085e", "Ã© é Ã©", "x—y… İ̇ ǅ ﬁ Å",
    "abc!<|endoftext|>'s<|startoftext|><|endoftext|", "e\u0301<|endoftext|>\u0301 <|<|endoftext|>|>", "q\u0307\u0323 a\u0323\u0302 a\u0302\u0323 \u0301\u0301",
]


def test_words_of_any_script_have_exact_prefixes(word_tokenizer):
    path, library = word_tokenizer
    counts, bounds = PrefixCounter(path).texts(pa.array(MIXED_TEXTS))
    for text, start in zip(MIXED_TEXTS, bounds):
        expected = [len(library.encode(text[:end], add_special_tokens=False).ids) for end in range(1, len(text) + 1)]
        assert [counts[start + len(text[:end].encode()) - 1] for end in range(1, len(text) + 1)] == expected, text
    ids, _ = TextEncoder(path).encode(pa.array(MIXED_TEXTS))
    assert ids.tolist() == sum((e.ids for e in library.encode_batch(MIXED_TEXTS, add_special_tokens=False)), [])


@pytest.mark.parametrize("high", [1, 2, 300, 49408, 2**32 - 1])
@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
def test_blocks_round_trip(n, high):
    ids = np.random.default_rng(n).integers(0, high, n).astype(np.uint32)
    section = TokenSection(build_section(0, 0, [1] if n else [], np.array([n] if n else [], int), ids))
    assert np.array_equal(section.read(0, n), ids)
    if n > 300:
        assert np.array_equal(section.read(250, 300), ids[250:300])


def test_rare_large_ids_become_exceptions():
    ids = np.full(256, 7, np.uint32)
    ids[[3, 200]] = 49000
    (_, lowest, widths, exceptions), data = pack_blocks(ids)
    assert (lowest[0], widths[0], exceptions[0], len(data)) == (7, 0, 2, 10)


def test_ids_that_spell_the_end_of_a_section_are_packed_otherwise():
    # made up for the test: at eight bits an id, these are the very bytes of the mark
    ids = np.array([0, *SECTION_END.encode(), 255] * 20, np.uint32)
    assert SECTION_END.encode() in pack_blocks(ids, 1.0)[1].tobytes()
    content = build_section(0, 0, [1], np.array([len(ids)]), ids)
    assert SECTION_END.encode() not in content and np.array_equal(TokenSection(content).read(0, len(ids)), ids)


def test_files_hold_all_documents_in_order(spark, small, odd_texts, documents, word_tokenizer, scratch):
    path, library = word_tokenizer
    texts = texts_of(spark, small, odd_texts)
    docs = documents(texts).repartition(5).unionByName(documents([(None, "no id", None, None)]))
    write_token_files(docs, f"{scratch}/files", path, ids_per_section=4000)
    found = sorted(read_documents(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *range(len(texts))]
    start = 0
    for row, text in zip(found, ["no id", *texts]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    # a large file can be read by several tasks
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert sorted(read_documents(spark, f"{scratch}/files").collect(), key=lambda r: r.start) == found
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_an_empty_table_gives_empty_files(documents, spark, word_tokenizer, scratch):
    write_token_files(documents([]), f"{scratch}/none", word_tokenizer[0])
    assert read_documents(spark, f"{scratch}/none").count() == 0
    assert count_prefixes(documents([]), word_tokenizer[0]).count() == 0
