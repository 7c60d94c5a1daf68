"""Mixtures, conversation views, archives and the pipeline on small tables made here."""

from __future__ import annotations

import base64
import hashlib
import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockroom.llm.chat_views import participant_views, render_dialogues
from stockroom.llm.common import with_row_numbers
from stockroom.llm.mixing import mix_sources, poisson_steps
from stockroom.llm.warc_bundles import Bundle, read_bundles, write_bundles


@pytest.mark.parametrize("rate", [0.01, 0.4, 1.0, 7.5, 900.0, 2e6])
def test_poisson_inverse(rate):
    least, steps = poisson_steps(rate)
    draws = least + np.searchsorted(steps, (np.arange(20_000) + 0.5) / 20_000, side="right")
    assert draws.mean() == pytest.approx(rate, rel=0.02) and draws.var() == pytest.approx(rate, rel=0.05)
    if rate < 10:
        assert steps[0] == pytest.approx(math.exp(-rate))


def test_mixture_meets_weights_and_repeats_exactly(documents):
    rows = [(i, f"text {i}", "en", "big" if i % 10 < 7 else "small" if i % 10 < 9 else None) for i in range(6000)]
    docs = documents(rows)
    found = mix_sources(docs, {"big": 1, "small": 3}, size=2.0).collect()
    shares = {s: sum(r.source == s for r in found) for s in ("big", "small", None)}
    assert shares["big"] == pytest.approx(3000, rel=0.06) and shares["small"] == pytest.approx(9000, rel=0.06) and shares[None] == 0
    again = mix_sources(docs.repartition(7), {"big": 1, "small": 3}, size=2.0).collect()
    assert sorted((r.doc_id, r.mix_copy) for r in found) == sorted((r.doc_id, r.mix_copy) for r in again)
    equal = [r.source for r in mix_sources(docs).collect()]
    assert all(equal.count(s) == pytest.approx(2000, rel=0.1) for s in ("big", "small", None))


def test_mixture_of_odd_tables(documents):
    assert mix_sources(documents([])).count() == 0
    rows = mix_sources(documents([(None, None, None, None), (1, "", "en", "a"), (1, "", "en", "a")]), size=50.0).collect()
    assert {r.doc_id for r in rows} == {None, 1} and sum(r.doc_id == 1 for r in rows) % 2 == 0


def test_mixture_keeps_columns_of_any_name_and_cuts_many_copies(spark):
    rows = [(i, "big", 1, 2, 3, 4, 5) for i in range(3000)] + [(9999, "one", 1, 2, 3, 4, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, steps int, least int, mix_source int, mix_key int, row int")
    found = mix_sources(docs, copies_at_once=100)
    assert found.columns == [*docs.columns, "mix_copy", "mix_rate", "mix_order"]
    lone = sorted(r.mix_copy for r in found.where("source = 'one'").collect())
    assert lone == list(range(1, len(lone) + 1)) and len(lone) == pytest.approx(1500, rel=0.1)
    assert found.where("steps <> 1 or least <> 2 or mix_source <> 3 or mix_key <> 4 or row <> 5").isEmpty()


# The conversation is made up.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|> all"), (1, 2, "bob", "Hello"), (1, 3, None, None), (2, 0, "system", "alone")]


def test_each_speaker_is_the_assistant_once(spark):
    rows = participant_views(spark.createDataFrame(TURNS, "conv_id bigint, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.participant) for r in rows} == {(1, "ann"), (1, "bob")} and len(rows) == 8
    views = {p: "".join(r.segment for r in sorted(rows, key=lambda r: r.turn) if r.participant == p) for p in ("ann", "bob")}
    assert views["bob"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi <| im_end |> all<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    trained = {(r.participant, r.turn): r.segment[r.train_from : r.train_to] for r in rows if r.train_from is not None}
    assert trained == {("ann", 1): "Hi <| im_end |> all<|im_end|>", ("bob", 2): "Hello<|im_end|>"}


def test_views_equal_a_plain_rendering_whatever_the_turn_numbers(spark):
    draw = np.random.default_rng(3)
    # made-up turns with equal, missing and far apart numbers
    rows = [(int(c) or None, [None, 0, 1, 1, 5000][n], ["ann", "bob", "system", None][s], f"text {i} é") for i, (c, n, s) in enumerate(draw.integers([0, 0, 0], [6, 5, 4], (150, 3)))]
    views = participant_views(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").repartition(5))
    found = {(r.conv_id, r.participant): (r.dialogue, [tuple(s) for s in r.spans]) for r in render_dialogues(views).collect()}
    expected = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1:] for r in rows if r[0] == conv), key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2]))
        for me in {t[1] for t in turns} - {None, "system"}:
            text, spans = "", []
            for _, who, said in turns:
                text += "<|im_start|>" + ("assistant" if who == me else "system" if who == "system" else f"user name={who}" if who else "user") + "\n"
                if who == me:
                    spans.append((len(text), len(text + said + "<|im_end|>")))
                text += said + "<|im_end|>\n"
            expected[conv, me] = (text, spans)
    assert found == expected


def test_views_of_an_empty_table(spark):
    assert participant_views(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0


def test_archives_round_trip(spark, small, scratch):
    pages = [(r.page_id + 1000, r.url, r.html) for r in spark.read.parquet(f"{small}/pages.parquet").collect()]
    pages += [(1, "http://a b\r\n", "same é"), (5, None, "same é"), (3, "http://c", "same é"), (8, "http://d", None), (9, "http://e", ""), (None, "http://f", "same é")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    write_bundles(table, f"{scratch}/warc", frame_bytes=20_000, bundle_bytes=30_000)
    found = {r.page_id: r for r in read_bundles(spark, f"{scratch}/warc").collect()}
    largest = {}
    for page_id, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), page_id or -1)
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload, row, keeper = (html or "").encode(), found[page_id], largest[html or ""]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if page_id == keeper else ("revisit", keeper))
    assert {r.page_id for r in read_bundles(spark, f"{scratch}/warc", [5, 1003]).collect()} == {5, 1003}


def test_bundles_are_plain_zstandard(spark, scratch):
    from zstandard import ZstdDecompressor

    table = spark.createDataFrame([(i, "http://x", f"page {i} " * 50) for i in range(40)], "page_id bigint, url string, html string")
    write_bundles(table.coalesce(1), f"{scratch}/plain", frame_bytes=5000)
    (content,) = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch}/plain").collect()]
    whole = ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True).read()
    bundle = Bundle(content)
    assert whole == b"".join(bundle.records()) and len(bundle.raw_sizes) > 1
    assert whole.count(b"WARC/1.1\r\n") == 40


def test_an_empty_table_gives_no_records(spark, scratch):
    write_bundles(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/none")
    assert read_bundles(spark, f"{scratch}/none").count() == 0


def test_pipeline_keeps_clean_documents_and_their_columns(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, medium).cache()
        assert after.columns == docs.columns, name
        assert after.count() > 0.8 * docs.count(), name
        docs = after
    _, write = corpus_pipeline.STAGES[-1]
    assert write(spark, docs, medium).count() == docs.count()


def test_pipeline_writes_tokens_in_the_mixtures_order(spark, documents, scratch):
    rows = [(i, f"text number {i}", "en", "big" if i % 20 else "small") for i in range(400)]
    corpus_pipeline.mix(spark, documents(rows), "").write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    written = [r.doc_id for r in corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()]
    assert sorted(written) == sorted(r.doc_id for r in mixed.collect()) and len(written) > len(set(written))
    beside = sum(a == b for a, b in zip(written, written[1:]))
    assert beside < 0.1 * (len(written) - len(set(written)))


def test_row_numbers_stay_and_are_unique(spark, documents, scratch):
    docs = documents(["a"] * 50).repartition(5).withColumn("row_number", F.lit(1))
    docs.write.parquet(f"{scratch}/docs")
    for source in (spark.read.parquet(f"{scratch}/docs"), docs):
        numbered, name = with_row_numbers(source)
        numbers = [(r.doc_id, r[name]) for r in numbered.orderBy("doc_id").collect()]
        assert len({n for _, n in numbers}) == 50 and name not in docs.columns
        assert numbers == [(r.doc_id, r[name]) for r in numbered.repartition(3).orderBy("doc_id").collect()]


def test_pipeline_decides_by_row_when_ids_repeat_or_are_missing(spark, small, documents):
    item = spark.read.parquet(f"{small}/benchmark.parquet").orderBy("item_id").first().text
    text, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    docs = documents([(7, text, "en", "s"), (7, text, "en", "s"), (None, text, "en", "s"), (3, text, "en", "s"), (7, other, "en", "s"), (None, None, "en", "s")])
    kept = corpus_pipeline.keep_distinct(spark, docs, small).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(3, text), (7, other), (None, None)} and len(kept) == 3
    docs = documents([(None, item, "en", "s"), (None, text, "en", "s"), (5, item, "en", "s"), (5, text, "en", "s")])
    assert {(r.doc_id, r.text) for r in corpus_pipeline.drop_leaks(spark, docs, small).collect()} == {(None, text), (5, text)}
