"""Near duplicates, host rules, decontamination, quality and language against brute force or held-out labels."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from stockroom.llm import jobs
from stockroom.llm.common import tokenizer_file
from stockroom.llm.components import connected_components
from stockroom.llm.decontamination import find_items
from stockroom.llm.host_rules import judge_documents
from stockroom.llm.language_id import PieceModel, fit_pieces, predict_language
from stockroom.llm.near_duplicates import near_duplicate_groups
from stockroom.llm.quality import AttentionModel, fit_quality, score_quality


def words(text, lower=True):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def shingles(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_groups(texts):
    """Smallest reachable index of every text, by comparing all pairs that share a shingle."""
    sets, holders = [shingles(t) for t in texts], {}
    for i, s in enumerate(sets):
        for g in s:
            holders.setdefault(g, []).append(i)
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in enumerate(sets):
        for j in {j for g in s for j in holders[g] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= 75 * (len(s) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def test_groups_equal_brute_force(spark, medium, odd_texts, documents):
    texts = odd_texts + [r.text for r in spark.read.parquet(f"{medium}/documents.parquet").orderBy("doc_id").collect()]
    found = {r.doc_id: r for r in near_duplicate_groups(documents(texts).repartition(6)).collect()}
    for i, (size, component) in enumerate(brute_groups(texts)):
        assert (found[i].n_shingles, found[i].component_id, found[i].kept) == (size, component, component == i), texts[i]


def test_a_chain_of_near_copies_is_one_group(documents):
    draw = random.Random(1)
    base = [f"w{draw.randrange(10**6)}" for _ in range(120)]
    texts = []
    for i in range(150):  # each text changes a word or two of some earlier one
        own = list(texts[draw.randrange(len(texts))]) if texts else list(base)
        own[draw.randrange(120)] = f"x{i}"
        texts.append(own)
    texts = [" ".join(t) for t in texts]
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [c for _, c in brute_groups(texts)]


def test_groups_of_odd_tables(documents):
    assert near_duplicate_groups(documents([])).count() == 0
    rows = [(None, "a b c d e f", "en", "s"), (4, "a b c d e f", None, None), (4, "a b c d e f", None, None), (2, "A b c d e F", "en", "s")]
    found = sorted((r.doc_id or -1, r.component_id, r.kept) for r in near_duplicate_groups(documents(rows)).collect())
    assert found == [(-1, None, True), (2, 2, True), (4, 2, False), (4, 2, False)]


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, j) for j in range(101, 120)] + [(60, 61)]
    random.Random(2).shuffle(edges)
    found = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}, 60: 60, 61: 60}


def rule_counts(text):
    w = words(text, lower=False)
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    often = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_rule_signals_equal_brute_force(spark, medium, odd_texts, documents):
    texts = odd_texts + ["a b c d e f g h i " * 3, "r\n\nr\nq\n r\nr", "\U0001f642 | x"]
    texts += [r.text for r in spark.read.parquet(f"{medium}/documents.parquet").select("text").collect()]
    for r in judge_documents(documents(texts)).collect():
        expected = rule_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, texts[r.doc_id]
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])


def test_bad_hosts_take_their_documents_along(documents):
    draw = random.Random(3)

    def prose():
        return " ".join(f"w{draw.randrange(10**6)}" for _ in range(40))

    rows = [(i, prose(), "en", f"good{i % 8}") for i in range(400)]
    rows += [(1000 + i, prose() if i % 10 == 0 else "too short", "en", "bad") for i in range(100)]
    rows += [(2000, "too short", "en", "tiny"), (2001, prose(), "en", "tiny"), (2002, prose(), "en", None), (2003, "short", "en", None)]
    kept = {r.doc_id: r.kept for r in judge_documents(documents(rows)).collect()}
    assert all(kept[i] for i in range(400)) and not any(kept[1000 + i] for i in range(100))
    assert (kept[2001], kept[2002], kept[2003]) == (True, True, False)
    assert judge_documents(documents([])).count() == 0


def test_leaks_equal_brute_force(spark, medium, documents, odd_texts):
    items = spark.read.parquet(f"{medium}/benchmark.parquet").collect()
    bags = {r.item_id: Counter(tuple(words(r.text)[i : i + 5]) for i in range(max(0, len(words(r.text)) - 4))) for r in items}
    texts = odd_texts + [r.text for r in spark.read.parquet(f"{medium}/documents.parquet").select("text").collect()]
    edited = words(items[0].text)
    edited[1] = "changed"
    texts.append("before it " * 9 + " ".join(edited) + " after it" * 9)
    sizes = {r.item_id: len(words(r.text)) for r in items}
    expected = set()
    for i, text in enumerate(texts):
        w = words(text)
        grams = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        for item, bag in bags.items():
            if bag.keys() & set(grams):
                for k in range(len(w) - 4):
                    own = Counter(grams[k : min(k + sizes[item] - 4, len(grams))])
                    if sum((own & bag).values()) >= 0.75 * sum((own | bag).values()):
                        expected.add((i, item))
    source = spark.createDataFrame([(r.item_id, r.text) for r in items] + [(900, None), (901, ""), (902, "the")], "item_id bigint, text string")
    for at_once in (20_000, 15):
        found = {(r.doc_id, r.item_id) for r in find_items(documents(texts), source, items_at_once=at_once).collect()}
        assert found == expected
    assert (len(texts) - 1, items[0].item_id) in expected
    assert find_items(documents([]), source).count() == 0
    assert find_items(documents(texts), source.limit(0)).count() == 0


def test_copies_just_above_the_threshold_are_all_found(spark, documents):
    draw = random.Random(5)
    items = [[f"w{draw.randrange(10**6)}" for _ in range(40)] for _ in range(1500)]
    # 32 of 36 shingles are left: a similarity of 32 / 40
    texts = [" ".join(item[:36] + [f"x{draw.randrange(10**6)}" for _ in range(25)]) for item in items]
    source = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    found = find_items(documents(texts), source).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(len(items))]
    assert all(r.similarity == 32 / 40 for r in found)


def test_items_cut_by_either_end_of_a_document_are_found(spark, documents):
    item, other = [f"w{i}" for i in range(40)], [f"x{i}" for i in range(30)]
    source = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    found = find_items(documents([" ".join(item[6:] + other), " ".join(other + item[:34])]), source).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.similarity) for r in found) == [(0, 0, 34, 30 / 36), (1, 30, 34, 30 / 36)]


def test_leaks_with_words_put_into_the_middle_equal_brute_force(spark, documents):
    draw = random.Random(8)
    items, texts = [], []
    for i in range(60):
        item = [f"w{draw.randrange(40 if i % 3 else 10**6)}" for _ in range(draw.randrange(20, 110))]
        cut, middle = draw.randrange(6), draw.randrange(5, len(item) - 5)
        inserted = [f"x{draw.randrange(10**6)}" for _ in range(draw.randrange(12))]
        before, after = ([f"y{draw.randrange(10**6)}" for _ in range(draw.choice([0, 3, 40]))] for _ in range(2))
        items.append(item)
        texts.append(before + item[cut:middle] + inserted + item[middle : len(item) - cut] + after)
    # eight words in the middle of a hundred, four cut from each end
    items.append([f"v{i}" for i in range(100)])
    texts.append([f"z{i}" for i in range(30)] + items[-1][4:50] + [f"u{i}" for i in range(8)] + items[-1][50:96] + [f"z{i}" for i in range(30)])

    def bag(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    best = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            starts = set(range(max(1, len(text) - len(item) + 1)))
            starts |= {p - q for p in range(len(text) - 4) for q in range(len(item) - 4) if text[p : p + 5] == item[q : q + 5]}
            windows = [text[max(0, k) : k + len(item)] for k in starts]
            scores = [sum((bag(w) & bag(item)).values()) / sum((bag(w) | bag(item)).values()) for w in windows] if set(text) & set(item) else [0]
            if max(scores) >= 0.75:
                best[d, i] = pytest.approx(max(scores))
    source = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    found = find_items(documents([" ".join(t) for t in texts]), source).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == best and (60, 60) in best


@pytest.mark.parametrize("n", range(6))
def test_tables_of_one_short_text(spark, documents, n):
    text = " ".join("abcdef"[:n])
    assert [(r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents([text])).collect()] == [(min(n, 1) if n < 6 else 2, 0, True)]
    items = spark.createDataFrame([(1, "a b c"), (2, "a b c d e"), (3, "b c")], "item_id bigint, text string")
    assert [r.item_id for r in find_items(documents([text]), items).collect()] == {3: [1], 5: [2]}.get(n, [])


def test_quality_on_held_out_labels(spark, data_dir):
    location = str(data_dir / "sf0.1")
    labels = dict(spark.read.parquet(f"{location}/labels.parquet").select("doc_id", "quality").collect())
    rows = [(labels[r.doc_id], r.predicted, r.score) for r in jobs.quality_scores(spark, location).collect() if r.held_out and r.doc_id in labels]
    good = [p for q, p, _ in rows if q == 1]
    bad = [p for q, p, _ in rows if q == 0]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.1


def test_attention_gradients_match_differences():
    draw = np.random.default_rng(0)
    features, first, labels = draw.normal(size=(9, 4)), np.array([0, 2, 3, 9]), np.array([1.0, 0.0, 1.0])
    terms = draw.integers(0, 4, (9, 5)).astype(np.uint16)
    model = AttentionModel(np.zeros(4), np.ones(4), hidden=3, gate=2)
    model.weights["vectors"][1:4] = draw.normal(size=(3, 8))

    def loss():
        p = model.forward(features, first, terms)["p"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(features, first, labels, terms).items():
        at = (1,) * gradient.ndim if name == "vectors" else (0,) * gradient.ndim
        kept = model.weights[name][at]
        model.weights[name][at] = kept + 1e-5
        above = loss()
        model.weights[name][at] = kept - 1e-5
        assert gradient[at] == pytest.approx((above - loss()) / 2e-5, abs=1e-7)
        model.weights[name][at] = kept


def test_quality_learns_words(spark, documents):
    # both kinds have the same letters, lengths and marks, so only the words tell them apart
    draw = np.random.default_rng(3)
    words = {1: ["stone", "river", "amble"], 0: ["notes", "rivre", "blame"]}
    docs = documents([" ".join(draw.choice(words[i % 2], 60)) for i in range(300)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    rows = score_quality(docs, fit_quality(docs, labels)).where("doc_id >= 200").collect()
    assert len(rows) == 100 and all(r.predicted == r.doc_id % 2 for r in rows)


def test_quality_of_odd_texts(spark, odd_texts, documents):
    docs = documents([*["plain words in a row"] * 20, *["!!! ### !!!"] * 20])
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)] + [(None, 1), (3, None), (999, 0)], "doc_id bigint, quality int")
    model = fit_quality(docs, labels)
    rows = score_quality(documents(odd_texts), model).collect()
    assert len(rows) == len(odd_texts) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    assert score_quality(documents([]), model).count() == 0


def test_language_on_held_out_documents(spark, data_dir):
    location = str(data_dir / "sf0.01")
    langs = dict(spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "lang").collect())
    rows = [r for r in jobs.languages(spark, location).collect() if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in rows]) > 0.95


def test_word_probability_sums_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "▁ab"]
    model = PieceModel(pieces, ["x", "y"], np.array([[3, 1], [2, 5], [4, 4], [1, 9], [6, 2], [2, 2], [5, 1]], float))
    share = {p: model.shares[np.flatnonzero(model.hashes == PieceModel([p], ["x"], np.ones((1, 1))).hashes[0])[0]] for p in pieces}

    def total(rest):
        return 1.0 if not rest else sum(share[rest[:n]] * total(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in share)

    words = ["▁ab", "▁abba", "▁", "▁abababab"]
    assert np.allclose(np.exp(model.score_words(words)), [total(word) for word in words])
    assert np.isfinite(model.score_words(["▁" + "ab" * 30])).all()


def test_long_words_are_scored_whole(spark):
    model = PieceModel(["a", "b", "ab", "ba", "abba"], ["x", "y"], np.array([[5, 1], [1, 5], [3, 2], [1, 1], [2, 7.0]]))
    word = "abbaabca" * 40
    assert np.allclose(model.score_words([word])[0], model._forward([word])[0])
    assert np.isfinite(model.score_words(["ab" * 100_000])).all()


def test_numbers_and_signs_have_no_language(documents):
    docs = documents([(i, "the cat and the dog", "en", "s") for i in range(9)] + [(10, "² ½ ①", None, "s"), (11, "12 _ %", None, "s"), (12, "the ½", None, "s")])
    found = {r.doc_id: r.lang_pred for r in predict_language(docs, fit_pieces(docs, tokenizer_file("piece_bpe_32k.model"))).collect()}
    assert (found[10], found[11], found[12]) == ("und", "und", "en")


def test_language_of_odd_texts(odd_texts, documents):
    from stockroom.llm.common import tokenizer_file

    model = fit_pieces(documents([(1, "the cat and the dog", "en", "s"), (2, "der Hund und die Katze", "de", "s"), (3, None, "fr", "s")]), tokenizer_file("piece_bpe_32k.model"))
    rows = {r.doc_id: r for r in predict_language(documents([*odd_texts, "der und die das", "12 34 !!"]), model).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 2, len(odd_texts) + 1)] == ["und"] * 4
    assert rows[len(odd_texts)].lang_pred == "de" and all(0 <= r.score <= 1 for r in rows.values())
    assert predict_language(documents([]), model).count() == 0
