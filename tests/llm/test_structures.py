"""Clusters, shards and the prefix trie against brute force on small tables made here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from stockroom.llm.clustering import Centroids, cluster_vectors
from stockroom.llm.prefix_trie import conversation_trie
from stockroom.llm.sharding import read_shards, write_shards


def brute_clusters(rows, k, rounds, size, scale):
    kept = {i: [math.floor(scale * x) for x in v] for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    centers = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))

    for _ in range(rounds):
        groups = defaultdict(list)
        for v in kept.values():
            groups[nearest(v)[1]].append(v)
        centers = [[sum(x) // len(x) for x in zip(*groups[j])] if j in groups else c for j, c in enumerate(centers)]
    found = {i: nearest(v)[::-1] for i, v in kept.items()}
    inertia = defaultdict(int)
    for cluster, distance in found.values():
        inertia[cluster] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, (c, d) in found.items())


@pytest.mark.parametrize("spread", [0.1, 30.0])
def test_clusters_equal_brute_force(spark, spread):
    draw = random.Random(3)
    rows = [(i, [round(draw.gauss(i % 5, 1) * spread, 2) for _ in range(6)]) for i in range(400)]
    rows += [(500 + i, [1.0] * 6) for i in range(60)]
    rows += [(600, None), (601, []), (602, [1.0] * 5), (603, [1.0] * 5 + [None]), (604, [1.0] * 5 + [float("nan")]), (605, [float("inf")] + [0.0] * 5)]
    vectors = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id bigint, embedding array<double>, cluster int, distance int").repartition(5)
    found = cluster_vectors(vectors, clusters=9, size=6, scale=4)
    assert sorted(map(tuple, found.collect())) == brute_clusters(rows, 9, 3, 6, 4)


def test_clusters_of_few_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = cluster_vectors(spark.createDataFrame([(5, [0.5] * 64), (None, [0.25] * 64)], schema)).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in rows) == [(0, 0), (5, 0)] and {r.cluster for r in rows} == {0, 1}


def test_nearest_centroid_takes_the_smaller_number_on_ties():
    draw = np.random.default_rng(2)
    centers, vectors = draw.integers(-3, 4, (40, 3)), draw.integers(-5, 6, (3000, 3))
    number, distance = Centroids(centers.tolist()).nearest(vectors)
    apart = ((vectors[:, None] - centers[None]) ** 2).sum(axis=2)
    assert (number == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def shard_sizes(rows, shards):
    sizes = [0] * shards
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode()) + 1
    return sizes


@pytest.mark.parametrize("shards", [8, 5, 1])
def test_shards_have_equal_bytes_and_keep_copies_together(spark, documents, scratch, shards):
    draw = random.Random(4)
    texts = ["".join(draw.choice("abcdé \n") for _ in range(int(draw.paretovariate(1.2) * 20) % 3000)) for _ in range(4000)]
    texts += ["a copied text " * 20] * 100 + [None, ""] * 5 + ["漢字" * 50] * 40
    write_shards(documents(texts), f"{scratch}/shards", shards)
    rows = read_shards(spark, f"{scratch}/shards").collect()
    assert sorted((r.doc_id, r.text) for r in rows) == list(enumerate(texts))
    sizes, homes, slots = shard_sizes(rows, shards), defaultdict(set), defaultdict(list)
    assert max(sizes) < 1.03 * sum(sizes) / shards and min(sizes) > 0.97 * sum(sizes) / shards
    for r in rows:
        homes[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(home) == 1 for home in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_cut_copies_that_outweigh_a_shard(spark, documents, scratch):
    texts = ["the same words again " * 10] * 3000 + [f"text number {i} " * 10 for i in range(3000)]
    write_shards(documents(texts), f"{scratch}/shards", 8)
    sizes = shard_sizes(read_shards(spark, f"{scratch}/shards").collect(), 8)
    assert max(sizes) < 1.1 * sum(sizes) / 8


def test_shards_of_odd_tables(spark, documents, scratch):
    write_shards(documents([]), f"{scratch}/none", 8)
    docs = documents([(None, "a", None, None), (None, None, None, None), (1, "b", "en", "s")])
    name = write_shards(docs.selectExpr("*", "9 as shard", "8 as slot", "7 as hash", "6 as node"), f"{scratch}/few", target_bytes=2)
    rows = read_shards(spark, f"{scratch}/few", name)
    assert name == "shard_" and sorted((r.text or "", r.shard, r.slot, r.hash, r.node) for r in rows.collect()) == [("", 9, 8, 7, 6), ("a", 9, 8, 7, 6), ("b", 9, 8, 7, 6)]


def brute_trie(convs):
    """The nodes of ``{conv_id: [(role, text), ...]}``."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    )


@pytest.mark.parametrize("turns_at_once", [1, 7, 200_000])
def test_trie_equals_brute_force(spark, turns_at_once):
    draw = random.Random(6)
    convs = {i: [(draw.choice(["a", "b"]), draw.choice(["x", "two words", "", "漢字 z"])) for _ in range(draw.randrange(5))] for i in range(150)}
    convs |= {200 + i: [("a", "x"), ("b", "hello there"), ("a", "x")] for i in range(80)}  # many equal conversations
    convs[300] = [("a", "x")] * 120
    rows = [(c, None if t == 0 else t, role or None, text or None, 1) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "a", "of no conversation", 1)], "conv_id bigint, turn int, role string, text string, depth int").repartition(6)
    members = spark.createDataFrame([(c,) for c in convs], "conv_id bigint")
    found = conversation_trie(turns, members, turns_at_once).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, found)) == brute_trie(convs)


def test_trie_of_odd_tables(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    assert conversation_trie(spark.createDataFrame([], schema)).count() == 0
    tied = [(1, 1, "a", "x"), (1, 1, "a", "y"), (2, 1, "a", "y"), (2, 1, "a", "x")]
    assert {(r.depth, r.n_convs) for r in conversation_trie(spark.createDataFrame(tied, schema)).collect()} == {(0, 2), (1, 2), (2, 2)}
