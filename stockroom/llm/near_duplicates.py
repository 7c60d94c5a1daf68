"""Near-duplicate documents: circulant MinHash for candidates, exact Jaccard similarity for every link.

Signatures follow circulant MinHash: one permutation scatters the shingles over
a ring of slots, a second one ranks the slots, and coordinate k of the signature
is the smallest rank after turning the ring by k slots.  A shingle therefore adds
one contiguous stretch of the rank table to all coordinates at once.

Documents with equal shingle sets form one class, so copies are never paired.
Within a signature bucket, classes are tested against one leader at a time, which
joins large groups of near copies at a few tests per member.  Buckets that still hold
several components are settled exactly: classes that share enough of their shingles
with other components are paired through their rarest ones.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.shipping import ship_by_value
from stockroom.llm.common import materialize
from stockroom.llm.components import connected_components
from stockroom.llm.words import hash_shingles, hash_words, mix, split_words, text_slices

SLOTS = 1 << 20
CHUNK = 4096


def _rank_stretches(coordinates: int, seed: int = 7) -> np.ndarray:
    """Row s: the ranks of slots s, s + 1, ... on the ring, one for each coordinate."""
    ranks = np.random.default_rng(seed).permutation(SLOTS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(ranks, ranks[: coordinates - 1]), coordinates)


def _signature(shingles: np.ndarray, stretches: np.ndarray) -> np.ndarray:
    slots = (mix(shingles) >> np.uint64(44)).astype(np.int64)
    parts = [stretches[slots[i : i + CHUNK]].min(axis=0) for i in range(0, len(slots), CHUNK)]
    return parts[0] if len(parts) == 1 else np.min(parts, axis=0)


def sketch(docs: DataFrame, shingle_words: int = 5, bands: int = 32, rows: int = 4) -> DataFrame:
    """Per document: ``n_shingles``, ``set_key`` (a digest of the shingle set) and ``buckets``, one hash per band.

    Documents without words have no set: ``n_shingles`` 0 and NULLs.
    """

    def run(batches):
        stretches = _rank_stretches(bands * rows)
        weights = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in text_slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            shingles, ends = hash_shingles(hash_words(words), words.first, shingle_words)
            sizes, keys, buckets = [], [], []
            for i in range(batch.num_rows):
                own = np.unique(shingles[ends[i] : ends[i + 1]])
                sizes.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                if len(own):
                    signature = _signature(own, stretches).reshape(bands, rows).astype(np.uint64)
                    hashes = mix((signature * weights).sum(axis=1) + np.arange(bands, dtype=np.uint64))
                    buckets.append(hashes.view(np.int64))
                else:
                    buckets.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "buckets"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_key binary, buckets array<bigint>"
    )


def shingle_sets(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Per document its distinct shingle hashes (``id``, ``shingles``)."""

    def run(batches):
        for batch in text_slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            shingles, ends = hash_shingles(hash_words(words), words.first, shingle_words)
            sets = [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "id bigint, shingles array<bigint>"
    )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    total = F.size("sa") + F.size("sb") - shared
    near_in_size = F.least(F.size("sa"), F.size("sb")) * 100 >= percent * F.greatest(F.size("sa"), F.size("sb"))
    return pairs.join(one, "a").join(two, "b").where(near_in_size).where(shared * 100 >= total * percent)


def _rare_pairs(sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that can still reach the similarity (``a, b, from, to``).

    Two sets that similar share ``percent`` of either's shingles, so in any common order
    of shingles they also share one outside each set's last ``percent`` (less one).  The order
    here puts shingles found in one component only first and then goes from rare to frequent:
    sets that merely share a common passage drop out before anything is paired.  All that two sets
    share lies from their first common shingle on (``rest``), which bounds their similarity there.
    """
    entries = sets.join(labels, "id").select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    holders = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
    crossing = materialize(holders.where("low < high").select("shingle", "holders"), "crossing-shingles")
    needed = F.floor((F.col("n") * percent + 99) / 100).cast("int")
    shared = entries.join(crossing, "shingle").groupBy("id", "component", "n").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
    rare = shared.where(F.size("shared") >= needed).select("id", "component", "n", F.size("shared").alias("size"), F.posexplode(F.slice("shared", F.lit(1), F.size("shared") - needed + 1)).alias("place", "rare"))
    rare = materialize(rare.select("id", "component", "n", "rare.shingle", (F.col("size") - F.col("place")).alias("rest")), "rare-shingles")
    one = rare.select("shingle", F.col("id").alias("a"), F.col("component").alias("from"), F.col("n").alias("na"), F.col("rest").alias("ra"))
    two = rare.select("shingle", F.col("id").alias("b"), F.col("component").alias("to"), F.col("n").alias("nb"), F.col("rest").alias("rb"))
    enough = F.least("ra", "rb") * (100 + percent) >= (F.col("na") + F.col("nb")) * percent
    met = one.join(two, (one["shingle"] == two["shingle"]) & (F.col("a") < F.col("b")) & (F.col("from") != F.col("to")) & enough)
    return met.select("a", "b", "from", "to").distinct()


def _link_classes(classes: DataFrame, docs: DataFrame, percent: int, shingle_words: int, leader_passes: int = 2) -> DataFrame:
    """Per class its component (``id``, ``component``): classes joined by a chain of links."""
    everyone = classes.select(F.col("class_id").alias("id"), F.explode("buckets").alias("bucket"))
    shared = materialize(everyone.groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets")
    rows = materialize(everyone.join(shared, "bucket"), "bucket-members")
    wanted = materialize(rows.select(F.col("id").alias("doc_id")).distinct(), "candidates")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(wanted, "doc_id", "left_semi")
    sets = materialize(shingle_sets(texts, shingle_words), "shingle-sets")
    labels = wanted.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("component"))
    for turn in range(leader_passes + 1):
        mask = (0x9E3779B97F4A7C15 * turn) & 0x7FFFFFFFFFFFFFFF
        inside = (
            rows.join(labels, "id")
            .groupBy("bucket", "component")
            .agg(F.count(F.lit(1)).alias("n"), F.min(F.col("id").bitwiseXOR(F.lit(mask))).alias("leader"))
        )
        largest = F.max(F.struct("n", "leader", "component"))
        spread = inside.groupBy("bucket").agg(F.count(F.lit(1)).alias("components"), largest.alias("top")).where("components > 1")
        leader = F.col("top.leader").bitwiseXOR(F.lit(mask))
        open_buckets = materialize(spread.select("bucket", leader.alias("b"), F.col("top.component").alias("to")), "open-buckets")
        rows = materialize(rows.join(open_buckets.select("bucket"), "bucket"), "open-members")
        if turn == leader_passes:
            pairs = _rare_pairs(sets.join(rows.select("id").distinct(), "id", "left_semi"), labels, percent)
        else:
            mine = rows.join(labels, "id").select("bucket", F.col("id").alias("a"), F.col("component").alias("from"))
            pairs = mine.join(open_buckets, "bucket").where("from <> to").select("a", "b", "from", "to").distinct()
        links = _linked(pairs, sets, percent)
        merged = connected_components(links.select(F.col("from").alias("a"), F.col("to").alias("b")))
        merged = merged.select(F.col("id").alias("component"), F.col("component").alias("into"))
        labels = materialize(labels.join(merged, "component", "left").select("id", F.coalesce("into", "component").alias("component")), "labels")
    return labels


def near_duplicate_groups(docs: DataFrame, percent: int = 75, shingle_words: int = 5, bands: int = 32, rows: int = 4) -> DataFrame:
    """Group documents that a chain of links joins; keep the one with the smallest ``doc_id``.

    A link needs ``percent`` of the two documents' distinct shingles in common
    (intersection over union, confirmed on the full sets).  At 75 % and the
    default bands, a linked pair misses every common bucket about 5 times in a million.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.  A NULL,
    empty or blank text has no shingles and stands alone.  Rows that repeat a
    ``doc_id`` count as one document and each get a row; a row without ``doc_id`` has no component and is kept.
    """
    sketches = materialize(sketch(docs, shingle_words, bands, rows), "sketches")
    with_words = sketches.where("set_key is not null and doc_id is not null")
    classes = materialize(with_words.groupBy("set_key", "buckets").agg(F.min("doc_id").alias("class_id")), "classes")
    labels = _link_classes(classes, docs, percent, shingle_words).withColumnRenamed("id", "class_id")
    groups = materialize(
        classes.join(labels, "class_id", "left").select("set_key", F.coalesce("component", "class_id").alias("component_id")),
        "groups",
    )
    alone = sketches.where("set_key is null or doc_id is null").withColumn("component_id", F.col("doc_id"))
    together = with_words.join(groups, "set_key").unionByName(alone)
    return together.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


ship_by_value(__name__)
