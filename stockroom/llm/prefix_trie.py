"""The prefix trie of all conversations: who shares which first turns, and how many words that saves.

Distinct turns get numbers from a dictionary, so a conversation is a short list of numbers.  The lists are
sorted and dealt to range shards.  Each stretch of a shard becomes a ternary search tree,
balanced by inserting medians first; a walk over it adds up members, leaves and savings.
Only the nodes on the first and the last path of a stretch can go on in its neighbours.  These boundary
nodes are merged afterwards: each keeps what lies below it in its stretch, belongs to the first stretch
that holds it, and passes its own share up along that stretch's path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.shipping import ship_by_value
from stockroom.llm.common import materialize

ROOT = bytes(16)
NODE = (
    "key binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, words bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, ends array<bigint>, part bigint, path int"
)
NODE_TYPES = [pa.binary(), pa.binary(), *[pa.int64()] * 8, pa.string(), pa.list_(pa.int64()), pa.int64(), pa.int32()]


class SearchTree:
    """A ternary search tree over turn numbers; node 0 is the root, and every node comes after its parent."""

    def __init__(self):
        self.turn, self.low, self.high, self.first = [0], [0], [0], [0]
        self.parent, self.words = [0], [0]
        self.members, self.least = [0], [None]
        self.ends: dict[int, list[int]] = {}

    def _child(self, node: int, turn: int, words: int) -> int:
        at, branch, came = self.first[node], self.first, node
        while at:
            here = self.turn[at]
            if turn == here:
                return at
            branch, came = (self.low if turn < here else self.high), at
            at = branch[at]
        new = branch[came] = len(self.turn)
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.first, 0), (self.parent, node), (self.words, words), (self.members, 0), (self.least, None)):
            column.append(value)
        return new

    def insert(self, turns: list[int], words: list[int], convs: list[int]) -> None:
        """Add the conversations ``convs`` (ascending), which all consist of these turns."""
        node, n, least = 0, len(convs), convs[0]
        for step in range(len(turns) + 1):
            if step:
                node = self._child(node, turns[step - 1], words[step - 1])
            self.members[node] += n
            if self.least[node] is None or least < self.least[node]:
                self.least[node] = least
        self.ends[node] = convs

    def path(self, turns: list[int]) -> list[int]:
        nodes = [0]
        for turn in turns:
            nodes.append(self._child(nodes[-1], turn, 0))
        return nodes


def build_tree(sequences: list[tuple[list[int], list[int], list[int]]]) -> SearchTree:
    """The tree of sorted, distinct (turns, words, conversations), inserted median first."""
    tree, ranges = SearchTree(), [(0, len(sequences))]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            tree.insert(*sequences[middle])
            ranges += [(low, middle), (middle + 1, high)]
    return tree


def tree_nodes(sequences: list[tuple[list[int], list[int], list[int]]], part: int) -> pa.RecordBatch:
    """All nodes of one stretch.  Inner nodes are complete; boundary nodes leave out what other boundary nodes add."""
    tree = build_tree(sequences)
    size = len(tree.turn)
    paths = [tree.path(sequences[0][0]), tree.path(sequences[-1][0])]
    boundary = set(paths[0]).union(paths[1])
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, 0, -1):  # children come after their parents
        if node not in boundary:
            up = tree.parent[node]
            leaves[node] += not children[node]
            saved[node] += (tree.members[node] - 1) * tree.words[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    keys, depth = [ROOT] * size, [0] * size
    for node in range(1, size):
        up = tree.parent[node]
        depth[node] = depth[up] + 1
        keys[node] = hashlib.blake2b(keys[up] + tree.turn[node].to_bytes(8, "little"), digest_size=16).digest()
    rows = []
    for node in range(size):
        if node not in boundary:
            up = tree.parent[node]
            digest = hashlib.sha256(",".join(map(str, tree.ends.get(node, ()))).encode()).hexdigest()
            known = None if up in boundary else tree.least[up]
            rows.append((keys[node], keys[up], depth[node], tree.least[node], known, tree.members[node], tree.words[node], children[node], leaves[node], saved[node], digest, None, part, None))
    seen: set[int] = set()
    for path, nodes in enumerate(paths):
        for node in nodes:
            own = (tree.members[node], children[node], leaves[node], saved[node], tree.ends.get(node)) if node not in seen else (0, 0, 0, 0, None)
            up = keys[tree.parent[node]] if node else None
            rows.append((keys[node], up, depth[node], tree.least[node], None, own[0], tree.words[node], *own[1:4], None, own[4], part, path))
            seen.add(node)
    names = [column.split()[0] for column in NODE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), NODE_TYPES)], names)


def _stretches(batches: Iterator[pa.RecordBatch], turns_at_once: int) -> Iterator[list]:
    """Sorted conversations as distinct (turns, words, conversations), some at a time."""
    held, size = [], 0
    for batch in batches:
        paths = batch.column("turns")
        turns, words = (paths.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        ends = np.cumsum(paths.value_lengths().to_numpy(zero_copy_only=False)).tolist()
        begin = 0
        for conv, end in zip(batch.column("conv_id").to_pylist(), ends):
            own = turns[begin:end].tolist()
            if held and held[-1][0] == own:
                held[-1][2].append(conv)
            else:
                held.append((own, words[begin:end].tolist(), [conv]))
                size += len(own)
            size, begin = size + 1, end
            if size >= turns_at_once:
                yield held
                held, size = [], 0
    if held:
        yield held


def _digest_ends(batches):
    """``key, ends_sha256`` from rows sorted by (key, conv_id), with one digest under way at a time."""
    key, digest = None, None
    for batch in batches:
        keys, found = [], []
        for own, conv in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            if own != key:
                if key is not None:
                    keys.append(key)
                    found.append(digest.hexdigest())
                key, digest = own, hashlib.sha256(str(conv).encode())
            else:
                digest.update(f",{conv}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(found, pa.string())], ["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def turn_sequences(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as (dictionary number, words)."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    key = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), key.alias("key"), words.alias("words"))
    rows = materialize(rows, "turns")
    numbers = materialize(rows.select("key", "words").distinct().orderBy("key").select("key", "words", F.monotonically_increasing_id().alias("number")), "dictionary")
    numbered = rows.select("conv_id", "turn", "key").join(numbers, "key").select("conv_id", F.struct("turn", "number", "words").alias("turn"))
    found = numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    found = found.select("conv_id", F.transform("turns", lambda t: F.struct(t["number"].alias("number"), t["words"].alias("words"))).alias("turns"))
    if members is not None:
        everyone = members.select(F.col("conv_id").cast("bigint")).where("conv_id is not null").distinct()
        found = everyone.join(found, "conv_id", "left").withColumn("turns", F.coalesce("turns", F.array().cast(found.schema["turns"].dataType)))
    return materialize(found, "sequences")


def conversation_trie(turns: DataFrame, members: DataFrame | None = None, turns_at_once: int = 200_000) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without any.

    ``turns`` needs ``conv_id, turn, role, text``; ``members`` may name conversations without turns.  Other columns are
    ignored.  Turns are ordered by ``turn`` (NULL first; equal numbers by a digest of role and text), and NULL roles and
    texts count as empty.  Rows without ``conv_id`` belong to no conversation.  Without conversations there is no node.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes of its
    subtree without children), ``saved_tokens`` (words that need not be repeated in its subtree) and ``ends_sha256`` (digest of the
    conversations that end there).  A task holds one conversation, or ``turns_at_once`` turns if that is more.
    """

    def run(batches):
        first = TaskContext.get().partitionId() << 32
        for number, sequences in enumerate(_stretches(batches, turns_at_once)):
            yield tree_nodes(sequences, first + number)

    ordered = turn_sequences(turns, members).repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    nodes = materialize(ordered.mapInArrow(run, NODE), "trie")
    merged = materialize(_merge_boundaries(nodes.where("path is not null")), "boundary-nodes")
    above = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("path is null and parent_conv_id is not null").select(columns)
    rest = nodes.where("path is null and parent_conv_id is null").select("parent", *columns).unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select("parent", *columns))
    return inner.unionByName(rest.join(above, "parent", "left").withColumn("parent_conv_id", F.col("above")).select(columns))


def _merge_boundaries(nodes: DataFrame) -> DataFrame:
    """One complete row per boundary node, from the parts that the stretches hold."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    owner = F.min(F.struct("part", "path")).alias("owner")
    joined = nodes.groupBy("key", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), *sums, owner)
    joined = materialize(joined, "boundary-parts")
    below = joined.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("below"))
    joined = joined.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("below", F.lit(0)))
    own = joined.select(
        "key",
        "owner",
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("bigint")).alias("own_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("own_saved"),
    )
    mine = F.col("owner") == F.struct("part", "path")
    deeper = Window.partitionBy("part", "path").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    summed = nodes.select("key", "part", "path", "depth").join(own, "key")
    summed = summed.select("key", *[F.sum(F.when(mine, F.col(f"own_{c}")).otherwise(0)).over(deeper).alias(c) for c in ("leaves", "saved")])
    summed = summed.groupBy("key").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = nodes.where("ends is not null").select("key", F.explode("ends").alias("conv_id"))
    digests = ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return joined.drop("n_leaves", "saved_tokens", "owner", "below").join(summed, "key").join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody))


ship_by_value(__name__)
