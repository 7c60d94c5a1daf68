"""Cut a corpus into shards of equal bytes along a k-d tree over document metadata.

A node of the tree holds the documents of one or more future shards.  It is split
along the dimension in which they spread widest, at the weighted median, until every
node is one shard.  Medians of all nodes of a level are found together by distributed
histograms that zoom in on the cut; only these reach the driver.

Equal texts stay together.  Texts whose copies weigh a notable part of a shard would put a cut
off balance, so they are dealt to the two sides first, and the median makes up for
the rest; copies that outweigh a whole shard are cut into pieces.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import materialize, unused_names
from stockroom.sources.writers import write_table

BINS = 1024
HEAVY = 0.02  # of a shard: texts whose copies weigh more are placed by themselves
LOTS = 1 << 16  # copies of a text are counted in this many lots, so that heavy ones can be cut
STEPS = 2**31 - 1


def text_metadata(text: str = "text") -> dict[str, Column]:
    """Dimensions that equal texts share: length, bytes per character (its script) and characters per line."""
    size, characters = F.octet_length(text), F.length(text)
    lines = F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"))) + 1
    return {"length": F.log1p(size), "script": size / F.greatest(characters, F.lit(1)), "line": F.log1p(characters / lines)}


@dataclass
class Node:
    """Part of the corpus that becomes ``shards`` shards, the first of which is ``first``."""

    id: int
    first: int
    shards: int
    stones: list = field(default_factory=list)  # (bytes, text hash, lot) of heavy texts


def _split_stones(node: Node, capacity: float) -> tuple[Node, Node]:
    """Two children, with the heavy texts dealt out, largest first, to the side with more room."""
    half = node.shards // 2
    sides = [Node(2 * node.id, node.first, half), Node(2 * node.id + 1, node.first + half, node.shards - half)]
    room = [capacity * side.shards for side in sides]
    for stone in sorted(node.stones, reverse=True):
        at = int(room[1] > room[0])
        sides[at].stones.append(stone)
        room[at] -= stone[0]
    return sides[0], sides[1]


def _by_node(rows: DataFrame, table: list[tuple], columns: str) -> DataFrame:
    """``rows`` with the columns that ``table`` has for their ``node`` (NULL for other nodes): a few rows per shard at most."""
    if len(table) == 1:  # the root's values are constants
        (node, *values), names = table[0], [c.split()[0] for c in columns.split(", ")]
        return rows.withColumns({name: F.when(F.col("node") == node, F.lit(value)) for name, value in zip(names, values)})
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(table, f"node bigint, {columns}")), "node", "left")


def _medians(points: DataFrame, wanted: dict[int, tuple[int, int, float]], tolerance: float) -> dict[int, int]:
    """Per node the largest coordinate that goes left, so that those up to it weigh ``share`` of all.

    ``wanted`` maps nodes to (lowest, highest coordinate, share).  Each pass counts the weight in 1,024
    bins of every node's range and then looks only at the bin that holds the cut.
    """
    cuts: dict[int, int] = {}
    open_nodes = {node: (low, high, share, None) for node, (low, high, share) in wanted.items()}
    while open_nodes:
        ranges = [(node, low, -(-(high - low + 1) // BINS), high) for node, (low, high, _, _) in open_nodes.items()]
        inside = _by_node(points, ranges, "low bigint, step bigint, high bigint").where("at between low and high")
        counted = inside.groupBy("node", F.expr("(at - low) div step").alias("bin")).agg(F.sum("bytes").alias("bytes")).collect()
        histogram: dict[int, list] = {node: [] for node in open_nodes}
        for r in counted:
            histogram[r.node].append((r.bin, r.bytes))
        for node, low, step, high in ranges:
            bins = sorted(histogram[node])
            share, left = open_nodes[node][2:]
            if left is None:
                left = share * sum(weight for _, weight in bins)
            cut = low - 1
            for number, weight in bins:
                if weight > left:
                    break
                left, cut = left - weight, min(high, low + (number + 1) * step - 1)
            else:
                number, weight = 0, 0
            if weight <= tolerance or step == 1:
                cuts[node] = min(high, low + (number + 1) * step - 1) if weight and left > weight / 2 else cut
                del open_nodes[node]
            else:
                open_nodes[node] = (low + number * step, min(high, low + (number + 1) * step - 1), share, left)
    return cuts


def _descend(rows: DataFrame, cuts: list[tuple[int, int, int]]) -> DataFrame:
    """``rows`` with ``node`` moved to the child on whose side their coordinate lies."""
    side = (F.col("place")[F.col("dimension")] > F.col("cut")).cast("bigint")
    return _by_node(rows, cuts, "dimension int, cut bigint").withColumn("node", F.coalesce(F.col("node") * 2 + side, "node")).drop("dimension", "cut")


class ShardTree:
    """The tree for a table: ``assign`` gives any of its rows their shard, without moving them."""

    def __init__(self, docs: DataFrame, shards: int, dimensions: dict[str, Column], text: str = "text"):
        self.text, self.dimensions = F.coalesce(F.col(text).cast("string"), F.lit("")), list(dimensions.values())
        self.levels: list[list[tuple[int, int, int]]] = []
        points = docs.select(*self._keys(docs), F.array(*[F.coalesce(d.cast("double"), F.lit(0.0)) for d in self.dimensions]).alias("values"), self.size(text).alias("bytes"))
        points = materialize(points.groupBy("hash", "lot", "values").agg(F.sum("bytes").alias("bytes")), "points")
        ends = points.agg(F.sum("bytes"), *[f(F.col("values")[i]) for i in range(len(self.dimensions)) for f in (F.min, F.max)]).first()
        self.ranges = [(ends[1 + 2 * i] or 0.0, ends[2 + 2 * i] or 0.0) for i in range(len(self.dimensions))]
        capacity = (ends[0] or 0) / shards
        # at most 1 / HEAVY texts per shard
        heavy = points.groupBy("hash").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > HEAVY * capacity).collect()
        self.pieces = [(r.hash, min(LOTS, -(-int(4 * r.bytes) // int(capacity))) if r.bytes > capacity else 1) for r in heavy]
        points = self._with_pieces(points)
        stones = points.where("pieces is not null").groupBy("hash", "piece").agg(F.sum("bytes").alias("bytes")).collect()
        points = points.where("pieces is null").select("bytes", self._place(F.col("values"), F.col("hash")).alias("place"), F.lit(1).cast("bigint").alias("node"))
        nodes, self.leaves = [Node(1, 0, shards, [(r.bytes, r.hash, r.piece) for r in stones])], []
        while nodes:
            self.leaves += [n for n in nodes if n.shards == 1]
            nodes = [n for n in nodes if n.shards > 1]
            if nodes:
                points, nodes = self._split(points, nodes, capacity)

    @staticmethod
    def size(text: str) -> Column:
        return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1

    def _keys(self, docs: DataFrame) -> list[Column]:
        own = F.xxhash64("doc_id") if "doc_id" in docs.columns else F.lit(0)
        return [F.xxhash64(self.text).alias("hash"), F.pmod(own, F.lit(LOTS)).alias("lot")]

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        table = rows.sparkSession.createDataFrame(self.pieces, "hash bigint, pieces bigint")
        return rows.join(F.broadcast(table), "hash", "left").withColumn("piece", F.col("lot") % F.col("pieces"))

    def _place(self, values: Column, text_hash: Column) -> Column:
        """Each dimension's value as a whole number, with the text's hash in the low bits so that ties can be cut."""
        tie = F.shiftrightunsigned(text_hash, 32)
        places = [F.floor((values[i] - low) / ((high - low) or 1.0) * STEPS).cast("bigint") for i, (low, high) in enumerate(self.ranges)]
        return F.array(*[F.shiftleft(p, 32) + tie for p in places])

    def _split(self, points: DataFrame, nodes: list[Node], capacity: float) -> tuple[DataFrame, list[Node]]:
        count = range(len(self.dimensions))
        widths = points.groupBy("node").agg(F.sum("bytes").alias("bytes"), *[f(F.col("place")[i]).alias(f"{n}{i}") for i in count for n, f in (("low", F.min), ("high", F.max))])
        found, wanted, children, dimension = {r.node: r for r in widths.collect()}, {}, [], {}
        for node in nodes:
            left, right = _split_stones(node, capacity)
            children += [left, right]
            row = found.get(node.id)
            if row is None:
                continue
            stones = [sum(s[0] for s in side.stones) for side in (left, right)]
            share = ((row.bytes + sum(stones)) * left.shards / node.shards - stones[0]) / row.bytes
            dimension[node.id] = max(count, key=lambda i: row[f"high{i}"] - row[f"low{i}"])
            wanted[node.id] = (row[f"low{dimension[node.id]}"], row[f"high{dimension[node.id]}"], min(1.0, max(0.0, share)))
        if wanted:
            along = _by_node(points, list(dimension.items()), "dimension int").select("node", "bytes", F.col("place")[F.col("dimension")].alias("at"))
            cuts = [(node, dimension[node], cut) for node, cut in _medians(along, wanted, 0.001 * capacity).items()]
            self.levels.append(cuts)
            points = materialize(_descend(points, cuts), "points")
        return points, children

    def assign(self, docs: DataFrame, shard: str = "shard") -> DataFrame:
        """``docs`` with the column ``shard`` (0, 1, ...).  All joins are with tables of a few rows per shard."""
        spark = docs.sparkSession
        row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
        values = F.array(*[F.coalesce(d.cast("double"), F.lit(0.0)) for d in self.dimensions])
        rows = docs.select(row, *self._keys(docs), values.alias("values"))
        rows = rows.withColumn("place", self._place(F.col("values"), F.col("hash"))).withColumn("node", F.lit(1).cast("bigint")).drop("values")
        for cuts in self.levels:
            rows = _descend(rows, cuts)
        stones = spark.createDataFrame([(s[1], s[2], n.first) for n in self.leaves for s in n.stones], "hash bigint, piece bigint, stone int")
        rows = _by_node(self._with_pieces(rows), [(n.id, n.first) for n in self.leaves], "leaf int").join(F.broadcast(stones), ["hash", "piece"], "left")
        return rows.select("row.*", F.coalesce("stone", "leaf", F.lit(0)).alias(shard))


def write_shards(docs: DataFrame, folder: str, shards: int | None = None, target_bytes: int = 1 << 30, dimensions: dict[str, Column] | None = None) -> str:
    """Write ``docs`` into a folder for each shard and return the name of the column that holds the shard.

    Needs ``text``; all columns are kept.  Without ``shards``, there are as many as bring each near
    ``target_bytes`` of text.  A document weighs its UTF-8 bytes plus 1.  ``dimensions`` are numeric columns or
    expressions (default ``text_metadata()``); rows with equal texts stay together if they agree in them.  NULL
    texts count as empty ones, and so do missing values as 0.
    """
    if shards is None:
        total = docs.agg(F.sum(ShardTree.size("text"))).first()[0] or 0
        shards = max(1, round(total / target_bytes))
    (shard,) = unused_names(docs, "shard")
    placed = ShardTree(docs, shards, dimensions or text_metadata()).assign(docs, shard)
    write_table(placed.hint("rebalance", shard), folder, [shard])
    return shard


def read_shards(spark: SparkSession, folder: str, shard: str = "shard") -> DataFrame:
    """All rows of the shards, with ``slot``: the row's place in its shard, counted without gaps from 0."""
    docs = spark.read.parquet(folder)
    slot, path, row, before = unused_names(docs, "slot", "shard_file", "shard_row", "rows_before")
    placed = docs.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(row))
    files = placed.groupBy(shard, path).agg((F.max(row) + 1).alias("rows"))
    # one row per file
    files = files.selectExpr(f"`{path}`", f"coalesce(sum(rows) over (partition by `{shard}` order by `{path}` rows between unbounded preceding and 1 preceding), 0) as `{before}`")
    return placed.join(materialize(files, "shard-files"), path).withColumn(slot, F.col(before) + F.col(row)).drop(path, row, before)
