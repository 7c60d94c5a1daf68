"""Balances at chunk starts, without one task reading a whole product.

A refused withdrawal leaves the balance as it is, so the balance after a chunk of
requests is no plain sum.  It is still a function of the balance before it, and
only few of those can occur.  Let ``low`` be the balance if every withdrawal were taken
as far as it goes: the running sum held at 0 from below, which windows compute in parallel.
The true balance is never under it, and above it by less than the largest withdrawal so far.

So each chunk, by itself, works out the closing balance for every opening balance in that
small range.  One pass over these maps, in order, then gives every chunk its true opening balance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.shipping import ship_by_value

WIDEST = 1 << 17  # products with a larger single withdrawal keep one chunk, whose rows are streamed in order
TOGETHER = 64  # steps after which openings that have met are followed as one

PIECE = ["fold_group", "product_id", "chunk"]
MAP_SCHEMA = "fold_group BIGINT, product_id BIGINT, chunk BIGINT, low BIGINT, closings ARRAY<BIGINT>"
OPENING_SCHEMA = "fold_group BIGINT, product_id BIGINT, chunk BIGINT, opening BIGINT"


class ChunkMap:
    """The closing balance for every opening balance from ``low`` to ``low + width``, updated request by request."""

    def __init__(self, low: int, width: int):
        self.low = low
        self.balances = np.arange(low, low + width + 1)  # the balances still told apart
        self.place = np.arange(width + 1)  # where each opening's balance stands among them
        self.steps = 0

    def apply(self, signed: np.ndarray, need: np.ndarray) -> None:
        """Apply requests (withdrawals negative); ``need`` is the balance with which no later one is refused (NaN: any)."""
        i, n = 0, len(signed)
        while i < n:
            if np.isnan(need[i]) or self.balances[0 if len(self.balances) == 1 else self.balances.argmin()] >= need[i]:
                self.balances = self.balances + signed[i:].sum()
                return
            if len(self.balances) == 1:
                self._apply_one(signed[i:].tolist())
                return
            step = int(signed[i])
            if step > 0:
                self.balances += step
            else:
                self.balances[self.balances >= -step] += step
            i += 1
            self.steps += 1
            if self.steps % TOGETHER == 0:
                self.balances, place = np.unique(self.balances, return_inverse=True)
                self.place = place[self.place]

    def _apply_one(self, signed: list[int]) -> None:
        balance = int(self.balances[0])
        for step in signed:
            if step > 0 or balance >= -step:
                balance += step
        self.balances = np.array([balance])

    def closings(self) -> np.ndarray:
        return self.balances[self.place]


def _map_chunks(frames):
    """One map per chunk, from rows sorted by chunk and ``seq``; a chunk may go on in the next frame."""
    key, current = None, None
    for pdf in frames:
        keys = pdf[PIECE].to_numpy(dtype="int64")
        signed = np.where(pdf["is_out"].to_numpy(dtype=bool), -1, 1) * pdf["quantity"].to_numpy(dtype="int64")
        need = pdf["need"].to_numpy(dtype="float64", na_value=np.nan)
        low, width = pdf["low"].to_numpy(dtype="int64"), pdf["width"].to_numpy(dtype="int64")
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(pdf) else []
        done = []
        for start, end in zip(starts, [*starts[1:], len(pdf)]):
            if key != tuple(keys[start]):
                if current is not None:
                    done.append((*key, current.low, current.closings()))
                key, current = tuple(keys[start]), ChunkMap(int(low[start]), int(width[start]))
            current.apply(signed[start:end], need[start:end])
        yield pd.DataFrame(done, columns=[*PIECE, "low", "closings"])
    if current is not None:
        yield pd.DataFrame([(*key, current.low, current.closings())], columns=[*PIECE, "low", "closings"])


def _chain_maps(frames):
    """The true opening balance of every chunk, from one row per chunk sorted by product and chunk."""
    key, balance = None, 0
    for pdf in frames:
        openings = []
        for group, product, opening, low, closings in zip(pdf["fold_group"], pdf["product_id"], pdf["opening"], pdf["low"], pdf["closings"]):
            if key != (group, product):
                key, balance = (group, product), int(opening)
            openings.append(balance)
            if closings is not None:
                balance = int(closings[balance - int(low)])
        yield pdf[PIECE].assign(opening=np.array(openings, dtype="int64"))


def chunk_openings(rows: DataFrame) -> DataFrame:
    """``fold_group, product_id, chunk, opening, piece``: the balance at the start of each chunk of balance-checked requests.

    ``rows`` holds ``fold_group, product_id, chunk, seq, is_out, quantity, opening, before`` (the chunk's sum before
    the row) and ``need``, and is read twice.  Rows that share ``piece`` are to be folded together.
    """
    signed = F.when(F.col("is_out"), -F.col("quantity")).otherwise(F.col("quantity"))
    chunks = rows.groupBy(*PIECE, "opening").agg(
        F.sum(signed).alias("net"), F.min(F.col("before") + signed).alias("lowest"), F.max(F.when(F.col("is_out"), F.col("quantity"))).alias("largest")
    )
    # windows over one row per chunk
    ordered = Window.partitionBy("fold_group", "product_id").orderBy("chunk")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    floor = F.least(F.lit(0), "opening")
    chunks = chunks.withColumn("sum", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
    chunks = chunks.withColumn("fallen", F.min(F.col("sum") + F.col("lowest")).over(earlier))
    chunks = chunks.withColumn("low", F.col("sum") + F.greatest("opening", floor - F.col("fallen")))
    width = F.greatest(F.lit(0), F.coalesce(F.max("largest").over(earlier), F.lit(0)) - 1 - floor)
    chunks = chunks.withColumn("width", F.when(F.col("fallen").isNull(), 0).otherwise(width).cast("bigint"))
    chunks = chunks.withColumn("widest", F.max("width").over(Window.partitionBy("fold_group", "product_id")))
    chunks = chunks.withColumn("last", F.lead("chunk").over(ordered).isNull())
    mapped = chunks.where((F.col("widest") <= WIDEST) & ~F.col("last")).select(*PIECE, "low", "width")
    maps = (
        rows.select(*PIECE, "seq", "is_out", "quantity", "need")
        .join(mapped, PIECE)
        .repartition(*PIECE)
        .sortWithinPartitions(*PIECE, "seq")
        .mapInPandas(_map_chunks, MAP_SCHEMA)
    )
    chained = chunks.where(F.col("widest") <= WIDEST).select(*PIECE, "opening").join(maps, PIECE, "left")
    chained = chained.repartition("fold_group", "product_id").sortWithinPartitions(*PIECE).mapInPandas(_chain_maps, OPENING_SCHEMA)
    whole = chunks.where(F.col("widest") > WIDEST).select(*PIECE, "opening", F.lit(-1).cast("bigint").alias("piece"))
    return chained.withColumn("piece", F.col("chunk")).unionByName(whole)


ship_by_value(__name__)
