"""Which all-or-nothing batches commit, decided in parallel rounds.

Whether a batch commits depends on the balances that earlier batches left.  As long as some of those are open,
a product's balance is only known to lie between two bounds: an open batch may or may not
have moved it.  Batches are cut into chunks in their order, and every round decides all chunks at
once from the bounds at their start: a batch commits if even the lower bounds suffice, and rolls back if
an upper bound falls short.  What was decided narrows the bounds of the next round.  The first chunk
with open batches has exact balances, so each round settles at least that chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.sequencing import running_sum
from stockroom.functions.shipping import ship_by_value
from stockroom.session import new_work_dir
from stockroom.sources.writers import write_table

ROUND_SCHEMA = "batch_id BIGINT, batch_order BIGINT, product_id BIGINT, opening BIGINT, need BIGINT, net BIGINT, chunk BIGINT, committed BOOLEAN"


def _decide(frames):
    """Decide what the bounds allow, from rows sorted by (chunk, batch_order); ``committed`` stays NULL where they don't."""
    chunk, order, rows = None, None, []
    bounds: dict[int, list[int]] = {}

    def close():
        """The verdict on the batch in ``rows``, and its mark on the bounds."""
        verdict = rows[0][7]
        if pd.isna(verdict):
            held = [bounds[r[2]] for r in rows]
            needs = [(b, r[4]) for b, r in zip(held, rows) if not pd.isna(r[4])]
            verdict = False if any(b[1] < need for b, need in needs) else True if all(b[0] >= need for b, need in needs) else None
        if verdict is not False:
            for r in rows:
                bound = bounds[r[2]]
                bound[0] += r[5] if verdict else min(0, r[5])
                bound[1] += r[5] if verdict else max(0, r[5])
        return [(*r[:7], verdict) for r in rows]

    def frame(done):
        out = pd.DataFrame(done, columns=["batch_id", "batch_order", "product_id", "opening", "need", "net", "chunk", "committed"])
        return out.astype({"need": "Int64", "committed": "boolean"})

    for pdf in frames:
        done = []
        columns = ["batch_id", "batch_order", "product_id", "opening", "need", "net", "chunk", "committed", "lowest", "highest"]
        for row in zip(*[pdf[c].astype("object" if c in ("need", "committed") else "int64").tolist() for c in columns]):
            if row[1] != order or row[6] != chunk:
                if rows:
                    done += close()
                rows, order = [], row[1]
                if row[6] != chunk:
                    chunk, bounds = row[6], {}
            bounds.setdefault(row[2], [row[8], row[9]])
            rows.append(row)
        yield frame(done)
    if rows:
        yield frame(close())


def _chunks(rows: DataFrame, chunk_size: int) -> Column:
    """A number for each range of ``batch_order`` that holds about ``chunk_size`` of ``rows``, rising with it."""
    wanted = -(-rows.count() // int(chunk_size))
    if wanted < 2:
        return F.lit(0).cast("bigint")
    shares = [i / wanted for i in range(1, wanted)]
    ends = rows.agg(F.percentile_approx("batch_order", shares, max(10000, 10 * wanted))).first()[0]
    return F.size(F.filter(F.lit(sorted(set(ends))), lambda end: end < F.col("batch_order"))).cast("bigint")


def decide_batches(needs: DataFrame, chunk_size: int = 1 << 18) -> DataFrame:
    """``batch_id, product_id, start_balance, committed`` for every (batch, product).

    ``needs`` holds one row per (batch, product): ``batch_id, batch_order, product_id, opening`` (the stored balance), ``doomed``
    (some request fails whatever the balance), ``need`` (the smallest balance before the batch with which none
    of its withdrawals is refused; NULL without any) and ``net`` (its effect if it commits).  Doomed batches move no
    balance and take no part in the rounds; of the others, a task decides consecutive ones with about ``chunk_size`` rows.
    Every round is written to shared storage.
    """
    work = new_work_dir(needs.sparkSession, "batch-rounds")
    needs = write_table(needs.withColumn("need", F.col("need").cast("bigint")), f"{work}/needs")
    able = needs.where(~F.col("doomed"))
    state = able.select("batch_id", "batch_order", "product_id", "opening", "need", "net", _chunks(able, chunk_size).alias("chunk"), F.lit(None).cast("boolean").alias("committed"))
    state = write_table(state, f"{work}/round-0")
    number, is_open = 0, F.col("committed").isNull()
    while not state.where(is_open).isEmpty():
        number += 1
        lowest = F.when(is_open, F.least(F.lit(0), "net")).when(F.col("committed"), F.col("net")).otherwise(0)
        highest = F.when(is_open, F.greatest(F.lit(0), "net")).when(F.col("committed"), F.col("net")).otherwise(0)
        moved = state.groupBy("product_id", "chunk").agg(F.sum(lowest).alias("lowest"), F.sum(highest).alias("highest"))
        # windows over one row per product and chunk
        before = Window.partitionBy("product_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        moved = moved.select("product_id", "chunk", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("lowest", "highest")])
        unsettled = state.where(is_open).select("chunk").distinct()
        bounded = state.join(unsettled, "chunk", "left_semi").join(moved, ["product_id", "chunk"])
        bounded = bounded.withColumns({c: F.col(c) + F.col("opening") for c in ("lowest", "highest")})
        decided = bounded.repartition("chunk").sortWithinPartitions("chunk", "batch_order", "product_id").mapInPandas(_decide, ROUND_SCHEMA)
        settled = state.join(unsettled, "chunk", "left_anti").select(*decided.columns)
        state = write_table(settled.unionByName(decided), f"{work}/round-{number}")
    committed = state.where("committed").select("batch_id").distinct().withColumn("committed", F.lit(True))
    verdicts = needs.join(committed, "batch_id", "left").withColumn("committed", F.coalesce("committed", F.lit(False)))
    net = F.when(F.col("committed"), F.col("net")).otherwise(0)
    started = running_sum(verdicts, ["product_id"], ["batch_order"], net, F.floor(F.col("batch_order") / F.lit(65536)), "moved", inclusive=False)
    return started.select("batch_id", "product_id", (F.col("opening") + F.col("moved")).alias("start_balance"), "committed")


ship_by_value(__name__)
