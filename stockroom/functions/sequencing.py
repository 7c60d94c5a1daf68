"""Order-dependent helpers that stay parallel under skew.

``running_sum``
    An exact running sum per key that never puts a whole key in one window
    partition: rows are cut into (key, chunk) pieces, chunk totals are summed
    in order (a small table), and each piece adds its offset in a window
    partitioned by (key, chunk).

``index_rows``
    Consecutive 0-based positions in a sort order without a global window:
    the sorted frame is numbered inside each partition and shifted by the row
    counts of the partitions before it (one tiny aggregate).

``ranked_running_sum``
    An exact running sum over all rows in one order, in the same way.

``first_come_first_served``
    Resolves unique-key clashes in request order: a row is accepted when no
    accepted row with a smaller sequence number shares any of its keys.
    Decided in rounds of per-key minimums (equi-joins against one row per
    key), so no pairs within a key are ever emitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[str],
    value: Column,
    chunk: Column,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the same ``partition_by`` key up to this row.

    ``chunk`` must be non-decreasing in the ``order_by`` order within a key
    (a time bucket or ``floor(seq / n)``).  With ``inclusive=False`` the row's
    own value is left out.  The rows are dealt out by key and chunk first:
    rows that arrive partitioned by key alone would otherwise stay so, with a
    hot key in one task.
    """
    rows = df.withColumn("__chunk", chunk).withColumn("__v", value.cast("bigint")).repartition(*partition_by, "__chunk")
    totals = rows.groupBy(*partition_by, "__chunk").agg(F.sum("__v").alias("__chunk_total"))
    before = Window.partitionBy(*partition_by).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition_by, "__chunk", F.coalesce(F.sum("__chunk_total").over(before), F.lit(0)).alias("__offset")
    )
    upper = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*partition_by, "__chunk").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, upper)
    return (
        rows.join(offsets, [*partition_by, "__chunk"], "inner")
        .withColumn(name, (F.col("__offset") + F.coalesce(F.sum("__v").over(within), F.lit(0))).cast("bigint"))
        .drop("__chunk", "__v", "__offset")
    )


def index_rows(df: DataFrame, order_by: list, name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based position of each row in the ``order_by`` order (keys must be unique).

    The sorted, numbered frame is checkpointed to the shared checkpoint folder
    so that both uses below see the same partitioning and numbering.
    """
    from stockroom.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order_by)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__part", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    # one row per partition of the sorted frame: a size bound known before the join
    return (
        ordered.join(F.broadcast(starts), "__part")
        .withColumn(name, (F.col("__start") + F.col("__mid") - F.col("__first")).cast("bigint"))
        .drop("__part", "__mid", "__first", "__start")
    )


def ranked_running_sum(df: DataFrame, order_by: list, value: Column, name: str, total: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this row and all before it in the ``order_by`` order, and ``total``, that over all rows.

    Keys must be unique.  As in ``index_rows``, each partition of the sorted frame is summed by itself and
    then raised by the sums of the partitions before it.
    """
    from stockroom.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ordered = df.withColumn("__v", value).orderBy(*order_by).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    sums = ordered.groupBy("__part").agg(F.sum("__v").alias("__sum"))
    # one row per partition of the sorted frame
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("__part", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start"), F.sum("__sum").over(Window.partitionBy()).alias(total))
    inside = Window.partitionBy("__part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    return ordered.join(F.broadcast(starts), "__part").withColumn(name, F.col("__start") + F.sum("__v").over(inside)).drop("__v", "__part", "__start")


def first_come_first_served(df: DataFrame, seq: str, keys: list[Column]) -> DataFrame:
    """Add boolean ``accepted`` and ``blocked_by`` (index of the first key that clashed, else NULL).

    A row is accepted when no accepted row with a smaller ``seq`` shares a
    non-NULL value of any key.  Each round rejects every undecided row that an
    accepted row with a smaller ``seq`` blocks, and accepts every other
    undecided row that is the smallest undecided ``seq`` for all its keys.
    The smallest undecided row is always decided, so the loop ends; clashes in
    real feeds settle in two or three rounds.  Every round's state is
    checkpointed to the shared folder, which keeps the lineage short.
    """
    from stockroom.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    key_names = [f"__k{i}" for i in range(len(keys))]
    state = (
        df.select("*", *[k.alias(n) for k, n in zip(keys, key_names)])
        .withColumn("__state", F.lit(None).cast("boolean"))
        .withColumn("__blocked", F.lit(None).cast("int"))
        .checkpoint(eager=True)
    )
    columns = state.columns
    while True:
        accepted = state.where(F.col("__state"))
        undecided = state.where(F.col("__state").isNull())
        cur = state
        for i, k in enumerate(key_names):
            acc_min = accepted.where(F.col(k).isNotNull()).groupBy(k).agg(F.min(seq).alias(f"__acc{i}"))
            und_min = undecided.where(F.col(k).isNotNull()).groupBy(k).agg(F.min(seq).alias(f"__und{i}"))
            cur = cur.join(acc_min, k, "left").join(und_min, k, "left")
        blocked = F.lit(None).cast("int")
        for i in reversed(range(len(key_names))):
            blocked = F.when(F.coalesce(F.col(f"__acc{i}") < F.col(seq), F.lit(False)), F.lit(i)).otherwise(blocked)
        first = F.lit(True)
        for i, k in enumerate(key_names):
            first = first & (F.col(k).isNull() | (F.col(f"__und{i}") == F.col(seq)))
        undecided_row = F.col("__state").isNull()
        cur = cur.select(
            *[c for c in columns if c not in ("__state", "__blocked")],
            F.when(undecided_row, blocked).otherwise(F.col("__blocked")).alias("__blocked"),
            F.when(~undecided_row, F.col("__state"))
            .when(blocked.isNotNull(), F.lit(False))
            .when(first, F.lit(True))
            .alias("__state"),
        ).checkpoint(eager=True)
        state = cur.select(*columns)
        if state.where(F.col("__state").isNull()).limit(1).count() == 0:
            break
    return state.select(
        *[c for c in columns if c not in ("__state", "__blocked", *key_names)],
        F.coalesce(F.col("__state"), F.lit(False)).alias("accepted"),
        F.col("__blocked").alias("blocked_by"),
    )
