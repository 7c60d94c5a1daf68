"""Mix sources to target weights by replicating every document a Poisson-distributed number of times.

A document of source s is drawn ``Poisson(rate)`` times, where the rate is what
the source's target share needs on average.  The number comes from inverting the
Poisson distribution at a uniform value hashed from the seed and the document's id,
so every rerun and every retried task draws the same copies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.shipping import ship_by_value
from stockroom.llm.common import materialize, unit_hash


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """``(least, steps)``: at u in (0, 1) the distribution's inverse is ``least`` plus the number of steps <= u.

    Only counts within 12 standard deviations carry mass that a double can tell
    from 0, so the list stays short for any rate.
    """
    if rate <= 0:
        return 0, []
    reach = 12 * math.sqrt(rate) + 30
    least = max(0, int(rate - reach))
    counts = np.arange(least, int(rate + reach) + 1)
    mass = np.exp(counts * math.log(rate) - rate - np.array([math.lgamma(k + 1) for k in counts.tolist()]))
    steps = np.cumsum(mass)
    return least, steps[steps < 1 - 2.0**-53].tolist()


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """One row per source: ``mix_source, rate, least, steps``.

    ``weights`` gives each source's share of the mixture (they need not sum to 1;
    sources not named get none); without it all sources count alike.  ``size`` is the
    mixture's length in multiples of the input's.  Documents without a source are a source of their own.
    """
    sizes = docs.groupBy(F.col("source").cast("string").alias("mix_source")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        named = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "mix_source string, weight double")
        weighted = sizes.join(named, sizes["mix_source"].eqNullSafe(named["mix_source"]), "left").select(sizes["mix_source"], "n", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    weighted = materialize(weighted, "source-sizes")
    total = weighted.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    rates = weighted.select("mix_source", (F.col("weight") / F.lit(total["weight"] or 1.0) * F.lit(float(total["n"] or 0) * size) / F.col("n")).alias("rate"))

    def steps(frames):
        for frame in frames:
            found = [poisson_steps(rate) for rate in frame["rate"]]
            yield pd.DataFrame({"mix_source": frame["mix_source"], "rate": frame["rate"], "least": [f[0] for f in found], "steps": [f[1] for f in found]})

    return materialize(rates.mapInPandas(steps, "mix_source string, rate double, least bigint, steps array<double>"), "rates")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 17, copies_at_once: int = 1000) -> DataFrame:
    """``docs`` with every row repeated to meet the sources' target weights, in random order over all partitions.

    Needs ``doc_id`` and ``source``; all columns are returned, plus ``mix_copy`` (1, 2, ...
    for the copies of a row), ``mix_rate`` and ``mix_order`` (rows are sorted by it inside
    each partition), which replace columns of these names.  The number of copies depends on
    ``doc_id`` alone, so rows that repeat one are repeated alike; rows without ``doc_id`` draw by all
    their columns.  A row with more than ``copies_at_once`` copies is first cut into that many
    at a time, which several tasks then write.
    """
    columns = [c for c in docs.columns if c.lower() not in ("mix_copy", "mix_rate", "mix_order")]
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    rates = repetition_rates(docs, weights, size)
    # no column of docs can clash below: they all travel inside ``row``
    drawn = (
        docs.select(row, F.col("source").cast("string").alias("origin"))
        .withColumn("key", F.when(F.col("row.doc_id").isNull(), F.xxhash64("row")).otherwise(F.xxhash64("row.doc_id")))
        .join(rates, F.col("origin").eqNullSafe(F.col("mix_source")))
        .withColumn("copies", F.col("least") + F.size(F.filter("steps", lambda step: step <= unit_hash("key", seed=seed))))
        .where("copies > 0")
        .select("row", "key", "rate", "copies", F.lit(0).cast("bigint").alias("before"))
    )
    most = rates.agg(F.max(F.col("least") + F.size("steps"))).first()[0] or 0
    if most > copies_at_once:
        lots = F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(copies - 1) div {copies_at_once}")))
        cut = drawn.where(F.col("copies") > copies_at_once).withColumn("lot", lots).withColumn("before", F.col("lot") * copies_at_once)
        cut = cut.withColumn("copies", F.least(F.lit(copies_at_once), F.col("copies") - F.col("before"))).repartition("key", "lot").drop("lot")
        drawn = drawn.where(F.col("copies") <= copies_at_once).unionByName(cut)
    copies = drawn.withColumn("copy", F.explode(F.sequence(F.col("before") + 1, F.col("before") + F.col("copies"))))
    order = F.xxhash64(F.lit(seed), "key", "copy")
    mixed = copies.select("row.*", F.col("copy").alias("mix_copy"), F.col("rate").alias("mix_rate"), order.alias("mix_order"))
    return mixed.repartition("mix_order").sortWithinPartitions("mix_order")


ship_by_value(__name__)
