"""Demand forecast: units each product will ship over the next 30 days.

Time is cut into periods of 30 days counted back from ``as_of``, called months
here.  The ledger becomes a dense series per product (months without movement
count as 0, from the product's first movement to the forecast month).  Each (product, month) row gets trailing features from a window over
that product's own months and, as its label, the units out of that month.
A Spark ML regression learns the label from the features on every month
whose outcome is known, then scores the month that starts at ``as_of``.

Everything is distributed: the series is built by a grouped aggregate and a
per-product ``sequence``, features by windows partitioned by product over
monthly rows (at most one row per product and month, so a product with a
third of the ledger still has only a few dozen rows), and the model by
Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions import as_timestamp, direction
from stockroom.session import checkpoint_root

FEATURES = ["out_1m", "out_3m", "out_6m", "out_12m", "in_1m", "in_3m", "sales_1m", "active_months", "month_of_year"]

TARGET = 0
ROWS_IN_A_PART = 500_000  # the model reads its rows some hundred times, each part from one task's memory


def _month_index(ts, as_of) -> F.Column:
    """The 30-day period of a time: ``TARGET`` starts at ``as_of``, -1 ends there."""
    return F.floor(F.timestamp_diff("SECOND", as_timestamp(as_of), ts) / (30 * 86400)).cast("int")


def monthly_features(ledger: DataFrame, as_of) -> DataFrame:
    """One row per (product, month index) up to the one that starts at ``as_of``, with trailing features and the label.

    ``label`` is the month's units out (NULL for the forecast month itself).
    Features only look at months strictly before the row's month.
    """
    d = direction()
    rows = ledger.where(F.col("created_at").isNotNull() & (F.col("created_at") < as_timestamp(as_of)) & d.isin("in", "out"))
    monthly = rows.groupBy("product_id", _month_index(F.date_trunc("SECOND", F.col("created_at")).cast("timestamp_ntz"), as_of).alias("m")).agg(
        F.coalesce(F.sum(F.when(d == "out", F.col("quantity"))), F.lit(0)).cast("double").alias("out_q"),
        F.coalesce(F.sum(F.when(d == "in", F.col("quantity"))), F.lit(0)).cast("double").alias("in_q"),
        F.count(F.when(d == "out", F.lit(1))).cast("double").alias("sales"),
    )
    spans = monthly.groupBy("product_id").agg(F.min("m").alias("first_m"))
    grid = spans.select("product_id", F.explode(F.sequence(F.col("first_m"), F.lit(TARGET))).alias("m"))
    dense = grid.join(monthly, ["product_id", "m"], "left").fillna(0.0, ["out_q", "in_q", "sales"])
    w = Window.partitionBy("product_id").orderBy("m")

    def trailing(col, months):
        return F.coalesce(F.sum(col).over(w.rowsBetween(-months, -1)), F.lit(0.0))

    return dense.select(
        "product_id",
        "m",
        trailing("out_q", 1).alias("out_1m"),
        trailing("out_q", 3).alias("out_3m"),
        trailing("out_q", 6).alias("out_6m"),
        trailing("out_q", 12).alias("out_12m"),
        trailing("in_q", 1).alias("in_1m"),
        trailing("in_q", 3).alias("in_3m"),
        trailing("sales", 1).alias("sales_1m"),
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, -1)).cast("double").alias("active_months"),
        F.month(as_timestamp(as_of) + F.make_dt_interval(F.col("m") * 30)).cast("double").alias("month_of_year"),
        F.when(F.col("m") < TARGET, F.col("out_q")).alias("label"),
    )


def _in_small_parts(rows: DataFrame) -> DataFrame:
    """Stored monthly rows in parts of about ``ROWS_IN_A_PART`` at most; smaller ones stay as they are."""
    largest, total = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    if largest is None or largest <= ROWS_IN_A_PART:
        return rows
    return rows.repartition(-(-total // ROWS_IN_A_PART), "product_id", "m").sortWithinPartitions("product_id", "m")


def fit_demand_model(training: DataFrame, seed: int = 0, max_iter: int = 30):
    """A gradient-boosted tree model of next-month units out, fitted with Spark ML."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=4, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(_in_small_parts(training.where(F.col("active_months") > 0)))


def forecast_product_demand(products: DataFrame, ledger: DataFrame, as_of, seed: int = 0) -> DataFrame:
    """Forecast units out over the 30 days from ``as_of`` for every catalog product.

    ``product_id, forecast_out_30d, out_last_30d, current_quantity,
    suggested_order_qty``; the order covers the forecast minus the stored
    balance, never below 0.  Products without history are forecast 0.
    """
    checkpoint_root(ledger.sparkSession)
    feats = monthly_features(ledger, as_of).checkpoint()
    model = fit_demand_model(feats.where(F.col("label").isNotNull()), seed)
    scored = model.transform(feats.where(F.col("m") == TARGET)).select(
        "product_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast")
    )
    since = as_timestamp(as_of) - F.expr("INTERVAL 30 DAYS")
    recent = (
        ledger.where((direction() == "out") & (F.col("created_at") >= since) & (F.col("created_at") < as_timestamp(as_of)))
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("out_last_30d"))
    )
    cat = products.select(F.col("id").alias("product_id"), F.col("quantity").alias("current_quantity"))
    out = cat.join(scored, "product_id", "left").join(recent, "product_id", "left")
    forecast = F.round(F.coalesce(F.col("forecast"), F.lit(0.0)), 1)
    return out.select(
        "product_id",
        forecast.alias("forecast_out_30d"),
        F.coalesce(F.col("out_last_30d"), F.lit(0)).cast("bigint").alias("out_last_30d"),
        "current_quantity",
        F.greatest(F.ceil(forecast - F.col("current_quantity")), F.lit(0)).cast("bigint").alias("suggested_order_qty"),
    )


def holdout_error(ledger: DataFrame, as_of, holdout_months: int = 2, seed: int = 0) -> DataFrame:
    """Mean absolute error of the model and of a last-month baseline on the last ``holdout_months`` known months.

    The model is fitted only on months before the held-out ones.
    """
    checkpoint_root(ledger.sparkSession)
    feats = monthly_features(ledger, as_of).where(F.col("label").isNotNull() & (F.col("active_months") > 0)).checkpoint()
    cut = TARGET - holdout_months
    model = fit_demand_model(feats.where(F.col("m") < cut), seed)
    scored = model.transform(feats.where(F.col("m") >= cut))
    return scored.agg(
        F.avg(F.abs(F.greatest(F.col("prediction"), F.lit(0.0)) - F.col("label"))).alias("model_mae"),
        F.avg(F.abs(F.col("out_1m") - F.col("label"))).alias("last_month_mae"),
        F.avg(F.abs(F.col("out_3m") / 3.0 - F.col("label"))).alias("three_month_mean_mae"),
        F.count(F.lit(1)).alias("rows"),
    )
