"""Stock planning: when to reorder, which products matter most, how fast stock turns, and what it was worth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions import as_timestamp, direction, name_groups, spelling_key
from stockroom.functions.sequencing import ranked_running_sum
from stockroom.operators.sales import sales_per_product


def reorder_point(products: DataFrame, ledger: DataFrame, as_of, lead_days: int = 14, recent_days: int = 30) -> DataFrame:
    """Per product, the units expected to go out during the lead time, and whether the balance is below that.

    ``id, quantity, out_last_30_days, reorder_point, reorder``.  The expectation is the average of the
    last ``recent_days``, rounded up.
    """
    recent = ledger.where(F.col("created_at") >= as_timestamp(as_of) - F.expr(f"INTERVAL {int(recent_days)} DAYS"))
    sold = sales_per_product(recent).select(F.col("product_id").alias("id"), "total_sold")
    rows = products.select("id", "quantity").join(sold, "id", "left")
    rows = rows.withColumn("out_last_30_days", F.coalesce("total_sold", F.lit(0)).cast("bigint"))
    needed = F.expr(f"(greatest(out_last_30_days, 0) * {int(lead_days)} + {int(recent_days) - 1}) div {int(recent_days)}")
    return rows.select("id", "quantity", "out_last_30_days", needed.alias("reorder_point"), (F.col("quantity") < needed).alias("reorder"))


def abc_classification(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every product's class by its place in the ranking of sales values: ``id, sales_value, cumulative_value, class``.

    Products are ranked by all-time sales value (ties by id).  Those before which less than 80 % of all value is
    reached are A, those before 95 % B, the others C.  Negative values don't lower the running total.
    """
    sold = sales_per_product(ledger).select(F.col("product_id").alias("id"), "total_sold")
    value = F.coalesce(F.col("total_sold").cast("decimal(20,0)") * F.col("price"), F.lit(0)).cast("decimal(38,2)")
    rows = products.select("id", "price").join(sold, "id", "left").select("id", value.alias("sales_value"))
    counted = F.greatest("sales_value", F.lit(0)).cast("decimal(38,2)")
    ranked = ranked_running_sum(rows, [F.desc("sales_value"), "id"], counted, "cumulative_value", "total")
    before = F.col("cumulative_value") - counted
    grade = F.when(before * 100 < F.col("total") * 80, "A").when(before * 100 < F.col("total") * 95, "B").otherwise("C")
    return ranked.select("id", "sales_value", F.col("cumulative_value").cast("decimal(38,2)"), grade.alias("class"))


def stock_turnover_by_type(products: DataFrame, ledger: DataFrame, since, months: int = 12) -> DataFrame:
    """Per type, the units that went out a month for each unit in stock.

    ``type, product_count, units_out, avg_balance, turnover``; ``since`` starts the ``months`` that are counted.
    ``turnover`` is NULL where the average balance isn't positive.
    """
    sold = sales_per_product(ledger.where(F.col("created_at") >= as_timestamp(since))).select(F.col("product_id").alias("id"), "total_sold")
    grouped = (
        products.select("id", "quantity", spelling_key("type").alias("__key"))
        .join(sold, "id", "left")
        .groupBy("__key")
        .agg(F.count(F.lit(1)).alias("product_count"), F.coalesce(F.sum("total_sold"), F.lit(0)).alias("units_out"), F.avg("quantity").alias("avg_balance"))
    )
    turnover = F.when(F.col("avg_balance") > 0, F.col("units_out") / months / F.col("product_count") / F.col("avg_balance"))
    return name_groups(grouped, products, "type").select("type", "product_count", "units_out", "avg_balance", turnover.alias("turnover"))


def month_end_valuation(products: DataFrame, ledger: DataFrame, year: int = 2025) -> DataFrame:
    """Products, units and value in stock per type at each month end of ``year``, worked back from today's balances.

    ``month, type, product_count, quantity, value``.  A balance at a month end is the stored one without the
    movements since.  A product counts from the month in which it was created.  Everything is priced at the current price.
    """

    def month(c: str):
        """Months since the year's start."""
        return (F.year(c) - year) * 12 + F.month(c) - 1

    d = direction()
    net = F.when(d == "in", F.col("quantity")).when(d == "out", -F.col("quantity"))
    later = ledger.where(F.col("created_at") >= F.make_date(F.lit(year), F.lit(2), F.lit(1)))
    # movements of month t are undone at the ends of all months before it
    undone = later.groupBy("product_id", F.least(F.lit(12), month("created_at")).alias("month")).agg(F.sum(net).alias("net"))
    cat = products.select("id", "price", "quantity", spelling_key("type").alias("__key"), F.greatest(F.lit(0), F.coalesce(month("created_at"), F.lit(0))).alias("first"))
    stored = cat.select("__key", "first", F.lit(11).alias("last"), F.lit(1).alias("n"), F.col("quantity").cast("bigint").alias("units"), "price")
    moved = undone.join(cat.drop("quantity"), undone["product_id"] == cat["id"]).select("__key", "first", (F.col("month") - 1).alias("last"), F.lit(0).alias("n"), (-F.col("net")).alias("units"), "price")
    # a few hundred rows per type, whatever the ledger's size
    parts = stored.unionByName(moved).groupBy("__key", "first", "last").agg(F.sum("n").alias("n"), F.sum("units").alias("units"), F.sum(F.col("units") * F.col("price")).alias("value"))
    spread = parts.where(F.col("first") <= F.col("last")).withColumn("at", F.explode(F.sequence("first", "last")))
    nothing = cat.select("__key").distinct().select("__key", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("at"), F.lit(0).alias("n"), F.lit(0).alias("units"), F.lit(0).alias("value"))
    totals = spread.select("__key", "at", "n", "units", "value").unionByName(nothing).groupBy("__key", "at").agg(
        F.sum("n").alias("product_count"), F.sum("units").cast("bigint").alias("quantity"), F.sum("value").cast("decimal(38,2)").alias("value")
    )
    name = F.format_string(f"{year}-%02d", F.col("at") + 1)
    return name_groups(totals, products, "type").select(name.alias("month"), "type", "product_count", "quantity", "value").orderBy("month", "type")
