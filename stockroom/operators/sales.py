"""Sales analysis: every ``out`` movement counts as a sale, valued at the current price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions import as_timestamp, direction, movements, spelling_key, with_canonical
from stockroom.operators.valuation import CARD_COLUMNS


def sales_per_product(ledger: DataFrame) -> DataFrame:
    """``product_id, total_sold, transaction_count`` over out rows (partial aggregation before the shuffle)."""
    return (
        ledger.where(direction() == "out")
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("total_sold"), F.sum(movements(ledger)).alias("transaction_count"))
    )


def _ranked(rows: DataFrame, order, limit: int) -> DataFrame:
    top = rows.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def dashboard_top_sellers(products: DataFrame, ledger: DataFrame, limit: int = 10) -> DataFrame:
    """Top ``limit`` products by all-time units sold, products that never sold included (0)."""
    sold = sales_per_product(ledger).select(F.col("product_id").alias("__pid"), "total_sold")
    cat = products.select(*CARD_COLUMNS)
    rows = cat.join(sold, cat["id"] == sold["__pid"], "left").select(
        *CARD_COLUMNS, F.coalesce("total_sold", F.lit(0)).cast("bigint").alias("total_sold")
    )
    out = _ranked(rows, [F.col("total_sold").desc(), F.col("id")], limit)
    return out.select(*CARD_COLUMNS, "total_sold", "rank").orderBy("rank")


def top_sellers(products: DataFrame, ledger: DataFrame, limit: int = 20) -> DataFrame:
    """Best sellers by units with sales value and number of sales; products that sold nothing left out."""
    sold = sales_per_product(ledger).where(F.col("total_sold") > 0).withColumnRenamed("product_id", "__pid")
    cat = products.select(*CARD_COLUMNS)
    rows = cat.join(sold, cat["id"] == sold["__pid"], "inner").select(
        "id",
        "name",
        "code",
        "type",
        "brand",
        "price",
        F.col("quantity").alias("current_stock"),
        "image",
        "total_sold",
        (F.col("total_sold").cast("decimal(20,0)") * F.col("price")).cast("decimal(31,2)").alias("total_sales_value"),
        F.col("transaction_count").cast("bigint"),
    )
    out = _ranked(rows, [F.col("total_sold").desc(), F.col("id")], limit)
    return out.select(
        "rank", "id", "name", "code", "type", "brand", "price", "current_stock", "image",
        "total_sold", "total_sales_value", "transaction_count",
    ).orderBy("rank")


def slow_movers(products: DataFrame, ledger: DataFrame, as_of, limit: int = 20) -> DataFrame:
    """Products that sold fewer than 10 units and are more than 30 calendar days old.

    Fewest sold first, then oldest, then id.  Products without a creation date
    never qualify.
    """
    sold = sales_per_product(ledger).select(F.col("product_id").alias("__pid"), "total_sold")
    cat = products.select(*CARD_COLUMNS, "created_at")
    days = F.datediff(F.to_date(as_timestamp(as_of)), F.to_date("created_at")).cast("int")
    rows = (
        cat.join(sold, cat["id"] == sold["__pid"], "left")
        .select(*CARD_COLUMNS, F.coalesce("total_sold", F.lit(0)).cast("bigint").alias("total_sold"), days.alias("days_in_inventory"))
        .where((F.col("total_sold") < 10) & (F.col("days_in_inventory") > 30))
    )
    return rows.orderBy(F.col("total_sold"), F.col("days_in_inventory").desc(), F.col("id")).limit(limit)


def monthly_sales(products: DataFrame, ledger: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Per month since ``as_of`` minus ``months`` months (same time of day): units, value, distinct products.

    The exact distinct count is a two-level aggregate: out rows are first
    reduced per (month, product), which also prepares the value join, and the
    month level then counts those rows.
    """
    start = as_timestamp(as_of) - F.make_ym_interval(F.lit(0), F.lit(int(months)))
    per = (
        ledger.where((F.col("created_at") >= start) & (direction() == "out"))
        .groupBy(F.date_format("created_at", "yyyy-MM").alias("month"), "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("q"))
    )
    prices = products.select(F.col("id").alias("__pid"), "price")
    joined = per.join(prices, per["product_id"] == prices["__pid"], "left")
    return (
        joined.groupBy("month")
        .agg(
            F.sum("q").cast("bigint").alias("total_quantity"),
            F.sum(F.col("q").cast("decimal(20,0)") * F.col("price")).cast("decimal(31,2)").alias("total_value"),
            F.count("product_id").alias("unique_products"),
        )
        .orderBy("month")
    )


def _sales_by_group(products: DataFrame, ledger: DataFrame, keys: list[str], named_brands_only: bool) -> DataFrame:
    sold = sales_per_product(ledger).select(F.col("product_id").alias("__pid"), "total_sold")
    cat = with_canonical(products, cols=("type", "brand"))
    if named_brands_only:
        cat = cat.where(F.col("brand").isNotNull() & (spelling_key("brand") != ""))
    rows = cat.join(sold, cat["id"] == sold["__pid"], "left")
    return rows.groupBy(*[F.col(f"{k}_group").alias(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("product_count"),
        F.coalesce(F.sum("total_sold"), F.lit(0)).cast("bigint").alias("total_sold"),
        F.coalesce(F.sum(F.col("total_sold").cast("decimal(20,0)") * F.col("price")), F.lit(0)).cast("decimal(31,2)").alias("total_value"),
    )


def sales_by_type(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per catalog type: products (sold or not), units and value sold; highest value first."""
    return _sales_by_group(products, ledger, ["type"], False).orderBy(F.col("total_value").desc(), "type")


def brand_sales(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per (type, named brand): products, units and value sold; by type, then value descending."""
    return _sales_by_group(products, ledger, ["type", "brand"], True).orderBy(
        "type", F.col("total_value").desc(), "brand"
    )


def top_brands_share(products: DataFrame, ledger: DataFrame, k: int = 5) -> DataFrame:
    """Per type, the ``k`` brands with the highest sales value and each one's share of those ``k``.

    The share's denominator is the sum over the kept rows of the type, not the
    whole type.  Windows run over the brand-level result, one row per
    (type, brand), never over ledger rows.
    """
    rows = _sales_by_group(products, ledger, ["type", "brand"], True)
    by_type = Window.partitionBy("type")
    ranked = rows.withColumn(
        "rank", F.row_number().over(by_type.orderBy(F.col("total_value").desc(), F.col("brand"))).cast("int")
    ).where(F.col("rank") <= k)
    total = F.sum("total_value").over(by_type).cast("decimal(31,2)")
    with_total = ranked.withColumn("category_total", total)
    pct = F.when(
        F.col("category_total") > 0,
        F.col("total_value").cast("double") / F.col("category_total").cast("double") * F.lit(100.0),
    ).otherwise(F.lit(0.0))
    return with_total.select("type", "rank", "brand", "total_value", "category_total", pct.alias("percentage")).orderBy(
        "type", "rank"
    )


def approx_monthly_unique_products(ledger: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Monthly units sold (exact) with a HyperLogLog++ estimate of distinct products sold.

    The sketch merges across partitions, so the distinct count never needs the
    per-month set of ids in one place.
    """
    return (
        ledger.where((direction() == "out") & F.col("created_at").isNotNull())
        .groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
        .agg(
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.approx_count_distinct("product_id", rsd=relative_error).cast("bigint").alias("unique_products"),
        )
        .orderBy("month")
    )


def approx_quantity_percentiles(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per (type, direction): row count, median, p90 and p99 of movement size.

    Movements are counted per product, direction and size before they meet the catalog, and per type after it.
    A running sum of these counts then gives the exact percentiles: the smallest size that so many movements don't exceed.
    Movements without a quantity count as rows, not as sizes.
    """
    typed = with_canonical(products).select(F.col("id").alias("product_id"), F.col("type_group").alias("type"))
    rows = ledger.select("product_id", direction().alias("transaction_type"), "quantity").where(F.col("transaction_type").isin("in", "out"))
    sizes = rows.groupBy("product_id", "transaction_type", "quantity").agg(F.count(F.lit(1)).alias("n")).join(typed, "product_id")
    sizes = sizes.groupBy("type", "transaction_type", "quantity").agg(F.sum("n").alias("n")).withColumn("sized", F.when(F.col("quantity").isNotNull(), F.col("n")))
    # one row per size that occurs
    group = Window.partitionBy("type", "transaction_type")
    upto = F.sum("sized").over(group.orderBy("quantity").rowsBetween(Window.unboundedPreceding, 0))
    ranked = sizes.select("*", upto.alias("upto"), F.sum("sized").over(group).alias("all_sized"))
    percentiles = [F.min(F.when(F.col("upto") * 100 >= F.col("all_sized") * p, F.col("quantity"))).cast("int").alias(f"p{p}") for p in (50, 90, 99)]
    return ranked.groupBy("type", "transaction_type").agg(F.sum("n").alias("row_count"), *percentiles).orderBy("type", "transaction_type")
