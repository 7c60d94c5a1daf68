"""Catalog listings and stock valuation: reports over the products table alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions import holding_value, name_groups, spelling_key

PRODUCT_COLUMNS = ["id", "name", "code", "type", "brand", "price", "quantity", "image", "created_at", "updated_at"]
CARD_COLUMNS = ["id", "name", "code", "type", "brand", "price", "quantity", "image"]


def list_products(products: DataFrame) -> DataFrame:
    """The whole catalog, newest first (NULL creation dates last), then larger id first."""
    return products.select(*PRODUCT_COLUMNS).orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())


def lookup_products(products: DataFrame, ids: DataFrame | list) -> DataFrame:
    """Catalog rows of the listed ids; repeated ids give one row, unknown ids none.

    ``ids`` is a one-column DataFrame of ids (any name) or a Python list.  Repeats
    are dropped before the join, so that a common id is not shuffled once per mention.
    """
    wanted = ids_frame(products, ids)
    return products.join(wanted.distinct(), products["id"] == wanted["__wanted"], "left_semi").select(*PRODUCT_COLUMNS)


def ids_frame(like: DataFrame, ids) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("bigint").alias("__wanted"))
    spark = like.sparkSession
    return spark.createDataFrame([(int(i),) for i in ids if i is not None], "__wanted BIGINT")


def filter_values(products: DataFrame) -> DataFrame:
    """Distinct types and brands offered as report filters, one spelling per group.

    One scan: both facets are unpivoted into ``(facet, raw)`` rows and grouped
    on the spelling key, keeping the smallest raw spelling.  NULL and blank
    values are left out.
    """
    pairs = products.select(
        F.explode(
            F.array(
                F.struct(F.lit("type").alias("facet"), F.col("type").alias("raw")),
                F.struct(F.lit("brand").alias("facet"), F.col("brand").alias("raw")),
            )
        ).alias("p")
    ).select("p.facet", "p.raw")
    return (
        pairs.where(F.col("raw").isNotNull())
        .select("facet", spelling_key("raw").alias("key"), "raw")
        .distinct()
        .groupBy("facet", "key")
        .agg(F.min("raw").alias("value"))
        .where(F.col("key") != "")
        .select("facet", "value")
        .orderBy("facet", "value")
    )


def canonical_spellings(products: DataFrame) -> DataFrame:
    """Every raw type and brand spelling with the spelling reports group it under.

    ``facet, raw_value, canonical, product_count`` over non-NULL values (the
    empty brand included).  The catalog is reduced to distinct spellings first;
    the window that picks each group's smallest spelling runs on that small
    result only.
    """
    pairs = products.select(
        F.explode(
            F.array(
                F.struct(F.lit("type").alias("facet"), F.col("type").alias("raw")),
                F.struct(F.lit("brand").alias("facet"), F.col("brand").alias("raw")),
            )
        ).alias("p")
    ).select("p.facet", "p.raw")
    counted = pairs.where(F.col("raw").isNotNull()).groupBy("facet", "raw").agg(F.count(F.lit(1)).alias("product_count"))
    group = Window.partitionBy("facet", spelling_key("raw"))
    return counted.select(
        "facet",
        F.col("raw").alias("raw_value"),
        F.min("raw").over(group).alias("canonical"),
        "product_count",
    )


def dashboard_kpis(products: DataFrame, threshold: int = 50) -> DataFrame:
    """One row: total stock value (0 on an empty catalog), product count, low-stock count."""
    return products.agg(
        F.coalesce(F.sum(holding_value()), F.lit(0).cast("decimal(31,2)")).cast("decimal(31,2)").alias("total_stock_value"),
        F.count(F.lit(1)).alias("total_products"),
        F.count(F.when(F.col("quantity") < threshold, F.lit(1))).alias("low_stock_count"),
    )


def _type_aggregates(products: DataFrame, with_value_range: bool, with_quantity_range: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("product_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(holding_value()).cast("decimal(31,2)").alias("total_value"),
        F.avg("price").cast("decimal(14,6)").alias("avg_price"),
    ]
    if with_quantity_range:
        aggs += [F.min("quantity").alias("min_quantity"), F.max("quantity").alias("max_quantity")]
    if with_value_range:
        aggs += [
            F.min(holding_value()).cast("decimal(21,2)").alias("min_value"),
            F.max(holding_value()).cast("decimal(21,2)").alias("max_value"),
        ]
    grouped = name_groups(products.groupBy(spelling_key("type").alias("__key")).agg(*aggs), products, "type")
    columns = ["type"] + [c for c in grouped.columns if c != "type"]
    return grouped.select(*columns).orderBy(F.col("total_value").desc_nulls_last(), F.col("type"))


def stock_summary_by_type(products: DataFrame) -> DataFrame:
    """Per type: product count, units, value, unweighted mean price and quantity range.

    The catalog is aggregated on the spelling key with numeric aggregates
    only; each group's name is joined from the small canonical map.
    """
    return _type_aggregates(products, with_value_range=False, with_quantity_range=True)


def valuation_by_type(products: DataFrame) -> DataFrame:
    """Per type: count, units, value, mean price and the smallest and largest single holding."""
    return _type_aggregates(products, with_value_range=True, with_quantity_range=False)


def inventory_totals(products: DataFrame) -> DataFrame:
    """One row, also on an empty catalog: products, units, value, mean price (sums NULL when empty)."""
    return products.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(holding_value()).cast("decimal(31,2)").alias("total_value"),
        F.avg("price").cast("decimal(14,6)").alias("avg_price"),
    )


def top_value_products(products: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` largest holdings by price x quantity, ties by smaller id, ranked from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps its
    best ``limit`` rows); the rank is numbered on those few rows only.
    """
    top = (
        products.select(*CARD_COLUMNS, holding_value().cast("decimal(21,2)").alias("total_value"))
        .orderBy(F.col("total_value").desc_nulls_last(), F.col("id"))
        .limit(limit)
    )
    rank = F.row_number().over(Window.orderBy(F.col("total_value").desc_nulls_last(), F.col("id")))
    return top.select(rank.cast("int").alias("rank"), *CARD_COLUMNS, "total_value")


def net_change_by_type(products: DataFrame, ledger: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per type: net units and value moved (in minus out) since ``as_of`` minus ``days`` days.

    Ledger rows whose product is missing form one row with type NULL (value
    NULL).  Other directions add nothing, and a sum over nothing is NULL.
    The window's rows are reduced per product before the catalog join.
    """
    from stockroom.functions import as_timestamp, direction, with_canonical

    since = as_timestamp(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    d = direction()
    per = (
        ledger.where(F.col("created_at") >= since)
        .groupBy("product_id")
        .agg(F.sum(F.when(d == "in", F.col("quantity")).when(d == "out", -F.col("quantity"))).cast("bigint").alias("net"))
    )
    typed = with_canonical(products).select(F.col("id").alias("__pid"), "price", F.col("type_group").alias("type"))
    joined = per.join(typed, per["product_id"] == typed["__pid"], "left")
    return (
        joined.groupBy("type")
        .agg(
            F.sum("net").cast("bigint").alias("net_change_quantity"),
            F.sum(F.col("net").cast("decimal(20,0)") * F.col("price")).cast("decimal(31,2)").alias("net_change_value"),
        )
        .orderBy(F.col("type").asc_nulls_first())
    )
