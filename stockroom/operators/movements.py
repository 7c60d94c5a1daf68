"""Ledger queries: history pages, movement reports, trends and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions import ReportFilter, as_timestamp, direction, movements, with_canonical

LEDGER_COLUMNS = ["id", "product_id", "transaction_type", "quantity", "reference_number", "notes", "created_by", "created_at"]


def _newest_first():
    """Newest first: created_at descending with NULL last, then larger id first."""
    return [F.col("created_at").desc_nulls_last(), F.col("id").desc()]


def list_transactions(products: DataFrame, ledger: DataFrame, product_id=None, direction_filter=None, limit: int | None = 100) -> DataFrame:
    """The newest ledger rows that have a product, with its name, code, brand and price.

    Optional filters on one product and one direction; ``limit=None`` returns all.
    The ledger is first semi-joined with the catalog's ids (rows without a
    product are left out), cut to the newest ``limit`` rows by a distributed
    top-k, and only those rows fetch their product details.
    """
    rows = ledger.select(*LEDGER_COLUMNS)
    if product_id is not None:
        rows = rows.where(F.col("product_id") == F.lit(product_id))
    if direction_filter is not None:
        rows = rows.where(direction() == F.lit(direction_filter))
    ids = products.select(F.col("id").alias("__pid"))
    rows = rows.join(ids, rows["product_id"] == ids["__pid"], "left_semi").orderBy(*_newest_first())
    if limit is not None:
        rows = rows.limit(limit)
    details = products.select(
        F.col("id").alias("__pid"),
        F.col("name").alias("product_name"),
        F.col("code").alias("product_code"),
        F.col("brand").alias("product_brand"),
        F.col("price").alias("product_price"),
    )
    return (
        rows.join(details, rows["product_id"] == details["__pid"], "inner")
        .drop("__pid")
        .orderBy(*_newest_first())
    )


def search_history(page: DataFrame, direction_filter=None, brand=None, term=None) -> DataFrame:
    """Filter a loaded history page by direction, exact brand and a free-text term.

    The term is a case-insensitive literal substring (``%`` and ``_`` are
    ordinary characters) of product name, product code, reference or notes.
    """
    rows = page
    if direction_filter is not None:
        rows = rows.where(direction() == F.lit(direction_filter))
    if brand is not None:
        rows = rows.where(F.col("product_brand") == F.lit(brand))
    if term is not None:
        t = F.lit(term.lower())
        hit = None
        for c in ("product_name", "product_code", "reference_number", "notes"):
            h = F.coalesce(F.lower(F.col(c)).contains(t), F.lit(False))
            hit = h if hit is None else hit | h
        rows = rows.where(hit)
    return rows.orderBy(*_newest_first())


def history_totals(rows: DataFrame) -> DataFrame:
    """Row count and units in and out over history rows; zeros when there are none."""
    d = direction()
    return rows.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum(F.when(d == "in", F.col("quantity"))), F.lit(0)).cast("bigint").alias("total_stock_in"),
        F.coalesce(F.sum(F.when(d == "out", F.col("quantity"))), F.lit(0)).cast("bigint").alias("total_stock_out"),
    )


def product_stock_summary(products: DataFrame, ledger: DataFrame, ids=None) -> DataFrame:
    """Per product: stored balance with all-time units in and out and the movement count."""
    from stockroom.functions import ledger_flows
    from stockroom.operators.valuation import lookup_products

    cat = products if ids is None else lookup_products(products, ids)
    cat = cat.select("id", "name", "code", "brand", "quantity")
    if ids is not None:
        ledger = ledger.join(cat.select(F.col("id").alias("__wanted")), F.col("product_id") == F.col("__wanted"), "left_semi")
    flows = ledger_flows(ledger).select("product_id", "total_in", "total_out", "ledger_rows")
    return cat.join(flows, cat["id"] == flows["product_id"], "left").select(
        "id",
        "name",
        "code",
        "brand",
        F.col("quantity").alias("current_quantity"),
        F.coalesce("total_in", F.lit(0)).cast("bigint").alias("total_stock_in"),
        F.coalesce("total_out", F.lit(0)).cast("bigint").alias("total_stock_out"),
        F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("total_transactions"),
    )


def recent_movements(products: DataFrame, ledger: DataFrame, limit: int = 10) -> DataFrame:
    """The newest ``limit`` ledger rows of any kind, with product details when the product exists.

    Top-k runs on the ledger alone, so only ``limit`` rows meet the catalog.
    """
    top = ledger.select(*LEDGER_COLUMNS).orderBy(*_newest_first()).limit(limit)
    details = products.select(
        F.col("id").alias("__pid"),
        F.col("name").alias("product_name"),
        F.col("code").alias("product_code"),
        F.col("type").alias("product_type"),
        F.col("brand").alias("product_brand"),
        F.col("price").alias("product_price"),
        F.col("image").alias("product_image"),
    )
    return top.join(details, top["product_id"] == details["__pid"], "left").drop("__pid").orderBy(*_newest_first())


def _filtered(products: DataFrame, ledger: DataFrame, f: ReportFilter | None):
    """Ledger rows passing the date bounds, and the catalog rows passing type and brand."""
    f = f or ReportFilter()
    return f.apply_to_ledger(ledger), f.apply_to_products(products), f.needs_product


def movement_detail(products: DataFrame, ledger: DataFrame, f: ReportFilter | None = None) -> DataFrame:
    """Every ledger row matching the filter with product details and value, newest first."""
    rows, cat, inner = _filtered(products, ledger, f)
    details = cat.select(
        F.col("id").alias("__pid"),
        F.col("name").alias("product_name"),
        F.col("code").alias("product_code"),
        F.col("type").alias("product_type"),
        F.col("brand").alias("product_brand"),
        F.col("price").alias("product_price"),
    )
    joined = rows.join(details, rows["product_id"] == details["__pid"], "inner" if inner else "left")
    newest_first = joined.select(
        "id",
        "transaction_type",
        "quantity",
        "reference_number",
        "notes",
        "created_at",
        "created_by",
        "product_name",
        "product_code",
        "product_type",
        "product_brand",
        "product_price",
    ).orderBy(*_newest_first())
    return newest_first.withColumn("transaction_value", (F.col("quantity") * F.col("product_price")).cast("decimal(21,2)"))


def _per_product_direction(rows: DataFrame) -> DataFrame:
    """Ledger rows of direction in/out reduced to one row per (product, direction)."""
    count = F.sum if "movements" in rows.columns else F.count
    return (
        rows.select("product_id", direction().alias("transaction_type"), "quantity", movements(rows).alias("n"))
        .where(F.col("transaction_type").isin("in", "out"))
        .groupBy("product_id", "transaction_type")
        .agg(count("n").alias("n"), F.sum("quantity").cast("bigint").alias("q"))
    )


def movement_summary(products: DataFrame, ledger: DataFrame, f: ReportFilter | None = None) -> DataFrame:
    """Per direction: row count, units and value (at current price) of the filtered ledger.

    The ledger is reduced per (product, direction) before it meets the
    catalog: value = sum(units) x price is exact because the price is the
    product's current one.
    """
    rows, cat, inner = _filtered(products, ledger, f)
    agg = _per_product_direction(rows)
    prices = cat.select(F.col("id").alias("__pid"), "price")
    joined = agg.join(prices, agg["product_id"] == prices["__pid"], "inner" if inner else "left")
    return (
        joined.groupBy("transaction_type")
        .agg(
            F.sum("n").cast("bigint").alias("transaction_count"),
            F.sum("q").cast("bigint").alias("total_quantity"),
            F.sum(F.col("q").cast("decimal(20,0)") * F.col("price")).cast("decimal(31,2)").alias("total_value"),
        )
        .orderBy("transaction_type")
    )


def movement_by_type(products: DataFrame, ledger: DataFrame, f: ReportFilter | None = None) -> DataFrame:
    """Per (product type, direction): count, units and value; rows without a product have type NULL."""
    rows, cat, inner = _filtered(products, ledger, f)
    agg = _per_product_direction(rows)
    typed = with_canonical(products).select(F.col("id").alias("__pid"), "price", F.col("type_group").alias("type"))
    if inner:
        typed = typed.join(cat.select(F.col("id").alias("__pid")), "__pid", "left_semi")
    joined = agg.join(typed, agg["product_id"] == typed["__pid"], "inner" if inner else "left")
    return (
        joined.groupBy("type", "transaction_type")
        .agg(
            F.sum("n").cast("bigint").alias("transaction_count"),
            F.sum("q").cast("bigint").alias("total_quantity"),
            F.sum(F.col("q").cast("decimal(20,0)") * F.col("price")).cast("decimal(31,2)").alias("total_value"),
        )
        .orderBy(F.col("type").asc_nulls_first(), "transaction_type")
    )


def _filtered_directed(products: DataFrame, ledger: DataFrame, f: ReportFilter | None) -> DataFrame:
    """Filtered in/out ledger rows with ``date`` and normalised ``transaction_type``.

    Without a type or brand filter no product is needed, so the catalog is not
    read at all; with one, the ledger is semi-joined with the matching ids.
    """
    rows, cat, inner = _filtered(products, ledger, f)
    if inner:
        ids = cat.select(F.col("id").alias("__pid"))
        rows = rows.join(ids, rows["product_id"] == ids["__pid"], "left_semi")
    return rows.select(
        F.to_date("created_at").alias("date"), direction().alias("transaction_type"), "quantity"
    ).where(F.col("transaction_type").isin("in", "out"))


def daily_trend(products: DataFrame, ledger: DataFrame, f: ReportFilter | None = None) -> DataFrame:
    """Units per calendar day and direction, oldest first (NULL date first); no calendar fill."""
    rows = _filtered_directed(products, ledger, f)
    return (
        rows.groupBy("date", "transaction_type")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
        .orderBy(F.col("date").asc_nulls_first(), "transaction_type")
    )


def daily_in_out(products: DataFrame, ledger: DataFrame, f: ReportFilter | None = None) -> DataFrame:
    """The daily trend pivoted to ``date, stock_in, stock_out`` with zeros for a missing direction."""
    rows = _filtered_directed(products, ledger, f)
    return (
        rows.groupBy("date")
        .agg(
            F.coalesce(F.sum(F.when(F.col("transaction_type") == "in", F.col("quantity"))), F.lit(0)).cast("bigint").alias("stock_in"),
            F.coalesce(F.sum(F.when(F.col("transaction_type") == "out", F.col("quantity"))), F.lit(0)).cast("bigint").alias("stock_out"),
        )
        .orderBy(F.col("date").asc_nulls_first())
    )


def monthly_in_out(ledger: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Units in and out per month since midnight of ``as_of``'s date minus ``months`` months.

    One scan and one grouped aggregate; the lower bound is a constant, so the
    scan skips older row groups.  There is no upper bound.
    """
    start = F.to_timestamp_ntz(F.add_months(F.to_date(as_timestamp(as_of)), -int(months)).cast("string"))
    rows = ledger.where(F.col("created_at") >= start).select(
        F.date_format("created_at", "yyyy-MM").alias("month"), direction().alias("d"), "quantity"
    )
    return (
        rows.where(F.col("d").isin("in", "out"))
        .groupBy("month")
        .agg(
            F.coalesce(F.sum(F.when(F.col("d") == "in", F.col("quantity"))), F.lit(0)).cast("bigint").alias("stock_in"),
            F.coalesce(F.sum(F.when(F.col("d") == "out", F.col("quantity"))), F.lit(0)).cast("bigint").alias("stock_out"),
        )
        .orderBy("month")
    )


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """Per normalised direction (invalid ones included): count, units, mean (4 decimals), first and last time."""
    return (
        ledger.groupBy(direction().alias("transaction_type"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.avg(F.col("quantity").cast("decimal(10,0)")).cast("decimal(14,4)").alias("avg_quantity"),
            F.min("created_at").alias("earliest_date"),
            F.max("created_at").alias("latest_date"),
        )
        .orderBy("transaction_type")
    )


def sample_transactions(products: DataFrame, ledger: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """A uniform sample of ``n`` ledger rows whose product exists, repeatable for a seed.

    Each eligible row gets a seeded 64-bit hash of its id; the ``n`` smallest
    hashes are a uniformly drawn set.  This is a distributed top-k: no task
    holds more than ``n`` candidate rows, and only the drawn rows meet the
    product details.
    """
    details = products.select(
        F.col("id").alias("__pid"),
        F.col("name").alias("product_name"),
        F.col("code").alias("product_code"),
        F.col("price").alias("product_price"),
    )
    known = products.select(F.col("id").alias("__known"))
    eligible = ledger.join(known, ledger["product_id"] == known["__known"], "left_semi")
    drawn = eligible.withColumn("__draw", F.xxhash64(F.lit(int(seed)), F.col("id"))).orderBy("__draw", "id").limit(int(n))
    return (
        drawn.join(details, drawn["product_id"] == details["__pid"])
        .orderBy("__draw", "id")
        .select(
            "id",
            "created_at",
            "product_name",
            "product_code",
            "product_price",
            "transaction_type",
            "quantity",
            "reference_number",
            "notes",
        )
    )


def stock_position_history(ledger: DataFrame, chunk: str = "yyyy-MM-dd HH") -> DataFrame:
    """For each in/out ledger row with a time: the product's running net units up to and including it.

    Order is ``created_at`` then ``id`` within a product.  A plain running
    window would put all of one product's rows in one task, and a single fast
    mover can hold a third of the ledger.  The running sum is therefore split
    exactly in two levels:

    1. rows are cut into chunks of (product, time bucket), the bucket being
       ``created_at`` formatted with the ``chunk`` pattern (hours by default,
       whose text order is time order); each chunk's
       net is a grouped aggregate;
    2. a running sum over the (small) table of chunk totals gives each chunk's
       offset;
    3. a running window partitioned by (product, bucket) adds the offset.

    The join and the final window share the (product_id, bucket) partitioning,
    so the rows are shuffled once after the aggregate.
    """
    d = direction()
    signed = F.when(d == "in", F.col("quantity")).otherwise(-F.col("quantity")).cast("bigint")
    rows = (
        ledger.where(F.col("created_at").isNotNull() & d.isin("in", "out"))
        .select("id", "product_id", "created_at", d.alias("direction"), "quantity", signed.alias("signed"))
        .withColumn("bucket", F.date_format("created_at", chunk))
    )
    totals = rows.groupBy("product_id", "bucket").agg(F.sum("signed").alias("chunk_net"))
    before = Window.partitionBy("product_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "product_id", "bucket", F.coalesce(F.sum("chunk_net").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("product_id", "bucket").orderBy("created_at", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.join(offsets, ["product_id", "bucket"], "inner")
        .select(
            "id",
            "product_id",
            "created_at",
            "direction",
            "quantity",
            (F.col("offset") + F.sum("signed").over(within)).cast("bigint").alias("running_net"),
        )
    )


def ledger_reconciliation(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored balance against the net of the ledger, per id found in either table.

    The stored balance is authoritative and nothing is corrected; ids found
    only in the ledger point at products missing from the catalog.
    """
    from stockroom.functions import ledger_flows

    flows = ledger_flows(ledger).select("product_id", "ledger_rows", "net")
    cat = products.select(F.col("id").alias("__pid"), "quantity")
    joined = cat.join(flows, cat["__pid"] == flows["product_id"], "full_outer")
    ledger_net = F.coalesce(F.col("net"), F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce(F.col("__pid"), F.col("product_id")).alias("product_id"),
        F.col("__pid").isNotNull().alias("in_catalog"),
        F.col("quantity").alias("stored_quantity"),
        F.coalesce(F.col("ledger_rows"), F.lit(0)).cast("bigint").alias("ledger_rows"),
        ledger_net.alias("ledger_net"),
        (F.col("quantity").cast("bigint") - ledger_net).alias("difference"),
    )


def author_activity(ledger: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Who posts what: movements per author since ``as_of`` minus ``days`` days.

    Authors are free text, grouped by their lower-cased, trimmed spelling (NULL
    forms its own group).  ``author, movements, units_in, units_out,
    other_movements, products`` (distinct products touched); most movements
    first.  The distinct count is exact: rows are first reduced per
    (author, product), so no author's products are collected in one place.
    """
    since = as_timestamp(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    d = direction()
    per = (
        ledger.where(F.col("created_at") >= since)
        .groupBy(F.lower(F.trim(F.col("created_by"))).alias("author"), "product_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(d == "in", F.col("quantity"))).alias("q_in"),
            F.sum(F.when(d == "out", F.col("quantity"))).alias("q_out"),
            F.count(F.when(~d.isin("in", "out"), F.lit(1))).alias("n_other"),
        )
    )
    return (
        per.groupBy("author")
        .agg(
            F.sum("n").cast("bigint").alias("movements"),
            F.coalesce(F.sum("q_in"), F.lit(0)).cast("bigint").alias("units_in"),
            F.coalesce(F.sum("q_out"), F.lit(0)).cast("bigint").alias("units_out"),
            F.sum("n_other").cast("bigint").alias("other_movements"),
            F.count("product_id").alias("products"),
        )
        .orderBy(F.col("movements").desc(), F.col("author").asc_nulls_first())
    )
