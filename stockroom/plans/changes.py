"""Change jobs over the catalog and ledger: each writes new tables into an output folder.

A job reads the tables under ``location``, computes its outcomes, writes the
outcomes and every changed table under ``output`` (a new folder under the
session's ``spark.checkpoint.dir`` when not given) and returns the outcomes
as read back from storage.  ``output`` is then a location like the one the job
read: the next job or report can run on it.  Jobs that append to the ledger
write only the new rows, and the output's snapshot names the old parts too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import as_timestamp, direction
from stockroom.functions.sequencing import index_rows
from stockroom.operators import posting
from stockroom.operators.catalog_changes import assign_product_codes as assign_codes
from stockroom.operators.catalog_changes import import_products as insert_products
from stockroom.operators.catalog_changes import product_requests
from stockroom.operators import quality
from stockroom.plans.reports import DEFAULT_AS_OF, low_stock_report
from stockroom.session import new_work_dir
from stockroom.sources.payloads import MOVEMENT_KINDS, read_movement_payloads, read_product_texts
from stockroom.sources.tables import DAY_TOTALS, as_totals, read_movements, read_table, sum_days, write_snapshot
from stockroom.sources.writers import with_month, write_catalog, write_ledger, write_table


# what a list of deleted ledger rows holds: enough to find them and to take them off the daily totals
DELETED = ["id", "product_id", "transaction_type", "created_at", "quantity"]


def _out(spark: SparkSession, output: str | None, label: str) -> str:
    return output.rstrip("/") if output else new_work_dir(spark, label)


def post_stock_movements(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Apply the movement-request feed request by request, refusing overdrafts.

    Writes ``outcomes``, the catalog with closing balances (``products``) and the
    accepted movements appended to the ledger (``stock_transactions``).
    """
    out = _out(spark, output, "post-stock-movements")
    products = read_table(spark, location, "products")
    ledger = read_table(spark, location, "stock_transactions")
    requests = posting.dedupe_requests(read_table(spark, location, "movement_requests"))
    outcomes = write_table(posting.post_movements(products, requests), f"{out}/outcomes")
    accepted = outcomes.where(F.col("status") == "accepted")
    write_catalog(posting.closing_balances(products, accepted, as_of), f"{out}/products")
    accepted_requests = requests.join(accepted.select("seq"), "seq", "left_semi")
    write_ledger(posting.new_ledger_rows(accepted_requests, posting.next_id(ledger), as_of), f"{out}/stock_transactions")
    write_snapshot(spark, location, out, changed=["products"], appended=["stock_transactions"])
    return outcomes.orderBy("seq")


def apply_bulk_batches(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Apply each request batch all-or-nothing, in order; only committed batches change the tables.

    Writes ``outcomes`` (every row, with the batch verdict), ``errors`` (the
    failed rows of rolled-back batches), the new catalog and the appended ledger rows.
    """
    out = _out(spark, output, "apply-bulk-batches")
    products = read_table(spark, location, "products")
    ledger = read_table(spark, location, "stock_transactions")
    requests = posting.dedupe_requests(read_table(spark, location, "movement_requests"))
    outcomes = write_table(posting.apply_batches(products, requests), f"{out}/outcomes")
    write_table(outcomes.where(~F.col("committed") & (F.col("status") != "accepted")), f"{out}/errors")
    accepted = outcomes.where(F.col("committed") & (F.col("status") == "accepted"))
    ordered = accepted.withColumn("__order", F.struct("batch_order", "seq"))
    write_catalog(posting.closing_balances(products, ordered, as_of, order="__order"), f"{out}/products")
    accepted_requests = requests.join(accepted.select("seq"), "seq", "left_semi")
    write_ledger(posting.new_ledger_rows(accepted_requests, posting.next_id(ledger), as_of), f"{out}/stock_transactions")
    write_snapshot(spark, location, out, changed=["products"], appended=["stock_transactions"])
    return outcomes.drop("batch_order").orderBy("seq")


def reverse_transactions(spark: SparkSession, location: str, ids: DataFrame | None = None, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Reverse listed ledger rows (``position, id``); by default every double posting the ledger holds.

    Writes ``outcomes``, ``balances`` (affected products), the adjusted catalog
    and the reversed rows, which readers leave out of the ledger from then on.
    """
    out = _out(spark, output, "reverse-transactions")
    products = read_table(spark, location, "products")
    ledger = read_table(spark, location, "stock_transactions")
    if ids is None:
        ids = index_rows(quality.find_double_postings(ledger).select("id"), ["id"])
    outcomes, balances, _ = posting.reverse_transactions(products, ledger, ids)
    outcomes = write_table(outcomes, f"{out}/outcomes")
    balances = write_table(balances, f"{out}/balances")
    write_catalog(posting.apply_balances(products, balances, as_of), f"{out}/products")
    reversed_rows = outcomes.where(F.col("status") == "reversed").withColumnRenamed("direction", "transaction_type")
    write_table(reversed_rows.select(DELETED), f"{out}/stock_transactions_deleted")
    write_snapshot(spark, location, out, changed=["products"], deleted=["stock_transactions"])
    return outcomes.drop("created_at").orderBy("position")


def delete_products(spark: SparkSession, location: str, ids: DataFrame | None = None, output: str | None = None) -> DataFrame:
    """Delete listed products and their ledger rows; of the latter only the deleted ones are written.

    By default the ids are the catalog's unsellable products (price 0 or
    below) together with the ids the ledger references but the catalog lacks.
    """
    out = _out(spark, output, "delete-products")
    products = read_table(spark, location, "products")
    ledger = read_table(spark, location, "stock_transactions")
    if ids is None:
        unsellable = products.where(F.col("price") <= 0).select("id")
        orphans = ledger.select(F.col("product_id").alias("id")).join(products.select("id"), "id", "left_anti")
        ids = unsellable.unionByName(orphans).distinct()
    outcomes, _, _ = posting.delete_products(products, ledger, ids)
    outcomes = write_table(outcomes, f"{out}/outcomes")
    gone = outcomes.where(F.col("status") == "deleted").select(F.col("id").alias("__gone"))
    write_catalog(products.join(gone, products["id"] == gone["__gone"], "left_anti"), f"{out}/products")
    write_table(ledger.join(gone, ledger["product_id"] == gone["__gone"], "left_semi").select(DELETED), f"{out}/stock_transactions_deleted")
    write_snapshot(spark, location, out, changed=["products"], deleted=["stock_transactions"])
    return outcomes.orderBy("id")


def compact_ledger(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write the ledger's parts and delete lists as one table again, with its daily totals; returns the rows of each month.

    Every posting adds a part and every reversal a delete list.  Reports read them all, so merge them from time to time.
    """
    out = _out(spark, output, "compact-ledger")
    written = write_ledger(read_table(spark, location, "stock_transactions"), f"{out}/stock_transactions")
    _write_day_totals(written, out)
    write_snapshot(spark, location, out, changed=["stock_transactions"], totalled=True)
    return written.groupBy("month").agg(F.count(F.lit(1)).alias("movements")).orderBy("month")


def _write_day_totals(rows: DataFrame, out: str) -> DataFrame:
    days = with_month(sum_days(as_totals(rows)))
    return write_table(days.hint("rebalance", "month"), f"{out}/{DAY_TOTALS}", ["month"])


def total_ledger_days(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Units and movements per product, direction and day, for reports to read in place of the ledger.

    ``product_id, transaction_type, day, quantity, movements``.  Reports on ``output``, and on what later jobs make of it, read these totals and
    only the ledger rows that were added or deleted since.  Run again, the job adds those to the totals it finds.
    """
    out = _out(spark, output, "total-ledger-days")
    days = _write_day_totals(read_movements(spark, location), out)
    write_snapshot(spark, location, out, totalled=True)
    return days.select("product_id", "transaction_type", F.to_date("created_at").alias("day"), "quantity", "movements")


def post_and_reorder(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Post the waiting movement requests, then list what to reorder from the written catalog and ledger."""
    out = _out(spark, output, "post-and-reorder")
    post_stock_movements(spark, location, as_of, out)
    report = low_stock_report(spark, out, as_of)
    return report.select(
        "id", "name", "code", F.col("quantity").cast("bigint"), F.col("suggested_order_qty").cast("bigint"), "last_restock_date", "out_last_30_days"
    )


def archive_closed_years(spark: SparkSession, location: str, before="2025-01-01 00:00:00", output: str | None = None) -> DataFrame:
    """Move ledger rows created before an instant into ``archive`` and put monthly totals in their place.

    Writes the archived rows, the remaining ledger and ``monthly_totals`` (returned: movements and units per product, month and
    direction).  Fails if totals and remaining rows don't add up to the ledger as it was.
    """
    out = _out(spark, output, "archive-closed-years")
    ledger = read_table(spark, location, "stock_transactions")
    old = F.coalesce(F.col("created_at") < as_timestamp(before), F.lit(False))
    archived = write_ledger(ledger.where(old), f"{out}/archive")
    remaining = write_ledger(ledger.where(~old), f"{out}/stock_transactions")

    def totals(rows: DataFrame, *more) -> DataFrame:
        return rows.groupBy("product_id", *more, direction().alias("direction")).agg(F.count(F.lit(1)).alias("movements"), F.sum("quantity").alias("units"))

    monthly = write_table(totals(archived, "month"), f"{out}/monthly_totals")
    columns = ["product_id", "direction", "movements", "units"]
    after = monthly.select(columns).unionByName(totals(remaining).select(columns))
    change = totals(ledger).select(columns).unionByName(after.withColumns({c: -F.col(c) for c in ("movements", "units")}))
    sums = change.groupBy("product_id", "direction").agg(F.sum("movements").alias("movements"), F.sum("units").alias("units"))
    if not sums.where("movements <> 0 or units <> 0").isEmpty():
        raise RuntimeError(f"the totals in {out} don't add up to the ledger")
    write_snapshot(spark, location, out, changed=["stock_transactions"])
    return monthly.select("product_id", "month", "direction", "movements", "units")


def replay_request_log(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Apply the raw log of movement bodies to the catalog, each body all or nothing, by time of receipt.

    Returns one row per body: ``payload_id, status, operations, failed``.  Writes these ``outcomes``, the ``errors`` of rolled-back
    bodies, malformed bodies as ``rejects``, the catalog with new balances and one ledger row per committed operation.
    """
    out = _out(spark, output, "replay-request-log")
    products, ledger = read_table(spark, location, "products"), read_table(spark, location, "stock_transactions")
    bodies = read_table(spark, location, "request_payloads").where(F.col("kind").isin(*MOVEMENT_KINDS))
    parsed = write_table(read_movement_payloads(bodies).join(bodies.select("payload_id", "received_at"), "payload_id"), f"{out}/operations")
    requests = index_rows(parsed.where("position is not null"), ["received_at", "payload_id", "position"], "seq")
    requests = write_table(requests.withColumn("batch_id", F.col("payload_id")), f"{out}/requests")
    applied = write_table(posting.apply_batches(products, requests), f"{out}/applied")
    write_table(applied.where(~F.col("committed") & (F.col("status") != "accepted")), f"{out}/errors")
    write_table(bodies.join(parsed.where("status = 'malformed'"), "payload_id", "left_semi"), f"{out}/rejects")
    committed = applied.where("committed")
    write_catalog(posting.closing_balances(products, committed, as_of), f"{out}/products")
    write_ledger(posting.new_ledger_rows(requests.join(committed, "seq", "left_semi"), posting.next_id(ledger), as_of), f"{out}/stock_transactions")
    write_snapshot(spark, location, out, changed=["products"], appended=["stock_transactions"])
    verdicts = applied.groupBy(F.col("batch_id").alias("payload_id")).agg(
        F.when(F.min("committed"), "committed").otherwise("rolled_back").alias("status"),
        F.count(F.lit(1)).cast("int").alias("operations"),
        F.count(F.when(F.col("status") != "accepted", 1)).cast("int").alias("failed"),
    )
    others = parsed.where("position is null").select("payload_id", "status", F.lit(0).alias("operations"), F.lit(0).alias("failed"))
    return write_table(verdicts.unionByName(others), f"{out}/outcomes").orderBy("payload_id")


def _write_sequence(spark: SparkSession, path: str, table: str, next_value: int) -> None:
    spark.createDataFrame([(table, next_value)], "table_name STRING, next_id BIGINT").write.mode("errorifexists").parquet(path)


def purge_ledger(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Empty the ledger and report how many rows it held; balances stay as they are.

    Writes an empty ledger, its id sequence restarted at 1, and the catalog unchanged.
    """
    out = _out(spark, output, "purge-ledger")
    products = read_table(spark, location, "products")
    ledger = read_table(spark, location, "stock_transactions")
    counted = write_table(posting.purge_count(ledger), f"{out}/outcome")
    write_ledger(ledger.limit(0), f"{out}/stock_transactions")
    _write_sequence(spark, f"{out}/sequences", "stock_transactions", 1)
    write_catalog(products, f"{out}/products")
    write_snapshot(spark, location, out, changed=["products", "stock_transactions"])
    return counted


def purge_catalog(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Empty the catalog and, by cascade, the ledger; report how many products were removed."""
    out = _out(spark, output, "purge-catalog")
    products = read_table(spark, location, "products")
    ledger = read_table(spark, location, "stock_transactions")
    counted = write_table(posting.purge_count(products), f"{out}/outcome")
    write_catalog(products.limit(0), f"{out}/products")
    write_ledger(ledger.limit(0), f"{out}/stock_transactions")
    spark.createDataFrame(
        [("products", 1), ("stock_transactions", 1)], "table_name STRING, next_id BIGINT"
    ).write.mode("errorifexists").parquet(f"{out}/sequences")
    write_snapshot(spark, location, out, changed=["products", "stock_transactions"])
    return counted


def assign_product_codes(spark: SparkSession, location: str) -> DataFrame:
    """Generated codes for every create request that has a name but no code."""
    from stockroom.operators.catalog_changes import assign_product_codes as assign

    return assign(read_table(spark, location, "products"), read_table(spark, location, "product_requests")).orderBy("seq")


def import_products(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Insert the catalog import batches; writes ``outcomes`` and the catalog with inserted products."""
    from stockroom.operators.catalog_changes import import_products as run

    out = _out(spark, output, "import-products")
    products = read_table(spark, location, "products")
    requests = read_table(spark, location, "product_requests")
    outcomes, inserted = run(products, requests, posting.next_id(products), as_of)
    inserted = write_table(inserted, f"{out}/inserted")
    write_catalog(products.unionByName(inserted), f"{out}/products")
    write_snapshot(spark, location, out, changed=["products"])
    return write_table(outcomes, f"{out}/outcomes").orderBy("seq")


def update_products(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Apply catalog update requests; writes ``outcomes`` and the updated catalog (no ledger rows)."""
    from stockroom.operators.catalog_changes import update_products as run

    out = _out(spark, output, "update-products")
    products = read_table(spark, location, "products")
    outcomes, new_catalog = run(products, read_table(spark, location, "product_requests"), as_of)
    outcomes = write_table(outcomes, f"{out}/outcomes")
    write_catalog(new_catalog, f"{out}/products")
    write_snapshot(spark, location, out, changed=["products"])
    return outcomes.orderBy("seq")


def import_product_bodies(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Load the raw log of product import bodies into the catalog, by time of receipt.

    Returns one row per body: ``payload_id, status, products, inserted``.  A body with an incomplete product is rejected whole.  Writes
    these ``outcomes``, the products that were not inserted with the reason as ``refused``, malformed bodies as ``rejects`` and the new catalog.
    """
    out = _out(spark, output, "import-product-bodies")
    products = read_table(spark, location, "products")
    bodies = read_table(spark, location, "request_payloads").where(F.col("kind") == "product_import")
    parsed = write_table(read_product_texts(bodies).join(bodies.select("payload_id", "received_at"), "payload_id"), f"{out}/bodies")
    write_table(bodies.join(parsed.where("objects is null"), "payload_id", "left_semi"), f"{out}/rejects")
    rows = parsed.select("payload_id", "received_at", F.posexplode("objects").alias("position", "o"))
    rows = write_table(index_rows(rows, ["received_at", "payload_id", "position"], "seq"), f"{out}/rows")
    requests = product_requests(rows)
    requests = requests.join(requests.groupBy("batch_id").agg(F.max("missing").alias("incomplete")), "batch_id")
    coded = assign_codes(products, requests).select("seq", F.col("code").alias("new_code"))
    requests = write_table(requests.join(coded, "seq", "left").withColumn("code", F.coalesce("new_code", "code")), f"{out}/requests")
    outcomes, inserted = insert_products(products, requests.where("not incomplete and not unread"), posting.next_id(products), as_of)
    outcomes = write_table(outcomes.select("seq", "status"), f"{out}/decided")
    write_catalog(products.unionByName(write_table(inserted, f"{out}/inserted")), f"{out}/products")
    write_snapshot(spark, location, out, changed=["products"])
    reason = F.when(F.col("incomplete"), "incomplete_body").when(F.col("unread"), "not_a_number").otherwise(F.col("status"))
    decided = requests.join(outcomes, "seq", "left").withColumn("reason", reason)
    write_table(decided.where("reason <> 'inserted'").select("seq", F.col("batch_id").alias("payload_id"), "name", "code", "reason"), f"{out}/refused")
    counts = decided.groupBy(F.col("batch_id").alias("payload_id")).agg(F.max("incomplete").alias("incomplete"), F.count(F.when(F.col("reason") == "inserted", 1)).alias("inserted"))
    status = F.when(F.col("objects").isNull(), "malformed").when(F.col("incomplete"), "rejected").otherwise("imported")
    report = parsed.join(counts, "payload_id", "left").select(
        "payload_id",
        status.alias("status"),
        F.coalesce(F.size("objects"), F.lit(0)).alias("products"),
        F.coalesce("inserted", F.lit(0)).cast("int").alias("inserted"),
    )
    return write_table(report, f"{out}/outcomes").orderBy("payload_id")
