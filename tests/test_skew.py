"""One product holding a third of the ledger and of the request feed changes no result."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from stockroom.operators import posting
from stockroom.session import new_work_dir
from tests.helpers import as_multiset
from tests.test_oracles import SQL_DIR, plan_function
from tests.test_posting import sequential_post

ROWS = 30000


@pytest.fixture(scope="module")
def skewed(spark) -> str:
    """Catalog of 300 products and a ledger where product 1 holds a third of the rows (built here)."""
    folder = new_work_dir(spark, "skewed")
    products = spark.range(1, 301).select(
        F.col("id"),
        F.concat(F.lit("Item "), F.col("id").cast("string")).alias("name"),
        F.format_string("SK%05d", F.col("id")).alias("code"),
        F.element_at(F.array(F.lit("Tools"), F.lit("TOOLS "), F.lit("Paint")), (F.col("id") % 3 + 1).cast("int")).alias("type"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.concat(F.lit("B"), (F.col("id") % 5).cast("string"))).alias("brand"),
        (F.col("id") % 97 + F.lit(0.5)).cast("decimal(10,2)").alias("price"),
        (F.col("id") % 60 - 5).cast("int").alias("quantity"),
        F.lit(None).cast("string").alias("image"),
        F.to_timestamp_ntz(F.lit("2024-01-01 00:00:00")).alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    products.write.parquet(f"{folder}/products.parquet")
    i = F.col("id")
    ledger = spark.range(1, ROWS + 1).select(
        i.alias("id"),
        F.when(i % 3 == 0, F.lit(1)).otherwise(i % 320 + 1).cast("bigint").alias("product_id"),
        F.element_at(F.array(F.lit("in"), F.lit("out"), F.lit(" OUT"), F.lit("adjust")), (i % 4 + 1).cast("int")).alias("transaction_type"),
        (i % 23 + 1).cast("int").alias("quantity"),
        F.concat(F.lit("R"), (i % 1000).cast("string")).alias("reference_number"),
        F.lit(None).cast("string").alias("notes"),
        F.lit("clerk").alias("created_by"),
        (F.to_timestamp_ntz(F.lit("2025-01-01 00:00:00")) + F.make_dt_interval(secs=(i * 613 % 31536000).cast("decimal(18,6)"))).alias("created_at"),
    )
    ledger.write.parquet(f"{folder}/stock_transactions.parquet")
    return folder.replace("file:", "")


@pytest.mark.parametrize(
    "name",
    ["low_stock_report", "movement_by_type", "stock_position_history", "daily_trend", "top_sellers", "ledger_reconciliation", "net_change_by_type", "brand_sales"],
)
def test_reports_under_a_hot_product(spark, skewed, name):
    con = duckdb.connect()
    for table in ("products", "stock_transactions"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{skewed}/{table}.parquet/*.parquet')")
    got = [tuple(r) for r in plan_function(name)(spark, skewed).collect()]
    want = con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()
    assert as_multiset(got) == as_multiset(want)


def test_posting_under_a_hot_product(spark, skewed):
    reqs = spark.range(1, 6001).select(
        F.col("id").alias("seq"),
        (F.col("id") % 50).alias("batch_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 300 + 1).cast("bigint").alias("product_id"),
        F.when(F.col("id") % 5 < 2, F.lit("in")).otherwise(F.lit("out")).alias("type"),
        (F.col("id") % 17 + 1).cast("int").alias("quantity"),
        F.lit(None).cast("string").alias("reference_number"),
        F.lit(None).cast("string").alias("notes"),
        F.lit("feed").alias("created_by"),
        F.to_timestamp_ntz(F.lit("2025-06-01 00:00:00")).alias("received_at"),
    )
    products = spark.read.parquet(f"{skewed}/products.parquet")
    catalog = {r.id: r.quantity for r in products.collect()}
    got = {r.seq: (r.status, r.previous_quantity, r.new_quantity, r.available) for r in posting.post_movements(products, reqs).collect()}
    assert got == sequential_post(catalog, [r.asDict() for r in reqs.collect()])
    assert Path(skewed).exists()
