"""Outputs of change jobs are inputs of the next job, and tables may be folders of part files."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stockroom.functions import ReportFilter, month_before
from stockroom.operators import forecast, posting, synthetic
from stockroom.plans import changes, dashboard, reports, streams
from stockroom.sources.tables import TABLES, read_table
from stockroom.sources.writers import write_ledger
from tests.helpers import as_multiset, frame, movement, product, request

AS_OF = dt.datetime(2026, 1, 1)


@pytest.fixture()
def folder_tables(spark, small, scratch) -> str:
    """The small tables with the ledger and the request feed as folders of several part files."""
    for table in TABLES:
        rows = spark.read.parquet(f"{small}/{table}.parquet")
        parts = 3 if table in ("stock_transactions", "movement_requests") else 1
        rows.repartition(parts, F.hash(rows.columns[0])).write.parquet(f"{scratch}/{table}.parquet")
    return scratch


@pytest.mark.parametrize("job", ["stream_request_dedupe", "stream_ledger_ingest", "stream_daily_trend", "stream_stock_balances", "stream_low_stock_alerts"])
def test_streams_read_folders(spark, small, folder_tables, job):
    from_file, from_folder = (getattr(streams, job)(spark, location).collect() for location in (small, folder_tables))
    assert from_file == from_folder and from_file


def test_streams_read_the_output_of_a_change(spark, small, scratch):
    changes.post_stock_movements(spark, small, output=f"{scratch}/posted")
    assert streams.stream_request_dedupe(spark, f"{scratch}/posted").collect() == streams.stream_request_dedupe(spark, small).collect()
    ids = {r.id for r in streams.stream_ledger_ingest(spark, f"{scratch}/posted").collect()}
    old, new = ({r.id for r in read_table(spark, place, "stock_transactions").collect()} for place in (small, f"{scratch}/posted"))
    assert ids <= new and ids - old == new - old
    with pytest.raises(AnalysisException):
        streams.stream_request_dedupe(spark, f"{scratch}/nowhere")


def test_post_report_reverse_report(spark, scratch):
    start = f"{scratch}/start"
    tables = {
        "products": [product(1, quantity=10), product(2, quantity=0)],
        "stock_transactions": [movement(7, 1, "in", 10, AS_OF - dt.timedelta(days=3))],
        "movement_requests": [request(1, 1, "out", 4), request(2, 2, "in", 5), request(3, 2, "out", 9)],
    }
    for table in TABLES:
        frame(spark, table, tables.get(table, [])).write.parquet(f"{start}/{table}.parquet")
    posted = f"{scratch}/posted"
    changes.post_stock_movements(spark, start, AS_OF, posted)
    assert {r.id: r.quantity for r in reports.list_products(spark, posted).collect()} == {1: 6, 2: 5}
    ledger = {(r.id, r.product_id, r.quantity) for r in read_table(spark, posted, "stock_transactions").collect()}
    assert ledger == {(7, 1, 10), (8, 1, 4), (9, 2, 5)}
    assert reports.history_totals(spark, posted).first()[:] == (3, 15, 4)
    undone = f"{scratch}/undone"
    changes.reverse_transactions(spark, posted, spark.createDataFrame([(0, 8)], "position BIGINT, id BIGINT"), AS_OF, undone)
    assert {r.id: r.quantity for r in reports.list_products(spark, undone).collect()} == {1: 10, 2: 5}
    assert {r.id for r in read_table(spark, undone, "stock_transactions").collect()} == {7, 9}
    assert read_table(spark, undone, "movement_requests").count() == 3


def test_generated_rows_are_appended(spark, small, scratch):
    old = read_table(spark, small, "products").count()
    new = dashboard.generate_products(spark, small, 50, output=f"{scratch}/catalog").count()
    assert (new, read_table(spark, f"{scratch}/catalog", "products").count()) == (50, old + 50)
    added = dashboard.generate_ledger(spark, small, 2, output=f"{scratch}/ledger").count()
    assert read_table(spark, f"{scratch}/ledger", "stock_transactions").count() == read_table(spark, small, "stock_transactions").count() + added


def test_codes_never_run_out(spark, small):
    existing = read_table(spark, small, "products")
    new = synthetic.generate_products(existing, 300_000, as_of=AS_OF)
    codes = new.select(F.lower("code").alias("c"))
    assert codes.distinct().count() == 300_000
    assert codes.join(existing.select(F.lower("code").alias("c")), "c").isEmpty()


def test_totals_are_those_of_the_search(spark, small):
    found = reports.search_history(spark, small, direction="out", term="a").collect()
    totals = reports.history_totals(spark, small, direction="out", term="a").first()
    assert totals[:] == (len(found), 0, sum(r.quantity for r in found))


def test_forecast_periods_end_at_any_day(spark):
    as_of = dt.datetime(2025, 1, 25)
    sold = [movement(i, 1, "out", 10, as_of - dt.timedelta(days=d)) for i, d in enumerate((1, 20, 29, 31, 70))]
    rows = {r.m: r for r in forecast.monthly_features(frame(spark, "stock_transactions", sold), as_of).collect()}
    assert (rows[0].out_1m, rows[0].out_3m, rows[0].label) == (30.0, 50.0, None)
    assert {m: r.label for m, r in rows.items() if m < 0} == {-3: 10.0, -2: 10.0, -1: 30.0}


def test_dated_reports_read_only_their_months(spark, small, scratch):
    read_table(spark, small, "products").write.parquet(f"{scratch}/products.parquet")
    write_ledger(read_table(spark, small, "stock_transactions"), f"{scratch}/stock_transactions.parquet")
    summer = ReportFilter(start_date=dt.date(2025, 6, 10), end_date=dt.date(2025, 8, 31))
    jobs = {
        reports.monthly_in_out: {},
        reports.monthly_sales: {},
        reports.net_change_by_type: {},
        reports.author_activity: {"as_of": "2025-03-15 10:00:00"},
        reports.movement_by_type: {"f": summer},
        reports.daily_trend: {"f": summer},
    }
    for job, arguments in jobs.items():
        in_folders = job(spark, scratch, **arguments)
        assert as_multiset(in_folders.collect()) == as_multiset(job(spark, small, **arguments).collect())
        assert re.search(r"PartitionFilters: \[[^]]*month#\d+ >= 202\d-\d\d", in_folders._jdf.queryExecution().executedPlan().toString()), job


def test_months_before_an_instant():
    assert month_before("2025-01-25 10:00:00", days=25) == "2024-12"
    assert month_before(dt.datetime(2026, 1, 1), months=12) == "2025-01"
    assert month_before(dt.date(2025, 12, 31), months=1) == "2025-11"


def test_a_balance_beyond_the_catalog_range_fails_no_other_product(spark):
    products = frame(spark, "products", [product(1, quantity=2**31 - 10), product(2, quantity=1)])
    outcomes = posting.post_movements(products, frame(spark, "movement_requests", [request(1, 1, "in", 100), request(2, 2, "in", 4)]))
    assert {r.product_id: r.new_quantity for r in outcomes.collect()} == {1: 2**31 + 90, 2: 5}
    assert {r.id: r.quantity for r in posting.closing_balances(products, outcomes, AS_OF).collect()} == {1: 2**31 - 1, 2: 5}


def test_summary_of_one_product(spark, small):
    every = {r.id: r for r in reports.product_stock_summary(spark, small).collect()}
    assert reports.product_stock_summary(spark, small, ids=[1]).collect() == [every[1]]
