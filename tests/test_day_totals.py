"""Reports from daily totals and newer ledger rows against the same reports from all ledger rows."""

from __future__ import annotations

import datetime as dt

from stockroom.functions import ReportFilter
from stockroom.plans import changes, reports
from stockroom.sources.tables import TABLES, read_ledger, read_movements, read_table
from tests.helpers import as_multiset, frame, movement, product, request

AS_OF = dt.datetime(2026, 1, 1)
REPORTS = [
    "net_change_by_type", "product_stock_summary", "movement_summary", "movement_by_type", "daily_trend", "daily_in_out", "monthly_in_out", "dashboard_top_sellers", "top_sellers",
    "slow_movers", "monthly_sales", "sales_by_type", "brand_sales", "top_brands_share", "reorder_point", "abc_classification", "stock_turnover_by_type", "month_end_valuation",
]


def same_reports(spark, location, monkeypatch, **more):
    found = {name: as_multiset(getattr(reports, name)(spark, location, **more.get(name, {})).collect()) for name in REPORTS}
    with monkeypatch.context() as patch:
        patch.setattr(reports, "read_movements", read_ledger)
        for name, rows in found.items():
            assert rows == as_multiset(getattr(reports, name)(spark, location, **more.get(name, {})).collect()), name


def test_reports_after_posting_reversal_and_deletion(spark, medium, scratch, monkeypatch):
    changes.total_ledger_days(spark, medium, f"{scratch}/totals")
    changes.post_stock_movements(spark, f"{scratch}/totals", output=f"{scratch}/posted")
    changes.reverse_transactions(spark, f"{scratch}/posted", output=f"{scratch}/reversed")
    changes.delete_products(spark, f"{scratch}/reversed", output=f"{scratch}/deleted")
    files = read_movements(spark, f"{scratch}/deleted").inputFiles()
    assert files and not any(f.endswith(f"{medium}/stock_transactions.parquet") for f in files)
    spring = ReportFilter(start_date=dt.date(2025, 3, 10), end_date=dt.date(2025, 5, 20))
    same_reports(spark, f"{scratch}/deleted", monkeypatch, daily_trend={"f": spring}, movement_summary={"f": spring}, monthly_sales={"as_of": "2025-12-15 13:30:00"})
    # adding to the totals gives what totalling the compacted ledger gives
    again = changes.total_ledger_days(spark, f"{scratch}/deleted", f"{scratch}/again")
    changes.compact_ledger(spark, f"{scratch}/deleted", f"{scratch}/compact")
    assert as_multiset(again.collect()) == as_multiset(changes.total_ledger_days(spark, f"{scratch}/compact").collect())


def test_odd_rows(spark, scratch):
    day = dt.datetime(2025, 6, 1)
    rows = [
        movement(1, 1, " IN", 5, day), movement(2, 1, "in", None, day.replace(hour=23)), movement(3, 1, "in", None, None), movement(4, None, None, 4, day),
        movement(5, 2, "out", 3, day), movement(6, 2, "out", 2, day.replace(hour=9)), movement(7, 1, "adjust", 1, day),
    ]
    tables = {"products": [product(1), product(2)], "stock_transactions": rows, "movement_requests": [request(1, 2, "out", 1)]}
    for table in TABLES:
        frame(spark, table, tables.get(table, [])).write.parquet(f"{scratch}/start/{table}.parquet")

    def days(location, output):
        return {(r.product_id, r.transaction_type, r.day): (r.quantity, r.movements) for r in changes.total_ledger_days(spark, location, output).collect()}

    start = days(f"{scratch}/start", f"{scratch}/totals")
    assert start == {
        (1, "in", day.date()): (5, 2), (1, "in", None): (None, 1), (None, None, day.date()): (4, 1), (2, "out", day.date()): (5, 2), (1, "adjust", day.date()): (1, 1),
    }
    ids = spark.createDataFrame([(0, 1), (1, 5), (2, 6), (3, 99)], "position BIGINT, id BIGINT")
    changes.reverse_transactions(spark, f"{scratch}/totals", ids, AS_OF, f"{scratch}/reversed")
    # one movement without quantity is left on product 1's day, and none on that of product 2
    left = {key: value for key, value in start.items() if key != (2, "out", day.date())} | {(1, "in", day.date()): (None, 1)}
    assert days(f"{scratch}/reversed", f"{scratch}/again") == left
    assert read_table(spark, f"{scratch}/again", "stock_transactions").count() == 4
    changes.purge_ledger(spark, f"{scratch}/again", f"{scratch}/purged")
    assert days(f"{scratch}/purged", None) == {}
