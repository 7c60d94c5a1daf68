"""Hand-worked boundary cases of the reports, on tables built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import decimal

from stockroom.functions import ReportFilter
from stockroom.operators import movements, sales, valuation
from tests.helpers import frame, movement, product

AS_OF = dt.datetime(2025, 6, 15, 12, 0, 0)


def test_sellers_keep_or_drop_unsold_products(spark):
    cat = frame(spark, "products", [product(1), product(2)])
    ledger = frame(spark, "stock_transactions", [movement(1, 2, "out", 3, AS_OF), movement(2, 1, "in", 9, AS_OF)])
    dash = {r.id: r.total_sold for r in sales.dashboard_top_sellers(cat, ledger).collect()}
    assert dash == {1: 0, 2: 3}
    assert [r.id for r in sales.top_sellers(cat, ledger).collect()] == [2]
    (row,) = sales.sales_by_type(cat, ledger).collect()
    assert row.product_count == 2 and row.total_sold == 3


def test_slow_movers_boundaries(spark):
    def created(days):
        return None if days is None else AS_OF - dt.timedelta(days=days)

    rows = [product(1, created_at=created(31)), product(2, created_at=created(31)), product(3, created_at=created(30)), product(4)]
    rows[3]["created_at"] = None
    cat = frame(spark, "products", rows)
    ledger = frame(spark, "stock_transactions", [movement(1, 1, "out", 9, AS_OF), movement(2, 2, "out", 10, AS_OF), movement(3, 3, "out", 9, AS_OF)])
    assert [r.id for r in sales.slow_movers(cat, ledger, AS_OF).collect()] == [1]


def test_top_brands_share_uses_sum_of_kept_brands(spark):
    worth = [40, 25, 20, 10, 5, 4]
    cat = frame(spark, "products", [product(i + 1, brand=f"B{i}", price="1.00") for i in range(6)])
    ledger = frame(spark, "stock_transactions", [movement(i + 1, i + 1, "out", w, AS_OF) for i, w in enumerate(worth)])
    rows = sales.top_brands_share(cat, ledger).collect()
    assert [round(r.percentage, 6) for r in rows] == [40.0, 25.0, 20.0, 10.0, 5.0]
    assert {r.category_total for r in rows} == {decimal.Decimal("100.00")}


def test_monthly_windows_differ_in_their_anchor(spark):
    cat = frame(spark, "products", [product(1)])
    ledger = frame(spark, "stock_transactions", [movement(1, 1, "out", 5, dt.datetime(2024, 6, 15, 8, 0, 0))])
    assert [r.month for r in movements.monthly_in_out(ledger, AS_OF).collect()] == ["2024-06"]
    assert sales.monthly_sales(cat, ledger, AS_OF).count() == 0


def test_end_date_is_an_inclusive_calendar_day(spark):
    cat = frame(spark, "products", [product(1)])
    ledger = frame(
        spark,
        "stock_transactions",
        [movement(1, 1, "in", 1, dt.datetime(2025, 3, 31, 23, 59, 59)), movement(2, 1, "in", 1, dt.datetime(2025, 4, 1))],
    )
    f = ReportFilter(end_date=dt.date(2025, 3, 31))
    assert [r.id for r in movements.movement_detail(cat, ledger, f).collect()] == [1]


def test_type_filter_ignores_case_and_trailing_spaces(spark):
    cat = frame(spark, "products", [product(1, type="Tools  "), product(2, type="Paint")])
    ledger = frame(spark, "stock_transactions", [movement(1, 1, "in", 1, AS_OF), movement(2, 2, "in", 1, AS_OF), movement(3, 99, "in", 1, AS_OF)])
    f = ReportFilter(type="TOOLS")
    assert [r.id for r in movements.movement_detail(cat, ledger, f).collect()] == [1]
    assert movements.movement_detail(cat, ledger).count() == 3


def test_search_runs_after_the_page_limit(spark):
    cat = frame(spark, "products", [product(1, name="Hammer"), product(2, name="Saw")])
    ledger = frame(
        spark,
        "stock_transactions",
        [movement(1, 2, "in", 1, AS_OF), movement(2, 1, "in", 1, AS_OF + dt.timedelta(hours=1)), movement(3, 1, "in", 1, AS_OF + dt.timedelta(hours=2))],
    )
    page = movements.list_transactions(cat, ledger, limit=2)
    assert movements.search_history(page, term="saw").count() == 0
    whole = movements.list_transactions(cat, ledger, limit=None)
    assert [r.id for r in movements.search_history(whole, term="SAW").collect()] == [1]


def test_search_term_is_a_literal_substring(spark):
    cat = frame(spark, "products", [product(1, name="50% off"), product(2, name="500 off")])
    ledger = frame(spark, "stock_transactions", [movement(1, 1, "in", 1, AS_OF), movement(2, 2, "in", 1, AS_OF)])
    page = movements.list_transactions(cat, ledger, limit=None)
    assert [r.id for r in movements.search_history(page, term="0%").collect()] == [1]


def test_group_totals_add_up_to_catalog_totals(spark, small):
    from stockroom.sources.tables import read_table

    cat = read_table(spark, small, "products")
    by_type = valuation.stock_summary_by_type(cat).collect()
    (tot,) = valuation.inventory_totals(cat).collect()
    assert sum(r.product_count for r in by_type) == tot.total_products
    assert sum(r.total_quantity for r in by_type) == tot.total_quantity
    assert sum(r.total_value for r in by_type) == tot.total_value


def test_spellings_share_a_canonical_value(spark):
    cat = frame(spark, "products", [product(1, type="Tools"), product(2, type="TOOLS "), product(3, type="tools"), product(4, brand=None), product(5, brand="")])
    rows = {(r.facet, r.raw_value): r.canonical for r in valuation.canonical_spellings(cat).collect()}
    assert rows[("type", "Tools")] == rows[("type", "TOOLS ")] == rows[("type", "tools")] == "TOOLS "
    assert ("brand", "") in rows and ("brand", None) not in rows
    values = [(r.facet, r.value) for r in valuation.filter_values(cat).collect()]
    assert values == [("brand", "Acme"), ("type", "TOOLS ")]


def test_stock_position_history_matches_a_plain_running_sum(spark):
    rows = []
    for i in range(1, 200):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=37 * (i % 50))
        rows.append(movement(i, 1 + i % 3, ["in", "out", " In", "adjust"][i % 4], i % 7, at))
    rows.append(movement(500, 1, "in", 4, None))
    ledger = frame(spark, "stock_transactions", rows)
    got = {r.id: r.running_net for r in movements.stock_position_history(ledger, chunk="yyyy-MM-dd HH").collect()}
    expect = {}
    eligible = [r for r in rows if r["created_at"] is not None and r["transaction_type"].strip().lower() in ("in", "out")]
    for pid in {r["product_id"] for r in eligible}:
        run = 0
        for r in sorted((r for r in eligible if r["product_id"] == pid), key=lambda r: (r["created_at"], r["id"])):
            run += r["quantity"] if r["transaction_type"].strip().lower() == "in" else -r["quantity"]
            expect[r["id"]] = run
    assert got == expect
