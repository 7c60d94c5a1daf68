"""Estimates stay within their stated error of the exact answers, and percentiles from counts are exact."""

from __future__ import annotations

from collections import defaultdict

from stockroom.operators import sales
from stockroom.sources.tables import read_table


def test_monthly_unique_products_within_five_percent(spark, medium):
    ledger = read_table(spark, medium, "stock_transactions")
    rows = sales.approx_monthly_unique_products(ledger).collect()
    exact_sets: dict = defaultdict(set)
    units: dict = defaultdict(int)
    for r in ledger.select("product_id", "transaction_type", "quantity", "created_at").collect():
        if r.created_at is not None and r.transaction_type.strip().lower() == "out":
            month = r.created_at.strftime("%Y-%m")
            exact_sets[month].add(r.product_id)
            units[month] += r.quantity
    assert {r.month for r in rows} == set(exact_sets)
    within = [abs(r.unique_products - len(exact_sets[r.month])) <= 0.05 * len(exact_sets[r.month]) for r in rows]
    assert sum(within) >= 0.95 * len(rows)
    assert all(r.unique_products >= 1 and r.total_quantity == units[r.month] for r in rows)


def test_quantity_percentiles(spark, medium):
    products = read_table(spark, medium, "products")
    ledger = read_table(spark, medium, "stock_transactions")
    rows = sales.approx_quantity_percentiles(products, ledger).collect()
    canon: dict = {}
    for p in products.select("id", "type").collect():
        canon[p.id] = p.type
    groups: dict = defaultdict(list)
    names: dict = defaultdict(set)
    for p in products.select("type").collect():
        names[p.type.lower().rstrip(" ")].add(p.type)
    for r in ledger.select("product_id", "transaction_type", "quantity").collect():
        d = r.transaction_type.strip().lower()
        if r.product_id in canon and d in ("in", "out"):
            key = canon[r.product_id].lower().rstrip(" ")
            groups[(min(names[key]), d)].append(r.quantity)
    assert {(r.type, r.transaction_type) for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[(r.type, r.transaction_type)])
        n = len(values)
        assert r.row_count == n
        for f, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo < f * n <= hi + 1e-9 * n
