"""Laws the jobs promise: idempotent ingest, consistent dashboard row sets, spelling groups."""

from __future__ import annotations

import json

from stockroom.operators import valuation
from stockroom.plans import dashboard, reports
from stockroom.sources.tables import read_table


def test_canonical_spellings_laws(spark, small):
    rows = valuation.canonical_spellings(read_table(spark, small, "products")).collect()
    canon = {(r.facet, r.raw_value): r.canonical for r in rows}
    for (facet, raw), c in canon.items():
        assert canon[(facet, c)] == c
        for (f2, raw2), c2 in canon.items():
            if f2 == facet:
                same = raw.lower().rstrip(" ") == raw2.lower().rstrip(" ")
                assert (c == c2) == same


def test_dashboard_row_sets_equal_the_reports(spark, small):
    rows = dashboard.dashboard_refresh(spark, small).collect()
    sets: dict = {}
    for r in rows:
        sets.setdefault(r.row_set, []).append((r.position, json.loads(r.row)))
    assert list(sets) == ["kpis", "lowest_stock", "recent_movements", "top_sellers", "monthly_in_out"]
    expected = {
        "lowest_stock": [r.id for r in reports.lowest_stock(spark, small).collect()],
        "recent_movements": [r.id for r in reports.recent_movements(spark, small).collect()],
        "top_sellers": [r.id for r in reports.dashboard_top_sellers(spark, small).collect()],
        "monthly_in_out": [r.month for r in reports.monthly_in_out(spark, small).collect()],
    }
    for name, want in expected.items():
        key = "month" if name == "monthly_in_out" else "id"
        assert [row[key] for _, row in sorted(sets[name], key=lambda x: x[0])] == want, name
    (kpi,) = reports.dashboard_kpis(spark, small).collect()
    assert sets["kpis"][0][1]["total_products"] == kpi.total_products


def test_sample_laws(spark, small):
    from stockroom.operators import movements

    products = read_table(spark, small, "products")
    ledger = read_table(spark, small, "stock_transactions")
    known = {r.id for r in products.select("id").collect()}
    eligible = {r.id for r in ledger.select("id", "product_id").collect() if r.product_id in known}
    draws = {}
    for seed in (0, 1, 2):
        ids = [r.id for r in movements.sample_transactions(products, ledger, n=25, seed=seed).collect()]
        assert len(ids) == len(set(ids)) == 25 and set(ids) <= eligible
        again = [r.id for r in movements.sample_transactions(products, ledger, n=25, seed=seed).collect()]
        assert sorted(ids) == sorted(again)
        draws[seed] = set(ids)
    assert draws[0] != draws[1] != draws[2]
    tiny = products.orderBy("id").limit(3)
    everything = movements.sample_transactions(tiny, ledger, n=10**6).count()
    tiny_ids = {r.id for r in tiny.collect()}
    assert everything == sum(1 for r in ledger.select("product_id").collect() if r.product_id in tiny_ids)
