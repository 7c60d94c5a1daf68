"""Generated data obeys its laws; the demand model beats naive baselines on held-out months."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from stockroom.operators import forecast, synthetic
from stockroom.sources.tables import read_table
from tests.helpers import frame, product

AS_OF = dt.datetime(2026, 1, 1)


def test_generated_catalog_laws(spark, small):
    existing = read_table(spark, small, "products")
    top = existing.agg(F.max("id")).first()[0]
    taken = {r.c for r in existing.select(F.lower("code").alias("c")).collect()}
    rows = synthetic.generate_products(existing, 800, seed=3, as_of=AS_OF).orderBy("id").collect()
    again = synthetic.generate_products(existing, 800, seed=3, as_of=AS_OF).orderBy("id").collect()
    assert rows == again and 0 < len(rows) <= 800
    assert len({r.id for r in rows}) == len(rows) and min(r.id for r in rows) > top
    codes = [r.code.lower() for r in rows]
    assert len(set(codes)) == len(codes) and not set(codes) & taken
    assert all(re.fullmatch(r"[A-Z0-9 \-]*[0-9]{4,}", r.code) for r in rows)
    assert len({r.type for r in rows}) == 20
    for r in rows:
        brands, models, lo, hi = synthetic.ASSORTMENT[r.type]
        assert r.brand in brands and lo <= r.price <= hi and 0 <= r.quantity <= 500
        assert dt.datetime(2024, 1, 1) <= r.created_at <= AS_OF
        assert 1 <= int(r.name.rsplit(" ", 1)[1]) <= 99
    for brands, models, lo, hi in synthetic.ASSORTMENT.values():
        assert 2 <= len(brands) <= 10 and 4 <= len(models) <= 8 and 19 <= lo < hi <= 2999


def test_generated_ledger_laws(spark):
    cat = frame(spark, "products", [product(i) for i in (1, 5, 9, 400)])
    rows = synthetic.generate_ledger(cat, per_product=15, seed=1, first_id=1000).orderBy("id").collect()
    assert rows == synthetic.generate_ledger(cat, per_product=15, seed=1, first_id=1000).orderBy("id").collect()
    per = {}
    for r in rows:
        per[r.product_id] = per.get(r.product_id, 0) + 1
        lo, hi = (5, 100) if r.transaction_type == "in" else (1, 50)
        assert lo <= r.quantity <= hi
        prefix = "SI" if r.transaction_type == "in" else "SO"
        assert re.fullmatch(rf"{prefix}-\d{{4}}-\d{{5}}", r.reference_number)
        assert r.notes in (synthetic.IN_NOTES if r.transaction_type == "in" else synthetic.OUT_NOTES)
        assert r.created_by in synthetic.AUTHORS
    assert set(per) == {1, 5, 9, 400} and all(10 <= n <= 15 for n in per.values())
    assert len({r.id for r in rows}) == len(rows) and min(r.id for r in rows) >= 1000


def test_forecast_beats_naive_baselines_on_held_out_months(spark, medium):
    ledger = read_table(spark, medium, "stock_transactions")
    (err,) = forecast.holdout_error(ledger, AS_OF, holdout_months=2).collect()
    assert err.rows > 0
    assert err.model_mae <= err.last_month_mae
    assert err.model_mae <= err.three_month_mean_mae * 1.1


def test_forecast_covers_every_product(spark, small):
    cat = read_table(spark, small, "products")
    rows = forecast.forecast_product_demand(cat, read_table(spark, small, "stock_transactions"), AS_OF).collect()
    assert len(rows) == cat.count()
    assert all(r.forecast_out_30d >= 0 and r.suggested_order_qty >= 0 for r in rows)


def test_the_model_reads_its_rows_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(forecast, "ROWS_IN_A_PART", 100, raising=False)
    fitted = []
    monkeypatch.setattr(forecast.Pipeline, "fit", lambda self, rows: fitted.append(rows))
    months = spark.range(2000, numPartitions=1).selectExpr("id AS product_id", "-1 AS m", "1D AS active_months")
    forecast.fit_demand_model(months)
    forecast.fit_demand_model(months.limit(100))
    sizes = [[r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()] for rows in fitted]
    assert sum(sizes[0]) == 2000 and max(sizes[0]) < 200 and sizes[1] == [100]
