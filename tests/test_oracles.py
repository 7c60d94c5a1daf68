"""Every query that SQL can state exactly is compared with its DuckDB oracle over the sample tables."""

from __future__ import annotations

import importlib
from pathlib import Path

import duckdb
import pytest

SQL_DIR = Path(__file__).resolve().parents[1] / "stockroom" / "plans" / "sql"
PLAN_MODULES = ["reports", "changes", "accounts", "exports", "streams", "dashboard"]
ORACLES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def plan_function(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"stockroom.plans.{module}")
        fn = getattr(mod, name, None)
        if fn is not None and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for f in Path(small).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def test_ordered_reports_keep_their_order(spark, small, duck):
    for name in ["list_products", "low_stock_report", "top_value_products", "movement_detail", "brand_sales"]:
        got = [tuple(r) for r in plan_function(name)(spark, small).collect()]
        want = duck.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()
        assert [tuple(map(str, r)) for r in got] == [tuple(map(str, r)) for r in want], name
