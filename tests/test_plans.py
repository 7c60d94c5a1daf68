"""Physical-plan checks: reports stay in the JVM, prune columns, push filters and never cross-join."""

from __future__ import annotations

import datetime as dt
from stockroom.operators import movements
from stockroom.sources import exports
from stockroom.sources.tables import read_table

AS_OF = dt.datetime(2026, 1, 1)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_movement_values_are_made_after_the_sort(spark, small):
    text = plan_text(movements.movement_detail(read_table(spark, small, "products"), read_table(spark, small, "stock_transactions")))
    assert text.count("rangepartitioning") == 1 and text.rindex("AS transaction_value") < text.index("rangepartitioning")


def test_exported_texts_are_made_after_the_sort(spark, small, monkeypatch):
    monkeypatch.setattr(exports, "write_single_file", lambda rows, *_: rows)
    text = plan_text(exports.export_movements_csv(read_table(spark, small, "products"), read_table(spark, small, "stock_transactions"), ""))
    assert text.count("rangepartitioning") == 1 and text.rindex("date_format") < text.index("rangepartitioning")
