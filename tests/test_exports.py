"""File exports: one quoted UTF-8 CSV file, read back in file order."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import json
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from stockroom.operators import movements
from stockroom.sources import exports
from tests.helpers import frame, movement, product

AT = dt.datetime(2025, 3, 5, 14, 7, 0)


def test_history_csv_round_trip(spark, scratch):
    cat = frame(spark, "products", [product(1, name='Bolt "M8", zinc', brand=None, price="0.00"), product(2, name="Nut", price="1.50")])
    ledger = frame(
        spark,
        "stock_transactions",
        [
            movement(1, 1, "in", 5, AT, notes="line one\nline two", reference_number=""),
            movement(2, 2, "OUT", 3, AT + dt.timedelta(hours=1), created_by="Zoë"),
            movement(3, 2, "out", 1, None),
        ],
    )
    page = movements.list_transactions(cat, ledger, limit=None)
    path = f"{scratch}/history.csv".replace("file:", "")
    rows = exports.export_history_csv(page, path).collect()
    assert [r.date_time for r in rows] == ["Mar 5, 2025, 03:07 PM", "Mar 5, 2025, 02:07 PM", ""]
    assert rows[1].product == 'Bolt "M8", zinc' and rows[1].brand == "-" and rows[1].price == "0.00"
    assert rows[1].notes == "line one\nline two" and rows[1].reference == "-" and rows[1].type == "Stock In"
    assert rows[0].type == "Stock Out" and rows[0].created_by == "Zoë" and rows[0].price == "1.50"
    text = Path(path).read_text(encoding="utf-8")
    assert text.startswith('"Date & Time","Product","Code","Brand","Price","Type","Quantity","Reference","Notes","Created By"')
    assert '"Bolt ""M8"", zinc"' in text


def test_movements_csv_marks_missing_products(spark, scratch):
    cat = frame(spark, "products", [product(1, price="2.50", type="")])
    ledger = frame(spark, "stock_transactions", [movement(1, 1, "in", 3, AT), movement(2, 9, "out", 2, AT)])
    path = f"{scratch}/movements.csv".replace("file:", "")
    rows = {r.Value: r for r in exports.export_movements_csv(cat, ledger, path).collect()}
    assert rows["7.50"].Date == "05/03/2025" and rows["7.50"].Type == "-"
    assert rows["NaN"].Product == "Unknown" and rows["NaN"].Action == "out"


def test_movements_keep_their_order_and_rows_on_odd_input(spark, scratch):
    cat = frame(spark, "products", [product(1, price="0.05") | {"name": ""}, product(2, name="A", price=None), product(2, name="A", price=None), product(None, code="N")])
    ledger = frame(
        spark,
        "stock_transactions",
        [movement(5, 1, "in", 3, None), movement(6, None, None, 2, None, reference_number=""), movement(1, 1, "IN ", None, AT), movement(2, 2, "out", 4, AT)],
    )
    detail = [(r.id, r.product_name, r.transaction_value) for r in movements.movement_detail(cat, ledger).collect()]
    assert detail == [(2, "A", None), (2, "A", None), (1, "", None), (6, None, None), (5, "", decimal.Decimal("0.15"))]
    rows = [tuple(r) for r in exports.export_movements_csv(cat, ledger, f"{scratch}/odd.csv".replace("file:", "")).collect()]
    day = "05/03/2025"
    assert rows == [
        (day, "A", "Tools", "out", "4", "NaN", "-"),
        (day, "A", "Tools", "out", "4", "NaN", "-"),
        (day, "Unknown", "Tools", "IN ", "", "", "-"),
        ("", "Unknown", "-", "", "2", "NaN", "-"),
        ("", "Unknown", "Tools", "in", "3", "0.15", "-"),
    ]


def test_a_file_joins_parts_written_in_parallel(spark, scratch):
    rows = spark.range(1000, numPartitions=7).select(F.col("id").cast("string").alias("n"))
    tasks = rows.select(F.udf(lambda n: f"{n} {TaskContext.get().partitionId()}")("n").alias("n"))
    path = f"{scratch}/parts.csv".replace("file:", "")
    found = [r.n.split() for r in exports.write_single_file(tasks, path, {"n": 'The "n"'}).collect()]
    assert [int(n) for n, _ in found] == list(range(1000)) and len({task for _, task in found}) == 7
    assert Path(path).read_text().splitlines()[:2] == ['"The ""n"""', '"0 0"'] and not list(Path(path).parent.glob("*.parts-*"))
    assert exports.write_single_file(tasks.limit(0), f"{path}.none", {"n": "N"}).count() == 0


def test_a_long_file_is_read_back_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(exports, "ROWS_IN_A_PART", 300, raising=False)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        for name, text in {"plain": 'a "b", c', "broken": 'a "\n" b', "returns": "a\rb\r\nc"}.items():
            rows = spark.range(3000, numPartitions=2).select(F.col("id").cast("string").alias("n"), F.when(F.col("id") % 1000 == 7, text).otherwise("").alias("text"))
            path = f"{scratch}/{name}.csv".replace("file:", "")
            found = exports.write_single_file(rows, path, {"n": "N", "text": "Text"})
            assert [tuple(r) for r in found.collect()] == [(str(i), text if i % 1000 == 7 else "") for i in range(3000)]
            assert found.select(F.spark_partition_id()).distinct().count() > 1 or name != "plain"
            with open(path, encoding="utf-8", newline="") as file:
                assert [tuple(r) for r in csv.reader(file)] == [("N", "Text"), *(tuple(r) for r in found.collect())]
            parts = list(Path(path).parent.glob(f"{name}.csv.parts-*/part-*"))
            assert len(parts) == (0 if name == "plain" else 10)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_breaks_are_noticed_while_the_rows_are_written(spark, scratch, monkeypatch):
    monkeypatch.setattr(DataFrameReader, "text", None)  # no pass over the written files looks for them
    for name, text in {"none": "a", "feed": "a\nb", "return": "\r"}.items():
        rows = spark.createDataFrame([(None, None), ("", text), (text, None)], "n STRING, text STRING").coalesce(1)
        path = f"{scratch}/{name}.csv".replace("file:", "")
        found = exports.write_single_file(rows, path, {"n": "N (first)", "text": "Text"}).collect()
        assert [tuple(r) for r in found] == [("", ""), ("", text), (text, "")]
        assert bool(list(Path(path).parent.glob(f"{name}.csv.parts-*"))) == (name != "none")


def test_report_tables_end_with_a_total_line(spark, scratch):
    cat = frame(spark, "products", [product(1, price="10.005", quantity=2, type="A"), product(2, price="-1.00", quantity=3, type="B")])
    path = f"{scratch}/summary.json".replace("file:", "")
    rows = exports.write_single_file(exports.stock_summary_table(cat), path, exports.SUMMARY_LABELS, "json").collect()
    assert [r.type for r in rows] == ["A", "B", "Total"]
    assert rows[-1].value == "17.02" and rows[-1].avg_price == "" and rows[1].value == "-3.00"
    first = json.loads(Path(path).read_text().splitlines()[0])
    assert set(first) == set(exports.SUMMARY_LABELS.values())
    val = exports.valuation_table(cat).collect()
    assert val[0].value == "$20.02" and val[-1].avg_price == ""
    assert decimal.Decimal(val[0].avg_price[1:]) == decimal.Decimal("10.01")
