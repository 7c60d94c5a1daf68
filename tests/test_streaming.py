"""Streams resume from their checkpoint without loss or repeats, and agree with batch results."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stockroom.plans import streams
from stockroom.session import new_work_dir
from stockroom.schemas import schema

T0 = dt.datetime(2025, 1, 1)
_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us"), "boolean": pa.bool_()}


def land(folder: Path, table: str, name: str, rows: list[dict], decimals=("price",)):
    fields = []
    for f in schema(table).fields:
        t = f.dataType.simpleString()
        fields.append(pa.field(f.name, pa.decimal128(10, 2) if t.startswith("decimal") else _ARROW[t]))
    s = pa.schema(fields)
    cols = {f.name: [r.get(f.name) for r in rows] for f in s}
    pq.write_table(pa.table(cols, schema=s), folder / f"{name}.parquet")


def req(seq, pid, kind, q, minutes):
    return {"seq": seq, "batch_id": seq, "product_id": pid, "type": kind, "quantity": q, "received_at": T0 + dt.timedelta(minutes=minutes)}


FIRST = [req(1, 1, "in", 5, 1), req(2, 1, "out", 3, 2), req(3, 2, "out", 1, 3), req(4, None, "in", 2, 4), req(5, 9, "in", 1, 5)]
SECOND = [req(3, 2, "out", 1, 3), req(6, 1, "out", 9, 6), req(7, 2, "in", 4, 0), req(8, 2, "IN", 4, 8), req(9, 1, "out", 2, 9)]


def catalog(folder: Path):
    import decimal

    land(folder, "products", "products", [
        {"id": 1, "name": "a", "code": "A", "type": "T", "price": decimal.Decimal("1.00"), "quantity": 0},
        {"id": 2, "name": "b", "code": "B", "type": "T", "price": decimal.Decimal("1.00"), "quantity": 2},
    ])


def test_balances_resume_after_a_stop(spark):
    landing = Path(tempfile.mkdtemp(prefix="landing-"))
    catalog(landing)
    land(landing, "movement_requests", "movement_requests-001", FIRST)
    work = new_work_dir(spark, "balances-restart")
    streams.stream_stock_balances(spark, str(landing), work)
    land(landing, "movement_requests", "movement_requests-002", SECOND)
    resumed = {r.seq: (r.status, r.balance) for r in streams.stream_stock_balances(spark, str(landing), work).collect()}
    fresh = {r.seq: (r.status, r.balance) for r in streams.stream_stock_balances(spark, str(landing)).collect()}
    assert resumed == fresh == {
        1: ("accepted", 5),
        2: ("accepted", 2),
        3: ("accepted", 1),
        4: ("invalid", None),
        5: ("not_found", None),
        6: ("insufficient_stock", 2),
        7: ("accepted", 5),
        8: ("invalid_type", 5),
        9: ("accepted", 0),
    }


def test_alerts_are_raised_once_per_fall(spark):
    landing = Path(tempfile.mkdtemp(prefix="landing-"))
    catalog(landing)
    first = [req(1, 1, "in", 60, 1), req(2, 1, "out", 10, 2), req(3, 1, "out", 1, 3), req(4, 1, "out", 40, 4)]
    second = [req(3, 1, "out", 1, 3), req(5, 1, "in", 50, 5), req(6, 1, "out", 59, 6), req(7, 2, "in", 48, 1), req(8, 2, "out", 31, 7), req(9, 1, "OUT", 0, 8)]
    land(landing, "movement_requests", "movement_requests-001", first)
    work = new_work_dir(spark, "alerts-restart")
    streams.stream_low_stock_alerts(spark, str(landing), work)
    land(landing, "movement_requests", "movement_requests-002", second)
    found = [(r.seq, r.product_id, r.balance, r.severity) for r in streams.stream_low_stock_alerts(spark, str(landing), work).collect()]
    assert found == [(3, 1, 49, "low"), (6, 1, 0, "out_of_stock"), (8, 2, 19, "critical")]


def test_request_dedupe_across_a_restart(spark):
    landing = Path(tempfile.mkdtemp(prefix="landing-"))
    land(landing, "movement_requests", "movement_requests-001", FIRST)
    work = new_work_dir(spark, "dedupe-restart")
    streams.stream_request_dedupe(spark, str(landing), work)
    land(landing, "movement_requests", "movement_requests-002", SECOND)
    seqs = [r.seq for r in streams.stream_request_dedupe(spark, str(landing), work).collect()]
    assert seqs == [1, 2, 3, 4, 5, 6, 7, 8, 9]


def ledger_row(id, pid, kind, q, at):
    return {"id": id, "product_id": pid, "transaction_type": kind, "quantity": q, "created_at": at}


def test_ledger_ingest_writes_each_id_once(spark):
    landing = Path(tempfile.mkdtemp(prefix="landing-"))
    first = [ledger_row(1, 1, "in", 5, T0), ledger_row(2, 1, " Out", 2, T0), ledger_row(3, 1, "adjust", 1, T0)]
    second = [ledger_row(2, 1, " Out", 2, T0), ledger_row(4, 2, "IN", 3, None)]
    land(landing, "stock_transactions", "stock_transactions-001", first)
    work = new_work_dir(spark, "ingest-restart")
    streams.stream_ledger_ingest(spark, str(landing), work)
    land(landing, "stock_transactions", "stock_transactions-002", second)
    rows = [(r.id, r.transaction_type, r.month) for r in streams.stream_ledger_ingest(spark, str(landing), work).collect()]
    assert rows == [(1, "in", "2025-01"), (2, "out", "2025-01"), (4, "in", None)]
    assert [r.id for r in spark.read.parquet(f"{work}/quarantine").collect()] == [3]


def test_ledger_ingest_repeats_a_failed_batch_without_double_rows(spark):
    landing = Path(tempfile.mkdtemp(prefix="landing-"))
    land(landing, "stock_transactions", "stock_transactions", [ledger_row(1, 1, "in", 5, T0), ledger_row(2, 1, "move", 2, T0)])
    work = new_work_dir(spark, "ingest-repeat")
    streams.stream_ledger_ingest(spark, str(landing), work)
    # as if the run had ended after its writes but before the batch was marked as done
    commits = Path(work.replace("file:", "")) / "checkpoint/commits"
    for mark in ("0", ".0.crc"):
        (commits / mark).unlink()
    assert [r.id for r in streams.stream_ledger_ingest(spark, str(landing), work).collect()] == [1]
    assert [r.id for r in spark.read.parquet(f"{work}/quarantine").collect()] == [2]


def test_daily_totals_across_a_restart_equal_batch_totals(spark):
    landing = Path(tempfile.mkdtemp(prefix="landing-"))
    first = [ledger_row(i, 1, "in" if i % 3 else "out", i, T0 + dt.timedelta(hours=5 * i)) for i in range(1, 20)]
    second = [ledger_row(i, 2, "in" if i % 2 else "OUT ", i, T0 + dt.timedelta(hours=5 * i)) for i in range(20, 40)]
    land(landing, "stock_transactions", "stock_transactions-001", first)
    work = new_work_dir(spark, "trend-restart")
    streams.stream_daily_trend(spark, str(landing), work)
    land(landing, "stock_transactions", "stock_transactions-002", second)
    got = {(r.date, r.transaction_type): r.total_quantity for r in streams.stream_daily_trend(spark, str(landing), work).collect()}
    want: dict = {}
    for r in first + second:
        key = (r["created_at"].date(), r["transaction_type"].strip().lower())
        want[key] = want.get(key, 0) + r["quantity"]
    assert got == want
