"""Ledger changes against a plain sequential model of the same rules."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockroom.operators import balance_maps, batch_rounds, posting
from stockroom.operators.balance_maps import ChunkMap
from tests.helpers import frame, movement, product, request

AS_OF = dt.datetime(2026, 1, 1)


def local_status(r, catalog):
    if r["product_id"] is None or r["type"] in (None, "") or r["quantity"] is None or r["quantity"] <= 0:
        return "invalid"
    if r["product_id"] not in catalog:
        return "not_found"
    if r["type"] not in ("in", "out"):
        return "invalid_type"
    return None


def sequential_post(catalog: dict, requests: list[dict]) -> dict:
    """Requests applied one by one in seq order; each succeeds or fails alone."""
    balance = dict(catalog)
    out = {}
    for r in sorted({r["seq"]: r for r in requests}.values(), key=lambda r: r["seq"]):
        status = local_status(r, catalog)
        if status:
            out[r["seq"]] = (status, None, None, None)
            continue
        b = balance[r["product_id"]]
        if r["type"] == "out" and r["quantity"] > b:
            out[r["seq"]] = ("insufficient_stock", None, None, b)
            continue
        nb = b + r["quantity"] if r["type"] == "in" else b - r["quantity"]
        balance[r["product_id"]] = nb
        out[r["seq"]] = ("accepted", b, nb, None)
    return out


def sequential_batches(catalog: dict, requests: list[dict]) -> dict:
    """Batches in order of their smallest seq, all-or-nothing."""
    committed = dict(catalog)
    unique = {r["seq"]: r for r in requests}.values()
    batches: dict = {}
    for r in unique:
        batches.setdefault(r["batch_id"], []).append(r)
    out = {}
    for rows in sorted(batches.values(), key=lambda rows: min(r["seq"] for r in rows)):
        tentative = dict(committed)
        results = []
        ok = True
        for pos, r in enumerate(sorted(rows, key=lambda r: r["seq"])):
            status = local_status(r, catalog)
            if status:
                results.append((r["seq"], pos, status, None, None, None))
                ok = False
                continue
            b = tentative[r["product_id"]]
            if r["type"] == "out" and r["quantity"] > b:
                results.append((r["seq"], pos, "insufficient_stock", None, None, b))
                ok = False
                continue
            nb = b + r["quantity"] if r["type"] == "in" else b - r["quantity"]
            tentative[r["product_id"]] = nb
            results.append((r["seq"], pos, "accepted", b, nb, None))
        if ok:
            committed = tentative
        for seq, pos, status, prev, new, avail in results:
            out[seq] = (pos, status, ok, prev, new, avail)
    return out, committed


def run_post(spark, catalog, reqs):
    cat = frame(spark, "products", [product(pid, quantity=q) for pid, q in catalog.items()])
    rows = posting.post_movements(cat, frame(spark, "movement_requests", reqs)).collect()
    return {r.seq: (r.status, r.previous_quantity, r.new_quantity, r.available) for r in rows}


def test_refused_withdrawal_does_not_move_the_balance(spark):
    reqs = [request(1, 1, "out", 8), request(2, 1, "out", 5), request(3, 1, "out", 2)]
    got = run_post(spark, {1: 10}, reqs)
    assert got == {1: ("accepted", 10, 2, None), 2: ("insufficient_stock", None, None, 2), 3: ("accepted", 2, 0, None)}


def test_checks_run_in_order(spark):
    reqs = [
        request(1, None, "in", 5),
        request(2, 1, "", 5),
        request(3, 1, "in", 0),
        request(4, 99, "in", 5),
        request(5, 99, "IN", 5),
        request(6, 1, "IN", 5),
        request(7, 1, "adjust", 5),
        request(8, 1, "in", None),
    ]
    got = {k: v[0] for k, v in run_post(spark, {1: 0}, reqs).items()}
    assert got == {1: "invalid", 2: "invalid", 3: "invalid", 4: "not_found", 5: "not_found", 6: "invalid_type", 7: "invalid_type", 8: "invalid"}


def test_redelivered_copies_count_once(spark):
    reqs = [request(1, 1, "out", 6), request(1, 1, "out", 6), request(2, 1, "out", 6)]
    got = run_post(spark, {1: 10}, reqs)
    assert got == {1: ("accepted", 10, 4, None), 2: ("insufficient_stock", None, None, 4)}


request_rows = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, None, 42]),
        st.sampled_from(["in", "out", "out", "IN", "", None, "adjust"]),
        st.one_of(st.integers(min_value=-2, max_value=30), st.none()),
        st.integers(min_value=0, max_value=4),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(request_rows, st.lists(st.integers(min_value=-5, max_value=40), min_size=3, max_size=3))
def test_fold_equals_sequential_model(spark, rows, openings):
    catalog = {1: openings[0], 2: openings[1], 3: openings[2]}
    reqs = [request(i + 1, pid, kind, q, batch_id=b) for i, (pid, kind, q, b) in enumerate(rows)]
    assert run_post(spark, catalog, reqs) == sequential_post(catalog, reqs)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(request_rows, st.lists(st.integers(min_value=-5, max_value=40), min_size=3, max_size=3), st.sampled_from([1, 5, 65536]))
def test_batches_equal_sequential_model(spark, rows, openings, chunk):
    catalog = {1: openings[0], 2: openings[1], 3: openings[2]}
    reqs = [request(i + 1, pid, kind, q, batch_id=b) for i, (pid, kind, q, b) in enumerate(rows)]
    cat = frame(spark, "products", [product(pid, quantity=q) for pid, q in catalog.items()])
    got_rows = posting.apply_batches(cat, frame(spark, "movement_requests", reqs), chunk).collect()
    got = {r.seq: (r.position, r.status, r.committed, r.previous_quantity, r.new_quantity, r.available) for r in got_rows}
    want, _ = sequential_batches(catalog, reqs)
    assert got == want


def test_failed_batch_changes_nothing(spark):
    reqs = [request(1, 1, "out", 8, batch_id=7), request(2, 1, "out", 5, batch_id=7), request(3, 1, "out", 2, batch_id=7)]
    cat = frame(spark, "products", [product(1, quantity=10)])
    rows = posting.apply_batches(cat, frame(spark, "movement_requests", reqs)).collect()
    assert [(r.position, r.status, r.committed) for r in sorted(rows, key=lambda r: r.seq)] == [
        (0, "accepted", False),
        (1, "insufficient_stock", False),
        (2, "accepted", False),
    ]


def test_batch_order_matters_within_a_batch(spark):
    reqs = [
        request(1, 1, "in", 5, batch_id=1),
        request(2, 1, "out", 5, batch_id=1),
        request(3, 2, "out", 5, batch_id=2),
        request(4, 2, "in", 5, batch_id=2),
    ]
    cat = frame(spark, "products", [product(1, quantity=0), product(2, quantity=0)])
    rows = posting.apply_batches(cat, frame(spark, "movement_requests", reqs)).collect()
    assert {r.batch_id: r.committed for r in rows} == {1: True, 2: False}


def test_reversal_has_no_stock_check(spark):
    cat = frame(spark, "products", [product(1, quantity=2)])
    ledger = frame(spark, "stock_transactions", [movement(10, 1, "in", 10, AS_OF), movement(11, 1, "out", 3, AS_OF)])
    ids = spark.createDataFrame([(0, 10), (1, 10), (2, 77)], "position INT, id BIGINT")
    outcomes, balances, new_ledger = posting.reverse_transactions(cat, ledger, ids)
    assert [(r.position, r.status) for r in outcomes.orderBy("position").collect()] == [(0, "reversed"), (1, "not_found"), (2, "not_found")]
    assert [(r.product_id, r.new_quantity) for r in balances.collect()] == [(1, -8)]
    assert [r.id for r in new_ledger.collect()] == [11]


def test_post_then_reverse_restores_balances(spark):
    catalog = {1: 5, 2: 0}
    reqs = [request(1, 1, "in", 3), request(2, 2, "in", 4), request(3, 1, "out", 6), request(4, 2, "out", 1)]
    cat = frame(spark, "products", [product(pid, quantity=q) for pid, q in catalog.items()])
    outcomes = posting.post_movements(cat, frame(spark, "movement_requests", reqs))
    accepted = outcomes.where("status = 'accepted'")
    new_cat = posting.closing_balances(cat, accepted, AS_OF)
    added = posting.new_ledger_rows(frame(spark, "movement_requests", reqs).join(accepted.select("seq"), "seq", "left_semi"), 100, AS_OF)
    ids = added.selectExpr("CAST(id - 100 AS INT) AS position", "id")
    _, balances, _ = posting.reverse_transactions(new_cat, added, ids)
    restored = {r.product_id: r.new_quantity for r in balances.collect()}
    assert restored == catalog


def test_delete_cascades_and_reports_unknown_ids(spark):
    cat = frame(spark, "products", [product(1), product(2)])
    ledger = frame(spark, "stock_transactions", [movement(1, 1, "in", 1, AS_OF), movement(2, 1, "in", 1, AS_OF), movement(3, 3, "in", 1, AS_OF)])
    ids = spark.createDataFrame([(1,), (1,), (3,)], "id BIGINT")
    outcomes, new_cat, new_ledger = posting.delete_products(cat, ledger, ids)
    assert sorted((r.id, r.status, r.ledger_rows) for r in outcomes.collect()) == [(1, "deleted", 2), (3, "not_found", 0)]
    assert [r.id for r in new_cat.collect()] == [2]
    assert [r.id for r in new_ledger.collect()] == [3]


def test_sample_feed_matches_sequential_model(spark, medium):
    from stockroom.sources.tables import read_table

    cat = read_table(spark, medium, "products")
    reqs_df = read_table(spark, medium, "movement_requests")
    catalog = {r.id: r.quantity for r in cat.select("id", "quantity").collect()}
    reqs = [r.asDict() for r in reqs_df.collect()]
    got = {r.seq: (r.status, r.previous_quantity, r.new_quantity, r.available) for r in posting.post_movements(cat, reqs_df).collect()}
    assert got == sequential_post(catalog, reqs)
    batch_rows = posting.apply_batches(cat, reqs_df).collect()
    got_b = {r.seq: (r.position, r.status, r.committed, r.previous_quantity, r.new_quantity, r.available) for r in batch_rows}
    want_b, _ = sequential_batches(catalog, reqs)
    assert got_b == want_b


def test_stock_in_and_out_entry_points(spark):
    cat = frame(spark, "products", [product(1, quantity=10)])
    ops = frame(spark, "movement_requests", [request(1, 1, None, 4), request(2, 1, None, 20)])
    assert [r.status for r in posting.stock_in(cat, ops).orderBy("seq").collect()] == ["accepted", "accepted"]
    out = {r.seq: (r.status, r.available) for r in posting.stock_out(cat, ops).collect()}
    assert out == {1: ("accepted", None), 2: ("insufficient_stock", 6)}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from([1, 2]), st.booleans(), st.integers(min_value=1, max_value=12)), min_size=1, max_size=60),
    st.integers(min_value=0, max_value=15),
    st.sampled_from([1, 2, 3, 7]),
)
def test_fold_with_small_chunks_equals_sequential_model(spark, rows, opening, chunk):
    valid = spark.createDataFrame(
        [(i + 1, pid, out, q, opening) for i, (pid, out, q) in enumerate(rows)],
        "seq BIGINT, product_id BIGINT, is_out BOOLEAN, quantity BIGINT, opening BIGINT",
    )
    reqs = [request(i + 1, pid, "out" if out else "in", q) for i, (pid, out, q) in enumerate(rows)]
    want = sequential_post({1: opening, 2: opening}, reqs)
    for df in (posting.guarded_fold(valid, chunk_size=chunk), posting.fold_with_fast_path(valid, chunk_size=chunk)):
        got = {r.seq: (r.status, r.previous_quantity, r.new_quantity, r.available) for r in df.collect()}
        assert got == want


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.booleans(), st.integers(1, 12)), min_size=1, max_size=60),
    st.integers(-8, 30),
    st.integers(1, 9),
)
def test_chunk_maps_hold_every_balance_that_can_occur(rows, opening, size):
    """The range of a chunk's map, and its entry for the true opening balance, against plain folding."""
    balance, floor, total, fallen, largest = opening, min(0, opening), 0, None, 0
    for start in range(0, len(rows), size):
        chunk = np.array([-q if out else q for out, q in rows[start : start + size]])
        low = total + max(opening, floor - fallen) if start else opening
        width = max(0, largest - 1 - floor) if start else 0
        assert low <= balance <= low + width
        sums = np.cumsum(chunk)
        # the balance before request i with which no later withdrawal is refused
        need = np.array([max((-sums[j] + (sums[i - 1] if i else 0) for j in range(i, len(chunk)) if chunk[j] < 0), default=np.nan) for i in range(len(chunk))])
        found = ChunkMap(low, width)
        found.apply(chunk, need)
        closing = balance
        for step in chunk.tolist():
            closing += step if step > 0 or closing >= -step else 0
        assert found.closings()[balance - low] == closing
        fallen = min(total + int(sums.min()), fallen if fallen is not None else total + int(sums.min()))
        total, balance, largest = total + int(sums[-1]), closing, max([largest, *(-chunk[chunk < 0]).tolist()])


def test_products_with_a_huge_withdrawal_are_followed_in_order(spark, monkeypatch):
    monkeypatch.setattr(balance_maps, "WIDEST", 50)
    reqs = [request(i, 1 + i % 2, "in" if i % 3 == 0 else "out", 90 if i == 11 else i % 7 + 1) for i in range(1, 60)]
    valid = spark.createDataFrame([(r["seq"], r["product_id"], r["type"] == "out", r["quantity"], 5) for r in reqs], "seq BIGINT, product_id BIGINT, is_out BOOLEAN, quantity BIGINT, opening BIGINT")
    got = {r.seq: (r.status, r.previous_quantity, r.new_quantity, r.available) for r in posting.guarded_fold(valid, chunk_size=8).collect()}
    assert got == sequential_post({1: 5, 2: 5}, reqs)


def test_a_busy_product_is_looked_ahead_in_parallel_and_linear_time(spark, monkeypatch):
    looked, stored = [], posting._stored
    monkeypatch.setattr(posting, "_stored", lambda rows, label: looked.append(rows) or stored(rows, label))
    valid = spark.range(4000).selectExpr("id AS seq", "1L AS product_id", "id % 2 = 0 AS is_out", "5L AS quantity", "0L AS opening").repartition("product_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        posting.guarded_fold(valid, chunk_size=100)
        assert looked[0].select(F.spark_partition_id()).distinct().count() > 1
        # a frame up to the last row is computed anew for every row
        assert "unboundedfollowing" not in looked[0]._jdf.queryExecution().executedPlan().toString().lower()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_closely_dependent_batches_far_apart_take_one_round(spark, monkeypatch):
    written, write = [], batch_rounds.write_table
    monkeypatch.setattr(batch_rounds, "write_table", lambda rows, path: written.append(path.rpartition("/")[2]) or write(rows, path))
    reqs = [request(1 + i * 100_000, 1, "in" if i % 3 == 2 else "out", 5, batch_id=i) for i in range(9)]
    reqs += [request(2 + i * 100_000, 42, "in", 5, batch_id=100 + i) for i in range(9)]
    cat = frame(spark, "products", [product(1, quantity=5)])
    got = {r.seq: (r.position, r.status, r.committed, r.previous_quantity, r.new_quantity, r.available) for r in posting.apply_batches(cat, frame(spark, "movement_requests", reqs)).collect()}
    assert got == sequential_batches({1: 5}, reqs)[0]
    assert "round-1" in written and "round-2" not in written
