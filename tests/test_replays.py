"""Jobs that run whole logs, against plain sequential models.  The request bodies of the small tables are made up, some of them broken."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest

from stockroom.plans import changes, reports
from stockroom.sources.tables import TABLES, read_table
from tests.helpers import frame, movement, product, request
from tests.test_posting import sequential_post

AS_OF = dt.datetime(2026, 1, 1)


def whole(value):
    try:
        number = decimal.Decimal(str(value))
    except decimal.InvalidOperation:
        return None
    return int(number) if not isinstance(value, bool) and number == int(number) else None


def body_of(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def replay(catalog, bodies):
    """Bodies applied one after another, each all or nothing: ``{payload_id: (status, operations, failed)}`` and the balances."""
    balances, out = dict(catalog), {}
    for b in sorted(bodies, key=lambda b: (b.received_at, b.payload_id)):
        body = body_of(b.body)
        ops = body.get("operations") if isinstance(body, dict) and b.kind == "movement_batch" else [body]
        if not isinstance(body, dict) or not isinstance(ops, list):
            out[b.payload_id] = ("malformed", 0, 0)
            continue
        tentative, failed = dict(balances), 0
        for op in ops:
            kind = {"stock_in": "in", "stock_out": "out"}.get(b.kind, op.get("type"))
            pid, q = whole(op.get("product_id")), whole(op.get("quantity"))
            if pid not in tentative or kind not in ("in", "out") or not q or q <= 0 or (kind == "out" and q > tentative[pid]):
                failed += 1
            else:
                tentative[pid] += q if kind == "in" else -q
        if ops and not failed:
            balances = tentative
        out[b.payload_id] = ("empty" if not ops else "rolled_back" if failed else "committed", len(ops), failed)
    return out, balances


@pytest.fixture()
def tables(spark, scratch):
    """Write tables made here as a location; those not given are empty."""

    def make(**rows):
        for table in TABLES:
            frame(spark, table, rows.get(table, [])).write.parquet(f"{scratch}/start/{table}.parquet")
        return f"{scratch}/start"

    return make


def test_request_log_equals_sequential_replay(spark, medium, scratch):
    bodies = [b for b in read_table(spark, medium, "request_payloads").collect() if b.kind != "product_import"]
    expected, balances = replay({r.id: r.quantity for r in read_table(spark, medium, "products").collect()}, bodies)
    found = changes.replay_request_log(spark, medium, output=f"{scratch}/replayed").collect()
    assert {r.payload_id: (r.status, r.operations, r.failed) for r in found} == expected
    assert {r.id: r.quantity for r in read_table(spark, f"{scratch}/replayed", "products").collect()} == balances
    committed = sum(n for status, n, _ in expected.values() if status == "committed")
    new, old = (read_table(spark, place, "stock_transactions").count() for place in (f"{scratch}/replayed", medium))
    assert new - old == committed


def test_odd_bodies_of_the_request_log(spark, tables):
    texts = ['{"product_id":1,"quantity":"5","type":"out"}', '{"product_id":1,"quantity":1e1}', '[{"product_id":1,"quantity":5}]', '{"product_id":1,"quantity":2} {}', "null", '{"product_id":"1","quantity":2.0}']
    payloads = [{"payload_id": i, "kind": "stock_in", "received_at": AS_OF, "body": text} for i, text in enumerate(texts)]
    payloads.append({"payload_id": 9, "kind": "movement_batch", "received_at": AS_OF, "body": '{"operations": [{"product_id":1,"type":"out","quantity":20},{"product_id":1,"type":"out","quantity":8}]}'})
    found = changes.replay_request_log(spark, tables(products=[product(1, quantity=5)], request_payloads=payloads)).collect()
    assert [r.status for r in found] == ["committed", "committed", "malformed", "malformed", "malformed", "committed", "rolled_back"]
    assert found[-1][2:] == (2, 1)


def test_product_bodies_equal_sequential_import(spark, medium, scratch):
    bodies = [b for b in read_table(spark, medium, "request_payloads").collect() if b.kind == "product_import"]
    codes, expected = {r.code.lower() for r in read_table(spark, medium, "products").collect()}, {}
    for b in sorted(bodies, key=lambda b: (b.received_at, b.payload_id)):
        body = body_of(b.body)
        items = [body] if isinstance(body, dict) else body
        if not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
            expected[b.payload_id] = ("malformed", 0, 0)
            continue
        if any(i.get(f) in (None, "") or (f == "price" and float(i[f]) == 0) for i in items for f in ("name", "type", "brand", "price", "quantity")):
            expected[b.payload_id] = ("rejected", len(items), 0)
            continue
        inserted = 0
        for item in items:
            code = (item.get("code") or "").strip() and item["code"].lower()
            if whole(item["quantity"]) is None or (code and code in codes):
                continue
            inserted += 1
            codes |= {code} if code else set()
        expected[b.payload_id] = ("imported", len(items), inserted)
    found = changes.import_product_bodies(spark, medium, output=f"{scratch}/imported").collect()
    assert {r.payload_id: (r.status, r.products, r.inserted) for r in found} == expected
    catalog = read_table(spark, f"{scratch}/imported", "products").collect()
    assert len(catalog) == read_table(spark, medium, "products").count() + sum(n for _, _, n in expected.values())
    assert len({r.id for r in catalog}) == len(catalog)


def test_odd_product_bodies(spark, tables):
    item = {"name": "Red Pen", "type": "Pens", "brand": "B", "price": 2, "quantity": 1}
    texts = [[item, item | {"code": " "}, item | {"code": "C00001"}, item | {"quantity": 1.5}, item | {"price": "two"}, item | {"code": "x"}, item | {"code": "X"}], [None], [], item | {"price": 0}, item | {"price": "3", "quantity": "4"}, 5]
    payloads = [{"payload_id": i, "kind": "product_import", "received_at": AS_OF, "body": json.dumps(text)} for i, text in enumerate(texts)]
    found = changes.import_product_bodies(spark, tables(products=[product(1)], request_payloads=payloads)).collect()
    assert [tuple(r)[1:] for r in found] == [("imported", 7, 3), ("malformed", 0, 0), ("imported", 0, 0), ("rejected", 1, 0), ("imported", 1, 1), ("malformed", 0, 0)]


def test_reorder_list_after_posting(spark, tables):
    day = AS_OF - dt.timedelta(days=40)
    location = tables(
        products=[product(1, quantity=60), product(2, quantity=0), product(3, quantity=80), product(4, quantity=49)],
        stock_transactions=[movement(1, 1, " IN", 5, day), movement(2, 4, "out", 7, day), movement(3, 4, "OUT", 3, AS_OF)],
        movement_requests=[request(1, 1, "out", 45), request(2, 2, "in", 30), request(3, 3, "out", 81), request(4, 1, "out", 16)],
    )
    rows = {r.id: tuple(r)[3:] for r in changes.post_and_reorder(spark, location).collect()}
    assert rows == {1: (15, 85, day, 45), 2: (30, 50, AS_OF, 0), 4: (49, 50, None, 3)}


def test_reorder_list_of_the_sample_feed(spark, small):
    requests = [r.asDict() for r in read_table(spark, small, "movement_requests").collect()]
    balances = {r.id: r.quantity for r in read_table(spark, small, "products").collect()}
    outcomes = sequential_post(balances, requests)
    for r in sorted(requests, key=lambda r: r["seq"]):
        if outcomes[r["seq"]][0] == "accepted":
            balances[r["product_id"]] = outcomes[r["seq"]][2]
    assert {r.id: r.quantity for r in changes.post_and_reorder(spark, small).collect()} == {i: q for i, q in balances.items() if q < 50}


def test_archiving_twice_changes_nothing(spark, small, scratch):
    first = changes.archive_closed_years(spark, small, output=f"{scratch}/archived")
    assert first.count() > 0 and changes.archive_closed_years(spark, f"{scratch}/archived").count() == 0
    assert read_table(spark, f"{scratch}/archived", "stock_transactions").count() + first.groupBy().sum("movements").first()[0] == read_table(spark, small, "stock_transactions").count()


def test_reversals_write_ids_and_readers_leave_them_out(spark, tables, scratch):
    at = AS_OF - dt.timedelta(days=5)
    location = tables(products=[product(1, quantity=9)], stock_transactions=[movement(i, 1, "in", i, at) for i in range(1, 6)], movement_requests=[request(1, 1, "in", 50)])
    changes.reverse_transactions(spark, location, spark.createDataFrame([(0, 5), (1, 2)], "position BIGINT, id BIGINT"), AS_OF, f"{scratch}/reversed")
    assert {r.id for r in reports.list_transactions(spark, f"{scratch}/reversed").collect()} == {1, 3, 4}
    # the next movement takes the id of a reversed one and is not taken for it
    changes.post_stock_movements(spark, f"{scratch}/reversed", AS_OF, f"{scratch}/posted")
    assert {(r.id, r.quantity) for r in read_table(spark, f"{scratch}/posted", "stock_transactions").collect()} == {(1, 1), (3, 3), (4, 4), (5, 50)}
    assert sum(r.movements for r in changes.compact_ledger(spark, f"{scratch}/posted", f"{scratch}/compact").collect()) == 4
    assert read_table(spark, f"{scratch}/compact", "stock_transactions").count() == 4
