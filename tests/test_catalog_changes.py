"""Catalog imports, code generation and updates: hand-worked cases and a sequential model."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockroom.operators import catalog_changes
from tests.helpers import frame, product

AS_OF = dt.datetime(2026, 1, 1)


def create(seq, batch_id, code, name="New thing", price="5.00", quantity=1, **kw):
    row = {
        "seq": seq,
        "batch_id": batch_id,
        "action": "create",
        "name": name,
        "code": code,
        "type": "Tools",
        "brand": "Acme",
        "price": decimal.Decimal(price) if price is not None else None,
        "quantity": quantity,
    }
    row.update(kw)
    return row


def update(seq, id, code, **kw):
    row = {"seq": seq, "batch_id": seq, "action": "update", "id": id, "name": f"Renamed {seq}", "code": code, "type": "Tools",
           "brand": "Acme", "price": decimal.Decimal("9.99"), "quantity": 3, "date": None, "image": None}
    row.update(kw)
    return row


def test_repeated_code_in_a_batch(spark):
    cat = frame(spark, "products", [product(1, code="OLD1")])
    reqs = frame(spark, "product_requests", [create(1, 1, "X1"), create(2, 1, "x1"), create(3, 1, "X2")])
    outcomes, inserted = catalog_changes.import_products(cat, reqs, 2, AS_OF)
    got = {r.seq: r.status for r in outcomes.collect()}
    assert got == {1: "inserted", 2: "duplicate_code", 3: "inserted"}
    ids = sorted(r.id for r in inserted.collect())
    assert len(set(ids)) == 2 and min(ids) >= 2


def test_missing_field_rejects_the_whole_batch(spark):
    cat = frame(spark, "products", [product(1)])
    reqs = frame(spark, "product_requests", [create(1, 5, "A1"), create(2, 5, "A2", price="0.00"), create(3, 6, "A3")])
    outcomes, inserted = catalog_changes.import_products(cat, reqs, 2, AS_OF)
    got = {r.seq: (r.status, r.first_invalid) for r in outcomes.collect()}
    assert got == {1: ("batch_invalid", 1), 2: ("batch_invalid", 1), 3: ("inserted", None)}
    assert [r.code for r in inserted.collect()] == ["A3"]


def test_catalog_codes_clash_ignoring_case(spark):
    cat = frame(spark, "products", [product(1, code="ABC0001")])
    reqs = frame(spark, "product_requests", [create(1, 1, "abc0001"), create(2, 1, None), create(3, 1, "")])
    outcomes, inserted = catalog_changes.import_products(cat, reqs, 2, AS_OF)
    rows = {r.seq: r for r in outcomes.collect()}
    assert rows[1].status == "duplicate_code"
    assert rows[2].status == rows[3].status == "inserted"
    assert rows[2].code != rows[3].code and rows[2].code.startswith("NT")


def test_code_prefixes(spark):
    names = ["steel hex bolt m8", "anvil", "ab", "  padded  name x", "a  b"]
    reqs = frame(spark, "product_requests", [create(i + 1, 1, None, name=n) for i, n in enumerate(names)])
    cat = frame(spark, "products", [])
    got = {r.seq: r.prefix for r in catalog_changes.assign_product_codes(cat, reqs).collect()}
    assert got == {1: "SHB", 2: "ANV", 3: "AB", 4: "PN", 5: "AB"}


def test_code_numbers_follow_the_highest_used(spark):
    cat = frame(spark, "products", [product(1, code="SHB0007"), product(2, code="shb-10002"), product(3, code="SHB12")])
    reqs = frame(
        spark,
        "product_requests",
        [create(1, 1, None, name="steel hex bolt"), create(2, 1, None, name="Soft Hand Brush"), create(3, 1, None, name="anvil")],
    )
    got = {r.seq: r.code for r in catalog_changes.assign_product_codes(cat, reqs).collect()}
    assert got == {1: "SHB-10003", 2: "SHB-10004", 3: "ANV0001"}


def test_code_numbers_with_a_digit_in_the_prefix(spark):
    cat = frame(spark, "products", [product(1, code="A10000")])
    reqs = frame(spark, "product_requests", [create(1, 1, None, name="a1"), create(2, 1, None, name="A")])
    got = {r.seq: r.code for r in catalog_changes.assign_product_codes(cat, reqs).collect()}
    assert got == {1: "A10001", 2: "A-10001"}


def sequential_updates(catalog: list[dict], reqs: list[dict]) -> dict:
    ids = {p["id"] for p in catalog}
    before = [(p["id"], p["code"].lower()) for p in catalog]
    claimed: dict = {}
    out = {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        blank = any(r[c] in (None, "") for c in ("name", "code", "type", "brand"))
        if r["id"] is None or blank or r["price"] is None or r["price"] == 0 or r["quantity"] is None:
            out[r["seq"]] = "invalid"
        elif r["id"] not in ids:
            out[r["seq"]] = "not_found"
        else:
            lc = r["code"].lower()
            if any(pid != r["id"] and code == lc for pid, code in before) or claimed.get(lc, r["id"]) != r["id"]:
                out[r["seq"]] = "duplicate_code"
            else:
                claimed[lc] = r["id"]
                out[r["seq"]] = "updated"
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3, 9, None]), st.sampled_from(["C00001", "c00002", "NEW", "new", "", None])), min_size=1, max_size=25))
def test_updates_equal_sequential_model(spark, rows):
    catalog = [product(1), product(2), product(3)]
    reqs = [update(i + 1, pid, code) for i, (pid, code) in enumerate(rows)]
    outcomes, new_cat = catalog_changes.update_products(frame(spark, "products", catalog), frame(spark, "product_requests", reqs), AS_OF)
    assert {r.seq: r.status for r in outcomes.collect()} == sequential_updates(catalog, reqs)
    assert new_cat.count() == 3


def test_last_accepted_update_wins_and_overwrites_nulls(spark):
    catalog = [product(1, image="a.png")]
    reqs = [update(1, 1, "K1", name="First"), update(2, 1, "K2", name="Second"), update(3, 1, "", name="Broken")]
    outcomes, new_cat = catalog_changes.update_products(frame(spark, "products", catalog), frame(spark, "product_requests", reqs), AS_OF)
    (row,) = new_cat.collect()
    assert (row.name, row.code, row.image, row.updated_at) == ("Second", "K2", None, AS_OF)
