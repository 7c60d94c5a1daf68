"""Small helpers for building test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal

from stockroom.schemas import DDL


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s declared schema from dicts (missing keys are NULL)."""
    from stockroom.schemas import schema

    s = schema(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in s.fields) for r in rows], s)


def product(id, quantity=10, price="10.00", type="Tools", brand="Acme", code=None, name=None, created_at=None, **kw):
    return {
        "id": id,
        "name": name or f"Product {id}",
        "code": code or f"C{id:05d}",
        "type": type,
        "brand": brand,
        "price": decimal.Decimal(price) if price is not None else None,
        "quantity": quantity,
        "image": None,
        "created_at": created_at or dt.datetime(2024, 1, 1),
        "updated_at": None,
        **kw,
    }


def movement(id, product_id, kind, quantity, at, **kw):
    return {"id": id, "product_id": product_id, "transaction_type": kind, "quantity": quantity, "created_at": at, **kw}


def request(seq, product_id, kind, quantity, batch_id=None, received_at=None, **kw):
    return {
        "seq": seq,
        "batch_id": batch_id if batch_id is not None else seq,
        "product_id": product_id,
        "type": kind,
        "quantity": quantity,
        "received_at": received_at or dt.datetime(2025, 1, 1) + dt.timedelta(minutes=seq),
        **kw,
    }


def norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if v is None:
        return ("n",)
    return ("v", v)


def as_multiset(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


__all__ = ["DDL", "as_multiset", "frame", "movement", "norm", "product", "request"]
