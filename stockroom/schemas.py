"""Declared schemas of every table, as Spark DDL.

Tables are never schema-inferred: a reader applies these so that a file with a
drifted or missing column fails loudly or yields typed NULLs.
Timestamps are business wall-clock times without zone (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DDL = {
    "products": (
        "id BIGINT, name STRING, code STRING, type STRING, brand STRING, price DECIMAL(10,2), "
        "quantity INT, image STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "stock_transactions": (
        "id BIGINT, product_id BIGINT, transaction_type STRING, quantity INT, reference_number STRING, "
        "notes STRING, created_by STRING, created_at TIMESTAMP_NTZ"
    ),
    "users": (
        "id BIGINT, username STRING, password STRING, email STRING, firstname STRING, lastname STRING, "
        "role STRING, created_at TIMESTAMP_NTZ, profile_picture STRING"
    ),
    "user_requests": (
        "id BIGINT, username STRING, password STRING, email STRING, processed BOOLEAN, "
        "processed_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ"
    ),
    "password_resets": (
        "id BIGINT, user_id BIGINT, token_hash STRING, expires_at TIMESTAMP_NTZ, used BOOLEAN, "
        "created_at TIMESTAMP_NTZ"
    ),
    "movement_requests": (
        "seq BIGINT, batch_id BIGINT, product_id BIGINT, type STRING, quantity INT, reference_number STRING, "
        "notes STRING, created_by STRING, received_at TIMESTAMP_NTZ"
    ),
    "product_requests": (
        "seq BIGINT, batch_id BIGINT, action STRING, id BIGINT, name STRING, code STRING, type STRING, "
        "brand STRING, price DECIMAL(10,2), quantity INT, date TIMESTAMP_NTZ, image STRING"
    ),
    "account_requests": (
        "seq BIGINT, batch_id BIGINT, action STRING, username STRING, password STRING, email STRING, "
        "firstname STRING, lastname STRING, role STRING"
    ),
    "account_updates": (
        "seq BIGINT, action STRING, request_id BIGINT, user_id BIGINT, email STRING, firstname STRING, "
        "lastname STRING, role STRING, issued_at TIMESTAMP_NTZ"
    ),
    "request_payloads": "payload_id BIGINT, kind STRING, received_at TIMESTAMP_NTZ, body STRING",
}


def schema(table: str) -> StructType:
    """The StructType of a table."""
    return StructType.fromDDL(DDL[table])


def column_names(table: str) -> list[str]:
    return [f.name for f in schema(table).fields]
