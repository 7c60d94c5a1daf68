"""Data-quality operators: double postings and declared-constraint audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions import DIRECTIONS, direction


def find_double_postings(ledger: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Ledger rows that repeat the row with the preceding id a few seconds later.

    A double posting repeats its predecessor's product, direction text,
    quantity, reference and time plus up to ``max_gap_seconds``.  Pairing on
    ``id = previous id + 1`` is an equi-join on a unique key, so no key ever
    pairs more than two rows.
    """
    cur = ledger.alias("cur")
    prev = ledger.alias("prev")
    cond = (
        (F.col("cur.id") == F.col("prev.id") + 1)
        & (F.col("cur.product_id") == F.col("prev.product_id"))
        & (F.col("cur.transaction_type") == F.col("prev.transaction_type"))
        & (F.col("cur.quantity") == F.col("prev.quantity"))
        & F.col("cur.reference_number").eqNullSafe(F.col("prev.reference_number"))
        & (F.col("cur.created_at") >= F.col("prev.created_at"))
        & (F.col("cur.created_at") <= F.col("prev.created_at") + F.expr(f"INTERVAL {int(max_gap_seconds)} SECONDS"))
    )
    return cur.join(prev, cond, "inner").select("cur.*")


def _violations(df: DataFrame, table: str, checks: list) -> DataFrame:
    """Explode ``(rule, column, condition)`` checks into one row per violated check, in one scan."""
    flagged = F.array(
        *[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))) for rule, col, cond in checks]
    )
    return (
        df.select(F.col("id").alias("row_id"), F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("v"))
        .select(F.lit(table).alias("table_name"), "v.rule", "v.column_name", "row_id")
    )


def _unique_violations(df: DataFrame, table: str, col: str) -> DataFrame:
    """Every row whose value, lower-cased, equals another row's (count per key, then an equi-join back)."""
    key = F.lower(F.col(col))
    dup_keys = df.where(F.col(col).isNotNull()).groupBy(key.alias("__k")).agg(F.count(F.lit(1)).alias("__n")).where(
        F.col("__n") > 1
    )
    return df.select("id", key.alias("__k")).join(dup_keys, "__k").select(
        F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), F.lit(col).alias("column_name"), F.col("id").alias("row_id")
    )


def _orphans(df: DataFrame, table: str, col: str, parent: DataFrame) -> DataFrame:
    keys = parent.select(F.col("id").alias("__pk"))
    return df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("__pk"), "left_anti").select(
        F.lit(table).alias("table_name"), F.lit("fk").alias("rule"), F.lit(col).alias("column_name"), F.col("id").alias("row_id")
    )


def check_constraints(
    products: DataFrame, ledger: DataFrame, users: DataFrame, user_requests: DataFrame, resets: DataFrame
) -> DataFrame:
    """Audit the tables against their declared constraints: one row per violation.

    ``table_name, rule, column_name, row_id``.  Rules: ``unique`` (case-insensitive
    duplicates of products.code, users.username, users.email; every row of a
    duplicate group), ``not_null``, ``enum`` (exact values), ``length`` (in
    characters) and ``fk`` (ledger product and reset-token user).
    """

    def nn(*cols):
        return [("not_null", c, F.col(c).isNull()) for c in cols]

    def ln(limit, *cols):
        return [("length", c, F.length(F.col(c)) > limit) for c in cols]

    parts = [
        _violations(products, "products", nn("name", "code", "type", "price", "quantity") + ln(255, "name") + ln(100, "code", "type", "brand")),
        _violations(
            ledger,
            "stock_transactions",
            nn("product_id", "transaction_type", "quantity")
            + [("enum", "transaction_type", ~F.col("transaction_type").isin("in", "out"))]
            + ln(100, "reference_number")
            + ln(50, "created_by"),
        ),
        _violations(
            users,
            "users",
            nn("username", "password", "email")
            + [("enum", "role", F.col("role").isNotNull() & ~F.col("role").isin("admin", "staff", "user"))]
            + ln(100, "email", "firstname", "lastname")
            + ln(50, "username"),
        ),
        _violations(user_requests, "user_requests", ln(100, "email") + ln(50, "username")),
        _violations(resets, "password_resets", nn("user_id", "token_hash", "expires_at")),
        _unique_violations(products, "products", "code"),
        _unique_violations(users, "users", "username"),
        _unique_violations(users, "users", "email"),
        _orphans(ledger, "stock_transactions", "product_id", products),
        _orphans(resets, "password_resets", "user_id", users),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def screen_catalog(products: DataFrame) -> DataFrame:
    """``products`` with ``reason``: why a row can't be loaded, or NULL.

    ``too_long`` (a text over its column's length), then ``duplicate_code`` (its code equals, ignoring case, that of an accepted
    row with a smaller id).  Only the first row of a code is ever accepted, so one minimum per code decides.
    """
    long = (F.length("name") > 255) | (F.length("code") > 100) | (F.length("type") > 100) | (F.length("brand") > 100)
    rows = products.withColumn("__long", F.coalesce(long, F.lit(False))).withColumn("__code", F.lower("code"))
    firsts = rows.where(~F.col("__long")).groupBy("__code").agg(F.min("id").alias("__first"))
    reason = F.when(F.col("__long"), "too_long").when(F.col("__first") < F.col("id"), "duplicate_code")
    return rows.join(firsts, "__code", "left").select(*products.columns, reason.alias("reason"))


def screen_ledger(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """``ledger`` with ``reason``: ``invalid_type``, ``too_long``, ``no_product`` (not among ``products``), or NULL."""
    known = products.select(F.col("id").alias("__pid")).distinct()
    long = (F.length("reference_number") > 100) | (F.length("created_by") > 50)
    reason = (
        F.when(~F.coalesce(direction().isin(*DIRECTIONS), F.lit(False)), "invalid_type").when(long, "too_long").when(F.col("__pid").isNull(), "no_product")
    )
    return ledger.join(known, ledger["product_id"] == known["__pid"], "left").select(*ledger.columns, reason.alias("reason"))
