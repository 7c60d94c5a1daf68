"""Catalog changes: imports with generated codes, whole-row updates.

Codes are unique case-insensitively, so every code comparison goes through
``lower``.  Requests are ordered by ``seq``; batches run in order of their
smallest ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions import as_timestamp
from stockroom.functions.sequencing import running_sum
from stockroom.schemas import column_names
from stockroom.session import new_work_dir
from stockroom.sources.payloads import whole_number
from stockroom.sources.writers import write_table


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def code_prefix(name: str = "name"):
    """Prefix of a generated code.

    The trimmed name is split on single spaces; with more than one token the
    prefix is the first character of each of the first three tokens (an empty
    token adds nothing), otherwise the first three characters of the untrimmed
    name.  Upper-cased.
    """
    tokens = F.split(F.trim(F.col(name)), " ", -1)
    initials = F.array_join(F.transform(F.slice(tokens, 1, 3), lambda t: F.substring(t, 1, 1)), "")
    return F.upper(F.when(F.size(tokens) > 1, initials).otherwise(F.substring(F.col(name), 1, 3)))


def _code_numbers(codes: DataFrame) -> DataFrame:
    """Every (prefix, number) reading of existing codes: prefix, an optional hyphen, then four or more digits.

    A code with k trailing digits can be read with the prefix absorbing the
    first j digits for any j up to k - 4, and a hyphen before the digits may
    belong to the prefix or be the separator.  Listing every reading lets the
    next-number lookup be an equi-join on the prefix.
    """
    u = F.upper(F.col("code"))
    parsed = codes.select(
        u.alias("u"),
        F.regexp_extract(u, r"^(.*?)(-?)([0-9]+)$", 1).alias("stem"),
        F.regexp_extract(u, r"^(.*?)(-?)([0-9]+)$", 2).alias("hyphen"),
        F.regexp_extract(u, r"^(.*?)(-?)([0-9]+)$", 3).alias("digits"),
    ).where(F.length("digits") >= 4)
    k = F.length("digits")
    absorbed = parsed.select(
        "u", "digits", k.alias("k"), F.explode(F.sequence(F.lit(0), k - 4)).alias("j")
    ).select(
        F.expr("substring(u, 1, length(u) - k + j)").alias("prefix"),
        F.expr("try_cast(substring(digits, j + 1) AS BIGINT)").alias("number"),
    )
    separated = parsed.where(F.col("hyphen") == "-").select(
        F.col("stem").alias("prefix"), F.expr("try_cast(digits AS BIGINT)").alias("number")
    )
    return absorbed.unionByName(separated).where(F.col("number").isNotNull())


def format_code(prefix, number):
    """Prefix plus the number zero-padded to four digits; five or more digits follow a hyphen."""
    return F.when(
        number <= 9999, F.concat(prefix, F.format_string("%04d", number))
    ).otherwise(F.concat(prefix, F.lit("-"), number.cast("string")))


def assign_product_codes(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Codes for create requests with a name and a blank code: ``seq, prefix, code``.

    The number is one above the highest number already used after the prefix
    by any catalog or request code (case-insensitively); rows sharing a prefix
    take consecutive numbers in ``seq`` order.
    """
    needed = requests.where(
        (F.col("action") == "create") & ~_blank("name") & _blank("code")
    ).select("seq", code_prefix().alias("prefix"))
    used = products.select("code").unionByName(requests.select("code")).where(~_blank("code"))
    highest = (
        _code_numbers(used)
        .join(needed.select("prefix").distinct(), "prefix", "left_semi")
        .groupBy("prefix")
        .agg(F.max("number").alias("highest"))
    )
    numbered = running_sum(
        needed, ["prefix"], ["seq"], F.lit(1), F.floor(F.col("seq") / F.lit(65536)), "__rank"
    ).join(highest, "prefix", "left")
    number = F.coalesce(F.col("highest"), F.lit(0)) + F.col("__rank")
    return numbered.select("seq", "prefix", format_code(F.col("prefix"), number).alias("code"))


def _batch_positions(requests: DataFrame) -> DataFrame:
    order = requests.groupBy("batch_id").agg(F.min("seq").alias("batch_order"))
    rows = requests.join(order, "batch_id")
    return running_sum(
        rows, ["batch_id"], ["seq"], F.lit(1), F.floor(F.col("seq") / F.lit(65536)), "position", inclusive=False
    ).withColumn("position", F.col("position").cast("int"))


def import_products(products: DataFrame, requests: DataFrame, first_id: int, as_of):
    """Insert create batches; returns ``(outcomes, inserted_products)``.

    Phase 1: a row missing name, type or brand (NULL or empty), price (NULL or
    0) or quantity rejects its whole batch (``batch_invalid``, with the
    smallest such position as ``first_invalid``).  Phase 2: a row whose code is
    already in the catalog, or was inserted earlier, is ``duplicate_code``;
    others are ``inserted`` with a new id.  Blank codes are generated.
    """
    creates = requests.where(F.col("action") == "create")
    rows = _batch_positions(creates)
    bad = _blank("name") | _blank("type") | _blank("brand") | F.col("price").isNull() | (F.col("price") == 0) | F.col(
        "quantity"
    ).isNull()
    rows = rows.withColumn("__bad", bad)
    verdict = rows.groupBy("batch_id").agg(F.min(F.when(F.col("__bad"), F.col("position"))).alias("first_invalid"))
    rows = rows.join(verdict, "batch_id")
    generated = assign_product_codes(products, requests).select("seq", F.col("code").alias("__generated"))
    rows = rows.join(generated, "seq", "left").withColumn(
        "final_code", F.when(_blank("code"), F.col("__generated")).otherwise(F.col("code"))
    )
    valid = rows.where(F.col("first_invalid").isNull())
    catalog_codes = products.select(F.lower("code").alias("__lc")).distinct()
    firsts = valid.groupBy(F.lower("final_code").alias("__lc")).agg(F.min(F.struct("batch_order", "seq")).alias("__first"))
    marked = (
        rows.withColumn("__lc", F.lower("final_code"))
        .join(catalog_codes.withColumn("__in_catalog", F.lit(True)), "__lc", "left")
        .join(firsts, "__lc", "left")
    )
    inserted = F.col("first_invalid").isNull() & F.col("__in_catalog").isNull() & (
        F.col("__first") == F.struct("batch_order", "seq")
    )
    lowest = creates.agg(F.min("seq")).first()[0] or 0
    new_id = (F.lit(int(first_id)) + F.col("seq") - F.lit(int(lowest))).cast("bigint")
    status = (
        F.when(F.col("first_invalid").isNotNull(), F.lit("batch_invalid"))
        .when(inserted, F.lit("inserted"))
        .otherwise(F.lit("duplicate_code"))
    )
    marked = marked.withColumn("status", status).withColumn("product_id", F.when(F.col("status") == "inserted", new_id))
    needed = ["seq", "batch_id", "status", "first_invalid", "product_id", "code", "final_code", "name", "type", "brand", "price", "quantity", "image", "date"]
    # both results come from these rows, which are decided once
    marked = write_table(marked.select(needed), f"{new_work_dir(products.sparkSession, 'import-products')}/marked")
    outcomes = marked.select(
        "seq",
        "batch_id",
        "status",
        F.col("first_invalid").cast("int"),
        F.col("product_id").cast("bigint"),
        F.when(F.col("first_invalid").isNotNull(), F.col("code")).otherwise(F.col("final_code")).alias("code"),
    )
    new_rows = marked.where(F.col("status") == "inserted").select(
        F.col("product_id").alias("id"),
        "name",
        F.col("final_code").alias("code"),
        "type",
        "brand",
        "price",
        "quantity",
        "image",
        F.col("date").alias("created_at"),
        as_timestamp(as_of).alias("updated_at"),
    )
    return outcomes, new_rows


def update_products(products: DataFrame, requests: DataFrame, as_of):
    """Overwrite catalog rows from update requests; returns ``(outcomes, new_catalog)``.

    Checks: ``invalid`` (id missing; name, code, type or brand blank; price NULL
    or 0; quantity NULL), ``not_found``, ``duplicate_code`` (the code, ignoring
    case, is held by another id in the catalog or by an earlier accepted
    update of another id).  For each id the accepted update with the largest
    ``seq`` replaces the whole row (NULL where the request has NULL).
    """
    updates = requests.where(F.col("action") == "update")
    holders = products.groupBy(F.lower("code").alias("__lc")).agg(
        F.min("id").alias("__min_id"), F.max("id").alias("__max_id")
    )
    ids = products.select(F.col("id").alias("__pid"))
    rows = (
        updates.withColumn("__lc", F.lower("code"))
        .join(holders, "__lc", "left")
        .join(ids, updates["id"] == F.col("__pid"), "left")
    )
    invalid = F.col("id").isNull() | _blank("name") | _blank("code") | _blank("type") | _blank("brand") | F.col(
        "price"
    ).isNull() | (F.col("price") == 0) | F.col("quantity").isNull()
    held_elsewhere = F.col("__min_id").isNotNull() & ~((F.col("__min_id") == F.col("id")) & (F.col("__max_id") == F.col("id")))
    rows = rows.withColumn(
        "__local",
        F.when(invalid, F.lit("invalid"))
        .when(F.col("__pid").isNull(), F.lit("not_found"))
        .when(held_elsewhere, F.lit("duplicate_code")),
    )
    firsts = rows.where(F.col("__local").isNull()).groupBy("__lc").agg(F.min_by("id", "seq").alias("__first_id"))
    rows = rows.join(firsts, "__lc", "left")
    status = F.coalesce(
        F.col("__local"), F.when(F.col("id") == F.col("__first_id"), F.lit("updated")).otherwise(F.lit("duplicate_code"))
    )
    rows = rows.withColumn("status", status)
    outcomes = rows.select("seq", "id", "status")
    winners = (
        rows.where(F.col("status") == "updated")
        .groupBy(F.col("id").alias("__wid"))
        .agg(F.max_by(F.struct("name", "code", "type", "brand", "price", "quantity", "date", "image"), "seq").alias("w"))
    )
    joined = products.join(winners, products["id"] == winners["__wid"], "left")
    hit = F.col("__wid").isNotNull()
    replaced = {"name": "w.name", "code": "w.code", "type": "w.type", "brand": "w.brand", "price": "w.price",
                "quantity": "w.quantity", "image": "w.image", "created_at": "w.date"}
    cols = []
    for c in column_names("products"):
        if c in replaced:
            cols.append(F.when(hit, F.col(replaced[c])).otherwise(products[c]).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, as_timestamp(as_of)).otherwise(products[c]).alias(c))
        else:
            cols.append(products[c])
    return outcomes, joined.select(*cols)


def product_requests(rows: DataFrame) -> DataFrame:
    """Create requests from product objects ``o`` of text fields, each body a batch.

    ``rows`` holds ``seq, payload_id, o``.  Besides a request's columns there are ``missing`` (a required field is absent, empty or a
    price of 0) and ``unread`` (price or quantity is no number).  Blank codes become NULL.
    """
    price, quantity = F.col("o.price").try_cast("decimal(10,2)"), whole_number("o.quantity")
    missing = price == 0
    for field in ("name", "type", "brand", "price", "quantity"):
        missing = missing | F.col(f"o.{field}").isNull() | (F.col(f"o.{field}") == "")
    return rows.select(
        "seq",
        F.col("payload_id").alias("batch_id"),
        F.lit("create").alias("action"),
        "o.name",
        F.when(F.trim("o.code") != "", F.col("o.code")).alias("code"),
        "o.type",
        "o.brand",
        price.alias("price"),
        quantity.alias("quantity"),
        F.lit(None).cast("timestamp_ntz").alias("date"),
        F.lit(None).cast("string").alias("image"),
        F.coalesce(missing, F.lit(False)).alias("missing"),
        (price.isNull() | quantity.isNull()).alias("unread"),
    )
