"""Ledger changes as set-based jobs: posting, all-or-nothing batches, reversal, deletion, purges.

Requests are DataFrames ordered by a unique ``seq``; a redelivered copy of a
request repeats its row with the same ``seq`` and counts once.  Every job
returns an outcome per request and the new tables; inputs are never changed.

Checks run in a fixed order and the first failure wins:

``invalid``            product id missing, type missing or empty, quantity missing or not above 0
``not_found``          the product is not in the catalog
``invalid_type``       type is not exactly ``in`` or ``out``
``insufficient_stock`` a withdrawal above the running balance (the balance is returned as ``available``)

A receipt is always accepted and reaching exactly 0 is allowed.  The last
check is a guarded fold: a refused withdrawal leaves the balance unchanged,
so later rows see a different balance than a plain running sum would give.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions import as_timestamp, direction
from stockroom.functions.sequencing import running_sum
from stockroom.functions.shipping import ship_by_value
from stockroom.operators.balance_maps import chunk_openings
from stockroom.operators.batch_rounds import decide_batches
from stockroom.session import checkpoint_root, new_work_dir
from stockroom.sources.writers import write_table

ship_by_value(__name__)

OUTCOME_SCHEMA = "seq BIGINT, product_id BIGINT, status STRING, previous_quantity BIGINT, new_quantity BIGINT, available BIGINT"


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the shared checkpoint folder and read back, for results that several branches use."""
    return write_table(rows, f"{new_work_dir(rows.sparkSession, label)}/rows")


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies (identical rows) are dropped."""
    return requests.dropDuplicates(["seq"])


def check_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Requests with ``opening`` (the product's stored balance) and ``local_status``.

    ``local_status`` holds the first failing check that needs no balance, or
    NULL when the request still has to pass the balance check.
    """
    cat = products.select(F.col("id").alias("__pid"), F.col("quantity").cast("bigint").alias("opening"))
    joined = requests.join(cat, requests["product_id"] == cat["__pid"], "left")
    status = (
        F.when(
            F.col("product_id").isNull()
            | F.col("type").isNull()
            | (F.col("type") == "")
            | F.col("quantity").isNull()
            | (F.col("quantity") <= 0),
            F.lit("invalid"),
        )
        .when(F.col("__pid").isNull(), F.lit("not_found"))
        .when(~F.col("type").isin("in", "out"), F.lit("invalid_type"))
    )
    return joined.withColumn("local_status", status).drop("__pid")


def _fold_partition(batches):
    """Guarded fold over rows sorted by (group, product_id, seq); the balance is carried across the batches of a piece.

    Each row carries ``need``: the smallest balance before it with which no
    withdrawal from it to the end of its chunk is refused (NaN when none
    follows).  When the balance meets it, the rest of the chunk is applied
    at once with numpy; otherwise rows are stepped one by one.
    """
    current = None
    balance = 0
    for pdf in batches:
        n = len(pdf)
        group = pdf["fold_group"].to_numpy(dtype="int64")
        pid = pdf["product_id"].to_numpy(dtype="int64")
        chunk = pdf["chunk"].to_numpy(dtype="int64")
        piece = pdf["piece"].to_numpy(dtype="int64")
        qty = pdf["quantity"].to_numpy(dtype="int64")
        is_out = pdf["is_out"].to_numpy(dtype=bool)
        opening = pdf["opening"].to_numpy(dtype="int64")
        need = pdf["need"].to_numpy(dtype="float64", na_value=np.nan)
        signed = np.where(is_out, -qty, qty)
        starts = np.flatnonzero(
            np.r_[True, (group[1:] != group[:-1]) | (pid[1:] != pid[:-1]) | (chunk[1:] != chunk[:-1])]
        )
        ends = np.r_[starts[1:], n]
        segment_end = np.repeat(ends, ends - starts)
        prev = np.zeros(n, dtype="int64")
        new = np.zeros(n, dtype="int64")
        refused = np.zeros(n, dtype=bool)
        i = 0
        while i < n:
            key = (group[i], pid[i], piece[i])
            if key != current:
                current = key
                balance = int(opening[i])
            if np.isnan(need[i]) or balance >= need[i]:
                j = int(segment_end[i])
                run = balance + np.cumsum(signed[i:j])
                new[i:j] = run
                prev[i:j] = run - signed[i:j]
                balance = int(run[-1])
                i = j
                continue
            prev[i] = balance
            if is_out[i] and qty[i] > balance:
                refused[i] = True
            else:
                balance += int(signed[i])
                new[i] = balance
            i += 1
        yield pd.DataFrame(
            {
                "seq": pdf["seq"].to_numpy(dtype="int64"),
                "product_id": pid,
                "status": np.where(refused, "insufficient_stock", "accepted"),
                "previous_quantity": _masked(prev, refused),
                "new_quantity": _masked(new, refused),
                "available": _masked(prev, ~refused),
            }
        )


def _masked(values, hide):
    """A nullable int64 column with NULL where ``hide`` is true."""
    return pd.Series(values, dtype="Int64").mask(hide)


def guarded_fold(valid: DataFrame, group: str | None = None, chunk_size: int = 65536) -> DataFrame:
    """Apply balance-checked requests per product (and optional ``group``) in ``seq`` order.

    ``valid`` holds ``seq, product_id, is_out, quantity, opening`` (the balance
    before the group's first row).  Each product's rows are cut into chunks of at most
    ``chunk_size`` consecutive ``seq``; ``chunk_openings`` finds the balance at the start of each,
    and all chunks are then folded in parallel, streaming Arrow batches with one balance held.

    Before the fold, windows bounded by chunks give each row the balance it needs to
    pass the rest of its chunk; the fold applies such clean stretches with
    numpy instead of stepping through them.
    """
    g = F.col(group).cast("bigint") if group else F.lit(0).cast("bigint")
    signed = F.when(F.col("is_out"), -F.col("quantity")).otherwise(F.col("quantity"))
    rows = valid.select(
        g.alias("fold_group"),
        "seq",
        "product_id",
        "is_out",
        F.col("quantity").cast("bigint"),
        "opening",
        F.floor(F.col("seq") / F.lit(int(chunk_size))).cast("bigint").alias("chunk"),
    ).repartition("fold_group", "product_id", "chunk")  # rows that arrive by product alone would keep a busy one in one task
    chunk = Window.partitionBy("fold_group", "product_id", "chunk")
    before = F.coalesce(F.sum(signed).over(chunk.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("before", before).withColumn("__reach", F.when(F.col("is_out"), F.col("quantity") - F.col("before")))
    # from the last row backwards: a frame that ends at the last row would be read anew for every row
    ahead = chunk.orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = _stored(rows.withColumn("need", (F.max("__reach").over(ahead) + F.col("before")).cast("bigint")).drop("__reach"), "risky-requests")
    ends = rows.agg(F.min("chunk"), F.max("chunk")).first()
    if ends[0] == ends[1]:
        rows = rows.withColumn("piece", F.col("chunk"))
    else:
        rows = rows.drop("opening").join(chunk_openings(rows), ["fold_group", "product_id", "chunk"])
    return (
        rows.drop("before")
        .repartition("fold_group", "product_id", "piece")
        .sortWithinPartitions("fold_group", "product_id", "seq")
        .mapInPandas(_fold_partition, OUTCOME_SCHEMA)
    )


def fold_with_fast_path(valid: DataFrame, group: str | None = None, chunk_size: int = 65536) -> DataFrame:
    """Outcomes of balance-checked requests: exact running sums up to the first refusal, then the fold.

    Up to a product's first refused withdrawal every request is accepted, so
    a running sum is exact there.  The running sum is computed in the JVM with
    the chunked, skew-safe ``running_sum``; only the rows from each first
    refusal on go through the sequential fold, starting from the exact
    balance at that point.  The running balances are stored once, since the
    refusals and both kinds of rows are read from them.
    """
    keys = [group, "product_id"] if group else ["product_id"]
    signed = F.when(F.col("is_out"), -F.col("quantity")).otherwise(F.col("quantity"))
    ran = running_sum(valid, keys, ["seq"], signed, F.floor(F.col("seq") / F.lit(65536)), "__before", inclusive=False)
    ran = _stored(ran.withColumn("__balance", F.col("opening") + F.col("__before")).drop("__before", "opening"), "running-balances")
    refusals = (
        ran.where(F.col("is_out") & (F.col("quantity") > F.col("__balance")))
        .groupBy(*keys)
        .agg(F.min("seq").alias("__first_refusal"), F.min_by("__balance", "seq").alias("__tail_opening"))
    )
    marked = ran.join(refusals, keys, "left")
    in_tail = F.coalesce(F.col("seq") >= F.col("__first_refusal"), F.lit(False))
    exact = marked.where(~in_tail).select(
        "seq",
        "product_id",
        F.lit("accepted").alias("status"),
        F.col("__balance").alias("previous_quantity"),
        (F.col("__balance") + signed).cast("bigint").alias("new_quantity"),
        F.lit(None).cast("bigint").alias("available"),
    )
    tail_cols = ["seq", "product_id", "is_out", "quantity", F.col("__tail_opening").alias("opening")]
    if group:
        tail_cols.append(group)
    tail = marked.where(in_tail).select(*tail_cols)
    return exact.unionByName(guarded_fold(tail, group, chunk_size))


def post_movements(products: DataFrame, requests: DataFrame) -> DataFrame:
    """One outcome per distinct ``seq`` for independent stock-in and stock-out requests.

    ``seq, product_id, status, previous_quantity, new_quantity, available``.
    Checks that need no balance run as joins, and their result is stored once;
    the balance check runs through ``fold_with_fast_path`` per product.
    """
    checked = check_requests(dedupe_requests(requests), products)
    checked = _stored(checked.select("seq", "product_id", "type", "quantity", "opening", "local_status"), "checked-requests")
    failed = checked.where(F.col("local_status").isNotNull()).select(
        "seq",
        "product_id",
        F.col("local_status").alias("status"),
        F.lit(None).cast("bigint").alias("previous_quantity"),
        F.lit(None).cast("bigint").alias("new_quantity"),
        F.lit(None).cast("bigint").alias("available"),
    )
    valid = checked.where(F.col("local_status").isNull()).select(
        "seq", "product_id", (F.col("type") == "out").alias("is_out"), F.col("quantity").cast("bigint"), "opening"
    )
    return failed.unionByName(fold_with_fast_path(valid))


def stock_in(products: DataFrame, receipts: DataFrame) -> DataFrame:
    """Receipts (requests without a direction) applied as ``in`` movements; outcomes as ``post_movements``."""
    return post_movements(products, receipts.withColumn("type", F.lit("in")))


def stock_out(products: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Withdrawals applied as ``out`` movements, each refused when above the running balance."""
    return post_movements(products, withdrawals.withColumn("type", F.lit("out")))


def stored_balance(balance: str) -> Column:
    """``balance`` as the catalog's 32-bit quantity, held within its range."""
    return F.greatest(F.least(F.col(balance), F.lit(2**31 - 1)), F.lit(-(2**31))).cast("int")


def closing_balances(products: DataFrame, accepted: DataFrame, as_of, order: str = "seq") -> DataFrame:
    """The catalog with each product's balance after its last accepted request (``updated_at = as_of``).

    ``accepted`` holds ``product_id, new_quantity`` and the ``order`` column.
    The catalog stores 32-bit balances: one beyond that range is stored as the
    range's end, so that it can't fail the other products' changes.  The
    outcomes tell the exact balance.
    """
    last = accepted.groupBy("product_id").agg(F.max_by("new_quantity", order).alias("__closing"))
    joined = products.join(last, products["id"] == last["product_id"], "left")
    changed = F.col("__closing").isNotNull()
    return joined.select(
        *[
            F.when(changed, stored_balance("__closing")).otherwise(F.col("quantity")).alias("quantity")
            if c == "quantity"
            else F.when(changed, as_timestamp(as_of)).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at"
            else products[c]
            for c in products.columns
        ]
    )


def new_ledger_rows(accepted_requests: DataFrame, first_id: int, as_of, id_order: str = "seq") -> DataFrame:
    """Ledger rows for accepted requests: ids ``first_id + (seq - smallest seq)``, stamped ``as_of``.

    Ids are unique and above every existing id without a global numbering
    pass; gaps are allowed.  Empty references and notes become NULL.
    """
    lowest = accepted_requests.agg(F.min(id_order)).first()[0]
    lowest = 0 if lowest is None else int(lowest)
    return accepted_requests.select(
        (F.lit(int(first_id)) + F.col(id_order) - F.lit(lowest)).cast("bigint").alias("id"),
        F.col("product_id").cast("bigint"),
        F.col("type").alias("transaction_type"),
        F.col("quantity").cast("int"),
        F.when(F.col("reference_number") == "", None).otherwise(F.col("reference_number")).alias("reference_number"),
        F.when(F.col("notes") == "", None).otherwise(F.col("notes")).alias("notes"),
        F.col("created_by"),
        as_timestamp(as_of).alias("created_at"),
    )


def next_id(table: DataFrame, column: str = "id") -> int:
    """One above the largest id (1 for an empty table): auto-increment semantics."""
    top = table.agg(F.max(column)).first()[0]
    return 1 if top is None else int(top) + 1


# ---------------------------------------------------------------- all-or-nothing batches

def apply_batches(products: DataFrame, requests: DataFrame, chunk_size: int = 1 << 18) -> DataFrame:
    """One outcome per request of all-or-nothing batches.

    ``batch_id, seq, position, product_id, status, committed, previous_quantity,
    new_quantity, available``.  Batches run in order of their smallest ``seq``;
    a batch commits only when every request in it passes.

    Within a batch each product's rows are independent of other products, so
    a batch commits exactly when, for each of its products, the committed
    balance meets that product's ``need``.  ``decide_batches`` settles that in parallel rounds over
    one narrow row per (batch, product), each task taking consecutive batches with about ``chunk_size`` of them.
    Row statuses are then folded in parallel per (batch, product) from the balance before the batch.  The
    checked requests and the verdicts are stored in the shared checkpoint folder, since several branches read them.
    """
    reqs = dedupe_requests(requests)
    order = reqs.groupBy("batch_id").agg(F.min("seq").alias("batch_order"))
    reqs = reqs.join(order, "batch_id")
    chunk = F.floor(F.col("seq") / F.lit(65536))
    reqs = running_sum(reqs, ["batch_id"], ["seq"], F.lit(1), chunk, "position", inclusive=False).withColumn(
        "position", F.col("position").cast("int")
    )
    checked = check_requests(reqs, products)
    doomed = checked.groupBy("batch_id").agg(F.max(F.col("local_status").isNotNull()).alias("doomed"))
    checkpoint_root(requests.sparkSession)
    checked = checked.join(doomed, "batch_id").checkpoint(eager=True)
    valid = checked.where(F.col("local_status").isNull()).select(
        "batch_id",
        "batch_order",
        "seq",
        "product_id",
        (F.col("type") == "out").alias("is_out"),
        F.col("quantity").cast("bigint").alias("quantity"),
        "opening",
        "doomed",
    )
    signed = F.when(F.col("is_out"), -F.col("quantity")).otherwise(F.col("quantity"))
    prefixed = running_sum(valid, ["batch_id", "product_id"], ["seq"], signed, chunk, "__pre", inclusive=False)
    needs = prefixed.groupBy("batch_id", "batch_order", "product_id", "opening", "doomed").agg(
        F.max(F.when(F.col("is_out"), F.col("quantity") - F.col("__pre"))).alias("need"),
        F.sum(signed).cast("bigint").alias("net"),
    )
    starts = _stored(decide_batches(needs, chunk_size), "batch-verdicts")
    seeded = valid.join(starts, ["batch_id", "product_id"]).select(
        "seq", "batch_id", "product_id", "is_out", "quantity", F.col("start_balance").alias("opening")
    )
    folded = fold_with_fast_path(seeded, group="batch_id")
    verdicts = starts.groupBy("batch_id").agg(F.min("committed").alias("committed"))
    local = checked.where(F.col("local_status").isNotNull()).select(
        "seq",
        F.col("local_status").alias("status"),
        F.lit(None).cast("bigint").alias("previous_quantity"),
        F.lit(None).cast("bigint").alias("new_quantity"),
        F.lit(None).cast("bigint").alias("available"),
    )
    outcomes = local.unionByName(folded.drop("product_id"))
    meta = checked.select("batch_id", "seq", "position", "product_id", "batch_order").join(verdicts, "batch_id", "left")
    return meta.join(outcomes, "seq").select(
        "batch_id",
        "seq",
        "position",
        "product_id",
        "status",
        F.coalesce(F.col("committed"), F.lit(False)).alias("committed"),
        "previous_quantity",
        "new_quantity",
        "available",
        "batch_order",
    )


# ---------------------------------------------------------------- reversal, deletion, purges


def reverse_transactions(products: DataFrame, ledger: DataFrame, ids: DataFrame):
    """Delete listed ledger rows and undo their effect on the stored balance, with no stock check.

    ``ids`` holds ``position, id``.  The ledger is first cut to the listed ids
    with a semi join (the id list is the small side), so only those rows meet
    the list.  Returns ``(outcomes, balances, new_ledger)``:
    one outcome per position (``reversed`` for the first occurrence of a known
    id, else ``not_found``), the new balance of each affected catalog product
    (stored minus reversed receipts plus every other reversed quantity; it may
    go negative) and the ledger without the reversed rows.
    """
    firsts = ids.groupBy("id").agg(F.min("position").alias("__first"))
    listed = ids.join(firsts, "id")
    wanted = ids.select(F.col("id").alias("__want")).distinct()
    rows = ledger.join(wanted, ledger["id"] == wanted["__want"], "left_semi").select(
        F.col("id").alias("__lid"), F.col("product_id").alias("__pid"), F.col("quantity").alias("__q"), direction().alias("__d"), F.col("created_at").alias("__at")
    )
    matched = listed.join(rows, listed["id"] == rows["__lid"], "left")
    hit = (F.col("position") == F.col("__first")) & F.col("__lid").isNotNull()
    outcomes = matched.select(
        F.col("position").cast("int"),
        F.col("id").cast("bigint"),
        F.when(hit, F.lit("reversed")).otherwise(F.lit("not_found")).alias("status"),
        F.when(hit, F.col("__pid")).alias("product_id"),
        F.when(hit, F.col("__d")).alias("direction"),
        F.when(hit, F.col("__q")).cast("int").alias("quantity"),
        F.when(hit, F.col("__at")).alias("created_at"),
    )
    reversed_rows = outcomes.where(F.col("status") == "reversed")
    delta = reversed_rows.groupBy("product_id").agg(
        F.sum(F.when(F.col("direction") == "in", -F.col("quantity")).otherwise(F.col("quantity"))).cast("bigint").alias("delta")
    )
    cat = products.select("id", "quantity")
    balances = cat.join(delta, cat["id"] == delta["product_id"], "inner").select(
        F.col("id").alias("product_id"),
        F.col("quantity").cast("bigint").alias("previous_quantity"),
        (F.col("quantity") + F.col("delta")).cast("bigint").alias("new_quantity"),
    )
    gone = reversed_rows.select(F.col("id").alias("__gone"))
    new_ledger = ledger.join(gone, ledger["id"] == gone["__gone"], "left_anti")
    return outcomes, balances, new_ledger


def apply_balances(products: DataFrame, balances: DataFrame, as_of) -> DataFrame:
    """The catalog with ``balances`` (``product_id, new_quantity``) applied and ``updated_at = as_of``."""
    b = balances.select(F.col("product_id").alias("__pid"), "new_quantity")
    joined = products.join(b, products["id"] == b["__pid"], "left")
    hit = F.col("__pid").isNotNull()
    cols = []
    for c in products.columns:
        if c == "quantity":
            cols.append(F.when(hit, stored_balance("new_quantity")).otherwise(products["quantity"]).alias("quantity"))
        elif c == "updated_at":
            cols.append(F.when(hit, as_timestamp(as_of)).otherwise(products["updated_at"]).alias("updated_at"))
        else:
            cols.append(products[c])
    return joined.select(*cols)


def delete_products(products: DataFrame, ledger: DataFrame, ids: DataFrame):
    """Delete listed products and, by cascade, their ledger rows.

    Returns ``(outcomes, new_catalog, new_ledger)``; one outcome per distinct id:
    ``deleted`` with its ledger row count, or ``not_found`` with 0.
    """
    wanted = ids.select(F.col(ids.columns[0]).cast("bigint").alias("id")).where(F.col("id").isNotNull()).distinct()
    found = wanted.join(products.select(F.col("id").alias("__pid")), wanted["id"] == F.col("__pid"), "left")
    touched = ledger.join(wanted, ledger["product_id"] == wanted["id"], "left_semi")
    counts = touched.groupBy("product_id").agg(F.count(F.lit(1)).alias("__n"))
    outcomes = found.join(counts, found["id"] == counts["product_id"], "left").select(
        "id",
        F.when(F.col("__pid").isNotNull(), F.lit("deleted")).otherwise(F.lit("not_found")).alias("status"),
        F.when(F.col("__pid").isNotNull(), F.coalesce(F.col("__n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("ledger_rows"),
    )
    deleted = outcomes.where(F.col("status") == "deleted").select(F.col("id").alias("__gone"))
    new_catalog = products.join(deleted, products["id"] == deleted["__gone"], "left_anti")
    new_ledger = ledger.join(deleted, ledger["product_id"] == deleted["__gone"], "left_anti")
    return outcomes, new_catalog, new_ledger


def purge_count(table: DataFrame) -> DataFrame:
    """One row: ``deleted_count``, the number of rows a purge removes."""
    return table.agg(F.count(F.lit(1)).alias("deleted_count"))
