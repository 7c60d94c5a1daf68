"""Keep product balances current by applying stock requests as they arrive.

Redelivered copies of a ``seq`` are dropped by the stream's de-duplication state.  Each micro-batch is
then put in arrival order (``received_at``, then ``seq``) and posted like any list of requests,
so its outcomes don't depend on how many files it came in, and a busy product is
shared out over tasks.  A late request is applied when it arrives.

A micro-batch writes its outcomes and the balances it leaves into folders with its own number,
starting from those of the batch before.  A batch that is repeated after a failure
overwrites its own folders with the same content, so nothing is lost or applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.sequencing import index_rows
from stockroom.operators.posting import check_requests, fold_with_fast_path
from stockroom.session import new_work_dir
from stockroom.sources.writers import write_table

OUTCOME_SCHEMA = "seq BIGINT, product_id BIGINT, status STRING, balance BIGINT"
ALERT_SCHEMA = "seq BIGINT, product_id BIGINT, received_at TIMESTAMP_NTZ, balance BIGINT, severity STRING"
BALANCE_SCHEMA = "product_id BIGINT, balance BIGINT"


def apply_arrivals(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Outcomes of requests applied in arrival order: ``arrival, seq, product_id, received_at, status, previous_balance, balance``.

    ``products`` holds ``id`` and ``quantity``, the current balance.  Both balances are NULL for ``invalid`` and
    ``not_found`` requests and equal for others that were refused.
    """
    arrived = index_rows(requests, ["received_at", "seq"], "arrival")
    checked = check_requests(arrived, products)
    checked = write_table(
        checked.select("arrival", "seq", "product_id", "received_at", "type", F.col("quantity").cast("bigint"), "opening", "local_status"),
        f"{new_work_dir(requests.sparkSession, 'arrivals')}/rows",
    )
    # a request of no valid type moves nothing, but its outcome tells the balance it met
    unmoved = F.coalesce(F.col("local_status") == "invalid_type", F.lit(False))
    followed = checked.where(F.col("local_status").isNull() | unmoved).select(
        F.col("arrival").alias("seq"), "product_id", (F.coalesce("type", F.lit("")) == "out").alias("is_out"), F.when(unmoved, 0).otherwise(F.col("quantity")).alias("quantity"), "opening"
    )
    folded = fold_with_fast_path(followed).select(
        F.col("seq").alias("arrival"), "status", F.coalesce("previous_quantity", "available").alias("previous_balance"), F.coalesce("new_quantity", "available").alias("balance")
    )
    return checked.join(folded, "arrival", "left").select(
        "arrival", "seq", "product_id", "received_at", F.coalesce("local_status", "status").alias("status"), "previous_balance", "balance"
    )


def outcomes(applied: DataFrame) -> DataFrame:
    return applied.select("seq", "product_id", "status", "balance")


def low_stock_alerts(applied: DataFrame, threshold: int = 50, critical: int = 20) -> DataFrame:
    """One row per withdrawal that takes its product's balance from the threshold or more to below it."""
    severity = F.when(F.col("balance") == 0, "out_of_stock").when(F.col("balance") < critical, "critical").otherwise("low")
    fell = (F.col("status") == "accepted") & (F.col("previous_balance") >= threshold) & (F.col("balance") < threshold)
    return applied.where(fell).select("seq", "product_id", "received_at", "balance", severity.alias("severity"))


def run_balances(
    requests: DataFrame,
    products: DataFrame,
    sink: str,
    checkpoint: str,
    emit: Callable[[DataFrame], DataFrame] = outcomes,
    available_now: bool = True,
):
    """Start (or resume) the stream; returns the StreamingQuery.

    ``requests`` is a streaming DataFrame, ``products`` the catalog with the opening balances.  What
    ``emit`` makes of a micro-batch goes to ``sink/batch_id=<n>``, the balances to a folder under ``checkpoint``.
    """

    def post(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = products.select("id", F.col("quantity").cast("bigint").alias("quantity"))
        if batch_id:
            left = spark.read.schema(BALANCE_SCHEMA).parquet(f"{checkpoint}/balances/{batch_id - 1}")
            current = current.join(left, current["id"] == left["product_id"], "left").select("id", F.coalesce("balance", "quantity").alias("quantity"))
        landed = write_table(batch, f"{new_work_dir(spark, 'micro-batch')}/rows")
        applied = apply_arrivals(landed, current)
        applied = write_table(applied, f"{new_work_dir(spark, 'applied')}/rows")
        last = applied.where("balance is not null").groupBy("product_id").agg(F.max_by("balance", "arrival").alias("balance"))
        if batch_id:
            last = last.unionByName(left.join(last, "product_id", "left_anti"))
        last.write.mode("overwrite").parquet(f"{checkpoint}/balances/{batch_id}")
        emit(applied).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = requests.dropDuplicates(["seq"]).writeStream.foreachBatch(post).option("checkpointLocation", f"{checkpoint}/stream")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
