"""Streams over the ledger and the request feed: daily totals, ingest, de-duplication.

Every job writes to a sink with a checkpoint, so stopping and restarting
processes each input row exactly once.  The ledger's timestamps are wall-clock
times without zone; the watermark needs a zoned timestamp, so the event time
is the wall-clock value read as UTC, so one-day windows match calendar
dates of the original values in any session time zone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions import direction
from stockroom.schemas import column_names
from stockroom.sources.writers import with_month


def daily_totals(ledger: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Streaming daily units per direction, tolerating ``lateness`` behind the newest movement.

    Rows further behind the watermark may be dropped; the batch daily trend
    stays the authoritative figure.  The grouping includes a one-day window on
    the event time, so finished days leave the state store.
    """
    rows = ledger.select(
        wall_clock_instant("created_at").alias("event_time"),
        F.to_date("created_at").alias("date"),
        direction().alias("transaction_type"),
        "quantity",
    ).where(F.col("event_time").isNotNull() & F.col("transaction_type").isin("in", "out"))
    return (
        rows.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("day"), "transaction_type")
        .agg(F.min("date").alias("date"), F.sum("quantity").cast("bigint").alias("total_quantity"))
        .select("date", "transaction_type", "total_quantity")
    )


def wall_clock_instant(col: str):
    """A zone-less wall-clock time as the instant with the same reading in UTC.

    Watermarks need zoned timestamps.  Reading the wall clock in UTC, whatever
    the session's zone, makes every one-day window hold exactly one calendar
    date of the original values.
    """
    c = F.col(col)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit("UTC")
    )


def run_daily_totals(ledger: DataFrame, sink: str, checkpoint: str, lateness: str = "1 day", available_now: bool = True):
    """Keep daily totals current: each micro-batch's updated rows go to ``sink/batch_id=<n>``.

    Writing a batch's folder with overwrite makes a replayed batch idempotent;
    ``read_daily_totals`` takes the newest value of each (date, direction).
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (
        daily_totals(ledger, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_totals(spark, sink: str) -> DataFrame:
    """The current daily totals: the value from the newest batch for each (date, direction)."""
    changes = spark.read.schema("date DATE, transaction_type STRING, total_quantity BIGINT, batch_id BIGINT").parquet(sink)
    return (
        changes.groupBy("date", "transaction_type")
        .agg(F.max_by("total_quantity", "batch_id").alias("total_quantity"))
        .orderBy("date", "transaction_type")
    )


def run_ledger_ingest(ledger: DataFrame, sink: str, quarantine: str, checkpoint: str, available_now: bool = True):
    """Load new ledger rows into the conformed ledger (partitioned by month) and quarantine the rest.

    One query reads the stream and keeps the ids that it has seen, so a row delivered again is
    dropped.  Each micro-batch goes to its own folders below ``sink`` and ``quarantine``,
    ``batch_id=<n>``; one that is repeated after a failure replaces them.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.DISK_ONLY)
        d = direction()
        good = with_month(batch.where(d.isin("in", "out")).withColumn("transaction_type", d).select(*column_names("stock_transactions")))
        good.write.mode("overwrite").partitionBy("month").parquet(f"{sink}/batch_id={batch_id}")
        bad = batch.where(~F.coalesce(d.isin("in", "out"), F.lit(False)))
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        batch.unpersist()

    w = ledger.dropDuplicates(["id"]).writeStream.outputMode("append").foreachBatch(store).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_request_dedupe(requests: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Pass the request stream on with redelivered copies (same ``seq``) removed, across restarts."""
    w = (
        requests.dropDuplicates(["seq"])
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
