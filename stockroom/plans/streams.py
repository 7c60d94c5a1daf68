"""Streaming jobs over the tables under ``location``, run to completion and read back.

Each job reads a table folder as a file stream (new files are picked up as
they land), runs until everything available is processed (``availableNow``)
and returns the sink's final content.  Checkpoints and sinks live in a new
folder under ``spark.checkpoint.dir`` unless ``work`` names one; running a job
again with the same ``work`` folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.schemas import column_names, schema
from stockroom.session import new_work_dir
from stockroom.sources.tables import join_parts, read_table, table_parts, table_path
from stockroom.streaming import balances, ledger


def _has_folder(spark: SparkSession, pattern: str) -> bool:
    """Whether any path that matches is a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return any(found.isDirectory() for found in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or [])


def read_stream(spark: SparkSession, location: str, table: str, one_delivery: bool = False) -> DataFrame:
    """A table under ``location`` as a file stream with its declared schema.

    The table may be one file, a folder of part files or several of either that
    land over time, each named ``<table>*.parquet``; where a snapshot names the table's parts, those
    are read.  It fails if nothing has landed yet.  All that has landed forms one micro-batch.  With ``one_delivery``,
    files that landed one after another are taken one at a time; a folder's part files belong together and never are.
    """
    parts = table_parts(spark, location, table)

    def pattern(path: str) -> str:
        if path == table_path(location, table):
            return f"{location.rstrip('/')}/{table}*.parquet"
        # the stream reader takes a single file only by a pattern, here one that matches it alone
        return path if _has_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"

    patterns = {part.path: pattern(part.path) for part in parts if not part.deletes}
    reader = spark.readStream.schema(schema(table))
    if one_delivery and not any(_has_folder(spark, p) for p in patterns.values()):
        reader = reader.option("maxFilesPerTrigger", 1)
    for p in patterns.values():
        spark.read.schema(schema(table)).parquet(p)  # raises if nothing matches
    return join_parts(spark, parts, lambda path: reader.parquet(patterns[path]).select(*column_names(table)))


def _work(spark: SparkSession, work: str | None, label: str) -> str:
    return work.rstrip("/") if work else new_work_dir(spark, label)


def _apply_requests(spark: SparkSession, location: str, work: str, emit) -> None:
    requests, products = read_stream(spark, location, "movement_requests", True), read_table(spark, location, "products")
    balances.run_balances(requests, products, f"{work}/outcomes", f"{work}/checkpoint", emit).awaitTermination()


def stream_stock_balances(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Apply movement requests as they arrive; one outcome per ``seq`` with the balance after it."""
    w = _work(spark, work, "stream-stock-balances")
    _apply_requests(spark, location, w, balances.outcomes)
    return spark.read.schema(balances.OUTCOME_SCHEMA).parquet(f"{w}/outcomes").drop("batch_id").orderBy("seq")


def stream_low_stock_alerts(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Apply movement requests as they arrive and alert when a withdrawal takes a product below 50 units."""
    w = _work(spark, work, "stream-low-stock-alerts")
    _apply_requests(spark, location, w, balances.low_stock_alerts)
    return spark.read.schema(balances.ALERT_SCHEMA).parquet(f"{w}/outcomes").drop("batch_id").orderBy("seq")


def stream_daily_trend(spark: SparkSession, location: str, work: str | None = None, lateness: str = "1 day") -> DataFrame:
    """Daily stock-in and stock-out totals kept current over the ledger stream.

    Whatever has landed is one micro-batch: rows are late only against earlier
    batches, so the order of a backlog's files can't make any of them late.
    """
    w = _work(spark, work, "stream-daily-trend")
    q = ledger.run_daily_totals(read_stream(spark, location, "stock_transactions"), f"{w}/totals", f"{w}/checkpoint", lateness)
    q.awaitTermination()
    return ledger.read_daily_totals(spark, f"{w}/totals")


def stream_ledger_ingest(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Load the ledger stream into the month-partitioned ledger once, quarantining invalid directions."""
    w = _work(spark, work, "stream-ledger-ingest")
    ledger.run_ledger_ingest(
        read_stream(spark, location, "stock_transactions"), f"{w}/stock_transactions", f"{w}/quarantine", f"{w}/checkpoint"
    ).awaitTermination()
    out = spark.read.schema(schema("stock_transactions").add("month", "string")).parquet(f"{w}/stock_transactions")
    return out.select(*column_names("stock_transactions"), "month").orderBy("id")


def stream_request_dedupe(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """The movement-request stream with redelivered copies removed."""
    w = _work(spark, work, "stream-request-dedupe")
    q = ledger.run_request_dedupe(read_stream(spark, location, "movement_requests"), f"{w}/requests", f"{w}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(schema("movement_requests")).parquet(f"{w}/requests").select(
        *column_names("movement_requests")
    ).orderBy(F.col("seq"))
