"""Snapshot writers: every change job writes new tables into a new folder.

Plain Parquet has no multi-table commit, so a job never overwrites a path it
reads.  It writes each changed table under its own output folder and returns
only after all writes succeeded; readers switch to the new folder afterwards.
The ledger is written partitioned by ``month`` (``yyyy-MM`` of ``created_at``)
so that time-bounded reports prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.schemas import column_names


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it read back (which cuts the lineage)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_month(ledger: DataFrame) -> DataFrame:
    """The ledger's partition column: ``created_at`` as ``yyyy-MM`` (NULL without a time)."""
    return ledger.withColumn("month", F.date_format("created_at", "yyyy-MM"))


def write_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Write ledger rows partitioned by month, in the declared column order plus ``month``.

    A REBALANCE on month groups each month's rows into few files while
    adaptive execution splits a month that holds too many rows for one task.
    """
    rows = with_month(ledger.select(*column_names("stock_transactions")))
    rows = rows.hint("rebalance", "month")
    return write_table(rows, path, ["month"])


def write_catalog(products: DataFrame, path: str) -> DataFrame:
    return write_table(products.select(*column_names("products")), path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict, partitions: int = 16) -> None:
    """Append rows to a database table through JDBC, from ``partitions`` parallel connections."""
    df.repartition(partitions).write.jdbc(url, table, mode="append", properties=properties)
