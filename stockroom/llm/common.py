"""Reading corpus tables, cutting lineage through shared storage, and hash-based draws."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.session import new_work_dir
from stockroom.sources.writers import write_table


def read_corpus(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage in a way that survives lost executors, and gives
    later joins a plain scan on this side, so adaptive execution can split a
    skewed key and broadcast only what it knows to be small.
    """
    return write_table(df, f"{new_work_dir(df.sparkSession, label)}/rows")


def unused_names(docs: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores added until no column of ``docs`` has it."""
    taken, found = {c.lower() for c in docs.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def with_row_numbers(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row that stays the same whenever the rows are read again, and that column's name.

    Rows read from files are numbered by file and place in it, so nothing but a list of
    the files is written.  Other rows are written first.
    """
    number, path, row, before = unused_names(docs, "row_number", "row_file", "row_index", "rows_before")
    try:
        place = docs.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(row))
    except AnalysisException:
        return materialize(docs.withColumn(number, F.monotonically_increasing_id()), "numbered"), number
    files = place.groupBy(path).agg((F.max(row) + 1).alias("rows"))
    # one row per file
    earlier = Window.orderBy(path).rowsBetween(Window.unboundedPreceding, -1)
    files = materialize(files.select(path, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(before)), "files")
    return place.join(files, path).withColumn(number, F.col(before) + F.col(row)).select(*docs.columns, number), number


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a public tokenizer file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unit_hash(*columns: Column | str, seed: int = 0) -> Column:
    """A number in (0, 1) that depends only on the columns' values and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(2**53))
