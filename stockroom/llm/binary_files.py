"""Write and read whole binary files through Spark's own file writers.

Spark has a reader for binary files but no writer.  Its text writer puts a value's
bytes into a file as they are, followed by a line end, so a file of any binary
format can be written as one value without its last byte, with that byte as the line
end.  Spark's commit protocol then covers failed, repeated and speculative tasks,
and the target may be any file system that Spark knows.

Large files are better written as sections, each closed by a mark that its content
doesn't hold: tasks then keep one section in memory, not the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_files(contents: DataFrame, folder: str, last_byte: int) -> None:
    """One file per row of the binary column ``content``, which leaves out each file's last byte."""
    writer = contents.select(F.col("content").cast("string")).write.mode("errorifexists")
    writer.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", chr(last_byte)).text(folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """``content`` of every file in the folder that holds any bytes."""
    return spark.read.format("binaryFile").load(folder).where("length > 0").select("content")


def write_sections(contents: DataFrame, folder: str, end: str) -> None:
    """One file per task, with the binary column ``content`` of its rows, each followed by ``end``."""
    writer = contents.select(F.col("content").cast("string")).write.mode("errorifexists")
    writer.option("maxRecordsPerFile", 0).option("lineSep", end).text(folder)


def read_sections(spark: SparkSession, folder: str, end: str) -> DataFrame:
    """``content`` of every section in the folder's files."""
    return spark.read.option("lineSep", end).text(folder).select(F.col("value").cast("binary").alias("content"))
