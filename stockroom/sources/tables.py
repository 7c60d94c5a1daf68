"""Read the inventory tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import direction, movements
from stockroom.schemas import column_names, schema

SNAPSHOT = "snapshot.parquet"
SNAPSHOT_SCHEMA = "table_name STRING, part INT, path STRING, deletes BOOLEAN"
DAY_TOTALS = "day_totals"

TABLES = (
    "products",
    "stock_transactions",
    "users",
    "user_requests",
    "password_resets",
    "movement_requests",
    "product_requests",
    "account_requests",
    "account_updates",
    "request_payloads",
)


class Part(NamedTuple):
    """Rows of a table, or with ``deletes`` the rows that the parts before it no longer hold."""

    path: str
    deletes: bool = False


def table_path(location: str, table: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{table}.{fmt}"


def read_table(spark: SparkSession, location: str, table: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """One table under ``location`` (``<location>/<table>.<fmt>``, a file or a folder, or what a snapshot there names).

    The declared schema is applied instead of inferring one; Parquet scans then
    prune columns and push filters down to the files.  CSV files cannot tell
    a NULL from an empty string unless they mark NULLs; pass
    ``options={"nullValue": ...}`` with the marker the files use.
    """
    reader = spark.read.schema(schema(table)).options(**(options or {}))
    path = table_path(location, table, fmt)
    if fmt == "parquet":
        return join_parts(spark, table_parts(spark, location, table), lambda part: reader.parquet(part).select(*column_names(table)))
    if fmt == "csv":
        return reader.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def _within(part: DataFrame, since: str | None, until: str | None) -> DataFrame:
    """Only the month folders from ``since`` to ``until``, where there are any."""
    if "month" in part.columns and since is not None:
        part = part.where(F.col("month") >= since)
    if "month" in part.columns and until is not None:
        part = part.where(F.col("month") <= until)
    return part


def read_ledger(spark: SparkSession, location: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """The ledger for a report on the months ``since`` to ``until`` (``yyyy-MM``, both included).

    Where the ledger is stored in month folders, those outside the bounds (and the one of rows
    without a time) are not read.  Rows outside may remain, so a report still filters on ``created_at``.
    """
    columns, reader = column_names("stock_transactions"), spark.read.schema(schema("stock_transactions"))
    parts = table_parts(spark, location, "stock_transactions")
    return join_parts(spark, parts, lambda part: _within(reader.parquet(part), since, until).select(*columns))


def sum_days(rows: DataFrame) -> DataFrame:
    """Rows of ``product_id, transaction_type, created_at, quantity, movements, measured`` summed per product, direction and day.

    ``measured`` counts the movements with a quantity; a day without any has a NULL sum, as its rows have.
    """
    day = F.to_date("created_at").cast("timestamp_ntz").alias("created_at")
    sums = rows.groupBy("product_id", "transaction_type", day).agg(*[F.sum(c).alias(c) for c in ("quantity", "movements", "measured")])
    return sums.where("movements > 0").withColumn("quantity", F.when(F.col("measured") > 0, F.col("quantity")))


def read_movements(spark: SparkSession, location: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """The ledger for a report that needs no more of it than units and movements per product, direction and day.

    Where the snapshot names daily totals, only these and the ledger's newer parts are read.  ``created_at`` is then a midnight, a
    row stands for as many movements as its column ``movements`` says, and rows deleted since count against the totals.
    Elsewhere these are the rows of ``read_ledger``.
    """
    totals = [row for row in _snapshot_rows(spark, location) if row.table_name == DAY_TOTALS]
    if not totals:
        return read_ledger(spark, location, since, until)
    newer = table_parts(spark, location, "stock_transactions")[totals[0].part :]
    rows = _within(spark.read.parquet(totals[0].path), since, until).drop("month")
    for part in newer:
        found = _within(spark.read.schema(schema("stock_transactions")).parquet(part.path), since, until)
        rows = rows.unionByName(as_totals(found, -1 if part.deletes else 1))
    return sum_days(rows) if any(part.deletes for part in newer) else rows


def as_totals(ledger: DataFrame, sign: int = 1) -> DataFrame:
    """Ledger rows, or totals of them, in the form that ``sum_days`` takes; with ``sign`` -1 they count against others."""
    return ledger.select(
        "product_id",
        direction().alias("transaction_type"),
        "created_at",
        (F.col("quantity").cast("bigint") * sign).alias("quantity"),
        (movements(ledger) * sign).cast("bigint").alias("movements"),
        ((F.col("measured") if "measured" in ledger.columns else F.col("quantity").isNotNull().cast("bigint")) * sign).alias("measured"),
    )


def join_parts(spark: SparkSession, parts: list[Part], read: Callable[[str], DataFrame]) -> DataFrame:
    """A table from its parts in their order; a list of deleted ids removes rows of earlier parts only."""
    rows = read(parts[0].path)
    for part in parts[1:]:
        if part.deletes:
            gone = spark.read.schema("id BIGINT").parquet(part.path).select(F.col("id").alias("__gone"))
            rows = rows.join(gone, rows["id"] == gone["__gone"], "left_anti")
        else:
            rows = rows.unionByName(read(part.path))
    return rows


def _snapshot_rows(spark: SparkSession, location: str) -> list:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/{SNAPSHOT}")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return []
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path.toString()).orderBy("part").collect()


def _snapshot_parts(spark: SparkSession, location: str) -> dict[str, list[Part]]:
    """Each table's parts: those the snapshot names, or the one file or folder under ``location``."""
    parts = {table: [Part(table_path(location, table))] for table in TABLES}
    named: dict[str, list[Part]] = {}
    for row in _snapshot_rows(spark, location):
        named.setdefault(row.table_name, []).append(Part(row.path, bool(row.deletes)))
    return parts | named


def table_parts(spark: SparkSession, location: str, table: str) -> list[Part]:
    return _snapshot_parts(spark, location)[table]


def write_snapshot(spark: SparkSession, location: str, output: str, changed=(), appended=(), deleted=(), totalled=False) -> None:
    """Make ``output`` a complete location: its new tables, and every other table where it already is.

    ``changed`` tables consist of ``<output>/<table>`` alone.  ``appended`` ones keep the parts they
    have under ``location`` and add that folder, and ``deleted`` ones add the rows listed in ``<output>/<table>_deleted``,
    so old rows are never written again.  One small row per part is all that is stored.

    With ``totalled``, ``<output>/day_totals`` holds the daily totals of the whole ledger.  Earlier totals stay named, with the number of
    ledger parts that they cover, until the ledger changes otherwise than by new or deleted rows.
    """
    rows, before = [], _snapshot_parts(spark, location)
    for table in TABLES:
        parts, own = [] if table in changed else before[table], f"{output.rstrip('/')}/{table}"
        if table in changed or table in appended:
            parts = [*parts, Part(own)]
        if table in deleted:
            parts = [*parts, Part(f"{own}_deleted", True)]
        rows += [(table, i, *part) for i, part in enumerate(parts)]
        if table == "stock_transactions" and totalled:
            rows.append((DAY_TOTALS, len(parts), f"{output.rstrip('/')}/{DAY_TOTALS}", False))
        elif table == "stock_transactions" and table not in changed:
            rows += [tuple(row) for row in _snapshot_rows(spark, location) if row.table_name == DAY_TOTALS]
    spark.createDataFrame(rows, SNAPSHOT_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{output.rstrip('/')}/{SNAPSHOT}")


def load_tables(spark: SparkSession, location: str, names=TABLES, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Several tables at once, keyed by name."""
    return {name: read_table(spark, location, name, fmt) for name in names}


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict, num_partitions: int = 64) -> DataFrame:
    """A table from a JDBC database, split into ``num_partitions`` parallel reads on ``id``.

    The bounds come from one ``min``/``max`` query so that each partition reads
    a contiguous id range.
    """
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=properties).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=int(bounds[0]),
        upperBound=int(bounds[1]) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )


# Column defaults the tables declare; any other absent column is a typed NULL.
DEFAULTS = {
    ("products", "quantity"): 0,
    ("users", "role"): "user",
    ("user_requests", "processed"): False,
    ("password_resets", "used"): False,
}


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """``df`` in the declared column order and types of ``table``.

    Older extracts may lack columns that were added later (a product's brand,
    a user's names or picture): those come back as the declared default or a
    typed NULL.  Present columns are cast to their declared type with
    ``try_cast``, so a malformed value becomes NULL instead of failing the job.
    Extra columns are dropped.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema(table).fields:
        name = field.name
        if name in present:
            source = F.col(present[name])
            cols.append(source.try_cast(field.dataType).alias(name) if df.schema[present[name]].dataType != field.dataType else source.alias(name))
        else:
            default = DEFAULTS.get((table, name))
            cols.append(F.lit(default).cast(field.dataType).alias(name))
    return df.select(*cols)
