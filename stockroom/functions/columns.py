"""Column expressions shared by the operators.

Directions
    The ledger stores a direction as free text.  A movement's direction is
    ``transaction_type`` lower-cased with outer spaces removed; only ``in`` and
    ``out`` are directions.  Normalising on read keeps ledger filters on plain
    columns (``lower`` on a scan column would stop Parquet filter pushdown, so
    filters compare the normalised value only after the scan).

Spellings
    Product types and brands arrive in case and trailing-space variants.  Two
    spellings are the same value when they are equal after lower-casing and
    removing trailing spaces; a group is shown under its smallest raw spelling
    in code-point order (Spark compares strings by UTF-8 bytes, which is
    code-point order).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The two movement directions the ledger knows.
DIRECTIONS = ("in", "out")


def direction(col: str | Column = "transaction_type") -> Column:
    """Normalised direction: lower-cased, outer spaces removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def spelling_key(col: str | Column) -> Column:
    """Grouping key of a type or brand spelling."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(F.lower(c))


def holding_value(price: str = "price", quantity: str = "quantity") -> Column:
    """Price times quantity, exact: DECIMAL(10,2) x INT gives DECIMAL(21,2)."""
    return F.col(price) * F.col(quantity)


def as_timestamp(value) -> Column:
    """A wall-clock instant as a TIMESTAMP_NTZ literal."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_before(as_of, days: int = 0, months: int = 0) -> str:
    """The month (``yyyy-MM``) of the instant ``days`` days or ``months`` months before ``as_of``."""
    day = _as_date(as_of) - dt.timedelta(days=int(days))
    month = day.year * 12 + day.month - 1 - int(months)
    return f"{month // 12:04d}-{month % 12 + 1:02d}"


def canonical_map(products: DataFrame, col: str) -> DataFrame:
    """``(key, canonical)`` for one facet column of the catalog.

    Distinct ``(key, spelling)`` pairs come first: a hash aggregate with
    partial aggregation before its shuffle, whatever the catalog's size or
    skew.  Only those few pairs reach the ``min`` that picks each group's
    smallest spelling (a string ``min`` runs as a sort-based aggregate).  The
    result has one row per spelling group, which adaptive execution
    broadcasts to the joins that use it when it is small.
    """
    return (
        products.select(spelling_key(col).alias("key"), F.col(col).alias("raw"))
        .where(F.col("key").isNotNull())
        .distinct()
        .groupBy("key")
        .agg(F.min("raw").alias("canonical"))
    )


def name_groups(grouped: DataFrame, products: DataFrame, col: str, key: str = "__key") -> DataFrame:
    """Replace the spelling key ``key`` of per-group results by the group's canonical spelling ``col``.

    Reports aggregate on the key with numeric aggregates only (hash
    aggregation) and take the display name from the small canonical map.
    """
    names = canonical_map(products, col).withColumnRenamed("key", key).withColumnRenamed("canonical", col)
    return grouped.join(names, key, "left").drop(key)


def with_canonical(products: DataFrame, cols=("type",), suffix: str = "_group") -> DataFrame:
    """Add ``<col><suffix>``: the canonical spelling of each listed column."""
    out = products
    for col in cols:
        mapping = canonical_map(products, col).withColumnRenamed("canonical", f"{col}{suffix}")
        out = out.withColumn(f"__key_{col}", spelling_key(col)).join(
            mapping.withColumnRenamed("key", f"__key_{col}"), f"__key_{col}", "left"
        ).drop(f"__key_{col}")
    return out


@dataclass(frozen=True)
class ReportFilter:
    """The report filter: inclusive calendar days and the product's type and brand.

    ``start_date``/``end_date`` are compared with the date of ``created_at``; a
    NULL ``created_at`` fails any date bound.  ``type`` and ``brand`` match the
    product's value case-insensitively, ignoring trailing spaces, so a ledger
    row without a product fails them.
    """

    start_date: dt.date | None = None
    end_date: dt.date | None = None
    type: str | None = None
    brand: str | None = None

    @property
    def needs_product(self) -> bool:
        return self.type is not None or self.brand is not None

    def ledger_condition(self, created_at: str = "created_at") -> Column | None:
        """Date bounds as a range on the raw timestamp, so Parquet can skip row groups."""
        cond = None
        if self.start_date is not None:
            c = F.col(created_at) >= as_timestamp(_as_date(self.start_date))
            cond = c if cond is None else cond & c
        if self.end_date is not None:
            c = F.col(created_at) < as_timestamp(_as_date(self.end_date) + dt.timedelta(days=1))
            cond = c if cond is None else cond & c
        return cond

    @property
    def months(self) -> tuple[str | None, str | None]:
        """The first and last month that the date bounds allow."""
        return tuple(None if day is None else month_before(day) for day in (self.start_date, self.end_date))

    def product_condition(self, type_col: str = "type", brand_col: str = "brand") -> Column | None:
        cond = None
        if self.type is not None:
            c = spelling_key(type_col) == spelling_key(F.lit(self.type))
            cond = c
        if self.brand is not None:
            c = spelling_key(brand_col) == spelling_key(F.lit(self.brand))
            cond = c if cond is None else cond & c
        return cond

    def apply_to_ledger(self, ledger: DataFrame) -> DataFrame:
        cond = self.ledger_condition()
        return ledger if cond is None else ledger.where(cond)

    def apply_to_products(self, products: DataFrame) -> DataFrame:
        cond = self.product_condition()
        return products if cond is None else products.where(cond)


def _as_date(value) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def movements(ledger: DataFrame) -> Column:
    """The number of movements that a row stands for: 1, or its ``movements`` where the rows are totals of a day."""
    return F.col("movements") if "movements" in ledger.columns else F.lit(1)


def starts_day(as_of) -> bool:
    """Whether an instant is a midnight, so that totals of whole days lie on one side of it."""
    value = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return not isinstance(value, dt.datetime) or value.time() == dt.time()


def ledger_flows(ledger: DataFrame, as_of=None, recent_days: int = 30) -> DataFrame:
    """Per product: all-time flows and recency figures of its ledger rows.

    ``product_id, total_in, total_out, out_count, ledger_rows, last_restock_date,
    last_movement_at`` and, when ``as_of`` is given, ``out_recent`` (units out
    at or after ``as_of`` minus ``recent_days``).  Sums over nothing are NULL;
    callers ``coalesce`` where the report wants 0.

    Aggregating the ledger per product *before* joining the catalog is valid
    because every value is priced at the current price.  The aggregate is
    planned as a partial aggregate on each partition plus a final one after the
    shuffle, so a product holding a third of the ledger still shuffles one
    partial row per input partition.  Unused outputs are pruned by Catalyst.
    """
    d = direction()
    is_in = d == "in"
    is_out = d == "out"
    aggs = [
        F.sum(F.when(is_in, F.col("quantity"))).cast("bigint").alias("total_in"),
        F.sum(F.when(is_out, F.col("quantity"))).cast("bigint").alias("total_out"),
        F.coalesce(F.sum(F.when(is_out, movements(ledger))), F.lit(0)).alias("out_count"),
        F.coalesce(F.sum(movements(ledger)), F.lit(0)).alias("ledger_rows"),
        F.max(F.when(is_in, F.col("created_at"))).alias("last_restock_date"),
        F.max("created_at").alias("last_movement_at"),
        F.sum(F.when(is_in, F.col("quantity")).when(is_out, -F.col("quantity"))).cast("bigint").alias("net"),
    ]
    if as_of is not None:
        since = as_timestamp(as_of) - F.expr(f"INTERVAL {int(recent_days)} DAYS")
        aggs.append(
            F.sum(F.when(is_out & (F.col("created_at") >= since), F.col("quantity"))).cast("bigint").alias("out_recent")
        )
    return ledger.groupBy("product_id").agg(*aggs)
