"""Export jobs: write report tables and history pages to files and return the written rows.

``path`` defaults to a file in a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.functions import ReportFilter
from stockroom.operators import movements
from stockroom.plans.reports import DEFAULT_AS_OF
from stockroom.session import new_work_dir
from stockroom.sources import exports
from stockroom.sources.tables import read_table


def _path(spark: SparkSession, path: str | None, name: str) -> str:
    return path or f"{new_work_dir(spark, 'export')}/{name}"


def export_history_csv(
    spark: SparkSession, location: str, path: str | None = None, product_id=None, direction=None, limit=100
) -> DataFrame:
    """The loaded history page (newest ``limit`` rows) as a ten-column CSV file."""
    p = read_table(spark, location, "products")
    page = movements.list_transactions(p, read_table(spark, location, "stock_transactions"), product_id, direction, limit)
    return exports.export_history_csv(page, _path(spark, path, "stock-history.csv"))


def export_movements_csv(spark: SparkSession, location: str, path: str | None = None, f: ReportFilter | None = None) -> DataFrame:
    """Every movement of the filtered report as a seven-column CSV file."""
    p = read_table(spark, location, "products")
    t = read_table(spark, location, "stock_transactions")
    return exports.export_movements_csv(p, t, _path(spark, path, "movements.csv"), f)


def export_stock_summary_report(spark: SparkSession, location: str, path: str | None = None, fmt: str = "csv") -> DataFrame:
    rows = exports.stock_summary_table(read_table(spark, location, "products"))
    return exports.write_single_file(rows, _path(spark, path, f"stock-summary.{fmt}"), exports.SUMMARY_LABELS, fmt)


def export_movement_report(
    spark: SparkSession, location: str, path: str | None = None, fmt: str = "csv", f: ReportFilter | None = None
) -> DataFrame:
    rows = exports.movement_report_table(
        read_table(spark, location, "products"), read_table(spark, location, "stock_transactions"), f
    )
    return exports.write_single_file(rows, _path(spark, path, f"movement-report.{fmt}"), exports.MOVEMENT_LABELS, fmt)


def export_purchase_order(
    spark: SparkSession, location: str, path: str | None = None, fmt: str = "csv", as_of=DEFAULT_AS_OF, threshold: int = 50
) -> DataFrame:
    rows = exports.purchase_order_table(
        read_table(spark, location, "products"), read_table(spark, location, "stock_transactions"), as_of, threshold
    )
    return exports.write_single_file(rows, _path(spark, path, f"purchase-order.{fmt}"), exports.PURCHASE_LABELS, fmt)


def export_sales_report(spark: SparkSession, location: str, path: str | None = None, fmt: str = "csv") -> DataFrame:
    rows = exports.sales_report_table(read_table(spark, location, "products"), read_table(spark, location, "stock_transactions"))
    return exports.write_single_file(rows, _path(spark, path, f"sales-report.{fmt}"), exports.SALES_LABELS, fmt)


def export_valuation_report(spark: SparkSession, location: str, path: str | None = None, fmt: str = "csv") -> DataFrame:
    rows = exports.valuation_table(read_table(spark, location, "products"))
    return exports.write_single_file(rows, _path(spark, path, f"valuation-report.{fmt}"), exports.VALUATION_LABELS, fmt)
