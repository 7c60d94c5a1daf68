"""Report jobs: read the catalog and ledger under ``location`` and return one report.

Each job takes ``(spark, location)`` plus optional report parameters.  Reports
anchored in time take ``as_of`` (a wall-clock instant); by default they are
computed as of ``DEFAULT_AS_OF``, the start of 2026.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockroom.functions import ReportFilter, month_before, starts_day
from stockroom.operators import linking, movements, planning, replenishment, sales, type_suggestions, valuation
from stockroom.sources.tables import read_ledger, read_movements, read_table

DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def _catalog(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "products")


def _ledger(spark: SparkSession, location: str, since: str | None = None, until: str | None = None) -> DataFrame:
    return read_ledger(spark, location, since, until)


def _days(spark: SparkSession, location: str, since: str | None = None, until: str | None = None, at=None) -> DataFrame:
    """The ledger for reports that sum whole days; those that start ``at`` another time than midnight need its rows."""
    return (read_movements if at is None or starts_day(at) else read_ledger)(spark, location, since, until)


def _filtered_days(spark: SparkSession, location: str, f: ReportFilter | None) -> DataFrame:
    return _days(spark, location, *(f or ReportFilter()).months)


def list_products(spark: SparkSession, location: str) -> DataFrame:
    return valuation.list_products(_catalog(spark, location))


def lookup_products(spark: SparkSession, location: str, ids=None) -> DataFrame:
    """Products named by ``ids``; by default every product id the ledger references (unknown ones give no row)."""
    p = _catalog(spark, location)
    if ids is None:
        ids = _ledger(spark, location).select("product_id")
    return valuation.lookup_products(p, ids)


def filter_values(spark: SparkSession, location: str) -> DataFrame:
    return valuation.filter_values(_catalog(spark, location))


def canonical_spellings(spark: SparkSession, location: str) -> DataFrame:
    return valuation.canonical_spellings(_catalog(spark, location))


def dashboard_kpis(spark: SparkSession, location: str, threshold: int = 50) -> DataFrame:
    return valuation.dashboard_kpis(_catalog(spark, location), threshold)


def stock_summary_by_type(spark: SparkSession, location: str) -> DataFrame:
    return valuation.stock_summary_by_type(_catalog(spark, location))


def inventory_totals(spark: SparkSession, location: str) -> DataFrame:
    return valuation.inventory_totals(_catalog(spark, location))


def valuation_by_type(spark: SparkSession, location: str) -> DataFrame:
    return valuation.valuation_by_type(_catalog(spark, location))


def top_value_products(spark: SparkSession, location: str, limit: int = 20) -> DataFrame:
    return valuation.top_value_products(_catalog(spark, location), limit)


def net_change_by_type(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return valuation.net_change_by_type(_catalog(spark, location), _days(spark, location, month_before(as_of, days=days), at=as_of), as_of, days)


def low_stock_report(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, threshold: int = 50) -> DataFrame:
    return replenishment.low_stock_report(_catalog(spark, location), _ledger(spark, location), as_of, threshold)


def low_stock_by_type(spark: SparkSession, location: str, threshold: int = 50) -> DataFrame:
    return replenishment.low_stock_by_type(_catalog(spark, location), threshold)


def low_stock_totals(spark: SparkSession, location: str, threshold: int = 50) -> DataFrame:
    return replenishment.low_stock_totals(_catalog(spark, location), threshold)


def lowest_stock(spark: SparkSession, location: str, threshold: int = 50, limit: int = 10) -> DataFrame:
    return replenishment.lowest_stock(_catalog(spark, location), threshold, limit)


def product_activity_profile(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return replenishment.product_activity_profile(_catalog(spark, location), _ledger(spark, location), as_of)


def list_transactions(spark: SparkSession, location: str, product_id=None, direction=None, limit=100) -> DataFrame:
    return movements.list_transactions(_catalog(spark, location), _ledger(spark, location), product_id, direction, limit)


def search_history(
    spark: SparkSession, location: str, product_id=None, limit=100, direction=None, brand=None, term=None
) -> DataFrame:
    """Search over the loaded history page: the newest ``limit`` rows (None: all of them)."""
    page = movements.list_transactions(_catalog(spark, location), _ledger(spark, location), product_id, None, limit)
    return movements.search_history(page, direction, brand, term)


def history_totals(
    spark: SparkSession, location: str, product_id=None, limit=100, direction=None, brand=None, term=None
) -> DataFrame:
    """Counts and units over the rows that ``search_history`` returns for the same arguments."""
    return movements.history_totals(search_history(spark, location, product_id, limit, direction, brand, term))


def product_stock_summary(spark: SparkSession, location: str, ids=None) -> DataFrame:
    return movements.product_stock_summary(_catalog(spark, location), _days(spark, location), ids)


def recent_movements(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    return movements.recent_movements(_catalog(spark, location), _ledger(spark, location), limit)


def movement_detail(spark: SparkSession, location: str, f: ReportFilter | None = None) -> DataFrame:
    return movements.movement_detail(_catalog(spark, location), _ledger(spark, location, *(f or ReportFilter()).months), f)


def movement_summary(spark: SparkSession, location: str, f: ReportFilter | None = None) -> DataFrame:
    return movements.movement_summary(_catalog(spark, location), _filtered_days(spark, location, f), f)


def movement_by_type(spark: SparkSession, location: str, f: ReportFilter | None = None) -> DataFrame:
    return movements.movement_by_type(_catalog(spark, location), _filtered_days(spark, location, f), f)


def daily_trend(spark: SparkSession, location: str, f: ReportFilter | None = None) -> DataFrame:
    return movements.daily_trend(_catalog(spark, location), _filtered_days(spark, location, f), f)


def daily_in_out(spark: SparkSession, location: str, f: ReportFilter | None = None) -> DataFrame:
    return movements.daily_in_out(_catalog(spark, location), _filtered_days(spark, location, f), f)


def monthly_in_out(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return movements.monthly_in_out(_days(spark, location, month_before(as_of, months=months)), as_of, months)


def ledger_profile(spark: SparkSession, location: str) -> DataFrame:
    return movements.ledger_profile(_ledger(spark, location))


def sample_transactions(spark: SparkSession, location: str, n: int = 5, seed: int = 0) -> DataFrame:
    return movements.sample_transactions(_catalog(spark, location), _ledger(spark, location), n, seed)


def stock_position_history(spark: SparkSession, location: str) -> DataFrame:
    return movements.stock_position_history(_ledger(spark, location))


def ledger_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    return movements.ledger_reconciliation(_catalog(spark, location), _ledger(spark, location))


def dashboard_top_sellers(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    return sales.dashboard_top_sellers(_catalog(spark, location), _days(spark, location), limit)


def top_sellers(spark: SparkSession, location: str, limit: int = 20) -> DataFrame:
    return sales.top_sellers(_catalog(spark, location), _days(spark, location), limit)


def slow_movers(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, limit: int = 20) -> DataFrame:
    return sales.slow_movers(_catalog(spark, location), _days(spark, location), as_of, limit)


def monthly_sales(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return sales.monthly_sales(_catalog(spark, location), _days(spark, location, month_before(as_of, months=months), at=as_of), as_of, months)


def sales_by_type(spark: SparkSession, location: str) -> DataFrame:
    return sales.sales_by_type(_catalog(spark, location), _days(spark, location))


def brand_sales(spark: SparkSession, location: str) -> DataFrame:
    return sales.brand_sales(_catalog(spark, location), _days(spark, location))


def top_brands_share(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    return sales.top_brands_share(_catalog(spark, location), _days(spark, location), k)


def approx_monthly_unique_products(spark: SparkSession, location: str) -> DataFrame:
    return sales.approx_monthly_unique_products(_ledger(spark, location))


def approx_quantity_percentiles(spark: SparkSession, location: str) -> DataFrame:
    return sales.approx_quantity_percentiles(_catalog(spark, location), _ledger(spark, location))


def dormant_products(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    return replenishment.dormant_products(_catalog(spark, location), _ledger(spark, location), as_of, days)


def author_activity(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return movements.author_activity(_ledger(spark, location, month_before(as_of, days=days)), as_of, days)


def reorder_point(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, lead_days: int = 14) -> DataFrame:
    return planning.reorder_point(_catalog(spark, location), _days(spark, location, month_before(as_of, days=30), at=as_of), as_of, lead_days)


def abc_classification(spark: SparkSession, location: str) -> DataFrame:
    return planning.abc_classification(_catalog(spark, location), _days(spark, location))


def stock_turnover_by_type(spark: SparkSession, location: str, since="2025-01-01 00:00:00", months: int = 12) -> DataFrame:
    return planning.stock_turnover_by_type(_catalog(spark, location), _days(spark, location, month_before(since), at=since), since, months)


def month_end_valuation(spark: SparkSession, location: str, year: int = 2025) -> DataFrame:
    return planning.month_end_valuation(_catalog(spark, location), _days(spark, location, f"{year}-02"), year)


def linked_accounts(spark: SparkSession, location: str) -> DataFrame:
    return linking.linked_accounts(read_table(spark, location, "users"), read_table(spark, location, "user_requests"))


def products_taken_together(spark: SparkSession, location: str) -> DataFrame:
    return linking.products_taken_together(read_table(spark, location, "movement_requests"))


def suggest_missing_types(spark: SparkSession, location: str) -> DataFrame:
    """A type for every named import row, learned from the catalog's names."""
    return type_suggestions.suggest_types(_catalog(spark, location), read_table(spark, location, "product_requests")).orderBy("seq")
