"""Dashboard, synthetic-data and forecast jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import forecast, movements, replenishment, sales, synthetic, valuation
from stockroom.operators.posting import next_id
from stockroom.plans.reports import DEFAULT_AS_OF
from stockroom.session import new_work_dir
from stockroom.sources.tables import read_movements, read_table, write_snapshot
from stockroom.sources.writers import write_ledger, write_table


def dashboard_row_sets(products: DataFrame, ledger: DataFrame, as_of, threshold: int = 50, days: DataFrame | None = None) -> dict[str, DataFrame]:
    """The dashboard's five row sets: headline figures, lowest stock, recent movements, top sellers, monthly in/out.

    ``days`` may hold the ledger as daily totals, for the row sets that need no more.
    """
    days = ledger if days is None else days
    return {
        "kpis": valuation.dashboard_kpis(products, threshold),
        "lowest_stock": replenishment.lowest_stock(products, threshold, 10),
        "recent_movements": movements.recent_movements(products, ledger, 10),
        "top_sellers": sales.dashboard_top_sellers(products, days, 10),
        "monthly_in_out": movements.monthly_in_out(days, as_of, 12),
    }


def dashboard_refresh(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Recompute the five dashboard row sets, write each as a table and return them as JSON rows.

    Returns ``row_set, position, row`` (the row as JSON), row sets in dashboard
    order and rows in each set's own order.  Each set is tiny (a top-k or one
    row per month), so numbering its rows is cheap.
    """
    out = output.rstrip("/") if output else new_work_dir(spark, "dashboard")
    sets = dashboard_row_sets(read_table(spark, location, "products"), read_table(spark, location, "stock_transactions"), as_of, days=read_movements(spark, location))
    frames = []
    for order, (name, df) in enumerate(sets.items()):
        written = write_table(df.coalesce(1), f"{out}/{name}")
        numbered = written.select(
            F.lit(name).alias("row_set"),
            F.lit(order).alias("__set"),
            F.monotonically_increasing_id().alias("__n"),
            F.to_json(F.struct(*written.columns)).alias("row"),
        )
        frames.append(numbered)
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    from pyspark.sql import Window

    position = F.row_number().over(Window.partitionBy("row_set").orderBy("__n")) - 1
    return allrows.select("row_set", position.cast("int").alias("position"), "row", "__set").orderBy("__set", "position").drop("__set")


def generate_products(spark: SparkSession, location: str, n: int = 1000, seed: int = 0, as_of=DEFAULT_AS_OF, output: str | None = None) -> DataFrame:
    """Generate ``n`` synthetic products appended to the catalog under ``location``; returns the new products."""
    out = output.rstrip("/") if output else new_work_dir(spark, "generate-products")
    products = read_table(spark, location, "products")
    new = write_table(synthetic.generate_products(products, n, seed, as_of), f"{out}/generated")
    write_table(new, f"{out}/products")
    write_snapshot(spark, location, out, appended=["products"])
    return new.orderBy("id")


def generate_ledger(spark: SparkSession, location: str, per_product: int = 15, seed: int = 0, output: str | None = None) -> DataFrame:
    """Generate a movement history for every catalog product, appended to the ledger; balances untouched."""
    out = output.rstrip("/") if output else new_work_dir(spark, "generate-ledger")
    products = read_table(spark, location, "products")
    ledger = read_table(spark, location, "stock_transactions")
    rows = synthetic.generate_ledger(products, per_product, seed, next_id(ledger))
    written = write_ledger(rows, f"{out}/stock_transactions")
    write_snapshot(spark, location, out, appended=["stock_transactions"])
    return written.drop("month").orderBy("id")


def forecast_product_demand(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, seed: int = 0) -> DataFrame:
    """Forecast each product's units out over the next 30 days from its ledger history."""
    return forecast.forecast_product_demand(
        read_table(spark, location, "products"), read_table(spark, location, "stock_transactions"), as_of, seed
    ).orderBy("product_id")
