"""File exports of history pages and report tables.

Each export builds a DataFrame of display strings (Spark expressions only),
writes it as one file and returns the file's data rows read back, in file
order.  CSV files are UTF-8 with a header of display labels; every field is
quoted and an embedded quote is doubled.  JSON-lines files use the labels as
keys.  Rows are sorted and written in parallel; the finished part files are then
joined in order.  ``single_file=False`` keeps the part files instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stockroom.functions import ReportFilter
from stockroom.operators import movements, replenishment, sales, valuation

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}
ROWS_IN_A_PART = 1_000_000


def _or_dash(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (col == ""), F.lit("-")).otherwise(col)


def _money(c: str | Column) -> Column:
    """A decimal rounded half up to 2 places, as plain digits."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col.cast("decimal(38,6)"), 2).cast("decimal(38,2)").cast("string")


def write_single_file(rows: DataFrame, path: str, labels: dict[str, str], fmt: str = "csv", single_file: bool = True) -> DataFrame:
    """Write ``rows`` (string columns named as ``labels``' keys) to ``path`` and read the rows back.

    The data goes to a new sibling folder first; its part files are joined there in
    order, the joined file is renamed to ``path`` and the folder, made by this call, is removed.

    A CSV file is read back in parallel, line by line.  Where fields hold line breaks, only a reader that starts at the top can
    tell where rows begin: the part files then stay, and the same rows are read from them in parallel.
    """
    spark = rows.sparkSession
    names = list(labels)
    labelled = rows.select(*[F.coalesce(F.col(n).cast("string"), F.lit("")).alias(labels[n]) for n in names])
    staging = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    header = b""
    written = Observation()
    if fmt == "csv":
        labelled = labelled.observe(written, F.bool_or(_has_line_breaks(labels)).alias("line_breaks"))
        labelled.write.options(**CSV_OPTIONS | {"header": str(not single_file).lower(), "maxRecordsPerFile": ROWS_IN_A_PART}).csv(staging)
        header = (",".join('"' + label.replace('"', '""') + '"' for label in labels.values()) + "\n").encode()
    elif fmt == "json":
        labelled.write.option("ignoreNullFields", "false").json(staging)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    final = path if single_file else staging
    broken = single_file and fmt == "csv" and bool(written.get.get("line_breaks"))
    if single_file:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(staging)
        fs = folder.getFileSystem(conf)
        parts = {s.getPath().getName(): s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")}
        joined = jvm.org.apache.hadoop.fs.Path(folder, "joined")
        out = fs.create(joined)
        try:
            out.write(bytearray(header))
            for name in sorted(parts, key=lambda name: (int(name.split("-")[1]), name)):
                part = fs.open(parts[name])
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(part, out, 1 << 20, False)
                finally:
                    part.close()
        finally:
            out.close()
        if not fs.rename(joined, jvm.org.apache.hadoop.fs.Path(path)):
            raise RuntimeError(f"could not move the export to {path}")
        if broken:
            return _read_parts(spark, staging, labels)
        fs.delete(folder, True)
    return read_export(spark, final, labels, fmt, line_breaks=not single_file)


def _has_line_breaks(labels: dict[str, str]) -> Column:
    """Whether any labelled field of a row holds a line break; collected while the rows are written, so no file is read for it."""
    text = F.concat(*[F.col(f"`{label}`") for label in labels.values()])
    return F.contains(text, F.lit("\n")) | F.contains(text, F.lit("\r"))


def _read_parts(spark, folder: str, labels: dict[str, str]) -> DataFrame:
    """Rows of CSV part files without headers, in the order of the files, each file by one task."""
    schema = ", ".join(f"`{n}` STRING" for n in labels)
    parts = spark.read.schema(schema).options(**CSV_OPTIONS | {"header": "false", "multiLine": "true"}).csv(folder)
    name = F.col("_metadata.file_name")
    place = [F.regexp_extract(name, r"^part-(\d+)", 1).cast("int").alias("__part"), name.alias("__file"), F.monotonically_increasing_id().alias("__row")]
    rows = parts.select(*[F.coalesce(F.col(f"`{n}`"), F.lit("")).alias(n) for n in labels], *place)
    return rows.orderBy("__part", "__file", "__row").drop("__part", "__file", "__row")


def read_export(spark, path: str, labels: dict[str, str], fmt: str = "csv", line_breaks: bool = True) -> DataFrame:
    """Rows of an export file, all strings, in file order, under their column names.

    A CSV file whose fields hold no ``line_breaks`` is read by many tasks, any other by one.
    """
    schema = ", ".join(f"`{labels[n]}` STRING" for n in labels)
    if fmt == "csv":
        df = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", line_breaks).option("enforceSchema", "false").csv(path)
    else:
        df = spark.read.schema(schema).json(path)
    return df.select(*[F.coalesce(F.col(f"`{labels[n]}`"), F.lit("")).alias(n) for n in labels])


HISTORY_LABELS = {
    "date_time": "Date & Time",
    "product": "Product",
    "code": "Code",
    "brand": "Brand",
    "price": "Price",
    "type": "Type",
    "quantity": "Quantity",
    "reference": "Reference",
    "notes": "Notes",
    "created_by": "Created By",
}


def history_rows(page: DataFrame) -> DataFrame:
    """A history page (list_transactions rows) as display strings, in page order."""
    price = F.when(F.col("product_price").isNull() | (F.col("product_price") == 0), F.lit("0.00")).otherwise(_money("product_price"))
    return page.select(
        F.coalesce(F.date_format("created_at", "MMM d, yyyy, hh:mm a"), F.lit("")).alias("date_time"),
        _or_dash("product_name").alias("product"),
        _or_dash("product_code").alias("code"),
        _or_dash("product_brand").alias("brand"),
        price.alias("price"),
        F.when(F.col("transaction_type") == "in", F.lit("Stock In")).otherwise(F.lit("Stock Out")).alias("type"),
        F.col("quantity").cast("string").alias("quantity"),
        _or_dash("reference_number").alias("reference"),
        _or_dash("notes").alias("notes"),
        _or_dash("created_by").alias("created_by"),
        "created_at",
        "id",
    ).orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc()).drop("created_at", "id")


def export_history_csv(page: DataFrame, path: str) -> DataFrame:
    """Write a loaded history page as a ten-column CSV file."""
    return write_single_file(history_rows(page), path, HISTORY_LABELS)


MOVEMENT_LABELS = {
    "Date": "Date",
    "Product": "Product",
    "Type": "Type",
    "Action": "Action",
    "Quantity": "Quantity",
    "Value": "Value",
    "Reference": "Reference",
}


def _movement_rows(detail: DataFrame, date_pattern: str, missing_value: str) -> DataFrame:
    """Movements as display strings, newest first; they are made after the sort, which moves the shorter stored values."""
    value = F.when(F.col("product_price").isNull(), F.lit(missing_value)).otherwise(_money(F.col("quantity") * F.col("product_price")))
    newest_first = detail.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    return newest_first.select(
        F.coalesce(F.date_format("created_at", date_pattern), F.lit("")).alias("Date"),
        F.when(F.col("product_name").isNull() | (F.col("product_name") == ""), F.lit("Unknown")).otherwise(F.col("product_name")).alias("Product"),
        _or_dash("product_type").alias("Type"),
        F.coalesce(F.col("transaction_type"), F.lit("")).alias("Action"),
        F.col("quantity").cast("string").alias("Quantity"),
        value.alias("Value"),
        _or_dash("reference_number").alias("Reference"),
    )


def export_movements_csv(products: DataFrame, ledger: DataFrame, path: str, f: ReportFilter | None = None) -> DataFrame:
    """Write the filtered movement report as a seven-column CSV file (value ``NaN`` without a product)."""
    rows = _movement_rows(movements.movement_detail(products, ledger, f), "dd/MM/yyyy", "NaN")
    return write_single_file(rows, path, MOVEMENT_LABELS)


def movement_report_table(products: DataFrame, ledger: DataFrame, f: ReportFilter | None = None, first: int = 50) -> DataFrame:
    """The first ``first`` movements of the filtered report as display strings."""
    detail = movements.movement_detail(products, ledger, f).limit(first)
    return _movement_rows(detail, "yyyy-MM-dd", "")


SUMMARY_LABELS = {"type": "Type", "count": "Count", "qty": "Qty", "value": "Value", "avg_price": "Avg Price", "min_qty": "Min", "max_qty": "Max"}


def stock_summary_table(products: DataFrame) -> DataFrame:
    """Per-type summary lines followed by a ``Total`` line, as display strings."""
    body = valuation.stock_summary_by_type(products).select(
        "type",
        F.col("product_count").cast("string").alias("count"),
        F.coalesce(F.col("total_quantity").cast("string"), F.lit("")).alias("qty"),
        F.coalesce(_money("total_value"), F.lit("")).alias("value"),
        F.coalesce(_money("avg_price"), F.lit("")).alias("avg_price"),
        F.col("min_quantity").cast("string").alias("min_qty"),
        F.col("max_quantity").cast("string").alias("max_qty"),
        F.lit(0).alias("__part"),
        F.col("total_value").alias("__v"),
    )
    total = valuation.inventory_totals(products).select(
        F.lit("Total").alias("type"),
        F.col("total_products").cast("string").alias("count"),
        F.coalesce(F.col("total_quantity").cast("string"), F.lit("0")).alias("qty"),
        F.coalesce(_money("total_value"), F.lit("0.00")).alias("value"),
        F.lit("").alias("avg_price"),
        F.lit("").alias("min_qty"),
        F.lit("").alias("max_qty"),
        F.lit(1).alias("__part"),
        F.lit(None).cast("decimal(31,2)").alias("__v"),
    )
    return body.unionByName(total).orderBy("__part", F.col("__v").desc_nulls_last(), "type").drop("__part", "__v")


VALUATION_LABELS = {"type": "Type", "count": "Count", "qty": "Qty", "value": "Value", "avg_price": "Avg Price"}


def valuation_table(products: DataFrame) -> DataFrame:
    """Per-type valuation lines followed by a ``Total`` line; money prefixed by ``$``."""
    body = valuation.valuation_by_type(products).select(
        "type",
        F.col("product_count").cast("string").alias("count"),
        F.coalesce(F.col("total_quantity").cast("string"), F.lit("")).alias("qty"),
        F.coalesce(F.concat(F.lit("$"), _money("total_value")), F.lit("")).alias("value"),
        F.coalesce(F.concat(F.lit("$"), _money("avg_price")), F.lit("")).alias("avg_price"),
        F.lit(0).alias("__part"),
        F.col("total_value").alias("__v"),
    )
    total = valuation.inventory_totals(products).select(
        F.lit("Total").alias("type"),
        F.col("total_products").cast("string").alias("count"),
        F.coalesce(F.col("total_quantity").cast("string"), F.lit("0")).alias("qty"),
        F.concat(F.lit("$"), F.coalesce(_money("total_value"), F.lit("0.00"))).alias("value"),
        F.lit("").alias("avg_price"),
        F.lit(1).alias("__part"),
        F.lit(None).cast("decimal(31,2)").alias("__v"),
    )
    return body.unionByName(total).orderBy("__part", F.col("__v").desc_nulls_last(), "type").drop("__part", "__v")


PURCHASE_LABELS = {
    "product": "Product",
    "code": "Code",
    "type": "Type",
    "brand": "Brand",
    "stock": "Stock",
    "order_qty": "Order Qty",
    "sold_30d": "Sold (30d)",
}


def purchase_order_table(products: DataFrame, ledger: DataFrame, as_of, threshold: int = 50) -> DataFrame:
    """The low-stock report as a purchase order: what to reorder and how much, in report order."""
    report = replenishment.low_stock_report(products, ledger, as_of, threshold)
    return report.select(
        F.coalesce(F.col("name"), F.lit("")).alias("product"),
        F.coalesce(F.col("code"), F.lit("")).alias("code"),
        F.coalesce(F.col("type"), F.lit("")).alias("type"),
        _or_dash("brand").alias("brand"),
        F.col("quantity").cast("string").alias("stock"),
        F.col("suggested_order_qty").cast("string").alias("order_qty"),
        F.col("out_last_30_days").cast("string").alias("sold_30d"),
        "quantity",
        F.col("type").alias("__type"),
        "id",
    ).orderBy("quantity", "__type", "id").drop("quantity", "__type", "id")


SALES_LABELS = {"rank": "#", "product": "Product", "type": "Type", "sold": "Sold", "value": "Value"}


def sales_report_table(products: DataFrame, ledger: DataFrame, first: int = 15) -> DataFrame:
    """The numbered top best sellers (units above 0), value prefixed by ``$``."""
    top = sales.top_sellers(products, ledger, first)
    return top.select(
        F.col("rank").cast("string").alias("rank"),
        F.coalesce(F.col("name"), F.lit("")).alias("product"),
        F.coalesce(F.col("type"), F.lit("")).alias("type"),
        F.col("total_sold").cast("string").alias("sold"),
        F.concat(F.lit("$"), _money("total_sales_value")).alias("value"),
        F.col("rank").alias("__rank"),
    ).orderBy("__rank").drop("__rank")
