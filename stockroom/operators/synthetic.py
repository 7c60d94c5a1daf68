"""Seeded synthetic catalogs and movement histories, generated in parallel.

Every random draw is a function of ``(seed, row key, field)`` through a 64-bit
hash, so a generator gives the same rows for the same inputs on any cluster
size, and no task needs another task's draws.  The vocabulary below is this
library's own demo assortment: twenty product types, each with 2 to 10
brands, 4 to 8 models and a price range between 19 and 2999.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions import as_timestamp
from stockroom.functions.sequencing import index_rows
from stockroom.operators.catalog_changes import code_prefix

# Demo assortment: type -> (brands, models, lowest price, highest price).
ASSORTMENT = {
    "Cordless Drill": (["Voltaris", "Brenwick", "Tornell", "Kestrel Works"], ["C12", "C18", "Pro 20", "Max 24", "Lite"], 79, 699),
    "Angle Grinder": (["Voltaris", "Grindmark", "Hollis"], ["G115", "G125", "G230", "Slim"], 49, 399),
    "Circular Saw": (["Brenwick", "Tornell", "Sawtek", "Hollis", "Pennard"], ["S165", "S190", "Track", "Mini"], 89, 899),
    "Workbench": (["Oakridge", "Steelform"], ["Fold", "Fixed", "Mobile", "Heavy", "Compact"], 119, 1499),
    "Ladder": (["Climbright", "Altura", "Stepwell"], ["3-Step", "5-Step", "Extension", "Combi", "Platform"], 39, 649),
    "Tool Chest": (["Steelform", "Keepsafe", "Oakridge", "Rollbox"], ["Top", "Roller", "Cabinet", "Side", "Trolley"], 99, 2999),
    "Pressure Washer": (["Aquaforce", "Jetline", "Splashmaster"], ["P110", "P130", "P150", "Compact", "Pro"], 129, 1299),
    "Generator": (["Powerhaus", "Gensmith"], ["2kW", "3kW", "5kW", "Inverter", "Dual Fuel"], 299, 2999),
    "Air Compressor": (["Aircore", "Pneumax", "Powerhaus"], ["6L", "24L", "50L", "100L", "Silent"], 99, 1499),
    "Welding Set": (["Arcwell", "Fusera", "Tornell"], ["MIG 140", "MIG 200", "TIG", "Stick", "Multi"], 199, 1999),
    "Safety Helmet": (["Guardline", "Headstrong", "Safecrest", "Altura"], ["Basic", "Vented", "Visor", "Climb"], 19, 149),
    "Work Gloves": (["Guardline", "Gripwell", "Handsafe", "Safecrest", "Toughweave", "Workmate"], ["Nitrile", "Leather", "Cut 5", "Thermal", "Impact"], 19, 89),
    "Tape Measure": (["Measurite", "Rulemark", "Lengthwise"], ["5m", "8m", "10m", "30m Reel"], 19, 79),
    "Laser Level": (["Measurite", "Linealign", "Plumbright"], ["Cross", "Rotary", "3x360", "Dot", "Green"], 59, 1199),
    "Paint Sprayer": (["Coatmaster", "Sprayline", "Finisher"], ["Airless", "HVLP", "Mini", "Pro"], 49, 799),
    "Wet Vacuum": (["Suctor", "Cleanhaus", "Aquaforce"], ["20L", "30L", "Ash", "Pro 40"], 59, 599),
    "Hand Truck": (["Rollbox", "Carrymate"], ["Fold", "Stair", "Convertible", "Heavy"], 39, 449),
    "Extension Reel": (["Voltaris", "Cablewise", "Reelmaster", "Powerhaus"], ["15m", "25m", "40m", "IP44"], 19, 199),
    "Storage Shelf": (["Steelform", "Rackwell", "Oakridge", "Keepsafe", "Shelfright"], ["4-Tier", "5-Tier", "Corner", "Boltless", "Wall"], 29, 499),
    "Floodlight": (["Lumora", "Brightfield", "Voltaris", "Nightguard"], ["20W", "50W", "100W", "Solar", "Sensor"], 19, 349),
}

# Notes written on generated movements, per direction, and the generated authors.
IN_NOTES = [
    "Pallet checked at bay 2", "Crate of power tools unpacked", "Loan tool back from site", "Kit reassembled after service",
    "Blades recounted, two extra", "Demo bench cleared", "Engraving finished", "Batteries charged and shelved",
    "Found behind rack 7", "Spare parts built into a unit",
]
OUT_NOTES = [
    "Picked for van 3", "Taken to site trailer", "Lent to the evening class", "Split for spare parts", "Blade broke in demo",
    "Battery failed its test", "Out for calibration", "Bundled into a starter kit", "Handed over at the yard gate", "Swapped at the service desk",
]
AUTHORS = ["stock_clerk", "night_shift", "depot_lead", "buyer_desk", "system_import"]
EPOCH = dt.datetime(2024, 1, 1)


def _u(seed: int, key: Column, field: str) -> Column:
    """A uniform draw in [0, 1) from (seed, key, field)."""
    h = F.xxhash64(F.lit(int(seed)), key, F.lit(field))
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def _int_between(seed: int, key: Column, field: str, lo, hi) -> Column:
    """A uniform integer in [lo, hi] (column or literal bounds)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.floor(_u(seed, key, field) * (hi_c - lo_c + 1))).cast("int")


def assortment_frame(spark) -> DataFrame:
    """The demo assortment as a 20-row DataFrame (a constant size, so it is broadcast)."""
    rows = [(i, t, b, m, lo, hi) for i, (t, (b, m, lo, hi)) in enumerate(ASSORTMENT.items())]
    return spark.createDataFrame(
        rows, "type_idx INT, type STRING, brands ARRAY<STRING>, models ARRAY<STRING>, lo INT, hi INT"
    )


def generate_products(products: DataFrame, n: int = 1000, seed: int = 0, as_of=None, first_id: int | None = None) -> DataFrame:
    """``n`` new products that append to ``products`` without a code clash.

    Codes are the name's prefix plus a number of four or more digits.  Numbers
    count up from the largest that ends any code of the catalog, so none is
    drawn twice or already taken, at any ``n``.  Ids start above every existing id.
    """
    from stockroom.operators.posting import next_id

    spark = products.sparkSession
    as_of = as_of or dt.datetime(2026, 1, 1)
    first = next_id(products) if first_id is None else first_id
    kinds = F.broadcast(assortment_frame(spark))
    i = F.col("i")
    base = spark.range(int(n)).withColumnRenamed("id", "i").withColumn(
        "type_idx", _int_between(seed, i, "type", 0, len(ASSORTMENT) - 1)
    )
    rows = base.join(kinds, "type_idx")
    brand = F.element_at("brands", _int_between(seed, i, "brand", 1, F.size("brands")))
    model = F.element_at("models", _int_between(seed, i, "model", 1, F.size("models")))
    number = _int_between(seed, i, "number", 1, 99)
    name = F.concat_ws(" ", brand, F.col("type"), model, number.cast("string"))
    price = (F.col("lo") + _u(seed, i, "price") * (F.col("hi") - F.col("lo"))).cast("decimal(10,2)")
    span = int((as_timestamp_seconds(as_of) - as_timestamp_seconds(EPOCH)))
    created = as_timestamp(EPOCH) + F.make_dt_interval(secs=F.floor(_u(seed, i, "created") * F.lit(span)).cast("decimal(18,6)"))
    drawn = rows.select(
        "i",
        name.alias("name"),
        F.col("type"),
        brand.alias("brand"),
        price.alias("price"),
        _int_between(seed, i, "quantity", 0, 500).alias("quantity"),
        created.alias("created_at"),
    )
    # longer numbers than 12 digits can't be reached and so can't clash
    ending = F.regexp_extract(F.col("code"), "(?:^|[^0-9])([0-9]{1,12})$", 1).try_cast("bigint")
    taken = products.agg(F.max(ending)).first()[0] or 0
    kept = drawn.withColumn("code", F.concat(code_prefix("name"), F.format_string("%04d", F.col("i") + F.lit(int(taken) + 1))))
    return kept.select(
        (F.lit(int(first)) + F.col("i")).cast("bigint").alias("id"),
        "name",
        "code",
        "type",
        "brand",
        "price",
        "quantity",
        F.lit(None).cast("string").alias("image"),
        "created_at",
        F.col("created_at").alias("updated_at"),
    )


def as_timestamp_seconds(value: dt.datetime) -> float:
    return (value - dt.datetime(1970, 1, 1)).total_seconds()


def generate_ledger(products: DataFrame, per_product: int = 15, seed: int = 0, first_id: int = 1,
                    start=EPOCH, end=dt.datetime(2025, 12, 31, 23, 59, 59)) -> DataFrame:
    """A seeded movement history: between floor(0.7 x per_product) and per_product rows per product.

    About 60% are receipts of 5 to 100 units, the rest withdrawals of 1 to 50.
    References are ``SI`` or ``SO``, the year and a five-digit counter (the id
    modulo 100000).  Balances are not touched.  Ids are dense per product position
    (``first_id + position x per_product + j``), so they are unique without a
    global numbering of ledger rows.
    """
    low = int(per_product * 0.7)
    positioned = index_rows(products.select(F.col("id").alias("product_id")), ["product_id"], "__pos")
    pid = F.col("product_id")
    k = _int_between(seed, pid, "count", low, int(per_product))
    rows = positioned.withColumn("j", F.explode(F.sequence(F.lit(1), F.greatest(k, F.lit(1))))).where(F.col("j") <= k)
    key = F.concat_ws(":", pid.cast("string"), F.col("j").cast("string"))
    is_in = _u(seed, key, "direction") < 0.6
    qty = F.when(is_in, _int_between(seed, key, "in_qty", 5, 100)).otherwise(_int_between(seed, key, "out_qty", 1, 50))
    span = int(as_timestamp_seconds(end) - as_timestamp_seconds(start))
    created = as_timestamp(start) + F.make_dt_interval(secs=F.floor(_u(seed, key, "created") * F.lit(span)).cast("decimal(18,6)"))
    ident = (F.lit(int(first_id)) + F.col("__pos") * F.lit(int(per_product)) + F.col("j") - 1).cast("bigint")
    in_notes = F.array(*[F.lit(s) for s in IN_NOTES])
    out_notes = F.array(*[F.lit(s) for s in OUT_NOTES])
    authors = F.array(*[F.lit(s) for s in AUTHORS])
    out = rows.select(
        ident.alias("id"),
        pid.cast("bigint").alias("product_id"),
        F.when(is_in, F.lit("in")).otherwise(F.lit("out")).alias("transaction_type"),
        qty.cast("int").alias("quantity"),
        created.alias("created_at"),
        F.element_at(F.when(is_in, in_notes).otherwise(out_notes), _int_between(seed, key, "note", 1, 10)).alias("notes"),
        F.element_at(authors, _int_between(seed, key, "author", 1, len(AUTHORS))).alias("created_by"),
    )
    counter = F.pmod(F.col("id"), F.lit(100000))
    reference = F.format_string(
        "%s-%d-%05d", F.when(F.col("transaction_type") == "in", F.lit("SI")).otherwise(F.lit("SO")), F.year("created_at"), counter
    )
    return out.select("id", "product_id", "transaction_type", "quantity", reference.alias("reference_number"), "notes", "created_by", "created_at")
