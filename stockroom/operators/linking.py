"""Which records belong together: accounts that share a name or address, products taken in the same batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import new_work_dir
from stockroom.sources.writers import write_table


def connected_groups(links: DataFrame) -> DataFrame:
    """``record, first``: the smallest record that each reaches over shared keys.  ``links`` holds ``record, key``.

    A record meets others only through their keys' smallest label, so a key that many share costs one
    row for each.  Labels of labels are followed too, which shortens long chains by half in every round.
    """
    work = new_work_dir(links.sparkSession, "groups")
    links = write_table(links.distinct(), f"{work}/links")
    state = write_table(links.select("record").distinct().select("record", F.col("record").alias("first")), f"{work}/round-0")
    number, moved = 0, True
    while moved:
        number += 1
        keys = links.join(state, "record").groupBy("key").agg(F.min("first").alias("near"))
        near = links.join(keys, "key").groupBy("record").agg(F.min("near").alias("near"))
        above = state.select(F.col("record").alias("first"), F.col("first").alias("above"))
        after = state.join(near, "record").join(above, "first")
        label = F.least("first", "near", "above")
        after = write_table(after.select("record", label.alias("first"), (label < F.col("first")).alias("moved")), f"{work}/round-{number}")
        state, moved = after.select("record", "first"), not after.where("moved").isEmpty()
    return state


def linked_accounts(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Accounts and registration requests that share a username or an email, directly or through others.

    ``source, id, group_source, group_id, group_size`` for every record in a group of two or more.  Values are
    compared ignoring case; empty ones link nothing.  A group is named by its first record: users before requests, then by id.
    """

    def records(table: DataFrame, rank: int) -> DataFrame:
        keys = F.array(*[F.when(F.col(c) != "", F.concat(F.lit(f"{c}:"), F.lower(c))) for c in ("username", "email")])
        return table.select(F.struct(F.lit(rank).alias("source"), "id").alias("record"), F.explode(keys).alias("key")).where("key is not null")

    groups = connected_groups(records(users, 0).unionByName(records(requests, 1)))
    sizes = groups.groupBy("first").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")

    def source(column: str):
        return F.when(F.col(f"{column}.source") == 0, "user").otherwise("request")

    return groups.join(sizes, "first").select(
        source("record").alias("source"), F.col("record.id").alias("id"), source("first").alias("group_source"), F.col("first.id").alias("group_id"), "group_size"
    )


def products_taken_together(requests: DataFrame, partners: int = 5, least_shared: int = 2) -> DataFrame:
    """For each product the ``partners`` others whose batches overlap most with its own.

    ``product_id, rank, partner_id, shared_batches, similarity``.  Similarity is the number of batches that
    take out both products over the number that take out at least one.  Pairs are formed
    within a batch and counted before they are shuffled; each pair is counted once, for both sides.
    """
    taken = requests.where((F.col("type") == "out") & F.col("product_id").isNotNull()).select("batch_id", "product_id").distinct()
    taken = write_table(taken, f"{new_work_dir(requests.sparkSession, 'taken')}/rows")
    batches = taken.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    other = taken.select("batch_id", F.col("product_id").alias("partner_id"))
    pairs = taken.join(other, "batch_id").where(F.col("product_id") < F.col("partner_id"))
    pairs = pairs.groupBy("product_id", "partner_id").agg(F.count(F.lit(1)).alias("shared_batches")).where(F.col("shared_batches") >= least_shared)
    pairs = pairs.join(batches, "product_id").join(batches.select(F.col("product_id").alias("partner_id"), F.col("n").alias("m")), "partner_id")
    pairs = pairs.select("product_id", "partner_id", "shared_batches", (F.col("shared_batches") / (F.col("n") + F.col("m") - F.col("shared_batches"))).alias("similarity"))
    sides = F.explode(F.array(F.struct("product_id", "partner_id"), F.struct(F.col("partner_id").alias("product_id"), F.col("product_id").alias("partner_id"))))
    both = pairs.select(sides.alias("side"), "shared_batches", "similarity").select("side.*", "shared_batches", "similarity")
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "partner_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= partners)
    return ranked.select("product_id", "rank", "partner_id", "shared_batches", "similarity").orderBy("product_id", "rank")
