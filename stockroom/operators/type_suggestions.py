"""Suggest a product type from a product's name, as learned from the catalog.

A naive Bayes model over the words of names, kept as tables: how often each word
occurs per type.  Digits don't count as words, so serial numbers in names teach nothing.
Training is one aggregate over the catalog, scoring one join on words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions import canonical_map, spelling_key

SMOOTHING = 0.1


def name_words(name: str = "name") -> Column:
    """The distinct words of a name: lower-cased runs of letters."""
    return F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"(\p{L}+)")))


def suggest_types(products: DataFrame, requests: DataFrame) -> DataFrame:
    """``seq, given_type, suggested_type, score`` for every request with a name.

    ``score`` is the suggested type's posterior probability.  Equal names get equal suggestions; a name without a known word gets
    the catalog's most common type.  Ties go to the first type in alphabetical order.
    """
    known = products.select(spelling_key("type").alias("key"), "name").where("key is not null")
    types = known.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())  # one row per type
    types = types.join(canonical_map(products, "type"), "key").select("key", "canonical", "n", F.log(F.col("n") / total).alias("prior"))
    counts = known.select("key", F.explode(name_words()).alias("word")).groupBy("key", "word").agg(F.count(F.lit(1)).alias("seen"))
    # each known word of a type raises its odds over those of a type that never had the word
    evidence = counts.join(types.select("key", "n"), "key").select(
        "word", "key", (F.log((F.col("seen") + SMOOTHING) / (F.col("n") + 2 * SMOOTHING)) - F.log(SMOOTHING / (F.col("n") + 2 * SMOOTHING))).alias("gain")
    )
    vocabulary = counts.select("word").distinct()
    rows = requests.where(F.col("name") != "").select("seq", "name", F.col("type").alias("given_type"))
    names = rows.select("name").distinct()
    words = names.select("name", F.explode(name_words()).alias("word")).join(vocabulary, "word")
    gains = words.join(evidence, "word").groupBy("name", "key").agg(F.sum("gain").alias("gain"))
    sizes = words.groupBy("name").agg(F.count(F.lit(1)).alias("words"))
    # every name meets every type: types are few, and all of them count for the probability
    listed = types.agg(F.collect_list(F.struct("key", "canonical", "n", "prior")).alias("types"))
    odds = names.join(sizes, "name", "left").join(F.broadcast(listed)).select("name", F.coalesce("words", F.lit(0)).alias("words"), F.explode("types").alias("t")).select("name", "words", "t.*")
    odds = odds.join(gains, ["name", "key"], "left")
    logs = F.col("prior") + F.col("words") * F.log(SMOOTHING / (F.col("n") + 2 * SMOOTHING)) + F.coalesce("gain", F.lit(0.0))
    best = odds.withColumn("log", logs).groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("log")).alias("cost"), F.col("canonical").alias("type")))).alias("ranked")
    )
    share = F.aggregate("ranked", F.lit(0.0), lambda s, r: s + F.exp(F.col("ranked")[0]["cost"] - r["cost"]))
    chosen = best.select("name", F.col("ranked")[0]["type"].alias("suggested_type"), (F.lit(1.0) / share).alias("score"))
    return rows.join(chosen, "name").select("seq", "given_type", "suggested_type", "score")
