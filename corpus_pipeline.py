"""From raw documents to token-id files, in stages that each write their result before the next one starts.

Every stage takes ``(spark, docs, location)``; ``location`` is the folder with the labels
and benchmark tables.  All but the last return documents with the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import materialize, read_corpus, with_row_numbers
from stockroom.llm.decontamination import find_items
from stockroom.llm.jobs import quality_model, write_and_index
from stockroom.llm.mixing import mix_sources
from stockroom.llm.near_duplicates import near_duplicate_groups
from stockroom.llm.quality import score_quality


def keep_good(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_model(docs, read_corpus(spark, location, "labels"))
    return score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest ``doc_id``."""
    keyed, row = with_row_numbers(docs)
    groups = near_duplicate_groups(keyed.select(F.col(row).alias("doc_id"), "text"))
    groups = materialize(groups.select(F.col("doc_id").alias(row), "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = groups.join(keyed.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(order)[row].alias(row))
    copies = groups.select(row).join(kept.select(row), row, "left_anti")
    return keyed.join(materialize(copies, "copies"), row, "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed, row = with_row_numbers(docs)
    leaks = find_items(keyed.select(F.col(row).alias("doc_id"), "text"), read_corpus(spark, location, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias(row)).distinct()
    return keyed.join(materialize(leaks, "leaks"), row, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat and shuffle documents so that every source has the same share."""
    return mix_sources(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Write the token-id files in the mixture's order and return what they hold per document."""
    # the executors' memory still holds what earlier stages left there
    return write_and_index(docs, by_id=False, remember=100_000, slice_bytes=1 << 20)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", drop_leaks),
    ("source mixture", mix),
    ("token-id files", write_tokens),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents in ``location``."""
    docs = read_corpus(spark, location, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
