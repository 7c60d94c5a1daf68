"""The corpus operators applied to the tables in a folder, one function of (spark, location) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.chat_views import participant_views
from stockroom.llm.clustering import cluster_vectors
from stockroom.llm.common import read_corpus, tokenizer_file
from stockroom.llm.decontamination import find_items
from stockroom.llm.host_rules import judge_documents
from stockroom.llm.language_id import fit_pieces, predict_language
from stockroom.llm.mixing import mix_sources
from stockroom.llm.near_duplicates import near_duplicate_groups
from stockroom.llm.quality import AttentionModel, fit_quality, score_quality
from stockroom.llm.sharding import read_shards, write_shards
from stockroom.llm.token_counts import count_prefixes
from stockroom.llm.token_files import read_documents, write_token_files
from stockroom.llm.warc_bundles import read_bundles, write_bundles
from stockroom.session import new_work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048


def _fold(folds: int) -> Column:
    """A fixed split of documents into folds by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_counts(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    counts = count_prefixes(read_corpus(spark, location, "documents"), tokenizer_file(WORD_TOKENIZER, tokenizers))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def conversation_views(spark: SparkSession, location: str) -> DataFrame:
    """Every conversation from the view of each of its participants, ready for training."""
    return participant_views(read_corpus(spark, location, "conversations"))


def quality_model(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """The quality model, fitted without the held-out third of the labels."""
    return fit_quality(docs, labels.where(_fold(3) != 1))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """A quality score for every document; ``held_out`` marks those whose labels were not learned from."""
    docs = read_corpus(spark, location, "documents")
    scored = score_quality(docs.select("doc_id", "text"), quality_model(docs, read_corpus(spark, location, "labels")))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicate_groups(read_corpus(spark, location, "documents"))


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """A shuffled mixture, as long as the corpus, in which every source has the same share."""
    return mix_sources(read_corpus(spark, location, "documents"))


def host_rules(spark: SparkSession, location: str) -> DataFrame:
    """Rule signals and verdicts for every document, its source taken as its host."""
    judged = judge_documents(read_corpus(spark, location, "documents"))
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *signals, "base_failed", "kept", "host_rate")


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_items(read_corpus(spark, location, "documents"), read_corpus(spark, location, "benchmark"))


def languages(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """The language of every document; ``held_out`` marks the fifth that was not learned from."""
    docs = read_corpus(spark, location, "documents")
    model = fit_pieces(docs.where(_fold(5) != 0), tokenizer_file(PIECE_VOCABULARY, tokenizers))
    found = predict_language(docs, model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def token_files(spark: SparkSession, location: str, output: str | None = None, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token-id files and report what the files hold."""
    return write_and_index(read_corpus(spark, location, "documents"), output, tokenizers)


def write_and_index(docs: DataFrame, output: str | None = None, tokenizers: str | None = None, **settings) -> DataFrame:
    """Write token-id files, with the settings of ``write_token_files``, and read back what they hold."""
    folder = output or f"{new_work_dir(docs.sparkSession, 'token-ids')}/files"
    write_token_files(docs, folder, tokenizer_file(WORD_TOKENIZER, tokenizers), **settings)
    return read_documents(docs.sparkSession, folder)


def page_archives(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Archive all pages as WARC bundles and report the records read back from them."""
    folder = output or f"{new_work_dir(spark, 'archives')}/bundles"
    write_bundles(read_corpus(spark, location, "pages"), folder)
    return read_bundles(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def byte_shards(spark: SparkSession, location: str, output: str | None = None, shards: int = 8) -> DataFrame:
    """Write all documents into shards of equal bytes and report what the shards hold."""
    folder = output or f"{new_work_dir(spark, 'shards')}/documents"
    shard = write_shards(read_corpus(spark, location, "documents"), folder, shards)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, folder, shard).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col(shard).cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def vector_clusters(spark: SparkSession, location: str) -> DataFrame:
    """The embeddings in 16 clusters."""
    return cluster_vectors(read_corpus(spark, location, "embeddings"))
