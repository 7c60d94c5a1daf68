"""Quality rules judged by host: a host whose documents mostly fail takes its other documents with it.

Everything is DataFrame expressions.  Each document's signals are computed once
and written; failures are then summed per host, and each host's failure rate is
shrunk toward the corpus by a beta prior fitted to all hosts, so a host with few
documents is judged by what hosts are usually like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import materialize

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Number of words inside 8-word windows that occur at least twice."""
    last = F.size(words) - WINDOW

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    def covered(starts: Column) -> Column:
        # each window adds the words that the next one does not cover again
        steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    def repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(
            placed,
            lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get(s, i + 1)["h"]).eqNullSafe(True)),
        )
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(_let(starts, covered))

    return F.when(last < 1, F.lit(0).cast("bigint")).otherwise(_let(_let(words, windows), repeated))


def document_signals(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and the counts that the rules use; NULL and blank texts have no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    counts = _let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        F.char_length(F.translate(text, SPACES, "")).cast("bigint").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        counts.alias("counts"),
    ).select("doc_id", "source", "counts.n_words", "word_chars", "n_symbols", "n_dup_lines", "counts.n_repeat_words")


def host_verdicts(judged: DataFrame, most_failures: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, shrunken failure rate and ``host_kept``.

    The prior's mean is the mean failure rate of hosts and its strength follows
    from how far hosts spread around it beyond chance (method of moments).
    """
    hosts = materialize(
        judged.where("source is not null")
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("host_docs"), F.sum(F.col("failed").cast("bigint")).alias("host_failures")),
        "hosts",
    )
    rate = F.col("host_failures") / F.col("host_docs")
    fit = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("host_docs")).alias("noise")).select(
        "mean", (F.col("mean") * (1 - F.col("mean"))).alias("bound"), "spread", "noise"
    )
    prior = fit.first()
    mean, bound = prior["mean"] or 0.0, prior["bound"] or 0.0
    real_spread = max((prior["spread"] or 0.0) - bound * (prior["noise"] or 0.0), bound * 1e-4)
    strength = max(bound / real_spread - 1, 0.0) if real_spread else 0.0
    shrunk = (F.col("host_failures") + F.lit(mean * strength)) / (F.col("host_docs") + F.lit(strength))
    return materialize(hosts.withColumn("host_rate", shrunk).withColumn("host_kept", shrunk <= most_failures), "host-verdicts")


def judge_documents(
    docs: DataFrame, fewest_words: int = 20, repeat_percent: int = 30, symbol_percent: int = 10, line_percent: int = 30, most_failures: float = 0.5
) -> DataFrame:
    """Every document's signals, its base verdict and its host's.

    ``base_failed``: under ``fewest_words`` words, or more than ``repeat_percent`` of
    them in repeated 8-word windows.  For its host's rate a document also fails with
    more than ``symbol_percent`` symbols per word character or more repeated lines than
    ``line_percent`` per 100 words.  ``kept`` is false for base failures and for
    documents of hosts whose shrunken failure rate exceeds ``most_failures``.
    Needs ``doc_id, text, source`` (the host); rows without a source answer only for themselves.
    """
    signals = document_signals(docs)
    base = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    noisy = (100 * F.col("n_symbols") > symbol_percent * F.col("word_chars")) | (100 * F.col("n_dup_lines") > line_percent * F.col("n_words"))
    judged = materialize(signals.withColumn("base_failed", base).withColumn("failed", base | noisy), "signals")
    verdicts = host_verdicts(judged, most_failures).select("source", "host_rate", "host_kept")
    kept = ~F.col("base_failed") & F.coalesce(F.col("host_kept"), F.lit(True))
    known = judged.where("source is not null").join(verdicts, "source")
    unknown = judged.where("source is null").withColumns({"host_rate": F.lit(None).cast("double"), "host_kept": F.lit(None).cast("boolean")})
    return known.unionByName(unknown).withColumn("kept", kept).drop("failed")
