"""Language identification by unigram models that sum over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A word's
probability is the sum over all ways to cut it into pieces, found by the forward
algorithm; a text's is the product over its words.  Work is done per distinct word.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.shipping import ship_by_value
from stockroom.llm.common import unit_hash
from stockroom.llm.words import BASE, split_words, text_slices

WORD_START = "▁"
LONG_WORD = 256
LONGEST_PIECE = 16
UNKNOWN = 1e-7
FILTER_BITS = 20


def _codes(words: list[str]) -> np.ndarray:
    """Code points of the words, one row each, padded with 0."""
    width = max(map(len, words))
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)


def _rolling(codes: np.ndarray) -> np.ndarray:
    """Row i: the hash of every word's first i characters."""
    hashes = np.zeros((codes.shape[1] + 1, len(codes)), np.uint64)
    for i in range(codes.shape[1]):
        hashes[i + 1] = hashes[i] * BASE + codes[:, i] + np.uint64(1)
    return hashes


class PieceModel:
    """Piece probabilities per language, and the forward algorithm over them."""

    def __init__(self, pieces: list[str], languages: list[str], counts: np.ndarray, smoothing: float = 0.1):
        self.languages = languages
        hashes = np.array([_rolling(_codes([p]))[-1, 0] for p in pieces], np.uint64)
        order = np.argsort(hashes)
        shares = (counts + smoothing) / (counts + smoothing).sum(axis=0)
        self.hashes, self.shares = hashes[order], shares[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * BASE) >> np.uint64(64 - FILTER_BITS)

    def score_words(self, words: list[str], at_once: int = 8192) -> np.ndarray:
        """The log-probability of every word in every language."""
        out = np.zeros((len(words), len(self.languages)))
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        short = sum(len(w) <= LONG_WORD for w in words)
        for at in range(0, short, at_once):
            block = order[at : min(short, at + at_once)]
            out[block] = self._forward([words[i] for i in block])
        for i in order[short:]:
            out[i] = self._forward_long(words[i])
        return out

    def _find(self, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashed strings are pieces, and each of those's row in ``shares``."""
        maybe = np.flatnonzero(self.filter[self._slot(part)])
        place = np.minimum(np.searchsorted(self.hashes, part[maybe]), len(self.hashes) - 1)
        real = self.hashes[place] == part[maybe]
        return maybe[real], place[real]

    def _forward_long(self, word: str, stretch: int = 4096) -> np.ndarray:
        """The same sum for one word of any length: the table's last 16 columns are all that the next one needs."""
        codes = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
        recent = np.zeros((LONGEST_PIECE, len(self.languages)))  # row k: the column k characters back
        recent[0], scale = 1, np.zeros(len(self.languages))
        powers = np.cumprod(np.append(np.uint64(1), np.full(LONGEST_PIECE, BASE)))
        for begin in range(0, len(codes), stretch):
            ends = np.arange(begin, min(begin + stretch, len(codes)))
            weights = np.zeros((len(ends), LONGEST_PIECE, len(self.languages)))
            weights[:, 0] = UNKNOWN
            part = np.zeros(len(ends), np.uint64)
            for size in range(1, LONGEST_PIECE + 1):
                inside = ends - size + 1 >= 0
                part[inside] += codes[ends[inside] - size + 1] * powers[size - 1]
                rows, place = self._find(part[inside])
                weights[np.flatnonzero(inside)[rows], size - 1] = self.shares[place]
            for i, weight in enumerate(weights):
                now = (weight * recent).sum(axis=0)
                recent[1:] = recent[:-1].copy()
                recent[0] = now
                if i % LONGEST_PIECE == 0:
                    top = np.maximum(now, 1e-300)
                    recent /= top
                    scale += np.log(top)
        return np.log(recent[0]) + scale

    def _forward(self, words: list[str]) -> np.ndarray:
        hashes, lengths = _rolling(_codes(words)), np.array([len(w) for w in words])
        powers = np.array([pow(int(BASE), n, 1 << 64) for n in range(LONGEST_PIECE + 1)], np.uint64)
        sums = np.zeros((len(hashes), len(words), len(self.languages)))
        sums[0] = 1
        scale, out = np.zeros(sums.shape[1:]), np.zeros(sums.shape[1:])
        for end in range(1, len(hashes)):
            now = sums[end]
            for size in range(1, min(end, LONGEST_PIECE) + 1):
                part = hashes[end] - hashes[end - size] * powers[size]
                rows, place = self._find(part)
                now[rows] += sums[end - size][rows] * self.shares[place]
                if size == 1:
                    missing = np.ones(len(words), bool)
                    missing[rows] = False
                    now[missing] += sums[end - 1][missing] * UNKNOWN
            done = lengths == end
            out[done] = np.log(now[done]) + scale[done]
            if end % LONGEST_PIECE == 0:  # keep long words within the range of doubles
                top = np.maximum(now, 1e-300)
                sums[max(0, end - LONGEST_PIECE) : end + 1] /= top
                scale += np.log(top)
        return out


def _lower_words(texts: pa.Array):
    """Distinct lower-cased words with their start mark, each word's place among them, and each text's first word."""
    words = split_words(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = words.strings().dictionary_encode()
    return [WORD_START + w for w in coded.dictionary.to_pylist()], coded.indices.to_numpy(), words.first


def fit_pieces(docs: DataFrame, vocabulary_path: str, docs_per_language: int = 1500, seed: int = 3) -> PieceModel:
    """Learn from rows with ``text`` and ``lang``: how often each language uses each piece.

    About ``docs_per_language`` documents of each language are read, chosen by a hash of ``doc_id``.
    Pieces are counted in the vocabulary's own segmentation of the words.  What comes back to the
    driver is one number per language and piece.
    """
    import sentencepiece

    labelled = docs.where("lang is not null and text is not null").select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        raise ValueError("no labelled text to learn languages from")
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    sample = labelled.where(unit_hash("doc_id", seed=seed) <= share[F.col("lang")])

    def count(batches):
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
        totals: dict[str, Counter] = {}
        for batch in text_slices(batches, "text"):
            words, place, first = _lower_words(batch.column("text"))
            pieces = model.encode([w.removeprefix(WORD_START) for w in words], num_threads=1)
            for lang, a, b in zip(batch.column("lang").to_pylist(), first[:-1], first[1:]):
                total = totals.setdefault(lang, Counter())
                for word in place[a:b].tolist():
                    total.update(pieces[word])
        rows = [(lang, piece, n) for lang, total in totals.items() for piece, n in total.items()]
        lang, piece, n = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(piece, pa.int64()), pa.array(n, pa.int64())], ["lang", "piece", "n"])

    vocabulary = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
    ids = [i for i in range(vocabulary.get_piece_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)) and len(vocabulary.id_to_piece(i)) <= LONGEST_PIECE]
    rows, languages = {piece: row for row, piece in enumerate(ids)}, sorted(sizes)
    counts = np.zeros((len(ids), len(languages)))
    for lang, piece, n in sample.mapInArrow(count, "lang string, piece bigint, n bigint").groupBy("lang", "piece").agg(F.sum("n")).collect():
        if piece in rows:
            counts[rows[piece], languages.index(lang)] = n
    return PieceModel([vocabulary.id_to_piece(i) for i in ids], languages, counts)


def predict_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row: the likeliest language of the whole text and its posterior probability.

    Needs ``doc_id`` and ``text``; other columns are ignored.  NULL texts and texts without a
    letter are ``und`` with score 0.  Ties go to the first language in alphabetical order.
    """

    def run(batches):
        for batch in text_slices(batches, "text"):
            words, place, first = _lower_words(batch.column("text"))
            scores = model.score_words(words)
            spoken = np.array([any(map(str.isalpha, w)) for w in words], bool)
            total = np.zeros((len(place) + 1, len(model.languages)))
            np.cumsum(scores[place], axis=0, out=total[1:])
            likelihood = total[first[1:]] - total[first[:-1]]
            letters = np.append(0, np.cumsum(spoken[place]))
            und = letters[first[1:]] == letters[first[:-1]]
            best = likelihood.argmax(axis=1)
            score = 1 / np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).sum(axis=1)
            names = ["und" if u else model.languages[b] for u, b in zip(und, best)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(und, 0.0, score))], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, lang_pred string, score double")


ship_by_value(__name__)
