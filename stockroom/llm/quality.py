"""Document quality by attention over passages.

Every passage of a text is encoded on its own, from learned vectors of its words and word pairs
and from its make-up, learned gated attention weighs the passages, and the weighted sum is scored.  Labels are known for documents only;
training finds out by itself which passages give a bad document away.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.shipping import ship_by_value
from stockroom.llm.common import unit_hash
from stockroom.llm.words import hash_words, mix, split_words, text_slices

PASSAGE = 50
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "other": bytes(range(128, 256)),
    "digits": b"0123456789",
    "stops": b".,;:?",
    "bangs": b"!",
    "bars": b"|",
    "marks": b"#*$%&<>=+~^_{}[]\\/@",
    "quotes": b"\"'()-`",
}
N_FEATURES = len(CLASSES) + 5
# words and pairs share this many vectors; number 0 stands for none and stays zero
VECTORS = 1 << 13
N_TERMS = 2 * PASSAGE - 1


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all passages of 50 words (a text's last one may be shorter), the numbers of their words and pairs, and each text's first passage.

    A text without words has one passage, all zeros.
    """
    words = split_words(texts)
    counts = np.diff(words.first)
    n_passages = np.maximum(1, -(-counts // PASSAGE))
    first = np.append(0, np.cumsum(n_passages))
    order = np.arange(first[-1]) - np.repeat(first[:-1], n_passages)
    start = np.repeat(words.first[:-1], n_passages) + order * PASSAGE
    end = np.minimum(start + PASSAGE, np.repeat(words.first[1:], n_passages))
    size = end - start
    letters_from, letters_to = words.offsets[start], words.offsets[end]
    length = np.maximum(letters_to - letters_from, 1)
    features = np.zeros((len(start), N_FEATURES), np.float32)
    for i, members in enumerate(CLASSES.values()):
        within = np.zeros(256, bool)
        within[list(members)] = True
        total = np.append(0, np.cumsum(within[words.letters]))
        features[:, i] = (total[letters_to] - total[letters_from]) / length
    hashes = hash_words(words)
    same = np.append(0, np.cumsum(np.append(False, hashes[1:] == hashes[:-1]))) if len(hashes) else np.zeros(1, int)
    at = start[:, None] + np.arange(PASSAGE)
    padded = np.where(np.arange(PASSAGE) < size[:, None], hashes[np.minimum(at, len(hashes) - 1)] if len(hashes) else np.uint64(0), np.uint64(0))
    terms = np.zeros((len(start), N_TERMS), np.uint16)
    if len(hashes):
        inside = np.arange(PASSAGE) < size[:, None]
        pairs = mix(hashes + np.roll(hashes, -1) * np.uint64(3))
        for places, values, real in ((slice(0, PASSAGE), hashes, inside), (slice(PASSAGE, None), pairs, inside[:, 1:])):
            numbers = (values % np.uint64(VECTORS - 1) + np.uint64(1)).astype(np.uint16)
            terms[:, places] = np.where(real, numbers[np.minimum(at[:, : real.shape[1]], len(hashes) - 1)], 0)
    padded.sort(axis=1)
    distinct = 1 + (padded[:, 1:] != padded[:, :-1]).sum(axis=1) - (size < PASSAGE)
    some = np.maximum(size, 1)
    features[:, -5] = np.where(size > 0, (same[end] - same[np.minimum(start + 1, end)]) / some, 0)
    features[:, -4] = np.where(size > 0, distinct / some, 0)
    features[:, -3] = np.where(size > 0, length / some / 10, 0)
    features[:, -2] = np.log1p(size) / 4
    features[:, -1] = np.log1p(np.repeat(counts, n_passages)) / 10
    return features, terms, first


# averages of many small vectors are raised to the range of the other features
SPREAD = 4.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and document score."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, hidden: int = 24, gate: int = 12, width: int = 8, seed: int = 11):
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = mean, scale
        self.weights = {
            "vectors": np.zeros((VECTORS, width)), "widen": draw(0, width**-0.5, (width, hidden)),
            "encode": draw(0, len(mean) ** -0.5, (len(mean), hidden)), "encode_bias": np.zeros(hidden),
            "look": draw(0, hidden**-0.5, (hidden, gate)), "gate": draw(0, hidden**-0.5, (hidden, gate)), "attend": draw(0, gate**-0.5, gate),
            "score": draw(0, hidden**-0.5, hidden), "score_bias": np.zeros(1),
        }

    def forward(self, features: np.ndarray, first: np.ndarray, terms: np.ndarray | None = None) -> dict[str, np.ndarray]:
        w, starts, sizes = self.weights, first[:-1], np.diff(first)
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        terms = np.zeros((len(x), 0), np.uint16) if terms is None else terms
        n_terms = np.maximum(1, (terms > 0).sum(axis=1))[:, None]
        meaning = np.zeros((len(x), w["vectors"].shape[1]))
        for column in terms.T:
            meaning += w["vectors"][column]
        meaning *= SPREAD / n_terms
        h = np.tanh(x @ w["encode"] + meaning @ w["widen"] + w["encode_bias"])
        look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        energy = (look * gate) @ w["attend"]
        power = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        share = power / np.repeat(np.add.reduceat(power, starts), sizes)
        text = np.add.reduceat(share[:, None] * h, starts, axis=0)
        return {"x": x, "terms": terms, "n_terms": n_terms, "meaning": meaning, "h": h, "look": look, "gate": gate, "share": share, "text": text, "p": _sigmoid(text @ w["score"] + w["score_bias"])}

    def gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, terms: np.ndarray | None = None) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy with respect to every weight."""
        w, s, sizes = self.weights, self.forward(features, first, terms), np.diff(first)
        error = (s["p"] - labels) / len(labels)
        to_text = np.repeat(error[:, None] * w["score"], sizes, axis=0)
        to_share = (to_text * s["h"]).sum(axis=1)
        to_energy = s["share"] * (to_share - np.repeat(np.add.reduceat(s["share"] * to_share, first[:-1]), sizes))
        to_look = to_energy[:, None] * w["attend"] * s["gate"] * (1 - s["look"] ** 2)
        to_gate = to_energy[:, None] * w["attend"] * s["look"] * s["gate"] * (1 - s["gate"])
        to_h = s["share"][:, None] * to_text + to_look @ w["look"].T + to_gate @ w["gate"].T
        to_x = to_h * (1 - s["h"] ** 2)
        to_terms = to_x @ w["widen"].T * SPREAD / s["n_terms"]
        numbers, each = s["terms"].ravel(), s["terms"].shape[1]
        vectors = np.stack([np.bincount(numbers, np.repeat(column, each), VECTORS) for column in to_terms.T], axis=1)
        vectors[0] = 0
        return {
            "vectors": vectors, "widen": s["meaning"].T @ to_x,
            "encode": s["x"].T @ to_x, "encode_bias": to_x.sum(axis=0), "look": s["h"].T @ to_look, "gate": s["h"].T @ to_gate,
            "attend": (s["look"] * s["gate"]).T @ to_energy, "score": s["text"].T @ error, "score_bias": error.sum(keepdims=True),
        }


def train(features: np.ndarray, terms: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 1200, batch: int = 128, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
    """Fit by Adam on random batches of documents."""
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 1e-3)
    draw = np.random.default_rng(5)
    slow, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        docs = draw.integers(0, len(labels), batch)
        sizes = first[docs + 1] - first[docs]
        ends = np.cumsum(sizes)
        rows = np.arange(ends[-1]) + np.repeat(first[docs] - ends + sizes, sizes)
        found = model.gradients(features[rows], np.append(0, ends), labels[docs], terms[rows])
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for name, gradient in found.items():
            gradient = gradient + decay * model.weights[name]
            slow[name] = 0.9 * slow[name] + 0.1 * gradient
            square[name] = 0.99 * square[name] + 0.01 * gradient**2
            model.weights[name] = model.weights[name] - pace * (slow[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most_docs: int = 6000, most_passages: int = 200, seed: int = 5) -> AttentionModel:
    """Learn from ``labels`` (``doc_id, quality``: 1 good, 0 bad) and the texts of ``docs``.

    At most ``most_docs`` labelled documents are used, the first in the order of a hash of their
    ids, and at most ``most_passages`` of each, evenly spread over the text; only their passage features come to the driver.  Labels without document,
    NULL labels and documents without id are left out.
    """
    known = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int"))
    chosen = known.dropDuplicates(["doc_id"]).orderBy(unit_hash("doc_id", seed=seed)).limit(most_docs)

    def run(batches):
        for batch in text_slices(batches, "text"):
            features, terms, first = passage_features(batch.column("text"))
            chosen = [np.linspace(a, b - 1, min(b - a, most_passages)).astype(int) for a, b in zip(first[:-1], first[1:])]
            blobs = [pa.array([values[rows].tobytes() for rows in chosen], pa.binary()) for values in (features, terms)]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), *blobs], ["quality", "passages", "terms"])

    # `limit` bounds the broadcast side
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = texts.mapInArrow(run, "quality int, passages binary, terms binary").toArrow()
    if not rows.num_rows:
        raise ValueError("no labelled documents to learn quality from")
    parts = [np.frombuffer(p.as_buffer(), np.float32).reshape(-1, N_FEATURES) for p in rows.column("passages")]
    terms = [np.frombuffer(t.as_buffer(), np.uint16).reshape(-1, N_TERMS) for t in rows.column("terms")]
    first = np.append(0, np.cumsum([len(p) for p in parts]))
    return train(np.concatenate(parts), np.concatenate(terms), first, rows.column("quality").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier good) and ``predicted`` (1 from 0.5 on).

    Needs ``text``, whole; NULL and empty texts get the score of an empty passage.  All columns are kept;
    existing ones named ``score`` or ``predicted`` are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("score", "predicted")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", score double, predicted int"

    def run(batches):
        for batch in text_slices(batches, "text"):
            features, terms, first = passage_features(batch.column("text"))
            scores = model.forward(features, first, terms)["p"]
            added = [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "score", "predicted"])

    return docs.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(run, schema)


ship_by_value(__name__)
