"""Find benchmark items in documents: SimHash of item-sized windows, multi-index Hamming search, exact check.

A window is as long as an item and lies where the two share a shingle; windows
that share none have similarity 0 and need no fingerprint.  Every window gets a
128-bit SimHash of its words.  The index cuts item fingerprints into 16 bytes and
files each item under all values within one bit of its own, so two fingerprints
within 31 bits always meet in some byte.  Fingerprints of similar texts can by chance
lie further apart, and words put into the middle of an item can move its best window off
every shared place.  So items of which the document holds enough shingles to reach the
threshold are candidates at any distance, also in the window most like them.  All candidates are confirmed on their
weighted shingles: the sum of smaller counts over the sum of larger counts.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.shipping import ship_by_value
from stockroom.llm.words import hash_shingles, hash_words, mix, ragged, split_words, text_slices

BLOCKS = 16
RADIUS = 2 * BLOCKS - 1
FILTER_BITS = 22
MATCH = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, distance int, similarity double"


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    """The 128-bit SimHash of a bag of word hashes, as 16 bytes."""
    halves = np.stack([hashes, mix(hashes + np.uint64(1))], axis=1)
    bits = np.unpackbits(np.ascontiguousarray(halves).view(np.uint8).reshape(len(hashes), BLOCKS), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes))


def weighted_similarity(one: np.ndarray, two: np.ndarray) -> float:
    """Shared over total weight of two shingle lists, a shingle weighing as often as it occurs."""
    values, place = np.unique(np.concatenate([one, two]), return_inverse=True)
    a = np.bincount(place[: len(one)], minlength=len(values))
    b = np.bincount(place[len(one) :], minlength=len(values))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


class ItemIndex:
    """Fingerprints, Hamming blocks and shingles of a bounded set of items."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int):
        words = split_words(pa.array([text for _, text in items], pa.string()), lower=True)
        hashes = hash_words(words)
        shingles, ends = hash_shingles(hashes, words.first, shingle_words)
        self.shingle_words = shingle_words
        self.ids = [item_id for item_id, _ in items]
        self.sizes = np.diff(words.first)
        self.shingles = [shingles[a:b] for a, b in zip(ends[:-1], ends[1:])]
        filled = np.flatnonzero(self.sizes)
        self.prints = np.zeros((len(items), BLOCKS), np.uint8)
        self.blocks: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(BLOCKS)]
        near = [0, *(1 << i for i in range(8))]
        for i in filled:
            self.prints[i] = fingerprint(hashes[words.first[i] : words.first[i + 1]])
            for block, value in enumerate(self.prints[i].tolist()):
                for change in near:
                    self.blocks[block][value ^ change].append(int(i))
        # every shingle of every item, sorted, with the item's size and the shingle's place in it
        lengths = np.array([len(self.shingles[i]) for i in filled], np.int64)
        known = np.concatenate([self.shingles[i] for i in filled]) if len(filled) else np.zeros(0, np.uint64)
        places = np.stack([known.view(np.int64), np.repeat(self.sizes[filled], lengths), ragged(np.zeros_like(lengths), lengths)], axis=1)
        places = np.unique(places, axis=0)
        order = np.argsort(places[:, 0].view(np.uint64), kind="stable")
        self.known, self.window, self.place = places[order, 0].view(np.uint64), places[order, 1], places[order, 2]
        # and which items hold it
        owner = np.repeat(filled, lengths)
        order = np.argsort(known, kind="stable")
        known, owner = known[order], owner[order]
        new = np.append(True, (known[1:] != known[:-1]) | (owner[1:] != owner[:-1]))[: len(known)]
        self.owned, self.owner = known[new], owner[new]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.known >> np.uint64(64 - FILTER_BITS)] = True

    def held(self, shingles: np.ndarray, threshold: float) -> set[int]:
        """The items of which a text holds so many shingles that a window of it may reach the threshold."""
        hits, times = np.unique(shingles[self.filter[shingles >> np.uint64(64 - FILTER_BITS)]], return_counts=True)
        left, right = (np.searchsorted(self.owned, hits, side=side) for side in ("left", "right"))
        shared = np.bincount(self.owner[ragged(left, right - left)], weights=np.repeat(times, right - left), minlength=len(self.ids))
        needed = threshold * np.maximum(1, self.sizes - self.shingle_words + 1)
        return set(np.flatnonzero((shared > 0) & (shared >= needed - 1e-6)).tolist())

    def candidates(self, window: np.ndarray, held: set[int]) -> list[tuple[int, int]]:
        """All (item, distance) whose fingerprint is at most RADIUS bits from the window's, and those of ``held`` at any distance."""
        met = sorted(held.union(*(self.blocks[block].get(value, ()) for block, value in enumerate(window.tolist()))))
        distances = np.unpackbits(self.prints[met] ^ window, axis=1).sum(axis=1) if met else []
        return [(i, int(d)) for i, d in zip(met, distances) if d <= RADIUS or i in held]

    def best_window(self, item: int, shingles: np.ndarray, n_words: int) -> tuple[int, int]:
        """(first word, words) of the item-sized window that is most like the item, over all places inside the text.

        Moving the window changes the shared weight only where one of the item's shingles
        enters or leaves it, or where a further copy of it takes its turn.
        """
        values, copies = np.unique(self.shingles[item], return_counts=True)
        width, total = len(self.shingles[item]), len(shingles)
        place = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
        hits = np.flatnonzero(values[place] == shingles)
        hits = hits[np.argsort(place[hits], kind="stable")]
        value, order = place[hits], np.arange(len(hits))
        later = np.minimum(order + copies[value], len(hits) - 1)
        replaced = np.where((order + copies[value] < len(hits)) & (value[later] == value), hits[later] - width, total)
        steps = np.zeros(total + width, np.int64)  # entry s stands for the window that starts at shingle s - width + 1
        np.add.at(steps, hits, 1)
        np.add.at(steps, np.minimum(hits, replaced) + width, -1)
        shared = np.cumsum(steps)[width - 1 : max(width, total)]
        first = int(np.argmax(shared))
        return first, min(int(self.sizes[item]), n_words - first)

    def windows(self, shingles: np.ndarray, n_words: int) -> list[tuple[int, int]]:
        """(first word, words) of the item-sized windows that share a shingle with an item at the same place.

        A window that reaches over either end of the text is cut there.
        """
        hits = np.flatnonzero(self.filter[shingles >> np.uint64(64 - FILTER_BITS)])
        left, right = (np.searchsorted(self.known, shingles[hits], side=side) for side in ("left", "right"))
        rows = ragged(left, right - left)
        first = np.repeat(hits, right - left) - self.place[rows]
        ends = np.minimum(first + self.window[rows], n_words)
        first = np.maximum(first, 0)
        return sorted(set(zip(first.tolist(), (ends - first).tolist())))


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.75, shingle_words: int = 5, items_at_once: int = 20_000) -> DataFrame:
    """One row per document and benchmark item that it contains, with the best-matching window.

    ``docs`` needs ``doc_id, text``, ``items`` needs ``item_id, text``; other columns
    are ignored.  Texts are compared by lower-cased words.  ``similarity`` is that of
    the window's and the item's shingles, each weighing as often as it occurs.

    Items are shipped to the executors ``items_at_once`` at a time, one pass over the
    documents for each such block, so memory stays bounded for any number of items.
    NULL and empty texts match nothing; items shorter than a shingle match documents that consist
    of the same words alone; repeated items match under each of their ids.
    """
    items = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text is not null")
    parts = max(1, -(-items.count() // items_at_once))
    found = None
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        matches = _search(docs, ItemIndex([tuple(r) for r in block.collect()], shingle_words), threshold)
        found = matches if found is None else found.unionByName(matches)
    return found


def _search(docs: DataFrame, index: ItemIndex, threshold: float) -> DataFrame:
    def run(batches):
        for batch in text_slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            hashes = hash_words(words)
            shingles, ends = hash_shingles(hashes, words.first, index.shingle_words)
            hit = index.filter[shingles >> np.uint64(64 - FILTER_BITS)]
            found = []
            for doc in np.unique(np.searchsorted(ends, np.flatnonzero(hit), side="right") - 1):
                own, begin = shingles[ends[doc] : ends[doc + 1]], words.first[doc]
                held = index.held(own, threshold)
                best: dict[int, tuple] = {}
                n_words = int(words.first[doc + 1] - begin)
                aligned = {index.best_window(item, own, n_words) for item in held}
                for first, size in sorted(aligned.union(index.windows(own, n_words))):
                    window = own[first : first + max(1, size - index.shingle_words + 1)]
                    for item, distance in index.candidates(fingerprint(hashes[begin + first : begin + first + size]), held):
                        similarity = weighted_similarity(window, index.shingles[item])
                        if similarity >= threshold and similarity > best.get(item, (0,))[0]:
                            best[item] = (similarity, first, size, distance)
                doc_id = batch.column("doc_id")[int(doc)].as_py()
                found += [(doc_id, index.ids[item], first, size, distance, similarity) for item, (similarity, first, size, distance) in best.items()]
            columns = zip(*found) if found else [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in MATCH.split(", ")])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, MATCH)


ship_by_value(__name__)
