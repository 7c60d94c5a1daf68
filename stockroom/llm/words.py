"""Vectorised arithmetic on the words of Arrow text columns.

A word is a run of characters other than space and the control characters
``\\x09`` to ``\\x0D``.  Texts stay in one byte buffer and words are offsets
into it, so splitting, hashing and counting cost a few passes over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockroom.functions.shipping import ship_by_value

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """``letters``: the bytes of all words; word w is ``letters[offsets[w]:offsets[w + 1]]``.

    Text t has the words ``first[t]`` to ``first[t + 1] - 1``; ``starts`` holds
    each word's byte position in the texts' joint buffer and ``bounds`` that of each text.
    """

    letters: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        return pa.LargeStringArray.from_buffers(
            len(self.offsets) - 1, pa.py_buffer(self.offsets.astype(np.int64)), pa.py_buffer(self.letters)
        )


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``max_bytes`` of text (or one longer text)."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def split_words(texts: pa.Array, lower: bool = False, part_marks: bool = False) -> Words:
    """The words of every text (NULL counts as empty); ``lower`` maps A-Z to a-z.

    With ``part_marks``, a full stop or comma that ends a word after an ASCII letter is a word of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    if part_marks and len(data):
        marks = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        last = np.append(~inside[1:], True)
        last[bounds[1:][bounds[1:] > 0] - 1] = True
        begins[marks[last[marks] & IS_LETTER[data[marks - 1]] & (marks > 0)]] = True
    starts = np.flatnonzero(begins)
    letters = data[inside]
    return Words(
        LOWER[letters] if lower else letters,
        np.append(np.flatnonzero(begins[inside]), len(letters)),
        np.searchsorted(starts, bounds),
        starts,
        bounds,
    )


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``starts[i], starts[i] + 1, ...`` (``counts[i]`` of them) of every i, joined."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    sizes = np.diff(words.offsets)
    if not len(sizes):
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(int(sizes.max()), BASE))
    place = np.arange(len(words.letters)) - np.repeat(words.offsets[:-1], sizes)
    return mix(np.add.reduceat((words.letters.astype(np.uint64) + np.uint64(1)) * powers[place], words.offsets[:-1]))


def hash_shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text after text, and each text's offset among them.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    counts = np.diff(first)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    rolled = np.zeros(len(hashes), np.uint64)
    for i, weight in enumerate(weights[: len(hashes)]):
        rolled[: len(hashes) - i] += hashes[i:] * weight
    for n in range(1, size):
        begin = first[:-1][counts == n]
        if len(begin):
            rolled[begin] = sum((hashes[begin + i] * weights[i] for i in range(n)), np.uint64(n))
    found = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(rolled[ragged(first[:-1], found)]), np.append(0, np.cumsum(found))


ship_by_value(__name__)
