"""Token-id files in patched frame-of-reference blocks.

Ids are cut into blocks of 256; a block stores its smallest id, then every id's
distance from it in as many bits as a set share of them needs, then the few larger
distances as exceptions.  An index of block starts lets a reader decode any stretch of
ids without the rest.

Each task writes one file, a row of sections of whole documents.  Files are thus as large
as Spark's partitions, while writers and readers hold one section at a time, and a large
file can be read by several tasks.

A section, little-endian: ``PFR2``, writing task and section number (uint32), then the
counts of documents, ids and blocks (uint64); per document its id (int64), whether it
has one (uint8) and its end among the section's ids (uint64); per block its start in the
data (uint64), smallest id (uint32), bit width (uint8) and number of exceptions
(uint16); the data; ``SECTION_END``, which occurs nowhere else.  Block data are the packed
distances, the exceptions' places (uint8) and their distances (uint32).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.shipping import ship_by_value
from stockroom.llm.binary_files import read_sections, write_sections
from stockroom.llm.common import materialize
from stockroom.llm.encoding import TextEncoder
from stockroom.llm.words import ragged, text_slices

BLOCK = 256
AT_ONCE = 512
HEADER = "<4sIIQQQ"
SECTION_END = "\nend of section\n"
DOCS = (("<i8", "ids"), ("u1", "has_id"), ("<u8", "ends"))
BLOCKS = (("<u8", "starts"), ("<u4", "lowest"), ("u1", "widths"), ("<u2", "exceptions"))


def pack_blocks(ids: np.ndarray, share: float = 0.9) -> tuple[list[np.ndarray], np.ndarray]:
    """The block columns of ``BLOCKS`` and the data; ``share`` of a block's distances fit its width."""
    n = -(-len(ids) // BLOCK)
    rows = np.zeros((n, BLOCK), np.uint32)
    rows.reshape(-1)[: len(ids)] = ids
    rows.reshape(-1)[len(ids) :] = ids[-1] if len(ids) else 0
    lowest = rows.min(axis=1) if n else np.zeros(0, np.uint32)
    rows -= lowest[:, None]
    place = int(share * (BLOCK - 1))
    widths = np.frexp(np.partition(rows, place, axis=1)[:, place].astype(float))[1].astype(np.int64)
    block, at = np.nonzero(rows >> widths[:, None].astype(np.uint32)) if n else (np.zeros(0, int),) * 2
    exceptions = np.bincount(block, minlength=n)
    sizes = widths * (BLOCK // 8) + 5 * exceptions
    starts = np.cumsum(sizes) - sizes
    data = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        same = np.flatnonzero(widths == width)
        for some in np.split(same, range(AT_ONCE, len(same), AT_ONCE)):
            bits = np.unpackbits(rows[some].astype("<u4").view(np.uint8).reshape(len(some), BLOCK, 4), axis=2, bitorder="little")
            packed = np.packbits(bits[:, :, :width].reshape(len(some), -1), axis=1, bitorder="little")
            data[starts[some][:, None] + np.arange(packed.shape[1])] = packed
    if len(block):
        tail = (starts + widths * (BLOCK // 8))[block]
        order = ragged(np.zeros(n, np.int64), exceptions)
        data[tail + order] = at
        values = rows[block, at].astype("<u4").view(np.uint8).reshape(-1, 4)
        data[(tail + exceptions[block] + 4 * order)[:, None] + np.arange(4)] = values
    return [starts, lowest, widths, exceptions], data


class TokenSection:
    """One section's content: its documents, and any stretch of its ids."""

    def __init__(self, content: bytes):
        magic, self.task, self.number, n_docs, self.n_ids, n_blocks = struct.unpack_from(HEADER, content)
        if magic != b"PFR2":
            raise ValueError("not a section of token ids")
        at = struct.calcsize(HEADER)
        for columns, n in ((DOCS, n_docs), (BLOCKS, n_blocks)):
            for kind, name in columns:
                setattr(self, name, np.frombuffer(content, kind, n, at))
                at += np.dtype(kind).itemsize * n
        self.data = np.frombuffer(content, np.uint8, len(content) - at, at)

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, decoding only their blocks."""
        first, last = start // BLOCK, -(-end // BLOCK)
        rows = np.zeros((max(0, last - first), BLOCK), np.uint32)
        widths = self.widths[first:last].astype(np.int64)
        starts = self.starts[first:last].astype(np.int64)
        for width in np.unique(widths[widths > 0]).tolist():
            same = np.flatnonzero(widths == width)
            for some in np.split(same, range(AT_ONCE, len(same), AT_ONCE)):
                packed = self.data[starts[some][:, None] + np.arange(width * BLOCK // 8)]
                bits = np.zeros((len(some), BLOCK, 32), np.uint8)
                bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(some), BLOCK, width)
                rows[some] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
        exceptions = self.exceptions[first:last].astype(np.int64)
        block = np.repeat(np.arange(len(rows)), exceptions)
        if len(block):
            order = ragged(np.zeros(len(rows), np.int64), exceptions)
            tail = (starts + widths * (BLOCK // 8))[block]
            values = self.data[(tail + exceptions[block] + 4 * order)[:, None] + np.arange(4)]
            rows[block, self.data[tail + order]] = np.ascontiguousarray(values).view("<u4")[:, 0]
        rows += self.lowest[first:last][:, None]
        return rows.reshape(-1)[start - first * BLOCK : end - first * BLOCK]

    def documents(self, ids_at_once: int = 1 << 20) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each document's id and token ids, decoding a bounded stretch at a time."""
        ends = self.ends.astype(np.int64)
        begins = np.append(0, ends[:-1])
        doc = 0
        while doc < len(ends):
            last = max(doc + 1, int(np.searchsorted(ends, begins[doc] + ids_at_once, side="right")))
            ids = self.read(int(begins[doc]), int(ends[last - 1]))
            for i in range(doc, last):
                yield (int(self.ids[i]) if self.has_id[i] else None), ids[begins[i] - begins[doc] : ends[i] - begins[doc]]
            doc = last


def build_section(task: int, number: int, doc_ids: list[int | None], sizes: np.ndarray, ids: np.ndarray) -> bytes:
    docs = [np.array([d or 0 for d in doc_ids]), np.array([d is not None for d in doc_ids]), np.cumsum(sizes)]
    # should packed ids ever spell the section's end, store all of them as exceptions, whose highest byte is 0
    for share in (0.9, 0.0):
        blocks, data = pack_blocks(ids, share)
        parts = [struct.pack(HEADER, b"PFR2", task, number, len(doc_ids), len(ids), len(blocks[0]))]
        parts += [values.astype(kind).tobytes() for (kind, _), values in zip((*DOCS, *BLOCKS), (*docs, *blocks))]
        content = b"".join([*parts, data.tobytes()])
        if SECTION_END.encode() not in content:
            return content
    raise ValueError("the document ids spell the end of a section")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 2,
    ids_per_section: int = 2 << 20,
    by_id: bool = True,
    remember: int = 400_000,
    slice_bytes: int = 4 << 20,
) -> None:
    """Encode every text and write the ids, each document closed by ``end_id``, in ascending ``doc_id`` order.

    With ``by_id=False`` documents keep the order in which ``docs`` holds them, such as that of a
    shuffled mixture, and nothing is moved between tasks.

    Needs ``doc_id`` and ``text``; other columns are ignored.  NULL and empty texts
    hold just the end id.  Rows without ``doc_id`` come first; rows that repeat one
    stay side by side.  A section takes documents until it has ``ids_per_section`` ids.
    Tasks need less memory, but more time, if they ``remember`` fewer words and encode smaller slices of text.
    """

    def run(batches):
        encoder, task, number = TextEncoder(tokenizer_path, remember), TaskContext.get().partitionId(), 0
        doc_ids, sizes, parts, held = [], [], [], 0
        for batch in text_slices(batches, "text", slice_bytes):
            ids, counts = encoder.encode(batch.column("text"))
            parts.append(np.insert(ids, np.cumsum(counts), np.uint32(end_id)))
            doc_ids += batch.column("doc_id").to_pylist()
            sizes.append(counts + 1)
            held += len(parts[-1])
            if held >= ids_per_section:
                yield _one_row(build_section(task, number, doc_ids, np.concatenate(sizes), np.concatenate(parts)))
                doc_ids, sizes, parts, held, number = [], [], [], 0, number + 1
        if doc_ids:
            yield _one_row(build_section(task, number, doc_ids, np.concatenate(sizes), np.concatenate(parts)))

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id") if by_id else rows
    write_sections(ordered.mapInArrow(run, "content binary"), folder, SECTION_END)


def _one_row(content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum is that of the document's ids as little-endian unsigned 32-bit integers.
    """

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                section, rows, start = TokenSection(content.as_py()), [], 0
                for doc_id, ids in section.documents():
                    rows.append((section.task, section.number, doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    names = ["task", "number", "doc_id", "inside", "n_tokens", "ids_crc32"]
    found = materialize(read_sections(spark, folder, SECTION_END).mapInArrow(run, ", ".join(f"{n} bigint" for n in names)), "token-index")
    sections = found.groupBy("task", "number").agg(F.sum("n_tokens").alias("n_ids"))
    tasks = sections.groupBy("task").agg(F.sum("n_ids").alias("n_ids"))
    earlier = (Window.unboundedPreceding, -1)
    # one row per file
    tasks = tasks.select("task", F.coalesce(F.sum("n_ids").over(Window.orderBy("task").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    inside = F.sum("n_ids").over(Window.partitionBy("task").orderBy("number").rowsBetween(*earlier))
    starts = sections.select("task", "number", F.coalesce(inside, F.lit(0)).alias("earlier")).join(tasks, "task")
    starts = materialize(starts.select("task", "number", (F.col("before") + F.col("earlier")).alias("before")), "token-sections")
    return found.join(starts, ["task", "number"]).select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


ship_by_value(__name__)
