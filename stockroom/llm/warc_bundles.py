"""WARC archives as seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each holding some whole WARC
records, then two skippable frames that every Zstandard reader passes over: the record
map (per record its page id, frame, and the record's offset and length inside that
frame) and the seek table of the public seekable format (compressed and raw size of
each frame).  A reader finds one record by decompressing one frame.

Pages with equal payloads are stored once: the one with the largest page id is a
``response``, the others ``revisit`` it.  Every record keeps the HTTP headers, so a
revisit still tells the length of the payload it refers to.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.shipping import ship_by_value
from stockroom.llm.binary_files import read_files, write_files
from stockroom.llm.common import materialize

SKIPPABLE_MAP = 0x184D2A50
SKIPPABLE_SEEK_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
MAP_ENTRY = np.dtype([("page_id", "<i8"), ("has_id", "<u4"), ("frame", "<u4"), ("offset", "<u4"), ("length", "<u4")])
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def page_of(identifier: str | None) -> int | None:
    number = (identifier or "none").removeprefix("<urn:page:").removesuffix(">")
    return None if number == "none" else int(number)


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    # white space and control characters would break the header line
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}"]
    headers += [f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        headers += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    headers += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(headers).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORD``; a response's payload must match its digest."""
    head, rest = record.split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if headers["WARC-Type"] == "response" and (len(payload), sha1_base32(payload)) != (length, digest):
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    refers_to = page_of(headers.get("WARC-Refers-To"))
    return page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], length, digest, headers["WARC-Type"], refers_to


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class BundleBuilder:
    """Collects records into frames and frames into one bundle."""

    def __init__(self, frame_bytes: int, level: int):
        from zstandard import ZstdCompressor

        self.compress, self.frame_bytes = ZstdCompressor(level=level).compress, frame_bytes
        self.frames, self.raw_sizes, self.entries, self.open, self.held, self.size = [], [], [], [], 0, 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.entries.append((page_id or 0, page_id is not None, len(self.frames), self.held, len(record)))
        self.open.append(record)
        self.held += len(record)
        if self.held >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(self.compress(b"".join(self.open)))
            self.raw_sizes.append(self.held)
            self.size += len(self.frames[-1])
            self.open, self.held = [], 0

    def finish(self) -> bytes:
        self.close_frame()
        record_map = np.array(self.entries, MAP_ENTRY).tobytes()
        table = b"".join(struct.pack("<II", len(f), raw) for f, raw in zip(self.frames, self.raw_sizes))
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        skippable = [struct.pack("<II", magic, len(part)) + part for magic, part in ((SKIPPABLE_MAP, record_map), (SKIPPABLE_SEEK_TABLE, table))]
        return b"".join([*self.frames, *skippable])


class Bundle:
    """Random access to the records of a bundle's content."""

    def __init__(self, content: bytes):
        from zstandard import ZstdDecompressor

        self.content, self.decompress = content, ZstdDecompressor().decompress
        n_frames, _, magic = struct.unpack_from("<IBI", content, len(content) - 9)
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a seekable bundle")
        seek_table = len(content) - 9 - 8 * n_frames
        sizes = np.frombuffer(content, "<u4", 2 * n_frames, seek_table).reshape(-1, 2).astype(np.int64)
        self.ends, self.raw_sizes = np.cumsum(sizes[:, 0]), sizes[:, 1]
        at = int(self.ends[-1]) if n_frames else 0
        self.map = np.frombuffer(content, MAP_ENTRY, struct.unpack_from("<I", content, at + 4)[0] // MAP_ENTRY.itemsize, at + 8)

    def frame(self, number: int) -> bytes:
        start = int(self.ends[number - 1]) if number else 0
        return self.decompress(self.content[start : int(self.ends[number])], max_output_size=int(self.raw_sizes[number]))

    def records(self, entries: np.ndarray | None = None):
        """The records of the map's entries (all by default), each frame decompressed once."""
        number, raw = -1, b""
        for entry in self.map if entries is None else entries:
            if entry["frame"] != number:
                number, raw = int(entry["frame"]), self.frame(int(entry["frame"]))
            yield raw[entry["offset"] : entry["offset"] + entry["length"]]


def write_bundles(
    pages: DataFrame, folder: str, least_payload: int = 0, date: str = "2026-01-01T00:00:00Z", frame_bytes: int = 1 << 20, bundle_bytes: int = 16 << 20, level: int = 3
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id, url, html``; other columns are ignored).

    The payload is the html in UTF-8, a NULL html an empty one.  Of equal payloads of at
    least ``least_payload`` bytes the largest page id keeps the content.  Rows that repeat
    that id are responses too; a row without page id is one unless another row has its payload
    and an id.  A frame closes after ``frame_bytes`` of records, a bundle after ``bundle_bytes`` of frames.
    """

    def run(batches):
        builder = BundleBuilder(frame_bytes, level)
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, payload, digest, refers_to = (column[i].as_py() for column in batch.columns)
                revisit = refers_to is not None and refers_to != page_id
                sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
                builder.add(page_id, build_record(page_id, url, payload, sha1, refers_to, revisit, date))
                if builder.size >= bundle_bytes:
                    yield _one_row(builder.finish())
                    builder = BundleBuilder(frame_bytes, level)
        if builder.entries:
            yield _one_row(builder.finish())

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = rows.where(F.octet_length("payload") >= least_payload).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    repeated = materialize(repeated.where("n > 1").drop("n"), "repeated-payloads")
    marked = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", "refers_to")
    write_files(marked.mapInArrow(run, "content binary"), folder, last_byte=SEEKABLE_MAGIC >> 24)


def _one_row(content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([content[:-1]], pa.binary())], ["content"])


def read_bundles(spark: SparkSession, folder: str, page_ids: list[int] | None = None) -> DataFrame:
    """The columns of ``RECORD`` for every record, or only for some page ids, whose frames alone are then decompressed."""

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                bundle = Bundle(content.as_py())
                entries = bundle.map
                if page_ids is not None:
                    entries = entries[np.isin(entries["page_id"], page_ids) & (entries["has_id"] == 1)]
                rows = [parse_record(record) for record in bundle.records(entries)]
                columns = zip(*rows) if rows else [[]] * 6
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in RECORD.split(", ")])

    return read_files(spark, folder).mapInArrow(run, RECORD)


ship_by_value(__name__)
