"""WARC archives in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each with a group of WARC
records, and a seek table in a skippable frame at its end (the Zstandard
seekable format). Any Zstandard tool decompresses it as one stream; with the
table, one record costs one frame. The index maps every record to its bundle,
its frame and its offset in the decompressed frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table

FRAME_BYTES = 1 << 18  # of records in a frame, before compression; a larger record has its own
BUNDLE_BYTES = 1 << 26  # of frames in a bundle
# Values of the seekable format: skippable frame magic number, closing magic number.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, record_id string, record_type string, bundle string, frame int, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record, which has the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id), "WARC-Date": date,
              "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Page-ID": page_id}
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": record_id(refers_to), "Refers-To-Page-ID": refers_to}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None and v != "")
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def split_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record in a decompressed frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        yield at, fields, data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def _read_record(fields: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    size = int(dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])["Content-Length"])
    number = lambda name: int(fields[name]) if name in fields else None
    return {"page_id": number("Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": number("Refers-To-Page-ID"),
            "payload_bytes": len(payload) if response else size,
            "payload_digest": payload_digest(payload) if response else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if response else None}


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing frame: compressed and decompressed size of each frame."""
    entries = b"".join(struct.pack("<II", *size) for size in sizes)
    return struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(sizes), 0, SEEKABLE)


def read_seek_table(file) -> list[tuple[int, int, int]]:
    """Start, compressed size and decompressed size of each frame of an open bundle."""
    end = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    entries, start, found = file.read_at(8 * count, end - 9 - 8 * count), 0, []
    for packed, size in struct.iter_unpack("<II", entries):
        found.append((start, packed, size))
        start += packed
    return found


class _Bundle:
    """A bundle being written: records are collected into frames, frames go to the file."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, local = FileSystem.from_uri(self.path)
        self.file = files.open_output_stream(local, compression=None)
        self.sizes, self.written, self.records, self.waiting, self.size = [], 0, [], [], 0

    def add(self, page_id, kind: str, record: bytes) -> list[dict]:
        self.waiting.append((page_id, kind, self.size, record))
        self.size += len(record)
        return self.flush() if self.size >= FRAME_BYTES else []

    def flush(self) -> list[dict]:
        """Write the records collected as a frame; returns their index rows."""
        if not self.waiting:
            return []
        packed = zstandard.compress(b"".join(w[3] for w in self.waiting))
        self.file.write(packed)
        rows = [{"page_id": page_id, "record_id": record_id(page_id), "record_type": kind, "bundle": self.path, "frame": len(self.sizes), "frame_start": self.written,
                 "frame_bytes": len(packed), "record_start": start, "record_bytes": len(record)} for page_id, kind, start, record in self.waiting]
        self.sizes.append((len(packed), self.size))
        self.written, self.waiting, self.size = self.written + len(packed), [], 0
        return rows

    def close(self) -> list[dict]:
        rows = self.flush()
        self.file.write(seek_table(self.sizes))
        self.file.close()
        return rows


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) into bundles in ``folder``; returns the index.

    The payload is the html in UTF-8, empty if null. Of rows with equal
    payloads of ``min_revisit_bytes`` or more, the one with the largest id is
    a response and the others are revisits of it; rows that share this id are
    all responses. Rows without an id are revisits only of rows with one.
    A task that is run again writes new files; the index names only complete
    ones. ``folder`` must be one that all executors share.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    copies = (rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                  .agg(F.max("page_id").alias("newest"), F.count("*").alias("rows")).where("rows > 1").select("digest", "newest"))
    # Stored, so that Spark knows its size: while it is small, payloads stay where they are.
    copies = persist_table(copies, fresh_location(spark, "repeated-payloads"))
    rows = rows.join(copies, "digest", "left").select("page_id", "url", "payload", F.expr("if(page_id <=> newest, null, newest)").alias("refers_to"))
    files, local = FileSystem.from_uri(folder)
    files.create_dir(local, recursive=True)
    schema = _arrow(INDEX)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            index = []
            for i in range(len(batch)):
                page_id, url, payload, refers_to = (batch[k][i].as_py() for k in range(4))
                bundle = bundle or _Bundle(folder)
                index += bundle.add(page_id, "response" if refers_to is None else "revisit", _record(page_id, url, payload, refers_to, date))
                if bundle.written >= BUNDLE_BYTES:
                    index += bundle.close()
                    bundle = None
            yield pa.RecordBatch.from_pylist(index, schema)
        if bundle:
            yield pa.RecordBatch.from_pylist(bundle.close(), schema)

    return persist_table(rows.mapInArrow(write, INDEX), fresh_location(spark, "warc-index"))


def _read_frame(file, start: int, size: int) -> bytes:
    return zstandard.ZstdDecompressor().decompress(file.read_at(size, start))


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the bundles that ``index`` names, read frame by frame by their seek tables.

    Sizes and digests of responses are those of the payload read; a revisit
    states those of the payload it stands for.
    """
    schema = _arrow(RECORD)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["bundle"].to_pylist():
                files, local = FileSystem.from_uri(path)
                with files.open_input_file(local) as file:
                    for start, packed, _ in read_seek_table(file):
                        yield pa.RecordBatch.from_pylist([_read_record(fields, block) for _, fields, block in split_records(_read_frame(file, start, packed))], schema)

    # The first record of a bundle stands for it: a task per bundle.
    bundles = index.where("frame = 0 and record_start = 0").select("bundle")
    return bundles.repartition(max(1, bundles.count())).mapInArrow(read, RECORD)


def read_records(index: DataFrame) -> DataFrame:
    """Only the records of the rows of ``index``: each costs the decompression of its frame."""
    schema = _arrow(RECORD)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, frame = None, b""
        for batch in batches:
            for row in batch.to_pylist():
                if last != (row["bundle"], row["frame"]):
                    last = (row["bundle"], row["frame"])
                    files, local = FileSystem.from_uri(row["bundle"])
                    with files.open_input_file(local) as file:
                        frame = _read_frame(file, row["frame_start"], row["frame_bytes"])
                _, fields, block = next(split_records(frame[row["record_start"]:row["record_start"] + row["record_bytes"]]))
                yield pa.RecordBatch.from_pylist([_read_record(fields, block)], schema)

    return index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame").mapInArrow(read, RECORD)
