"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends with the seek table of the
Zstandard seekable format, in a frame that other readers skip, so any Zstandard tool reads the whole file
and this module reads one frame. An index table maps each record to its frame and its place in there.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, position long, size long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")
RECORD_ID = "urn:page:"
FRAMES_PER_TASK = 32


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the record holding it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head if refers_to is not None else head + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}"}
    if url is not None:
        # a line break inside a header would end it
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """What a record says. A response's size and digest are worked out from its payload."""
    head, _, body = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    refers_to, page_id = (fields.get(name, "").strip("<>").removeprefix(RECORD_ID) for name in ("WARC-Refers-To", "WARC-Record-ID"))
    whole = fields["WARC-Type"] == "response"
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": int(page_id) if page_id else None,
        "url": None if url is None else re.sub(r"%([01][0-9A-F]|2[05])", lambda m: chr(int(m[1], 16)), url),
        "record_type": fields["WARC-Type"], "refers_to": int(refers_to) if refers_to else None,
        "payload_bytes": len(payload) if whole else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole else fields["WARC-Payload-Digest"][5:],
        "payload": payload if whole else None,
    }


class BundleWriter:
    """Writes frames to one file and, at the end, the seek table."""

    def __init__(self, folder: str, name: str):
        files, path = fs.FileSystem.from_uri(folder)
        self.name, self.file, self.sizes = name, files.open_output_stream(f"{path}/{name}", compression=None), []
        self.total = 0

    def add(self, frame: bytes) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(frame)
        self.file.write(packed)
        self.sizes.append((len(packed), len(frame)))
        self.total += len(packed)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, folder: str, name: str):
        files, path = fs.FileSystem.from_uri(folder)
        self.file = files.open_input_file(f"{path}/{name}")
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        self.frames, at = [], 0
        for packed, plain in struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count)):
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, frame_bytes: int = 1 << 20,
                   bundle_bytes: int = 1 << 28) -> None:
    """Write a record for every row (page_id, url, html) into bundles in `folder`, and their index.

    Of equal payloads of at least `least_bytes`, the one with the largest page_id is kept as a response and the
    others refer to it; rows that repeat that page_id are all responses. A null html is an empty payload; rows
    without a page_id are responses. `folder` is a URI or path that every executor can reach: a mounted folder
    or an object store that Arrow opens. Files that lost tasks leave behind are not in the index.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    kept = pages.where(F.length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    rows = pages.join(kept.where("n > 1").drop("n"), "digest", "left")
    rows = rows.select("page_id", "url", "html", F.expr("case when page_id <> kept then kept end").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, bundle, frame, places = TaskContext.get(), None, bytearray(), []

        def flush() -> pa.RecordBatch:
            nonlocal bundle, frame, places
            bundle = bundle or BundleWriter(folder, f"pages-{task.partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.zst")
            found = pa.RecordBatch.from_pylist([{"page_id": p, "bundle": bundle.name, "frame": len(bundle.sizes), "position": a, "size": n}
                                                for p, a, n in places], schema=kind)
            bundle.add(bytes(frame))
            frame, places = bytearray(), []
            if bundle.total >= bundle_bytes:
                bundle.close()
                bundle = None
            return found

        kind = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("position", pa.int64()), ("size", pa.int64())])
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c for c in batch.columns), strict=True):
                data = record(page_id.as_py(), url.as_py(), html.as_py(), refers_to.as_py(), date)
                places.append((page_id.as_py(), len(frame), len(data)))
                frame += data
                if len(frame) >= frame_bytes:
                    yield flush()
        if frame:
            yield flush()
        if bundle:
            bundle.close()

    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in the index of `folder`, read from its bundle: see RECORDS for the columns."""
    frames = spark.read.schema(INDEX).parquet(f"{folder}/index").groupBy("bundle", "frame").agg(
        F.collect_list(F.struct("position", "size")).alias("places"))
    # an index is small beside its archives, so its size says nothing about the work: go by frames
    tasks = frames.count() // FRAMES_PER_TASK + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, name = None, None
        kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                          ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    reader, name = BundleReader(folder, row["bundle"]), row["bundle"]
                data = reader.frame(row["frame"])
                yield pa.RecordBatch.from_pylist([parse_record(data[p["position"]:p["position"] + p["size"]]) for p in row["places"]], schema=kind)

    return frames.repartitionByRange(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame").mapInArrow(read, RECORDS)
