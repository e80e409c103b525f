"""Token ids of a whole corpus in compressed files, in the order of the documents.

A file holds segments of whole documents. A segment starts with a directory of its documents and blocks and is
followed by the blocks (see `token_codec`). An index table says where each segment lies and how many ids precede it
in its file, so any document can be read without the rest.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .packing import load_tokenizer
from .token_codec import BLOCK_IDS, BLOCKS_AT_ONCE, MOST_ID, decode_blocks, encode_blocks

MAGIC = b"TOKENS1\n"
HEAD = "<8sQQQII"  # magic, documents, those without an id, ids, largest id, packed size of the directory
HEAD_BYTES = struct.calcsize(HEAD)
SEGMENT_IDS = BLOCK_IDS * BLOCKS_AT_ONCE
INDEX = "file string, part int, position long, size long, documents long, ids long, before long"
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def pack_segment(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """One segment; documents without an id must come first."""
    ids = np.concatenate(documents).astype(np.uint32)
    if ids.max(initial=0) > MOST_ID:
        raise ValueError(f"ids above {MOST_ID} can't be stored")
    length = min(len(ids), BLOCK_IDS)
    padded = np.zeros(-(-len(ids) // length) * length, np.uint32)
    padded[:len(ids)] = ids
    rows = padded.reshape(-1, length)
    blocks = [block for n in range(0, len(rows), BLOCKS_AT_ONCE) for block in encode_blocks(rows[n:n + BLOCKS_AT_ONCE], int(ids.max()) + 1)]
    known = [d for d in doc_ids if d is not None]
    directory = zlib.compress(b"".join(np.array(part, "<i8").tobytes() for part in (
        known, [len(d) for d in documents], [len(b) for b in blocks])))
    head = struct.pack(HEAD, MAGIC, len(documents), len(documents) - len(known), len(ids), int(ids.max()), len(directory))
    return b"".join([head, directory, *blocks])


def unpack_segment(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, how many token ids each has, and all token ids of a segment."""
    magic, count, unknown, size, largest, packed = struct.unpack_from(HEAD, data)
    if magic != MAGIC:
        raise ValueError("this is no segment of token ids")
    directory = np.frombuffer(zlib.decompress(data[HEAD_BYTES:HEAD_BYTES + packed]), "<i8")
    known, lengths, sizes = np.split(directory, [count - unknown, 2 * count - unknown])
    ends = np.cumsum(sizes) + HEAD_BYTES + packed
    blocks = [data[end - n:end] for end, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
    ids = np.concatenate([decode_blocks(blocks[n:n + BLOCKS_AT_ONCE], largest + 1).reshape(-1) for n in range(0, len(blocks), BLOCKS_AT_ONCE)])
    return [None] * unknown + known.tolist(), lengths, ids[:size]


def write_tokens(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> None:
    """Tokenize (doc_id, text) and write the ids to files in `folder`, in the order of doc_id, with their index.

    Each document ends with `end_id`; a null or empty text is that id alone. Rows without a doc_id come first, and
    repeated rows are written as often as they occur. `folder` is a URI or path that every executor can reach and
    Arrow opens. Files that lost tasks leave behind are not in the index.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = load_tokenizer(tokenizer), TaskContext.get().partitionId()
        name, file, before, position = f"part-{part:05d}-{uuid.uuid4().hex[:12]}.tokens", None, 0, 0
        doc_ids, held, size = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal file, before, position, doc_ids, held, size
            if file is None:
                files, path = fs.FileSystem.from_uri(folder)
                file = files.open_output_stream(f"{path}/{name}", compression=None)
            data = pack_segment(doc_ids, held)
            file.write(data)
            row = [name, part, position, len(data), len(held), size, before]
            before, position, doc_ids, held, size = before + size, position + len(data), [], [], 0
            return pa.RecordBatch.from_pylist([dict(zip(("file", "part", "position", "size", "documents", "ids", "before"), row, strict=True))]).cast(
                pa.schema([("file", pa.string()), ("part", pa.int32()), *((n, pa.int64()) for n in ("position", "size", "documents", "ids", "before"))]))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                doc_ids.append(doc_id.as_py())
                held.append(np.append(encode(text.as_py() or ""), np.uint32(end_id)))
                size += len(held[-1])
                if size >= SEGMENT_IDS:
                    yield flush()
        if held:
            yield flush()
        if file:
            file.close()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of `folder`: how many ids precede it in the corpus, and its ids as little-endian 32-bit integers."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    parts = index.groupBy("part").agg(F.sum("ids").alias("ids"), F.count("*").alias("segments")).orderBy("part").collect()  # a row a file
    first = dict(zip((p.part for p in parts), accumulate((p.ids for p in parts), initial=0), strict=False))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with files.open_input_file(f"{path}/{row['file']}") as file:
                doc_ids, lengths, ids = unpack_segment(file.read_at(row["size"], row["position"]))
            ends = np.cumsum(lengths)
            cuts = np.flatnonzero(np.diff(ends >> 20, append=-1)) + 1  # a few MB of ids at once
            for begin, end in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True):
                starts = ends[begin:end] - lengths[begin:end]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[begin:end], pa.int64()), pa.array(starts + first[row["part"]] + row["before"]), pa.array(lengths[begin:end]),
                     pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts.tolist(), ends[begin:end].tolist(), strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    tasks = max(sum(p.segments for p in parts), 1)
    return index.repartitionByRange(tasks, "part", "position").mapInArrow(read, TOKENS)
