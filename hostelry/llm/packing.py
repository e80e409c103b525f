"""Best-fit packing of tokenized documents into fixed-length training sequences.

Token lengths are whole numbers up to the sequence length, so documents and gaps in range order are
described by how many there are of each size. Each round sweeps both in that order: every document size
takes the smallest gap that holds it. Where several documents want the same gap, their rank decides;
gaps shrink, and the round repeats until nothing fits. Documents then find their place by size and rank.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .scratch import stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, slice int, rank long"
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def load_tokenizer(path: str):
    """A function from text to token ids (uint32) for a byte-level BPE vocabulary in a tokenizers JSON file.

    The merges run in tiktoken, which gives the same ids several times faster.
    """
    with open(path, encoding="utf-8") as file:
        source = file.read()
    spec = json.loads(source)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # tiktoken's pattern can't pass a million white-space characters in a row
            return np.array(Tokenizer.from_str(source).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Cut each document's ids into pieces of at most `capacity`; only the first piece may be shorter.

    `rank` numbers the pieces of one length within their task, which `slice` names.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, ranks = load_tokenizer(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.append(encode(text or ""), end_id).astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()), task, ranks[b - a]))
                        ranks[b - a] += 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "slice", "rank"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place `counts[length]` documents of each length: rows of (length, first rank, number, first sequence, offset).

    Work and result depend on the number of different lengths, not of documents.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap size -> runs of sequences (first, number)
    sizes: list[int] = []  # gap sizes in use, in order
    opened = 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):  # nothing holds it: open the sequences that the rest of this length needs
                number = -(-left // (capacity // length))
                leave(capacity, opened, number)
                opened += number
                continue
            gap = sizes[at]
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            take = min(left, number)
            plan.append((length, rank, take, first, capacity - gap))
            rank, left = rank + take, left - take
            leave(gap - length, first, take)
            if take < number:
                leave(gap, first + take, number - take)
    return plan


def pack(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Give every piece of every document a place: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    A null or empty text is the end token alone. Repeated rows are packed as often as they occur, and a null
    doc_id stays null. Places in a sequence start at 0 and leave no gap. Other columns are not read.
    """
    pieces = stored(tokenized_pieces(documents, tokenizer, capacity, end_id), "pieces")
    by_slice = pieces.groupBy("slice", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    by_slice = by_slice.select("slice", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # `capacity` rows at most
    plan = np.array(sorted(best_fit_plan(counts, capacity)), np.int64).reshape(-1, 5)
    lengths, ranks, _, sequences, offsets = plan.T
    keys = (lengths << 44) + ranks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return pieces.join(by_slice, ["slice", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank")).alias("rank")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
