"""Near-duplicate documents by SimHash over an inverted index of byte positions.

Two 64-bit fingerprints that differ in at most three bits share at least five of their eight bytes. Every
choice of five bytes holds one of fourteen sets of four, so the index has a posting for each fingerprint
under each set, and fingerprints that can link always meet in one. There, pairs are tallied by shared bytes
and those with enough are verified bit by bit. A posting yields links that connect its groups, not all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.graph import connected_components
from .scratch import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}  # A-Z only
# four of eight byte positions whose numbers cancel out: any three positions lie in exactly one set, and the
# other four positions form such a set too
POSITIONS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
MAX_BITS = 3


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    found = WORD.findall((text or "").translate(UPPER))
    if not found:
        return 0
    shingles = map(" ".join, zip(*(found[k:] for k in range(words)), strict=False)) if len(found) >= words else [" ".join(found)]
    ones, total = np.zeros(64, np.int64), 0
    codes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], ">u8")
    for part in range(0, len(codes), 1 << 16):
        ones += np.unpackbits(codes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    total = len(codes)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of every row, from its whole text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py(), words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(codes, np.uint64).view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, fingerprint long")


_MASKS = np.array([sum(1 << b for b in bits) for n in range(MAX_BITS + 1) for bits in combinations(range(32), n)], np.uint64)


def posting_links(codes: np.ndarray, positions: tuple[int, ...]) -> list[tuple[int, int]]:
    """Links (fingerprint, smallest of its group) that connect one posting's fingerprints as far as they link.

    `codes` are distinct and share the bytes at `positions`. Each is visited once and compared with those not
    yet reached; in a long posting its possible neighbours are looked up instead, so work stays in proportion.
    """
    rest = [k for k in range(8) if k not in positions]
    left, links = np.sort(codes), []
    spread = np.zeros(len(_MASKS), np.uint64)
    if len(left) > len(_MASKS):  # the masks moved to the bytes in which a posting's fingerprints can differ
        for byte, position in enumerate(rest):
            spread |= ((_MASKS >> np.uint64(8 * byte)) & np.uint64(255)) << np.uint64(8 * position)
    while len(left) > 1:
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            code = queue.pop()
            if len(left) > len(_MASKS):
                at = np.searchsorted(left, code ^ spread)
                near = np.zeros(len(left), bool)
                near[at[(at < len(left)) & (left[np.minimum(at, len(left) - 1)] == code ^ spread)]] = True
            else:
                differing = left ^ code
                shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
                near = shared >= 8 - MAX_BITS
                near[near] = np.bitwise_count(differing[near]) <= MAX_BITS
            if near.any():
                queue += left[near].tolist()
                links += [(int(c), int(root)) for c in left[near]]
                left = left[~near]
    return links


def fingerprint_links(codes: DataFrame) -> DataFrame:
    """Links (a, b) among distinct fingerprints that connect all those within MAX_BITS of each other."""
    def posting(number: int, positions: tuple[int, ...]) -> Column:
        shared = [F.shiftleft(F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(255), 8 * k) for k, p in enumerate(positions)]
        return reduce(Column.bitwiseOR, shared, F.lit(number << 32))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, codes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            whole = len(keys)
            if batch is not None:
                keys = np.concatenate([keys, batch.column("posting").to_numpy()])
                codes = np.concatenate([codes, batch.column("fingerprint").to_numpy().view(np.uint64)])
                whole = np.searchsorted(keys, keys[-1])  # the last posting may go on in the next batch
            bounds = np.flatnonzero(np.diff(keys[:whole], prepend=-1, append=-1)) if whole else np.zeros(1, np.int64)
            links = []
            for at in np.flatnonzero(np.diff(bounds) > 1):
                links += posting_links(codes[bounds[at]:bounds[at + 1]], POSITIONS[keys[bounds[at]] >> 32])
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])
            keys, codes = keys[whole:], codes[whole:]

    postings = codes.select("fingerprint", F.explode(F.array(*[posting(n, s) for n, s in enumerate(POSITIONS)])).alias("posting"))
    return postings.repartition("posting").sortWithinPartitions("posting").mapInArrow(scan, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as 16 hex digits, component_id) of every row.

    Texts whose fingerprints differ in at most MAX_BITS bits are linked, and component_id is the smallest doc_id
    that links reach from the row, itself included. Null, empty and blank texts have fingerprint zero and link
    like any other. Repeated rows are returned as often as they occur; a null doc_id never names a group that
    holds another one.
    """
    return duplicate_groups(documents, words).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def duplicate_groups(documents: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component, component_id) of every row; `component` tells groups apart that start with the same doc_id."""
    rows = stored(fingerprints(documents, words), "fingerprints")
    codes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(codes), lambda links: stored(links, "links")).withColumnRenamed("node", "fingerprint")
    linked = codes.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("fingerprint", "component", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component", "component_id")
