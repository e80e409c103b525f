"""Ranked full-text search of many query items over all documents at once.

Documents and items stand in two trees whose nodes hold, for each term, the largest value below them. The product
of two nodes bounds every score between them, so a pair of nodes is passed over when not even that bound reaches
the weakest of the hits its items already have. What is left is scored in whole numbers, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .scratch import stored
from .words import mixed, text_bytes, text_slices

ITEM_BYTES = 1 << 22  # text of the items searched in one pass over the documents
GROUP_TERMS = 4096
DOCS_AT_ONCE = 1024
FANOUT = 8
_FACTOR = np.uint64(0xD6E8FEB86659FD93)  # odd, so it has an inverse modulo 2**64
_FACTOR_BACK = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64)
_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b | 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b for b in range(256)], np.uint8)


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text's row and a 64-bit code of every term: runs of ASCII letters, digits and characters beyond ASCII.

    Only A-Z are lower-cased. Null texts have no terms.
    """
    data, offsets = text_bytes(texts)
    inside = np.concatenate([[False], _IN_TERM[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    end = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[_LOWER[data]] * np.cumprod(np.full(len(data), _FACTOR)))])
    codes = (sums[end] - sums[start]) * np.cumprod(np.full(len(data), _FACTOR_BACK))[start]
    return np.searchsorted(offsets, start, "right") - 1, mixed(codes + (end - start).astype(np.uint64))


class ItemGroup(NamedTuple):
    """Items with few enough different terms for dense tables: weights by item and term, and maxima by tree level."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    levels: list[np.ndarray]


def maxima(table: np.ndarray) -> list[np.ndarray]:
    """Tree over the rows of `table`, from the root down: each node holds the largest value of every column."""
    levels = [np.maximum.reduceat(table, np.arange(0, len(table), FANOUT), axis=0)]
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), FANOUT), axis=0))
    return levels


def item_groups(items: list[Counter], weights: np.ndarray) -> list[ItemGroup]:
    """Items (counts by term number) in groups; items whose heaviest terms agree stand together."""
    order = sorted((k for k, item in enumerate(items) if item), key=lambda k: sorted(((-weights[t], t) for t in items[k])))
    groups: list[tuple[list[int], set[int]]] = []
    for k in order:
        if not groups or len(groups[-1][1] | items[k].keys()) > GROUP_TERMS:
            groups.append(([], set()))
        groups[-1][0].append(k)
        groups[-1][1].update(items[k])
    made = []
    for members, terms in groups:
        columns = np.array(sorted(terms))
        table = np.zeros((len(members), len(columns)))
        for row, k in enumerate(members):
            table[row, np.searchsorted(columns, list(items[k]))] = list(items[k].values())
        table *= weights[columns]
        made.append(ItemGroup(np.array(members), columns, table, maxima(table)))
    return made


class Hits:
    """The best documents found so far for each item."""

    def __init__(self, items: int, k: int):
        self.k, self.ids, self.scores = k, [np.zeros(0, np.int64)] * items, [np.zeros(0, np.int64)] * items
        self.weakest = np.ones(items)  # what a document must reach

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[item], ids]), np.concatenate([self.scores[item], scores])
        best = np.lexsort((ids, -scores))[:self.k]
        self.ids[item], self.scores[item] = ids[best], scores[best]
        if len(best) == self.k:
            self.weakest[item] = scores[best[-1]]


def surviving_leaves(group: ItemGroup, documents: list[np.ndarray], weakest: np.ndarray) -> np.ndarray:
    """Which leaves of the items' tree must be scored with which leaves of the documents' tree."""
    least = [-nodes[:, 0] for nodes in maxima(-weakest[:, None])]
    depth = max(len(least), len(documents))
    alive = np.ones((1, 1), bool)
    for nodes, low, below in zip(*([tree[0]] * (depth - len(tree)) + tree for tree in (group.levels, least, documents)), strict=True):
        for axis, size in enumerate((len(nodes), len(below))):
            if size > alive.shape[axis]:
                alive = np.repeat(alive, FANOUT, axis=axis).take(np.arange(size), axis=axis)
        rows, columns = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        bounds = nodes[rows] @ below[columns].T * (1 + 1e-9)
        alive[np.ix_(rows, columns)] &= bounds >= low[rows, None]
    return alive


def search_batch(groups: list[ItemGroup], weights: np.ndarray, doc_ids: np.ndarray, at: np.ndarray, terms: np.ndarray, impacts: np.ndarray,
                 hits: Hits) -> None:
    """Bring `hits` up to date with a batch of documents, given as (document, term, impact) triples by document."""
    first = np.flatnonzero(np.diff(at, prepend=-1))
    worth = impacts * weights[terms]
    top = np.flatnonzero(worth == np.repeat(np.maximum.reduceat(worth, first), np.diff(first, append=len(at))))
    strongest = np.full(len(doc_ids), -1)
    strongest[at[top]] = terms[top]
    order = np.argsort(strongest, kind="stable")  # documents whose strongest term agrees share a leaf
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    doc_ids, peak = doc_ids[order], np.zeros(len(weights))
    np.maximum.at(peak, terms, impacts)
    for group in groups:
        weakest = hits.weakest[group.items]
        if group.levels[0][0] @ peak[group.terms] * (1 + 1e-9) < weakest.min():
            continue
        column = np.minimum(np.searchsorted(group.terms, terms), len(group.terms) - 1)
        own = group.terms[column] == terms
        table = np.zeros((len(doc_ids), len(group.terms)))
        table[place[at[own]], column[own]] = impacts[own]
        alive = surviving_leaves(group, maxima(table), weakest)
        exact = np.float64 if group.weights.sum(1).max() * 1e6 < 1 << 53 else np.int64
        for leaf in np.flatnonzero(alive.any(1)).tolist():
            rows = np.flatnonzero(np.repeat(alive[leaf], FANOUT)[:len(doc_ids)])
            members = slice(leaf * FANOUT, (leaf + 1) * FANOUT)
            used = np.flatnonzero(group.levels[-1][leaf])
            scores = group.weights[members, used].astype(exact) @ table[np.ix_(rows, used)].T.astype(exact)
            for item, found in zip(group.items[members].tolist(), scores, strict=True):
                good = np.flatnonzero(found >= hits.weakest[item])
                if len(good):
                    hits.add(item, doc_ids[rows[good]], found[good].astype(np.int64))


def search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank from 1, doc_id, score) of each item's `k` best documents, from (doc_id, text) and (item_id, text).

    A term of an item adds its weight, which is larger the fewer documents hold it, times its share of a document,
    which grows ever slower with each repeat and falls with the document's length. Scores are whole numbers. Only
    documents with a score above 0 count; ties go to the smaller doc_id.

    Null and empty texts have no terms: such items find nothing. Rows without an id take no part. Documents that repeat
    an id count as often as they occur; of several texts under one item_id the first in order stands.
    """
    items = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    volume = items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)))).first()[0] or 0
    passes = volume // ITEM_BYTES + 1
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = [search_pass(documents, items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).toArrow(), k) for n in range(passes)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_pass(documents: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """Each task's best documents for a bounded number of items."""
    item_ids = items.column("item_id").to_numpy()
    rows, codes = terms_of(items.column("text").combine_chunks())
    vocabulary, numbers = np.unique(codes, return_inverse=True)
    counts: list[Counter] = [Counter() for _ in item_ids]
    for row, term in zip(rows.tolist(), numbers.tolist(), strict=True):
        counts[row][term] += 1

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's number of terms, and those that items hold with how often they occur."""
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            at, codes = terms_of(batch.column("text"))
            size = np.bincount(at, minlength=batch.num_rows)
            term = np.minimum(np.searchsorted(vocabulary, codes), max(len(vocabulary) - 1, 0))
            own = vocabulary[term] == codes if len(vocabulary) else np.zeros(len(codes), bool)
            pairs, often = np.unique(at[own] * len(vocabulary) + term[own], return_counts=True)
            row, term = np.divmod(pairs, max(len(vocabulary), 1))
            offsets = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.ListArray.from_arrays(offsets, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(often, pa.int32()))], ["doc_id", "size", "terms", "often"]).filter(pa.array(size > 0))

    matched = stored(documents.mapInArrow(match, "doc_id long, size long, terms array<int>, often array<int>"), "matched-terms")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=len(vocabulary))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], ["term", "documents"])

    sizes = matched.agg(F.count("*").alias("documents"), F.sum("size").alias("terms")).first()
    held = matched.select("terms").mapInArrow(holders, "term int, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    weights = np.zeros(len(vocabulary))
    for term, documents_with in held.collect():  # at most the items' own terms
        weights[term] = math.floor(1000 * math.log((2 * sizes["documents"] + 2) / (2 * documents_with + 1)))
    groups = item_groups(counts, weights)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = Hits(len(item_ids), k)
        for batch in (whole.slice(n, DOCS_AT_ONCE) for whole in batches for n in range(0, whole.num_rows, DOCS_AT_ONCE)):
            terms, often = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "often"))
            at = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
            length = 75 + 25 * batch.column("size").to_numpy() * sizes["documents"] // sizes["terms"]
            if len(terms):
                search_batch(groups, weights, batch.column("doc_id").to_numpy(), at, terms, 10**9 * often // (1000 * often + 12 * length[at]), hits)
        found = [len(ids) for ids in hits.ids]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(item_ids, found)), pa.array(np.concatenate([*hits.ids, np.zeros(0, np.int64)])),
                                          pa.array(np.concatenate([*hits.scores, np.zeros(0, np.int64)]))], ["item_id", "doc_id", "score"])

    return matched.mapInArrow(best, "item_id long, doc_id long, score long")
