"""Nearest neighbours by inner product, in blocks of a query set against all vectors.

Each tile multiplies the int8 codes of a block of queries and a block of candidates. What rounding can have
changed is bounded for each pair, so a candidate is passed over only where k others are certainly nearer;
the rest are computed again from the original vectors. Heaps merge the lists of all tiles.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 32768
PAIRS_AT_ONCE = 1 << 20


def quantized(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, their scale, the length of the rounded vectors and of what rounding took away."""
    scale = np.abs(vectors).max(1, initial=0) / 127
    codes = np.round(vectors / scale[:, None]).astype(np.int8)
    rounded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(vectors - rounded, axis=1)


def code_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of int8 codes; a thousand terms at a time are exact in single precision."""
    return sum(left[:, k:k + 1024].astype(np.float32) @ right[:, k:k + 1024].T.astype(np.float32)
               for k in range(0, left.shape[1], 1024)).astype(np.float64)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """For each query, its k best (minus score, id) of the candidates other than itself, best first."""
    codes, scale, size, lost = quantized(vectors)
    true_size = size + lost
    step = max(1, PAIRS_AT_ONCE // len(ids))
    for start in range(0, len(query_ids), step):
        own, rows = query_ids[start:start + step], queries[start:start + step]
        q_codes, q_scale, q_size, q_lost = quantized(rows)
        near = code_products(q_codes, codes) * q_scale[:, None] * scale
        error = (q_size[:, None] * lost + q_lost[:, None] * true_size) * (1 + 1e-9) + 1e-12 * q_size[:, None] * size
        other = own[:, None] != ids
        low = np.where(other, near - error, -np.inf)
        least = np.partition(low, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(own), -np.inf)
        at, candidate = np.nonzero(other & (near + error >= least[:, None]))
        scores = np.concatenate([(rows[at[n:n + 65536]] * vectors[candidate[n:n + 65536]]).sum(1)
                                 for n in range(0, len(at), 65536)] or [np.zeros(0)])
        bounds = np.searchsorted(at, np.arange(len(own) + 1))
        for n, query in enumerate(own.tolist()):
            part = slice(bounds[n], bounds[n + 1])
            yield query, heapq.nsmallest(k, zip((-scores[part]).tolist(), ids[candidate[part]].tolist(), strict=True))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank from 1, vec_id, score) of the k largest inner products of each query, from (vec_id, embedding).

    Every other usable vector of the same length is a candidate; ties go to the smaller vec_id. Vectors that are null,
    empty or all zero or hold a null or non-finite component take no part, nor do rows without an id. Of several
    vectors under one id the smallest in array order stands. No usable queries give no rows.
    """
    usable = F.expr("""vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    vectors = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                                           is_query.alias("is_query"))
    vectors = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("is_query").alias("is_query"))
    count = vectors.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    across, down = -(-count["all"] // CANDIDATE_BLOCK) or 1, -(-count["queries"] // QUERY_BLOCK) or 1

    def block(own: str, n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own)

    def every(own: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(own)

    size = F.size("embedding").alias("size")
    queries = vectors.where("is_query").select(size, block("q", down), every("c", across), "vec_id", "embedding")
    candidates = vectors.select(size, block("c", across), every("q", down), "vec_id", "embedding")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("vec_id").to_numpy()
        values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return ids, values.reshape(len(ids), -1)

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(nearest_in_tile(*matrix(left), *matrix(right), k)) if left.num_rows and right.num_rows else []
        return pa.table({"query_id": pa.array([q for q, _ in found], pa.int64()),
                         "ids": pa.array([[i for _, i in best] for _, best in found], pa.list_(pa.int64())),
                         "costs": pa.array([[s for s, _ in best] for _, best in found], pa.list_(pa.float64()))})

    tiles = queries.groupBy("size", "q", "c").cogroup(candidates.groupBy("size", "q", "c")).applyInArrow(
        tile, "query_id long, ids array<long>, costs array<double>")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for query, lists in groupby(rows, lambda row: row["query_id"]):
            best = list(islice(heapq.merge(*(zip(r["costs"], r["ids"], strict=True) for r in lists)), k))
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * len(best), pa.int64()), pa.array(range(1, len(best) + 1), pa.int32()),
                 pa.array([i for _, i in best], pa.int64()), pa.array([-s for s, _ in best], pa.float64())],
                ["query_id", "rank", "vec_id", "score"])

    return tiles.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        merge, "query_id long, rank int, vec_id long, score double")
