"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Scores are exact integer inner products. Components are made non-negative, and those of several candidates are
packed into separate fields of one wide integer, so each component of an anchor is multiplied once for all of
them. The fields are as wide as the largest possible sum, so none runs into the next.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import stored

WORD_BITS = 53  # whole numbers that a double holds exactly, and so matrix products of doubles too
BLOCK_BYTES = 1 << 24
PAIRS_AT_ONCE = 1 << 20
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all `anchors` and `rows` (whole numbers as doubles), exact.

    What doesn't fit 64 bits becomes the nearest number that does.
    """
    size = anchors.shape[1]
    lowest = [int(m.min(initial=0)) for m in (anchors, rows)]
    highest = [int(m.max(initial=0)) for m in (anchors, rows)]
    bits = max(size * (highest[0] - lowest[0]) * (highest[1] - lowest[1]), 1).bit_length()
    reach = [max(high, -low, 1) for low, high in zip(lowest, highest, strict=True)]
    kind = np.int64 if 4 * size * reach[0] * reach[1] < MOST else object
    word = np.float64 if bits <= WORD_BITS and kind is np.int64 else kind
    fields = max(WORD_BITS // bits, 1)
    left, right = ((m.astype(np.int64) if kind is np.int64 else np.array([[int(x) for x in row] for row in m], object).reshape(m.shape))
                   for m in (anchors, rows))
    width = -(-len(rows) // fields)
    words = np.zeros((width, size), kind)
    for k in range(fields):
        part = right[k * width:(k + 1) * width] - lowest[1]
        words[:len(part)] += part * (1 << k * bits)
    sums = ((left - lowest[0]).astype(word) @ words.astype(word).T).astype(kind)
    biased = np.concatenate([sums >> k * bits & (1 << bits) - 1 for k in range(fields)], axis=1)[:, :len(rows)] if fields > 1 else sums
    scores = biased + lowest[1] * left.sum(1)[:, None] + lowest[0] * right.sum(1) - size * lowest[0] * lowest[1]
    return scores if kind is np.int64 else np.clip(scores, LEAST, MOST).astype(np.int64)


def first_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Mask of each line's k highest allowed scores; of equal ones the leftmost stand."""
    if scores.shape[1] <= k:
        return allowed
    level = np.partition(np.where(allowed, scores, LEAST), -k, axis=1)[:, -k, None]
    above, equal = allowed & (scores > level), allowed & (scores == level)
    return above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(1)[:, None])


def matrix(table: pa.Table) -> np.ndarray:
    """Vectors of equal length in units of 1/256, rounded down."""
    values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(values.reshape(table.num_rows, -1) * 256)


def each_tile(anchors: DataFrame, rows: DataFrame, down: int, across: int, columns: str,
              find: Callable[[pa.Table, pa.Table, np.ndarray], tuple]) -> DataFrame:
    """Run `find(anchors, rows, scores)` on every block of anchors with every block of rows.

    Rows come in the order of vec_id, and few enough anchors at once to bound the scores held.
    """
    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            right = right.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            vectors, step = matrix(right), max(1, PAIRS_AT_ONCE // right.num_rows)
            parts = [left.slice(n, step) for n in range(0, left.num_rows, step)]
            found = [find(part, right, packed_products(matrix(part), vectors)) for part in parts]
        names = [c.split()[0] for c in columns.split(", ")]
        return pa.table({name: pa.array(np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)])) for k, name in enumerate(names)})

    def block(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int").alias(name)

    def every(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    size = F.size("embedding").alias("size")
    left = anchors.select("*", size, block("q", down)).select("*", every("c", across)).groupBy("size", "q", "c")
    right = rows.select("*", size, block("c", across)).select("*", every("q", down)).groupBy("size", "q", "c")
    return left.cogroup(right).applyInArrow(tile, columns)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   band: tuple[int, int] = (30, 90)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, embedding, label).

    An anchor's positives are its `positives` highest-scoring other rows of the same label. For each of them, the
    `negatives` highest-scoring rows of other labels count whose score is within `band` per cent of the positive's.
    Ties go to the smaller vec_id. Components count in units of 1/256, rounded down.

    Rows without an id, label or vector take no part, nor do vectors holding a null or non-finite component; vectors
    of different length never meet. Rows that repeat an id count as rows of their own. An anchor without positives, or
    a positive without rows in its band, gives no rows.
    """
    usable = F.expr("""vec_id is not null and label is not null and embedding is not null
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    rows = stored(vectors.where(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "label",
        F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "vectors")
    volume = F.size("embedding") * 8 + 32
    total = rows.agg(F.sum(volume).alias("rows"), F.sum(F.when(F.col("is_anchor"), volume)).alias("anchors")).first()
    across, down = ((total[n] or 0) // BLOCK_BYTES + 1 for n in ("rows", "anchors"))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def column(table: pa.Table, name: str) -> np.ndarray:
        return table.column(name).to_numpy()

    def same_label(part: pa.Table, others: pa.Table) -> np.ndarray:
        return column(part, "label")[:, None] == column(others, "label")

    def find_positives(part: pa.Table, others: pa.Table, scores: np.ndarray) -> tuple:
        own = column(part, "row")[:, None] == column(others, "row")
        at, other = np.nonzero(first_rows(scores, same_label(part, others) & ~own, positives))
        return column(part, "row")[at], column(others, "row")[other], column(others, "vec_id")[other], scores[at, other]

    def find_negatives(part: pa.Table, others: pa.Table, scores: np.ndarray) -> tuple:
        goal = [int(s) for s in column(part, "positive_score")]  # exact: a percentage may not fit 64 bits
        lowest, highest = (np.array([min(max(limit, LEAST), MOST) for limit in limits], np.int64)[:, None] for limits in (
            [-(-band[0] * s // 100) for s in goal], [band[1] * s // 100 for s in goal]))
        near = (scores >= lowest) & (scores <= highest) & ~same_label(part, others)
        at, other = np.nonzero(first_rows(scores, near, negatives))
        return (*(column(part, c)[at] for c in ("row", "vec_id", "positive_row", "positive_id", "positive_score")),
                column(others, "row")[other], column(others, "vec_id")[other], scores[at, other])

    def ranked(found: DataFrame, keys: list[str], kind: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id", f"{kind}_row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = ranked(each_tile(anchors, rows, down, across, "row long, positive_row long, positive_id long, positive_score long", find_positives),
                  ["row"], "positive", positives).drop("rank")
    pairs = stored(anchors.join(near, "row"), "positives")
    found = each_tile(pairs, rows, down * positives, across, "row long, anchor_id long, positive_row long, positive_id long, positive_score long, "
                      "negative_row long, negative_id long, negative_score long", find_negatives)
    return ranked(found, ["row", "positive_row"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
