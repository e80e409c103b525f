"""Ranking and top-k that stay balanced when one group is huge.

``positions`` numbers every row of its group (``row_number`` semantics)
without sending a whole group to one task: a global range-partitioned sort
splits a hot group across tasks, each task numbers its slice, and a small
per-(task, group) count table supplies the offset of each slice.

The slice tags come from physical partitions of a sampled range shuffle, so
they are materialized once with a reliable checkpoint and every later step
reads the same tags.

``top_k`` keeps the first ``k`` rows per group with ``row_number() <= k``;
Spark plans it as a partial ``WindowGroupLimit`` before the shuffle, so at
most ``k`` rows per group and input partition cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _tag_slices(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Range-partition rows on ``keys`` into a fixed number of slices, sort each slice, tag
    rows with their slice and in-slice order, and materialize the tags.

    Range bounds come from sampling, and every execution of a range shuffle samples
    afresh; the tags are therefore written once with a reliable ``checkpoint()`` (in
    the checkpoint folder the session names), so every consumer - and every
    recomputation after a lost executor - reads the same tags.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ranged.select("*", F.spark_partition_id().alias("_slice"),
                           F.monotonically_increasing_id().alias("_mid"))
    return checkpointed(tagged)


def positions(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row within ``by`` groups in ``order``.

    ``order`` must end with a unique tie-breaker so the order is total.
    """
    cols = df.columns
    keys = [F.col(c) for c in by]
    tagged = _tag_slices(df, [*keys, *order])
    slices = tagged.groupBy("_slice", *by).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_slice", *[F.col(c).alias(f"_k_{c}") for c in by], "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    cond = [tagged["_slice"] == slices["_slice"]] + [tagged[c].eqNullSafe(slices[f"_k_{c}"]) for c in by]
    joined = tagged.join(slices, cond, "inner")
    pos = (F.col("_mid") - F.col("_first") + F.col("_before") + F.lit(1)).cast("long")
    return joined.select(*[tagged[c] for c in cols], pos.alias(name))


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group in ``order`` and number them."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long")).where(F.col(name) <= k)


def recent_rows(df: DataFrame, order_col: str, k: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Newest-first listing: ``k`` newest rows per ``by`` group (ties by ``id``), or every row
    numbered when ``k`` is None."""
    order = [F.col(order_col).desc_nulls_last(), F.col("id").desc()]
    if k is None:
        return positions(df, by, order)
    return top_k(df, by, order, k)


def latest_by(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group in ``order`` (a top-1 with partial limit before the shuffle)."""
    return top_k(df, by, order, 1, "_rank").drop("_rank")


def running_sum(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: str,
                name: str = "running") -> DataFrame:
    """Add the running sum of ``value`` within ``by`` groups in ``order`` (current row included).

    Same slicing as ``positions``: the range-partitioned sort splits a hot group
    across tasks; each (task, group) slice sums locally, and the totals of the
    earlier slices of a group are added as an offset.
    """
    cols = df.columns
    tagged = _tag_slices(df, [*[F.col(c) for c in by], *order])
    local = Window.partitionBy("_slice", *by).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    tagged = tagged.withColumn("_local", F.sum(value).over(local))
    slices = tagged.groupBy("_slice", *by).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_slice", *[F.col(c).alias(f"_k_{c}") for c in by],
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    cond = [tagged["_slice"] == slices["_slice"]] + [tagged[c].eqNullSafe(slices[f"_k_{c}"]) for c in by]
    joined = tagged.join(slices, cond, "inner")
    return joined.select(*[tagged[c] for c in cols], (F.col("_local") + F.col("_before")).alias(name))


def with_neighbor(df: DataFrame, by: Sequence[str], order: Sequence[Column], cols: Sequence[str],
                  offset: int = 1, prefix: str = "next_") -> DataFrame:
    """Add ``cols`` of the row ``offset`` places later (negative: earlier) in its group.

    A ``lead``/``lag`` without a per-group window: rows are numbered with
    ``positions`` and joined to their neighbour on (group, position), a key that
    is unique per row, so a hot group spreads over the whole cluster.
    """
    ranked = positions(df, by, order, "_pos")
    other = ranked.select(*[F.col(c).alias(f"_nb_{c}") for c in by], (F.col("_pos") - offset).alias("_nb_pos"),
                          *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    cond = [ranked[c].eqNullSafe(other[f"_nb_{c}"]) for c in by] + [ranked["_pos"] == other["_nb_pos"]]
    joined = ranked.join(other, cond, "left")
    return joined.select(*[ranked[c] for c in df.columns], "_pos", *[f"{prefix}{c}" for c in cols])
