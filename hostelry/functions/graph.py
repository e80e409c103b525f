"""Connected components of a distributed set of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) of every node in links (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node points its larger neighbours to the smallest one it
    knows, then its smaller ones. Rounds grow with the logarithm of the longest chain, and no step holds a
    component in one place. ``store`` writes a round's links and reads them back, so that a round neither
    repeats earlier ones nor depends on lost executors. Null and self links are ignored; no links give no rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = None
    while True:
        links = store(links.distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
        ends = links.union(links.select("b", "a")).toDF("b", "end")
        known = ends.groupBy("b").agg(F.min("end").alias("least"))
        links = links.join(known, "b").select("a", F.least("b", "least").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")
        ).select("link.*").where("a <> b")
