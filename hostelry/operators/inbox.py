"""Notification inbox: feeds, badges and read marking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rank import top_k

FEED_SIZE = 10


def _newest_first():
    return [F.col("created_at").desc_nulls_last(), F.col("id").desc()]


def notification_feed(notifications: DataFrame, k: int = FEED_SIZE) -> DataFrame:
    """Each user's ``k`` newest notifications with their position."""
    return top_k(notifications.select("user_id", "id", "created_at"), ["user_id"], _newest_first(), k).select(
        "user_id", "id", "position")


def unread_badges(notifications: DataFrame, k: int = FEED_SIZE) -> DataFrame:
    """Unread count among each user's ``k`` newest notifications; NULL ``is_read`` is unread."""
    newest = top_k(notifications.select("user_id", "id", "created_at", "is_read"), ["user_id"],
                   _newest_first(), k)
    counts = newest.groupBy("user_id").agg(F.count_if(~F.coalesce(F.col("is_read"), F.lit(False))).alias("unread"))
    label = F.when(F.col("unread") > 9, F.lit("9+")).when(F.col("unread") > 0, F.col("unread").cast("string"))
    return counts.select("user_id", F.col("unread").cast("long"), label.alias("label"))


def mark_read(notifications: DataFrame, read_targets: DataFrame) -> DataFrame:
    """Notifications with ``is_read`` set for every targeted id; idempotent."""
    targets = read_targets.select(F.col("target_id").alias("_t")).where(F.col("_t").isNotNull()).distinct()
    j = notifications.join(targets, F.col("id") == F.col("_t"), "left")
    hit = F.col("_t").isNotNull()
    cols = [F.when(hit, F.lit(True)).otherwise(F.col("is_read")).alias("is_read") if c == "is_read" else F.col(c)
            for c in notifications.columns]
    return j.select(*cols, hit.alias("marked_by_action"))
