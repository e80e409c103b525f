"""Approximate distinct counts and quantiles with mergeable sketches.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
Greenwald-Khanna summary) are partial aggregates: each task builds a small
sketch and only sketches cross the shuffle, whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import month_start, utc_date
from .reports import first_response_hours

# Relative standard deviation of the distinct-count sketch (1%: well inside a 5% bound).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def daily_active_users(actions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    acted = actions.where(F.col("actor_id").isNotNull())
    return acted.groupBy(utc_date("ts").alias("day")).agg(
        F.approx_count_distinct("actor_id", rsd).cast("long").alias("active_users"))


def distinct_guests_by_channel(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    placed = orders.where(F.col("guest_id").isNotNull())
    return placed.groupBy("channel", month_start("placed_at").alias("month")).agg(
        F.approx_count_distinct("guest_id", rsd).cast("long").alias("guests"))


def response_time_percentiles(tasks: DataFrame, responses: DataFrame,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    per_task = first_response_hours(responses, tasks, by=("task_id",))
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return per_task.groupBy("category").agg(F.count(F.lit(1)).cast("long").alias("tasks"), q.alias("_q")).select(
        "category", "tasks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
