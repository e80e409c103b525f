"""Live per-user unread counters from notification inserts and mark-read updates.

A counter never falls below 0, so steps don't simply add up.  But all steps of one
day take a counter ``x`` to ``max(x + total, total - lowest)``, where ``lowest`` is the
smallest running sum of the day: two numbers per user and day stand for them.  The
stream keeps each day's steps in a keyed table and those two numbers in another.  A
row that arrives late, by however much, changes the numbers of its own day alone,
and the counters are read from the numbers without going back to the steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rank import running_sum
from ..functions.time import utc_date
from ..operators.changes import counter_steps
from .common import StreamRun, read_changes, run_available
from .keyed import KeyedTable

STEPS = "user_id string, ts timestamp, seq bigint, delta bigint"
DAYS = "user_id string, total bigint, lowest bigint"


def summarize_days(steps: DataFrame) -> DataFrame:
    """Per user and day, the sum of the steps and the smallest sum after any of them."""
    walk = running_sum(steps, ["bucket", "user_id"], [F.col("ts"), F.col("seq")], "delta", "_s")
    return walk.groupBy("bucket", "user_id").agg(F.sum("delta").alias("total"), F.min("_s").alias("lowest"))


def counters(days: DataFrame) -> DataFrame:
    """Each user's counter after all days."""
    earlier = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    reached = days.withColumn("_low", F.coalesce(F.sum("total").over(earlier), F.lit(0)) + F.col("lowest"))
    return reached.groupBy("user_id").agg(
        (F.sum("total") - F.least(F.lit(0), F.min("_low"))).cast("long").alias("unread"))


def unread_count_stream(spark: SparkSession, feed: str, base: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    run = StreamRun(spark, "unread_count_stream", base)
    steps, days = KeyedTable(spark, f"{run.base}/steps", STEPS), KeyedTable(spark, f"{run.base}/days", DAYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        touched = steps.update(batch, batch_id, lambda rows: rows.dropDuplicates(["bucket", "seq"]))
        days.replace(summarize_days(steps.read(batch_id + 1, touched)), batch_id, touched)
        batch.unpersist()

    found = counter_steps(read_changes(spark, feed, "notifications", None, max_files_per_trigger)).withColumn(
        "bucket", utc_date("ts").cast("string"))
    run_available(lambda: found.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
                  .trigger(availableNow=True).start())
    return counters(days.read())
