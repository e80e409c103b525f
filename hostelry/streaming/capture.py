"""Change-data capture: the current rows of every source table from the change feed.

For each (table, row) the event with the highest (ts, seq) wins.  The stream keeps
the winners in a keyed table, bucketed by source table and row: a batch rewrites the
buckets its rows fall into and leaves the rest of the snapshot as it is.
Redeliveries tie with themselves, a late older event loses, and a winning DELETE
stays as a tombstone so that an older update cannot revive the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.feeds import ROW_IMAGE_FIELDS, text_struct
from .common import StreamRun, read_changes, run_available
from .keyed import KeyedTable, hash_bucket

SNAPSHOT = "table_name string, row_id string, w struct<op:string,new_row:string,ts:timestamp,seq:bigint>"


def winners(rows: DataFrame) -> DataFrame:
    return rows.groupBy("bucket", "table_name", "row_id").agg(F.max_by("w", F.struct("w.ts", "w.seq")).alias("w"))


def capture(spark: SparkSession, feed: str, run: StreamRun, table: str | None = None,
            max_files_per_trigger: int | None = None, buckets: int = 16) -> DataFrame:
    """Drain the feed into the snapshot of ``run`` and return its live rows.

    ``buckets`` counts per source table; with more of them a small batch rewrites a smaller share.
    """
    snapshot = KeyedTable(spark, f"{run.base}/snapshot", SNAPSHOT)
    rows = read_changes(spark, feed, table, max_files_per_trigger=max_files_per_trigger).select(
        "table_name", "row_id", F.struct("op", "new_row", "ts", "seq").alias("w"),
        F.concat("table_name", F.lit("-"), hash_bucket(buckets, "row_id")).alias("bucket"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = winners(batch).persist()
        snapshot.update(batch, batch_id, winners)
        batch.unpersist()

    run_available(lambda: rows.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
                  .trigger(availableNow=True).start())
    return snapshot.read().where(F.col("w.op").isin("INSERT", "UPDATE"))


def change_feed_capture(spark: SparkSession, feed: str, base: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Live rows of every source table."""
    live = capture(spark, feed, StreamRun(spark, "change_feed_capture", base), None, max_files_per_trigger)
    return live.select("table_name", "row_id", F.col("w.new_row").alias("row_json"), F.col("w.ts").alias("last_ts"),
                       F.col("w.seq").alias("last_seq"))


def live_task_board(spark: SparkSession, feed: str, base: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Live task counts by status, from the streaming capture of the task feed."""
    live = capture(spark, feed, StreamRun(spark, "live_task_board", base), "tasks", max_files_per_trigger)
    rows = live.select(F.from_json("w.new_row", text_struct(ROW_IMAGE_FIELDS["tasks"])).alias("n"))
    return rows.groupBy(F.col("n.status").alias("status")).agg(
        F.count(F.lit(1)).cast("long").alias("tasks"), F.count("n.assigned_to").cast("long").alias("assigned"))
