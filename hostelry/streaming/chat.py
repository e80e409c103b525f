"""Live task chat: inserted messages streamed into an append-only history log.

The stream only decodes and appends (no state), so nothing is ever dropped
for arriving late.  The per-task history view takes each message id once,
from its lowest ``seq``, and numbers it within its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rank import latest_by, positions
from ..sources.feeds import ROW_IMAGE_FIELDS, as_instant, text_struct
from .common import StreamRun, read_changes, run_available

MESSAGE_LOG = ("message_id string, seq bigint, task_id string, sender_id string, sender_role string, "
               "message_text string, created_at timestamp")


def decoded_messages(changes: DataFrame) -> DataFrame:
    n = F.from_json("new_row", text_struct(ROW_IMAGE_FIELDS["task_messages"]))
    return changes.select(F.col("row_id").alias("message_id"), "seq", n.alias("n")).select(
        "message_id", "seq", F.col("n.task_id").alias("task_id"), F.col("n.sender_id").alias("sender_id"),
        F.col("n.sender_role").alias("sender_role"), F.col("n.message_text").alias("message_text"),
        as_instant("n.created_at").alias("created_at"))


def chat_view(log: DataFrame) -> DataFrame:
    """One row per message id (lowest seq) with its position in its task."""
    first = latest_by(log, ["message_id"], [F.col("seq").asc()])
    ranked = positions(first, ["task_id"], [F.col("created_at").asc_nulls_last(), F.col("message_id").asc()])
    return ranked.select("message_id", "task_id", "sender_id", "sender_role", "message_text", "created_at",
                         "position")


def live_chat_feed(spark: SparkSession, feed: str, base: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    run = StreamRun(spark, "live_chat_feed", base)
    stream = decoded_messages(read_changes(spark, feed, "task_messages", ("INSERT",), max_files_per_trigger))
    run_available(lambda: stream.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start(run.log))
    return chat_view(run.read_log(MESSAGE_LOG))
