"""Automatic follow-ups of new and accepted tasks, run as their rows arrive on the change feed.

A new task gives a notice to its assignee and one to every manager but its creator;
an accept gives the provider a notice and a pending todo with the task's terms.  Each
batch writes both tables, keyed by the row that caused an entry.  A row delivered
again, in the same batch or a later one, or a batch run again after a failure,
replaces its own entries, so every notice and todo is there exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.fanout import fan_out
from ..operators import notify
from ..sources.feeds import changes_of
from .common import StreamRun, read_changes, run_available
from .keyed import KeyedTable, hash_bucket

NOTICES = "source_id string, seq bigint, user_id string, type string, task_id string, message string"
DETAILS = "struct<category:string,estimated_time:string,payment_terms:string,budget:decimal(12,2)>"
TODOS = ("source_id string, seq bigint, task_id string, provider_id string, status string, title string, description string, "
         f"priority string, due_date date, details {DETAILS}, created_at timestamp")


def task_notices(inserted: DataFrame, profiles: DataFrame) -> DataFrame:
    """``task_assigned`` to the assignee and ``task_created`` to the managers other than the creator."""
    new = inserted.select(F.col("row_id").alias("source_id"), "seq", F.col("row_id").alias("task_id"), "new.title", "new.assigned_to",
                          "new.created_by")
    assigned = new.join(profiles.select(F.col("id").alias("assigned_to"), "user_id"), "assigned_to").withColumn("type", F.lit("task_assigned"))
    managers = profiles.where("role = 'manager'").select("user_id").distinct()
    created = fan_out(new, managers, F.col("user_id") != F.col("created_by")).withColumn("type", F.lit("task_created"))
    message = F.concat(F.when(F.col("type") == "task_assigned", notify.TASK_ASSIGNED_ON_CREATE_PREFIX).otherwise(notify.TASK_CREATED_PREFIX), "title")
    return assigned.unionByName(created).select("source_id", "seq", "user_id", "type", "task_id", message.alias("message"))


def accepted_tasks(inserted: DataFrame, tasks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Accepting responses with their task's columns and the provider's account."""
    accepts = inserted.where(F.col("new.action") == "accept").select(
        F.col("row_id").alias("source_id"), "seq", F.col("ts").alias("created_at"), "new.task_id", "new.provider_id")
    terms = tasks.select(F.col("id").alias("task_id"), "title", "description", "priority", "due_date",
                         F.struct("category", "estimated_time", "payment_terms", "budget").alias("details"))
    return accepts.join(terms, "task_id").join(profiles.select(F.col("id").alias("provider_id"), "user_id"), "provider_id")


def first_delivered(rows: DataFrame) -> DataFrame:
    """Entries of each causing row's delivery with the lowest ``seq``, without repeats."""
    lowest = F.min("seq").over(Window.partitionBy("bucket", "source_id"))
    return rows.withColumn("_lowest", lowest).where(F.col("seq") == F.col("_lowest")).drop("_lowest").distinct()


def task_automation_stream(spark: SparkSession, feed: str, tasks: DataFrame, profiles: DataFrame, base: str | None = None,
                           max_files_per_trigger: int | None = None, buckets: int = 16) -> tuple[DataFrame, DataFrame]:
    """Drain the feed and return the tables of notices and of todos."""
    run = StreamRun(spark, "task_automation_stream", base)
    notices, todos = KeyedTable(spark, f"{run.base}/notices", NOTICES), KeyedTable(spark, f"{run.base}/todos", TODOS)
    bucket = hash_bucket(buckets, "source_id").alias("bucket")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        accepts = accepted_tasks(changes_of(batch, "task_responses", dedupe=False), tasks, profiles)
        told = accepts.select("source_id", "seq", "user_id", F.lit("todo_created").alias("type"), "task_id",
                              F.lit(notify.TODO_CREATED_MESSAGE).alias("message"))
        found = task_notices(changes_of(batch, "tasks", dedupe=False), profiles).unionByName(told)
        made = accepts.drop("user_id").withColumn("status", F.lit("pending"))
        # every delivery is noted, as one that calls for nothing still stands against a later one of the same row
        seen = batch.select(F.col("row_id").alias("source_id"), "seq")
        for table, entries in ((notices, found), (todos, made)):
            table.update(entries.unionByName(seen, allowMissingColumns=True).select("*", bucket), batch_id, first_delivered)
        batch.unpersist()

    rows = read_changes(spark, feed, None, ("INSERT",), max_files_per_trigger).where(F.col("table_name").isin("tasks", "task_responses"))
    run_available(lambda: rows.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
                  .trigger(availableNow=True).start())
    return notices.read().where("type is not null").drop("bucket"), todos.read().where("status is not null").drop("bucket")
