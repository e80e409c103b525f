"""Streaming profile-edit debounce: the final value of each keystroke burst.

A burst is a maximal run of edits of one (profile, field) whose consecutive edits
are at most ``gap_ms`` apart.  The stream keeps the edits and the bursts of each day
in keyed tables, so an edit that arrives late, by however much, extends or joins the
bursts of its own day and nothing else is read again.  A burst over midnight is put
together when the bursts are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rank import running_sum, with_neighbor
from ..functions.time import utc_date
from ..operators.workflow import edit_column
from ..sources.feeds import text_struct
from .common import StreamRun, read_actions, run_available
from .keyed import KeyedTable

EDITS = "action_id string, profile_id string, field string, ts timestamp, seq bigint, value string"
BURSTS = "profile_id string, field string, burst_start timestamp, ts timestamp, seq bigint, value string, edits bigint"
KEY = ["profile_id", "field"]


def edit_events(actions: DataFrame) -> DataFrame:
    p = F.from_json("payload", text_struct(("field", "value")))
    return actions.where(F.col("kind") == "profile_edit").select(
        "action_id", F.col("target_id").alias("profile_id"), p.field.alias("field"), "ts", "seq", p.value.alias("value"))


def join_bursts(bursts: DataFrame, gap_ms: int, by: list[str]) -> DataFrame:
    """Join bursts of one key that are at most ``gap_ms`` apart; the last value stands, NULL included.

    Neighbours and burst numbers come from the sliced ranking, which spreads a very busy field over the cluster.
    """
    order = [F.col("burst_start"), F.col("seq")]
    paired = with_neighbor(bursts, by, order, ["ts"], -1, "prev_").drop("_pos")
    near = F.unix_micros("burst_start") - F.unix_micros("prev_ts") <= F.lit(gap_ms * 1000)
    numbered = running_sum(paired.withColumn("_new", F.when(near, 0).otherwise(1).cast("long")).drop("prev_ts"), by, order, "_new", "_burst")
    merged = numbered.groupBy(*by, "_burst").agg(
        F.min("burst_start").alias("burst_start"), F.max(F.struct("ts", "seq", "value")).alias("_last"), F.sum("edits").alias("edits"))
    return merged.select(*by, "burst_start", "_last.ts", "_last.seq", "_last.value", "edits")


def bursts_of(edits: DataFrame, gap_ms: int) -> DataFrame:
    """Bursts of each day's edits."""
    single = edits.select("bucket", *KEY, F.col("ts").alias("burst_start"), "ts", "seq", "value", F.lit(1).cast("long").alias("edits"))
    return join_bursts(single, gap_ms, ["bucket", *KEY])


def burst_view(bursts: DataFrame, gap_ms: int) -> DataFrame:
    """All bursts, those over midnight put together."""
    day, gap = 86_400_000_000, gap_ms * 1000
    early = F.unix_micros("burst_start") % day < gap
    late = F.unix_micros("ts") % day >= day - gap
    bursts = bursts.drop("bucket")
    edge = join_bursts(bursts.where(early | late), gap_ms, KEY)
    return bursts.where(~early & ~late).unionByName(edge).select(
        "profile_id", edit_column(F.col("field")).alias("column"), "burst_start", "ts", "value", "edits")


def streaming_profile_edits(spark: SparkSession, feed: str, base: str | None = None,
                            max_files_per_trigger: int | None = None, gap_ms: int = 500) -> DataFrame:
    run = StreamRun(spark, "streaming_profile_edits", base)
    edits, bursts = KeyedTable(spark, f"{run.base}/edits", EDITS), KeyedTable(spark, f"{run.base}/bursts", BURSTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        touched = edits.update(batch, batch_id, lambda rows: rows.dropDuplicates(["bucket", "action_id"]))
        bursts.replace(bursts_of(edits.read(batch_id + 1, touched), gap_ms), batch_id, touched)
        batch.unpersist()

    found = edit_events(read_actions(spark, feed, ("profile_edit",), max_files_per_trigger)).withColumn(
        "bucket", utc_date("ts").cast("string"))
    run_available(lambda: found.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
                  .trigger(availableNow=True).start())
    return burst_view(bursts.read(), gap_ms)
