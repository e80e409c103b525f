"""Complaint intake, queue, duplicates, hotspots and acknowledgement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.fanout import fan_out
from ..functions.rank import latest_by, positions, running_sum, with_neighbor
from ..functions.text import error_list, has_text, strip_ws
from . import notify

DUPLICATE_WINDOW_SECONDS = 60


def open_complaints(complaints: DataFrame) -> DataFrame:
    """The open queue, newest first, with its position."""
    df = complaints.where(F.col("status") == "open").select("id", "created_at")
    return positions(df, [], [F.col("created_at").desc_nulls_last(), F.col("id").desc()])


def complaint_duplicates(complaints: DataFrame, window_seconds: int = DUPLICATE_WINDOW_SECONDS) -> DataFrame:
    """Double submissions: same form content within ``window_seconds`` of each other, chained.

    Within one form key, sorting by time and starting a new chain wherever the gap
    to the previous submission exceeds the window yields exactly the chains of
    pairs; each repeat points at its chain's earliest row (ties: smallest id).
    The form key is a SHA-256 digest of the normalized form fields, so the
    (up to 20k-character) descriptions are hashed once instead of being shuffled
    and sorted.  Previous rows, chain numbers and chain originals come from the
    skew-safe rank helpers and grouped aggregates, never from one task per form.
    """
    fields = [F.lower(strip_ws("email")), F.col("room_number"), F.col("complaint_type"), F.col("description")]
    df = complaints.where(F.greatest(*[f.isNull() for f in fields]) == F.lit(False)).select(
        "id", "created_at", F.sha2(F.concat_ws("\u0001", *fields), 256).alias("_form"))
    order = [F.col("created_at"), F.col("id")]
    df = with_neighbor(df, ["_form"], order, ["created_at"], -1, "prev_")
    gap = F.unix_micros("created_at") - F.unix_micros("prev_created_at")
    df = df.withColumn("_new", F.when(gap.isNull() | (gap > F.lit(window_seconds * 1_000_000)), 1).otherwise(0))
    df = running_sum(df.drop("_pos", "prev_created_at"), ["_form"], order, "_new", "_chain")
    chains = df.groupBy("_form", "_chain").agg(
        F.min_by("id", F.struct("created_at", "id")).alias("original_id"), F.count(F.lit(1)).alias("_size"))
    j = df.join(chains.where(F.col("_size") >= 2), ["_form", "_chain"], "inner")
    return j.where(F.col("id") != F.col("original_id")).select("id", "original_id")


def room_hotspots(complaints: DataFrame, k: int = 20) -> DataFrame:
    """Rooms with the most complaints and their most frequent complaint type."""
    rooms = complaints.select(strip_ws("room_number").alias("room"), "complaint_type").where(
        F.col("room").isNotNull() & (F.col("room") != ""))
    per_type = rooms.groupBy("room", "complaint_type").agg(F.count(F.lit(1)).alias("_n"))
    top = latest_by(per_type, ["room"], [F.col("_n").desc(), F.col("complaint_type").asc_nulls_last()])
    totals = per_type.groupBy("room").agg(F.sum("_n").alias("complaints"))
    ranked = (totals.join(top.select("room", F.col("complaint_type").alias("top_type")), "room")
              .orderBy(F.col("complaints").desc(), F.col("room").asc()).limit(k))
    return ranked.select("room", F.col("complaints").cast("long"), "top_type",
                         F.row_number().over(Window.orderBy(F.col("complaints").desc(), F.col("room").asc()))
                         .cast("int").alias("rank"))


def intake_errors():
    return error_list(
        ("guest_name", ~has_text("guest_name")),
        ("email", ~has_text("email")),
        ("room_number", ~has_text("room_number")),
        ("description", ~has_text("description")),
        ("complaint_type", ~has_text("complaint_type")))


def intake(forms: DataFrame) -> DataFrame:
    """Checked forms: ``accepted``, ``errors``, defaulted ``priority`` and ``status``."""
    df = forms.withColumn("errors", intake_errors())
    accepted = F.size("errors") == 0
    return df.withColumn("accepted", accepted).withColumn(
        "priority", F.coalesce(F.col("priority"), F.lit("medium"))).withColumn(
        "status", F.when(accepted, F.lit("open")))


def managers_of(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.col("role") == "manager").select(F.col("user_id").alias("manager_user_id"))


def complaint_filed_notices(accepted: DataFrame, profiles: DataFrame) -> DataFrame:
    """One ``complaint_filed`` notification per accepted complaint and manager."""
    pairs = fan_out(accepted.select("id", "guest_name", "room_number", "created_at"), managers_of(profiles))
    message = F.concat(F.lit(notify.COMPLAINT_FILED_PREFIX), F.col("guest_name"), F.lit(" in room "),
                       F.col("room_number"))
    return notify.notification_rows(pairs, "complaint_filed", F.col("id"), F.col("manager_user_id"),
                                    F.lit("complaint_filed"), message, F.col("created_at"),
                                    complaint_id=F.col("id"))


def acknowledgements(complaints: DataFrame, acks: DataFrame) -> DataFrame:
    """Open complaints acknowledged at least once: earliest acknowledgement and its manager."""
    first = acks.groupBy(F.col("target_id").alias("complaint_id")).agg(
        F.min_by(F.struct("ts", "actor_id"), F.struct("ts", "seq")).alias("_first"))
    open_ = complaints.where(F.col("status") == "open").select("id", "user_id")
    return first.join(open_, F.col("complaint_id") == F.col("id"), "inner").select(
        "complaint_id", F.col("_first.ts").alias("acknowledged_at"), F.col("_first.actor_id").alias(
            "acknowledged_by"), F.col("user_id").alias("notify_user_id"))


def apply_acknowledgements(complaints: DataFrame, acked: DataFrame) -> DataFrame:
    """Complaints snapshot with acknowledged rows set to ``acknowledged``."""
    j = complaints.join(acked.select(F.col("complaint_id").alias("_c"), "acknowledged_at"),
                        F.col("id") == F.col("_c"), "left")
    hit = F.col("_c").isNotNull()
    return j.select(*[F.when(hit, F.lit("acknowledged")).otherwise(F.col("status")).alias("status")
                      if c == "status" else
                      F.when(hit, F.col("acknowledged_at")).otherwise(F.col("updated_at")).alias("updated_at")
                      if c == "updated_at" else F.col(c) for c in complaints.columns])


def acknowledgement_notices(acked: DataFrame) -> DataFrame:
    with_user = acked.where(F.col("notify_user_id").isNotNull())
    return notify.notification_rows(with_user, "complaint_acknowledged", F.col("complaint_id"),
                                    F.col("notify_user_id"), F.lit("complaint_acknowledged"),
                                    F.lit(notify.ACK_MESSAGE), F.col("acknowledged_at"),
                                    complaint_id=F.col("complaint_id"))
