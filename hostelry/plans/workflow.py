"""Jobs over the service workflow: queues, boards, details, notices, replays and snapshots.

Each job reads the tables of one folder (``root``) and returns a DataFrame.
Jobs that maintain tables also write new snapshots (and quarantines or
notifications) into a fresh run folder below the shared folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import instant, utc_date
from ..operators import changes as ch
from ..operators import complaints as cp
from ..operators import inbox
from ..operators import notify
from ..operators import snapshots
from ..operators import tasks as tk
from ..operators import workflow as wf
from ..sources.feeds import actions_of
from ..sources.sinks import RunOutput
from ..sources.tables import Tables, read_table

# ---------------------------------------------------------------- listings


def assignee_directory(spark: SparkSession, root: str) -> DataFrame:
    """Internal and external service profiles with their assignee label."""
    return tk.assignee_directory(Tables(spark, root).user_profiles)


def open_complaints(spark: SparkSession, root: str) -> DataFrame:
    """The open complaint queue, newest first."""
    return cp.open_complaints(Tables(spark, root).complaints)


def task_search(spark: SparkSession, root: str, query: str = "FAUCET", status: str = "all") -> DataFrame:
    """Tasks whose title, description or id contains ``query`` (literal, any case)."""
    return tk.search_tasks(Tables(spark, root).tasks, query, status)


def provider_todo_board(spark: SparkSession, root: str, as_of: str = "2026-03-01T00:00:00Z",
                        status: str = "all") -> DataFrame:
    """Each provider's todos newest first with the overdue flag at ``as_of``."""
    return tk.provider_todos(Tables(spark, root).todo_list, instant(as_of), status)


def task_details(spark: SparkSession, root: str) -> DataFrame:
    """Detail row per task and todo."""
    t = Tables(spark, root)
    return tk.task_details(t.tasks, t.user_profiles, t.task_responses, t.task_proposals, t.task_messages,
                           t.todo_list)


def unresponded_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Assigned tasks still waiting for a response from their assignee."""
    t = Tables(spark, root)
    return tk.unresponded_tasks(t.tasks, t.task_responses)


def active_proposals(spark: SparkSession, root: str) -> DataFrame:
    """Open quotes per provider with the task title."""
    t = Tables(spark, root)
    return tk.active_proposals(t.task_proposals, t.tasks)


def proposal_review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Managers' queue of pending quotes."""
    t = Tables(spark, root)
    return tk.review_queue(t.task_proposals, t.tasks)


def latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Newest response per task and provider."""
    return tk.latest_responses(Tables(spark, root).task_responses)


def chat_history(spark: SparkSession, root: str) -> DataFrame:
    """Each task's chat in order with position and sender label."""
    return tk.chat_history(Tables(spark, root).task_messages)


def recent_activity(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each creator's ``k`` most recent tasks."""
    return tk.recent_tasks(Tables(spark, root).tasks, k)


def task_stats(spark: SparkSession, root: str, as_of: str = "2026-06-15T12:00:00Z") -> DataFrame:
    """Dashboard counters at ``as_of``."""
    t = Tables(spark, root)
    return tk.task_stats(t.tasks, t.task_messages, instant(as_of))


def negotiation_threads(spark: SparkSession, root: str, view: str | None = "negotiation_threads") -> DataFrame:
    """One thread per quote with its task's unread count and last message time; also
    registered as a temporary view for SQL users."""
    t = Tables(spark, root)
    df = tk.negotiation_threads(t.task_proposals, t.task_messages)
    if view:
        df.createOrReplaceTempView(view)
    return df


def todo_detail_columns(spark: SparkSession, root: str) -> DataFrame:
    """Typed todo details and attachment summary."""
    return tk.todo_detail_columns(Tables(spark, root).todo_list)


def progress_rates(spark: SparkSession, root: str) -> DataFrame:
    """Done, total and rounded percentage of todos per provider."""
    return tk.progress_rates(Tables(spark, root).todo_list, "provider_id", F.col("status") == "completed")


def message_admission(spark: SparkSession, root: str) -> DataFrame:
    """Which chat messages the task chat would accept."""
    t = Tables(spark, root)
    return tk.message_admission(t.task_messages, t.tasks)


# ---------------------------------------------------------------- notifications


def notification_feed(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` newest notifications."""
    return inbox.notification_feed(Tables(spark, root).notifications, k)


def unread_badges(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Unread badge among each user's ``k`` newest notifications."""
    return inbox.unread_badges(Tables(spark, root).notifications, k)


def notification_read_marking(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Mark notifications read from read actions and write the updated snapshot."""
    t = Tables(spark, root)
    reads = t.app_actions.where(F.col("kind") == "notification_read")
    marked = inbox.mark_read(t.notifications, reads)
    written = RunOutput(spark, "notification_read_marking", output).write(marked, "notifications")
    return written.select("id", "is_read", "marked_by_action")


def task_creation_notices(spark: SparkSession, root: str) -> DataFrame:
    """Notifications fired by creating each task."""
    t = Tables(spark, root)
    return wf.task_creation_notices(t.tasks, t.user_profiles).drop("created_at")


def task_response_processing(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Manager notices per response, todos and notices per accept; todos and notifications are written."""
    t = Tables(spark, root)
    valid = wf.processed_responses(t.task_responses, t.tasks, t.user_profiles)
    run = RunOutput(spark, "task_response_processing", output)
    run.write(wf.todos_from_acceptance(valid), "todo_list")
    notices = wf.response_notices(valid)
    shaped = notify.notification_rows(notices, "task_response", F.concat_ws("|", "response_id", "type"),
                                      F.col("user_id"), F.col("type"), F.col("message"), F.col("created_at"),
                                      task_id=F.col("task_id"))
    run.write(shaped, "notifications")
    return notices.select("response_id", "user_id", "task_id", "type", "message")


def complaint_intake(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Validate complaint forms, write accepted and quarantined rows and manager notices."""
    forms = read_table(spark, root, "complaints")
    checked = cp.intake(forms)
    run = RunOutput(spark, "complaint_intake", output)
    written = run.write(checked, "forms", partition_by=["accepted"])
    written = written.withColumn("accepted", F.col("accepted").cast("boolean"))
    profiles = read_table(spark, root, "user_profiles")
    managers = cp.managers_of(profiles).count()
    accepted = written.where("accepted")
    run.write(cp.complaint_filed_notices(accepted, profiles), "notifications")
    return written.select("id", "accepted", "errors", "priority", "status",
                          F.when(F.col("accepted"), F.lit(managers)).otherwise(F.lit(0)).cast("long").alias(
                              "managers"))


def complaint_acknowledgement(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Apply acknowledgements, write the complaints snapshot and the complainants' notices."""
    t = Tables(spark, root)
    acks = actions_of(t.app_actions, "complaint_ack")
    run = RunOutput(spark, "complaint_acknowledgement", output)
    acked = run.write(cp.acknowledgements(t.complaints, acks), "acknowledgements")
    run.write(cp.apply_acknowledgements(t.complaints, acked), "complaints")
    run.write(cp.acknowledgement_notices(acked), "notifications")
    return acked


def complaint_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Double-submitted complaint forms pointing at their original."""
    return cp.complaint_duplicates(Tables(spark, root).complaints)


def room_issue_hotspots(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Rooms with the most complaints and their top complaint type."""
    return cp.room_hotspots(Tables(spark, root).complaints, k)


def proposal_negotiation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Replay quote actions; write the applied actions, the replayed proposals and one
    notice per effective status change."""
    t = Tables(spark, root)
    run = RunOutput(spark, "proposal_negotiation", output)
    applied = run.write(wf.applied_proposal_actions(t.task_proposals, t.app_actions), "applied_actions")
    replayed = run.write(wf.replay_proposals(t.task_proposals, applied=applied), "task_proposals")
    run.write(wf.replay_status_notices(applied, t.task_proposals, t.user_profiles), "notifications")
    return replayed.select(F.col("id").alias("proposal_id"), "status", "quoted_price", "proposed_timeline",
                           "proposal_notes", "applied")


def negotiation_finalization(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Finalized negotiations per task; writes the status rows and the providers' todos."""
    t = Tables(spark, root)
    run = RunOutput(spark, "negotiation_finalization", output)
    final = run.write(wf.finalizations(t.row_changes, t.tasks), "task_negotiation_status")
    run.write(wf.negotiated_todos(final, t.tasks), "todo_list")
    return final


def todo_status_rollup(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Apply todo status events and write the updated todo list."""
    t = Tables(spark, root)
    updated = RunOutput(spark, "todo_status_rollup", output).write(wf.apply_todo_status(t.todo_list, t.app_actions),
                                                                   "todo_list")
    return updated.select(F.col("id").alias("todo_id"), "status", "completed_at", "events")


def profile_provisioning(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Profiles for signed-up accounts; writes the upserted profiles snapshot."""
    t = Tables(spark, root)
    run = RunOutput(spark, "profile_provisioning", output)
    prov = run.write(wf.provisioned_profiles(t.app_actions, t.user_profiles), "signups")
    run.write(wf.upsert_profiles(t.user_profiles, prov), "user_profiles")
    return prov.drop("ts")


def patch_rows(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Apply profile edits as patches and write the patched profiles."""
    t = Tables(spark, root)
    patched = RunOutput(spark, "patch_rows", output).write(
        wf.patch_profiles(t.user_profiles, wf.profile_edits(t.app_actions)), "user_profiles")
    return patched.select("id", "first_name", "last_name", "phone", "location", "room_number", "updated_at")


def profile_edit_coalescing(spark: SparkSession, root: str, gap_ms: int = 500) -> DataFrame:
    """Profile edits that survive the debounce."""
    return wf.coalesce_edits(wf.profile_edits(Tables(spark, root).app_actions), gap_ms)


def cascade_delete(spark: SparkSession, root: str, before: str = "2025-04-01T00:00:00Z",
                   output: str | None = None) -> DataFrame:
    """Purge old completed tasks and their dependants; writes all six new snapshots."""
    t = Tables(spark, root)
    tables = {name: t.get(name) for name in ("tasks", *wf.CHILD_TABLES)}
    run = RunOutput(spark, "cascade_delete", output)
    kept = run.write_many(wf.purge_tasks(tables, instant(before)))
    return wf.purge_counts(tables, kept)


# ---------------------------------------------------------------- change feed (batch)


def typed_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed task rows decoded from the change feed."""
    return ch.typed_task_rows(read_table(spark, root, "row_changes"))


def negotiation_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """First-to-last quoted price movement per proposal."""
    return ch.price_drift(read_table(spark, root, "row_changes"))


def task_history(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Which status and assignee every task had from when to when; writes the history table."""
    return RunOutput(spark, "task_history", output).write(ch.task_history(Tables(spark, root).row_changes), "task_history")


def snapshot_upsert(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Merge the feed's latest proposal rows into the proposals snapshot (written anew)."""
    t = Tables(spark, root)
    merged = RunOutput(spark, "snapshot_upsert", output).write(ch.upsert_proposals(t.task_proposals, t.row_changes),
                                                               "task_proposals")
    return merged.select("id", "origin", "task_id", "status", "quoted_price", "proposed_timeline", "proposal_notes")


def idempotent_load(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Append the feed's new notification inserts to the notifications table."""
    t = Tables(spark, root)
    run = RunOutput(spark, "idempotent_load", output)
    inserted = run.write(ch.load_notification_inserts(t.notifications, t.row_changes), "inserted")
    table = t.notifications.unionByName(
        inserted.select("id", "user_id", F.lit(None).cast("string").alias("complaint_id"),
                        F.lit(None).cast("string").alias("task_id"), "type",
                        F.lit("").alias("message"), "is_read", "created_at"))
    run.write(table, "notifications")
    return inserted


def assignment_change_notices(spark: SparkSession, root: str) -> DataFrame:
    """Assignment notices from task inserts and updates in the feed."""
    t = Tables(spark, root)
    return ch.assignment_notices(t.row_changes, t.user_profiles).drop("ts")


def proposal_status_notices(spark: SparkSession, root: str) -> DataFrame:
    """Provider notices for proposal status changes in the feed."""
    t = Tables(spark, root)
    return ch.proposal_status_notices(t.row_changes, t.user_profiles).drop("ts")


def notification_outbox(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Bag union of every notification the workflow rules produce, with stable ids."""
    t = Tables(spark, root)
    profiles = t.user_profiles
    parts = []
    accepted = cp.intake(t.complaints).where("accepted")
    parts.append(cp.complaint_filed_notices(accepted, profiles))
    acked = cp.acknowledgements(t.complaints, actions_of(t.app_actions, "complaint_ack"))
    parts.append(cp.acknowledgement_notices(acked))
    created = wf.task_creation_notices(t.tasks, profiles)
    parts.append(notify.notification_rows(created, "task_created", F.concat_ws("|", "task_id", "type", "rule"),
                                          F.col("user_id"), F.col("type"), F.col("message"), F.col("created_at"),
                                          task_id=F.col("task_id")))
    # a new task's assignee is already told by the creation rules, so only later changes count here
    assigned = ch.assignment_notices(t.row_changes.where(F.col("op") == "UPDATE"), profiles)
    parts.append(notify.notification_rows(assigned, "task_assigned_change", F.col("seq"), F.col("user_id"),
                                          F.col("type"), F.col("message"), F.col("ts"), task_id=F.col("task_id")))
    responses = wf.response_notices(wf.processed_responses(t.task_responses, t.tasks, profiles))
    parts.append(notify.notification_rows(responses, "task_response", F.concat_ws("|", "response_id", "type"),
                                          F.col("user_id"), F.col("type"), F.col("message"), F.col("created_at"),
                                          task_id=F.col("task_id")))
    proposals = ch.proposal_status_notices(t.row_changes, profiles)
    parts.append(notify.notification_rows(proposals, "proposal_status", F.col("seq"), F.col("user_id"),
                                          F.col("type"), F.col("message"), F.col("ts"), task_id=F.col("task_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def live_task_board(spark: SparkSession, root: str) -> DataFrame:
    """Live tasks by status from the feed (batch form of the streaming board)."""
    return ch.live_task_board(read_table(spark, root, "row_changes"))


def unread_counters(spark: SparkSession, root: str) -> DataFrame:
    """Per-user unread counters from the notification feed (batch form of the stream)."""
    return ch.unread_counters(read_table(spark, root, "row_changes"))



def registration_validation(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up form checks per sign-up action."""
    return wf.validate_registrations(Tables(spark, root).app_actions)


def report_export(spark: SparkSession, root: str, output: str | None = None, fmt: str = "parquet",
                  max_rows_per_file: int = 5_000_000) -> DataFrame:
    """Export notifications partitioned by UTC creation date and verify the folder reads back.

    Rows are clustered by date before the write, so that a date gets few files; dates too
    large for one task are split over several.  Returns one row per written
    partition with its row count; the export is checked by reading the folder back.
    """
    notes = Tables(spark, root).notifications.withColumn("created_date", utc_date("created_at"))
    clustered = notes.hint("rebalance", "created_date")
    path = RunOutput(spark, "report_export", output).table_path("notifications")
    (clustered.write.mode("errorifexists").format(fmt).option("maxRecordsPerFile", str(max_rows_per_file))
     .partitionBy("created_date").save(path))
    counts = notes.groupBy("created_date").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    written = spark.read.format(fmt).load(path).count()
    expected = counts.agg(F.sum("rows")).first()[0] or 0
    if written != expected:
        raise RuntimeError(f"export read back {written} rows for {expected} input rows")
    return counts


FED_TABLES = ("tasks", "task_responses", "task_proposals", "todo_list", "task_messages", "notifications")


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the change feed and the workflow tables disagree on: lost, not deleted, or with other values."""
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [ch.feed_findings(t.row_changes, t.get(name), name) for name in FED_TABLES])


def insert_with_defaults(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The write log's inserts as full rows, written to one table each; returned with the columns that have defaults."""
    t = Tables(spark, root)
    tables = RunOutput(spark, "insert_with_defaults", output).write_many(
        {name: snapshots.logged_inserts(t.write_log, name) for name in snapshots.DEFAULTS})
    shown = ("status", "priority", "role", "is_read", "created_at", "updated_at")
    found = [rows.select("write_id", F.lit(name).alias("table_name"), *[c for c in shown if c in rows.columns]) for name, rows in tables.items()]
    inserts = t.write_log.select(F.col("id").alias("write_id"), "row_id")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found).join(inserts, "write_id").select(
        "write_id", "table_name", "row_id", *shown)
