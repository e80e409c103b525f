"""Task-side listings and lookups: directory, search, details, queues, boards and counters.

Child tables (responses, proposals, messages, todos) are aggregated once per
task before any join, so each join meets at most one row per task; the
joins then chain on the task id and reuse one hash partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rank import latest_by, positions, top_k
from ..functions.text import concat_empty_nulls, concat_null_text, has_text
from ..functions.time import utc_date, utc_midnight

SERVICE_CATEGORIES = ("internal", "external")


def assignee_directory(profiles: DataFrame) -> DataFrame:
    """Internal and external service profiles with their pick-list label
    ``first last - service_type`` (NULL parts written as ``null``)."""
    return profiles.where(F.col("service_category").isin(*SERVICE_CATEGORIES)).select(
        F.col("id").alias("profile_id"), "user_id", F.col("service_category").alias("category"),
        concat_null_text("first_name", F.lit(" "), "last_name", F.lit(" - "), "service_type").alias("label"))


def resolve_assignees(drafts: DataFrame, profiles: DataFrame, text_col: str = "assignee_text",
                      category_col: str = "assigned_category") -> DataFrame:
    """Resolve typed assignee text to a profile id: the lowest id in the chosen category whose
    directory label or email equals the text.  The two match keys are exploded into one
    equi-join key, so no OR join condition is needed."""
    directory = assignee_directory(profiles).join(profiles.select(F.col("id").alias("profile_id"), "email"),
                                                  "profile_id")
    keys = (directory.select("profile_id", F.col("category").alias("_category"),
                             F.explode(F.array("label", "email")).alias("_key"))
            .where(F.col("_key").isNotNull())
            .groupBy("_category", "_key").agg(F.min("profile_id").alias("resolved_id")))
    return drafts.join(keys, (drafts[text_col] == keys["_key"]) & (drafts[category_col] == keys["_category"]),
                       "left").drop("_key", "_category")


def status_label(status: str | Column) -> Column:
    """``in_review`` -> ``In Review``."""
    s = F.col(status) if isinstance(status, str) else status
    return F.initcap(F.regexp_replace(s, "_", " "))


def search_tasks(tasks: DataFrame, query: str, status: str = "all") -> DataFrame:
    """Literal, case-insensitive substring search over title, description and id."""
    df = tasks
    q = query.lower()
    if q:
        hit = F.lit(False)
        for c in ("title", "description", "id"):
            hit = hit | F.coalesce(F.lower(F.col(c)).contains(F.lit(q)), F.lit(False))
        df = df.where(hit)
    if status != "all":
        df = df.where(F.col("status") == F.lit(status))
    return df.select("id", status_label("status").alias("status_label"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """Newest response of each provider to each task (ties: greatest id; NULL time last)."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    return latest_by(responses, ["task_id", "provider_id"], order).select(
        "task_id", "provider_id", F.col("id").alias("response_id"), "action", "created_at")


def unresponded_tasks(tasks: DataFrame, responses: DataFrame) -> DataFrame:
    """Assigned tasks with no response from their current assignee."""
    assigned = tasks.where(F.col("assigned_to").isNotNull()).select("id", "assigned_to")
    answered = responses.select(F.col("task_id").alias("_t"), F.col("provider_id").alias("_p"))
    return assigned.join(answered, (F.col("id") == F.col("_t")) & (F.col("assigned_to") == F.col("_p")),
                         "left_anti").select(F.col("id").alias("task_id"), "assigned_to")


def _titles(tasks: DataFrame) -> DataFrame:
    return tasks.select(F.col("id").alias("_task"), F.col("title").alias("_title"),
                        F.col("assignee_name").alias("_assignee_name"))


def _or_default(c: str, default: str) -> Column:
    return F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(default))


def active_proposals(proposals: DataFrame, tasks: DataFrame) -> DataFrame:
    """Open quotes (pending or countered) with the task title."""
    open_ = proposals.where(F.col("status").isin("pending", "counter_proposed"))
    return open_.join(_titles(tasks), F.col("task_id") == F.col("_task"), "left").select(
        F.col("id").alias("proposal_id"), "provider_id", "status", _or_default("_title", "Unknown Task").alias(
            "task_title"))


def review_queue(proposals: DataFrame, tasks: DataFrame) -> DataFrame:
    """Pending quotes with queue size, task title and the task's recorded assignee name."""
    pending = proposals.where(F.col("status") == "pending")
    size = pending.agg(F.count(F.lit(1)).alias("queue_size"))  # one row
    rows = pending.join(_titles(tasks), F.col("task_id") == F.col("_task"), "left")
    return rows.crossJoin(F.broadcast(size)).select(
        F.col("id").alias("proposal_id"), "queue_size", _or_default("_title", "Unknown Task").alias("task_title"),
        _or_default("_assignee_name", "Unknown Provider").alias("provider_name"))


def task_details(tasks: DataFrame, profiles: DataFrame, responses: DataFrame, proposals: DataFrame,
                 messages: DataFrame, todos: DataFrame) -> DataFrame:
    """One detail row per task and todo: assignee account, manager name, latest response and
    proposal, pending flag and message count."""
    assignee = profiles.select(F.col("id").alias("_pid"), F.col("user_id").alias("assignee_user_id"))
    managers = (profiles.groupBy(F.col("user_id").alias("_uid"))
                .agg(F.min_by(concat_empty_nulls("first_name", F.lit(" "), "last_name"), F.col("id"))
                     .alias("manager_name")))
    resp = responses.groupBy(F.col("task_id").alias("_rt")).agg(
        F.max_by("action", F.struct("created_at", "id")).alias("latest_response_action"))
    prop = proposals.groupBy(F.col("task_id").alias("_pt")).agg(
        F.max_by("status", F.struct("created_at", "id")).alias("latest_proposal_status"),
        F.bool_or(F.col("status") == "pending").alias("_pending"))
    msgs = messages.groupBy(F.col("task_id").alias("_mt")).agg(F.count(F.lit(1)).alias("_messages"))
    todo = todos.select(F.col("task_id").alias("_tt"), F.col("id").alias("todo_id"),
                        F.col("status").alias("todo_status"))
    base = (tasks.select("id", "assigned_to", "created_by")
            .join(assignee, F.col("assigned_to") == F.col("_pid"), "left")
            .join(managers, F.col("created_by") == F.col("_uid"), "left"))
    df = (base.join(resp, F.col("id") == F.col("_rt"), "left")
          .join(prop, F.col("id") == F.col("_pt"), "left")
          .join(msgs, F.col("id") == F.col("_mt"), "left")
          .join(todo, F.col("id") == F.col("_tt"), "left"))
    return df.select(
        F.col("id").alias("task_id"), "todo_id", "todo_status", "assignee_user_id", "manager_name",
        "latest_response_action", "latest_proposal_status",
        F.coalesce(F.col("_pending"), F.lit(False)).alias("has_pending_proposal"),
        F.coalesce(F.col("_messages"), F.lit(0)).cast("long").alias("message_count"))


def recent_tasks(tasks: DataFrame, k: int = 5) -> DataFrame:
    """Each creator's ``k`` most recently created tasks."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    return top_k(tasks.select("created_by", "id", "created_at"), ["created_by"], order, k).select(
        "created_by", F.col("id").alias("task_id"), "position")


def task_stats(tasks: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Dashboard counters (one row)."""
    done = F.col("status").eqNullSafe(F.lit("completed"))
    counts = tasks.agg(
        F.count_if(~done).alias("open_tasks"),
        F.count_if(F.col("priority") == "urgent").alias("urgent_tasks"),
        F.count_if(done & (utc_date("created_at") == F.lit(as_of.date()))).alias("completed_today"))
    unfinished = tasks.where(~done).select(F.col("id").alias("_t"))
    per_task = messages.groupBy("task_id").agg(F.count(F.lit(1)).alias("_n"))
    chat = (per_task.join(unfinished, F.col("task_id") == F.col("_t"), "left_semi")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("awaiting_chat")))
    return counts.crossJoin(chat).select(*[F.col(c).cast("long").alias(c) for c in
                                           ("open_tasks", "urgent_tasks", "completed_today", "awaiting_chat")])


def provider_todos(todos: DataFrame, as_of: dt.datetime, status: str = "all") -> DataFrame:
    """Each provider's todos, newest first, with the overdue flag at ``as_of``."""
    df = todos if status == "all" else todos.where(F.col("status") == F.lit(status))
    overdue = (~F.col("status").eqNullSafe(F.lit("completed")) & F.col("due_date").isNotNull()
               & (utc_midnight("due_date") < F.lit(as_of)))
    df = df.select("id", "provider_id", "created_at", F.coalesce(overdue, F.lit(False)).alias("overdue"))
    ranked = positions(df, ["provider_id"], [F.col("created_at").desc_nulls_last(), F.col("id").desc()])
    return ranked.select(F.col("id").alias("todo_id"), "provider_id", "position", "overdue")


def todo_detail_columns(todos: DataFrame) -> DataFrame:
    """Typed columns from ``details`` and a summary of the attachment list."""
    d = F.col("details")
    return todos.select(
        F.col("id").alias("todo_id"), d.category.alias("category"), d.estimated_time.alias("estimated_time"),
        d.payment_terms.alias("payment_terms"), d.budget.alias("budget"), d.timeline.alias("timeline"),
        d.negotiation_notes.alias("negotiation_notes"),
        F.coalesce(F.size("attachments"), F.lit(0)).cast("int").alias("attachment_count"),
        F.coalesce(F.aggregate("attachments", F.lit(0).cast("long"),
                               lambda acc, a: acc + F.coalesce(a.size, F.lit(0).cast("long"))),
                   F.lit(0).cast("long")).alias("attachment_bytes"))


def progress_rates(df: DataFrame, by: str, done: Column) -> DataFrame:
    """Done, total and rounded completion percentage per group."""
    agg = df.groupBy(by).agg(F.count_if(done).alias("done"), F.count(F.lit(1)).alias("total"))
    pct = F.floor(F.lit(100.0) * F.col("done") / F.col("total") + F.lit(0.5)).cast("int")
    return agg.select(by, F.col("done").cast("long"), F.col("total").cast("long"), pct.alias("pct"))


def negotiation_threads(proposals: DataFrame, messages: DataFrame) -> DataFrame:
    """One thread per quote with its task's unread count and last message time."""
    per_task = messages.groupBy(F.col("task_id").alias("_t")).agg(
        F.count_if(F.col("is_read") == F.lit(False)).alias("_unread"),
        F.max("created_at").alias("last_message_at"))
    return proposals.join(per_task, F.col("task_id") == F.col("_t"), "left").select(
        F.col("id").alias("proposal_id"), "task_id", "status", "quoted_price",
        F.coalesce(F.col("_unread"), F.lit(0)).cast("long").alias("unread"), "last_message_at")


def chat_history(messages: DataFrame) -> DataFrame:
    """Each task's chat, oldest first, with position and sender label."""
    df = messages.select("id", "task_id", "created_at",
                         F.when(F.col("sender_role").eqNullSafe(F.lit("manager")), F.lit("Manager"))
                         .otherwise(F.lit("Service Provider")).alias("sender_label"))
    ranked = positions(df, ["task_id"], [F.col("created_at").asc_nulls_last(), F.col("id").asc()])
    return ranked.select("id", "task_id", "position", "sender_label")


def message_admission(messages: DataFrame, tasks: DataFrame, mode: str = "task") -> DataFrame:
    """Chat admission.  Task chat: non-blank text on a task still in ``todo``.  Negotiation
    chat: text or at least one attachment, with no status gate."""
    if mode == "negotiation":
        has_files = F.coalesce(F.size("attachments"), F.lit(0)) > 0
        reason = F.when(~has_text("message_text") & ~has_files, F.lit("empty"))
        return messages.select("id", reason.alias("reason")).select(
            "id", F.col("reason").isNull().alias("admitted"), "reason")
    status = tasks.select(F.col("id").alias("_t"), F.col("status").alias("_status"))
    df = messages.select("id", "task_id", "message_text").join(status, F.col("task_id") == F.col("_t"), "left")
    reason = (F.when(~has_text("message_text"), F.lit("blank"))
              .when(~F.coalesce(F.col("_status") == "todo", F.lit(False)), F.lit("task_status")))
    return df.select("id", reason.alias("reason")).select("id", F.col("reason").isNull().alias("admitted"),
                                                           "reason")
