"""Workflow rules as set-based transforms: task creation and response notices,
todos from acceptances and negotiations, proposal replay, todo status events,
profile provisioning and patches, cascading deletes and sign-up checks."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fanout import fan_out
from ..functions.rank import latest_by, positions, with_neighbor
from ..functions.text import concat_empty_nulls, has_text
from ..sources.feeds import actions_of, as_money, changes_of
from . import notify
from .snapshots import delete_cascade, update_rows

# ---------------------------------------------------------------- notices on task creation


def task_creation_notices(tasks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Both assignment triggers for an assigned task, plus ``task_created`` to every other manager."""
    t = tasks.select(F.col("id").alias("task_id"), "title", "assigned_to", "created_by", "created_at")
    assignee = profiles.select(F.col("id").alias("_pid"), F.col("user_id").alias("user_id"))
    assigned = t.join(assignee, F.col("assigned_to") == F.col("_pid"), "inner")
    on_create = assigned.select("task_id", "user_id", F.lit("task_assigned").alias("type"), F.lit("created").alias(
        "rule"), F.concat(F.lit(notify.TASK_ASSIGNED_ON_CREATE_PREFIX), F.col("title")).alias("message"),
        "created_at")
    on_assign = assigned.select("task_id", "user_id", F.lit("task_assigned").alias("type"),
                                F.lit("assigned").alias("rule"),
                                F.concat(F.lit(notify.TASK_ASSIGNED_PREFIX), F.col("title")).alias("message"),
                                "created_at")
    managers = profiles.where(F.col("role") == "manager").select(F.col("user_id").alias("_manager"))
    others = fan_out(t, managers, ~F.col("_manager").eqNullSafe(F.col("created_by")))
    created = others.select("task_id", F.col("_manager").alias("user_id"), F.lit("task_created").alias("type"),
                            F.lit("created").alias("rule"),
                            F.concat(F.lit(notify.TASK_CREATED_PREFIX), F.col("title")).alias("message"),
                            "created_at")
    return on_create.unionByName(on_assign).unionByName(created)


# ---------------------------------------------------------------- provider responses

RESPONSE_ACTIONS = tuple(notify.RESPONSE_TYPES)


def processed_responses(responses: DataFrame, tasks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Valid responses with their task and provider facts."""
    t = tasks.select(F.col("id").alias("_task"), F.col("created_by").alias("_creator"), F.col("title").alias(
        "_title"), F.col("description").alias("_description"), F.col("priority").alias("_priority"),
        F.col("due_date").alias("_due_date"), F.col("category").alias("_category"),
        F.col("estimated_time").alias("_estimated_time"), F.col("payment_terms").alias("_payment_terms"),
        F.col("budget").alias("_budget"))
    p = profiles.select(F.col("id").alias("_pid"), F.col("user_id").alias("_provider_user"),
                        F.col("first_name").alias("_first"), F.col("last_name").alias("_last"))
    return (responses.where(F.col("action").isin(*RESPONSE_ACTIONS))
            .join(t, F.col("task_id") == F.col("_task"), "inner")
            .join(p, F.col("provider_id") == F.col("_pid"), "inner"))


def response_notices(valid: DataFrame) -> DataFrame:
    """Manager notice per response and ``todo_created`` per accept."""
    msg = concat_empty_nulls("_first", F.lit(" "), "_last", F.lit(" has "), "action", F.lit("ed your task: "),
                             "_title")
    to_manager = valid.select(F.col("id").alias("response_id"), F.col("_creator").alias("user_id"), "task_id",
                              notify.map_value(F.col("action"), notify.RESPONSE_TYPES).alias("type"),
                              msg.alias("message"), "created_at")
    to_provider = valid.where(F.col("action") == "accept").select(
        F.col("id").alias("response_id"), F.col("_provider_user").alias("user_id"), "task_id",
        F.lit("todo_created").alias("type"), F.lit(notify.TODO_CREATED_MESSAGE).alias("message"), "created_at")
    return to_manager.unionByName(to_provider)


def todos_from_acceptance(valid: DataFrame) -> DataFrame:
    """One pending todo per accept, copying the task's terms."""
    acc = valid.where(F.col("action") == "accept")
    details = F.struct(F.col("_category").alias("category"), F.col("_estimated_time").alias("estimated_time"),
                       F.col("_payment_terms").alias("payment_terms"), F.col("_budget").alias("budget"),
                       F.lit(None).cast("string").alias("timeline"),
                       F.lit(None).cast("string").alias("negotiation_notes"))
    return acc.select(F.sha2(F.concat_ws("|", F.lit("todo_from_accept"), F.col("id")), 256).alias("id"),
                      "task_id", "provider_id", F.lit("pending").alias("status"), F.col("_title").alias("title"),
                      F.col("_description").alias("description"), F.col("_priority").alias("priority"),
                      F.col("_due_date").alias("due_date"), details.alias("details"),
                      F.col("created_at").alias("created_at"))


# ---------------------------------------------------------------- proposal negotiation replay

MANAGER, PROVIDER = "manager", "service_provider"
PROPOSAL_ACTIONS = ("accept", "decline", "counter", "finalize")
ACTION_STATUS = {"accept": "accepted", "decline": "declined", "counter": "counter_proposed",
                 "finalize": "accepted"}


def _given(key: str) -> Column:
    return F.coalesce(F.col("payload").rlike(f'"{key}"\\s*:'), F.lit(False))


def applied_proposal_actions(proposals: DataFrame, actions: DataFrame) -> DataFrame:
    """The proposal actions that take effect, with the status before and after each.

    A manager acts only on ``pending``, a provider on ``pending`` or ``counter_proposed``;
    no action leads back to ``pending``.  So from ``pending`` the first valid action
    applies, from ``counter_proposed`` only provider actions apply, and after the
    first applied action that is not a counter nothing more applies.  Every applied
    action before the last is therefore a counter, which fixes each status before.
    """
    acts = actions_of(actions, "proposal_action").select(
        F.col("target_id").alias("_pid"), "ts", "seq", "payload", F.col("p.role").alias("role"),
        F.col("p.action").alias("action"), as_money("p.price").alias("price"), F.col("p.timeline").alias("timeline"),
        F.col("p.notes").alias("notes"), F.col("p.reason").alias("reason"))
    acts = acts.where(F.col("role").isin(MANAGER, PROVIDER) & F.col("action").isin(*PROPOSAL_ACTIONS))
    start = proposals.select(F.col("id").alias("_pid"), F.col("status").alias("_s0"))
    acts = acts.join(start, "_pid", "inner")
    acts = positions(acts, ["_pid"], [F.col("ts"), F.col("seq")], "_i")
    provider = F.col("role") == PROVIDER
    applicable = (F.when(F.col("_s0") == "pending", (F.col("_i") == 1) | provider)
                  .when(F.col("_s0") == "counter_proposed", provider).otherwise(F.lit(False)))
    acts = acts.withColumn("_ok", applicable)
    bounds = acts.groupBy(F.col("_pid").alias("_b_pid")).agg(
        F.min(F.when(F.col("_ok") & (F.col("action") != "counter"), F.col("_i"))).alias("_stop"),
        F.min(F.when(F.col("_ok"), F.col("_i"))).alias("_first"))
    acts = acts.join(bounds, F.col("_pid") == F.col("_b_pid"), "left")
    applied = acts.where(F.col("_ok") & (F.col("_stop").isNull() | (F.col("_i") <= F.col("_stop"))))
    before = F.when(F.col("_i") == F.col("_first"), F.col("_s0")).otherwise(F.lit("counter_proposed"))
    return applied.select("_pid", "ts", "seq", "payload", "role", "action", "price", "timeline", "notes", "reason",
                          "_i", before.alias("status_before"),
                          notify.map_value(F.col("action"), ACTION_STATUS).alias("status_after"))


def replay_proposals(proposals: DataFrame, actions: DataFrame | None = None,
                     applied: DataFrame | None = None) -> DataFrame:
    """Final status and terms of every proposal after its manager and provider actions;
    field values are the last applied patch of each field."""
    if applied is None:
        applied = applied_proposal_actions(proposals, actions)
    a = F.col("action")
    provider = F.col("role") == PROVIDER
    price_patch = F.when(a == "counter", F.col("price")).when(a == "finalize", F.col("price"))
    price_set = ((a == "counter") & F.col("price").isNotNull()) | ((a == "finalize") & _given("price"))
    notes_patch = F.when(a == "decline", F.col("reason")).otherwise(F.col("notes"))
    notes_set = (((a == "decline") & has_text("reason")) | ((a == "counter") & F.col("notes").isNotNull())
                 | ((a == "finalize") & _given("notes")))
    timeline_patch = F.when(a == "counter", F.concat(F.lit("Counter: "), F.col("notes"))).otherwise(F.col("timeline"))
    timeline_set = (((a == "counter") & provider & F.col("notes").isNotNull())
                    | ((a == "finalize") & _given("timeline")))
    at = F.struct("ts", "seq")
    per = applied.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("applied"), F.max_by("status_after", at).alias("_status"),
        F.max_by(F.struct(price_patch.alias("v")), F.when(price_set, at)).alias("_price"),
        F.max_by(F.struct(notes_patch.alias("v")), F.when(notes_set, at)).alias("_notes"),
        F.max_by(F.struct(timeline_patch.alias("v")), F.when(timeline_set, at)).alias("_timeline"))
    j = proposals.join(per, F.col("id") == F.col("_pid"), "left")
    out = []
    for c in proposals.columns:
        if c == "status":
            out.append(F.coalesce(F.col("_status"), F.col("status")).alias(c))
        elif c == "quoted_price":
            out.append(F.when(F.col("_price").isNotNull(), F.col("_price.v")).otherwise(F.col(c)).alias(c))
        elif c == "proposal_notes":
            out.append(F.when(F.col("_notes").isNotNull(), F.col("_notes.v")).otherwise(F.col(c)).alias(c))
        elif c == "proposed_timeline":
            out.append(F.when(F.col("_timeline").isNotNull(), F.col("_timeline.v")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out, F.coalesce(F.col("applied"), F.lit(0)).cast("long").alias("applied"))


def replay_status_notices(applied: DataFrame, proposals: DataFrame, profiles: DataFrame) -> DataFrame:
    """One provider notice per applied action that changes the proposal's status."""
    changed = applied.where(~F.col("status_after").eqNullSafe(F.col("status_before"))
                            & F.col("status_after").isin(*notify.PROPOSAL_TYPES))
    owners = proposals.select(F.col("id").alias("_prop"), "provider_id", "task_id")
    hits = (changed.join(owners, F.col("_pid") == F.col("_prop"), "inner")
            .join(profiles.select(F.col("id").alias("_p"), F.col("user_id").alias("_u")),
                  F.col("provider_id") == F.col("_p"), "inner"))
    return notify.notification_rows(
        hits, "proposal_replay", F.concat_ws("|", "_pid", F.col("_i").cast("string")), F.col("_u"),
        notify.map_value(F.col("status_after"), notify.PROPOSAL_TYPES),
        F.concat(F.lit(notify.PROPOSAL_STATUS_PREFIX), F.col("status_after")), F.col("ts"), task_id=F.col("task_id"))


# ---------------------------------------------------------------- negotiation finalization


def finalizations(changes: DataFrame, tasks: DataFrame) -> DataFrame:
    """Latest accepting proposal update per task, with the provider's todo fields."""
    ups = changes_of(changes, "task_proposals", ["UPDATE"]).where(F.col("new.status") == "accepted")
    ups = ups.select(F.col("new.task_id").alias("task_id"), F.col("row_id").alias("proposal_id"), "ts", "seq",
                     as_money("new.quoted_price").alias("final_price"),
                     F.col("new.proposed_timeline").alias("final_timeline"),
                     F.col("new.proposal_notes").alias("final_notes"), F.col("new.provider_id").alias("provider_id"))
    latest = latest_by(ups.where(F.col("task_id").isNotNull()), ["task_id"], [F.col("ts").desc(), F.col("seq").desc()])
    t = tasks.select(F.col("id").alias("_t"), F.col("estimated_time").alias("_est"))
    j = latest.join(t, F.col("task_id") == F.col("_t"), "left")
    hours = F.nullif(F.regexp_extract(F.col("_est"), r"^\s*(\d+)", 1), F.lit("")).try_cast("decimal(5,2)")
    return j.select("task_id", "proposal_id", F.lit("finalized").alias("status"), "final_price", "final_timeline",
                    "final_notes", F.col("ts").alias("finalized_at"), "provider_id", hours.alias("estimated_hours"))


def negotiated_todos(final: DataFrame, tasks: DataFrame) -> DataFrame:
    t = tasks.select(F.col("id").alias("_t"), "title", "description", "priority", "due_date", "category",
                     "estimated_time", "payment_terms")
    j = final.join(t, F.col("task_id") == F.col("_t"), "left")
    details = F.struct("category", "estimated_time", "payment_terms", F.col("final_price").alias("budget"),
                       F.col("final_timeline").alias("timeline"), F.col("final_notes").alias("negotiation_notes"))
    return j.select(F.sha2(F.concat_ws("|", F.lit("todo_from_negotiation"), F.col("task_id"),
                                       F.col("proposal_id")), 256).alias("id"),
                    "task_id", "provider_id", F.lit("pending").alias("status"), "title", "description",
                    F.coalesce(F.col("priority"), F.lit("medium")).alias("priority"), "due_date", "estimated_hours",
                    details.alias("details"), F.col("finalized_at").alias("created_at"))


# ---------------------------------------------------------------- todo status events

TODO_STATUSES = ("pending", "in_progress", "completed")


def apply_todo_status(todos: DataFrame, actions: DataFrame) -> DataFrame:
    ev = actions_of(actions, "todo_status").where(F.col("p.status").isin(*TODO_STATUSES))
    at = F.struct("ts", "seq")
    per = ev.groupBy(F.col("target_id").alias("_t")).agg(
        F.max_by("p.status", at).alias("_status"),
        F.max(F.when(F.col("p.status") == "completed", F.col("ts"))).alias("_done"),
        F.count(F.lit(1)).alias("_n"))
    j = todos.join(per, F.col("id") == F.col("_t"), "left")
    cols = []
    for c in todos.columns:
        if c == "status":
            cols.append(F.coalesce("_status", "status").alias(c))
        elif c == "completed_at":
            cols.append(F.coalesce("_done", "completed_at").alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols, F.coalesce("_n", F.lit(0)).cast("long").alias("events"))


# ---------------------------------------------------------------- profiles

ROLES = ("guest", "manager", "service_provider")
FIELD_COLUMNS = {"firstName": "first_name", "lastName": "last_name"}
PATCHABLE = ("first_name", "last_name", "phone", "location", "room_number")


def edit_column(field: Column) -> Column:
    out = field
    for k, v in FIELD_COLUMNS.items():
        out = F.when(field == k, F.lit(v)).otherwise(out)
    return out


def provisioned_profiles(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    signups = actions_of(actions, "signup").where(F.col("actor_id").isNotNull())
    latest = latest_by(signups, ["actor_id"], [F.col("ts").desc(), F.col("seq").desc()])
    existing = profiles.select(F.col("user_id").alias("_u")).distinct()
    j = latest.join(existing, F.col("actor_id") == F.col("_u"), "left")
    role = F.when(F.col("p.role").isin(*ROLES), F.col("p.role")).otherwise(F.lit("guest"))
    provider = role == "service_provider"
    return j.select(F.col("actor_id").alias("user_id"), F.col("_u").isNotNull().alias("had_profile"),
                    role.alias("role"),
                    *[F.coalesce(F.col(f"p.{c}"), F.lit("")).alias(c) for c in
                      ("first_name", "last_name", "email", "phone")],
                    F.when(provider, F.col("p.service_type")).alias("service_type"),
                    F.when(provider, F.col("p.service_category")).alias("service_category"), "ts")


def upsert_profiles(profiles: DataFrame, provisioned: DataFrame) -> DataFrame:
    """Profiles snapshot with sign-ups written over existing rows (keeping their id) and new
    rows for new accounts (id derived from the account id)."""
    p = provisioned.select(*[F.col(c).alias(f"_{c}") for c in provisioned.columns])
    j = profiles.join(p, F.col("user_id") == F.col("_user_id"), "full")
    hit = F.col("_user_id").isNotNull()
    cols = []
    for c in profiles.columns:
        if c == "id":
            cols.append(F.coalesce(F.col("id"), F.sha2(F.concat(F.lit("profile|"), F.col("_user_id")), 256)).alias(c))
        elif c == "user_id":
            cols.append(F.coalesce(F.col("user_id"), F.col("_user_id")).alias(c))
        elif c in ("role", "first_name", "last_name", "email", "phone", "service_type", "service_category"):
            cols.append(F.when(hit, F.col(f"_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, F.col("_ts")).otherwise(F.col(c)).alias(c))
        elif c == "created_at":
            cols.append(F.coalesce(F.col(c), F.col("_ts")).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def profile_edits(actions: DataFrame) -> DataFrame:
    e = actions_of(actions, "profile_edit")
    return e.select("action_id", F.col("target_id").alias("profile_id"), F.col("p.field").alias("field"),
                    edit_column(F.col("p.field")).alias("column"), F.col("p.value").alias("value"), "ts", "seq")


def coalesce_edits(edits: DataFrame, gap_ms: int = 500) -> DataFrame:
    """Keep an edit unless the next edit of its (profile, field) follows within ``gap_ms``."""
    paired = with_neighbor(edits, ["profile_id", "field"], [F.col("ts"), F.col("seq")], ["ts"], 1, "next_")
    within = F.coalesce(F.unix_micros("next_ts") - F.unix_micros("ts") <= F.lit(gap_ms * 1000), F.lit(False))
    return paired.where(~within).select("action_id", "profile_id", "column", "value", "ts")


def patch_profiles(profiles: DataFrame, edits: DataFrame) -> DataFrame:
    """Patched profiles: the latest edit per column wins, ``updated_at`` = latest patch time."""
    patches = edits.where(F.col("column").isin(*PATCHABLE)).select(
        F.col("profile_id").alias("key"), "column", "value", "ts", "seq")
    return update_rows(profiles, patches, "id", only_matched=True)


# ---------------------------------------------------------------- cascading delete

CHILD_TABLES = ("notifications", "task_responses", "task_proposals", "todo_list", "task_messages")


def purge_tasks(tables: dict[str, DataFrame], before: dt.datetime) -> dict[str, DataFrame]:
    """Remaining rows of tasks and their children after deleting completed tasks created
    before ``before`` and everything that references them (transitively)."""
    tasks = tables["tasks"]
    doomed = tasks.where((F.col("status") == "completed") & (F.col("created_at") < F.lit(before))).select(
        F.col("id").alias("key"))
    return delete_cascade(tables, {"tasks": doomed})


def purge_counts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name in before:
        parts.append(before[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("_b"), F.lit(0).alias("_a")))
        parts.append(after[name].select(F.lit(name).alias("table_name"), F.lit(0).alias("_b"), F.lit(1).alias("_a")))
    agg = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    return agg.select("table_name", (F.col("_b") - F.col("_a")).cast("long").alias("deleted"),
                      F.col("_a").cast("long").alias("remaining"))


# ---------------------------------------------------------------- sign-up form checks

EMAIL_PATTERN = r"\S+@\S+\.\S+"
MIN_PASSWORD_LENGTH = 8


def registration_errors() -> Column:
    """Failed sign-up checks, in form order, over the decoded payload ``p``."""
    p = F.col("p")
    role = p.role
    provider = F.coalesce(role == "service_provider", F.lit(False))

    def empty(c):
        return ~F.coalesce(c != F.lit(""), F.lit(False))

    length = p.password_length.try_cast("long")
    return F.filter(F.array(
        F.when(empty(role), F.lit("role")),
        F.when(provider & empty(p.service_type), F.lit("service_type")),
        F.when(provider & empty(p.service_category), F.lit("service_category")),
        F.when(~has_text(p.first_name), F.lit("first_name")),
        F.when(~has_text(p.last_name), F.lit("last_name")),
        F.when(~has_text(p.phone), F.lit("phone")),
        F.when(~F.coalesce(p.email.rlike(EMAIL_PATTERN), F.lit(False)), F.lit("email")),
        F.when(~F.coalesce(length >= MIN_PASSWORD_LENGTH, F.lit(False)), F.lit("password")),
        F.when(~F.coalesce(p.password_confirmed.try_cast("boolean"), F.lit(False)), F.lit("confirm")),
    ), lambda x: x.isNotNull())


def validate_registrations(actions: DataFrame) -> DataFrame:
    signups = actions_of(actions, "signup")
    return signups.select("action_id", registration_errors().alias("errors")).select(
        "action_id", (F.size("errors") == 0).alias("valid"), "errors")
