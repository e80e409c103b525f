"""Batch jobs over the row-change feed: typed scans, current rows, price drift,
snapshot merges, idempotent loads and change-driven notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rank import latest_by, running_sum, with_neighbor
from ..sources.schemas import SCHEMAS
from ..sources.feeds import ROW_IMAGE_FIELDS, as_bool, as_instant, as_money, changes_of, text_struct
from . import notify


def typed_task_rows(changes: DataFrame) -> DataFrame:
    """Task row images of the feed as typed columns (redeliveries kept; bad JSON gives NULLs)."""
    rows = changes.where((F.col("table_name") == "tasks") & F.col("new_row").isNotNull())
    n = F.from_json("new_row", text_struct(ROW_IMAGE_FIELDS["tasks"]))
    return rows.select("seq", "op", n.alias("n")).select(
        "seq", "op", *[F.col(f"n.{c}").alias(c) for c in
                       ("id", "title", "status", "priority", "assigned_to", "created_by")],
        as_instant("n.updated_at").alias("updated_at"))


def current_rows(changes: DataFrame, table: str | None = None) -> DataFrame:
    """The winning event per (table, row): highest (ts, seq), whatever the delivery order.
    Includes DELETE winners (tombstones); ``live`` tells whether the row exists."""
    df = changes if table is None else changes.where(F.col("table_name") == table)  # redeliveries tie with themselves
    win = latest_by(df, ["table_name", "row_id"], [F.col("ts").desc(), F.col("seq").desc()])
    return win.withColumn("live", F.col("op").isin("INSERT", "UPDATE"))


def live_task_board(changes: DataFrame) -> DataFrame:
    """Live tasks by status with how many are assigned."""
    live = current_rows(changes, "tasks").where("live")
    n = F.from_json("new_row", text_struct(ROW_IMAGE_FIELDS["tasks"]))
    return live.select(n.alias("n")).groupBy(F.col("n.status").alias("status")).agg(
        F.count(F.lit(1)).alias("tasks"), F.count("n.assigned_to").alias("assigned")).select(
        "status", F.col("tasks").cast("long"), F.col("assigned").cast("long"))


def price_drift(changes: DataFrame) -> DataFrame:
    """First and last quoted price of each proposal over its insert and update events."""
    ev = changes_of(changes, "task_proposals", ["INSERT", "UPDATE"], dedupe=False).select(
        "row_id", "op", F.struct("ts", "seq").alias("_at"), as_money("new.quoted_price").alias("_price"),
        (F.col("op") == "UPDATE").alias("_upd"),
        ((F.col("op") == "UPDATE") & ~F.col("old.status").eqNullSafe(F.col("new.status"))).alias("_sc")).distinct()
    agg = ev.groupBy("row_id").agg(
        F.min_by("_price", "_at").alias("first_price"), F.max_by("_price", "_at").alias("last_price"),
        F.count_if("_upd").alias("updates"), F.count_if("_sc").alias("status_changes"))
    return agg.select(F.col("row_id").alias("proposal_id"), "first_price", "last_price",
                      (F.col("last_price") - F.col("first_price")).cast("decimal(12,2)").alias("change"),
                      F.col("updates").cast("long"), F.col("status_changes").cast("long"))


MERGED_PROPOSAL_COLUMNS = ("status", "quoted_price", "proposed_timeline", "proposal_notes")


def upsert_proposals(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the latest proposal images into the snapshot: new keys are inserted, existing
    keys take the four negotiated columns from the source and keep the rest."""
    src = changes_of(changes, "task_proposals", ["INSERT", "UPDATE"], dedupe=False)
    src = latest_by(src, ["row_id"], [F.col("ts").desc(), F.col("seq").desc()]).select(
        F.col("row_id").alias("_sid"), F.lit(True).alias("_in_src"),
        F.col("new.task_id").alias("_task_id"), F.col("new.provider_id").alias("_provider_id"),
        F.col("new.manager_id").alias("_manager_id"), F.col("new.status").alias("_status"),
        as_money("new.quoted_price").alias("_quoted_price"), F.col("new.proposed_timeline").alias(
            "_proposed_timeline"), F.col("new.proposal_notes").alias("_proposal_notes"))
    tgt = target.withColumn("_in_tgt", F.lit(True))
    j = tgt.join(src, tgt["id"] == src["_sid"], "full")
    in_src = F.coalesce(F.col("_in_src"), F.lit(False))
    in_tgt = F.coalesce(F.col("_in_tgt"), F.lit(False))
    cols = []
    for c in target.columns:
        if c == "id":
            cols.append(F.coalesce(F.col("id"), F.col("_sid")).alias("id"))
        elif c in MERGED_PROPOSAL_COLUMNS:
            cols.append(F.when(in_src, F.col(f"_{c}")).otherwise(F.col(c)).alias(c))
        elif c in ("task_id", "provider_id", "manager_id"):
            cols.append(F.when(in_tgt, F.col(c)).otherwise(F.col(f"_{c}")).alias(c))
        else:
            cols.append(F.col(c))
    origin = F.when(in_src & in_tgt, "both").when(in_tgt, "target").otherwise("source")
    return j.select(*cols, origin.alias("origin"))


def load_notification_inserts(notifications: DataFrame, changes: DataFrame) -> DataFrame:
    """Notification inserts of the feed not yet in the table (lowest seq per id within the batch)."""
    ins = changes_of(changes, "notifications", ["INSERT"], dedupe=False)
    first = latest_by(ins, ["row_id"], [F.col("seq").asc()])
    new = first.join(notifications.select(F.col("id").alias("_id")), F.col("row_id") == F.col("_id"), "left_anti")
    return new.select(F.col("row_id").alias("id"), "seq", F.col("new.user_id").alias("user_id"),
                      F.col("new.type").alias("type"), as_bool("new.is_read").alias("is_read"),
                      as_instant("new.created_at").alias("created_at"))


def assignment_notices(changes: DataFrame, profiles: DataFrame, dedupe: bool = True) -> DataFrame:
    """``task_assigned`` whenever a task insert or update gives it a new assignee."""
    ev = changes_of(changes, "tasks", ["INSERT", "UPDATE"], dedupe)
    new_assignee = F.col("new.assigned_to")
    fired = new_assignee.isNotNull() & ((F.col("op") == "INSERT") | ~new_assignee.eqNullSafe(F.col("old.assigned_to")))
    hits = ev.where(fired).join(profiles.select(F.col("id").alias("_pid"), F.col("user_id").alias("user_id")),
                                new_assignee == F.col("_pid"), "inner")
    return hits.select("seq", F.col("row_id").alias("task_id"), "user_id", F.lit("task_assigned").alias("type"),
                       F.concat(F.lit(notify.TASK_ASSIGNED_PREFIX), F.col("new.title")).alias("message"), "ts")


def proposal_status_notices(changes: DataFrame, profiles: DataFrame, dedupe: bool = True) -> DataFrame:
    """Provider notices for proposal updates that change status (not back to pending)."""
    ev = changes_of(changes, "task_proposals", ["UPDATE"], dedupe)
    old_s, new_s = F.col("old.status"), F.col("new.status")
    fired = old_s.isNotNull() & new_s.isNotNull() & (old_s != new_s) & new_s.isin(*notify.PROPOSAL_TYPES)
    hits = ev.where(fired).join(profiles.select(F.col("id").alias("_pid"), "user_id"),
                                F.col("new.provider_id") == F.col("_pid"), "inner")
    return hits.select("seq", F.col("row_id").alias("proposal_id"), F.col("new.task_id").alias("task_id"),
                       "user_id", notify.map_value(new_s, notify.PROPOSAL_TYPES).alias("type"),
                       F.concat(F.lit(notify.PROPOSAL_STATUS_PREFIX), new_s).alias("message"), "ts")


def counter_steps(changes: DataFrame) -> DataFrame:
    """(user_id, ts, seq, delta) per notification change: +1 per insert, -1 per update that marks it read."""
    ev = changes_of(changes, "notifications", dedupe=False)
    user = F.coalesce(F.col("new.user_id"), F.col("old.user_id"))
    delta = (F.when(F.col("op") == "INSERT", 1)
             .when((F.col("op") == "UPDATE") & F.coalesce(as_bool("new.is_read"), F.lit(False))
                   & ~F.coalesce(as_bool("old.is_read"), F.lit(False)), -1).otherwise(0))
    return ev.select(user.alias("user_id"), "ts", "seq", delta.cast("long").alias("delta")).where(
        F.col("user_id").isNotNull())


def fold_counters(steps: DataFrame) -> DataFrame:
    """Per-user sum of steps in (ts, seq) order, floored at 0 after each; redelivered steps count once.

    The floored walk ends at ``S_n - least(0, min S_i)`` over the unfloored running
    sums, so only a running sum per user is needed.
    """
    walk = running_sum(steps.dropDuplicates(["seq"]), ["user_id"], [F.col("ts"), F.col("seq")], "delta", "_s")
    agg = walk.groupBy("user_id").agg(F.max_by("_s", F.struct("ts", "seq")).alias("_sn"), F.min("_s").alias("_m"))
    return agg.select("user_id", (F.col("_sn") - F.least(F.lit(0).cast("long"), F.col("_m"))).cast("long").alias(
        "unread"))


def unread_counters(changes: DataFrame) -> DataFrame:
    """Per-user unread counter from the notification changes of a feed."""
    return fold_counters(counter_steps(changes))


def task_history(changes: DataFrame) -> DataFrame:
    """Versions of each task: its status and assignee with the time from which and until which it had them.

    A version ends when a later event changes either value or removes the task; events that change neither add none.
    """
    order = [F.col("ts"), F.col("seq")]
    events = changes_of(changes, "tasks", dedupe=False).select(
        "row_id", "ts", "seq", F.when((F.col("op") != "DELETE") & F.col("new_row").isNotNull(), F.struct(
            F.col("new.status").alias("status"), F.col("new.assigned_to").alias("assigned_to"))).alias("state")).distinct()
    turns = with_neighbor(events, ["row_id"], order, ["state"], -1, "last_").where(~F.col("state").eqNullSafe(F.col("last_state")))
    return with_neighbor(turns.select("row_id", "ts", "seq", "state"), ["row_id"], order, ["ts"]).where("state is not null").select(
        F.col("row_id").alias("task_id"), F.col("seq").alias("from_seq"), F.col("ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"), "state.status", "state.assigned_to")


def feed_findings(changes: DataFrame, rows: DataFrame, table: str) -> DataFrame:
    """Rows of one table that don't match the last event of the feed: ``missing``, ``undeleted`` or ``different``.

    Only columns that the event names are compared, by value and not by how the feed writes them.
    """
    last = current_rows(changes, table).select("row_id", F.when(F.col("live"), F.col("new_row")).alias("_json")).select(
        "row_id", "_json", F.json_object_keys("_json").alias("_named"), F.from_json("_json", SCHEMAS[table]).alias("_last"))
    own = rows.select(F.col("id").alias("row_id"), F.struct(*rows.columns).alias("_own"))
    differs = F.array_sort(F.array_compact(F.array(*[
        F.when(F.array_contains("_named", c) & ~F.col(f"_own.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c)) for c in rows.columns])))
    there, live = F.col("_own").isNotNull(), F.col("_json").isNotNull()
    columns = F.when(there & live, differs).otherwise(F.array().cast("array<string>"))
    finding = F.when(live & ~there, "missing").when(there & ~live, "undeleted").when(F.size("columns") > 0, "different")
    return last.join(own, "row_id", "left").withColumn("columns", columns).select(
        F.lit(table).alias("table_name"), "row_id", finding.alias("finding"), "columns").where("finding is not null")
