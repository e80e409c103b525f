"""Row-level read rules as joins: which account may read which row.

One principal gives a filtered table; all principals give an access audit.
Each OR branch of a rule is its own equi-join and the branches are unioned,
since an OR join condition would fall back to a nested-loop join.  The
manager branch grants every row to each manager, so its output is rows x
managers by definition; only the managers are broadcast.  Accounts and tasks
grow with the hotel and meet rows in many joins at once, so these are sort-merge
joins: broadcasts of them would pile up in the driver's memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fanout import fan_out


def viewers(profiles: DataFrame) -> DataFrame:
    return profiles.select(F.col("user_id").alias("viewer_id")).where(F.col("viewer_id").isNotNull()).distinct().hint("merge")


def manager_viewers(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.col("role") == "manager").select(F.col("user_id").alias("viewer_id")).where(
        F.col("viewer_id").isNotNull()).distinct().hint("broadcast")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def visible_complaints(complaints: DataFrame, profiles: DataFrame) -> DataFrame:
    """Own complaints (by account or by a profile email) and all complaints for managers."""
    c = complaints.select(F.col("id").alias("complaint_id"), "user_id", "email")
    own = c.join(viewers(profiles), F.col("user_id") == F.col("viewer_id"), "inner")
    emails = profiles.select(F.col("user_id").alias("viewer_id"), F.col("email").alias("_email")).where(
        F.col("viewer_id").isNotNull()).hint("merge")
    by_email = c.join(emails, F.col("email") == F.col("_email"), "inner")
    managed = fan_out(c.select("complaint_id"), manager_viewers(profiles))
    cols = ["viewer_id", "complaint_id"]
    return _union([own.select(*cols), by_email.select(*cols), managed.select(*cols)]).distinct()


def visible_tasks(tasks: DataFrame, profiles: DataFrame) -> DataFrame:
    """All tasks for managers; otherwise the tasks assigned to one's profile."""
    t = tasks.select(F.col("id").alias("task_id"), "assigned_to")
    assigned = t.join(profiles.select(F.col("id").alias("_pid"), F.col("user_id").alias("viewer_id")).hint("merge"),
                      F.col("assigned_to") == F.col("_pid"), "inner").where(F.col("viewer_id").isNotNull())
    managed = fan_out(t.select("task_id"), manager_viewers(profiles))
    return _union([assigned.select("viewer_id", "task_id"), managed.select("viewer_id", "task_id")]).distinct()


def task_row_viewers(df: DataFrame, table: str, tasks: DataFrame, profiles: DataFrame, extra: list[str],
                     via_provider: bool, via_assignee: bool) -> DataFrame:
    """Candidate viewers (table_name, row_id, viewer_id) of task-owned rows: the task's creator,
    plus the row's provider account, the quote's manager or the task assignee's account."""
    account = profiles.select(F.col("id").alias("_pid"), F.col("user_id").alias("_account")).hint("merge")
    task_cols = tasks.select(F.col("id").alias("_task"), F.col("created_by").alias("_creator"),
                             F.col("assigned_to").alias("_assignee")).hint("merge")
    rows = df.select(F.col("id").alias("row_id"), "task_id", *extra).join(
        task_cols, F.col("task_id") == F.col("_task"), "left")
    ids = [F.col("_creator")]
    if via_provider:
        rows = rows.join(account, F.col("provider_id") == F.col("_pid"), "left").withColumnRenamed(
            "_account", "_provider_account").drop("_pid")
        ids.append(F.col("_provider_account"))
    if via_assignee:
        rows = rows.join(account, F.col("_assignee") == F.col("_pid"), "left").withColumnRenamed(
            "_account", "_assignee_account").drop("_pid")
        ids.append(F.col("_assignee_account"))
    if "manager_id" in extra:
        ids.append(F.col("manager_id"))
    return rows.select(F.lit(table).alias("table_name"), "row_id",
                       F.explode(F.array_distinct(F.array(*ids))).alias("viewer_id")).where(
        F.col("viewer_id").isNotNull())


def visible_task_rows(responses: DataFrame, proposals: DataFrame, todos: DataFrame, messages: DataFrame,
                      tasks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Responses, quotes, todos and chat: task creator, the row's provider, the quote's manager,
    or (chat) the task's assignee.  The manager role alone grants nothing here."""
    parts = [task_row_viewers(responses, "task_responses", tasks, profiles, ["provider_id"], True, False),
             task_row_viewers(proposals, "task_proposals", tasks, profiles, ["provider_id", "manager_id"], True, False),
             task_row_viewers(todos, "todo_list", tasks, profiles, ["provider_id"], True, False),
             task_row_viewers(messages, "task_messages", tasks, profiles, [], False, True)]
    return _union(parts).join(viewers(profiles), "viewer_id", "left_semi").select(
        "viewer_id", "table_name", "row_id").distinct()


def visible_message_attachments(links: DataFrame, messages: DataFrame, proposals: DataFrame, tasks: DataFrame,
                                profiles: DataFrame) -> DataFrame:
    """(account, message, attachment) readable for chat attachments: the message's sender, or the
    provider or manager of any quote on the message's task - and, since the rule's own lookup is
    itself under row rules, only if that account may also read the message."""
    msg = messages.select(F.col("id").alias("message_id"), "task_id", "sender_id")
    account = profiles.select(F.col("id").alias("_pid"), F.col("user_id").alias("_acct"))
    quote_people = (proposals.join(account, F.col("provider_id") == F.col("_pid"), "left")
                    .select("task_id", F.explode(F.array_distinct(F.array("_acct", "manager_id"))).alias("viewer_id"))
                    .where(F.col("viewer_id").isNotNull()).distinct())
    l = links.select("message_id", "attachment_id").join(msg, "message_id")
    senders = l.select(F.col("sender_id").alias("viewer_id"), "message_id", "attachment_id")
    via_quotes = l.join(quote_people, "task_id").select("viewer_id", "message_id", "attachment_id")
    candidates = senders.unionByName(via_quotes).where(F.col("viewer_id").isNotNull())
    readable = task_row_viewers(messages, "task_messages", tasks, profiles, [], False, True).select(
        "viewer_id", F.col("row_id").alias("message_id"))
    return candidates.join(readable, ["viewer_id", "message_id"], "left_semi").distinct()


def visible_chat_files(messages: DataFrame, proposals: DataFrame, tasks: DataFrame, profiles: DataFrame) -> DataFrame:
    """(account, message, attachment) of files sent in task chats: the accounts that may read the message,
    as the task's creator or assignee, and sent it or take part in a quote on its task."""
    files = messages.select(F.col("id").alias("message_id"), "task_id", "sender_id",
                            F.explode(F.array_distinct("attachments.id")).alias("attachment_id")).where("attachment_id is not null")
    account = profiles.select(F.col("id").alias("_pid"), F.col("user_id").alias("viewer_id"))
    assigned = tasks.join(account, F.col("assigned_to") == F.col("_pid")).select(F.col("id").alias("task_id"), "viewer_id")
    readers = tasks.select(F.col("id").alias("task_id"), F.col("created_by").alias("viewer_id")).union(assigned).distinct()
    quoting = proposals.select("task_id", F.col("manager_id").alias("viewer_id")).union(
        proposals.join(account, F.col("provider_id") == F.col("_pid")).select("task_id", "viewer_id")).distinct()
    readers = readers.join(viewers(profiles), "viewer_id", "left_semi").join(
        quoting.withColumn("_quoting", F.lit(True)), ["task_id", "viewer_id"], "left")
    return files.join(readers, "task_id").where(F.col("_quoting") | (F.col("viewer_id") == F.col("sender_id"))).select(
        "viewer_id", "message_id", "attachment_id").distinct()


def open_policy_exposure(profiles: DataFrame, complaints: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per account and table: rows readable today, and how many more it could read if every account read every row.

    Managers read everything, so they need one row each, not a pair per row of the table.
    """
    account = profiles.select(F.col("id").alias("_pid"), F.col("user_id").alias("viewer_id"), F.col("email").alias("_email"),
                              (F.col("role") == "manager").alias("_manager")).where("viewer_id is not null")
    everyone = account.groupBy("viewer_id").agg(F.coalesce(F.max("_manager"), F.lit(False)).alias("_manager"))

    filed = complaints.select("user_id", "email")
    own = profiles.where("user_id is not null").groupBy(F.col("user_id").alias("viewer_id")).count()
    # an own complaint that also carries the account's email counts once
    by_account = filed.groupBy(F.col("user_id").alias("viewer_id")).count()
    emails = account.select("viewer_id", "_email").distinct()
    by_email = filed.join(emails, F.col("email") == F.col("_email")).where(
        ~F.col("user_id").eqNullSafe(F.col("viewer_id"))).groupBy("viewer_id").count()
    assigned = tasks.join(account.select("_pid", "viewer_id").distinct(), F.col("assigned_to") == F.col("_pid")).groupBy("viewer_id").count()
    parts = []
    for name, table, readable in (("user_profiles", profiles, own), ("complaints", complaints, by_account.union(by_email)),
                                  ("tasks", tasks, assigned)):
        size = table.agg(F.count(F.lit(1)).alias("_all"))
        readable = readable.groupBy("viewer_id").agg(F.sum("count").alias("_own"))
        rows = everyone.join(readable, "viewer_id", "left").crossJoin(size)
        seen = F.when(F.col("_manager"), F.col("_all")).otherwise(F.coalesce("_own", F.lit(0)))
        parts.append(rows.select("viewer_id", F.lit(name).alias("table_name"), seen.alias("readable"), (F.col("_all") - seen).alias("exposed")))
    return _union(parts)


def visible_own_rows(df: DataFrame, owner_col: str, profiles: DataFrame, table: str,
                     managers_see_all: bool = False) -> DataFrame:
    """Rows owned by the viewer (``owner_col`` = account), plus all rows for managers if granted."""
    own = df.select(F.col("id").alias("row_id"), F.col(owner_col).alias("viewer_id")).join(
        viewers(profiles), "viewer_id", "left_semi")
    parts = [own]
    if managers_see_all:
        parts.append(fan_out(df.select(F.col("id").alias("row_id")), manager_viewers(profiles)).select(
            "row_id", "viewer_id"))
    return _union(parts).select("viewer_id", F.lit(table).alias("table_name"), "row_id").distinct()


def access_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (account, table, row) readable under the row rules."""
    p = tables["user_profiles"]
    parts = [
        visible_own_rows(p, "user_id", p, "user_profiles", managers_see_all=True),
        visible_complaints(tables["complaints"], p).select(
            "viewer_id", F.lit("complaints").alias("table_name"), F.col("complaint_id").alias("row_id")),
        visible_tasks(tables["tasks"], p).select(
            "viewer_id", F.lit("tasks").alias("table_name"), F.col("task_id").alias("row_id")),
        visible_own_rows(tables["notifications"], "user_id", p, "notifications"),
        visible_task_rows(tables["task_responses"], tables["task_proposals"], tables["todo_list"],
                          tables["task_messages"], tables["tasks"], p),
    ]
    return _union(parts)


# ---------------------------------------------------------------- write authorization

FEED_IMAGE_FIELDS = {
    "tasks": ("created_by", "assigned_to"),
    "task_proposals": ("task_id", "provider_id", "manager_id"),
    "notifications": ("user_id",),
    "task_messages": ("task_id", "sender_id"),
    "todo_list": ("provider_id",),
    "task_responses": ("task_id", "provider_id"),
    "complaints": ("user_id",),
    "user_profiles": ("user_id",),
}


def authorize_writes(writes: DataFrame, tasks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Judge each recorded write (``actor_id`` = acting account) by the per-table rules.

    Inserts test the new row; updates must hold for both the old and the new row;
    deletes and writes to tables without rules are never allowed.  Provider columns hold profile ids and are compared
    through the profile's account.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    fields = sorted({f for fs in FEED_IMAGE_FIELDS.values() for f in fs})
    image = StructType([StructField(f, StringType()) for f in fields])
    df = writes.select("id", "ts", "table_name", "op", "row_id", "actor_id",
                        F.from_json("new_row", image).alias("n"), F.from_json("old_row", image).alias("o"))
    accounts = profiles.select(F.col("id").alias("_pid"), F.col("user_id").alias("_acct"))
    managers = manager_viewers(profiles).select(F.col("viewer_id").alias("_mgr"))
    task_people = (tasks.select(F.col("id").alias("_tid"), F.col("created_by").alias("_creator"),
                                F.col("assigned_to").alias("_assignee_pid"))
                   .join(accounts, F.col("_assignee_pid") == F.col("_pid"), "left")
                   .select("_tid", "_creator", "_assignee_pid", F.col("_acct").alias("_assignee")))

    def account_of(col_name: str, alias: str, frame: DataFrame) -> DataFrame:
        a = accounts.select(F.col("_pid").alias(f"_{alias}_pid"), F.col("_acct").alias(alias))
        return frame.join(a, F.col(col_name) == F.col(f"_{alias}_pid"), "left").drop(f"_{alias}_pid")

    df = account_of("n.provider_id", "_new_provider", df)
    df = account_of("o.provider_id", "_old_provider", df)
    df = df.join(managers, F.col("actor_id") == F.col("_mgr"), "left").withColumn(
        "_is_manager", F.col("_mgr").isNotNull())
    df = df.join(task_people, F.coalesce(F.col("n.task_id"), F.col("o.task_id")) == F.col("_tid"), "left")
    actor = F.col("actor_id")

    def is_(c: str):
        return F.coalesce(actor == F.col(c), F.lit(False))

    t, op = F.col("table_name"), F.col("op")
    ins, upd = op == "INSERT", op == "UPDATE"
    allowed = (
        F.when(op == "DELETE", F.lit(False))
        .when(t == "tasks", F.col("_is_manager"))
        .when(t == "user_profiles", F.when(ins, is_("n.user_id")).otherwise(is_("n.user_id") & is_("o.user_id")))
        .when(t == "complaints", ins | F.col("_is_manager") | (is_("n.user_id") & is_("o.user_id")))
        .when(t == "notifications", F.when(ins, F.lit(True)).otherwise(is_("n.user_id") & is_("o.user_id")))
        .when(t == "task_responses", F.when(ins, is_("_new_provider") & is_("_assignee"))
              .otherwise(is_("_new_provider") & is_("_old_provider")))
        .when(t == "task_proposals", F.when(ins, is_("_new_provider"))
              .otherwise((is_("_new_provider") | is_("n.manager_id")) & (is_("_old_provider") | is_("o.manager_id"))))
        .when(t == "todo_list", F.when(ins, F.lit(True)).otherwise(is_("_new_provider") & is_("_old_provider")))
        .when(t == "task_messages", F.when(ins, is_("n.sender_id") & (is_("_creator") | is_("_assignee")))
              .otherwise(is_("n.sender_id") & is_("o.sender_id")))
        .otherwise(F.lit(False)))
    reason = F.when(~allowed, F.when(op == "DELETE", F.lit("delete")).when(upd, F.lit("update_rule"))
                    .otherwise(F.lit("insert_rule")))
    return df.select("id", "table_name", "op", "row_id", "actor_id", F.coalesce(allowed, F.lit(False)).alias(
        "allowed"), reason.alias("reason"))
