"""Decoding of the row-change feed and the client action log.

``row_changes`` carries JSON images of a row before (``old_row``) and after
(``new_row``) each INSERT / UPDATE / DELETE; ``app_actions`` carries one JSON
``payload`` per client action.  Both may hold verbatim redeliveries (same
``seq`` / ``action_id``), which ``unique_changes`` / ``unique_actions`` drop.
JSON fields are decoded as text and then typed explicitly, so malformed
text yields NULL fields instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.time import parse_instant

# Keys present in the row images of each feed table.
ROW_IMAGE_FIELDS: dict[str, tuple[str, ...]] = {
    "tasks": ("id", "title", "status", "priority", "assigned_to", "created_by", "updated_at"),
    "task_proposals": ("id", "task_id", "provider_id", "manager_id", "status", "quoted_price",
                       "proposed_timeline", "proposal_notes", "updated_at"),
    "notifications": ("id", "user_id", "type", "is_read", "created_at"),
    "task_messages": ("id", "task_id", "sender_id", "sender_role", "message_text", "is_read", "created_at"),
    "todo_list": ("id", "provider_id", "status", "completed_at", "updated_at"),
    "task_responses": ("id", "task_id", "provider_id", "action", "created_at"),
}

# Payload keys of each action kind.
PAYLOAD_FIELDS: dict[str, tuple[str, ...]] = {
    "cart_add": ("item_id",), "cart_remove": ("item_id",), "cart_delete": ("item_id",),
    "cart_set": ("item_id", "quantity"), "cart_clear": (),
    "toggle": ("list",),
    "profile_edit": ("field", "value"),
    "proposal_action": ("role", "action", "price", "timeline", "notes", "reason"),
    "todo_status": ("status",), "notification_read": (), "complaint_ack": (),
    "review": ("review_id", "rating", "title", "content", "photos", "stay_date"),
    "review_helpful": (),
    "feedback": ("section", "rating", "text", "name", "email", "is_anonymous"),
    "signup": ("role", "first_name", "last_name", "email", "phone", "service_type", "service_category",
               "password_length", "password_confirmed"),
    "referral": ("friend_email", "friend_user_id"),
}


def text_struct(fields: Iterable[str]) -> StructType:
    return StructType([StructField(f, StringType(), True) for f in fields])


def unique_changes(changes: DataFrame) -> DataFrame:
    """Drop verbatim redeliveries.  Rows equal in ``seq`` are whole-row copies, so a
    hash-based ``distinct`` over the row (partial aggregation before the shuffle)
    removes them without sorting."""
    return changes.distinct()


def unique_actions(actions: DataFrame) -> DataFrame:
    """Drop verbatim redeliveries (rows equal in ``action_id`` are whole-row copies)."""
    return actions.distinct()


def changes_of(changes: DataFrame, table: str, ops: Sequence[str] | None = None,
               dedupe: bool = True) -> DataFrame:
    """Change rows of one table (and operations), with ``new``/``old`` decoded as text structs."""
    df = changes.where(F.col("table_name") == F.lit(table))
    if ops is not None:
        df = df.where(F.col("op").isin(list(ops)))
    if dedupe:
        df = unique_changes(df)
    schema = text_struct(ROW_IMAGE_FIELDS[table])
    return df.withColumn("new", F.from_json("new_row", schema)).withColumn("old", F.from_json("old_row", schema))


def actions_of(actions: DataFrame, kinds: str | Sequence[str], dedupe: bool = True) -> DataFrame:
    """Actions of the given kinds with ``p`` = payload decoded as a text struct."""
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    df = actions.where(F.col("kind").isin(kinds))
    if dedupe:
        df = unique_actions(df)
    fields: list[str] = []
    for k in kinds:
        fields.extend(f for f in PAYLOAD_FIELDS[k] if f not in fields)
    if fields:
        df = df.withColumn("p", F.from_json("payload", text_struct(fields)))
    return df


def as_long(c: str | Column) -> Column:
    return F.col(c).try_cast("long") if isinstance(c, str) else c.try_cast("long")


def as_int(c: str | Column) -> Column:
    return F.col(c).try_cast("int") if isinstance(c, str) else c.try_cast("int")


def as_money(c: str | Column) -> Column:
    return F.col(c).try_cast("decimal(12,2)") if isinstance(c, str) else c.try_cast("decimal(12,2)")


def as_bool(c: str | Column) -> Column:
    return F.col(c).try_cast("boolean") if isinstance(c, str) else c.try_cast("boolean")


def as_instant(c: str | Column) -> Column:
    return parse_instant(c)


def event_order() -> list[Column]:
    """The order of events: commit time, then delivery sequence."""
    return [F.col("ts"), F.col("seq")]
