"""Declared schemas of the workflow, feed and commerce tables.

Schemas are fixed; nothing is inferred from data.  Money is decimal(12,2),
timestamps are instants (``timestamp``), ids are opaque strings.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

MONEY = DecimalType(12, 2)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STAMPS = (("created_at", TimestampType()), ("updated_at", TimestampType()))

FILE = _s(("id", StringType()), ("name", StringType()), ("size", LongType()))
FILES = ArrayType(FILE)

USER_PROFILES = _s(
    ("id", StringType()), ("user_id", StringType()), ("email", StringType()), ("role", StringType()),
    ("first_name", StringType()), ("last_name", StringType()), ("phone", StringType()),
    ("room_number", StringType()), ("service_type", StringType()), ("service_category", StringType()),
    ("birthday", DateType()), ("location", StringType()), ("profile_picture", StringType()), *STAMPS)

COMPLAINTS = _s(
    ("id", StringType()), ("user_id", StringType()), ("guest_name", StringType()), ("email", StringType()),
    ("room_number", StringType()), ("complaint_type", StringType()), ("description", StringType()),
    ("priority", StringType()), ("status", StringType()), ("attachments", FILES), *STAMPS)

TASKS = _s(
    ("id", StringType()), ("complaint_id", StringType()), ("title", StringType()),
    ("description", StringType()), ("priority", StringType()), ("status", StringType()),
    ("category", StringType()), ("assigned_to", StringType()), ("assignee_name", StringType()),
    ("assigned_category", StringType()), ("due_date", DateType()), ("estimated_time", StringType()),
    ("payment_terms", StringType()), ("is_from_complaint", BooleanType()), ("budget", MONEY),
    ("created_by", StringType()), *STAMPS)

TASK_RESPONSES = _s(
    ("id", StringType()), ("task_id", StringType()), ("provider_id", StringType()), ("action", StringType()),
    ("response_message", StringType()), *STAMPS)

TASK_PROPOSALS = _s(
    ("id", StringType()), ("task_id", StringType()), ("provider_id", StringType()),
    ("manager_id", StringType()), ("status", StringType()), ("quoted_price", MONEY),
    ("proposal_notes", StringType()), ("proposed_timeline", StringType()), ("attachments", FILES), *STAMPS)

TODO_DETAILS = _s(
    ("category", StringType()), ("estimated_time", StringType()), ("payment_terms", StringType()),
    ("budget", MONEY), ("timeline", StringType()), ("negotiation_notes", StringType()))

TODO_LIST = _s(
    ("id", StringType()), ("task_id", StringType()), ("provider_id", StringType()), ("status", StringType()),
    ("title", StringType()), ("description", StringType()), ("priority", StringType()),
    ("due_date", DateType()), ("estimated_hours", DecimalType(5, 2)), ("details", TODO_DETAILS),
    ("attachments", FILES), ("completed_at", TimestampType()), *STAMPS)

TASK_MESSAGES = _s(
    ("id", StringType()), ("task_id", StringType()), ("sender_id", StringType()),
    ("sender_role", StringType()), ("message_text", StringType()), ("attachments", FILES),
    ("is_read", BooleanType()), *STAMPS)

NOTIFICATIONS = _s(
    ("id", StringType()), ("user_id", StringType()), ("complaint_id", StringType()), ("task_id", StringType()),
    ("type", StringType()), ("message", StringType()), ("is_read", BooleanType()),
    ("created_at", TimestampType()))

ROW_CHANGES = _s(
    ("seq", LongType()), ("ts", TimestampType()), ("table_name", StringType()), ("op", StringType()),
    ("row_id", StringType()), ("old_row", StringType()), ("new_row", StringType()))

APP_ACTIONS = _s(
    ("action_id", StringType()), ("seq", LongType()), ("ts", TimestampType()), ("actor_id", StringType()),
    ("kind", StringType()), ("target_id", StringType()), ("payload", StringType()))

OFFER = _s(
    ("code", StringType()), ("discount_type", StringType()), ("discount_value", MONEY),
    ("min_spend", MONEY), ("max_discount", MONEY), ("valid_until", DateType()),
    ("ends_at", TimestampType()), ("points_multiplier", DoubleType()), ("terms", StringType()))

CATALOG = _s(
    ("id", StringType()), ("channel", StringType()), ("name", StringType()), ("description", StringType()),
    ("category", StringType()), ("price", MONEY), ("original_price", MONEY), ("availability", IntegerType()),
    ("max_availability", IntegerType()), ("featured", BooleanType()), ("tags", ArrayType(StringType())),
    ("event_date", DateType()), ("capacity", IntegerType()), ("offer", OFFER))

ORDER_LINE = _s(("item_id", StringType()), ("quantity", LongType()), ("ticket_type", StringType()))

GUEST_ORDERS = _s(
    ("id", StringType()), ("cart_id", StringType()), ("guest_id", StringType()), ("channel", StringType()),
    ("status", StringType()), ("source", StringType()), ("placed_at", TimestampType()),
    ("room_id", StringType()), ("check_in", TimestampType()), ("check_out", TimestampType()),
    ("add_on_ids", ArrayType(StringType())), ("lines", ArrayType(ORDER_LINE)),
    ("use_points", BooleanType()), ("points", LongType()), ("promo_code", StringType()),
    ("order_type", StringType()), ("tip_percent", IntegerType()), ("tip_amount", MONEY),
    ("shipping_method", StringType()), ("insurance", BooleanType()), ("photo_package", BooleanType()),
    ("payment_method", StringType()), ("card_last4", StringType()), ("card_complete", BooleanType()),
    ("contact", _s(("first_name", StringType()), ("last_name", StringType()), ("email", StringType()),
                   ("phone", StringType()))),
    ("address", _s(("street", StringType()), ("city", StringType()), ("state", StringType()),
                   ("zip", StringType()))),
    ("room_number", StringType()))

WRITE_LOG = _s(
    ("id", StringType()), ("ts", TimestampType()), ("actor_id", StringType()), ("table_name", StringType()),
    ("op", StringType()), ("row_id", StringType()), ("old_row", StringType()), ("new_row", StringType()))

UPLOADS = _s(
    ("id", StringType()), ("form_id", StringType()), ("round", LongType()), ("user_id", StringType()),
    ("folder", StringType()), ("name", StringType()), ("filename", StringType()), ("size", LongType()),
    ("mime_type", StringType()), ("url", StringType()), ("uploaded_at", TimestampType()))

VIDEO_UPLOADS = _s(("filename", StringType()), ("status", StringType()), ("playback_id", StringType()))

# The portal's small collections in one table: a struct per kind of record, NULL in all other kinds.
PORTAL_RECORDS = _s(
    ("id", StringType()), ("kind", StringType()),
    ("task_draft", _s(*[(c, StringType()) for c in (
        "complaint_id", "title", "description", "priority", "assigned_category", "assignee_text", "category", "due_date",
        "estimated_time", "payment_terms", "budget_text", "created_by")], ("created_at", TimestampType()))),
    ("response", _s(*[(c, StringType()) for c in (
        "task_id", "provider_id", "action", "reason", "notes", "price", "timeline")], ("submitted_at", TimestampType()))),
    ("staff_draft", _s(
        ("title", StringType()), ("description", StringType()), ("priority", StringType()), ("category", StringType()),
        ("assign_to", StringType()), ("checklist", ArrayType(StringType())), ("due_date", StringType()),
        ("due_time", StringType()), ("estimated_time", StringType()), ("created_at", TimestampType()))),
    ("invoice", _s(
        ("vendor_id", StringType()), ("amount", MONEY), ("status", StringType()), ("issued_date", DateType()),
        ("due_date", DateType()), ("tasks", ArrayType(StringType())))),
    ("post", _s(
        ("title", StringType()), ("category", StringType()), ("featured", BooleanType()), ("tags", ArrayType(StringType())),
        ("published_at", TimestampType()))))

SCHEMAS: dict[str, StructType] = {
    "user_profiles": USER_PROFILES,
    "complaints": COMPLAINTS,
    "tasks": TASKS,
    "task_responses": TASK_RESPONSES,
    "task_proposals": TASK_PROPOSALS,
    "todo_list": TODO_LIST,
    "task_messages": TASK_MESSAGES,
    "notifications": NOTIFICATIONS,
    "row_changes": ROW_CHANGES,
    "app_actions": APP_ACTIONS,
    "catalog": CATALOG,
    "guest_orders": GUEST_ORDERS,
    "write_log": WRITE_LOG,
    "uploads": UPLOADS,
    "video_uploads": VIDEO_UPLOADS,
    "portal_records": PORTAL_RECORDS,
}

# Key column of each table (its first column).
KEYS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in SCHEMAS.items()}

# Workflow tables whose rows the access rules and quality checks cover.
WORKFLOW_TABLES = ("user_profiles", "complaints", "tasks", "task_responses", "task_proposals",
                   "todo_list", "task_messages", "notifications")
