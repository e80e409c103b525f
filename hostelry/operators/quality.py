"""Data-quality checks: column constraints, duplicate keys and orphan references.

Rows are never dropped by a check: each row gets an ``errors`` array so a
load can be split into accepted and quarantined rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import error_list


@dataclass(frozen=True)
class Rules:
    """Declared constraints of one table, checked in this order:
    not-null, length, domain, range."""
    not_null: Sequence[str] = ()
    max_length: Sequence[tuple[str, int]] = ()
    domains: Sequence[tuple[str, Sequence[str]]] = ()
    non_negative: Sequence[str] = field(default_factory=tuple)


# Declared constraints of the workflow tables (NOT NULL, VARCHAR(n), CHECK ... IN, CHECK >= 0).
PRIORITIES = ("low", "medium", "high", "urgent")
RULES: dict[str, Rules] = {
    "user_profiles": Rules(
        not_null=("id", "user_id", "email", "role"),
        max_length=(("email", 255), ("first_name", 100), ("last_name", 100), ("phone", 20),
                    ("room_number", 10), ("service_type", 100)),
        domains=(("role", ("guest", "manager", "service_provider")),
                 ("service_category", ("internal", "external")))),
    "complaints": Rules(
        not_null=("guest_name", "email", "room_number", "complaint_type", "description", "priority", "status"),
        max_length=(("guest_name", 255), ("email", 255), ("room_number", 10), ("complaint_type", 100)),
        domains=(("priority", PRIORITIES),
                 ("status", ("open", "acknowledged", "in_progress", "resolved", "closed")))),
    "tasks": Rules(
        not_null=("title", "description", "priority", "status", "created_by"),
        max_length=(("title", 255), ("assignee_name", 255), ("estimated_time", 50)),
        domains=(("priority", PRIORITIES), ("status", ("todo", "in_progress", "in_review", "completed")),
                 ("category", ("operations", "service", "training", "maintenance")),
                 ("assigned_category", ("internal", "external"))),
        non_negative=("budget",)),
    "notifications": Rules(
        not_null=("id", "user_id", "type", "message"),
        domains=(("type", ("complaint_filed", "complaint_acknowledged", "task_created", "task_updated",
                           "task_assigned", "task_accepted", "task_declined", "task_proposed",
                           "proposal_accepted", "proposal_declined", "proposal_updated", "todo_created",
                           "task_message")),)),
    "task_responses": Rules(
        not_null=("id", "task_id", "provider_id", "action"),
        domains=(("action", ("accept", "decline", "propose")),)),
    "task_proposals": Rules(
        not_null=("id", "task_id", "provider_id", "manager_id", "status"),
        max_length=(("proposed_timeline", 100),),
        domains=(("status", ("pending", "accepted", "declined", "counter_proposed")),),
        non_negative=("quoted_price",)),
    "todo_list": Rules(
        not_null=("id", "task_id", "provider_id", "status", "title", "priority"),
        max_length=(("title", 255),),
        domains=(("status", ("pending", "in_progress", "completed")), ("priority", PRIORITIES))),
    "task_messages": Rules(
        not_null=("id", "task_id", "sender_id", "sender_role", "message_text"),
        domains=(("sender_role", ("manager", "service_provider")),)),
}


def constraint_errors(rules: Rules) -> Column:
    """``column:rule`` for every failed constraint, in rule order (NULL passes domain and range)."""
    checks: list[tuple[str, Column]] = []
    checks += [(f"{c}:not_null", F.col(c).isNull()) for c in rules.not_null]
    checks += [(f"{c}:length", F.coalesce(F.char_length(c) > F.lit(n), F.lit(False))) for c, n in rules.max_length]
    checks += [(f"{c}:domain", F.coalesce(~F.col(c).isin(*values), F.lit(False))) for c, values in rules.domains]
    checks += [(f"{c}:range", F.coalesce(F.col(c) < F.lit(0), F.lit(False))) for c in rules.non_negative]
    return error_list(*checks)


def check_constraints(df: DataFrame, table: str) -> DataFrame:
    """All rows with ``errors`` and ``valid``."""
    return df.withColumn("errors", constraint_errors(RULES[table])).withColumn("valid", F.size("errors") == 0)


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values found on two or more rows; ``identical`` when all those rows are equal.

    Equality is tested on a hash of the whole row, counted per key with the
    partial aggregation of ``groupBy``, so a hot key never gathers its rows.
    """
    # a plain hash skips NULLs wherever they are nested; written out as JSON they keep their place
    row_hash = F.xxhash64(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}))
    per_key = (df.where(F.col(key).isNotNull())
               .select(F.col(key).cast("string").alias("key_value"), row_hash.alias("_h"))
               .groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"), F.min("_h").alias("_lo"),
                                         F.max("_h").alias("_hi")))
    return per_key.where(F.col("rows") >= 2).select(
        F.lit(table).alias("table_name"), "key_value", F.col("rows").cast("long"),
        (F.col("_lo") == F.col("_hi")).alias("identical"))


# Reference columns: (table, column, parent table, parent column).
AUTH = ("user_profiles", "user_id")
PROFILE = ("user_profiles", "id")
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("complaints", "user_id", *AUTH), ("tasks", "created_by", *AUTH), ("task_proposals", "manager_id", *AUTH),
    ("task_messages", "sender_id", *AUTH), ("notifications", "user_id", *AUTH),
    ("tasks", "assigned_to", *PROFILE), ("task_responses", "provider_id", *PROFILE),
    ("task_proposals", "provider_id", *PROFILE), ("todo_list", "provider_id", *PROFILE),
    ("tasks", "complaint_id", "complaints", "id"), ("notifications", "complaint_id", "complaints", "id"),
    ("task_responses", "task_id", "tasks", "id"), ("task_proposals", "task_id", "tasks", "id"),
    ("todo_list", "task_id", "tasks", "id"), ("task_messages", "task_id", "tasks", "id"),
    ("notifications", "task_id", "tasks", "id"),
)


def orphan_references(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """References with no parent key; ``wrong_space`` flags an id of the other id space.

    Every table's references are read in one scan and meet the keys of all parents in one join.
    """
    spaces = sorted({(parent, column) for _, _, parent, column in references})
    keys = reduce(DataFrame.unionByName, [tables[parent].select(F.col(column).alias("value"), F.lit(f"{parent}.{column}").alias("space"))
                                          for parent, column in spaces])
    keys = keys.where("value is not null").groupBy("value").agg(F.collect_set("space").alias("found"))
    children = []
    for table in dict.fromkeys(r[0] for r in references):
        held = F.explode(F.array(*[F.struct(F.lit(column).alias("column"), F.col(column).alias("value"), F.lit(f"{parent}.{key}").alias("space"))
                                   for child, column, parent, key in references if child == table])).alias("r")
        children.append(tables[table].select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), held).select("table_name", "row_id", "r.*"))
    other = {".".join(AUTH): ".".join(PROFILE), ".".join(PROFILE): ".".join(AUTH)}
    wrong = reduce(lambda e, s: e | ((F.col("space") == s) & F.array_contains("found", other[s])), other, F.lit(False))
    judged = reduce(DataFrame.unionByName, children).where("value is not null").join(keys, "value", "left")
    return judged.where("found is null or not array_contains(found, space)").select(
        "table_name", "column", "row_id", "value", F.coalesce(wrong, F.lit(False)).alias("wrong_space"))
