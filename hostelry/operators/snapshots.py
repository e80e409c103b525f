"""Table maintenance on immutable snapshots: append with defaults, insert-if-absent,
upsert, patch and transitive cascading delete.

Parquet tables are not updated in place: every operation returns the new
snapshot as a DataFrame, which the caller writes to a new location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..functions.rank import latest_by
from ..sources.schemas import FILE, SCHEMAS

# Column defaults of the declared tables (omitted on insert -> default; explicit NULL stays NULL).
NO_FILES = "no_files"
STAMP = "stamp"
DEFAULTS: dict[str, dict[str, object]] = {
    "user_profiles": {"role": "guest", "created_at": STAMP, "updated_at": STAMP},
    "complaints": {"priority": "medium", "status": "open", "attachments": NO_FILES, "created_at": STAMP,
                   "updated_at": STAMP},
    "tasks": {"priority": "medium", "status": "todo", "created_at": STAMP, "updated_at": STAMP},
    "notifications": {"is_read": False, "created_at": STAMP},
    "task_responses": {"created_at": STAMP, "updated_at": STAMP},
    "task_proposals": {"status": "pending", "attachments": NO_FILES, "created_at": STAMP, "updated_at": STAMP},
    "todo_list": {"status": "pending", "priority": "medium", "attachments": NO_FILES, "created_at": STAMP,
                  "updated_at": STAMP},
    "task_messages": {"is_read": False, "attachments": NO_FILES, "created_at": STAMP, "updated_at": STAMP},
}


def _default(table: str, column: str, as_of: dt.datetime) -> Column:
    dtype = SCHEMAS[table][column].dataType
    value = DEFAULTS.get(table, {}).get(column)
    if value == STAMP:
        return F.lit(as_of).cast(dtype)
    if value == NO_FILES:
        return F.array().cast(ArrayType(FILE))
    return F.lit(value).cast(dtype)


def with_defaults(rows: DataFrame, table: str, as_of: dt.datetime) -> DataFrame:
    """Rows shaped as ``table``: omitted columns take their defaults, a missing id is derived
    from the row's content and ``as_of`` (stable across re-runs)."""
    schema = SCHEMAS[table]
    key = schema.fieldNames()[0]
    given = set(rows.columns)
    content = F.to_json(F.struct(*[F.col(c) for c in rows.columns]))
    cols = []
    for f in schema.fields:
        if f.name in given:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == key and f.dataType.simpleString() == "string":
            cols.append(F.sha2(F.concat(F.lit(f"{table}|{as_of.isoformat()}|"), content), 256).alias(f.name))
        else:
            cols.append(_default(table, f.name, as_of).alias(f.name))
    return rows.select(*cols)


def append_rows(target: DataFrame, rows: DataFrame, table: str, as_of: dt.datetime) -> DataFrame:
    """Insert: the target plus the new rows with defaults applied."""
    return target.unionByName(with_defaults(rows, table, as_of))


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str, order: Sequence[Column] = ()) -> DataFrame:
    """Idempotent load: rows whose key exists are skipped; within the batch the first (by
    ``order``, default by key) wins.  Loading the same batch twice adds nothing."""
    first = latest_by(rows, [key], list(order) or [F.col(key)])
    new = first.join(target.select(F.col(key).alias("_existing")), F.col(key) == F.col("_existing"), "left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_rows(target: DataFrame, rows: DataFrame, key: str, order: Sequence[Column] = (),
                keep: Sequence[str] = ("created_at",), as_of: dt.datetime | None = None) -> DataFrame:
    """Insert new keys; on a match overwrite only the columns the source supplies, keeping the key
    and the ``keep`` columns.  ``updated_at`` is stamped with ``as_of`` on written rows when given."""
    src = latest_by(rows, [key], list(order) or [F.col(key)])
    supplied = [c for c in rows.columns if c in target.columns and c != key and c not in keep]
    s = src.select(F.col(key).alias("_skey"), F.lit(True).alias("_hit"), *[F.col(c).alias(f"_s_{c}") for c in supplied])
    j = target.join(s, F.col(key) == F.col("_skey"), "full")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = []
    for c in target.columns:
        if c == key:
            cols.append(F.coalesce(F.col(key), F.col("_skey")).alias(c))
        elif c in supplied:
            cols.append(F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at" and as_of is not None:
            cols.append(F.when(hit, F.lit(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def update_rows(target: DataFrame, patches: DataFrame, key: str, as_of: dt.datetime | None = None,
                only_matched: bool = False) -> DataFrame:
    """Apply long-form patches ``(key, column, value, ts, seq)``: per (key, column) the latest
    patch wins and sets the column (a NULL value sets NULL; columns never patched keep their
    values).  ``updated_at`` of every patched row becomes ``as_of`` or, without it, the time
    of its latest patch.  Unknown keys do nothing."""
    columns = [c for c in target.columns if c not in (key, "created_at", "updated_at")]
    at = F.struct("ts", "seq")
    per = patches.where(F.col("column").isin(*columns)).groupBy(F.col("key").alias("_pkey")).agg(
        F.max("ts").alias("_pts"),
        *[F.max_by(F.struct(F.col("value").alias("v")), F.when(F.col("column") == c, at)).alias(f"_p_{c}")
          for c in columns])
    j = target.join(per, F.col(key) == F.col("_pkey"), "inner" if only_matched else "left")
    hit = F.col("_pkey").isNotNull()
    cols = []
    for c in target.columns:
        dtype = target.schema[c].dataType
        if c in columns:
            cols.append(F.when(F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}.v").cast(dtype)).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            stamp = F.lit(as_of) if as_of is not None else F.col("_pts")
            cols.append(F.when(hit, stamp.cast(dtype)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


@dataclass(frozen=True)
class Reference:
    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade" or "set_null"


# Delete actions of the workflow tables' references, parents before children.
AUTH = "auth_users"
REFERENCES: tuple[Reference, ...] = (
    Reference("user_profiles", "user_id", AUTH, "id", "cascade"),
    Reference("complaints", "user_id", AUTH, "id", "set_null"),
    Reference("tasks", "complaint_id", "complaints", "id", "set_null"),
    Reference("tasks", "assigned_to", "user_profiles", "id", "set_null"),
    Reference("tasks", "created_by", AUTH, "id", "cascade"),
    Reference("notifications", "user_id", AUTH, "id", "cascade"),
    Reference("notifications", "complaint_id", "complaints", "id", "cascade"),
    Reference("notifications", "task_id", "tasks", "id", "cascade"),
    Reference("task_responses", "task_id", "tasks", "id", "cascade"),
    Reference("task_responses", "provider_id", "user_profiles", "id", "cascade"),
    Reference("task_proposals", "task_id", "tasks", "id", "cascade"),
    Reference("task_proposals", "provider_id", "user_profiles", "id", "cascade"),
    Reference("task_proposals", "manager_id", AUTH, "id", "cascade"),
    Reference("todo_list", "task_id", "tasks", "id", "cascade"),
    Reference("todo_list", "provider_id", "user_profiles", "id", "cascade"),
    Reference("task_messages", "task_id", "tasks", "id", "cascade"),
    Reference("task_messages", "sender_id", AUTH, "id", "cascade"),
)
ORDER = ("user_profiles", "complaints", "tasks", "notifications", "task_responses", "task_proposals", "todo_list",
         "task_messages")


def delete_cascade(tables: dict[str, DataFrame], deleted: dict[str, DataFrame],
                   references: Sequence[Reference] = REFERENCES) -> dict[str, DataFrame]:
    """Remaining rows of every table after deleting ``deleted`` keys (``{table: DataFrame of key
    values in column 'key'}``; ``auth_users`` deletes accounts) and applying the cascade and
    set-null actions transitively, parents before children."""
    gone: dict[str, DataFrame] = {name: df.select(F.col("key").alias("_gone")) for name, df in deleted.items()}
    out: dict[str, DataFrame] = {}
    for name in ORDER:
        if name not in tables:
            continue
        df = tables[name]
        key = df.columns[0]
        removed = [gone[name]] if name in gone else []
        for ref in references:
            if ref.child != name or ref.parent not in gone:
                continue
            parent_keys = gone[ref.parent]
            if ref.on_delete == "cascade":
                removed.append(df.join(parent_keys, F.col(ref.column) == F.col("_gone"), "left_semi")
                               .select(F.col(key).alias("_gone")))
            else:
                hit = df.join(parent_keys.withColumnRenamed("_gone", "_null_me"),
                              F.col(ref.column) == F.col("_null_me"), "left")
                df = hit.select(*[F.when(F.col("_null_me").isNotNull(), F.lit(None)).otherwise(F.col(c)).cast(
                    df.schema[c].dataType).alias(c) if c == ref.column else F.col(c) for c in df.columns])
        if removed:
            all_removed = removed[0]
            for r in removed[1:]:
                all_removed = all_removed.unionByName(r)
            all_removed = all_removed.distinct()
            df = df.join(all_removed, F.col(key) == F.col("_gone"), "left_anti")
            gone[name] = all_removed
        out[name] = df
    return out


def logged_inserts(writes: DataFrame, table: str) -> DataFrame:
    """Full rows of ``table`` from the inserts of a write log, after the write's id (``write_id``).

    A column that the write doesn't name takes its default, the time of the write for time stamps; an explicit NULL stays.
    """
    named, given = F.json_object_keys("new_row"), F.from_json("new_row", SCHEMAS[table])
    defaults = DEFAULTS[table]
    rows = writes.where((F.col("op") == "INSERT") & (F.col("table_name") == table)).select(
        F.col("id").alias("write_id"), "row_id", "ts", F.coalesce(named, F.array()).alias("_named"), given.alias("_row"))

    def value(column: str) -> Column:
        omitted = F.col("ts") if defaults.get(column) == STAMP else F.col("row_id") if column == "id" else _default(table, column, None)
        return F.when(F.array_contains("_named", column), F.col(f"_row.{column}")).otherwise(omitted).alias(column)

    return rows.select("write_id", *[value(c) for c in SCHEMAS[table].fieldNames()])
