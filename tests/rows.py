"""Build small typed tables for tests from partial row dicts (missing columns are NULL)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from hostelry.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def action(i: int, kind: str, target: str | None, payload: dict, at: str, actor: str | None = "u1") -> dict:
    return {"action_id": f"a{i}", "seq": i, "ts": ts(at), "actor_id": actor, "kind": kind, "target_id": target,
            "payload": json.dumps(payload)}


def change(seq: int, at: str, table_name: str, op: str, row_id: str, old: dict | None, new: dict | None) -> dict:
    return {"seq": seq, "ts": ts(at), "table_name": table_name, "op": op, "row_id": row_id,
            "old_row": None if old is None else json.dumps(old), "new_row": None if new is None else json.dumps(new)}
