"""Snapshot maintenance: defaults, idempotent loads and upserts, patches, cascades without orphans.

All rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from hostelry.operators import quality as qc
from hostelry.operators import snapshots as sn
from hostelry.operators import tasks as tk
from hostelry.sources.tables import Tables
from tests.rows import money, table, ts

AS_OF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def test_append_applies_defaults_but_keeps_explicit_nulls(spark):
    target = table(spark, "complaints", [])
    rows = spark.createDataFrame([("Ann", "a@b.c", "101", "Noise", "loud", None)],
                                 "guest_name string, email string, room_number string, complaint_type string, "
                                 "description string, user_id string")
    out = sn.append_rows(target, rows, "complaints", AS_OF).collect()[0]
    assert (out.priority, out.status, out.attachments, out.user_id) == ("medium", "open", [], None)
    assert out.id and out.created_at is not None


def test_insert_if_absent_is_idempotent(spark):
    target = table(spark, "notifications", [{"id": "n1", "user_id": "u", "type": "t", "message": "m"}])
    batch = table(spark, "notifications", [{"id": "n1", "user_id": "x", "type": "t", "message": "m"},
                                           {"id": "n2", "user_id": "u", "type": "t", "message": "first"},
                                           {"id": "n2", "user_id": "u", "type": "t", "message": "second"}])
    once = sn.insert_if_absent(target, batch, "id", [F.col("message")])
    twice = sn.insert_if_absent(once, batch, "id", [F.col("message")])
    assert sorted((r.id, r.message) for r in once.collect()) == [("n1", "m"), ("n2", "first")]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_upsert_overwrites_supplied_columns_only(spark):
    target = table(spark, "task_proposals", [{"id": "p1", "task_id": "t", "provider_id": "pp", "manager_id": "m",
                                              "status": "pending", "quoted_price": money(10),
                                              "created_at": ts("2026-01-01T00:00:00")}])
    rows = spark.createDataFrame([("p1", "accepted", None), ("p2", "pending", None)],
                                 "id string, status string, proposal_notes string")
    once = sn.upsert_rows(target, rows, "id", as_of=AS_OF)
    got = {r.id: r for r in once.collect()}
    assert got["p1"].status == "accepted" and got["p1"].quoted_price == money(10)
    assert got["p1"].created_at is not None and got["p2"].task_id is None
    assert sorted(sn.upsert_rows(once, rows, "id", as_of=AS_OF).collect()) == sorted(once.collect())


def test_update_rows_latest_patch_wins_and_null_sets_null(spark):
    target = table(spark, "user_profiles", [{"id": "a", "user_id": "ua", "email": "e", "role": "guest",
                                             "first_name": "Ann", "phone": "1"}])
    patches = spark.createDataFrame(
        [("a", "first_name", "Anna", ts("2026-01-01T00:00:01"), 1), ("a", "first_name", "Annie", ts("2026-01-01T00:00:02"), 2),
         ("a", "phone", None, ts("2026-01-01T00:00:03"), 3), ("zz", "phone", "9", ts("2026-01-01T00:00:04"), 4)],
        "key string, column string, value string, ts timestamp, seq long")
    out = sn.update_rows(target, patches, "id").collect()
    assert len(out) == 1 and (out[0].first_name, out[0].phone) == ("Annie", None)
    assert out[0].updated_at == dt.datetime(2026, 1, 1, 0, 0, 3)


def test_cascade_from_accounts_leaves_no_orphans(spark, sf_dir):
    t = Tables(spark, sf_dir)
    tables = {name: t.get(name) for name in sn.ORDER}
    victims = t.user_profiles.where(F.col("role") == "service_provider").select(F.col("user_id").alias("key")).limit(5)
    after = sn.delete_cascade(tables, {"auth_users": victims})
    before_orphans = qc.orphan_references(tables).count()
    after_orphans = qc.orphan_references(after)
    gone_profiles = tables["user_profiles"].count() - after["user_profiles"].count()
    assert gone_profiles >= 5
    # no new orphans: every child of a removed profile or account went with it or was set NULL
    assert after_orphans.count() <= before_orphans
    again = sn.delete_cascade(after, {"auth_users": victims})
    assert all(again[n].count() == after[n].count() for n in after)


def test_negotiation_chat_admits_attachments_without_text(spark):
    msgs = table(spark, "task_messages", [
        {"id": "m1", "task_id": "t", "sender_id": "s", "sender_role": "manager", "message_text": " ",
         "attachments": [{"id": "f", "name": "a.pdf", "size": 3}]},
        {"id": "m2", "task_id": "t", "sender_id": "s", "sender_role": "manager", "message_text": "", "attachments": []}])
    got = {r.id: r.admitted for r in tk.message_admission(msgs, None, mode="negotiation").collect()}
    assert got == {"m1": True, "m2": False}
