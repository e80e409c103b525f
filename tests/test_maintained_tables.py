"""Tables kept by streams, and rules around them; all rows here are made up for the tests."""

import os
import random
import tempfile

from hostelry.functions.time import utc_date
from hostelry.operators.billing import room_charges, stay_folios
from hostelry.operators.changes import feed_findings
from hostelry.operators.commerce import price_bookings
from hostelry.operators.forms import admit_rounds
from hostelry.operators.guests import TIERS, loyalty_status, tier_changes
from hostelry.operators.quality import duplicate_keys
from hostelry.operators.reports import occupancy_calendar
from hostelry.streaming.automation import task_automation_stream
from hostelry.streaming.counters import counters, summarize_days
from hostelry.streaming.keyed import KeyedTable, hash_bucket
from tests.rows import change, money, table, ts


def test_a_batch_rewrites_only_its_buckets_and_may_run_again(spark):
    kept = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-"), "id string, n bigint")

    def rows(values):
        return spark.createDataFrame(values, "id string, n bigint").withColumn("bucket", hash_bucket(32, "id"))

    def largest(both):
        return both.groupBy("id", "bucket").agg({"n": "max"}).withColumnRenamed("max(n)", "n")

    assert kept.read().count() == 0
    kept.update(rows([(str(k), k) for k in range(200)]), 0, largest)
    for _ in range(2):  # the second time stands for a batch that is run again
        assert len(kept.update(rows([("7", 900), ("7", 3), ("new", 1)]), 1, largest)) <= 2
    assert {(r.id, r.n) for r in kept.read().collect()} == {(str(k), 900 if k == 7 else k) for k in range(200)} | {("new", 1)}
    assert len([d for d in os.listdir(f"{kept.path}/rows/batch=1") if d.startswith("bucket=")]) <= 2
    assert kept.read(before=1).count() == 200


def test_day_summaries_equal_a_counter_that_stops_at_zero(spark):
    draw, steps, expected = random.Random(2), [], {}
    for user in ("a", "b", "c"):
        count = 0
        for k in range(80):
            delta = draw.choice([1, -1, -1, 0])
            count = max(count + delta, 0)
            steps.append((user, ts(f"2026-01-{1 + k // 9:02d}T00:{k % 9:02d}:00"), k, delta))
        expected[user] = count
    frame = spark.createDataFrame(steps, "user_id string, ts timestamp, seq bigint, delta bigint")
    days = summarize_days(frame.withColumn("bucket", utc_date("ts").cast("string")))
    assert {r.user_id: r.unread for r in counters(days).collect()} == expected


def feed_of(spark, *files):
    path = tempfile.mkdtemp(prefix="feed-") + "/row_changes.parquet"
    for rows in files:
        table(spark, "row_changes", rows).coalesce(1).write.mode("append").parquet(path)
    return path


def test_new_and_accepted_tasks_notify_once(spark):
    profiles = table(spark, "user_profiles", [{"id": "p1", "user_id": "u1", "role": "service_provider"},
                                              *({"id": f"m{k}", "user_id": f"boss{k}", "role": "manager"} for k in range(3))])
    tasks = table(spark, "tasks", [{"id": "t1", "title": "Fix tap", "priority": "high", "category": "operations", "budget": money(80),
                                    "estimated_time": "2 hours"}])
    new = change(5, "2026-01-01T10:00:00", "tasks", "INSERT", "t1", None, {"title": "Fix tap", "assigned_to": "p1", "created_by": "boss0"})
    accept = change(6, "2026-01-01T11:00:00", "task_responses", "INSERT", "r1", None, {"action": "accept", "task_id": "t1", "provider_id": "p1"})
    decline = change(7, "2026-01-01T12:00:00", "task_responses", "INSERT", "r2", None, {"action": "decline", "task_id": "t1", "provider_id": "p1"})
    other = change(3, "2026-01-01T09:00:00", "tasks", "INSERT", "t1", None, {"title": "Mend tap", "assigned_to": None, "created_by": "boss0"})
    expected = [("r1", "u1", "todo_created", "A todo list entry has been created for your accepted task"),
                ("t1", "boss1", "task_created", "New task created: Fix tap"), ("t1", "boss2", "task_created", "New task created: Fix tap"),
                ("t1", "u1", "task_assigned", "New task assigned to you: Fix tap")]
    base, feed = tempfile.mkdtemp(prefix="automation-"), feed_of(spark, [new, accept], [accept, decline])

    def run():
        notices, todos = task_automation_stream(spark, feed, tasks, profiles, base, 1)
        return sorted((n.source_id, n.user_id, n.type, n.message) for n in notices.collect()), todos.collect()

    for _ in range(2):  # the second run resumes and finds nothing new
        notices, todos = run()
        assert notices == expected
        assert [(t.source_id, t.provider_id, t.status, t.title, t.priority, t.details.category, t.details.budget) for t in todos] == [
            ("r1", "p1", "pending", "Fix tap", "high", "operations", money(80))]
    table(spark, "row_changes", [other]).coalesce(1).write.mode("append").parquet(feed)  # the same task again, with a lower number
    assert [n for n in run()[0] if n[0] == "t1"] == [("t1", f"boss{k}", "task_created", "New task created: Mend tap") for k in (1, 2)]


def test_tiers_come_from_a_table(spark):
    tiers = spark.createDataFrame([("Gold", 100), ("Basic", 0), ("Silver", 50)], TIERS)
    ledger = spark.createDataFrame([("m", f"s{k}", "earn", p, ts(f"2026-01-0{k + 1}T00:00:00"), b) for k, (p, b) in enumerate(
        [(40, 40), (70, 110), (-50, 60), (-90, -30), (5, -25)])], "member_id string, source_id string, kind string, points long, ts timestamp, balance long")
    assert [(r.source_id, r.from_tier, r.to_tier) for r in tier_changes(ledger, tiers).orderBy("ts").collect()] == [
        ("s1", "Basic", "Gold"), ("s2", "Gold", "Silver"), ("s3", "Silver", "Basic")]
    status = loyalty_status(ledger, tiers).first()
    assert (status.balance, status.tier, status.next_threshold, status.points_to_next) == (-25, "Basic", 50, 75)


def test_calendar_holds_empty_nights_and_months(spark):
    rooms = table(spark, "catalog", [{"id": "rm-1", "channel": "rooms", "name": "Deluxe", "price": money(100)}])
    stay = {"channel": "rooms", "room_id": "rm-1", "status": "confirmed"}
    orders = table(spark, "guest_orders", [
        stay | {"id": "o1", "check_in": ts("2026-01-30T15:00:00"), "check_out": ts("2026-02-02T10:00:00")},
        stay | {"id": "o2", "status": None, "check_in": ts("2026-03-05T15:00:00"), "check_out": ts("2026-03-06T10:00:00")}])
    got = {(r.grain, r.period.isoformat()): r for r in occupancy_calendar(orders, rooms, 10).collect()}
    assert len(got) == 31 + 28 + 31 + 3
    assert [got["month", f"2026-0{m}-01"].sold for m in (1, 2, 3)] == [2, 1, 1]
    assert got["month", "2026-02-01"].available == 280 and got["month", "2026-02-01"].room_revenue == money(100)
    assert got["day", "2026-02-02"].sold == 0 and got["day", "2026-02-02"].adr is None and got["day", "2026-01-31"].adr == 100
    assert occupancy_calendar(orders.where("false"), rooms, 10).count() == 0


def test_exact_values_at_the_edges(spark):
    rows = table(spark, "notifications", [{"id": "n1", "created_at": ts(f"2026-01-01T00:00:00.000{k}")} for k in (100, 600)])
    assert [r.identical for r in duplicate_keys(rows, "notifications", "id").collect()] == [False]
    rooms = table(spark, "catalog", [{"id": "rm-1", "channel": "rooms", "name": "Deluxe", "price": money("100.70")}])
    order = table(spark, "guest_orders", [{"id": "o1", "channel": "rooms", "room_id": "rm-1", "check_in": ts("2026-01-01T12:00:00"),
                                           "check_out": ts("2026-01-02T12:00:00"), "points": 9000, "use_points": True}])
    assert price_bookings(order, rooms).first().points_used == 1510
    files = table(spark, "uploads", [{"id": f"f{k}", "form_id": "a", "round": k, "folder": "tasks", "url": "https://a.example/x", "size": size}
                                     for k, size in ((1, None), (2, 5))])
    assert [(r.earlier, r.reason) for r in admit_rounds(files).orderBy("round").collect()] == [(0, None), (1, None)]


def test_room_charges_go_to_the_stay_they_fall_in(spark):
    rooms = table(spark, "catalog", [{"id": "rm-1", "channel": "rooms", "name": "Deluxe", "price": money(100)},
                                     {"id": "sp-1", "channel": "shop", "name": "Robe", "price": money(100)}])
    stay = {"channel": "rooms", "room_id": "rm-1", "status": "checked_out", "guest_id": "g"}
    charge = {"channel": "shop", "status": "placed", "guest_id": "g", "payment_method": "room_charge", "lines": [{"item_id": "sp-1", "quantity": 1}]}
    orders = table(spark, "guest_orders", [
        stay | {"id": "s1", "check_in": ts("2026-01-01T12:00:00"), "check_out": ts("2026-01-09T12:00:00")},
        stay | {"id": "s2", "check_in": ts("2026-01-03T12:00:00"), "check_out": ts("2026-01-04T12:00:00")},
        stay | {"id": "s3", "check_in": ts("2026-01-03T12:00:00"), "check_out": ts("2026-01-04T12:00:00")},
        stay | {"id": "s4", "check_in": None, "check_out": ts("2026-01-04T12:00:00")},
        charge | {"id": "c1", "placed_at": ts("2026-01-04T12:00:00")}, charge | {"id": "c2", "placed_at": ts("2026-01-04T12:00:01")},
        charge | {"id": "c3", "placed_at": ts("2026-02-01T00:00:00")}, charge | {"id": "c4", "placed_at": ts("2026-01-05T00:00:00"), "guest_id": None},
        charge | {"id": "c5", "placed_at": ts("2026-01-05T00:00:00"), "payment_method": "card"}])
    charges = room_charges(orders, rooms)
    assert {r.id: r.stay_id for r in charges.collect()} == {"c1": "s2", "c2": "s1", "c3": None, "c4": None}
    bills = {r.stay_id: r for r in stay_folios(orders, rooms, charges).collect()}
    assert {s: (b.charges, float(b.charges_total)) for s, b in bills.items()} == {"s1": (1, 108), "s2": (1, 108), "s3": (0, 0), "s4": (0, 0)}
    assert bills["s2"].total == bills["s2"].room_total + 108 and bills["s3"].room_total == money(115)


def test_feed_and_table_are_compared_by_value(spark):
    proposal = {"quoted_price": money(80), "status": "pending", "updated_at": ts("2026-01-01T10:00:00")}
    same = {"quoted_price": 80.0, "status": "pending", "proposal_notes": None, "updated_at": "2026-01-01T11:00:00+01:00", "colour": "red"}
    rows = table(spark, "task_proposals", [proposal | {"id": i} for i in ("same", "other", "gone", "silent")])
    events = [change(1, "2026-01-01T10:00:00", "task_proposals", "INSERT", i, None, same) for i in ("same", "other", "gone", "lost")]
    events += [change(3, "2026-01-03T10:00:00", "task_proposals", "UPDATE", "other", same, same | {"status": "accepted", "proposal_notes": "x"}),
               change(2, "2026-01-02T10:00:00", "task_proposals", "UPDATE", "other", same, same),
               change(4, "2026-01-02T10:00:00", "task_proposals", "DELETE", "gone", same, None)]
    found = {r.row_id: (r.finding, r.columns) for r in feed_findings(table(spark, "row_changes", events), rows, "task_proposals").collect()}
    assert found == {"lost": ("missing", []), "gone": ("undeleted", []), "other": ("different", ["proposal_notes", "status"])}
