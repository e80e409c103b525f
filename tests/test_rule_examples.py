"""Boundary and workflow examples on small made-up rows."""

import datetime as dt


from hostelry.operators import catalog as cat
from hostelry.operators import guests as gs
from hostelry.operators import inbox
from hostelry.operators import tasks as tk
from hostelry.operators import workflow as wf
from tests.rows import action, money, table, ts

UTC = dt.timezone.utc


def test_todo_overdue_on_its_own_due_day(spark):
    todos = table(spark, "todo_list", [
        {"id": "t1", "provider_id": "p", "status": "pending", "due_date": dt.date(2026, 1, 15),
         "created_at": ts("2026-01-01T00:00:00")},
        {"id": "t2", "provider_id": "p", "status": "completed", "due_date": dt.date(2026, 1, 1),
         "created_at": ts("2026-01-02T00:00:00")},
        {"id": "t3", "provider_id": "p", "status": "pending", "due_date": None,
         "created_at": ts("2026-01-03T00:00:00")}])
    rows = {r.todo_id: r for r in tk.provider_todos(todos, dt.datetime(2026, 1, 15, 0, 0, 1, tzinfo=UTC)).collect()}
    assert rows["t1"].overdue and not rows["t2"].overdue and not rows["t3"].overdue
    assert [rows[k].position for k in ("t3", "t2", "t1")] == [1, 2, 3]


def test_stock_levels(spark):
    items = table(spark, "catalog", [{"id": str(i), "channel": "shop", "name": "x", "availability": a,
                                      "max_availability": m}
                                     for i, (a, m) in enumerate([(0, 8), (2, 12), (3, 12), (6, 12), (0, 0)])])
    levels = [r.level for r in cat.stock_levels(items).orderBy("id").collect()]
    assert levels == ["out", "low", "medium", "good", "good"]


def test_offer_not_valid_on_its_last_day_at_midnight(spark):
    items = table(spark, "catalog", [{"id": "of-1", "channel": "offers", "name": "x", "offer": {
        "code": "X", "valid_until": dt.date(2026, 12, 31), "ends_at": ts("2027-01-01T01:02:30")}}])
    r = cat.offer_validity(items, dt.datetime(2026, 12, 31, tzinfo=UTC)).collect()[0]
    assert not r.valid and (r.days, r.hours, r.minutes) == (1, 1, 2)


def test_unread_badges(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = []
    for u, unread_oldest in (("u1", 2), ("u2", 12)):
        for i in range(12):
            rows.append({"id": f"{u}-{i:02d}", "user_id": u, "type": "task_created", "message": "m",
                         "is_read": i >= unread_oldest, "created_at": base + dt.timedelta(minutes=i)})
    got = {r.user_id: (r.unread, r.label) for r in inbox.unread_badges(table(spark, "notifications", rows)).collect()}
    assert got == {"u1": (0, None), "u2": (10, "9+")}


def test_cart_replay_examples(spark):
    acts = []
    i = 0

    def add(cart, kind, payload):
        nonlocal i
        i += 1
        acts.append(action(i, kind, cart, payload, f"2026-01-01T00:00:{i:02d}"))

    add("c1", "cart_remove", {"item_id": "x"}); add("c1", "cart_add", {"item_id": "x"})
    add("c2", "cart_add", {"item_id": "x"}); add("c2", "cart_remove", {"item_id": "x"})
    add("c2", "cart_remove", {"item_id": "x"}); add("c2", "cart_add", {"item_id": "x"})
    add("c3", "cart_set", {"item_id": "x", "quantity": 5}); add("c3", "cart_remove", {"item_id": "x"})
    add("c4", "cart_add", {"item_id": "x"}); add("c4", "cart_clear", {})
    got = {(r.cart_id, r.item_id): r.quantity for r in gs.cart_state(table(spark, "app_actions", acts)).collect()}
    assert got == {("c1", "x"): 1, ("c2", "x"): 1, ("c3", "x"): 4}


def test_debounce_keeps_last_two_of_0_300_900_ms(spark):
    acts = [action(i, "profile_edit", "p1", {"field": "firstName", "value": v}, f"2026-01-01T00:00:00.{ms:03d}")
            for i, (ms, v) in enumerate([(0, "A"), (300, "An"), (900, "Ann")], start=1)]
    kept = wf.coalesce_edits(wf.profile_edits(table(spark, "app_actions", acts)))
    assert sorted((r.value, r.column) for r in kept.collect()) == [("An", "first_name"), ("Ann", "first_name")]


def test_exactly_500_ms_is_within_the_debounce(spark):
    acts = [action(1, "profile_edit", "p1", {"field": "phone", "value": "1"}, "2026-01-01T00:00:00.000"),
            action(2, "profile_edit", "p1", {"field": "phone", "value": "12"}, "2026-01-01T00:00:00.500")]
    kept = wf.coalesce_edits(wf.profile_edits(table(spark, "app_actions", acts))).collect()
    assert [r.value for r in kept] == ["12"]


def test_upcoming_birthdays(spark):
    profiles = table(spark, "user_profiles", [
        {"id": "a", "user_id": "ua", "email": "e", "role": "guest", "birthday": dt.date(1990, 3, 15)},
        {"id": "b", "user_id": "ub", "email": "e", "role": "guest", "birthday": dt.date(1992, 2, 29)},
        {"id": "c", "user_id": "uc", "email": "e", "role": "guest", "birthday": None}])
    d1 = {r.profile_id: r.days_until for r in gs.upcoming_birthdays(profiles, dt.datetime(2023, 3, 14, 12, tzinfo=UTC)).collect()}
    d2 = {r.profile_id: r.days_until for r in gs.upcoming_birthdays(profiles, dt.datetime(2023, 3, 15, 12, tzinfo=UTC)).collect()}
    assert d1["a"] == 1 and d2["a"] == 366 and "c" not in d1
    # 29 February falls on 1 March in 2023: from 14 March 2023 the next one is 29 February 2024
    assert d1["b"] == 352


def test_proposal_replay_examples(spark):
    props = table(spark, "task_proposals", [
        {"id": "p1", "task_id": "t", "provider_id": "pp", "manager_id": "m", "status": "pending",
         "quoted_price": money(100), "proposal_notes": "n", "proposed_timeline": "5 days"},
        {"id": "p2", "task_id": "t", "provider_id": "pp", "manager_id": "m", "status": "pending",
         "quoted_price": money(100), "proposal_notes": "n", "proposed_timeline": "5 days"}])
    acts = table(spark, "app_actions", [
        action(1, "proposal_action", "p1", {"role": "manager", "action": "counter", "price": 90, "notes": None},
               "2026-01-01T00:00:01"),
        action(2, "proposal_action", "p1", {"role": "manager", "action": "accept"}, "2026-01-01T00:00:02"),
        action(3, "proposal_action", "p2", {"role": "service_provider", "action": "decline", "reason": "busy"},
               "2026-01-01T00:00:03"),
        action(4, "proposal_action", "p2", {"role": "service_provider", "action": "accept"}, "2026-01-01T00:00:04")])
    got = {r.id: r for r in wf.replay_proposals(props, acts).collect()}
    assert got["p1"].status == "counter_proposed" and got["p1"].quoted_price == money(90) and got["p1"].applied == 1
    assert got["p2"].status == "declined" and got["p2"].proposal_notes == "busy" and got["p2"].applied == 1


def test_estimated_hours_reads_the_leading_number(spark):
    tasks = table(spark, "tasks", [{"id": t, "title": "x", "estimated_time": e, "created_by": "m",
                                    "created_at": ts("2026-01-01T00:00:00")}
                                   for t, e in (("a", "2 hours"), ("b", "30 min"), ("c", ""))])
    from tests.rows import change
    feed = table(spark, "row_changes", [
        change(i, f"2026-01-02T00:00:0{i}", "task_proposals", "UPDATE", f"p{t}", {"status": "pending"},
               {"status": "accepted", "task_id": t, "provider_id": "pp", "quoted_price": 125.0})
        for i, t in enumerate("abc", start=1)])
    got = {r.task_id: r.estimated_hours for r in wf.finalizations(feed, tasks).collect()}
    assert {k: (None if v is None else int(v)) for k, v in got.items()} == {"a": 2, "b": 30, "c": None}


def test_status_label(spark):
    df = spark.createDataFrame([("in_review",), ("todo",), (None,)], "s string")
    assert [r[0] for r in df.select(tk.status_label("s")).collect()] == ["In Review", "Todo", None]


def test_replay_notices_one_per_effective_status_change(spark):
    props = table(spark, "task_proposals", [
        {"id": "p1", "task_id": "t", "provider_id": "pp", "manager_id": "m", "status": "pending",
         "quoted_price": money(100)}])
    profiles = table(spark, "user_profiles", [{"id": "pp", "user_id": "u-pp", "email": "e", "role": "service_provider"}])
    acts = table(spark, "app_actions", [
        action(1, "proposal_action", "p1", {"role": "manager", "action": "counter", "price": 90}, "2026-01-01T00:00:01"),
        action(2, "proposal_action", "p1", {"role": "service_provider", "action": "counter", "price": 95},
               "2026-01-01T00:00:02"),
        action(3, "proposal_action", "p1", {"role": "service_provider", "action": "finalize", "price": 95},
               "2026-01-01T00:00:03")])
    applied = wf.applied_proposal_actions(props, acts)
    notices = wf.replay_status_notices(applied, props, profiles).orderBy("created_at").collect()
    assert [n.type for n in notices] == ["proposal_updated", "proposal_accepted"]
    assert all(n.user_id == "u-pp" for n in notices)


def test_attachments_for_todos_through_their_task(spark):
    from hostelry.operators.attachments import attachments_for
    todos = table(spark, "todo_list", [{"id": "d1", "task_id": "t1", "provider_id": "p", "status": "pending",
                                        "title": "x", "priority": "low"},
                                       {"id": "d2", "task_id": "t2", "provider_id": "p", "status": "pending",
                                        "title": "y", "priority": "low"}])
    links = spark.createDataFrame([("t1", "b"), ("t1", "a"), ("t1", "a")], "owner_id string, attachment_id string")
    files = spark.createDataFrame([("a", "a.pdf", 1), ("b", "b.png", 2)], "id string, name string, size long")
    got = {r.id: [f.id for f in r.attachments_list] for r in attachments_for(todos, links, files, "task_id").collect()}
    assert got == {"d1": ["a", "b"], "d2": []}


def test_recent_rows_top_k_and_full_listing(spark):
    from hostelry.functions.rank import recent_rows
    df = spark.createDataFrame([(str(i), "g", i) for i in range(6)], "id string, g string, t int")
    top = [r.id for r in recent_rows(df, "t", 2, ["g"]).orderBy("position").collect()]
    full = [r.id for r in recent_rows(df, "t").orderBy("position").collect()]
    assert top == ["5", "4"] and full == ["5", "4", "3", "2", "1", "0"]


def test_message_attachment_rule_needs_message_access(spark):
    from hostelry.operators.access import visible_message_attachments
    # accounts, tasks and messages made up for the test
    profiles = table(spark, "user_profiles", [{"id": "pp", "user_id": "u-prov", "email": "e", "role": "service_provider"},
                                              {"id": "pa", "user_id": "u-asg", "email": "e", "role": "service_provider"},
                                              {"id": "pm", "user_id": "u-mgr", "email": "e", "role": "manager"}])
    tasks = table(spark, "tasks", [{"id": "t1", "title": "x", "created_by": "u-mgr", "assigned_to": "pa",
                                    "created_at": ts("2026-01-01T00:00:00")}])
    messages = table(spark, "task_messages", [{"id": "m1", "task_id": "t1", "sender_id": "u-asg",
                                               "sender_role": "service_provider", "message_text": "hi"}])
    proposals = table(spark, "task_proposals", [{"id": "q1", "task_id": "t1", "provider_id": "pp", "manager_id": "u-mgr",
                                                 "status": "pending"}])
    links = spark.createDataFrame([("m1", "f1")], "message_id string, attachment_id string")
    got = sorted(r.viewer_id for r in visible_message_attachments(links, messages, proposals, tasks, profiles).collect())
    # the quoting provider is a candidate but cannot read the message itself
    assert got == ["u-asg", "u-mgr"]


def test_fan_out_reaches_every_recipient(spark):
    from hostelry.functions.fanout import fan_out
    rows = spark.createDataFrame([("c1",), ("c2",)], "id string")
    recipients = spark.createDataFrame([(f"m{i}",) for i in range(10_001)], "manager string")
    assert fan_out(rows, recipients).distinct().count() == 20_002
