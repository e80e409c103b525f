"""Window forms of ordered folds agree with plain sequential folds on random logs.

The logs are random, made up for the tests.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import Window

from hostelry.functions.rank import positions, running_sum
from hostelry.operators import changes as ch
from hostelry.operators import guests as gs
from hostelry.operators import workflow as wf
from tests.rows import action, change, money, table

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

cart_event = st.tuples(st.sampled_from(["c1", "c2"]), st.sampled_from(["cart_add", "cart_remove", "cart_set",
                                                                        "cart_delete", "cart_clear"]),
                       st.sampled_from(["x", "y"]), st.integers(-2, 4), st.integers(0, 5))


def fold_carts(events):
    carts = {}
    for cart, kind, item, qty, _ in events:
        c = carts.setdefault(cart, {})
        if kind == "cart_add":
            c[item] = c.get(item, 0) + 1
        elif kind == "cart_remove":
            c[item] = max(0, c.get(item, 0) - 1)
        elif kind == "cart_set":
            c[item] = qty if qty > 0 else 0
        elif kind == "cart_delete":
            c[item] = 0
        else:
            c.clear()
    return {(cart, item): q for cart, items in carts.items() for item, q in items.items() if q > 0}


@SETTINGS
@given(st.lists(cart_event, min_size=1, max_size=25))
def test_cart_state_matches_sequential_fold(spark, events):
    # the same second for several events: order then falls to seq
    rows = [action(i, kind, cart, {"item_id": item, "quantity": qty} if kind != "cart_clear" else {},
                   (BASE + dt.timedelta(seconds=sec * 10 + i // 3)).isoformat()[:19])
            for i, (cart, kind, item, qty, sec) in enumerate(events, start=1)]
    ordered = sorted(zip(rows, events), key=lambda p: (p[0]["ts"], p[0]["seq"]))
    expected = fold_carts([e for _, e in ordered])
    got = {(r.cart_id, r.item_id): r.quantity for r in gs.cart_state(table(spark, "app_actions", rows)).collect()}
    assert got == expected


note_event = st.tuples(st.sampled_from(["u1", "u2"]), st.sampled_from(["INSERT", "READ", "NOOP"]),
                       st.integers(0, 20))


@SETTINGS
@given(st.lists(note_event, min_size=1, max_size=30))
def test_unread_counter_matches_sequential_fold(spark, events):
    rows = []
    for i, (user, kind, minute) in enumerate(events, start=1):
        at = (BASE + dt.timedelta(minutes=minute)).isoformat()[:19]
        if kind == "INSERT":
            rows.append(change(i, at, "notifications", "INSERT", f"n{i}", None, {"user_id": user, "is_read": False}))
        else:
            rows.append(change(i, at, "notifications", "UPDATE", f"n{i}", {"user_id": user, "is_read": False},
                               {"user_id": user, "is_read": kind == "READ"}))
    counters = {}
    for r, (user, kind, _) in sorted(zip(rows, events), key=lambda p: (p[0]["ts"], p[0]["seq"])):
        d = 1 if kind == "INSERT" else (-1 if kind == "READ" else 0)
        counters[user] = max(0, counters.get(user, 0) + d)
    got = {r.user_id: r.unread for r in ch.unread_counters(table(spark, "row_changes", rows)).collect()}
    assert got == counters


proposal_action = st.tuples(st.sampled_from(["manager", "service_provider"]),
                            st.sampled_from(["accept", "decline", "counter", "finalize"]),
                            st.one_of(st.none(), st.integers(50, 150)), st.one_of(st.none(), st.sampled_from(["a", "b"])))


def fold_proposal(status, price, notes, timeline, actions):
    applied = 0
    for role, act, p, n in actions:
        ok = status == "pending" if role == "manager" else status in ("pending", "counter_proposed")
        if not ok:
            continue
        applied += 1
        if act == "accept":
            status = "accepted"
        elif act == "decline":
            status = "declined"
            if n is not None and n.strip():
                notes = n
        elif act == "counter":
            status = "counter_proposed"
            if p is not None:
                price = p
            if n is not None:
                notes = n
                if role == "service_provider":
                    timeline = "Counter: " + n
        else:
            status, price, notes, timeline = "accepted", p, n, None
    return status, price, notes, timeline, applied


@SETTINGS
@given(st.sampled_from(["pending", "counter_proposed", "accepted"]), st.lists(proposal_action, max_size=6))
def test_proposal_replay_matches_sequential_fold(spark, start, actions):
    props = table(spark, "task_proposals", [{"id": "p", "task_id": "t", "provider_id": "pp", "manager_id": "m",
                                             "status": start, "quoted_price": money(100), "proposal_notes": "n0",
                                             "proposed_timeline": "t0"}])
    rows = []
    for i, (role, act, p, n) in enumerate(actions, start=1):
        payload = {"role": role, "action": act, "price": p, "notes": n, "reason": n}
        if act == "finalize":
            payload["timeline"] = None
        rows.append(action(i, "proposal_action", "p", payload, (BASE + dt.timedelta(seconds=i)).isoformat()[:19]))
    acts = table(spark, "app_actions", rows) if rows else table(spark, "app_actions", [])
    r = wf.replay_proposals(props, acts).collect()[0]
    status, price, notes, timeline, applied = fold_proposal(start, 100, "n0", "t0", actions)
    assert (r.status, None if r.quoted_price is None else int(r.quoted_price), r.proposal_notes,
            r.proposed_timeline, r.applied) == (status, price, notes, timeline, applied)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 5), st.integers(-3, 3)), max_size=40),
       st.integers(1, 6))
def test_skew_safe_ranks_and_sums_match_windows(spark, rows, parts):
    df = spark.createDataFrame([(g, t, i, v) for i, (g, t, v) in enumerate(rows)], "g string, t int, id int, v int")
    df = df.repartition(parts)
    w = Window.partitionBy("g").orderBy("t", "id")
    expect_pos = {r.id: r.p for r in df.select("id", F.row_number().over(w).alias("p")).collect()}
    expect_sum = {r.id: r.s for r in df.select("id", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))
                                                 .alias("s")).collect()}
    got_pos = {r.id: r.position for r in positions(df, ["g"], [F.col("t"), F.col("id")]).collect()}
    got_sum = {r.id: r.running for r in running_sum(df, ["g"], [F.col("t"), F.col("id")], "v").collect()}
    assert got_pos == expect_pos and got_sum == expect_sum
