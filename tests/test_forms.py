"""Forms turned into rows. All records are made up for the tests."""

import random

from pyspark.sql import functions as F

from hostelry.functions.graph import connected_components
from hostelry.operators import access as ac
from hostelry.operators import forms as fm
from hostelry.plans import forms
from hostelry.session import checkpointed
from tests.rows import money, table, ts


def test_drafts_take_untouched_fields_from_their_complaint(spark, tmp_path):
    draft = {"assigned_category": "external", "assignee_text": "v@x.io", "created_by": "m1"}
    table(spark, "portal_records", [
        {"id": "d1", "kind": "task_draft", "task_draft": draft | {"complaint_id": "c1", "category": "", "due_date": "2026-03-01", "budget_text": " 75.005 EUR"}},
        {"id": "d2", "kind": "task_draft", "task_draft": draft | {"complaint_id": "gone", "title": "", "priority": " ", "assignee_text": ""}},
        {"id": "d3", "kind": "task_draft", "task_draft": draft | {"complaint_id": "c1", "title": "", "budget_text": "EUR 75"}},
        {"id": "x", "kind": "post"}]).write.parquet(f"{tmp_path}/portal_records.parquet")
    table(spark, "complaints", [{"id": "c1", "room_number": "412B", "complaint_type": "Noise", "description": "loud", "priority": "high",
                                 "attachments": [{"id": "f1"}, {"id": None}, {"id": "f1"}]}]).write.parquet(f"{tmp_path}/complaints.parquet")
    table(spark, "user_profiles", [{"id": "pp", "user_id": "up", "email": "v@x.io", "service_category": "external"}]).write.parquet(
        f"{tmp_path}/user_profiles.parquet")
    got = {r.draft_id: r for r in forms.task_intake(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert got["d1"].title == "Address: Noise - 412B" and got["d1"].priority == "high" and got["d1"].errors == []
    assert got["d1"].assigned_to == "pp" and got["d1"].budget == money("75.01")
    assert got["d2"].errors == ["title", "assignee_text"] and got["d2"].complaint_id is None and not got["d2"].is_from_complaint
    assert got["d3"].errors == ["title"] and got["d3"].budget is None
    tasks = spark.read.parquet(f"{tmp_path}/out/tasks").collect()
    assert [(t.id, t.status, t.category, str(t.due_date)) for t in tasks] == [("d1", "todo", None, "2026-03-01")]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/task_attachments").collect()] == [("d1", "f1")]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 2


def test_only_proposals_open_a_quote(spark):
    tasks = table(spark, "tasks", [{"id": "t1", "created_by": "m1"}])
    typed = {"task_id": "t1", "provider_id": "p", "reason": "busy", "notes": "can do", "price": "60 per hour", "timeline": "2 days",
             "submitted_at": ts("2026-01-02T00:00:00")}
    records = table(spark, "portal_records", [
        {"id": a, "kind": "response", "response": typed | {"action": a}} for a in ("accept", "decline", "propose", "", "Accept")] + [
        {"id": "lost", "kind": "response", "response": typed | {"action": "accept", "task_id": "gone"}}])
    recorded = fm.record_responses(fm.records_of(records, "response", "submission_id"), tasks)
    assert {r.id: r.response_message for r in fm.response_rows(recorded).collect()} == {"accept": None, "decline": "busy", "propose": "can do"}
    quotes = fm.quote_rows(recorded).collect()
    assert [(q.manager_id, q.status, q.quoted_price, q.proposed_timeline) for q in quotes] == [("m1", "pending", money(60), "2 days")]


def test_upload_rounds_match_a_replay(spark):
    rng, rows = random.Random(3), []
    for form in range(40):
        folder = rng.choice(["tasks", "negotiations"])
        for turn in range(rng.randint(1, 30)):
            for _ in range(rng.choice([1, 1, 2, 3, 6, 11])):
                rows.append({"id": str(len(rows)), "form_id": str(form), "round": turn * 3, "folder": folder, "name": "a.pdf", "filename": "k",
                             "size": rng.choice([0, 25 << 20, (25 << 20) + 1, (50 << 20) + 1]),
                             "url": rng.choice(["https://x.io/a", "http://x.io/b", "https:///a", "/a", None, "https://x.io/null"])})
    expected, held = {}, {}
    for form, turn in sorted({(r["form_id"], r["round"]) for r in rows}):
        files = [r for r in rows if (r["form_id"], r["round"]) == (form, turn)]
        most, size = (5, 25 << 20) if files[0]["folder"] == "negotiations" else (10, 50 << 20)
        earlier = held.get(form, 0)
        for r in files:
            reason = ("too_many_files" if earlier + len(files) > most else "too_large" if r["size"] > size
                      else None if r["url"] in ("https://x.io/a", "http://x.io/b") else "invalid_url")
            expected[r["id"]] = (earlier, reason)
            held[form] = held.get(form, 0) + (reason is None)
    judged = fm.admit_rounds(table(spark, "uploads", rows))
    assert {r.id: (r.earlier, r.reason) for r in judged.collect()} == expected
    files = fm.uploaded_attachments(judged)
    assert files.count() == sum(reason is None for _, reason in expected.values())
    assert files.where("mime_type <> 'application/pdf'").count() == 0


def test_staff_drafts_get_a_checklist_and_a_due_time(spark):
    drafts = fm.records_of(table(spark, "portal_records", [
        {"id": "s1", "kind": "staff_draft", "staff_draft": {"title": "Fix", "assign_to": "p", "checklist": ["", "a", " "], "due_date": "2026-01-02", "due_time": "21:30"}},
        {"id": "s2", "kind": "staff_draft", "staff_draft": {"title": " ", "assign_to": "", "checklist": [" "], "due_date": "", "due_time": "21:30"}},
        {"id": "s3", "kind": "staff_draft", "staff_draft": {"title": "x", "assign_to": "p", "due_date": "2026-01-02", "due_time": ""}}]),
        "staff_draft", "draft_id")
    got = {r.draft_id: (r.checklist, r.due_at and r.due_at.isoformat(), r.errors) for r in fm.prepare_staff_tasks(
        drafts).withColumn("due_at", F.col("due_at").cast("timestamp_ntz")).collect()}
    assert got == {"s1": (["a"], "2026-01-02T21:30:00", []), "s2": (["Task pending"], None, ["title", "assign_to"]),
                   "s3": (["Task pending"], "2026-01-02T00:00:00", [])}


def test_write_rules(spark):
    profiles = table(spark, "user_profiles", [{"id": "pm", "user_id": "boss", "role": "manager"}, {"id": "pv", "user_id": "vera", "role": "service_provider"}])
    tasks = table(spark, "tasks", [{"id": "t", "created_by": "boss", "assigned_to": "pv"}])
    own, other = '{"user_id": "gus"}', '{"user_id": "eve"}'
    vera = '{"task_id": "t", "provider_id": "pv"}'
    cases = [("user_profiles", "INSERT", "gus", None, own, True), ("user_profiles", "UPDATE", "gus", own, own, True),
             ("user_profiles", "UPDATE", "gus", own, other, False), ("user_profiles", "UPDATE", "boss", own, own, False),
             ("complaints", "INSERT", None, None, own, True), ("complaints", "UPDATE", "gus", own, own, True),
             ("complaints", "UPDATE", "gus", other, own, False), ("complaints", "UPDATE", "boss", own, other, True),
             ("complaints", "DELETE", "boss", own, None, False), ("tasks", "INSERT", "gus", None, "{}", False),
             ("tasks", "UPDATE", "boss", "{}", "{}", True), ("task_responses", "INSERT", "vera", None, vera, True),
             ("task_responses", "INSERT", "boss", None, vera, False), ("todo_list", "UPDATE", "vera", vera, vera, True),
             ("task_message_attachments", "INSERT", "boss", None, "{}", False)]
    log = table(spark, "write_log", [{"id": str(n), "table_name": t, "op": op, "actor_id": who, "old_row": old, "new_row": new}
                                     for n, (t, op, who, old, new, _) in enumerate(cases)])
    got = {int(r.id): r.allowed for r in ac.authorize_writes(log, tasks, profiles).collect()}
    assert got == {n: case[-1] for n, case in enumerate(cases)}


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(n, n + 1) for n in range(40)]
    star = [(100, n) for n in range(101, 130)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (500, 500)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, checkpointed).collect()}
    assert got == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 130)}
    assert connected_components(links.limit(0), checkpointed).count() == 0
