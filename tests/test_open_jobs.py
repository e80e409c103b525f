"""Jobs whose output no single formula fixes, checked against their parts or brute force."""

import collections

from pyspark.sql import functions as F

from hostelry.operators import attachments as at
from hostelry.operators import tasks as tk
from hostelry.plans import access, commerce, quality, registry, reports, workflow
from hostelry.sources.tables import Tables
from tests.rows import table


def test_access_audit_is_the_union_of_the_table_rules(spark, sf_dir):
    audit = access.access_audit(spark, sf_dir)
    c = audit.where("table_name = 'complaints'").select("viewer_id", F.col("row_id").alias("complaint_id"))
    assert c.subtract(access.complaint_visibility(spark, sf_dir)).count() == 0
    assert access.complaint_visibility(spark, sf_dir).subtract(c).count() == 0
    rows = audit.where(F.col("table_name").isin("task_responses", "task_proposals", "todo_list", "task_messages"))
    assert rows.subtract(access.task_row_visibility(spark, sf_dir)).count() == 0
    t = Tables(spark, sf_dir)
    own = audit.where("table_name = 'notifications'")
    assert own.count() == t.notifications.join(t.user_profiles.select(F.col("user_id").alias("u")).distinct(),
                                               F.col("user_id") == F.col("u"), "left_semi").count()


def test_outbox_is_a_bag_union_with_unique_ids(spark, sf_dir):
    out = workflow.notification_outbox(spark, sf_dir)
    n = out.count()
    assert n == out.select("id").distinct().count()
    parts = (workflow.task_creation_notices(spark, sf_dir).count()
             + workflow.assignment_change_notices(spark, sf_dir).count()
             + workflow.proposal_status_notices(spark, sf_dir).count())
    assert n > parts


def test_checkout_pricing_agrees_with_the_channel_jobs(spark, sf_dir):
    receipts = commerce.checkout_pricing(spark, sf_dir)
    assert receipts.count() == Tables(spark, sf_dir).guest_orders.count()
    dining = commerce.dining_pricing(spark, sf_dir).select("order_id", F.col("total").alias("t"))
    joined = receipts.join(dining, "order_id")
    assert joined.where(F.col("total") != F.col("t")).count() == 0 and joined.count() > 0


def test_quality_audit_splits_every_row(spark, sf_dir):
    audit = {r.table_name: r for r in quality.table_quality_audit(spark, sf_dir).collect()}
    t = Tables(spark, sf_dir)
    for name, r in audit.items():
        assert r.rows == t.get(name).count() == r.accepted + r.quarantined
    bad_tasks = quality.task_constraint_check(spark, sf_dir).where("not valid").count()
    assert audit["tasks"].quarantined >= bad_tasks


def records(spark, root, kind):
    return [r[kind] for r in Tables(spark, root).portal_records.where(F.col("kind") == kind).collect()]


def test_vendor_accounts_brute_force(spark, sf_dir):
    got = {r.vendor_id: r for r in reports.vendor_accounts(spark, sf_dir).collect()}
    amounts, tasks = collections.Counter(), collections.defaultdict(set)
    for invoice in records(spark, sf_dir, "invoice"):
        amounts[invoice.vendor_id, invoice.status] += invoice.amount or 0
        tasks[invoice.vendor_id] |= set(invoice.tasks or [])
    assert tasks
    for vendor, billed in tasks.items():
        row = got[vendor]
        assert (row.paid_amount, row.pending_amount, row.overdue_amount) == tuple(
            amounts[vendor, s] for s in ("paid", "pending", "overdue"))
        assert row.tasks_billed == len(billed - {None})


def test_trending_tags_brute_force(spark, sf_dir):
    counts = collections.Counter(t for post in records(spark, sf_dir, "post") for t in set(post.tags or []) - {None})
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = [(r.tag, r.posts) for r in reports.trending_tags(spark, sf_dir).orderBy("rank").collect()]
    assert got == expected


def test_video_playback_prefers_ready_streams(spark):
    # uploads made up for the test
    uploads = table(spark, "uploads", [{"id": str(n), "name": name, "filename": f"tasks/{name}", "url": f"https://x/{name}"}
                                       for n, name in enumerate(("a.mp4", "b.mov", "c.webm", "d.mp4", "e.pdf"))])
    processing = table(spark, "video_uploads", [
        {"filename": "tasks/a.mp4", "status": "ready", "playback_id": "p"}, {"filename": "tasks/b.mov", "status": "processing", "playback_id": "q"},
        {"filename": "tasks/c.webm", "status": "ready"}])
    got = {r.id: (r.source, r.playback_id or r.url) for r in at.video_playback(uploads, processing).collect()}
    assert got == {"0": ("stream", "p"), "1": ("file", "https://x/b.mov"), "2": ("file", "https://x/c.webm"), "3": ("file", "https://x/d.mp4")}


def test_assignee_resolution_brute_force(spark):
    # profiles and drafts made up for the test
    profiles = table(spark, "user_profiles", [
        {"id": "p2", "user_id": "u2", "email": "ann@x.io", "role": "service_provider", "first_name": "Ann",
         "last_name": "Lee", "service_type": "Plumbing", "service_category": "external"},
        {"id": "p1", "user_id": "u1", "email": "bob@x.io", "role": "service_provider", "first_name": "Ann",
         "last_name": "Lee", "service_type": "Plumbing", "service_category": "external"},
        {"id": "p3", "user_id": "u3", "email": "ann@x.io", "role": "service_provider", "first_name": "Cy",
         "last_name": None, "service_type": "HVAC", "service_category": "internal"}])
    drafts = spark.createDataFrame([("d1", "Ann Lee - Plumbing", "external"), ("d2", "ann@x.io", "internal"),
                                    ("d3", "ann@x.io", "external"), ("d4", "Cy null - HVAC", "internal"),
                                    ("d5", "nobody", "external")],
                                   "task_id string, assignee_text string, assigned_category string")
    got = {r.task_id: r.resolved_id for r in tk.resolve_assignees(drafts, profiles).collect()}
    assert got == {"d1": "p1", "d2": "p3", "d3": "p2", "d4": "p3", "d5": None}


def test_job_index_names_functions():
    assert len(registry.JOBS) >= 100 and all(callable(job) for job in registry.JOBS.values())
