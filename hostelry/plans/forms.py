"""Jobs over submitted forms: task drafts, provider answers, staff drafts and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forms as fm
from ..operators.tasks import resolve_assignees
from ..sources.sinks import RunOutput
from ..sources.tables import Tables


def assignee_resolution(spark: SparkSession, root: str) -> DataFrame:
    """The profile that each task draft's assignee text names, by label or email within its category."""
    t = Tables(spark, root)
    drafts = fm.records_of(t.portal_records, "task_draft", "draft_id").select("draft_id", "assigned_category", "assignee_text")
    return resolve_assignees(drafts, t.user_profiles)


def task_intake(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Check managers' task drafts; writes tasks, the files they inherit, and the rejected drafts."""
    t = Tables(spark, root)
    run = RunOutput(spark, "task_intake", output)
    drafts = fm.records_of(t.portal_records, "task_draft", "draft_id")
    prepared = run.write(fm.prepare_tasks(drafts, t.complaints, t.user_profiles), "drafts")
    tasks = run.write(fm.accepted_tasks(prepared), "tasks")
    run.write(fm.inherited_files(tasks, t.complaints), "task_attachments")
    run.write(prepared.where(F.size("errors") > 0), "quarantine")
    return prepared.select("draft_id", "errors", "complaint_id", "is_from_complaint", "title", "description", "priority",
                           "assigned_to", "budget")


def response_intake(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Record providers' answers; writes task responses and a pending quote per proposal."""
    t = Tables(spark, root)
    run = RunOutput(spark, "response_intake", output)
    recorded = run.write(fm.record_responses(fm.records_of(t.portal_records, "response", "submission_id"), t.tasks), "submissions")
    run.write(fm.response_rows(recorded), "task_responses")
    run.write(fm.quote_rows(recorded), "task_proposals")
    return recorded.select("submission_id", "action", "response_message", "manager_id", "quoted_price", "proposed_timeline")


def upload_registration(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Judge uploaded files round by round; writes the attachment metadata of the accepted ones."""
    run = RunOutput(spark, "upload_registration", output)
    judged = run.write(fm.admit_rounds(Tables(spark, root).uploads), "uploads")
    run.write(fm.uploaded_attachments(judged), "attachments")
    return judged.select(F.col("id").alias("upload_id"), "earlier", F.col("reason").isNull().alias("accepted"), "reason")


def staff_task_preparation(spark: SparkSession, root: str) -> DataFrame:
    """Staff task drafts made ready to save."""
    return fm.prepare_staff_tasks(fm.records_of(Tables(spark, root).portal_records, "staff_draft", "draft_id"))
