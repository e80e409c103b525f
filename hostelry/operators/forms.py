"""Submitted forms made into rows: task drafts, provider answers, staff drafts and uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rank import top_k
from ..functions.text import error_list, filled, has_text
from .attachments import MIB, QUOTE_UPLOAD_LIMITS, TASK_UPLOAD_LIMITS, media_kind, media_type
from .tasks import resolve_assignees
from .workflow import RESPONSE_ACTIONS


def records_of(records: DataFrame, kind: str, key: str) -> DataFrame:
    """The portal's records of one kind with their own fields as columns."""
    return records.where(F.col("kind") == kind).select(F.col("id").alias(key), f"{kind}.*")


def leading_money(text: str) -> Column:
    """The number a text begins with, in cents; NULL if it begins with none (``60 per hour`` is 60.00)."""
    return F.regexp_extract(text, r"^\s*(\d+(?:\.\d+)?)", 1).try_cast("decimal(12,2)")


def _given(c: str) -> Column:
    return F.nullif(F.col(c), F.lit(""))


# ---------------------------------------------------------------- managers' task drafts

def prepare_tasks(drafts: DataFrame, complaints: DataFrame, profiles: DataFrame) -> DataFrame:
    """Drafts prefilled from their complaint, with the resolved assignee, the budget and what is missing.

    A field that was not touched (NULL) takes the complaint's value; emptied fields stay empty. A draft whose
    complaint is unknown has none. ``errors`` lists required fields without a value.
    """
    source = complaints.select(F.col("id").alias("_c"), F.concat(F.lit("Address: "), "complaint_type", F.lit(" - "),
                                                                 "room_number").alias("_title"),
                               F.col("description").alias("_description"), F.col("priority").alias("_priority"))
    df = drafts.join(source, F.col("complaint_id") == F.col("_c"), "left").withColumns(
        {c: F.coalesce(c, f"_{c}") for c in ("title", "description", "priority")}
        | {"complaint_id": F.col("_c"), "is_from_complaint": F.col("_c").isNotNull(),
           "budget": leading_money("budget_text")})
    required = ("title", "priority", "assigned_category", "assignee_text")
    return resolve_assignees(df, profiles).withColumn("errors", error_list(*[(c, ~filled(c)) for c in required])).select(
        "draft_id", "errors", "complaint_id", "is_from_complaint", "title", "description", "priority",
        F.col("resolved_id").alias("assigned_to"), "budget", "category", "assignee_text", "assigned_category", "due_date",
        "estimated_time", "payment_terms", "created_by", "created_at")


def accepted_tasks(prepared: DataFrame) -> DataFrame:
    """Task rows of the drafts without errors; empty optional fields are NULL."""
    return prepared.where(F.size("errors") == 0).select(
        F.col("draft_id").alias("id"), "complaint_id", "title", _given("description").alias("description"), "priority",
        F.lit("todo").alias("status"), _given("category").alias("category"), "assigned_to",
        F.col("assignee_text").alias("assignee_name"), "assigned_category", F.col("due_date").try_cast("date").alias("due_date"),
        _given("estimated_time").alias("estimated_time"), _given("payment_terms").alias("payment_terms"),
        "is_from_complaint", "budget", "created_by", "created_at", F.col("created_at").alias("updated_at"))


def inherited_files(tasks: DataFrame, complaints: DataFrame) -> DataFrame:
    """(task_id, attachment_id) that link each task to the files of its complaint."""
    files = complaints.select(F.col("id").alias("complaint_id"), F.explode("attachments.id").alias("attachment_id"))
    return tasks.select(F.col("id").alias("task_id"), "complaint_id").join(files, "complaint_id").where(
        F.col("attachment_id").isNotNull()).select("task_id", "attachment_id").distinct()


# ---------------------------------------------------------------- providers' answers

def record_responses(submissions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Answers to known tasks with the message that goes with their action, and the quote of a proposal.

    The message is the reason of a decline, the notes of a proposal and NULL for an accept; manager, price and
    timeline belong to proposals only.
    """
    creators = tasks.select(F.col("id").alias("task_id"), F.col("created_by").alias("manager_id"))
    quote = F.col("action") == "propose"
    return submissions.where(F.col("action").isin(*RESPONSE_ACTIONS)).join(creators, "task_id").select(
        "submission_id", "action", F.when(F.col("action") == "decline", F.col("reason")).when(quote, F.col("notes")).alias("response_message"),
        F.when(quote, F.col("manager_id")).alias("manager_id"), F.when(quote, leading_money("price")).alias("quoted_price"),
        F.when(quote, F.col("timeline")).alias("proposed_timeline"), "task_id", "provider_id", "submitted_at")


def response_rows(recorded: DataFrame) -> DataFrame:
    """Task response rows of recorded answers."""
    return recorded.select(F.col("submission_id").alias("id"), "task_id", "provider_id", "action", "response_message",
                           F.col("submitted_at").alias("created_at"), F.col("submitted_at").alias("updated_at"))


def quote_rows(recorded: DataFrame) -> DataFrame:
    """One pending quote per recorded proposal."""
    return recorded.where(F.col("action") == "propose").select(
        F.sha2(F.concat(F.lit("proposal|"), "submission_id"), 256).alias("id"), "task_id", "provider_id", "manager_id",
        F.lit("pending").alias("status"), "quoted_price", F.col("response_message").alias("proposal_notes"), "proposed_timeline",
        F.col("submitted_at").alias("created_at"), F.col("submitted_at").alias("updated_at"))


# ---------------------------------------------------------------- staff drafts

DEFAULT_CHECKLIST = ("Task pending",)


def prepare_staff_tasks(drafts: DataFrame) -> DataFrame:
    """Staff task drafts made ready to save: title and assignee required, blank checklist items dropped
    (``["Task pending"]`` when none remain), due date and time joined (midnight without a time)."""
    items = F.filter(F.coalesce("checklist", F.array().cast("array<string>")), has_text)
    checklist = F.when(F.size(items) > 0, items).otherwise(F.array(*[F.lit(x) for x in DEFAULT_CHECKLIST]))
    due = F.try_to_timestamp(F.concat_ws(" ", _given("due_date"), F.coalesce(_given("due_time"), F.lit("00:00"))), F.lit("yyyy-MM-dd HH:mm"))
    errors = error_list(("title", ~has_text("title")), ("assign_to", ~has_text("assign_to")))
    return drafts.select("draft_id", "title", "assign_to", checklist.alias("checklist"), due.alias("due_at"), errors.alias("errors")).withColumn(
        "ready", F.size("errors") == 0)


# ---------------------------------------------------------------- uploads

def admit_rounds(uploads: DataFrame) -> DataFrame:
    """Judge the files of upload forms round by round: adds ``earlier``, the form's files accepted before, and ``reason``.

    A round with more files than its form has room for is rejected whole. Forms with a file for a negotiation hold
    fewer and smaller files than others.

    What a form accepted never shrinks, so of its rounds with the same number of files only the first few can have
    been accepted: no more than the form holds files. Those are kept and replayed, however many rounds a form has.
    """
    (most, size), (quote_most, quote_size) = TASK_UPLOAD_LIMITS, QUOTE_UPLOAD_LIMITS
    good_url = F.coalesce(F.col("url").rlike(r"^https?://[\p{L}\p{N}\[]") & ~F.col("url").rlike("undefined|null"), F.lit(False))

    def fitting(limit: int) -> Column:
        return F.count_if(good_url & F.coalesce(F.col("size") <= limit * MIB, F.lit(True)))

    rounds = uploads.groupBy("form_id", "round").agg(
        F.count("*").alias("files"), fitting(size).alias("_fit"), fitting(quote_size).alias("_fit_quote"),
        F.bool_or(F.col("folder") == "negotiations").alias("_quote"))
    forms = rounds.groupBy("form_id").agg(F.bool_or("_quote").alias("quote"))
    rounds = rounds.join(forms, "form_id").select(
        "form_id", "round", "files", F.when(F.col("quote"), F.col("_fit_quote")).otherwise(F.col("_fit")).alias("fit"),
        F.when(F.col("quote"), quote_most).otherwise(most).cast("long").alias("most"),
        F.when(F.col("quote"), quote_size).otherwise(size).alias("mib"))
    able = top_k(rounds.where("fit > 0 and files <= most"), ["form_id", "files"], [F.col("round")], most)

    def replay(state: Column, step: Column) -> Column:
        taken = F.struct((state["held"] + step["fit"]).alias("held"),
                         F.concat(state["rounds"], F.array(F.struct(step["round"].alias("round"), step["fit"].alias("fit")))).alias("rounds"))
        return F.when(state["held"] + step["files"] <= step["most"], taken).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("held"), F.array().cast("array<struct<round:bigint,fit:bigint>>").alias("rounds"))
    accepted = able.groupBy("form_id").agg(F.sort_array(F.collect_list(F.struct("round", "files", "fit", "most"))).alias("steps")).select(
        "form_id", F.aggregate("steps", start, replay)["rounds"].alias("accepted"))
    before = F.aggregate(F.filter("accepted", lambda r: r["round"] < F.col("round")), F.lit(0).cast("long"), lambda n, r: n + r["fit"])
    rounds = rounds.join(accepted, "form_id", "left").select(
        "form_id", "round", "files", "most", "mib", F.coalesce(before, F.lit(0).cast("long")).alias("earlier"))
    reason = (F.when(F.col("earlier") + F.col("files") > F.col("most"), "too_many_files")
              .when(F.col("size") > F.col("mib") * MIB, "too_large").when(~good_url, "invalid_url"))
    return uploads.join(rounds, ["form_id", "round"]).select(*uploads.columns, "earlier", reason.alias("reason"))


def uploaded_attachments(judged: DataFrame) -> DataFrame:
    """Attachment metadata of the accepted files; a missing media type follows from the file's extension."""
    mime = F.coalesce(_given("mime_type"), media_type(F.col("name")))
    return judged.where("reason is null").select(
        "id", "user_id", "filename", F.col("name").alias("original_name"), F.col("size").alias("file_size"), mime.alias("mime_type"),
        F.col("url").alias("file_url"), F.col("filename").alias("file_key"), media_kind(mime).alias("file_type"),
        F.lit(True).alias("is_public"), F.col("uploaded_at").alias("created_at"), F.col("uploaded_at").alias("updated_at"))
