"""Attachment jobs: descriptions, bridge rows, nested lists, upload limits and video playback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import attachments as at
from ..sources.tables import Tables

def _owners(t: Tables) -> dict[str, DataFrame]:
    return {name: t.get(name) for name in at.OWNER_TYPES}


def attachment_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Kind, extension label and size label of every attached file."""
    return at.describe_attachments(at.owned_files(_owners(Tables(spark, root))))


def attachment_links(spark: SparkSession, root: str) -> DataFrame:
    """Bridge rows from attachments to the rows that carry or inherit them."""
    t = Tables(spark, root)
    tables = _owners(t)
    tables["tasks"] = t.tasks
    return at.attachment_links(tables)


def attachment_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each task's nested, sorted attachment list."""
    t = Tables(spark, root)
    return at.task_attachment_lists(t.tasks, t.complaints, t.task_proposals)


def upload_admission(spark: SparkSession, root: str) -> DataFrame:
    """Upload limits per batch: complaints 10 x 50 MiB, quotes 5 x 25 MiB."""
    t = Tables(spark, root)
    return (at.admit_uploads(t.complaints, *at.TASK_UPLOAD_LIMITS)
            .unionByName(at.admit_uploads(t.task_proposals, *at.QUOTE_UPLOAD_LIMITS)))


def video_playback(spark: SparkSession, root: str) -> DataFrame:
    """Where every uploaded video plays from."""
    t = Tables(spark, root)
    return at.video_playback(t.uploads, t.video_uploads)
