"""Access-audit jobs: who may read which rows under the row rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import access as ac
from ..sources.schemas import WORKFLOW_TABLES
from ..sources.tables import Tables


def complaint_visibility(spark: SparkSession, root: str) -> DataFrame:
    """(account, complaint) pairs readable under the complaint rules."""
    t = Tables(spark, root)
    return ac.visible_complaints(t.complaints, t.user_profiles)


def task_visibility(spark: SparkSession, root: str) -> DataFrame:
    """(account, task) pairs: managers see all, others their assigned tasks."""
    t = Tables(spark, root)
    return ac.visible_tasks(t.tasks, t.user_profiles)


def task_row_visibility(spark: SparkSession, root: str) -> DataFrame:
    """(account, table, row) for responses, quotes, todos and chat."""
    t = Tables(spark, root)
    return ac.visible_task_rows(t.task_responses, t.task_proposals, t.todo_list, t.task_messages, t.tasks,
                                t.user_profiles)


def access_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every (account, table, row) readable under all row rules."""
    t = Tables(spark, root)
    return ac.access_audit({name: t.get(name) for name in WORKFLOW_TABLES})


def message_attachment_visibility(spark: SparkSession, root: str) -> DataFrame:
    """(account, message, attachment) for files sent in task chats."""
    t = Tables(spark, root)
    return ac.visible_chat_files(t.task_messages, t.task_proposals, t.tasks, t.user_profiles)


def write_authorization(spark: SparkSession, root: str) -> DataFrame:
    """Each write of the write log, allowed or denied for the account that sent it."""
    t = Tables(spark, root)
    return ac.authorize_writes(t.write_log, t.tasks, t.user_profiles)


def open_policy_exposure(spark: SparkSession, root: str) -> DataFrame:
    """How many more rows each account could read under the open rule set."""
    t = Tables(spark, root)
    return ac.open_policy_exposure(t.user_profiles, t.complaints, t.tasks)
