"""Attachment metadata: descriptions, bridge rows, nested lists, upload limits,
video playback choice and file ingestion."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import ArrayType

from ..sources.schemas import FILE

# File kind by lower-case extension.
KIND_EXTENSIONS = {
    "document": ("pdf", "doc", "docx", "txt", "xls", "xlsx", "ppt", "pptx"),
    "image": ("jpg", "jpeg", "png", "gif", "webp", "svg", "bmp"),
    "video": ("mp4", "avi", "mov", "mkv", "webm"),
    "audio": ("mp3", "wav", "aac", "flac", "m4a"),
    "archive": ("zip", "rar", "7z", "tar", "gz"),
}
KIB = 1024
MIB = 1024 * 1024

OWNER_TYPES = {"complaints": "complaint", "task_proposals": "proposal", "task_messages": "message",
               "todo_list": "todo"}


def owned_files(tables: dict[str, DataFrame]) -> DataFrame:
    """(owner_type, owner_id, file) for every element of every attachments list."""
    parts = [tables[t].select(F.lit(kind).alias("owner_type"), F.col("id").alias("owner_id"),
                              F.explode("attachments").alias("file"))
             for t, kind in OWNER_TYPES.items() if t in tables]
    return reduce(DataFrame.unionByName, parts)


def extension(name_col):
    return F.substring_index(name_col, ".", -1)


def file_kind(ext):
    e = F.lower(ext)
    out = F.lit("other")
    for kind, exts in reversed(list(KIND_EXTENSIONS.items())):
        out = F.when(e.isin(*exts), F.lit(kind)).otherwise(out)
    return out


def size_label(size):
    return (F.when(size.isNull() | (size == 0), F.lit(""))
            .when(size < KIB, F.concat(size.cast("string"), F.lit("B")))
            .when(size < MIB, F.concat(F.format_string("%.1f", size / F.lit(float(KIB))), F.lit("KB")))
            .otherwise(F.concat(F.format_string("%.1f", size / F.lit(float(MIB))), F.lit("MB"))))


def describe_attachments(files: DataFrame) -> DataFrame:
    ext = extension(F.col("file.name"))
    return files.select("owner_type", "owner_id", F.col("file.id").alias("attachment_id"),
                        file_kind(ext).alias("kind"),
                        F.coalesce(F.nullif(F.upper(ext), F.lit("")), F.lit("FILE")).alias("ext_label"),
                        size_label(F.col("file.size")).alias("size_label"))


def attachment_links(tables: dict[str, DataFrame]) -> DataFrame:
    own = owned_files(tables).select("owner_type", "owner_id", F.col("file.id").alias("attachment_id"))
    inherited = (tables["tasks"].where(F.col("complaint_id").isNotNull())
                 .select(F.col("id").alias("owner_id"), "complaint_id")
                 .join(tables["complaints"].select(F.col("id").alias("_c"), F.explode("attachments").alias("file")),
                       F.col("complaint_id") == F.col("_c"), "inner")
                 .select(F.lit("task").alias("owner_type"), "owner_id", F.col("file.id").alias("attachment_id")))
    return own.unionByName(inherited).where(F.col("attachment_id").isNotNull()).distinct()


def task_attachment_lists(tasks: DataFrame, complaints: DataFrame, proposals: DataFrame) -> DataFrame:
    """Each task's sorted, de-duplicated attachment list from its complaint and its quotes."""
    from_complaint = (tasks.where(F.col("complaint_id").isNotNull()).select(F.col("id").alias("task_id"),
                                                                           "complaint_id")
                      .join(complaints.select(F.col("id").alias("_c"), F.explode("attachments").alias("file")),
                            F.col("complaint_id") == F.col("_c"), "inner").select("task_id", "file"))
    from_quotes = proposals.select("task_id", F.explode("attachments").alias("file"))
    files = from_complaint.unionByName(from_quotes)
    one_per_id = files.groupBy("task_id", F.col("file.id").alias("_id")).agg(F.min("file").alias("file"))
    lists = one_per_id.groupBy(F.col("task_id").alias("_t")).agg(F.sort_array(F.collect_list("file")).alias("_files"))
    empty = F.array().cast(ArrayType(FILE))
    return tasks.select(F.col("id").alias("task_id")).join(lists, F.col("task_id") == F.col("_t"), "left").select(
        "task_id", F.coalesce(F.col("_files"), empty).alias("attachments"))


def attachments_for(owners: DataFrame, links: DataFrame, files: DataFrame, owner_key: str = "id",
                    link_key: str = "owner_id") -> DataFrame:
    """Nested, id-sorted attachment list per owner row through a bridge table.

    ``links`` maps ``link_key`` to ``attachment_id``; ``files`` holds attachment rows
    (``id``, ``name``, ``size``).  Owners without attachments get an empty list.  For a
    todo, pass its ``task_id`` as ``owner_key`` to list the task's attachments.
    """
    per_owner = (links.select(F.col(link_key).alias("_owner"), F.col("attachment_id").alias("_att")).distinct()
                 .join(files.select(F.col("id").alias("_att"), F.struct("id", "name", "size").alias("file")), "_att")
                 .groupBy("_owner").agg(F.sort_array(F.collect_list("file")).alias("_files")))
    empty = F.array().cast(ArrayType(FILE))
    return owners.join(per_owner, F.col(owner_key) == F.col("_owner"), "left").drop("_owner").withColumn(
        "attachments_list", F.coalesce(F.col("_files"), empty)).drop("_files")


# Upload limits: (files per batch, MiB per file).
TASK_UPLOAD_LIMITS = (10, 50)
QUOTE_UPLOAD_LIMITS = (5, 25)


def admit_uploads(batches: DataFrame, max_files: int, max_mb: int) -> DataFrame:
    """Per file of each batch (one row's attachments): count limit first, then size."""
    df = batches.select(F.col("id").alias("owner_id"), F.size("attachments").alias("_n"),
                        F.explode("attachments").alias("file"))
    reason = (F.when(F.col("_n") > max_files, F.lit("too_many_files"))
              .when(F.coalesce(F.col("file.size") > F.lit(max_mb * MIB), F.lit(False)), F.lit("too_large")))
    return df.select("owner_id", F.col("file.id").alias("attachment_id"), reason.alias("reason")).select(
        "owner_id", "attachment_id", F.col("reason").isNull().alias("accepted"), "reason")


def video_playback(uploads: DataFrame, processing: DataFrame) -> DataFrame:
    """Where each uploaded video plays from: its playback id once processing is ``ready``, else the file's URL."""
    videos = uploads.where((file_kind(extension(F.col("name"))) == "video") | F.coalesce(F.col("mime_type").startswith("video/"), F.lit(False)))
    ready = processing.where("status = 'ready' and playback_id is not null").select("filename", "playback_id")
    return videos.join(ready, "filename", "left").select(
        "id", "filename", "playback_id", F.when(F.col("playback_id").isNotNull(), "stream").otherwise("file").alias("source"),
        F.when(F.col("playback_id").isNull(), F.col("url")).alias("url"))


# Media type by file extension, for files the uploader did not label.
MIME_TYPES = {
    "pdf": "application/pdf", "txt": "text/plain", "jpg": "image/jpeg", "jpeg": "image/jpeg", "png": "image/png",
    "gif": "image/gif", "webp": "image/webp", "svg": "image/svg+xml", "mp4": "video/mp4", "mov": "video/quicktime",
    "webm": "video/webm", "mp3": "audio/mpeg", "wav": "audio/wav", "zip": "application/zip",
}
DEFAULT_MIME = "application/octet-stream"


def media_type(name: Column) -> Column:
    """Media type of a file by its extension."""
    by_extension = F.create_map(*[F.lit(x) for kv in MIME_TYPES.items() for x in kv])
    return F.coalesce(F.element_at(by_extension, F.lower(extension(name))), F.lit(DEFAULT_MIME))


def media_kind(mime: Column) -> Column:
    return (F.when(mime.startswith("image/"), "image").when(mime.startswith("video/"), "video")
            .when(mime.startswith("audio/"), "audio").otherwise("file"))


def ingest_files(spark: SparkSession, folder: str, user_id: str, base_url: str, as_of: dt.datetime,
                 prefix: str = "uploads") -> DataFrame:
    """Files of a folder -> attachment rows: object key ``prefix/epochMillis-file-name`` with a code of the
    file's path, so that files of one name stay apart, URL
    ``base/key``, media type by extension (default octet-stream) and file kind by media type.
    File contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .select("path", "length", "modificationTime"))
    name = F.element_at(F.split("path", "/"), -1)
    mime = media_type(name)
    key = F.concat(F.lit(prefix + "/"), F.lit(str(int(as_of.timestamp() * 1000))), F.lit("-"),
                    F.substring(F.sha2("path", 256), 1, 12), F.lit("-"), name)
    return files.select(
        F.sha2(F.concat_ws("|", F.lit(user_id), F.col("path")), 256).alias("id"), F.lit(user_id).alias("user_id"),
        key.alias("filename"), name.alias("original_name"), F.col("length").alias("file_size"), mime.alias("mime_type"),
        F.concat(F.lit(base_url.rstrip("/") + "/"), key).alias("file_url"), key.alias("file_key"),
        media_kind(mime).alias("file_type"), F.lit(True).alias("is_public"), F.lit(as_of).alias("created_at"),
        F.lit(as_of).alias("updated_at"))
