"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes what its predecessor kept, written and read again, and returns documents; the last one
returns the place of every piece of text in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm.decontamination import find_leaks
from hostelry.llm.line_dedup import deduplicate_lines
from hostelry.llm.packing import pack
from hostelry.llm.queries import TOXIC_FROM, table, toxicity_model
from hostelry.llm.scratch import stored
from hostelry.llm.simhash import duplicate_groups, fingerprints
from hostelry.llm.toxicity import score_toxicity


ROWS_AT_ONCE = 1000  # whole texts on their way to Python: the usual 10,000 can take hundreds of MB in a task


def folded(docs: DataFrame) -> DataFrame:
    """Documents with all columns but id and text in one, so that none can clash with what a stage adds."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others or [F.lit(None).alias("none")]).alias("others"))


def unfolded(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` again."""
    return kept.select(*[F.col(c if c in ("doc_id", "text") else f"others.`{c}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are likely toxic, by a model learned from the folder's labels."""
    model = toxicity_model(folded(docs), table(spark, sf_dir, "labels"))
    return unfolded(score_toxicity(folded(docs), model).where(F.col("score") < TOXIC_FROM), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document holds; documents stay, if need be with an empty text."""
    kept = unfolded(deduplicate_lines(folded(docs)), docs)
    return kept.withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once; rows without an id stay.

    Different texts under one id are judged each by its own group.
    """
    whole, docs = docs, folded(docs)
    groups = stored(duplicate_groups(docs).where("doc_id is not null"), "groups")
    by_id = groups.groupBy("doc_id").agg(F.count("*").alias("texts"), F.max(F.expr("doc_id <> component_id")).alias("copy"))
    judged = stored(by_id.where("copy or texts > 1"), "judged")
    shared = stored(docs.join(judged.where("texts > 1").select("doc_id"), "doc_id", "left_semi").withColumn(
        "_row", F.monotonically_increasing_id()), "shared-ids")
    first = groups.where("doc_id = component_id").join(judged.where("texts > 1").select("doc_id"), "doc_id", "left_semi").groupBy(
        "doc_id", "component").agg(F.min("fingerprint").alias("fingerprint")).drop("component")
    codes = fingerprints(shared.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    kept = shared.join(codes, "_row").join(first, ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"])
    return unfolded(docs.join(judged, "doc_id", "left_anti").select(*docs.columns).unionByName(kept.select(*docs.columns)), whole)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold a passage of a test item.

    Each text is judged under its own hash, so rows without an id and different texts under one id are too.
    """
    whole, docs = docs, folded(docs)
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = stored(find_leaks(texts, table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("_text")).distinct(), "leaks")
    return unfolded(docs.join(leaks, F.xxhash64("text") == F.col("_text"), "left_anti"), whole)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences of 1024 tokens."""
    return pack(folded(docs), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
