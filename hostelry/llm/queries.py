"""Jobs over a folder of tables: each reads its input whole and returns one row per item judged."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .chat_format import format_conversations, read_conversations
from .decontamination import find_leaks
from .language import fit_language, identify
from .line_dedup import deduplicate_lines
from .html_text import extract_text
from .neighbours import nearest
from .packing import pack
from .ranked_search import search
from .scratch import new_folder
from .simhash import near_duplicates
from .token_files import read_tokens, write_tokens
from .toxicity import ToxicityModel, fit_toxicity, score_toxicity
from .warc import read_archives, write_archives

TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, never learned from, on which models are measured."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """Learn toxicity from at most `most_rows` labelled documents outside the held-out quarter.

    Rows are taken in the order of a hash of their id. That bound also lets the labels be broadcast.
    """
    sample = labels.where(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return fit_toxicity(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and whether it was held out of training."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, toxicity_model(documents, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages")


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once lines of earlier documents are gone."""
    kept = deduplicate_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items found in training documents, with their place and how well they match."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    return pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and check, from the formatted text alone, what it says."""
    read = read_conversations(format_conversations(conversations))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then report each record as it is read back from the archives."""
    archives = new_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    return extract_text(table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, and whether it was held out of training."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_language(documents.where(~held_out()))
    return identify(documents.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each test item's terms best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def benchmark_search_sql() -> str:
    """What `benchmark_search` returns, in plain SQL."""
    return Path(__file__).with_name("benchmark_search.sql").read_text(encoding="utf-8")


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, then report each document as it is read back from the files."""
    files = new_folder(spark, "tokens")
    write_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), files)
    return read_tokens(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
