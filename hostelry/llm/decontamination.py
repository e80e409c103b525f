"""Training documents that hold passages of test items, also edited ones.

Runs of three words lead from documents to items. For each item the rarest of its runs in the corpus serve
as seeds: enough that a copy close enough to be reported keeps one of them whole. Documents that share a seed
with an item are then aligned with it word by word (Smith-Waterman).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import stored
from .words import grams, text_slices, words_of

SEED_WORDS = 3
FILTER_BITS = 25
GAP = 2.0


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment of an item in a text: its score over the item's length, and its end in the text.

    An equal word gives 1, a changed one takes 1, a missing or added one takes 2. An unchanged copy scores 1.
    """
    steps = GAP * np.arange(len(text) + 1)
    above, best, end = np.zeros(len(text) + 1), 0.0, 0
    for word in item:
        row = np.maximum(above - GAP, 0.0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(text == word, 1.0, -1.0))
        above = np.maximum.accumulate(row + steps) - steps
        at = int(above.argmax())
        if above[at] > best:
            best, end = float(above[at]), at
    return best / max(len(item), 1), end


def rare_seeds(codes: np.ndarray, documents: np.ndarray, n_words: int, min_score: float) -> np.ndarray:
    """Which of an item's word runs, in order, serve as seeds, given in how many documents each occurs.

    Each change to a copy costs two points and breaks one of a set of runs that do not overlap; text missing
    at its ends costs one point a word. So a set two larger than the changes allowed keeps a seed. Where the
    item has no such set of rare runs, all runs serve.
    """
    needed = int((1 - min_score) / 2 * n_words) + 2
    free, chosen = np.ones(len(codes) + 2 * SEED_WORDS, bool), []
    for k in np.argsort(documents, kind="stable"):
        if len(chosen) < needed and free[k + SEED_WORDS]:
            chosen.append(k)
            free[k + 1:k + 2 * SEED_WORDS] = False
    return codes[chosen] if len(chosen) == needed else codes


def _filter_of(codes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the slot of every code is set."""
    slot = F.col("code").bitwiseAND((1 << FILTER_BITS) - 1)
    words = codes.select(F.shiftright(slot, 5).alias("word"), F.expr("shiftleft(1L, cast(code & 31 as int))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)
    return bitmap


def _in_filter(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether the slot of each code is set: always so for the filter's own codes, rarely for others."""
    slot = codes & np.uint64((1 << FILTER_BITS) - 1)
    return (bitmap[(slot >> np.uint64(5)).astype(np.int64)] >> (slot & np.uint64(31)).astype(np.uint32)) & 1 > 0


def find_leaks(documents: DataFrame, items: DataFrame, min_score: float = 0.6) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word) of each item found in a document.

    Compares `documents` (doc_id, text) with test `items` (item_id, text), without regard to case and punctuation.
    A score of 0.6 means that four fifths of the item's words are there with the rest changed, or three fifths
    unchanged. Items of fewer than SEED_WORDS words and null texts match nothing; rows without an id are left out.
    Where an id has several texts, its best pair counts. The words are those of that alignment, counted from 0.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")

    def read_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = words_of(part.column("text"))
                codes, first = grams(words, SEED_WORDS)
                own = [codes[words.row[first] == row].view(np.int64) for row in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id"), pa.array([words.code[words.row == row].view(np.int64) for row in range(part.num_rows)],
                                                      pa.list_(pa.int64())), pa.array(own, pa.list_(pa.int64()))],
                    ["item_id", "words", "runs"])

    items = stored(items.distinct().mapInArrow(read_items, "item_id long, words array<long>, runs array<long>"), "items")
    runs = items.select("item_id", "words", F.posexplode("runs").alias("at", "code"))
    bitmap = spark.sparkContext.broadcast(_filter_of(runs))

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = bitmap.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = words_of(part.column("text"))
                codes, first = grams(words, SEED_WORDS)
                hit = _in_filter(slots, codes)
                rows = pa.array(words.row[first[hit]])
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(rows), pa.array(codes[hit].view(np.int64))], ["doc_id", "code"])

    known = runs.select("code").distinct()
    hits = stored(documents.mapInArrow(read_documents, "doc_id long, code long").distinct().join(known, "code"), "hits")
    frequency = hits.groupBy("code").agg(F.count("*").alias("documents"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, seeds = [], []
            for row in batch.to_pylist():
                found = sorted(row["runs"], key=lambda r: r["at"])
                codes = np.array([r["code"] for r in found], np.int64)
                own = rare_seeds(codes, np.array([r["documents"] for r in found]), len(row["words"]), min_score)
                ids += [row["item_id"]] * len(own)
                seeds += own.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(seeds, pa.int64())], ["item_id", "code"])

    seeds = runs.join(frequency, "code", "left").groupBy("item_id", "words").agg(
        F.collect_list(F.struct("at", "code", F.coalesce("documents", F.lit(0)).alias("documents"))).alias("runs")).mapInArrow(
        choose, "item_id long, code long").distinct()
    pairs = hits.join(seeds, "code").select("doc_id", "item_id").distinct()
    wanted = stored(pairs.join(items.select("item_id", "words"), "item_id").groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("item_id", "words")).alias("_items")), "suspects")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, found = words_of(part.column("text")), []
                bounds = np.searchsorted(words.row, np.arange(part.num_rows + 1))
                for k, (doc_id, own) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("_items").to_pylist(), strict=True)):
                    text = words.code[bounds[k]:bounds[k + 1]]
                    for item in own:
                        codes = np.array(item["words"], np.int64).view(np.uint64)
                        score, end = align(codes, text)
                        if score >= min_score:
                            _, length = align(codes[::-1], text[:end][::-1])
                            found.append((doc_id, item["item_id"], score, end - length, end - 1))
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate(kinds)],
                                                 ["doc_id", "item_id", "score", "first_word", "last_word"])

    suspects = spark.sparkContext.broadcast(_filter_of(wanted.select(F.xxhash64("_id").alias("code"))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = suspects.value
        for batch in batches:
            found = _in_filter(slots, batch.column("code").to_numpy().view(np.uint64))
            yield batch.select(["doc_id", "text"]).filter(pa.array(found))

    # texts without a suspect stay where they are; only the others move to meet their items
    # (written first, or each task would hold the Python processes of both steps at once)
    documents = stored(documents.withColumn("code", F.xxhash64("doc_id")).mapInArrow(keep, "doc_id long, text string"), "suspect-texts")
    aligned = documents.join(wanted, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "_items").mapInArrow(
        compare, "doc_id long, item_id long, score double, first_word int, last_word int")
    best = F.max(F.struct("score", F.negative("first_word").alias("_from"), "first_word", "last_word"))
    return aligned.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.score", "best.first_word", "best.last_word")
