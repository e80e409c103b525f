"""Removal of lines that other documents already hold.

An index of line keys grows batch by batch. It consists of sorted runs, bucketed by key: a new batch is
merged against the runs without moving them, only keys that no run holds form the batch's own run, and
when a level has `fanout` runs they are compacted into one run of the next level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import new_folder, stored

SPACE = b" \t\n\v\f\r"


def line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, version, line, key) of each line whose key has at least `min_chars` code points.

    A key is the line without white space at its ends and with A-Z in lower case, as a 128-bit hash.
    `version` tells apart texts under one doc_id; rows without a doc_id have no keys.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                ids, versions, numbers, keys = [], [], [], []
                for doc_id, version, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "version", "text")), strict=True):
                    for number, line in enumerate((text or "").encode().split(b"\n")):
                        line = line.strip(SPACE).lower()
                        if len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars):
                            ids.append(doc_id)
                            versions.append(version)
                            numbers.append(number)
                            keys.append(xxhash.xxh128_digest(line))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(versions, pa.int64()), pa.array(numbers, pa.int32()), pa.array(keys, pa.binary())],
                    ["doc_id", "version", "line", "key"])

    return documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text").mapInArrow(
        scan, "doc_id long, version long, line int, key binary")


class LineIndex:
    """The document that owns each line key, in levels of sorted runs."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, rows: DataFrame) -> tuple[str, str]:
        name, path = f"line_run_{uuid.uuid4().hex}", f"{new_folder(self.spark, 'line-run')}/rows"
        rows.write.bucketBy(self.buckets, "key").sortBy("key").option("path", path).saveAsTable(name)
        return name, path

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of line keys and return those of its lines that another document owns.

        A key belongs to the document that brought it first; within a batch, to the smallest doc_id.
        """
        batch = lines.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        owners = []
        for run in [name for level in self.levels for name in level]:
            owners.append(f"owner_{len(owners)}")
            held = self.spark.table(run).where("fresh").select("key", F.col("owner").alias(owners[-1]))
            batch = batch.join(held.hint("merge"), "key", "left")
        known = F.coalesce(*owners, F.lit(None).cast("long"))
        name, path = self._write(batch.select(
            "key", F.coalesce(known, "first_id").alias("owner"), known.isNull().alias("fresh"),
            (known.isNotNull() | (F.col("first_id") < F.col("last_id"))).alias("repeated")))
        self.levels[0].append(name)
        self._compact()
        # read by path, not by bucket, so that a line found in very many documents can be split
        repeated = self.spark.read.schema("key binary, owner long, repeated boolean").parquet(path).where("repeated").select("key", "owner")
        return stored(lines.join(repeated, "key").where("doc_id <> owner").select("doc_id", "version", "line"), "owned-lines")

    def _compact(self) -> None:
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                runs = [self.spark.table(name).where("fresh") for name in level]
                merged = runs[0]
                for run in runs[1:]:
                    merged = merged.union(run)
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._write(merged.repartition(self.buckets, "key"))[0])
                self.levels[depth] = []


def deduplicate_lines(documents: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """Drop each line that a document with a smaller doc_id holds too, and join the others by newlines.

    Lines whose key is shorter than `min_chars` stay, as do repeats within the owning document. Adds `n_lines`
    (before dropping) and `n_dropped`; columns of these names are replaced, all others kept. A null text counts
    as one empty line and becomes empty; rows without a doc_id keep their lines; rows that repeat a doc_id are one
    document. `batches` ranges of doc_id, in order, go through the index one after another.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_lines", "n_dropped")
    lines = stored(line_keys(documents, min_chars), "lines")
    cuts = lines.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)])).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    index, owned = LineIndex(spark), None
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        dropped = index.add(batch)
        owned = dropped if owned is None else owned.union(dropped)

    columns = documents.columns
    owned = owned.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_set("line").alias("_owned"))
    joined = documents.join(owned, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    schema = documents.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, drops = [], [], []
            for text, owned in zip(batch.column("text").to_pylist(), batch.column("_owned").to_pylist(), strict=True):
                lines, owned = (text or "").split("\n"), set(owned or ())
                texts.append("\n".join(x for k, x in enumerate(lines) if k not in owned) if owned else text or "")
                totals.append(len(lines))
                drops.append(len(owned))
            data = {c: batch.column(c) for c in columns} | {"text": pa.array(texts, batch.schema.field("text").type)}
            yield pa.RecordBatch.from_arrays([*data.values(), pa.array(totals, pa.int64()), pa.array(drops, pa.int64())],
                                             [*columns, "n_lines", "n_dropped"])

    return joined.select(*columns, "_owned").mapInArrow(rebuild, schema)
