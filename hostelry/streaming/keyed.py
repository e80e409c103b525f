"""Tables that a stream keeps up to date: a batch rewrites only the buckets it touches.

Rows carry a ``bucket``, for example the day of an event or a hash of a key.  Batch
N reads the buckets that its rows fall into, merges the rows in, and writes those
buckets to ``batch=N``; a small manifest then says which batch holds each bucket.
A row may therefore be any age, and what a batch costs depends on the buckets it
touches, not on the size of the table.  A batch that is run again starts from the
manifests before it and overwrites only its own output, so each row counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import child_numbers

MANIFEST = "bucket string, batch long"


def hash_bucket(buckets: int, *keys: str) -> Column:
    """A bucket by the hash of a key: more buckets mean less to rewrite for a small batch."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")


class KeyedTable:
    """The current rows of one table below ``path``; ``schema`` is a DDL string without ``bucket``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, f"{schema}, bucket string"

    def _manifest(self, before: int | None) -> dict[str, int]:
        done = [n for n in child_numbers(self.spark, f"{self.path}/manifest", "batch=") if before is None or n < before]
        if not done:
            return {}
        rows = self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifest/batch={done[-1]}")
        return {r["bucket"]: r["batch"] for r in rows.collect()}  # a row a bucket

    def read(self, before: int | None = None, buckets: set[str] | None = None) -> DataFrame:
        """Current rows, or those before a batch; only some buckets if given."""
        held = [(b, n) for b, n in self._manifest(before).items() if buckets is None or b in buckets]
        if not held:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/rows")
        return rows.parquet(*[f"{self.path}/rows/batch={n}/bucket={b}" for b, n in held]).drop("batch")

    def update(self, rows: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> set[str]:
        """Merge a batch's rows in; ``merge`` gets them together with the old rows of their buckets.

        Returns the buckets that were rewritten.
        """
        touched = {r["bucket"] for r in rows.select("bucket").distinct().collect()}
        old = self.read(batch_id, touched)
        self.replace(merge(old.unionByName(rows.select(*old.columns))), batch_id, touched)
        return touched

    def replace(self, rows: DataFrame, batch_id: int, buckets: set[str]) -> None:
        """Write new contents for some buckets."""
        path = f"{self.path}/rows/batch={batch_id}"
        rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        written = buckets & self._written(path)
        held = {b: n for b, n in self._manifest(batch_id).items() if b not in buckets} | dict.fromkeys(written, batch_id)
        self.spark.createDataFrame(sorted(held.items()), MANIFEST).coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/manifest/batch={batch_id}")

    def _written(self, path: str) -> set[str]:
        """Buckets with rows: one whose rows all went has no folder."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = target.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in files.listStatus(target) if s.isDirectory()]
        return {n.removeprefix("bucket=") for n in names if n.startswith("bucket=")}
