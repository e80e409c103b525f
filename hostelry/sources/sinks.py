"""Writing snapshots, quarantines and exports below the shared folder.

Every write goes to a new folder; reading the written table back both
verifies it and cuts the lineage of what follows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..session import new_output_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> str:
    """Write ``df`` to a path that must not exist yet."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    return path


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "true")
    return reader.load(path)


class RunOutput:
    """The output folder of one job run; tables are written below it by name."""

    def __init__(self, spark: SparkSession, job: str, base: str | None = None):
        self.spark = spark
        self.path = base.rstrip("/") if base else new_output_dir(spark, job)

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
        """Write a table of this run and return it read back."""
        path = write_table(df, self.table_path(name), partition_by, fmt)
        return read_back(self.spark, path, fmt)

    def write_many(self, tables: Mapping[str, DataFrame], partition_by: Mapping[str, Sequence[str]] | None = None,
                   parallel: int = 4) -> dict[str, DataFrame]:
        """Write independent tables of this run as concurrent Spark jobs and return them read back.

        Each write is its own job; submitting them from a few threads lets the
        scheduler run their stages side by side instead of one table at a time.
        """
        parts = partition_by or {}
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = {name: pool.submit(self.write, df, name, parts.get(name, ())) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}
