"""Typed scans of the tables in a folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None,
               where: Mapping[str, object] | Column | None = None, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema.

    ``columns`` prunes the scan, ``where`` is either a column expression or a
    mapping of equality filters; both reach the Parquet reader as
    ``ReadSchema`` / ``PushedFilters``.  JSON and CSV inputs use the same
    schema (nested columns need JSON).
    """
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.load(table_path(root, name, fmt))
    if where is not None:
        if isinstance(where, Column):
            df = df.where(where)
        else:
            for col, value in where.items():
                df = df.where(F.col(col).isNull() if value is None else F.col(col) == F.lit(value))
    if columns is not None:
        df = df.select(*columns)
    return df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).tasks``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
