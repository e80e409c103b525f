"""Fan-out of rows to every member of a role (e.g. every manager).

Some rules address a whole role by definition, so their output is rows x
recipients.  Recipients are split into buckets and each row visits every
bucket, which makes the pairing an equi-join of any size: Spark broadcasts a
small recipient set by itself and shuffles a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 16


def fan_out(rows: DataFrame, recipients: DataFrame, condition: Column | None = None) -> DataFrame:
    """Pair every row with every recipient satisfying ``condition``."""
    bucket = F.pmod(F.xxhash64(*recipients.columns), F.lit(BUCKETS)).cast("int")
    spread = rows.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(BUCKETS - 1))))
    pairs = spread.join(recipients.withColumn("_bucket", bucket), "_bucket")
    return (pairs if condition is None else pairs.where(condition)).drop("_bucket")
