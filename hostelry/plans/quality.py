"""Data-quality jobs: constraint checks with quarantine, duplicate keys, orphans and the nightly audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as qc
from ..sources.schemas import KEYS, WORKFLOW_TABLES
from ..sources.sinks import RunOutput
from ..sources.tables import Tables

# tables whose keys are checked for repeats
KEYED_TABLES = (*WORKFLOW_TABLES, "row_changes", "app_actions", "catalog", "guest_orders")


def _checked(spark: SparkSession, root: str, table: str, output: str | None) -> DataFrame:
    checked = qc.check_constraints(Tables(spark, root).get(table), table)
    run = RunOutput(spark, f"{table}_constraint_check", output)
    run.write(checked.where(~F.col("valid")), "quarantine")
    return checked.select("id", "valid", "errors")


def complaint_constraint_check(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Not-null, length and domain violations per complaint; failing rows are quarantined."""
    return _checked(spark, root, "complaints", output)


def task_constraint_check(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Not-null, length, domain and range violations per task; failing rows are quarantined."""
    return _checked(spark, root, "tasks", output)


def duplicate_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Key values found on more than one row, per table."""
    t = Tables(spark, root)
    parts = [qc.duplicate_keys(t.get(name), name, KEYS[name]) for name in KEYED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def orphan_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """References without a parent row, with the wrong-id-space flag."""
    t = Tables(spark, root)
    return qc.orphan_references({name: t.get(name) for name in WORKFLOW_TABLES})


def table_quality_audit(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Nightly audit: every workflow table is checked for constraint violations, duplicate keys and
    orphan references; each table is written split into accepted and quarantined rows, and one
    summary row per table is returned."""
    t = Tables(spark, root)
    tables = {name: t.get(name) for name in WORKFLOW_TABLES}
    run = RunOutput(spark, "table_quality_audit", output)
    # every table's check reads the orphan list, so it is computed and written once
    orphans = run.write(qc.orphan_references(tables), "orphan_references")
    audited_tables = {}
    for name, df in tables.items():
        key = KEYS[name]
        dup_keys = qc.duplicate_keys(df, name, key).select(F.col("key_value").alias("_dup"))
        bad_refs = (orphans.where(F.col("table_name") == name)
                    .groupBy(F.col("row_id").alias("_row"))
                    .agg(F.collect_list(F.concat(F.col("column"), F.lit(":orphan"))).alias("_orphans")))
        checked = qc.check_constraints(df, name)
        checked = (checked.join(dup_keys, F.col(key).cast("string") == F.col("_dup"), "left")
                   .join(bad_refs, F.col(key) == F.col("_row"), "left"))
        errors = F.concat(F.col("errors"),
                          F.when(F.col("_dup").isNotNull(), F.array(F.lit(f"{key}:duplicate")))
                          .otherwise(F.array().cast("array<string>")),
                          F.coalesce(F.col("_orphans"), F.array().cast("array<string>")))
        audited_tables[name] = checked.select(*df.columns, errors.alias("errors")).withColumn(
            "accepted", F.size("errors") == 0)
    written_tables = run.write_many(audited_tables, {name: ["accepted"] for name in audited_tables})
    summaries = [written.groupBy(F.lit(name).alias("table_name")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("accepted").cast("boolean")).cast("long").alias("accepted"),
        F.count_if(~F.col("accepted").cast("boolean")).cast("long").alias("quarantined"))
        for name, written in written_tables.items()]
    return reduce(DataFrame.unionByName, summaries)
