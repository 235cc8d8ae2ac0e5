"""Monitoring profiles of the landed rows, built on mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import arrival_date, int32_text
from sluice.operators.profile import approx_distinct_by, approx_quantiles_by, column_profile as profile_of
from sluice.plans.tables import table


def approx_distinct_accounts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct account codes landing each arrival day."""
    rows = table(spark, tables_dir, "landed_rows")
    return approx_distinct_by(rows, [arrival_date("ingested_at").alias("arrival_date")], "common_column", "accounts")


def approx_column2_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of column2's integer values per region code."""
    rows = table(spark, tables_dir, "landed_rows").select("partition_column", int32_text("column2").alias("v"))
    return approx_quantiles_by(rows, ["partition_column"], "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"]).select(
        "partition_column",
        F.col("q1").cast("int").alias("q1"),
        F.col("median").cast("int").alias("median"),
        F.col("q3").cast("int").alias("q3"),
    )


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed column: non-null count, approximate distinct count, longest text."""
    return profile_of(table(spark, tables_dir, "landed_rows"))
