"""Access to the landing-zone tables and the packaged specs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SPEC_DIR = os.path.join(os.path.dirname(__file__), "specs")
LANDING_SPECS = os.path.join(SPEC_DIR, "landing")
SAMPLE_SPEC = os.path.join(LANDING_SPECS, "sample_pipeline.json")
ORDERS_SPEC = os.path.join(SPEC_DIR, "orders", "large_finished_orders.json")
VALIDATE_RULES = os.path.join(SPEC_DIR, "validate.yaml")
REQUIRED_RULES = os.path.join(SPEC_DIR, "required.yaml")

LANDED_COLUMNS = [
    "file_name",
    "line_no",
    "column1",
    "column2",
    "date_column",
    "partition_column",
    "common_column",
    "some_key",
    "ingested_at",
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
