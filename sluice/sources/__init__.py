"""Readers and writers: Parquet, CSV, catalog tables, updatable tables, JDBC."""

from sluice.sources.credentials import BucketCredentials, credential_options
from sluice.sources.readers import (
    read_bucket,
    read_csv,
    read_parquet,
    read_snapshot,
    read_source,
    read_table,
)
from sluice.sources.writers import (
    UpdatableTable,
    append_table,
    replace_table,
    write_jdbc,
    write_parquet,
    write_target,
)

__all__ = [
    "BucketCredentials",
    "UpdatableTable",
    "append_table",
    "credential_options",
    "read_bucket",
    "read_csv",
    "read_parquet",
    "read_snapshot",
    "read_source",
    "read_table",
    "replace_table",
    "write_jdbc",
    "write_parquet",
    "write_target",
]
