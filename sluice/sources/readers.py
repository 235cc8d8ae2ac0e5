"""Table readers.

Every reader returns a lazy DataFrame, so filters and column choices made
later reach the scan (Parquet pushdown and pruning).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.credentials import BucketCredentials, credential_options, normalize_uri, options_for_all


def read_parquet(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Parquet file or folder; with a schema, partition values keep that schema's types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    df = reader.parquet(*paths)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header; every column is text unless a schema is given.

    With a schema, the header must name the schema's columns in order: a
    reordered header raises instead of silently swapping values.
    """
    reader = spark.read.option("header", True).option("enforceSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name."""
    return spark.table(name)


def read_snapshot(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Latest committed state of an updatable table at a path."""
    if format == "delta":
        return spark.read.format("delta").load(path)
    from sluice.sources.writers import UpdatableTable

    return UpdatableTable(spark, path, format=format).read()


def read_bucket(
    spark: SparkSession,
    uri: str,
    format: str = "parquet",
    credentials: BucketCredentials | None = None,
    options: Mapping[str, str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one bucket's table with that bucket's own keys.

    The keys travel as options of this read only; other reads in the
    session, including of other buckets, are unaffected.
    """
    location = normalize_uri(uri)
    opts = dict(options or {})
    if format == "csv":
        opts.setdefault("header", "true")
        opts.setdefault("enforceSchema", "false")
    opts.update(credential_options(location, credentials))
    reader = spark.read.format(format).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)


def read_source(spark: SparkSession, source, credentials: BucketCredentials | None = None) -> DataFrame:
    """Resolve a spec's ``{name, location, format}`` table reference."""
    if source.location is None:
        return spark.table(source.name)
    return read_bucket(spark, source.location, source.format, credentials, source.options)


def file_name_column() -> F.Column:
    """Base name of the file each row was read from.

    ``_metadata.file_name`` is URL-encoded; a literal '+' is protected before
    decoding so it does not turn into a space.
    """
    raw = F.col("_metadata.file_name")
    return F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))


def read_files(
    spark: SparkSession,
    paths: list[str],
    format: str = "csv",
    schema: T.StructType | None = None,
    credentials: BucketCredentials | Mapping[str, BucketCredentials] | None = None,
) -> DataFrame:
    """Read many files in one scan, with each row's ``file_name`` and ``file_modified``.

    One job packs all files into tasks by size instead of one task per
    file.  CSV files need their header, and with a schema a header naming
    other columns (or the same ones reordered) fails the read.  Files in
    several buckets take a mapping from bucket name to its keys.
    """
    if not paths:
        raise ValueError("no files to read")
    opts = {}
    if format == "csv":
        opts = {"header": "true", "enforceSchema": "false"}
    locations = [normalize_uri(p) for p in paths]
    opts.update(options_for_all(locations, credentials))
    reader = spark.read.format(format).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(locations)
    return df.select(
        *df.columns,
        file_name_column().alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
    )
