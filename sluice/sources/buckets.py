"""Load the CSV files of several buckets into one table, refusing files with a wrong header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir
from sluice.sources.credentials import BucketCredentials, credential_options, normalize_uri


def _text(spark: SparkSession, location: str, credentials: BucketCredentials | None) -> DataFrame:
    path = normalize_uri(location)
    return spark.read.option("lineSep", "\n").options(**credential_options(path, credentials)).text(path)


def _placed(text: DataFrame) -> DataFrame:
    """Lines with their file and its size; ``place`` orders those of its first block and is NULL behind it."""
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("place"),
        (F.octet_length("value") + 1).alias("bytes"),
        "value",
    )


# Spark's text reader skips a byte-order mark.  A file whose lines add up to less than its size begins with one.
_MARK = "\ufeff"


def csv_headers(
    spark: SparkSession, location: str, files: Sequence[str], credentials: BucketCredentials | None = None
) -> DataFrame:
    """The first line, with its byte-order mark, of the uncompressed ``files`` below ``location``: (``file``, ``header``)."""
    text = _text(spark, location, credentials).filter(F.col("_metadata.file_path").isin(list(files)))
    first = _placed(text).groupBy("file", "size").agg(F.min_by("value", "place").alias("header"), F.sum("bytes").alias("read"))
    mark = F.when(F.col("read") < F.col("size"), F.lit(_MARK)).otherwise(F.lit(""))
    return first.select("file", F.concat(mark, "header").alias("header"))


def check_headers(
    spark: SparkSession, location: str, header: str, credentials: BucketCredentials | None = None
) -> DataFrame:
    """Whether each uncompressed CSV file below ``location`` begins with exactly the line ``header``: (``file``, ``good``).

    Only numbers are kept per file, so Spark need not sort the lines.
    """
    same = F.col("value") == header.removeprefix(_MARK)
    found = _placed(_text(spark, location, credentials)).groupBy("file", "size").agg(
        F.min("place").alias("first"), F.min(F.when(same, F.col("place"))).alias("match"), F.sum("bytes").alias("read")
    )
    marked = F.col("read") < F.col("size")
    good = F.col("first").eqNullSafe(F.col("match")) & (marked == header.startswith(_MARK))
    return found.select("file", good.alias("good"))


def load_buckets(
    spark: SparkSession,
    buckets: Mapping[str, str],
    columns: Sequence[str],
    credentials: Mapping[str, BucketCredentials] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """All lines of the files whose header is exactly ``columns``, and the refused files.

    ``buckets`` maps a name to a location, ``credentials`` the same name to
    that bucket's keys, which travel only with the reads of that bucket.  The
    lines have ``bucket`` and the columns as text; an empty field is NULL.
    Fields may hold line breaks, so a file is read by one task.  The refused
    files are returned as (``bucket``, ``file``, ``header``).

    The headers are checked here, once for both results, and the verdicts,
    one per file, are kept in the shared folder.  They are sent to the lines,
    so the lines are not shuffled.  Only refused files are read for the report.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    keys_of = credentials or {}
    ensure_checkpoint_dir(spark)
    checked = reduce(
        DataFrame.unionByName,
        [
            check_headers(spark, location, ",".join(columns), keys_of.get(name)).withColumn("bucket", F.lit(name))
            for name, location in buckets.items()
        ],
    ).checkpoint()
    bad = checked.filter(~F.col("good")).select("bucket", "file").collect()
    loaded, refused = [], []
    for name, location in buckets.items():
        keys = keys_of.get(name)
        path = normalize_uri(location)
        lines = (
            spark.read.schema(schema)
            .options(header="true", multiLine="true", lineSep="\n", escape='"', **credential_options(path, keys))
            .csv(path)
            .select(*columns, F.col("_metadata.file_path").alias("file"))
        )
        accepted = F.broadcast(checked.filter(F.col("good") & (F.col("bucket") == name)).select("file"))
        fields = [F.nullif(F.col(c), F.lit("")).alias(c) for c in columns]
        bucket = F.lit(name).alias("bucket")
        loaded.append(lines.join(accepted, "file", "left_semi").select(bucket, *fields))
        headers = csv_headers(spark, path, [r["file"] for r in bad if r["bucket"] == name], keys)
        refused.append(headers.select(bucket, "file", "header"))
    return reduce(DataFrame.unionByName, loaded), reduce(DataFrame.unionByName, refused)
