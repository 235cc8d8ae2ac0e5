"""The commit rule of all multi-step writes: a folder counts once the log names it."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.credentials import normalize_uri

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("folder", T.StringType()),
        T.StructField("run", T.StringType()),
        T.StructField("highest", T.LongType()),
        T.StructField("buckets", T.ArrayType(T.IntegerType())),
    ]
)


class CommitLog:
    """Results below one path, each written to a folder of its own and then named in a log.

    The log entry is one small file that appears whole or not at all, and
    readers look only at folders the log names.  A write that stops half-way
    therefore leaves the table as it was, and is simply made again.  An empty
    result is a commit like any other.  One job at a time may commit to a path.
    """

    def __init__(self, spark: SparkSession, path: str, format: str = "parquet"):
        self.spark = spark
        self.path = normalize_uri(path).rstrip("/")
        self.format = format

    def entries(self) -> list[Row]:
        """One row per commit, oldest first."""
        log = f"{self.path}/commits"
        self.spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(log)
        return sorted(self.spark.read.schema(LOG_SCHEMA).parquet(log).collect(), key=lambda e: (e["version"], e["folder"]))

    def commit(
        self, df: DataFrame, run: str | None = None, key: str | None = None, buckets: Sequence[int] | None = None
    ) -> Row:
        """Write ``df`` and make it visible; returns its log entry.

        ``run`` names the run that wrote it.  With ``key``, the entry records
        the column's highest value, so that later runs can continue after it.
        ``buckets`` tells which parts of a table in buckets the commit replaces;
        ``df`` then has its bucket in the column ``bucket``.
        """
        version = max((e["version"] for e in self.entries()), default=0) + 1
        folder = f"data/load={uuid.uuid4().hex}"
        writer = df.write.format(self.format)
        if buckets is not None:
            writer = writer.partitionBy("bucket")
        writer.save(f"{self.path}/{folder}")
        highest = None
        if key is not None:
            written = self.spark.read.format(self.format).schema(df.schema).load(f"{self.path}/{folder}")
            highest = written.agg(F.max(key)).first()[0]
        entry = Row(version=version, folder=folder, run=run, highest=highest, buckets=None if buckets is None else list(buckets))
        values = [F.lit(entry[f.name]).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA]
        self.spark.range(0, 1, 1, 1).select(*values).write.mode("append").parquet(f"{self.path}/commits")
        return entry

    def read(self, entries: Sequence[Row], schema: T.StructType | None = None) -> DataFrame:
        """The rows of the given commits; without any, an empty table of ``schema``."""
        if not entries:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.format(self.format)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load([f"{self.path}/{e['folder']}" for e in entries])
