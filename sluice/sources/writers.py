"""Table writers.

Writes that replace data the job also reads never overwrite in place: the
new result is written completely to a fresh location first and only then
made current, so a failure at any point leaves the old table readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.commits import CommitLog
from sluice.sources.credentials import BucketCredentials, credential_options, normalize_uri


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
    options: Mapping[str, str] | None = None,
    format: str = "parquet",
    rebalance: bool = True,
) -> None:
    """Write a table, optionally one folder per partition value.

    ``overwrite`` replaces the whole table (partitions absent from the new
    data disappear); with ``dynamic=True`` it replaces only the partitions the
    new data touches.  Spark stores NULL and the empty string in the same
    default partition, so an empty-string partition value reads back as NULL.
    A partitioned write is rebalanced on the partition
    columns first so each partition gets a few right-sized files instead of
    one small file per task; adaptive execution splits an oversized one.
    """
    parts = list(partition_by or [])
    out = df.hint("rebalance", *parts) if parts and rebalance else df
    writer = out.write.format(format).mode(mode).options(**dict(options or {}))
    if parts:
        writer = writer.partitionBy(*parts)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.save(normalize_uri(path))


def write_target(
    df: DataFrame, target, credentials: BucketCredentials | None = None, rebalance: bool = True
) -> None:
    """Write to a spec's ``{name, location, format, partition_by, mode}`` target.

    ``rebalance=False`` when the caller has already rebalanced ``df`` on the
    partition columns.
    """
    if target.location is None:
        spark = df.sparkSession
        if target.mode in ("error", "errorifexists", "ignore") and spark.catalog.tableExists(target.name):
            if target.mode == "ignore":
                return
            raise ValueError(f"table {target.name} exists already")
        if target.mode == "overwrite" and spark.catalog.tableExists(target.name):
            # Replace the table's rows (or only the partitions written, when
            # dynamic), with the columns lined up by name.
            parts = list(target.partition_by)
            out = df.hint("rebalance", *parts) if parts and rebalance else df
            setting = "spark.sql.sources.partitionOverwriteMode"
            before = spark.conf.get(setting)
            # An insert into a catalog table takes this mode from the session only.
            spark.conf.set(setting, "dynamic" if target.dynamic else "static")
            try:
                out.select(*spark.table(target.name).columns).write.insertInto(target.name, overwrite=True)
            finally:
                spark.conf.set(setting, before)
            return
        # A catalog table named by the spec is stored as Parquet unless a file format is given.
        stored = "parquet" if target.format == "table" else target.format
        append_table(df, target.name, partition_by=target.partition_by, format=stored)
        return
    opts = dict(target.options)
    opts.update(credential_options(normalize_uri(target.location), credentials))
    write_parquet(
        df,
        target.location,
        partition_by=target.partition_by,
        mode=target.mode,
        dynamic=target.dynamic,
        options=opts,
        format=target.format,
        rebalance=rebalance,
    )


def read_back(spark: SparkSession, path: str, schema: T.StructType, format: str = "parquet") -> DataFrame:
    """Read a written table with the schema it was written with.

    Partition values are parsed with the given types, so the text '01' stays
    '01' rather than being re-inferred as the integer 1, and columns keep
    their original order.
    """
    return spark.read.format(format).schema(schema).load(normalize_uri(path)).select(*schema.fieldNames())


def append_table(
    df: DataFrame,
    name: str,
    path: str | None = None,
    partition_by: Sequence[str] | None = None,
    format: str = "parquet",
) -> None:
    """Append to a catalog table, creating it on first use.

    Columns are matched by name, not position.  A new table is stored at
    ``path`` when given (an external table in a shared folder).
    """
    spark = df.sparkSession
    parts = list(partition_by or [])
    out = df.hint("rebalance", *parts) if parts else df
    if spark.catalog.tableExists(name):
        # Inserting keeps the table's own format, whichever it is.
        out.select(*spark.table(name).columns).write.insertInto(name)
        return
    writer = out.write.format(format).mode("append")
    if parts:
        writer = writer.partitionBy(*parts)
    if path is not None:
        writer = writer.option("path", normalize_uri(path))
    writer.saveAsTable(name)


def replace_table(spark: SparkSession, name: str, df: DataFrame, stage_root: str) -> str:
    """Replace an unpartitioned catalog table with a result derived from it.

    The result is first written in full to a new folder under ``stage_root``;
    only then does the table's location move there.  Until that metadata
    switch the table still reads its old files, so a failed write leaves it
    intact.  Returns the new location.
    """
    location = f"{stage_root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return location


def ensure_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    format: str = "parquet",
) -> None:
    """Create an empty table at ``path`` unless something is already there.

    A write in ``ignore`` mode does nothing when the path exists, so later
    reads with ``schema`` always find a table and never have to probe for
    one.
    """
    writer = spark.createDataFrame([], schema).write.format(format).mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(normalize_uri(path))


class UpdatableTable:
    """A table at a path that is updated by committing whole snapshots.

    The latest commit in the table's :class:`CommitLog` is the table, so a
    write that fails leaves readers with the previous state.  Old snapshots
    stay for audit until a retention job removes them.  Without a ``schema``
    it is read from the files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None, format: str = "parquet"):
        self.path = normalize_uri(path)
        self.schema = schema
        self.log = CommitLog(spark, path, format)

    def latest_version(self) -> int | None:
        """Number of the latest snapshot; None before the first."""
        return max((e["version"] for e in self.log.entries()), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        entries = self.log.entries()
        chosen = [e for e in entries if version is None or e["version"] == version][-1:]
        if not chosen:
            raise FileNotFoundError(f"no committed snapshot at {self.path}")
        return self.log.read(chosen, self.schema)

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next snapshot and return its number."""
        if self.schema is None:
            self.schema = df.schema
        return self.log.commit(df.select(*self.schema.fieldNames()))["version"]


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    properties: Mapping[str, str] | None = None,
    batchsize: int = 10000,
    num_partitions: int = 16,
) -> None:
    """Insert chosen columns of every row into a database table.

    Executors insert in parallel, each partition in batches inside its own
    transaction, with at most ``num_partitions`` connections open at once.
    """
    out = df.select(*columns) if columns else df
    props = {
        "batchsize": str(batchsize),
        "numPartitions": str(num_partitions),
        "isolationLevel": "READ_COMMITTED",
    }
    props.update(properties or {})
    out.write.jdbc(url, table, mode="append", properties=props)


class LakeTable:
    """A keyed table stored as Parquet files in the lake."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = normalize_uri(path)

    def existing(self, schema: T.StructType) -> DataFrame:
        ensure_table(self.spark, self.path, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def read(self, schema: T.StructType) -> DataFrame:
        return self.existing(schema)


class JdbcTable:
    """A keyed table in a relational database reached over JDBC."""

    def __init__(self, spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})

    def existing(self, schema: T.StructType) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties).select(
            *schema.fieldNames()
        )

    def append(self, df: DataFrame) -> None:
        write_jdbc(df, self.url, self.table, properties=self.properties)

    def read(self, schema: T.StructType) -> DataFrame:
        return self.existing(schema)


def insert_new_keys(sink, df: DataFrame, key: str) -> None:
    """Insert rows whose key the sink does not hold yet.

    A retried or repeated insert of the same rows therefore adds nothing.
    Only keys in the range of the new ones are read from the sink: a filter that Parquet
    files and databases evaluate themselves, so earlier runs' rows are skipped.
    """
    low, high = df.agg(F.min(key), F.max(key)).first()
    existing = sink.existing(df.schema).select(key).filter(F.col(key).between(low, high))
    sink.append(df.join(existing, key, "left_anti"))


def write_linked(
    df: DataFrame,
    key: str,
    lake_path: str,
    sink,
    columns: Sequence[str],
    key_fn=None,
    run: str | None = None,
) -> DataFrame:
    """Write full rows to the lake and a projection to a keyed table under one id.

    The id is generated once, while writing the lake copy; the projection is
    then read back from that copy, so both sinks carry the same id for the
    same row.  Ids continue after the highest one of earlier runs, so new rows
    are never taken for old ones.  ``run`` names the run: a retry under the same
    name reuses its lake copy and adds only the rows that the sink lacks.
    Returns this run's lake copy.
    """
    from sluice.operators.keys import with_unique_key

    log = CommitLog(df.sparkSession, lake_path)
    earlier = log.entries()
    mine = [e for e in earlier if run is not None and e["run"] == run]
    if not mine:
        start = max((e["highest"] for e in earlier if e["highest"] is not None), default=-1) + 1
        keyed = (key_fn or with_unique_key)(df, key).withColumn(key, F.col(key) + F.lit(start))
        mine = [log.commit(keyed, run, key)]
    written = log.read(mine[:1])
    insert_new_keys(sink, written.select(key, *columns), key)
    return written
