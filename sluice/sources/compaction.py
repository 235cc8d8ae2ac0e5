"""Keep the files of partitioned tables few and large."""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_BYTES = 128 << 20


def partition_sizes(spark: SparkSession, name: str) -> DataFrame:
    """``files`` and ``bytes`` of every partition of a catalog table; only file footers are read."""
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    files = spark.table(name).select(*parts, "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy(*parts).agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def is_compact(file_bytes: int) -> Column:
    """One file below ``file_bytes``; above, files of at least half of it on average."""
    return F.col("files") <= F.greatest(F.lit(1), F.when(F.col("bytes") >= file_bytes, F.floor(F.col("bytes") * 2 / file_bytes)))


def compact_table(
    spark: SparkSession, name: str, stage_root: str, file_bytes: int = FILE_BYTES, batch: int = 500
) -> list[Row]:
    """Rewrite the partitions of a catalog table that lie in too many small files.

    Up to ``batch`` partitions are rewritten together, below ``stage_root``.  When all
    their new files are complete, the catalog is told the new place of one partition
    after the other.  Readers see a partition's old files or its new ones, and a run that
    stops leaves every row in place; the next run goes on with what is left.  Compact
    partitions are not touched.  Old files stay for readers that still use them, until a
    retention job removes them.  No other job may write to the table meanwhile.

    Returns the partitions rewritten, with their ``files`` and ``bytes`` before.
    """
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    done: list[Row] = []
    while todo := partition_sizes(spark, name).filter(~is_compact(file_bytes)).limit(batch).collect():
        folder = f"{stage_root.rstrip('/')}/compacted-{uuid.uuid4().hex}"
        _write_together(spark.table(name), parts, todo, file_bytes, folder)
        for number, partition in enumerate(todo):
            switch_partition(spark, name, {c: partition[c] for c in parts}, f"{folder}/part={number}")
            done.append(partition)
        spark.catalog.refreshTable(name)
    return done


def _write_together(table: DataFrame, parts: list[str], todo: list[Row], file_bytes: int, folder: str) -> None:
    """Write each partition of ``todo`` to the folder of its number, in files of ``file_bytes`` or more."""
    matches = [reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(p[c])) for c in parts]) for p in todo]
    schema = table.select(*parts).schema.add("part", T.IntegerType()).add("into", T.LongType()).add("first", T.LongType())
    into = [max(1, p["bytes"] // file_bytes) for p in todo]
    first = list(accumulate(into, initial=0))  # every new file is one task
    plan = table.sparkSession.createDataFrame([(*[p[c] for c in parts], i, into[i], first[i]) for i, p in enumerate(todo)], schema)
    # The filter names the partitions to the scan; the join tells each row its number.
    rows = table.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")).filter(reduce(Column.__or__, matches))
    same = reduce(Column.__and__, [rows[c].eqNullSafe(plan[c]) for c in parts])
    numbered = rows.join(F.broadcast(plan), same).drop(*[plan[c] for c in parts])
    spread = numbered.repartitionById(first[-1], (F.col("first") + F.pmod("place", "into")).cast("int"))
    spread.drop("place", "into", "first", *parts).write.partitionBy("part").parquet(folder)


def switch_partition(spark: SparkSession, name: str, partition: dict, location: str) -> None:
    """Point one partition of a catalog table to other files."""
    values = [f"`{c}`=" + ("null" if v is None else "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'") for c, v in partition.items()]
    spark.sql(f"ALTER TABLE {name} PARTITION ({', '.join(values)}) SET LOCATION '{location}'")
