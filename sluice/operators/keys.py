"""Surrogate keys.

Two kinds: a unique, non-consecutive 64-bit id that costs nothing (each task
numbers its own rows, the partition index in the high bits), and a dense
reproducible key 1..N in a stated order, computed without moving all rows to
one task.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir

# Rows that one task sorts and numbers; the number of tasks follows from it.
ROWS_PER_TASK = 2_000_000
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_unique_key(df: DataFrame, name: str = "unique_id") -> DataFrame:
    """Add a unique 64-bit id per row.

    The ids depend on how the rows are partitioned, so a plan that needs the
    same id in two places must write the keyed rows once and read them back.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def with_dense_key(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "row_key",
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows start+1, start+2, ... without gaps in the given order.

    Rows are range-partitioned on the order and sorted within each task; the
    sorted result is checkpointed to the shared folder so that its
    partitioning is fixed.  Each task then numbers its rows locally, and a
    per-partition offset (one small row per partition) turns local numbers
    into global ones.  No step gathers the rows in one task.  Rows equal in
    the order are numbered consecutively in some order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = _order(order_by)
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    n = num_partitions or max(least, df.count() // ROWS_PER_TASK)
    # Rows equal in the order (exact copies) are split by the task that read
    # them, so a large group of copies does not fall into one range.
    tie = "_sluice_tie"
    ranged = (
        df.withColumn(tie, F.spark_partition_id())
        .repartitionByRange(n, *order, F.col(tie))
        .sortWithinPartitions(*order, F.col(tie))
        .drop(tie)
    )
    mid = "_sluice_mid"
    stable = ranged.withColumn(mid, F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col(mid), _LOCAL_BITS)
    local = F.col(mid) - F.shiftleft(part, _LOCAL_BITS)
    sizes = stable.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n")).collect()
    sizes.sort(key=lambda r: r["_p"])
    before = itertools.accumulate((r["_n"] for r in sizes), initial=start)
    offsets = df.sparkSession.createDataFrame(
        [(r["_p"], b) for r, b in zip(sizes, before)], "_sluice_part long, _sluice_before long"
    )
    return (
        stable.join(F.broadcast(offsets), part == F.col("_sluice_part"))
        .withColumn(name, F.col("_sluice_before") + local + 1)
        .drop(mid, "_sluice_part", "_sluice_before")
    )
