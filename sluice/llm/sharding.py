"""Place documents on shards through a lookup table that barely changes when shards come or go."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import documents, packed, unpacked
from sluice.session import new_run_dir

TABLE_SIZE = 65537  # prime, so that every step size visits every slot


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number of each slot.

    Each shard has its own order of preference over the slots.  The shards take
    turns, and each claims its most preferred free slot, until the table is full.
    Slot counts thus differ by one at most, and a shard that leaves gives up its
    own slots while nearly all others stay.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and distinct")
    if len(shards) > size or size < 2 or any(size % i == 0 for i in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be prime and at least the number of shards")
    at, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % size)
        step.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    table, free = [-1] * size, size
    while True:
        for i in range(len(shards)):
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            table[at[i]] = i
            free -= 1
            if not free:
                return table


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row.

    The slot is a hash of ``key`` modulo the table size; the table, of fixed size,
    is broadcast, so no row moves.  Rows with a null key are spread by all their
    columns.  Both columns replace input columns of the same name.  Choose a key
    with many values: all rows of one key go to one shard.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, size))], "slot long, shard string"
    )
    value = F.col(f"row.`{key}`")
    spread = F.when(value.isNotNull(), F.xxhash64(value)).otherwise(F.xxhash64(F.to_json("row")))
    rows = docs.select(packed(docs)).withColumn("slot", F.pmod(spread, F.lit(size)))
    return rows.join(F.broadcast(table), "slot").select(
        *unpacked(docs.columns, {"slot": F.col("slot"), "shard": F.col("shard")})
    )


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder per shard; large shards are split over several files."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 256) -> DataFrame:
    """Write all documents by shard to the shared folder, and return them read back."""
    placed = assign_shards(documents(spark, tables_dir), [f"shard-{i:05d}" for i in range(n_shards)])
    path = new_run_dir(spark, "document-shards")
    write_shards(placed, path)
    return spark.read.schema(placed.schema).parquet(path).select(*placed.columns)
