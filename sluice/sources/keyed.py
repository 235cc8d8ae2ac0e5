"""Tables in buckets by key, so that an update rewrites only the buckets it touches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.writers import UpdatableTable

BUCKET_ROWS = 250_000


class KeyedTable(UpdatableTable):
    """An updatable table whose rows lie in buckets by a hash of ``keys``.

    Each commit names the buckets that it replaces, and a bucket's rows are those of the
    latest commit that has it.  As the log entry of a commit appears whole or not at all,
    readers see all buckets of an update or none.  The first commit fixes the number of
    buckets for the life of the table.
    """

    def __init__(self, spark, path: str, schema: T.StructType, keys: Sequence[str]):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    @classmethod
    def start(cls, df: DataFrame, path: str, keys: Sequence[str], buckets: int | None = None) -> KeyedTable:
        """The table at ``path``, which begins with the rows of ``df`` if nothing was committed yet.

        The default number of ``buckets`` gives each of them about ``BUCKET_ROWS`` rows.
        """
        table = cls(df.sparkSession, path, df.schema, keys)
        if table.latest_version() is None:
            n = buckets or max(1, -(-df.count() // BUCKET_ROWS))
            table._replace(df, range(n), n)
        return table

    def _buckets(self) -> int:
        return len(self.log.entries()[0]["buckets"])

    def _bucket(self, n: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(n)).cast("int").alias("bucket")

    def _replace(self, df: DataFrame, buckets: Sequence[int], n: int) -> int:
        rows = df.select(*self.schema.fieldNames(), self._bucket(n))
        return self.log.commit(rows.repartition("bucket") if n > 1 else rows, buckets=buckets)["version"]

    def read(self, version: int | None = None, buckets: Sequence[int] | None = None) -> DataFrame:
        """The table after ``version`` (default: the latest), or only some of its buckets."""
        place: dict[int, str] = {}
        for entry in self.log.entries():
            if version is None or entry["version"] <= version:
                place |= dict.fromkeys(entry["buckets"], entry["folder"].split("=")[1])
        if not place:
            raise FileNotFoundError(f"no committed rows at {self.path}")
        wanted = place if buckets is None else {b: place[b] for b in buckets}
        loads: dict[str, list[int]] = {}
        for bucket, load in wanted.items():
            loads.setdefault(load, []).append(bucket)
        # Scans list only the folders of these loads, and of those only the live buckets.
        live = [(F.col("load") == load) & F.col("bucket").isin(found) for load, found in loads.items()]
        schema = T.StructType([*self.schema.fields, T.StructField("load", T.StringType()), T.StructField("bucket", T.IntegerType())])
        reader = self.log.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        rows = reader.parquet(*[f"{self.path}/data/load={load}" for load in loads]).filter(reduce(Column.__or__, live, F.lit(False)))
        return rows.select(*self.schema.fieldNames())

    def commit(self, df: DataFrame) -> int:
        """Replace the whole table."""
        n = self._buckets()
        return self._replace(df, range(n), n)

    def update(self, source: DataFrame, change: Callable[[DataFrame], DataFrame]) -> int:
        """Replace the buckets that hold keys of ``source`` by what ``change`` makes of their rows.

        ``change`` may alter, add and remove rows with these keys only.  Returns the new
        version, or the present one if ``source`` has no rows.
        """
        n = self._buckets()
        touched = sorted(r["bucket"] for r in source.select(self._bucket(n)).distinct().collect()) if n > 1 else [0]
        if not touched:
            return self.latest_version()
        return self._replace(change(self.read(buckets=touched)), touched, n)
