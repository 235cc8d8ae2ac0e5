"""Approximate nearest neighbours by cosine, through multiprobe p-stable hashing."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import stage


def probe_sets(functions: int, probes: int) -> np.ndarray:
    """Which of the sorted bucket borders to cross, for the ``probes`` likeliest neighbours of a bucket.

    Row by row, by estimated success.  A query lies at sorted distances from the two
    borders of each of its ``functions`` values; the expected squares of these distances
    rank the sets of borders once for all queries.  The first set is empty: the home bucket.
    """
    m, n = functions, 2 * functions
    j = np.arange(1, n + 1)
    r = n + 1 - j
    cost = np.where(j <= m, j * (j + 1) / (4 * (m + 1) * (m + 2)), 1 - r / (m + 1) + r * (r + 1) / (4 * (m + 1) * (m + 2)))
    found, queue = [()], [(cost[0], (0,))]
    while queue and len(found) < probes:
        _, chosen = heapq.heappop(queue)
        if all(n - 1 - i not in chosen for i in chosen):
            found.append(chosen)
        if chosen[-1] + 1 < n:
            for new in (chosen[:-1] + (chosen[-1] + 1,), chosen + (chosen[-1] + 1,)):
                heapq.heappush(queue, (cost[list(new)].sum(), new))
    out = np.zeros((len(found), n), np.uint64)
    for i, chosen in enumerate(found):
        out[i, list(chosen)] = 1
    return out


class Buckets:
    """Several hash tables; a vector's bucket in each is where it falls on some random lines."""

    def __init__(self, dimensions: int, tables: int = 12, functions: int = 10, width: float = 0.55, seed: int = 7):
        draw = np.random.RandomState(seed)
        self.lines = draw.standard_normal((dimensions, tables * functions))
        self.shift = draw.uniform(0, 1, tables * functions)
        self.factor = draw.randint(0, 1 << 62, (tables, functions)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        self.shape, self.width = (-1, tables, functions), width

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (unit @ self.lines / self.width + self.shift).reshape(self.shape)

    def _key(self, cells: np.ndarray) -> np.ndarray:
        table = np.arange(self.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (cells.astype(np.int64).view(np.uint64) * self.factor).sum(axis=2, dtype=np.uint64) + table

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        return self._key(np.floor(self._places(vectors)))

    def probes(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """In each table the buckets most likely to hold near vectors, the likeliest first."""
        places = self._places(vectors)
        cells = np.floor(places)
        below = places - cells
        order = np.argsort(np.concatenate([below, 1 - below], axis=2), axis=2)
        step = np.concatenate([np.uint64(0) - self.factor, self.factor], axis=1)
        steps = np.take_along_axis(np.broadcast_to(step, order.shape), order, axis=2)
        return self._key(cells)[:, :, None] + steps @ probe_sets(self.shape[2], n).T


def _top(scores: np.ndarray, ids: list, k: int) -> list[tuple[float, int]]:
    """The ``k`` best (score, id), ties to the smaller id; each column of scores has several ids."""
    few = np.arange(len(scores))
    if len(scores) > k:
        few = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k] - 1e-12)
    found = [(float(scores[i]), j) for i in few for j in ids[i]]
    return sorted(found, key=lambda x: (-round(x[0], 12), x[1]))[:k]


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _search(queries: DataFrame, classes: DataFrame, buckets: Buckets | None, probes: int, k: int, block: int) -> DataFrame:
    """The best ``k`` ids of each query's buckets: (q, score, id).  Without ``buckets``, all share one.

    A bucket with more than ``block`` queries or vectors is cut into blocks by number, and
    each pair of blocks is one group.  All other buckets stay whole, so rows are copied
    only where a bucket is too large for one task.
    """

    def keyed(probing: bool):
        def rows(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                v = _vectors(batch.column("v"))
                if buckets is None:
                    keys = np.zeros((len(v), 1), np.int64)
                elif probing:
                    keys = buckets.probes(v, probes).reshape(len(v), -1).view(np.int64)
                else:
                    keys = buckets.home(v).view(np.int64)
                whose = pa.array(np.repeat(np.arange(len(v)), keys.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), *[batch.column(c).take(whose) for c in ("c", "v", "ids")]], ["key", "c", "v", "ids"])

        return rows

    schema = "key long, c long, v array<float>, ids array<long>"
    left, right = queries.mapInArrow(keyed(True), schema), classes.mapInArrow(keyed(False), schema)
    cuts = [side.groupBy("key").agg(F.ceil(F.count("*") / block).alias(f"n{i}")).filter(f"n{i} > 1") for i, side in enumerate((left, right))]
    crowded = stage(cuts[0].join(cuts[1], "key", "full"), "crowded-buckets")
    n0, n1 = (F.coalesce(n, F.lit(1)) for n in ("n0", "n1"))
    own = [F.pmod(F.xxhash64("c"), n) for n in (n0, n1)]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), n - 1)) for n in (n0, n1)]
    left = left.join(crowded, "key", "left").withColumn("b0", own[0]).withColumn("b1", every[1]).drop("n0", "n1")
    right = right.join(crowded, "key", "left").withColumn("b1", own[1]).withColumn("b0", every[0]).drop("n0", "n1")

    def compare(asked: pa.Table, there: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and there.num_rows:
            a, b = _vectors(asked.column("v")), _vectors(there.column("v"))
            a /= np.linalg.norm(a, axis=1, keepdims=True)
            b /= np.linalg.norm(b, axis=1, keepdims=True)
            ids, names = there.column("ids").to_pylist(), asked.column("c").to_pylist()
            for i in range(0, len(a), 256):
                for name, scores in zip(names[i : i + 256], a[i : i + 256] @ b.T):
                    out += [(name, *x) for x in _top(scores, ids, k)]
        q, score, found = zip(*out) if out else ((), (), ())
        return pa.table({"q": pa.array(q, pa.int64()), "score": pa.array(score, pa.float64()), "id": pa.array(found, pa.int64())})

    groups = ("key", "b0", "b1")
    found = left.groupBy(*groups).cogroup(right.groupBy(*groups)).applyInArrow(compare, "q long, score double, id long")
    return found.groupBy("q", "id").agg(F.max("score").alias("score"))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    vector: str = "embedding",
    vec_id: str = "vec_id",
    buckets: dict | None = None,
    probes: int = 48,
    block: int = 1 << 16,
) -> DataFrame:
    """The ``k`` nearest found for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Score is the cosine in double precision; ties go to the smaller id.  Every vector
    is hashed into a bucket per table, and a query looks into the ``probes`` likeliest
    buckets of each.  What it finds in all tables is merged and ranked by exact cosine.
    ``buckets`` sets tables, functions and width: more functions leave fewer candidates,
    more tables and probes raise recall.  The defaults suit data without any clusters,
    the hardest case, where more than half of all vectors must be looked at for a recall of 0.9.

    Equal vectors are searched once and count as one candidate with several ids.
    Queries that find fewer than ``k`` are compared with all vectors, in blocks.
    Vectors that aren't :func:`usable`, rows without an id, and vectors of another
    length than most take no part.  A query never finds its own id.
    """
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<float>").alias("v"), is_query.alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("v")))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("v") == (length[0] if length else 0))
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    classes = stage(
        rows.select("id", "v").distinct().withColumn("n", first).filter(F.col("n") <= k + 1)
        .groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .select(F.col("ids")[0].alias("c"), "v", "ids"),
        "distinct-vectors",
    )
    queries = stage(rows.filter("asks").select("id", "v").distinct().join(classes.select("c", "v"), "v").select("id", "c"), "queries")
    asked = stage(classes.join(queries.select("c").distinct(), "c", "left_semi"), "query-vectors")
    tables = Buckets(length[0] if length else 1, **{"tables": 4, "functions": 6, "width": 2.0} | (buckets or {}))

    found = stage(_search(asked, classes, tables, probes, k + 1, block), "neighbours")
    enough = found.groupBy("q").count().filter(F.col("count") > k)
    short = stage(asked.join(enough, asked["c"] == enough["q"], "left_anti"), "short-queries")
    if not short.isEmpty():
        found = found.join(short.select(F.col("c").alias("q")), "q", "left_anti").unionByName(_search(short, classes, None, 0, k + 1, block))

    order = [F.desc(F.round("score", 12)), F.col("id")]
    best = found.withColumn("n", F.row_number().over(Window.partitionBy("q").orderBy(*order))).filter(F.col("n") <= k + 1)
    answers = queries.select(F.col("id").alias("query_id"), F.col("c").alias("q")).join(best.drop("n"), "q").filter("query_id != id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 50 == 0)
