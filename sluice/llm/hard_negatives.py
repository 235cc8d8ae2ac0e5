"""Mine hard negatives: for each anchor and positive, rows with another label that score almost as high."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import stage

FAR = 1 << 62  # beyond every score
ANCHOR_ROWS, ROWS = 1024, 2048  # a task holds the scores of so many anchors and rows at once


def quantised(vector: Column, scale: int) -> Column:
    """Components times ``scale`` as whole numbers, so that inner products are exact; null if one is null or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components: missing ones are zero, further ones have no partner."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = at < width
    out[np.repeat(np.arange(len(sizes)), sizes)[inside], at[inside]] = flat[inside]
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of ``a`` and ``b``, in floating point wherever it holds them exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 1 << 53 else a @ b.T


class Leaders:
    """The first ``k`` rows of several lists: highest scores first, ties to the smaller id."""

    def __init__(self, k: int, least: np.ndarray):
        self.k, self.least = k, least.copy()  # scores below ``least`` no longer count
        self.found = np.zeros((3, 0), np.int64)  # list, score, id

    def add(self, *new: np.ndarray) -> None:
        lists, score, ids = np.concatenate([self.found, np.stack(new)], axis=1)
        order = np.lexsort((ids, -score, lists))
        lists = lists[order]
        rank = np.arange(len(lists)) - np.searchsorted(lists, lists)
        self.found = np.stack([lists, score[order], ids[order]])[:, rank < self.k]
        last = order[rank == self.k - 1]
        self.least[lists[rank == self.k - 1]] = score[last]


def leading(rows: DataFrame, anchors: pa.Table, same: bool, most: np.ndarray, least: np.ndarray, k: int) -> DataFrame:
    """Of every part of ``rows``, what can be among the first ``k`` of an anchor's lists: ``anchor``, ``score``, ``id``.

    ``most`` and ``least`` bound the scores of each anchor's lists.  ``same`` asks for rows
    with the anchor's label, otherwise for all others.  An anchor never finds its own id.
    """
    width = max((len(v) for v in anchors.column("v")), default=0)
    names = {x: i for i, x in enumerate(sorted(set(anchors.column("label").to_pylist())))}
    ids = anchors.column("id").to_numpy()
    labels = np.array([names[x] for x in anchors.column("label").to_pylist()], np.int64)
    shared = rows.sparkSession.sparkContext.broadcast((ids, labels, _matrix(anchors.column("v"), width), most, least))
    n_lists = most.shape[1]

    def task(batches):
        ids, labels, vectors, most, least = shared.value
        parts = [slice(i, i + ANCHOR_ROWS) for i in range(0, len(ids), ANCHOR_ROWS)]
        best = [Leaders(k, least[p].ravel()) for p in parts]
        size = 32  # few rows at first: once some are known, most others score too low to count
        for batch in batches:
            row_ids, row_vectors = batch.column("id").to_numpy(), _matrix(batch.column("v"), width)
            row_labels = np.array([names.get(x, -1) for x in batch.column("label").to_pylist()], np.int64)
            start = 0
            while start < len(row_ids):
                r = slice(start, start + size)
                for p, top in zip(parts, best):
                    score = inner_products(vectors[p], row_vectors[r])
                    fits = ((labels[p, None] == row_labels[r]) == same) & (ids[p, None] != row_ids[r])
                    bound = top.least.reshape(-1, n_lists)
                    hits = [np.nonzero(fits & (score <= most[p, i, None]) & (score >= bound[:, i, None])) for i in range(n_lists)]
                    a, b = np.concatenate(hits, axis=1)
                    if len(a):
                        lists = a * n_lists + np.repeat(np.arange(n_lists), [len(h[0]) for h in hits])
                        top.add(lists, score[a, b], row_ids[r][b])
                start += size
                size = min(2 * size, ROWS)
        for p, top in zip(parts, best):
            lists, score, found = top.found
            pairs = np.unique(np.stack([ids[p][lists // n_lists], score, found]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["anchor", "score", "id"])

    return rows.mapInArrow(task, "anchor long, score long, id long")


def first_negatives(pairs: DataFrame, positives: int, negatives: int, lowest: int) -> DataFrame:
    """From scored pairs, each positive's first negatives.

    ``pairs`` has ``anchor``, ``score``, ``negative`` and ``id``.  One shuffle deals the
    pairs by anchor and sorts them within their partitions, highest scores first.  The rows
    then stream by: a positive opens a window, and a negative goes to every open window that
    reaches down to its score.  Only the open windows of one anchor are held.
    """

    def stream(batches):
        anchor, opened, n_windows = None, [], 0
        for batch in batches:
            out = []
            for a, score, negative, other in zip(*[c.to_pylist() for c in batch.columns]):
                if a != anchor:
                    anchor, opened, n_windows = a, [], 0
                if not negative:
                    if n_windows < positives:
                        opened.append([other, score, 0])
                        n_windows += 1
                    continue
                for window in opened:
                    if lowest * window[1] <= 100 * score:
                        window[2] += 1
                        out.append((a, window[0], window[2], other, window[1], score))
                opened = [w for w in opened if w[2] < negatives and lowest * w[1] <= 100 * score]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    # A positive comes before negatives of the same score, which its window includes.
    ordered = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
    found = ordered.select("anchor", "score", "negative", "id").mapInArrow(stream, ", ".join(f"{n} long" for n in names))
    return found.withColumn("rank", F.col("rank").cast("int"))


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    lowest: int = 80,
    vector: str = "embedding",
    label: str = "label",
    vec_id: str = "vec_id",
    scale: int = 256,
    block: int = 1 << 16,
) -> DataFrame:
    """For each anchor's best ``positives`` of its own label, the best ``negatives`` that score no higher.

    Scores are inner products of components times ``scale``, rounded down; ties go to the
    smaller id.  A negative has another label and at least ``lowest`` percent of the
    positive's score.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; positives without any negative have no rows.

    All rows are compared with all anchors, of which ``block`` at a time are sent to every
    task.  A first pass finds the positives.  With their scores known, the second pass keeps
    per task only negatives that can still be among the first, so few pairs are shuffled.

    Rows without an id, label or vector, and those with a null or infinite component, take no part.
    Of rows with the same id, the one with the smallest label and vector counts.  Where vectors differ in
    length, missing components count as zero.  Scores have to fit 64 bits.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("string").alias("label"), quantised(F.col(f"`{vector}`"), scale).alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    ).dropna(subset=["id", "label", "v"])
    if not rows.groupBy("id").count().filter("count > 1").isEmpty():
        rows = rows.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select("id", "row.*")
    rows = stage(rows, "quantised-vectors")
    asking = rows.filter("asks").select("id", "label", "v")
    blocks = -(-asking.count() // block)
    pairs = [spark.createDataFrame([], "anchor long, score long, id long, negative boolean")]
    for i in range(blocks):
        anchors = asking.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toArrow()
        n = anchors.num_rows
        near = leading(rows, anchors, True, np.full((n, 1), FAR), np.full((n, 1), -FAR), positives)
        chosen = near.groupBy("anchor").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "id"))), 1, positives).alias("best"))
        chosen = stage(chosen.select("anchor", F.explode("best").alias("p")).select("anchor", (-F.col("p.low")).alias("score"), "p.id"), "positives")
        table = chosen.select("anchor", "score").toArrow()
        order = np.argsort(anchors.column("id").to_numpy())
        whose = order[np.searchsorted(anchors.column("id").to_numpy(), table.column("anchor").to_numpy(), sorter=order)]
        by_anchor = np.argsort(whose, kind="stable")
        place = np.arange(len(whose)) - np.searchsorted(whose[by_anchor], whose[by_anchor])
        most = np.full((n, positives), -FAR)
        most[whose[by_anchor], place] = table.column("score").to_numpy()[by_anchor]
        least = np.where(most == -FAR, FAR, -(-lowest * most // 100))
        below = leading(rows, anchors, False, most, least, negatives)
        pairs += [chosen.withColumn("negative", F.lit(False)), stage(below.withColumn("negative", F.lit(True)), "negatives")]
    return first_negatives(reduce(DataFrame.unionByName, pairs), positives, negatives, lowest)
