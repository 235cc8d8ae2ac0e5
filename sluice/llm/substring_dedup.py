"""Remove passages that an earlier document already has, wherever they stand in the text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import IN_WORD, documents, packed, slabs, stage, unpacked, word_spans

BYTES_PER_ANCHOR = 30  # roughly, in prose; only sizes the sketch
SLICES = 64  # a sketch is merged in so many parts
SLAB = 2 << 20  # bytes of text that a task looks at together
COMMON = 1000  # windows with an anchor in more places go to buckets one by one
MAX_CELL_BITS = 30  # the merged sketch takes 3 * 2**30 bits, 384 MB, at most


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _odd(n: int, stream: int) -> np.ndarray:
    """``n`` fixed odd factors that look random."""
    return _mixed(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(stream << 32)) | np.uint64(1)


_BYTE = np.where(IN_WORD, _odd(256, 1), np.uint64(0))


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, computed over all bytes at once."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    inside = np.arange(starts[0], stops[-1])
    inside -= np.repeat(starts, np.diff(np.r_[starts, stops[-1]]))
    powers = np.cumprod(np.full(int(inside.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    values = _BYTE[data[starts[0] : stops[-1]]] * powers[inside]
    return _mixed(np.add.reduceat(values, starts - starts[0]))


def _sums(words: np.ndarray, width: int, stream: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words."""
    n = max(len(words) - width + 1, 0)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(_odd(width, stream)):
        total += words[i : i + n] * factor
    return total


class Windows:
    """The windows of ``width`` words in a run of texts, with their anchors.

    A window's anchor is the smallest hash among its short word sequences.  Equal
    windows have equal anchors, and neighbours mostly share theirs, so a document has
    far fewer anchors than windows.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, width: int):
        self.starts, self.stops, self.first = word_spans(data, ends)
        self.words = word_hashes(data, self.starts, self.stops)
        owner = np.repeat(np.arange(len(ends) - 1), np.diff(self.first))
        n = max(len(self.words) - width + 1, 0)
        self.at = np.flatnonzero(owner[:n] == owner[width - 1 :])
        self.owner = owner[self.at]
        short = min(5, width)
        pieces = _mixed(_sums(self.words, short, 2))
        anchor = pieces[:n].copy()
        for i in range(1, width - short + 1):
            np.minimum(anchor, pieces[i : i + n], out=anchor)
        self.anchor = anchor[self.at]
        self.width = width

    def cells(self, bits: int, anchors: np.ndarray) -> list[np.ndarray]:
        """The cell of each anchor in both rows of the sketch."""
        return [(anchors * k >> np.uint64(64 - bits)).astype(np.int64) for k in _odd(2, 3)]


def _sketch(texts: DataFrame, width: int, bits: int) -> np.ndarray:
    """A count-min sketch of all anchors, reduced to what is asked of it, as packed bits.

    Three rows of cells: those of the first and of the second hash function that count
    two or more, and those of the first that count more than ``COMMON``.  Every task
    sketches its own texts; the sparse partition sketches are merged slice by slice.
    """
    per_slice = (1 << bits) // SLICES

    def own(batches):
        for batch in batches:
            for _, _, data, ends in slabs(batch.column("text"), SLAB):
                w = Windows(data, ends, width)
                new = np.flatnonzero(np.r_[True, (w.anchor[1:] != w.anchor[:-1]) | (w.owner[1:] != w.owner[:-1])][: len(w.at)])
                rows = []
                for row, cells in enumerate(w.cells(bits, w.anchor[new])):
                    cells, n = np.unique(cells, return_counts=True)
                    cuts = np.searchsorted(cells, np.arange(SLICES + 1) * per_slice)
                    for s in np.flatnonzero(np.diff(cuts)):
                        part = slice(cuts[s], cuts[s + 1])
                        # Small differences between sorted cells compress well.
                        steps = np.diff(cells[part] - s * per_slice, prepend=0)
                        both = np.stack([steps, n[part]]).astype("<u4").tobytes()
                        rows.append((row * SLICES + s, len(both), pa.compress(both, "zstd", asbytes=True)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["slice", "n", "cells"])

    def merge(batches):
        now, count = -1, None
        for batch in batches:
            for s, n, cells in zip(*[c.to_pylist() for c in batch.columns]):
                if s != now:
                    if count is not None:
                        yield finished(now, count)
                    now, count = s, np.zeros(per_slice, np.uint32)
                steps, more = np.frombuffer(pa.decompress(cells, n, "zstd", asbytes=True), "<u4").reshape(2, -1)
                count[np.cumsum(steps, dtype=np.int64)] += more
        if count is not None:
            yield finished(now, count)

    def finished(s, count):
        marks = [pa.array([np.packbits(count > least).tobytes()]) for least in (1, COMMON)]
        return pa.RecordBatch.from_arrays([pa.array([s]), *marks], ["slice", "repeated", "common"])

    parts = texts.mapInArrow(own, "slice long, n long, cells binary")
    ordered = parts.repartition("slice").sortWithinPartitions("slice")
    found = np.zeros((3 * SLICES, per_slice // 8), np.uint8)
    for s, repeated, common in ordered.mapInArrow(merge, "slice long, repeated binary, common binary").collect():
        found[s] = np.frombuffer(repeated, np.uint8)
        if s < SLICES:
            found[2 * SLICES + s] = np.frombuffer(common, np.uint8)
    return found.reshape(3, -1)


def _marked(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)


def _merge_bucket(table: pa.Table) -> pa.Table:
    """Of the windows in one bucket, those that a document with a smaller id has too."""
    keys, checks, ids, places, known = (
        np.frombuffer(b"".join(table.column(c).to_pylist()), t)
        for c, t in (("keys", "<u8"), ("checks", "<u4"), ("ids", "<i8"), ("places", "<u4"), ("known", "<i8"))
    )
    later = np.zeros(len(keys), bool)
    if len(keys):
        order = np.lexsort((ids, checks, keys))
        k, c, i = keys[order], checks[order], ids[order]
        new = np.r_[True, (k[1:] != k[:-1]) | (c[1:] != c[:-1])]
        later[order] = i > i[np.flatnonzero(new)][np.cumsum(new) - 1]
    known = known.reshape(-1, 2)
    ids, places = np.r_[ids[later], known[:, 0]], np.r_[places[later], known[:, 1].astype(np.uint32)]
    order = np.argsort(ids, kind="stable")
    ids, places = ids[order], places[order].astype("<u4")
    cuts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1], True]) if len(ids) else np.zeros(1, int)
    return pa.table(
        {
            "id": pa.array(ids[cuts[:-1]], pa.int64()),
            "places": pa.array([places[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
        }
    )


def repeated_windows(texts: DataFrame, width: int, total_bytes: int, bucket_bytes: int = 1 << 19) -> DataFrame:
    """Per document (``id``), the word numbers at which a window starts that an earlier document has.

    ``texts`` has unique ids and texts.  Only windows whose anchor the sketch estimates
    as repeated are grouped, by 96 bits of hash.  The anchor also picks the bucket, so
    that neighbouring windows stay together; where an anchor is common, each window goes
    its own way.  A task first settles the repeats among its own texts, so a passage that
    very many documents share sends one entry per run of texts to its bucket.  The number
    of buckets follows the input.
    """
    cells = max(4 * total_bytes // BYTES_PER_ANCHOR, 1 << 16)
    bits = min(int(cells - 1).bit_length(), MAX_CELL_BITS)
    sketch = texts.sparkSession.sparkContext.broadcast(_sketch(texts, width, bits))
    buckets = max(1, -(-total_bytes // bucket_bytes))

    def candidates(batches):
        for batch in batches:
            all_ids = batch.column("id").to_numpy(zero_copy_only=False)
            for row, rows, data, ends in slabs(batch.column("text"), SLAB):
                w = Windows(data, ends, width)
                cells, marks = w.cells(bits, w.anchor), sketch.value
                hit = _marked(marks[0], cells[0]) & _marked(marks[1], cells[1])
                at, owner = w.at[hit], w.owner[hit]
                if not len(at):
                    continue
                keys = _mixed(_sums(w.words, width, 4))[at]
                checks = (_mixed(_sums(w.words, width, 5))[at] >> np.uint64(32)).astype("<u4")
                ids = all_ids[row : row + rows][owner].astype("<i8")
                places = (at - w.first[owner]).astype("<u4")
                route = np.where(_marked(marks[2], cells[0][hit]), keys, _mixed(w.anchor[hit]))
                bucket = (route >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                order = np.lexsort((ids, checks, keys, bucket))
                bucket, keys, checks, ids, places = (x[order] for x in (bucket, keys, checks, ids, places))
                new = np.r_[True, (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])]
                later = ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1]
                known = np.stack([ids[later], places[later].astype("<i8")], 1)
                bucket, keys, checks, ids, places = (x[~later] for x in (bucket, keys, checks, ids, places))
                cuts = np.r_[np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]), len(keys)]
                spans = list(zip(cuts[:-1], cuts[1:]))
                blobs = [[x[a:b].tobytes() for a, b in spans] for x in (keys.astype("<u8"), checks, ids, places)]
                settled = [b""] * len(spans)
                settled[int(keys[0] % np.uint64(len(spans)))] = known.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[cuts[:-1]].astype(np.int64)), *[pa.array(b, pa.binary()) for b in (*blobs, settled)]],
                    ["bucket", "keys", "checks", "ids", "places", "known"],
                )

    found = texts.mapInArrow(candidates, "bucket long, keys binary, checks binary, ids binary, places binary, known binary")
    return found.groupBy("bucket").applyInArrow(_merge_bucket, "id long, places binary")


def _without_windows(width: int):
    """A function of (text, word numbers): the text without the words of the windows that start there."""

    @F.arrow_udf("text string, n_words long, n_removed long")
    def clean(texts: pa.Array, places: pa.Array) -> pa.Array:
        out, before, removed = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row, rows, data, ends in slabs(texts, SLAB):
            starts, stops, first = word_spans(data, ends)
            change = np.zeros(len(starts) + 1, np.int64)
            for i in range(rows):
                for part in places[row + i].as_py() or ():
                    at = np.frombuffer(part, "<u4") + first[i]
                    change[at] += 1
                    change[at + width] -= 1
            keep = np.cumsum(change[:-1]) == 0
            inside = np.zeros(len(data) + 1, np.int8)
            inside[starts[keep]] += 1
            inside[stops[keep]] -= 1
            # Every kept word is followed by a space; the last one of a text loses it again.
            sizes = (stops - starts + 1)[keep]
            letter = np.ones(int(sizes.sum()), bool)
            letter[np.cumsum(sizes) - 1] = False
            text = np.full(len(letter), 32, np.uint8)
            text[letter] = data[np.cumsum(inside, dtype=np.int8)[:-1] > 0]
            text = text.tobytes()
            words = np.r_[0, np.cumsum(keep)][first]
            at = np.r_[0, np.cumsum(sizes)][words].tolist()
            out += [text[a : max(a, b - 1)] for a, b in zip(at[:-1], at[1:])]
            before.append(np.diff(first))
            removed.append(np.diff(first) - np.diff(words))
        columns = [pa.array(out, pa.binary()).cast(pa.string()), pa.array(np.concatenate(before)), pa.array(np.concatenate(removed))]
        return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])

    return clean


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = 13) -> DataFrame:
    """Remove each word in a window of ``width`` words that also starts in a document with a smaller id.

    Windows are judged on the input, so a passage stays in the first document that has
    it.  Returns all rows and columns with the new text (its words joined by single
    spaces), ``n_words`` (before) and ``n_removed``; these replace input columns of the
    same name.  A null text has no words.  Rows without an id, and rows whose id stands
    for different texts, have no place in the order: they keep all their words and take
    none from others.  Exact repeats of a row share its result.
    """
    rows = docs.select(packed(docs), F.col(f"`{doc_id}`").cast("long").alias("id"), F.make_valid_utf8(F.col(f"`{text}`")).alias("text"))
    texts = rows.select("id", "text").filter("id is not null")
    by_id = stage(
        texts.groupBy("id").agg(
            F.min(F.xxhash64("text")).alias("low"), F.max(F.xxhash64("text")).alias("high"), F.count("*").alias("n"), F.max(F.octet_length("text")).alias("size")
        ),
        "document-ids",
    )
    total = by_id.agg(F.sum("size")).first()[0] or 0
    unclear = by_id.filter("low != high").select("id")
    if not by_id.filter("n > 1").isEmpty():
        texts = texts.join(unclear, "id", "left_anti").dropDuplicates(["id"])
    marks = repeated_windows(texts, width, total).groupBy("id").agg(F.collect_list("places").alias("places"))
    cleaned = rows.join(marks, "id", "left").select("row", _without_windows(width)("text", "places").alias("new"))
    return cleaned.select(
        *unpacked(docs.columns, {text: F.col("new.text"), "n_words": F.col("new.n_words"), "n_removed": F.col("new.n_removed")})
    )


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many were removed, and the digest of what is left."""
    kept = remove_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
