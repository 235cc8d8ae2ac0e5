"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import new_run_dir

SPACE = r"[\x20\x09-\x0D]"  # ASCII white space, the separator of words everywhere in this package
SPACE_CHARS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

IN_WORD = np.ones(256, bool)  # by byte
IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back.

    Cuts the lineage with files that any executor can read again, so a lost
    executor costs only its unfinished tasks.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def wide_hash(*columns: Column) -> tuple[Column, Column]:
    """Two 64-bit hashes with different seeds: together a 128-bit fingerprint."""
    return F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)


def packed(df: DataFrame, name: str = "row") -> Column:
    """All columns of ``df`` as one struct, out of the way of working columns."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name)


def unpacked(columns: list[str], new: dict[str, Column], name: str = "row") -> list[Column]:
    """The struct's columns with ``new`` ones in place of same-named ones or at the end."""
    fresh = {k.lower(): v.alias(k) for k, v in new.items()}
    old = [fresh.pop(c.lower(), F.col(f"{name}.`{c}`")) for c in columns]
    return old + list(fresh.values())


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def slabs(texts: pa.Array, max_bytes: int = 1 << 20):
    """Cut a string array into runs of whole texts of about ``max_bytes``.

    Yields (first row, number of rows, UTF-8 bytes, offsets); the bytes are a
    view, nulls count as empty, and a longer text forms a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    data = texts.buffers()[2]
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last - first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


class Recent(dict):
    """Results of ``make`` for recent keys: at most twice ``size``, and keys in use stay."""

    def __init__(self, make, size: int, longest: int = 64):
        self.make, self.size, self.longest, self.older = make, size, longest, {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.make(key)
        if isinstance(key, int) or len(key) <= self.longest:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the number of the first word of each text."""
    word = IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    start = word.copy()
    start[1:] &= ~word[:-1] | edge[1:-1]
    stop = word.copy()
    stop[:-1] &= ~word[1:] | edge[1:-1]
    starts, stops = np.flatnonzero(start), np.flatnonzero(stop) + 1
    return starts, stops, np.searchsorted(starts, ends)


def join_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, first: np.ndarray, keep: np.ndarray) -> list[bytes]:
    """Each text's words that ``keep`` marks, joined by single spaces; the spans are those of :func:`word_spans`."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[keep]] += 1
    inside[stops[keep]] -= 1
    # Every kept word is followed by a space; the last one of a text loses it again.
    sizes = (stops - starts + 1)[keep]
    letter = np.ones(int(sizes.sum()), bool)
    letter[np.cumsum(sizes) - 1] = False
    joined = np.full(len(letter), 32, np.uint8)
    joined[letter] = data[np.cumsum(inside, dtype=np.int8)[:-1] > 0]
    joined = joined.tobytes()
    at = np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(keep)][first]].tolist()
    return [joined[a : max(a, b - 1)] for a, b in zip(at[:-1], at[1:])]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
