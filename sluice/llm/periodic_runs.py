"""Find and collapse passages that repeat themselves over and over, such as loops in generated text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import IN_WORD, join_words, packed, slabs, unpacked, word_spans


def word_numbers(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """A number for each word, equal for equal words of one text only."""
    letters = pa.py_buffer(data[IN_WORD[data]].tobytes())
    offsets = pa.py_buffer(np.r_[0, np.cumsum(stops - starts)].astype(np.int64).tobytes())
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, letters])
    kinds = words.dictionary_encode().indices.to_numpy()
    return np.unique(owner.astype(np.int64) << 32 | kinds, return_inverse=True)[1]


class Factors:
    """Names of all factors whose length is a power of two: equal factors of one text have equal names.

    A factor that occurs once gets the name -1; longer factors that hold it also occur once.
    """

    def __init__(self, words: np.ndarray):
        self.levels = [self._only_repeated(words)]

    @staticmethod
    def _only_repeated(names: np.ndarray) -> np.ndarray:
        return np.where(np.bincount(names, minlength=1)[names] > 1, names, -1) if len(names) else names

    def double(self) -> bool:
        """Name the factors of twice the length, from pairs of names.  False if none is repeated."""
        names, length = self.levels[-1], 1 << len(self.levels) - 1
        if len(names) <= length:
            return False
        first, second = names[:-length], names[length:]
        at = np.flatnonzero((first >= 0) & (second >= 0))
        longer = np.full(len(first), -1, np.int64)
        longer[at] = self._only_repeated(np.unique(first[at] << 32 | second[at], return_inverse=True)[1])
        self.levels.append(longer)
        return bool((longer >= 0).any())

    def extend(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on agree, where a < b; to the left if ``step`` is -1."""
        a, b, far = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names, length = self.levels[level], 1 << level
            back = length - 1 if step < 0 else 0
            i, j = a - back, b - back
            inside = (i >= 0) & (j < len(names))
            i, j = np.where(inside, i, 0), np.where(inside, j, 0)
            same = inside & (names[i] >= 0) & (names[i] == names[j])
            a, b, far = a + same * length * step, b + same * length * step, far + same * length
        return far


def runs(words: np.ndarray, min_length: int, min_periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all maximal runs, by start and period.

    At each level, the next occurrence of a factor may lie up to twice the factor's length
    away.  Three occurrences at equal distances propose that distance as a period, which
    is then extended both ways as far as it holds.  The nearest occurrence of a factor that
    is as long as the period or longer lies one smallest period away, so each run is
    proposed at the level just above its period, and its multiples never are.
    """
    factors, proposed = Factors(words), []
    more = True
    while more:
        names, length = factors.levels[-1], 1 << len(factors.levels) - 1
        at = np.flatnonzero(names >= 0)
        order = at[np.argsort(names[at], kind="stable")]
        step = np.zeros(len(names) + 1, np.int64)
        near = (names[order[1:]] == names[order[:-1]]) & (np.diff(order) <= 2 * length)
        step[order[:-1][near]] = np.diff(order)[near]
        at = np.flatnonzero((step <= length) & (2 * step > length))
        at = at[step[at] == step[at + step[at]]]
        in_row = np.zeros(len(step), np.int64)
        in_row[at] = step[at]
        first = at[in_row[at - 1] != step[at]]  # neighbours with the same period belong to one run
        proposed.append(np.stack([first, step[first]]))
        more = factors.double()
    at, period = np.concatenate(proposed, axis=1)
    right = factors.extend(at, at + period, 1)
    left = factors.extend(at - 1, at + period - 1, -1)
    found = np.unique(np.stack([at - left, period, left + right + period]), axis=1)
    start, period, size = found[:, found[2] >= np.maximum(min_length, min_periods * found[1])]
    return start, size, period


def _collapse(min_length: int, min_periods: int):
    """A function of texts: their runs, and the text without the repetitions."""

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, text string, n_words long")
    def column(texts: pa.Array) -> pa.Array:
        found, sizes, out, n_words = [np.zeros((3, 0), np.int64)], [np.zeros(0, np.int64)], [], [np.zeros(0, np.int64)]
        for _, rows, data, ends in slabs(texts, 1 << 20):
            starts, stops, first = word_spans(data, ends)
            owner = np.repeat(np.arange(rows), np.diff(first))
            at, length, period = runs(word_numbers(data, starts, stops, owner), min_length, min_periods)
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, at + period, 1)
            np.add.at(change, at + length, -1)
            out += join_words(data, starts, stops, first, np.cumsum(change[:-1]) == 0)
            n_words.append(np.diff(first))
            sizes.append(np.bincount(owner[at], minlength=rows))
            found.append(np.stack([at - first[owner[at]], length, period]))
        fields = [pa.array(x) for x in np.concatenate(found, axis=1)]
        offsets = pa.array(np.r_[0, np.cumsum(np.concatenate(sizes))].astype(np.int32))
        lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        columns = [lists, pa.array(out, pa.binary()).cast(pa.string()), pa.array(np.concatenate(n_words))]
        return pa.StructArray.from_arrays(columns, ["runs", "text", "n_words"])

    return column


def collapse_runs(docs: DataFrame, text: str = "text", min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """Find passages that repeat at once, over and over, and keep the first period of each.

    A run is a stretch of at least ``min_length`` words in which the word one period later
    is always the same, over ``min_periods`` periods or more (4 at least).  It is as long as
    it can be, and its period as short.  ``runs`` lists the ``start`` (word number from 0),
    ``length`` and ``period`` of all runs of a text, by start and period.  Every word behind
    the first period of any run is dropped from the text, and the others are joined by single
    spaces.  ``n_words`` counts them before.  Null and empty texts have no words.  Bytes that
    aren't UTF-8 become U+FFFD.  The new columns replace input columns of the same name.
    """
    if min_periods < 4:
        raise ValueError("fewer than 4 periods don't show up as three occurrences at equal distances")
    new = _collapse(min_length, min_periods)(F.make_valid_utf8(F.col(f"`{text}`")))
    rows = docs.select(packed(docs), new.alias("new"))
    return rows.select(*unpacked(docs.columns, {text: F.col("new.text"), "n_words": F.col("new.n_words"), "runs": F.col("new.runs")}))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one (the first of equals), and digests of all runs and of the new text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
