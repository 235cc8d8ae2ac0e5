"""Tell the language of texts with high-dimensional letter profiles."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import documents, packed, slabs, unpacked

DIMENSIONS = 1024
SYMBOLS = 64  # a letter's symbol: 1 to 26 for a to z, the rest shared by all other letters; 0 is no letter
UNKNOWN = "und"
GRAMS = 2048  # n-grams bundled at a time


@lru_cache(1)
def symbols() -> np.ndarray:
    """The symbol of each code point; capitals have that of their small letter."""
    table = np.zeros(0x110000, np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if unicodedata.category(c)[0] == "L":
            low = ord(c.lower()[0])
            table[i] = low - 96 if 97 <= low < 123 else 27 + low % (SYMBOLS - 27)
    return table


@lru_cache(1)
def letter_vectors() -> np.ndarray:
    """A random vector of +1 and -1 for each symbol at each place of an n-gram.

    The vector at the next place is a permutation (a rotation) of the one before.
    """
    base = np.random.RandomState(20240229).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(base, place, axis=1) for place in (2, 1, 0)])


def profiles(texts: pa.Array):
    """Each text's bundle of bound letter trigrams, as a unit vector; zeros without letters.

    Yields the number of the first text and the vectors, for one run of texts after the other.
    """
    first, second, third = letter_vectors()
    for start, rows, data, ends in slabs(texts):
        lead = data & 0xC0 != 0x80
        sign = symbols()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")].astype(np.int64)
        owner = np.repeat(np.arange(rows), np.diff(np.r_[0, np.cumsum(lead)][ends]))
        # A text is read with a gap before and after it, so that short ones have trigrams too.
        place = np.arange(len(sign)) + 2 * owner + 2
        line = np.zeros(len(sign) + 2 * rows + 2, np.int64)
        line[place] = sign
        whose = np.zeros(len(line), np.int64)
        whose[place] = owner
        grams = (line[:-2] * SYMBOLS + line[1:-1]) * SYMBOLS + line[2:]
        whose = np.maximum(np.maximum(whose[:-2], whose[1:-1]), whose[2:])
        whose, grams = whose[grams > 0], grams[grams > 0]
        seen = np.zeros(SYMBOLS**3, bool)
        seen[grams] = True
        used = np.flatnonzero(seen)
        number = np.cumsum(seen) - 1
        bound = first[used // SYMBOLS**2] * second[used // SYMBOLS % SYMBOLS] * third[used % SYMBOLS]
        bundles = np.zeros((rows, DIMENSIONS), np.float32)
        step = max(1, (1 << 20) // max(len(used), 1))
        cuts = np.searchsorted(whose, np.arange(0, rows + step, step))
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            n = min(step, rows - i * step)
            counts = np.bincount((whose[a:b] - i * step) * len(used) + number[grams[a:b]], minlength=n * len(used))
            counts = counts.reshape(n, -1).astype(np.float32)
            for j in range(0, len(used), GRAMS):
                bundles[i * step : i * step + n] += counts[:, j : j + GRAMS] @ bound[j : j + GRAMS].astype(np.float32)
        size = np.linalg.norm(bundles, axis=1, keepdims=True)
        yield start, np.divide(bundles, size, out=bundles, where=size > 0)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One prototype per language: the bundle of all its texts.

    Tasks add up their own texts, so the driver receives one vector for each language.
    Rows without a language or text are left out.
    """

    def sums(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for start, found in profiles(batch.column("text")):
                mine = langs[start : start + len(found)]
                for name in set(mine):
                    total[name] = total.get(name, 0) + found[mine == name].sum(axis=0, dtype=np.float64)
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total)), pa.array([v.tolist() for v in total.values()])], ["lang", "v"]
            )

    labelled = docs.select(F.make_valid_utf8(F.col(f"`{text}`")).alias("text"), F.col(f"`{lang}`").alias("lang")).dropna()
    by_place = (
        labelled.mapInArrow(sums, "lang string, v array<double>")
        .select("lang", F.posexplode("v").alias("place", "x"))
        .groupBy("lang", "place")
        .agg(F.sum("x").alias("x"))
    )
    vectors: dict[str, np.ndarray] = {}
    for name, place, x in by_place.collect():
        vectors.setdefault(name, np.zeros(DIMENSIONS))[place] = x
    return {k: v / np.linalg.norm(v) for k, v in sorted(vectors.items()) if v.any()}


def language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """The nearest prototype's language as ``lang_pred``, and the cosine as ``score`` (0 to 1).

    A null text, one without letters, and any text if nothing was learned, is ``und``
    with score 0.  Ties go to the first language by name.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    table = np.array([*prototypes.values(), np.zeros(DIMENSIONS)], np.float32).T

    @F.arrow_udf("lang_pred string, score double")
    def column(texts: pa.Array) -> pa.Array:
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for start, found in profiles(texts):
            cosine = found @ table
            cosine[:, -1] = -2
            nearest = cosine.argmax(axis=1)
            nearest[~found.any(axis=1)] = len(names) - 1
            best[start : start + len(found)] = nearest
            score[start : start + len(found)] = np.clip(cosine[np.arange(len(found)), nearest], 0, 1)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    # Otherwise Spark would run it once for a filter on the result and again for the result.
    return column.asNondeterministic()(F.make_valid_utf8(text))


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; they replace input columns of the same name."""
    rows = docs.select(packed(docs), language(F.col(f"`{text}`"), prototypes).alias("found"))
    return rows.select(*unpacked(docs.columns, {"lang_pred": F.col("found.lang_pred"), "score": F.col("found.score")}))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its language, as learned from the documents that aren't held out."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    prototypes = learn(docs.filter(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), prototypes)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
