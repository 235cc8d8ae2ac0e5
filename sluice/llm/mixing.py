"""Weigh a corpus so that its sources, languages and topics get chosen shares of the tokens."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.byte_bpe import RANKS, token_count
from sluice.llm.common import documents, packed, stage, unpacked

OTHER = "(other)"


def rake(
    mass: np.ndarray, targets: list[np.ndarray], at: list[np.ndarray] | None = None, tolerance: float = 1e-6, max_rounds: int = 1000
) -> np.ndarray:
    """Scale a table of masses until its shares along each axis meet the targets.

    Iterative proportional fitting: one axis after the other is scaled to its
    target, again and again.  Returns shares that add up to 1.  Where empty cells
    make the targets contradict each other, the last state is the closest fit.
    With ``at``, the places along each axis, ``mass`` lists filled cells only.
    """
    if not mass.size:
        return mass
    at = np.indices(mass.shape) if at is None else at
    fit = mass / mass.sum()

    def shares(axis: int) -> np.ndarray:
        return np.bincount(at[axis].ravel(), fit.ravel(), len(targets[axis]))

    goals = [np.where(shares(axis) > 0, target, 0) for axis, target in enumerate(targets)]
    goals = [goal / max(goal.sum(), 1e-300) for goal in goals]
    for _ in range(max_rounds):
        off = 0.0
        for axis, goal in enumerate(goals):
            now = shares(axis)
            off = max(off, np.abs(now - goal).max())
            fit = fit * np.divide(goal, now, out=np.zeros_like(now), where=now > 0)[at[axis]]
        if off < tolerance:
            break
    return fit


def rake_stored(sums: DataFrame, goals: dict[str, DataFrame], tolerance: float = 1e-6, max_rounds: int = 1000) -> DataFrame:
    """Do the same as :func:`rake` with joins and aggregates, for tables of any size.

    ``sums`` has the mass ``n`` of every filled cell, and ``goals`` the ``goal`` of each
    value, by axis.  A cell's share is its mass times one factor for each of its values,
    so a round stores these factors only.  Returns ``sums`` with ``fit``.
    """
    factors = {axis: goal.select(axis, F.lit(1.0).alias(f"f_{axis}")) for axis, goal in goals.items()}

    def fitted(without: str | None = None) -> DataFrame:
        out, fit = sums, F.col("n").cast("double")
        for axis in factors:
            if axis != without:
                out, fit = out.join(factors[axis], axis), fit * F.col(f"f_{axis}")
        return out.select(*sums.columns, fit.alias("fit"))

    for _ in range(max_rounds):
        off = 0.0
        for axis, goal in goals.items():
            now = fitted(axis).groupBy(axis).agg(F.sum("fit").alias("now")).join(goal, axis).join(factors[axis], axis)
            new = stage(
                now.select(
                    axis,
                    F.when(F.col("now") > 0, F.col("goal") / F.col("now")).otherwise(0.0).alias(f"f_{axis}"),
                    F.abs(F.col("now") * F.col(f"f_{axis}") - F.col("goal")).alias("off"),
                ),
                "mixing-factors",
            )
            off = max(off, new.agg(F.max("off")).first()[0] or 0.0)
            factors[axis] = new.drop("off")
        if off < tolerance:
            break
    return fitted()


def whole_ratio(ratio: np.ndarray, fit: np.ndarray, size: np.ndarray) -> float:
    """The lowest ratio among the large groups, those that make up nine tenths of the mixed corpus.

    ``size`` is the power of two in a group's share ``fit``.  Small groups have no say,
    however far their ratios are from the others.
    """
    if not fit.sum() > 0:
        return 1.0
    order = np.argsort(-size, kind="stable")
    reached = np.searchsorted(np.cumsum(fit[order]), 0.9 * fit.sum())
    return float(ratio[(size >= size[order[reached]]) & (fit > 0)].min())


def _weights_in_memory(sums: DataFrame, targets: dict[str, dict[str, float]], exponent: float) -> DataFrame:
    table = sums.toArrow().combine_chunks()
    mass = table["n"].to_numpy().astype(float)
    at, goals = [], []
    for axis in sums.columns[:-1]:
        values = table[axis].combine_chunks().dictionary_encode()
        at.append(values.indices.to_numpy())
        present = np.bincount(at[-1], mass)
        goals.append(np.array([targets[axis].get(v, 0.0) for v in values.dictionary.to_pylist()]) if axis in targets else present**exponent)
    fit = rake(mass, goals, at)
    ratio = fit / mass
    weight = ratio / whole_ratio(ratio, fit, np.frexp(fit)[1])
    return F.broadcast(sums.sparkSession.createDataFrame(table.drop_columns("n").append_column("weight", pa.array(weight))))


def _weights_stored(sums: DataFrame, targets: dict[str, dict[str, float]], exponent: float) -> DataFrame:
    goals = {}
    for axis in sums.columns[:-1]:
        present = sums.groupBy(axis).agg(F.pow(F.sum("n"), F.lit(exponent)).alias("goal"))
        if axis in targets:
            wanted = sums.sparkSession.createDataFrame([(k, float(v)) for k, v in targets[axis].items()], f"{axis} string, goal double")
            present = present.select(axis).join(wanted, axis)
        present = stage(present, "mixing-goals")
        goals[axis] = present.withColumn("goal", F.col("goal") / max(present.agg(F.sum("goal")).first()[0] or 0.0, 1e-300))
    cells = stage(rake_stored(sums, goals).withColumn("ratio", F.col("fit") / F.col("n")), "mixing-ratios")
    sizes = cells.filter("fit > 0").groupBy(F.floor(F.log2("fit")).alias("size")).agg(F.min("ratio"), F.sum("fit")).collect()
    size, ratio, fit = np.array(sizes, float).reshape(-1, 3).T
    return cells.select(*sums.columns[:-1], (F.col("ratio") / whole_ratio(ratio, fit, size)).alias("weight"))


def mix(
    docs: DataFrame,
    columns: dict[str, Column],
    tokens: Column,
    targets: dict[str, dict[str, float]] | None = None,
    exponent: float = 0.9,
    fraction: float | None = None,
    doc_id: str = "doc_id",
    seed: int = 0,
    in_memory: int = 1 << 18,
) -> DataFrame:
    """Tell how often the mixed corpus uses each document.

    ``columns`` names the categories to balance, such as source, language and
    topic.  ``targets`` has a share of the tokens for each value of a category;
    a category without targets gets its present shares, smoothed by ``exponent``.
    Every value counts by itself, however rare, and null is a value too.  Where a
    category has targets, values without one are balanced together as '(other)', which
    gets its own target or else what the others leave of 1.  Up to ``in_memory``
    combinations of values are balanced by the Spark driver, more by Spark jobs.

    ``weight`` is the mean number of uses of a document in its group.  The large groups
    are kept whole: their weights are 1 or more, and times ``fraction`` if it is given.
    Small groups that the targets favour are repeated, so they cost the others nothing.
    ``uses`` is the whole part of the weight, and one more for a part of the documents,
    drawn by a hash of the id (or of the row, if it has none), which gives the same corpus on every run.  Returns all
    rows and columns with ``n_tokens``, ``weight`` and ``uses``; these replace input
    columns of the same name.  Documents without tokens weigh nothing and get the weight
    of their group; if the group has no tokens at all, they are used once.
    """
    axes, wanted = {}, {}
    for i, (name, column) in enumerate(columns.items()):
        axes[f"c{i}"] = F.coalesce(column.cast("string"), F.lit("(null)"))
        if name in (targets or {}):
            wanted[f"c{i}"] = {OTHER: max(0.0, 1 - sum(targets[name].values()))} | targets[name]
            axes[f"c{i}"] = F.when(axes[f"c{i}"].isin(list(targets[name])), axes[f"c{i}"]).otherwise(OTHER)
    rows = stage(docs.select(packed(docs), tokens.cast("long").alias("n"), *[c.alias(a) for a, c in axes.items()]), "counted-tokens")
    sums = stage(rows.groupBy(*axes).agg(F.sum("n").alias("n")).filter("n > 0"), "token-sums")
    weigh = _weights_in_memory if sums.count() <= in_memory else _weights_stored
    joined = rows.join(weigh(sums, wanted, exponent), list(axes), "left").withColumn(
        "weight", F.coalesce("weight", F.lit(1.0)) * (1.0 if fraction is None else fraction)
    )
    key = F.coalesce(F.col(f"row.`{doc_id}`").cast("string"), F.to_json("row"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11)) / F.lit(float(1 << 53))
    whole = F.floor("weight")
    uses = whole + (draw < F.col("weight") - whole).cast("long")
    return joined.select(*unpacked(docs.columns, {"n_tokens": F.col("n"), "weight": F.col("weight"), "uses": uses}))


def text_form(text: Column) -> Column:
    """A topic stand-in for corpora without topics: note, article or long read."""
    length = F.char_length(F.coalesce(text, F.lit("")))
    return F.when(length < 500, "note").when(length < 5000, "article").otherwise("long read")


def document_categories(docs: DataFrame) -> dict[str, Column]:
    return {"source": docs["source"], "lang": docs["lang"], "topic": text_form(docs["text"])}


def source_mix(spark: SparkSession, tables_dir: str, vocabulary: str | None = None, exponent: float = 0.5) -> DataFrame:
    """How often each document is used in a corpus with smoothed source, language and topic shares.

    ``vocabulary``, whose tokens are counted, defaults to a file in TOKENIZER_DIR.  Shares follow the square
    root of the tokens by default, which lifts small groups clearly; with an ``exponent`` near 1 they stay as they are.
    """
    docs = documents(spark, tables_dir)
    n_tokens = token_count(spark, docs["text"], vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    counted = docs.select("doc_id", "source", "lang", text_form(docs["text"]).alias("topic"), n_tokens.alias("n_tokens"))
    mixed = mix(counted, {c: counted[c] for c in ("source", "lang", "topic")}, counted["n_tokens"], exponent=exponent)
    return mixed.select("doc_id", "source", "lang", "n_tokens", "weight", "uses")
