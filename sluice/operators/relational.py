"""Projections, filters, previews and two-table joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def apply_filters(df: DataFrame, filters: Sequence[str | Column]) -> DataFrame:
    """Keep rows for which every predicate is TRUE (NULL drops the row).

    Each SQL text is parsed on its own, so an OR inside one entry cannot
    change the meaning of another; an empty list keeps every row.  The
    predicates reach the scan as pushed filters where the source allows.
    """
    for f in filters:
        df = df.filter(F.expr(f) if isinstance(f, str) else f)
    return df


def project(
    df: DataFrame, columns: Sequence[str | Column], constants: Mapping[str, Column] | None = None
) -> DataFrame:
    """Keep the given columns and add named constant (or computed) columns."""
    out = df.select(*columns)
    return out.withColumns(dict(constants)) if constants else out


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows, numbered 1..n as ``sample_no``.

    With ``order_by`` the rows are repeatable: a top-n where each task keeps
    its own first n rows and only those are merged.  Without it any n rows.
    """
    if not order_by:
        top = df.limit(n)
        return top.withColumn("sample_no", F.row_number().over(Window.orderBy(F.lit(1))).cast("int")).select(
            "sample_no", *df.columns
        )
    order = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("sample_no", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "sample_no", *df.columns
    )


def join_sources(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    both_keys: bool = False,
) -> DataFrame:
    """Equi-join two tables on columns of the same names.

    The key columns appear once (a using-join), or with ``both_keys`` once
    from each side, the right ones prefixed ``right_``.  NULL keys never
    match; repeated keys multiply rows.  Spark broadcasts a side that is small
    enough in bytes.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not both_keys:
        return left.join(right, keys, how)
    side = right.withColumnsRenamed({k: f"right_{k}" for k in keys})
    cond = None
    for k in keys:
        c = left[k] == side[f"right_{k}"]
        cond = c if cond is None else cond & c
    return left.join(side, cond, how)
