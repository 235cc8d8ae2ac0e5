"""Cheap profiles of landed data: approximate distinct counts and quantiles.

All profiles are single aggregates with mergeable sketches (HyperLogLog++
for distinct counts, Greenwald-Khanna summaries for quantiles), so each
task summarises its rows and only the small summaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative standard deviation asked of distinct-count sketches.  2% gives
# 2^12 registers: a 10% error bound sits five standard errors out.  (2.5%
# halves the cost but left only 4% to spare on some days' counts.)
DISTINCT_RSD = 0.02
# Accuracy of quantile summaries: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group: Sequence, column: str, name: str) -> DataFrame:
    return df.groupBy(*group).agg(F.approx_count_distinct(column, DISTINCT_RSD).alias(name))


def approx_quantiles_by(
    df: DataFrame, group: Sequence, value, fractions: Sequence[float], names: Sequence[str]
) -> DataFrame:
    q = F.percentile_approx(value, list(fractions), QUANTILE_ACCURACY)
    return (
        df.filter(value.isNotNull() if not isinstance(value, str) else F.col(value).isNotNull())
        .groupBy(*group)
        .agg(q.alias("_q"))
        .select(
            *[F.col(g) if isinstance(g, str) else g for g in group],
            *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: exact non-null count, approximate distinct count, longest text.

    All columns are profiled by one aggregate over one scan.
    """
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"n{i}"))
        aggs.append(F.approx_count_distinct(c, DISTINCT_RSD).alias(f"d{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.max(F.char_length(c)).alias(f"m{i}"))
        else:
            aggs.append(F.lit(None).cast("int").alias(f"m{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("non_null"),
            F.col(f"d{i}").cast("bigint").alias("approx_distinct"),
            F.col(f"m{i}").cast("int").alias("max_chars"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("p")).select("p.*")
