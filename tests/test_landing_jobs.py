"""Restated totals, learned ranges and the lookup layout: runs in steps, stops, and bounds on what is read."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.functions.text import int32_text
from sluice.operators.learned_ranges import LearnedRanges
from sluice.operators.restated import RestatedTotals
from sluice.plans import landing_jobs
from sluice.plans.tables import table
from tests.compare import plan_text, rows_of_spark


def landed(spark, rows):
    """Rows of (file, line, value, business day, arrival) in March 2024, made up for the test."""
    found = [(f, n, v, None if d is None else dt.date(2024, 3, d), dt.datetime(2024, 3, *a)) for f, n, v, d, a in rows]
    return spark.createDataFrame(
        found, "file_name string, line_no int, value int, date_column date, ingested_at timestamp_ntz"
    )


FILES = [
    ("a", 1, 5, 1, (1, 8)), ("a", 1, 5, 1, (1, 8)), ("a", 2, 7, None, (1, 8)), ("b", 1, 1, 1, (1, 9)),
    ("c", 1, 9, 2, (1, 8)), ("c", 1, 4, 2, (1, 20)),  # delivered twice on one day
    ("a", 1, 6, 1, (2, 8)), ("a", 2, None, None, (2, 8)),  # a line stops counting
    ("b", 1, 1, 1, (4, 8)),  # delivered again unchanged
    ("a", 1, None, 1, (5, 8)),
]


def test_totals_in_steps_equal_one_catch_up(spark, tmp_path):
    rows = landed(spark, FILES)
    steps = RestatedTotals(rows, str(tmp_path / "steps"), F.col("value"))
    for day in range(1, 6):
        steps.run(dt.date(2024, 3, day))
        steps = RestatedTotals(rows, str(tmp_path / "steps"), F.col("value"))  # as a new process would
        steps.run(dt.date(2024, 3, day))  # a repeated run counts nothing twice
    once = RestatedTotals(rows, str(tmp_path / "once"), F.col("value"))
    once.run()
    first, second, none = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 5)
    want = {
        (first, first, 2, 6, 0, 0), (first, None, 1, 7, 0, 0), (first, second, 1, 4, 0, 0),
        (second, first, 2, 7, 2, 6), (second, None, 0, 0, 1, 7), (none, first, 1, 1, 2, 7),
    }
    assert set(map(tuple, once.changes().collect())) == want
    assert rows_of_spark(steps.changes()) == rows_of_spark(once.changes())
    assert set(map(tuple, once.current().collect())) == {(first, 1, 1), (None, 0, 0), (second, 1, 4)}


def test_totals_of_no_rows(spark, tmp_path):
    empty = RestatedTotals(landed(spark, FILES).limit(0), str(tmp_path), F.col("value"))
    empty.run()
    assert empty.current().count() == 0


def test_learned_bounds_keep_their_error_and_ignore_later_days(spark, odd, tmp_path):
    rows = table(spark, odd, "landed_rows")
    value = int32_text("column2")
    ranges = LearnedRanges(rows.filter("ingested_at < '2024-03-20'"), str(tmp_path / "steps"), value)
    ranges.learn()
    ranges.judge()
    early = rows_of_spark(ranges.verdicts())
    later = LearnedRanges(rows, str(tmp_path / "steps"), value)
    later.learn()
    later.judge()
    verdicts = later.verdicts().orderBy("arrival_date").collect()
    assert early <= rows_of_spark(later.verdicts())
    values = rows.select(F.to_date("ingested_at").alias("d"), value.alias("v")).filter("v is not null").toPandas()
    assert [v["arrival_date"] for v in verdicts] == sorted(set(values["d"]))[1:]
    for v in verdicts:
        before, mine = values["v"][values["d"] < v["arrival_date"]], values["v"][values["d"] == v["arrival_date"]]
        for bound, p in ((v["low"], 0.01), (v["high"], 0.99)):
            assert np.mean(before < bound) <= p + 0.005 and np.mean(before <= bound) >= p - 0.005
        outside = int(((mine < v["low"]) | (mine > v["high"])).sum())
        assert (v["value_count"], v["outside"], v["shifted"]) == (len(mine), outside, outside > 0.05 * len(mine))


def test_later_runs_skip_learned_lines(spark, odd, tmp_path):
    rows = table(spark, odd, "landed_rows")
    ranges = LearnedRanges(rows, str(tmp_path), int32_text("column2"))
    plan = plan_text(spark, ranges._landed_after(dt.date(2024, 3, 20)))
    assert "GreaterThanOrEqual(ingested_at,2024-03-21T00:00)" in plan


@pytest.mark.parametrize("hot", [False, True])
def test_lookups_read_few_files(spark, sf01, tmp_path, hot):
    from sluice.sources.layout import file_number, write_for_lookups

    rows = table(spark, sf01, "landed_rows")
    if hot:  # one account and one business date hold a third of all rows each
        third = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(3))
        rows = rows.withColumn("common_column", F.when(third == 0, "1000000300").otherwise(F.col("common_column")))
        rows = rows.withColumn("date_column", F.when(third == 1, F.lit(dt.date(2024, 3, 28))).otherwise(F.col("date_column")))
    write_for_lookups(rows, str(tmp_path / "t"), "common_column", "date_column")
    back = spark.read.schema(rows.schema).parquet(str(tmp_path / "t")).select("*", file_number())
    assert rows_of_spark(back.drop("file_no")) == rows_of_spark(rows)
    files = back.groupBy("file_no").agg(
        F.count(F.lit(1)).alias("n"), *(f(c).alias(f.__name__ + c) for c in ("common_column", "date_column") for f in (F.min, F.max))
    ).collect()
    assert {f["file_no"] for f in files} == set(range(1, 65))
    assert max(f["n"] for f in files) <= rows.count() / 16
    for c in ("common_column", "date_column"):
        spans = [(f["min" + c], f["max" + c]) for f in files if f["min" + c] is not None]
        values = [r[0] for r in rows.select(c).distinct().collect() if r[0] is not None]
        assert np.mean([sum(lo <= v <= hi for lo, hi in spans) for v in values]) <= 16


def test_jobs_return_their_columns(spark, sf001):
    checked = landing_jobs.learned_range_check(spark, sf001)
    assert checked.columns == ["arrival_date", "low", "high", "value_count", "outside", "shifted"]
    written = landing_jobs.lookup_layout_write(spark, sf001)
    assert written.columns[-1] == "file_no" and written.count() == table(spark, sf001, "landed_rows").count()
