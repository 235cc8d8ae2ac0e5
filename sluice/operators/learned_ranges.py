"""Usual value ranges, learned from earlier days and kept as quantile sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import arrival_date, ntz
from sluice.sources.commits import CommitLog

LESSON = "arrival_date date, sketch binary, value_count bigint"
VERDICT = "arrival_date date, low int, high int, value_count bigint, outside bigint"
# Size of a sketch.  The rank of a quantile is then off by about 0.13 % of the values (99 % sure).
SKETCH_SIZE = 4000


class LearnedRanges:
    """Compare each arrival day's values with the range that earlier days had.

    A day leaves a sketch of its values, of a bounded size, and its verdict.  Later runs merge the
    sketches and read only lines that landed after the last day learned.  A day's verdict never
    depends on later days.  The bounds are fixed before values are counted against them, since
    merging sketches again may give slightly other ones.  Run it when a day's lines have all landed.

    ``value`` is an integer expression; rows where it is NULL are ignored.
    """

    def __init__(self, rows: DataFrame, path: str, value: Column, tail: float = 0.01):
        self.spark = rows.sparkSession
        self.values = rows.select("ingested_at", value.alias("value")).filter("value is not null")
        self.tail = tail
        self.lessons = CommitLog(self.spark, f"{path}/lessons")
        self.results = CommitLog(self.spark, f"{path}/verdicts")

    def _read(self, log: CommitLog, columns: str) -> DataFrame:
        return log.read(log.entries(), self.spark.createDataFrame([], columns).schema)

    def _landed_after(self, day: dt.date | None) -> DataFrame:
        if day is None:
            return self.values
        return self.values.filter(F.col("ingested_at") >= ntz(day + dt.timedelta(days=1)))

    def learn(self) -> None:
        """Store the sketches of the days that have landed since the last run."""
        last = self._read(self.lessons, LESSON).agg(F.max("arrival_date")).first()[0]
        days = self._landed_after(last).groupBy(arrival_date("ingested_at").alias("arrival_date"))
        self.lessons.commit(
            days.agg(
                F.kll_sketch_agg_bigint(F.col("value").cast("bigint"), SKETCH_SIZE).alias("sketch"),
                F.count("value").alias("value_count"),
            )
        )

    def judge(self) -> None:
        """Count the values outside the learned range for each day without a verdict."""
        last = self._read(self.results, VERDICT).agg(F.max("arrival_date")).first()[0]
        # One small row per day, so a single task can merge them in order.
        earlier = Window.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, -1)
        merged = self._read(self.lessons, LESSON).select(
            "arrival_date", "value_count", F.kll_merge_agg_bigint("sketch").over(earlier).alias("sketch"),
            F.lag("arrival_date").over(Window.orderBy("arrival_date")).alias("before"),
        )
        pending = merged.filter("before is not null")
        if last is not None:
            pending = pending.filter(F.col("arrival_date") > F.lit(last))
        bounds = pending.select(
            "arrival_date",
            *(
                F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank).cast("double")).cast("int").alias(name)
                for name, rank in (("low", self.tail), ("high", 1 - self.tail))
            ),
            "value_count",
        ).collect()
        if not bounds:
            return
        fixed = self.spark.createDataFrame(bounds, "arrival_date date, low int, high int, value_count bigint")
        day = min(b["arrival_date"] for b in bounds)
        outside = (
            self._landed_after(day - dt.timedelta(days=1))
            .withColumn("arrival_date", arrival_date("ingested_at"))
            .join(fixed, "arrival_date")
            .groupBy("arrival_date", "low", "high", "value_count")
            .agg(F.count_if(~F.col("value").between(F.col("low"), F.col("high"))).alias("outside"))
        )
        self.results.commit(outside)

    def verdicts(self, limit: float = 0.05) -> DataFrame:
        """One row per judged day; ``shifted`` if more than ``limit`` of its values lie outside."""
        found = self._read(self.results, VERDICT)
        return found.withColumn("shifted", F.col("outside") > F.col("value_count") * limit)
