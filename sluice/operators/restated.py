"""Totals per business date that stay right as files are delivered again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import arrival_date, ntz
from sluice.sources.commits import CommitLog

CORRECTION, TOTAL = "correction", "total"
STORED = (
    "kind string, file_name string, run_date date, date_column date, "
    "lines bigint, total bigint, previous_lines bigint, previous_total bigint"
)


class RestatedTotals:
    """Lines and value totals per date over the latest delivery of every file so far.

    Each run is one commit.  It stores signed corrections, per file and date: what a new delivery
    counts, less what the file counted before.  The corrections of a file thus add up to its latest
    delivery, and a run reads them in place of lines that landed before it.  The same commit holds
    the new totals of the dates that changed, so the totals are never behind the corrections.
    A stopped run leaves nothing behind, and one that committed is not made again; lines must
    therefore not land on a day after its run.

    ``value`` is the number that a row adds; rows where it is NULL don't count.  Exact repeats of a
    row count once.
    """

    def __init__(self, rows: DataFrame, path: str, value: Column):
        self.rows = rows
        self.value = value
        self.log = CommitLog(rows.sparkSession, path)
        self.schema = rows.sparkSession.createDataFrame([], STORED).schema
        self.runs = self.log.entries()

    def _stored(self, kind: str) -> DataFrame:
        return self.log.read(self.runs, self.schema).filter(F.col("kind") == kind)

    def changes(self) -> DataFrame:
        """One row per arrival day and date whose totals that day changed."""
        return self._stored(TOTAL).drop("kind", "file_name")

    def current(self) -> DataFrame:
        """The present totals, one row per date."""
        return self.changes().groupBy("date_column").agg(
            F.max_by("lines", "run_date").alias("lines"), F.max_by("total", "run_date").alias("total")
        )

    def run(self, until: dt.date | None = None) -> None:
        """Take in the days that landed since the last run, up to and including ``until``.

        Several days in one run leave the same totals and changes as a run for each of them.
        """
        at = F.col("ingested_at")
        new = self.rows
        if self.runs:
            last = max(dt.date.fromisoformat(e["run"]) for e in self.runs)
            new = new.filter(at >= ntz(last + dt.timedelta(days=1)))
        if until is not None:
            new = new.filter(at < ntz(until + dt.timedelta(days=1)))
        newest = new.agg(F.max(arrival_date("ingested_at"))).first()[0]
        if newest is not None:
            self.runs.append(self.log.commit(self._batch(new), run=str(newest)))

    def _batch(self, new: DataFrame) -> DataFrame:
        # A file's last delivery of a day counts from that day until the day of its next one.
        by_day = Window.partitionBy("file_name").orderBy("run_date")
        visits = (
            new.groupBy("file_name", arrival_date("ingested_at").alias("run_date"))
            .agg(F.max("ingested_at").alias("ingested_at"))
            .withColumn("replaced_on", F.lead("run_date").over(by_day))
        )
        counted = (
            new.join(visits, ["file_name", "ingested_at"])
            .distinct()
            .withColumn("_value", self.value)
            .groupBy("file_name", "run_date", "replaced_on", "date_column")
            .agg(F.count("_value").alias("lines"), F.coalesce(F.sum("_value"), F.lit(0)).alias("total"))
        )
        comes = F.struct("run_date", "lines", "total")
        goes = F.struct(
            F.col("replaced_on").alias("run_date"), (-F.col("lines")).alias("lines"), (-F.col("total")).alias("total")
        )
        fresh = counted.select(
            "file_name", "date_column", F.inline(F.filter(F.array(comes, goes), lambda c: c["run_date"].isNotNull()))
        )
        first = visits.groupBy("file_name").agg(F.min("run_date").alias("_first"))
        replaced = self._stored(CORRECTION).join(first, "file_name").select(
            "file_name", "date_column", F.col("_first").alias("run_date"),
            (-F.col("lines")).alias("lines"), (-F.col("total")).alias("total"),
        )
        # Both levels come out of one aggregate, so the new lines are counted once for them.
        level = ["run_date", "date_column"]
        sums = (
            fresh.unionByName(replaced)
            .groupingSets([["file_name", *level], level], "file_name", *level)
            .agg(F.grouping("file_name").alias("_all"), F.sum("lines").alias("lines"), F.sum("total").alias("total"))
            .filter((F.col("lines") != 0) | (F.col("total") != 0))
        )
        so_far = Window.partitionBy("_all", "file_name", "date_column").orderBy("run_date")
        before = self.current().select(
            F.col("date_column").alias("_date"), F.col("lines").alias("_lines"), F.col("total").alias("_total")
        )
        whole = F.col("_all") == 1
        known = sums.withColumns({f"_{c}_now": F.sum(c).over(so_far) for c in ("lines", "total")}).join(
            before, whole & F.col("date_column").eqNullSafe(F.col("_date")), "left"
        )

        def after(c: str) -> Column:
            return F.col(f"_{c}_now") + F.coalesce(f"_{c}", F.lit(0))

        return known.select(
            F.when(whole, TOTAL).otherwise(CORRECTION).alias("kind"), "file_name", *level,
            *(F.when(whole, after(c)).otherwise(F.col(c)).alias(c) for c in ("lines", "total")),
            *(F.when(whole, after(c) - F.col(c)).alias(f"previous_{c}") for c in ("lines", "total")),
        )
