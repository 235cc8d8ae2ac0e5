"""What became of rejected lines, and of deliveries that did not come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import micros_between


def reject_follow_up(rows: DataFrame, rejected: Column) -> DataFrame:
    """Each line that was ever rejected, and how the file's next delivery settled it.

    ``status`` is 'open' without a later delivery, 'removed' if that one lacks the line, else
    'corrected'.  Only rejected lines are followed; of all others, just their keys are compared.
    """
    line = ["file_name", "line_no"]
    bad = (
        rows.filter(rejected)
        .select(*line, "ingested_at")
        .distinct()
        .groupBy(*line)
        .agg(
            F.count(F.lit(1)).alias("rejections"),
            F.min("ingested_at").alias("first_rejected_at"),
            F.max("ingested_at").alias("last_rejected_at"),
        )
    )
    by_time = Window.partitionBy("file_name").orderBy("last_rejected_at")
    deliveries = (
        rows.select("file_name", F.col("ingested_at").alias("last_rejected_at"))
        .distinct()
        .withColumn("settled_at", F.lead("last_rejected_at").over(by_time))
    )
    followed = bad.join(deliveries, ["file_name", "last_rejected_at"])
    keys = rows.select(*line, F.col("ingested_at").alias("settled_at"))
    settled = followed.filter("settled_at is not null").select(*line, "settled_at")
    still_there = keys.join(settled, [*line, "settled_at"], "left_semi").distinct().withColumn("_there", F.lit(True))
    status = F.when(F.col("settled_at").isNull(), "open").when(F.col("_there"), "corrected").otherwise("removed")
    return followed.join(still_there, [*line, "settled_at"], "left").select(
        *line, "rejections", "first_rejected_at", "last_rejected_at", status.alias("status"), "settled_at"
    )


def missed_deliveries(deliveries: DataFrame, factor: float = 1.5) -> DataFrame:
    """Gaps between a file's arrivals that are over ``factor`` times its usual one.

    The usual gap is the median of the file's closed gaps.  The last one is open and runs to the
    latest arrival of any file, so files that are overdue now are found too.
    """
    arrivals = deliveries.select("file_name", F.col("arrived_at").alias("last_arrived_at")).distinct()
    now = deliveries.agg(F.max("arrived_at")).scalar()
    by_time = Window.partitionBy("file_name").orderBy("last_arrived_at")
    gaps = (
        arrivals.withColumn("next_arrived_at", F.lead("last_arrived_at").over(by_time))
        .withColumn("_gap", micros_between("last_arrived_at", F.coalesce("next_arrived_at", now)))
    )
    closed = gaps.filter("next_arrived_at is not null")
    usual = closed.groupBy("file_name").agg(F.median("_gap").alias("_usual"))
    return gaps.join(usual, "file_name").filter(F.col("_gap") > F.col("_usual") * factor).select(
        "file_name",
        "last_arrived_at",
        "next_arrived_at",
        (F.col("_usual") / 1_000_000).alias("usual_gap_seconds"),
        (F.round(F.col("_gap") / F.col("_usual")) - 1).cast("bigint").alias("missed"),
    )
