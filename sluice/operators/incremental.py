"""Incremental ingestion of new deliveries with a ledger of loaded ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import arrival_date, ntz
from sluice.operators.ingest import delivery_lines
from sluice.sources.commits import CommitLog

LINE, LEDGER = "line", "ledger"


def incremental_ingest(
    spark: SparkSession,
    rows: DataFrame,
    manifest: DataFrame,
    target: str,
    days: list[dt.date] | None = None,
) -> DataFrame:
    """Run one load per arrival day; each loads every delivery not yet in the ledger.

    A load writes its lines and one ledger entry per delivery as one commit, so
    they become visible together.  A stopped run is simply run again: deliveries
    in the ledger are skipped, and a load that never committed is made in full.
    A delivery that arrives after its day's load is part of the next run.
    Returns the loaded lines with their ``delivery_id``.
    """
    line_schema = T.StructType([*rows.schema.fields, T.StructField("delivery_id", T.LongType())])
    stored = T.StructType([*line_schema.fields, T.StructField("kind", T.StringType())])
    log = CommitLog(spark, target)
    loaded = log.read(log.entries(), stored).filter(F.col("kind") == LEDGER).select("delivery_id")
    missing = manifest.join(loaded, "delivery_id", "left_anti").select("delivery_id", "file_name", "arrived_at")
    # The first and last arrival of each day with deliveries to load.
    spans = (
        missing.groupBy(arrival_date("arrived_at").alias("day"))
        .agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi"))
        .filter("day is not null")
        .collect()
    )
    for day in sorted(days if days is not None else [s["day"] for s in spans]):
        due = [s for s in spans if s["day"] <= day]
        spans = [s for s in spans if s["day"] > day]
        if not due:
            continue
        # A delivery's lines carry its arrival time, so only that time range of
        # the landed rows is read; Parquet statistics skip everything else.
        lo, hi = ntz(min(s["lo"] for s in due)), ntz(max(s["hi"] for s in due))
        pending = missing.filter(F.col("arrived_at").between(lo, hi))
        lines = delivery_lines(rows.filter(F.col("ingested_at").between(lo, hi)), pending, ["delivery_id"])
        entries = pending.select("delivery_id", "file_name", F.col("arrived_at").alias("ingested_at"))
        batch = lines.withColumn("kind", F.lit(LINE)).unionByName(
            entries.withColumn("kind", F.lit(LEDGER)), allowMissingColumns=True
        )
        log.commit(batch.select(*stored.fieldNames()))
    final = log.read(log.entries(), stored)
    return final.filter(F.col("kind") == LINE).select(*line_schema.fieldNames())
