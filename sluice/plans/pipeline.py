"""Run declarative pipelines: read, enforce rules, filter, write.

One spec becomes one DataFrame plan.  The target write is a single job, and
the row accounting (read, rejected, filtered, written) is collected by
``DataFrame.observe`` during that same job, so the counts describe exactly
the rows that were written.  Rejected rows, with the ids of the rules they
broke, go to the quarantine in a second job when the spec names one.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.operators.relational import apply_filters
from sluice.operators.rules import any_violation, apply_declared_types, violations_column
from sluice.plans.spec import PipelineSpec, SpecError, check_spec, load_spec
from sluice.sources.credentials import BucketCredentials
from sluice.sources.readers import read_source
from sluice.sources.writers import write_target

COUNT_SCHEMA = (
    "pipeline_name string, rows_read bigint, rows_rejected bigint, rows_filtered bigint, rows_written bigint"
)


@dataclass
class PipelinePlan:
    spec: PipelineSpec
    source: DataFrame
    bad: Column         # TRUE for a row that breaks a rule
    kept: DataFrame     # accepted, typed and filtered: the target rows
    rejected: DataFrame  # raw rows with their non-empty violations array


def plan_pipeline(spec: PipelineSpec, source: DataFrame) -> PipelinePlan:
    """Build the lazy plan of a spec over a source DataFrame (checked first)."""
    check_spec(spec, source.schema)
    bad = any_violation(source, spec.rules)
    accepted = apply_declared_types(source.filter(~bad), spec.rules)
    try:
        kept = apply_filters(accepted, spec.filters)
    except Exception as exc:
        raise SpecError(f"{spec.pipeline_name}: bad filter: {exc}") from exc
    rejected = source.filter(bad).withColumn("violations", violations_column(source, spec.rules))
    return PipelinePlan(spec, source, bad, kept, rejected)


@dataclass(frozen=True)
class RunCounts:
    pipeline_name: str
    rows_read: int
    rows_rejected: int
    rows_filtered: int
    rows_written: int

    def as_row(self) -> tuple:
        return (self.pipeline_name, self.rows_read, self.rows_rejected, self.rows_filtered, self.rows_written)


def run_pipeline(
    spark: SparkSession,
    spec: PipelineSpec,
    source: DataFrame | None = None,
    credentials: Mapping[str, BucketCredentials] | None = None,
) -> RunCounts:
    """Run one spec from source to target and return its row accounting.

    ``credentials`` maps ``"source"``, ``"target"`` and ``"rejects"`` to the
    keys of each table's bucket.

    The counts are observed inside the writes themselves, each in the stage
    that writes (after any shuffle), so a stage re-run after a lost executor
    cannot count a row twice: the written count on the target write, the
    read and rejected counts on the quarantine write.  A spec without an
    unpartitioned quarantine gets its read and rejected counts from one
    aggregate instead.
    """
    creds = dict(credentials or {})
    src = source if source is not None else read_source(spark, spec.source, creds.get("source"))
    plan = plan_pipeline(spec, src)
    counted = Observation(f"{spec.pipeline_name}_written")
    parts = list(spec.target.partition_by)
    kept = plan.kept.hint("rebalance", *parts) if parts else plan.kept
    kept = kept.observe(counted, F.count(F.lit(1)).alias("written"))
    jobs = [lambda: write_target(kept, spec.target, creds.get("target"), rebalance=False)]
    totals: dict[str, int] = {}
    if spec.rejects is not None and not spec.rejects.partition_by:
        seen = Observation(f"{spec.pipeline_name}_read")
        observed = src.observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(plan.bad).alias("rejected"))
        rejected = observed.filter(plan.bad).withColumn("violations", violations_column(src, spec.rules))
        jobs.append(lambda: write_target(rejected, spec.rejects, creds.get("rejects")))
    else:
        seen = None
        if spec.rejects is not None:
            jobs.append(lambda: write_target(plan.rejected, spec.rejects, creds.get("rejects")))

        def count_source() -> None:
            row = src.agg(F.count(F.lit(1)).alias("read"), F.count_if(plan.bad).alias("rejected")).first()
            totals.update(read=int(row["read"]), rejected=int(row["rejected"]))

        jobs.append(count_source)
    # The writes are independent jobs over the same source; submitted together
    # they share the cluster instead of waiting for each other.
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for done in [pool.submit(job) for job in jobs]:
            done.result()
    if seen is not None:
        totals.update(read=int(seen.get["read"]), rejected=int(seen.get["rejected"]))
    read, bad = totals["read"], totals["rejected"]
    written = int(counted.get["written"])
    return RunCounts(spec.pipeline_name, read, bad, read - bad - written, written)


def spec_files(folder: str) -> list[str]:
    """Spec files of a folder in file name order."""
    names = sorted(n for n in os.listdir(folder) if os.path.splitext(n)[1].lower() in (".json", ".yaml", ".yml"))
    return [os.path.join(folder, n) for n in names]


def run_pipelines(
    spark: SparkSession,
    folder: str,
    variables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run every spec of a folder, each on its own, in file name order.

    All specs are loaded and duplicate pipeline names refused before the
    first one runs.  Returns one row of counts per pipeline.
    """
    specs = [load_spec(p, variables) for p in spec_files(folder)]
    names = [s.pipeline_name for s in specs]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise SpecError(f"duplicate pipeline names: {dupes}")
    results = [run_pipeline(spark, s).as_row() for s in specs]
    return spark.createDataFrame(results, COUNT_SCHEMA)
