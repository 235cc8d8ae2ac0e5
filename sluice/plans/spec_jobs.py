"""Jobs over the landing zone driven by the packaged specs and rule files.

Each job takes the Spark session and the folder that holds the landing
tables, runs one plan and returns a DataFrame.  Jobs that write return what
they wrote, read back from storage.  The SQL constants state, for DuckDB over
the same tables, what each job returns; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import arrival_date, ntz
from sluice.operators.rules import (
    Rule,
    any_violation,
    check_rules,
    count_violations,
    enforce,
    failure_values,
    offending_rows,
    rule_offenders,
    rules_from_yaml_list,
    validation_samples,
    violation,
)
from sluice.operators.relational import apply_filters
from sluice.plans.pipeline import plan_pipeline, run_pipeline, run_pipelines
from sluice.plans.spec import PipelineSpec, SpecError, check_spec, load_document, load_spec, parse_spec
from sluice.plans.tables import (
    LANDED_COLUMNS,
    LANDING_SPECS,
    ORDERS_SPEC,
    REQUIRED_RULES,
    SAMPLE_SPEC,
    SPEC_DIR,
    VALIDATE_RULES,
    table,
)
from sluice.session import new_run_dir
from sluice.sources.writers import append_table, ensure_table, read_back, write_parquet

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) shared pieces.

# column2 as a 32-bit integer when it is plain integer text, else NULL.
_C2_INT = (
    "CASE WHEN regexp_full_match(trim(column2, ' '), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(column2, ' ') AS INTEGER) END"
)
_LANDED_TYPED = f"WITH t AS (SELECT *, {_C2_INT} AS c2i FROM landed_rows)"
_ACCEPTED = "column1 IS NOT NULL AND column2 IS NOT NULL AND c2i IS NOT NULL AND c2i BETWEEN 0 AND 100"
_KEPT = _ACCEPTED + " AND column1 = 'value' AND c2i > 50"
_TYPED_COLUMNS = (
    "file_name, line_no, column1, c2i AS column2, date_column, partition_column, "
    "common_column, some_key, ingested_at"
)
_RAW_COLUMNS = ", ".join(LANDED_COLUMNS)
# column2 as a double when it is decimal text, else NULL.
_C2_DEC = (
    "CASE WHEN regexp_full_match(trim(column2, ' '), '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim(column2, ' ') AS DOUBLE) END"
)


def _variables(tables_dir: str, out_dir: str) -> dict[str, str]:
    return {"tables": tables_dir.rstrip("/"), "out": out_dir}


def sample_spec(tables_dir: str, out_dir: str) -> PipelineSpec:
    """The sample landing spec with its source and target folders filled in."""
    return load_spec(SAMPLE_SPEC, _variables(tables_dir, out_dir))


def _run_sample(spark: SparkSession, tables_dir: str, job: str):
    out = new_run_dir(spark, job)
    spec = sample_spec(tables_dir, out)
    counts = run_pipeline(spark, spec)
    return spec, counts


def _target_schema(spark: SparkSession, spec: PipelineSpec, tables_dir: str):
    source = table(spark, tables_dir, "landed_rows")
    return plan_pipeline(spec, source).kept.schema


# ---------------------------------------------------------------------------
# Pipeline runs.

SPEC_RUN_SQL = f"{_LANDED_TYPED} SELECT {_TYPED_COLUMNS} FROM t WHERE {_KEPT}"


def spec_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sample spec end to end and return its target as written.

    The spec is loaded from JSON and checked against the source before the
    job starts; the target is replaced, partitioned by date_column; rejected
    rows go to the quarantine with their violations.
    """
    spec, _ = _run_sample(spark, tables_dir, "spec_run")
    return read_back(spark, spec.target.location, _target_schema(spark, spec, tables_dir))


SPEC_COUNTS_SQL = f"""{_LANDED_TYPED}
SELECT 'sample_pipeline' AS pipeline_name,
       count(*) AS rows_read,
       count(*) FILTER (WHERE NOT ({_ACCEPTED})) AS rows_rejected,
       count(*) FILTER (WHERE ({_ACCEPTED}) AND NOT (column1 = 'value' AND c2i > 50)) AS rows_filtered,
       count(*) FILTER (WHERE {_KEPT}) AS rows_written
FROM t"""


def spec_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row accounting of one sample spec run, observed during its write."""
    _, counts = _run_sample(spark, tables_dir, "spec_counts")
    return spark.createDataFrame([counts.as_row()], "pipeline_name string, rows_read bigint, "
                                 "rows_rejected bigint, rows_filtered bigint, rows_written bigint")


SPEC_REJECTS_SQL = f"""{_LANDED_TYPED}
SELECT {_RAW_COLUMNS},
       list_filter([
         CASE WHEN column1 IS NULL THEN 'column1:required' END,
         CASE WHEN column2 IS NULL THEN 'column2:required' END,
         CASE WHEN column2 IS NOT NULL AND c2i IS NULL THEN 'column2:data_type' END,
         CASE WHEN c2i IS NOT NULL AND (c2i < 0 OR c2i > 100) THEN 'column2:range' END
       ], lambda x: x IS NOT NULL) AS violations
FROM t WHERE NOT ({_ACCEPTED})"""


def spec_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of one sample spec run: raw rows and the rules they broke."""
    spec, _ = _run_sample(spark, tables_dir, "spec_rejects")
    source = table(spark, tables_dir, "landed_rows")
    schema = plan_pipeline(spec, source).rejected.schema
    return read_back(spark, spec.rejects.location, schema)


SPEC_RUN_ALL_SQL = f"""{_LANDED_TYPED}
SELECT 'feed_changes' AS pipeline_name, count(*) AS rows_read,
       count(*) FILTER (WHERE column_to_check IS NULL) AS rows_rejected,
       count(*) FILTER (WHERE column_to_check IS NOT NULL AND batch_date <> DATE '2024-04-01') AS rows_filtered,
       count(*) FILTER (WHERE column_to_check IS NOT NULL AND batch_date = DATE '2024-04-01') AS rows_written
FROM dim_updates
UNION ALL
SELECT 'gold_accounts', count(*),
       count(*) FILTER (WHERE common_column IS NULL),
       count(*) FILTER (WHERE common_column IS NOT NULL AND account_tier IS DISTINCT FROM 'gold'),
       count(*) FILTER (WHERE common_column IS NOT NULL AND account_tier = 'gold')
FROM partner_accounts
UNION ALL
SELECT 'sample_pipeline', count(*),
       count(*) FILTER (WHERE NOT ({_ACCEPTED})),
       count(*) FILTER (WHERE ({_ACCEPTED}) AND NOT (column1 = 'value' AND c2i > 50)),
       count(*) FILTER (WHERE {_KEPT})
FROM t"""


def spec_run_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every packaged landing spec, in file name order, with counts per pipeline."""
    out = new_run_dir(spark, "spec_run_all")
    return run_pipelines(spark, LANDING_SPECS, _variables(tables_dir, out))


def spec_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and check every packaged spec and rule file against its source schema.

    One row per document: whether it loads, what it defines and the first
    problem found.  No data is read beyond the sources' schemas.
    """
    out = new_run_dir(spark, "spec_check")
    variables = _variables(tables_dir, out)
    rows = []
    landed = table(spark, tables_dir, "landed_rows")
    for folder in (LANDING_SPECS, os.path.join(SPEC_DIR, "orders"), SPEC_DIR):
        for name in sorted(os.listdir(folder)):
            path = os.path.join(folder, name)
            if os.path.isdir(path):
                continue
            kind = "rules" if folder == SPEC_DIR else "spec"
            try:
                if kind == "spec":
                    spec = parse_spec(load_document(path, variables))
                    source = spark.read.format(spec.source.format).load(spec.source.location)
                    check_spec(spec, source.schema)
                    plan_pipeline(spec, source)
                    rows.append((name, kind, spec.pipeline_name, len(spec.rules), len(spec.filters), True, None))
                else:
                    rules = rules_from_yaml_list(load_document(path))
                    check_rules(rules, landed.schema)
                    rows.append((name, kind, None, len(rules), 0, True, None))
            except (SpecError, ValueError) as exc:
                rows.append((name, kind, None, None, None, False, str(exc)))
    return spark.createDataFrame(
        rows,
        "document string, kind string, pipeline_name string, rules int, filters int, ok boolean, problem string",
    )


# ---------------------------------------------------------------------------
# Business rules of the sample spec.

BUSINESS_RULES_ACCEPTED_SQL = f"{_LANDED_TYPED} SELECT {_TYPED_COLUMNS} FROM t WHERE {_ACCEPTED}"


def business_rules_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows passing every business rule of the sample spec, with declared types."""
    spec = sample_spec(tables_dir, new_run_dir(spark, "business_rules_accepted"))
    accepted, _ = enforce(table(spark, tables_dir, "landed_rows"), spec.rules)
    return accepted


VIOLATION_COUNTS_SQL = f"""{_LANDED_TYPED},
c AS (
  SELECT count(*) FILTER (WHERE column1 IS NULL) AS a,
         count(*) FILTER (WHERE column2 IS NULL) AS b,
         count(*) FILTER (WHERE column2 IS NOT NULL AND c2i IS NULL) AS d,
         count(*) FILTER (WHERE c2i IS NOT NULL AND (c2i < 0 OR c2i > 100)) AS r
  FROM t)
SELECT 'column1:required' AS rule_id, a AS violations, a > 0 AS failed FROM c
UNION ALL SELECT 'column2:required', b, b > 0 FROM c
UNION ALL SELECT 'column2:data_type', d, d > 0 FROM c
UNION ALL SELECT 'column2:range', r, r > 0 FROM c"""


def violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing rows of each sample-spec rule, all counted in one scan."""
    spec = sample_spec(tables_dir, new_run_dir(spark, "violation_counts"))
    return count_violations(table(spark, tables_dir, "landed_rows"), spec.rules)


RULE_REQUIRED_SQL = f"""
SELECT 'column1:required' AS rule_id, {_RAW_COLUMNS} FROM landed_rows WHERE column1 IS NULL
UNION ALL
SELECT 'column2:required' AS rule_id, {_RAW_COLUMNS} FROM landed_rows WHERE column2 IS NULL"""


def rule_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (row, missing required column) under the YAML required rules."""
    rules = rules_from_yaml_list(load_document(REQUIRED_RULES))
    return offending_rows(table(spark, tables_dir, "landed_rows"), rules)


RULE_DATA_TYPE_SQL = f"""{_LANDED_TYPED}
SELECT {_RAW_COLUMNS} FROM t WHERE column2 IS NOT NULL AND c2i IS NULL"""


def rule_data_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose column2 is not integer text."""
    return rule_offenders(table(spark, tables_dir, "landed_rows"), Rule("column2", "data_type", data_type="integer"))


RULE_RANGE_SQL = f"""
SELECT {_RAW_COLUMNS} FROM (SELECT *, {_C2_DEC} AS c2d FROM landed_rows)
WHERE column2 IS NOT NULL AND (c2d IS NULL OR c2d < -100 OR c2d > 100)"""


def rule_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose column2 is not a decimal number within [-100, 100]."""
    return rule_offenders(
        table(spark, tables_dir, "landed_rows"), Rule("column2", "range", min_value=-100, max_value=100)
    )


RULE_ALLOWED_VALUES_SQL = f"""
SELECT {_RAW_COLUMNS} FROM landed_rows WHERE column1 IS NOT NULL AND column1 NOT IN ('a', 'b', 'c')"""


def rule_allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose column1 is set but not exactly a, b or c."""
    rule = Rule("column1", "valid_values", values=("a", "b", "c"))
    return rule_offenders(table(spark, tables_dir, "landed_rows"), rule)


YAML_RULE_VALIDATION_SQL = f"""
WITH t AS (SELECT *, {_C2_DEC} AS c2d FROM landed_rows),
c AS (
  SELECT count(*) FILTER (WHERE column1 IS NOT NULL AND column1 NOT IN ('a', 'b', 'c')) AS v,
         count(*) FILTER (WHERE column2 IS NOT NULL AND (c2d IS NULL OR c2d < -100 OR c2d > 100)) AS r
  FROM t)
SELECT 'column1:valid_values' AS rule_id, v AS violations, v > 0 AS failed FROM c
UNION ALL SELECT 'column2:range', r, r > 0 FROM c"""


def yaml_rule_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per rule of the YAML rule list; no row is dropped or changed."""
    rules = rules_from_yaml_list(load_document(VALIDATE_RULES))
    return count_violations(table(spark, tables_dir, "landed_rows"), rules)


YAML_RULE_OFFENDERS_SQL = f"""
WITH t AS (SELECT *, {_C2_DEC} AS c2d FROM landed_rows),
o AS (
  SELECT 'column1:valid_values' AS rule_id, {_RAW_COLUMNS} FROM t
  WHERE column1 IS NOT NULL AND column1 NOT IN ('a', 'b', 'c')
  UNION ALL
  SELECT 'column2:range', {_RAW_COLUMNS} FROM t
  WHERE column2 IS NOT NULL AND (c2d IS NULL OR c2d < -100 OR c2d > 100)),
n AS (
  SELECT *, row_number() OVER (PARTITION BY rule_id
            ORDER BY file_name COLLATE "C" NULLS FIRST, line_no NULLS FIRST, ingested_at NULLS FIRST) AS sample_no
  FROM o)
SELECT rule_id, CAST(sample_no AS INTEGER) AS sample_no, {_RAW_COLUMNS} FROM n WHERE sample_no <= 20"""


def yaml_rule_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 20 offending rows per YAML rule in file, line, arrival order."""
    rules = rules_from_yaml_list(load_document(VALIDATE_RULES))
    return validation_samples(
        table(spark, tables_dir, "landed_rows"), rules, ["file_name", "line_no", "ingested_at"], 20
    ).withColumn("sample_no", F.col("sample_no").cast("int"))


# Predicates of the filter list, each parsed on its own.
FILTER_LIST = (
    "column1 = 'value'",
    "partition_column IN ('01', '02') OR partition_column IS NULL",
    "date_column >= DATE '2024-04-01'",
)

FILTER_SQL_LIST_SQL = f"""
SELECT {_RAW_COLUMNS} FROM landed_rows
WHERE (column1 = 'value') AND (partition_column IN ('01', '02') OR partition_column IS NULL)
  AND (date_column >= DATE '2024-04-01')"""


def filter_sql_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows passing every SQL predicate of a list; the predicates reach the scan."""
    return apply_filters(table(spark, tables_dir, "landed_rows"), FILTER_LIST)


# ---------------------------------------------------------------------------
# Targets and scorecards.

PARTITION_ROW_COUNTS_SQL = f"""{_LANDED_TYPED}
SELECT date_column, count(*) AS row_count, CAST(sum(c2i) AS BIGINT) AS column2_sum
FROM t WHERE {_KEPT} GROUP BY date_column"""


def partition_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and column2 total per date_column partition of the written target."""
    spec, _ = _run_sample(spark, tables_dir, "partition_row_counts")
    target = read_back(spark, spec.target.location, _target_schema(spark, spec, tables_dir))
    return target.groupBy("date_column").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("column2").cast("bigint").alias("column2_sum")
    )


REJECTS_BY_FILE_SQL = f"""{_LANDED_TYPED}
SELECT file_name, ingested_at, count(*) AS row_count,
       count(*) FILTER (WHERE NOT ({_ACCEPTED})) AS rejected,
       (count(*) FILTER (WHERE NOT ({_ACCEPTED})))::DOUBLE / count(*) AS reject_rate
FROM t GROUP BY file_name, ingested_at"""


def rejects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read and lines rejected by the sample spec, per delivery."""
    spec = sample_spec(tables_dir, new_run_dir(spark, "rejects_by_file"))
    rows = table(spark, tables_dir, "landed_rows")
    bad = any_violation(rows, spec.rules)
    return (
        rows.groupBy("file_name", "ingested_at")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(bad).alias("rejected"))
        .withColumn("reject_rate", F.col("rejected").cast("double") / F.col("row_count"))
    )


# Run 2 of the partition overwrite takes rows landed from this time on.
SLICE_START = "2024-04-01 00:00:00"

DYNAMIC_PARTITION_OVERWRITE_SQL = f"""{_LANDED_TYPED},
k AS (SELECT {_TYPED_COLUMNS}, ingested_at >= TIMESTAMP '2024-04-01 00:00:00' AS run2 FROM t WHERE {_KEPT}),
touched AS (SELECT DISTINCT date_column FROM k WHERE run2)
SELECT {", ".join(LANDED_COLUMNS)} FROM k
WHERE run2 OR NOT EXISTS (SELECT 1 FROM touched x WHERE x.date_column IS NOT DISTINCT FROM k.date_column)"""


def dynamic_partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sample spec's older slice, then replace only the date partitions a newer slice touches."""
    out = new_run_dir(spark, "dynamic_partition_overwrite")
    spec = sample_spec(tables_dir, out)
    rows = table(spark, tables_dir, "landed_rows")
    target = spec.target.location
    older = plan_pipeline(spec, rows.filter(F.col("ingested_at") < ntz(SLICE_START))).kept
    newer = plan_pipeline(spec, rows.filter(F.col("ingested_at") >= ntz(SLICE_START))).kept
    write_parquet(older, target, partition_by=spec.target.partition_by, mode="overwrite")
    write_parquet(newer, target, partition_by=spec.target.partition_by, mode="overwrite", dynamic=True)
    return read_back(spark, target, older.schema)


CATALOG_TABLE_APPEND_SQL = SPEC_RUN_SQL


def append_runs_by_day(spark: SparkSession, spec: PipelineSpec, rows: DataFrame, name: str, path: str) -> None:
    """Run ``spec`` once per arrival day of ``rows`` and add each output to catalog table ``name``.

    The table is created on the first run and written by column name.  It is
    partitioned by the day of the run (``run_day``), then as the spec's target
    says.  A day is recorded in a ledger beside the table once its output is
    complete, and recorded days are skipped.  A run that stopped half-way is
    made again and replaces its own partitions, so each day counts exactly
    once.  Each day reads only its own load-time range of the source.
    """
    ledger, entry = f"{path}-runs", T.StructType([T.StructField("run_day", T.DateType())])
    ensure_table(spark, ledger, entry)
    done = {r["run_day"] for r in spark.read.schema(entry).parquet(ledger).collect()}
    days = sorted(r["d"] for r in rows.select(arrival_date("ingested_at").alias("d")).distinct().collect())
    parts = ["run_day", *spec.target.partition_by]
    for day in days:
        if day in done:
            continue
        daily = rows.filter(
            (F.col("ingested_at") >= ntz(day)) & (F.col("ingested_at") < ntz(day + dt.timedelta(days=1)))
        )
        kept = plan_pipeline(spec, daily).kept
        if not spark.catalog.tableExists(name):
            append_table(kept.limit(0).withColumn("run_day", F.lit(day)), name, path=path, partition_by=parts)
        columns = [c for c in spark.table(name).columns if c != "run_day"]
        output = kept.hint("rebalance", *spec.target.partition_by).select(*columns) if parts[1:] else kept.select(*columns)
        own = ", ".join([f"run_day = DATE '{day}'", *[f"`{p}`" for p in parts[1:]]])
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({own}) SELECT * FROM {{output}}", output=output)
        spark.range(0, 1, 1, 1).select(F.lit(day).alias("run_day")).write.mode("append").parquet(ledger)


def catalog_table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each arrival day's sample-spec output to a catalog table and return the table."""
    out = new_run_dir(spark, "catalog_table_append")
    spec = sample_spec(tables_dir, out)
    name = "landed_daily_" + out.rsplit("/", 1)[-1][:12]
    append_runs_by_day(spark, spec, table(spark, tables_dir, "landed_rows"), name, f"{out}/{name}")
    return spark.table(name).select(*LANDED_COLUMNS)


RULE_FAILURE_VALUES_SQL = f"""{_LANDED_TYPED}
SELECT 'column1:required' AS rule_id, column1 AS value, count(*) AS rows FROM t WHERE column1 IS NULL GROUP BY 2
UNION ALL
SELECT 'column2:required', column2, count(*) FROM t WHERE column2 IS NULL GROUP BY 2
UNION ALL
SELECT 'column2:data_type', column2, count(*) FROM t WHERE column2 IS NOT NULL AND c2i IS NULL GROUP BY 2
UNION ALL
SELECT 'column2:range', column2, count(*) FROM t WHERE c2i < 0 OR c2i > 100 GROUP BY 2"""


def rule_failure_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample-spec rule's distinct offending values with their row counts.

    The drill-down behind the violation counts: which raw texts fail the
    integer type, which integers fall outside the bounds, how many rows
    each.
    """
    spec = sample_spec(tables_dir, new_run_dir(spark, "rule_failure_values"))
    return failure_values(table(spark, tables_dir, "landed_rows"), spec.rules)


# A day drifts when its reject share is this many times the share of the
# week before it, with at least this many rejected lines.
DRIFT_FACTOR = 2.0
DRIFT_MIN_LINES = 10

SPEC_REJECT_TREND_SQL = f"""{_LANDED_TYPED},
d AS (
  SELECT CAST(ingested_at AS DATE) AS arrival_date, count(*) AS n,
         count(*) FILTER (WHERE column1 IS NULL) AS v0,
         count(*) FILTER (WHERE column2 IS NULL) AS v1,
         count(*) FILTER (WHERE column2 IS NOT NULL AND c2i IS NULL) AS v2,
         count(*) FILTER (WHERE c2i < 0 OR c2i > 100) AS v3
  FROM t GROUP BY 1),
r AS (
  SELECT arrival_date, n, 'column1:required' AS rule_id, v0 AS v FROM d
  UNION ALL SELECT arrival_date, n, 'column2:required', v1 FROM d
  UNION ALL SELECT arrival_date, n, 'column2:data_type', v2 FROM d
  UNION ALL SELECT arrival_date, n, 'column2:range', v3 FROM d),
w AS (
  SELECT *,
    sum(v) OVER (PARTITION BY rule_id ORDER BY arrival_date
                 RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS pv,
    sum(n) OVER (PARTITION BY rule_id ORDER BY arrival_date
                 RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS pn
  FROM r)
SELECT arrival_date, rule_id, v AS violations, n AS lines, v::DOUBLE / n AS share,
       CASE WHEN pn > 0 THEN pv::DOUBLE / pn END AS prior_week_share,
       coalesce(v >= {DRIFT_MIN_LINES} AND pn > 0 AND v::DOUBLE / n > {DRIFT_FACTOR} * (pv::DOUBLE / pn), false)
         AS drifting
FROM w"""


def spec_reject_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day and sample-spec rule: violations, lines, share, and the prior week's share.

    ``drifting`` marks a day whose share is more than twice the share of
    the seven calendar days before it (with at least ten violations), so a
    feed whose quality slips is noticed on the day it happens.  One scan
    aggregates the days; the trailing sums are windows over each rule's
    days, a group no larger than the calendar.
    """
    spec = sample_spec(tables_dir, new_run_dir(spark, "spec_reject_trend"))
    rows = table(spark, tables_dir, "landed_rows")
    rules = list(spec.rules)
    daily = rows.groupBy(arrival_date("ingested_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(violation(r, rows.schema)).alias(f"v{i}") for i, r in enumerate(rules)],
    )
    per_rule = daily.select(
        "arrival_date",
        "lines",
        F.explode(
            F.array(*[F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(f"v{i}").alias("violations"))
                      for i, r in enumerate(rules)])
        ).alias("e"),
    ).select("arrival_date", "e.rule_id", "e.violations", "lines")
    day_no = F.datediff(F.col("arrival_date"), F.lit("1970-01-01").cast("date"))
    week_before = Window.partitionBy("rule_id").orderBy(day_no).rangeBetween(-7, -1)
    prior_v = F.sum("violations").over(week_before)
    prior_n = F.sum("lines").over(week_before)
    share = F.col("violations").cast("double") / F.col("lines")
    prior = F.when(prior_n > 0, prior_v.cast("double") / prior_n)
    return per_rule.select(
        "arrival_date",
        "rule_id",
        "violations",
        "lines",
        share.alias("share"),
        prior.alias("prior_week_share"),
        F.coalesce(
            (F.col("violations") >= DRIFT_MIN_LINES) & (share > F.lit(DRIFT_FACTOR) * prior), F.lit(False)
        ).alias("drifting"),
    )


LARGE_FINISHED_ORDERS_SQL = """
SELECT 'large_finished_orders' AS pipeline_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT (o_orderpriority IS NOT NULL AND o_totalprice IS NOT NULL
                                   AND o_totalprice BETWEEN 0 AND 400000)) AS rows_rejected,
       count(*) FILTER (WHERE o_orderpriority IS NOT NULL AND o_totalprice IS NOT NULL
                          AND o_totalprice BETWEEN 0 AND 400000
                          AND NOT coalesce(o_orderstatus = 'F' AND o_totalprice > 100000, false)) AS rows_filtered,
       count(*) FILTER (WHERE o_orderpriority IS NOT NULL AND o_totalprice BETWEEN 0 AND 400000
                          AND o_orderstatus = 'F' AND o_totalprice > 100000) AS rows_written
FROM orders"""


def large_finished_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row accounting of the packaged orders spec: finished orders above 100,000, by priority.

    The same engine on a second source, with a numeric range on a double
    column; the written target is partitioned by order priority.
    """
    out = new_run_dir(spark, "large_finished_orders")
    counts = run_pipeline(spark, load_spec(ORDERS_SPEC, _variables(tables_dir, out)))
    return spark.createDataFrame([counts.as_row()], "pipeline_name string, rows_read bigint, "
                                 "rows_rejected bigint, rows_filtered bigint, rows_written bigint")
