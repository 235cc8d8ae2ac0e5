"""Jobs over delivered files: name checks, routing, ledgers, run requests and landing reports.

A delivery is a manifest (``landed_files``) row; its lines are the
``landed_rows`` with the same file name whose load time equals the
delivery's arrival time.  The SQL constants state, for DuckDB over the same
tables, what each job returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import strict_date, valid_file_name
from sluice.operators import ingest
from sluice.operators.ingest import (
    check_file_names,
    daily_arrivals as daily_arrival_counts,
    date_text_status,
    delivery_lines,
    duplicate_rows,
    file_ledger as ledger_of,
    header_only,
    header_problem,
    ingest_files,
    late_rows,
    latest_delivery_rows,
    name_verdicts,
    orphan_rows as orphans_of,
    parse_run_requests,
    route_column,
    volume_anomalies,
    with_run_dates,
)
from sluice.operators.keys import with_dense_key
from sluice.operators.rules import any_violation
from sluice.plans.pipeline import plan_pipeline
from sluice.plans.spec_jobs import sample_spec
from sluice.plans.tables import LANDED_COLUMNS, table
from sluice.session import new_run_dir
from sluice.sources.writers import read_back, write_parquet

# Run date stamped by the ingest jobs.
PROCESSING_DATE = dt.date(2024, 4, 1)
# Name prefix of the files routed down the matching branch.
ROUTE_PREFIX = "condition"
# Header every delivered CSV must carry.
EXPECTED_HEADER = ("column1", "column2", "date_column", "partition_column", "common_column", "some_key")
# Largest share of rejected lines a delivery may have and still load.
MAX_REJECT_RATE = 0.05
# Days after its business date from which a landed row counts as late.
LATE_AFTER_DAYS = 7

_RAW = ", ".join(LANDED_COLUMNS)
_RAW_R = ", ".join(f"r.{c}" for c in LANDED_COLUMNS)
_VALID = "(regexp_full_match(file_name, '[A-Za-z0-9_.\\-]+') AND file_name NOT IN ('.', '..'))"
_VALID_F = _VALID.replace("file_name", "f.file_name")
_DELIVERY_JOIN = "landed_rows r JOIN landed_files f ON r.file_name = f.file_name AND r.ingested_at = f.arrived_at"


def _strict(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END"


# ---------------------------------------------------------------------------
# File names and routes.

FILE_NAME_CHECK_SQL = f"SELECT DISTINCT file_name, coalesce({_VALID}, false) AS valid FROM landed_files"


def file_name_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every manifest file name against the allowed-character rule."""
    return name_verdicts(table(spark, tables_dir, "landed_files"))


FILE_ROUTE_SQL = """
SELECT DISTINCT file_name,
       CASE WHEN starts_with(file_name, 'condition') THEN 'matching' ELSE 'not_matching' END AS route
FROM landed_files"""


def file_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch of every manifest file by its case-sensitive name prefix."""
    names = table(spark, tables_dir, "landed_files").select("file_name").distinct()
    return names.withColumn("route", route_column("file_name", ROUTE_PREFIX))


FILE_LEDGER_SQL = """
WITH n AS (SELECT file_name, count(*) AS deliveries FROM landed_files GROUP BY file_name),
l AS (SELECT file_name, count(*) AS rows_landed FROM landed_rows GROUP BY file_name)
SELECT n.file_name, split_part(n.file_name, '.', 1) AS stem,
       'process_' || split_part(n.file_name, '.', 1) || '_2024-04-01' AS label,
       CAST(row_number() OVER (ORDER BY n.file_name) AS INTEGER) AS seq,
       n.deliveries, coalesce(l.rows_landed, 0) AS rows_landed
FROM n LEFT JOIN l ON n.file_name = l.file_name"""


def file_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per manifest file: stem, label, sequence number, deliveries and lines."""
    return ledger_of(
        table(spark, tables_dir, "landed_files"),
        table(spark, tables_dir, "landed_rows"),
        PROCESSING_DATE,
        with_dense_key,
    )


# ---------------------------------------------------------------------------
# Ingestion.

FILE_LIST_INGEST_SQL = f"""
SELECT {_RAW_R}, f.delivery_id, {_strict('f.effective_date')} AS effective_date,
       DATE '2024-04-01' AS processing_date
FROM {_DELIVERY_JOIN} WHERE {_VALID_F}"""


def file_list_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every validly named delivery in one job, stamped with its run dates.

    Invalid names are filtered out before any line is joined.
    """
    manifest = table(spark, tables_dir, "landed_files")
    deliveries = manifest.filter(valid_file_name("file_name"))
    lines = delivery_lines(table(spark, tables_dir, "landed_rows"), deliveries, ["delivery_id", "effective_date"])
    return with_run_dates(
        lines.withColumnRenamed("effective_date", "_eff"), strict_date("_eff"), PROCESSING_DATE
    ).drop("_eff")


NAMED_FILE_INGEST_SQL = f"""
WITH pick AS (
  SELECT file_name FROM landed_files WHERE {_VALID}
  ORDER BY size_bytes DESC, delivery_id ASC LIMIT 1)
SELECT {_RAW} FROM landed_rows WHERE file_name = (SELECT file_name FROM pick)"""


def named_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the one file named as the run parameter, from all its deliveries.

    The parameter is the largest validly named delivery's file.  The name is
    checked and looked up in the manifest before any line is read.
    """
    manifest = table(spark, tables_dir, "landed_files")
    pick = (
        manifest.filter(valid_file_name("file_name"))
        .orderBy(F.col("size_bytes").desc(), F.col("delivery_id").asc())
        .select("file_name")
        .first()
    )
    names = [] if pick is None else [pick["file_name"]]
    return ingest_files(table(spark, tables_dir, "landed_rows"), manifest, check_file_names(names))


ROUTED_FILE_INGEST_SQL = f"""
SELECT {_RAW_R},
       CASE WHEN starts_with(r.file_name, 'condition') THEN 'matching' ELSE 'not_matching' END AS route
FROM {_DELIVERY_JOIN} WHERE {_VALID_F}"""


def routed_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of validly named deliveries written per branch of the name prefix."""
    out = new_run_dir(spark, "routed_file_ingest")
    deliveries = table(spark, tables_dir, "landed_files").filter(valid_file_name("file_name"))
    lines = delivery_lines(table(spark, tables_dir, "landed_rows"), deliveries, []).withColumn(
        "route", route_column("file_name", ROUTE_PREFIX)
    )
    write_parquet(lines, f"{out}/routed", partition_by=["route"])
    return read_back(spark, f"{out}/routed", lines.schema)


_PARSED = f"""WITH v AS (
  SELECT run_id, dag_id, requested_at, CASE WHEN json_valid(conf) THEN conf END AS j FROM run_requests),
r AS (
  SELECT run_id, dag_id, requested_at,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS jo,
         coalesce(json_type(j) = 'OBJECT', false) AS obj FROM v),
n AS (
  SELECT *,
         coalesce(json_extract_string(jo, '$.filename'), json_extract_string(jo, '$.file_name')) AS one,
         CASE WHEN json_type(jo, '$.filenames') = 'ARRAY'
              THEN CAST(json_extract(jo, '$.filenames') AS VARCHAR[]) END AS many,
         json_extract_string(jo, '$.effective_date') AS eff_text
  FROM r),
l AS (
  SELECT *, CASE WHEN NOT obj THEN NULL WHEN one IS NOT NULL THEN [one]
                 WHEN many IS NOT NULL AND len(many) > 0 THEN many END AS lst FROM n),
e AS (
  SELECT run_id, dag_id, requested_at, obj, eff_text, CAST(NULL AS INTEGER) AS list_pos,
         CAST(NULL AS VARCHAR) AS file_name FROM l WHERE lst IS NULL
  UNION ALL
  SELECT run_id, dag_id, requested_at, obj, eff_text, CAST(generate_subscripts(lst, 1) AS INTEGER),
         unnest(lst) FROM l WHERE lst IS NOT NULL),
parsed AS (
  SELECT run_id, dag_id, requested_at, list_pos, file_name, {_strict('eff_text')} AS effective_date,
         CASE WHEN NOT obj THEN 'malformed' WHEN list_pos IS NULL THEN 'no_file'
              WHEN NOT coalesce({_VALID}, false) THEN 'invalid_name'
              WHEN file_name NOT IN (SELECT file_name FROM landed_files) THEN 'unknown_file'
              ELSE 'ok' END AS status
  FROM e)"""

RUN_REQUEST_PARSE_SQL = f"{_PARSED} SELECT run_id, dag_id, list_pos, file_name, effective_date, status FROM parsed"


def run_request_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file named by each manual run trigger, with its status; never fails."""
    parsed = parse_run_requests(table(spark, tables_dir, "run_requests"), table(spark, tables_dir, "landed_files"))
    return parsed.select("run_id", "dag_id", "list_pos", "file_name", "effective_date", "status")


RUN_REQUEST_INGEST_SQL = f"""{_PARSED},
ok AS (SELECT DISTINCT run_id, file_name, effective_date, CAST(requested_at AS DATE) AS processing_date
       FROM parsed WHERE status = 'ok')
SELECT ok.run_id, {_RAW_R}, ok.effective_date, ok.processing_date
FROM ok JOIN landed_rows r ON r.file_name = ok.file_name"""


def run_request_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every file each run trigger names, stamped with the run and its dates."""
    parsed = parse_run_requests(table(spark, tables_dir, "run_requests"), table(spark, tables_dir, "landed_files"))
    ok = (
        parsed.filter(F.col("status") == "ok")
        .select("run_id", "file_name", "effective_date", F.to_date("requested_at").alias("processing_date"))
        .distinct()
    )
    rows = table(spark, tables_dir, "landed_rows")
    return rows.join(ok, "file_name").select(
        "run_id", *LANDED_COLUMNS, "effective_date", "processing_date"
    )


INCREMENTAL_FILE_INGEST_SQL = f"SELECT {_RAW_R}, f.delivery_id FROM {_DELIVERY_JOIN}"


def incremental_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-by-day ingest of new deliveries with a ledger of the deliveries already loaded."""
    from sluice.operators.incremental import incremental_ingest

    out = new_run_dir(spark, "incremental_file_ingest")
    manifest = table(spark, tables_dir, "landed_files")
    return incremental_ingest(spark, table(spark, tables_dir, "landed_rows"), manifest, f"{out}/target")


# ---------------------------------------------------------------------------
# Delivery checks.

_HEADER_TEXT = ",".join(EXPECTED_HEADER)
_HEADER_LIST = "[" + ", ".join(f"'{c}'" for c in EXPECTED_HEADER) + "]"

CSV_HEADER_CHECK_SQL = f"""
SELECT delivery_id, file_name, coalesce(header_line = '{_HEADER_TEXT}', false) AS header_ok,
       CASE WHEN header_line IS NULL THEN 'missing'
            WHEN header_line = '{_HEADER_TEXT}' THEN NULL
            WHEN list_sort(string_split(header_line, ',')) = list_sort({_HEADER_LIST}) THEN 'reordered'
            ELSE 'mismatch' END AS problem
FROM landed_files"""


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's header against the expected column names."""
    manifest = table(spark, tables_dir, "landed_files")
    problem = header_problem("header_line", EXPECTED_HEADER)
    return manifest.select(
        "delivery_id", "file_name", problem.isNull().alias("header_ok"), problem.alias("problem")
    )


EFFECTIVE_DATE_CHECK_SQL = f"""
SELECT delivery_id, file_name, effective_date,
       CASE WHEN effective_date IS NULL OR effective_date = '' THEN NULL
            ELSE {_strict('effective_date')} END AS parsed,
       CASE WHEN effective_date IS NULL OR effective_date = '' THEN 'missing'
            WHEN NOT regexp_full_match(effective_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'bad_format'
            WHEN TRY_CAST(effective_date AS DATE) IS NULL THEN 'bad_date'
            ELSE 'ok' END AS status
FROM landed_files"""


def effective_date_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of the effective date sent with each delivery, and the date when it is good."""
    manifest = table(spark, tables_dir, "landed_files")
    return manifest.select(
        "delivery_id", "file_name", "effective_date", strict_date("effective_date").alias("parsed"),
        date_text_status("effective_date").alias("status"),
    )


HEADER_ONLY_FILES_SQL = """
SELECT delivery_id, file_name, arrived_at, size_bytes FROM landed_files f
WHERE NOT EXISTS (SELECT 1 FROM landed_rows r WHERE r.file_name = f.file_name AND r.ingested_at = f.arrived_at)"""


def header_only_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that landed without a data line."""
    return header_only(table(spark, tables_dir, "landed_files"), table(spark, tables_dir, "landed_rows")).select(
        "delivery_id", "file_name", "arrived_at", "size_bytes"
    )


DAILY_ARRIVALS_SQL = """
WITH lc AS (SELECT file_name, ingested_at, count(*) AS n FROM landed_rows GROUP BY 1, 2),
m AS (
  SELECT f.*, coalesce(lc.n, 0) AS lines,
         f.arrived_at > min(f.arrived_at) OVER (PARTITION BY f.file_name) AS redelivery
  FROM landed_files f LEFT JOIN lc ON lc.file_name = f.file_name AND lc.ingested_at = f.arrived_at)
SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS deliveries, count(DISTINCT file_name) AS files,
       count(*) FILTER (WHERE redelivery) AS redeliveries, CAST(sum(lines) AS BIGINT) AS lines,
       count(*) FILTER (WHERE lines = 0) AS header_only
FROM m GROUP BY 1"""


def daily_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: deliveries, files, re-deliveries, lines and header-only deliveries."""
    return daily_arrival_counts(table(spark, tables_dir, "landed_files"), table(spark, tables_dir, "landed_rows"))


ORPHAN_ROWS_SQL = f"""
SELECT {_RAW} FROM landed_rows r
WHERE NOT EXISTS (SELECT 1 FROM landed_files f WHERE f.file_name = r.file_name AND f.arrived_at = r.ingested_at)"""


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that belong to no delivery in the manifest."""
    return orphans_of(table(spark, tables_dir, "landed_rows"), table(spark, tables_dir, "landed_files"))


LATE_ROWS_REPORT_SQL = """
SELECT date_column, count(*) AS late_rows, count(DISTINCT file_name) AS files FROM landed_rows
WHERE date_column IS NOT NULL AND date_column < CAST(ingested_at AS DATE) - INTERVAL 7 DAY
GROUP BY date_column"""


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date, rows that landed more than a week after it and their files."""
    return late_rows(table(spark, tables_dir, "landed_rows"), LATE_AFTER_DAYS)


FILE_VOLUME_ANOMALIES_SQL = """
WITH d AS (SELECT CAST(ingested_at AS DATE) AS arrival_date, count(*) AS lines FROM landed_rows GROUP BY 1),
dev AS (SELECT arrival_date, lines, abs(lines - (SELECT median(lines) FROM d)) AS dev FROM d)
SELECT arrival_date, lines, dev > 3 * (SELECT median(dev) FROM dev) AS anomalous FROM dev"""


def file_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival days whose line volume departs sharply from the typical day."""
    return volume_anomalies(table(spark, tables_dir, "landed_rows"))


REDELIVERY_LATEST_ROWS_SQL = f"""
SELECT DISTINCT {_RAW} FROM landed_rows r
WHERE ingested_at = (SELECT max(ingested_at) FROM landed_rows x WHERE x.file_name = r.file_name)"""


def redelivery_latest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines of each file's latest delivery."""
    return latest_delivery_rows(table(spark, tables_dir, "landed_rows"))


DUPLICATE_ROW_REPORT_SQL = f"""
SELECT {_RAW}, count(*) AS copies FROM landed_rows GROUP BY ALL HAVING count(*) > 1"""


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the loader wrote more than once, with their number of copies."""
    return duplicate_rows(table(spark, tables_dir, "landed_rows"))


_VALUES = [c for c in LANDED_COLUMNS if c not in ("file_name", "line_no", "ingested_at")]
_CHANGED = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _VALUES)

REDELIVERY_CHANGES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM landed_rows),
d AS (SELECT file_name, ingested_at, lag(ingested_at) OVER (PARTITION BY file_name ORDER BY ingested_at) AS before
      FROM (SELECT DISTINCT file_name, ingested_at FROM r)),
n AS (SELECT r.* FROM r JOIN d USING (file_name, ingested_at) WHERE d.before IS NOT NULL),
o AS (SELECT r.* EXCLUDE (ingested_at), d.ingested_at FROM r JOIN d ON r.file_name = d.file_name AND r.ingested_at = d.before),
c AS (
  SELECT coalesce(n.file_name, o.file_name) AS file_name, coalesce(n.ingested_at, o.ingested_at) AS ingested_at,
         coalesce(n.line_no, o.line_no) AS line_no,
         CASE WHEN o.file_name IS NULL THEN 'added' WHEN n.file_name IS NULL THEN 'removed' ELSE 'changed' END AS change,
         list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS names
  FROM n FULL JOIN o ON n.file_name = o.file_name AND n.ingested_at = o.ingested_at AND n.line_no = o.line_no)
SELECT file_name, ingested_at, line_no, change, CASE WHEN change = 'changed' THEN names END AS changed_columns
FROM c WHERE change <> 'changed' OR len(names) > 0"""


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each re-delivery of a file changed against the delivery before it, to correct loaded data."""
    return ingest.redelivery_changes(table(spark, tables_dir, "landed_rows"))


DELIVERY_SIZE_CHECK_SQL = """
WITH d AS (
  SELECT *, CASE WHEN landed_lines > 0 THEN size_bytes / landed_lines END AS bytes_per_line FROM recurring_deliveries),
u AS (
  SELECT *, median(bytes_per_line) OVER (PARTITION BY file_name ORDER BY arrived_at
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS usual_bytes_per_line FROM d)
SELECT delivery_id, file_name, bytes_per_line, usual_bytes_per_line,
       CASE WHEN bytes_per_line IS NULL THEN 'no_lines' WHEN usual_bytes_per_line IS NULL THEN 'no_history'
            WHEN bytes_per_line < usual_bytes_per_line / 2 THEN 'truncated'
            WHEN bytes_per_line > usual_bytes_per_line * 2 THEN 'padded' ELSE 'ok' END AS status
FROM u"""


def delivery_size_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find deliveries that look cut off or padded, before they load.

    The verdicts are written in two partitions.  A load reads ``held=false``;
    truncated and padded deliveries wait under ``held=true``.
    """
    out = new_run_dir(spark, "delivery_size_check")
    verdicts = ingest.size_verdicts(table(spark, tables_dir, "recurring_deliveries"))
    held = verdicts.withColumn("held", F.col("status").isin("truncated", "padded"))
    write_parquet(held, f"{out}/verdicts", partition_by=["held"])
    return read_back(spark, f"{out}/verdicts", held.schema).select(*verdicts.columns)


# ---------------------------------------------------------------------------
# Quality gate.

_C2I = (
    "CASE WHEN regexp_full_match(trim(r.column2, ' '), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(r.column2, ' ') AS INTEGER) END"
)

FILE_QUALITY_GATE_SQL = f"""
WITH lines AS (
  SELECT {_RAW_R}, {_C2I} AS c2i, f.delivery_id FROM {_DELIVERY_JOIN}),
marked AS (
  SELECT *, NOT (column1 IS NOT NULL AND column2 IS NOT NULL AND c2i IS NOT NULL AND c2i BETWEEN 0 AND 100) AS bad
  FROM lines),
v AS (
  SELECT f.delivery_id, f.header_line, count(m.delivery_id) AS n, count(*) FILTER (WHERE m.bad) AS nbad
  FROM landed_files f LEFT JOIN marked m ON m.delivery_id = f.delivery_id
  GROUP BY f.delivery_id, f.header_line),
pass AS (SELECT delivery_id FROM v WHERE header_line = '{_HEADER_TEXT}' AND nbad * 20 <= n)
SELECT file_name, line_no, column1, c2i AS column2, date_column, partition_column, common_column, some_key,
       ingested_at
FROM marked WHERE delivery_id IN (SELECT delivery_id FROM pass) AND NOT bad AND column1 = 'value' AND c2i > 50"""


def file_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load only deliveries with an exact header and at most 5% rejected lines.

    A verdict per delivery is written first; lines of failing deliveries are
    quarantined whole; passing deliveries' lines go through the sample
    spec's rules and filters.
    """
    out = new_run_dir(spark, "file_quality_gate")
    spec = sample_spec(tables_dir, out)
    manifest = table(spark, tables_dir, "landed_files")
    rows = table(spark, tables_dir, "landed_rows")
    bad = any_violation(rows, spec.rules)
    per_delivery = rows.groupBy("file_name", F.col("ingested_at").alias("arrived_at")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(bad).alias("rejected")
    )
    max_pct = int(round(MAX_REJECT_RATE * 100))
    verdicts = (
        manifest.select("delivery_id", "file_name", "arrived_at", "header_line")
        .join(per_delivery, ["file_name", "arrived_at"], "left")
        .fillna(0, ["lines", "rejected"])
        .withColumn("header_ok", header_problem("header_line", EXPECTED_HEADER).isNull())
        .withColumn("passed", F.col("header_ok") & (F.col("rejected") * 100 <= F.col("lines") * max_pct))
    )
    write_parquet(verdicts, f"{out}/verdicts")
    verdicts = read_back(spark, f"{out}/verdicts", verdicts.schema)
    write_parquet(delivery_lines(rows, verdicts.filter(~F.col("passed")), ["delivery_id"]), f"{out}/quarantine")
    passing = delivery_lines(rows, verdicts.filter("passed"), ["delivery_id"]).select(*LANDED_COLUMNS)
    return plan_pipeline(spec, passing).kept
