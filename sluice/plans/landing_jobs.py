"""Jobs that watch the landing zone over time: restated totals, shifted values, rejects, missed files.

The SQL constants state, for DuckDB over the same tables, what a job returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import int32_text
from sluice.operators import follow_up
from sluice.operators.learned_ranges import LearnedRanges
from sluice.operators.restated import RestatedTotals
from sluice.plans.tables import table
from sluice.session import new_run_dir
from sluice.sources.layout import file_number, write_for_lookups

_C2I = (
    "CASE WHEN regexp_full_match(trim(column2, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(column2, ' ') AS INTEGER) END"
)
_COUNTS = f"coalesce(column1 IS NOT NULL AND {_C2I} BETWEEN 0 AND 100, false)"


def valid_value() -> Column:
    """The integer in column2 of a valid line, else NULL: column1 present, column2 within 0 to 100."""
    value = int32_text("column2")
    return F.when(F.col("column1").isNotNull() & value.between(0, 100), value)


RESTATED_DAILY_TOTALS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM landed_rows),
d AS (SELECT *, lead(came) OVER (PARTITION BY file_name ORDER BY came) AS replaced
      FROM (SELECT DISTINCT file_name, ingested_at AS came FROM r)),
p AS (SELECT came, replaced, date_column, count(*) AS n, sum({_C2I}) AS t
      FROM r JOIN d ON r.file_name = d.file_name AND r.ingested_at = d.came WHERE {_COUNTS} GROUP BY ALL),
c AS (SELECT CAST(came AS DATE) AS run_date, date_column, n, t FROM p
      UNION ALL SELECT CAST(replaced AS DATE), date_column, -n, -t FROM p WHERE replaced IS NOT NULL),
s AS (SELECT run_date, date_column, sum(n) AS n, sum(t) AS t FROM c GROUP BY ALL HAVING sum(n) <> 0 OR sum(t) <> 0),
w AS (SELECT *, sum(n) OVER x AS lines, sum(t) OVER x AS total FROM s WINDOW x AS (PARTITION BY date_column ORDER BY run_date))
SELECT run_date, date_column, CAST(lines AS BIGINT) AS lines, CAST(total AS BIGINT) AS column2_total,
       CAST(lines - n AS BIGINT) AS previous_lines, CAST(total - t AS BIGINT) AS previous_total
FROM w"""


def restated_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per business date, kept right as files are delivered again; returns every day's changes."""
    totals = RestatedTotals(table(spark, tables_dir, "landed_rows"), new_run_dir(spark, "restated_totals"), valid_value())
    totals.run()
    return totals.changes().withColumnRenamed("total", "column2_total")


def learned_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag days on which over 5% of the values in column2 lie outside the usual range of earlier days."""
    rows = table(spark, tables_dir, "landed_rows")
    ranges = LearnedRanges(rows, new_run_dir(spark, "learned_ranges"), int32_text("column2"))
    ranges.learn()
    ranges.judge()
    return ranges.verdicts()


def lookup_layout_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows in 64 files for lookups by account or by business date, each row with its file."""
    out = f"{new_run_dir(spark, 'lookup_layout')}/rows"
    rows = table(spark, tables_dir, "landed_rows")
    write_for_lookups(rows, out, "common_column", "date_column")
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns, file_number())


REJECT_FOLLOW_UP_SQL = f"""
WITH r AS (SELECT DISTINCT file_name, line_no, ingested_at, {_COUNTS} AS good FROM landed_rows),
b AS (SELECT file_name, line_no, count(DISTINCT ingested_at) AS rejections, min(ingested_at) AS first_rejected_at,
             max(ingested_at) AS last_rejected_at FROM r WHERE NOT good GROUP BY 1, 2),
s AS (SELECT b.*, min(r.ingested_at) AS settled_at
      FROM b LEFT JOIN r ON r.file_name = b.file_name AND r.ingested_at > b.last_rejected_at GROUP BY ALL)
SELECT file_name, line_no, rejections, first_rejected_at, last_rejected_at,
       CASE WHEN settled_at IS NULL THEN 'open'
            WHEN (file_name, line_no, settled_at) IN (SELECT (file_name, line_no, ingested_at) FROM r) THEN 'corrected'
            ELSE 'removed' END AS status, settled_at
FROM s"""


def reject_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines, and whether the file's next delivery corrected or removed them."""
    return follow_up.reject_follow_up(table(spark, tables_dir, "landed_rows"), valid_value().isNull())


MISSED_DELIVERIES_SQL = """
WITH a AS (SELECT DISTINCT file_name, arrived_at FROM recurring_deliveries),
g AS (SELECT file_name, arrived_at AS last_arrived_at, lead(arrived_at) OVER (PARTITION BY file_name ORDER BY arrived_at) AS next_arrived_at FROM a),
u AS (SELECT file_name, median(epoch_us(next_arrived_at) - epoch_us(last_arrived_at)) AS usual
      FROM g WHERE next_arrived_at IS NOT NULL GROUP BY 1),
x AS (SELECT g.*, usual, epoch_us(coalesce(next_arrived_at, (SELECT max(arrived_at) FROM a))) - epoch_us(last_arrived_at) AS gap
      FROM g JOIN u USING (file_name))
SELECT file_name, last_arrived_at, next_arrived_at, usual / 1000000 AS usual_gap_seconds,
       CAST(floor(gap / usual + 0.5) AS BIGINT) - 1 AS missed
FROM x WHERE gap > 1.5 * usual"""


def missed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring files that did not arrive when they usually do, in the past or just now."""
    return follow_up.missed_deliveries(table(spark, tables_dir, "recurring_deliveries"))
