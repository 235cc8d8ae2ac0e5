"""Jobs that key landed rows and write them to the lake and to a keyed exceptions table.

The exceptions table is a keyed table reached through a sink object: a JDBC
table in production (``JdbcTable``) or a Parquet table in the lake
(``LakeTable``), which is what these jobs use.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.keys import with_dense_key, with_unique_key
from sluice.operators.relational import preview
from sluice.operators.rules import any_violation, violations_column
from sluice.plans.spec_jobs import sample_spec
from sluice.plans.tables import LANDED_COLUMNS, table
from sluice.session import new_run_dir
from sluice.sources.commits import CommitLog
from sluice.sources.writers import LakeTable, read_back, write_linked, write_parquet

log = logging.getLogger(__name__)

# Order of a repeatable preview: file, line, then load time.
PREVIEW_ORDER = ("file_name", "line_no", "ingested_at")
# Order in which dense keys are issued: load time, file, line.
KEY_ORDER = ("ingested_at", "file_name", "line_no")

_RAW = ", ".join(LANDED_COLUMNS)


PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no, ingested_at) AS INTEGER) AS sample_no, {_RAW}
FROM (SELECT * FROM landed_rows ORDER BY file_name, line_no, ingested_at LIMIT 20)"""


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 20-row preview of the landed rows."""
    return preview(table(spark, tables_dir, "landed_rows"), 20, PREVIEW_ORDER)


def keyed_parquet_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the landed rows with a unique 64-bit key, overwriting the output folder."""
    out = new_run_dir(spark, "keyed_parquet_copy")
    keyed = with_unique_key(table(spark, tables_dir, "landed_rows"), "unique_key")
    write_parquet(keyed, f"{out}/copy", mode="overwrite")
    copy = read_back(spark, f"{out}/copy", keyed.schema)
    for row in preview(copy, 20, PREVIEW_ORDER).collect():
        log.info("preview %s", row)
    return copy


def keyed_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key the landed rows and replace a table partitioned by partition_column."""
    out = new_run_dir(spark, "keyed_partitioned_write")
    keyed = with_unique_key(table(spark, tables_dir, "landed_rows"), "unique_key")
    write_parquet(keyed, f"{out}/by_region", partition_by=["partition_column"], mode="overwrite")
    return read_back(spark, f"{out}/by_region", keyed.schema)


DENSE_SURROGATE_KEY_SQL = f"""
SELECT {_RAW}, row_number() OVER (ORDER BY ingested_at, file_name, line_no) AS row_key FROM landed_rows"""


def dense_surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys 1..N over the landed rows in load-time, file, line order."""
    return issue_dense_keys(table(spark, tables_dir, "landed_rows"), new_run_dir(spark, "dense_surrogate_key"))


def issue_dense_keys(arrivals: DataFrame, path: str, key: str = "row_key", run: str | None = None) -> DataFrame:
    """Key new rows after the highest key ever issued at ``path``, and store them there.

    The commit log keeps the highest key of every run, so a key is never issued
    again, not even after its row was deleted.  ``run`` names the run: a retry
    under the same name returns what the first attempt stored.
    """
    log = CommitLog(arrivals.sparkSession, path)
    earlier = log.entries()
    mine = [e for e in earlier if run is not None and e["run"] == run]
    if not mine:
        start = max((e["highest"] or 0 for e in earlier), default=0)
        mine = [log.commit(with_dense_key(arrivals, list(KEY_ORDER), key, start=start), run, key)]
    return log.read(mine[:1])


def linked_id_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row keyed once, written in full to the lake and projected to the exceptions table."""
    out = new_run_dir(spark, "linked_id_write")
    sink = LakeTable(spark, f"{out}/exceptions")
    lake = write_linked(table(spark, tables_dir, "landed_rows"), "unique_id", f"{out}/lake", sink,
                        ["column1", "column2"])
    return sink.read(lake.select("unique_id", "column1", "column2").schema)


def rejects_to_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the sample spec's rejected rows, keyed and linked between the lake and the exceptions table."""
    out = new_run_dir(spark, "rejects_to_exceptions")
    spec = sample_spec(tables_dir, out)
    rows = table(spark, tables_dir, "landed_rows")
    rejected = rows.filter(any_violation(rows, spec.rules)).withColumn(
        "violations", violations_column(rows, spec.rules)
    )
    sink = LakeTable(spark, f"{out}/exceptions")
    lake = write_linked(rejected, "unique_id", f"{out}/rejects", sink, ["column1", "column2"])
    return sink.read(lake.select("unique_id", "column1", "column2").schema)
