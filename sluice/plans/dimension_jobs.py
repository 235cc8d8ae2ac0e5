"""Jobs that maintain the versioned account dimension from its daily change feed.

The dimension (``dim_versions``) holds versions of each account's segment;
the feed (``dim_updates``) delivers daily batches of source values.  Within a
batch an account's latest extraction wins.  The SQL constants state, for
DuckDB over the same tables, what each job returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import ascii_trim
from sluice.operators.rules import Rule, violation
from sluice.operators.scd import (
    BATCH_LEDGER_SCHEMA,
    DEFAULT,
    apply_scd2,
    as_of_view,
    batch_statuses,
    check_as_of,
    check_source,
    close_vanished,
    detect_changes,
    expired_versions,
    integrity_problems,
    latest_per_key,
    merge_expire_or_insert,
    new_versions,
    repair_history,
    replayed_dimension,
    upsert_latest,
)
from sluice.plans.tables import table, table_path
from sluice.session import new_run_dir
from sluice.sources.keyed import KeyedTable
from sluice.sources.writers import ensure_table, replace_table

# Batch loaded by the single-batch jobs, and the day it is applied as of.
BATCH_DATE = dt.date(2024, 4, 1)
# Day of the point-in-time view.
VIEW_DAY = dt.date(2024, 1, 1)
# Account segments a change batch may carry.
SEGMENTS = ("retail", "wholesale", "public", "partner", "internal", "reseller")



def batch_source(feed: DataFrame, batch_date) -> DataFrame:
    """One row per id of a batch: the value of its latest extraction."""
    return latest_per_key(
        feed.filter(F.col("batch_date") == F.lit(batch_date)), ["id"], ["extracted_at"], ["column_to_check"]
    )


def _inputs(spark: SparkSession, tables_dir: str):
    target = table(spark, tables_dir, "dim_versions")
    source = batch_source(table(spark, tables_dir, "dim_updates"), BATCH_DATE)
    return target, source


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SRC = """src AS (
  SELECT id, column_to_check FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) AS rn
    FROM dim_updates WHERE batch_date = DATE '2024-04-01') WHERE rn = 1)"""
_STATUS = f"""WITH {_SRC},
cur AS (SELECT * FROM dim_versions WHERE current_flag),
st AS (
  SELECT s.id, s.column_to_check,
         CASE WHEN NOT EXISTS (SELECT 1 FROM cur c WHERE c.id = s.id) THEN 'new'
              WHEN EXISTS (SELECT 1 FROM cur c WHERE c.id = s.id
                           AND c.column_to_check IS DISTINCT FROM s.column_to_check) THEN 'changed'
              ELSE 'unchanged' END AS change
  FROM src s)"""
_KEPT_HISTORY = """
SELECT v.id, v.column_to_check, v.effective_date,
       CASE WHEN v.current_flag AND st.change = 'changed' THEN DATE '2024-04-01' ELSE v.expiry_date END
         AS expiry_date,
       CASE WHEN v.current_flag AND st.change = 'changed' THEN false ELSE v.current_flag END AS current_flag
FROM dim_versions v LEFT JOIN st ON v.id = st.id"""

SCD_DETECT_CHANGES_SQL = f"{_STATUS} SELECT id, column_to_check, change FROM st WHERE change <> 'unchanged'"

SCD_NEW_VERSIONS_SQL = f"""{_STATUS}
SELECT id, column_to_check, DATE '2024-04-01' AS effective_date, CAST(NULL AS DATE) AS expiry_date,
       true AS current_flag FROM st WHERE change <> 'unchanged'"""

SCD_EXPIRED_VERSIONS_SQL = f"""{_STATUS}
SELECT c.id, c.column_to_check, c.effective_date, DATE '2024-04-01' AS expiry_date, false AS current_flag
FROM cur c JOIN st ON c.id = st.id AND st.change = 'changed'"""

SCD2_JOIN_LOAD_SQL = f"""{_STATUS} {_KEPT_HISTORY}
UNION ALL
SELECT id, column_to_check, DATE '2024-04-01', CAST(NULL AS DATE), true FROM st WHERE change <> 'unchanged'"""

SCD2_MERGE_LOAD_SQL = f"""{_STATUS} {_KEPT_HISTORY}
UNION ALL
SELECT id, column_to_check, DATE '2024-04-01', CAST(NULL AS DATE), true FROM st
WHERE change = 'changed' OR (change = 'new' AND column_to_check IS NOT NULL)"""

MERGE_CONDITIONAL_SQL = f"""WITH {_SRC}
SELECT v.id, v.column_to_check, v.effective_date,
       CASE WHEN v.current_flag AND v.column_to_check <> s.column_to_check THEN DATE '2024-04-01'
            ELSE v.expiry_date END AS expiry_date,
       CASE WHEN v.current_flag AND v.column_to_check <> s.column_to_check THEN false
            ELSE v.current_flag END AS current_flag
FROM dim_versions v LEFT JOIN src s ON v.id = s.id
UNION ALL
SELECT s.id, s.column_to_check, DATE '2024-04-01', CAST(NULL AS DATE), true FROM src s
WHERE s.column_to_check IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_versions v WHERE v.id = s.id)"""

UPSERT_LATEST_VALUES_SQL = """
WITH start AS (
  SELECT id, column_to_check FROM (
    SELECT *, row_number() OVER (PARTITION BY id
                                 ORDER BY effective_date DESC, column_to_check DESC NULLS LAST) AS rn
    FROM dim_versions WHERE current_flag) WHERE rn = 1),
feed AS (
  SELECT id, column_to_check, batch_date FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_date DESC, extracted_at DESC,
                                 column_to_check DESC NULLS LAST) AS rn
    FROM dim_updates) WHERE rn = 1)
SELECT coalesce(f.id, s.id) AS id,
       CASE WHEN f.id IS NOT NULL THEN f.column_to_check ELSE s.column_to_check END AS column_to_check,
       f.batch_date AS last_batch
FROM start s FULL OUTER JOIN feed f ON s.id = f.id"""

DIMENSION_AS_OF_SQL = """
SELECT id, column_to_check, effective_date FROM dim_versions
WHERE effective_date <= DATE '2024-01-01' AND (expiry_date IS NULL OR DATE '2024-01-01' < expiry_date)"""

DIMENSION_INTEGRITY_REPORT_SQL = """
WITH v AS (SELECT *, row_number() OVER () AS rid FROM dim_versions),
ok AS (SELECT * FROM v WHERE expiry_date IS NULL OR expiry_date > effective_date)
SELECT id, 'several_current' AS problem, count(*) AS row_count FROM v WHERE current_flag
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT id, 'bad_interval', count(*) FROM v WHERE expiry_date IS NOT NULL AND expiry_date <= effective_date GROUP BY id
UNION ALL
SELECT id, 'flag_mismatch', count(*) FROM v
WHERE (current_flag AND expiry_date IS NOT NULL) OR (NOT current_flag AND expiry_date IS NULL) GROUP BY id
UNION ALL
SELECT a.id, 'overlap', count(DISTINCT a.rid) FROM ok a JOIN ok b
  ON a.id = b.id AND a.rid <> b.rid
 AND a.effective_date < coalesce(b.expiry_date, DATE '9999-12-31')
 AND b.effective_date < coalesce(a.expiry_date, DATE '9999-12-31')
GROUP BY a.id"""

VALIDATED_SCD2_LOAD_SQL = f"""WITH {_SRC},
good AS (SELECT * FROM src WHERE column_to_check IS NULL
         OR column_to_check IN ('retail', 'wholesale', 'public', 'partner', 'internal', 'reseller')),
cur AS (SELECT * FROM dim_versions WHERE current_flag),
st AS (
  SELECT s.id, s.column_to_check,
         CASE WHEN NOT EXISTS (SELECT 1 FROM cur c WHERE c.id = s.id) THEN 'new'
              WHEN EXISTS (SELECT 1 FROM cur c WHERE c.id = s.id
                           AND c.column_to_check IS DISTINCT FROM s.column_to_check) THEN 'changed'
              ELSE 'unchanged' END AS change
  FROM good s) {_KEPT_HISTORY}
UNION ALL
SELECT id, column_to_check, DATE '2024-04-01', CAST(NULL AS DATE), true FROM st WHERE change <> 'unchanged'"""

# Replay of all batches, stated batch by batch: after an id's first appearance its
# current value is the value it last arrived with.
_REPLAY_STATUS = """WITH pb AS (
  SELECT id, batch_date, column_to_check FROM (
    SELECT *, row_number() OVER (PARTITION BY id, batch_date ORDER BY extracted_at DESC) AS rn
    FROM dim_updates) WHERE rn = 1),
seq AS (
  SELECT *, lag(column_to_check) OVER (PARTITION BY id ORDER BY batch_date) AS prev,
         row_number() OVER (PARTITION BY id ORDER BY batch_date) AS k FROM pb),
cur AS (SELECT * FROM dim_versions WHERE current_flag),
st AS (
  SELECT s.id, s.batch_date, s.column_to_check,
         CASE WHEN k > 1 THEN CASE WHEN column_to_check IS DISTINCT FROM prev THEN 'changed' ELSE 'unchanged' END
              WHEN NOT EXISTS (SELECT 1 FROM cur c WHERE c.id = s.id) THEN 'new'
              WHEN EXISTS (SELECT 1 FROM cur c WHERE c.id = s.id
                           AND c.column_to_check IS DISTINCT FROM s.column_to_check) THEN 'changed'
              ELSE 'unchanged' END AS change
  FROM seq s)"""

CHANGE_COUNTS_PER_BATCH_SQL = f"""{_REPLAY_STATUS},
raw AS (SELECT batch_date, count(*) AS source_rows FROM dim_updates GROUP BY batch_date)
SELECT st.batch_date, any_value(raw.source_rows) AS source_rows, count(*) AS ids,
       count(*) FILTER (WHERE change = 'new') AS new_ids,
       count(*) FILTER (WHERE change = 'changed') AS changed_ids,
       count(*) FILTER (WHERE change = 'unchanged') AS unchanged_ids
FROM st JOIN raw ON st.batch_date = raw.batch_date GROUP BY st.batch_date"""

SCD2_REPLAY_BATCHES_SQL = f"""{_REPLAY_STATUS},
opens AS (SELECT *, lead(batch_date) OVER (PARTITION BY id ORDER BY batch_date) AS nxt
          FROM st WHERE change IN ('new', 'changed')),
first_change AS (SELECT id, min(batch_date) AS closed_on FROM st WHERE change = 'changed' GROUP BY id)
SELECT v.id, v.column_to_check, v.effective_date,
       CASE WHEN v.current_flag AND f.closed_on IS NOT NULL THEN f.closed_on ELSE v.expiry_date END
         AS expiry_date,
       CASE WHEN v.current_flag AND f.closed_on IS NOT NULL THEN false ELSE v.current_flag END AS current_flag
FROM dim_versions v LEFT JOIN first_change f ON v.id = f.id
UNION ALL
SELECT id, column_to_check, batch_date, nxt, nxt IS NULL FROM opens"""

STREAM_SCD2_BATCHES_SQL = SCD2_REPLAY_BATCHES_SQL


# ---------------------------------------------------------------------------
# Single-batch jobs.


def scd_detect_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the 2024-04-01 batch that are new to the dimension or changed."""
    target, source = _inputs(spark, tables_dir)
    return detect_changes(target, source)


def scd_new_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current versions the 2024-04-01 load opens."""
    target, source = _inputs(spark, tables_dir)
    return new_versions(target, source, BATCH_DATE)


def scd_expired_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed copies of the current versions the 2024-04-01 load supersedes."""
    target, source = _inputs(spark, tables_dir)
    return expired_versions(target, source, BATCH_DATE)


def _register_dimension(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Register the dimension export as a catalog table of this run."""
    name = "dim_accounts_" + out.rsplit("/", 1)[-1][:12]
    spark.catalog.createTable(name, path=table_path(tables_dir, "dim_versions"), source="parquet")
    return name


def load_scd2_table(spark: SparkSession, name: str, source: DataFrame, as_of, stage_root: str) -> DataFrame:
    """Type 2 load of a catalog dimension table, replacing it once the result is complete."""
    check_source(source, DEFAULT.keys)
    check_as_of(spark.table(name), source, as_of)
    result = apply_scd2(spark.table(name), source, as_of)
    replace_table(spark, name, result, stage_root)
    return spark.table(name)


def scd2_join_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 load of the 2024-04-01 batch into the catalog dimension table."""
    out = new_run_dir(spark, "scd2_join_load")
    name = _register_dimension(spark, tables_dir, out)
    source = batch_source(table(spark, tables_dir, "dim_updates"), BATCH_DATE)
    return load_scd2_table(spark, name, source, BATCH_DATE, out)


def _bootstrap(spark: SparkSession, tables_dir: str, path: str) -> KeyedTable:
    return KeyedTable.start(table(spark, tables_dir, "dim_versions"), path, DEFAULT.keys)


def scd2_merge_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-place type 2 merge of the 2024-04-01 batch into an updatable table.

    New ids whose value is NULL gain no version.
    """
    out = new_run_dir(spark, "scd2_merge_load")
    dim = _bootstrap(spark, tables_dir, f"{out}/dimension")
    source = batch_source(table(spark, tables_dir, "dim_updates"), BATCH_DATE)
    check_source(source, DEFAULT.keys)
    check_as_of(dim.read(), source, BATCH_DATE)
    dim.update(source, lambda touched: apply_scd2(touched, source, BATCH_DATE, skip_null_new=True))
    return dim.read()


def merge_conditional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain MERGE of the 2024-04-01 batch, written back in place.

    Matched current rows whose value differs (SQL comparison) are expired;
    ids unknown to the table are inserted when their value is set.
    """
    out = new_run_dir(spark, "merge_conditional")
    dim = _bootstrap(spark, tables_dir, f"{out}/dimension")
    source = batch_source(table(spark, tables_dir, "dim_updates"), BATCH_DATE)
    dim.update(source, lambda touched: merge_expire_or_insert(touched, source, BATCH_DATE))
    return dim.read()


def validated_scd2_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine batch rows with an unknown segment, then type 2 load the rest."""
    out = new_run_dir(spark, "validated_scd2_load")
    name = _register_dimension(spark, tables_dir, out)
    source = batch_source(table(spark, tables_dir, "dim_updates"), BATCH_DATE)
    rule = Rule("column_to_check", "valid_values", values=SEGMENTS)
    bad = violation(rule, source.schema)
    source.filter(bad).withColumn("violations", F.array(F.lit(rule.rule_id))).write.parquet(f"{out}/quarantine")
    return load_scd2_table(spark, name, source.filter(~bad), BATCH_DATE, out)


SCD2_CLOSE_VANISHED_SQL = """
WITH listed AS (
  SELECT DISTINCT TRY_CAST(trim(common_column, ' ') AS BIGINT) AS id FROM partner_accounts
  WHERE regexp_full_match(trim(common_column, ' '), '[0-9]+')),
v AS (SELECT v.*, v.current_flag AND l.id IS NULL AS gone FROM dim_versions v LEFT JOIN listed l ON v.id = l.id)
SELECT id, column_to_check, effective_date, CASE WHEN gone THEN DATE '2024-04-01' ELSE expiry_date END AS expiry_date,
       CASE WHEN gone THEN false ELSE current_flag END AS current_flag FROM v"""


def scd2_close_vanished(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End the accounts that the full partner file no longer lists.

    A type 2 load of changes never does this, as vanished accounts send no change.
    """
    out = new_run_dir(spark, "scd2_close_vanished")
    name = _register_dimension(spark, tables_dir, out)
    code = ascii_trim("common_column")
    number = F.when(code.rlike(r"\A[0-9]+\z"), code.try_cast("bigint"))
    listed = table(spark, tables_dir, "partner_accounts").select(number.alias("id"))
    replace_table(spark, name, close_vanished(spark.table(name), listed, BATCH_DATE), out)
    return spark.table(name)


def repair_dimension(spark: SparkSession, name: str, stage_root: str) -> DataFrame:
    """Repair the versions of a catalog dimension table, replacing it once the result is complete."""
    replace_table(spark, name, repair_history(spark.table(name)), stage_root)
    return spark.table(name)


# ---------------------------------------------------------------------------
# All batches.


def scd2_replay_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every change batch in batch_date order, one type 2 load each.

    Each load commits a new snapshot of the dimension and then records its
    batch in a ledger; a restarted run skips recorded batches and continues
    from the latest snapshot.  A batch applied twice (a stop between commit
    and record) changes nothing, so a restart is safe at any point.
    """
    out = new_run_dir(spark, "scd2_replay_batches")
    start = table(spark, tables_dir, "dim_versions")
    return replay_batches(spark, start, table(spark, tables_dir, "dim_updates"), out)


def replay_batches(spark: SparkSession, start: DataFrame, feed: DataFrame, folder: str) -> DataFrame:
    """Replay a change feed batch by batch into a keyed table under ``folder``."""
    dim = KeyedTable.start(start, f"{folder}/dimension", DEFAULT.keys)
    ledger = f"{folder}/applied_batches"
    ensure_table(spark, ledger, BATCH_LEDGER_SCHEMA)
    applied = {r["batch_date"] for r in spark.read.schema(BATCH_LEDGER_SCHEMA).parquet(ledger).collect()}
    batches = sorted(r["batch_date"] for r in feed.select("batch_date").distinct().collect())
    for day in batches:
        if day in applied:
            continue
        source = batch_source(feed, day)
        version = dim.update(source, lambda touched: apply_scd2(touched, source, day))
        spark.createDataFrame([(day, version)], BATCH_LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    return dim.read()


def change_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: raw rows, ids, and how many were new, changed or unchanged when applied in order."""
    target = table(spark, tables_dir, "dim_versions")
    feed = table(spark, tables_dir, "dim_updates")
    statuses = batch_statuses(target, feed, "batch_date", ["extracted_at"])
    raw = feed.groupBy("batch_date").agg(F.count(F.lit(1)).alias("source_rows"))
    counts = statuses.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("change") == "new").alias("new_ids"),
        F.count_if(F.col("change") == "changed").alias("changed_ids"),
        F.count_if(F.col("change") == "unchanged").alias("unchanged_ids"),
    )
    return raw.join(counts, "batch_date").select(
        "batch_date", "source_rows", "ids", "new_ids", "changed_ids", "unchanged_ids"
    )


SCD2_REPLAY_ONE_PASS_SQL = SCD2_REPLAY_BATCHES_SQL


def scd2_replay_one_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after all batches, computed in one pass instead of one load per batch.

    After an account's first appearance its current value is the value it
    last arrived with, so each appearance is compared with the previous one
    and only the first with the starting dimension: a few joins and a window
    over each account's batches, whatever the number of batches.
    """
    target = table(spark, tables_dir, "dim_versions")
    feed = table(spark, tables_dir, "dim_updates")
    return replayed_dimension(target, batch_statuses(target, feed, "batch_date", ["extracted_at"]), "batch_date")


def upsert_latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account with its latest value, merged in place from every batch."""
    out = new_run_dir(spark, "upsert_latest_values")
    versions = table(spark, tables_dir, "dim_versions")
    start = latest_per_key(
        versions.filter(F.col("current_flag")), ["id"], ["effective_date"], ["column_to_check"]
    ).withColumn("last_batch", F.lit(None).cast("date"))
    state = KeyedTable.start(start, f"{out}/latest_values", ["id"])
    winners = latest_per_key(
        table(spark, tables_dir, "dim_updates"),
        ["id"],
        ["batch_date", "extracted_at"],
        ["column_to_check", "batch_date"],
    ).withColumnRenamed("batch_date", "last_batch")
    state.update(winners, lambda touched: upsert_latest(touched, winners, ["id"], ["column_to_check"], "last_batch"))
    return state.read().select("id", "column_to_check", "last_batch")


def dimension_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version of each account valid on 2024-01-01."""
    return as_of_view(table(spark, tables_dir, "dim_versions"), VIEW_DAY).select(
        "id", "column_to_check", "effective_date"
    )


def dimension_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose versions break an invariant, one row per problem."""
    return integrity_problems(table(spark, tables_dir, "dim_versions"))
