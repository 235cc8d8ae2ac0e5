"""Jobs that join landed rows to partner, reference and dimension data.

Each side is read from its own bucket with its own keys.  Spark broadcasts
sides that are small in bytes; in joins that may shuffle, the hot account code
is spread over several tasks (see ``operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import account_id
from sluice.operators.joins import join_valid_versions, skew_safe_join
from sluice.plans.tables import LANDED_COLUMNS, table_path
from sluice.sources.credentials import BucketCredentials
from sluice.sources.readers import read_bucket

_RAW_R = ", ".join(f"r.{c}" for c in LANDED_COLUMNS)
_NON_KEY_R = ", ".join(f"r.{c}" for c in LANDED_COLUMNS if c != "common_column")


def _read(spark: SparkSession, tables_dir: str, name: str, credentials: BucketCredentials | None = None) -> DataFrame:
    return read_bucket(spark, table_path(tables_dir, name), "parquet", credentials)


CROSS_BUCKET_CSV_JOIN_SQL = f"""
SELECT r.common_column, {_NON_KEY_R}, p.account_name, p.account_tier, p.opened_on
FROM landed_rows r JOIN partner_accounts p ON r.common_column = p.common_column"""


def cross_bucket_csv_join(
    spark: SparkSession,
    tables_dir: str,
    landing_keys: BucketCredentials | None = None,
    partner_keys: BucketCredentials | None = None,
) -> DataFrame:
    """Landed rows joined to the partner account file on the exact account code."""
    rows = _read(spark, tables_dir, "landed_rows", landing_keys)
    partner = _read(spark, tables_dir, "partner_accounts", partner_keys).select(
        F.col("common_column").alias("_p_code"), "account_name", "account_tier", "opened_on"
    )
    joined = skew_safe_join(rows, partner, [F.col("common_column")], ["_p_code"], "inner")
    others = [c for c in LANDED_COLUMNS if c != "common_column"]
    return joined.select("common_column", *others, "account_name", "account_tier", "opened_on")


CROSS_BUCKET_BROADCAST_JOIN_SQL = f"""
SELECT {_RAW_R}, c.some_key AS ref_some_key, c.code_label, c.category, c.active
FROM landed_rows r JOIN ref_codes c ON r.some_key = c.some_key"""


def cross_bucket_broadcast_join(
    spark: SparkSession,
    tables_dir: str,
    landing_keys: BucketCredentials | None = None,
    reference_keys: BucketCredentials | None = None,
) -> DataFrame:
    """Landed rows joined to the reference codes, which Spark broadcasts for their small size, both keys kept."""
    rows = _read(spark, tables_dir, "landed_rows", landing_keys)
    ref = _read(spark, tables_dir, "ref_codes", reference_keys).select(
        F.col("some_key").alias("ref_some_key"), "code_label", "category", "active"
    )
    return rows.join(ref, rows["some_key"] == ref["ref_some_key"], "inner").select(
        *LANDED_COLUMNS, "ref_some_key", "code_label", "category", "active"
    )


ACCOUNT_LEFT_JOIN_SQL = f"""
SELECT {_RAW_R}, p.account_name, p.account_tier, p.opened_on, p.common_column IS NOT NULL AS matched
FROM landed_rows r LEFT JOIN partner_accounts p ON r.common_column = p.common_column"""


def account_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with its partner account rows, or one unmatched row."""
    rows = _read(spark, tables_dir, "landed_rows")
    partner = _read(spark, tables_dir, "partner_accounts").select(
        F.col("common_column").alias("_p_code"), "account_name", "account_tier", "opened_on",
        F.lit(True).alias("_hit"),
    )
    joined = skew_safe_join(rows, partner, [F.col("common_column")], ["_p_code"], "left")
    return joined.select(
        *LANDED_COLUMNS, "account_name", "account_tier", "opened_on",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"),
    )


UNMATCHED_ACCOUNT_ROWS_SQL = f"""
SELECT {_RAW_R} FROM landed_rows r
WHERE NOT EXISTS (SELECT 1 FROM partner_accounts p WHERE p.common_column = r.common_column)"""


def unmatched_account_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose account code is not in the partner file."""
    rows = _read(spark, tables_dir, "landed_rows")
    codes = _read(spark, tables_dir, "partner_accounts").select("common_column").filter(
        F.col("common_column").isNotNull()
    ).distinct()
    return rows.join(codes, "common_column", "left_anti").select(*LANDED_COLUMNS)


_ACCOUNT_ID = "CASE WHEN regexp_full_match(r.common_column, '[0-9]{10}') THEN CAST(r.common_column AS BIGINT) END"

ACCOUNT_ROWS_AS_OF_SQL = f"""
SELECT {_RAW_R}, v.column_to_check AS segment, v.effective_date AS segment_effective_date
FROM landed_rows r LEFT JOIN dim_versions v
  ON v.id = {_ACCOUNT_ID} AND v.effective_date <= r.date_column
 AND (v.expiry_date IS NULL OR r.date_column < v.expiry_date)"""


def account_rows_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed row with the account segment valid on its business date."""
    rows = _read(spark, tables_dir, "landed_rows")
    versions = _read(spark, tables_dir, "dim_versions").select(
        F.col("id").alias("_v_id"),
        F.col("column_to_check").alias("segment"),
        F.col("effective_date").alias("segment_effective_date"),
        F.col("expiry_date").alias("_v_expiry"),
    )
    joined = join_valid_versions(
        rows, versions, account_id("common_column"), "date_column", "_v_id", "segment_effective_date", "_v_expiry"
    )
    return joined.select(*LANDED_COLUMNS, "segment", "segment_effective_date")


ACCOUNT_CURRENT_SEGMENT_SQL = f"""
SELECT {_RAW_R}, v.column_to_check AS segment, v.id IS NOT NULL AS matched
FROM landed_rows r LEFT JOIN (SELECT * FROM dim_versions WHERE current_flag) v ON v.id = {_ACCOUNT_ID}"""


def account_current_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed row with its account's current segment."""
    rows = _read(spark, tables_dir, "landed_rows")
    current = _read(spark, tables_dir, "dim_versions").filter(F.col("current_flag")).select(
        F.col("id").alias("_v_id"), F.col("column_to_check").alias("segment"), F.lit(True).alias("_hit")
    )
    joined = skew_safe_join(rows, current, [account_id("common_column")], ["_v_id"], "left")
    return joined.select(*LANDED_COLUMNS, "segment", F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"))


PARTNER_KEY_CONFLICTS_SQL = """
WITH v AS (
  SELECT common_column, count(*) AS n FROM partner_accounts WHERE common_column IS NOT NULL
  GROUP BY common_column, account_name, account_tier, opened_on)
SELECT common_column, CAST(sum(n) AS BIGINT) AS copies, count(*) AS variants, count(*) > 1 AS conflicting
FROM v GROUP BY common_column HAVING sum(n) > 1"""


def partner_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account codes repeated in the partner file, and whether their copies disagree."""
    partner = _read(spark, tables_dir, "partner_accounts").filter(F.col("common_column").isNotNull())
    variants = partner.groupBy(*partner.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy("common_column")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .filter(F.col("copies") > 1)
        .withColumn("conflicting", F.col("variants") > 1)
    )


PARTNER_ACCOUNTS_RESOLVED_SQL = """
SELECT common_column, account_name, account_tier, opened_on FROM (
  SELECT *, row_number() OVER (
    PARTITION BY common_column
    ORDER BY (account_name IS NULL)::INT + (account_tier IS NULL)::INT + (opened_on IS NULL)::INT,
             account_tier NULLS LAST, account_name NULLS LAST, opened_on NULLS LAST) AS n
  FROM partner_accounts WHERE common_column IS NOT NULL) WHERE n = 1"""


def partner_accounts_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One partner row per account code, so that joins to it don't multiply landed rows.

    The most complete copy wins, then the first by tier, name and opening
    date.  An aggregate picks it, so the order of the file doesn't matter.
    """
    partner = _read(spark, tables_dir, "partner_accounts").filter(F.col("common_column").isNotNull())
    order = ["account_tier", "account_name", "opened_on"]
    missing = sum((F.col(c).isNull().cast("int") for c in order), F.lit(0))
    rank = [x for c in order for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    best = partner.groupBy("common_column").agg(F.min(F.struct(missing.alias("missing"), *rank)).alias("best"))
    return best.select("common_column", "best.account_name", "best.account_tier", "best.opened_on")


def credentialed_bucket_read(
    spark: SparkSession,
    tables_dir: str,
    landing_keys: BucketCredentials | None = None,
    partner_keys: BucketCredentials | None = None,
) -> DataFrame:
    """Read two buckets in one session, each with its own keys, and report what each holds.

    The keys of each bucket travel only with that bucket's read; nothing is
    set or swapped globally.  One row per table: its name, row count and
    number of columns.
    """
    rows = _read(spark, tables_dir, "landed_rows", landing_keys)
    partner = _read(spark, tables_dir, "partner_accounts", partner_keys)
    a = rows.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("landed_rows").alias("table_name"), "row_count", F.lit(len(rows.columns)).alias("column_count")
    )
    b = partner.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("partner_accounts").alias("table_name"), "row_count", F.lit(len(partner.columns)).alias("column_count")
    )
    return a.unionByName(b)
