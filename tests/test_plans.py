"""Plan shapes that matter at scale: one scan, pushdown, broadcast, no Python in the data path."""

import os
import re

import pytest

from sluice.plans import dimension_jobs, ingest_jobs, join_jobs, key_jobs, profile_jobs, spec_jobs
from tests.compare import plan_text
from tests.conftest import DATA_DIR


@pytest.fixture(scope="module")
def tables():
    return os.path.join(DATA_DIR, "sf0.001")


def test_all_rule_counts_share_one_scan(spark, tables):
    plan = plan_text(spark, spec_jobs.violation_counts(spark, tables))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_sql_filters_reach_the_scan(spark, tables):
    plan = plan_text(spark, spec_jobs.filter_sql_list(spark, tables))
    assert "PushedFilters: [IsNotNull(column1), IsNotNull(date_column), EqualTo(column1,value)" in plan


def test_reference_side_is_broadcast(spark, tables):
    assert "BroadcastHashJoin" in plan_text(spark, join_jobs.cross_bucket_broadcast_join(spark, tables))


def test_named_file_read_is_pruned_at_the_scan(spark, tables):
    plan = plan_text(spark, ingest_jobs.named_file_ingest(spark, tables))
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name," in plan or "In(file_name" in plan


def test_preview_is_a_top_n(spark, tables):
    assert "TakeOrderedAndProject" in plan_text(spark, key_jobs.preview_rows(spark, tables))


def test_offender_samples_are_limited_before_the_shuffle(spark, tables):
    assert "WindowGroupLimit" in plan_text(spark, spec_jobs.yaml_rule_offenders(spark, tables))


@pytest.mark.parametrize(
    "job",
    [
        spec_jobs.business_rules_accepted, spec_jobs.rule_range, spec_jobs.rejects_by_file,
        dimension_jobs.scd_detect_changes, dimension_jobs.change_counts_per_batch,
        dimension_jobs.dimension_integrity_report, ingest_jobs.file_list_ingest, ingest_jobs.run_request_parse,
        ingest_jobs.daily_arrivals, join_jobs.account_rows_as_of, join_jobs.account_current_segment,
        profile_jobs.column_profile, profile_jobs.approx_column2_quartiles,
    ],
)
def test_no_python_in_the_data_path(spark, tables, job):
    plan = plan_text(spark, job(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_copies_meet_before_they_are_counted(spark, tables):
    tree = plan_text(spark, ingest_jobs.duplicate_row_report(spark, tables)).split("\n\n")[0]
    assert "HashAggregate" in tree and "HashAggregate" not in tree[tree.index("Exchange"):]
