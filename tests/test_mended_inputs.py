"""Inputs that once gave wrong results; all rows are made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sluice.operators.ingest import parse_run_requests
from sluice.operators.rules import typed_value
from sluice.operators.scd import merge_into
from sluice.plans.spec import TableRef, _place, overlaps
from sluice.session import new_run_dir


def test_conf_must_be_one_object_and_names_strings(spark):
    confs = ['{"filename": "a.csv"} junk', '{"filename": 5}', '{"filename": "a.csv"}']
    rows = [(str(i), "d", None, c) for i, c in enumerate(confs)]
    requests = spark.createDataFrame(rows, "run_id string, dag_id string, requested_at timestamp_ntz, conf string")
    known = spark.createDataFrame([("a.csv",)], "file_name string")
    got = {r["run_id"]: r["status"] for r in parse_run_requests(requests, known).collect()}
    assert got == {"0": "malformed", "1": "no_file", "2": "ok"}


def test_decimals_are_exact(spark):
    df = spark.createDataFrame([("12345678901234567.89",)], "x string")
    assert df.select(typed_value("x", "decimal", df.schema["x"].dataType)).first()[0] == Decimal("12345678901234567.89")


def test_merge_refuses_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    source = spark.createDataFrame([(1, "b"), (1, "c")], "id long, v string")
    with pytest.raises(ValueError, match="several rows"):
        merge_into(target, source, ["id"], None, {"v": F.col("s.v")}, None, {})


def test_places_that_may_be_the_same():
    assert _place("/x") == _place("file:/x") == _place("hdfs:///x/") != _place("s3://bucket/x") == _place("s3a://bucket/x")


def test_a_catalog_source_overlaps_the_folder_that_stores_it(spark):
    path = new_run_dir(spark, "test-stored-table")
    spark.range(3).write.option("path", path).saveAsTable("stored_source")
    assert overlaps(TableRef("stored_source", None), TableRef("t", path))
    assert not overlaps(TableRef("stored_source", None), TableRef("t", path + "-other"))


def test_text_behind_a_conf_object_is_malformed(spark):
    confs = ['{"filename":"a.csv"},"b":2', '{"filename":"a.csv"}', '{"filename":"a.csv"} x']
    requests = spark.createDataFrame([(str(i), "d", None, c) for i, c in enumerate(confs)], "run_id string, dag_id string, requested_at timestamp_ntz, conf string")
    known = spark.createDataFrame([("a.csv",)], "file_name string")
    got = {r.run_id: r.status for r in parse_run_requests(requests, known).collect()}
    assert got == {"0": "malformed", "1": "ok", "2": "malformed"}
