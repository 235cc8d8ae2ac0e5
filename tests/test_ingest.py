"""File names, routes, ledgers, headers and run requests on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators.ingest import (
    FileNameError,
    check_file_names,
    file_ledger,
    header_problem,
    ingest_files,
    name_verdicts,
    parse_run_requests,
    route_column,
)
from sluice.operators.keys import with_dense_key

F6 = [
    ("file1.csv", True, "not_matching", "process_file1_2024-04-01"),
    ("file_100.txt", True, "not_matching", "process_file_100_2024-04-01"),
    ("condition-a.v2.csv", True, "matching", "process_condition-a_2024-04-01"),
    ("Condition.csv", True, "not_matching", "process_Condition_2024-04-01"),
]
INVALID = ["bad name.csv", "../x.csv", "é.csv", ".", "..", "", None, "name.csv\n"]


@pytest.fixture(scope="module")
def manifest(spark):
    names = [n for n, *_ in F6] + INVALID
    rows = [(n, dt.datetime(2024, 4, 1, 1)) for n in names]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp_ntz")


def test_names_routes_and_labels(spark, manifest):
    verdicts = {r["file_name"]: r["valid"] for r in name_verdicts(manifest).collect()}
    for name, valid, *_ in F6:
        assert verdicts[name] is valid
    for name in INVALID:
        assert verdicts[name] is False
    routed = manifest.select("file_name", route_column("file_name", "condition").alias("r"))
    routes = {r["file_name"]: r["r"] for r in routed.collect()}
    for name, _, route, _ in F6:
        assert routes[name] == route
    rows = manifest.limit(0).select("file_name")
    valid = manifest.filter(F.col("file_name").isin([n for n, *_ in F6]))
    ledger = file_ledger(valid, rows, dt.date(2024, 4, 1), with_dense_key)
    got = {r["file_name"]: (r["label"], r["seq"], r["rows_landed"]) for r in ledger.collect()}
    ordered = sorted(n for n, *_ in F6)
    for name, _, _, label in F6:
        assert got[name] == (label, ordered.index(name) + 1, 0)


def test_ingest_checks_names_first(spark, manifest):
    rows = spark.createDataFrame([("file1.csv", 1)], "file_name string, line_no int")
    with pytest.raises(FileNameError):
        check_file_names(["ok.csv", "../x.csv"])
    with pytest.raises(FileNotFoundError):
        ingest_files(rows, manifest, ["missing.csv"])
    assert ingest_files(rows, manifest, ["file1.csv"]).count() == 1
    assert ingest_files(rows, manifest.withColumn("delivery_id", F.lit(1)), []).count() == 0


def test_header_problems(spark):
    expected = ["column1", "column2", "date_column"]
    headers = [
        ("column1,column2,date_column", None),
        ("column2,column1,date_column", "reordered"),
        ("column1,column2,date_column,comment", "mismatch"),
        ("﻿column1,column2,date_column", "mismatch"),
        ("Column1,column2,date_column", "mismatch"),
        (" column1,column2,date_column", "mismatch"),
        (None, "missing"),
    ]
    df = spark.createDataFrame([(h,) for h, _ in headers], "h string")
    got = [r["p"] for r in df.select(header_problem("h", expected).alias("p")).collect()]
    assert got == [p for _, p in headers]


def test_run_requests_never_fail(spark):
    # Made-up run triggers for the test, including cut-off and odd ones.
    requests = [
        ("r1", '{"filename": "file1.csv", "effective_date": "2024-04-01"}'),
        ("r2", '{"filenames": ["file1.csv", "missing.csv", "../x.csv"]}'),
        ("r3", '{"file_name": "file1.csv", "effective_date": "2024/04/01"}'),
        ("r4", '{"filename": "file1.csv"'),
        ("r5", None),
        ("r6", '{"filenames": []}'),
        ("r7", '{"filename": null}'),
        ("r8", '["file1.csv"]'),
        ("r9", '{"filename": ""}'),
        ("r10", '{"filename": "file1.csv", "effective_date": "2024-02-30"}'),
    ]
    df = spark.createDataFrame(
        [(r, "dag", dt.datetime(2024, 4, 1, 3), c) for r, c in requests],
        "run_id string, dag_id string, requested_at timestamp_ntz, conf string",
    )
    known = spark.createDataFrame([("file1.csv",)], "file_name string")
    got = {(r["run_id"], r["list_pos"]): (r["file_name"], r["status"], r["effective_date"])
           for r in parse_run_requests(df, known).collect()}
    assert got == {
        ("r1", 1): ("file1.csv", "ok", dt.date(2024, 4, 1)),
        ("r2", 1): ("file1.csv", "ok", None),
        ("r2", 2): ("missing.csv", "unknown_file", None),
        ("r2", 3): ("../x.csv", "invalid_name", None),
        ("r3", 1): ("file1.csv", "ok", None),
        ("r4", None): (None, "malformed", None),
        ("r5", None): (None, "malformed", None),
        ("r6", None): (None, "no_file", None),
        ("r7", None): (None, "no_file", None),
        ("r8", None): (None, "malformed", None),
        ("r9", 1): ("", "invalid_name", None),
        ("r10", 1): ("file1.csv", "ok", None),
    }


def test_named_files_are_read_in_one_scan(spark, tmp_path):
    from sluice.operators.ingest import read_named_files

    # Made-up delivered files for the test, including a header-only one.
    (tmp_path / "a.csv").write_text("column1,column2\nx,1\ny,2\n")
    (tmp_path / "b-c.csv").write_text("column1,column2\nz,3\n")
    (tmp_path / "header_only.csv").write_text("column1,column2\n")
    schema = spark.createDataFrame([], "column1 string, column2 string").schema
    df = read_named_files(spark, str(tmp_path), ["a.csv", "b-c.csv", "header_only.csv"], schema=schema)
    got = sorted((r["file_name"], r["column1"]) for r in df.collect())
    assert got == [("a.csv", "x"), ("a.csv", "y"), ("b-c.csv", "z")]
    assert read_named_files(spark, str(tmp_path), []) is None
    with pytest.raises(FileNameError):
        read_named_files(spark, str(tmp_path), ["../a.csv"])
    with pytest.raises(Exception):
        read_named_files(spark, str(tmp_path), ["missing.csv"]).collect()


def test_incremental_ingest_restarts_without_loss_or_repeats(spark):
    from sluice.operators.incremental import incremental_ingest
    from sluice.session import new_run_dir

    t = dt.datetime
    manifest = spark.createDataFrame(
        [(1, "a.csv", t(2024, 4, 1, 9)), (2, "b.csv", t(2024, 4, 2, 9)), (3, "a.csv", t(2024, 4, 3, 9)),
         (4, "empty.csv", t(2024, 4, 3, 10))],
        "delivery_id bigint, file_name string, arrived_at timestamp_ntz",
    )
    rows = spark.createDataFrame(
        [("a.csv", 1, t(2024, 4, 1, 9)), ("a.csv", 1, t(2024, 4, 1, 9)), ("b.csv", 1, t(2024, 4, 2, 9)),
         ("a.csv", 1, t(2024, 4, 3, 9)), ("orphan.csv", 1, t(2024, 4, 2, 9))],
        "file_name string, line_no int, ingested_at timestamp_ntz",
    )
    days = [dt.date(2024, 4, d) for d in (1, 2, 3)]
    whole = incremental_ingest(spark, rows, manifest, new_run_dir(spark, "test-incr-a"), days)
    target = new_run_dir(spark, "test-incr-b")
    incremental_ingest(spark, rows, manifest, target, days[:1])        # a run that stops after day one
    resumed = incremental_ingest(spark, rows, manifest, target, days)  # and its restart
    again = incremental_ingest(spark, rows, manifest, target, days)    # a rerun adds nothing
    want = [("a.csv", 1, t(2024, 4, 1, 9), 1), ("a.csv", 1, t(2024, 4, 1, 9), 1),
            ("a.csv", 1, t(2024, 4, 3, 9), 3), ("b.csv", 1, t(2024, 4, 2, 9), 2)]
    for df in (whole, resumed, again):
        assert sorted(map(tuple, df.collect())) == want


def test_a_delivery_after_its_days_load_is_loaded_next(spark):
    from sluice.operators.incremental import incremental_ingest
    from sluice.session import new_run_dir

    t = dt.datetime
    times = [t(2024, 4, 1, 9), t(2024, 4, 1, 15)]
    manifest = spark.createDataFrame(
        [(i, "a.csv", x) for i, x in enumerate(times)], "delivery_id bigint, file_name string, arrived_at timestamp_ntz"
    )
    rows = spark.createDataFrame([("a.csv", x) for x in times], "file_name string, ingested_at timestamp_ntz")
    target = new_run_dir(spark, "test-incr-late")
    early = incremental_ingest(spark, rows.limit(1), manifest.filter("delivery_id = 0"), target, [dt.date(2024, 4, 1)])
    assert [r["delivery_id"] for r in early.collect()] == [0]
    for _ in range(2):
        late = incremental_ingest(spark, rows, manifest, target, [dt.date(2024, 4, 1)])
        assert sorted(r["delivery_id"] for r in late.collect()) == [0, 1]
