"""Joins, surrogate keys and linked writes on small hand-built rows."""

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sluice.operators.keys import with_dense_key, with_unique_key
from sluice.session import new_run_dir
from sluice.sources.credentials import BucketCredentials, credential_options, options_for_all
from sluice.sources.readers import read_csv
from sluice.sources.writers import LakeTable, read_back, write_linked, write_parquet
from tests.compare import plan_text


@pytest.fixture(scope="module")
def f4(spark):
    left = spark.createDataFrame([("1", "a"), ("2", "b"), ("03", "c"), (None, "d")], "common_column string, l string")
    right = spark.createDataFrame([("1", "x"), ("1", "y"), ("3", "z"), (None, "w")], "common_column string, r string")
    return left, right


def test_join_kinds(spark, f4):
    left, right = f4
    inner = left.join(right, "common_column", "inner")
    assert inner.count() == 2 and len(inner.columns) == 3
    assert left.join(right, "common_column", "left").count() == 5


def test_join_sources_kinds(spark, f4):
    from sluice.operators.relational import join_sources, preview, project

    left, right = f4
    using = join_sources(left, right, "common_column")
    assert sorted(map(tuple, using.collect())) == [("1", "a", "x"), ("1", "a", "y")]
    both = join_sources(left, right, "common_column", both_keys=True)
    assert both.columns == ["common_column", "l", "right_common_column", "r"] and both.count() == 2
    assert join_sources(left, right, "common_column", how="left").count() == 5
    stamped = project(left, ["l"], {"flag": F.lit(True)})
    assert stamped.columns == ["l", "flag"]
    assert [r["sample_no"] for r in preview(left, 3).collect()] == [1, 2, 3]
    assert [r["l"] for r in preview(left, 2, ["l"]).collect()] == ["a", "b"]


def test_unique_keys_are_distinct_across_partitions(spark):
    rows = [("a", "1", "01"), ("a", "1", "01"), ("b", None, "02"), ("O'Neil", "3", None)]
    df = spark.createDataFrame(rows, "column1 string, column2 string, partition_column string").repartition(2)
    keyed = with_unique_key(df, "unique_id")
    assert keyed.select("unique_id").distinct().count() == 4


def test_partitioned_write_keeps_partition_text(spark):
    rows = [("a", "01"), ("b", "1"), ("c", "XX"), ("d", None)]
    df = spark.createDataFrame(rows, "v string, partition_column string")
    out = new_run_dir(spark, "test-partitions")
    write_parquet(df, out + "/t", partition_by=["partition_column"])
    back = read_back(spark, out + "/t", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    # Replacing the whole table drops partitions absent from the new data.
    write_parquet(df.filter(F.col("v") == "a"), out + "/t", partition_by=["partition_column"])
    assert read_back(spark, out + "/t", df.schema).count() == 1


def test_dynamic_overwrite_keeps_untouched_partitions(spark):
    df = spark.createDataFrame([("a", "01"), ("b", "02")], "v string, p string")
    out = new_run_dir(spark, "test-dynamic") + "/t"
    write_parquet(df, out, partition_by=["p"])
    write_parquet(spark.createDataFrame([("c", "02")], "v string, p string"), out, partition_by=["p"], dynamic=True)
    assert sorted(map(tuple, read_back(spark, out, df.schema).collect())) == [("a", "01"), ("c", "02")]


def test_dense_key_matches_row_number(spark):
    rows = [(i % 7, f"f{i % 3}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    keyed = with_dense_key(df, ["a", "b", "c"], "k", num_partitions=4)
    got = [(r["a"], r["b"], r["c"], r["k"]) for r in keyed.orderBy("k").collect()]
    want = [(a, b, c, i + 1) for i, (a, b, c) in enumerate(sorted(rows))]
    assert got == want
    assert with_dense_key(df.limit(0), ["a"], "k").count() == 0


def test_dense_keys_are_never_issued_twice(spark):
    import datetime as dt

    from sluice.plans.key_jobs import issue_dense_keys

    path = new_run_dir(spark, "test-dense-keys")
    schema = "file_name string, line_no int, ingested_at timestamp_ntz"
    first = spark.createDataFrame([("b", 1, dt.datetime(2024, 4, 1)), ("a", 2, dt.datetime(2024, 4, 1))], schema)
    assert sorted((r["file_name"], r["row_key"]) for r in issue_dense_keys(first, path).collect()) == [("a", 1), ("b", 2)]
    assert issue_dense_keys(first.limit(0), path).count() == 0
    later = spark.createDataFrame([("a", 1, dt.datetime(2024, 4, 2))], schema)
    for _ in range(2):  # the second call is a retry
        assert [r["row_key"] for r in issue_dense_keys(later, path, run="second").collect()] == [3]


def test_linked_write_agrees_between_sinks_and_is_idempotent(spark):
    rows = [("a", "1", "01"), ("a", "1", "01"), ("b", None, "02"), ("O'Neil", "3", None), ("ä", " x ", "03")]
    df = spark.createDataFrame(rows, "column1 string, column2 string, partition_column string").repartition(2)
    out = new_run_dir(spark, "test-linked")
    sink = LakeTable(spark, out + "/exceptions")
    lake = write_linked(df, "unique_id", out + "/lake", sink, ["column1", "column2"])
    schema = lake.select("unique_id", "column1", "column2").schema
    linked = lake.join(sink.read(schema).withColumnsRenamed({"column1": "c1", "column2": "c2"}), "unique_id")
    assert linked.count() == 5
    differ = ~F.col("column1").eqNullSafe(F.col("c1")) | ~F.col("column2").eqNullSafe(F.col("c2"))
    assert linked.filter(differ).count() == 0
    # A retried insert of the same rows adds nothing.
    from sluice.sources.writers import insert_new_keys

    insert_new_keys(sink, lake.select("unique_id", "column1", "column2"), "unique_id")
    assert sink.read(schema).count() == 5


def test_linked_writes_continue_across_runs(spark):
    out = new_run_dir(spark, "test-linked-runs")
    sink = LakeTable(spark, out + "/exceptions")
    days = [spark.createDataFrame([(f"{d}{i}", str(i)) for i in range(3)], "column1 string, column2 string") for d in "ab"]
    for run in ("first", "second", "second"):  # the second run is tried twice
        lake = write_linked(days[run == "second"], "unique_id", out + "/lake", sink, ["column1", "column2"], run=run)
    stored = sorted(map(tuple, sink.read(lake.schema).select("column1", "column2").collect()))
    assert stored == [(f"{d}{i}", str(i)) for d in "ab" for i in range(3)]
    assert lake.join(sink.read(lake.schema), ["unique_id", "column1", "column2"]).count() == 3


def test_reordered_csv_header_raises(spark, tmp_path):
    # Made-up CSV files for the test.
    good = tmp_path / "good.csv"
    good.write_text("column1,column2\na,1\n")
    bad = tmp_path / "bad.csv"
    bad.write_text("column2,column1\n1,a\n")
    schema = "column1 string, column2 string"
    assert read_csv(spark, str(good), schema=spark.createDataFrame([], schema).schema).count() == 1
    with pytest.raises(Exception):
        read_csv(spark, str(bad), schema=spark.createDataFrame([], schema).schema).collect()


def test_credentials_stay_with_their_bucket():
    # Made-up keys for the test.
    keys = BucketCredentials("AKIA-TEST", "not-a-real-secret")
    opts = credential_options("s3://landing/x", keys)
    assert opts == {"fs.s3a.bucket.landing.access.key": "AKIA-TEST",
                    "fs.s3a.bucket.landing.secret.key": "not-a-real-secret"}
    assert "not-a-real-secret" not in repr(keys)
    assert credential_options("/local/path", keys) == {}


def test_each_bucket_of_one_read_gets_its_own_keys():
    # Made-up keys for the test.
    keys = {"a": BucketCredentials("KEY-A", "made-up-a"), "b": BucketCredentials("KEY-B", "made-up-b")}
    opts = options_for_all(["s3://a/x.csv", "s3a://b/y.csv", "s3://open/z.csv"], keys)
    assert {k: v for k, v in opts.items() if k.endswith("access.key")} == {
        "fs.s3a.bucket.a.access.key": "KEY-A",
        "fs.s3a.bucket.b.access.key": "KEY-B",
    }


def test_bucket_keys_stay_out_of_plans(spark, tmp_path):
    # Made-up keys for the test; the options are passed exactly as for a bucket read.
    path = str(tmp_path / "t")
    spark.createDataFrame([(1,)], "a int").write.parquet(path)
    opts = {"fs.s3a.bucket.landing.access.key": "AKIA-MADE-UP", "fs.s3a.bucket.landing.secret.key": "made-up-secret"}
    df = spark.read.format("parquet").options(**opts).load(path)
    text = plan_text(spark, df)
    assert "made-up-secret" not in text and "AKIA-MADE-UP" not in text


keys = st.one_of(st.none(), st.sampled_from(["h", "k1", "k2", "k3"]))


@pytest.fixture
def long_history(spark):
    """One account with 10,000 versions among accounts with few, and versions that overlap or hold on no day."""
    day = "date_add(date'1990-01-01', cast({} as int))"
    many = spark.range(10_000).selectExpr("1L AS id", "id AS v", f"{day.format('id')} AS s", f"if(id = 9999, null, {day.format('id + 1 + id % 3')}) AS e")
    few = spark.range(40).selectExpr("2 + id % 10 AS id", "id AS v", f"{day.format('id * 400')} AS s", f"if(id % 7 = 0, null, {day.format('id * 400 + (id % 5) * 100')}) AS e")
    return many.unionByName(few)


def test_a_keyed_insert_reads_only_the_range_of_its_ids(spark, monkeypatch):
    from sluice.sources.writers import insert_new_keys

    sink = LakeTable(spark, new_run_dir(spark, "test-key-range"))
    insert_new_keys(sink, spark.range(0, 100), "id")
    plans, append = [], sink.append
    monkeypatch.setattr(sink, "append", lambda df: (plans.append(plan_text(spark, df)), append(df)))
    insert_new_keys(sink, spark.range(90, 120), "id")
    assert "GreaterThanOrEqual(id,90), LessThanOrEqual(id,119)" in plans[0]
    insert_new_keys(sink, spark.range(0), "id")
    assert sorted(r["id"] for r in sink.read(spark.range(0).schema).collect()) == list(range(120))
