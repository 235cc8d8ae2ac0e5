"""Streaming jobs reach the same result as the batch jobs, across restarts."""

import datetime as dt

from pyspark.sql import functions as F

from sluice.operators.scd import apply_scd2, latest_per_key
from sluice.plans.pipeline import plan_pipeline
from sluice.plans.spec import parse_spec
from sluice.session import new_run_dir
from sluice.streaming import DailyCountsStream, FileLedgerStream, Scd2BatchStream, SpecStream, ViolationCountsStream

SCHEMA = "file_name string, line_no int, column1 string, column2 string, date_column date, ingested_at timestamp_ntz"


def _rows():
    t = dt.datetime
    d = dt.date
    return [
        ("f1", 1, "value", "60", d(2024, 4, 1), t(2024, 4, 1, 10)),
        ("f1", 1, "value", "60", d(2024, 4, 1), t(2024, 4, 1, 10)),   # loader repeat
        ("f1", 2, "value", "12.5", d(2024, 4, 1), t(2024, 4, 1, 10)),
        ("f1", 3, None, "70", d(2024, 3, 1), t(2024, 4, 1, 10)),        # late and rejected
        ("f2", 1, "value", " 99 ", None, t(2024, 4, 2, 9)),
        ("f2", 2, "b", "-5", d(2024, 4, 2), t(2024, 4, 2, 9)),
        ("f3", 1, "value", "51", d(2024, 4, 1), t(2024, 4, 3, 23)),     # lands on the allowance's last day
        ("f3", 2, "value", "80", d(2024, 4, 1), t(2024, 4, 4, 0)),      # one second too late for its date
        ("f3", 3, "value", "100", d(2099, 1, 1), t(2024, 4, 4, 0)),
    ]


def _land(spark, rows, landing, waves):
    df = spark.createDataFrame(rows, SCHEMA)
    days = sorted({r[5].date() for r in rows})
    for group in waves(days):
        df.filter(F.to_date("ingested_at").isin(group)).write.mode("append").parquet(landing)
        yield


def _spec(out):
    return parse_spec({
        "pipeline_name": "s",
        "source_table": {"name": "landing", "location": out + "/landing", "format": "parquet"},
        "target_table": {"name": "t", "location": out + "/t", "format": "parquet", "partition_by": ["date_column"]},
        "business_rules": {"column1": {"required": True}, "column2": {"required": True, "data_type": "integer",
                                                                     "min_value": 0, "max_value": 100}},
        "filters": ["column1 = 'value'", "column2 > 50"],
    })


def _two_waves(days):
    return [days[:2], days[2:]]


def test_spec_stream_matches_batch_run_and_restarts_cleanly(spark):
    out = new_run_dir(spark, "test-stream-spec")
    spec = _spec(out)
    schema = spark.createDataFrame([], SCHEMA).schema
    job = SpecStream(spark, spec, out + "/landing", schema, out + "/stream")
    for _ in _land(spark, _rows(), out + "/landing", _two_waves):
        job.run_available()
    job.run_available()  # a run with nothing new writes nothing
    batch = plan_pipeline(spec, spark.createDataFrame(_rows(), SCHEMA)).kept
    assert sorted(map(tuple, job.result().collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    assert spark.read.parquet(job.quarantine).count() == 3


def test_ledger_violation_and_daily_count_streams(spark):
    out = new_run_dir(spark, "test-stream-counts")
    schema = spark.createDataFrame([], SCHEMA).schema
    spec = _spec(out)
    ledger = FileLedgerStream(spark, out + "/landing", schema, out + "/ledger")
    counts = ViolationCountsStream(spark, spec.rules, out + "/landing", schema, out + "/violations")
    daily = DailyCountsStream(spark, out + "/landing", schema, out + "/daily")
    for _ in _land(spark, _rows(), out + "/landing", _two_waves):
        for job in (ledger, counts, daily):
            job.run_available()
    assert {(r["file_name"], r["rows_landed"]) for r in ledger.result().collect()} == {("f1", 4), ("f2", 2), ("f3", 3)}
    got = {(str(r["arrival_date"]), r["rule_id"]): r["violations"] for r in counts.result().collect()}
    assert got[("2024-04-01", "column1:required")] == 1
    assert got[("2024-04-01", "column2:data_type")] == 1
    assert got[("2024-04-02", "column2:range")] == 1
    assert got[("2024-04-04", "column2:range")] == 0
    assert len(got) == 4 * 4
    days = {str(r["date_column"]): r["row_count"] for r in daily.result().collect()}
    assert days == {"2024-04-01": 4, "2024-04-02": 1, "2099-01-01": 1}
    final = {str(r["date_column"]) for r in spark.read.parquet(daily.final_days).collect()}
    # The arrival clock reached 2024-04-04 00:00, the deadline of 2024-04-01 only.
    assert final == {"2024-04-01"}


def test_dimension_stream_applies_batches_in_order(spark):
    out = new_run_dir(spark, "test-stream-scd")
    dim = "id bigint, column_to_check string, effective_date date, expiry_date date, current_flag boolean"
    feed_schema = "id bigint, column_to_check string, batch_date date, extracted_at timestamp_ntz"
    start = spark.createDataFrame([(1, "a", dt.date(2024, 1, 1), None, True)], dim)
    feed = [
        (1, "b", dt.date(2024, 4, 1), dt.datetime(2024, 4, 1, 1)),
        (2, None, dt.date(2024, 4, 1), dt.datetime(2024, 4, 1, 1)),
        (1, "b", dt.date(2024, 4, 2), dt.datetime(2024, 4, 2, 1)),
        (1, "c", dt.date(2024, 4, 2), dt.datetime(2024, 4, 2, 2)),
    ]
    feed_df = spark.createDataFrame(feed, feed_schema)
    days = (dt.date(2024, 4, 1), dt.date(2024, 4, 2))
    for day in days:
        for row in feed_df.filter(F.col("batch_date") == day).collect():
            # Every row is a file and a micro-batch of its own, read by a restarted job.
            spark.createDataFrame([row], feed_schema).coalesce(1).write.mode("append").parquet(out + "/landing")
            job = Scd2BatchStream(spark, start, out + "/landing", feed_df.schema, out + "/stream", 1)
            job.run_available()
    assert job.result().filter("expiry_date = '2024-04-02'").count() == 0  # the second day may go on
    job.complete()
    want = start
    for day in (dt.date(2024, 4, 1), dt.date(2024, 4, 2)):
        src = latest_per_key(feed_df.filter(F.col("batch_date") == day), ["id"], ["extracted_at"], ["column_to_check"])
        want = apply_scd2(want, src, day)
    assert sorted(map(tuple, job.result().collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert job.late_rows().count() == 0
    late = spark.createDataFrame([(9, "z", dt.date(2024, 4, 1), dt.datetime(2024, 4, 3, 1))], feed_schema)
    late.write.mode("append").parquet(out + "/landing")
    job.run_available()
    assert [r["id"] for r in job.late_rows().collect()] == [9]


def test_a_ledger_batch_writes_only_the_names_it_touched(spark, monkeypatch):
    out = new_run_dir(spark, "test-ledger-entries")
    monkeypatch.setattr(FileLedgerStream, "merge_every", 3)
    job = FileLedgerStream(spark, out + "/landing", spark.createDataFrame([], SCHEMA).schema, out)
    rows = spark.createDataFrame(_rows(), SCHEMA)
    written = []
    for name in ("f1", "f2", "f3", "f1"):
        rows.filter(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(out + "/landing")
        job.run_available()
        written.append([job.log.read([e]).count() for e in job.log.entries()])
    assert written[-1] == [1, 1, 1, 3, 1]  # the third batch also wrote the whole ledger
    assert {(r["file_name"], r["rows_landed"]) for r in job.result().collect()} == {("f1", 8), ("f2", 2), ("f3", 3)}
