"""Type 2 loads, merges and replays on small hand-built dimensions."""

import datetime as dt
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators.scd import (
    SourceError,
    apply_scd2,
    batch_statuses,
    check_source,
    close_vanished,
    detect_changes,
    expired_versions,
    integrity_problems,
    merge_expire_or_insert,
    new_versions,
    repair_history,
    replayed_dimension,
    splice_batch,
)
from sluice.plans.dimension_jobs import load_scd2_table, replay_batches
from sluice.session import new_run_dir
from sluice.sources.writers import UpdatableTable, replace_table
from tests.compare import plan_text

DIM = "id bigint, column_to_check string, effective_date date, expiry_date date, current_flag boolean"
SRC = "id bigint, column_to_check string"
D = dt.date
AS_OF = D(2024, 4, 1)
CUR = (D(2024, 1, 1), None, True)
OLD = (D(2023, 1, 1), D(2024, 1, 1), False)

F1_TARGET = [
    (1, "A", *CUR), (2, "B", *CUR), (3, "C", *CUR), (4, "D0", *OLD), (4, "D1", *CUR),
    (5, None, *CUR), (6, "F", *CUR), (9, "I", *OLD),
]
F1_SOURCE = [(1, "A"), (2, "B2"), (4, "D1"), (5, "E"), (6, None), (7, "G"), (8, None), (9, "I")]


@pytest.fixture(scope="module")
def f1(spark):
    return spark.createDataFrame(F1_TARGET, DIM), spark.createDataFrame(F1_SOURCE, SRC)


def _summary(df):
    rows = df.collect()
    current = sum(1 for r in rows if r["current_flag"])
    opened = sum(1 for r in rows if r["effective_date"] == AS_OF)
    closed = sum(1 for r in rows if r["expiry_date"] == AS_OF)
    return len(rows), current, opened, closed


def test_type2_load_follows_every_case(spark, f1):
    target, source = f1
    result = apply_scd2(target, source, AS_OF)
    assert _summary(result) == (14, 9, 6, 3)
    changes = {r["id"]: r["change"] for r in detect_changes(target, source).collect()}
    assert changes == {2: "changed", 5: "changed", 6: "changed", 7: "new", 8: "new", 9: "new"}
    assert sorted(r["id"] for r in new_versions(target, source, AS_OF).collect()) == [2, 5, 6, 7, 8, 9]
    assert sorted((r["id"], r["column_to_check"]) for r in expired_versions(target, source, AS_OF).collect()) == [
        (2, "B"), (5, None), (6, "F")]
    # Applying the same batch again changes nothing.
    again = apply_scd2(result, source, AS_OF)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, result.collect()), key=str)


def test_sql_comparison_misses_null_changes(spark, f1):
    target, source = f1
    assert _summary(apply_scd2(target, source, AS_OF, null_safe=False))[0] == 12


def test_merge_load_skips_new_null_keys(spark, f1):
    target, source = f1
    result = apply_scd2(target, source, AS_OF, skip_null_new=True)
    assert result.count() == 13
    assert result.filter(F.col("id") == 8).count() == 0


def test_plain_merge_expires_but_never_reopens(spark, f1):
    target, source = f1
    result = merge_expire_or_insert(target, source, AS_OF)
    rows = result.collect()
    assert len(rows) == 9
    assert {r["id"] for r in rows if r["expiry_date"] == AS_OF} == {2}
    assert {r["id"] for r in rows if r["effective_date"] == AS_OF} == {7}


def test_load_refuses_to_close_a_version_before_it_starts(spark, f1):
    from sluice.operators.scd import check_as_of

    target, source = f1
    check_as_of(target, source, AS_OF)
    with pytest.raises(SourceError):
        check_as_of(target, source, D(2023, 12, 31))


def test_bad_batches_raise(spark):
    with pytest.raises(SourceError):
        check_source(spark.createDataFrame([(1, "a"), (1, "b")], SRC), ["id"])
    with pytest.raises(SourceError):
        check_source(spark.createDataFrame([(None, "a")], SRC), ["id"])


def test_catalog_load_replaces_only_when_complete(spark, f1):
    target, source = f1
    out = new_run_dir(spark, "test-catalog-scd")
    target.write.parquet(out + "/v0")
    name = "dim_test_" + out.rsplit("/", 1)[-1][:8]
    spark.catalog.createTable(name, path=out + "/v0", source="parquet")
    # A batch that fails its checks leaves the table as it was.
    with pytest.raises(SourceError):
        load_scd2_table(spark, name, spark.createDataFrame([(1, "a"), (1, "b")], SRC), AS_OF, out)
    assert spark.table(name).count() == 8
    # A write that fails midway leaves the table as it was.
    failing = spark.table(name).withColumn("effective_date", F.raise_error(F.lit("disk full")).cast("date"))
    with pytest.raises(Exception):
        replace_table(spark, name, failing, out)
    assert spark.table(name).count() == 8
    assert _summary(load_scd2_table(spark, name, source, AS_OF, out)) == (14, 9, 6, 3)


def test_updatable_table_keeps_last_good_snapshot(spark, f1):
    target, _ = f1
    table = UpdatableTable(spark, new_run_dir(spark, "test-snapshots") + "/dim", target.schema)
    assert table.latest_version() is None
    assert table.commit(target) == 1
    with pytest.raises(Exception):
        table.commit(target.withColumn("id", F.raise_error(F.lit("boom")).cast("bigint")))
    assert table.latest_version() == 1 and table.read().count() == 8


def test_half_written_snapshots_are_ignored_and_empty_ones_count(spark, f1):
    target, _ = f1
    path = new_run_dir(spark, "test-half-written") + "/dim"
    table = UpdatableTable(spark, path, target.schema)
    table.commit(target)
    target.limit(1).write.parquet(path + "/data/stopped")  # files of a write that never committed
    assert table.read().count() == 8
    assert table.commit(target.limit(0)) == 2
    assert table.read().count() == 0 and table.read(1).count() == 8


def test_integrity_report_finds_each_problem(spark):
    rows = [
        (1, "a", D(2024, 1, 1), None, True), (1, "b", D(2024, 2, 1), None, True),       # two current, overlap
        (2, "a", D(2024, 1, 1), D(2024, 1, 1), False),                                  # empty interval
        (3, "a", D(2024, 1, 1), D(2024, 2, 1), True),                                   # flag mismatch
        (4, "a", D(2024, 1, 1), D(2024, 2, 1), False), (4, "b", D(2024, 2, 1), None, True),  # clean
        (5, "a", D(2024, 1, 1), D(2024, 3, 1), False), (5, "b", D(2024, 2, 1), D(2024, 2, 15), False),
        (5, "c", D(2024, 3, 1), None, True),                                            # overlap of two
    ]
    got = {(r["id"], r["problem"]): r["row_count"] for r in integrity_problems(spark.createDataFrame(rows, DIM)).collect()}
    assert got == {
        (1, "several_current"): 2, (1, "overlap"): 2, (2, "bad_interval"): 1, (3, "flag_mismatch"): 1,
        (5, "overlap"): 2,
    }


def _brute_replay(start, feed):
    """Apply batches one by one with plain Python: the statement of a replay."""
    rows = [list(r) for r in start]
    for day in sorted({b for _, _, b, _ in feed}):
        latest = {}
        for i, v, b, t in sorted(feed, key=lambda x: (x[3], str(x[1]))):
            if b == day:
                latest[i] = v
        for i, v in latest.items():
            cur = [r for r in rows if r[0] == i and r[4]]
            if cur and all(r[1] == v for r in cur):
                continue
            for r in cur:
                r[3], r[4] = day, False
            rows.append([i, v, day, None, True])
    return sorted(map(tuple, rows), key=str)


values = st.sampled_from(["a", "b", None])


@settings(max_examples=12, deadline=None)
@given(
    start=st.lists(st.tuples(st.integers(1, 4), values), max_size=4, unique_by=lambda x: x[0]),
    feed=st.lists(st.tuples(st.integers(1, 5), values, st.integers(1, 3), st.integers(0, 2)), max_size=12),
)
def test_replay_matches_batch_by_batch_application(spark, start, feed):
    start_rows = [(i, v, D(2024, 1, 1), None, True) for i, v in start]
    feed_rows = [(i, v, D(2024, 4, b), dt.datetime(2024, 4, b, h)) for i, v, b, h in feed]
    # Drop feed rows that tie on (id, batch, time) with another value: such rows must be copies.
    seen, clean = {}, []
    for r in feed_rows:
        key = (r[0], r[2], r[3])
        if key in seen and seen[key] != r[1]:
            continue
        seen[key] = r[1]
        clean.append(r)
    want = _brute_replay(start_rows, clean)
    target = spark.createDataFrame(start_rows, DIM)
    feed_df = spark.createDataFrame(clean, "id bigint, column_to_check string, batch_date date, extracted_at timestamp_ntz")
    one_pass = replayed_dimension(target, batch_statuses(target, feed_df, "batch_date", ["extracted_at"]), "batch_date")
    assert sorted(map(tuple, one_pass.collect()), key=str) == want
    current = one_pass.filter("current_flag").groupBy("id").count().filter("count > 1").count()
    assert current == 0


@pytest.mark.parametrize("order", [(3, 2, 1), (2, 3, 1), (1, 3, 2), (3, 1, 2)])
def test_batches_in_any_order_give_the_same_history(spark, order):
    draw = random.Random(sum(d * 10**i for i, d in enumerate(order)))
    start = [(i, draw.choice("ab"), D(2024, 1, 1), None, True) for i in range(30)] + [(40, "a", D(2023, 1, 1), D(2024, 1, 1), False)]
    feed = [(i, draw.choice(["a", "b", None]), D(2024, 4, day), dt.datetime(2024, 4, day, h)) for i in range(50) for day in (1, 2, 3) for h in (1, 2) if draw.random() < 0.4]
    rows = start
    for n in range(3):
        applied = [r for r in feed if r[2].day in order[: n + 1]]
        seen = spark.createDataFrame(applied, "id bigint, column_to_check string, batch_date date, extracted_at timestamp_ntz")
        rows = splice_batch(spark.createDataFrame(rows, DIM), seen, D(2024, 4, order[n]), "batch_date", ["extracted_at"]).collect()
    assert sorted(map(tuple, rows), key=str) == _brute_replay(start, feed)


def test_versions_of_unknown_origin_stop_a_late_batch(spark):
    rows = spark.createDataFrame([(1, "a", D(2024, 4, 2), None, True)], DIM)
    feed = spark.createDataFrame([(1, "b", D(2024, 4, 1))], "id bigint, column_to_check string, batch_date date")
    with pytest.raises(Exception, match="no known batch"):
        splice_batch(rows, feed, D(2024, 4, 1), "batch_date", ["batch_date"]).collect()


def test_replay_loop_resumes_and_matches_one_pass(spark):
    start = spark.createDataFrame([(1, "a", D(2024, 1, 1), None, True), (2, "b", D(2024, 1, 1), None, True)], DIM)
    feed = spark.createDataFrame(
        [(1, "x", D(2024, 4, 1), dt.datetime(2024, 4, 1, 1)), (3, None, D(2024, 4, 1), dt.datetime(2024, 4, 1, 1)),
         (1, "x", D(2024, 4, 2), dt.datetime(2024, 4, 2, 1)), (2, "c", D(2024, 4, 2), dt.datetime(2024, 4, 2, 1)),
         (2, "d", D(2024, 4, 2), dt.datetime(2024, 4, 2, 5)), (3, "z", D(2024, 4, 3), dt.datetime(2024, 4, 3, 1))],
        "id bigint, column_to_check string, batch_date date, extracted_at timestamp_ntz",
    )
    folder = new_run_dir(spark, "test-replay")
    # A first run that stops after the first batch...
    replay_batches(spark, start, feed.filter(F.col("batch_date") == D(2024, 4, 1)), folder)
    # ...and a restart over the whole feed continue from the ledger.
    looped = replay_batches(spark, start, feed, folder)
    one_pass = replayed_dimension(start, batch_statuses(start, feed, "batch_date", ["extracted_at"]), "batch_date")
    assert sorted(map(tuple, looped.collect()), key=str) == sorted(map(tuple, one_pass.collect()), key=str)
    assert UpdatableTable(spark, folder + "/dimension", start.schema).latest_version() == 4


def _py_merge(target, source, as_of):
    """The expire-or-insert MERGE in plain Python, statement by statement."""
    src = dict(source)
    out = []
    for i, v, eff, exp, cur in target:
        s = src.get(i, "<absent>")
        if i in src and cur and v is not None and s is not None and v != s:
            out.append((i, v, eff, as_of, False))
        else:
            out.append((i, v, eff, exp, cur))
    known = {r[0] for r in target}
    out += [(i, v, as_of, None, True) for i, v in source if i not in known and v is not None]
    return sorted(out, key=str)


@settings(max_examples=15, deadline=None)
@given(
    target=st.lists(st.tuples(st.integers(1, 5), values, st.booleans()), max_size=8),
    source=st.lists(st.tuples(st.integers(1, 7), values), max_size=6, unique_by=lambda x: x[0]),
)
def test_merge_matches_plain_python(spark, target, source):
    rows = [(i, v, D(2024, 1, 1), None if cur else D(2024, 2, 1), cur) for i, v, cur in target]
    got = merge_expire_or_insert(spark.createDataFrame(rows, DIM), spark.createDataFrame(source, SRC), AS_OF)
    assert sorted(map(tuple, got.collect()), key=str) == _py_merge(rows, source, AS_OF)


def _py_overlaps(rows):
    far = D(9999, 12, 31)
    hits = {}
    for a in range(len(rows)):
        for b in range(len(rows)):
            ra, rb = rows[a], rows[b]
            if a == b or ra[0] != rb[0]:
                continue
            ea, eb = ra[3] or far, rb[3] or far
            if ra[2] < ea and rb[2] < eb and ra[2] < eb and rb[2] < ea:
                hits.setdefault(ra[0], set()).add(a)
    return {i: len(s) for i, s in hits.items()}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 20), st.one_of(st.none(), st.integers(0, 25))),
                max_size=10, unique=True))
def test_overlap_detection_matches_pairwise_check(spark, spans):
    rows = [(i, "v", D(2024, 1, 1) + dt.timedelta(days=s), None if e is None else D(2024, 1, 1) + dt.timedelta(days=e),
             e is None) for i, s, e in spans]
    got = {r["id"]: r["row_count"] for r in integrity_problems(spark.createDataFrame(rows, DIM)).collect()
           if r["problem"] == "overlap"}
    assert got == _py_overlaps(rows)


def test_latest_snapshot_is_read_by_path(spark, f1):
    from sluice.sources.readers import read_snapshot

    target, source = f1
    path = new_run_dir(spark, "test-read-snapshot") + "/dim"
    table = UpdatableTable(spark, path, target.schema)
    table.commit(target)
    table.commit(apply_scd2(table.read(), source, AS_OF))
    latest = read_snapshot(spark, path)
    assert latest.columns == target.columns
    assert _summary(latest) == (14, 9, 6, 3)


def test_repaired_history_is_sound_and_stays(spark):
    day = dt.date
    rows = [
        (1, "a", day(2024, 1, 1), None, True), (1, "a", day(2024, 1, 1), day(2024, 4, 1), False),
        (1, "b", day(2024, 4, 1), None, True), (1, "x", day(2024, 4, 1), day(2024, 4, 1), False),
        (2, None, day(2024, 1, 1), None, True), (2, "c", day(2024, 1, 1), None, True), (3, "d", day(2024, 2, 1), day(2024, 3, 1), True),
    ]
    schema = "id long, column_to_check string, effective_date date, expiry_date date, current_flag boolean"
    once = repair_history(spark.createDataFrame(rows, schema))
    want = [
        (1, "a", day(2024, 1, 1), day(2024, 4, 1), False), (1, "b", day(2024, 4, 1), None, True),
        (2, "c", day(2024, 1, 1), None, True), (3, "d", day(2024, 2, 1), day(2024, 3, 1), False),
    ]
    assert sorted(map(tuple, once.collect()), key=str) == want
    assert sorted(map(tuple, repair_history(once).collect()), key=str) == want


def test_vanished_keys_are_closed_once(spark):
    day = dt.date
    rows = [(1, "a", day(2024, 1, 1), None, True), (2, "b", day(2024, 1, 1), None, True), (2, "a", day(2023, 1, 1), day(2024, 1, 1), False)]
    schema = "id long, column_to_check string, effective_date date, expiry_date date, current_flag boolean"
    listed = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    once = close_vanished(spark.createDataFrame(rows, schema), listed, day(2024, 4, 1))
    want = [rows[0], rows[2], (2, "b", day(2024, 1, 1), day(2024, 4, 1), False)]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, close_vanished(once, listed, day(2024, 5, 1)).collect()), key=str) == sorted(want, key=str)


def test_closed_history_stays_outside_the_load_join(spark, odd):
    target = spark.read.parquet(f"{odd}/dim_versions.parquet")
    source = spark.createDataFrame([(1, "a")], "id long, column_to_check string")
    plan = plan_text(spark, apply_scd2(target, source, dt.date(2024, 4, 1)))
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*dim_versions[^\n]*\nPushedFilters: \[([^\n]*)\]", plan)
    assert len(scans) == 2 and all("current_flag" in s for s in scans)
