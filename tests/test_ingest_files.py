"""CSV files of several buckets, delivery sizes and re-deliveries, on small made-up files and rows."""

import csv
import datetime as dt

from sluice.operators.ingest import redelivery_changes, size_verdicts
from sluice.sources.buckets import load_buckets
from tests.compare import plan_text


def test_buckets_load_exact_texts_and_refuse_wrong_headers(spark, tmp_path):
    # Made-up texts that a careless reader would change.
    texts = [' a ', 'say "hi"', "back\\slash\\", "x,y", "two\nlines", "cr\rlf\r\nend", "Zoë 東京", '"', "\\\"", ""]
    for bucket in ("one", "two"):
        (tmp_path / bucket).mkdir()
        with open(tmp_path / bucket / "good.csv", "w", newline="", encoding="utf-8") as f:
            f.write("a,b\n")
            csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows([(t, bucket) for t in texts])
    bad = {"mark": "﻿a,b\n1,2\n", "order": "b,a\n1,2", "none": "1,2\n3,4\n", "case": "A,b\n", "mark-only": "﻿a,b"}
    for name, text in bad.items():
        (tmp_path / "two" / f"{name}.csv").write_text(text, encoding="utf-8")
    loaded, refused = load_buckets(spark, {b: str(tmp_path / b) for b in ("one", "two")}, ["a", "b"])
    want = [(b, t or None, b) for b in ("one", "two") for t in texts]
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(want, key=str)
    assert {(r.bucket, r.file.rsplit("/", 1)[-1]) for r in refused.collect()} == {("two", f"{n}.csv") for n in bad}


def test_bucket_lines_are_read_once_and_not_shuffled(spark, tmp_path):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the list of files were large
    try:
        loaded, refused = load_buckets(spark, {"one": str(tmp_path)}, ["a", "b"])
        plan = plan_text(spark, loaded)
        assert [tuple(r) for r in loaded.collect()] == [("one", "1", "2")] and refused.count() == 0
    finally:
        spark.conf.set(limit, before)
    assert "Scan csv" in plan and "Scan text" not in plan and "SortMergeJoin" not in plan


def test_sizes_are_compared_with_earlier_deliveries_only(spark):
    at = dt.datetime(2024, 4, 1)
    sizes = [(100, 10), (100, 10), (120, 10), (40, 10), (500, 10), (90, 0), (90, None), (100, 10)]
    rows = [(i, "f", at + dt.timedelta(days=max(i, 1)), s, n) for i, (s, n) in enumerate(sizes)]
    schema = "delivery_id long, file_name string, arrived_at timestamp_ntz, size_bytes long, landed_lines long"
    got = {r.delivery_id: (r.usual_bytes_per_line, r.status) for r in size_verdicts(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        0: (None, "no_history"), 1: (None, "no_history"), 2: (10.0, "ok"), 3: (10.0, "truncated"),
        4: (10.0, "padded"), 5: (10.0, "no_lines"), 6: (10.0, "no_lines"), 7: (10.0, "ok"),
    }


def test_redelivered_lines(spark):
    one, two, three = (dt.datetime(2024, 4, d) for d in (1, 2, 3))
    rows = [("f", 1, "a", None, one), ("f", 2, "b", "x", one), ("f", 2, "b", "x", one), ("f", 3, "c", "x", one),
            ("f", 1, "a", None, two), ("f", 2, "B", None, two), ("f", 4, "d", "x", two), ("f", 1, None, None, three), ("g", 1, "a", "x", one)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, v string, w string, ingested_at timestamp_ntz")
    got = {(r.ingested_at.day, r.line_no): (r.change, r.changed_columns) for r in redelivery_changes(df).collect()}
    assert got == {
        (2, 2): ("changed", ["v", "w"]), (2, 3): ("removed", None), (2, 4): ("added", None),
        (3, 1): ("changed", ["v"]), (3, 2): ("removed", None), (3, 4): ("removed", None),
    }
