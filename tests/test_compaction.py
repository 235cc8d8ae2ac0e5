"""Compacting partitioned tables: rows stay, stops do no harm, and a second run has nothing to do."""

import pytest

from sluice.sources import compaction


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def scattered(spark, tmp_path):
    """A table with a null partition, a quoted value and repeated rows, in many files."""
    name = "scattered_" + str(abs(hash(str(tmp_path))))
    df = spark.range(4000).selectExpr("id div 2 AS id", "CASE id % 4 WHEN 0 THEN null WHEN 1 THEN 'it''s' WHEN 2 THEN '01' ELSE 'a/b=c' END AS p", "repeat(uuid(), 3) AS filler")
    df = spark.createDataFrame(df.collect(), df.schema)
    df.repartition(6).write.partitionBy("p").option("path", str(tmp_path / "t")).saveAsTable(name)
    spark.createDataFrame([(-1, "whole", "x")], "id long, filler string, p string").selectExpr("id", "p filler", "filler p").write.insertInto(name)
    yield name, df
    spark.sql(f"DROP TABLE {name}")


def test_small_files_become_one(spark, scattered, tmp_path):
    name, _ = scattered
    before = rows_of(spark.table(name))
    done = compaction.compact_table(spark, name, str(tmp_path), batch=3)
    assert {r["p"] for r in done} == {None, "it's", "01", "a/b=c"} and all(r["files"] > 1 for r in done)
    assert rows_of(spark.table(name)) == before and len(before) == 4001
    assert {r["files"] for r in compaction.partition_sizes(spark, name).collect()} == {1}
    assert compaction.compact_table(spark, name, str(tmp_path)) == []
    spark.table(name).limit(10).write.insertInto(name)  # later appends find the new place
    assert spark.table(name).count() == 4011


def test_large_partitions_keep_several_files(spark, scattered, tmp_path):
    name, _ = scattered
    before = rows_of(spark.table(name))
    compaction.compact_table(spark, name, str(tmp_path), file_bytes=20_000)
    sizes = compaction.partition_sizes(spark, name)
    assert rows_of(spark.table(name)) == before
    assert sizes.filter(~compaction.is_compact(20_000)).count() == 0 and sizes.filter("files > 1").count() > 0


def test_a_stop_loses_nothing(spark, scattered, tmp_path, monkeypatch):
    name, _ = scattered
    before, switch, calls = rows_of(spark.table(name)), compaction.switch_partition, []

    def stops(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        switch(*args)

    monkeypatch.setattr(compaction, "switch_partition", stops)
    with pytest.raises(RuntimeError):
        compaction.compact_table(spark, name, str(tmp_path))
    spark.catalog.refreshTable(name)
    assert rows_of(spark.table(name)) == before
    assert len(compaction.compact_table(spark, name, str(tmp_path))) == 2
    assert rows_of(spark.table(name)) == before
