"""Updates of tables in buckets rewrite only what they touch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators.scd import apply_scd2
from sluice.session import new_run_dir
from sluice.sources.keyed import KeyedTable

DIM = "id bigint, column_to_check string, effective_date date, expiry_date date, current_flag boolean"
DAY = dt.date(2024, 4, 1)


@pytest.fixture
def accounts(spark):
    rows = [(i, f"v{i % 3}", dt.date(2024, 1, 1), None, True) for i in range(200)] + [(None, "none", None, None, None)] * 2
    return spark.createDataFrame(rows, DIM)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_load_writes_only_its_buckets(spark, accounts):
    table = KeyedTable.start(accounts, new_run_dir(spark, "test-keyed"), ["id"], buckets=16)
    source = spark.createDataFrame([(5, "new")], "id bigint, column_to_check string")
    want = rows_of(apply_scd2(accounts, source, DAY))
    assert table.update(source, lambda touched: apply_scd2(touched, source, DAY)) == 2
    assert rows_of(table.read()) == want and rows_of(table.read(1)) == rows_of(accounts)
    last = table.log.entries()[-1]
    assert len(last["buckets"]) == 1
    assert spark.read.parquet(f"{table.path}/{last['folder']}").count() < 40
    again = KeyedTable.start(accounts.limit(0), table.path, ["id"])  # an existing table is not begun again
    assert rows_of(again.read()) == want


def test_a_failed_load_leaves_the_table(spark, accounts):
    table = KeyedTable.start(accounts, new_run_dir(spark, "test-keyed"), ["id"], buckets=4)
    with pytest.raises(Exception):
        table.update(accounts, lambda touched: touched.withColumn("column_to_check", F.raise_error(F.lit("stopped"))))
    assert rows_of(table.read()) == rows_of(accounts) and table.latest_version() == 1


def test_emptied_and_empty_tables(spark, accounts):
    table = KeyedTable.start(accounts, new_run_dir(spark, "test-keyed"), ["id"], buckets=4)
    assert table.update(accounts.limit(0), lambda touched: touched) == 1
    table.update(accounts, lambda touched: touched.limit(0))
    assert table.read().count() == 0
    empty = KeyedTable.start(accounts.limit(0), new_run_dir(spark, "test-keyed"), ["id"])
    assert empty.read().count() == 0
    empty.update(accounts, lambda touched: touched.unionByName(accounts))
    assert rows_of(empty.read()) == rows_of(accounts)
