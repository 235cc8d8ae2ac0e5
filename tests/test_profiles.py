"""Approximate profiles stay within their stated error of the exact answer."""

import os

import pytest

from sluice.plans import profile_jobs
from tests.compare import duck_for
from tests.conftest import DATA_DIR


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(DATA_DIR, request.param)


def test_distinct_accounts_within_ten_percent(spark, folder):
    exact = dict(duck_for(folder).execute(
        "SELECT CAST(ingested_at AS DATE), count(DISTINCT common_column) FROM landed_rows GROUP BY 1").fetchall())
    estimates = profile_jobs.approx_distinct_accounts_per_day(spark, folder)
    got = {r["arrival_date"]: r["accounts"] for r in estimates.collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.1 * n


def test_quartiles_meet_rank_bounds(spark, folder):
    con = duck_for(folder)
    values = {}
    sql = """SELECT partition_column, TRY_CAST(trim(column2, ' ') AS INTEGER) FROM landed_rows
             WHERE regexp_full_match(trim(column2, ' '), '[+-]?[0-9]+')
               AND TRY_CAST(trim(column2, ' ') AS INTEGER) IS NOT NULL"""
    for g, v in con.execute(sql).fetchall():
        values.setdefault(g, []).append(v)
    got = {r["partition_column"]: r for r in profile_jobs.approx_column2_quartiles(spark, folder).collect()}
    assert set(got) == set(values)
    for g, vs in values.items():
        n = len(vs)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = got[g][name]
            assert sum(x < v for x in vs) <= (p + 0.01) * n
            assert sum(x <= v for x in vs) >= (p - 0.01) * n


def test_column_profile(spark, folder):
    con = duck_for(folder)
    got = {r["column_name"]: r for r in profile_jobs.column_profile(spark, folder).collect()}
    cols = [c for c, *_ in con.execute("DESCRIBE landed_rows").fetchall()]
    assert list(got) == cols
    for c in cols:
        non_null, distinct = con.execute(f'SELECT count("{c}"), count(DISTINCT "{c}") FROM landed_rows').fetchone()
        assert got[c]["non_null"] == non_null
        assert abs(got[c]["approx_distinct"] - distinct) <= 0.1 * distinct
    longest = con.execute("SELECT max(length(column1)) FROM landed_rows").fetchone()[0]
    assert got["column1"]["max_chars"] == longest
    assert got["line_no"]["max_chars"] is None
