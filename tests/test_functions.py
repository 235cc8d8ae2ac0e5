"""Text parsers against plain-Python statements of the same rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.text import (
    account_id,
    decimal_text,
    file_stem,
    int32_text,
    strict_date,
    valid_file_name,
)


def py_int32(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_decimal(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def py_valid_name(s):
    return s is not None and bool(re.fullmatch(r"[A-Za-z0-9_.\-]+", s)) and s not in (".", "..")


def py_strict_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


# Odd inputs seen in landed files, plus edge cases of each rule.
ODD_TEXT = [
    None, "", " ", "+5", "007", "-0", " 42 ", "12.5", "7.0", "1e2", "1E-2", "0x1F", "1_000", "NaN", "Infinity",
    "99999999999", "2147483647", "-2147483648", "2147483648", "−5", "１２", "\t5", "5\t", "5\n",
    " +5", "+ 5", "--5", "+-5", "5.", ".5", "٣", "+", "-", "abc", "5 5", "1.5e3", "-.5",
]

ODD_NAMES = [
    None, "", ".", "..", "file1.csv", "file_100.txt", "condition-a.v2.csv", "Condition.csv", "bad name.csv",
    "../x.csv", "é.csv", "a;b.csv", "name.csv\n", "x/y.csv", "...", "a..b", "UPPER.CSV", "tab\t.csv",
]

ODD_DATES = [None, "", "2024-02-30", "2024-02-29", "2023-02-29", "2024/03/01", "2024-3-01", " 2024-03-01",
             "2024-03-01 ", "20240301", "2024-13-01", "2024-12-31", "0001-01-01", "2024-03-01\n"]


def _eval(spark, values, expr_fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", expr_fn(F.col("s")).alias("r")).orderBy("i").collect()
    return [r["r"] for r in rows]


def test_int32_text_odd_values(spark):
    assert _eval(spark, ODD_TEXT, int32_text) == [py_int32(v) for v in ODD_TEXT]


def test_decimal_text_odd_values(spark):
    assert _eval(spark, ODD_TEXT, decimal_text) == [py_decimal(v) for v in ODD_TEXT]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" +-0123456789.eExa_\t\n٣１", max_size=14)),
                min_size=1, max_size=40))
def test_int32_and_decimal_text_match_python(spark, values):
    assert _eval(spark, values, int32_text) == [py_int32(v) for v in values]
    assert _eval(spark, values, decimal_text) == [py_decimal(v) for v in values]


def test_valid_file_name(spark):
    assert _eval(spark, ODD_NAMES, valid_file_name) == [py_valid_name(v) for v in ODD_NAMES]


def test_strict_date(spark):
    assert _eval(spark, ODD_DATES, strict_date) == [py_strict_date(v) for v in ODD_DATES]


def test_file_stem(spark):
    names = ["a.b.c", "noext", ".", "..", ".hidden", "x."]
    assert _eval(spark, names, file_stem) == ["a", "noext", "", "", "", "x"]


def test_account_id(spark):
    codes = ["1000000017", "01000000017", " 1000000017", "", None, "100000001x", "1000000017 "]
    assert _eval(spark, codes, account_id) == [1000000017, None, None, None, None, None, None]
