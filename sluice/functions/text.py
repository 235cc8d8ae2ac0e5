"""Parsers for the text that lands in delivered files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and ASCII digits only (checked after trimming spaces).
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# Decimal text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Calendar date text in exactly the form yyyy-MM-dd.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# File names: ASCII letters, digits, '_', '.' and '-' over the whole name.
FILE_NAME_PATTERN = r"\A[A-Za-z0-9_.\-]+\z"
# Account codes: exactly ten ASCII digits.
ACCOUNT_PATTERN = r"\A[0-9]{10}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_trim(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only (tabs and other blanks stay)."""
    return F.trim(_col(c), F.lit(" "))


def _integer_chars_only(c: Column) -> Column:
    """True when the text holds nothing but ASCII spaces, signs and ASCII digits.

    Spark's strict cast accepts exactly an optional sign and ASCII digits
    between blanks, but trims tabs, newlines and other control characters as
    well as spaces.  Refusing every other character first closes that gap;
    together the two checks state ``INT_PATTERN`` after trimming spaces,
    at the cost of one pass over the text instead of a regular expression.
    """
    return F.translate(c, " +-0123456789", "") == F.lit("")


def int32_text(c: Column | str) -> Column:
    """The 32-bit integer a text holds, or NULL when it is not plain integer text.

    Plain integer text, after trimming ASCII spaces, is an optional sign and
    ASCII digits (``INT_PATTERN``).  '007', '+5', '-0' and ' 42' parse;
    '12.5', '1e2', '0x1F', '1_000', '', 'NaN', '\t5', full-width digits and
    values beyond 32 bits give NULL.
    """
    t = _col(c)
    return F.when(_integer_chars_only(t), t.try_cast("int"))


def int64_text(c: Column | str) -> Column:
    """Like :func:`int32_text` for 64-bit integers."""
    t = _col(c)
    return F.when(_integer_chars_only(t), t.try_cast("bigint"))


def decimal_text(c: Column | str) -> Column:
    """The double a decimal text holds, or NULL (NaN, Infinity, hex, '_' fail)."""
    t = ascii_trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def strict_date(c: Column | str) -> Column:
    """A date from text in exactly the form yyyy-MM-dd with a real calendar day."""
    t = _col(c)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def valid_file_name(c: Column | str) -> Column:
    """True when a file name is safe to load; never NULL.

    The name must be non-empty, use only ASCII letters, digits, '_', '.' and
    '-' over the whole string (a trailing newline fails) and not be '.' or '..'.
    """
    t = _col(c)
    return F.coalesce(t.rlike(FILE_NAME_PATTERN) & ~t.isin(".", ".."), F.lit(False))


def file_stem(c: Column | str) -> Column:
    """Text before the first '.', the whole name when there is none."""
    return F.substring_index(_col(c), ".", 1)


def account_id(c: Column | str) -> Column:
    """The numeric account id of a ten-digit account code, else NULL."""
    t = _col(c)
    return F.when(t.rlike(ACCOUNT_PATTERN), t.cast("bigint"))


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def arrival_date(c: Column | str) -> Column:
    """Calendar date of a landing timestamp."""
    return F.to_date(_col(c))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one TIMESTAMP_NTZ to another, whatever the session's time zone."""
    gap = _col(end) - _col(start)
    part = {unit: F.date_part(F.lit(unit), gap) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    minutes = (part["DAY"].cast("bigint") * 24 + part["HOUR"]) * 60 + part["MINUTE"]
    return minutes * 60_000_000 + (part["SECOND"] * 1_000_000).cast("bigint")
