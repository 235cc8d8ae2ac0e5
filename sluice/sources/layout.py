"""Tables laid out so that lookups by either of two columns read few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.sources.credentials import normalize_uri


def _slabs(df: DataFrame, date: str, n: int) -> Column:
    """Number of the date range, one of about ``n`` with equal row counts, that a row lies in.

    A date so frequent that it fills a range gets one of its own, so that lookups of its rarer
    neighbours don't read its files.
    """
    day = F.datediff(F.col(date), F.lit("1970-01-01"))
    shares = [i / n for i in range(1, n)]
    ends = df.agg(F.percentile_approx(day, shares, 10_000)).first()[0] or []
    starts = {e + 1 for e in ends} | {e for e in ends if ends.count(e) > 1}
    return sum((F.coalesce((day >= s).cast("int"), F.lit(0)) for s in sorted(starts)), F.lit(0))


def write_for_lookups(df: DataFrame, path: str, key: str, date: str, files: int = 64) -> None:
    """Write ``df`` as ``files`` files of similar size for lookups by ``key`` or by ``date``.

    The rows follow a line that winds through the plane of both columns: up the keys in one range
    of dates, down them in the next.  A file holds a stretch of it and so covers a narrow range of
    both columns, also where it turns.  A lookup of one value reads about the square root of
    ``files``.  Rows of a frequent key are spread by date and a hash, so no file grows with it.
    """
    slab = _slabs(df, date, max(1, round(files**0.5)))
    up = slab % 2 == 0
    line = [slab, F.when(up, F.col(key)), F.when(~up, F.col(key)).desc(), F.col(date), F.xxhash64(*df.columns)]
    df.repartitionByRange(files, *line).sortWithinPartitions(key, date).write.mode("overwrite").parquet(normalize_uri(path))


def file_number() -> Column:
    """Number, from 1, of the file that a row was read from: the task that wrote it."""
    return (F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int") + 1).alias("file_no")
