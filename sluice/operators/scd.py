"""Type 2 slowly changing dimensions and conditional merges.

A versioned dimension holds, per key, rows with tracked values and a
half-open validity interval ``[effective_date, expiry_date)`` plus a
``current_flag``.  A change batch holds one candidate value per key.

Every operator here is a handful of joins and aggregates keyed on the
dimension key.  The batch is usually far smaller than the dimension, so the
joins against it become broadcast joins once adaptive execution sees its
size, and the large dimension is streamed through them without a shuffle;
when the batch is not small they stay sort-merge joins.  Only current rows
are ever joined; closed history rows are carried over as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.session import new_run_dir

NEW, CHANGED, UNCHANGED = "new", "changed", "unchanged"

# Ledger of the change batches applied one by one, and the snapshot each produced.
BATCH_LEDGER_SCHEMA = T.StructType(
    [T.StructField("batch_date", T.DateType()), T.StructField("snapshot", T.IntegerType())]
)


@dataclass(frozen=True)
class Dimension:
    """Column roles of a versioned dimension."""

    keys: tuple[str, ...] = ("id",)
    tracked: tuple[str, ...] = ("column_to_check",)
    effective: str = "effective_date"
    expiry: str = "expiry_date"
    current: str = "current_flag"

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.tracked, self.effective, self.expiry, self.current]


DEFAULT = Dimension()


class SourceError(ValueError):
    """A change batch that must not be applied."""


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that sorts last by ``order_by``.

    An aggregate (partial per task, then merged), so a key with many rows
    never has to be gathered in one place.  Rows tied on the order are
    resolved by their values, which is deterministic.
    """
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    fields += [F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]
    latest = F.max(F.struct(*fields)).alias("_l")
    return df.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"_l._v{i}").alias(v) for i, v in enumerate(values)]
    )


def check_source(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a batch has a NULL key or more than one row per key (one scan)."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    row = source.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(any_null).alias("nulls"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("distinct"),
    ).first()
    if row["nulls"]:
        raise SourceError(f"{row['nulls']} source rows have a NULL key")
    if row["n"] - row["nulls"] != row["distinct"]:
        raise SourceError("the source has more than one row for some key")


def check_as_of(target: DataFrame, source: DataFrame, as_of, dim: Dimension = DEFAULT) -> None:
    """Raise when a load on ``as_of`` could close a current version that starts after it.

    Such a version would be left with an expiry before its start.  One
    semi join of the late-starting current rows with the batch's keys.
    """
    late = target.filter(F.col(dim.current) & (F.col(dim.effective) > F.lit(as_of).cast("date")))
    if late.join(source.select(*dim.keys), list(dim.keys), "left_semi").limit(1).count():
        raise SourceError(f"a current version of a key in the batch starts after {as_of}")


def _differs(a: Column, b: Column, null_safe: bool) -> Column:
    if null_safe:
        return ~a.eqNullSafe(b)
    return F.coalesce(a != b, F.lit(False))


def change_status(
    target: DataFrame, source: DataFrame, dim: Dimension = DEFAULT, null_safe: bool = True
) -> DataFrame:
    """Label each source row 'new', 'changed' or 'unchanged' against the current versions.

    A key is new when it has no current row; changed when its tracked values
    differ from those of any current row (null-safely by default, so NULL to
    a value is a change); else unchanged.  Returns the source columns plus
    ``change``.
    """
    cur = target.filter(F.col(dim.current)).select(
        *dim.keys, *[F.col(t).alias(f"_cur_{t}") for t in dim.tracked]
    )
    differs = F.lit(False)
    for t in dim.tracked:
        differs = differs | _differs(F.col(t), F.col(f"_cur_{t}"), null_safe)
    per_key = (
        source.select(*dim.keys, *dim.tracked)
        .join(cur, list(dim.keys), "inner")
        .groupBy(*dim.keys)
        .agg(F.max(differs).alias("_differs"))
    )
    return (
        source.join(per_key, list(dim.keys), "left")
        .withColumn(
            "change",
            F.when(F.col("_differs").isNull(), F.lit(NEW))
            .when(F.col("_differs"), F.lit(CHANGED))
            .otherwise(F.lit(UNCHANGED)),
        )
        .drop("_differs")
    )


def detect_changes(
    target: DataFrame, source: DataFrame, dim: Dimension = DEFAULT, null_safe: bool = True
) -> DataFrame:
    """Source rows whose key is new or whose tracked value changed, with ``change``."""
    return change_status(target, source, dim, null_safe).filter(F.col("change") != UNCHANGED).select(
        *dim.keys, *dim.tracked, "change"
    )


def _opened(status: DataFrame, as_of, dim: Dimension, skip_null_new: bool) -> DataFrame:
    opens = F.col("change").isin(NEW, CHANGED)
    if skip_null_new:
        all_set = F.lit(True)
        for t in dim.tracked:
            all_set = all_set & F.col(t).isNotNull()
        opens = (F.col("change") == CHANGED) | ((F.col("change") == NEW) & all_set)
    return status.filter(opens).select(
        *dim.keys,
        *dim.tracked,
        F.lit(as_of).cast("date").alias(dim.effective),
        F.lit(None).cast("date").alias(dim.expiry),
        F.lit(True).alias(dim.current),
    )


def new_versions(
    target: DataFrame, source: DataFrame, as_of, dim: Dimension = DEFAULT, null_safe: bool = True
) -> DataFrame:
    """The current versions a type 2 load adds: one per new or changed key."""
    return _opened(change_status(target, source, dim, null_safe), as_of, dim, skip_null_new=False)


def _changed_keys(status: DataFrame, dim: Dimension) -> DataFrame:
    return status.filter(F.col("change") == CHANGED).select(*dim.keys).withColumn("_chg", F.lit(True))


def expired_versions(
    target: DataFrame, source: DataFrame, as_of, dim: Dimension = DEFAULT, null_safe: bool = True
) -> DataFrame:
    """Closed copies of the current versions that changed keys supersede."""
    changed = _changed_keys(change_status(target, source, dim, null_safe), dim)
    return (
        target.filter(F.col(dim.current))
        .join(changed.drop("_chg"), list(dim.keys), "left_semi")
        .withColumn(dim.expiry, F.lit(as_of).cast("date"))
        .withColumn(dim.current, F.lit(False))
        .select(*target.columns)
    )


def _split_history(target: DataFrame, dim: Dimension) -> tuple[DataFrame, DataFrame]:
    """The current rows and all others; both filters reach the scan."""
    current = F.col(dim.current)
    return target.filter(current), target.filter(current.isNull() | ~current)


def _closed(df: DataFrame, hit: Column, as_of: Column, dim: Dimension) -> DataFrame:
    """``df`` with an end on ``as_of`` for the rows that ``hit`` names."""
    return df.withColumns(
        {
            dim.expiry: F.when(hit, as_of.cast("date")).otherwise(F.col(dim.expiry)),
            dim.current: F.when(hit, F.lit(False)).otherwise(F.col(dim.current)),
        }
    )


def apply_scd2(
    target: DataFrame,
    source: DataFrame,
    as_of,
    dim: Dimension = DEFAULT,
    null_safe: bool = True,
    skip_null_new: bool = False,
) -> DataFrame:
    """The whole dimension after a type 2 load of one batch.

    Closed rows stay as they are; current rows of changed keys are closed on
    ``as_of``; each new or changed key gains one open current version.  With
    ``skip_null_new`` a new key whose tracked values are not all set gains
    nothing.  Keys absent from the batch are untouched, so applying the same
    batch twice changes nothing.

    The batch's statuses are computed once and written to the shared folder;
    the load then joins current rows to that small table.
    """
    spark = target.sparkSession
    found = change_status(target, source, dim, null_safe).select(*dim.keys, *dim.tracked, "change")
    path = new_run_dir(spark, "change-status")
    found.write.parquet(path)
    status = spark.read.schema(found.schema).parquet(path)
    current, history = _split_history(target, dim)
    joined = current.join(_changed_keys(status, dim), list(dim.keys), "left")
    kept = _closed(joined, F.col("_chg").isNotNull(), F.lit(as_of), dim).select(*target.columns)
    return history.unionByName(kept).unionByName(_opened(status, as_of, dim, skip_null_new).select(*target.columns))


def close_vanished(target: DataFrame, listed: DataFrame, as_of, dim: Dimension = DEFAULT) -> DataFrame:
    """The dimension after closing, on ``as_of``, the current versions of keys that ``listed`` lacks.

    ``listed`` has the key columns of everything that still exists, repeats
    allowed.  No row is added, and a second run with the same list changes
    nothing.
    """
    current, history = _split_history(target, dim)
    known = listed.select(*dim.keys).distinct().withColumn("_known", F.lit(True))
    joined = current.join(known, list(dim.keys), "left")
    return history.unionByName(_closed(joined, F.col("_known").isNull(), F.lit(as_of), dim).select(*target.columns))


def repair_history(target: DataFrame, dim: Dimension = DEFAULT) -> DataFrame:
    """One gap-free line of versions per key, from rows that overlap or repeat.

    Versions without a day are dropped.  Of several with one start, that with
    the earliest end stays, then the one with the smallest values (NULL last).
    A version ends where the next begins, and the open ones are the current
    ones.  A sound dimension comes back unchanged.

    An aggregate leaves one version per key and day before any key's rows
    meet in the window, so repeated rows never pile up in one task.
    """
    eff, exp = F.col(dim.effective), F.col(dim.expiry)
    order = [x for c in (dim.expiry, *dim.tracked) for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = (
        target.filter(exp.isNull() | (exp > eff)).groupBy(*dim.keys, dim.effective).agg(F.min(F.struct(*order)).alias("_v"))
    )
    follower = F.lead(dim.effective).over(Window.partitionBy(*dim.keys).orderBy(dim.effective))
    kept = first.select(*dim.keys, dim.effective, "_v.*").withColumn(dim.expiry, F.least(dim.expiry, follower))
    return kept.withColumn(dim.current, F.col(dim.expiry).isNull()).select(*target.columns)


def merge_into(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_if: Column | None,
    updates: Mapping[str, Column],
    insert_if: Column | None,
    inserts: Mapping[str, Column],
) -> DataFrame:
    """The target after a MERGE.

    Column expressions refer to the target as ``t`` and the source as ``s``
    (``F.col("t.x")``, ``F.col("s.y")``).  A matched target row takes
    ``updates`` where ``update_if`` is TRUE; an unmatched source row is
    inserted with ``inserts`` where ``insert_if`` is TRUE; everything else in
    the target stays.  A source with several rows for a key raises
    an error, since any of them could win.

    The target is joined to the source with a left join (the batch is the
    side that can be broadcast, so the large target is never shuffled for
    it), and the source rows to insert are those whose key a semi join does
    not find in the target.
    """
    repeated = source.dropna(subset=list(keys)).groupBy(*keys).count().filter("count > 1").limit(1).collect()
    if repeated:
        raise ValueError(f"the source of a merge has several rows for key {tuple(repeated[0])[:-1]}")
    t = target.alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    matched = F.coalesce(F.col("s._in_s"), F.lit(False))
    upd = matched & F.coalesce(update_if if update_if is not None else F.lit(True), F.lit(False))
    kept = t.join(s, cond, "left").select(
        *[
            (F.when(upd, updates[c]).otherwise(F.col(f"t.{c}")) if c in updates else F.col(f"t.{c}")).alias(c)
            for c in target.columns
        ]
    )
    found = target.select(*keys).join(source.select(*keys), list(keys), "left_semi").distinct()
    new = source.join(found, list(keys), "left_anti").alias("s")
    ins = F.coalesce(insert_if if insert_if is not None else F.lit(True), F.lit(False))
    inserted = new.filter(ins).select(
        *[inserts.get(c, F.lit(None)).cast(target.schema[c].dataType).alias(c) for c in target.columns]
    )
    return kept.unionByName(inserted)


def merge_expire_or_insert(target: DataFrame, source: DataFrame, as_of, dim: Dimension = DEFAULT) -> DataFrame:
    """MERGE that expires matched current rows whose value differs and inserts unknown keys.

    Differences use SQL comparison (a NULL on either side is no difference);
    a key with no row at all is inserted when its tracked values are set.
    A changed key is only expired, never given a new version.
    """
    differs = F.lit(False)
    for t in dim.tracked:
        differs = differs | F.coalesce(F.col(f"t.{t}") != F.col(f"s.{t}"), F.lit(False))
    all_set = F.lit(True)
    for t in dim.tracked:
        all_set = all_set & F.col(f"s.{t}").isNotNull()
    day = F.lit(as_of).cast("date")
    inserts = {k: F.col(f"s.{k}") for k in dim.keys}
    inserts.update({t: F.col(f"s.{t}") for t in dim.tracked})
    inserts.update({dim.effective: day, dim.expiry: F.lit(None), dim.current: F.lit(True)})
    return merge_into(
        target,
        source.select(*dim.keys, *dim.tracked),
        dim.keys,
        update_if=F.col(f"t.{dim.current}") & differs,
        updates={dim.expiry: day, dim.current: F.lit(False)},
        insert_if=all_set,
        inserts=inserts,
    )


def upsert_latest(
    state: DataFrame, feed: DataFrame, keys: Sequence[str], values: Sequence[str], stamp: str
) -> DataFrame:
    """Update matched keys and insert unmatched ones from a feed already reduced to one row per key.

    A key in the feed takes the feed's values (even NULL) and stamp; others
    keep theirs.
    """
    fields = [*values, stamp]
    return merge_into(
        state.select(*keys, *fields),
        feed.select(*keys, *fields),
        keys,
        update_if=None,
        updates={c: F.col(f"s.{c}") for c in fields},
        insert_if=None,
        inserts={c: F.col(f"s.{c}") for c in [*keys, *fields]},
    )


def batch_statuses(
    target: DataFrame,
    feed: DataFrame,
    batch: str,
    order_by: Sequence[str],
    dim: Dimension = DEFAULT,
) -> DataFrame:
    """Status of every key in every batch when the batches are applied in order.

    Closed form of a replay: after a key's first appearance its current value
    is always the value it last arrived with, so a later appearance is
    compared with the previous one (a window over the key's few batches),
    and only the first appearance is compared with the starting dimension.
    Returns keys, tracked values, ``batch`` and ``change``.
    """
    per_batch = latest_per_key(feed, [*dim.keys, batch], order_by, list(dim.tracked))
    w = Window.partitionBy(*dim.keys).orderBy(batch)
    seq = per_batch.withColumn("_seen", F.row_number().over(w) > 1)
    for t in dim.tracked:
        seq = seq.withColumn(f"_prev_{t}", F.lag(t).over(w))
    first = seq.filter(~F.col("_seen")).select(*dim.keys, *dim.tracked, batch)
    first_status = change_status(target, first, dim).select(*dim.keys, batch, F.col("change").alias("_first"))
    moved = F.lit(False)
    for t in dim.tracked:
        moved = moved | ~F.col(t).eqNullSafe(F.col(f"_prev_{t}"))
    return seq.join(first_status, [*dim.keys, batch], "left").select(
        *dim.keys,
        *dim.tracked,
        batch,
        F.when(~F.col("_seen"), F.col("_first"))
        .when(moved, F.lit(CHANGED))
        .otherwise(F.lit(UNCHANGED))
        .alias("change"),
    )


def replayed_dimension(
    target: DataFrame, statuses: DataFrame, batch: str, dim: Dimension = DEFAULT
) -> DataFrame:
    """The dimension after all batches, from :func:`batch_statuses`, in one pass.

    Each new or changed appearance opens a version that lasts until the key's
    next opening; a starting current row closes at the key's first change.
    """
    opens = statuses.filter(F.col("change").isin(NEW, CHANGED))
    w = Window.partitionBy(*dim.keys).orderBy(batch)
    versions = opens.select(
        *dim.keys,
        *dim.tracked,
        F.col(batch).alias(dim.effective),
        F.lead(batch).over(w).alias(dim.expiry),
    ).withColumn(dim.current, F.col(dim.expiry).isNull())
    first_change = (
        statuses.filter(F.col("change") == CHANGED).groupBy(*dim.keys).agg(F.min(batch).alias("_closed_on"))
    )
    current, history = _split_history(target, dim)
    joined = current.join(first_change, list(dim.keys), "left")
    kept = _closed(joined, F.col("_closed_on").isNotNull(), F.col("_closed_on"), dim).select(*target.columns)
    return history.unionByName(kept).unionByName(versions.select(*target.columns))


def splice_batch(
    target: DataFrame, feed: DataFrame, day, batch: str, order_by: Sequence[str], dim: Dimension = DEFAULT
) -> DataFrame:
    """The dimension after applying a batch that arrives behind newer ones.

    ``feed`` has the batch of ``day`` and every batch after it that was applied already.
    The history of the late batch's keys is taken back to what it was before ``day``: the
    versions that newer batches opened go, and those that they closed are open again.  Then
    these keys' batches are applied in order of date.  The result is the same as if all
    batches had come in that order.  Other keys keep their rows.

    A version that starts on or after ``day`` without a batch in ``feed`` can't be placed
    and raises an error, when the result is computed.
    """
    since = feed.filter(F.col(batch) >= F.lit(day).cast("date"))
    late = since.filter(F.col(batch) == F.lit(day).cast("date")).select(*dim.keys).distinct()
    seen = latest_per_key(since.join(late, list(dim.keys), "left_semi"), [*dim.keys, batch], order_by, list(dim.tracked))
    mine, others = (target.join(late, list(dim.keys), how) for how in ("left_semi", "left_anti"))

    days = seen.groupBy(*dim.keys).agg(F.collect_set(batch).alias("_days"))
    dated = mine.join(days, list(dim.keys))
    opened, closed = (F.coalesce(F.array_contains("_days", F.col(c)), F.lit(False)) for c in (dim.effective, dim.expiry))
    unknown = ~opened & (F.col(dim.effective) >= F.lit(day).cast("date"))
    message = F.lit(f"a version that starts on or after {day} comes from no known batch")
    before = dated.filter(F.when(unknown, F.raise_error(message).cast("boolean")).otherwise(~opened)).withColumns(
        {
            dim.expiry: F.when(~closed, F.col(dim.expiry)),
            dim.current: F.when(closed, F.lit(True)).otherwise(F.col(dim.current)),
        }
    ).select(*target.columns)
    return others.unionByName(replayed_dimension(before, batch_statuses(before, seen, batch, [batch], dim), batch, dim))


def as_of_view(target: DataFrame, day, dim: Dimension = DEFAULT) -> DataFrame:
    """Rows valid on ``day``: effective on or before it and expiring after it."""
    d = F.lit(day).cast("date")
    return target.filter(
        (F.col(dim.effective) <= d) & (F.col(dim.expiry).isNull() | (d < F.col(dim.expiry)))
    )


def integrity_problems(target: DataFrame, dim: Dimension = DEFAULT) -> DataFrame:
    """Keys breaking a dimension invariant: (keys, problem, row_count).

    Problems: ``several_current`` (more than one current row),
    ``overlap`` (rows whose half-open intervals share a day; found by sorting
    each key's rows by start and comparing with the running maximum end and
    the next start, never by pairing rows), ``bad_interval`` (expiry on or
    before the start) and ``flag_mismatch`` (flag and expiry disagree).
    """
    eff, exp, cur = F.col(dim.effective), F.col(dim.expiry), F.col(dim.current)
    bad = exp.isNotNull() & (exp <= eff)
    mismatch = (cur & exp.isNotNull()) | (~cur & exp.isNull())
    # Rows with an empty interval hold no day and cannot overlap anything.
    spans = target.filter(~F.coalesce(bad, F.lit(False))).select(*dim.keys, eff.alias("_s"), exp.alias("_e"))
    far = F.lit(dt.date(9999, 12, 31))
    w = Window.partitionBy(*dim.keys).orderBy("_s", F.col("_e").asc_nulls_last())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    end = F.coalesce(F.col("_e"), far)
    overlap_rows = (
        spans.withColumn("_prev_end", F.max(end).over(before))
        .withColumn("_next_start", F.lead("_s").over(w))
        .filter((F.col("_prev_end") > F.col("_s")) | (F.col("_next_start") < end))
        .groupBy(*dim.keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("problem", F.lit("overlap"))
    )
    flags = (
        target.groupBy(*dim.keys)
        .agg(
            F.count_if(cur).alias("several_current"),
            F.count_if(F.coalesce(bad, F.lit(False))).alias("bad_interval"),
            F.count_if(mismatch).alias("flag_mismatch"),
        )
        .select(
            *dim.keys,
            F.explode(
                F.array(
                    F.struct(F.lit("several_current").alias("problem"),
                             F.when(F.col("several_current") > 1, F.col("several_current")).alias("row_count")),
                    F.struct(F.lit("bad_interval").alias("problem"),
                             F.when(F.col("bad_interval") > 0, F.col("bad_interval")).alias("row_count")),
                    F.struct(F.lit("flag_mismatch").alias("problem"),
                             F.when(F.col("flag_mismatch") > 0, F.col("flag_mismatch")).alias("row_count")),
                )
            ).alias("p"),
        )
        .select(*dim.keys, "p.problem", "p.row_count")
        .filter(F.col("row_count").isNotNull())
    )
    return flags.unionByName(overlap_rows.select(*dim.keys, "problem", "row_count"))
