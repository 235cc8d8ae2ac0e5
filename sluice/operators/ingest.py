"""Multi-file ingestion: name checks, routing, delivery joins, ledgers and run requests.

Files are not processed one task per file.  The file name is a column:
a delivery is a manifest row, its lines are the landed rows with the same
file name and load time, and one Spark job handles every file at once.
"""

from __future__ import annotations

import datetime as dt
import heapq
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import arrival_date, file_stem, strict_date, valid_file_name

# A safe file name (checked on the driver for names given as run parameters).
_NAME_RE = re.compile(r"[A-Za-z0-9_.\-]+")


class FileNameError(ValueError):
    """A file name that must not be loaded."""


def is_valid_name(name: str | None) -> bool:
    return name is not None and bool(_NAME_RE.fullmatch(name)) and name not in (".", "..")


def check_file_names(names: Iterable[str | None]) -> list[str]:
    """Return the names, raising on the first one that is not safe to load."""
    out = []
    for name in names:
        if not is_valid_name(name):
            raise FileNameError(f"invalid file name {name!r}")
        out.append(name)
    return out


def name_verdicts(manifest: DataFrame, column: str = "file_name") -> DataFrame:
    """One row per distinct file name with ``valid``."""
    return manifest.select(column).distinct().withColumn("valid", valid_file_name(column))


def route_column(name: Column | str, prefix: str, matching: str = "matching", other: str = "not_matching") -> Column:
    """Branch of a file by a case-sensitive name prefix (no trimming)."""
    c = F.col(name) if isinstance(name, str) else name
    return F.when(c.startswith(prefix), F.lit(matching)).otherwise(F.lit(other))


def delivery_lines(rows: DataFrame, deliveries: DataFrame, keep: Sequence[str] = ("delivery_id",)) -> DataFrame:
    """Lines of each delivery: rows whose file name and load time match a manifest row.

    Lines without a delivery are dropped; ``keep`` names manifest columns to
    carry onto every line.  The manifest side is small next to the lines and
    becomes the broadcast side once its size is known.
    """
    m = deliveries.select(
        F.col("file_name").alias("_m_file"), F.col("arrived_at").alias("_m_at"), *[F.col(k) for k in keep]
    )
    cond = (rows["file_name"] == m["_m_file"]) & (rows["ingested_at"] == m["_m_at"])
    return rows.join(m, cond, "inner").drop("_m_file", "_m_at")


def ingest_files(rows: DataFrame, manifest: DataFrame, names: Sequence[str]) -> DataFrame:
    """Lines of every delivery of the named files, after checking the names.

    An empty list loads nothing.  Every name must be safe and present in the
    manifest, otherwise the run fails before reading any line.
    """
    names = check_file_names(names)
    if not names:
        return rows.limit(0)
    listed = manifest.filter(F.col("file_name").isin(names)).select("file_name").distinct()
    present = {r["file_name"] for r in listed.collect()}
    missing = sorted(set(names) - present)
    if missing:
        raise FileNotFoundError(f"files not in the manifest: {missing}")
    return rows.filter(F.col("file_name").isin(names))


def read_named_files(spark, folder: str, names: Sequence[str], format: str = "csv", schema=None) -> DataFrame | None:
    """Read the named files of a landing folder in one scan, after checking every name.

    An empty list reads nothing and returns None.  A bad name raises before
    any read; a named file that does not exist fails the read.
    """
    from sluice.sources.readers import read_files

    names = check_file_names(names)
    if not names:
        return None
    return read_files(spark, [f"{folder.rstrip('/')}/{n}" for n in names], format, schema)


def with_run_dates(df: DataFrame, effective_date: Column | str | dt.date | None, processing_date) -> DataFrame:
    """Stamp rows with an effective date (parsed strictly from text) and the run's processing date."""
    if isinstance(effective_date, str):
        eff = strict_date(F.col(effective_date))
    elif isinstance(effective_date, Column):
        eff = effective_date
    else:
        eff = F.lit(effective_date).cast("date")
    proc = processing_date if isinstance(processing_date, Column) else F.lit(processing_date).cast("date")
    return df.withColumn("effective_date", eff).withColumn("processing_date", proc)


def file_ledger(manifest: DataFrame, rows: DataFrame, processing_date: dt.date, seq_fn) -> DataFrame:
    """One record per distinct manifest file name, header-only files included.

    Columns: file_name, stem, label (``process_<stem>_<yyyy-MM-dd>``), seq
    (1.. in name order, from ``seq_fn``), deliveries and rows_landed.
    """
    names = manifest.groupBy("file_name").agg(F.count(F.lit(1)).alias("deliveries"))
    landed = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_landed"))
    day = processing_date.strftime("%Y-%m-%d")
    ledger = (
        names.join(landed, "file_name", "left")
        .withColumn("rows_landed", F.coalesce(F.col("rows_landed"), F.lit(0)).cast("bigint"))
        .withColumn("stem", file_stem("file_name"))
        .withColumn("label", F.concat(F.lit("process_"), F.col("stem"), F.lit(f"_{day}")))
    )
    return seq_fn(ledger, ["file_name"], "seq").select(
        "file_name", "stem", "label", F.col("seq").cast("int").alias("seq"), "deliveries", "rows_landed"
    )


def header_problem(header: Column | str, expected: Sequence[str]) -> Column:
    """NULL when the header is exactly the expected one, else why not.

    'missing' when absent, 'reordered' when it splits on ',' into exactly the
    expected names in another order, 'mismatch' otherwise (a byte-order mark,
    case, spaces or an extra column all mismatch).
    """
    h = F.col(header) if isinstance(header, str) else header
    text = ",".join(expected)
    wanted = F.array_sort(F.array(*[F.lit(x) for x in expected]))
    return (
        F.when(h.isNull(), F.lit("missing"))
        .when(h == F.lit(text), F.lit(None).cast("string"))
        .when(F.array_sort(F.split(h, ",")) == wanted, F.lit("reordered"))
        .otherwise(F.lit("mismatch"))
    )


def date_text_status(c: Column | str) -> Column:
    """'missing', 'bad_format', 'bad_date' or 'ok' for a yyyy-MM-dd date text."""
    t = F.col(c) if isinstance(c, str) else c
    shaped = t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing"))
        .when(~shaped, F.lit("bad_format"))
        .when(strict_date(t).isNull(), F.lit("bad_date"))
        .otherwise(F.lit("ok"))
    )


def parse_run_requests(requests: DataFrame, known_names: DataFrame) -> DataFrame:
    """One row per file a run trigger names, with its effective date and a status.

    The trigger's JSON ``conf`` may name files under ``filename`` or
    ``file_name`` (a string) or ``filenames`` (a list).  Triggers whose conf
    is not a JSON object give one 'malformed' row, triggers naming nothing
    one 'no_file' row; a named file is 'invalid_name', 'unknown_file' or 'ok'.
    Nothing here can fail the batch.
    """
    # The parser stops behind the first value; the mark behind conf is found only if nothing else follows it.
    whole = F.try_parse_json(F.concat(F.lit('{"conf":'), F.col("conf"), F.lit(',"conf_ends":true}')))
    # Text such as '{}, "b": 2' is no object either, though it fits between the two keys.
    alone = F.size(F.try_variant_get(whole, "$", "map<string, variant>")) == 2
    ends = F.try_variant_get(whole, "$.conf_ends", "boolean")
    v = F.when(ends & alone, F.try_variant_get(whole, "$.conf", "variant"))
    is_object = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")

    def text(value: Column) -> Column:
        """A JSON string; numbers and other values are no names."""
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))

    one = F.coalesce(*[text(F.try_variant_get(v, f"$.{key}", "variant")) for key in ("filename", "file_name")])
    many = F.transform(F.try_variant_get(v, "$.filenames", "array<variant>"), text)
    names = (
        F.when(~is_object, F.lit(None))
        .when(one.isNotNull(), F.array(one))
        .when(many.isNotNull() & (F.size(many) > 0), many)
    )
    parsed = requests.select(
        "run_id",
        "dag_id",
        "requested_at",
        is_object.alias("_object"),
        names.alias("_names"),
        strict_date(F.when(is_object, F.try_variant_get(v, "$.effective_date", "string"))).alias("effective_date"),
    )
    rows = parsed.select(
        "run_id", "dag_id", "requested_at", "_object", "effective_date",
        F.posexplode_outer("_names").alias("_pos", "file_name"),
    )
    known = known_names.select(F.col("file_name").alias("_known")).distinct()
    joined = rows.join(known, rows["file_name"] == known["_known"], "left")
    status = (
        F.when(~F.col("_object"), F.lit("malformed"))
        .when(F.col("_pos").isNull(), F.lit("no_file"))
        .when(~valid_file_name("file_name"), F.lit("invalid_name"))
        .when(F.col("_known").isNull(), F.lit("unknown_file"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "run_id",
        "dag_id",
        (F.col("_pos") + 1).cast("int").alias("list_pos"),
        "file_name",
        "effective_date",
        status.alias("status"),
        "requested_at",
    )


def lines_per_delivery(rows: DataFrame) -> DataFrame:
    """Line count per (file_name, ingested_at), partially aggregated in every task."""
    return rows.groupBy("file_name", "ingested_at").agg(F.count(F.lit(1)).alias("lines"))


def with_line_counts(manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """Manifest rows with the number of lines of each delivery (0 for header-only)."""
    counts = lines_per_delivery(rows).withColumnRenamed("file_name", "_f")
    cond = (manifest["file_name"] == counts["_f"]) & (manifest["arrived_at"] == counts["ingested_at"])
    return (
        manifest.join(counts, cond, "left")
        .withColumn("lines", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint"))
        .drop("_f", "ingested_at")
    )


def daily_arrivals(manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """Per arrival day: deliveries, files, re-deliveries, lines and header-only deliveries."""
    first = manifest.groupBy("file_name").agg(F.min("arrived_at").alias("_first"))
    m = with_line_counts(manifest, rows).join(first, "file_name")
    return m.groupBy(arrival_date("arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("file_name").alias("files"),
        F.count_if(F.col("arrived_at") > F.col("_first")).alias("redeliveries"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_if(F.col("lines") == 0).alias("header_only"),
    )


def orphan_rows(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed lines that belong to no manifest delivery."""
    m = manifest.select(F.col("file_name").alias("_f"), F.col("arrived_at").alias("_a"))
    cond = (rows["file_name"] == m["_f"]) & (rows["ingested_at"] == m["_a"])
    return rows.join(m, cond, "left_anti")


def header_only(manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """Deliveries that landed without any line."""
    seen = rows.select(F.col("file_name").alias("_f"), F.col("ingested_at").alias("_a")).distinct()
    cond = (manifest["file_name"] == seen["_f"]) & (manifest["arrived_at"] == seen["_a"])
    return manifest.join(seen, cond, "left_anti")


def late_rows(rows: DataFrame, days: int) -> DataFrame:
    """Per business date: rows that landed more than ``days`` after it, and their files."""
    late = rows.filter(
        F.col("date_column").isNotNull() & (F.col("date_column") < F.date_sub(arrival_date("ingested_at"), days))
    )
    return late.groupBy("date_column").agg(
        F.count(F.lit(1)).alias("late_rows"), F.count_distinct("file_name").alias("files")
    )


def volume_anomalies(rows: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Arrival days whose line count is more than ``threshold`` median deviations from the median.

    The landed rows are counted once.  The counts are one row per calendar
    day, few enough to sit in one row while both medians are taken.
    """
    daily = rows.groupBy(arrival_date("ingested_at").alias("arrival_date")).agg(F.count(F.lit(1)).alias("lines"))
    days = daily.agg(F.collect_list(F.struct("arrival_date", "lines")).alias("days"), F.median("lines").alias("m"))
    off = days.select("m", F.explode("days").alias("d")).select("d.*", F.abs(F.col("d.lines") - F.col("m")).alias("off"))
    spread = off.agg(F.collect_list(F.struct("*")).alias("days"), F.median("off").alias("mad"))
    return spread.select("mad", F.explode("days").alias("d")).select(
        "d.arrival_date", "d.lines", (F.col("d.off") > threshold * F.col("mad")).alias("anomalous")
    )


def latest_delivery_rows(rows: DataFrame) -> DataFrame:
    """Distinct lines of each file's latest delivery; earlier deliveries contribute nothing."""
    latest = rows.groupBy(F.col("file_name").alias("_f")).agg(F.max("ingested_at").alias("_a"))
    cond = (rows["file_name"] == latest["_f"]) & (rows["ingested_at"] == latest["_a"])
    return rows.join(latest.hint("shuffle_hash"), cond, "left_semi").distinct()


def redelivery_changes(rows: DataFrame, line_key: str = "line_no") -> DataFrame:
    """Line by line, what each re-delivery of a file changed against the delivery before it.

    A row stands for its line in its own delivery and, as the old state, in
    the file's next one.  One aggregate brings both states of a line
    together; exact copies of a row collapse before the shuffle.  Returns the
    lines that differ: ``change`` is 'added', 'removed' or 'changed', and
    ``changed_columns`` names the differing columns of changed lines.
    """
    values = [c for c in rows.columns if c not in ("file_name", "ingested_at", line_key)]
    by_time = Window.partitionBy("file_name").orderBy("ingested_at")
    deliveries = (
        rows.select("file_name", "ingested_at").distinct()
        .withColumn("_before", F.lag("ingested_at").over(by_time))
        .withColumn("_next", F.lead("ingested_at").over(by_time))
    )
    state = F.struct(*values)
    roles = F.array(
        F.when(F.col("_before").isNotNull(), F.struct(F.col("ingested_at").alias("at"), state.alias("new"), F.lit(None).alias("old"))),
        F.when(F.col("_next").isNotNull(), F.struct(F.col("_next").alias("at"), F.lit(None).alias("new"), state.alias("old"))),
    )
    lines = (
        rows.join(deliveries, ["file_name", "ingested_at"])
        .select("file_name", line_key, F.explode(F.filter(roles, lambda r: r.isNotNull())).alias("r"))
        .groupBy("file_name", F.col("r.at").alias("ingested_at"), line_key)
        .agg(F.max("r.new").alias("new"), F.max("r.old").alias("old"))
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in values])
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        lines.withColumn("change", change)
        .withColumn("changed_columns", F.when(F.col("change") == "changed", differing))
        .filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))
        .select("file_name", "ingested_at", line_key, "change", "changed_columns")
    )


def _running_medians(batches):
    """Add to deliveries sorted by file and time the median ratio of the file's earlier ones.

    Two heaps hold the lower and the upper half of the ratios seen, so each
    delivery costs a few steps however many the file has had.
    """
    name, at, waiting = None, None, []
    low, high = [], []  # low holds negated numbers: its top is the largest of the lower half
    for batch in batches:
        usual = []
        for file, time, ratio in zip(*(batch.column(c).to_pylist() for c in ("file_name", "arrived_at", "bytes_per_line"))):
            if file != name:
                name, at, waiting, low, high = file, time, [], [], []
            if time != at:  # deliveries of the same moment don't count for each other
                for x in waiting:
                    heapq.heappush(high, -heapq.heappushpop(low, -x))
                    if len(high) > len(low):
                        heapq.heappush(low, -heapq.heappop(high))
                at, waiting = time, []
            if ratio is not None:
                waiting.append(ratio)
            usual.append(None if not low else -low[0] if len(low) > len(high) else (high[0] - low[0]) / 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column("delivery_id"), batch.column("file_name"), batch.column("bytes_per_line"), pa.array(usual, pa.float64())],
            ["delivery_id", "file_name", "bytes_per_line", "usual_bytes_per_line"],
        )


def size_verdicts(deliveries: DataFrame, factor: float = 2.0) -> DataFrame:
    """Compare each delivery's bytes per line with the median of the file's earlier deliveries.

    ``status`` is 'no_lines' or 'no_history' when there is nothing to compare,
    'truncated' below 1 / ``factor`` of the usual ratio, 'padded' above
    ``factor`` times it, else 'ok'.  Later deliveries never change a verdict.
    Spark sorts the deliveries by file and time; a task streams through them
    and keeps only the numbers of the file at hand.
    """
    ratio = F.when(F.col("landed_lines") > 0, F.col("size_bytes") / F.col("landed_lines"))
    compared = (
        deliveries.select("delivery_id", "file_name", "arrived_at", ratio.alias("bytes_per_line"))
        .repartition("file_name")
        .sortWithinPartitions("file_name", "arrived_at")
        .mapInArrow(
            _running_medians, "delivery_id long, file_name string, bytes_per_line double, usual_bytes_per_line double"
        )
    )
    mine, usual = F.col("bytes_per_line"), F.col("usual_bytes_per_line")
    return compared.withColumn(
        "status",
        F.when(mine.isNull(), "no_lines")
        .when(usual.isNull(), "no_history")
        .when(mine < usual / factor, "truncated")
        .when(mine > usual * factor, "padded")
        .otherwise("ok"),
    )


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) with more than one member.

    Copies are brought together before they are counted.  Few rows have any, so counting
    them where they are read would only keep nearly all rows of a file in memory.
    """
    return rows.repartition(*rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
