r"""Web archives: write WARC files, and find where two replicas of an archive differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import stage

VERSION = "WARC/1.0\r\n"
END = "\r\n"


def warc_records(url: Column, body: Column, date: str) -> Column:
    """Each page as a WARC resource record, but for the last line end."""
    body = F.coalesce(body, F.lit(""))
    name = F.md5(F.concat_ws("\n", url, body).cast("binary"))
    parts = [F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", ""),
        "Content-Type": F.lit("text/html"),
        "Content-Length": F.octet_length(body).cast("string"),
    }
    head = [x for name, value in fields.items() for x in (F.lit(f"{name}: "), value, F.lit(END))]
    return F.concat(F.lit(VERSION), *head, F.lit(END), body, F.lit(END))


def write_warc(records: DataFrame, path: str) -> None:
    """Write one column of records as compressed WARC files, one for each partition."""
    records.write.option("lineSep", END).option("compression", "gzip").text(path)


def record_digests(spark: SparkSession, path: str, file_name: str = r"[^/]+$") -> DataFrame:
    """``file``, ``offset``, ``size``, ``uri`` and ``digest`` of every record of the WARC files at ``path``.

    ``file_name`` is the part of a path that names the file in every replica.  Offsets
    are those in the uncompressed file, behind the version line.  A version line inside
    a body also begins a record here: it is cut alike in every replica, and all bytes
    are covered.  Only digests and sizes leave the task that reads a record.
    """
    files = spark.read.option("lineSep", VERSION).text(path)
    header = F.substring_index("value", END * 2, 1)
    read = stage(
        files.select(
            F.regexp_extract("_metadata.file_path", f"({file_name})", 1).alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("number"),
            (F.octet_length("value") + len(VERSION)).cast("long").alias("size"),
            F.regexp_extract(header, r"WARC-Target-URI: ([^\r\n]*)", 1).alias("uri"),
            F.sha2(F.col("value").cast("binary"), 256).alias("digest"),
        ),
        "warc-digests",
    )
    blocks = read.groupBy("file", "block").agg(F.sum("size").alias("size"))

    def before(keys: list[str], order: str) -> Column:
        return F.sum("size").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    starts = blocks.select("file", "block", before(["file"], "block").alias("start"))
    inside = before(["file", "block"], "number")
    placed = read.withColumn("inside", inside).join(starts, ["file", "block"])
    offset = F.coalesce("inside", F.lit(0)) + F.coalesce("start", F.lit(0))
    return placed.select("file", offset.alias("offset"), "size", "uri", "digest")


def hash_tree(records: DataFrame, range_bytes: int = 1 << 20, fan_out: int = 16) -> list[DataFrame]:
    """The levels of each file's hash tree, ranges of offsets first and the roots last.

    A node is the digest of its children's digests and offsets in order.  A range has
    the records that begin within ``range_bytes``, and every other node ``fan_out``
    children at most, so nodes are small however long a file is.
    """

    def level(children: DataFrame, width: int) -> DataFrame:
        parts = F.array_sort(F.collect_list(F.struct("at", "digest")))
        joined = F.array_join(F.transform(parts, lambda x: F.concat_ws(":", x["at"], x["digest"])), "\n")
        return stage(
            children.groupBy("file", F.floor(F.col("at") / width).alias("node")).agg(F.sha2(joined.cast("binary"), 256).alias("digest"))
            .select("file", F.col("node").alias("at"), "digest"),
            "hash-tree",
        )

    levels = [level(records.select("file", F.col("offset").alias("at"), "digest"), range_bytes)]
    while (levels[-1].agg(F.max("at")).first()[0] or 0) > 0:
        levels.append(level(levels[-1], fan_out))
    return levels


def differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that only one side has, or that have another digest on the other side."""
    both = left.select(*keys, F.col("digest").alias("a")).join(right.select(*keys, F.col("digest").alias("b")), keys, "full")
    return both.filter(~F.col("a").eqNullSafe(F.col("b")))


def audit(left: DataFrame, right: DataFrame, range_bytes: int = 1 << 20, fan_out: int = 16) -> DataFrame:
    """The records that differ between two replicas, as :func:`record_digests` gives them.

    Roots are compared first, then only the children of nodes that differ, down to the
    records.  Returns ``file``, ``offset``, ``uri`` and ``status``: ``changed``,
    ``missing`` (only on the left) or ``extra`` (only on the right).  In the ranges that
    differ, records are matched by address and digest, so those behind a lost or added
    piece, which only moved, are not reported.  ``offset`` is that on the left, if there is
    one.  Equal replicas, and two empty ones, give no rows.
    """
    left, right = stage(left, "replica"), stage(right, "replica")
    trees = [hash_tree(left, range_bytes, fan_out), hash_tree(right, range_bytes, fan_out)]
    while len(trees[0]) != len(trees[1]):  # the lower tree gets roots of the same height
        low = min(trees, key=len)
        low.append(low[-1].select("file", F.floor(F.col("at") / fan_out).alias("at"), F.sha2(F.concat_ws(":", "at", "digest").cast("binary"), 256).alias("digest")))
    wrong = differing(trees[0][-1], trees[1][-1], ["file", "at"]).select("file", F.col("at").alias("parent"))
    for a, b in zip(trees[0][-2::-1], trees[1][-2::-1]):
        below = [x.withColumn("parent", F.floor(F.col("at") / fan_out)).join(wrong, ["file", "parent"], "left_semi") for x in (a, b)]
        wrong = stage(differing(*below, ["file", "at"]).select("file", F.col("at").alias("parent")), "differing-ranges")
    parts = [x.withColumn("parent", F.floor(F.col("offset") / range_bytes)).join(wrong, ["file", "parent"], "left_semi") for x in (left, right)]
    only = _unmatched(*parts, ["file", "uri", "digest"])  # what just moved is no damage
    pairs = _side_by_side(*only, ["file", "uri"])
    status = F.when(F.col("o1").isNull(), "missing").when(F.col("o0").isNull(), "extra").otherwise("changed")
    return pairs.select("file", F.coalesce("o0", "o1").alias("offset"), "uri", status.alias("status"))


def _side_by_side(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The first records with the same keys beside each other, then the second ones, and so on; ``o0`` and ``o1`` are their offsets."""
    n = F.row_number().over(Window.partitionBy(*keys).orderBy("offset")).alias("n")
    sides = [x.select(*keys, F.col("offset").alias(f"o{i}"), n) for i, x in enumerate((left, right))]
    return sides[0].join(sides[1], [*keys, "n"], "full")


def _unmatched(left: DataFrame, right: DataFrame, keys: list[str]) -> list[DataFrame]:
    """The records of each side without a partner that has the same keys."""
    pairs = stage(_side_by_side(left, right, keys).filter("o0 is null or o1 is null"), "unmatched-records")
    return [pairs.filter(f"o{i} is not null").select(*keys, F.col(f"o{i}").alias("offset")) for i in (0, 1)]
