"""Find documents with equal text by comparing lists of chunk identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import documents, packed, stage, unpacked

# A chunk ends after the first such three characters behind its 512th, or after 8192 characters.
# What is around a cut decides it, so equal passages are cut alike wherever they stand.
CHUNKS = r"(?s).{512,8189}?[gkm][ae] |.{1,8192}"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    # Single spaces, by far the most common runs, need no replacing and don't match.
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def mark_equal_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Group documents whose texts are equal up to runs of white space.

    Every text is cut into chunks at places that its content decides.  Distinct
    chunks meet once and are compared byte by byte, which proves that no two of
    them share an identifier.  From then on a document is the ordered list of its
    chunk identifiers: long texts don't move again.

    Returns all columns but the text, with ``keep_id`` (the smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` (of the normalised
    text); these replace input columns of the same name.  Null texts count as
    empty.  One row of each group is kept, also where rows repeat an id.  It is one
    without an id only if the whole group has none.
    """
    rest = docs.drop(text)
    rows = docs.select(packed(rest), F.col(f"`{doc_id}`").alias("id"), normalised(F.col(f"`{text}`")).alias("norm"))
    seed = _distinguishing_seed(rows.select(F.explode(_chunks()).alias("chunk")))
    halves = [F.transform(_chunks(), lambda c, s=s: F.xxhash64(F.lit(s), c)) for s in (seed, seed + 1)]
    recipes = stage(
        rows.select(
            "row", F.struct(F.col("id").isNull().alias("last"), "id", F.monotonically_increasing_id().alias("number")).alias("place"),
            F.concat(*halves).alias("recipe"), F.sha2(F.col("norm").cast("binary"), 256).alias("sha"),
        ),
        "chunk-recipes",
    )
    # Stored, so that Spark can split the copies of one text over several tasks of the join.
    groups = stage(recipes.groupBy("recipe").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1"), "equal-texts")
    first = F.coalesce("first", "place")
    return recipes.join(groups, "recipe", "left").select(
        *unpacked(
            rest.columns,
            {
                "keep_id": first["id"],
                "group_size": F.coalesce("n", F.lit(1)).cast("long"),
                "kept": F.col("place") == first,
                "text_sha256": F.col("sha"),
            },
        )
    )


def _chunks() -> Column:
    return F.regexp_extract_all(F.col("norm"), F.lit(CHUNKS), F.lit(0))


def _distinguishing_seed(chunks: DataFrame) -> int:
    """A seed with which no two different chunks of the corpus have the same identifier."""
    seed = 0
    while True:
        ids = [F.xxhash64(F.lit(s), F.col("chunk")).alias(f"h{s - seed}") for s in (seed, seed + 1)]
        shared = chunks.select("chunk", *ids).distinct().groupBy("h0", "h1").count().filter("count > 1")
        if shared.isEmpty():
            return seed
        seed += 2


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the document that stays for its text, and the size of its group."""
    return mark_equal_texts(documents(spark, tables_dir).select("doc_id", "text"))


EXACT_DEDUP_SQL = r"""
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(norm) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents)
WINDOW w AS (PARTITION BY norm)
"""
