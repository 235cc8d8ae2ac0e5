"""Drop lines that many documents share: menus, license texts, boilerplate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import SPACE_CHARS, documents, lower_ascii, packed, stage, unpacked, wide_hash


def drop_shared_lines(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_docs: int = 10, min_length: int = 1
) -> DataFrame:
    r"""Remove every line whose key occurs in at least ``min_docs`` documents.

    Texts are split at ``\n``.  A line's key is the line without ASCII white
    space at its ends and with A-Z in lower case; keys shorter than
    ``min_length`` characters never count.  The rest is joined again in order.

    Returns all rows and columns with the new text, ``n_lines`` (before
    dropping) and ``n_dropped``; these replace input columns of the same name.
    A null text counts as one empty line.  Rows with the same id count as one
    document, and so do all rows without an id.

    Only line hashes are counted and joined.  Documents of a frequent line are
    made distinct before they are counted, so no task sees a whole hot key, and
    each text moves once, to meet the positions of its dropped lines.
    """
    line_list = F.split(F.coalesce(F.col(f"row.`{text}`"), F.lit("")), "\n", -1)
    rows = docs.select(packed(docs))
    key = wide_hash(F.col(f"row.`{doc_id}`"), F.col(f"row.`{text}`"))
    line_key = lower_ascii(F.btrim(F.col("line"), F.lit(SPACE_CHARS)))
    hashed = (
        rows.select(
            F.col(f"row.`{doc_id}`").alias("id"), key[0].alias("k1"), key[1].alias("k2"), F.posexplode(line_list).alias("pos", "line")
        )
        .select("id", "k1", "k2", "pos", line_key.alias("line"))
        .filter(F.char_length("line") >= max(min_length, 1))
        .select("id", "k1", "k2", "pos", *[h.alias(n) for h, n in zip(wide_hash(F.col("line")), ("h1", "h2"))])
    )
    frequent = stage(
        hashed.select("h1", "h2", "id").distinct().groupBy("h1", "h2").count().filter(F.col("count") >= min_docs).select("h1", "h2"),
        "frequent-lines",
    )
    dropped = hashed.join(frequent, ["h1", "h2"]).groupBy("k1", "k2").agg(F.array_sort(F.collect_set("pos")).alias("drop"))

    keyed = rows.select("row", key[0].alias("k1"), key[1].alias("k2")).join(dropped, ["k1", "k2"], "left")
    marked = keyed.select("row", "drop", F.when(F.col("drop").isNotNull(), line_list).alias("lines"))
    # The runs of lines between dropped ones, one after the other.
    bounds = F.concat(F.array(F.lit(-1)), F.col("drop"), F.array(F.size("lines")))
    runs = F.transform(
        F.sequence(F.lit(0), F.size("drop")),
        lambda i: F.slice(F.col("lines"), F.get(bounds, i) + 2, F.get(bounds, i + 1) - F.get(bounds, i) - 1),
    )
    old = F.coalesce(F.col(f"row.`{text}`"), F.lit(""))
    return marked.select(
        *unpacked(
            docs.columns,
            {
                text: F.when(F.col("drop").isNull(), old).otherwise(F.array_join(F.flatten(runs), "\n")),
                "n_lines": (F.char_length(old) - F.char_length(F.replace(old, F.lit("\n"), F.lit(""))) + 1).cast("long"),
                "n_dropped": F.coalesce(F.size("drop"), F.lit(0)).cast("long"),
            },
        )
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the digest of what is left."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    kept = drop_shared_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


LINE_DEDUP_SQL = r"""
WITH lines AS (
  SELECT doc_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k
  FROM lines
), frequent AS (
  SELECT k FROM keyed WHERE length(k) >= 1 GROUP BY k HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(f.k) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE f.k IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN frequent f USING (k)
GROUP BY doc_id
"""
