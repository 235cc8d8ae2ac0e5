"""From raw documents to training tokens: each stage is one corpus operator with its effect on the documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import byte_bpe, language_id, line_dedup, mixing, simhash_dedup
from sluice.llm.common import documents, packed, stage, unpacked


USES = "training_uses"


def set_aside(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and ``others`` with the rest, whose names may be those of new columns."""
    read = [c for c in ("doc_id", "text", "lang", "source") if c in docs.columns]
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in read])
    return docs.select(*read, others.alias("others"))


def restored(docs: DataFrame, rows: DataFrame, new: dict[str, Column] | None = None) -> DataFrame:
    """``rows`` with the columns of ``docs``, and ``new`` ones in place of same-named ones or at the end."""
    others = rows.schema["others"].dataType.names
    old = {c: F.col(f"others.`{c}`" if c in others else c).alias(c) for c in docs.columns}
    return rows.select(*(old | {name: column.alias(name) for name, column in (new or {}).items()}).values())


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters.  A null ``lang`` becomes the language found."""
    prototypes = language_id.learn(docs)
    found = docs.select(packed(docs), language_id.language(F.col("text"), prototypes).alias("found"))
    known = found.filter(F.col("found.lang_pred") != language_id.UNKNOWN)
    return known.select(*unpacked(docs.columns, {"lang": F.coalesce("row.lang", "found.lang_pred")}))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share."""
    cleaned = restored(docs, line_dedup.drop_shared_lines(set_aside(docs)))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-copies: one with the smallest id, or any if none has an id."""
    marked = simhash_dedup.mark_near_copies(set_aside(docs))
    first = marked.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return restored(docs, first.dropDuplicates(["component_key"]))


def balance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``training_uses``, how often training takes a document, so that small sources, languages and topics gain weight.

    Every document is used at least once.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    rows = set_aside(docs)
    mixed = mixing.mix(rows, mixing.document_categories(rows), byte_bpe.token_count(spark, rows["text"], path))
    return restored(docs, mixed, {USES: F.greatest("uses", F.lit(1))})


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """In place of the texts, ``ids``, the tokens, and ``ends``, the byte of the text at which each token ends.

    A document comes as often as training takes it: ``training_uses`` rows, numbered from 1 by ``training_use``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    rows = set_aside(docs)
    tokens = restored(docs.drop("text"), byte_bpe.replace_texts(rows, path), {"ids": F.col("tokens.ids"), "ends": F.col("tokens.ends")})
    return tokens.withColumn("training_use", F.explode(F.sequence(F.lit(1).cast("long"), USES)))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", balance),
    ("byte-level BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = documents(spark, sf_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
