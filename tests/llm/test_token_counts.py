"""Counts of all prefixes against the tokenizer library, on made-up rows."""

import os
import random
import unicodedata

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sluice.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
PARTS = "a b ing the 's 're 'LL ' 1 23 ! ... é É ñ 日本 が 각 😀 İ ß Σ aaaa hello World <|endoftext|> <|startoftext|> <|end \x01 \x85 \xa0".split(" ") + [" ", "  ", "\n"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def brute_force(library, text):
    return [len(e.ids) for e in library.encode_batch([text[: i + 1] for i in range(len(text))], add_special_tokens=False)]


def test_every_prefix_has_the_count_of_the_library(library):
    draw = random.Random(1)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randrange(12))) for _ in range(1500)]
    texts += ["x" * 200, "ab" * 90 + "é" * 60, "'" * 30 + "re", ""]
    counter = token_counts.PrefixCounter(PATH)
    for text, got in zip(texts, counter.texts(pa.array(texts))):
        assert got.tolist() == brute_force(library, text), text


def test_composed_characters_share_a_count(library):
    text = unicodedata.normalize("NFD", "é un été が 각")
    (got,) = token_counts.PrefixCounter(PATH).texts(pa.array([text]))
    ends = [i for i in range(len(text)) if i + 1 == len(text) or len(unicodedata.normalize("NFC", text[: i + 2])) > len(unicodedata.normalize("NFC", text[: i + 1]))]
    want = brute_force(library, text)
    assert [got[i] for i in ends] == [want[i] for i in ends] and got[0] == got[1]


def test_documents(spark, library):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Don't stop, été 12", "x"), (3, "Don't stop, été 12", "x"), (None, " \n", None), (4, "long words " * 40_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = token_counts.fit_to_limit(docs, PATH, 5).collect()
    assert len(got) == len(rows) and got[0].asDict().keys() == {"doc_id", "text", "n_tokens", "limit_chars"}
    for r in got:
        text = r.text or ""
        want = [0, *brute_force(library, text[:100])]
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert r.limit_chars == (len(text) if r.n_tokens <= 5 else max(i for i, n in enumerate(want) if n <= 5))
    stored = {r.doc_id: r.prefix_tokens for r in token_counts.prefix_counts(docs.limit(4), PATH).collect()}
    assert stored[1] == stored[2] == [] and stored[3] == brute_force(library, rows[2][1])
    assert token_counts.fit_to_limit(docs.limit(0), PATH, 5).count() == 0


def test_bytes_that_are_not_text(spark):
    docs = spark.sql("select 1 doc_id, cast(X'61FF62' as string) text")
    assert token_counts.fit_to_limit(docs, PATH, 5).first().n_tokens > 0
