"""The corpus operators on small made-up rows, against brute force, round trips and held-out rows."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from sluice.llm import byte_bpe, exact_dedup, language_id, line_dedup, mixing, nearest_neighbours, sharding, simhash_dedup, substring_dedup, warc_audit
from tests.compare import assert_same, duck_for

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, line string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
PATTERN = byte_bpe.PATTERN


def words(n, seed):
    draw = random.Random(seed)
    return [draw.choice("alpha beta gamma delta omega sigma kappa".split()) + str(draw.randrange(50)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: nulls, empty and long texts, repeats, and columns named like working ones."""
    shared = " ".join(words(40, 1))
    rows = [(i, f"own {i}\n Menu \n{' '.join(words(30, i + 10))} {shared}", "en", "a", "x", "y") for i in range(12)]
    rows += [(20, None, None, None, None, None), (21, "", "en", "b", "x", None), (22, "\n\n", "en", "b", "x", None)]
    rows += [(23, "MENU", "de", "b", None, None), (23, "MENU", "de", "b", None, None), (None, "menu\nlast", "de", "a", None, None)]
    rows += [(24, " ".join(words(60_000, 3)), "fr", "a", None, None), (25, rows[0][1].replace(" ", "\t "), "en", "a", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines(spark, odd_docs):
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(odd_docs).collect()}
    assert got[0].text == odd_docs.first().text.replace("\n Menu ", "") and (got[0].n_lines, got[0].n_dropped) == (3, 1)
    assert (got[23].text, got[22].text, got[20].text, got[None].text) == ("", "\n\n", "", "last")
    assert got[0].line == "y" and line_dedup.drop_shared_lines(empty(spark)).count() == 0


@pytest.mark.parametrize("job, sql", [(line_dedup.line_dedup, line_dedup.LINE_DEDUP_SQL), (exact_dedup.exact_dedup, exact_dedup.EXACT_DEDUP_SQL)])
def test_against_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), duck_for(sf001), sql) > 0


def test_equal_texts(spark, odd_docs):
    rows = exact_dedup.mark_equal_texts(odd_docs).collect()
    got = {r.doc_id: r for r in rows}
    assert (got[25].keep_id, got[25].kept, got[25].group_size) == (0, False, 2)  # runs of white space count as one space
    assert (got[21].keep_id, got[21].group_size) == (20, 2) and not got[21].kept
    assert sorted(r.kept for r in rows if r.doc_id == 23) == [False, True] and got[23].group_size == 2
    assert exact_dedup.mark_equal_texts(empty(spark)).count() == 0


def test_passages(spark, odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.distinct().collect()]
    own = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for d in sorted((d for d in own if d is not None), reverse=True):
        first |= {tuple(own[d][i : i + 13]): d for i in range(len(own[d]) - 12)}
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(odd_docs).collect()}
    for d, w in own.items():
        gone = {j for i in range(len(w) - 12) if d is not None and first[tuple(w[i : i + 13])] < d for j in range(i, i + 13)}
        assert (got[d].text, got[d].n_words, got[d].n_removed) == (" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone))
    assert got[5].n_removed >= 40 and substring_dedup.remove_repeated_passages(empty(spark)).count() == 0


def test_near_copies(spark, odd_docs):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.mark_near_copies(odd_docs).collect()}
    prints = {d: int(p, 16) for d, (p, _) in got.items()}
    assert got[20] == got[21] == ("0" * 16, 20)
    for d, p in prints.items():
        part, front = {d}, [p]
        while front:
            x = front.pop()
            new = [e for e, q in prints.items() if e not in part and (x ^ q).bit_count() <= 3]
            part.update(new)
            front += [prints[e] for e in new]
        assert got[d][1] == min((e for e in part if e is not None), default=None)
    assert simhash_dedup.mark_near_copies(empty(spark)).count() == 0


def test_pipeline_keeps_one_row_of_each_group(spark):
    texts = [" ".join(words(40, seed)) for seed in (1, 2, 3)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (5, texts[2])]
    got = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, texts[0]), (None, texts[1]), (5, texts[2])], key=str)


def test_crowded_groups_keep_all_links(spark):
    draw = np.random.RandomState(5)
    base = 0x0123456789ABCDEF
    prints = sorted({base ^ sum(1 << int(b) for b in draw.choice(16, 3)) for _ in range(300)})
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    for large in (10, 10_000):
        links = simhash_dedup.near_links(df, large=large)
        parts = simhash_dedup.connected_components(links).groupBy("root").count().collect()
        assert [r["count"] for r in parts] == [len(prints)]


def test_tokens(spark, odd_docs):
    tokenizer = byte_bpe.Tokenizer(RANKS)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})
    draw = random.Random(1)
    texts = ["".join(draw.choice("ab's tre 'llvemd\n\t 12é!'  zzz\xa0日本") for _ in range(draw.randrange(30))) for _ in range(3000)]
    texts += ["the" * 3000, "a" * 5000, "it's", "<|endoftext|>", ""]
    coded = tokenizer.encode(pa.array(texts))
    assert coded.field("ids").to_pylist() == [library.encode_ordinary(t) for t in texts]
    assert tokenizer.decode(coded).to_pylist() == [t.encode() for t in texts]
    for r in byte_bpe.token_digests(odd_docs, RANKS).join(odd_docs.select("doc_id", "text").distinct(), "doc_id").collect():
        assert r.n_tokens == len(library.encode_ordinary(r.text or ""))
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert byte_bpe.token_digests(empty(spark), RANKS).count() == 0
    short = byte_bpe.replace_texts(odd_docs, RANKS)
    assert short.columns == [c for c in odd_docs.columns if c != "text"] + ["tokens"]
    assert sorted(map(str, short.collect())) == sorted(map(str, byte_bpe.encode(odd_docs, RANKS).drop("text").collect()))


def test_languages(spark, sf01, odd_docs):
    found = language_id.language_id(spark, sf01)
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    held = found.filter("held_out").join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held) > 0
    got = {r.doc_id: r for r in language_id.identify(odd_docs, language_id.learn(odd_docs)).collect()}
    assert {got[d].lang_pred for d in (20, 21, 22)} == {"und"} and got[0].lang_pred == "en"
    assert {r.lang_pred for r in language_id.identify(odd_docs, language_id.learn(empty(spark))).collect()} == {"und"}


def test_pipeline_fills_missing_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = docs.withColumn("lang", mixing.F.expr("if(doc_id % 5 = 0, null, lang)"))
    got = corpus_pipeline.keep_known_languages(spark, docs, sf001)
    assert got.columns == docs.columns and got.filter("doc_id % 5 = 0").count() > 0 and got.filter("lang is null").count() == 0


def test_mix(spark, odd_docs):
    mass = np.array([[4.0, 1.0], [2.0, 3.0]])
    fit = mixing.rake(mass, [np.array([0.5, 0.5]), np.array([0.3, 0.7])])
    assert np.allclose(fit.sum(axis=1), 0.5) and np.allclose(fit.sum(axis=0), [0.3, 0.7])
    targets = {"source": {"a": 0.5, "b": 0.5}}
    even = spark.range(4000).selectExpr("id doc_id", "if(id % 4 = 0, 'b', 'a') source")
    got = mixing.mix(even, {"source": even["source"]}, mixing.F.lit(10), targets).groupBy("source").agg({"weight": "sum"}).collect()
    assert np.allclose([r[1] for r in got], 3000)  # the large source stays whole, the small one is repeated
    for docs in (odd_docs, empty(spark)):
        assert mixing.mix(docs, mixing.document_categories(docs), byte_bpe.token_count(spark, docs["text"], RANKS)).count() == docs.count()


def test_small_groups_cost_the_others_nothing(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "case when id < 2 then 'rare' when id % 4 = 0 then 'b' else 'a' end source")
    got = mixing.mix(docs, {"source": docs["source"]}, mixing.F.lit(10), exponent=0.5)
    found = {r.source: r for r in got.groupBy("source").agg({"uses": "avg", "weight": "avg"}).collect()}
    assert np.allclose(found["a"]["avg(weight)"], 1) and got.filter("uses < 1").count() == 0
    assert abs(found["b"]["avg(uses)"] - 3**0.5) < 0.03 and found["rare"]["avg(uses)"] > 50


@pytest.mark.parametrize("in_memory", [1000, 0])
def test_rare_values_have_their_own_share(spark, in_memory):
    docs = spark.range(25_000).selectExpr("id doc_id", "if(id % 2 = 0, 'big', concat('s', id div 2 % 125)) source", "if(id % 3 = 0, 'x', 'y') lang")

    def shares(**options):
        got = mixing.mix(docs, {"source": docs["source"], "lang": docs["lang"]}, mixing.F.lit(10), in_memory=in_memory, **options)
        sums = {r.source: r[1] for r in got.groupBy("source").agg({"weight": "sum"}).collect()}
        return {k: v / sum(sums.values()) for k, v in sums.items()}

    got = shares()
    assert np.isclose(got["big"], 0.5**0.9 / (0.5**0.9 + 125 * 0.004**0.9), atol=1e-4) and np.isclose(got["s7"], (1 - got["big"]) / 125, atol=1e-4)
    got = shares(targets={"source": {"big": 0.5, "s1": 0.3, "s2": 0.1}})
    assert np.allclose([got["big"], got["s1"], got["s2"], got["s3"]], [0.5, 0.3, 0.1, 0.1 / 123], atol=1e-4)


def test_languages_without_spaces_weigh_their_tokens(spark):
    docs = spark.createDataFrame([(1, "日本語の文章には空白がない。" * 20, "ja", "a"), (2, "a short text", "en", "a"), (3, None, "en", "a")], "doc_id long, text string, lang string, source string")
    got = mixing.mix(docs, mixing.document_categories(docs), byte_bpe.token_count(spark, docs["text"], RANKS)).collect()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.Tokenizer(RANKS).ranks, special_tokens={})
    assert {r.doc_id: r.n_tokens for r in got} == {r.doc_id: len(library.encode_ordinary(r.text or "")) for r in got}


def test_pipeline_keeps_all_documents_when_balancing(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = corpus_pipeline.balance(spark, docs, sf001)
    assert got.count() == docs.count() and got.filter("training_uses < 1 or training_uses is null").count() == 0


def test_tokens_come_as_often_as_training_takes_them(spark):
    docs = spark.createDataFrame([(1, "often", 3), (2, "once", 1)], "doc_id long, text string, training_uses long")
    got = corpus_pipeline.tokenise(spark, docs, "").collect()
    assert sorted((r.doc_id, r.training_use) for r in got) == [(1, 1), (1, 2), (1, 3), (2, 1)]
    assert len({tuple(r.ids) for r in got}) == 2


def test_source_mix_lifts_small_groups(spark, sf001):
    got = mixing.source_mix(spark, sf001, RANKS)
    assert got.filter("uses > 1").count() > got.count() / 4


def test_pipeline_keeps_odd_bytes_and_extra_columns(spark, sf001, tmp_path):
    extra = {c: f"{c} " for c in ("found", "n_lines", "component_id", "uses", "row", "others", "tokens")}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumns({c: mixing.F.lit(v) for c, v in extra.items()})
    broken = mixing.F.expr("case when doc_id = 1 then cast(concat(X'FF', cast(text as binary)) as string) when doc_id % 50 = 2 then null else text end")
    docs.withColumn("text", broken).write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert {(*r,) for r in got.select(*extra).distinct().collect()} == {tuple(extra.values())}
    once = got.filter("training_use = 1")
    assert 100 < once.count() < docs.count() and got.filter("training_uses < 1 or size(ids) != size(ends)").count() == 0
    assert got.count() == once.agg({"training_uses": "sum"}).first()[0]
    nothing = tmp_path / "empty"
    docs.limit(0).write.parquet(str(nothing / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(nothing)).count() == 0


def test_only_crowded_buckets_are_copied(spark):
    vectors = np.random.RandomState(3).standard_normal((400, 8)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    small, large = (nearest_neighbours.nearest(df, df["vec_id"] % 50 == 0, block=n) for n in (20, 1000))
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


def test_shards(spark, odd_docs):
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names)
    sizes = np.bincount(table)
    assert sizes.max() - sizes.min() <= 1
    fewer = sharding.lookup_table(names[:-1])
    assert np.mean([a != b for a, b in zip(table, fewer) if a != 9]) < 0.1
    assert sharding.assign_shards(odd_docs, names).filter("shard is null").count() == 0
    assert sharding.assign_shards(odd_docs, names).count() == odd_docs.count() and sharding.assign_shards(empty(spark), names).count() == 0


def test_shards_hold_whole_documents(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = sharding.document_shards(spark, sf001, 4)
    assert got.columns == [*docs.columns, "slot", "shard"] and {f.split("/")[-2] for f in got.inputFiles()} == {f"shard=shard-{i:05d}" for i in range(4)}
    assert got.count() == docs.count() and got.select(*docs.columns).exceptAll(docs).count() == 0
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        sharding.write_shards(sharding.assign_shards(docs.repartition(8), ["all"]), str(tmp_path / "one"))
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "one/shard=all").glob("*.parquet"))) > 1


def test_neighbours(spark):
    draw = np.random.RandomState(2)
    vectors = draw.standard_normal((600, 16)).astype(np.float32)
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (650, [0.0] * 16), (700, [float("nan")] * 16), (750, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours.nearest(df, df["vec_id"] % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -9
        best = np.lexsort((np.arange(600), -scores))[:5].tolist()
        own = [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)]
        assert len(own) == 5 and (not 100 <= q < 300 or own == best)
        hits += len(set(own) & set(best))
    assert hits >= 0.9 * 60 and len(got) == 60
    few = df.filter("vec_id in (0, 1, 2)")
    assert [r.rank for r in nearest_neighbours.nearest(few, few["vec_id"] == 0).collect()] == [1, 2]
    assert nearest_neighbours.nearest(df.limit(0), df["vec_id"] == 0).count() == 0


def test_archive_audit(spark, tmp_path):
    pages = [(f"http://example.com/{i}", f"<p>{'x' * (i % 7 * 900)}\r\n{i}</p>" if i % 9 else None) for i in range(400)]

    def replica(name, rows):
        path = str(tmp_path / name)
        df = spark.createDataFrame(rows, "url string, body string").coalesce(1)
        warc_audit.write_warc(df.select(warc_audit.warc_records(df["url"], df["body"], "2024-01-01T00:00:00Z")), path)
        return warc_audit.record_digests(spark, path, r"part-\d+")

    good = replica("good", pages)
    bad = replica("bad", [(u, b.replace("p>", "q>") if i in (7, 301) else b) for i, (u, b) in enumerate(pages)][:-1])
    found = warc_audit.audit(good, bad, range_bytes=4096, fan_out=4).collect()
    assert sorted((r.uri[19:], r.status) for r in found) == [("301", "changed"), ("399", "missing"), ("7", "changed")]
    lost = replica("lost", pages[:5] + pages[6:])
    assert [(r.uri[19:], r.status) for r in warc_audit.audit(good, lost, range_bytes=4096, fan_out=4).collect()] == [("5", "missing")]
    assert warc_audit.audit(good, good).count() == 0 and warc_audit.audit(good.limit(0), good.limit(0)).count() == 0
