"""Runs of repeated words against a brute-force search, on made-up rows."""

import hashlib
import random

import numpy as np
import pytest

from sluice.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string"


def brute_force(words):
    """All maximal runs, by trying every period at every place."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q) and not any((i, j + q - i) == (s, n) for s, n, _ in found):
                found.add((i, j + q - i, q))
            i = max(j, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(draw):
    """Words with loops of several periods, some inside one another."""
    words = []
    for _ in range(draw.randrange(1, 8)):
        part = [draw.choice("ab") for _ in range(draw.randrange(1, 9))]
        if draw.random() < 0.3:
            part = part[:2] * 5 + part
        words += part * draw.choice([1, 1, 3, 4, 5, 9]) + part[: draw.randrange(len(part))]
    return words


def test_all_runs_are_found():
    draw = random.Random(3)
    for _ in range(1500):
        words = looping(draw)
        got = periodic_runs.runs(np.unique(words, return_inverse=True)[1], 6, 4)
        assert [tuple(r) for r in np.stack(got).T] == brute_force(words), words


def test_documents(spark):
    draw = random.Random(4)
    rows = [(i, "\t ".join(looping(draw)), "x") for i in range(60)]
    rows += [(100, None, None), (101, "", "x"), (102, "one two", "x"), (103, "é à " * 90_000, "x"), (103, "é à " * 90_000, "x"), (None, "z\n" * 7, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = periodic_runs.collapse_runs(docs).collect()
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert len(got) == len(rows)
    for r, (doc_id, text, _) in zip(got, rows):
        words = (text or "").split()
        want = brute_force(words) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {j for s, n, q in want for j in range(s + q, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.doc_id, r.n_words, r.text, [tuple(x) for x in r.runs]) == (doc_id, len(words), kept, want)
        d = digests[doc_id]
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in want).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest() and d.n_runs == len(want)
        s, n, q = min(want, key=lambda x: (-x[1], x[0], x[2])) if want else (None,) * 3
        assert (d.start, d.length, d.period, d.exponent_milli) == (s, n, q, n and 1000 * n // q)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(docs, min_periods=2)
