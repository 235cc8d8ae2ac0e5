"""Hard negatives against a brute-force search, on made-up vectors."""

import math

import numpy as np
import pytest

from sluice.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, is_anchor):
    """``rows``: id, label and whole-number components."""
    found = []
    for a, label, v in rows:
        if is_anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, other, w in rows if i != a)
            for p, i, _ in [r for r in scored if r[2]][:5]:
                fits = [(n, j) for n, j, same in scored if not same and -80 * p <= -100 * n <= -100 * p][:5]
                found += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [7, 1 << 16])
def test_against_brute_force(spark, block):
    draw = np.random.RandomState(1)
    vectors = draw.choice([-0.5, 0.25, 0.3, 1.0], (500, 6))  # many equal scores
    vectors[200:320] = vectors[200]
    labels = np.where(np.arange(500) < 180, 1, draw.randint(0, 4, 500))
    rows = [(i, v.tolist(), int(n), "x") for i, (v, n) in enumerate(zip(vectors, labels))]
    odd = [(500, None, 1, "x"), (510, [1.0, None] * 3, 1, "x"), (520, [float("nan")] * 6, 1, "x"), (530, [0.5] * 6, None, "x"), (None, [0.5] * 6, 1, "x")]
    odd += [(540, [2.0, 1.0], 2, None), (540, [2.0, 1.0], 2, None), (550, [1.0] * 9, 2, None), (560, [], 3, None), (570, [0.0] * 6, 8, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    got = hard_negatives.mine(docs, docs["vec_id"] % 10 == 0, block=block).collect()
    whole = [(i, n, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, n, _ in rows + [odd[5], *odd[7:]]]
    assert sorted(map(tuple, got)) == brute_force(whole, lambda i: i % 10 == 0) and len(got) > 500


def test_without_rows(spark):
    docs = spark.createDataFrame([(100, [1.0], 1, None), (1, [1.0], 1, None)], SCHEMA)
    for few in (docs, docs.limit(0)):
        assert hard_negatives.mine(few, few["vec_id"] == 100).count() == 0


def test_large_components_stay_exact():
    a = np.array([[1 << 30, 3]])
    assert hard_negatives.inner_products(a, a).tolist() == [[(1 << 60) + 9]]
