import random

import numpy as np
from pyspark.sql import functions as F

from lexitally.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, row string, anchor int"


def brute_force(rows, every):
    """The same triples by plain loops over all pairs."""
    usable = [
        (n, i, [int(np.floor(256 * x)) for x in v], y)
        for n, (i, v, y) in enumerate(rows)
        if i is not None and y is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)
    ]
    found = []
    for n, i, v, y in usable:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for m, j, w, z in usable if m != n and len(w) == len(v))
        for score, j, _ in [s for s in scored if s[2] == y][:5]:
            fitting = [s for s in scored if s[2] != y and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found += [(i, j, r, k, -score, -s) for r, (s, k, _) in enumerate(fitting[:3], 1)]
    return sorted(found)


def mined(spark, rows, every=3):
    table = spark.createDataFrame([(*row, "r", 1) for row in rows], SCHEMA)
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % every == 0).collect()))


def some_rows(n, size, labels, seed=3):
    rnd = random.Random(seed)
    # Few distinct values, so that many scores are equal.
    return [(i, [rnd.choice((-0.25, 0.0, 0.5, 0.75)) for _ in range(size)], rnd.randrange(labels)) for i in range(n)]


def test_strassen_is_exact_for_any_shape():
    rnd = np.random.default_rng(5)
    for shape in ((1, 1, 1), (70, 67, 131), (64, 64, 64), (129, 33, 40), (5, 0, 7)):
        a, b = rnd.integers(-(2**20), 2**20, shape[:2]), rnd.integers(-(2**20), 2**20, shape[1:])
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", 30)
    rows = some_rows(150, 6, 3)
    expected = brute_force(rows, 3)
    assert len(expected) > 100
    assert mined(spark, rows) == expected


def test_odd_vectors_and_repeated_rows(spark):
    rows = some_rows(40, 3, 2) + [
        (41, None, 1), (42, [0.5, None, 0.5], 1), (45, [0.5, float("nan"), 0.5], 1), (48, [float("inf")] * 3, 0),
        (None, [0.5] * 3, 1), (51, [0.5] * 3, None), (54, [], 0), (57, [], 0), (58, [], 1), (60, [0.5, 0.5], 1), (61, [0.5, 0.75], 1),
    ]
    rows += some_rows(40, 3, 2)[:5]
    assert mined(spark, rows) == brute_force(rows, 3)


def test_one_label_and_empty_tables_have_no_negatives(spark):
    assert mined(spark, some_rows(20, 3, 1)) == []
    assert mined(spark, []) == []
