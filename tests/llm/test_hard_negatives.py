"""Hard negatives against brute force with Python's whole numbers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecheck.llm import hard_negatives as module
from lakecheck.llm.hard_negatives import Packing, hard_negatives, scores


@pytest.mark.parametrize("low,high,dimensions", [(-130, 140, 64), (-3, 2, 5), (0, 0, 4), (10, 17, 3), (-90_000, 80_000, 16), (-(2**26), 2**26, 8)])
def test_packed_products_are_exact(low, high, dimensions):
    r = np.random.default_rng(3)
    a, v = r.integers(low, high + 1, (7, dimensions)), r.integers(low, high + 1, (11, dimensions))
    a[0], v[0], v[1] = low, low, high
    want = [[sum(int(p) * int(q) for p, q in zip(x, y)) for y in v] for x in a]
    assert scores(a, v, Packing(low, high, dimensions)).tolist() == want


def brute(rows, anchors, positives=5, negatives=5):
    out = set()
    x = [(i, label, [math.floor(256 * c) for c in v]) for i, v, label in rows]
    for i, label, v in {(i, label, tuple(v)) for i, label, v in x if i in anchors}:
        ranked = sorted((-sum(p * q for p, q in zip(v, w)), j, other == label) for j, other, w in x if j != i)
        for ps, p, _ in [r for r in ranked if r[2]][:positives]:
            fits = [r for r in ranked if not r[2] and -80 * ps <= -100 * r[0] <= -100 * ps]
            out |= {(i, p, rank + 1, j, -ps, -s) for rank, (s, j, _) in enumerate(fits[:negatives])}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "ANCHORS", 12)  # several blocks of anchors
    r = random.Random(5)
    centres = [[r.gauss(0, 1) for _ in range(8)] for _ in range(3)]
    rows = [(i, [0.3 * (c + r.gauss(0, 0.5)) for c in centres[i % 3]], r.choice([i % 3, 7])) for i in range(300)]
    rows[50:90] = [(i, rows[50][1], i % 2) for i in range(50, 90)]  # ties
    rows += [(0, rows[0][1], rows[0][2]), (10, rows[11][1], 1)]  # repeated ids
    odd = [(500, None, 1), (510, [1.0] * 8, None), (None, [1.0] * 8, 1), (520, [float("nan")] * 8, 1), (530, [None] * 8, 1), (540, [1.0], 1), (550, [float("inf")] * 8, 1)]
    table = spark.createDataFrame([(*t, 0) for t in rows + odd], "vec_id long, embedding array<double>, label int, rank int").repartition(4)
    got = {tuple(t) for t in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()}
    assert got == brute(rows, set(range(0, 300, 10)))
    assert len(got) > 100


def test_tables_without_anchors_or_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert hard_negatives(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 1)], schema), F.lit(False)).collect() == []
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 1)], schema), F.lit(True)).collect() == []
