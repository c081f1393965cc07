"""Nearest vectors against brute force, with equal, zero and broken vectors."""

import numpy as np
from pyspark.sql import functions as F

from lakecheck.llm.neighbours import nearest


def test_nearest_finds_what_brute_force_finds(spark):
    random = np.random.default_rng(4)
    centres = random.standard_normal((8, 16)) * 3
    vectors = [(centres[i % 8] + random.standard_normal(16)).tolist() for i in range(600)]
    vectors[100:140] = [vectors[100]] * 40
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [1.0] * 3]
    rows = [*enumerate(vectors), *((1000 + i * 10, v) for i, v in enumerate(odd))]
    got = {}
    for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, 5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 600, 10))
    v, hits = np.array(vectors), 0
    for q, found in got.items():
        far = np.sqrt(((v - v[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(len(v)), far)) if i != q][:5]
        assert sorted(found) == [1, 2, 3, 4, 5]
        hits += len(set(want) & {i for i, _ in found.values()})
        assert all(abs(far[i] - score) < 1e-12 for i, score in found.values())
    assert hits >= 0.95 * 5 * len(got)
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).collect() == []
