"""Whitening against exact sums and a plain double-precision solution."""

import math

import numpy as np
import pytest

from lakecheck.llm.whitening import eigenvectors, levels_of, whiten, fit, whitened_embeddings


def random_symmetric(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return (q * values) @ q.T, q


@pytest.mark.parametrize("values", [
    np.linspace(9, 1, 20), 10.0 ** -np.arange(12), np.r_[5.0, 5 - 1e-9, 5 - 3e-9, 2, 1, 1, 1, 0.5], np.r_[3.0, 3 - 1e-5, 1, 0, 0], np.ones(6), np.zeros(3), np.array([7.0]),
])
def test_eigenvectors_have_double_precision(values):
    a, _ = random_symmetric(values)
    a = (a + a.T) / 2
    found, x = eigenvectors(a)
    assert np.all(np.diff(found) <= 1e-14 * max(values))
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-14 * len(values) * max(values.max(), 1e-300))
    assert np.abs(x.T @ x - np.eye(len(x))).max() < 1e-13
    assert np.abs(a @ x - x * found).max() <= 1e-14 * len(values) * values.max()


def check(rows, got, scale=64, offset=1_000_000):
    """``rows`` are ids with vectors that take part."""
    x = {i: tuple(math.floor(scale * c) + offset for c in v) for i, v in rows}
    fitted = sorted(set(x.values()))
    n, sums = len(fitted), [sum(c) for c in zip(*fitted)]
    assert {r.n for r in got} == {n}
    assert {(r.vec_id, r.deviation) for r in got} == {(i, sum((n * c - s) ** 2 for c, s in zip(v, sums))) for i, v in x.items()}
    centred = np.array([[c - s / n for c, s in zip(v, sums)] for v in fitted])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    white = {}
    for r in got:
        white.setdefault(r.component, {})[r.vec_id] = r.whitened
        assert abs(r.explained / (values[-r.component] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9
    for component, found in white.items():
        axis = vectors[:, -component] / math.sqrt(values[-component])
        want = {i: float(np.array([c - s / n for c, s in zip(v, sums)]) @ axis) for i, v in x.items()}
        sign = 1 if sum(found[i] * want[i] for i in want) > 0 else -1
        assert sorted(found) == sorted(want) and max(abs(sign * found[i] - want[i]) for i in want) < 1e-8
    return white


def test_whitened_embeddings_equal_a_plain_solution(spark, data_dir):
    folder = str(data_dir / "odd")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    rows = [(i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    white = check(rows, whitened_embeddings(spark, folder).collect())
    assert sorted(white) == list(range(1, 17))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [-4.0, 2.0]), (4, [0.0, 2.0]), (None, [0.5, 2.0])]
    odd = [(5, None), (6, []), (7, [nan, 1.0]), (8, [1.0, inf]), (9, [None, 1.0]), (10, [1.0, 2.0, 3.0]), (11, [1e300, 0.0])]
    levels = levels_of(spark.createDataFrame([(*r, 1) for r in good + odd], "vec_id long, embedding array<double>, x int").repartition(3))
    fitted = fit(levels)
    assert fitted.n == 4 and fitted.axes.shape == (2, 1)  # the second direction has no variance
    got = whiten(levels, fitted, "vec_id").collect()
    assert {r.vec_id for r in got} == {1, 2, 3, 4, None} and all(len(r.whitened) == 1 for r in got)
    one = levels_of(spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>"))
    assert [(r.deviation, r.whitened) for r in whiten(one, fit(one), "vec_id").collect()] == [(0, [])] * 3
    assert fit(levels_of(spark.createDataFrame([], "vec_id long, embedding array<float>"))) is None
