"""Whitens vectors: directions of their spread become uncorrelated, each with variance 1.

Spark sums up products of centred vectors. Their covariance is small enough for one machine: its
eigenvectors are first found in single precision and then corrected by a few matrix products in double
precision (Ogita and Aishima), each of which doubles the number of right digits. Directions whose
eigenvalues lie too close together for that are separated by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Vectors are rounded down to steps of 1 / SCALE and shifted by OFFSET.
SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: Eigenvalues closer than this, relative to the largest entry, are always separated by themselves.
CLOSE = 1e-10
#: Vectors in one matrix product.
BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """Fitted to ``n`` different whole-number vectors with the given ``sums``.

    ``axes`` has a column for each component: its eigenvector over the root of its eigenvalue. ``explained``
    is each one's share of the whole variance; ``identity_error`` says how far the covariance of the whitened
    vectors is from the identity, at most.
    """

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their eigenvectors as columns, to double precision."""
    size = np.abs(matrix).max(initial=0.0)
    if size == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)[:, ::-1]
    for _ in range(rounds):
        r = np.eye(len(a)) - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        unsure = 2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(r))
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= max(unsure, CLOSE)
        x = x + x @ np.where(near, r / 2, (s + r * values[None, :]) / np.where(near, 1, gaps))
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        separate(a, x, values, max(unsure, CLOSE))
        if unsure < 1e-13 * len(a):
            break
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order] / np.linalg.norm(x[:, order], axis=0)


def separate(a: np.ndarray, x: np.ndarray, values: np.ndarray, unsure: float) -> None:
    """Turns the columns of each cluster of near eigenvalues into eigenvectors, by a problem of the cluster's size."""
    borders = np.flatnonzero(-np.diff(values) > unsure) + 1
    for own in np.split(np.arange(len(values)), borders):
        if len(own) > 1:
            part = np.linalg.qr(x[:, own])[0]
            middle = values[own].mean()  # what remains without it shows the small differences
            x[:, own] = part @ np.linalg.eigh(part.T @ (a @ part - middle * part))[1][:, ::-1]


def fit(levels: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct vectors in column ``x``; None without any.

    Components whose variance is zero are left out, so there may be fewer than asked for.
    """
    total = added(levels, lambda x: np.c_[len(x), [x.sum(0)]].astype(float))
    if total is None:
        return None
    centre = np.rint(total[0, 1:] / total[0, 0]).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        """Row 0: the number of vectors and their sums; the others: sums of products. Whole numbers, so any order gives the same."""
        y = np.c_[np.ones(len(x)), x - centre]
        return y.T @ y

    total = added(levels.select("x").distinct(), products)
    n, off = int(total[0, 0]), total[0, 1:]
    covariance = total[1:, 1:] / n - np.outer(off / n, off / n)
    values, vectors = eigenvectors(covariance)
    kept = np.flatnonzero(values[:components] > 1e-12 * max(values[0], 0))
    axes = vectors[:, kept] / np.sqrt(values[kept])
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(kept))).max(initial=0.0)
    sums = tuple(int(s) + n * int(c) for s, c in zip(off, centre))
    return Whitening(n, sums, axes, values[kept] / max(np.trace(covariance), 1e-300), float(error))


def added(levels: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``measure`` over blocks of vectors, a matrix of a size that doesn't grow with the rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                total = total + measure(matrix(batch["x"][first : first + BLOCK]))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"])

    def add_up(parts: pa.Table) -> pa.Table:
        return pa.table({"i": parts["i"][:1], "row": pa.array([matrix(parts["row"]).sum(0)], pa.list_(pa.float64()))})

    schema = "i int, row array<double>"
    rows = levels.select("x").mapInArrow(partial, schema).groupBy("i").applyInArrow(add_up, schema).toArrow().sort_by("i")
    return matrix(rows["row"]) if len(rows) else None


def whiten(levels: DataFrame, fitted: Whitening, id_col: str) -> DataFrame:
    """Each row's ``deviation`` and ``whitened`` vector.

    The deviation is the squared distance of n times the vector from the sums, a whole number without rounding.
    """
    sums, n = np.array(fitted.sums, object), fitted.n
    centre = (sums // n).astype(np.int64)
    off = (sums - n * centre.astype(object)).astype(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = matrix(batch["x"]) - centre
            exact = y if np.abs(y).max(initial=0) < min(2**62 // (n * y.shape[1] + 1), 2**24) else y.astype(object)
            squares = n * n * (exact * exact).sum(1).astype(object) - 2 * n * (exact @ off).astype(object) + sum(int(o) ** 2 for o in off)
            white = (y - off / n) @ fitted.axes
            yield pa.RecordBatch.from_arrays(
                [batch[id_col], pa.array([str(s) for s in squares], pa.string()), pa.array(list(white), pa.list_(pa.float64()))], [id_col, "deviation", "whitened"])

    kind = levels.schema[id_col].dataType.simpleString()
    return levels.select(id_col, "x").mapInArrow(project, f"`{id_col}` {kind}, deviation string, whitened array<double>").withColumn(
        "deviation", F.expr("try_cast(deviation as decimal(38, 0))"))


def matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def levels_of(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col`` and ``x``, the vector in whole steps.

    Vectors take no part if they are null or empty, hold a null, NaN, infinite or very large part (10^15), or
    have another length than most (of equally common lengths, the smallest counts).
    """
    v: Column = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col), v.alias("v")).filter("size(v) > 0 and forall(v, c -> c is not null and not isnan(c) and abs(c) < 1e15)")
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("v") == (common["n"] if common else 0)).select(id_col, F.expr(f"transform(v, c -> cast(floor({SCALE} * c) as long) + {OFFSET}L)").alias("x"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each vector and component; deviations beyond 64 bits are null."""
    levels = levels_of(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    fitted = fit(levels)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(e)) for e in fitted.explained])
    return whiten(levels, fitted, "vec_id").select("vec_id", "deviation", F.posexplode("whitened").alias("pos", "white")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"), F.col("white").alias("whitened"),
        F.element_at(shares, F.col("pos") + 1).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
