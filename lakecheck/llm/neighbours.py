"""Nearest vectors, searched in a few projected dimensions.

Random projections with normal weights are stable: divided by a pair's true distance, its squared
projected distance follows a chi-squared law. So once the next projected neighbour is farther away than
the law allows for a vector as near as the worst one found, the search may stop. A kd-tree over the
projections cuts the vectors into cells, one task each, and each cell into leaves. A query first
searches its own cell; what it finds there bounds the search in the others, and most need no visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.llm.tables import settled

#: Projected dimensions (even), and the share of true neighbours that the stopping test keeps.
PROJECTED, CONFIDENCE = 6, 0.99
#: Vectors in a cell and in a leaf; borders of cells come from a sample of so many vectors.
CELL, LEAF, SAMPLE = 8192, 256, 50_000


def chi_square_bound(confidence: float = CONFIDENCE, degrees: int = PROJECTED) -> float:
    """The value that a chi-squared variable with an even number of degrees stays under this often."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - above < confidence else (low, x)
    return high


BOUND = chi_square_bound()


def projection(dimensions: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, PROJECTED))


def split(points: np.ndarray, depth: int) -> np.ndarray:
    """Borders of a kd-tree of this depth, ``(axis, value)`` by node; node ``i`` has children ``2i + 1`` and ``2i + 2``."""
    nodes = np.zeros((2**depth - 1, 2))
    parts = {0: points}
    for i in range(len(nodes)):
        part = parts.pop(i)
        axis = int(np.argmax(np.ptp(part, 0))) if len(part) else 0
        value = float(np.median(part[:, axis])) if len(part) else 0.0
        nodes[i] = axis, value
        right = part[:, axis] > value
        parts[2 * i + 1], parts[2 * i + 2] = part[~right], part[right]
    return nodes


def leaf_of(nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
    at = np.zeros(len(points), np.int64)
    for _ in range(int(math.log2(len(nodes) + 1))):
        axis, value = nodes[at, 0].astype(int), nodes[at, 1]
        at = 2 * at + 1 + (points[np.arange(len(points)), axis] > value)
    return at - len(nodes)


def boxes(nodes: np.ndarray) -> np.ndarray:
    """``(low, high)`` of each leaf in every dimension."""
    out = np.tile(np.array([-np.inf, np.inf]), (2 * len(nodes) + 1, PROJECTED, 1))
    for i, (axis, value) in enumerate(nodes):
        for child, side in ((2 * i + 1, 1), (2 * i + 2, 0)):
            out[child] = out[i]
            out[child, int(axis), side] = value
    return out[len(nodes):]


def box_distance(box: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    return (np.maximum(0, np.maximum(box[..., 0] - point, point - box[..., 1])) ** 2).sum(-1)


def search(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, limits: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and distances of its ``k`` nearest in one cell, nearest first.

    ``limits`` are distances beyond which a neighbour is of no use.
    """
    matrix = projection(vectors.shape[1])
    points = vectors @ matrix
    nodes = split(points, max(0, math.ceil(math.log2(max(1, len(points) / LEAF)))))
    leaf = leaf_of(nodes, points)
    order = np.argsort(leaf, kind="stable")
    bounds = np.searchsorted(leaf[order], np.arange(len(nodes) + 2))
    box = boxes(nodes)
    for query, at, limit in zip(queries, queries @ matrix, limits):
        found, far = (np.zeros(0, np.int64), np.zeros(0)), limit
        near = box_distance(box, at)
        for i in np.argsort(near):
            if near[i] > far * far * BOUND:
                break  # no vector that would still count projects so far away, up to the chosen confidence
            own = order[bounds[i] : bounds[i + 1]]
            own = own[((points[own] - at) ** 2).sum(1) <= far * far * BOUND]
            exact = np.sqrt(((vectors[own] - query) ** 2).sum(1))
            all_ids, all_far = np.r_[found[0], ids[own]], np.r_[found[1], exact]
            best = np.lexsort((all_ids, all_far))[:k]
            found = all_ids[best], all_far[best]
            if len(best) == k:
                far = min(limit, found[1][-1])
        yield found


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row where ``is_query`` is true, by Euclidean distance.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id. Fewer rows come back only if
    there are fewer vectors. Rows without an id, and vectors that are null, zero, of an uncommon length or
    with a null, NaN or infinite part, take no part. Rows that repeat an id are separate vectors, except
    that none is its own id's neighbour. The stopping test misses about one neighbour in a hundred.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("query")
    ).filter(
        "vec_id is not null and v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)"
    )
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("v") == lengths.n).withColumn("key", F.xxhash64("v"))
    # Of equal vectors, only the k + 1 with the smallest ids can be among the k nearest of anything.
    same = Window.partitionBy("key", "v").orderBy("vec_id")
    kept = settled(rows.select("vec_id", "key", "v").withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1).drop("n"))
    queries = settled(rows.filter("query").select("vec_id", "key", "v"))
    different = queries.groupBy("key", "v").agg(F.lit(1).alias("one")).select("key", "v")

    count = kept.count()
    sample = kept.select("v", F.xxhash64("vec_id").alias("at")).orderBy("at").limit(SAMPLE).select("v").toArrow()["v"]
    points = _matrix(sample) @ projection(lengths.n)
    cells = spark.sparkContext.broadcast(split(points, max(0, math.ceil(math.log2(max(1, count / CELL))))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch["v"])
            cell = leaf_of(cells.value, v @ projection(v.shape[1])) if len(v) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The other cells where a query may still find something."""
        box = boxes(cells.value)
        for batch in batches:
            v, far = _matrix(batch["v"]), batch["far"].to_numpy()
            at = v @ projection(v.shape[1]) if len(v) else v
            reached = [np.flatnonzero(box_distance(box, p) <= f * f * BOUND) for p, f in zip(at, far)]
            reached = [c[c != own] for c, own in zip(reached, batch["cell"].to_numpy())]
            row = np.repeat(np.arange(len(v)), [len(c) for c in reached])
            part = batch.select(["key", "v", "far"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.concatenate([np.zeros(0, np.int64), *reached]))], ["key", "v", "far", "cell"])

    def in_cell(data: pa.Table, asked: pa.Table) -> pa.Table:
        found = list(search(data["vec_id"].to_numpy(), _matrix(data["v"]), _matrix(asked["v"]), asked["far"].to_numpy(), k + 1)) if len(data) and len(asked) else []
        if not found:
            return pa.table({"key": pa.array([], pa.int64()), "cell": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        sizes = [len(f[0]) for f in found]
        return pa.table({
            "key": np.repeat(asked["key"].to_numpy(), sizes), "cell": np.repeat(asked["cell"].to_numpy(), sizes),
            "vec_id": np.concatenate([f[0] for f in found]), "score": np.concatenate([f[1] for f in found]),
        })

    data = kept.select("vec_id", "v").mapInArrow(place, "vec_id long, v array<double>, cell long").groupBy("cell")
    asked = settled(different.withColumn("far", F.lit(float("inf"))).mapInArrow(place, "key long, v array<double>, far double, cell long"))
    result = "key long, cell long, vec_id long, score double"
    first = settled(data.cogroup(asked.groupBy("cell")).applyInArrow(in_cell, result))
    far = first.groupBy("key").agg(F.max("score").alias("worst"), F.count("*").alias("n"))
    more = (
        asked.drop("far").join(far, "key", "left")
        .select("key", "v", F.expr(f"if(coalesce(n, 0) = {k + 1}, worst, double('infinity'))").alias("far"), "cell")
        .mapInArrow(visit, "key long, v array<double>, far double, cell long")
    )
    found = first.union(data.cogroup(more.groupBy("cell")).applyInArrow(in_cell, result)).drop("cell")
    by_distance = Window.partitionBy("key").orderBy("score", "vec_id")
    lists = (
        found.withColumn("n", F.row_number().over(by_distance)).filter(F.col("n") <= k + 1)
        .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("found"))
    )
    return (
        queries.select(F.col("vec_id").alias("query_id"), "key").join(lists, "key")
        .select("query_id", F.posexplode(F.expr(f"slice(filter(found, f -> f.vec_id <> query_id), 1, {k})")).alias("pos", "f"))
        .select("query_id", (F.col("pos") + 1).alias("rank"), "f.vec_id", "f.score")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as one array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
