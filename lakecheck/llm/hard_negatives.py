"""Mines hard negatives: vectors of another label that score nearly as high as one of the same label.

Scores are inner products of whole numbers. The components of several vectors are shifted to be positive
and laid side by side in the bits of one number, so a single product with an anchor's component serves
them all; from the sum over components their exact scores are read back. The numbers stay below 2^53,
which doubles hold exactly, so a matrix product of doubles does the work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.llm.tables import settled

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
#: A negative scores between so many hundredths of the positive's score and so many.
LEAST, MOST = 80, 100
#: Anchors sent to all tasks at a time, and the anchors and vectors that are multiplied at once.
ANCHORS, ROWS, COLUMNS = 20_000, 1024, 4096
EXACT_BITS = 53


@dataclass(frozen=True)
class Packing:
    """How components from ``low`` to ``high`` are packed: ``fields`` of ``bits`` bits in one number."""

    low: int
    high: int
    dimensions: int

    @property
    def bits(self) -> int:
        return max(1, (self.dimensions * (self.high - self.low) ** 2).bit_length())

    @property
    def fields(self) -> int:
        return EXACT_BITS // self.bits


def scores(anchors: np.ndarray, vectors: np.ndarray, packing: Packing) -> np.ndarray:
    """All inner products of the rows of two arrays of whole numbers, exactly."""
    fields, bits, low = packing.fields, packing.bits, packing.low
    if fields < 1:  # too large for doubles
        return anchors @ vectors.T
    groups = -(-len(vectors) // fields)
    padded = np.full((fields * groups, vectors.shape[1]), low)
    padded[: len(vectors)] = vectors
    wide = sum((padded[f * groups : (f + 1) * groups] - low) << (f * bits) for f in range(fields))
    sums = ((anchors - low).astype(float) @ wide.T.astype(float)).astype(np.int64)
    out = np.concatenate([(sums >> (f * bits)) & ((1 << bits) - 1) for f in range(fields)], axis=1)[:, : len(vectors)]
    # Undo the shift: (a - low)(v - low) = a v - low a - low v + low^2
    return out + low * (anchors.sum(1)[:, None] + vectors.sum(1)[None, :]) - vectors.shape[1] * low * low


@dataclass
class Best:
    """The ``k`` best vectors so far for each of several searches, by score and then id."""

    k: int
    count: int

    def __post_init__(self) -> None:
        self.search, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.worst = np.full(self.count, np.iinfo(np.int64).min)
        self.worst_id = np.full(self.count, np.iinfo(np.int64).max)

    def add(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        better = (score > self.worst[search]) | ((score == self.worst[search]) & (ids < self.worst_id[search]))
        search, score, ids = (np.r_[old, new[better]] for old, new in ((self.search, search), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, search))
        search, score, ids = search[order], score[order], ids[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        kept = place < self.k
        self.search, self.score, self.id = search[kept], score[kept], ids[kept]
        full = place[kept] == self.k - 1
        self.worst[self.search[full]], self.worst_id[self.search[full]] = self.score[full], self.id[full]


def best_matches(rows: DataFrame, anchors: pa.Table, searches: pa.Table, same: bool, k: int, packing: Packing) -> DataFrame:
    """``search, vec_id, score``: for each search the ``k`` highest-scoring other vectors.

    ``searches`` names for each its ``anchor``, a row number of ``anchors``, and the ``low`` and ``high`` that a
    score must not leave; ``same`` says whether the label must be the anchor's or another.
    """
    sent = rows.sparkSession.sparkContext.broadcast((anchors, searches))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, searches = sent.value
        which, low, high = (searches[c].to_numpy() for c in ("anchor", "low", "high"))
        ids, labels, vectors = anchors["vec_id"].to_numpy()[which], anchors["label"].to_numpy()[which], matrix(anchors["x"])
        blocks = [slice(first, first + ROWS) for first in range(0, len(which), ROWS)]
        best = [Best(k, len(which[s])) for s in blocks]
        for batch in batches:
            for at in range(0, batch.num_rows, COLUMNS):
                part = batch.slice(at, COLUMNS)
                own, label, x = part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["x"])
                for s, found in zip(blocks, best):
                    different, back = np.unique(which[s], return_inverse=True)
                    score = scores(vectors[different], x, packing)[back]
                    fits = (score >= np.maximum(low[s], found.worst)[:, None]) & (score <= high[s][:, None])
                    fits &= ((label == labels[s][:, None]) == same) & (own != ids[s][:, None])
                    search, column = np.nonzero(fits)
                    found.add(search, score[search, column], own[column])
        for s, found in zip(blocks, best):
            yield pa.RecordBatch.from_arrays([pa.array(found.search + s.start), pa.array(found.id), pa.array(found.score)], ["search", "vec_id", "score"])

    found = rows.mapInArrow(find, "search long, vec_id long, score long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives``.

    Components count in steps of 1 / SCALE, rounded down, and a score is their inner product. Higher scores come
    first, then smaller ids. Positives are an anchor's best other vectors of its label. Their negatives have
    another label and score ``least`` to ``most`` hundredths of the positive. Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``. Rows take no part without an id or label, with a vector
    that is null or empty, holds a null, NaN, infinite or very large part (2^20), or has another length than most.
    Rows that repeat an id are separate vectors, but never a match of their own id; equal anchors count once.
    Anchors are handled in blocks, each compared with all vectors where they lie.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).filter("vec_id is not null and label is not null and size(v) > 0 and forall(v, c -> c is not null and not isnan(c) and abs(c) < 1048576)")
    lengths = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.min(F.array_min("v")).alias("low"), F.max(F.array_max("v")).alias("high"))
    common = lengths.orderBy(F.desc("rows"), "n").first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if common is None:
        return spark.createDataFrame([], result)
    packing = Packing(math.floor(SCALE * common["low"]), math.floor(SCALE * common["high"]), common["n"])
    rows = rows.filter(F.size("v") == common["n"]).withColumn("x", F.expr(f"transform(v, c -> cast(floor({SCALE} * c) as long))")).drop("v")
    anchors = rows.filter("anchor").select("vec_id", "label", "x").distinct()
    blocks = max(1, -(-anchors.count() // ANCHORS))
    out = None
    for block in range(blocks):
        chosen = anchors.filter(F.pmod(F.xxhash64("vec_id", "label", "x"), F.lit(blocks)) == block).toArrow()
        found = settled(_negatives(rows.select("vec_id", "label", "x"), chosen, positives, negatives, least, most, packing))
        out = found if out is None else out.unionByName(found)
    return out


def _negatives(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, least: int, most: int, packing: Packing) -> DataFrame:
    """The result for one block of anchors."""
    n, whole = len(anchors), np.iinfo(np.int64)
    first = pa.table({"anchor": np.arange(n), "low": np.full(n, whole.min), "high": np.full(n, whole.max)})
    good = best_matches(rows, anchors, first, True, positives, packing).select("search", "vec_id", "score").toArrow()  # a few for each anchor
    score = good["score"].to_numpy()
    second = pa.table({"anchor": good["search"], "low": -(-least * score // 100), "high": most * score // 100})
    pairs = rows.sparkSession.createDataFrame(pa.table({
        "search": np.arange(len(good)), "anchor_id": anchors["vec_id"].take(good["search"]), "positive_id": good["vec_id"], "positive_score": score}))
    bad = best_matches(rows, anchors, second, False, negatives, packing)
    return bad.join(pairs, "search").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)
