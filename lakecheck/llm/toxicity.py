"""Tags toxic words with a linear-chain conditional random field, and scores documents by them.

Labels say which documents are toxic, not where. Words and word beginnings that are far more frequent
in toxic documents than in clean ones label the tokens of the toxic documents; from these the field
learns a weight for each word and each beginning, and how toxic words follow each other. Forward and
backward messages then give every word its probability of being toxic, in context and also for words
never seen with a label. A document's score comes from the number of toxic words expected in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.tables import documents, fold
from lakecheck.llm.words import U64, Words, counted, distinct, scramble, words

BUCKETS = 1 << 18
#: The field learns from so many labelled documents at most, each of at most so many characters.
SAMPLE, SAMPLE_CHARS = 3000, 50_000
EPOCHS = 12
#: A sign of toxicity is exp(2) times as frequent in toxic documents, less two standard errors.
LEAST_ODDS = 2.0


def features(w: Words) -> np.ndarray:
    """For each word its own bucket and that of its first four bytes."""
    head = np.zeros(len(w.hash), U64)
    for i in range(4):
        at = np.minimum(w.start + i, w.end - 1)
        head = head * U64(256) + w.data[at] * (w.start + i < w.end) if len(at) else head
    buckets = U64(BUCKETS - 1)
    return np.stack([w.hash & buckets, (scramble(head | U64(0x20202020)) & buckets) + U64(BUCKETS)]).astype(np.int32)


@dataclass
class Tagger:
    """Weights by bucket, the toxic state's odds at a start, moves between states, and the document curve."""

    weights: np.ndarray
    start: float
    moves: np.ndarray
    curve: np.ndarray

    def marginals(self, found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, with the odds it follows from: own, before, after.

        Texts advance together, longest first, so each step is one operation over all texts that reach it.
        """
        own = np.exp(np.clip(self.weights[found].sum(0), -30, 30))
        before, after = np.ones(len(own)), np.ones(len(own))
        order = np.argsort(-np.diff(bounds), kind="stable")
        first, length = bounds[:-1][order], np.diff(bounds)[order]
        (a, b), (c, d) = self.moves
        reach = len(length) - np.searchsorted(length[::-1], np.arange(length[0] if len(length) else 0), "right")
        odds = np.full(len(first), self.start)
        for t, n in enumerate(reach):
            at = first[:n] + t
            odds = odds[:n]
            if t:
                odds = (b + odds * d) / (a + odds * c)
            odds = odds * own[at]
            before[at] = odds
        last = first + length - 1
        odds = np.ones(len(first))
        for t, n in enumerate(reach):
            at = last[:n] - t
            odds = odds[:n]
            if t:
                odds = odds * own[at + 1]
                odds = (c + d * odds) / (a + b * odds)
            after[at] = odds
        both = before * after
        return both / (1 + both), own, before, after

    def score(self, p: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.curve @ evidence(p, bounds)))


def evidence(p: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A constant and the logarithm of each text's toxic words; squares keep many faint doubts from adding up."""
    sums = np.r_[0.0, np.cumsum(p * p)]
    return np.stack([np.ones(len(bounds) - 1), np.log(np.maximum(0, sums[bounds[1:]] - sums[bounds[:-1]]) + 0.05)])


def _signs(found: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The buckets that mark toxic documents."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    size = 2 * BUCKETS
    pairs = distinct(np.concatenate([text.astype(np.int64) * size + f for f in found]))
    bad = np.bincount(pairs % size, toxic[pairs // size], size)
    fine = np.bincount(pairs % size, minlength=size) - bad
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((fine + 0.5) / (len(toxic) - toxic.sum() + 1))
    return odds - 2 * np.sqrt(1 / (bad + 0.5) + 1 / (fine + 0.5)) >= LEAST_ODDS


def fit(found: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> Tagger:
    """Fits the field to texts with a label each; without any toxic one, every score is low."""
    model = Tagger(np.zeros(2 * BUCKETS), 0.01, np.array([[0.99, 0.01], [0.8, 0.2]]), np.array([-3.0, 1.0]))
    if not toxic.any() or not len(found[0]):
        return model
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    truth = _signs(found, bounds, toxic)[found].any(0) & toxic[text].astype(bool)
    model.weights[:BUCKETS] = np.log((truth.sum() + 1) / len(truth)) * 0.5
    seen = [np.bincount(f, minlength=2 * BUCKETS) for f in found]
    first = np.zeros(len(truth), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    pairs = np.flatnonzero(~first)
    left, right = truth[pairs - 1], truth[pairs]
    moved = np.array([[np.sum(~left & ~right), np.sum(~left & right)], [np.sum(left & ~right), np.sum(left & right)]])
    for _ in range(EPOCHS):
        p, own, before, after = model.marginals(found, bounds)
        miss = truth - p
        for f, n in zip(found, seen):
            change = np.bincount(f, miss, 2 * BUCKETS) - 0.02 * model.weights * (n > 0)
            model.weights += np.clip(change / (0.1 * n + 0.2), -2, 2)
        before, after = np.stack([np.ones(len(pairs)), before[pairs - 1]]), np.stack([np.ones(len(pairs)), own[pairs] * after[pairs]])
        each = before[:, None] * model.moves[:, :, None] * after[None]
        model.moves = model.moves * np.sqrt((moved + 1) / ((each / each.sum((0, 1))).sum(2) + 1))
    p = model.marginals(found, bounds)[0]
    x = evidence(p, bounds)
    for _ in range(60):  # Newton steps of a logistic curve, kept short where it saturates
        q = 1 / (1 + np.exp(-np.clip(model.curve @ x, -30, 30)))
        step = np.linalg.solve((x * q * (1 - q)) @ x.T + 0.1 * np.eye(2), x @ (toxic - q) - 0.1 * model.curve)
        model.curve = model.curve + step / max(1, np.abs(step).max() / 0.5)
    return model


def fit_tagger(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Tagger:
    """Fits a tagger to documents with label 0 or 1. One task does that; Spark's driver gets the weights only.

    Of the labelled ids, a hash picks ``SAMPLE`` at most; texts over ``SAMPLE_CHARS`` characters are left out.
    """
    picked = (
        labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    )
    sample = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .filter(f"length(text) <= {SAMPLE_CHARS}")
        .join(F.broadcast(picked), "doc_id")  # SAMPLE rows at most
        .select(F.xxhash64("doc_id", "text").alias("at"), "text", "label")
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = words(batch["text"])
            found = features(w)
            cut = [found[:, i:j].tobytes() for i, j in zip(w.bounds[:-1], w.bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["at"], batch["label"], pa.array(cut, pa.binary())], ["at", "label", "found"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"at": pa.int64(), "label": pa.int32(), "found": pa.binary()})
        got = pa.Table.from_batches(batches, schema).sort_by("at")  # the same weights, however the rows arrive
        cut = [np.frombuffer(x.as_buffer(), np.int32).reshape(2, -1) for x in got["found"]]
        bounds = np.r_[0, np.cumsum([x.shape[1] for x in cut], dtype=np.int64)]
        model = fit(np.concatenate([np.zeros((2, 0), np.int32), *cut], 1), bounds, got["label"].to_numpy().astype(float))
        yield pa.RecordBatch.from_pydict({
            "weights": [model.weights.tobytes()], "start": [model.start], "moves": [model.moves.ravel().tolist()], "curve": [model.curve.tolist()]})

    model = sample.mapInArrow(hashed, "at long, label int, found binary").repartition(1).mapInArrow(
        learn, "weights binary, start double, moves array<double>, curve array<double>").first()
    if model is None:  # nothing to learn from
        return fit(np.zeros((2, 0), np.int32), np.zeros(1, np.int64), np.zeros(0))
    return Tagger(np.frombuffer(model.weights), model.start, np.reshape(model.moves, (2, 2)), np.array(model.curve))


def tag_toxicity(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, spans``, one row per row of ``docs``.

    ``score`` is the probability that the document is toxic; ``spans`` has ``(start, end)`` of each run
    of words that are more likely toxic than not, in characters, ``end`` exclusive. Null and empty texts
    have no words, and so the lowest score. Rows that repeat an id are scored one by one.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = words(batch["text"])
            p = model.value.marginals(features(w), w.bounds)[0]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(model.value.score(p, w.bounds)), pa.array(_spans(w, p > 0.5), SPANS)],
                ["doc_id", "score", "spans"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(tag, "doc_id long, score double, spans array<struct<start:int,end:int>>")


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _spans(w: Words, toxic: np.ndarray) -> list[list[dict[str, int]]]:
    spans: list[list[dict[str, int]]] = [[] for _ in w.bounds[1:]]
    at = np.flatnonzero(toxic)
    text = np.searchsorted(w.bounds, at, "right") - 1
    for i in distinct(text):
        own = at[text == i]
        begins = own[np.r_[True, np.diff(own) > 1]]
        ends = own[np.r_[np.diff(own) > 1, True]]
        chars, origin = w.chars(i), w.offsets[i]
        spans[i] = [{"start": int(chars[w.start[a] - origin]), "end": int(chars[w.end[b] - origin])} for a, b in zip(begins, ends)]
    return spans


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a tagger that has seen the labels of four documents in five."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = tag_toxicity(docs, fit_tagger(docs, labels.filter(~fold(F.col("doc_id"), 0, 5))))
    return scored.select(
        "doc_id", fold(F.col("doc_id"), 0, 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
