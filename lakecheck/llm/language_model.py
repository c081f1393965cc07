"""A hashed maximum-entropy language model, trained and applied shard by shard.

A word's probability is that of its class, given the words before it, times that of the word within
its class. Classes are the end of a text, the most frequent words, and the rest by their last letters.
The class comes from a softmax over hashed features: the word before, the two before together, the
second before alone (a skip), and a constant. Within a class, words have their smoothed share of the
corpus. Each shard of the corpus updates the weights by its own gradients, and the updates of all
shards are averaged; word counts are joined back to each shard, so no task holds the whole vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.tables import documents, fold, settled
from lakecheck.llm.words import U64, Words, distinct, scramble, slices, words

FREQUENT, SHAPES = 15, 16
CLASSES = 1 + FREQUENT + SHAPES
BUCKETS = 1 << 14
#: Bytes of text that are scored and trained on at a time, tokens in a gradient step, weight rows averaged together.
SHARD, LESSON, STEP, BLOCK = 16 << 20, 8 << 20, 2048, 1024
RATE = 0.4
#: Added to the count of every word, and to that of the unknown word.
SMOOTH = 0.1
END = U64(0xE0D)


@dataclass
class Tokens:
    """Words of all texts, each text followed by ``END``."""

    hash: np.ndarray
    shape: np.ndarray
    bounds: np.ndarray


def tokens(w: Words) -> Tokens:
    n = len(w.bounds) - 1
    at = np.arange(len(w.hash)) + w.text_of()
    hashes = np.full(len(w.hash) + n, END)
    hashes[at] = w.hash
    shape = np.zeros(len(hashes), np.int64)
    if len(at):
        tail = w.data[w.end - 1].astype(U64) * U64(256) + w.data[np.maximum(w.end - 2, w.start)]
        shape[at] = 1 + FREQUENT + (scramble(tail | U64(0x2020)) % U64(SHAPES)).astype(np.int64)
    return Tokens(hashes, shape, w.bounds + np.arange(n + 1))


def classes(t: Tokens, frequent: np.ndarray) -> np.ndarray:
    """``frequent`` holds the sorted hashes of the words that are classes of their own."""
    if not len(frequent):
        return t.shape
    at = np.minimum(np.searchsorted(frequent, t.hash), len(frequent) - 1)
    return np.where((frequent[at] == t.hash) & (t.shape > 0), at + 1, t.shape)


def contexts(t: Tokens) -> np.ndarray:
    """Feature buckets of each token, never the constant's, 0; words before a text's start count as its end."""
    one = np.r_[END, t.hash[:-1]] if len(t.hash) else t.hash
    two = np.r_[END, one[:-1]] if len(t.hash) else t.hash
    second = t.bounds[:-1] + 1
    two[second[second < t.bounds[1:]]] = END
    two[t.bounds[:-1]] = END
    keys = one, two + U64(1), one * U64(3) + two * U64(5) + U64(2)
    return np.stack([scramble(k) % U64(BUCKETS - 1) + U64(1) for k in keys]).astype(np.int32)


def _softmax(weights: np.ndarray, found: np.ndarray) -> np.ndarray:
    logits = weights[found[0]] + weights[0]
    for f in found[1:]:
        logits += weights[f]
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(1, keepdims=True)
    return logits


def train(weights: np.ndarray, found: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """The weights after one pass of adaptive gradient steps."""
    weights, scale = weights.copy(), np.full(BUCKETS, 1e-2, np.float32)
    for i in range(0, len(truth), STEP):
        part = found[:, i : i + STEP]
        miss = -_softmax(weights, part)
        miss[np.arange(part.shape[1]), truth[i : i + STEP]] += 1
        flat = part.ravel()
        order = np.argsort(flat, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(flat[order]) != 0])
        change = np.add.reduceat(miss[order % part.shape[1]], first)
        rows = flat[order][first]
        rows, change = np.r_[0, rows], np.r_[miss.sum(0)[None], change]
        scale[rows] += (change * change).mean(1)
        weights[rows] += RATE * change / np.sqrt(scale[rows])[:, None]
    return weights


@dataclass
class Model:
    """Weights, the frequent words, tokens and distinct tokens by class, and those of the whole corpus."""

    weights: np.ndarray
    frequent: np.ndarray
    total: np.ndarray
    kinds: np.ndarray

    def log10(self, t: Tokens, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each token, by the corpus counts alone and by the model."""
        n, v = self.total.sum(), self.kinds.sum()
        base = np.log10((count + SMOOTH) / (n + SMOOTH * (v + 1)))
        own, found = classes(t, self.frequent), contexts(t)
        inside = (count + SMOOTH) / (self.total + SMOOTH * (self.kinds + 1))[own]
        given = np.concatenate(
            [np.zeros(0)] + [
                _softmax(self.weights, found[:, i : i + STEP])[np.arange(min(STEP, len(own) - i)), own[i : i + STEP]] for i in range(0, len(own), STEP)
            ]
        )
        return base, np.log10(np.maximum(given, 1e-30)) + np.log10(inside)


PARTS = pa.schema([("block", pa.int32()), ("n", pa.int64()), ("weights", pa.binary())])


def _average(parts: DataFrame) -> np.ndarray:
    """Averages blocks of weights; each task adds up one block at a time, however many shards there are."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for block, n, w in zip(*(c.to_pylist() for c in batch.columns)):
                one = sums.setdefault(block, [0, 0.0])
                one[0] += n
                one[1] = one[1] + n * np.frombuffer(w, np.float32).astype(float)
        yield pa.RecordBatch.from_pydict(
            {"block": list(sums), "n": [s[0] for s in sums.values()], "weights": [(s[1] / s[0]).astype(np.float32).tobytes() for s in sums.values()]},
            PARTS,
        )

    weights = np.zeros((BUCKETS, CLASSES), np.float32)
    for r in parts.repartition("block").mapInArrow(add, "block int, n long, weights binary").collect():  # one row a block
        weights[r.block * BLOCK : (r.block + 1) * BLOCK] = np.frombuffer(r.weights, np.float32).reshape(-1, CLASSES)
    return weights


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Trains on the rows where ``held_out`` is false and scores all rows.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, one row per row of
    ``docs``. Scores are log10 probabilities of the whole text and its end: ``base_score`` by smoothed
    word counts, ``score`` by the model. A null text counts as empty and has only its end. Rows without
    a value for ``held_out`` are held out. Rows that repeat an id are scored one by one.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out")
    )
    known_rows = rows.filter("not held_out")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            t = tokens(words(batch["text"]))
            order = np.argsort(t.hash)
            first = np.flatnonzero(np.r_[True, np.diff(t.hash[order]) != 0][: len(order)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(t.hash[order][first].view(np.int64)), pa.array(t.shape[order][first].astype(np.int32)), pa.array(np.diff(np.r_[first, len(order)]))],
                ["word", "shape", "n"],
            )

    seen = known_rows.select("text").mapInArrow(count, "word long, shape int, n long")
    corpus = settled(seen.groupBy("word").agg(F.sum("n").alias("n"), F.min("shape").alias("shape")))
    frequent = corpus.filter("shape > 0").orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    known = sorted((int(np.int64(r.word).view(U64)), r.n, r.shape) for r in frequent)
    total, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in corpus.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():  # a row for each shape
        total[r["shape"]], kinds[r["shape"]] = r["n"], r["v"]
    for i, (_, n, shape) in enumerate(known):
        total[i + 1], kinds[i + 1] = n, 1
        total[shape] -= n
        kinds[shape] -= 1
    model = Model(np.zeros((BUCKETS, CLASSES), np.float32), np.array([k[0] for k in known], U64), total, kinds)
    model.weights[0] = np.log(total + 1)

    start = docs.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = start.value
        for batch in batches:
            for part in slices(batch, LESSON):
                t = tokens(words(part["text"]))
                new = train(m.weights, contexts(t), classes(t, m.frequent))
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": range(BUCKETS // BLOCK), "n": [len(t.hash)] * (BUCKETS // BLOCK),
                        "weights": [new[b : b + BLOCK].tobytes() for b in range(0, BUCKETS, BLOCK)],
                    },
                    PARTS,
                )

    if total.sum():
        model.weights = _average(known_rows.select("text").mapInArrow(learn, "block int, n long, weights binary"))
    final = docs.sparkSession.sparkContext.broadcast(model)

    def score(shard: pa.Table, counts: pa.Table) -> pa.Table:
        t, m = tokens(words(shard["text"])), final.value
        word = counts["word"].to_numpy().view(U64)
        order = np.argsort(word)
        word, n = np.r_[word[order], U64(2**64 - 1)], np.r_[counts["n"].to_numpy()[order], 0]
        at = np.searchsorted(word, t.hash)
        count = np.where(word[at] == t.hash, n[at], 0)
        base, own = m.log10(t, count)
        first = t.bounds[:-1]
        per_text = [np.add.reduceat(x, first) if len(first) else x for x in ((count > 0).astype(np.int64), base, own)]
        return pa.table({
            "doc_id": shard["doc_id"], "held_out": shard["held_out"], "n_tokens": np.diff(t.bounds), "n_known": per_text[0],
            "train_tokens": np.full(len(first), int(m.total.sum()), np.int64), "base_score": per_text[1], "score": per_text[2],
        })

    def different_words(shard: pa.Table) -> pa.Table:
        word = distinct(tokens(words(shard["text"])).hash).view(np.int64)
        return pa.table({"shard": np.full(len(word), shard["shard"][0].as_py(), np.int32), "word": word})

    # The texts are shuffled once: Spark reuses the exchange for both of their uses.
    size = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    shards = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(math.ceil(size / SHARD) or 1)).cast("int"))
    used = shards.groupBy("shard").applyInArrow(different_words, "shard int, word long")
    counts = used.join(corpus.select("word", "n"), "word")
    return shards.groupBy("shard").cogroup(counts.groupBy("shard")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is, by a model of nine documents in ten."""
    return score_texts(documents(spark, data_dir), fold(F.col("doc_id"), 0, 10))
