"""Packs tokenized documents into training sequences, similar documents next to each other.

A document's words, hashed to signs, project it to a few dimensions. Its place on a Hilbert curve
through these keeps most neighbours together, so sorting by it puts similar documents in one
partition and in a row. There they are tokenized and laid end to end; sequences are cut from the row.
What remains at a partition's end is cut at powers of two, so nothing is padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.tables import documents
from lakecheck.llm.words import U64, Words, scramble, slices, words

LENGTH = 2048
#: The token after each document.
END = 1
DIMENSIONS, BITS = 4, 8
#: Bytes of text tokenized at a time, and words whose ids a Python process remembers.
PART, REMEMBERED = 2 << 20, 1 << 20


@dataclass
class Known:
    """Ids of words: those of the word with hash ``keys[i]`` are ``size[i]`` ids of ``pool`` from ``begin[i]``."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, U64))
    begin: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    size: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    pool: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))


_known: dict[str, Known] = {}


def curve_keys(w: Words) -> np.ndarray:
    """Each text's place on the curve, from 0 to ``2 ** (DIMENSIONS * BITS) - 1``."""
    n = np.diff(w.bounds)
    signs = scramble(w.hash + U64(7))
    axes = []
    for d in range(DIMENSIONS):
        sums = np.r_[0, np.cumsum(((signs >> U64(d)) & U64(1)).astype(np.int64) * 2 - 1)]
        mean = (sums[w.bounds[1:]] - sums[w.bounds[:-1]]) / np.sqrt(np.maximum(n, 1))
        axes.append(((np.tanh(mean / 4) + 1) / 2 * (2**BITS - 1)).astype(np.int64))
    return hilbert(np.stack(axes), BITS)


def hilbert(axes: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of points with whole coordinates below ``2 ** bits``."""
    x = axes.copy()
    for bit in reversed(range(1, bits)):  # undo the turns of each level, from the coarsest
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in reversed(range(1, bits)):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            key = key << 1 | (axis >> bit) & 1
    return key


def mark_special(w: Words, names: list[str]) -> None:
    """Gives words that hold the name of a special token a hash of their own, since its case matters."""
    text = w.data.tobytes()
    for name in names:
        raw = name.encode()
        at = text.find(raw)
        while at >= 0:
            word = np.searchsorted(w.start, at, "right") - 1
            w.hash[word : word + 1] = scramble(w.hash[word : word + 1] + U64(zlib.crc32(raw)) + U64(at - w.start[word] << 32))
            at = text.find(raw, at + 1)


def token_ids(texts: pa.Array, tokenizer, known: Known) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids, each text followed by ``END``, and where each text starts.

    The tokenizer never joins characters across white space, so each different word is encoded once.
    """
    w = words(texts)
    mark_special(w, [t.content for t in tokenizer.get_added_tokens_decoder().values()])
    order = np.argsort(w.hash)
    first = np.flatnonzero(np.r_[True, np.diff(w.hash[order]) != 0]) if len(order) else order
    keys = w.hash[order][first]
    at = np.searchsorted(known.keys, keys)
    new = np.flatnonzero((at == len(known.keys)) | (np.r_[known.keys, np.zeros(1, U64)][at] != keys))
    found = [e.ids for e in tokenizer.encode_batch_fast([w.string(order[i]) for i in first[new]], add_special_tokens=False)]
    new_size = np.fromiter(map(len, found), np.int64, len(found))
    pool = np.concatenate([known.pool, np.fromiter(chain.from_iterable(found), np.uint32, new_size.sum())])
    new_begin = len(known.pool) + np.cumsum(new_size) - new_size
    begin, size = (np.r_[old, 0][at] for old in (known.begin, known.size))
    begin[new], size[new] = new_begin, new_size
    if len(known.keys) < REMEMBERED:
        known.keys, known.begin, known.size = (np.insert(old, at[new], more) for old, more in (
            (known.keys, keys[new]), (known.begin, new_begin), (known.size, new_size)))
        known.pool = pool
    pool, begin, size = np.r_[pool, np.uint32(END)], np.r_[begin, len(pool)], np.r_[size, 1]
    which = np.full(len(w.hash) + len(texts), len(keys))
    kind = np.empty(len(order), np.int64)
    kind[order] = np.repeat(np.arange(len(keys)), np.diff(np.r_[first, len(order)]))
    which[np.arange(len(order)) + w.text_of()] = kind
    length = size[which]
    ends = np.cumsum(length)
    out = pool[np.repeat(begin[which] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]
    return out, np.r_[0, ends[w.bounds[1:] + np.arange(len(texts))]]


PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, with_ids: bool = True) -> DataFrame:
    """Cuts all documents into pieces and puts the pieces into sequences of ``length`` tokens.

    Returns a row for each piece: ``doc_id``; ``start``, the number of the document's tokens before it;
    ``length``; ``ids_crc32`` and, unless ``with_ids`` is false, ``ids``, both over little-endian 32-bit
    ids; ``doc_tokens``; ``sequence_id`` and ``offset``, its place. Only sequences whose length is a
    smaller power of two are shorter. Null and empty texts have one token, the end. Rows that repeat an
    id are packed one by one. Names of special tokens in a text are special tokens. The tokenizer must not join characters across ASCII white space.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        rules = docs.sparkSession.sparkContext.broadcast(f.read())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve_keys(words(batch["text"])))], ["doc_id", "text", "place"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(rules.value)
        known = _known.setdefault(tokenizer_file, Known())
        sequence = TaskContext.get().partitionId() << 40
        open_ids, open_docs = np.zeros(0, np.uint32), []  # the sequence that isn't full yet
        for batch in batches:
            for part in slices(batch, PART):
                ids, bounds = token_ids(part["text"], tokenizer, known)
                docs = [*open_docs, *((d, 0, int(n), int(n)) for d, n in zip(part["doc_id"].to_pylist(), np.diff(bounds)))]
                ids = np.concatenate([open_ids, ids])
                full = len(ids) // length
                pieces, open_docs = _cut(ids, docs, [length] * full, sequence, with_ids)
                open_ids, sequence = ids[full * length :], sequence + full
                yield pieces
        rest = [1 << b for b in reversed(range(len(open_ids).bit_length())) if len(open_ids) >> b & 1]
        yield _cut(open_ids, open_docs, rest, sequence, with_ids)[0]

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (
        rows.mapInArrow(place, "doc_id long, text string, place long")
        .repartitionByRange("place", "doc_id")  # ids split groups of equal texts
        .sortWithinPartitions("place", "doc_id")
        .mapInArrow(fill, PIECE)
    )


def _cut(ids: np.ndarray, docs: list[tuple[int, int, int, int]], lengths: list[int], sequence: int, with_ids: bool) -> tuple[pa.RecordBatch, list]:
    """Pieces of ``docs``, given as (id, tokens before, tokens here, all tokens), in sequences of these lengths, and what is left."""
    rows, at, i, used = [], 0, 0, 0
    left = []
    for doc, start, here, total in docs:
        while here and i < len(lengths):
            n = min(here, lengths[i] - used)
            raw = ids[at : at + n].tobytes()
            rows.append((doc, start, n, zlib.crc32(raw), total, sequence + i, used, raw if with_ids else None))
            start, here, at, used = start + n, here - n, at + n, used + n
            if used == lengths[i]:
                i, used = i + 1, 0
        if here:
            left.append((doc, start, here, total))
    columns = list(zip(*rows)) or [()] * 8
    kinds = [pa.int64()] * 7 + [pa.binary()]
    names = [c.split()[0] for c in PIECE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names), left


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=False).drop("ids")
