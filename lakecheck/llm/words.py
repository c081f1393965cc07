"""Words of a batch of texts as numpy arrays.

A word is a run of bytes other than ASCII white space, with A-Z in lower case. Each one is a 64-bit
hash, so that millions of words a second can be counted, looked up and compared without Python
strings. Two of a billion different words share a hash with a probability of about 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: Bytes hashed at a time, unless one text is longer.
CHUNK = 1 << 16

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_STEP, CHUNK + 1), _powers(_BACK, CHUNK + 1)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spreads the information in each number over all its bits."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


@dataclass
class Words:
    """``hash``, ``start`` and ``end`` of each word; ``bounds[i]:bounds[i + 1]`` are those of text ``i``.

    Text ``i`` itself is ``data[offsets[i]:offsets[i + 1]]``.
    """

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def chars(self, text: int) -> np.ndarray:
        """For each byte of a text, and its end, the number of characters before it."""
        raw = self.data[self.offsets[text] : self.offsets[text + 1]]
        return np.r_[0, np.cumsum((raw & 0xC0) != 0x80)]

    def string(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each one starts; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array) -> Words:
    data, offsets = buffers(texts)
    parts, first = [], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        parts.append(_chunk(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], offsets[first]))
        first = last
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(none.astype(U64), none, none, np.zeros(1, np.int64), data, offsets)
    hashes, starts, ends = (np.concatenate([p[i] for p in parts]) for i in range(3))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def _chunk(data: np.ndarray, offsets: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(data)
    up, down = (_UP, _DOWN) if n <= CHUNK else (_powers(_STEP, n + 1), _powers(_BACK, n + 1))
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
    lower = data + ((data - np.uint8(65) < 26).view(np.uint8) << 5)
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    borders = offsets[(offsets > 0) & (offsets < n)]  # a text's end also ends its last word
    starts[borders] |= inside[borders + 1]
    ends[borders - 1] |= inside[borders]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, U64)
    np.cumsum((lower.astype(U64) + U64(1)) * up[:n], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64)), starts + at, ends + at


def hash_word(word: str) -> int:
    return int(words(pa.array([word])).hash[0])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted, without repeats."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def counted(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs or the sum of its weights."""
    if not len(values):
        return values, np.zeros(0, np.int64)
    order = np.argsort(values)
    values = values[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    if weights is None:
        return values[first], np.diff(np.r_[first, len(values)])
    return values[first], np.add.reduceat(weights[order], first)


def slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each, and one row at least."""
    sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + size, "right")))
        yield batch.slice(first, last - first)
        first = last
