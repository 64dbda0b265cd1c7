"""Vectorised helpers for operators that work on Arrow batches of texts.

A batch of texts is handled as one byte array plus offsets, so hashing words,
n-grams and byte windows takes a fixed number of numpy passes however many
texts the batch holds. Large batches are cut into chunks of whole texts to
keep the temporary arrays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one round of numpy passes works on.
CHUNK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(6364136223846793005)
_STEP_INVERSE = np.uint64(pow(6364136223846793005, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; a null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64, count=len(column) + 1 + column.offset)[column.offset:]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of at most ``limit`` bytes; a longer text forms its own range."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last
        first = last


class PrefixHash:
    """Polynomial hashes of arbitrary byte ranges of one array in constant time each."""

    _powers = _inverse = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(PrefixHash._powers) <= len(data):
            n = max(CHUNK_BYTES, len(data)) + 1
            PrefixHash._powers = np.cumprod(np.full(n, _STEP))
            PrefixHash._inverse = np.cumprod(np.full(n, _STEP_INVERSE))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * PrefixHash._inverse[:len(data)], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes [start, end) of each pair; equal bytes have equal hashes wherever they stand."""
        return mix((self.sums[end] - self.sums[start]) * PrefixHash._powers[start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hash of every window of ``size`` bytes, by start position."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * PrefixHash._powers[:n]) if n > 0 else np.zeros(0, np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, number of words before each text): words are runs without ASCII white space."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return PrefixHash(data).ranges(start, end), np.searchsorted(start, offsets)


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each n-gram of words, number of n-grams before each text).

    A text of fewer than ``n`` words has one n-gram of all its words; a text
    without words has none.
    """
    count = np.diff(bounds)
    text = np.repeat(np.arange(len(count)), count)
    grams = words * _ODD
    for k in range(1, n):
        same = np.zeros(len(words), dtype=bool)
        same[:len(words) - k] = text[k:] == text[:len(words) - k]
        shifted = np.zeros(len(words), np.uint64)
        shifted[:len(words) - k] = words[k:]
        grams = grams * _STEP + np.where(same, shifted, np.uint64(0))
    place = np.arange(len(words)) - bounds[:-1][text]
    keep = place < np.maximum(count - n + 1, 1)[text]
    return mix(grams[keep]), np.concatenate([[0], np.cumsum(np.where(count > 0, np.maximum(count - n + 1, 1), 0))])


def grouped(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Cut a stream that is sorted by ``keys`` into tables of whole groups, one or more groups in each."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = tuple(batch[k][batch.num_rows - 1] for k in keys)
        starts = group_starts(batch, *keys)
        cut = int(starts[-1])
        if cut or (rest and last != tuple(rest[-1][k][rest[-1].num_rows - 1] for k in keys)):
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def group_starts(table: pa.RecordBatch | pa.Table, *keys: str) -> np.ndarray:
    """First row of each run of equal integer ``keys``."""
    change = np.zeros(table.num_rows, dtype=bool)
    change[:1] = True
    for k in keys:
        column = table[k].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table[k].to_numpy()
        change[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(change)
