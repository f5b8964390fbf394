"""Hashes of words and of word shingles for whole Arrow columns of text.

Texts are handled as one byte array: a word's hash comes from running sums over the bytes, so
no Python object is made for a word. Words are maximal runs of bytes other than space, tab,
line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECE_BYTES = 1_000_000
"""Text handled at once; a single longer text is handled alone."""

BATCH_ROWS = 1_000
"""Rows that a Python worker gets at once; documents may be long."""

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of a column: their hashes, byte positions in ``data`` and each row's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers["up"]) < n:
        size = max(n, PIECE_BYTES)
        for name, base in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def map_texts(docs: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``docs.mapInArrow`` with the session's batches kept small, so that memory stays bounded."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return docs.mapInArrow(function, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column laid end to end, and where each row starts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    rows = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    joined = np.frombuffer(data, np.uint8)[rows[0]:rows[-1]] if data else np.zeros(0, np.uint8)
    return joined, rows - rows[0]


def pieces(batch: pa.RecordBatch, column: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes, or one longer text."""
    rows = text_bytes(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(rows, rows[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_bounds(data: np.ndarray, rows: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end, for the bytes that ``space`` marks as standing between
    words; a row's end also ends a word."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~space[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[rows] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edges[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | edges[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of a text column; with ``lower``, A-Z count as a-z."""
    data, rows = text_bytes(texts)
    if lower:
        data = LOWER[data]
    starts, ends = word_bounds(data, rows)
    return Words(span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, rows), data)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words of each row; a row with fewer words is one shingle.

    Returns the hashes, each row's range in them, and the word at which each one starts.
    """
    n_words = np.diff(found.rows)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(offsets[-1]) + np.repeat(found.rows[:-1] - offsets[:-1], counts)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    length = np.repeat(np.minimum(n_words, size), counts)
    total = length.astype(np.uint64)
    for k in range(size):
        total = mix(total * BASE + np.where(k < length, padded[first + k], np.uint64(0)))
    return total, offsets, first


def row_sets(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each row in ascending order, and each row's range in them."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[new], np.searchsorted(row[new], np.arange(len(offsets)))
