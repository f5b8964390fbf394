"""Whitening of embedding vectors from exact integer sums.

Entries are turned into integers. Their products are summed without a multiplication for each row: the
bits of 64 rows in one dimension and one binary place form a word, and the bits that two such words have
in common are counted and weighted by their places. The sums are exact, so they can be centred as integers,
and only the finished covariance becomes floating point before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import map_texts
from tarmac.sources.tables import read_table

SCALE, BASE = 64, 1_000_000
LARGEST = 2 ** 40
"""Integers are held between -LARGEST and LARGEST, far beyond what an embedding needs."""
COMPONENTS = 32
NO_SPREAD = 1e-12
"""A component whose share of the variance is below this has none beyond rounding."""


class Whitening(NamedTuple):
    """What whitening needs: number of vectors, exact sums by dimension, the largest absolute integer, the
    components with their eigenvalues, and the trace of the covariance."""

    n: int
    sums: list[int]
    largest: int
    vectors: np.ndarray
    values: np.ndarray
    trace: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums`` for rows of integers, exact: as Python integers where 64 bits are too few."""
        if self.n * self.largest < 2 ** 62:
            return self.n * x - np.array(self.sums, np.int64)
        return self.n * x.astype(object) - np.array(self.sums, object)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Whitened values of rows of integers, one column for each component."""
        return (self.deviations(x) / self.n).astype(float) @ (self.vectors / np.sqrt(self.values))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding``, without null vectors and those with null or non-finite entries."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(finite)


def integers(vectors: pa.ListArray) -> np.ndarray:
    """``floor(64 * c) + 1,000,000`` of every entry, one row for each vector."""
    found = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False)) + BASE
    return np.clip(found, -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def bit_planes(shifted: np.ndarray, places: int) -> np.ndarray:
    """For every dimension and binary place, that bit of all rows packed into 64-bit words."""
    rows = -(-len(shifted) // 64) * 64
    padded = np.zeros((shifted.shape[1], rows), np.int64)
    padded[:, :len(shifted)] = shifted.T
    bits = (padded[:, None] >> np.arange(places)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=-1).view(np.uint64).reshape(-1, rows // 64)


def common_bits(planes: np.ndarray) -> np.ndarray:
    """How many rows have both bits set, for every two planes."""
    counts = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        counts[i, i:] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    return counts + np.triu(counts, 1).T


def products(counts: np.ndarray, places: int) -> np.ndarray:
    """Sums of products of every two dimensions, as Python integers, from the counts of common bits."""
    dims = len(counts) // places
    blocks = counts.reshape(dims, places, dims, places)
    total = np.zeros((dims, dims), object)
    for place in range(2 * places - 1):
        both = [(a, place - a) for a in range(places) if 0 <= place - a < places]
        total += sum(blocks[:, a, :, b] for a, b in both).astype(object) << place
    return total


def summed(vectors: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], tuple[np.ndarray, np.ndarray]]) -> list:
    """Add up what ``partial`` makes of each task's rows: a vector of sums and a symmetric matrix.

    Each task sends one row for each entry of the matrix's upper half, and Spark adds them up, so what
    returns depends on the number of dimensions only: ``i, j, total``, with the vector at ``i = -1``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, matrix = partial(batches)
        i, j = np.triu_indices(len(sums))
        values = [Decimal(v) for v in [*sums.tolist(), *matrix[i, j].tolist()]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.full(len(sums), -1), i)), pa.array(np.append(np.arange(len(sums)), j)),
             pa.array(values, pa.decimal128(38, 0))], names=["i", "j", "total"])

    return map_texts(vectors, run, "i long, j long, total decimal(38,0)") \
        .groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()


def symmetric(rows: list, dims: int) -> tuple[list[int], np.ndarray]:
    """The vector and the full matrix of Python integers in the result of ``summed``."""
    sums, matrix = [0] * dims, np.zeros((dims, dims), object)
    for i, j, total in rows:
        if i < 0:
            sums[j] = int(total)
        else:
            matrix[i, j] = matrix[j, i] = int(total)
    return sums, matrix


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening fitted on all rows of ``vectors`` (``vec_id, embedding``, all of one length); None without rows."""
    held = F.greatest(F.least(F.col("entry") * SCALE, F.lit(float(LARGEST - BASE))), F.lit(float(-LARGEST - BASE)))
    entry = F.floor(held) + BASE
    ranges = vectors.select(F.posexplode("embedding").alias("dim", "entry")).groupBy("dim").agg(
        F.count(F.lit(1)).alias("n"), F.min(entry).alias("least"), F.max(entry).alias("most")) \
        .orderBy("dim").collect()  # one row for each dimension
    if not ranges:
        return None
    n, dims = ranges[0].n, len(ranges)
    least = np.array([r.least for r in ranges])
    places = max(int(max(r.most - r.least for r in ranges)).bit_length(), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        sums, counts = np.zeros(dims, object), np.zeros((dims * places,) * 2, np.int64)
        for batch in batches:
            shifted = integers(batch.column("embedding")) - least
            sums += shifted.sum(axis=0).astype(object)
            counts += common_bits(bit_planes(shifted, places))
        return sums, products(counts, places)

    sums, cross = symmetric(summed(vectors, count), dims)
    centred = n * cross - np.outer(np.array(sums, object), np.array(sums, object))
    covariance = (centred / n ** 2).astype(float)
    values, found = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-values)[:components] if values[i] > NO_SPREAD * values.sum()]
    return Whitening(n, [s + n * int(a) for s, a in zip(sums, least)], max(max(-r.least, r.most) for r in ranges),
                     found[:, order], values[order], float(np.trace(covariance)))


FRACTION = 2 ** 40


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """The largest entry by which the covariance of all whitened ``vectors`` differs from the identity."""
    k = len(whitening.values)

    def gram(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        sums, products = np.zeros(k), np.zeros((k, k))
        for batch in batches:
            white = whitening(integers(batch.column("embedding")))
            sums += white.sum(axis=0)
            products += white.T @ white
        return np.rint(sums * FRACTION).astype(object), np.rint(products * FRACTION).astype(object)

    sums, cross = symmetric(summed(vectors, gram), k)
    mean = np.array(sums, float) / FRACTION / whitening.n
    covariance = cross.astype(float) / FRACTION / whitening.n - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(k)).max(initial=0))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` of the rows of ``embeddings``
    (``vec_id, embedding``).

    Rows whose vector is null, empty, or holds null or non-finite entries are left out; so are vectors
    of another length than most (the longer, if two lengths are as frequent). Entries become integers
    in steps of 1/64. ``n`` is the number of remaining vectors, all of which the whitening is fitted on.
    ``deviation`` is the sum of ``(n * x - sum)^2`` over the dimensions, null where it passes 64 bits.
    ``whitened`` holds one value for each component, by falling eigenvalue, and ``explained`` the
    components' shares of the variance. Directions in which the vectors do not differ have no component.
    ``identity_error`` tells how far the covariance of all whitened vectors is from the identity.

    Repeated rows each get a result and count as often as they occur; other columns are ignored. An
    empty table gives an empty result."""
    usable = usable_vectors(embeddings)
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    vectors = usable.where(F.size("embedding") == (lengths.length if lengths else 0))
    whitening = fit(vectors, components)
    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if whitening is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    error = identity_error(vectors, whitening)
    explained = whitening.values / whitening.trace if whitening.trace else whitening.values

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = integers(batch.column("embedding"))
            apart = whitening.deviations(x)
            if float(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] >= 2 ** 63:
                squares = (apart.astype(object) ** 2).sum(axis=1)
                squares = pa.array([s if s < 2 ** 63 else None for s in squares], pa.int64())
            else:
                squares = pa.array((apart.astype(np.int64) ** 2).sum(axis=1))
            white = whitening(x)
            rows, k = white.shape
            offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(np.full(rows, whitening.n)), squares,
                 pa.ListArray.from_arrays(offsets, pa.array(white.ravel())),
                 pa.ListArray.from_arrays(offsets, pa.array(np.tile(explained, rows))), pa.array(np.full(rows, error))],
                names=[field.split()[0] for field in schema.split(", ")])

    return map_texts(vectors, result, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """One row for each of the ``embeddings`` and component, numbered from 1."""
    return whiten(read_table(spark, root, "embeddings")).select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value")) \
        .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation",
                "value.whitened", "value.explained", "identity_error")
