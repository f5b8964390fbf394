"""Groups of documents whose sets of word shingles largely agree.

Signatures keep both the least and the greatest value of every permutation, so one pass over a
document's shingles gives two signature values for each hash function. Bands of the signature
find candidates. All candidates that hang together form a cluster, and each cluster's documents
are compared on their full shingle sets, in blocks of bounded size. A block returns only the
links that join its groups, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.stored import stored
from tarmac.llm.words import BASE, map_texts, mix, pieces, row_sets, shingles, text_bytes, words
from tarmac.sources.tables import read_table

PERMUTATIONS = 75
MISSED = 1e-5
"""Accepted chance that a pair exactly at the threshold shares no band."""
BLOCK_BYTES = 6_000_000
BLOCK_DOCUMENTS = 1_500

MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)


def band_rows(percent: int, values: int = 2 * PERMUTATIONS) -> int:
    """The most signature values a band may hold so that pairs at the threshold still meet."""
    fits = [r for r in range(1, 17) if (1 - (percent / 100) ** r) ** (values // r) <= MISSED]
    return max(fits, default=1)


def signatures(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Least and greatest value of every permutation, for each non-empty set."""
    found = np.empty((len(starts), 2 * PERMUTATIONS), np.uint64)
    for k, factor in enumerate(MULTIPLIERS):
        values = sets * factor
        found[:, 2 * k] = np.minimum.reduceat(values, starts)
        found[:, 2 * k + 1] = np.maximum.reduceat(values, starts)
    return found


def band_keys(found: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of each signature; bands differ even where their values agree."""
    n_bands = found.shape[1] // rows
    keys = np.broadcast_to(mix(np.arange(1, n_bands + 1, dtype=np.uint64)), (len(found), n_bands)).copy()
    for k in range(rows):
        keys = mix(keys * BASE + found[:, k:n_bands * rows:rows])
    return keys


SKETCH = "doc_id long, n_shingles long, text_bytes long, set_key binary, bands array<long>"


def sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's set size, a 128-bit key of its whole set, and its band keys."""
    rows = band_rows(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = words(piece.column("text"), lower=True)
                sets, offsets = row_sets(*shingles(found, size)[:2])
                counts = np.diff(offsets)
                full = counts > 0
                starts = offsets[:-1][full]
                keys = np.zeros((len(counts), 2), np.uint64)
                bands = np.zeros((0, 2 * PERMUTATIONS // rows), np.uint64)
                if full.any():
                    keys[full, 0] = np.add.reduceat(mix(sets), starts)
                    keys[full, 1] = np.add.reduceat(mix(sets ^ BASE), starts)
                    bands = band_keys(signatures(sets, starts), rows)
                ends = np.concatenate([[0], np.cumsum(full * bands.shape[1])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), pa.array(counts),
                    pa.array(np.diff(text_bytes(piece.column("text"))[1])),
                    pa.array([k.tobytes() if f else None for k, f in zip(keys, full)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64)))],
                    names=["doc_id", "n_shingles", "text_bytes", "set_key", "bands"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), sketch, SKETCH)


def linked_sets(sets: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """Group sets by exact similarity: for each set, the first set of its group.

    A set is compared with all others at once, by counting the sets that hold each of its values.
    Two sets of one group need no comparison, so sets of the largest group are put off. Another
    group may become the largest, so this ends only when all sets never compared are in one group."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(sets, kind="stable")
    owners = owner[order]
    values = sets[order]
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
    rank = np.empty(len(sets), np.int64)
    rank[order] = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    lengths = np.diff(edges)
    group = np.arange(n)
    members = np.ones(n, np.int64)
    compared = np.zeros(n, bool)
    largest = 0

    def waiting() -> Iterator[int]:
        while len(left := np.flatnonzero(~compared & (group != largest))):
            yield from (i for i in left if group[i] != largest)

    for i in waiting():
        compared[i] = True
        own = rank[offsets[i]:offsets[i + 1]]
        own = own[lengths[own] > 1]
        counts = lengths[own]
        if not len(own):
            continue
        at = np.arange(counts.sum()) + np.repeat(edges[own] - np.cumsum(counts) + counts, counts)
        shared = np.bincount(owners[at], minlength=n)
        for j in np.unique(group[100 * shared >= percent * (sizes[i] + sizes - shared)]):
            if j != group[i]:
                a, b = sorted((group[i], j))
                group[group == b] = a
                members[a] += members[b]
                members[b] = 0
                if members[a] > members[largest] or largest == b:
                    largest = a
    return group


def exact_links(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b``: links that join the similar documents of each unit of ``texts``."""

    def compare(table: pa.Table) -> pa.Table:
        ids, parts, counts = [], [], []
        for batch in table.select(["doc_id", "text"]).combine_chunks().to_batches():
            for piece in pieces(batch):
                sets, offsets = row_sets(*shingles(words(piece.column("text"), lower=True), size)[:2])
                ids.append(piece.column("doc_id").to_numpy())
                parts.append(sets)
                counts.append(np.diff(offsets))
        ids = np.concatenate(ids)
        group = linked_sets(np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))]), percent)
        joined = group != np.arange(len(group))
        return pa.table({"a": ids[group[joined]], "b": ids[joined]})

    return texts.groupBy("unit").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Texts are lower-cased (A-Z) and cut at ASCII white space; a document's set holds its distinct
    shingles of ``shingle_words`` words, or its whole sequence when it has fewer. Two documents are
    linked when their sets' intersection is at least ``percent`` % of their union, and
    ``component_id`` is the smallest id that a chain of links reaches. Exact copies are reduced to
    one document before any comparison, so a group of copies may be of any size.

    A document without words is linked with nothing. A row without an id is grouped only with exact
    copies. Rows that repeat an id each get a result. Other columns are ignored; an empty table
    gives an empty result."""
    sketched = stored(sketches(docs, shingle_words, percent), "sketches")
    classes = stored(sketched.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.min(F.struct("doc_id", "bands", "text_bytes")).alias("first")), "classes")
    banded = classes.where("rep is not null").select("rep", F.explode("first.bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("rep").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = banded.join(buckets, "band").groupBy("rep").agg(F.collect_set("least").alias("leasts"))
    near = met.select("rep", F.array_min("leasts").alias("a"), "leasts").select(
        "a", F.explode(F.array_union("leasts", F.array("rep"))).alias("b")).distinct()
    clusters = components(near)

    members = clusters.join(classes.select(F.col("rep").alias("node"), "first.text_bytes"), "node") \
        .dropDuplicates(["node"])
    sizes = members.groupBy("component").agg(F.sum("text_bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
    blocks = F.ceil(F.greatest(F.col("bytes") / BLOCK_BYTES, F.col("n") / BLOCK_DOCUMENTS))
    sizes = stored(sizes.select("component", "bytes", "n", F.greatest(blocks, F.lit(1)).alias("blocks")), "clusters")
    total = sizes.where("blocks = 1").agg(F.sum("bytes"), F.sum("n")).first()
    bins = 1 + max((total[0] or 0) // BLOCK_BYTES, (total[1] or 0) // BLOCK_DOCUMENTS)
    own = F.pmod(F.xxhash64("node"), "blocks")
    units = F.when(F.col("blocks") == 1, F.array(F.struct(
        F.lit(None).cast("long").alias("cluster"), F.pmod(F.xxhash64("component"), F.lit(bins)).alias("i"),
        F.lit(0).cast("long").alias("j")))).otherwise(F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
            lambda other: F.struct(F.col("component").alias("cluster"), F.least(own, other).alias("i"),
                                   F.greatest(own, other).alias("j"))))
    placed = members.join(sizes.select("component", "blocks"), "component").select("node", units.alias("units"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .join(placed, F.col("doc_id") == F.col("node")).select("doc_id", "text", F.explode("units").alias("unit"))
    groups = components(exact_links(texts, shingle_words, percent))

    named = classes.join(groups, F.col("rep") == F.col("node"), "left") \
        .select("set_key", F.coalesce("component", "rep").alias("component_id"))
    return sketched.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` that agree in at least 85 % of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=3, percent=85)
