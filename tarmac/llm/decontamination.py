"""Finds passages of benchmark items inside documents, also when slightly changed.

A document is compared in windows as long as the item, or as a whole when the item is longer. Each window has a SimHash of its word
shingles. Fingerprints are cut into blocks, and two of them within the search radius must nearly
agree in one block, so block tables give every item in reach. Those candidates are then compared
on their full weighted shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import SPACE, Words, map_texts, pieces, shingles, span_hashes, text_bytes, word_bounds
from tarmac.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
BITS = 64
RADIUS = 19
BLOCKS = 10
"""Ten blocks: of at most 19 differing bits, some block has at most one."""
ITEM_BYTES = 4_000_000
"""Benchmark text sent to the tasks at once; a larger benchmark is searched in several passes."""

BREAKS = SPACE.copy()
BREAKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True
"""Bytes that end a word here: white space and ASCII punctuation."""
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def plain_words(texts: pa.Array) -> Words:
    """Lower-cased words without punctuation."""
    data, rows = text_bytes(texts)
    data = LOWER[data]
    starts, ends = word_bounds(np.where(BREAKS[data], np.uint8(0x20), data), rows)
    return Words(span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, rows), data)


def signs(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for every bit of every hash."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


class Items:
    """Benchmark items prepared for the search: shingles, fingerprints and their block tables."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        hashes, offsets, _ = shingles(plain_words(texts), SHINGLE_WORDS)
        full = np.flatnonzero(np.diff(offsets))
        self.ids = ids[full]
        self.sets = [np.sort(hashes[offsets[i]:offsets[i + 1]]) for i in full]
        self.known = np.unique(hashes)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.known & np.uint64((1 << 22) - 1)] = True
        self.sizes = np.array([len(s) for s in self.sets], np.int64)
        self.least = self.sizes.min() if len(self.sizes) else 0
        self.prints = np.array([signs(s).sum(axis=0) > 0 for s in self.sets], bool).reshape(-1, BITS)
        self.blocks = np.array_split(np.arange(BITS), BLOCKS)
        self.tables = [self.table(bits) for bits in self.blocks]

    def table(self, bits: np.ndarray) -> np.ndarray:
        """For each value of a block, the items whose block differs from it in at most one bit."""
        values = (np.arange(1 << len(bits))[:, None] >> np.arange(len(bits))) & 1
        return (values[:, None, :] != self.prints[None, :, bits]).sum(axis=2) <= 1

    def near(self, prints: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a fingerprint and an item of ``least`` to ``most`` shingles that differ in at most
        ``RADIUS`` bits."""
        reach = np.zeros((len(prints), len(self.ids)), bool)
        for bits, table in zip(self.blocks, self.tables):
            reach |= table[prints[:, bits] @ (1 << np.arange(len(bits)))]
        window, item = np.nonzero(reach & (self.sizes >= least) & (self.sizes <= most))
        close = (prints[window] != self.prints[item]).sum(axis=1) <= RADIUS
        return window[close], item[close]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over joint weight of two shingle lists, a shingle's weight being its number of uses."""
    (u, n), (v, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(u, v, assume_unique=True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    return float(shared / (len(a) + len(b) - shared))


def passages(hashes: np.ndarray, hits: np.ndarray, items: Items) -> dict[int, tuple[float, int, int]]:
    """Similarity, first shingle and length of the best window for each item found in a document.

    A window can only be similar enough if it holds that share of the item's shingles, so windows
    with fewer benchmark shingles are passed over. The whole document is the window for items that are
    longer, as long as it can hold that share of them."""
    best: dict[int, tuple[float, int, int]] = {}
    sums = np.concatenate([[0], np.cumsum(hits)])
    longest = 100 * len(hashes) // PERCENT
    for size in np.unique(np.minimum(items.sizes[items.sizes <= longest], len(hashes))):
        most = longest if size == len(hashes) else size
        starts = np.flatnonzero(100 * (sums[size:] - sums[:-size]) >= PERCENT * size)
        for run in np.array_split(starts, 1 + len(starts) // 4096):
            if not len(run):
                continue
            low = run[0]
            near = np.unique(np.minimum(run[:, None] + np.arange(0, size + 1, size), len(hashes)))
            span = signs(hashes[low:near[-1]])
            totals = np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(span, axis=0, dtype=np.int32)])
            prints = totals[run - low + size] > totals[run - low]
            for w, i in zip(*items.near(prints, size, most)):
                at = run[w]
                similarity = weighted_similarity(hashes[at:at + size], items.sets[i])
                if 100 * similarity >= PERCENT and similarity > best.get(i, (0,))[0]:
                    best[i] = (similarity, int(at), int(size))
    return best


def search(docs: DataFrame, items: Items) -> DataFrame:
    """Matches of one block of items in all documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                hashes, offsets, _ = shingles(plain_words(piece.column("text")), SHINGLE_WORDS)
                hits = items.maybe[hashes & np.uint64((1 << 22) - 1)]
                hits[hits] = np.isin(hashes[hits], items.known)
                sums = np.concatenate([[0], np.cumsum(hits)])
                found = []
                for row in np.flatnonzero(100 * np.diff(sums[offsets]) >= PERCENT * max(items.least, 1)):
                    own = slice(offsets[row], offsets[row + 1])
                    for item, match in passages(hashes[own], hits[own], items).items():
                        found.append((piece.column("doc_id")[row].as_py(), int(items.ids[item]), *match))
                if found:
                    columns = list(zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                        names=["doc_id", "item_id", "similarity", "first_word", "n_shingles"])

    return map_texts(docs, scan,
                     "doc_id long, item_id long, similarity double, first_word long, n_shingles long")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_shingles``: where ``docs`` repeat ``benchmark``.

    Words are lower-cased (A-Z) and lose ASCII punctuation. A document matches an item when one of
    its windows, as long as the item, agrees with it in at least 80 % of the weighted five-word
    shingles; the best window is returned. A document shorter than the item is one window. Documents without a match give no row.

    An item of fewer than five words is found only in a document with the same words. Items and
    documents without words match nothing, nor do items without an id. A row without an id is
    searched too and returned with a null id. Repeated rows each give their matches; other columns
    are ignored. The benchmark is read in blocks of about 4 MB, each compared with all documents."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // ITEM_BYTES
    found = []
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == k).toArrow()
        found.append(search(texts, Items(block["item_id"].to_numpy(), block["text"])))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of ``benchmark`` that one of ``documents`` repeats."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
