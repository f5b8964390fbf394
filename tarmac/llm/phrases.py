"""Set phrases of each language: word sequences that occur more often than their parts explain.

Counting comes first. Every phrase of up to five words with enough occurrences consists of frequent pairs,
so a first pass counts words and pairs by their hashes alone, and a second one counts only phrases whose
pairs may be frequent, now by their exact text. A hash that several pairs share can only let more phrases
through to the exact count, never lose one.

The counts then form two sorted streams: phrases in prefix order meet the counts of their first words, and in
suffix order those of their last words, by merge joins that read both sides once, front to back. In the
same way each phrase meets the highest count of the phrases that extend it by one word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.stored import stored
from tarmac.llm.words import BASE, LOWER, map_texts, mix, pieces, span_hashes, text_bytes, word_bounds
from tarmac.sources.tables import read_table

LONGEST = 5
PIECE_BYTES = 2_000_000
FILTER_BITS = 27
"""The filter of frequent hashes has 2^27 bits (16 MB) at every corpus size. If a corpus has so many frequent
pairs that most bits are set, more phrases are counted than needed, with the same results."""

SLOTS = 256

BREAK, BETWEEN = np.zeros(256, bool), np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN[[*b" \t"]] = True
BETWEEN |= BREAK


class Line(NamedTuple):
    """The words of some texts in a row: for each word its ``own`` number, equal for equal words of a
    language, and the ``part`` of a text without a break that it stands in. ``words``, ``langs`` and
    ``hashes`` tell what each own number stands for."""

    own: np.ndarray
    part: np.ndarray
    words: pa.Array
    langs: pa.Array
    hashes: np.ndarray


def line_of_words(batch: pa.RecordBatch) -> Line:
    """The words of a batch of ``lang, text``; A-Z are lower-cased and a null language is ``und``."""
    data, rows = text_bytes(batch.column("text"))
    data = LOWER[data]
    starts, ends = word_bounds(data, rows, BETWEEN)
    row = np.searchsorted(rows, starts, "right") - 1
    part = np.cumsum(BREAK[data])[starts] + row if len(starts) else starts
    letters = data[~BETWEEN[data]]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    langs = batch.column("lang").fill_null("und").dictionary_encode()
    own, kinds = pd.factorize(langs.indices.to_numpy()[row] * np.int64(max(len(found.dictionary), 1)) + found.indices.to_numpy())
    lang, word = np.divmod(kinds, max(len(found.dictionary), 1))
    hashes = [span_hashes(d, r[:-1], r[1:]) for d, r in map(text_bytes, (found.dictionary, langs.dictionary))]
    return Line(own, part, found.dictionary.take(pa.array(word)), langs.dictionary.take(pa.array(lang)),
                mix(hashes[0][word] * BASE + hashes[1][lang]))


def pair_hashes(line: Line) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word and the next one, and whether no break parts them."""
    single = line.hashes[line.own]
    return mix(single[:-1] * BASE + single[1:]), line.part[:-1] == line.part[1:]


def frequent_hashes(texts: DataFrame, least: int, filter_bits: int) -> np.ndarray:
    """Filter of the hashes of all words and pairs that may occur ``least`` times: 64 bits in each entry.

    The filter has ``2^filter_bits`` bits, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, most=PIECE_BYTES):
                line = line_of_words(piece)
                pairs, joined = pair_hashes(line)
                codes, hashes = pd.factorize(pairs[joined])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([line.hashes, hashes]).view(np.int64)),
                     pa.array(np.concatenate([np.bincount(line.own, minlength=len(line.hashes)),
                                              np.bincount(codes, minlength=len(hashes))]))], names=["hash", "n"])

    place = F.shiftrightunsigned("hash", 64 - filter_bits)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    entries = map_texts(texts, count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= least).groupBy(F.shiftright(place, 6).alias("entry")) \
        .agg(F.bit_or(bit).alias("bits"))
    found = entries.toPandas()  # at most one row for 64 bits of the filter
    bits = np.zeros(1 << (filter_bits - 6), np.uint64)
    bits[found["entry"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter lets through."""
    place = hashes >> np.uint64(65 - (64 * len(bits)).bit_length())
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def phrase_counts(texts: DataFrame, least: int, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``lang, size, phrase, n``: phrases of one to five words that occur ``least`` times or more in ``texts``
    (``lang, text``). The phrase of size 0 holds the number of all words of its language."""
    bits = frequent_hashes(texts, least, filter_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, most=PIECE_BYTES):
                yield from count_piece(line_of_words(piece), bits)

    return map_texts(texts, count, "lang string, size int, phrase string, n long") \
        .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def count_piece(line: Line, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of one piece's phrases that consist of words and pairs in the filter."""
    def rows(langs: pa.Array, size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([langs.cast(pa.string()), pa.array(np.full(len(n), size, np.int32)),
                                           phrases.cast(pa.string()), pa.array(n)], names=["lang", "size", "phrase", "n"])

    times = np.bincount(line.own, minlength=len(line.hashes))
    yield rows(line.langs, 0, pa.array([""] * len(times)), times)
    kept = np.flatnonzero(passes(bits, line.hashes))
    yield rows(line.langs.take(pa.array(kept)), 1, line.words.take(pa.array(kept)), times[kept])
    pairs, joined = pair_hashes(line)
    joined &= passes(bits, pairs)
    at, number = np.arange(len(line.own)), line.own
    for size in range(2, LONGEST + 1):
        # ``number`` tells equal phrases of size - 1 words apart from others; the next word makes them longer.
        longer = np.flatnonzero((at + size - 1 < len(line.own)) & joined[np.minimum(at + size - 2, max(len(joined) - 1, 0))]) \
            if len(joined) else np.zeros(0, np.int64)
        at = at[longer]
        number, kinds = pd.factorize(number[longer] * np.int64(max(len(line.hashes), 1)) + line.own[at + size - 1])
        first = np.empty(len(kinds), np.int64)
        first[number[::-1]] = at[::-1]
        parts = [line.words.take(pa.array(line.own[first + k])) for k in range(size)]
        yield rows(line.langs.take(pa.array(line.own[first])), size,
                   pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())), np.bincount(number, minlength=len(kinds)))


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` best phrases of each language in ``docs`` (``lang, text``).

    Texts are lower-cased (A-Z), cut at ``.,;:!?`` and line ends, and then into words at spaces and tabs.
    Phrases have two to five words and occur ``a >= least`` times. Cut after some word, the first part
    occurs ``l`` times and the rest ``r`` times; of ``n`` words in all, chance would give ``l * r / n``.
    ``score`` is 1000 times the ratio of ``a`` to that, rounded down, for the cut that gives the lowest (the
    first, if several do). A phrase that always stands within the same longer one is left out.

    Order is by score, then ``a``, then the phrase. A null language counts as ``und``, null and empty
    texts have no words, repeated rows count as often as they occur, and other columns are ignored."""
    counts = stored(phrase_counts(docs.select(F.col("lang").cast("string"), F.col("text").cast("string")), least, filter_bits), "phrases")
    phrases = counts.where("size >= 2").withColumnRenamed("n", "a")
    known = counts.where("size >= 1")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))) \
        .withColumn("first", F.expr("substring_index(phrase, ' ', k)")) \
        .withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
    left = known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")).hint("merge")
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")).hint("merge")
    # One row tells a language's words; copies of it keep the phrases of a large language in many tasks.
    words = counts.where("size = 0").select("lang", "n", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"))
    exact = "cast({} as decimal(19,0))".format
    scored = cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"]) \
        .withColumn("slot", F.pmod(F.xxhash64("phrase"), F.lit(SLOTS)).cast("int")).join(words, ["lang", "slot"]).withColumn(
        "score", F.expr(f"(1000 * a * {exact('n')}) div ({exact('l')} * r)"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ends = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    extended = phrases.where("size >= 3").select("lang", F.explode(ends).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer")).hint("merge")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return lowest.join(extended, ["lang", "phrase"], "left").where("longer is null or longer < a") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most) \
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best 2000 phrases of each language in ``documents``."""
    return collocations(read_table(spark, root, "documents"))
