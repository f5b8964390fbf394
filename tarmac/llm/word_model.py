"""A language model of words: interpolated modified Kneser-Ney over pairs of words.

A word's probability after another one comes from how often the pair was seen, then from how many
different words the word follows, then from its spelling. The logarithm of a text's probability is a sum:
what its spelling gives, plus a gain for each word and each pair that the model knows. The gains form one
table that grows with the training text. It is cut into shards by hash; each block of documents sends its
distinct words and pairs to their shards and gets back one sum for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import spelling
from tarmac.llm.phrases import passes
from tarmac.llm.stored import short_lived, stored
from tarmac.llm.words import Words, map_texts, mix, pieces, words

SEEN = 2
"""Pairs seen less often get no entry: their share goes to the next lower order. A text that the model was
trained on would otherwise be predicted by itself."""

FILTER_BITS = 27
"""The filter of known words and pairs has 2^27 bits. It drops nothing that is known; when it is full, more
unknown pairs are looked up."""

SHARD_ENTRIES = 200_000
CODEC = pa.Codec("zstd", 1)
PART_BYTES = 4_000_000
BLOCK_BYTES = 16_000_000
"""Text that is hashed at once, and text of a block. A block sends each distinct word and pair once, so larger
blocks send fewer."""
BLOCK_DOCS = 1 << 16

BLOCKS = """shard int, gram long, gain double, block long, grams binary, times binary, owners binary,
    docs array<struct<doc_id: long, lang: string, spelled: double, size: long>>"""


class WordModel(NamedTuple):
    """``gains`` (``gram, gain``), their number, the spelling model and the weight of spelling."""

    gains: DataFrame
    entries: int
    letters: spelling.Model
    unseen: float


class Part(NamedTuple):
    """Some documents of a block: what is known of each, their words and pairs that the model may know with the
    document of each, the sum of their words' hashes, and their bytes."""

    docs: pa.StructArray
    grams: np.ndarray
    owners: np.ndarray
    words: np.uint64
    size: int


def text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (piece for batch in batches for piece in pieces(batch, most=min(PART_BYTES, BLOCK_BYTES)))


def in_blocks(parts: Iterator[Part]) -> Iterator[list[Part]]:
    """Neighbouring parts that hold about ``BLOCK_BYTES`` and at most ``BLOCK_DOCS`` documents together."""
    block: list[Part] = []
    for part in parts:
        if block and (sum(p.size for p in block) + part.size > BLOCK_BYTES
                      or sum(len(p.docs) for p in block) + len(part.docs) > BLOCK_DOCS):
            yield block
            block = []
        block.append(part)
    if block:
        yield block


def read_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of each text after a mark for the text's edge, and the position of the word after each one.

    The mark also follows the last word."""
    found = words(pc.binary_join_element_wise(pa.scalar("\0", pa.large_string()), texts.cast(pa.large_string()).fill_null(""),
                                              pa.scalar(" ", pa.large_string())))
    after = np.arange(1, len(found.hashes) + 1)
    after[found.rows[1:] - 1] = found.rows[:-1]
    return found, after


def pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash for each pair of word hashes; ``pair_code`` is the same for columns."""
    return first ^ (second << np.uint64(1) | second >> np.uint64(63))


def pair_code(first: str, second: str) -> Column:
    return F.col(first).bitwiseXOR(F.shiftleft(second, 1).bitwiseOR(F.shiftrightunsigned(second, 63)))


def spelled(found: Words, at: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Logarithm of the spelling's probability, for each of the words ``at``."""
    codes, first = spelling.run_codes(found, at)
    return np.add.reduceat(letters[codes].astype(np.float64), first[:-1])


def count_pairs(docs: DataFrame, model: spelling.Model) -> DataFrame:
    """``context, word, n, spelled``: how often each word follows each other one in ``docs`` (``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = model.log_table()
        for piece in text_parts(batches):
            found, after = read_words(piece.column("text"))
            own, first = spelling.distinct_words(found)
            chance = spelled(found, first, letters).astype(np.float32)
            number, pairs = pd.factorize(own * np.int64(len(first)) + own[after])
            context, word = np.divmod(pairs, len(first))
            hashes = found.hashes[first].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[context]), pa.array(hashes[word]), pa.array(np.bincount(number)), pa.array(chance[word])],
                names=["context", "word", "n", "spelled"])

    return map_texts(docs.select("text"), count, "context long, word long, n long, spelled float") \
        .groupBy("context", "word").agg(F.sum("n").alias("n"), F.first("spelled").alias("spelled"))


def left_over(counts: DataFrame, n: str) -> Column:
    """What remains of each count after the discount of modified Kneser-Ney."""
    few = {r[0]: r[1] for r in counts.where(F.col(n) <= 4).groupBy(n).count().collect()}  # at most four rows
    off = spelling.discounts(few)
    return F.col(n) - F.when(F.col(n) == 1, off[0]).when(F.col(n) == 2, off[1]).otherwise(off[2])


def fit(docs: DataFrame, store: Callable[[DataFrame, str], DataFrame] = stored) -> WordModel:
    """Train on the whole ``text`` of ``docs``. Without text, only an even spelling model remains.

    ``store`` writes the table of gains, which the model reads whenever it scores."""
    letters = spelling.fit(docs)
    with short_lived(docs.sparkSession) as keep:
        pairs = keep(count_pairs(docs, letters), "pairs")
        rest = F.when(F.col("n") >= SEEN, left_over(pairs, "n")).otherwise(0.0)
        contexts = pairs.groupBy(F.col("context").alias("word")).agg(
            F.sum("n").alias("total"), (1 - F.sum(rest) / F.sum("n")).alias("weight"))
        followed = keep(pairs.groupBy("word").agg(F.count(F.lit(1)).alias("contexts"), F.first("spelled").alias("spelled"))
                        .join(contexts, "word"), "words")
        rest_of_word = left_over(followed, "contexts")
        known, total = followed.agg(F.sum(rest_of_word), F.sum("contexts")).first()
        unseen = 1 - known / total if total else 1.0
        single = keep(followed.select("word", "total", "weight", "spelled",
                                      (rest_of_word / F.lit(total) + unseen * F.exp("spelled")).alias("chance")), "chances")
        often = pairs.where(F.col("n") >= SEEN).select("context", "word", "n", rest.alias("rest")) \
            .join(single.select(F.col("word").alias("context"), "total", "weight"), "context") \
            .join(single.select("word", "chance"), "word")
        gains = often.select(pair_code("context", "word").alias("gram"),
                             F.log1p(F.col("rest") / F.col("total") / (F.col("weight") * F.col("chance"))).alias("gain")) \
            .unionAll(single.select(F.col("word").alias("gram"),
                                    (F.log("chance") + F.log("weight") - F.log(F.lit(unseen)) - F.col("spelled")).alias("gain")))
        gains = store(gains, "gains")
    return WordModel(gains, gains.count(), letters, unseen)


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """One bit for each ``gram`` of ``hashes``, 64 to an entry."""
    place = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    found = hashes.groupBy(F.shiftright(place, 6).alias("entry")).agg(F.bit_or(bit).alias("bits")).toArrow()  # at most 2^21 rows
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[found["entry"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def documents_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``text`` of the rows of ``docs`` whose ``doc_id`` is in ``ids``. A filter drops most other rows before
    their texts are shuffled for the join."""
    bits = hash_filter(ids.select(F.xxhash64("doc_id").alias("gram")))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(bits, batch.column("gram").to_numpy().view(np.uint64))))

    return map_texts(docs.select("doc_id", "text", F.xxhash64("doc_id").alias("gram")), near,
                     "doc_id long, text string, gram long").join(ids, "doc_id", "left_semi").select("text")


def packed(values: np.ndarray) -> bytes:
    """The differences between neighbouring ``values``, compressed: sorted numbers leave small ones. Their first
    bytes stand together, then their second ones, since the high bytes are mostly 0."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    in_columns = steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(in_columns).to_bytes(8, "little") + CODEC.compress(in_columns, asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers of type ``kind`` that ``packed`` made ``data`` from."""
    in_columns = CODEC.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
    steps = np.frombuffer(in_columns, np.uint8).reshape(np.dtype(kind).itemsize, -1).T
    return np.cumsum(np.ascontiguousarray(steps).ravel().view(kind), dtype=kind)


def ask(docs: DataFrame, model: WordModel, shards: int) -> DataFrame:
    """One row for each block of documents and shard: the block's words and pairs that the shard may know,
    how often each occurs, and in which of the block's documents."""
    bits, spellings, unseen = hash_filter(model.gains), model.letters, np.log(model.unseen)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
        letters = spellings.log_table()
        for piece in text_parts(batches):
            found, after = read_words(piece.column("text"))
            own, first = spelling.distinct_words(found)
            chance = spelled(found, first, letters) + unseen
            size = found.ends - found.starts + 1
            row = np.repeat(np.arange(piece.num_rows), np.diff(found.rows))
            spelt = np.add.reduceat(chance[own], found.rows[:-1])
            length = np.where(np.diff(found.rows) > 1, np.add.reduceat(size, found.rows[:-1]), 0)
            grams = np.concatenate([found.hashes, pair_codes(found.hashes, found.hashes[after])])
            owners = np.concatenate([row, row]).astype(np.uint16)
            near = passes(bits, grams)
            listed = pa.StructArray.from_arrays(
                [piece.column("doc_id"), piece.column("lang"), pa.array(spelt), pa.array(length)],
                names=["doc_id", "lang", "spelled", "size"])
            yield Part(listed, grams[near], owners[near], found.hashes.sum(), len(found.data))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block_parts in enumerate(in_blocks(parts(batches)), TaskContext.get().partitionId() << 32):
            listed = pa.concat_arrays([p.docs for p in block_parts])
            before = np.cumsum([0, *(len(p.docs) for p in block_parts)])
            grams = np.concatenate([p.grams for p in block_parts])
            owners = np.concatenate([p.owners + np.uint16(n) for p, n in zip(block_parts, before)])
            order = np.argsort(grams, kind="stable")
            grams, owners = grams[order], owners[order]
            starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, np.int64)
            kinds, times = grams[starts], np.diff(np.append(starts, len(grams))).astype(np.uint32)
            edges = np.searchsorted((kinds >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))
            token = np.append(starts, len(grams))[edges]
            block = mix(np.array([p.words for p in block_parts]).sum(keepdims=True) + np.uint64(number)).view(np.int64)
            home = number % shards
            docs_of = pa.ListArray.from_arrays(
                pa.array([0 if k <= home else len(listed) for k in range(shards + 1)], pa.int32()), listed)
            data = [[packed(a[i:j]) for i, j in zip(e[:-1], e[1:])] for a, e in ((kinds, edges), (times, edges), (owners, token))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(shards, dtype=np.int32)), pa.nulls(shards, pa.int64()), pa.nulls(shards, pa.float64()),
                 pa.array(np.repeat(block, shards)), *(pa.array(d, pa.binary()) for d in data), docs_of],
                names=["shard", "gram", "gain", "block", "grams", "times", "owners", "docs"])

    return map_texts(docs.select("doc_id", "lang", "text"), blocks, BLOCKS)


def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the gains of each block's documents. A shard's gains come before the blocks that ask for them."""
    shard, parts, known, gains = None, [], np.zeros(0, np.uint64), np.zeros(0)
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        for rows in np.split(np.arange(len(shards)), np.flatnonzero(np.diff(shards)) + 1):
            if not len(rows):
                continue
            if shards[rows[0]] != shard:
                shard, parts, known, gains = shards[rows[0]], [], np.zeros(0, np.uint64), np.zeros(0)
            part = batch.slice(rows[0], len(rows))
            entries = len(part) - part.column("gram").null_count
            if entries:
                parts.append((part.column("gram")[:entries].to_numpy().view(np.uint64), part.column("gain")[:entries].to_numpy()))
            if entries == len(part):
                continue
            if parts:
                known, gains = (np.concatenate(c) for c in zip(*parts))
                order = np.argsort(known)
                known, gains, parts = known[order], gains[order], []
            asked = part.slice(entries)
            sums = []
            for grams, times, owners in zip(*(asked.column(c) for c in ("grams", "times", "owners"))):
                grams = unpacked(grams.as_py(), np.uint64)
                at = np.minimum(np.searchsorted(known, grams), max(len(known) - 1, 0))
                gain = np.where(known[at] == grams, gains[at], 0.0) if len(known) else np.zeros(len(grams))
                sums.append(np.bincount(unpacked(owners.as_py(), np.uint16), np.repeat(gain, unpacked(times.as_py(), np.uint32)))
                            .astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([asked.column("block"), pa.array(sums, pa.binary()), asked.column("docs")],
                                             names=["block", "sums", "docs"])


def finish(block: pa.Table, shards: int) -> pa.Table:
    """Perplexity of each document of a block, from the sums of all shards."""
    if len(block) != shards:
        raise ValueError("a block of documents changed while it was scored; store the documents first")
    docs = block.column("docs").combine_chunks().flatten()
    doc_id, lang, spelt, size = docs.flatten()
    total = spelt.to_numpy().copy()
    for sums in block.column("sums"):
        part = np.frombuffer(sums.as_buffer(), np.float32)
        total[:len(part)] += part
    size = size.to_numpy()
    perplexity = np.exp(-total / np.maximum(size, 1)).round(6)
    return pa.table({"doc_id": doc_id, "lang": lang, "perplexity": pa.array(perplexity, mask=size == 0)})


def perplexities(docs: DataFrame, model: WordModel) -> DataFrame:
    """``doc_id, lang, perplexity`` of every row of ``docs`` (``doc_id, lang, text``), for each character;
    null for texts without words."""
    shards = model.entries // SHARD_ENTRIES + 8
    place = F.shiftright(F.shiftrightunsigned("gram", 32) * shards, 32).cast("int")
    table = model.gains.select(place.alias("shard"), "gram", "gain")
    return table.unionByName(ask(docs, model, shards), allowMissingColumns=True) \
        .repartition(shards, "shard").sortWithinPartitions("shard", F.col("gram").asc_nulls_last()) \
        .mapInArrow(answer, "block long, sums binary, docs " + BLOCKS.split("docs ")[1]) \
        .groupBy("block").applyInArrow(lambda block: finish(block, shards), "doc_id long, lang string, perplexity double")
