"""SentencePiece encoding and decoding that segments each distinct marked word once.

SentencePiece writes a marker for every space. Where no piece of the model holds a marker after another
character, no piece can reach from one word into the next, so a text's ids are those of its marked
words one after the other. A task therefore keeps a table of the distinct marked words that it has met:
only new ones are segmented, and ids are joined back to the texts by position. Segmenting a word again in
another task costs less than moving its ids there, so texts and ids never leave their task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tarmac.llm.words import map_texts, pieces, text_bytes
from tarmac.sources.tables import read_table

MARK = "▁"
REMEMBERED = 400_000
"""Marked words whose ids a task keeps; it starts afresh when it has met more."""
PIECE_BYTES = 2_000_000


def piece_model(name: str, folder: str | None = None) -> bytes:
    """Content of a SentencePiece model file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def marked_words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The marked words of normalised texts laid end to end, and each text's range in them.

    A word starts at a marker that follows another character, so a run of markers stays with the word
    behind it, and at the start of a text."""
    data, rows = text_bytes(pa.array(texts, pa.large_string()))
    at = np.flatnonzero(data == 0xE2)
    at = at[at + 2 < len(data)]
    at = at[(data[at + 1] == 0x96) & (data[at + 2] == 0x81)]
    follows = np.zeros(len(at), bool)
    follows[1:] = np.diff(at) == 3
    starts = np.union1d(at[~follows], rows[:-1][np.diff(rows) > 0])
    offsets = np.append(starts, len(data)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
    return words.dictionary_encode(), np.searchsorted(starts, rows)


class PieceEncoder:
    """Encodes and decodes with one SentencePiece model and remembers the marked words it has met."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.separable = self.model.normalize(" a  b") == f"{MARK * 2}a{MARK * 2}b" \
            and not any(re.search(f"[^{MARK}]{MARK}", name) for name in names)
        self.lone = self.encode(["a "])[0][len(self.encode(["a"])[0]):]
        self.known: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text as a whole. Spark runs a task on every core, so no threads are started."""
        return self.model.encode(texts, num_threads=1)

    def look_up(self, words: list[str]) -> list[list[int]]:
        """Ids of distinct marked words. The model puts a marker before every text by itself."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [word for word in words if word not in self.known]
        self.known.update(zip(new, self.encode([word[1:] for word in new])))
        if MARK in new:
            self.known[MARK] = self.lone
        return [self.known[word] for word in words]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, and each text's range in them."""
        if self.separable:
            words, rows = marked_words(self.model.normalize(texts))
            places = words.indices.to_numpy()
            found = self.look_up(words.dictionary.to_pylist())
        else:
            places, rows, found = np.arange(len(texts)), np.arange(len(texts) + 1), self.encode(texts)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        table = np.fromiter(chain.from_iterable(found), np.int32, sizes.sum())
        lengths = sizes[places]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        first = np.cumsum(sizes) - sizes
        return table[np.arange(offsets[-1]) + np.repeat(first[places] - offsets[:-1], lengths)], offsets[rows]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The task's encoder for a model; tasks that share a Python worker share what it remembers."""
    return PieceEncoder(model)


def encoded(docs: DataFrame, model: bytes, schema: str,
            result: Callable[[list[int], str], tuple]) -> DataFrame:
    """``doc_id`` and, for each row of ``docs``, what ``result`` makes of its ids and their decoded text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model)
        for batch in batches:
            for piece in pieces(batch, most=PIECE_BYTES):
                ids, rows = encode(piece.column("text").fill_null("").to_pylist())
                lists = [ids[a:b].tolist() for a, b in zip(rows, rows[1:])]
                decoded = encode.model.decode(lists, num_threads=1)
                columns = zip(*map(result, lists, decoded))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *map(pa.array, columns)], names=names)

    names = [field.split()[0] for field in schema.split(", ")]
    return map_texts(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"), run, schema)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (``doc_id, text``).

    ``ids`` are those of the SentencePiece ``model`` (the content of its file) for the whole text,
    without begin and end ids; ``decoded`` is the text that they give back. Null and empty texts have
    no ids and decode to the empty text. With a model whose pieces cross markers, or that changes
    white space, each text is segmented as a whole. Repeated rows each get a result; other columns are
    ignored."""
    return encoded(docs, model, "doc_id long, ids array<int>, decoded string", lambda ids, text: (
        np.array(ids, np.int32), text))


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: fingerprints of what ``encode_pieces`` returns,
    made where the ids are. Ids are joined by commas."""

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    return encoded(docs, model, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                   lambda ids, text: (len(ids), sha(",".join(map(str, ids))), sha(text)))


def piece_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the SentencePiece ids and of the decoded text of every one of ``documents``."""
    return piece_digests(read_table(spark, root, "documents"), piece_model("piece_bpe_32k.model"))
