"""Byte-pair encoding and decoding that encodes a chunk of text once, however often it occurs.

Texts are cut where a rolling hash of their content says so, which makes equal passages fall into equal
chunks in every document. Running hashes name the chunks; a task encodes those it has not met and copies
the ids of the others. Each chunk is encoded together with the beginning of the next one, which shows
whether the tokenizer has a border between them. Where it has none, the chunks are joined and encoded
again, until all joins agree. Ids are therefore those of the whole text, also with tokenizers whose merges
cross white space.

``WordEncoder`` cuts at every word instead. It is faster where little text repeats, but needs a tokenizer
that splits texts at white space before it merges.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tarmac.llm.words import BASE, BYTE_VALUES, SPACE, map_texts, mix, pieces, powers, span_hashes, text_bytes
from tarmac.sources.tables import read_table

REMEMBERED = 1_500_000
"""Words whose ids a task remembers; it starts afresh when it has met more."""
REMEMBERED_CHUNKS = 250_000
"""The same for chunks, which are longer."""
CHUNK_BITS = 9
"""Zero bits of the rolling hash at which a chunk ends; each one doubles the mean length of chunks."""
AHEAD = 16
"""Bytes of the next chunk that a chunk is encoded with. Tokenizers look no further ahead to split a text."""
LONG_RUN = 1_024
"""Bytes without a cut from which on a run is cut by its rolling hash."""
ROLLING = 16
"""Bytes that the rolling hash covers."""

STOP, LETTER = np.zeros(256, bool), np.zeros(256, bool)
STOP[list(b".,;:!?")] = True
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's JSON file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def joins(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where a run of ASCII white space begins after another character, where a stop or comma follows
    an ASCII letter, and where rows begin.

    Characters whose bytes could be other Unicode white space do not count as such a character, since
    encoders may take white space together."""
    space = SPACE[data]
    cut = space.copy()
    cut[:1] = False
    cut[1:] &= ~space[:-1]
    at = np.flatnonzero(cut)
    wide = at[data[at - 1] >= 0x80]
    two, three = data[np.maximum(wide - 2, 0)], data[np.maximum(wide - 3, 0)]
    cut[wide[(two == 0xC2) | (three == 0xE1) | (three == 0xE2) | (three == 0xE3)]] = False
    cut[1:] |= STOP[data[1:]] & LETTER[data[:-1]]
    cut = np.append(cut, False)
    cut[rows] = True
    return np.flatnonzero(cut[:-1])


def rolling_cuts(run: np.ndarray, bits: int = 6) -> np.ndarray:
    """Places in a run of bytes where the hash of the last few bytes starts with ``bits`` zero bits."""
    up, down = powers(len(run) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[run] * up[:-1])])
    window = (sums[ROLLING:-1] - sums[:-ROLLING - 1]) * down[:-ROLLING - 1]
    at = np.flatnonzero((window >> np.uint64(64 - bits)) == 0) + ROLLING
    return at[(run[at] & 0xC0) != 0x80]


def merges_within_words(tokenizer: Tokenizer) -> bool:
    """Whether no token holds white space after another character, or a stop after a letter, and words in
    the middle of a text have the ids that they have alone."""
    crossing = re.compile(r"[!-~][\sĠĊĉčċČ▁]|[A-Za-z][.,;:!?]")
    words = ["to", " be", ",", " or", "\n\nnot"]
    alone = [i for word in words for i in tokenizer.encode(word, add_special_tokens=False).ids]
    return alone == tokenizer.encode("".join(words), add_special_tokens=False).ids \
        and not any(map(crossing.search, tokenizer.get_vocab()))


class Encoder:
    """Encodes text columns with one tokenizer and remembers the ids of the parts it has met."""

    remembered = REMEMBERED

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text on its own, without the tokens that a template would add."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def recall(self, hashes: np.ndarray, encode: Callable[[np.ndarray], list[list[int]]]) -> np.ndarray:
        """Where the ids of each part are remembered; ``encode`` gives those of new parts, by their positions."""
        part, hashes = pd.factorize(hashes)
        first = np.empty(len(hashes), np.int64)
        first[part[::-1]] = np.arange(len(part))[::-1]
        order = np.argsort(hashes)
        hashes, first = hashes[order], first[order]
        if len(self.keys) + len(hashes) > self.remembered:
            self.forget()
        at = np.searchsorted(self.keys, hashes)
        new = np.ones(len(hashes), bool)
        if len(self.keys):
            new = self.keys[np.minimum(at, len(self.keys) - 1)] != hashes
        if new.any():
            found = encode(first[new])
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.keys = np.insert(self.keys, at[new], hashes[new])
            self.places = np.insert(self.places, at[new], len(self.ends) - 1 + np.arange(len(found)))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, lengths.sum())])
        place = np.empty(len(hashes), np.int64)
        place[order] = self.places[np.searchsorted(self.keys, hashes)]
        return place[part]

    def laid_out(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The remembered ids of all parts laid end to end, and each part's range in them."""
        lengths = self.ends[place + 1] - self.ends[place]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.arange(offsets[-1]) + np.repeat(self.ends[place] - offsets[:-1], lengths)], offsets


class WordEncoder(Encoder):
    """Encodes single words, for tokenizers that split texts at white space and at stops before they merge.

    Long runs without such a place are cut by the rolling hash, and these cuts are checked."""

    def settled(self, run: str, cuts: list[int]) -> list[int]:
        """Those cuts of a long run across which encoding agrees with its two sides.

        Cuts that do not hold are dropped and the longer chunks are checked again, until all agree.
        A cut also has to be a border at which the tokenizer splits texts before it merges."""
        while cuts:
            bounds = [0, *cuts, len(run)]
            parts = [run[a:b] for a, b in zip(bounds, bounds[1:])]
            alone = self.encode(parts)
            both = self.tokenizer.encode_batch([a + b for a, b in zip(parts, parts[1:])], add_special_tokens=False)
            held = [c for c, left, a, b, e in zip(cuts, parts, alone, alone[1:], both)
                    if e.ids == a + b and a and b and e.word_ids[len(a) - 1] != e.word_ids[len(a)]
                    and e.offsets[len(a) - 1][1] <= len(left) <= e.offsets[len(a)][0]]
            if len(held) == len(cuts):
                break
            cuts = held
        return cuts

    def chunk_starts(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where chunks start in the texts ``data``."""
        starts = joins(data, rows)
        ends = np.append(starts[1:], len(data))
        more = []
        for i in np.flatnonzero(ends - starts > LONG_RUN):
            run = data[starts[i]:ends[i]]
            text = run.tobytes().decode()
            characters = np.cumsum((run & 0xC0) != 0x80) - 1
            places = dict(zip(characters[cuts := rolling_cuts(run)].tolist(), cuts.tolist()))
            more += [starts[i] + places[c] for c in self.settled(text, list(places))]
        return np.sort(np.append(starts, np.array(more, np.int64))) if more else starts

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, and each row's range in them."""
        data, rows = text_bytes(texts)
        starts = self.chunk_starts(data, rows)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        content = data.tobytes()
        ids, offsets = self.laid_out(self.recall(span_hashes(data, starts, ends), lambda new: self.encode(
            [content[starts[i]:ends[i]].decode() for i in new])))
        return ids, offsets[np.searchsorted(starts, rows)]


class ChunkEncoder(Encoder):
    """Encodes chunks that the content of texts delimits, and repairs their joins."""

    remembered = REMEMBERED_CHUNKS

    def __init__(self, definition: str):
        super().__init__(definition)
        self.words = WordEncoder(definition) if merges_within_words(self.tokenizer) else None

    def forget(self) -> None:
        super().forget()
        self.agrees = np.zeros(0, bool)

    def chunk_starts(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where rows begin, and the first white space after each place that the rolling hash picks."""
        space = SPACE[data]
        gaps = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        after = np.searchsorted(gaps, rolling_cuts(data, CHUNK_BITS))
        return np.unique(np.concatenate([rows[:-1][np.diff(rows) > 0], gaps[after[after < len(gaps)]]]))

    def encode_chunks(self, chunks: list[str], ahead: list[str]) -> list[list[int]]:
        """Ids of each chunk in front of the text ``ahead``; ``agrees`` notes whether the text may be cut there.

        It may if a word of the tokenizer ends at the cut and what follows has the ids that it has alone.
        Where no merge leaves a word, new chunks take the ids of words met before, and only the text around
        the cut is encoded for this test."""
        known = None
        if self.words:
            ids, rows = self.words(pa.array(chunks, pa.large_string()))
            known = [ids[a:b].tolist() for a, b in zip(rows, rows[1:])]
            chunks = [chunk[-AHEAD:] for chunk in chunks]
        both = self.tokenizer.encode_batch([c + a for c, a in zip(chunks, ahead)], add_special_tokens=False)
        found, agrees = [], []
        for chunk, rest, e, alone in zip(chunks, ahead, both, self.encode(ahead)):
            ids = e.ids
            k = len(ids) - len(alone)
            found.append(ids[:k] if k > 0 else [])
            agrees.append(not rest or bool(
                k > 0 and alone and ids[k:] == alone and e.token_to_word(k - 1) != e.token_to_word(k)
                and e.token_to_chars(k - 1)[1] <= len(chunk) <= e.token_to_chars(k)[0]))
        self.agrees = np.concatenate([self.agrees, np.array(agrees, bool)])
        return known or found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, and each row's range in them."""
        data, rows = text_bytes(texts)
        content = data.tobytes()
        starts = self.chunk_starts(data, rows)
        joined = 1
        while True:
            ends = np.append(starts[1:], len(data))[:len(starts)]
            row_end = rows[np.searchsorted(rows, starts, "right")]
            ahead = np.minimum(ends + AHEAD, row_end)
            hashes = mix(span_hashes(data, starts, ends) * BASE + span_hashes(data, ends, ahead))
            place = self.recall(hashes, lambda new: self.encode_chunks(
                [content[starts[i]:ends[i]].decode() for i in new],
                [content[ends[i]:ahead[i]].decode(errors="ignore") for i in new]))
            wrong = np.flatnonzero(~self.agrees[place])
            if not len(wrong):
                break
            # Join these chunks with the next ones of their row, with twice as many each time.
            last = np.searchsorted(starts, row_end[wrong])
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, wrong + 1, 1)
            np.add.at(change, np.minimum(wrong + 1 + joined, last), -1)
            starts = starts[np.cumsum(change)[:-1] == 0]
            joined *= 2
        ids, offsets = self.laid_out(place)
        return ids, offsets[np.searchsorted(starts, rows)]


@lru_cache(maxsize=2)
def encoder(definition: str, kind: type[Encoder] = ChunkEncoder) -> Encoder:
    """The task's encoder for a tokenizer; tasks that share a Python worker share what it remembers.

    Spark runs a task on every core, so the tokenizer starts no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return kind(definition)


def encoded(docs: DataFrame, definition: str, schema: str,
            result: Callable[[Encoder, pa.RecordBatch, np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) piece by piece; ``result`` makes the columns of ``schema``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        for batch in batches:
            for piece in pieces(batch):
                ids, rows = encode(piece.column("text"))
                yield pa.RecordBatch.from_arrays(result(encode, piece, ids, rows), names=names)

    return map_texts(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"), run, schema)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (``doc_id, text``).

    ``ids`` are those of the tokenizer ``definition`` (the content of its JSON file) for the whole
    text, without added special tokens; ``decoded`` is the text that the ids give back. Null and
    empty texts have no ids and decode to the empty text. Repeated rows each get a result; other
    columns are ignored."""

    def columns(encode: Encoder, piece: pa.RecordBatch, ids: np.ndarray, rows: np.ndarray) -> list[pa.Array]:
        lists = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(ids))
        return [piece.column("doc_id"), lists,
                pa.array(encode.tokenizer.decode_batch(lists.to_pylist(), skip_special_tokens=False), pa.string())]

    return encoded(docs, definition, "doc_id long, ids array<int>, decoded string", columns)


def encoding_digests(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: fingerprints of what ``encode_documents``
    returns, made where the ids are, so that neither ids nor decoded texts leave their task."""

    def columns(encode: Encoder, piece: pa.RecordBatch, ids: np.ndarray, rows: np.ndarray) -> list[pa.Array]:
        lists = [ids[a:b].tolist() for a, b in zip(rows, rows[1:])]
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        return [piece.column("doc_id"), pa.array(np.diff(rows)), pa.array([sha(" ".join(map(str, i))) for i in lists]),
                pa.array([sha(t) for t in encode.tokenizer.decode_batch(lists, skip_special_tokens=False)])]

    return encoded(docs, definition, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", columns)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every one of ``documents``."""
    return encoding_digests(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
