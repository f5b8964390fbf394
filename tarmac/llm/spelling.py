"""How likely a word's spelling is: an interpolated modified Kneser-Ney model over runs of four
characters, in 64 classes.

It gives words that a language model has never seen a probability. Counts of runs, of their contexts
and of their lower orders are joined in shards. The finished table has 64^4 entries at every corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.stored import stored
from tarmac.llm.words import Words, map_texts, pieces, words

ORDER = 4
CLASSES = 64
SPACE_CLASS = 18


def character_classes() -> np.ndarray:
    """The class of every UTF-8 byte: each small letter, all capitals, digits, line ends, spaces,
    frequent marks one by one, other marks, first bytes of longer characters, and their other bytes
    by their last four bits."""
    classes = np.zeros(256, np.int64)
    marks = b".,!?;:'\"-()|#*$%"
    classes[0x21:0x7F] = 1
    classes[list(marks)] = np.arange(2, 18)
    classes[0x20], classes[0x0A], classes[0x09] = 18, 19, 18
    classes[ord("0"):ord("9") + 1] = 20
    classes[ord("A"):ord("Z") + 1] = 21
    classes[ord("a"):ord("z") + 1] = np.arange(22, 48)
    classes[0x80:0xC0] = 48 + np.arange(64) % 16
    return classes


BYTE_CLASSES = character_classes()


class Model(NamedTuple):
    """For each order, the runs seen with their probabilities, and the weight that each context
    leaves to the next lower order."""

    runs: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]

    def log_table(self) -> np.ndarray:
        """Logarithm of the last character's probability, for every run of ``ORDER`` classes."""
        table = np.full(CLASSES, 1 / CLASSES, np.float32)
        for k in range(ORDER):
            left = np.ones(CLASSES ** k, np.float32)
            left[self.contexts[k]] = self.weights[k]
            # By broadcasting, since copies of the last table would take twice its size more in every task.
            table = (left.reshape(CLASSES, -1, 1) * table.reshape(-1, CLASSES)).ravel() if k else left * table
            table[self.runs[k]] = self.chances[k]
        return np.log(table, out=table)


def run_codes(found: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for the run that ends at each character of the words ``at``, and where each word starts.

    A word counts as if spaces stood before it, and ends with one space."""
    size = found.ends[at] - found.starts[at] + 1
    first = np.concatenate([[0], np.cumsum(size)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], size)
    classes = BYTE_CLASSES[found.data[np.minimum(np.repeat(found.starts[at], size) + place, len(found.data) - 1)]]
    classes[first[1:] - 1] = SPACE_CLASS
    codes = classes.copy()
    for k in range(1, ORDER):
        before = np.concatenate([np.full(k, SPACE_CLASS), classes])[:len(classes)]
        codes += np.where(place >= k, before, SPACE_CLASS) * CLASSES ** k
    return codes, first


def distinct_words(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word among the distinct ones, and where each distinct word first stands."""
    own, kinds = pd.factorize(found.hashes)
    first = np.empty(len(kinds), np.int64)
    first[own[::-1]] = np.arange(len(own))[::-1]
    return own, first


def count_runs(docs: DataFrame) -> DataFrame:
    """``run, n``: how often each run of ``ORDER`` classes occurs in the words of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = words(piece.column("text"))
                own, first = distinct_words(found)
                if len(own):
                    codes, rows = run_codes(found, first)
                    number, runs = pd.factorize(codes)
                    times = np.bincount(number, np.repeat(np.bincount(own), np.diff(rows)))
                    yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(times.astype(np.int64))], names=["run", "n"])

    return map_texts(docs.select("text"), count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def discounts(counts: dict[int, int]) -> list[float]:
    """What modified Kneser-Ney takes off counts of 1, 2 and more, from how many runs have which count."""
    n = [counts.get(i, 0) for i in range(1, 5)]
    if not all(n):
        return [0.5, 0.75, 0.9]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.05), i + 0.95) for i in range(3)]


def fit(trusted: DataFrame) -> Model:
    """Train on the whole ``text`` of ``trusted``. Without text, all characters are equally likely."""
    levels = [stored(count_runs(trusted), "runs")]
    for k in range(ORDER - 1, 0, -1):
        levels.insert(0, stored(levels[0].groupBy((F.col("run") % CLASSES ** k).alias("run"))
                                .agg(F.count(F.lit(1)).alias("n")), "runs"))
    model = Model([], [], [], [])
    lower = None
    for k, level in enumerate(levels):
        few = {r.n: r.runs for r in level.where("n <= 4").groupBy("n").agg(F.count(F.lit(1)).alias("runs")).collect()}
        off = discounts(few)
        taken = F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2])
        context = F.floor(F.col("run") / CLASSES).alias("context")
        contexts = level.groupBy(context).agg(F.sum("n").alias("total"), F.sum(taken).alias("taken")) \
            .select("context", "total", (F.col("taken") / F.col("total")).alias("weight"))
        below: Column = F.lit(1 / CLASSES)
        joined = level.withColumn("context", context).join(contexts, "context")
        if lower is not None:
            joined = joined.join(lower.select(F.col("run").alias("ending"), F.col("chance").alias("below")),
                                 F.col("run") % CLASSES ** k == F.col("ending"))
            below = F.col("below")
        lower = stored(joined.select(
            "run", ((F.col("n") - taken) / F.col("total") + F.col("weight") * below).alias("chance")), "chances")
        seen, left = lower.toPandas(), contexts.select("context", "weight").toPandas()  # at most 64^4 and 64^3 rows
        model.runs.append(seen["run"].to_numpy(np.int64))
        model.chances.append(seen["chance"].to_numpy(np.float32))
        model.contexts.append(left["context"].to_numpy(np.int64))
        model.weights.append(left["weight"].to_numpy(np.float32))
    return model
