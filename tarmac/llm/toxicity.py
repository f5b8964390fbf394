"""A toxicity classifier learnt from toxic examples and unlabelled text.

Nobody has to confirm that a text is harmless: unlabelled text is a mixture whose toxic share is
the class prior, and the risk estimator takes the toxic part's expected loss out of it. The
estimate for harmless text is kept from falling below zero, which stops overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import map_texts, mix, pieces, row_sets, span_hashes, words
from tarmac.sources.tables import read_table

SAMPLE = 12_000
"""Most toxic and most unlabelled documents that the classifier is fitted on, of each."""
FEATURES = 4_096
"""Features that the classifier keeps: those that most set toxic documents apart."""
PREFIXES = (4, 5, 6)
FOLDS = 5


class Model(dict):
    """``keys`` (sorted feature hashes), their ``weights``, and the ``bias``."""


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct lower-cased words and of their first bytes, and row ranges.

    Prefixes stand for inflected and compound forms. White space alone ends a word, so punctuation
    at its end is taken off first."""
    found = words(texts, lower=True)
    ends = found.ends.copy()
    for _ in range(3):
        last = found.data[ends - 1]
        ends -= (ends - found.starts > 1) & (last < 0x80) & ~((last >= 97) & (last <= 122))
    kinds = [span_hashes(found.data, found.starts, ends)]
    for k, size in enumerate(PREFIXES, 1):
        kinds.append(mix(span_hashes(found.data, found.starts, np.minimum(found.starts + size, ends)) + np.uint64(k)))
    return row_sets(np.stack(kinds, axis=1).ravel(), found.rows * len(kinds))


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's labels are kept for evaluation: one id in five."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def feature_rows(docs: DataFrame, keep: np.ndarray | None = None) -> DataFrame:
    """``toxic, found``: each document's features, all or those in ``keep`` (as positions in it)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                values, offsets = features(piece.column("text"))
                if keep is not None:
                    at = np.searchsorted(keep, values)
                    known = keep[np.minimum(at, len(keep) - 1)] == values
                    offsets = np.concatenate([[0], np.cumsum(known)])[offsets]
                    values = at[known].astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("toxic"), pa.ListArray.from_arrays(
                        pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))], names=["toxic", "found"])

    return map_texts(docs.select("toxic", "text"), extract, "toxic boolean, found array<long>")


def fit_weights(found: list[np.ndarray], toxic: np.ndarray, prior: float, n_features: int,
                steps: int = 400, rate: float = 0.05, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled risk of a linear model with logistic loss."""
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    columns = np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)
    weights, bias = np.zeros(n_features), -1.0
    share = np.where(toxic, prior / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
    mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[columns], len(found)) + bias
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        harmless = np.logaddexp(0, score) * share
        rest = harmless[~toxic].sum() - harmless[toxic].sum()
        pull = np.where(toxic, -share, share * chance) if rest >= 0 else np.where(toxic, share, -share) * chance
        gradient = np.append(np.bincount(columns, pull[rows], n_features) + decay * weights, pull.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic`` 0 or 1).

    At most ``sample`` toxic and ``sample`` unlabelled documents are read, chosen by a hash of their
    id; unlabelled ones are any documents, whatever their label. The class prior is the toxic share
    of the labels. Without a toxic label, every score is 0."""
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marks.agg(F.avg("toxic")).first()[0] or 0.0
    if not prior:
        return Model(keys=np.zeros(1, np.uint64), weights=np.zeros(1), bias=-np.inf)
    choice = lambda ids, mark: ids.select("doc_id", F.lit(mark).alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = choice(marks.where("toxic = 1"), True).unionByName(choice(docs.where("doc_id is not null"), False))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").persist()  # at most 2 x sample ids
    counts = feature_rows(texts).select("toxic", F.explode("found").alias("feature")).groupBy("feature") \
        .agg(F.count_if("toxic").alias("p"), F.count_if(~F.col("toxic")).alias("u")).where("p >= 5")
    n_toxic = texts.where("toxic").count()
    n_rest = max(texts.count() - n_toxic, 1)
    lift = (F.col("p") / n_toxic - F.col("u") / n_rest) / F.sqrt((F.col("p") + F.col("u")) / (n_toxic + n_rest))
    top = counts.orderBy(F.desc(lift), "feature").limit(FEATURES).select("feature").toPandas()
    keys = np.sort(top["feature"].to_numpy(np.int64).view(np.uint64))
    if not len(keys):
        keys = np.zeros(1, np.uint64)
    rows = feature_rows(texts, keys).toPandas()
    texts.unpersist()
    weights, bias = fit_weights([np.asarray(f) for f in rows["found"]], rows["toxic"].to_numpy(bool), prior, len(keys))
    return Model(keys=keys, weights=weights, bias=bias)


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the chance that the text is toxic, and ``predicted`` is 1 from 0.5 on. Null and
    empty texts have no features and get the score of such a text. Repeated rows get equal scores;
    other columns are ignored."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights = model["keys"], model["weights"]
        for batch in batches:
            for piece in pieces(batch):
                values, offsets = features(piece.column("text"))
                at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
                total = np.concatenate([[0], np.cumsum(np.where(keys[at] == values, weights[at], 0.0))])
                chance = 1 / (1 + np.exp(-np.clip(total[offsets[1:]] - total[offsets[:-1]] + model["bias"], -500, 500)))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return map_texts(docs.select("doc_id", F.col("text").cast("string")), score,
                     "doc_id long, score double, predicted int")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every one of ``documents``, learnt without the labels of held-out ids."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    learnt = fit(docs.where(~held_out("doc_id")), read_table(spark, root, "labels").where(~held_out("doc_id")))
    return toxicity_scores(docs, learnt).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
