"""A quality classifier: how well a language model of trusted text predicts a document.

Half of the trusted documents train the model; the others, which it has not seen, set the limits. Each
language has its own limit, a quantile of the perplexity of its trusted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import word_model
from tarmac.llm.stored import short_lived, stored
from tarmac.sources.tables import read_table

QUANTILE = 0.995
"""Share of a language's trusted text that its limit lets pass."""


def quality_verdicts(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id, lang, perplexity, most, kept`` for every row of ``docs`` (``doc_id, text, lang``).

    Trusted text is that of documents which ``labels`` (``doc_id, quality``) mark with quality 1. A
    document is kept when its perplexity is at most ``most``, the ``quantile`` of its language's trusted
    documents that did not train the model, or of all its trusted ones if there are no such. A null
    language, or one without trusted text, takes the quantile over all languages. Without any trusted
    document, everything with words is kept.

    Texts without words, null ones among them, have no perplexity and are not kept. Repeated rows get
    equal results, a row without an id is judged like any other, and other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    trusted = stored(labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
                     .withColumn("trains", F.crc32(F.col("doc_id").cast("string")) % 2 == 0), "trusted")
    with short_lived(docs.sparkSession) as while_scoring:
        with short_lived(docs.sparkSession) as while_training:
            training = while_training(word_model.documents_among(texts, trusted.where("trains")), "training")
            model = word_model.fit(training, while_scoring)
        scores = stored(word_model.perplexities(texts, model), "perplexities")
    known = scores.join(trusted, "doc_id").where("perplexity is not null")

    def limit(of: str) -> Column:
        return F.percentile_approx(F.expr(of), F.lit(quantile), F.lit(10_000))

    own = F.coalesce(limit("if(trains, null, perplexity)"), limit("perplexity")).alias("own")
    limits = stored(known.where("lang is not null").groupBy("lang").agg(own), "limits")
    most = F.coalesce("own", F.lit(known.agg(own).first()[0]).cast("double"), F.lit(float("inf")))
    return scores.join(limits, "lang", "left").select("doc_id", "lang", "perplexity", most.alias("most")) \
        .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("most"), F.lit(False)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity and verdict of every one of ``documents``."""
    return quality_verdicts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
