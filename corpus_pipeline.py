"""Prepares a training corpus: each stage works on everything that the stage before it kept.

    quality          documents that a model of trusted text finds unlikely go
    line_dedup       long lines that many documents share stay in one of them
    near_duplicates  one document of each group of similar ones stays
    decontamination  documents that repeat a benchmark item go
    encoding         what is left becomes token ids
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontamination import benchmark_matches
from tarmac.llm.encoding import encode_documents, tokenizer_file
from tarmac.llm.near_duplicates import near_duplicate_groups
from tarmac.llm.quality import quality_verdicts
from tarmac.llm.repeated_lines import without_repeated_lines
from tarmac.llm.stored import stored
from tarmac.sources.tables import read_table


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``gone``. Rows without an id stay."""
    return docs.join(gone.select("doc_id").where("doc_id is not null").distinct(), "doc_id", "left_anti") \
        .select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is above their language's limit, and those without text."""
    return without(docs, quality_verdicts(docs, read_table(spark, sf_dir, "labels")).where("not kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that five or more documents share, except in the latest; ``n_chars`` follows."""
    kept = without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of five-word shingles."""
    return without(docs, near_duplicate_groups(docs).where("not kept"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without(docs, benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each remaining text, with the text that they decode to."""
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
