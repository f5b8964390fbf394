"""Word tallies over text lines.

Every tally is a ``groupBy`` whose partial aggregation runs before the shuffle, so a
very frequent word is counted per task first and crosses the network once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.text import FILTER_LETTERS, has_kept_initial, initial_bucket, tokens


def tokenize(lines: DataFrame, keep: list[str] = (), line_col: str = "line") -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(tokens(line_col)).alias("word"))


def tokenize_with_position(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """One row per token occurrence with its 0-based position in the line."""
    return lines.select(id_col, F.posexplode(tokens(line_col)).alias("position", "word")) \
        .select(id_col, F.col("position").cast("int"), "word")


def keep_initials(words: DataFrame, letters: list[str] = FILTER_LETTERS) -> DataFrame:
    """Tokens whose first character, lower-cased, is one of ``letters``."""
    return words.where(has_kept_initial("word", letters))


def count_words(words: DataFrame, by: list[str] = ()) -> DataFrame:
    """Occurrences of each exact token, per group ``by``: ``*by, word, count``."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def merge_counts(partials: DataFrame, by: list[str] = ()) -> DataFrame:
    """Sum partial tallies (``word, count``) into totals per group ``by``."""
    return partials.groupBy(*by, "word").agg(F.sum("count").cast("long").alias("count"))


def with_bucket(counts: DataFrame, letters: list[str] = FILTER_LETTERS) -> DataFrame:
    """Add ``bucket``, the index of the word's lower-cased initial in ``letters``."""
    return counts.withColumn("bucket", initial_bucket("word", letters))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words, ties by word in UTF-8 byte order, ranked 1..k.

    ``orderBy().limit()`` plans a per-task top-k followed by one merge of at most
    ``k`` rows per task, so no stage ever holds more than that."""
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def document_frequency(words: DataFrame, doc_col: str = "file_name") -> DataFrame:
    """Per word, the number of documents containing it and its total count.

    Counted per (word, document) first, so a word occurring in every document is split
    across the document keys before its final, already-reduced merge."""
    per_doc = words.groupBy("word", doc_col).agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("files"),
                                       F.sum("n").cast("long").alias("count"))


def keywords(words: DataFrame, n_docs: int, k: int, doc_col: str = "file_name") -> DataFrame:
    """The ``k`` words that best set each document apart: ``doc_col, rank, word, count, files, score``.

    ``score`` is the word's count in the document times ln(n_docs / files), rounded to 6 decimals;
    ties go to the word first in UTF-8 byte order. Ranking keeps ``k`` words of each document per task
    before the shuffle."""
    counts = count_words(words, by=[doc_col])
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    scored = counts.join(files, "word") \
        .withColumn("score", F.round(F.col("count") * F.log(F.lit(float(n_docs)) / F.col("files")), 6))
    order = Window.partitionBy(doc_col).orderBy(F.col("score").desc(), F.col("word"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select(doc_col, "rank", "word", "count", "files", "score")


def line_index(lines: DataFrame) -> DataFrame:
    """``word, file_name, offsets``: where each word occurs, as the ascending distinct ``byte_offset`` of
    the file's lines that contain it. A word is taken once per line before anything is shuffled."""
    found = lines.select("file_name", "byte_offset", F.explode(F.array_distinct(tokens("line"))).alias("word"))
    return found.groupBy("word", "file_name").agg(F.array_sort(F.collect_set("byte_offset")).alias("offsets"))
