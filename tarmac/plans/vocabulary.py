"""Jobs over a corpus' words: likely misspellings, and pairs of words that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import tokens
from tarmac.operators.similar import similar_sets
from tarmac.session import new_output_path
from tarmac.sources import tables

LETTERS = r"[\p{L}\p{M}]+"


def without_one(word: str) -> Column:
    """The word itself and every string that results from deleting one of its characters.

    Two words that differ by one inserted, deleted or replaced character, or by two swapped ones, have
    such a string in common."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.array_append(shorter, F.col(word)))


def one_edit_apart(a: str, b: str) -> Column:
    """Whether inserting, deleting or replacing one character, or swapping two neighbours, turns ``a`` into ``b``."""
    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
                        F.substring(a, i + 2, F.length(a))) == F.col(b)
    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & F.exists(
        F.sequence(F.lit(1), F.length(a) - 1), swapped))


def likely_misspellings(words: DataFrame, ratio: int) -> DataFrame:
    """``word, count, suggestion, suggestion_count``: each of ``words`` (``word, count``) that is one edit away
    from a word which occurs at least ``ratio`` times as often, with the most frequent such word.

    Words meet through an index of the strings that deleting a character leaves, so no word is compared with
    all others. Only words that occur ``ratio`` times can be suggestions."""
    rare = words.select("word", "count", F.explode(without_one("word")).alias("left"))
    frequent = words.where(F.col("count") >= ratio).select(
        F.col("word").alias("suggestion"), F.col("count").alias("suggestion_count"), F.explode(without_one("word")).alias("left"))
    near = rare.join(frequent, "left").where((F.col("suggestion_count") >= F.col("count") * ratio) & one_edit_apart("word", "suggestion"))
    best = near.groupBy("word", "count").agg(F.min(F.struct((-F.col("suggestion_count")).alias("n"), "suggestion")).alias("best"))
    return best.select("word", "count", "best.suggestion", (-F.col("best.n")).alias("suggestion_count"))


def misspelled_words(spark: SparkSession, root: str, ratio: int = 50, min_length: int = 4) -> DataFrame:
    """Likely misspellings in a text corpus. Words are runs of letters, lower-cased, of ``min_length`` or more."""
    found = F.regexp_extract_all(F.lower("line"), F.lit(LETTERS), F.lit(0))
    words = tables.text_lines(spark, root).select(F.explode(found).alias("word")) \
        .where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return likely_misspellings(words, ratio)


def associated_pairs(pairs: DataFrame, min_count: int, min_score: float) -> DataFrame:
    """``first_word, second_word, count, score``: pairs (``first_word, second_word, count``) that occur together
    more often than their words' own frequencies explain, by the log-likelihood ratio.

    ``pairs`` is read several times, so it should be a stored table."""
    firsts = pairs.groupBy("first_word").agg(F.sum("count").alias("a"))
    seconds = pairs.groupBy("second_word").agg(F.sum("count").alias("b"))
    joined = pairs.where(F.col("count") >= min_count).join(firsts, "first_word").join(seconds, "second_word")
    c, a, b = (F.col(x).cast("double") for x in ("count", "a", "b"))
    n = F.lit(float(pairs.agg(F.sum("count")).first()[0] or 0))

    def term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    score = 2 * (term(c, a * b / n) + term(a - c, a * (n - b) / n) + term(b - c, (n - a) * b / n)
                 + term(n - a - b + c, (n - a) * (n - b) / n))
    return joined.where(c * n > a * b).select("first_word", "second_word", "count", score.alias("score")) \
        .where(F.col("score") >= min_score)


def word_collocations(spark: SparkSession, root: str, min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """Pairs of neighbouring words that occur together more often than chance explains, such as set phrases.
    Chance exceeds a score of 10.83 once in a thousand times."""
    words = tables.text_lines(spark, root).select(tokens("line").alias("w"))
    pair = F.arrays_zip(F.expr("slice(w, 1, size(w) - 1)").alias("first_word"), F.expr("slice(w, 2, size(w))").alias("second_word"))
    pairs = words.where(F.size("w") > 1).select(F.inline(pair)).groupBy("first_word", "second_word") \
        .agg(F.count(F.lit(1)).alias("count"))
    path = new_output_path(spark, "word-pairs")
    pairs.write.parquet(path)
    return associated_pairs(spark.read.schema(pairs.schema).parquet(path), min_count, min_score)


def similar_text_files(spark: SparkSession, root: str, percent: int = 80) -> DataFrame:
    """Pairs of text files with much the same vocabulary: ``percent`` % or more of the words that either uses
    occur in both. A word is a token as written."""
    words = tables.text_lines(spark, root).select(F.col("file_name").alias("owner"), F.explode(tokens("line")).alias("item"))
    return similar_sets(words, percent).select(
        F.col("first").alias("first_file"), F.col("second").alias("second_file"), F.col("shared").alias("shared_words"),
        F.col("either").alias("words"))


_TOKENS = r"list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '')"

WORD_COLLOCATIONS_SQL = f"""WITH w AS (SELECT {_TOKENS} AS w FROM text_lines),
p AS (SELECT w[i] AS x, w[i + 1] AS y, count(*) AS c FROM (SELECT w, unnest(range(1, len(w))) AS i FROM w) GROUP BY ALL),
s AS (SELECT *, c::DOUBLE AS o, (sum(c) OVER (PARTITION BY x))::DOUBLE AS a, (sum(c) OVER (PARTITION BY y))::DOUBLE AS b,
             (sum(c) OVER ())::DOUBLE AS n FROM p),
g AS (SELECT *, 2 * (o * ln(o / (a * b / n)) + CASE WHEN a > o THEN (a - o) * ln((a - o) / (a * (n - b) / n)) ELSE 0 END
  + CASE WHEN b > o THEN (b - o) * ln((b - o) / ((n - a) * b / n)) ELSE 0 END
  + CASE WHEN n - a - b + o > 0 THEN (n - a - b + o) * ln((n - a - b + o) / ((n - a) * (n - b) / n)) ELSE 0 END) AS score FROM s)
SELECT x AS first_word, y AS second_word, c AS count, score FROM g WHERE c >= 5 AND o * n > a * b AND score >= 10.83"""
