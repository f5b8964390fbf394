"""Word counting and line jobs over text.

Tokens are maximal runs of characters other than space, tab, line feed, carriage return
and form feed, compared as exact strings. The filtered variants keep tokens whose first
character, lower-cased, is m, n, o, p or q, and bucket them 0..4 by that letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import has_kept_initial, tokens, utf8_length
from tarmac.operators import sketches, words
from tarmac.session import new_output_path
from tarmac.sources import tables, text


def _tokens_of(spark: SparkSession, root: str, keep: list[str] = ()) -> DataFrame:
    return words.tokenize(tables.text_lines(spark, root).select(*keep, "line"), keep=keep)


# --- jobs over text files -------------------------------------------------------------

def word_count_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Count every exact token in the text files under ``folder`` and write one
    ``word<TAB>count`` line per word, sorted by word in UTF-8 byte order, to ``output``
    (fails if it exists). Returns the tallies as written."""
    output = output or new_output_path(spark, "word_count")
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(F.col("value").alias("line"))
    counts = words.count_words(words.tokenize(lines))
    text.write_kv_text(counts, output, "word", "count")
    back = text.read_kv_text(spark, output, "word", "count")
    return back.select("word", F.col("count").cast("long"))


def line_listing_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every line of the text files under ``folder`` paired with 1, repeated lines kept,
    written as ``line<TAB>1`` in UTF-8 byte order of the line to ``output`` (fails if it
    exists). The sort is a range-partitioned shuffle: no task holds the whole listing."""
    output = output or new_output_path(spark, "line_listing")
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(F.col("value").alias("line"))
    listing = lines.select("line", F.lit(1).alias("one"))
    text.write_kv_text(listing, output, "line", "one")
    back = spark.read.text(output)
    # The line is everything before the final tab: a line may itself contain tabs.
    return back.select(F.regexp_extract("value", r"^([\s\S]*)\t1$", 1).alias("line"), F.lit(1).alias("one"))


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file under ``folder``: file_name, byte_offset, line."""
    return text.read_lines_with_offsets(spark, folder)


def merge_word_tallies(spark: SparkSession, totals_path: str, new_lines: DataFrame) -> DataFrame:
    """Fold the tallies of ``new_lines`` into the stored totals table at ``totals_path``
    and commit the merged totals as its next version. Returns the merged totals.

    The stored table stays readable in its previous version until the merge commits."""
    from tarmac.sources.versioned import VersionedTable
    store = VersionedTable(spark, totals_path)
    stored = store.read(schema="word string, count bigint")
    batch = words.count_words(words.tokenize(new_lines.select("line")))
    merged = words.merge_counts(stored.unionByName(batch))
    version = store.write(merged)
    return store.read(version)


# --- jobs over the text_lines table ----------------------------------------------------

def filtered_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each exact token whose initial is m-q in either case."""
    return words.count_words(words.keep_initials(_tokens_of(spark, root)))


def bucketed_word_count(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Filtered word counts with their initial-letter bucket (0..4 for m..q), written as
    one ``word<TAB>count`` file per non-empty bucket under ``output``, sorted by word."""
    output = output or new_output_path(spark, "bucketed_word_count")
    counts = words.with_bucket(filtered_word_count(spark, root))
    text.write_bucketed_text(counts, output, "bucket", "word", "count", one_file_per_bucket=True)
    back = spark.read.option("recursiveFileLookup", "true").text(output)
    parts = F.split("value", "\t", 2)
    bucket = F.regexp_extract(F.col("_metadata.file_path"), r"/bucket=(\d+)/[^/]*$", 1)
    return back.select(bucket.cast("int").alias("bucket"), F.get(parts, 0).alias("word"),
                       F.get(parts, 1).cast("long").alias("count"))


def bucket_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct words and token occurrences in each non-empty initial-letter bucket."""
    counts = words.with_bucket(filtered_word_count(spark, root))
    return counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("distinct_words"),
                                        F.sum("count").cast("long").alias("tokens"))


def word_count_per_line(spark: SparkSession, root: str, filtered: bool = True) -> DataFrame:
    """Term frequencies inside each line: line_id, word, count."""
    toks = _tokens_of(spark, root, ["line_id"])
    if filtered:
        toks = words.keep_initials(toks)
    return words.count_words(toks, by=["line_id"])


def word_count_per_file(spark: SparkSession, root: str, filtered: bool = True) -> DataFrame:
    """Per-file word totals: file_name, word, count. The tallies of each task are merged
    by the partial aggregation before the shuffle, which is what merging per-line tallies
    into file totals computes, without shuffling the per-line tallies themselves."""
    toks = _tokens_of(spark, root, ["file_name"])
    if filtered:
        toks = words.keep_initials(toks)
    return words.count_words(toks, by=["file_name"])


def word_count_per_source(spark: SparkSession, root: str, filtered: bool = False) -> DataFrame:
    """Word totals per collection (``source``); lines without a source form one group."""
    toks = _tokens_of(spark, root, ["source"])
    if filtered:
        toks = words.keep_initials(toks)
    return words.count_words(toks, by=["source"])


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per token occurrence: line_id, position in the line, word."""
    return words.tokenize_with_position(tables.text_lines(spark, root))


def duplicate_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Line values occurring at least twice, with their row and file counts.

    Lines are counted per (line, file) first, so boilerplate repeated in every file is
    reduced within each file's key before the per-line merge."""
    lines = tables.text_lines(spark, root).select("line", "file_name")
    per_file = lines.groupBy("line", "file_name").agg(F.count(F.lit(1)).alias("n"))
    per_line = per_file.groupBy("line").agg(F.sum("n").cast("long").alias("occurrences"),
                                            F.count(F.lit(1)).alias("files"))
    return per_line.where(F.col("occurrences") >= 2)


def corpus_token_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row: lines, files, tokenless lines, tokens, distinct words, and the filtered
    token and distinct-word counts."""
    lines = tables.text_lines(spark, root).select("file_name", "line")
    line_stats = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
        F.sum((F.size(tokens("line")) == 0).cast("long")).alias("tokenless_lines"))
    counts = words.count_words(words.tokenize(lines))
    kept = has_kept_initial("word")
    word_stats = counts.agg(
        F.sum("count").cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.sum(F.when(kept, F.col("count"))).cast("long").alias("filtered_tokens"),
        F.count(F.when(kept, F.lit(1))).alias("filtered_distinct"))
    both = line_stats.unionByName(word_stats, allowMissingColumns=True)
    return both.agg(
        F.max("lines").alias("lines"), F.max("files").alias("files"),
        F.max("tokenless_lines").alias("tokenless_lines"),
        F.coalesce(F.max("tokens"), F.lit(0)).cast("long").alias("tokens"),
        F.max("distinct_words").alias("distinct_words"),
        F.coalesce(F.max("filtered_tokens"), F.lit(0)).cast("long").alias("filtered_tokens"),
        F.max("filtered_distinct").alias("filtered_distinct"))


def word_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per word: the number of files containing it and its total count."""
    return words.document_frequency(_tokens_of(spark, root, ["file_name"]), "file_name")


def file_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words that best set each text file apart from the rest of the corpus."""
    n_files = tables.text_lines(spark, root).agg(F.count_distinct("file_name")).first()[0]
    return words.keywords(_tokens_of(spark, root, ["file_name"]), n_files, k)


def word_line_index(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write a search index from each word to the lines that hold it; ``lookup`` reads it.

    The table is sorted by word across and within its files, and row groups and pages are small, so
    their statistics lead a search to the few pages that can hold the word."""
    output = output or new_output_path(spark, "word_line_index")
    words.line_index(tables.text_lines(spark, root)).orderBy("word", "file_name").write.mode("errorifexists") \
        .option("parquet.block.size", 16 << 20).option("parquet.page.row.count.limit", 1000).parquet(output)
    return spark.read.parquet(output)


def lookup(spark: SparkSession, index: str, word: str) -> DataFrame:
    """``file_name, offsets`` of the lines that hold ``word``, from an index of ``word_line_index``."""
    return spark.read.parquet(index).where(F.col("word") == word).select("file_name", "offsets")


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent exact tokens with their 1-based rank."""
    return words.top_words(words.count_words(_tokens_of(spark, root)), k)


def file_text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per text file: source, lines, tokenless lines, tokens and size in bytes."""
    lines = tables.text_lines(spark, root)
    n_tokens = F.size(tokens("line"))
    end = F.col("byte_offset") + utf8_length("line") + 1
    return lines.groupBy("file_name").agg(
        F.max("source").alias("source"),
        F.count(F.lit(1)).alias("lines"),
        F.sum((n_tokens == 0).cast("long")).alias("tokenless_lines"),
        F.sum(n_tokens).cast("long").alias("tokens"),
        F.max_by(end, "byte_offset").cast("long").alias("bytes"))


def approx_distinct_words(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of distinct tokens.

    Each task builds a fixed-size sketch, so memory does not grow with the vocabulary and
    the estimate does not depend on row order or partitioning."""
    toks = _tokens_of(spark, root)
    return toks.agg(F.count(F.lit(1)).alias("tokens"),
                    F.approx_count_distinct("word", rsd).cast("long").alias("distinct_estimate"))


def approx_frequent_words(spark: SparkSession, root: str, support: float = 0.001,
                          error: float = 0.0005) -> DataFrame:
    """Heavy-hitter tokens with approximate counts (see ``sketches.frequent_items``)."""
    return sketches.frequent_items(_tokens_of(spark, root), "word", support, error)


# --- DuckDB statements stating each job's result over the same tables --------------------

TOKENS_CTE = """tok AS (
  SELECT t.*, unnest(regexp_extract_all(t.line, '[^ \\t\\n\\r\\f]+')) AS word FROM text_lines t
)"""

KEPT = "lower(substr(word, 1, 1)) IN ('m', 'n', 'o', 'p', 'q')"

WORD_COUNT_SQL = f"WITH {TOKENS_CTE} SELECT word, count(*)::BIGINT AS count FROM tok GROUP BY word"

LINE_LISTING_SQL = "SELECT line, 1::INTEGER AS one FROM text_lines"

FILTERED_WORD_COUNT_SQL = f"""WITH {TOKENS_CTE}
SELECT word, count(*)::BIGINT AS count FROM tok WHERE {KEPT} GROUP BY word"""

BUCKETED_WORD_COUNT_SQL = f"""WITH {TOKENS_CTE}
SELECT (strpos('mnopq', lower(substr(word, 1, 1))) - 1)::INTEGER AS bucket, word, count(*)::BIGINT AS count
FROM tok WHERE {KEPT} GROUP BY word"""

BUCKET_SIZES_SQL = f"""WITH {TOKENS_CTE}, c AS (
  SELECT (strpos('mnopq', lower(substr(word, 1, 1))) - 1)::INTEGER AS bucket, word, count(*) AS n
  FROM tok WHERE {KEPT} GROUP BY word)
SELECT bucket, count(*)::BIGINT AS distinct_words, sum(n)::BIGINT AS tokens FROM c GROUP BY bucket"""

WORD_COUNT_PER_LINE_SQL = f"""WITH {TOKENS_CTE}
SELECT line_id, word, count(*)::BIGINT AS count FROM tok WHERE {KEPT} GROUP BY line_id, word"""

WORD_COUNT_PER_FILE_SQL = f"""WITH {TOKENS_CTE}
SELECT file_name, word, count(*)::BIGINT AS count FROM tok WHERE {KEPT} GROUP BY file_name, word"""

WORD_COUNT_PER_SOURCE_SQL = f"""WITH {TOKENS_CTE}
SELECT source, word, count(*)::BIGINT AS count FROM tok GROUP BY source, word"""

TOKENIZE_LINES_SQL = """SELECT line_id, (pos - 1)::INTEGER AS position, w AS word
FROM (SELECT line_id, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS ws FROM text_lines) t,
     unnest(ws) WITH ORDINALITY AS u(w, pos)"""

DUPLICATE_LINE_COUNTS_SQL = """SELECT line, count(*)::BIGINT AS occurrences, count(DISTINCT file_name)::BIGINT AS files
FROM text_lines GROUP BY line HAVING count(*) >= 2"""

CORPUS_TOKEN_STATS_SQL = f"""WITH {TOKENS_CTE}, c AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
SELECT (SELECT count(*) FROM text_lines)::BIGINT AS lines,
       (SELECT count(DISTINCT file_name) FROM text_lines)::BIGINT AS files,
       (SELECT count(*) FROM text_lines WHERE len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) = 0)::BIGINT AS tokenless_lines,
       (SELECT coalesce(sum(n), 0) FROM c)::BIGINT AS tokens,
       (SELECT count(*) FROM c)::BIGINT AS distinct_words,
       (SELECT coalesce(sum(n), 0) FROM c WHERE {KEPT})::BIGINT AS filtered_tokens,
       (SELECT count(*) FROM c WHERE {KEPT})::BIGINT AS filtered_distinct"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""WITH {TOKENS_CTE}
SELECT word, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS count FROM tok GROUP BY word"""

FILE_KEYWORDS_SQL = f"""WITH {TOKENS_CTE}, c AS (
  SELECT file_name, word, count(*)::BIGINT AS count, count(*) OVER (PARTITION BY word)::BIGINT AS files
  FROM tok GROUP BY file_name, word),
s AS (SELECT *, round(count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files), 6) AS score FROM c)
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word))::INTEGER AS rank,
       word, count, files, score FROM s QUALIFY rank <= 10"""

WORD_LINE_INDEX_SQL = f"""WITH {TOKENS_CTE}
SELECT word, file_name, list(DISTINCT byte_offset ORDER BY byte_offset) AS offsets FROM tok GROUP BY word, file_name"""

TOP_WORDS_SQL = f"""WITH {TOKENS_CTE}, c AS (SELECT word, count(*)::BIGINT AS count FROM tok GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER AS rank, word, count
FROM c ORDER BY count DESC, word ASC LIMIT 100"""

FILE_TEXT_STATS_SQL = """SELECT file_name, max(source) AS source, count(*)::BIGINT AS lines,
       sum(CASE WHEN len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) = 0 THEN 1 ELSE 0 END)::BIGINT AS tokenless_lines,
       sum(len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')))::BIGINT AS tokens,
       arg_max(byte_offset + octet_length(encode(line)) + 1, byte_offset)::BIGINT AS bytes
FROM text_lines GROUP BY file_name"""

READ_TEXT_FILES_SQL = "SELECT file_name, byte_offset, line FROM text_lines"
