"""Removal of long lines that many documents share, all but one copy of each.

Lines travel as hashes with their document and position. A document's decision comes back as a
sparse bitmap of its lines, so texts are read once more but never sorted by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.stored import stored
from tarmac.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLICES = 64
"""Parts into which the documents holding one line are split, so that no task gets them all."""


def lines_of(text: Column | str) -> Column:
    """The lines of a text, cut at line feeds; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``h1, h2, doc_id, position`` of every line whose key has ``min_chars`` code points or more."""
    keys = F.transform(lines_of(F.translate("text", UPPER, LOWER)), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return docs.where("doc_id is not null").select("doc_id", F.posexplode(keys).alias("position", "key")) \
        .where(F.length("key") >= min_chars) \
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "position")


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``doc_id, keep``: which lines stay, for each document that loses one.

    ``keep`` maps a group of 64 lines to their bits, lowest first: 1 stays, 0 goes. Groups without
    a lost line are left out. Hashes are partitioned by range and sorted by document, latest first,
    and position; streaming over them finds where each document begins. The documents that hold a
    very frequent line are dealt to several slices, whose counts are then added; its lines are looked
    up by slice too."""
    lines = stored(long_lines(docs, min_chars), "long-lines") \
        .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
    in_order = Window.partitionBy("h1", "h2", "slice").orderBy(F.desc("doc_id"), "position")
    firsts = lines.repartitionByRange("h1", "h2", "slice").withColumn("before", F.lag("doc_id").over(in_order)) \
        .where("before is null or before <> doc_id")
    held = firsts.groupBy("h1", "h2", "slice").agg(
        F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("holder"))
    shared = held.groupBy("h1", "h2").agg(
        F.sum("documents").alias("documents"), F.max("holder").alias("holder"), F.collect_list("slice").alias("slices")) \
        .where(F.col("documents") >= min_documents).select("h1", "h2", "holder", F.explode("slices").alias("slice"))
    lost = lines.join(shared, ["h1", "h2", "slice"]).where("doc_id <> holder")
    bits = lost.groupBy("doc_id", F.expr("cast(position div 64 as int)").alias("part")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("gone"))
    return bits.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("part", F.bitwise_not("gone")))).alias("keep"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``docs`` with the remaining lines in ``text``, and with ``n_lines`` and ``n_dropped`` added.

    A line's key is the line without ASCII white space at its ends and with A-Z lower-cased. A key
    of at least ``min_chars`` code points found in at least ``min_documents`` documents loses all
    its lines except those of the document with the largest id. ``n_lines`` counts lines before
    that. Null and empty texts have one empty line and come back as the empty text.

    A row without an id keeps all its lines and does not count as a document; rows that repeat an id
    are taken as copies of one document. Added columns replace columns of the same name."""
    bitmaps = keep_bitmaps(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                           min_chars, min_documents)
    bitmaps = bitmaps.select(F.col("doc_id").alias("id"), "keep")
    rows = docs.select(F.struct("*").alias("row"))  # so that no name of theirs clashes with those used here
    lines = lines_of("row.text")
    stays = F.filter(lines, lambda line, i: F.coalesce(
        F.getbit(F.try_element_at("keep", F.expr("cast(0 as int)") + F.floor(i / 64).cast("int")), i % 64) == 1, F.lit(True)))
    joined = rows.join(bitmaps, F.col("row.doc_id") == F.col("id"), "left").select(
        "row", F.size(lines).cast("long").alias("n_lines"), F.when(F.col("keep").isNotNull(), stays).alias("stay"))
    columns = {c: F.col("row")[c].alias(c) for c in docs.columns}
    return joined.select(*(columns | {
        "text": F.coalesce(F.array_join("stay", "\n"), "row.text", F.lit("")).alias("text"), "n_lines": F.col("n_lines"),
        "n_dropped": F.coalesce(F.col("n_lines") - F.size("stay"), F.lit(0)).cast("long").alias("n_dropped")}).values())


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """For each of ``documents``: its lines, how many were dropped, and a digest of the rest."""
    return without_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text")) \
        .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
