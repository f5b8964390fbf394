"""Token ids of documents in ORC files, and what readers get from them.

ORC stores ids as run-length coded integers in stripes that are read in parallel. Its row indexes
and the Bloom filter on ``doc_id`` let a reader that looks for some documents skip the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.encoding import WordEncoder, encoder, tokenizer_file
from tarmac.llm.words import map_texts, pieces
from tarmac.session import new_output_path
from tarmac.sources.tables import read_table

END = 2
SCHEMA = "doc_id long, first long, n_tokens int, ids array<int>"


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END) -> None:
    """Write the ids of ``docs`` (``doc_id, text``) to ORC files under ``path``, which must not exist.

    The tokenizer ``definition`` has to split texts at white space before it merges.

    Rows are in ascending order of ``doc_id`` within and across files. ``ids`` end with ``end_id``,
    the only id of a null or empty text; ``first`` counts the ids before them in their file, of which each
    task writes one, whatever the session's limit of rows in a file. Ids hardly
    shrink beyond their run-length coding, so stripes are not compressed again. Rows without an id come first, and repeated ids follow each other."""

    def encode_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition, WordEncoder)
        total = 0
        for batch in batches:
            for piece in pieces(batch):
                ids, rows = encode(piece.column("text"))
                ids = np.insert(ids, rows[1:], end_id)
                rows = rows + np.arange(len(rows))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(total + rows[:-1]), pa.array(np.diff(rows).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(ids))],
                    names=["doc_id", "first", "n_tokens", "ids"])
                total += int(rows[-1])

    in_order = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").orderBy("doc_id")
    map_texts(in_order, encode_sorted, SCHEMA).write \
        .option("maxRecordsPerFile", 0).option("orc.bloom.filter.columns", "doc_id").option("orc.compress", "NONE").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, first, n_tokens, ids`` of the files under ``path``; filters on ``doc_id`` skip stripes."""
    return spark.read.schema(SCHEMA).orc(path)


def file_number(name: str) -> Column:
    """The number in a part file's name, by which files are in order: names are not, from 100,000 files on."""
    return F.regexp_extract(name, "^part-([0-9]+)", 1).cast("long")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files under ``path``.

    ``start`` counts the ids of all documents before it. Each file's own total is added up over the
    files, of which there are few; no other row leaves its place."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            rows = ids.offsets.to_numpy()
            values = ids.values.to_numpy().astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("doc_id"), batch.column("first"), pa.array(np.diff(rows).astype(np.int64)),
                 pa.array([zlib.crc32(values[a:b]) for a, b in zip(rows, rows[1:])], pa.int64())],
                names=["file", "doc_id", "first", "n_tokens", "ids_crc32"])

    stored = read_token_files(spark, path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "first", "ids")
    measured = map_texts(stored, measure, "file string, doc_id long, first long, n_tokens long, ids_crc32 long")
    totals = read_token_files(spark, path).groupBy(F.col("_metadata.file_name").alias("file")) \
        .agg(F.max(F.col("first") + F.col("n_tokens")).alias("total"))
    before = totals.select("file", F.coalesce(F.sum("total").over(
        Window.orderBy(file_number("file")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return measured.join(before, "file").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all ``documents`` and return the index read back from the files."""
    path = new_output_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_index(spark, path)
