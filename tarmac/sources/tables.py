"""Reading the input tables from a folder of Parquet tables (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def flight_records(spark: SparkSession, root: str) -> DataFrame:
    """Delivered flight records: record_id, src_file, src_line, landed_at and 55 raw fields."""
    return read_table(spark, root, "flight_records")


def flight_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of flight CSV files: src_file, line_offset, line, landed_at."""
    return read_table(spark, root, "flight_csv_lines")


def flight_store(spark: SparkSession, root: str) -> DataFrame:
    """A keyed flight table: row_key and 55 string fields."""
    return read_table(spark, root, "flight_store")


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of text files: line_id, file_name, byte_offset, source, line."""
    return read_table(spark, root, "text_lines")
