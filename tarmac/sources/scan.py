"""Scanning a keyed table with equality tests applied by the Parquet reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import KEYED_TABLE_SCHEMA


def scan_table(spark: SparkSession, path: str, equals: dict[str, str],
               columns: list[str] | None = None, schema=KEYED_TABLE_SCHEMA) -> DataFrame:
    """Rows whose cells equal every value in ``equals`` (exact string equality), with
    the chosen ``columns``. The explicit schema keeps every cell a string (a partition
    column such as Year is not re-typed), the equalities become Parquet pushed filters
    (or partition filters) and only the needed columns are read."""
    df = spark.read.schema(schema).parquet(path)
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    out = df.where(cond)
    return out.select(*columns) if columns else out
