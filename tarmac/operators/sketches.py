"""Bounded-memory summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(items: DataFrame, col: str, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Items whose count is at least ``support * T`` are reported, none below
    ``error * T`` is, and each ``est_count`` lies within ``error * T`` of the true count,
    ``T`` being the number of items that are not NULL.

    Spark's frequent-items sketch keeps a bounded number of counters per task and merges them. Its
    error is at most 3.5 T over that number, which is set so that it stays below a quarter of the
    distance between ``error`` and ``support``, and of ``error``."""
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    tracked = math.ceil(4 * 3.5 / min(error, support - error))
    most = math.ceil(2 / error)
    one = items.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return one.select("total", F.inline("top")) \
        .where(F.col("count") >= (support + error) / 2 * F.col("total")) \
        .select(F.col("item").alias(col), F.col("count").cast("long").alias("est_count"))
