"""Monthly arrival-delay reports per carrier.

The average of a (carrier, month) is the ceiling of the arithmetic mean of
ArrDelayMinutes, computed in DOUBLE without prior rounding (10.5 gives 11, -1.5 gives -1).
Aggregation keeps a sum and a count per group, so partial aggregates merge before the
shuffle; the per-carrier series then gathers at most one entry per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.typed import as_int, as_number, filled, flag_raised

REQUIRED = ["Year", "Month", "UniqueCarrier", "ArrDelayMinutes", "Cancelled"]


def delay_rows(flights: DataFrame, year: str | None = "2008", keep: list[str] = ()) -> DataFrame:
    """Rows a monthly report counts: the ``keep`` columns, carrier (as written), year, month, delay.

    Required fields filled; Year exactly ``year`` (any integer year when None);
    Cancelled without '1'; Month an integer; ArrDelayMinutes a number. Diverted flights
    count."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & filled(c)
    if year is not None:
        cond = cond & (F.col("Year") == year)
    rows = flights.where(cond & ~flag_raised("Cancelled")).select(
        *keep, F.col("UniqueCarrier").alias("carrier"), as_int("Year").alias("year"),
        as_int("Month").alias("month"), as_number("ArrDelayMinutes").alias("delay"))
    return rows.where(F.col("month").isNotNull() & F.col("delay").isNotNull() & F.col("year").isNotNull())


def ceil_mean_delay(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: ``flights`` (row count) and ``avg_delay``, the ceiling of the mean."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.ceil(F.sum("delay") / F.count(F.lit(1))).cast("long").alias("avg_delay"))


def monthly_series(monthly: DataFrame) -> DataFrame:
    """One row per carrier with its (month, avg_delay) entries in ascending month order."""
    entry = F.struct(F.col("month").cast("int").alias("month"), F.col("avg_delay").cast("long").alias("avg_delay"))
    return monthly.groupBy("carrier").agg(F.sort_array(F.collect_list(entry)).alias("series"))


def format_series(series: DataFrame) -> DataFrame:
    """Render a series as ``, (1,11), (2,4)``; the leading comma is part of the report."""
    pieces = F.transform("series", lambda e: F.format_string(", (%d,%d)", e["month"], e["avg_delay"]))
    return series.select("carrier", F.array_join(pieces, "").alias("report"))


def carrier_bucket(carrier: str = "carrier", buckets: int = 8):
    """Output file bucket of a carrier, so each carrier's line lands wholly in one file."""
    return F.pmod(F.hash(F.col(carrier)), F.lit(buckets)).cast("int")
