"""When a carrier's usual delay changed: its history divided into spans of steady mean delay."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.typed import as_date, as_number, filled, flag_raised
from tarmac.plans.quality import FLIGHT_KEY, current_versions
from tarmac.sources import tables


def best_division(n: np.ndarray, total: np.ndarray, squares: np.ndarray, min_length: int) -> list[int]:
    """Where the spans of the cheapest division start, and its end, for the numbers of values in a row of days,
    their sums and their sums of squares.

    A span costs its values' squared differences from their mean, and a division pays ``2 v ln(n)`` for each span,
    ``v`` being the variance of all values. Every division into spans of ``min_length`` days or more is
    considered; of equally cheap ones that with the fewest spans is taken."""
    days, mean = len(n), total.sum() / n.sum()
    apart = total - n * mean
    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (n, apart, squares - 2 * mean * total + n * mean ** 2)]
    price = 2 * sums[2][-1] / n.sum() * np.log(n.sum())
    cost, spans, start = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[0] = 0
    for end in range(min(min_length, days), days + 1):
        first = np.arange(max(end - min_length, 0) + 1)
        count, off, square = (s[end] - s[first] for s in sums)
        every = np.round(cost[first] + square - off ** 2 / count + price, 6)
        cheapest = np.flatnonzero(every == every.min())
        start[end] = cheapest[np.argmin(spans[cheapest])]
        cost[end], spans[end] = every.min(), spans[start[end]] + 1
    bounds = [days]
    while bounds[-1]:
        bounds.append(int(start[bounds[-1]]))
    return bounds[::-1]


def level_spans(delays: DataFrame, min_dates: int) -> DataFrame:
    """``carrier, first_date, last_date, flights, avg_delay`` for each span of steady delay in ``delays``
    (``carrier, day, delay``).

    Flights are summed up by day before a carrier's days come together, so one task gets at most a row for each day
    of a carrier's history, however many flights it has."""
    daily = delays.groupBy("carrier", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("delay").alias("total"), F.sum(F.col("delay") * F.col("delay")).alias("squares"))

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        n, total = days["n"].to_numpy(float), days["total"].to_numpy()
        bounds = best_division(n, total, days["squares"].to_numpy(), min_dates)
        return pd.DataFrame([{
            "carrier": days["carrier"].iloc[0], "first_date": days["day"].iloc[a], "last_date": days["day"].iloc[b - 1],
            "flights": int(n[a:b].sum()), "avg_delay": total[a:b].sum() / n[a:b].sum()} for a, b in zip(bounds, bounds[1:])])

    return daily.groupBy("carrier").applyInPandas(
        divide, "carrier string, first_date date, last_date date, flights long, avg_delay double")


def delay_level_shifts(spark: SparkSession, root: str, min_dates: int = 28) -> DataFrame:
    """Spans of at least ``min_dates`` dates with flights in which each carrier's arrival delay kept its level."""
    records = tables.flight_records(spark, root).select("record_id", "landed_at", *FLIGHT_KEY, "Year", "Cancelled", "ArrDelayMinutes")
    flown = current_versions(records).where(filled("UniqueCarrier") & ~flag_raised("Cancelled")).select(
        F.col("UniqueCarrier").alias("carrier"), as_date("FlightDate").alias("day"), as_number("ArrDelayMinutes").alias("delay"))
    return level_spans(flown.where("day is not null and delay is not null"), min_dates)
