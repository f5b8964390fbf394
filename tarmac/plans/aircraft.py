"""Jobs that follow single aircraft: flights that cannot both be theirs, and the routes that many of them fly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.typed import as_date, as_int, clock_minute, filled, flag_raised
from tarmac.operators.sequence import number_within
from tarmac.plans import duck as D
from tarmac.plans.quality import FLIGHT_KEY, current_versions
from tarmac.session import new_output_path
from tarmac.sources import tables

BIN_MINUTES = 60


def overlapping_intervals(intervals: DataFrame, group: str, item: str, bin_size: int) -> DataFrame:
    """``group, first, second, overlap``: every two intervals (``group, item, starts, ends``, without their
    end) of one group that have some time in common; the one that starts earlier, or the smaller item, is first.

    Intervals meet only in the time bins that they both touch, and a pair is listed in the bin where their
    common time begins. Bins are part of the join key, so a group that holds a large share of all
    intervals is spread over tasks. Empty intervals overlap nothing."""
    placed = intervals.where("starts < ends").select(group, F.struct("starts", item, "ends").alias("own"), F.explode(F.sequence(
        F.floor(F.col("starts") / bin_size), F.floor((F.col("ends") - 1) / bin_size))).alias("bin"))
    a, b = placed.withColumnRenamed("own", "a"), placed.withColumnRenamed("own", "b")
    return a.join(b, [group, "bin"]).where(
        (F.col("a") < F.col("b")) & (F.col("b.starts") < F.col("a.ends")) & (F.floor(F.col("b.starts") / bin_size) == F.col("bin"))) \
        .select(group, F.col(f"a.{item}").alias("first"), F.col(f"b.{item}").alias("second"),
                (F.least("a.ends", "b.ends") - F.col("b.starts")).alias("overlap"))


def overlapping_aircraft_flights(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of flights that one aircraft is recorded in at the same time, a sign of wrong tail numbers or times.

    Flights count as last delivered. One lasts from DepTime on its date to ArrTime, on the next day if that
    is earlier; time zones are ignored."""
    records = tables.flight_records(spark, root).select(
        "record_id", "landed_at", *FLIGHT_KEY, "Year", "TailNum", "Cancelled", "DepTime", "ArrTime")
    dep, arr = clock_minute("DepTime"), clock_minute("ArrTime")
    day = F.unix_date(as_date("FlightDate")).cast("long") * 1440
    flown = current_versions(records).where(filled("TailNum") & ~flag_raised("Cancelled")).select(
        F.col("TailNum").alias("tail_num"), "record_id", (day + dep).alias("starts"),
        (day + arr + F.when(arr < dep, 1440).otherwise(0)).alias("ends"))
    return overlapping_intervals(flown, "tail_num", "record_id", BIN_MINUTES).select(
        "tail_num", F.col("first").alias("first_record_id"), F.col("second").alias("second_record_id"),
        F.col("overlap").cast("int").alias("overlap_minutes"))


def frequent_runs(steps: DataFrame, least: int) -> DataFrame:
    """``run, steps, owners``: runs of two or more consecutive steps that at least ``least`` owners took.

    ``steps`` holds ``owner, position, origin, dest`` with positions in a row. A run can only be frequent if it
    is so without its first and without its last step. So runs grow by one step at a time, from
    two frequent ones next to each other, until none is left."""
    spark = steps.sparkSession
    first, second = steps.select("owner", "position", "origin", "dest"), steps.select(
        "owner", (F.col("position") - 1).alias("position"), F.col("origin").alias("dest"), F.col("dest").alias("end"))
    runs = first.join(second, ["owner", "position", "dest"]).select(
        "owner", "position", F.array("origin", "dest", "end").alias("run"))
    found = []
    while True:
        owners = runs.groupBy("run", "owner").agg(F.lit(1).alias("one")).groupBy("run").agg(F.count(F.lit(1)).alias("owners"))
        path = new_output_path(spark, "frequent-runs")
        runs.join(owners.where(F.col("owners") >= least), "run").write.parquet(path)
        kept = spark.read.schema("run array<string>, owner string, position long, owners long").parquet(path)
        if kept.isEmpty():
            break
        found.append(kept.select("run", "owners").distinct())
        following = kept.select("owner", (F.col("position") - 1).alias("position"), F.element_at("run", -1).alias("end"))
        runs = kept.join(following, ["owner", "position"]).select(
            "owner", "position", F.array_append("run", F.col("end")).alias("run"))
    every = spark.createDataFrame([], "run array<string>, owners long")
    for level in found:
        every = every.unionByName(level)
    return every.select("run", (F.size("run") - 1).alias("steps"), "owners")


def frequent_aircraft_routes(spark: SparkSession, root: str, min_aircraft: int = 3) -> DataFrame:
    """Sequences of airports that at least ``min_aircraft`` aircraft flew in a row, each flight leaving where
    the one before landed, to see the network's usual rotations."""
    records = tables.flight_records(spark, root).select(
        "record_id", "landed_at", *FLIGHT_KEY, "Year", "TailNum", "Dest", "Cancelled", "DepTime")
    flown = current_versions(records).where(filled("TailNum") & filled("Dest") & ~flag_raised("Cancelled")).select(
        F.col("TailNum").alias("owner"), F.upper("Origin").alias("origin"), F.upper("Dest").alias("dest"),
        F.struct(as_date("FlightDate").alias("day"), as_int("DepTime").alias("time"), "record_id").alias("at")) \
        .where("at.day is not null and at.time is not null")
    steps = number_within(flown, ["owner"], "at").withColumnRenamed("_n", "position")
    return frequent_runs(steps, min_aircraft).select(
        F.array_join("run", "-").alias("route"), F.col("steps").alias("flights"), F.col("owners").alias("aircraft"))


_CLOCK = "(CASE WHEN {0} BETWEEN 0 AND 2400 AND {0} % 100 < 60 THEN {0} // 100 * 60 + {0} % 100 END)".format
_CURRENT = f"""cur AS (
  SELECT *, {D.as_date('FlightDate')} AS day FROM flight_records
  WHERE (Year IS NULL OR Year <> 'Year') AND {D.filled('UniqueCarrier')} AND {D.filled('FlightDate')}
    AND {D.filled('FlightNum')} AND {D.filled('Origin')}
  QUALIFY row_number() OVER (PARTITION BY UniqueCarrier, FlightDate, FlightNum, Origin
                             ORDER BY landed_at DESC, record_id DESC) = 1)"""

OVERLAPPING_AIRCRAFT_FLIGHTS_SQL = f"""WITH {_CURRENT}, t AS (
  SELECT TailNum AS tail_num, record_id, (day - DATE '2000-01-01') * 1440 AS d,
         {_CLOCK(D.as_int('DepTime'))} AS dep, {_CLOCK(D.as_int('ArrTime'))} AS arr
  FROM cur WHERE {D.filled('TailNum')} AND NOT {D.raised('Cancelled')} AND day IS NOT NULL),
f AS (SELECT tail_num, record_id, d + dep AS s, d + arr + CASE WHEN arr < dep THEN 1440 ELSE 0 END AS e FROM t
      WHERE dep IS NOT NULL AND arr IS NOT NULL)
SELECT a.tail_num, a.record_id AS first_record_id, b.record_id AS second_record_id,
       (least(a.e, b.e) - b.s)::INTEGER AS overlap_minutes
FROM f a JOIN f b ON a.tail_num = b.tail_num AND (a.s, a.record_id) < (b.s, b.record_id)
WHERE least(a.e, b.e) > b.s"""

FREQUENT_AIRCRAFT_ROUTES_SQL = f"""WITH RECURSIVE {_CURRENT}, f AS (
  SELECT TailNum AS tail, upper(Origin) AS o, upper(Dest) AS d,
         row_number() OVER (PARTITION BY TailNum ORDER BY day, {D.as_int('DepTime')}, record_id) AS n
  FROM cur WHERE {D.filled('TailNum')} AND {D.filled('Dest')} AND NOT {D.raised('Cancelled')} AND day IS NOT NULL
    AND {D.as_int('DepTime')} IS NOT NULL),
r(tail, n, route, flights, d) AS (
  SELECT tail, n, o || '-' || d, 1, d FROM f
  UNION ALL SELECT r.tail, f.n, r.route || '-' || f.d, r.flights + 1, f.d
  FROM r JOIN f ON f.tail = r.tail AND f.n = r.n + 1 AND f.o = r.d WHERE r.flights < 12)
SELECT route, flights::INTEGER AS flights, count(DISTINCT tail) AS aircraft FROM r WHERE flights >= 2
GROUP BY ALL HAVING count(DISTINCT tail) >= 3"""
