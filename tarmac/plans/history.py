"""Jobs that follow flights over time: carriers' histories, aircraft from flight to flight,
planned connections, same-day reach, and what later corrections changed.

Unless a job says otherwise it reads the current version of each flight, so that a corrected
record replaces the earlier one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.typed import as_date, as_int, as_number, filled, flag_raised
from tarmac.operators import monthly as M
from tarmac.operators.graph import earliest_arrivals
from tarmac.operators.sequence import number_within
from tarmac.plans import duck as D
from tarmac.plans.quality import FLIGHT_KEY, current_versions, versioned_records
from tarmac.schema import FLIGHT_FIELDS
from tarmac.session import new_output_path
from tarmac.sources import tables


def carrier_histories(flights: DataFrame, rows_per_file: int = 1_000_000) -> DataFrame:
    """Each record once with all its fields, ``carrier_code``, its ``position`` in the carrier's history
    (by year, month and record id) and ``chunk``, the file of that carrier that holds it.

    Positions come from narrow rows and are found across tasks, so a carrier with a large share of
    all records is not sorted by one of them. Records without a carrier or with a Year or Month that
    is not an integer are left out."""
    kept = flights.where(filled("UniqueCarrier") & as_int("Year").isNotNull() & as_int("Month").isNotNull())
    narrow = kept.select("record_id", F.col("UniqueCarrier").alias("carrier_code"),
                         F.struct(as_int("Year").alias("year"), as_int("Month").alias("month"), "record_id").alias("at"))
    placed = number_within(narrow.dropDuplicates(["record_id"]), ["carrier_code"], "at") \
        .select("record_id", "carrier_code", F.col("_n").alias("position"))
    chunk = F.lpad(F.floor((F.col("position") - 1) / rows_per_file).cast("string"), 8, "0")
    return kept.select("record_id", *FLIGHT_FIELDS).join(placed, "record_id").dropDuplicates(["record_id"]) \
        .withColumn("chunk", chunk)


def carrier_history_files(spark: SparkSession, root: str, output: str | None = None,
                          rows_per_file: int = 1_000_000) -> DataFrame:
    """Write flight records clustered by carrier and sorted by month, so that one carrier's history
    can be read front to back: ``carrier_code=<code>/chunk=<n>`` holds one sorted file. Files are dealt to
    tasks by range, so that no task gets several full ones by chance.

    Returns carrier, position, year, month and record_id of the written records."""
    output = output or new_output_path(spark, "carrier_history")
    rows = carrier_histories(tables.flight_records(spark, root), rows_per_file)
    rows.repartitionByRange("carrier_code", "chunk").sortWithinPartitions("carrier_code", "chunk", "position") \
        .write.mode("errorifexists").partitionBy("carrier_code", "chunk").parquet(output)
    written = spark.read.schema(rows.schema).parquet(output)
    return written.select(F.col("UniqueCarrier").alias("carrier"), "position", as_int("Year").alias("year"),
                          as_int("Month").alias("month"), "record_id")


def rotations(flights: DataFrame) -> DataFrame:
    """Each flown flight of ``flights`` with the same aircraft's flight before it.

    Flights are numbered within their aircraft, and each one meets its predecessor by that number,
    so a tail number that stands for many aircraft is still spread over tasks."""
    flown = flights.where(filled("TailNum") & filled("Dest") & ~flag_raised("Cancelled")).select(
        "record_id", F.col("TailNum").alias("tail_num"), F.upper("Origin").alias("origin"), F.upper("Dest").alias("dest"),
        as_number("ArrDelayMinutes").alias("arr_delay"), as_number("DepDelayMinutes").alias("dep_delay"),
        F.struct(as_date("FlightDate").alias("day"), as_int("DepTime").alias("time"), "record_id").alias("at")) \
        .where("at.day is not null and at.time is not null")
    numbered = number_within(flown, ["tail_num"], "at")
    before = numbered.select("tail_num", (F.col("_n") + 1).alias("_n"), F.col("record_id").alias("previous_record_id"),
                             F.col("dest").alias("previous_dest"), F.col("arr_delay").alias("previous_arr_delay"))
    return numbered.join(before, ["tail_num", "_n"], "left").select(
        "record_id", "tail_num", "previous_record_id", (F.col("origin") == F.col("previous_dest")).alias("same_airport"),
        "previous_arr_delay", "dep_delay")


def aircraft_rotations(spark: SparkSession, root: str) -> DataFrame:
    """Each flight with the same aircraft's previous flight, to trace delay that is handed on and
    gaps in an aircraft's route."""
    return rotations(current_versions(tables.flight_records(spark, root)))


def planned_connections(flights: DataFrame, origin: str, dest: str) -> DataFrame:
    """Each flight out of ``origin`` with the next scheduled flight from where it lands to ``dest`` on
    the same date, and ``made``: whether the connection worked out (NULL if a time is missing).

    Onward flights are first reduced to one per scheduled time, so the search for the next one scans
    at most one row per clock time and first flight of a hub's day."""
    cond = filled("Dest") & filled("Cancelled") & filled("Diverted")
    typed = flights.where(cond).select(
        "record_id", as_date("FlightDate").alias("flight_date"), F.upper("Origin").alias("o"), F.upper("Dest").alias("d"),
        "Origin", "Dest", as_int("CRSDepTime").alias("crs_dep"), as_int("CRSArrTime").alias("crs_arr"),
        as_int("DepTime").alias("dep"), as_int("ArrTime").alias("arr"),
        (flag_raised("Cancelled") | flag_raised("Diverted")).alias("off")) \
        .where("flight_date is not null and crs_dep is not null and crs_arr is not null")
    leaves, reaches = F.col("o") == origin.upper(), F.col("d") == dest.upper()
    first = typed.where(leaves & ~reaches & (F.col("crs_arr") > F.col("crs_dep"))).select(
        "flight_date", F.col("Dest").alias("hub"), F.col("crs_arr").alias("t"),
        F.struct("record_id", "dep", "arr", "off").alias("first"))
    onward = typed.where(reaches & ~leaves).groupBy("flight_date", F.col("Origin").alias("hub"), F.col("crs_dep").alias("t")) \
        .agg(F.min(F.struct(F.col("crs_dep").alias("t"), "record_id", "dep", "off")).alias("onward"))
    later = Window.partitionBy("flight_date", "hub").orderBy(F.col("t").desc()).rangeBetween(Window.unboundedPreceding, -1)
    met = first.unionByName(onward, allowMissingColumns=True).withColumn("next", F.min("onward").over(later)) \
        .where("first is not null and next is not null")
    made = F.when(F.col("first.off") | F.col("next.off"), False) \
        .when(F.col("first.dep").isNull() | F.col("first.arr").isNull() | F.col("next.dep").isNull(), None) \
        .otherwise((F.col("first.dep") < F.col("first.arr")) & (F.col("first.arr") < F.col("next.dep")))
    return met.select(F.col("first.record_id").alias("first_record_id"), F.col("next.record_id").alias("onward_record_id"),
                      "flight_date", "hub", made.alias("made"))


def missed_connections(spark: SparkSession, root: str, origin: str = "ORD", dest: str = "JFK") -> DataFrame:
    """For each flight out of ``origin``, the next scheduled onward flight to ``dest`` and whether the
    connection was made."""
    return planned_connections(current_versions(tables.flight_records(spark, root)), origin, dest)


def earliest_arrivals_from_origin(spark: SparkSession, root: str, start: str = "ORD") -> DataFrame:
    """For each date, the earliest time at which each airport could be reached from ``start`` by any
    chain of that day's flights."""
    flown = current_versions(tables.flight_records(spark, root)) \
        .where(filled("Dest") & filled("Cancelled") & filled("Diverted") & ~flag_raised("Cancelled") & ~flag_raised("Diverted"))
    legs = flown.select(as_date("FlightDate").alias("day"), F.upper("Origin").alias("src"), F.upper("Dest").alias("dst"),
                        as_int("DepTime").alias("dep"), as_int("ArrTime").alias("arr")) \
        .where("day is not null and dep < arr")
    return earliest_arrivals(legs, start.upper()).select(
        F.col("day").alias("flight_date"), F.col("node").alias("airport"), F.col("arr").alias("arr_time"))


def restated_delays(flights: DataFrame) -> DataFrame:
    """``carrier, year, month, first_avg, latest_avg``: the rounded-up mean delay by the first and by
    the latest version of each flight. Months that only one of them has show NULL for the other."""
    fields = F.struct("Year", "Month", "ArrDelayMinutes", "Cancelled")
    sent = F.struct("landed_at", "record_id")
    ends = versioned_records(flights).groupBy(*FLIGHT_KEY).agg(
        F.min_by(fields, sent).alias("first"), F.max_by(fields, sent).alias("latest"))

    def averages(version: str) -> Column:
        return F.max(F.when(F.col("version") == version, F.col("avg_delay"))).alias(f"{version}_avg")

    both = ends.select("UniqueCarrier", F.explode(F.create_map(
        F.lit("first"), "first", F.lit("latest"), "latest")).alias("version", "row")).select("UniqueCarrier", "version", "row.*")
    keys = ["carrier", "year", "month"]
    monthly = M.ceil_mean_delay(M.delay_rows(both, None, keep=["version"]), [*keys, "version"])
    return monthly.groupBy(*keys).agg(averages("first"), averages("latest"))


def monthly_delay_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How later corrections changed each carrier's monthly mean delay."""
    return restated_delays(tables.flight_records(spark, root))


# --- DuckDB statements ----------------------------------------------------------------------

_VERSIONED = f"""(Year IS NULL OR Year <> 'Year') AND {D.filled('UniqueCarrier')} AND {D.filled('FlightDate')}
    AND {D.filled('FlightNum')} AND {D.filled('Origin')}"""
_BY_FLIGHT = "PARTITION BY UniqueCarrier, FlightDate, FlightNum, Origin ORDER BY landed_at"
_CURRENT = f"""cur AS (
  SELECT *, {D.as_date('FlightDate')} AS day FROM flight_records WHERE {_VERSIONED}
  QUALIFY row_number() OVER ({_BY_FLIGHT} DESC NULLS LAST, record_id DESC) = 1)"""

CARRIER_HISTORY_FILES_SQL = f"""WITH r AS (
  SELECT DISTINCT record_id, UniqueCarrier AS carrier, {D.as_int('Year')} AS year, {D.as_int('Month')} AS month
  FROM flight_records WHERE {D.filled('UniqueCarrier')})
SELECT carrier, row_number() OVER (PARTITION BY carrier ORDER BY year, month, record_id) AS position, year, month, record_id
FROM r WHERE year IS NOT NULL AND month IS NOT NULL"""

AIRCRAFT_ROTATIONS_SQL = f"""WITH {_CURRENT}, f AS (
  SELECT *, {D.as_int('DepTime')} AS t FROM cur WHERE {D.filled('TailNum')} AND {D.filled('Dest')}
    AND NOT {D.raised('Cancelled')} AND day IS NOT NULL AND t IS NOT NULL)
SELECT record_id, TailNum AS tail_num, lag(record_id) OVER w AS previous_record_id,
       upper(Origin) = lag(upper(Dest)) OVER w AS same_airport,
       lag({D.as_number('ArrDelayMinutes')}) OVER w AS previous_arr_delay, {D.as_number('DepDelayMinutes')} AS dep_delay
FROM f WINDOW w AS (PARTITION BY TailNum ORDER BY day, t, record_id)"""

MISSED_CONNECTIONS_SQL = f"""WITH {_CURRENT}, f AS (
  SELECT record_id, day, upper(Origin) AS o, upper(Dest) AS d, Origin, Dest, {D.as_int('CRSDepTime')} AS cd,
         {D.as_int('CRSArrTime')} AS ca, {D.as_int('DepTime')} AS dep, {D.as_int('ArrTime')} AS arr,
         {D.raised('Cancelled')} OR {D.raised('Diverted')} AS off
  FROM cur WHERE {D.filled('Dest')} AND {D.filled('Cancelled')} AND {D.filled('Diverted')}
    AND day IS NOT NULL AND cd IS NOT NULL AND ca IS NOT NULL)
SELECT a.record_id AS first_record_id, b.record_id AS onward_record_id, a.day AS flight_date, a.Dest AS hub,
       CASE WHEN a.off OR b.off THEN false ELSE a.dep < a.arr AND a.arr < b.dep
            AND CASE WHEN a.dep IS NULL OR a.arr IS NULL OR b.dep IS NULL THEN NULL ELSE true END END AS made
FROM f a JOIN f b ON a.day = b.day AND a.Dest = b.Origin AND b.cd > a.ca
WHERE a.o = 'ORD' AND a.d <> 'JFK' AND a.ca > a.cd AND b.d = 'JFK' AND b.o <> 'ORD'
QUALIFY row_number() OVER (PARTITION BY a.record_id ORDER BY b.cd, b.record_id) = 1"""

EARLIEST_ARRIVALS_FROM_ORIGIN_SQL = f"""WITH RECURSIVE {_CURRENT}, f AS (
  SELECT DISTINCT day, upper(Origin) AS o, upper(Dest) AS d, {D.as_int('DepTime')} AS dep, {D.as_int('ArrTime')} AS arr
  FROM cur WHERE {D.filled('Dest')} AND {D.filled('Cancelled')} AND {D.filled('Diverted')} AND NOT {D.raised('Cancelled')}
    AND NOT {D.raised('Diverted')} AND day IS NOT NULL AND dep < arr),
reach(day, airport, arr) AS (
  SELECT day, d, arr FROM f WHERE o = 'ORD'
  UNION SELECT f.day, f.d, f.arr FROM reach r JOIN f ON f.day = r.day AND f.o = r.airport AND f.dep > r.arr)
SELECT day AS flight_date, airport, min(arr)::INTEGER AS arr_time FROM reach WHERE airport <> 'ORD' GROUP BY 1, 2"""


def _version_averages(name: str, order: str) -> str:
    """CTEs of the monthly means over the version of each flight that comes first in ``order``."""
    chosen = f"""{name} AS (SELECT * FROM flight_records WHERE {_VERSIONED}
  QUALIFY row_number() OVER ({_BY_FLIGHT} {order}) = 1)"""
    rows = D.monthly_rows_cte(None).replace("mrows AS", f"{name}_rows AS", 1).replace("FROM flight_records", f"FROM {name}")
    return f"""{chosen}, {rows}, {name}_avg AS (
  SELECT carrier, year, month, ceil(avg(delay))::BIGINT AS {name}_avg FROM {name}_rows GROUP BY ALL)"""


MONTHLY_DELAY_RESTATEMENTS_SQL = f"""WITH {_version_averages('first', 'ASC NULLS FIRST, record_id')},
{_version_averages('latest', 'DESC NULLS LAST, record_id DESC')}
SELECT carrier, year, month, first_avg, latest_avg FROM first_avg FULL JOIN latest_avg USING (carrier, year, month)"""
