"""Delay analysis over delivered flight records.

Every row counts, repeated deliveries included; NULL and the empty string are the same
missing value, and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import keys as K
from tarmac.functions.csv import flight_columns, strip_trailing_cr, with_fields
from tarmac.functions.typed import as_date, as_int, as_number, filled, flag_raised
from tarmac.operators import legs as L
from tarmac.operators import monthly as M
from tarmac.plans import duck as D
from tarmac.plans.quality import current_versions
from tarmac.session import new_output_path, shuffles_removed
from tarmac.sources import tables, text
from tarmac.sources.scan import scan_table


def _flights(spark: SparkSession, root: str) -> DataFrame:
    return tables.flight_records(spark, root)


# --- two-leg connections -----------------------------------------------------------------

def two_leg_avg_delay(spark: SparkSession, root: str, origin: str = "ORD", dest: str = "JFK",
                      start: str = "2007-06-01", end: str = "2008-05-31") -> DataFrame:
    """Mean total arrival delay of same-day one-stop trips origin -> hub -> dest: one row
    of total_delay, total_flights (pairs) and avg_delay (NULL without pairs)."""
    counts = L.pair_counts(L.tag_legs(_flights(spark, root), origin, dest, start, end))
    stats = L.connection_stats(counts)
    return stats.select("total_delay", F.col("pairs").alias("total_flights"), "avg_delay")


def two_leg_report_files(spark: SparkSession, csv_path: str, output: str | None = None) -> DataFrame:
    """The two-leg job over flight CSV files: writes its three labelled lines (total delay, pairs,
    average) as text under ``output`` and returns the same figures as one row."""
    output = output or new_output_path(spark, "two_leg_report")
    flights = read_flight_csv(spark, csv_path).withColumn("record_id", F.lit(None).cast("long"))
    stats = L.connection_stats(L.pair_counts(L.tag_legs(flights))) \
        .select("total_delay", F.col("pairs").alias("total_flights"), "avg_delay")
    totals = spark.createDataFrame(stats.collect(), stats.schema)  # one row
    text.write_lines(L.format_stats(totals).coalesce(1), output)
    return totals


def connecting_flight_pairs(spark: SparkSession, root: str, origin: str = "ORD", dest: str = "JFK",
                            start: str = "2007-06-01", end: str = "2008-05-31") -> DataFrame:
    """Every connection pair with both legs' record ids and times and its delay."""
    return L.connection_pairs(L.tag_legs(_flights(spark, root), origin, dest, start, end))


def two_leg_delay_by_hub(spark: SparkSession, root: str) -> DataFrame:
    """Two-leg statistics per connecting hub (hubs with at least one pair)."""
    counts = L.pair_counts(L.tag_legs(_flights(spark, root)))
    return L.connection_stats(counts, by=["hub"]).where(F.col("pairs") > 0)


def two_leg_delay_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Two-leg statistics per calendar (year, month) of the flight date."""
    counts = L.pair_counts(L.tag_legs(_flights(spark, root)), keys=["flight_date", "hub", "day"])
    counts = counts.withColumn("year", F.year("day")).withColumn("month", F.month("day"))
    return L.connection_stats(counts, by=["year", "month"]).where(F.col("pairs") > 0)


def hub_daily_connection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per (flight_date, hub) holding a leg: first legs, second legs and pairs."""
    counts = L.pair_counts(L.tag_legs(_flights(spark, root)))
    return counts.select("flight_date", "hub", "first_legs", "second_legs", "pairs")


def two_leg_delay_all_routes(spark: SparkSession, root: str, start: str = "2007-06-01",
                             end: str = "2008-05-31") -> DataFrame:
    """One-stop connection statistics for every (origin, final destination)."""
    return L.route_pair_stats(_flights(spark, root), start, end)


def multi_leg_itineraries(spark: SparkSession, root: str, origin: str = "ORD", dest: str = "JFK",
                          start: str = "2007-06-01", end: str = "2008-05-31") -> DataFrame:
    """Same-day itineraries of one to three connecting flights from origin to dest.

    Each flight counts once, as last delivered. Legs follow the two-leg rules (filled fields, real date in range, no raised flag,
    integer times, numeric delay). Consecutive legs share the FlightDate string, the next
    leg leaves the airport the previous one reached (codes compared ignoring case) after
    it arrived (hhmm as integers), and no airport is visited twice. Columns: flight_date,
    legs, route (airports joined by '-'), record_ids, dep_time, arr_time, total_delay.
    Each join is an equi-join on (date, airport); only itineraries that reach dest are
    kept, and the middle leg of a three-leg trip must leave a first-leg hub and reach a
    last-leg hub. All three legs are dealt out by date and both hubs, so only single legs are
    shuffled, never the far more numerous combinations of them. The legs are stored once."""
    path = new_output_path(spark, "itinerary-legs")
    with shuffles_removed(spark):
        L.usable_legs(current_versions(_flights(spark, root)), start, end).select(
            "record_id", "flight_date", F.upper("origin").alias("o"), F.upper("dest").alias("d"),
            "dep_time", "arr_time", "delay").write.parquet(path)
    legs = spark.read.parquet(path)
    o, d = origin.upper(), dest.upper()
    first = legs.where((F.col("o") == o) & (F.col("d") != o))
    last = legs.where((F.col("d") == d) & (F.col("o") != d))

    def leg(df, p):
        return df.select(*[F.col(c).alias(f"{p}_{c}") for c in df.columns])

    direct = first.where(F.col("d") == d).select(
        "flight_date", F.lit(1).alias("legs"), F.concat_ws("-", "o", "d").alias("route"),
        F.array("record_id").alias("record_ids"), "dep_time", "arr_time", F.col("delay").alias("total_delay"))

    a, c = leg(first.where(F.col("d") != d), "a"), leg(last.where(F.col("o") != o), "c")
    two = a.join(c, (F.col("a_flight_date") == F.col("c_flight_date")) & (F.col("a_d") == F.col("c_o"))
                 & (F.col("a_arr_time") < F.col("c_dep_time"))).select(
        F.col("a_flight_date").alias("flight_date"), F.lit(2).alias("legs"),
        F.concat_ws("-", "a_o", "a_d", "c_d").alias("route"),
        F.array("a_record_id", "c_record_id").alias("record_ids"),
        F.col("a_dep_time").alias("dep_time"), F.col("c_arr_time").alias("arr_time"),
        (F.col("a_delay") + F.col("c_delay")).alias("total_delay"))

    hubs_in = first.select("flight_date", F.col("d").alias("o")).distinct()
    hubs_out = last.select("flight_date", F.col("o").alias("d")).distinct()
    middle = legs.where(~F.col("o").isin(o, d) & ~F.col("d").isin(o, d)) \
        .join(hubs_in, ["flight_date", "o"], "left_semi").join(hubs_out, ["flight_date", "d"], "left_semi")
    b = leg(middle.where(F.col("o") != F.col("d")), "b").withColumnsRenamed({"b_flight_date": "day", "b_o": "hub1", "b_d": "hub2"})
    links = b.select("day", "hub1", "hub2").distinct()
    a = a.withColumnsRenamed({"a_flight_date": "day", "a_d": "hub1"}).join(links, ["day", "hub1"])
    c = c.withColumnsRenamed({"c_flight_date": "day", "c_o": "hub2"}).join(links, ["day", "hub2"])
    hubs = ["day", "hub1", "hub2"]
    three = a.join(b, hubs).where(F.col("a_arr_time") < F.col("b_dep_time")) \
        .join(c, hubs).where(F.col("b_arr_time") < F.col("c_dep_time")).select(
        F.col("day").alias("flight_date"), F.lit(3).alias("legs"),
        F.concat_ws("-", "a_o", "hub1", "hub2", "c_d").alias("route"),
        F.array("a_record_id", "b_record_id", "c_record_id").alias("record_ids"),
        F.col("a_dep_time").alias("dep_time"), F.col("c_arr_time").alias("arr_time"),
        (F.col("a_delay") + F.col("b_delay") + F.col("c_delay")).alias("total_delay"))
    return direct.unionByName(two).unionByName(three)


def _minutes(hhmm: str):
    """Minutes after midnight of an hhmm integer (2400 is 1440)."""
    return (F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100).cast("int")


def hub_connection_windows(spark: SparkSession, root: str, windows: tuple[int, ...] = (30, 60, 120)) -> DataFrame:
    """For each airport and hour of arrival, the mean number of departures leaving that
    airport within each window after an arrival, for judging how well arrivals connect."""
    return connection_windows(_flights(spark, root), windows)


def connection_windows(flights: DataFrame, windows: tuple[int, ...]) -> DataFrame:
    """``hub, arrival_hour, arrivals`` and ``avg_within_<w>`` for each window of up to 1440 minutes.

    Each flight counts once, as last delivered. Legs follow the two-leg rules over the whole history; airport codes are upper-cased. Times are
    hhmm clock times; a leg that arrives at an earlier clock time than it left arrives on the next
    day, and windows reach past midnight.

    Arrivals and departures are reduced to counts per (airport, day, minute). Each day also holds the
    departures of the next day's first minutes, so a window sum over one day finds all in reach."""
    legs = L.usable_legs(flights, "0001-01-01", "9999-12-31")
    start = F.datediff("day", F.lit("1970-01-01").cast("date")).cast("long") * 1440
    overnight = F.when(F.col("arr_time") < F.col("dep_time"), 1440).otherwise(0)

    def per_minute(airport: str, minute: Column) -> DataFrame:
        at = legs.select(F.upper(airport).alias("hub"), minute.alias("at"))
        return at.groupBy("hub", F.floor(F.col("at") / 1440).alias("d"), F.pmod("at", F.lit(1440)).alias("m")) \
            .agg(F.count(F.lit(1)).alias("n"))

    arrivals = per_minute("dest", start + _minutes("arr_time") + overnight)
    departures = per_minute("origin", start + _minutes("dep_time"))
    early = departures.where(F.col("m") < max(windows)).withColumns({"d": F.col("d") - 1, "m": F.col("m") + 1440})
    none = F.lit(0).cast("long")
    both = arrivals.select("hub", "d", "m", F.col("n").alias("n_arr"), none.alias("n_dep")).unionByName(
        departures.unionByName(early).select("hub", "d", "m", none.alias("n_arr"), F.col("n").alias("n_dep")))
    ahead = [F.coalesce(F.sum("n_dep").over(Window.partitionBy("hub", "d").orderBy("m").rangeBetween(1, w)),
                        F.lit(0)).alias(f"c{w}") for w in windows]
    reach = both.select("hub", "m", "n_arr", *ahead).where(F.col("n_arr") > 0)
    return reach.groupBy("hub", F.floor(F.col("m") / 60).cast("int").alias("arrival_hour")).agg(
        F.sum("n_arr").cast("long").alias("arrivals"),
        *[(F.sum(F.col("n_arr") * F.col(f"c{w}")) / F.sum("n_arr")).alias(f"avg_within_{w}") for w in windows])


# --- monthly delay ------------------------------------------------------------------------

def monthly_avg_delay(spark: SparkSession, root: str, year: str = "2008") -> DataFrame:
    """Ceiling of the mean arrival delay per (carrier, month) of ``year``."""
    rows = M.delay_rows(_flights(spark, root), year)
    return M.ceil_mean_delay(rows, ["carrier", "month"]).select("carrier", "month", "avg_delay")


def monthly_delay_series(spark: SparkSession, root: str, year: str = "2008") -> DataFrame:
    """Each carrier's monthly ceiling-mean delays as one month-ordered list."""
    return M.monthly_series(monthly_avg_delay(spark, root, year))


def monthly_delay_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Ceiling of the mean arrival delay per (carrier, year, month) over all years."""
    rows = M.delay_rows(_flights(spark, root), None)
    return M.ceil_mean_delay(rows, ["carrier", "year", "month"])


def report_lines(flights: DataFrame, year: str = "2008") -> DataFrame:
    """``carrier, report`` for one year, e.g. ``, (1,11), (2,4), (10,0)``."""
    monthly = M.ceil_mean_delay(M.delay_rows(flights, year), ["carrier", "month"])
    return M.format_series(M.monthly_series(monthly))


def write_report(report: DataFrame, output: str, buckets: int = 8) -> None:
    """Write ``carrier<TAB>report`` lines: each carrier's line wholly in one file, lines
    sorted by carrier within a file, no empty file."""
    text.write_bucketed_text(report.withColumn("bucket", M.carrier_bucket("carrier", buckets)),
                             output, "bucket", "carrier", "report")


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """Report lines read back as ``carrier, report``."""
    return text.read_kv_text(spark, output, "carrier", "report")


def read_flight_csv(spark: SparkSession, path: str) -> DataFrame:
    """Flight CSV files read line by line and parsed into the 55 positional fields
    (quoted fields, "" for a quote, extra fields ignored, missing fields empty).
    Lines empty once a trailing carriage return is removed are skipped."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path) \
        .select(strip_trailing_cr("value").alias("line")).where(F.col("line") != "")
    return with_fields(lines, "line", "_fields").select(*flight_columns("_fields"))


def monthly_delay_report_files(spark: SparkSession, csv_path: str, output: str | None = None,
                               year: str = "2008") -> DataFrame:
    """The per-carrier report of ``year`` from flight CSV files, written as
    ``carrier<TAB>report`` lines; returns the lines as written."""
    output = output or new_output_path(spark, "monthly_delay_report")
    write_report(report_lines(read_flight_csv(spark, csv_path), year), output)
    return read_report(spark, output)


def monthly_delay_report(spark: SparkSession, root: str, output: str | None = None,
                         year: str = "2008") -> DataFrame:
    """The same report computed from the flight_records table."""
    output = output or new_output_path(spark, "monthly_delay_report")
    write_report(report_lines(_flights(spark, root), year), output)
    return read_report(spark, output)


def store_monthly(store: DataFrame) -> DataFrame:
    """(carrier, month, avg_delay) from keyed-table rows already filtered on Year and
    Cancelled: carrier and month come from the row key's date."""
    parts = store.select(*K.key_parts("row_key"), as_number("ArrDelayMinutes").alias("delay"))
    rows = parts.where(F.col("month").isNotNull() & F.col("delay").isNotNull())
    return M.ceil_mean_delay(rows, ["carrier", "month"]).select("carrier", "month", "avg_delay")


def monthly_delay_from_store(spark: SparkSession, root: str, output: str | None = None,
                             year: str = "2008") -> DataFrame:
    """The per-carrier report from the keyed flight table: the Year and Cancelled
    equalities are applied by the Parquet scan, carrier and month come from the row key."""
    output = output or new_output_path(spark, "monthly_delay_from_store")
    scanned = scan_table(spark, tables.table_path(root, "flight_store"),
                         {"Year": year, "Cancelled": "0"}, ["row_key", "ArrDelayMinutes"])
    report = M.format_series(M.monthly_series(store_monthly(scanned)))
    write_report(report, output)
    return read_report(spark, output)


def reconcile_file_vs_store_report(spark: SparkSession, root: str, year: str = "2008") -> DataFrame:
    """(carrier, month) pairs whose file-based and table-based averages differ, a
    missing side counting as different."""
    file_side = monthly_avg_delay(spark, root, year).withColumnRenamed("avg_delay", "file_avg")
    scanned = scan_table(spark, tables.table_path(root, "flight_store"),
                         {"Year": year, "Cancelled": "0"}, ["row_key", "ArrDelayMinutes"])
    store_side = store_monthly(scanned).withColumnRenamed("avg_delay", "store_avg")
    both = file_side.join(store_side, ["carrier", "month"], "full_outer")
    return both.where(~F.col("file_avg").eqNullSafe(F.col("store_avg"))) \
        .select("carrier", "month", "file_avg", "store_avg")


# --- summaries ----------------------------------------------------------------------------

def carrier_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier and flight month: flights, cancellations, diversions, delay rows,
    mean arrival delay and on-time share (delay below 15 minutes)."""
    f = _flights(spark, root)
    day = as_date("FlightDate")
    rows = f.where(filled("UniqueCarrier")).select(
        F.col("UniqueCarrier").alias("carrier"), day.alias("day"),
        flag_raised("Cancelled").alias("c"), flag_raised("Diverted").alias("v"),
        as_number("ArrDelayMinutes").alias("delay")).where(F.col("day").isNotNull())
    return rows.groupBy("carrier", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("c"), 1)).alias("cancelled"),
        F.count(F.when(F.col("v"), 1)).alias("diverted"),
        F.count("delay").alias("delay_rows"),
        F.avg("delay").alias("avg_arr_delay"),
        F.try_divide(F.count(F.when(F.col("delay") < 15, 1)).cast("double"),
                     F.count("delay").cast("double")).alias("on_time_share"))


def carrier_on_time_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Carriers ranked within each calendar month of the flight date by the share of timed
    arrivals (numeric ArrDelayMinutes, flag Cancelled without '1') less than 15 minutes
    late; ties by carrier in byte order. Columns: year, month, carrier, timed_flights,
    on_time_share, rank. The ranking window holds one row per carrier and month."""
    f = _flights(spark, root)
    rows = f.where(filled("UniqueCarrier") & ~flag_raised("Cancelled")).select(
        F.col("UniqueCarrier").alias("carrier"), as_date("FlightDate").alias("day"),
        as_number("ArrDelayMinutes").alias("delay")).where(F.col("day").isNotNull() & F.col("delay").isNotNull())
    per = rows.groupBy(F.year("day").alias("year"), F.month("day").alias("month"), "carrier").agg(
        F.count(F.lit(1)).alias("timed_flights"),
        (F.count(F.when(F.col("delay") < 15, 1)) / F.count(F.lit(1))).alias("on_time_share"))
    order = Window.partitionBy("year", "month").orderBy(F.col("on_time_share").desc(), F.col("carrier"))
    return per.withColumn("rank", F.row_number().over(order).cast("int"))


def delay_by_origin_airport(spark: SparkSession, root: str) -> DataFrame:
    """Per origin airport (codes upper-cased): departures, mean departure and arrival
    delays, and the share of timed arrivals at least 15 minutes late."""
    f = _flights(spark, root)
    rows = f.where(filled("Origin") & ~flag_raised("Cancelled") & as_int("Year").isNotNull()).select(
        F.upper("Origin").alias("origin"), as_number("DepDelayMinutes").alias("dep"),
        as_number("ArrDelayMinutes").alias("arr"))
    return rows.groupBy("origin").agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg("dep").alias("avg_dep_delay"), F.avg("arr").alias("avg_arr_delay"),
        F.try_divide(F.count(F.when(F.col("arr") >= 15, 1)).cast("double"),
                     F.count("arr").cast("double")).alias("late_share"))


CAUSES = [("CarrierDelay", "carrier_delay"), ("WeatherDelay", "weather_delay"), ("NASDelay", "nas_delay"),
          ("SecurityDelay", "security_delay"), ("LateAircraftDelay", "late_aircraft_delay")]


def delay_cause_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of delay per cause, per carrier and flight month, for flights not cancelled."""
    f = _flights(spark, root)
    day = as_date("FlightDate")
    rows = f.where(filled("UniqueCarrier") & ~flag_raised("Cancelled")).select(
        F.col("UniqueCarrier").alias("carrier"), day.alias("day"),
        *[as_number(src).alias(dst) for src, dst in CAUSES]).where(F.col("day").isNotNull())
    any_cause = F.lit(False)
    for _, dst in CAUSES:
        any_cause = any_cause | F.col(dst).isNotNull()
    return rows.groupBy("carrier", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count(F.when(any_cause, 1)).alias("rows_with_cause"),
        *[F.sum(dst).alias(dst) for _, dst in CAUSES])


def approx_delay_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per carrier: exact row count and approximate p50, p90, p99 arrival delay. Each
    task keeps a bounded quantile summary per carrier; a summary's rank error is at most
    ``rows / accuracy``, and the three values come from one summary, so they are ordered."""
    f = _flights(spark, root)
    rows = f.where(~flag_raised("Cancelled")).select(
        F.col("UniqueCarrier").alias("carrier"), as_number("ArrDelayMinutes").alias("delay")) \
        .where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("carrier").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select("carrier", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_distinct_tails_per_carrier(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per carrier: exact flight count and a HyperLogLog++ estimate of distinct tails."""
    f = _flights(spark, root)
    rows = f.where(filled("UniqueCarrier") & filled("TailNum") & as_int("Year").isNotNull())
    return rows.groupBy(F.col("UniqueCarrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct("TailNum", rsd).cast("long").alias("tails_estimate"))


# --- DuckDB statements ----------------------------------------------------------------------

TWO_LEG_AVG_DELAY_SQL = f"""WITH {D.usable_legs_cte()}, {D.pairs_cte()}
SELECT coalesce(sum(delay), 0)::DOUBLE AS total_delay, count(*)::BIGINT AS total_flights,
       (sum(delay) / nullif(count(*), 0))::DOUBLE AS avg_delay FROM pairs"""

CONNECTING_FLIGHT_PAIRS_SQL = f"""WITH {D.usable_legs_cte()}, {D.pairs_cte()}
SELECT flight_date, hub, first_record_id, second_record_id, first_arr_time, second_dep_time, delay::DOUBLE AS delay
FROM pairs"""

TWO_LEG_DELAY_BY_HUB_SQL = f"""WITH {D.usable_legs_cte()}, {D.pairs_cte()}
SELECT hub, count(*)::BIGINT AS pairs, sum(delay)::DOUBLE AS total_delay, (sum(delay) / count(*))::DOUBLE AS avg_delay
FROM pairs GROUP BY hub"""

TWO_LEG_DELAY_BY_MONTH_SQL = f"""WITH {D.usable_legs_cte()}, {D.pairs_cte()}
SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, count(*)::BIGINT AS pairs,
       sum(delay)::DOUBLE AS total_delay, (sum(delay) / count(*))::DOUBLE AS avg_delay
FROM pairs GROUP BY 1, 2"""

HUB_DAILY_CONNECTION_COUNTS_SQL = f"""WITH {D.usable_legs_cte()}, {D.pairs_cte()},
legcounts AS (
  SELECT flight_date, hub, count(*) FILTER (WHERE leg = 1) AS first_legs, count(*) FILTER (WHERE leg = 2) AS second_legs
  FROM tagged GROUP BY flight_date, hub),
paircounts AS (SELECT flight_date, hub, count(*) AS pairs FROM pairs GROUP BY flight_date, hub)
SELECT l.flight_date, l.hub, l.first_legs::BIGINT AS first_legs, l.second_legs::BIGINT AS second_legs,
       coalesce(p.pairs, 0)::BIGINT AS pairs
FROM legcounts l LEFT JOIN paircounts p ON l.flight_date = p.flight_date AND l.hub = p.hub"""

TWO_LEG_DELAY_ALL_ROUTES_SQL = f"""WITH {D.usable_legs_cte()}
SELECT upper(a.origin) AS origin, upper(b.dest) AS dest, count(*)::BIGINT AS pairs,
       sum(a.delay + b.delay)::DOUBLE AS total_delay, (sum(a.delay + b.delay) / count(*))::DOUBLE AS avg_delay
FROM legs a JOIN legs b ON a.flight_date = b.flight_date AND a.dest = b.origin AND a.arr_time < b.dep_time
WHERE upper(a.origin) <> upper(b.dest)
GROUP BY 1, 2"""

MONTHLY_AVG_DELAY_SQL = f"""WITH {D.monthly_rows_cte()}
SELECT carrier, month, ceil(avg(delay))::BIGINT AS avg_delay FROM mrows GROUP BY carrier, month"""

MONTHLY_DELAY_SERIES_SQL = f"""WITH {D.monthly_rows_cte()},
m AS (SELECT carrier, month, ceil(avg(delay))::BIGINT AS avg_delay FROM mrows GROUP BY carrier, month)
SELECT carrier, list({{'month': month, 'avg_delay': avg_delay}} ORDER BY month) AS series FROM m GROUP BY carrier"""

MONTHLY_DELAY_ALL_YEARS_SQL = f"""WITH {D.monthly_rows_cte(None)}
SELECT carrier, year, month, count(*)::BIGINT AS flights, ceil(avg(delay))::BIGINT AS avg_delay
FROM mrows GROUP BY carrier, year, month"""

MONTHLY_DELAY_REPORT_SQL = f"""WITH {D.monthly_rows_cte()},
m AS (SELECT carrier, month, ceil(avg(delay))::BIGINT AS avg_delay FROM mrows GROUP BY carrier, month)
SELECT carrier, string_agg(', (' || month || ',' || avg_delay || ')', '' ORDER BY month) AS report
FROM m GROUP BY carrier"""

_STORE_MONTHLY = f"""s AS (
  SELECT split_part(row_key, '@', 1) AS carrier, split_part(row_key, '@', 2) AS d, ArrDelayMinutes
  FROM flight_store WHERE Year = '2008' AND Cancelled = '0'),
sm AS (
  SELECT carrier, month({D.as_date('d')})::INTEGER AS month, ceil(avg({D.as_number('ArrDelayMinutes')}))::BIGINT AS avg_delay
  FROM s WHERE {D.as_date('d')} IS NOT NULL AND {D.as_number('ArrDelayMinutes')} IS NOT NULL
  GROUP BY 1, 2)"""

MONTHLY_DELAY_FROM_STORE_SQL = f"""WITH {_STORE_MONTHLY}
SELECT carrier, string_agg(', (' || month || ',' || avg_delay || ')', '' ORDER BY month) AS report
FROM sm GROUP BY carrier"""

RECONCILE_FILE_VS_STORE_REPORT_SQL = f"""WITH {D.monthly_rows_cte()}, {_STORE_MONTHLY},
fm AS (SELECT carrier, month, ceil(avg(delay))::BIGINT AS avg_delay FROM mrows GROUP BY carrier, month)
SELECT coalesce(fm.carrier, sm.carrier) AS carrier, coalesce(fm.month, sm.month) AS month,
       fm.avg_delay AS file_avg, sm.avg_delay AS store_avg
FROM fm FULL OUTER JOIN sm ON fm.carrier = sm.carrier AND fm.month = sm.month
WHERE fm.avg_delay IS DISTINCT FROM sm.avg_delay"""

CARRIER_MONTHLY_SUMMARY_SQL = f"""WITH r AS (
  SELECT UniqueCarrier AS carrier, {D.as_date('FlightDate')} AS day, {D.raised('Cancelled')} AS c,
         {D.raised('Diverted')} AS v, {D.as_number('ArrDelayMinutes')} AS delay
  FROM flight_records WHERE {D.filled('UniqueCarrier')})
SELECT carrier, year(day)::INTEGER AS year, month(day)::INTEGER AS month, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE c)::BIGINT AS cancelled, count(*) FILTER (WHERE v)::BIGINT AS diverted,
       count(delay)::BIGINT AS delay_rows, avg(delay)::DOUBLE AS avg_arr_delay,
       (count(*) FILTER (WHERE delay < 15) / nullif(count(delay), 0))::DOUBLE AS on_time_share
FROM r WHERE day IS NOT NULL GROUP BY 1, 2, 3"""

HUB_CONNECTION_WINDOWS_SQL = f"""WITH {D.usable_legs_cte('0001-01-01', '9999-12-31')},
m AS (SELECT upper(origin) AS o, upper(dest) AS d, (day - DATE '1970-01-01') * 1440 AS start,
             start + (floor(dep_time / 100) * 60 + dep_time % 100)::BIGINT AS dm,
             start + (floor(arr_time / 100) * 60 + arr_time % 100)::BIGINT
                   + CASE WHEN arr_time < dep_time THEN 1440 ELSE 0 END AS am FROM legs),
c AS (
  SELECT a.d AS hub, a.am, a.leg,
         count(b.dm) FILTER (WHERE b.dm <= a.am + 30) AS c30,
         count(b.dm) FILTER (WHERE b.dm <= a.am + 60) AS c60,
         count(b.dm) AS c120
  FROM (SELECT *, row_number() OVER () AS leg FROM m) a
  LEFT JOIN m b ON b.o = a.d AND b.dm > a.am AND b.dm <= a.am + 120
  GROUP BY a.d, a.am, a.leg)
SELECT hub, (am % 1440 // 60)::INTEGER AS arrival_hour, count(*)::BIGINT AS arrivals,
       avg(c30)::DOUBLE AS avg_within_30, avg(c60)::DOUBLE AS avg_within_60, avg(c120)::DOUBLE AS avg_within_120
FROM c GROUP BY 1, 2"""

CARRIER_ON_TIME_RANKING_SQL = f"""WITH r AS (
  SELECT UniqueCarrier AS carrier, {D.as_date('FlightDate')} AS day, {D.as_number('ArrDelayMinutes')} AS delay
  FROM flight_records WHERE {D.filled('UniqueCarrier')} AND NOT {D.raised('Cancelled')}),
p AS (
  SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, carrier, count(*)::BIGINT AS timed_flights,
         (count(*) FILTER (WHERE delay < 15) / count(*))::DOUBLE AS on_time_share
  FROM r WHERE day IS NOT NULL AND delay IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY on_time_share DESC, carrier)::INTEGER AS rank FROM p"""

DELAY_BY_ORIGIN_AIRPORT_SQL = f"""WITH r AS (
  SELECT upper(Origin) AS origin, {D.as_number('DepDelayMinutes')} AS dep, {D.as_number('ArrDelayMinutes')} AS arr
  FROM flight_records
  WHERE {D.filled('Origin')} AND NOT {D.raised('Cancelled')} AND {D.as_int('Year')} IS NOT NULL)
SELECT origin, count(*)::BIGINT AS departures, avg(dep)::DOUBLE AS avg_dep_delay, avg(arr)::DOUBLE AS avg_arr_delay,
       (count(*) FILTER (WHERE arr >= 15) / nullif(count(arr), 0))::DOUBLE AS late_share
FROM r GROUP BY origin"""

DELAY_CAUSE_BREAKDOWN_SQL = f"""WITH r AS (
  SELECT UniqueCarrier AS carrier, {D.as_date('FlightDate')} AS day,
         {', '.join(f"{D.as_number(src)} AS {dst}" for src, dst in CAUSES)}
  FROM flight_records WHERE {D.filled('UniqueCarrier')} AND NOT {D.raised('Cancelled')})
SELECT carrier, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
       count(*) FILTER (WHERE {' OR '.join(f'{dst} IS NOT NULL' for _, dst in CAUSES)})::BIGINT AS rows_with_cause,
       {', '.join(f'sum({dst})::DOUBLE AS {dst}' for _, dst in CAUSES)}
FROM r WHERE day IS NOT NULL GROUP BY 1, 2, 3"""
