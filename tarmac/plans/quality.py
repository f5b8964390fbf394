"""Data-quality jobs over delivered flight records: validation, de-duplication,
current versions, completeness and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.typed import NUMBER_FORM, as_date, as_int, as_number, filled, flag_value, utc_date
from tarmac.plans import duck as D
from tarmac.schema import FLIGHT_FIELDS
from tarmac.session import new_output_path, unsorted_partition_writes
from tarmac.sources import tables

RECORD_META = ["record_id", "src_file", "src_line", "landed_at"]
FLAG_SPELLINGS = ["0", "1", "0.00", "1.00"]


def _flights(spark: SparkSession, root: str) -> DataFrame:
    return tables.flight_records(spark, root)


def failure_reason(flights: DataFrame) -> DataFrame:
    """Add ``reason``: the first check a record fails, or 'ok'."""
    def bad_number(c):
        return filled(c) & ~F.col(c).rlike(NUMBER_FORM)
    bad_flag = F.lit(False)
    for c in ["Cancelled", "Diverted"]:
        bad_flag = bad_flag | (filled(c) & ~F.col(c).isin(*FLAG_SPELLINGS))
    missing = ~filled("UniqueCarrier") | ~filled("FlightDate") | ~filled("Origin") | ~filled("Dest")
    reason = (F.when(F.col("Year") == "Year", "header")
              .when(missing, "missing_key")
              .when(as_date("FlightDate").isNull(), "bad_date")
              .when(as_int("Year").isNull() | as_int("Month").isNull()
                    | bad_number("DepTime") | bad_number("ArrTime") | bad_number("ArrDelayMinutes"), "bad_number")
              .when(bad_flag, "bad_flag")
              .otherwise("ok"))
    return flights.withColumn("reason", reason)


def validate_flight_records(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Sort every record into usable or quarantined with the first reason it fails.
    One pass writes both tables: ``<output>/table=clean`` holds the 'ok' records and
    ``<output>/table=quarantine`` the others with their reason."""
    output = output or new_output_path(spark, "validated_flight_records")
    checked = failure_reason(_flights(spark, root))
    placed = checked.withColumn("table", F.when(F.col("reason") == "ok", "clean").otherwise("quarantine"))
    with unsorted_partition_writes(spark):
        placed.write.mode("errorifexists").partitionBy("table").parquet(output)
    back = spark.read.schema(placed.schema).parquet(output)
    return back.select("record_id", "src_file", "src_line", "reason")


ROWS_PER_PART = 20_000
MOST_PARTS = 200
"""Up to this number Spark writes shuffled rows directly; beyond it, a task first holds its rows in memory to sort them."""


def dedupe_records(flights: DataFrame) -> DataFrame:
    """One row per record_id with all its columns and ``copies``, its delivery count.

    Copies are identical in every column, so grouping on all columns gives one row per
    record. Rows are dealt by record_id first: few records have copies, so collapsing them
    before that would hold nearly all rows of an input file in memory. The number of rows sets
    the number of tasks, so that each one's share stays small. A later join on record_id does not
    shuffle the wide rows again, and no wide row is ever sorted here."""
    parts = min(MOST_PARTS, 1 + flights.count() // ROWS_PER_PART)
    return flights.repartition(parts, "record_id").groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_flight_records(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each delivered record once, written with all columns; returns record_id, src_file,
    src_line, landed_at and copies."""
    output = output or new_output_path(spark, "deduped_flight_records")
    dedupe_records(_flights(spark, root)).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output).select(*RECORD_META, "copies")


FLIGHT_KEY = ["UniqueCarrier", "FlightDate", "FlightNum", "Origin"]


def versioned_records(flights: DataFrame) -> DataFrame:
    """Records that name their flight (carrier, date, number, origin), without header records."""
    cond = F.col("Year").isNull() | (F.col("Year") != "Year")
    for c in FLIGHT_KEY:
        cond = cond & filled(c)
    return flights.where(cond)


def current_versions(flights: DataFrame) -> DataFrame:
    """For each flight (carrier, date, number, origin) the row delivered last (latest
    landed_at, then largest record_id), with ``versions``, its distinct record ids.

    The winning record of each flight is chosen from narrow columns, partially aggregated per task
    so a flight with very many versions is reduced before the shuffle. A join on (flight, record_id)
    brings back the winners' full rows, and only among those are copies collapsed."""
    usable = versioned_records(flights)
    winners = usable.groupBy(*FLIGHT_KEY, "record_id").agg(F.max("landed_at").alias("landed_at")) \
        .groupBy(*FLIGHT_KEY).agg(F.max_by("record_id", F.struct("landed_at", "record_id")).alias("record_id"),
                                  F.count(F.lit(1)).alias("versions"))
    names = FLIGHT_KEY + ["record_id"]
    return usable.join(winners, names).dropDuplicates(names)


def latest_flight_versions(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The current version of every flight, written with all its columns."""
    output = output or new_output_path(spark, "latest_flight_versions")
    current_versions(_flights(spark, root)).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output).select(*FLIGHT_KEY, "record_id", "landed_at",
                                             "ArrDelayMinutes", "Cancelled", "versions")


def flight_field_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per flight field: NULL, empty and filled row counts, from a single pass."""
    f = _flights(spark, root)
    aggs = []
    for i, c in enumerate(FLIGHT_FIELDS):
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}"),
                 F.count(F.when(F.col(c) == "", 1)).alias(f"e{i}")]
    totals = f.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("field"),
                                 F.col(f"n{i}").alias("null_rows"), F.col(f"e{i}").alias("empty_rows"),
                                 (F.col("rows") - F.col(f"n{i}") - F.col(f"e{i}")).alias("filled_rows"))
                        for i, c in enumerate(FLIGHT_FIELDS)])
    return totals.select(F.inline(entries))


def flag_spelling_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (batch file, flag field, raw value), NULL being a value of its own."""
    f = _flights(spark, root)
    pairs = f.select("src_file", F.inline(F.array(
        F.struct(F.lit("Cancelled").alias("field"), F.col("Cancelled").alias("value")),
        F.struct(F.lit("Diverted").alias("field"), F.col("Diverted").alias("value")))))
    return pairs.groupBy("src_file", "field", "value").agg(F.count(F.lit(1)).alias("rows"))


def late_landed_flights(spark: SparkSession, root: str, max_days: int = 7) -> DataFrame:
    """Records landing more than ``max_days`` after their flight date (UTC days)."""
    f = _flights(spark, root).select("record_id", "src_file", "landed_at",
                                     as_date("FlightDate").alias("flight_date"))
    lag = F.datediff(utc_date("landed_at"), F.col("flight_date"))
    return f.where(F.col("flight_date").isNotNull()).select(
        "record_id", "src_file", "flight_date", "landed_at", lag.cast("int").alias("lag_days")) \
        .where(F.col("lag_days") > max_days)


def month_field_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Records whose integer Month differs from the month of their real FlightDate."""
    f = _flights(spark, root).select("record_id", as_int("Month").alias("month_field"),
                                     F.month(as_date("FlightDate")).cast("int").alias("date_month"),
                                     F.col("FlightDate").alias("flight_date"))
    return f.where(F.col("month_field").isNotNull() & F.col("date_month").isNotNull()
                   & (F.col("month_field") != F.col("date_month")))


def file_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per batch file: landing time, rows, header rows, distinct and repeated records,
    and the range of readable flight dates. Counted per (file, record) first, so a file
    with many copies is reduced before its final merge."""
    f = _flights(spark, root).select("src_file", "record_id", "landed_at",
                                     (F.col("Year") == "Year").alias("hdr"), as_date("FlightDate").alias("d"))
    per_record = f.groupBy("src_file", "record_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("hdr"), 1)).alias("h"),
        F.max("landed_at").alias("landed_at"), F.min("d").alias("dmin"), F.max("d").alias("dmax"))
    per_file = per_record.groupBy("src_file").agg(
        F.max("landed_at").alias("landed_at"), F.sum("n").cast("long").alias("rows"),
        F.sum("h").cast("long").alias("header_rows"), F.count(F.lit(1)).alias("distinct_records"),
        F.min("dmin").alias("min_flight_date"), F.max("dmax").alias("max_flight_date"))
    return per_file.select("src_file", "landed_at", "rows", "header_rows", "distinct_records",
                           (F.col("rows") - F.col("distinct_records")).alias("repeated_rows"),
                           "min_flight_date", "max_flight_date")


def typed_flight_fields(spark: SparkSession, root: str) -> DataFrame:
    """The fields the flight jobs compute with, typed; unreadable values are NULL."""
    f = _flights(spark, root)
    return f.select(
        "record_id", as_int("Year").alias("year"), as_int("Month").alias("month"),
        as_date("FlightDate").alias("flight_date"),
        F.when(filled("UniqueCarrier"), F.col("UniqueCarrier")).alias("carrier"),
        F.when(filled("Origin"), F.col("Origin")).alias("origin"),
        F.when(filled("Dest"), F.col("Dest")).alias("dest"),
        as_int("DepTime").alias("dep_time"), as_int("ArrTime").alias("arr_time"),
        as_number("ArrDelayMinutes").alias("arr_delay_minutes"),
        flag_value("Cancelled").alias("cancelled"), flag_value("Diverted").alias("diverted"))


# --- DuckDB statements ----------------------------------------------------------------------

def _bad_number(c: str) -> str:
    return (f"({D.filled(c)} AND NOT regexp_full_match({c}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))")


VALIDATE_FLIGHT_RECORDS_SQL = f"""SELECT record_id, src_file, src_line,
  CASE WHEN Year = 'Year' THEN 'header'
       WHEN NOT ({D.filled('UniqueCarrier')} AND {D.filled('FlightDate')} AND {D.filled('Origin')} AND {D.filled('Dest')}) THEN 'missing_key'
       WHEN {D.as_date('FlightDate')} IS NULL THEN 'bad_date'
       WHEN {D.as_int('Year')} IS NULL OR {D.as_int('Month')} IS NULL OR {_bad_number('DepTime')}
            OR {_bad_number('ArrTime')} OR {_bad_number('ArrDelayMinutes')} THEN 'bad_number'
       WHEN ({D.filled('Cancelled')} AND Cancelled NOT IN ('0', '1', '0.00', '1.00'))
            OR ({D.filled('Diverted')} AND Diverted NOT IN ('0', '1', '0.00', '1.00')) THEN 'bad_flag'
       ELSE 'ok' END AS reason
FROM flight_records"""

DEDUPE_FLIGHT_RECORDS_SQL = """SELECT record_id, any_value(src_file) AS src_file, any_value(src_line) AS src_line,
       any_value(landed_at) AS landed_at, count(*)::BIGINT AS copies
FROM flight_records GROUP BY record_id"""

LATEST_FLIGHT_VERSIONS_SQL = f"""WITH k AS (
  SELECT * FROM flight_records
  WHERE (Year IS NULL OR Year <> 'Year') AND {D.filled('UniqueCarrier')} AND {D.filled('FlightDate')}
    AND {D.filled('FlightNum')} AND {D.filled('Origin')})
SELECT UniqueCarrier, FlightDate, FlightNum, Origin,
       arg_max(record_id, (landed_at, record_id)) AS record_id, max(landed_at) AS landed_at,
       arg_max(ArrDelayMinutes, (landed_at, record_id)) AS ArrDelayMinutes,
       arg_max(Cancelled, (landed_at, record_id)) AS Cancelled,
       count(DISTINCT record_id)::BIGINT AS versions
FROM k GROUP BY 1, 2, 3, 4"""

FLIGHT_FIELD_COMPLETENESS_SQL = " UNION ALL ".join(
    f"""SELECT {i}::INTEGER AS position, '{c}' AS field, count(*) FILTER (WHERE "{c}" IS NULL)::BIGINT AS null_rows,
       count(*) FILTER (WHERE "{c}" = '')::BIGINT AS empty_rows,
       count(*) FILTER (WHERE "{c}" <> '')::BIGINT AS filled_rows FROM flight_records"""
    for i, c in enumerate(FLIGHT_FIELDS))

FLAG_SPELLING_PROFILE_SQL = """SELECT src_file, field, value, count(*)::BIGINT AS rows FROM (
  SELECT src_file, 'Cancelled' AS field, Cancelled AS value FROM flight_records
  UNION ALL SELECT src_file, 'Diverted', Diverted FROM flight_records) t
GROUP BY 1, 2, 3"""

LATE_LANDED_FLIGHTS_SQL = f"""SELECT * FROM (
  SELECT record_id, src_file, {D.as_date('FlightDate')} AS flight_date, landed_at,
         ({D.utc_date('landed_at')} - {D.as_date('FlightDate')})::INTEGER AS lag_days
  FROM flight_records) t
WHERE flight_date IS NOT NULL AND lag_days > 7"""

MONTH_FIELD_MISMATCH_SQL = f"""SELECT * FROM (
  SELECT record_id, {D.as_int('Month')} AS month_field, month({D.as_date('FlightDate')})::INTEGER AS date_month,
         FlightDate AS flight_date FROM flight_records) t
WHERE month_field IS NOT NULL AND date_month IS NOT NULL AND month_field <> date_month"""

FILE_LOAD_AUDIT_SQL = f"""SELECT src_file, max(landed_at) AS landed_at, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE Year = 'Year')::BIGINT AS header_rows,
       count(DISTINCT record_id)::BIGINT AS distinct_records,
       (count(*) - count(DISTINCT record_id))::BIGINT AS repeated_rows,
       min({D.as_date('FlightDate')}) AS min_flight_date, max({D.as_date('FlightDate')}) AS max_flight_date
FROM flight_records GROUP BY src_file"""

TYPED_FLIGHT_FIELDS_SQL = f"""SELECT record_id, {D.as_int('Year')} AS year, {D.as_int('Month')} AS month,
       {D.as_date('FlightDate')} AS flight_date,
       CASE WHEN {D.filled('UniqueCarrier')} THEN UniqueCarrier END AS carrier,
       CASE WHEN {D.filled('Origin')} THEN Origin END AS origin,
       CASE WHEN {D.filled('Dest')} THEN Dest END AS dest,
       {D.as_int('DepTime')} AS dep_time, {D.as_int('ArrTime')} AS arr_time,
       {D.as_number('ArrDelayMinutes')} AS arr_delay_minutes,
       CASE WHEN {D.filled('Cancelled')} THEN {D.raised('Cancelled')} END AS cancelled,
       CASE WHEN {D.filled('Diverted')} THEN {D.raised('Diverted')} END AS diverted
FROM flight_records"""
