"""What was known about each flight at any time in the past.

Every delivered version of a flight was current from its landing until the next one landed. The table of these
spans answers questions about the past without searching through all deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.sequence import number_within
from tarmac.plans import duck as D
from tarmac.plans.quality import FLIGHT_KEY, versioned_records
from tarmac.session import new_output_path
from tarmac.sources import tables


def version_spans(flights: DataFrame) -> DataFrame:
    """Every counted version of each flight with all its columns, ``known_from`` and ``known_until``.

    Copies of a record are one version, and of versions that landed at the same time the one with the
    largest record id counts. ``known_until`` is NULL for the current version. A flight's versions are put in
    order across tasks, so a flight that is sent again and again is not left to one of them."""
    usable = versioned_records(flights)
    counted = usable.groupBy(*FLIGHT_KEY, "landed_at").agg(F.max("record_id").alias("record_id"))
    ordered = number_within(counted, FLIGHT_KEY, "landed_at")
    following = ordered.select(*FLIGHT_KEY, (F.col("_n") - 1).alias("_n"), F.col("landed_at").alias("known_until"))
    spans = ordered.join(following, [*FLIGHT_KEY, "_n"], "left").drop("_n")
    version = [*FLIGHT_KEY, "landed_at", "record_id"]
    return usable.join(spans, version).dropDuplicates(version).withColumn("known_from", F.col("landed_at"))


def known_at(spans: DataFrame, questions: DataFrame, at: str = "asked_at") -> DataFrame:
    """For each of ``questions`` (the four key columns of a flight and a time ``at``), the version of the
    flight that was current then. Questions about flights that were not known yet are left out."""
    then = (F.col("known_from") <= F.col(at)) & (F.col("known_until").isNull() | (F.col("known_until") > F.col(at)))
    return questions.join(spans, FLIGHT_KEY).where(then)


def flight_values_as_of(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write every version of each flight with the time span in which it was current, and return the
    spans with the values that corrections change."""
    output = output or new_output_path(spark, "flight_versions")
    rows = version_spans(tables.flight_records(spark, root))
    rows.write.mode("errorifexists").parquet(output)
    return spark.read.schema(rows.schema).parquet(output).select(
        *FLIGHT_KEY, "known_from", "known_until", "record_id", "ArrDelayMinutes", "Cancelled")


FLIGHT_VALUES_AS_OF_SQL = f"""WITH v AS (
  SELECT UniqueCarrier, FlightDate, FlightNum, Origin, landed_at, max(record_id) AS record_id,
         arg_max(ArrDelayMinutes, record_id) AS d, arg_max(Cancelled, record_id) AS c,
         arg_max(ArrDelayMinutes IS NULL, record_id) AS no_d, arg_max(Cancelled IS NULL, record_id) AS no_c
  FROM flight_records
  WHERE (Year IS NULL OR Year <> 'Year') AND {D.filled('UniqueCarrier')} AND {D.filled('FlightDate')}
    AND {D.filled('FlightNum')} AND {D.filled('Origin')}
  GROUP BY ALL)
SELECT UniqueCarrier, FlightDate, FlightNum, Origin, landed_at AS known_from,
       lead(landed_at) OVER (PARTITION BY UniqueCarrier, FlightDate, FlightNum, Origin ORDER BY landed_at) AS known_until,
       record_id, CASE WHEN NOT no_d THEN d END AS ArrDelayMinutes, CASE WHEN NOT no_c THEN c END AS Cancelled
FROM v"""
