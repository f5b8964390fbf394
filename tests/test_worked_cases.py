"""Results worked out by hand for a few records and lines with NULLs, empty values and repeats."""

import datetime as dt

import pytest

from tarmac.plans import flights, quality, text
from tarmac.schema import FLIGHT_FIELDS
from tests.flight_rows import records

FIRST, SECOND = dt.datetime(2008, 1, 6, 12), dt.datetime(2008, 2, 1, 12)
DELIVERED = dict(Year="2008", Month="1", UniqueCarrier="AA", FlightDate="2008-01-05", FlightNum="1", Origin="ORD", Dest="ATL",
                 DepTime="0700", ArrTime="0900", DepDelayMinutes="5.00", ArrDelayMinutes="10.00", Cancelled="0.00",
                 Diverted="0", CarrierDelay="4.00", record_id=1, src_file="a.csv", landed_at=FIRST)
HEADER = {c: c for c in FLIGHT_FIELDS} | dict(record_id=2, src_file="a.csv", landed_at=FIRST)
CORRECTED = DELIVERED | dict(record_id=3, src_file="b.csv", landed_at=SECOND, ArrDelayMinutes="20.00", CarrierDelay="")
CANCELLED = dict(Year="2008", Month="2", UniqueCarrier="AA", FlightDate="2008-1-6", FlightNum="2", Origin="ord", Dest="JFK",
                 ArrDelayMinutes=None, Cancelled="1", Diverted=None, record_id=4, src_file="b.csv", landed_at=SECOND)
UNREADABLE = dict(Year="2008", Month="2", UniqueCarrier="BB", FlightDate="2008-02-30", FlightNum="3", Dest="JFK",
                  DepTime="0800", ArrTime="1000", ArrDelayMinutes="x", Diverted="0", record_id=5, src_file="b.csv",
                  landed_at=SECOND)
DAY5, DAY6 = dt.date(2008, 1, 5), dt.date(2008, 1, 6)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """The records above, the first of them delivered twice, and five lines of two files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = records(spark, [DELIVERED, HEADER, CORRECTED, CANCELLED, UNREADABLE])
    rows.unionByName(rows.where("record_id = 1")).write.parquet(folder + "/flight_records.parquet")
    lines = [(1, "f1", 0, "s", "Most men"), (2, "f1", 9, "s", ""), (3, "f1", 10, "s", "men é men"),
             (4, "f2", 0, None, "Most men"), (5, "f2", 9, None, " x")]
    spark.createDataFrame(lines, "line_id long, file_name string, byte_offset long, source string, line string") \
        .write.parquet(folder + "/text_lines.parquet")
    return folder


def rows_of(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def expected(*rows):
    return sorted(rows, key=repr)


def test_validation_names_the_first_failure(spark, root):
    assert rows_of(quality.validate_flight_records(spark, root), "record_id", "reason") == expected(
        (1, "ok"), (1, "ok"), (2, "header"), (3, "ok"), (4, "ok"), (5, "missing_key"))


def test_copies_and_versions(spark, root):
    assert rows_of(quality.dedupe_flight_records(spark, root), "record_id", "copies") == [(1, 2), (2, 1), (3, 1), (4, 1), (5, 1)]
    latest = quality.latest_flight_versions(spark, root)
    assert rows_of(latest, "FlightNum", "record_id", "ArrDelayMinutes", "Cancelled", "versions") == [
        ("1", 3, "20.00", "0.00", 2), ("2", 4, None, "1", 1)]


def test_field_profiles(spark, root):
    fields = quality.flight_field_completeness(spark, root).where("field in ('ArrDelayMinutes', 'Cancelled')")
    assert rows_of(fields, "field", "null_rows", "empty_rows", "filled_rows") == [("ArrDelayMinutes", 1, 0, 5), ("Cancelled", 0, 1, 5)]
    assert rows_of(quality.flag_spelling_profile(spark, root), "src_file", "field", "value", "rows") == expected(
        ("a.csv", "Cancelled", "0.00", 2), ("a.csv", "Cancelled", "Cancelled", 1), ("a.csv", "Diverted", "0", 2),
        ("a.csv", "Diverted", "Diverted", 1), ("b.csv", "Cancelled", "0.00", 1), ("b.csv", "Cancelled", "1", 1),
        ("b.csv", "Cancelled", "", 1), ("b.csv", "Diverted", "0", 2), ("b.csv", "Diverted", None, 1))
    typed = quality.typed_flight_fields(spark, root).where("record_id > 3")
    assert rows_of(typed) == [(4, 2008, 2, DAY6, "AA", "ord", "JFK", None, None, None, True, None),
                              (5, 2008, 2, None, "BB", None, "JFK", 800, 1000, None, None, False)]


def test_delivery_audits(spark, root):
    assert rows_of(quality.late_landed_flights(spark, root), "record_id", "flight_date", "lag_days") == [(3, DAY5, 27), (4, DAY6, 26)]
    assert rows_of(quality.month_field_mismatch(spark, root)) == [(4, 2, 1, "2008-1-6")]
    assert rows_of(quality.file_load_audit(spark, root).drop("landed_at")) == [
        ("a.csv", 3, 1, 2, 1, DAY5, DAY5), ("b.csv", 3, 0, 3, 0, DAY5, DAY6)]


def test_delay_summaries(spark, root):
    (summary,) = rows_of(flights.carrier_monthly_summary(spark, root))
    assert summary == ("AA", 2008, 1, 4, 1, 0, 3, pytest.approx(40 / 3), pytest.approx(2 / 3))
    (airport,) = rows_of(flights.delay_by_origin_airport(spark, root))
    assert airport == ("ORD", 3, 5.0, pytest.approx(40 / 3), pytest.approx(1 / 3))
    (causes,) = rows_of(flights.delay_cause_breakdown(spark, root))
    assert causes == ("AA", 2008, 1, 2, 8.0, None, None, None, None)
    (ranked,) = rows_of(flights.carrier_on_time_ranking(spark, root))
    assert ranked == (2008, 1, "AA", 3, pytest.approx(2 / 3), 1)


def test_corpus_statistics(spark, root):
    assert rows_of(text.corpus_token_stats(spark, root)) == [(5, 2, 1, 8, 4, 6, 2)]
    assert rows_of(text.file_text_stats(spark, root)) == [("f1", "s", 3, 1, 5, 21), ("f2", None, 2, 0, 3, 12)]
    assert rows_of(text.duplicate_line_counts(spark, root), "line", "occurrences", "files") == [("Most men", 2, 2)]
    assert rows_of(text.word_document_frequency(spark, root)) == expected(("Most", 2, 2), ("men", 2, 4), ("x", 1, 1), ("é", 1, 1))


def test_keywords_and_index(spark, root, scratch):
    assert rows_of(text.file_keywords(spark, root, k=2)) == [
        ("f1", 1, "é", 1, 1, 0.693147), ("f1", 2, "Most", 1, 2, 0.0), ("f2", 1, "x", 1, 1, 0.693147), ("f2", 2, "Most", 1, 2, 0.0)]
    index = scratch + "/index"
    assert ("men", "f1", [0, 10]) in rows_of(text.word_line_index(spark, root, index))
    found = text.lookup(spark, index, "men")
    assert rows_of(found) == [("f1", [0, 10]), ("f2", [0])]
    assert "EqualTo(word,men)" in found._jdf.queryExecution().toString()
