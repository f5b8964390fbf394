"""Aircraft, connections, reach, restatements and carrier histories on records made up for the tests."""

import datetime as dt
import glob

import pyarrow.parquet as pq

from tarmac.plans import history
from tests.flight_rows import records

DAY = dt.date(2008, 1, 5)
BASE = dict(Year="2008", Month="1", UniqueCarrier="AA", FlightDate="2008-01-05", Cancelled="0", Diverted="0")


def flights(spark, *rows):
    return records(spark, [BASE | dict(FlightNum=str(i), record_id=i) | r for i, r in enumerate(rows, 1)])


def test_rotations_cross_days_and_skip_cancelled_flights(spark):
    rows = flights(
        spark,
        dict(TailNum="N1", Origin="ORD", Dest="ATL", DepTime="2300", ArrDelayMinutes="7.50", DepDelayMinutes="1"),
        dict(TailNum="N1", Origin="atl", Dest="JFK", DepTime="600", FlightDate="2008-1-6", DepDelayMinutes="x"),
        dict(TailNum="N1", Origin="ATL", Dest="JFK", DepTime="0500", FlightDate="2008-01-06", Cancelled="1"),
        dict(TailNum="N1", Origin="DEN", Dest="JFK", DepTime="0600", FlightDate="2008-01-06"),
        dict(TailNum="N2", Origin="DEN", Dest="JFK", DepTime="0600"),
        dict(TailNum=None, Origin="DEN", Dest="JFK", DepTime="0600"))
    assert sorted(tuple(r) for r in history.rotations(rows).collect()) == [
        (1, "N1", None, None, None, 1.0), (2, "N1", 1, True, 7.5, None), (4, "N1", 2, False, None, None),
        (5, "N2", None, None, None, None)]


def test_planned_connections(spark):
    def to_hub(hub, **fields):
        return dict(Origin="ord", Dest=hub, CRSDepTime="700", CRSArrTime="900", DepTime="700", ArrTime="900") | fields

    def onward(hub, at, **fields):
        return dict(Origin=hub, Dest="JFK", CRSDepTime=at, CRSArrTime="1300", DepTime=at, ArrTime="1300") | fields

    rows = flights(
        spark, to_hub("ATL"), to_hub("ATL", ArrTime="1005"), to_hub("ATL", ArrTime=""), to_hub("ATL", CRSArrTime="0100"),
        to_hub("atl"), to_hub("DEN"), to_hub("JFK"),
        onward("ATL", "0900"), onward("ATL", "1000"), onward("ATL", "1000"), onward("ATL", "1100"),
        onward("DEN", "1000", Cancelled="1.00", DepTime=""), onward("ORD", "1000"))
    assert sorted(tuple(r) for r in history.planned_connections(rows, "ORD", "JFK").collect()) == [
        (1, 9, DAY, "ATL", True), (2, 9, DAY, "ATL", False), (3, 9, DAY, "ATL", None), (6, 12, DAY, "DEN", False)]


def test_earliest_arrivals_use_chains_of_any_length(spark, scratch):
    def leg(a, b, dep, arr, **fields):
        return dict(Origin=a, Dest=b, DepTime=dep, ArrTime=arr) | fields

    flights(spark, leg("ORD", "A", "600", "700"), leg("a", "B", "701", "800"), leg("B", "C", "801", "900"),
            leg("C", "D", "901", "1000"), leg("D", "E", "1001", "1100"), leg("ORD", "E", "600", "1200"),
            leg("A", "F", "700", "710"), leg("E", "ORD", "1101", "1200"), leg("ORD", "G", "2300", "0100"),
            leg("ORD", "H", "600", "700", Diverted="1"), leg("A", "B", "800", "900", FlightDate="2008-01-06")) \
        .write.parquet(scratch + "/flight_records.parquet")
    assert sorted(tuple(r) for r in history.earliest_arrivals_from_origin(spark, scratch).collect()) == [
        (DAY, "A", 700), (DAY, "B", 800), (DAY, "C", 900), (DAY, "D", 1000), (DAY, "E", 1100)]


def test_restated_delays(spark):
    later = dt.datetime(2008, 7, 1)
    rows = flights(
        spark, dict(Origin="ORD", ArrDelayMinutes="10"), dict(Origin="ORD", ArrDelayMinutes="21"),
        dict(Origin="ORD", FlightNum="2", ArrDelayMinutes="", Cancelled="1", landed_at=later),
        dict(Origin="ORD", Month="2", ArrDelayMinutes="", Cancelled="1"),
        dict(Origin="ORD", Month="2", FlightNum="4", ArrDelayMinutes="3", landed_at=later))
    rows = rows.unionByName(rows.where("record_id = 1"))
    assert sorted(tuple(r) for r in history.restated_delays(rows).collect()) == [("AA", 2008, 1, 16, 10), ("AA", 2008, 2, None, 3)]


def test_carrier_history_is_in_order_within_and_across_files(spark, scratch):
    rows = records(spark, [BASE | dict(record_id=i, Month=str(1 + i * 7 % 12), UniqueCarrier="KV " if i % 5 == 0 else "KV",
                                       Year="2007" if i % 2 else "2008") for i in range(1, 101)])
    rows.unionByName(rows.where("record_id < 9")).write.parquet(scratch + "/flight_records.parquet")
    result = history.carrier_history_files(spark, scratch, scratch + "/out", rows_per_file=30)
    for carrier in ("KV", "KV "):
        own = [r for r in result.collect() if r.carrier == carrier]
        assert [r.position for r in sorted(own, key=lambda r: (r.year, r.month, r.record_id))] == list(range(1, len(own) + 1))
    files = sorted(glob.glob(scratch + "/out/carrier_code=KV/*/*.parquet"))
    positions = [pq.ParquetFile(f).read(["position"])["position"].to_pylist() for f in files]
    assert [len(p) for p in positions] == [30, 30, 20]
    assert sum(positions, []) == list(range(1, 81))


def test_full_history_files_are_written_by_different_tasks(spark, scratch):
    records(spark, [BASE | dict(record_id=i, UniqueCarrier="KV") for i in range(240)]).write.parquet(scratch + "/flight_records.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        history.carrier_history_files(spark, scratch, scratch + "/out", rows_per_file=30)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    names = [f.rsplit("/", 1)[1] for f in glob.glob(scratch + "/out/carrier_code=KV/*/*.parquet")]
    assert len(names) == len({n.split("-")[1] for n in names}) == 8
