import itertools
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tarmac.operators import monthly as M
from tarmac.plans import flights
from tests.flight_rows import records

F2 = """1,2007-06-01,ORD,ATL,0700,0900,10.00,0.00,0.00
2,2007-06-01,ord,ATL,0800,1000,0.00,0.00,0.00
3,2007-06-01,ATL,JFK,1000,1200,5.00,0.00,0.00
4,2007-06-01,ATL,jfk,1300,1500,20.00,0.00,0.00
5,2007-06-01,ORD,JFK,0600,0900,99.00,0.00,0.00
6,2007-06-01,ATL,JFK,1400,1600,99.00,1.00,0.00
7,2007-06-01,ATL,JFK,1400,1600,99.00,0.00,1.00
8,2007-06-01,ATL,JFK,1400,1600,,0.00,0.00
9,2007-06-01,atl,JFK,1400,1600,99.00,0.00,0.00
10,2007-06-02,ATL,JFK,1400,1600,99.00,0.00,0.00
11,2008-05-31,ORD,DEN,2300,0030,7.00,0.00,0.00
12,2008-05-31,DEN,JFK,0600,1130,1.00,0.00,0.00
13,2008-06-01,ORD,DEN,0700,0900,99.00,0.00,0.00
14,2008-06-01,DEN,JFK,1000,1500,99.00,0.00,0.00
15,2007-05-31,ORD,DEN,0700,0900,99.00,0.00,0.00
16,2007-05-31,DEN,JFK,1000,1500,99.00,0.00,0.00
17,2007-06-01,ATL,DEN,1400,1600,99.00,0.00,0.00
18,not-a-date,ORD,ATL,0700,0900,99.00,0.00,0.00
19,2007-06-01,ATL,JFK,930,1130,2.00,0.00,0.00"""
F2_FIELDS = ["record_id", "FlightDate", "Origin", "Dest", "DepTime", "ArrTime", "ArrDelayMinutes", "Cancelled", "Diverted"]


def _f2(spark):
    rows = []
    for line in F2.splitlines():
        vals = line.split(",")
        r = dict(zip(F2_FIELDS, vals))
        r["record_id"] = int(r["record_id"])
        rows.append(r)
    return records(spark, rows)


leg_strategy = st.tuples(st.integers(1, 2), st.sampled_from(["d1", "d2"]), st.sampled_from(["A", "B", "a"]),
                         st.integers(0, 2400), st.sampled_from([0.0, 1.5, 7.0, 30.0]))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_totals_plan_has_no_cartesian_or_python(spark, small):
    plan = _plan(flights.two_leg_avg_delay(spark, small))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in plan
    routes = _plan(flights.two_leg_delay_all_routes(spark, small))
    assert "CartesianProduct" not in routes and "BroadcastNestedLoopJoin" not in routes


F3 = """1,2008,1,2,2008-01-01,AA,10.00,0,0
2,2008,1,3,2008-01-02,AA,11.00,0,0
3,2008,2,5,2008-02-01,AA,4.00,0.00,0
4,2008,10,3,2008-10-01,AA,0.00,0,1
5,2008,1,4,2008-01-03,AA,90.00,1.00,0
6,2007,1,1,2007-01-01,AA,90.00,0,0
7,2008,3,6,2008-03-01,AA,,0,0
8,2008,1,2,2008-01-01,UA,7.00,,0
9,2008,4,4,2008-05-01,UA,3.00,0,0
10,2008,6,0,2008-06-01,UA,50.00,1.00,0
11,2008,12,1,2008-12-01,DL,-1.00,0,0
12,2008,12,2,2008-12-02,DL,-2.00,0,0"""
F3_FIELDS = ["record_id", "Year", "Month", "DayOfWeek", "FlightDate", "UniqueCarrier", "ArrDelayMinutes",
             "Cancelled", "Diverted"]


def f3(spark):
    rows = []
    for line in F3.splitlines():
        r = dict(zip(F3_FIELDS, line.split(",")))
        r["record_id"] = int(r["record_id"])
        rows.append(r)
    return records(spark, rows)


def test_monthly_report_f3(spark):
    report = flights.report_lines(f3(spark)).collect()
    assert sorted(f"{r.carrier}\t{r.report}" for r in report) == [
        "AA\t, (1,11), (2,4), (10,0)", "DL\t, (12,-1)", "UA\t, (4,3)"]


def test_monthly_series_orders_months_numerically(spark):
    monthly = spark.createDataFrame([("X", 10, 1), ("X", 2, 5), ("X", 1, -1)], "carrier string, month int, avg_delay long")
    series = M.monthly_series(monthly).first().series
    assert [(e.month, e.avg_delay) for e in series] == [(1, -1), (2, 5), (10, 1)]


def test_ceiling_without_prior_rounding(spark):
    rows = spark.createDataFrame([("X", 1, 10.0), ("X", 1, 11.0), ("Y", 1, -1.0), ("Y", 1, -2.0)],
                                 "carrier string, month int, delay double")
    got = {r.carrier: r.avg_delay for r in M.ceil_mean_delay(rows, ["carrier", "month"]).collect()}
    assert got == {"X": 11, "Y": -1}


def test_multi_leg_itineraries_are_connected(spark, small):
    rows = flights.multi_leg_itineraries(spark, small).collect()
    assert rows
    for r in rows:
        stops = r.route.split("-")
        assert stops[0] == "ORD" and stops[-1] == "JFK" and len(stops) == r.legs + 1
        assert len(set(stops)) == len(stops) and len(r.record_ids) == r.legs


def test_quantiles_are_ordered_values_within_rank_error(spark, small):
    from tarmac.functions.typed import as_number, flag_raised
    out = flights.approx_delay_quantiles(spark, small).collect()
    f = flights.tables.flight_records(spark, small).where(~flag_raised("Cancelled")) \
        .select("UniqueCarrier", as_number("ArrDelayMinutes").alias("d")).where(F.col("d").isNotNull())
    values = {}
    for r in f.collect():
        values.setdefault(r.UniqueCarrier, []).append(r.d)
    import math
    for r in out:
        vs = sorted(values[r.carrier])
        assert r.rows == len(vs) and r.p50 <= r.p90 <= r.p99
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * len(vs))
            lo = vs.index(v) + 1
            hi = len(vs) - vs[::-1].index(v)
            assert lo - 0.01 * len(vs) <= target <= hi + 0.01 * len(vs)


def test_distinct_tails_estimate_within_five_percent(spark, data_root):
    import os
    from tarmac.functions.typed import as_int, filled
    root = os.path.join(data_root, "sf0.01")
    est = {r.carrier: (r.flights, r.tails_estimate) for r in flights.approx_distinct_tails_per_carrier(spark, root).collect()}
    f = flights.tables.flight_records(spark, root)
    exact = f.where(filled("UniqueCarrier") & filled("TailNum") & as_int("Year").isNotNull()) \
        .groupBy("UniqueCarrier").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("TailNum").alias("d")).collect()
    assert len(exact) == len(est)
    for r in exact:
        flights_, tails = est[r.UniqueCarrier]
        assert flights_ == r.n and abs(tails - r.d) <= 0.05 * r.d


def test_itineraries_shuffle_single_legs_only(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = flights.multi_leg_itineraries(spark, small)
        plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = [part.split("Input ")[1].split("\n")[0] for part in plan.split("\n\n") if ") Exchange\n" in part]
    assert any("a_record_id" in columns for columns in shuffled)
    assert not [columns for columns in shuffled if columns.count("record_id") > 1]


def test_monthly_scan_reads_only_needed_columns(spark, small):
    plan = _plan(flights.monthly_avg_delay(spark, small))
    assert "ReadSchema: struct<Year:string,Month:string,UniqueCarrier:string,ArrDelayMinutes:string,Cancelled:string>" in plan
    assert "partial_sum" in plan and "BatchEvalPython" not in plan


def test_connection_windows_reach_past_midnight(spark):
    from tarmac.plans.flights import connection_windows
    from tests.flight_rows import records
    leg = lambda day, origin, dest, dep, arr: {
        "FlightDate": day, "Origin": origin, "Dest": dest, "DepTime": dep, "ArrTime": arr,
        "ArrDelayMinutes": "0", "Cancelled": "0", "Diverted": "0"}
    rows = [leg("2008-01-31", "AAA", "HUB", "2200", "0030"),   # lands on 1 February
            leg("2008-1-31", "AAA", "hub", "2200", "2350"),
            leg("2008-01-31", "HUB", "BBB", "0045", "0200"),   # the morning before both arrivals
            leg("2008-02-01", "HUB", "BBB", "0010", "0200"),
            leg("2008-02-01", "HUB", "BBB", "0100", "0200"),
            leg("2008-02-01", "HUB", None, "0105", "0200")]
    got = connection_windows(records(spark, rows), (30, 60, 120)).where("hub = 'HUB'").orderBy("arrival_hour").collect()
    assert [tuple(r) for r in got] == [("HUB", 0, 1, 1.0, 1.0, 1.0), ("HUB", 23, 1, 1.0, 1.0, 2.0)]


def test_latest_version_of_a_corrected_and_redelivered_flight(spark):
    import datetime as dt
    from tarmac.plans.quality import current_versions
    from tests.flight_rows import records
    row = lambda i, day, delay, num="7": {
        "record_id": i, "landed_at": dt.datetime(2008, 1, day), "UniqueCarrier": "AA", "FlightDate": "2008-01-01",
        "FlightNum": num, "Origin": "ORD", "ArrDelayMinutes": delay}
    rows = [row(1, 2, "5"), row(2, 3, None), row(2, 3, None), row(3, 3, ""), row(3, 3, ""), row(4, 9, "1", "")]
    got = current_versions(records(spark, rows)).select("record_id", "ArrDelayMinutes", "versions").collect()
    assert [tuple(r) for r in got] == [(3, "", 3)]
