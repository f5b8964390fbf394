import datetime as dt
import re

from pyspark.sql import Window
from pyspark.sql import functions as F
from tarmac.operators.sequence import number_within
from tarmac.plans import flights, quality
from tarmac.schema import FLIGHT_FIELDS
from tarmac.sources import tables
from tarmac.sources.scan import scan_table


def _csv_line(values: dict) -> str:
    out = []
    for c in FLIGHT_FIELDS:
        v = values.get(c, "")
        out.append('"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v)
    return ",".join(out)


def _lines(spark, lines, src="a.csv", landed=dt.datetime(2008, 1, 1)):
    rows = [(src, i * 1000, line, landed) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "src_file string, line_offset long, line string, landed_at timestamp")


def test_number_within_spreads_a_hot_group(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(50)] + [("", 7)]
    df = spark.createDataFrame(rows, "g string, k long")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = sorted(tuple(r) for r in number_within(df, ["g"], "k").select("g", "k", "_n").collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    expected = df.withColumn("_n", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert got == sorted(tuple(r) for r in expected.collect())


def test_scan_pushes_equalities_to_parquet(spark, small):
    scanned = scan_table(spark, small + "/flight_store.parquet", {"Year": "2008", "Cancelled": "0"},
                         ["row_key", "ArrDelayMinutes"])
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(Year,2008)" in plan and "EqualTo(Cancelled,0)" in plan
    assert "ReadSchema: struct<row_key:string,Year:string,ArrDelayMinutes:string,Cancelled:string>" in plan


def test_wide_records_are_shuffled_once(spark, small, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_PART", 100)
    records = tables.flight_records(spark, small)
    once = quality.dedupe_records(records)
    text = once._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(record_id#\d+L?, \d+\)", text)) == text.count("Exchange ") == 1
    assert once.agg(F.sum("copies")).first()[0] == records.count()


def shuffled_columns(df):
    """How many columns each shuffle of ``df`` moves."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [int(n) for n in re.findall(r"\(\d+\) Exchange\nInput \[(\d+)\]", plan)]
