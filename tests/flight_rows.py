"""Builders for small flight-record frames with all 55 fields."""

from tarmac.schema import FLIGHT_FIELDS

SCHEMA = "record_id long, src_file string, src_line int, landed_at timestamp, " + \
    ", ".join(f"{c} string" for c in FLIGHT_FIELDS)


def records(spark, rows):
    """``rows``: dicts of field values; missing fields are empty strings."""
    import datetime as dt
    out = []
    for i, r in enumerate(rows):
        full = {c: "" for c in FLIGHT_FIELDS}
        full.update({k: v for k, v in r.items() if k in full})
        out.append((r.get("record_id", i + 1), r.get("src_file", "f.csv"), i + 1,
                    r.get("landed_at", dt.datetime(2008, 6, 1)), *[full[c] for c in FLIGHT_FIELDS]))
    return spark.createDataFrame(out, SCHEMA)
