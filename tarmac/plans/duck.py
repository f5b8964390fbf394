"""DuckDB expressions with the same meaning as ``tarmac.functions.typed``, used to state
the jobs' results as SQL over the same tables (the test suite compares the two)."""


def filled(c: str) -> str:
    return f"(coalesce({c}, '') <> '')"


def as_int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


def as_number(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({c} AS DOUBLE) END)")


def as_date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN TRY_CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)")


def raised(c: str) -> str:
    return f"coalesce(strpos({c}, '1') > 0, false)"


def utc_date(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch({ts}) / 86400) AS INTEGER))"


LEG_FIELDS = ["FlightDate", "Origin", "Dest", "DepTime", "ArrTime", "ArrDelayMinutes", "Cancelled", "Diverted"]


def usable_legs_cte(start: str = "2007-06-01", end: str = "2008-05-31") -> str:
    cond = " AND ".join(filled(c) for c in LEG_FIELDS)
    return f"""legs AS (
  SELECT * FROM (
    SELECT record_id, FlightDate AS flight_date, {as_date('FlightDate')} AS day, Origin AS origin, Dest AS dest,
           {as_int('DepTime')} AS dep_time, {as_int('ArrTime')} AS arr_time, {as_number('ArrDelayMinutes')} AS delay
    FROM flight_records
    WHERE {cond} AND NOT {raised('Cancelled')} AND NOT {raised('Diverted')}) x
  WHERE day BETWEEN DATE '{start}' AND DATE '{end}'
    AND dep_time IS NOT NULL AND arr_time IS NOT NULL AND delay IS NOT NULL
)"""


def pairs_cte(origin: str = "ORD", dest: str = "JFK") -> str:
    o, d = origin.lower(), dest.lower()
    return f"""tagged AS (
  SELECT *, CASE WHEN lower(origin) = '{o}' THEN 1 ELSE 2 END AS leg,
         CASE WHEN lower(origin) = '{o}' THEN dest ELSE origin END AS hub
  FROM legs WHERE (lower(origin) = '{o}') <> (lower(dest) = '{d}')
), pairs AS (
  SELECT a.flight_date, a.hub, a.day, a.record_id AS first_record_id, b.record_id AS second_record_id,
         a.arr_time AS first_arr_time, b.dep_time AS second_dep_time, a.delay + b.delay AS delay
  FROM tagged a JOIN tagged b
    ON a.leg = 1 AND b.leg = 2 AND a.flight_date = b.flight_date AND a.hub = b.hub AND a.arr_time < b.dep_time
)"""


def monthly_rows_cte(year: str | None = "2008") -> str:
    cond = " AND ".join(filled(c) for c in ["Year", "Month", "UniqueCarrier", "ArrDelayMinutes", "Cancelled"])
    year_test = f"AND Year = '{year}'" if year is not None else ""
    return f"""mrows AS (
  SELECT * FROM (
    SELECT UniqueCarrier AS carrier, {as_int('Year')} AS year, {as_int('Month')} AS month,
           {as_number('ArrDelayMinutes')} AS delay
    FROM flight_records WHERE {cond} {year_test} AND NOT {raised('Cancelled')}) x
  WHERE month IS NOT NULL AND delay IS NOT NULL AND year IS NOT NULL
)"""
