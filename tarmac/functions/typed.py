"""Strict readers for the untyped flight fields.

Raw fields are strings. A value reads as a number only when the whole string has that
form: nothing is trimmed, so ' 12' is not an integer. NULL and the empty string are the
same missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_FORM = r"^[+-]?[0-9]+\z"
NUMBER_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_FORM = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DATE_PATTERN = "yyyy-M-d"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filled(c: Column | str) -> Column:
    """True when the value is neither NULL nor empty (spaces count as filled)."""
    return F.coalesce(_c(c) != "", F.lit(False))


def as_int(c: Column | str) -> Column:
    """The value as an INT when it is a whole decimal integer, else NULL."""
    v = _c(c)
    return F.when(v.rlike(INTEGER_FORM), v.try_cast("int"))


def as_number(c: Column | str) -> Column:
    """The value as a DOUBLE when it is a decimal number, else NULL."""
    v = _c(c)
    return F.when(v.rlike(NUMBER_FORM), v.try_cast("double"))


def as_date(c: Column | str) -> Column:
    """The value as a DATE when it is a real calendar date written year-month-day with
    one- or two-digit month and day ('2008-3-7' reads, '2008-02-30' does not)."""
    v = _c(c)
    return F.when(v.rlike(DATE_FORM), F.try_to_date(v, DATE_PATTERN))


def clock_minute(c: Column | str) -> Column:
    """Minutes since midnight of a clock time hhmm from 0 to 2400 with minutes below 60, else NULL."""
    v = as_int(c)
    return F.when(v.between(0, 2400) & (v % 100 < 60), F.floor(v / 100).cast("int") * 60 + v % 100)


def flag_raised(c: Column | str) -> Column:
    """True when a textual flag contains '1' ('1', '1.00'); NULL and empty are not raised."""
    return F.coalesce(F.instr(_c(c), "1") > 0, F.lit(False))


def flag_value(c: Column | str) -> Column:
    """True / false for a filled flag, NULL when it is empty or NULL."""
    return F.when(filled(c), flag_raised(c))


def utc_date(ts: Column | str) -> Column:
    """Calendar date (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """Timestamp of 00:00 UTC on a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(_c(d)).cast("long") * 86400)
