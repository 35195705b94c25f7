"""Date encodings used as the recency metric."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yyyymmdd(date_col: Column | str) -> Column:
    """year*10000 + month*100 + day as an int; NULL for a NULL date.

    Distances between these integers are what the recency fit sees, so a
    year end counts as a gap of about 8,870 and a month end of about 70.
    """
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def day_number(date_col: Column | str) -> Column:
    """Days since 1970-01-01 as an int; every day is one unit apart."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.unix_date(c).cast("int")


def encode_date(date_col: Column | str, encoding: str = "yyyymmdd") -> Column:
    """The recency value of a date under the chosen encoding."""
    if encoding == "yyyymmdd":
        return yyyymmdd(date_col)
    if encoding == "days":
        return day_number(date_col)
    raise ValueError(f"unknown date encoding '{encoding}'; use 'yyyymmdd' or 'days'")


def utc_date(ts_col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
