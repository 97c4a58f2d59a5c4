"""Date and time expressions; days are cut in the session zone, which jobs set to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_ts(value) -> Column:
    """A timestamp literal such as ``"2026-01-01 00:00:00"`` (read in UTC)."""
    return F.lit(value).cast("timestamp")


def utc_day(c: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")
