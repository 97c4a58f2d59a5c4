"""Plain Python versions of the staging rules, for tests that replay whole jobs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

BOOKING = ["createdAt", "updatedAt", "exported_at", "file_name", "userSelectedCurrency", "partnerIdOffer", "totalPrice", "status", "raw_meta"]


def lowest_first(values) -> tuple:
    """Sort key in which NULL is the lowest value."""
    return tuple((v is not None, v) for v in values)


def rows(df: DataFrame) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def newest(records: list[dict], keys: list[str], order: list[str]) -> dict[tuple, dict]:
    """The greatest record of each key."""
    found: dict[tuple, dict] = {}
    for r in records:
        key = tuple(r[k] for k in keys)
        if key not in found or lowest_first(r[c] for c in order) > lowest_first(found[key][c] for c in order):
            found[key] = r
    return found


def clean_bookings(records: list[dict]) -> list[dict]:
    return list(newest(records, ["bookingid"], BOOKING).values())


def midnight_after(day: date) -> datetime:
    return datetime.combine(day + timedelta(days=1), datetime.min.time())


def month_of(value: date | datetime) -> date:
    return date(value.year, value.month, 1)
