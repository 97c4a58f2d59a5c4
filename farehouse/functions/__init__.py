"""Column expressions shared by the models (pure functions from Columns to Columns)."""

from farehouse.functions.dates import month_start, to_ts, utc_day
from farehouse.functions.keys import json_pair_key, version_key
from farehouse.functions.text import starts_with_ci, title_case

__all__ = [
    "month_start", "to_ts", "utc_day", "json_pair_key", "version_key",
    "starts_with_ci", "title_case",
]
