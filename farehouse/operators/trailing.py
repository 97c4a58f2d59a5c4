"""Trailing-window alerts over daily series.

A day's history is the ``days`` days before it.  Instead of an unpartitioned window
(which would run in one task), each day's aggregate is copied forward to the days
that use it and summed per target day: the copies are ``days`` times the number of
days, independent of the number of rows behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_forward(daily: DataFrame, day_col: str, days: int, cols: list[str]) -> DataFrame:
    """For each target day, the rows of the ``days`` days before it (``k`` = 1..days)."""
    offsets = F.sequence(F.lit(1), F.lit(days))
    return daily.select(
        F.explode(offsets).alias("_k"), F.col(day_col).alias("_src"), *cols
    ).select(F.date_add("_src", F.col("_k")).alias(day_col), *cols)


def mean_spike(daily_sums: DataFrame, days: int, factor: float) -> DataFrame:
    """Days whose mean exceeds ``factor`` times the pooled mean of the previous ``days``
    days.  ``daily_sums`` holds ``day``, ``s`` (exact sum) and ``n`` (count)."""
    hist = spread_forward(daily_sums, "day", days, ["s", "n"]).groupBy("day").agg(
        F.sum("s").alias("hs"), F.sum("n").alias("hn")
    )
    today_avg = F.col("s").cast("double") / F.col("n").cast("double")
    hist_avg = F.col("hs").cast("double") / F.col("hn").cast("double")
    return (
        daily_sums.join(hist, "day")
        .filter((F.col("n") > 0) & (F.col("hn") > 0))
        .select("day", today_avg.alias("today_avg"), hist_avg.alias("hist_avg"))
        .filter(F.col("today_avg") > F.lit(factor) * F.col("hist_avg"))
    )


def count_drop(daily_counts: DataFrame, days: int, ratio: float) -> DataFrame:
    """Days whose count is below ``ratio`` times the mean count of the previous ``days``
    days that have rows.  ``daily_counts`` holds ``day`` and ``tickets``."""
    hist = spread_forward(daily_counts, "day", days, ["tickets"]).groupBy("day").agg(
        F.avg(F.col("tickets").cast("double")).alias("hist_avg")
    )
    return (
        daily_counts.join(hist, "day")
        .filter(F.col("tickets").cast("double") < F.lit(ratio) * F.col("hist_avg"))
        .select("day", F.col("tickets").cast("bigint").alias("tickets"), "hist_avg")
    )
