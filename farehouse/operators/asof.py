"""As-of lookup: for each left row, the latest right row of the same key dated on or
before the left row's day.

Spark has no as-of join.  The right side (a rate series) is turned into validity
intervals ``[date, next date)``; closed intervals are expanded to one row per day,
which makes the lookup an equi-join on ``(key, day)``.  The open interval after each
key's last date is one row per key and is joined on the key with ``day >= date``.
Both tables are sized by the calendar span of the series, not by the left side, and Spark
picks the kind of join from their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def asof_lookup(left: DataFrame, left_key: str, left_day: Column, right: DataFrame, right_key: str,
                right_date: str, values: list[str], prefix: str = "") -> DataFrame:
    """Add ``<prefix><right_date>`` and ``<prefix><value>`` columns to ``left``.

    Right rows must be unique per ``(right_key, right_date)``.  The value of the latest
    date is used even when it is NULL; an older value is not substituted.  Unmatched
    left rows (NULL key or day, unknown key, day before the first date) get NULLs.
    """
    r = right.select(F.col(right_key).alias("_k"), F.col(right_date).alias("_d"), *values)
    w = Window.partitionBy("_k").orderBy("_d")
    intervals = r.filter(F.col("_k").isNotNull() & F.col("_d").isNotNull()).withColumn("_next", F.lead("_d").over(w))
    daily = intervals.filter(F.col("_next").isNotNull()).select(
        "_k", F.explode(F.sequence("_d", F.date_sub("_next", 1))).alias("_day"), "_d", *values
    )
    last = intervals.filter(F.col("_next").isNull()).select(
        "_k", F.col("_d").alias("_ld"), *[F.col(v).alias(f"_l_{v}") for v in values]
    )

    tagged = left.withColumn("_lday", left_day)
    j1 = tagged.join(daily, (tagged[left_key] == daily["_k"]) & (tagged["_lday"] == daily["_day"]), "left").drop("_k", "_day")
    j2 = j1.join(last, (j1[left_key] == last["_k"]) & (j1["_lday"] >= last["_ld"]), "left").drop("_k")
    hit_daily = F.col("_d").isNotNull()
    out = j2.withColumn(f"{prefix}{right_date}", F.coalesce("_d", "_ld"))
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.when(hit_daily, F.col(v)).otherwise(F.col(f"_l_{v}")))
    drop = ["_lday", "_d", "_ld"] + [f"_l_{v}" for v in values]
    if not prefix:
        return out.drop(*drop)
    return out.drop(*drop, *values)
