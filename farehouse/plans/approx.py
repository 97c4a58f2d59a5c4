"""Approximate and model-based reports: distinct passengers, price quantiles, heavy-hitter
vendors and seasonal anomalies of ticket volume.

Sketches are Spark's own mergeable aggregates (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), computed map-side and merged
after the shuffle, so a hot group costs no more than any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions import month_start
from farehouse.plans.staging import StagingViews
from farehouse.sources.tables import Tables

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01
ANOMALY_Z = 3.5


def approx_distinct_passengers(passengers: DataFrame) -> DataFrame:
    """Estimated distinct passenger ids exported per month of export day."""
    return (
        passengers.filter(F.col("passengerid").isNotNull())
        .groupBy(month_start("export_date").alias("month"))
        .agg(F.approx_count_distinct("passengerid", rsd=DISTINCT_RSD).cast("bigint").alias("passengers_approx"))
    )


def approx_price_quantiles(bookings: DataFrame) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile per currency."""
    q = F.percentile_approx("booking_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        bookings.filter(F.col("booking_price").isNotNull() & F.col("booking_currency").isNotNull())
        .groupBy("booking_currency")
        .agg(F.count(F.lit(1)).alias("bookings"), q.alias("_q"))
        .select(
            "booking_currency", "bookings",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def top_vendors(tickets: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Vendors issuing at least ``share`` of all tickets with a vendor code.

    Vendor counts are a partial aggregate (one row per vendor and input partition
    before the shuffle), so the counts are exact at the cost of a sketch; only the
    total reaches the Spark driver as a scalar."""
    counts = tickets.filter(F.col("vendor_code").isNotNull()).groupBy("vendor_code").agg(
        F.count(F.lit(1)).alias("tickets_approx"))
    total = counts.agg(F.sum("tickets_approx")).first()[0] or 0
    threshold = math.ceil(share * total - 1e-9)
    return counts.filter(F.col("tickets_approx") >= F.lit(threshold))


def seasonal_anomalies(tickets: DataFrame, z_limit: float = ANOMALY_Z) -> DataFrame:
    """Daily ticket volume against a multiplicative seasonal baseline.

    The baseline is a classical decomposition of the daily series: a centred 7-day
    moving average (trend and yearly movement), times a day-of-week factor learned as
    the median ratio of each weekday's volume to its trend.  The log residual is scored
    with a robust z-score (median and MAD over all days); a day is an anomaly when
    ``|z| > z_limit``.  The series has one row per day, so its windows are small.
    """
    daily = (
        tickets.filter(F.col("issued_at").isNotNull())
        .groupBy(F.to_date("issued_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    days = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("day"))
    series = days.join(daily, "day", "left").withColumn("tickets", F.coalesce("tickets", F.lit(0)).cast("bigint"))
    w = Window.orderBy("day")
    trend = F.avg("tickets").over(w.rowsBetween(-3, 3))
    series = series.withColumn("trend", trend).withColumn("dow", F.dayofweek("day"))
    ratio = F.when(F.col("trend") > 0, F.col("tickets") / F.col("trend"))
    factors = series.withColumn("_r", ratio).groupBy("dow").agg(F.percentile_approx("_r", 0.5, 1000).alias("dow_factor"))
    scored = series.join(F.broadcast(factors), "dow").withColumn("expected", F.col("trend") * F.col("dow_factor"))
    scored = scored.withColumn(
        "log_residual",
        F.when((F.col("expected") > 0), F.log((F.col("tickets") + 1) / (F.col("expected") + 1))),
    )
    stats = scored.agg(F.percentile_approx("log_residual", 0.5, 10000).alias("med"))
    med = stats.first()["med"] or 0.0
    mad = scored.agg(F.percentile_approx(F.abs(F.col("log_residual") - F.lit(med)), 0.5, 10000).alias("mad")).first()["mad"]
    scale = (mad or 0.0) * 1.4826
    z = F.when(F.lit(scale) > 0, (F.col("log_residual") - F.lit(med)) / F.lit(scale))
    return scored.select(
        "day", "tickets", F.round("expected", 3).alias("expected"), F.col("dow_factor"),
        z.alias("z_score"), F.coalesce(F.abs(z) > F.lit(z_limit), F.lit(False)).alias("anomaly"),
    )


# ---------------------------------------------------------------- jobs

def approx_distinct_passengers_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct passengers per export month."""
    StagingViews(spark, root)
    return approx_distinct_passengers(Tables(spark, root).export_passengers)


def approx_price_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price quantiles per currency."""
    return approx_price_quantiles(StagingViews(spark, root).bookings)


def approx_top_vendors_job(spark: SparkSession, root: str) -> DataFrame:
    """Vendors with at least 1% of cleaned tickets."""
    return top_vendors(StagingViews(spark, root).tickets)


def seasonal_volume_anomaly_job(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal-baseline anomaly score of every day's ticket volume."""
    return seasonal_anomalies(StagingViews(spark, root).tickets)
