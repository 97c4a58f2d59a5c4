"""Why a month's figures change after it was reported.

Late exports, cancellations and new prices change months that are long closed.  The report
sets each month as it was known at its close beside the same month as it is known now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions import month_start
from farehouse.plans.currency import with_eur_price
from farehouse.session import ensure_utc
from farehouse.sources.tables import Tables


def states_by_month(exports: DataFrame) -> DataFrame:
    """The newest state of each booking over time: one row per state, in force for the closes of the months from
    ``since`` up to, but not including, ``until`` (NULL: it is the present one).

    A month closes with the exports of the first day after it.  The exports are reduced to one
    row per booking and close first, so one scan and one exchange serve every month."""
    close = F.trunc(F.date_sub("export_date", 1), "month")  # first month whose close knows the row
    order = ["createdAt", "updatedAt", "exported_at", "file_name", "userSelectedCurrency", "partnerIdOffer", "totalPrice", "status"]
    newest = exports.filter(F.col("bookingid").isNotNull()).groupBy("bookingid", close.alias("since")).agg(F.max(F.struct(*order)).alias("row"))
    by_close = Window.partitionBy("bookingid").orderBy("since")
    return newest.select("bookingid", "since", F.lead("since").over(by_close).alias("until"), F.max("row").over(by_close).alias("row")).select(
        F.col("bookingid").alias("booking_id"), "since", "until", F.col("row.createdAt").alias("booking_created_at"), F.col("row.userSelectedCurrency").alias("booking_currency"),
        F.col("row.totalPrice").cast("decimal(18,2)").alias("booking_price"), F.col("row.status").alias("booking_status"))


def monthly_restatement(exports: DataFrame, rates: DataFrame) -> DataFrame:
    """Bookings, cancellations and EUR value per month of creation, as reported at its close and now."""
    month = month_start("booking_created_at")
    reported = (F.col("since") <= F.col("month")) & (F.col("until").isNull() | (F.col("month") < F.col("until")))
    states = states_by_month(exports).withColumn("month", month).withColumn("reported", reported).withColumn("final", F.col("until").isNull())
    valued = with_eur_price(states.filter(F.col("month").isNotNull() & (F.col("reported") | F.col("final"))), rates)
    totals = []
    for state in ("reported", "final"):
        counted = F.col(state)
        totals += [F.count_if(counted).alias(f"{state}_bookings"), F.count_if(counted & F.coalesce(F.col("booking_status") == "canceled", F.lit(False))).alias(f"{state}_canceled"),
                   F.sum(F.when(counted, F.col("booking_price_eur"))).cast("decimal(38,8)").alias(f"{state}_gbv_eur")]
    before, now = F.col("reported_gbv_eur").cast("double"), F.col("final_gbv_eur").cast("double")
    change = (F.col("final_gbv_eur") - F.col("reported_gbv_eur")).cast("double")
    return valued.groupBy("month").agg(*totals).select(
        "month", "reported_bookings", "final_bookings", "reported_canceled", "final_canceled", "reported_gbv_eur", "final_gbv_eur",
        F.when(now.isNotNull() & (before != 0), 100.0 * change / before).alias("gbv_change_pct"))


def monthly_kpi_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    """Each month as reported at its close and as known today."""
    ensure_utc(spark)
    tables = Tables(spark, root)
    return monthly_restatement(tables.export_bookings, tables.fx_rates)
