"""EUR conversion of booking prices with the as-of exchange rate.

A booking is converted with the latest rate of its currency dated on or before the
booking's creation day.  EUR passes through; any other currency without a usable rate
(unknown or differently written code, NULL, a day before the first rate, a NULL latest
rate) is converted at 1 and flagged ``rate_missing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.asof import asof_lookup
from farehouse.plans.staging import StagingViews

EUR = "EUR"


def with_rate(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """``bookings`` with ``rate_date`` and ``rate_to_eur``: the rate of their currency on the day of creation."""
    distinct_rates = rates.select("currency_code", "date", "rate_to_eur").distinct()
    out = asof_lookup(bookings, "booking_currency", F.to_date("booking_created_at"), distinct_rates, "currency_code", "date", ["rate_to_eur"], prefix="asof_")
    return out.select(*bookings.columns, F.col("asof_date").alias("rate_date"), F.col("asof_rate_to_eur").cast("decimal(18,6)").alias("rate_to_eur"))


def with_eur_price(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """``bookings`` with ``booking_price_eur`` (exact product, no rounding) and the ``rate_missing`` flag."""
    is_eur = F.coalesce(F.col("booking_currency") == F.lit(EUR), F.lit(False))
    rate = F.coalesce(F.col("rate_to_eur"), F.lit(1).cast("decimal(18,6)"))
    eur = F.when(is_eur, F.col("booking_price").cast("decimal(37,8)")).otherwise(
        (F.col("booking_price") * rate).cast("decimal(37,8)")
    )
    return with_rate(bookings, rates).select(
        *bookings.columns, eur.alias("booking_price_eur"), (~is_eur & F.col("rate_to_eur").isNull()).alias("rate_missing"))


def rate_asof(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Per booking with an id: the as-of rate date and rate of its currency."""
    known = bookings.filter(F.col("booking_id").isNotNull()).select("booking_id", "booking_currency", "booking_created_at")
    return with_rate(known, rates).drop("booking_created_at")


def convert_to_eur(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Per booking with an id: price in EUR (exact product, no rounding) and the
    ``rate_missing`` flag."""
    known = bookings.filter(F.col("booking_id").isNotNull()).select("booking_id", "booking_currency", "booking_price", "booking_created_at")
    return with_eur_price(known, rates).drop("booking_created_at")


# ---------------------------------------------------------------- jobs

def rate_asof_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """As-of rate of every booking's currency on its creation day."""
    s = StagingViews(spark, root)
    return rate_asof(s.bookings, s.rates)


def bookings_in_eur_job(spark: SparkSession, root: str) -> DataFrame:
    """Every booking price converted to EUR."""
    s = StagingViews(spark, root)
    return convert_to_eur(s.bookings, s.rates)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CLEAN_BOOKINGS_CTE = """
cb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bookingid ORDER BY createdAt DESC NULLS LAST,
           updatedAt DESC NULLS LAST, exported_at DESC NULLS LAST, file_name DESC NULLS LAST,
         userSelectedCurrency DESC NULLS LAST, partnerIdOffer DESC NULLS LAST, totalPrice DESC NULLS LAST,
         status DESC NULLS LAST, raw_meta DESC NULLS LAST) AS rn
    FROM export_bookings) WHERE rn = 1 AND bookingid IS NOT NULL)
"""

RATE_ASOF_LOOKUP_SQL = "WITH " + _CLEAN_BOOKINGS_CTE + """,
r AS (SELECT DISTINCT currency_code, date, rate_to_eur FROM fx_rates),
pick AS (
  SELECT cb.bookingid, max(r.date) AS rate_date
  FROM cb JOIN r ON r.currency_code = cb.userSelectedCurrency
              AND r.date <= CAST(timezone('UTC', cb.createdAt) AS DATE)
  GROUP BY cb.bookingid)
SELECT cb.bookingid AS booking_id, cb.userSelectedCurrency AS booking_currency, pick.rate_date,
       CAST(r.rate_to_eur AS DECIMAL(18,6)) AS rate_to_eur
FROM cb LEFT JOIN pick ON pick.bookingid = cb.bookingid
        LEFT JOIN r ON r.currency_code = cb.userSelectedCurrency AND r.date = pick.rate_date
"""

BOOKINGS_IN_EUR_SQL = "WITH " + _CLEAN_BOOKINGS_CTE + """,
r AS (SELECT DISTINCT currency_code, date, rate_to_eur FROM fx_rates),
pick AS (
  SELECT cb.bookingid, max(r.date) AS rate_date
  FROM cb JOIN r ON r.currency_code = cb.userSelectedCurrency
              AND r.date <= CAST(timezone('UTC', cb.createdAt) AS DATE)
  GROUP BY cb.bookingid),
x AS (
  SELECT cb.bookingid, cb.userSelectedCurrency AS cur, CAST(cb.totalPrice AS DECIMAL(18,2)) AS price,
         r.rate_to_eur AS rate
  FROM cb LEFT JOIN pick ON pick.bookingid = cb.bookingid
          LEFT JOIN r ON r.currency_code = cb.userSelectedCurrency AND r.date = pick.rate_date)
SELECT bookingid AS booking_id, cur AS booking_currency, price AS booking_price,
       CAST(CASE WHEN cur = 'EUR' THEN price ELSE price * coalesce(rate, 1) END AS DECIMAL(37,8)) AS booking_price_eur,
       (coalesce(cur = 'EUR', false) = false AND rate IS NULL) AS rate_missing
FROM x
"""
