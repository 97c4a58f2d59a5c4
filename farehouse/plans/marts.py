"""Activity marts, EUR facts and KPIs.

Every mart aggregates per booking first (ticket and passenger counts of the booking's
dimension rows) and only then per day or month, so no join fans rows out.  Dimension
ids are unique and each belongs to one booking, so distinct counts of tickets and
passengers are sums of per-booking counts.

``mart_daily`` reproduces the warehouse's daily mart, which weights each booking's price
by the number of rows its ticket-passenger join produces (``w``).  ``mart_monthly`` is
the mart as documented: each booking counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions import month_start
from farehouse.plans.currency import convert_to_eur
from farehouse.plans.star import Star, dim_date, dim_partners
from farehouse.plans.staging import CLEAN_VIEWS_CTE as _CTE
from farehouse.plans.staging import StagingViews
from farehouse.sources.tables import Tables

MART_AFTER = "2025-09-01"
MART_UNTIL = "2028-12-31"


def booking_child_counts(fact: DataFrame, dim_tickets: DataFrame, dim_passengers: DataFrame) -> DataFrame:
    """Fact rows with ``tickets`` (dimension tickets of the booking), ``passengers``
    (dimension passengers reachable through a ticket) and the fan-out weight ``w``."""
    t = dim_tickets.filter(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(F.count(F.lit(1)).alias("_t"))
    p = dim_passengers.filter(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(F.count(F.lit(1)).alias("_p"))
    tickets = F.coalesce("_t", F.lit(0)).cast("bigint")
    passengers = F.coalesce("_p", F.lit(0)).cast("bigint")
    return (
        fact.join(t, "booking_id", "left").join(p, "booking_id", "left")
        .withColumn("tickets", tickets)
        .withColumn("passengers", F.when(tickets > 0, passengers).otherwise(F.lit(0).cast("bigint")))
        .withColumn("w", F.when(tickets == 0, F.lit(1).cast("bigint")).otherwise(tickets * F.greatest(passengers, F.lit(1))))
        .drop("_t", "_p")
    )


def mart_daily(spark: SparkSession, fact: DataFrame, dim_tickets: DataFrame, dim_passengers: DataFrame,
               after: str = MART_AFTER) -> DataFrame:
    """Per calendar day after ``after``: bookings, tickets, passengers and fanned-out value."""
    return daily_activity(spark, booking_child_counts(fact, dim_tickets, dim_passengers), after)


def daily_activity(spark: SparkSession, per_booking: DataFrame, after: str = MART_AFTER) -> DataFrame:
    """The daily mart of fact rows with their ``booking_child_counts``."""
    day = F.to_date("booking_created_at")
    after_day = F.lit(after).cast("date")
    daily = (
        per_booking.filter(day > after_day)
        .groupBy(day.alias("date"))
        .agg(
            F.count("booking_id").alias("b"),
            F.sum("tickets").alias("t"),
            F.sum("passengers").alias("p"),
            F.sum(F.col("booking_price") * F.col("w")).alias("v"),
            F.sum("w").alias("sw"),
        )
    )
    cal = dim_date(spark).select(F.col("date_day").alias("date")).filter(F.col("date") > after_day)
    return cal.join(daily, "date", "left").select(
        "date",
        F.coalesce("b", F.lit(0)).cast("bigint").alias("total_bookings"),
        F.coalesce("t", F.lit(0)).cast("bigint").alias("total_tickets_sold"),
        F.coalesce("p", F.lit(0)).cast("bigint").alias("total_passengers"),
        F.col("v").cast("decimal(38,2)").alias("total_booking_value"),
        (F.col("v").cast("double") / F.col("sw").cast("double")).alias("avg_booking_value"),
    )


def _monthly(per_booking: DataFrame, value_col: str, out_value: str, value_type: str, extra=()) -> DataFrame:
    return per_booking.groupBy(month_start("booking_created_at").alias("month")).agg(
        F.count("booking_id").alias("total_bookings"),
        F.sum("tickets").alias("total_tickets_sold"),
        F.sum("passengers").alias("total_passengers"),
        F.sum(value_col).cast(value_type).alias(out_value),
        *extra,
    )


def mart_monthly(spark: SparkSession, fact: DataFrame, dim_tickets: DataFrame, dim_passengers: DataFrame,
                 after: str = MART_AFTER, until: str = MART_UNTIL) -> DataFrame:
    """Per month of the window: bookings, tickets, passengers and value, each booking once."""
    return monthly_activity(spark, booking_child_counts(fact, dim_tickets, dim_passengers), after, until)


def monthly_activity(spark: SparkSession, per_booking: DataFrame, after: str = MART_AFTER, until: str = MART_UNTIL) -> DataFrame:
    """The monthly mart of fact rows with their ``booking_child_counts``."""
    day = F.to_date("booking_created_at")
    in_window = (day > F.lit(after).cast("date")) & (day <= F.lit(until).cast("date"))
    monthly = _monthly(per_booking.filter(in_window), "booking_price", "v", "decimal(38,2)")
    months = (
        dim_date(spark, after, until)
        .filter(F.col("date_day") > F.lit(after).cast("date"))
        .select(F.trunc("date_day", "month").alias("month"))
        .distinct()
    )
    return months.join(monthly, "month", "left").select(
        "month",
        F.coalesce("total_bookings", F.lit(0)).cast("bigint").alias("total_bookings"),
        F.coalesce("total_tickets_sold", F.lit(0)).cast("bigint").alias("total_tickets_sold"),
        F.coalesce("total_passengers", F.lit(0)).cast("bigint").alias("total_passengers"),
        F.col("v").alias("total_booking_value"),
        (F.col("v").cast("double") / F.col("total_bookings").cast("double")).alias("avg_booking_value"),
    )


def fact_booking_eur(fact: DataFrame, eur: DataFrame) -> DataFrame:
    """Fact rows with an id, with the EUR price and the missing-rate flag."""
    return eur_fact(with_eur_price(fact, eur))


def with_eur_price(fact: DataFrame, eur: DataFrame) -> DataFrame:
    """All fact rows; those without an id have no EUR price."""
    return fact.join(eur.select("booking_id", "booking_price_eur", "rate_missing"), "booking_id", "left")


def eur_fact(priced: DataFrame) -> DataFrame:
    """The EUR fact of fact rows that have their EUR price."""
    return priced.filter(F.col("booking_id").isNotNull()).select(
        "booking_id", "booking_created_at", "booking_price", "ticket_count",
        "segment_count_per_booking", "passenger_count", "booking_price_eur", "rate_missing",
    )


def mart_monthly_eur(fact_eur: DataFrame, dim_tickets: DataFrame, dim_passengers: DataFrame) -> DataFrame:
    """Per month with bookings: the monthly mart with EUR value."""
    return monthly_activity_eur(booking_child_counts(fact_eur, dim_tickets, dim_passengers))


def monthly_activity_eur(per_booking: DataFrame) -> DataFrame:
    """The monthly mart with EUR value of fact rows with an id, their EUR price and their ``booking_child_counts``."""
    m = _monthly(
        per_booking, "booking_price_eur", "total_value_eur", "decimal(38,8)",
        extra=(F.count(F.when(F.col("rate_missing"), 1)).alias("bookings_rate_missing"),),
    )
    return m.select(
        "month", "total_bookings", "total_tickets_sold", "total_passengers", "total_value_eur",
        (F.col("total_value_eur").cast("double") / F.col("total_bookings").cast("double")).alias("avg_value_eur"),
        "bookings_rate_missing",
    )


# ---------------------------------------------------------------- KPIs

def kpi_total_bookings(bookings: DataFrame) -> DataFrame:
    """Distinct bookings per month of creation."""
    return (
        bookings.filter(F.col("booking_id").isNotNull() & F.col("booking_created_at").isNotNull())
        .groupBy(month_start("booking_created_at").alias("month"))
        .agg(F.count_distinct("booking_id").alias("total_bookings"))
    )


def kpi_gross_booking_value(bookings: DataFrame, eur: DataFrame) -> DataFrame:
    """EUR booking value per month of creation, all statuses."""
    b = bookings.filter(F.col("booking_created_at").isNotNull()).select("booking_id", "booking_created_at")
    rows = eur.join(b, "booking_id")
    return rows.groupBy(month_start("booking_created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("booking_price_eur").cast("decimal(38,8)").alias("gbv_eur"),
        F.count(F.when(F.col("rate_missing"), 1)).alias("bookings_rate_missing"),
    )


def kpi_ticket_revenue(tickets: DataFrame) -> DataFrame:
    """Per booking: tickets, sum of ticket prices (own currencies) and currencies used."""
    return (
        tickets.filter(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.sum("booking_price").cast("decimal(38,2)").alias("ticket_revenue"),
            F.count_distinct("booking_currency").alias("currencies"),
        )
    )


def kpi_avg_passengers(fact: DataFrame) -> DataFrame:
    """Mean passengers per fact booking, per month of creation."""
    return fact.groupBy(month_start("booking_created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg(F.col("passenger_count").cast("double")).alias("avg_passengers"),
    )


def status_share(bookings: DataFrame, status: str, count_name: str, rate_name: str) -> DataFrame:
    """Per month of creation: bookings with a status, those exactly ``status``, and the share."""
    hits = F.count(F.when(F.col("booking_status") == F.lit(status), 1))
    with_status = F.count("booking_status")
    return (
        bookings.filter(F.col("booking_created_at").isNotNull())
        .groupBy(month_start("booking_created_at").alias("month"))
        .agg(with_status.alias("with_status"), hits.alias(count_name))
        .withColumn(
            rate_name,
            F.when(F.col("with_status") > 0, F.col(count_name).cast("double") / F.col("with_status").cast("double")),
        )
    )


def partner_monthly_kpis(bookings: DataFrame, eur: DataFrame, partners: DataFrame) -> DataFrame:
    """Per partner and month: bookings, EUR value, cancellation rate and partner name."""
    b = bookings.filter(F.col("booking_created_at").isNotNull())
    e = eur.select("booking_id", "booking_price_eur")
    rows = b.join(e, "booking_id", "left")
    canceled = F.count(F.when(F.col("booking_status") == F.lit("canceled"), 1))
    agg = rows.groupBy("partner_id_offer", month_start("booking_created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("booking_price_eur").cast("decimal(38,8)").alias("gbv_eur"),
        canceled.alias("_c"),
        F.count("booking_status").alias("_s"),
    )
    names = dim_partners(partners).select(F.col("partner_id").alias("partner_id_offer"), "partner_name")
    return agg.join(names, "partner_id_offer", "left").select(
        "partner_id_offer", "month", "partner_name", "bookings", "gbv_eur",
        F.when(F.col("_s") > 0, F.col("_c").cast("double") / F.col("_s").cast("double")).alias("cancellation_rate"),
    )


def route_popularity(segments: DataFrame) -> DataFrame:
    """Legs and distinct bookings per directed origin-destination pair."""
    return (
        segments.filter(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .groupBy("origin", "destination")
        .agg(F.count(F.lit(1)).alias("legs"), F.count_distinct("booking_id").alias("bookings"))
    )


def travel_mode_mix_monthly(segments: DataFrame) -> DataFrame:
    """Legs and mean duration per travel mode and month of departure."""
    secs = F.unix_seconds("arrival_date_time") - F.unix_seconds("departure_date_time")
    minutes = F.when(secs >= 0, F.floor(secs / 60)).otherwise(F.ceil(secs / 60))
    return (
        segments.filter(F.col("departure_date_time").isNotNull())
        .groupBy(month_start("departure_date_time").alias("month"), "travel_mode")
        .agg(F.count(F.lit(1)).alias("legs"), F.avg(minutes.cast("double")).alias("avg_duration_minutes"))
    )


def booking_lead_time_monthly(bookings: DataFrame, segments: DataFrame) -> DataFrame:
    """Per month of creation: bookings with a departing leg, and the mean, median and
    largest hours from booking creation to the first departure, with the number of
    bookings whose first departure precedes their creation."""
    first_leg = (
        segments.filter(F.col("booking_id").isNotNull() & F.col("departure_date_time").isNotNull())
        .groupBy("booking_id").agg(F.min("departure_date_time").alias("_dep"))
    )
    b = bookings.filter(F.col("booking_id").isNotNull() & F.col("booking_created_at").isNotNull())
    lead = (F.unix_seconds("_dep") - F.unix_seconds("booking_created_at")) / F.lit(3600.0)
    rows = b.join(first_leg, "booking_id").select(month_start("booking_created_at").alias("month"), lead.alias("h"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("h").alias("avg_lead_hours"),
        F.percentile("h", 0.5).alias("median_lead_hours"),
        F.max("h").alias("max_lead_hours"),
        F.count(F.when(F.col("h") < 0, 1)).alias("negative_leads"),
    )


# ---------------------------------------------------------------- jobs

def mart_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity mart as the warehouse builds it."""
    star = Star(spark, root)
    return mart_daily(spark, star.fact, star.dim_tickets, star.dim_passengers)


def mart_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly activity mart, each booking counted once."""
    star = Star(spark, root)
    return mart_monthly(spark, star.fact, star.dim_tickets, star.dim_passengers)


def fact_booking_eur_job(spark: SparkSession, root: str) -> DataFrame:
    """Booking fact with EUR prices."""
    star = Star(spark, root)
    s = star.staging
    return fact_booking_eur(star.fact, convert_to_eur(s.bookings, s.rates))


def mart_monthly_eur_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mart with EUR values over every month with bookings."""
    star = Star(spark, root)
    s = star.staging
    fe = fact_booking_eur(star.fact, convert_to_eur(s.bookings, s.rates))
    return mart_monthly_eur(fe, star.dim_tickets, star.dim_passengers)


def kpi_total_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bookings per month."""
    return kpi_total_bookings(StagingViews(spark, root).bookings)


def kpi_gross_booking_value_job(spark: SparkSession, root: str) -> DataFrame:
    """EUR gross booking value per month."""
    s = StagingViews(spark, root)
    return kpi_gross_booking_value(s.bookings, convert_to_eur(s.bookings, s.rates))


def kpi_ticket_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Ticket revenue per booking."""
    return kpi_ticket_revenue(StagingViews(spark, root).tickets)


def kpi_avg_passengers_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean passengers per booking per month."""
    return kpi_avg_passengers(Star(spark, root).fact)


def kpi_cancellation_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation share per month."""
    return status_share(StagingViews(spark, root).bookings, "canceled", "canceled", "cancellation_rate")


def kpi_conversion_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Confirmation share per month."""
    return status_share(StagingViews(spark, root).bookings, "confirmed", "confirmed", "conversion_rate")


def partner_monthly_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    """Partner KPIs per month."""
    s = StagingViews(spark, root)
    return partner_monthly_kpis(s.bookings, convert_to_eur(s.bookings, s.rates), Tables(spark, root).partners)


def route_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    """Legs and bookings per route."""
    return route_popularity(StagingViews(spark, root).segments)


def travel_mode_mix_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Legs and mean duration per travel mode and month."""
    return travel_mode_mix_monthly(StagingViews(spark, root).segments)


def booking_lead_time_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Lead time from booking to first departure per month."""
    s = StagingViews(spark, root)
    return booking_lead_time_monthly(s.bookings, s.segments)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The warehouse's own four-join form: fact, tickets, bridge, passengers.
_JOINED = """,
br AS (SELECT dt.ticket_id, dp.passenger_id FROM dt JOIN dp ON dt.booking_id = dp.booking_id),
j AS (SELECT f.booking_id, f.booking_created_at, f.booking_price, dt.ticket_id, br.passenger_id
      FROM fact f LEFT JOIN dt ON dt.booking_id = f.booking_id LEFT JOIN br ON br.ticket_id = dt.ticket_id)
"""

MART_DAILY_SQL = "WITH " + _CTE + _JOINED + """,
cal AS (SELECT CAST(x AS DATE) AS date FROM range(TIMESTAMP '2025-09-02', TIMESTAMP '2029-01-01', INTERVAL 1 DAY) r(x)),
agg AS (SELECT CAST(timezone('UTC', booking_created_at) AS DATE) AS d, count(DISTINCT booking_id) AS b,
               count(DISTINCT ticket_id) AS t, count(DISTINCT passenger_id) AS p, sum(booking_price) AS v,
               count(*) AS n
        FROM j GROUP BY 1)
SELECT cal.date, CAST(coalesce(b, 0) AS BIGINT) AS total_bookings, CAST(coalesce(t, 0) AS BIGINT) AS total_tickets_sold,
       CAST(coalesce(p, 0) AS BIGINT) AS total_passengers, CAST(v AS DECIMAL(38,2)) AS total_booking_value,
       CAST(v AS DOUBLE) / n AS avg_booking_value
FROM cal LEFT JOIN agg ON agg.d = cal.date
"""

MART_MONTHLY_SQL = "WITH " + _CTE + _JOINED + """,
months AS (SELECT CAST(x AS DATE) AS month FROM range(TIMESTAMP '2025-09-01', TIMESTAMP '2029-01-01', INTERVAL 1 MONTH) r(x)),
win AS (SELECT * FROM j WHERE CAST(timezone('UTC', booking_created_at) AS DATE) > DATE '2025-09-01'
                         AND CAST(timezone('UTC', booking_created_at) AS DATE) <= DATE '2028-12-31'),
cnt AS (SELECT CAST(date_trunc('month', CAST(timezone('UTC', booking_created_at) AS DATE)) AS DATE) AS m,
               count(DISTINCT booking_id) AS b, count(DISTINCT ticket_id) AS t, count(DISTINCT passenger_id) AS p
        FROM win GROUP BY 1),
val AS (SELECT CAST(date_trunc('month', CAST(timezone('UTC', booking_created_at) AS DATE)) AS DATE) AS m,
               sum(booking_price) AS v
        FROM fact WHERE CAST(timezone('UTC', booking_created_at) AS DATE) > DATE '2025-09-01'
                    AND CAST(timezone('UTC', booking_created_at) AS DATE) <= DATE '2028-12-31' GROUP BY 1)
SELECT months.month, CAST(coalesce(b, 0) AS BIGINT) AS total_bookings, CAST(coalesce(t, 0) AS BIGINT) AS total_tickets_sold,
       CAST(coalesce(p, 0) AS BIGINT) AS total_passengers, CAST(v AS DECIMAL(38,2)) AS total_booking_value,
       CAST(v AS DOUBLE) / b AS avg_booking_value
FROM months LEFT JOIN cnt ON cnt.m = months.month LEFT JOIN val ON val.m = months.month
"""

_MONTH = "CAST(date_trunc('month', CAST(timezone('UTC', booking_created_at) AS DATE)) AS DATE)"

KPI_TOTAL_BOOKINGS_SQL = "WITH " + _CTE + f"""
SELECT {_MONTH} AS month, count(DISTINCT booking_id) AS total_bookings
FROM cb WHERE booking_id IS NOT NULL AND booking_created_at IS NOT NULL GROUP BY 1
"""

KPI_TICKET_REVENUE_SQL = "WITH " + _CTE + """
SELECT booking_id, count(*) AS tickets, CAST(sum(booking_price) AS DECIMAL(38,2)) AS ticket_revenue,
       count(DISTINCT booking_currency) AS currencies
FROM ct WHERE booking_id IS NOT NULL GROUP BY booking_id
"""

KPI_AVG_PASSENGERS_SQL = "WITH " + _CTE + f"""
SELECT {_MONTH} AS month, count(*) AS bookings, avg(CAST(passenger_count AS DOUBLE)) AS avg_passengers
FROM fact GROUP BY 1
"""

KPI_CANCELLATION_RATE_SQL = "WITH " + _CTE + f"""
SELECT {_MONTH} AS month, count(booking_status) AS with_status,
       count(*) FILTER (WHERE booking_status = 'canceled') AS canceled,
       CASE WHEN count(booking_status) > 0
            THEN CAST(count(*) FILTER (WHERE booking_status = 'canceled') AS DOUBLE) / count(booking_status) END
         AS cancellation_rate
FROM cb WHERE booking_created_at IS NOT NULL GROUP BY 1
"""

KPI_CONVERSION_RATE_SQL = "WITH " + _CTE + f"""
SELECT {_MONTH} AS month, count(booking_status) AS with_status,
       count(*) FILTER (WHERE booking_status = 'confirmed') AS confirmed,
       CASE WHEN count(booking_status) > 0
            THEN CAST(count(*) FILTER (WHERE booking_status = 'confirmed') AS DOUBLE) / count(booking_status) END
         AS conversion_rate
FROM cb WHERE booking_created_at IS NOT NULL GROUP BY 1
"""

ROUTE_POPULARITY_SQL = "WITH " + _CTE + """
SELECT origin, destination, count(*) AS legs, count(DISTINCT booking_id) AS bookings
FROM cs WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2
"""

TRAVEL_MODE_MIX_MONTHLY_SQL = "WITH " + _CTE + """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', departure_date_time) AS DATE)) AS DATE) AS month, travel_mode,
       count(*) AS legs,
       avg(CAST(trunc(date_diff('second', departure_date_time, arrival_date_time) / 60.0) AS DOUBLE))
         AS avg_duration_minutes
FROM cs WHERE departure_date_time IS NOT NULL GROUP BY 1, 2
"""

BOOKING_LEAD_TIME_MONTHLY_SQL = "WITH " + _CTE + f""",
fl AS (SELECT booking_id, min(departure_date_time) AS dep FROM cs
       WHERE booking_id IS NOT NULL AND departure_date_time IS NOT NULL GROUP BY 1),
r AS (SELECT {_MONTH} AS month, date_diff('second', booking_created_at, dep) / 3600.0 AS h
      FROM cb JOIN fl USING (booking_id) WHERE booking_created_at IS NOT NULL)
SELECT month, count(*) AS bookings, avg(h) AS avg_lead_hours, quantile_cont(h, 0.5) AS median_lead_hours,
       max(h) AS max_lead_hours, count(*) FILTER (WHERE h < 0) AS negative_leads
FROM r GROUP BY 1
"""
