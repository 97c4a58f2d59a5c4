"""Type 2 histories of bookings, passengers, rates and ticket fares, and what they tell.

* booking history: one run per export day at 05:00 UTC, clock ``booking_updated_at``;
  bookings absent from a day's export are closed (hard-delete tracking) or, for a
  delta feed, left open;
* passenger history: the clock is the run time, so every delivery opens a version;
* rate history: one batch holding every rate date, never closing a currency;
* fare history: a new version only when the fare class really changes.

Replays over all export days run as one distributed pass (``operators.scd2.replay``);
``apply_day`` applies a single day to a stored history, which is what the nightly job
does.  Change reports (status transitions, price changes, rate moves), point-in-time
reads and first-versus-current comparisons read the versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.functions import starts_with_ci, title_case, version_key
from farehouse.operators.dedup import latest_per_key
from farehouse.operators.incremental import VersionedTable
from farehouse.operators.scd2 import apply_run, as_of, changes, first_and_current, open_version_counts, replay, value_runs
from farehouse.plans import staging
from farehouse.session import ensure_utc, work_dir
from farehouse.sources.tables import Tables

RUN_HOUR = "05:00:00"
AS_OF = "2025-07-01 00:00:00"

BOOKING_HISTORY_COLUMNS = [
    "booking_id", "partner_id_offer", "booking_price", "booking_currency", "booking_status",
    "booking_created_at", "booking_updated_at", "dwh_load_time", "valid_from", "valid_to", "scd_id",
    "scd_updated_at",
]
PASSENGER_HISTORY_COLUMNS = staging.CLEAN_PASSENGER_COLUMNS + ["valid_from", "valid_to", "scd_id", "scd_updated_at"]


def run_days(exports: DataFrame) -> DataFrame:
    """Every export day with its run time (the day at 05:00 UTC)."""
    days = exports.select(F.col("export_date").alias("_day")).distinct()
    return days.withColumn("_run_ts", F.concat(F.col("_day").cast("string"), F.lit(" " + RUN_HOUR)).cast("timestamp"))


def daily_booking_batches(exports: DataFrame) -> DataFrame:
    """Each day's bookings reduced as in the staging view, without NULL ids or update
    times; ``_day`` is the export day."""
    per_day = latest_per_key(
        exports.select("exported_at", "file_name", F.col("export_date").alias("_day"), *staging.BOOKING_FIELDS),
        ["bookingid", "_day"], ["createdAt", "updatedAt", "exported_at", "file_name"], wide=["raw_meta"],
    )
    return per_day.filter(F.col("bookingid").isNotNull() & F.col("updatedAt").isNotNull()).select(
        F.col("bookingid").alias("booking_id"),
        F.col("partnerIdOffer").alias("partner_id_offer"),
        F.col("totalPrice").cast("decimal(18,2)").alias("booking_price"),
        F.col("userSelectedCurrency").alias("booking_currency"),
        F.col("status").alias("booking_status"),
        F.col("createdAt").alias("booking_created_at"),
        F.col("updatedAt").alias("booking_updated_at"),
        "_day",
    )


def booking_history(exports: DataFrame, close_missing: bool = True) -> DataFrame:
    """Booking versions after replaying every export day.  The records are dealt out by
    booking once, which serves the reduction of each day and the replay."""
    dealt = exports.filter(F.col("bookingid").isNotNull()).repartition("bookingid")
    out = replay(daily_booking_batches(dealt), run_days(exports), "booking_id", "booking_updated_at", close_missing)
    return out.select(*BOOKING_HISTORY_COLUMNS)


def apply_booking_day(history: DataFrame | None, exports: DataFrame, day: str, close_missing: bool = True) -> DataFrame:
    """Booking history after the run of one export day (the nightly step)."""
    batch = daily_booking_batches(exports.filter(F.col("export_date") == F.lit(day).cast("date"))).drop("_day")
    run_ts = F.lit(f"{day} {RUN_HOUR}").cast("timestamp")
    out = apply_run(history, batch, "booking_id", "booking_updated_at", run_ts, close_missing)
    return out.select(*BOOKING_HISTORY_COLUMNS)


def daily_passenger_batches(exports: DataFrame, runs: DataFrame) -> DataFrame:
    """Each day's passengers reduced as in the staging view, one row per passenger id
    (the greatest booking id), stamped with the run time of the day in ``runs``."""
    kept = exports.filter(F.col("passengerid").isNotNull() & ~starts_with_ci("passengerid", staging.TEST_PASSENGER_PREFIX))
    one = latest_per_key(
        kept.select(*staging.PASSENGER_FIELDS, "exported_at", "file_name", F.col("export_date").alias("_day")),
        ["passengerid", "_day"], ["bookingid", "exported_at", "file_name"],
    )
    return one.join(F.broadcast(runs), "_day").select(
        F.col("passengerid").alias("passenger_id"),
        F.col("bookingid").alias("booking_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("type").alias("passenger_type"),
        F.col("age").cast("bigint").alias("age"),
        F.col("_run_ts").alias("dwh_loaddatetime"),
        "_day",
    ).withColumn("first_name", title_case("first_name")).withColumn("last_name", title_case("last_name"))


def passenger_history(exports: DataFrame) -> DataFrame:
    """Passenger versions after replaying every export day (clock: the run time)."""
    dealt = exports.filter(F.col("passengerid").isNotNull()).repartition("passengerid")
    out = replay(daily_passenger_batches(dealt, run_days(exports)), run_days(exports), "passenger_id", "dwh_loaddatetime", True)
    return out.select(*PASSENGER_HISTORY_COLUMNS)


def rate_history(rates: DataFrame) -> DataFrame:
    """One version per currency and rate date; a version ends at the next rate date."""
    r = rates.select("date", "currency_code", F.col("rate_to_eur").cast("decimal(18,6)").alias("rate_to_eur")).distinct()
    vf = F.col("date").cast("timestamp")
    w = Window.partitionBy("currency_code").orderBy("date")
    return r.select(
        "date", "currency_code", "rate_to_eur",
        vf.alias("valid_from"),
        F.lead(vf).over(w).alias("valid_to"),
        version_key("currency_code", vf).alias("scd_id"),
        vf.alias("scd_updated_at"),
    )


def ticket_fare_history(exports: DataFrame) -> DataFrame:
    """Fare-class versions per (ticket, booking) across deliveries.  Where one delivery repeats a
    ticket with several fare classes, the greatest one counts (NULL lowest)."""
    t = exports.filter(F.col("ticketid").isNotNull() & ~starts_with_ci("ticketid", staging.TEST_TICKET_PREFIX))
    t = t.select(
        F.col("ticketid").alias("ticket_id"), F.col("bookingid").alias("booking_id"),
        F.col("fareClass").alias("fare_class"), "exported_at", "file_name",
    )
    t = t.groupBy("ticket_id", "booking_id", "exported_at", "file_name").agg(F.max("fare_class").alias("fare_class"))
    return value_runs(t, ["ticket_id", "booking_id"], ["exported_at", "file_name"], "fare_class", "exported_at")


def status_transitions(history: DataFrame) -> DataFrame:
    ch = changes(history, "booking_id", "booking_status")
    return ch.select("booking_id", F.col("_old").alias("from_status"), F.col("_new").alias("to_status"),
                     F.col("valid_from").alias("changed_at"))


def price_changes(history: DataFrame) -> DataFrame:
    ch = changes(history, "booking_id", "booking_price")
    return ch.select(
        "booking_id", F.col("_old").alias("old_price"), F.col("_new").alias("new_price"),
        (F.col("_new") - F.col("_old")).cast("decimal(19,2)").alias("delta"),
        F.col("valid_from").alias("changed_at"),
    )


def rate_moves(rates: DataFrame) -> DataFrame:
    """Day-over-day change of each currency's rate (dates with a rate only)."""
    r = rates.filter(F.col("rate_to_eur").isNotNull()).select("currency_code", "date", "rate_to_eur").distinct()
    w = Window.partitionBy("currency_code").orderBy("date")
    moved = r.select(
        "currency_code", "date", F.lag("date").over(w).alias("prev_date"),
        F.col("rate_to_eur").cast("decimal(18,6)").alias("rate_to_eur"),
        F.lag("rate_to_eur").over(w).cast("decimal(18,6)").alias("prev_rate"),
    ).filter(F.col("prev_date").isNotNull())
    pct = F.lit(100.0) * (F.col("rate_to_eur") - F.col("prev_rate")).cast("double") / F.col("prev_rate").cast("double")
    return moved.withColumn("pct_change", pct)


def bookings_as_of(history: DataFrame, ts: str = AS_OF) -> DataFrame:
    return as_of(history, F.lit(ts).cast("timestamp")).select(
        "booking_id", "booking_status", "booking_price", "booking_currency", "partner_id_offer", "valid_from"
    )


def original_partner(history: DataFrame) -> DataFrame:
    fc = first_and_current(history, "booking_id", "partner_id_offer")
    return fc.select(
        "booking_id", F.col("first").alias("first_partner"), F.col("current").alias("current_partner"),
        (~F.col("first").eqNullSafe(F.col("current"))).alias("changed"),
    )


def late_arrivals(exports: DataFrame) -> DataFrame:
    """Per export day: bookings first arriving that day, those more than a day late and
    the largest lag in days."""
    b = exports.filter(F.col("bookingid").isNotNull() & F.col("createdAt").isNotNull())
    first = b.groupBy("bookingid").agg(F.min(F.struct("export_date", "createdAt")).alias("_f"))
    lag = F.datediff(F.col("_f.export_date"), F.to_date(F.col("_f.createdAt")))
    per = first.select(F.col("_f.export_date").alias("export_date"), lag.alias("lag_days"))
    return per.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("new_bookings"),
        F.count(F.when(F.col("lag_days") > 1, 1)).alias("late_bookings"),
        F.max("lag_days").cast("bigint").alias("max_lag_days"),
    )


def _store(spark: SparkSession, name: str, df: DataFrame, run: str = "replay") -> DataFrame:
    """Write a history table to the shared work folder and read it back."""
    return VersionedTable(spark, work_dir(spark, name)).write(df, run)


# ---------------------------------------------------------------- jobs

def _exports(spark: SparkSession, root: str, table: str = "export_bookings") -> DataFrame:
    ensure_utc(spark)
    return getattr(Tables(spark, root), table)


def booking_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Booking history with hard-delete tracking, replayed over every export day."""
    return _store(spark, "booking_status_history", booking_history(_exports(spark, root), True))


def booking_status_history_delta_job(spark: SparkSession, root: str) -> DataFrame:
    """Booking history for a delta feed (absent bookings stay open)."""
    return _store(spark, "booking_status_history_delta", booking_history(_exports(spark, root), False))


def passenger_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Passenger history replayed over every export day."""
    return _store(spark, "passenger_history", passenger_history(_exports(spark, root, "export_passengers")))


def rate_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Exchange-rate history."""
    return _store(spark, "rate_history", rate_history(_exports(spark, root, "fx_rates")))


def ticket_fare_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Fare-class history per ticket."""
    return ticket_fare_history(_exports(spark, root, "export_tickets"))


def booking_status_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Status transitions of every booking."""
    return status_transitions(booking_history(_exports(spark, root), False))


def booking_price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Price changes of every booking."""
    return price_changes(booking_history(_exports(spark, root), False))


def rate_moves_job(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day rate movements."""
    return rate_moves(_exports(spark, root, "fx_rates"))


def bookings_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    """Every booking as it stood at the reference time."""
    return bookings_as_of(booking_history(_exports(spark, root), False))


def original_partner_per_booking_job(spark: SparkSession, root: str) -> DataFrame:
    """First against current offer partner per booking."""
    return original_partner(booking_history(_exports(spark, root), False))


def open_version_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys with more than one open version in the booking history."""
    return open_version_counts(booking_history(_exports(spark, root), True), "booking_id")


def late_arrival_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Late first arrivals per export day."""
    return late_arrivals(_exports(spark, root))

