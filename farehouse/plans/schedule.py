"""What rescheduled journey legs do to travellers: who is on board and which connections break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions import starts_with_ci
from farehouse.operators.dedup import latest_per_key
from farehouse.plans.staging import TEST_SEGMENT_PREFIX
from farehouse.plans.star import linked_ticket_passenger_job, linked_ticket_segment_job
from farehouse.session import ensure_utc, stored, work_dir
from farehouse.sources.tables import Tables


def leg_times(exports: DataFrame) -> DataFrame:
    """(segment_id, booking_id) of each leg with its times as first and as last exported.  Where one file has a leg twice, its later times count."""
    kept = exports.filter(F.col("bookingid").isNotNull() & F.col("segmentid").isNotNull() & ~starts_with_ci("segmentid", TEST_SEGMENT_PREFIX))
    times = latest_per_key(kept.select("segmentid", "bookingid", "exported_at", "file_name", "departuredatetime", "arrivaldatetime"),
                           ["segmentid", "bookingid", "exported_at", "file_name"], ["departuredatetime", "arrivaldatetime"])
    delivered = F.struct("exported_at", "file_name", F.col("departuredatetime").alias("departure"), F.col("arrivaldatetime").alias("arrival"))
    legs = times.groupBy(F.col("segmentid").alias("segment_id"), F.col("bookingid").alias("booking_id")).agg(F.min(delivered).alias("old"), F.max(delivered).alias("new"))
    return legs.select("segment_id", "booking_id", *[F.col(f"{age}.{what}").alias(f"{age}_{what}") for what in ("departure", "arrival") for age in ("old", "new")])


def broken_connections(moved: DataFrame, legs: DataFrame) -> DataFrame:
    """(segment_id, booking_id, broken_connections): the other legs of the booking with which a moved leg no longer connects.

    Two legs connect if one departs after the other has arrived.  Only moved legs are compared with the legs of their booking: a pair
    of which neither moved cannot break."""
    others = legs.select("booking_id", *[F.col(c).alias(f"other_{c}") for c in legs.columns if c != "booking_id"])

    def breaks(departing: str, arriving: str):
        before, after = (F.col(f"{departing}{age}_departure") >= F.col(f"{arriving}{age}_arrival") for age in ("old", "new"))
        return F.coalesce(before & ~after, F.lit(False))

    pairs = moved.join(others, "booking_id").filter((F.col("segment_id") != F.col("other_segment_id")) & (breaks("", "other_") | breaks("other_", "")))
    return pairs.groupBy("segment_id", "booking_id").agg(F.count(F.lit(1)).alias("broken_connections"))


def schedule_changes(exports: DataFrame, ticket_segments: DataFrame, ticket_passengers: DataFrame, folder: str) -> DataFrame:
    """One row per leg whose departure or arrival moved, with the travellers ticketed on it and the connections it breaks.

    The links pair tickets with segments and with passengers; ``folder`` takes the legs' times, which are read twice."""
    legs = stored(leg_times(exports), folder, "legs")
    differs = [F.coalesce(F.col(f"old_{c}") != F.col(f"new_{c}"), F.lit(False)) for c in ("departure", "arrival")]
    moved = legs.filter(differs[0] | differs[1])
    on_board = (ticket_segments.join(moved.select("segment_id").distinct(), "segment_id").join(ticket_passengers, "ticket_id")
                .groupBy("segment_id").agg(F.count_distinct("passenger_id").alias("passengers")))
    seconds = F.unix_seconds("new_departure") - F.unix_seconds("old_departure")
    return moved.join(on_board, "segment_id", "left").join(broken_connections(moved, legs), ["segment_id", "booking_id"], "left").select(
        "segment_id", "booking_id", "old_departure", "new_departure", "old_arrival", "new_arrival",
        (F.signum(seconds) * F.floor(F.abs(seconds) / 60)).cast("bigint").alias("departure_shift_minutes"),
        F.coalesce("passengers", F.lit(0)).cast("bigint").alias("affected_passengers"), F.coalesce("broken_connections", F.lit(0)).cast("bigint").alias("broken_connections"))


def schedule_change_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """Rescheduled legs of all bookings, by the delivered ticket links."""
    ensure_utc(spark)
    return schedule_changes(Tables(spark, root).export_segments, linked_ticket_segment_job(spark, root), linked_ticket_passenger_job(spark, root), work_dir(spark, "schedule"))
