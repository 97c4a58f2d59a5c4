"""A booking dimension that loses no late booking.

Each booking is compared with its own stored row instead of the newest row of the table, so
one that arrives months late is still inserted.  A row takes the place of the stored one if it
was created or updated later than that.  As the row kept so far decides about the next, the
days of a booking are folded in order; bookings don't depend on each other, so any number of
pending days takes one pass over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.dedup import latest_per_key
from farehouse.operators.state import StoredState
from farehouse.plans import staging
from farehouse.session import ensure_utc, work_dir
from farehouse.sources.tables import Tables

DIMENSION, WRITTEN, SET_ASIDE = "dim_bookings", "rows_written", "without_id"
DAYS_AT_ONCE = 120  # pending days that are merged and committed together


def daily_rows(exports: DataFrame) -> DataFrame:
    """The newest row of each booking and export day, as the cleaned view would name it; ``day`` is the export day."""
    latest = latest_per_key(exports.select(*staging.BOOKING_FIELDS, "exported_at", "file_name", F.col("export_date").alias("day")),
                            ["bookingid", "day"], ["createdAt", "updatedAt", "exported_at", "file_name"])
    return latest.select(
        F.col("bookingid").alias("booking_id"), F.col("createdAt").alias("booking_created_at"), F.col("updatedAt").alias("booking_updated_at"),
        F.col("userSelectedCurrency").alias("booking_currency"), F.col("partnerIdOffer").alias("partner_id_offer"), F.col("totalPrice").cast("decimal(18,2)").alias("booking_price"),
        F.col("status").alias("booking_status"), "raw_meta", F.date_add("day", 1).cast("timestamp").alias("dwh_loaddatetime"))


def later(new: Column, kept: Column) -> Column:
    """Whether ``new`` was created or updated after ``kept``; a NULL is the oldest time and never later."""
    floor = F.lit("1900-01-01 00:00:00").cast("timestamp")
    return F.coalesce(new["booking_created_at"] > F.coalesce(kept["booking_created_at"], floor), F.lit(False)) | F.coalesce(
        new["booking_updated_at"] > F.coalesce(kept["booking_updated_at"], floor), F.lit(False))


def fold_days(rows: DataFrame) -> DataFrame:
    """(booking_id, written) from the stored row, if any, and the daily rows of each booking: every row that was
    stored in turn, the last one being the present state.  A booking has at most one row a day."""
    fields = [c for c in rows.columns if c != "booking_id"]
    ordered = F.array_sort(F.collect_list(F.struct("dwh_loaddatetime", *[c for c in fields if c != "dwh_loaddatetime"])))
    grouped = rows.groupBy("booking_id").agg(ordered.alias("days"))
    written = F.aggregate(F.slice("days", F.lit(2), F.size("days")), F.slice("days", 1, 1),
                          lambda kept, new: F.when(later(new, F.element_at(kept, -1)), F.concat(kept, F.array(new))).otherwise(kept))
    return grouped.select("booking_id", written.alias("written"))


def merge_late(exports: DataFrame, state: StoredState, days_at_once: int = DAYS_AT_ONCE) -> DataFrame:
    """Bring the stored dimension up to date with all export days after its last one, in order.

    ``rows_written`` keeps the rows that each day wrote, so the dimension can be read as any
    night left it: the last row per booking up to that load time.  Rows without an id are set
    aside.  A job that stops goes on after the days it committed; days that were merged before
    change nothing.  Returns the dimension."""
    done = state.runs()[-1] if state.runs() else ""
    days = sorted(r[0] for r in exports.select("export_date").distinct().collect() if str(r[0]) > done)
    for at in range(0, len(days), days_at_once):
        part = days[at:at + days_at_once]
        run = state.begin(str(part[-1]))
        batch = run.store("daily_rows", daily_rows(exports.filter(F.col("export_date").between(part[0], part[-1]))))
        run.append(SET_ASIDE, batch.filter(F.col("booking_id").isNull()))
        new = batch.filter(F.col("booking_id").isNotNull())
        stored = run.read(DIMENSION)
        known = new if stored is None else new.unionByName(stored.join(new.select("booking_id"), "booking_id", "left_semi"))
        folded = run.store("folded", fold_days(known))
        columns = staging.CLEAN_BOOKING_COLUMNS
        written = folded.select("booking_id", F.inline("written"))
        run.append(WRITTEN, written.filter(F.col("dwh_loaddatetime") > F.lit(part[0])).select(*columns))
        run.upsert(DIMENSION, folded.select("booking_id", F.element_at("written", -1).alias("row")).select("booking_id", "row.*").select(*columns), "booking_id")
        run.commit()
    return state.read(DIMENSION)


def dim_bookings_late_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Booking dimension after merging every export day in order."""
    ensure_utc(spark)
    return merge_late(Tables(spark, root).export_bookings, StoredState(spark, work_dir(spark, "late_bookings")))
