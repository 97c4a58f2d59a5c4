"""Incremental dimensions of bookings, tickets, segments and passengers.

Each run takes one batch of export records, reduces it exactly like the staging view,
filters it against the target's high-water mark and upserts it on the id.

* bookings: a batch row passes when its created or updated time is above the target's
  maximum of that column (no filter into an empty target).  A new booking that arrives
  later than newer ones is lost; ``late_booking_loss_audit`` lists those.
* tickets, segments, passengers: the mark is the load time, so every row of a later run
  passes (a 1900-01-01 floor for an empty target).  Ids held by more than one reduced
  batch row are ambiguous: they are not applied and go to a quarantine output.

The runs write every version of the dimension, so a stopped replay resumes from the
last finished run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.operators.dedup import latest_per_key, split_repeated_keys
from farehouse.operators.incremental import VersionedTable, newer_than, sync_columns, target_marks, upsert
from farehouse.plans import staging
from farehouse.session import ensure_utc, work_dir
from farehouse.sources.tables import Tables

# Split of the export year into two loads, and the load time of each.
FIRST_LOAD_LAST_DAY = "2025-06-30"
FIRST_LOAD_TS = "2025-07-01 00:00:00"
SECOND_LOAD_TS = "2026-01-01 00:00:00"
LOAD_TIME_FLOOR = "1900-01-01 00:00:00"

BOOKING_MARK_COLUMNS = ["booking_created_at", "booking_updated_at"]


@dataclass
class RunResult:
    """Outcome of one incremental run."""

    target: DataFrame
    kept: DataFrame
    dropped: DataFrame
    quarantine: DataFrame | None = None


def apply_booking_batch(target: DataFrame | None, batch: DataFrame, filter_marks: bool = True) -> RunResult:
    """One run of the booking dimension: high-water filter on created OR updated time,
    then upsert on ``booking_id``.  ``batch`` is a reduced staging view."""
    pred = newer_than(target_marks(target, BOOKING_MARK_COLUMNS)) if (filter_marks and target is not None) else None
    kept = batch if pred is None else batch.filter(pred)
    dropped = batch.limit(0) if pred is None else batch.filter(~pred)
    synced = sync_columns(target, batch)
    return RunResult(upsert(synced, kept, "booking_id"), kept, dropped)


def apply_child_batch(target: DataFrame | None, batch: DataFrame, key: str) -> RunResult:
    """One run of a child dimension: load-time mark with a 1900 floor, ambiguous ids
    quarantined, upsert on ``key``."""
    pred = newer_than(target_marks(target, ["dwh_loaddatetime"]), floor=LOAD_TIME_FLOOR)
    passed = batch.filter(pred)
    unique, repeated = split_repeated_keys(passed, key)
    synced = sync_columns(target, batch)
    return RunResult(upsert(synced, unique, key), unique, batch.filter(~pred), repeated)


_CLEANERS = {
    "tickets": (staging.clean_tickets, "ticket_id", "export_tickets"),
    "segments": (staging.clean_segments, "segment_id", "export_segments"),
    "passengers": (staging.clean_passengers, "passenger_id", "export_passengers"),
}


def _two_loads(spark: SparkSession, root: str, table: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    exports = getattr(Tables(spark, root), table)
    split = F.lit(FIRST_LOAD_LAST_DAY).cast("date")
    return exports.filter(F.col("export_date") <= split), exports.filter(F.col("export_date") > split)


def dim_bookings_two_loads(spark: SparkSession, root: str, status_from: str | None = None) -> DataFrame:
    """The booking dimension after a first load (exports up to the split day) and an
    incremental second load.  With ``status_from``, the first load is the exports before
    that day without the status field, and the target takes the column in run 2."""
    ensure_utc(spark)
    exports = Tables(spark, root).export_bookings
    if status_from:
        cut = F.lit(status_from).cast("date")
        first = staging.clean_bookings(exports.filter(F.col("export_date") < cut), "2025-02-01 00:00:00", with_status=False)
        second = staging.clean_bookings(exports.filter(F.col("export_date") >= cut), SECOND_LOAD_TS)
        name = "dim_bookings_status_drift"
    else:
        part1, part2 = _two_loads(spark, root, "export_bookings")
        first = staging.clean_bookings(part1, FIRST_LOAD_TS)
        second = staging.clean_bookings(part2, SECOND_LOAD_TS)
        name = "dim_bookings"
    table = VersionedTable(spark, work_dir(spark, name))
    t1 = table.write(apply_booking_batch(None, first).target, "1")
    t2 = table.write(apply_booking_batch(t1, second).target, "2")
    return t2.select(*staging.CLEAN_BOOKING_COLUMNS)


def dim_child_two_loads(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """A child dimension after two loads; quarantined rows are written beside it."""
    cleaner, key, table_name = _CLEANERS[entity]
    part1, part2 = _two_loads(spark, root, table_name)
    base = work_dir(spark, f"dim_{entity}")
    table = VersionedTable(spark, f"{base}/dim")
    quarantine = VersionedTable(spark, f"{base}/quarantine")
    target = None
    for run, (part, ts) in enumerate([(part1, FIRST_LOAD_TS), (part2, SECOND_LOAD_TS)], start=1):
        res = apply_child_batch(target, cleaner(part, ts), key)
        quarantine.write(res.quarantine, str(run))
        target = table.write(res.target, str(run))
    return target


def late_bookings_lost(spark: SparkSession, root: str) -> DataFrame:
    """New bookings of the second load that the high-water mark drops."""
    part1, part2 = _two_loads(spark, root, "export_bookings")
    first = staging.clean_bookings(part1, FIRST_LOAD_TS)
    second = staging.clean_bookings(part2, SECOND_LOAD_TS)
    table = VersionedTable(spark, work_dir(spark, "late_booking_audit"))
    t1 = table.write(apply_booking_batch(None, first).target, "1")
    dropped = apply_booking_batch(t1, second).dropped.filter(F.col("booking_id").isNotNull())
    new = dropped.join(t1.select("booking_id"), "booking_id", "left_anti")
    first_seen = (
        part2.filter(F.col("bookingid").isNotNull())
        .groupBy(F.col("bookingid").alias("booking_id"))
        .agg(F.min("export_date").alias("first_export_date"))
    )
    return new.join(first_seen, "booking_id").select(
        "booking_id", "booking_created_at", "booking_updated_at", "first_export_date"
    )


REPORT_SCHEMA = ("export_date date, batch_rows bigint, dropped_by_mark bigint, inserted bigint, updated bigint, "
                 "rows_after bigint")


def replay_in_one_pass(exports: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The per-day replay of the booking dimension computed in one pass.

    While no run lowers the target's maximum created or updated time, the mark before
    day d is the running maximum of the daily batch maxima of the earlier days, so every
    row's fate is known without running the days in turn.  A mark can only fall when a
    kept row replaces the row holding it with a smaller value; such rows are returned as
    ``suspects`` and the caller must then replay day by day instead.

    Returns (report, final dimension, suspects)."""
    per_day = latest_per_key(
        exports.select("exported_at", "file_name", F.col("export_date").alias("_day"), *staging.BOOKING_FIELDS),
        ["bookingid", "_day"], ["createdAt", "updatedAt", "exported_at", "file_name"], wide=["raw_meta"],
    )
    load_ts = F.date_add("_day", 1).cast("timestamp")
    rows = per_day.select(
        F.col("bookingid").alias("booking_id"), F.col("createdAt").alias("booking_created_at"),
        F.col("updatedAt").alias("booking_updated_at"), F.col("userSelectedCurrency").alias("booking_currency"),
        F.col("partnerIdOffer").alias("partner_id_offer"), F.col("totalPrice").alias("booking_price"),
        F.col("status").alias("booking_status"), "raw_meta", load_ts.alias("dwh_loaddatetime"), "_day",
    )
    # One row per export day: a small table, ordered in one task.
    daily = rows.groupBy("_day").agg(
        F.max("booking_created_at").alias("_dc"), F.max("booking_updated_at").alias("_du"),
        F.count(F.lit(1)).alias("batch_rows"),
    )
    w = Window.orderBy("_day")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    daily = (
        daily.withColumn("_mc", F.max("_dc").over(prior)).withColumn("_mu", F.max("_du").over(prior))
        .withColumn("_first", F.row_number().over(w) == 1)
    )
    tagged = rows.join(F.broadcast(daily.select("_day", "_mc", "_mu", "_first")), "_day")
    keep = (
        F.col("_first")
        | F.coalesce(F.col("booking_created_at") > F.col("_mc"), F.lit(False))
        | F.coalesce(F.col("booking_updated_at") > F.col("_mu"), F.lit(False))
    )
    kept = tagged.filter(keep)
    by_id = Window.partitionBy("booking_id").orderBy("_day")
    kept = (
        kept.withColumn("_prev_c", F.lag("booking_created_at").over(by_id))
        .withColumn("_prev_u", F.lag("booking_updated_at").over(by_id))
        .withColumn("_update", F.col("booking_id").isNotNull() & F.lag("_day").over(by_id).isNotNull())
        .withColumn("_later", F.lead("_day").over(by_id).isNotNull() & F.col("booking_id").isNotNull())
    )

    def falls(cur: str, prev: str, mark: str):
        return (F.col(prev) == F.col(mark)) & (F.col(cur).isNull() | (F.col(cur) < F.col(prev)))

    suspects = kept.filter(F.col("_update") & (falls("booking_created_at", "_prev_c", "_mc")
                                               | falls("booking_updated_at", "_prev_u", "_mu")))
    per_day = kept.groupBy("_day").agg(F.count(F.lit(1)).alias("_kept"), F.count(F.when(F.col("_update"), 1)).alias("updated"))
    report = daily.join(per_day, "_day", "left").select(
        F.col("_day").alias("export_date"), "batch_rows",
        (F.col("batch_rows") - F.coalesce("_kept", F.lit(0))).alias("dropped_by_mark"),
        (F.coalesce("_kept", F.lit(0)) - F.coalesce("updated", F.lit(0))).alias("inserted"),
        F.coalesce("updated", F.lit(0)).alias("updated"),
    )
    report = report.withColumn("rows_after", F.sum("inserted").over(Window.orderBy("export_date")))
    final = kept.filter(~F.col("_later")).select(*staging.CLEAN_BOOKING_COLUMNS)
    return report.select(*[F.col(c).cast(t) for c, t in
                           (x.split(" ") for x in REPORT_SCHEMA.split(", "))]), final, suspects


def daily_replay(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Replay the booking dimension once per export day, in order, and report what each
    run inserted, updated and dropped.

    The replay runs in one pass (``replay_in_one_pass``) and writes the final dimension
    and the report; when a mark could fall, it runs day by day instead
    (``daily_replay_sequential``)."""
    ensure_utc(spark)
    exports = Tables(spark, root).export_bookings
    base = work or work_dir(spark, "dim_bookings_daily")
    report, final, suspects = replay_in_one_pass(exports)
    if suspects.limit(1).count() > 0:
        return daily_replay_sequential(spark, root, base)
    VersionedTable(spark, f"{base}/dim").write(final, "final")
    return VersionedTable(spark, f"{base}/report").write(report, "final")


def daily_replay_sequential(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Replay the booking dimension once per export day in order, writing the dimension
    after each run; a restarted replay continues after the last committed day.

    Returns one row per run: batch rows, rows dropped by the mark, inserts, updates and
    the target size afterwards.
    """
    ensure_utc(spark)
    exports = Tables(spark, root).export_bookings
    days = [r[0] for r in exports.select("export_date").distinct().orderBy("export_date").collect()]
    base = work or work_dir(spark, "dim_bookings_daily")
    table = VersionedTable(spark, f"{base}/dim")
    report = VersionedTable(spark, f"{base}/report")
    done = set(report.committed())
    target = None
    previous = None
    for day in days:
        run = day.isoformat()
        if run in done:
            previous = run
            continue
        if target is None and previous is not None:
            # Resume from the version of the last day whose report was committed.
            target = table.read(previous)
        ts = f"{(day + timedelta(days=1)).isoformat()} 00:00:00"
        batch = staging.clean_bookings(exports.filter(F.col("export_date") == F.lit(run).cast("date")), ts)
        res = apply_booking_batch(target, batch, filter_marks=target is not None)
        known = target.select("booking_id").filter(F.col("booking_id").isNotNull()) if target is not None else None
        kept = res.kept
        if known is not None:
            flagged = kept.join(known.withColumn("_known", F.lit(True)), "booking_id", "left")
        else:
            flagged = kept.withColumn("_known", F.lit(None).cast("boolean"))
        counts = flagged.agg(
            F.count(F.lit(1)).alias("kept"),
            F.count(F.when(F.col("_known"), 1)).alias("updated"),
        ).first()
        batch_rows = batch.count()
        new_target = table.write(res.target, run)
        rows_after = new_target.count()
        row = spark.createDataFrame(
            [(day, batch_rows, batch_rows - counts["kept"], counts["kept"] - counts["updated"], counts["updated"], rows_after)],
            REPORT_SCHEMA,
        )
        report.write(row.coalesce(1), run)
        target = new_target
    paths = [f"{report.path}/run={r}" for r in sorted(report.committed())]
    if not paths:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.parquet(*paths)


# ---------------------------------------------------------------- jobs

def dim_bookings_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """Booking dimension after two incremental loads."""
    return dim_bookings_two_loads(spark, root)


def dim_bookings_status_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Booking dimension across the day exports start carrying a status field."""
    return dim_bookings_two_loads(spark, root, status_from="2025-02-01")


def dim_tickets_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """Ticket dimension after two incremental loads."""
    return dim_child_two_loads(spark, root, "tickets")


def dim_segments_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """Segment dimension after two incremental loads."""
    return dim_child_two_loads(spark, root, "segments")


def dim_passengers_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """Passenger dimension after two incremental loads."""
    return dim_child_two_loads(spark, root, "passengers")


def late_booking_loss_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """New bookings lost to the high-water mark in the second load."""
    return late_bookings_lost(spark, root)


def dim_bookings_daily_replay_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-day replay of the booking dimension with a report per run."""
    return daily_replay(spark, root)
