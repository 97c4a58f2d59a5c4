"""The booking history, carried from night to night.

The stored history has two tables: the open versions, which each night writes anew, and the
closed ones, to which it only adds.  A night reads one day of exports, the open versions and,
for bookings that come back, the end of their last version.  The versions name the nights
that opened and closed them, so what a night did can be told from the stored tables alone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions import version_key
from farehouse.operators.state import StateRun, StoredState
from farehouse.plans.history import BOOKING_HISTORY_COLUMNS, RUN_HOUR, booking_history, daily_booking_batches
from farehouse.session import ensure_utc, work_dir
from farehouse.sources.tables import Tables

OPEN, CLOSED = "open_versions", "closed_versions"


def store_history(run: StateRun, history: DataFrame) -> None:
    """Store a finished history, as a replay of earlier days returns it, to go on from."""
    versions = run.store("versions", history.withColumn("closed_by", F.lit(None).cast("date")))
    run.replace(OPEN, versions.filter(F.col("valid_to").isNull()))
    run.append(CLOSED, versions.filter(F.col("valid_to").isNotNull()))


def apply_night(run: StateRun, exports: DataFrame, day: date, close_missing: bool = True) -> None:
    """Bring the stored history to ``day``.

    A booking of the day's export opens a version if it has none that is open or if it was
    updated since; its open version ends there.  ``close_missing`` ends the versions of
    bookings that the day's export leaves out."""
    run_ts = F.lit(f"{day} {RUN_HOUR}").cast("timestamp")
    batch = run.store("batch", daily_booking_batches(exports.filter(F.col("export_date") == F.lit(day))).drop("_day"))
    ends = run.read(CLOSED).select("booking_id", "valid_to").join(batch.select("booking_id"), "booking_id", "left_semi").groupBy("booking_id").agg(F.max("valid_to").alias("ended"))
    start = F.greatest("booking_updated_at", "ended")  # ignores a NULL end
    new = batch.join(ends, "booking_id", "left").select(
        "booking_id", F.struct(*batch.columns, run_ts.alias("dwh_load_time"), start.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
                               version_key("booking_id", start).alias("scd_id"), F.col("booking_updated_at").alias("scd_updated_at"), F.lit(None).cast("date").alias("closed_by")).alias("new"))
    stored = run.read(OPEN)
    names = stored.columns
    both = stored.select("booking_id", F.struct(*names).alias("old")).join(new, "booking_id", "full_outer")
    opens = F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new.scd_updated_at") > F.col("old.scd_updated_at")))
    ended = F.when(opens, F.col("new.valid_from")).when(F.col("new").isNull() & F.lit(close_missing), run_ts)

    def row(version: str, end=None):
        return F.struct(*[end.alias(c) if end is not None and c == "valid_to" else F.when(ended.isNotNull(), F.lit(day)).alias(c) if end is not None and c == "closed_by"
                          else F.col(f"{version}.{c}").alias(c) for c in names])

    versions = F.array_compact(F.array(F.when(F.col("old").isNotNull(), row("old", ended)), F.when(opens, row("new"))))
    after = run.store("versions", both.select(F.inline(versions)))
    run.replace(OPEN, after.filter(F.col("valid_to").isNull()))
    run.append(CLOSED, after.filter(F.col("valid_to").isNotNull()))


def history_with_changes(state: StoredState) -> DataFrame:
    """Every stored version, and whether the last night ``inserted`` it, ``closed`` it or ``kept`` it as it was."""
    night = state.runs()[-1]
    opened = F.col("dwh_load_time") == F.lit(f"{night} {RUN_HOUR}").cast("timestamp")
    return state.read(OPEN).unionByName(state.read(CLOSED)).select(
        *BOOKING_HISTORY_COLUMNS, F.when(F.col("closed_by") == F.lit(night).cast("date"), "closed").when(opened, "inserted").otherwise("kept").alias("step_change"))


def booking_history_step(exports: DataFrame, state: StoredState) -> DataFrame:
    """Apply the latest export day to the stored history and tell what it changed.

    Where nothing is stored yet, the days before are replayed first.  A day that was applied before changes nothing."""
    day = exports.agg(F.max("export_date")).first()[0]
    if day is None:
        raise ValueError("no export day to apply")
    if not state.runs():
        earlier = exports.filter(F.col("export_date") < F.lit(day))
        first = state.begin((earlier.agg(F.max("export_date")).first()[0] or date.min).isoformat())
        store_history(first, booking_history(earlier))
        first.commit()
    if str(day) > state.runs()[-1]:
        night = state.begin(str(day))
        apply_night(night, exports, day)
        night.commit()
    return history_with_changes(state)


def replay_differences(state: StoredState, exports: DataFrame) -> int:
    """Versions that the stored history and a replay of all days don't share; 0 if the nights did their work."""
    stored, replayed = history_with_changes(state).select(*BOOKING_HISTORY_COLUMNS), booking_history(exports)
    sides = stored.withColumn("n", F.lit(1)).unionByName(replayed.withColumn("n", F.lit(-1)))
    return sides.groupBy(*BOOKING_HISTORY_COLUMNS).agg(F.sum("n").alias("n")).filter("n <> 0").count()


def booking_history_nightly_step_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the latest export day to the history of all days before it and compare the result with a full replay."""
    ensure_utc(spark)
    exports, state = Tables(spark, root).export_bookings, StoredState(spark, work_dir(spark, "booking_history"))
    changes = booking_history_step(exports, state)
    if different := replay_differences(state, exports):
        raise RuntimeError(f"the stored booking history differs from its replay in {different} versions")
    return changes
