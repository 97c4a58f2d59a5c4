"""Type 2 history (timestamp strategy) with validity intervals ``[valid_from, valid_to)``.

Rules for one run with a batch of at most one row per key:

* no open version, key in batch: insert; ``valid_from`` is the later of the batch
  clock and the key's latest ``valid_to`` (so a key that returns never overlaps);
* open version, later clock in batch: close it at the new ``valid_from`` and insert;
* open version, equal or earlier clock: nothing, even when other columns differ;
* open version, key absent: closed at the run time when ``close_missing``.

Closed versions never change.  ``apply_run`` applies one run to a stored history.
``replay`` computes the history after any number of daily runs in one distributed
pass: per key, the days it appears on split into islands of consecutive run days;
inside an island a version starts whenever the clock exceeds its running maximum, and
an island ends (when ``close_missing``) at the run after its last day.  Every step is
a window partitioned by the key, so the rows are shuffled once and the replay scales with
the data, not with the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions import version_key

HISTORY_COLUMNS = ["valid_from", "valid_to", "scd_id", "scd_updated_at"]


def _run_index(runs: DataFrame) -> DataFrame:
    """``runs`` (``_day``, ``_run_ts``) numbered in day order, with the next run's time.
    One row per run day: a small table, ordered in one task."""
    w = Window.orderBy("_day")
    return (
        runs.select("_day", "_run_ts").distinct()
        .withColumn("_i", F.row_number().over(w))
        .withColumn("_next_run_ts", F.lead("_run_ts").over(w))
    )


def replay(batches: DataFrame, runs: DataFrame, key: str, clock: str, close_missing: bool) -> DataFrame:
    """History after applying each run's batch in day order.

    ``batches`` holds the batch rows of every run with a ``_day`` column (at most one row
    per key and day, non-NULL key and clock); ``runs`` lists every run day (``_day``)
    with its time (``_run_ts``), including days whose batch is empty.  Output: the batch
    columns, ``dwh_load_time`` (time of the inserting run) and the history columns.
    """
    idx = F.broadcast(_run_index(runs))
    rows = batches.join(idx, "_day")
    by_key = Window.partitionBy(key).orderBy("_i")
    if close_missing:
        rows = rows.withColumn("_island", F.col("_i") - F.row_number().over(by_key))
    else:
        rows = rows.withColumn("_island", F.lit(0))
    per_island = Window.partitionBy(key, "_island")
    ordered = per_island.orderBy("_i")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prev_max", F.max(clock).over(before)).withColumn("_last_i", F.max("_i").over(per_island))
    versions = rows.filter(F.col("_prev_max").isNull() | (F.col(clock) > F.col("_prev_max")))
    versions = versions.withColumn("_n", F.row_number().over(ordered))
    if close_missing:
        # Close time of each island: the run after the last day the key was present.
        closes = F.broadcast(_run_index(runs).select(F.col("_i").alias("_last_i"), F.col("_next_run_ts").alias("_close")))
        ends = F.greatest("_close", F.max(F.when(F.col("_n") > 1, F.col(clock))).over(per_island))
        earlier = Window.partitionBy(key).orderBy("_island").rangeBetween(Window.unboundedPreceding, -1)
        out = versions.join(closes, "_last_i", "left").withColumn("_end", ends).withColumn("_floor", F.max("_end").over(earlier))
    else:
        out = versions.withColumn("_close", F.lit(None).cast("timestamp")).withColumn("_floor", F.lit(None).cast("timestamp"))
    vf = F.when(F.col("_floor").isNull(), F.col(clock)).otherwise(F.greatest(F.col(clock), F.col("_floor")))
    out = out.withColumn("valid_from", vf)
    out = out.withColumn("valid_to", F.coalesce(F.lead("valid_from").over(ordered), F.col("_close")))
    batch_cols = [c for c in batches.columns if c != "_day"]
    return out.select(
        *batch_cols,
        F.col("_run_ts").alias("dwh_load_time"),
        "valid_from", "valid_to",
        version_key(key, "valid_from").alias("scd_id"),
        F.col(clock).alias("scd_updated_at"),
    )


def apply_run(history: DataFrame | None, batch: DataFrame, key: str, clock: str, run_ts: Column,
              close_missing: bool) -> DataFrame:
    """History after one run.  ``batch`` has at most one row per key, non-NULL key and
    clock, and the columns of the history minus ``dwh_load_time`` and the history
    columns."""
    batch_cols = list(batch.columns)
    new = batch.select(
        *batch_cols, run_ts.alias("dwh_load_time"), F.col(clock).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    if history is None:
        return new.select(*new.columns, version_key(key, "valid_from").alias("scd_id"),
                          F.col(clock).alias("scd_updated_at"))
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    floors = closed.groupBy(key).agg(F.max("valid_to").alias("_floor"))
    b = batch.select(key, F.col(clock).alias("_u")).join(floors, key, "left")
    b = b.withColumn("_vf", F.when(F.col("_floor").isNull(), F.col("_u")).otherwise(F.greatest("_u", "_floor")))
    o = open_.select(key, F.col("scd_updated_at").alias("_open_u"))
    decide = b.join(o, key, "full_outer")
    starts = decide.filter(F.col("_u").isNotNull() & (F.col("_open_u").isNull() | (F.col("_u") > F.col("_open_u"))))
    ends = decide.filter(F.col("_open_u").isNotNull()).select(
        key,
        F.when(F.col("_u").isNotNull() & (F.col("_u") > F.col("_open_u")), F.col("_vf"))
        .when(F.col("_u").isNull() & F.lit(close_missing), run_ts)
        .alias("_end"),
    )
    reopened = open_.join(ends, key, "left").withColumn("valid_to", F.col("_end")).drop("_end")
    inserts = batch.join(starts.select(key, "_vf"), key).select(
        *batch_cols, run_ts.alias("dwh_load_time"), F.col("_vf").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        version_key(key, "_vf").alias("scd_id"), F.col(clock).alias("scd_updated_at"),
    )
    cols = history.columns
    return closed.select(*cols).unionByName(reopened.select(*cols)).unionByName(inserts.select(*cols))


def changes(history: DataFrame, key: str, column: str, order: str = "valid_from") -> DataFrame:
    """Versions whose ``column`` differs (NULL-safely) from the previous version's:
    key, previous value, new value and the version's ``order`` value."""
    w = Window.partitionBy(key).orderBy(order)
    prev = F.lag(column).over(w)
    first = F.row_number().over(w) == 1
    tagged = history.select(key, order, F.col(column).alias("_new"), prev.alias("_old"), first.alias("_first"))
    return tagged.filter(~F.col("_first") & ~F.col("_new").eqNullSafe(F.col("_old")))


def as_of(history: DataFrame, ts: Column) -> DataFrame:
    """Versions valid at ``ts``."""
    return history.filter((F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to"))))


def first_and_current(history: DataFrame, key: str, column: str) -> DataFrame:
    """Per key: ``column`` in the first version and in the open version."""
    return history.groupBy(key).agg(
        F.min_by(column, "valid_from").alias("first"),
        F.max_by(column, F.when(F.col("valid_to").isNull(), F.col("valid_from"))).alias("current"),
    )


def open_version_counts(history: DataFrame, key: str) -> DataFrame:
    """Keys with more than one open version."""
    return (
        history.filter(F.col("valid_to").isNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("open_versions"))
        .filter(F.col("open_versions") > 1)
    )


def value_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, ts: str) -> DataFrame:
    """Collapse deliveries into versions: a version starts at the first delivery of a
    key and at each delivery whose ``column`` differs (NULL-safely) from the previous
    one; ``valid_to`` is the next version's start."""
    w = Window.partitionBy(*keys).orderBy(*order)
    starts = df.withColumn("_prev", F.lag(column).over(w)).withColumn("_rn", F.row_number().over(w))
    starts = starts.filter((F.col("_rn") == 1) | ~F.col(column).eqNullSafe(F.col("_prev")))
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return starts.select(
        *keys, column, F.col(ts).alias("valid_from"),
        F.lead(ts).over(w2).alias("valid_to"),
    )
