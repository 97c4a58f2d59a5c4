"""Type 2 history: the one-pass replay equals applying the runs one by one."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from farehouse.operators.scd2 import apply_run, open_version_counts, replay
from farehouse.plans.history import booking_history, passenger_history, ticket_fare_history
from farehouse.sources.tables import Tables

T = dt.datetime
D = dt.date

# Made-up booking versions per export day, covering: first insert, later update, equal
# and earlier update times (ignored), absence (closed), return with an old update time
# (starts at the close time), return with a new time, and a key seen once.
ROWS = [
    ("b1", 10, T(2025, 1, 1, 9), D(2025, 1, 1)),
    ("b1", 11, T(2025, 1, 2, 9), D(2025, 1, 2)),
    ("b1", 12, T(2025, 1, 2, 9), D(2025, 1, 3)),
    ("b1", 13, T(2025, 1, 1, 8), D(2025, 1, 4)),
    ("b1", 14, T(2025, 1, 2, 9), D(2025, 1, 6)),
    ("b1", 15, T(2025, 1, 6, 1), D(2025, 1, 7)),
    ("b2", 20, T(2025, 1, 3, 1), D(2025, 1, 3)),
    ("b2", 21, T(2025, 1, 5, 1), D(2025, 1, 5)),
    ("b3", 30, T(2025, 1, 7, 1), D(2025, 1, 7)),
]
DAYS = [D(2025, 1, d) for d in range(1, 9)]
SCHEMA = "booking_id string, price int, updated_at timestamp, _day date"


def _runs(spark):
    return spark.createDataFrame([(d, T(d.year, d.month, d.day, 5)) for d in DAYS], "_day date, _run_ts timestamp")


def _sequential(spark, close_missing):
    batches = spark.createDataFrame(ROWS, SCHEMA)
    history = None
    for d in DAYS:
        batch = batches.filter(F.col("_day") == F.lit(d)).drop("_day")
        run_ts = F.lit(T(d.year, d.month, d.day, 5)).cast("timestamp")
        history = apply_run(history, batch, "booking_id", "updated_at", run_ts, close_missing)
        history = spark.createDataFrame(history.collect(), history.schema)
    return history


def _rows(df):
    cols = ["booking_id", "price", "updated_at", "dwh_load_time", "valid_from", "valid_to", "scd_id", "scd_updated_at"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_replay_equals_sequential_with_hard_deletes(spark):
    got = replay(spark.createDataFrame(ROWS, SCHEMA), _runs(spark), "booking_id", "updated_at", True)
    assert _rows(got) == _rows(_sequential(spark, True))


def test_replay_shuffles_rows_once(spark, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        replay(spark.createDataFrame(ROWS, SCHEMA), _runs(spark), "booking_id", "updated_at", True).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert capsys.readouterr().out.count("hashpartitioning(booking_id") == 1


def test_replay_equals_sequential_for_delta_feed(spark):
    got = replay(spark.createDataFrame(ROWS, SCHEMA), _runs(spark), "booking_id", "updated_at", False)
    assert _rows(got) == _rows(_sequential(spark, False))


def test_expected_versions_of_one_key(spark):
    got = replay(spark.createDataFrame(ROWS, SCHEMA), _runs(spark), "booking_id", "updated_at", True)
    b1 = sorted((r.valid_from, r.valid_to, r.price) for r in got.filter("booking_id = 'b1'").collect())
    assert b1 == [
        (T(2025, 1, 1, 9), T(2025, 1, 2, 9), 10),
        (T(2025, 1, 2, 9), T(2025, 1, 5, 5), 11),   # closed when absent on day 5
        (T(2025, 1, 5, 5), T(2025, 1, 6, 1), 14),   # returns with an old time: starts at the close
        (T(2025, 1, 6, 1), T(2025, 1, 8, 5), 15),   # closed on day 8, the last run
    ]


def test_booking_history_has_one_open_version_per_key(spark, sf0001):
    exports = spark.read.parquet(f"{sf0001}/export_bookings.parquet")
    for close in (True, False):
        h = booking_history(exports, close)
        assert open_version_counts(h, "booking_id").count() == 0
        overlaps = h.alias("a").join(h.alias("b"), "booking_id").filter(
            (F.col("a.valid_from") < F.col("b.valid_from"))
            & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from")))
        )
        assert overlaps.count() == 0


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def test_fare_history_versions_only_on_change(spark):
    rows = [
        ("T-1", "B-1", "Economy", T(2025, 1, 1), "a.json"),
        ("T-1", "B-1", "Economy", T(2025, 1, 2), "b.json"),
        ("T-1", "B-1", None, T(2025, 1, 3), "c.json"),
        ("T-1", "B-1", None, T(2025, 1, 4), "d.json"),
        ("T-1", "B-1", "economy", T(2025, 1, 5), "e.json"),
        ("TCK-9", "B-1", "First", T(2025, 1, 1), "a.json"),
        ("T-2", None, "First", T(2025, 1, 1), "a.json"),
    ]
    df = spark.createDataFrame(rows, "ticketid string, bookingid string, fareClass string, exported_at timestamp, file_name string")
    got = sorted((tuple(r) for r in ticket_fare_history(df).collect()), key=_key)
    assert got == sorted([
        ("T-1", "B-1", "Economy", T(2025, 1, 1), T(2025, 1, 3)),
        ("T-1", "B-1", None, T(2025, 1, 3), T(2025, 1, 5)),
        ("T-1", "B-1", "economy", T(2025, 1, 5), None),
        ("T-2", None, "First", T(2025, 1, 1), None),
    ], key=_key)


def test_nightly_step_extends_the_replay(spark, sf0001):
    """Applying the last export day to the replay of the earlier days gives the replay of
    all days, with and without hard-delete tracking."""
    from farehouse.plans.history import BOOKING_HISTORY_COLUMNS, apply_booking_day

    exports = spark.read.parquet(f"{sf0001}/export_bookings.parquet")
    last = exports.agg(F.max("export_date")).first()[0]
    before = exports.filter(F.col("export_date") < F.lit(last))
    for close in (True, False):
        earlier = booking_history(before, close)
        earlier = spark.createDataFrame(earlier.collect(), earlier.schema)
        stepped = apply_booking_day(earlier, exports, last.isoformat(), close)
        full = booking_history(exports, close)
        assert sorted(stepped.select(*BOOKING_HISTORY_COLUMNS).collect(), key=_key) == \
            sorted(full.select(*BOOKING_HISTORY_COLUMNS).collect(), key=_key)


def test_fare_history_counts_a_repeated_ticket_once_per_delivery(spark):
    # Made-up deliveries: the second one holds the ticket twice, with different fare classes.
    rows = [("T1", "B1", "eco", "2025-01-01 00:00:00", "a"), ("T1", "B1", "flex", "2025-01-02 00:00:00", "b"), ("T1", "B1", None, "2025-01-02 00:00:00", "b"),
            ("T1", "B1", "flex", "2025-01-03 00:00:00", "c")]
    exports = spark.createDataFrame(rows, "ticketid string, bookingid string, fareClass string, exported_at string, file_name string").withColumn(
        "exported_at", F.col("exported_at").cast("timestamp"))
    for order in ("file_name", "fareClass"):
        got = ticket_fare_history(exports.orderBy(order)).orderBy("valid_from").collect()
        assert [(r.fare_class, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [("eco", 1, 2), ("flex", 2, None)]


def test_histories_deal_out_the_records_once(spark, sf0001):
    tables = Tables(spark, sf0001)
    for versions, key in ((booking_history(tables.export_bookings), "bookingid"), (passenger_history(tables.export_passengers), "passengerid")):
        plan = versions._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"Exchange hashpartitioning\((?:bookingid|passengerid|booking_id|passenger_id)#", plan)) == 1, key
