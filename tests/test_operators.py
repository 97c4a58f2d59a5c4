"""Operators and models on small made-up rows, odd cases included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from farehouse.functions import title_case
from farehouse.operators.dedup import latest_per_key, split_repeated_keys
from farehouse.operators.incremental import newer_than, target_marks, upsert
from farehouse.plans.currency import convert_to_eur, rate_asof
from farehouse.plans.dimensions import apply_child_batch, daily_replay_sequential, replay_in_one_pass
from farehouse.plans.star import dim_date, segment_duration

T = dt.datetime
D = dt.date


def test_title_case_breaks_on_separators(spark):
    # Made-up names.
    names = ["anne-marie", "  o'BRIEN ", "VAN DIJK", "jean.luc/x_y", "ÖRN", None, "", "ß", "mcDonald"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(title_case("n")).collect()]
    assert got == ["Anne-Marie", "  O'Brien ", "Van Dijk", "Jean.Luc/X_Y", "Örn", None, "", "SS", "Mcdonald"]


def test_latest_per_key_null_is_oldest_and_null_keys_group(spark):
    rows = [("a", 1, None), ("a", None, 5), ("a", 1, 2), (None, 3, 1), (None, 4, 1)]
    df = spark.createDataFrame(rows, "k string, x int, y int")
    got = sorted(latest_per_key(df, ["k"], ["x", "y"]).collect(), key=lambda r: str(r.k))
    assert [tuple(r) for r in got] == [(None, 4, 1), ("a", 1, 2)]


def test_split_repeated_keys(spark):
    df = spark.createDataFrame([("t1", "b1"), ("t1", "b2"), ("t2", "b1")], "ticket_id string, booking_id string")
    unique, repeated = split_repeated_keys(df, "ticket_id")
    assert [tuple(r) for r in unique.collect()] == [("t2", "b1")]
    assert sorted(tuple(r) for r in repeated.collect()) == [("t1", "b1"), ("t1", "b2")]


def test_split_repeated_keys_shuffles_keys_only(spark, capsys):
    df = spark.range(20000).selectExpr("if(id < 2, 'same', cast(id as string)) AS k", "id AS v").unionByName(spark.sql("SELECT CAST(NULL AS string) AS k, -1L AS v"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")  # the keys as a whole are larger, those that repeat are not
    try:
        unique, repeated = split_repeated_keys(df, "k")
        unique.explain()
        repeated.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert unique.count() == 19999 and unique.where("k IS NULL").count() == 1 and {r.v for r in repeated.collect()} == {0, 1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_upsert_replaces_inserts_and_never_matches_null(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 2), ("c", 2), (None, 2)], "k string, v int")
    got = sorted((str(r.k), r.v) for r in upsert(target, batch, "k").collect())
    assert got == [("None", 1), ("None", 2), ("a", 2), ("b", 1), ("c", 2)]


def test_high_water_mark_nulls_compare_false(spark):
    target = spark.createDataFrame([(T(2025, 1, 2), T(2025, 1, 3))], "c timestamp, u timestamp")
    marks = target_marks(target, ["c", "u"])
    batch = spark.createDataFrame(
        [(T(2025, 1, 3), None), (T(2025, 1, 1), T(2025, 1, 4)), (None, None), (T(2025, 1, 2), T(2025, 1, 3))],
        "c timestamp, u timestamp")
    assert batch.filter(newer_than(marks)).count() == 2
    assert newer_than(target_marks(None, ["c"])) is None
    first, *_ = marks
    assert batch.filter(newer_than(marks | {"never_filled": None})).count() == 2
    assert batch.filter(newer_than({first: marks[first], "never_filled": None})).count() <= 2


def test_child_dimension_quarantines_ambiguous_ids(spark):
    batch = spark.createDataFrame(
        [("t1", "b1", T(2025, 7, 1)), ("t1", "b2", T(2025, 7, 1)), ("t2", "b1", T(2025, 7, 1))],
        "ticket_id string, booking_id string, dwh_loaddatetime timestamp")
    res = apply_child_batch(None, batch, "ticket_id")
    assert [r.ticket_id for r in res.target.collect()] == ["t2"]
    assert res.quarantine.count() == 2


def test_asof_rate_and_eur_fallbacks(spark):
    rates = spark.createDataFrame([
        (D(2025, 1, 6), "USD", Decimal("0.900000")), (D(2025, 1, 8), "USD", Decimal("0.950000")),
        (D(2025, 1, 10), "USD", None), (D(2025, 1, 6), "GBP", Decimal("1.200000")),
    ], "date date, currency_code string, rate_to_eur decimal(18,6)")
    bookings = spark.createDataFrame([
        ("exact", "USD", T(2025, 1, 8, 23), Decimal("10.00")),
        ("between", "USD", T(2025, 1, 9, 1), Decimal("10.00")),
        ("before", "USD", T(2025, 1, 5, 1), Decimal("10.00")),
        ("null-latest", "USD", T(2025, 2, 1, 1), Decimal("10.00")),
        ("open-end", "GBP", T(2025, 3, 1, 1), Decimal("10.00")),
        ("eur", "EUR", T(2025, 1, 9, 1), Decimal("10.00")),
        ("unknown", "usd", T(2025, 1, 9, 1), Decimal("10.00")),
        ("null-cur", None, T(2025, 1, 9, 1), Decimal("10.00")),
        ("null-price", "USD", T(2025, 1, 9, 1), None),
    ], "booking_id string, booking_currency string, booking_created_at timestamp, booking_price decimal(18,2)")
    asof = {r.booking_id: (r.rate_date, r.rate_to_eur) for r in rate_asof(bookings, rates).collect()}
    assert asof["exact"] == (D(2025, 1, 8), Decimal("0.950000"))
    assert asof["between"] == (D(2025, 1, 8), Decimal("0.950000"))
    assert asof["before"] == (None, None)
    assert asof["null-latest"] == (D(2025, 1, 10), None)
    assert asof["open-end"] == (D(2025, 1, 6), Decimal("1.200000"))
    eur = {r.booking_id: (r.booking_price_eur, r.rate_missing) for r in convert_to_eur(bookings, rates).collect()}
    assert eur["exact"] == (Decimal("9.50000000"), False)
    assert eur["before"] == (Decimal("10.00000000"), True)
    assert eur["null-latest"] == (Decimal("10.00000000"), True)
    assert eur["eur"] == (Decimal("10.00000000"), False)
    assert eur["unknown"] == (Decimal("10.00000000"), True)
    assert eur["null-cur"] == (Decimal("10.00000000"), True)
    assert eur["null-price"] == (None, False)


def test_calendar_weeks_start_on_sunday(spark):
    cal = {r.date_day: r for r in dim_date(spark, "2020-01-01", "2024-12-31").collect()}
    assert len(cal) == 1827
    assert cal[D(2021, 1, 1)].week_of_year == 0
    assert cal[D(2023, 1, 1)].week_of_year == 1 and cal[D(2023, 1, 1)].day_of_week_number == 1
    assert cal[D(2024, 2, 29)].month_name == "February" and cal[D(2024, 2, 29)].day_of_week_name == "Thursday"


def test_segment_duration_truncates_toward_zero(spark):
    df = spark.createDataFrame([
        ("s1", "b", "bus", T(2025, 1, 1, 10), T(2025, 1, 1, 10, 1, 59)),
        ("s2", "b", "bus", T(2025, 1, 1, 10), T(2025, 1, 1, 9, 58, 30)),
        ("s3", "b", "bus", None, T(2025, 1, 1, 9)),
    ], "segment_id string, booking_id string, travel_mode string, departure_date_time timestamp, arrival_date_time timestamp")
    got = {r.segment_id: r.duration_minutes for r in segment_duration(df).collect()}
    assert got == {"s1": 1, "s2": -1, "s3": None}


def _exports(spark, rows):
    return spark.createDataFrame(
        [(b, c, u, "EUR", "P", Decimal("1.00"), "confirmed", None, d, T(d.year, d.month, d.day, 2), f"{d}/f.json")
         for b, c, u, d in rows],
        "bookingid string, createdAt timestamp, updatedAt timestamp, userSelectedCurrency string, partnerIdOffer string, "
        "totalPrice decimal(18,2), status string, raw_meta string, export_date date, exported_at timestamp, file_name string")


def test_one_pass_replay_matches_runs(spark, tmp_path):
    # Made-up exports: late booking dropped, update kept, NULL id inserted twice.
    rows = [
        ("a", T(2025, 1, 1, 1), T(2025, 1, 1, 2), D(2025, 1, 2)),
        ("b", T(2025, 1, 2, 1), T(2025, 1, 2, 2), D(2025, 1, 3)),
        ("late", T(2024, 12, 1), T(2024, 12, 1), D(2025, 1, 4)),
        ("a", T(2025, 1, 1, 1), T(2025, 1, 3, 9), D(2025, 1, 4)),
        (None, T(2025, 1, 5), T(2025, 1, 5), D(2025, 1, 5)),
        (None, T(2025, 1, 6), T(2025, 1, 6), D(2025, 1, 6)),
    ]
    exports = _exports(spark, rows)
    exports.write.parquet(str(tmp_path / "export_bookings.parquet"))
    report, final, suspects = replay_in_one_pass(exports)
    assert suspects.count() == 0
    seq = daily_replay_sequential(spark, str(tmp_path), str(tmp_path / "work"))
    assert sorted(tuple(r) for r in report.collect()) == sorted(tuple(r) for r in seq.collect())
    assert {(r.export_date, r.dropped_by_mark) for r in report.collect()} >= {(D(2025, 1, 4), 1)}
    assert final.count() == 4


def test_one_pass_replay_flags_a_falling_mark(spark):
    rows = [
        ("a", T(2025, 1, 5), T(2025, 1, 5), D(2025, 1, 5)),
        ("a", T(2025, 1, 1), T(2025, 1, 6), D(2025, 1, 6)),
    ]
    _, _, suspects = replay_in_one_pass(_exports(spark, rows))
    assert suspects.count() == 1
