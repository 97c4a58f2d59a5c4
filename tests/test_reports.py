"""Reports over whole tables against plain Python versions."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from farehouse.plans import checks, core_checks, restatement, schedule, star, warehouse
from farehouse.session import ensure_utc, work_dir
from farehouse.sources.tables import Tables
from tests import plain


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, spark, data_dir):
    ensure_utc(spark)
    return os.path.join(data_dir, request.param)


def test_restatement_matches_a_close_by_close_count(spark, root):
    tables = Tables(spark, root)
    records = [r for r in plain.rows(tables.export_bookings) if r["bookingid"] is not None]
    rates = {(r["currency_code"], r["date"]): r["rate_to_eur"] for r in plain.rows(tables.fx_rates)}

    def eur(b: dict) -> Decimal | None:
        known = [d for c, d in rates if c == b["userSelectedCurrency"] and d <= b["createdAt"].date()]
        rate = rates[b["userSelectedCurrency"], max(known)] if known and b["userSelectedCurrency"] != "EUR" else None
        return None if b["totalPrice"] is None else b["totalPrice"] * (1 if rate is None else rate)

    def figures(state: list[dict], month: date) -> tuple:
        some = [b for b in state if b["createdAt"] and plain.month_of(b["createdAt"]) == month]
        values = [v for v in map(eur, some) if v is not None]
        return len(some), sum(b["status"] == "canceled" for b in some), sum(values) if values else None

    final, expected = plain.clean_bookings(records), {}
    for month in sorted({plain.month_of(r["createdAt"]) for r in records if r["createdAt"]}):
        close = plain.month_of(month + timedelta(days=32))
        reported = figures(plain.clean_bookings([r for r in records if r["export_date"] <= close]), month)
        now = figures(final, month)
        if reported[0] or now[0]:
            expected[month] = (reported[0], now[0], reported[1], now[1], reported[2], now[2])
    got = restatement.monthly_kpi_restatement_job(spark, root).collect()
    assert {r.month: tuple(r)[1:7] for r in got} == expected and len(got) == len(expected)
    for r in got:
        if r.reported_gbv_eur and r.final_gbv_eur is not None:
            assert r.gbv_change_pct == pytest.approx(float(100 * (r.final_gbv_eur - r.reported_gbv_eur) / r.reported_gbv_eur))
        else:
            assert r.gbv_change_pct is None


def impact_by_hand(records: list[dict], ticket_segments: list[tuple], ticket_passengers: list[tuple]) -> set[tuple]:
    records = [r for r in records if r["bookingid"] and r["segmentid"] and not r["segmentid"].lower().startswith("seg")]
    delivered = plain.newest(records, ["bookingid", "segmentid", "exported_at", "file_name"], ["departuredatetime", "arrivaldatetime"]).values()
    legs: dict[str, dict[str, list]] = {}
    for r in sorted(delivered, key=lambda r: (r["exported_at"], r["file_name"])):
        times = (r["departuredatetime"], r["arrivaldatetime"])
        legs.setdefault(r["bookingid"], {}).setdefault(r["segmentid"], [times, times])[1] = times
    tickets: dict[str, set] = {}
    for t, s in ticket_segments:
        tickets.setdefault(s, set()).add(t)
    found = set()
    for booking, times in legs.items():
        for segment, (old, new) in times.items():
            if any(a and b and a != b for a, b in zip(old, new, strict=True)):
                broken = 0
                for other, (was, now) in times.items():
                    ways = [(old[0], was[1], new[0], now[1]), (was[0], old[1], now[0], new[1])]
                    broken += other != segment and any(all(w) and w[0] >= w[1] and w[2] < w[3] for w in ways)
                shift = int((new[0] - old[0]).total_seconds() / 60) if old[0] and new[0] else None
                aboard = {p for t, p in ticket_passengers if t in tickets.get(segment, ())}
                found.add((segment, booking, old[0], new[0], old[1], new[1], shift, len(aboard), broken))
    return found


def test_schedule_changes_match_a_plain_comparison(spark, root):
    links = [[tuple(r) for r in job(spark, root).collect()] for job in (star.linked_ticket_segment_job, star.linked_ticket_passenger_job)]
    expected = impact_by_hand(plain.rows(Tables(spark, root).export_segments), *links)
    got = schedule.schedule_change_impact_job(spark, root).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0


def test_schedule_changes_count_broken_connections(spark):
    # made-up bookings: every leg moves by up to five hours
    at = [datetime(2025, 5, 1) + timedelta(hours=h) for h in range(60)]
    records = []
    for b in range(40):
        for s in range(b % 6 + 1):
            for night in range(3):
                leave = s * 7 + (b * s * (night + 1)) % 6
                times = [at[leave], None if (b + s) % 11 == 0 else at[leave + 6]]
                records.append({"segmentid": f"L{b}-{s}", "bookingid": f"B{b}", "exported_at": at[night], "file_name": "f", "departuredatetime": times[0], "arrivaldatetime": times[1]})
    tickets, passengers = [("t1", "L5-1"), ("t2", "L5-1"), ("t2", "L5-2")], [("t1", "p1"), ("t2", "p1"), ("t2", "p2")]
    exports = spark.createDataFrame(records, "segmentid string, bookingid string, exported_at timestamp, file_name string, departuredatetime timestamp, arrivaldatetime timestamp")
    got = schedule.schedule_changes(exports, spark.createDataFrame(tickets, "ticket_id string, segment_id string"),
                                    spark.createDataFrame(passengers, "ticket_id string, passenger_id string"), work_dir(spark, "schedule-test")).collect()
    expected = impact_by_hand(records, tickets, passengers)
    assert {tuple(r) for r in got} == expected and sum(r.broken_connections for r in got) > 10 and max(r.affected_passengers for r in got) == 2


def test_core_rules_count_breaking_rows(spark, root):
    got = {r.rule: r for r in core_checks.core_health_report_job(spark, root).collect()}
    assert len(got) == 53 and Counter(r.severity for r in got.values()) == {"warn": 11, "error": 42}
    assert all(r.outcome == (r.severity if r.failures else "pass") for r in got.values())
    s = warehouse.StagingViews(spark, root)
    children = {"dim_tickets": (s.tickets, "ticket_id"), "dim_segments": (s.segments, "segment_id"), "dim_passengers": (s.passengers, "passenger_id")}
    bookings = {r["booking_id"] for r in plain.rows(s.bookings)}
    lists = {("dim_segments", "travel_mode"): {"flight", "train", "bus", "ferry"}, ("dim_passengers", "passenger_type"): {"Adult", "Child", "Infant"}}
    for table, (view, key) in children.items():
        rows = plain.rows(view)
        seen = Counter(r[key] for r in rows)
        rows = [r for r in rows if seen[r[key]] == 1]
        for column in core_checks.REQUIRED[table]:
            assert got[f"not_null:{table}.{column}"].failures == sum(r[column] is None for r in rows)
        assert got[f"unique:{table}.{key}"].failures == 0
        assert got[f"relationships:{table}.booking_id"].failures == sum(r["booking_id"] is not None and r["booking_id"] not in bookings for r in rows)
        for (name, column), accepted in lists.items():
            assert name != table or got[f"accepted_values:{table}.{column}"].failures == sum(r[column] is not None and r[column] not in accepted for r in rows)


def test_each_kind_of_rule_can_fail(spark):
    tables = {"child": spark.createDataFrame([("a", "x"), ("a", "y"), ("b", None), (None, "z"), (None, "z")], "id string, parent string"), "parent": spark.createDataFrame([("x",)], "parent string")}
    rules = [core_checks.Rule("not_null", "child", "id"), core_checks.Rule("unique", "child", "id"), core_checks.Rule("relationships", "child", "parent", "parent"),
             core_checks.Rule("accepted_values", "child", "parent", ("x", "y"), "warn"), core_checks.Rule("not_null", "parent", "parent")]
    got = {r.rule: (r.failures, r.outcome) for r in core_checks.check_tables(tables, rules).collect()}
    assert got == {"not_null:child.id": (2, "error"), "unique:child.id": (1, "error"), "relationships:child.parent": (3, "error"), "accepted_values:child.parent": (2, "warn"), "not_null:parent.parent": (0, "pass")}


def test_uniqueness_counts_keep_their_partitions(spark):
    """Each view is dealt out by its id once, in a number of partitions that Spark doesn't reduce."""
    ids = spark.createDataFrame([("a", "1"), ("a", "2"), ("a", "2"), ("b", "1"), (None, "1")], "id string, bookingid string")
    root = work_dir(spark, "test-uniqueness")
    delivery = "timestamp'2025-01-01' AS exported_at", "'f' AS file_name"
    ids.selectExpr("bookingid", *delivery).write.parquet(f"{root}/export_bookings.parquet")
    for name in ("ticket", "segment", "passenger"):
        ids.selectExpr(f"id AS {name}id", "bookingid", *delivery).write.parquet(f"{root}/export_{name}s.parquet")
    found = checks.unique_violations_job(spark, root)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("REPARTITION_BY_NUM") == 4
    assert {(r.table_name, r.value, r.occurrences) for r in found.collect()} == {(f"clean_{name}s", "a", 2) for name in ("ticket", "segment", "passenger")}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_core_tables_hold_the_staged_rows_once(spark, data_dir, data):
    root = os.path.join(data_dir, data)
    s, fresh = warehouse.StagingViews(spark, root), warehouse.StagingViews(spark, root)
    written = warehouse.refresh_star(spark, s, warehouse.TableWriter(spark, work_dir(spark, "once-test")))
    for name in ("bookings", "tickets", "segments", "passengers"):
        kept, expected = getattr(s, name), getattr(fresh, name)
        assert set(written[f"dim_{name}"].inputFiles()) <= set(kept.inputFiles())  # no second copy is written
        assert kept.exceptAll(expected).isEmpty() and expected.exceptAll(kept).isEmpty()
    for name, key in (("tickets", "ticket_id"), ("segments", "segment_id"), ("passengers", "passenger_id")):
        single = getattr(fresh, name).groupBy(key).count().where("count = 1").select(key)
        expected = getattr(fresh, name).join(single, key, "left_semi").select(*written[f"dim_{name}"].columns)
        assert written[f"dim_{name}"].exceptAll(expected).isEmpty() and expected.exceptAll(written[f"dim_{name}"]).isEmpty()
