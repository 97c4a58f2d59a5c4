"""Jobs that go on from stored tables, against plain Python replays of the same records."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from farehouse.operators.state import StoredState
from farehouse.plans import late_bookings, nightly, nightly_history, staging
from farehouse.session import ensure_utc, work_dir
from farehouse.sources.exports import entity_records, parse_exports
from farehouse.sources.tables import Tables
from tests import plain


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    ensure_utc(spark)
    return Tables(spark, os.path.join(data_dir, request.param))


def test_upsert_leaves_untouched_parts_alone(spark):
    state = StoredState(spark, work_dir(spark, "state-test"), parts=8)
    for name, batch in (("1", [(str(i), 0) for i in range(100)] + [(None, 0)]), ("2", [("7", 1), ("new", 1)]), ("3", [(None, 2)])):
        run = state.begin(name)
        run.upsert("t", run.store("batch", spark.createDataFrame(batch, "k string, v int")), "k")
        before = {part: folder for part, folder, _ in state.folders().get("t", [])}
        run.commit()
        after = {part: folder for part, folder, _ in state.folders()["t"]}
        assert name == "1" or 6 <= sum(before.get(p) == f for p, f in after.items()) < 8
    got = {(r.k, r.v) for r in state.read("t").collect()}
    assert got == {(str(i), int(i == 7)) for i in range(100)} | {("new", 1), (None, 0), (None, 2)}
    unfinished = state.begin("4")  # without a commit, the state stays as it was
    unfinished.upsert("t", unfinished.store("batch", spark.createDataFrame([("7", 9)], "k string, v int")), "k")
    assert state.runs() == ["1", "2", "3"] and state.read("t").where("v = 9").count() == 0
    wider = state.begin("5")  # columns follow the batch, on the parts that keep their files, too
    wider.upsert("t", wider.store("batch", spark.createDataFrame([("8", 5, "x")], "k string, v long, w string")), "k")
    wider.commit()
    got = {r.k: (r.v, r.w) for r in state.read("t").where("k is not null").collect()}
    assert got["8"] == (5, "x") and got["7"] == (1, None) and len(got) == 101


def test_a_small_night_rewrites_no_part_of_a_dimension(spark):
    state, parts, first = StoredState(spark, work_dir(spark, "night-test"), parts=4), [], [(str(i), "a") for i in range(40)]
    nights = {"2025-01-01": [*first, ("twice", "a"), ("twice", "b")], "2025-01-02": [("7", "b"), ("new", "b")], "2025-01-03": [("7", "c"), ("8", "c")],
              "2025-01-04": [(str(i), "d") for i in range(20)]}
    expected: dict = {}
    for night, rows in nights.items():
        run = state.begin(night)
        records = spark.createDataFrame([(*r, datetime(2025, 1, 1), "f") for r in rows], "ticketid string, bookingid string, exported_at timestamp, file_name string")
        nightly.merge_children(run, "tickets", records, f"{night} 00:00:00")
        assert run.highest("dim_tickets", ["dwh_loaddatetime", "booking_id"]) == {"dwh_loaddatetime": datetime.fromisoformat(night), "booking_id": max(b for _, b in rows if _ != "twice")}
        run.commit()
        expected |= {t: b for t, b in rows if t != "twice"}
        assert sorted((r.ticket_id, r.booking_id) for r in state.read("dim_tickets").collect()) == sorted(expected.items())
        parts.append({(part, folder) for part, folder, _ in state.folders()["dim_tickets"] if part >= 0})
    assert parts[0] == parts[1] == parts[2] and len(parts[0]) == 4
    assert not parts[0] & parts[3]  # many new rows are merged into the parts
    assert state.read("quarantine_tickets").count() == 2


def test_nightly_runs_match_a_plain_replay(spark, tables, tmp_path):
    for r in tables.export_files.collect():
        os.makedirs(tmp_path / str(r.export_date), exist_ok=True)
        (tmp_path / r.file_name).write_text(r.body)
    days = sorted({r.export_date for r in tables.export_files.select("export_date").collect()})
    names = {"bookings": tables.export_bookings, "tickets": tables.export_tickets, "segments": tables.export_segments, "passengers": tables.export_passengers}
    state = StoredState(spark, work_dir(spark, "nightly-test"), parts=2)
    nightly.first_load(state, names, days[0])
    got = plain.rows(nightly.nightly_runs(spark, str(tmp_path), state))

    parsed = parse_exports(tables.export_files).cache()
    loads = [(plain.midnight_after(days[0] - timedelta(days=1)), {e: [r for r in plain.rows(df) if r["export_date"] < days[0]] for e, df in names.items()})]
    by_day = {e: plain.rows(entity_records(parsed, e, ["file_name", "export_date"])) for e in names}
    loads += [(plain.midnight_after(d), {e: [r for r in rows if r["export_date"] == d] for e, rows in by_day.items()}) for d in days]
    bookings: dict = {}
    children: dict[str, dict] = {"tickets": {}, "segments": {}, "passengers": {}}
    for number, (load_ts, records) in enumerate(loads):
        marks = [max((b[c] for b, _ in bookings.values() if b[c]), default=None) for c in ("createdAt", "updatedAt")]
        for b in plain.clean_bookings(records["bookings"]):
            if number == 0 or any(b[c] and m and b[c] > m for c, m in zip(("createdAt", "updatedAt"), marks, strict=True)):
                bookings[b["bookingid"] or ("none", number)] = (b, load_ts)
        for entity, (key, prefix) in {"tickets": ("ticketid", "tck"), "segments": ("segmentid", "seg"), "passengers": ("passengerid", "pax")}.items():
            kept = [r for r in records[entity] if r[key] and not r[key].lower().startswith(prefix)]
            pairs = list({(r[key], r["bookingid"]) for r in kept})
            children[entity] |= _single(pairs)
    expected = []
    counts = {e: {} for e in children}
    for entity, ids in children.items():
        for b in ids.values():
            counts[entity][b] = counts[entity].get(b, 0) + 1
    for b, load_ts in bookings.values():
        if b["status"] is not None and b["partnerIdOffer"] is not None and b["totalPrice"] is not None:
            n = [counts[e].get(b["bookingid"], 0) if b["bookingid"] else 0 for e in children]
            expected.append((b["bookingid"], b["createdAt"], b["totalPrice"], *n, load_ts, loads[-1][0]))
    columns = ["booking_id", "booking_created_at", "booking_price", "ticket_count", "segment_count_per_booking", "passenger_count", "booking_loaded_at", "dwh_loaddatetime"]
    assert sorted((tuple(r[c] for c in columns) for r in got), key=plain.lowest_first) == sorted(expected, key=plain.lowest_first)
    # a repeated night changes nothing; the checks and the report of bad files are stored
    folders = state.folders()
    nightly.nightly_runs(spark, str(tmp_path), state)
    assert state.folders() == folders and state.read("core_checks").count() == 47 and state.read("mart_monthly").count() == 40
    assert spark.read.parquet(f"{state.folder}/rejected").count() == parsed.where("not valid").count()


def _single(pairs: list[tuple]) -> dict:
    seen: dict = {}
    for i, _ in pairs:
        seen[i] = seen.get(i, 0) + 1
    return {i: b for i, b in pairs if seen[i] == 1}


def test_history_step_equals_replay_and_repeats_safely(spark, tables):
    exports, state = tables.export_bookings, StoredState(spark, work_dir(spark, "history-test"))
    first = plain.rows(nightly_history.booking_history_step(exports, state))
    assert nightly_history.replay_differences(state, exports) == 0
    assert plain.rows(nightly_history.booking_history_step(exports, state)) == first
    night = datetime.combine(max(r["export_date"] for r in plain.rows(exports.select("export_date"))), datetime.min.time()) + timedelta(hours=5)
    earlier = {(r["booking_id"], r["valid_from"]): r for r in plain.rows(nightly_history.booking_history(exports.filter(f"export_date < '{night.date()}'")))}
    for r in first:
        change = r.pop("step_change")
        old = earlier.get((r["booking_id"], r["valid_from"]))
        assert change == ("inserted" if old is None else "kept" if old == r else "closed")
        assert change != "closed" or (old["valid_to"] is None and old | {"valid_to": r["valid_to"]} == r)
    assert {r["booking_id"] for r in first} == {r["booking_id"] for r in plain.rows(nightly_history.booking_history(exports))}


def test_late_merge_matches_a_plain_fold(spark, tables):
    exports = tables.export_bookings
    records = plain.rows(exports)
    dimension: dict = {}
    for day in sorted({r["export_date"] for r in records}):
        for b in plain.clean_bookings([r for r in records if r["export_date"] == day]):
            old = dimension.get(b["bookingid"])
            newer = old is None or any(b[c] is not None and b[c] > (old[0][c] or datetime(1900, 1, 1)) for c in ("createdAt", "updatedAt"))
            if b["bookingid"] is not None and newer:
                dimension[b["bookingid"]] = (b, plain.midnight_after(day))
    fields = ["bookingid", "createdAt", "updatedAt", "userSelectedCurrency", "partnerIdOffer", "totalPrice", "status", "raw_meta"]
    expected = {(*[b[f] for f in fields], load_ts) for b, load_ts in dimension.values()}
    state = StoredState(spark, work_dir(spark, "late-test"), parts=3)
    late_bookings.merge_late(exports.filter("export_date < '2025-09-10'"), state, days_at_once=150)  # a job that stopped
    got = late_bookings.merge_late(exports, state, days_at_once=50)
    assert got.columns == staging.CLEAN_BOOKING_COLUMNS and {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    written = plain.newest(plain.rows(state.read(late_bookings.WRITTEN)), ["booking_id"], ["dwh_loaddatetime"])
    assert {tuple(r[c] for c in got.columns) for r in written.values()} == expected
    runs = state.runs()
    late_bookings.merge_late(exports, state)
    assert state.runs() == runs
