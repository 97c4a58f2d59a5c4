"""Ingest jobs against the export tables: every valid file's records are loaded."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farehouse.plans import ingest
from farehouse.session import work_dir
from farehouse.sources.exports import entity_records, parse_exports, unconverted_values
from farehouse.sources.extracts import read_extract, write_extract

ENTITY_TABLES = {
    "bookings": "export_bookings", "tickets": "export_tickets", "segments": "export_segments",
    "passengers": "export_passengers", "ticket_segment": "export_ticket_segments",
    "ticket_passenger": "export_ticket_passengers",
}


def _valid_files(spark, root):
    files = spark.read.parquet(os.path.join(root, "export_files.parquet")).select("file_name", "body").toPandas()
    ok = []
    for name, body in zip(files.file_name, files.body):
        try:
            json.loads(body)
            ok.append(name)
        except ValueError:
            pass
    return ok


def _expected(spark, root, files):
    out = {}
    for entity, table in ENTITY_TABLES.items():
        df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
        out[entity] = df.filter(F.col("file_name").isin(files)).count()
    return out


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_daily_ingest_loads_every_valid_file_of_the_day(spark, root):
    files = spark.read.parquet(os.path.join(root, "export_files.parquet"))
    day_files = [r[0] for r in files.filter(F.col("export_date") == F.lit(ingest.INGEST_DAY).cast("date"))
                 .select("file_name").collect()]
    valid = [f for f in _valid_files(spark, root) if f in day_files]
    got = {r.entity: r.rows_loaded for r in ingest.daily_ingest(
        spark, files, ingest.INGEST_DAY, ingest.INGEST_LOAD_TS, work_dir(spark, "test_ingest")).collect()}
    assert got == _expected(spark, root, valid)


def test_backfill_counts_per_file(spark, root):
    files = spark.read.parquet(os.path.join(root, "export_files.parquet"))
    valid = set(_valid_files(spark, root))
    report = {r.file_name: r for r in ingest.backfill(spark, files, "20260101T000000Z", work_dir(spark, "test_backfill")).collect()}
    assert {n for n, r in report.items() if r.valid} == valid
    for name, r in report.items():
        want = _expected(spark, root, [name]) if r.valid else dict.fromkeys(ENTITY_TABLES, 0)
        assert {e: r[e] for e in ENTITY_TABLES} == want


def test_schema_drift_lists_missing_and_extra_fields(spark):
    # Made-up export bodies.
    bodies = [
        ("2025-01-01/a.json", '{"bookings": [{"bookingid": "B1", "createdAt": null, "channel": "x"}]}'),
        ("2025-01-01/b.json", '{"bookings": []}'),
        ("2025-01-01/c.json", '{"bookings": [{"bookingid": "B1"'),
    ]
    df = spark.createDataFrame(bodies, "file_name string, body string").withColumn("export_date", F.lit("2025-01-01").cast("date"))
    got = {r.file_name: (r.missing_fields, r.extra_fields) for r in ingest.schema_drift(df).collect()}
    assert got == {"2025-01-01/a.json": (
        ["partnerIdOffer", "raw_meta", "status", "totalPrice", "updatedAt", "userSelectedCurrency"], ["channel"])}


def test_redelivered_names_the_first_delivery(spark):
    import datetime as dt
    rows = [("d1/a.json", dt.datetime(2025, 1, 1, 3), "X"), ("d2/a_r.json", dt.datetime(2025, 1, 2, 3), "X"),
            ("d2/b.json", dt.datetime(2025, 1, 2, 3), "Y"), ("d1/z.json", dt.datetime(2025, 1, 1, 3), "X")]
    df = spark.createDataFrame(rows, "file_name string, received_at timestamp, body string")
    got = sorted(tuple(r) for r in ingest.redelivered(df).collect())
    assert got == [("d1/z.json", "d1/a.json"), ("d2/a_r.json", "d1/a.json")]


# Made-up export bodies: one has values of the wrong type, the others are no single JSON object.
ODD_VALUES = ('{"exported_at": "2025-12-30T01:00:00Z", "bookings": [{"bookingid": "B1", "totalPrice": "n/a", "channel": "x", "Channel": "y"},'
              ' {"bookingid": "B2", "totalPrice": 1234567890123456.78, "bookingId": "other"}],'
              ' "passengers": [{"passengerid": "P1", "age": "30"}, {"passengerid": "P2", "age": 30.5}]}')
NOT_ONE_OBJECT = ["{'bookings': []}", '{"bookings": []} more', '{"bookings": []}{"bookings": []}', '{"bookings": [{"bookingid": "B1"',
                  '{"bookings": [{"bookingid": "B1"}]', '{"bookings": []}]', "[]", '"text"', "null", "", None]


@pytest.fixture
def odd_files(spark):
    rows = [(f"2025-12-30/{i}.json", body) for i, body in enumerate([ODD_VALUES, *NOT_ONE_OBJECT])]
    return spark.createDataFrame(rows, "file_name string, body string").withColumn("export_date", F.lit("2025-12-30").cast("date"))


def test_values_of_the_wrong_type_cost_no_record(spark, odd_files):
    parsed = parse_exports(odd_files)
    assert [r.file_name for r in parsed.filter("valid").collect()] == ["2025-12-30/0.json"]
    bookings = {r.bookingid: r.totalPrice for r in entity_records(parsed, "bookings").collect()}
    assert bookings == {"B1": None, "B2": Decimal("1234567890123456.78")}
    assert {r.passengerid: r.age for r in entity_records(parsed, "passengers").collect()} == {"P1": 30, "P2": None}
    assert sorted((r.entity, r.field, r.value) for r in unconverted_values(parsed).collect()) == [
        ("bookings", "totalPrice", "n/a"), ("passengers", "age", "30.5")]


def test_backfill_keeps_fields_that_differ_by_case(spark, odd_files):
    folder = work_dir(spark, "test_backfill_case")
    report = ingest.backfill(spark, odd_files, "run", folder).filter("valid").collect()
    assert [(r.bookings, r.passengers) for r in report] == [(2, 2)]
    saved = spark.read.parquet(f"{folder}/run_id=run/bookings").orderBy("bookingid").collect()
    assert [(r.bookingid, r.bookingId_, r.Channel, r.channel_) for r in saved] == [("B1", None, "y", "x"), ("B2", "other", None, None)]


def test_extract_reads_back_unchanged(spark):
    rows = [("00123", Decimal("1234567890123456.78"), 'a "b", ü'), ("00124", None, None)]
    written = spark.createDataFrame(rows, "bookingid string, totalPrice decimal(18,2), status string")
    path = write_extract(written, work_dir(spark, "test_extract"), "bookings", "2025-12-30")
    got = read_extract(spark, path, "bookings").orderBy("bookingid").select(*written.columns)
    assert [tuple(r) for r in got.collect()] == rows
