"""Staging views: renamed, test-free, deduplicated export records.

Each export record may arrive many times (re-exports of a changed booking, exact copies
inside a file, re-delivered files).  The staging views keep one row per business key:

* bookings: the newest version per ``bookingid`` (created, then updated, then export
  time, then file name; NULL is oldest);
* tickets, segments and passengers: one row per (id, booking id), the latest delivery,
  after dropping NULL ids and test records whose id starts with ``tck``, ``seg`` or
  ``pax`` in any letter case;
* rates: a plain projection, repeated rows kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farehouse.functions import starts_with_ci, title_case, to_ts
from farehouse.operators.dedup import latest_per_key
from farehouse.session import ensure_utc
from farehouse.sources.exports import ENTITY_SCHEMAS
from farehouse.sources.tables import Tables

# Load time stamped on the staging views when no run time is given.
DEFAULT_LOAD_TS = "2026-01-01 00:00:00"

# Test-record id prefixes, compared in any letter case.
TEST_TICKET_PREFIX = "tck"
TEST_SEGMENT_PREFIX = "seg"
TEST_PASSENGER_PREFIX = "pax"

BOOKING_FIELDS = [
    "bookingid", "createdAt", "updatedAt", "userSelectedCurrency", "partnerIdOffer",
    "totalPrice", "status", "raw_meta",
]
TICKET_FIELDS = ["ticketid", "bookingid", "bookingPrice", "bookingCurrency", "vendorCode", "issuedAt", "fareClass"]
SEGMENT_FIELDS = [
    "segmentid", "bookingid", "carriername", "departuredatetime", "arrivaldatetime",
    "travelmode", "origin", "destination",
]
PASSENGER_FIELDS = ["passengerid", "bookingid", "type", "firstName", "lastName", "age"]

CLEAN_BOOKING_COLUMNS = [
    "booking_id", "booking_created_at", "booking_updated_at", "booking_currency",
    "partner_id_offer", "booking_price", "booking_status", "raw_meta", "dwh_loaddatetime",
]
CLEAN_TICKET_COLUMNS = [
    "ticket_id", "booking_id", "booking_price", "booking_currency", "vendor_code",
    "issued_at", "fare_class", "dwh_loaddatetime",
]
CLEAN_SEGMENT_COLUMNS = [
    "segment_id", "booking_id", "carrier_name", "departure_date_time", "arrival_date_time",
    "travel_mode", "origin", "destination", "dwh_loaddatetime",
]
CLEAN_PASSENGER_COLUMNS = [
    "passenger_id", "booking_id", "first_name", "last_name", "passenger_type", "age",
    "dwh_loaddatetime",
]


def _ts(load_ts) -> Column:
    return load_ts if isinstance(load_ts, Column) else to_ts(load_ts)


def _present(df: DataFrame, fields: list[str]) -> DataFrame:
    """Select ``fields``; a field missing from an older export schema reads as NULL."""
    types = {f.name: f.dataType for ddl in ENTITY_SCHEMAS.values() for f in T.StructType.fromDDL(ddl)}
    cols = []
    for name in fields:
        cols.append(F.col(name) if name in df.columns else F.lit(None).cast(types[name]).alias(name))
    return df.select(*cols, "exported_at", "file_name")


def _drop_test_ids(df: DataFrame, id_col: str, prefix: str | None) -> DataFrame:
    kept = df.filter(F.col(id_col).isNotNull())
    if prefix:
        kept = kept.filter(~starts_with_ci(id_col, prefix))
    return kept


def clean_bookings(exports: DataFrame, load_ts=DEFAULT_LOAD_TS, with_status: bool = True, wide: Sequence[str] = ("raw_meta",)) -> DataFrame:
    """Newest version of each booking, renamed.  ``with_status=False`` builds the view
    of exports that predate the status field (the column is left out).  ``wide`` names large
    columns that many readers skip; a reader of all columns passes none, which shuffles less."""
    fields = BOOKING_FIELDS if with_status else [f for f in BOOKING_FIELDS if f != "status"]
    latest = latest_per_key(
        _present(exports, fields), ["bookingid"], ["createdAt", "updatedAt", "exported_at", "file_name"], wide
    )
    cols = [
        F.col("bookingid").alias("booking_id"),
        F.col("createdAt").alias("booking_created_at"),
        F.col("updatedAt").alias("booking_updated_at"),
        F.col("userSelectedCurrency").alias("booking_currency"),
        F.col("partnerIdOffer").alias("partner_id_offer"),
        F.col("totalPrice").cast("decimal(18,2)").alias("booking_price"),
    ]
    if with_status:
        cols.append(F.col("status").alias("booking_status"))
    cols += [F.col("raw_meta"), _ts(load_ts).alias("dwh_loaddatetime")]
    return latest.select(*cols)


def _latest_child(df: DataFrame, id_col: str, prefix: str | None) -> DataFrame:
    kept = _drop_test_ids(df, id_col, prefix)
    return latest_per_key(kept, [id_col, "bookingid"], ["exported_at", "file_name"])


def clean_tickets(exports: DataFrame, load_ts=DEFAULT_LOAD_TS, test_prefix: str | None = TEST_TICKET_PREFIX) -> DataFrame:
    """One row per (ticket, booking): the latest delivery.  A ticket id under two
    bookings keeps two rows."""
    latest = _latest_child(_present(exports, TICKET_FIELDS), "ticketid", test_prefix)
    return latest.select(
        F.col("ticketid").alias("ticket_id"),
        F.col("bookingid").alias("booking_id"),
        F.col("bookingPrice").cast("decimal(18,2)").alias("booking_price"),
        F.col("bookingCurrency").alias("booking_currency"),
        F.col("vendorCode").alias("vendor_code"),
        F.col("issuedAt").alias("issued_at"),
        F.col("fareClass").alias("fare_class"),
        _ts(load_ts).alias("dwh_loaddatetime"),
    )


def clean_segments(exports: DataFrame, load_ts=DEFAULT_LOAD_TS, test_prefix: str | None = TEST_SEGMENT_PREFIX) -> DataFrame:
    """One row per (segment, booking): the latest delivery."""
    latest = _latest_child(_present(exports, SEGMENT_FIELDS), "segmentid", test_prefix)
    return latest.select(
        F.col("segmentid").alias("segment_id"),
        F.col("bookingid").alias("booking_id"),
        F.col("carriername").alias("carrier_name"),
        F.col("departuredatetime").alias("departure_date_time"),
        F.col("arrivaldatetime").alias("arrival_date_time"),
        F.col("travelmode").alias("travel_mode"),
        "origin",
        "destination",
        _ts(load_ts).alias("dwh_loaddatetime"),
    )


def clean_passengers(exports: DataFrame, load_ts=DEFAULT_LOAD_TS, test_prefix: str | None = TEST_PASSENGER_PREFIX) -> DataFrame:
    """One row per (passenger, booking): the latest delivery, names title-cased."""
    latest = _latest_child(_present(exports, PASSENGER_FIELDS), "passengerid", test_prefix)
    return latest.select(
        F.col("passengerid").alias("passenger_id"),
        F.col("bookingid").alias("booking_id"),
        title_case("firstName").alias("first_name"),
        title_case("lastName").alias("last_name"),
        F.col("type").alias("passenger_type"),
        F.col("age").cast("bigint").alias("age"),
        _ts(load_ts).alias("dwh_loaddatetime"),
    )


def clean_rates(fx_rates: DataFrame) -> DataFrame:
    """Date, currency code and EUR rate, every row kept."""
    return fx_rates.select("date", "currency_code", F.col("rate_to_eur").cast("decimal(18,6)").alias("rate_to_eur"))


class StagingViews:
    """The five staging views over the tables of one root, built lazily once."""

    def __init__(self, spark: SparkSession, root: str, load_ts=DEFAULT_LOAD_TS):
        ensure_utc(spark)
        self.tables = Tables(spark, root)
        self.load_ts = load_ts
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def keep(self, name: str, written: DataFrame) -> DataFrame:
        """Read a view from the tables that hold its rows from now on, instead of computing it for every reader."""
        self._cache[name] = written
        return written

    @property
    def bookings(self) -> DataFrame:
        return self._get("bookings", lambda: clean_bookings(self.tables.export_bookings, self.load_ts))

    @property
    def tickets(self) -> DataFrame:
        return self._get("tickets", lambda: clean_tickets(self.tables.export_tickets, self.load_ts))

    @property
    def segments(self) -> DataFrame:
        return self._get("segments", lambda: clean_segments(self.tables.export_segments, self.load_ts))

    @property
    def passengers(self) -> DataFrame:
        return self._get("passengers", lambda: clean_passengers(self.tables.export_passengers, self.load_ts))

    @property
    def rates(self) -> DataFrame:
        return self._get("rates", lambda: clean_rates(self.tables.fx_rates))


# ---------------------------------------------------------------- jobs

def clean_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of bookings over every export record."""
    return StagingViews(spark, root).bookings


def clean_tickets_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of tickets over every export record."""
    return StagingViews(spark, root).tickets


def clean_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of journey legs over every export record."""
    return StagingViews(spark, root).segments


def clean_passengers_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of passengers over every export record."""
    return StagingViews(spark, root).passengers


def clean_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of exchange rates."""
    return StagingViews(spark, root).rates


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLEAN_BOOKINGS_SQL = """
SELECT bookingid AS booking_id, createdAt AS booking_created_at, updatedAt AS booking_updated_at,
       userSelectedCurrency AS booking_currency, partnerIdOffer AS partner_id_offer,
       CAST(totalPrice AS DECIMAL(18,2)) AS booking_price, status AS booking_status, raw_meta,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS dwh_loaddatetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY bookingid ORDER BY createdAt DESC NULLS LAST,
         updatedAt DESC NULLS LAST, exported_at DESC NULLS LAST, file_name DESC NULLS LAST,
         userSelectedCurrency DESC NULLS LAST, partnerIdOffer DESC NULLS LAST, totalPrice DESC NULLS LAST,
         status DESC NULLS LAST, raw_meta DESC NULLS LAST) AS rn
  FROM export_bookings)
WHERE rn = 1
"""

CLEAN_TICKETS_SQL = """
SELECT ticketid AS ticket_id, bookingid AS booking_id, CAST(bookingPrice AS DECIMAL(18,2)) AS booking_price,
       bookingCurrency AS booking_currency, vendorCode AS vendor_code, issuedAt AS issued_at,
       fareClass AS fare_class, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS dwh_loaddatetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticketid, bookingid ORDER BY exported_at DESC NULLS LAST,
         file_name DESC NULLS LAST, bookingPrice DESC NULLS LAST, bookingCurrency DESC NULLS LAST, vendorCode DESC NULLS LAST, issuedAt DESC NULLS LAST, fareClass DESC NULLS LAST) AS rn
  FROM export_tickets WHERE ticketid IS NOT NULL AND lower(substr(ticketid, 1, 3)) <> 'tck')
WHERE rn = 1
"""

CLEAN_SEGMENTS_SQL = """
SELECT segmentid AS segment_id, bookingid AS booking_id, carriername AS carrier_name,
       departuredatetime AS departure_date_time, arrivaldatetime AS arrival_date_time,
       travelmode AS travel_mode, origin, destination,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS dwh_loaddatetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY segmentid, bookingid ORDER BY exported_at DESC NULLS LAST,
         file_name DESC NULLS LAST, carriername DESC NULLS LAST, departuredatetime DESC NULLS LAST, arrivaldatetime DESC NULLS LAST, travelmode DESC NULLS LAST, origin DESC NULLS LAST, destination DESC NULLS LAST) AS rn
  FROM export_segments WHERE segmentid IS NOT NULL AND lower(substr(segmentid, 1, 3)) <> 'seg')
WHERE rn = 1
"""

# DuckDB has no word-aware title case, so the names are compared in tests/ against
# the Python rule; this reference covers every other column of the view.
CLEAN_PASSENGERS_KEYS_SQL = """
SELECT passengerid AS passenger_id, bookingid AS booking_id, type AS passenger_type, age,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS dwh_loaddatetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY passengerid, bookingid ORDER BY exported_at DESC NULLS LAST,
         file_name DESC NULLS LAST, type DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST, age DESC NULLS LAST) AS rn
  FROM export_passengers WHERE passengerid IS NOT NULL AND lower(substr(passengerid, 1, 3)) <> 'pax')
WHERE rn = 1
"""

CLEAN_RATES_SQL = """
SELECT date, currency_code, CAST(rate_to_eur AS DECIMAL(18,6)) AS rate_to_eur FROM fx_rates
"""

# Ties left after the ordering columns are broken by the other columns (NULL lowest),
# as the Spark views do.
# Common table expressions of the four cleaned views, for reference SQL of later layers:
# cb (bookings), ct (tickets), cs (segments), cp (passengers, names not title-cased).
CLEAN_VIEWS_CTE = """
cb AS (
  SELECT bookingid AS booking_id, createdAt AS booking_created_at, updatedAt AS booking_updated_at,
         userSelectedCurrency AS booking_currency, partnerIdOffer AS partner_id_offer,
         CAST(totalPrice AS DECIMAL(18,2)) AS booking_price, status AS booking_status, raw_meta
  FROM (SELECT *, row_number() OVER (PARTITION BY bookingid ORDER BY createdAt DESC NULLS LAST,
               updatedAt DESC NULLS LAST, exported_at DESC NULLS LAST, file_name DESC NULLS LAST,
         userSelectedCurrency DESC NULLS LAST, partnerIdOffer DESC NULLS LAST, totalPrice DESC NULLS LAST,
         status DESC NULLS LAST, raw_meta DESC NULLS LAST) AS rn
        FROM export_bookings) WHERE rn = 1),
ct AS (
  SELECT ticketid AS ticket_id, bookingid AS booking_id, CAST(bookingPrice AS DECIMAL(18,2)) AS booking_price,
         bookingCurrency AS booking_currency, vendorCode AS vendor_code, issuedAt AS issued_at, fareClass AS fare_class
  FROM (SELECT *, row_number() OVER (PARTITION BY ticketid, bookingid ORDER BY exported_at DESC NULLS LAST,
               file_name DESC NULLS LAST, bookingPrice DESC NULLS LAST, bookingCurrency DESC NULLS LAST, vendorCode DESC NULLS LAST, issuedAt DESC NULLS LAST, fareClass DESC NULLS LAST) AS rn
        FROM export_tickets WHERE ticketid IS NOT NULL AND lower(substr(ticketid, 1, 3)) <> 'tck') WHERE rn = 1),
cs AS (
  SELECT segmentid AS segment_id, bookingid AS booking_id, carriername AS carrier_name,
         departuredatetime AS departure_date_time, arrivaldatetime AS arrival_date_time, travelmode AS travel_mode,
         origin, destination
  FROM (SELECT *, row_number() OVER (PARTITION BY segmentid, bookingid ORDER BY exported_at DESC NULLS LAST,
               file_name DESC NULLS LAST, carriername DESC NULLS LAST, departuredatetime DESC NULLS LAST, arrivaldatetime DESC NULLS LAST, travelmode DESC NULLS LAST, origin DESC NULLS LAST, destination DESC NULLS LAST) AS rn
        FROM export_segments WHERE segmentid IS NOT NULL AND lower(substr(segmentid, 1, 3)) <> 'seg') WHERE rn = 1),
cp AS (
  SELECT passengerid AS passenger_id, bookingid AS booking_id, type AS passenger_type, age
  FROM (SELECT *, row_number() OVER (PARTITION BY passengerid, bookingid ORDER BY exported_at DESC NULLS LAST,
               file_name DESC NULLS LAST, type DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST, age DESC NULLS LAST) AS rn
        FROM export_passengers WHERE passengerid IS NOT NULL AND lower(substr(passengerid, 1, 3)) <> 'pax') WHERE rn = 1),
dt AS (SELECT * FROM ct WHERE ticket_id IN (SELECT ticket_id FROM ct GROUP BY ticket_id HAVING count(*) = 1)),
ds AS (SELECT * FROM cs WHERE segment_id IN (SELECT segment_id FROM cs GROUP BY segment_id HAVING count(*) = 1)),
dp AS (SELECT * FROM cp WHERE passenger_id IN (SELECT passenger_id FROM cp GROUP BY passenger_id HAVING count(*) = 1)),
fact AS (
  SELECT b.booking_id, b.booking_created_at, b.booking_price,
         CAST((SELECT count(DISTINCT ticket_id) FROM ct WHERE ct.booking_id = b.booking_id) AS BIGINT) AS ticket_count,
         CAST((SELECT count(DISTINCT segment_id) FROM cs WHERE cs.booking_id = b.booking_id) AS BIGINT) AS segment_count_per_booking,
         CAST((SELECT count(DISTINCT passenger_id) FROM cp WHERE cp.booking_id = b.booking_id) AS BIGINT) AS passenger_count
  FROM cb b
  WHERE b.booking_status IS NOT NULL AND b.partner_id_offer IS NOT NULL AND b.booking_price IS NOT NULL)
"""
