"""Star schema: calendar, child dimensions, bridges, booking fact and derived attributes.

Child dimensions hold one row per id; a ticket, segment or passenger id that the
staging view holds under more than one booking is ambiguous and set aside.  Bridges
pair every ticket of a booking with every passenger (or leg) of the same booking, as
the warehouse defines them; the ``linked_*`` variants keep only the links the export
actually delivered.  Child counts of the fact are aggregated per booking before the
join, so the fact never fans out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions import json_pair_key, starts_with_ci, to_ts
from farehouse.operators.dedup import latest_per_key
from farehouse.plans.staging import CLEAN_VIEWS_CTE as _CTE
from farehouse.plans.staging import DEFAULT_LOAD_TS, TEST_PASSENGER_PREFIX, TEST_SEGMENT_PREFIX, TEST_TICKET_PREFIX, StagingViews
from farehouse.session import ensure_utc
from farehouse.sources.exports import with_json_object
from farehouse.sources.tables import Tables

CALENDAR_START = "2020-01-01"
CALENDAR_END = "2028-12-31"


# ---------------------------------------------------------------- dimensions

def ids_of_several_bookings(exports: DataFrame, id_field: str) -> DataFrame:
    """Ids whose records name more than one booking; records without a booking count as one of their own."""
    named = F.count("bookingid")
    spread = (F.min("bookingid") != F.max("bookingid")) | ((named > 0) & (named < F.count(F.lit(1))))
    return exports.filter(F.col(id_field).isNotNull()).groupBy(id_field).agg(spread.alias("_spread")).filter("_spread").select(id_field)


def ids_of_one_booking(exports: DataFrame, id_field: str, test_prefix: str, id_col: str) -> DataFrame:
    """(id, booking_id) of every row of a child dimension, straight from the export records.

    An id belongs to the dimension if all its records name one booking, or all none."""
    kept = exports.filter(F.col(id_field).isNotNull() & ~starts_with_ci(id_field, test_prefix))
    found = kept.groupBy(F.col(id_field).alias(id_col)).agg(
        F.min("bookingid").alias("booking_id"), F.max("bookingid").alias("_last"), F.count("bookingid").alias("_named"), F.count(F.lit(1)).alias("_rows"))
    return found.filter((F.col("_named") == 0) | ((F.col("_named") == F.col("_rows")) & (F.col("booking_id") == F.col("_last")))).select(id_col, "booking_id")


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per calendar day with its attributes.

    ``week_of_year`` counts weeks starting on Sunday, 0 before the year's first Sunday;
    ``day_of_week_number`` is 1 for Sunday.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date_day")
    )
    d = F.col("date_day")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.quarter(d).alias("quarter"),
        ((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int").alias("week_of_year"),
        F.dayofweek(d).alias("day_of_week_number"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.date_format(d, "yyyy-MM-dd").alias("full_date_string"),
    )


def dim_partners(partners: DataFrame) -> DataFrame:
    """Latest loaded row of each partner."""
    latest = latest_per_key(partners, ["partner_id"], ["dwh_load_time"])
    return latest.select(
        "partner_id", "partner_name", "partner_type", "country",
        F.col("createdAt").alias("created_at"), "dwh_load_time",
    )


# ---------------------------------------------------------------- bridges

def bridge(tickets: DataFrame, others: DataFrame, other_id: str) -> DataFrame:
    """Every (ticket, other) pair that shares a non-NULL booking id."""
    t = tickets.filter(F.col("booking_id").isNotNull()).select("ticket_id", "booking_id")
    o = others.filter(F.col("booking_id").isNotNull()).select(other_id, "booking_id")
    return t.join(o, "booking_id").select("ticket_id", other_id)


def linked_bridge(links: DataFrame, link_other: str, tickets: DataFrame, others: DataFrame, other_id: str) -> DataFrame:
    """Delivered links whose ticket and other end exist as dimension rows of one booking."""
    pairs = (
        links.select(F.col("ticketId").alias("ticket_id"), F.col(link_other).alias(other_id))
        .filter(F.col("ticket_id").isNotNull() & F.col(other_id).isNotNull())
        .distinct()
    )
    t = tickets.select("ticket_id", F.col("booking_id").alias("_tb"))
    o = others.select(other_id, F.col("booking_id").alias("_ob"))
    return (
        pairs.join(t, "ticket_id")
        .join(o, other_id)
        .filter(F.col("_tb") == F.col("_ob"))
        .select("ticket_id", other_id)
    )


def bridge_keys(bridge_rows: DataFrame, left: str = "ticket_id", right: str = "passenger_id") -> DataFrame:
    """Stable surrogate key of each bridge row (MD5 of the JSON pair of its ids)."""
    return bridge_rows.select(left, right, json_pair_key(left, right).alias("bridge_key"))


# ---------------------------------------------------------------- fact

def _child_counts(clean: DataFrame, id_col: str, name: str) -> DataFrame:
    # (id, booking_id) is unique in a cleaned view and ids are non-NULL there, so a
    # plain count equals the distinct count and needs no distinct aggregation.
    return (
        clean.filter(F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.count(id_col).alias(name))
    )


def fact_booking(bookings: DataFrame, tickets: DataFrame, segments: DataFrame, passengers: DataFrame,
                 load_ts=DEFAULT_LOAD_TS, extra: Sequence[Column] = ()) -> DataFrame:
    """Valid bookings (status, partner and price all present) with their child counts and
    the ``extra`` columns of the bookings."""
    valid = bookings.filter(
        F.col("booking_status").isNotNull()
        & F.col("partner_id_offer").isNotNull()
        & F.col("booking_price").isNotNull()
    ).select("booking_id", "booking_created_at", "booking_price", *extra)
    named = [c for c in valid.columns if c not in ("booking_id", "booking_created_at", "booking_price")]
    counts = [
        _child_counts(tickets, "ticket_id", "ticket_count"),
        _child_counts(segments, "segment_id", "segment_count_per_booking"),
        _child_counts(passengers, "passenger_id", "passenger_count"),
    ]
    out = valid
    for c in counts:
        out = out.join(c, "booking_id", "left")
    return out.select(
        "booking_id", "booking_created_at", "booking_price",
        F.coalesce("ticket_count", F.lit(0)).cast("bigint").alias("ticket_count"),
        F.coalesce("segment_count_per_booking", F.lit(0)).cast("bigint").alias("segment_count_per_booking"),
        F.coalesce("passenger_count", F.lit(0)).cast("bigint").alias("passenger_count"),
        *named,
        (load_ts if not isinstance(load_ts, str) else to_ts(load_ts)).alias("dwh_loaddatetime"),
    )


# ---------------------------------------------------------------- derived attributes

META_SCHEMA = "map<string,string>"


def booking_meta_flat(bookings: DataFrame) -> DataFrame:
    """``source`` and ``device`` read from the raw metadata JSON object text."""
    return with_json_object(bookings, "raw_meta", META_SCHEMA, "_meta").select(
        "booking_id",
        F.col("_meta")["source"].alias("source"),
        F.col("_meta")["device"].alias("device"),
    )


def segment_duration(segments: DataFrame) -> DataFrame:
    """Minutes from departure to arrival, truncated toward zero; negative when the
    arrival precedes the departure."""
    secs = F.unix_seconds("arrival_date_time") - F.unix_seconds("departure_date_time")
    minutes = F.when(secs >= 0, F.floor(secs / 60)).otherwise(F.ceil(secs / 60))
    return segments.select("segment_id", "booking_id", "travel_mode", minutes.cast("bigint").alias("duration_minutes"))


def vendor_issue_delay(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per vendor: tickets, mean, min and max minutes from booking creation to issue."""
    b = bookings.filter(F.col("booking_id").isNotNull()).select("booking_id", "booking_created_at")
    t = tickets.filter(F.col("booking_id").isNotNull()).select("booking_id", "vendor_code", "issued_at")
    delay = (F.unix_micros("issued_at") - F.unix_micros("booking_created_at")) / F.lit(60_000_000.0)
    rows = t.join(b, "booking_id").select("vendor_code", delay.alias("d")).filter(F.col("d").isNotNull())
    return rows.groupBy("vendor_code").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("d").alias("avg_delay_minutes"),
        F.min("d").alias("min_delay_minutes"),
        F.max("d").alias("max_delay_minutes"),
        F.count(F.when(F.col("d") < 0, 1)).alias("negative_delays"),
    )


class Star:
    """The ids of the child dimensions with their bookings, the two bridges and the fact over one root."""

    def __init__(self, spark: SparkSession, root: str, load_ts=DEFAULT_LOAD_TS):
        self.staging = StagingViews(spark, root, load_ts)
        self.spark = spark
        self.load_ts = load_ts

    @property
    def dim_tickets(self) -> DataFrame:
        return ids_of_one_booking(self.staging.tables.export_tickets, "ticketid", TEST_TICKET_PREFIX, "ticket_id")

    @property
    def dim_segments(self) -> DataFrame:
        return ids_of_one_booking(self.staging.tables.export_segments, "segmentid", TEST_SEGMENT_PREFIX, "segment_id")

    @property
    def dim_passengers(self) -> DataFrame:
        return ids_of_one_booking(self.staging.tables.export_passengers, "passengerid", TEST_PASSENGER_PREFIX, "passenger_id")

    @property
    def bridge_ticket_passenger(self) -> DataFrame:
        return bridge(self.dim_tickets, self.dim_passengers, "passenger_id")

    @property
    def bridge_ticket_segment(self) -> DataFrame:
        return bridge(self.dim_tickets, self.dim_segments, "segment_id")

    @property
    def fact(self) -> DataFrame:
        s = self.staging
        return fact_booking(s.bookings, s.tickets, s.segments, s.passengers, self.load_ts)


# ---------------------------------------------------------------- jobs

def fact_booking_job(spark: SparkSession, root: str) -> DataFrame:
    """Booking fact over every export record."""
    return Star(spark, root).fact


def bridge_ticket_passenger_job(spark: SparkSession, root: str) -> DataFrame:
    """Ticket-passenger pairs of each booking."""
    return Star(spark, root).bridge_ticket_passenger


def bridge_ticket_segment_job(spark: SparkSession, root: str) -> DataFrame:
    """Ticket-leg pairs of each booking."""
    return Star(spark, root).bridge_ticket_segment


def linked_ticket_passenger_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered ticket-passenger links between dimension rows of one booking."""
    star = Star(spark, root)
    links = Tables(spark, root).export_ticket_passengers
    return linked_bridge(links, "passengerId", star.dim_tickets, star.dim_passengers, "passenger_id")


def linked_ticket_segment_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered ticket-leg links between dimension rows of one booking."""
    star = Star(spark, root)
    links = Tables(spark, root).export_ticket_segments
    return linked_bridge(links, "segmentId", star.dim_tickets, star.dim_segments, "segment_id")


def bridge_surrogate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate key of every ticket-passenger bridge row."""
    return bridge_keys(Star(spark, root).bridge_ticket_passenger)


def dim_partners_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest row of each offer partner."""
    ensure_utc(spark)
    return dim_partners(Tables(spark, root).partners)


def booking_meta_flat_job(spark: SparkSession, root: str) -> DataFrame:
    """Source and device of each booking."""
    return booking_meta_flat(StagingViews(spark, root).bookings)


def segment_duration_job(spark: SparkSession, root: str) -> DataFrame:
    """Travel time of every leg."""
    return segment_duration(StagingViews(spark, root).segments)


def vendor_issue_delay_job(spark: SparkSession, root: str) -> DataFrame:
    """Ticket issue delay per vendor."""
    s = StagingViews(spark, root)
    return vendor_issue_delay(s.tickets, s.bookings)


# ---------------------------------------------------------------- reference SQL (DuckDB)


FACT_BOOKING_SQL = "WITH " + _CTE + """
SELECT booking_id, booking_created_at, booking_price, ticket_count, segment_count_per_booking, passenger_count,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS dwh_loaddatetime
FROM fact
"""

BRIDGE_TICKET_PASSENGER_SQL = "WITH " + _CTE + """
SELECT dt.ticket_id, dp.passenger_id FROM dt JOIN dp ON dt.booking_id = dp.booking_id
"""

BRIDGE_TICKET_SEGMENT_SQL = "WITH " + _CTE + """
SELECT dt.ticket_id, ds.segment_id FROM dt JOIN ds ON dt.booking_id = ds.booking_id
"""

LINKED_TICKET_PASSENGER_SQL = "WITH " + _CTE + """
SELECT DISTINCT l.ticketId AS ticket_id, l.passengerId AS passenger_id
FROM export_ticket_passengers l
JOIN dt ON dt.ticket_id = l.ticketId
JOIN dp ON dp.passenger_id = l.passengerId AND dp.booking_id = dt.booking_id
"""

LINKED_TICKET_SEGMENT_SQL = "WITH " + _CTE + """
SELECT DISTINCT l.ticketId AS ticket_id, l.segmentId AS segment_id
FROM export_ticket_segments l
JOIN dt ON dt.ticket_id = l.ticketId
JOIN ds ON ds.segment_id = l.segmentId AND ds.booking_id = dt.booking_id
"""

BRIDGE_SURROGATE_KEYS_SQL = "WITH " + _CTE + """
SELECT dt.ticket_id, dp.passenger_id, md5('["' || dt.ticket_id || '","' || dp.passenger_id || '"]') AS bridge_key
FROM dt JOIN dp ON dt.booking_id = dp.booking_id
"""

BOOKING_META_FLAT_SQL = "WITH " + _CTE + """,
m AS (SELECT booking_id, CASE WHEN json_valid(raw_meta) THEN raw_meta END AS j FROM cb)
SELECT booking_id,
       CASE WHEN json_type(j) = 'OBJECT' THEN j ->> '$.source' END AS source,
       CASE WHEN json_type(j) = 'OBJECT' THEN j ->> '$.device' END AS device
FROM m
"""

SEGMENT_DURATION_SQL = "WITH " + _CTE + """
SELECT segment_id, booking_id, travel_mode,
       CAST(trunc(date_diff('second', departure_date_time, arrival_date_time) / 60.0) AS BIGINT) AS duration_minutes
FROM cs
"""

VENDOR_ISSUE_DELAY_SQL = "WITH " + _CTE + """,
d AS (SELECT ct.vendor_code, date_diff('second', cb.booking_created_at, ct.issued_at) / 60.0 AS m
      FROM ct JOIN cb ON ct.booking_id = cb.booking_id
      WHERE ct.issued_at IS NOT NULL AND cb.booking_created_at IS NOT NULL)
SELECT vendor_code, count(*) AS tickets, avg(m) AS avg_delay_minutes, min(m) AS min_delay_minutes,
       max(m) AS max_delay_minutes, count(*) FILTER (WHERE m < 0) AS negative_delays
FROM d GROUP BY vendor_code
"""

DIM_PARTNERS_SQL = """
SELECT partner_id, partner_name, partner_type, country, createdAt AS created_at, dwh_load_time
FROM (SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY dwh_load_time DESC) AS rn FROM partners)
WHERE rn = 1
"""
