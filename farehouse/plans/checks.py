"""The warehouse's declared and business checks, and the daily health report.

Rules mirror the declared tests of the staging views: not-null, uniqueness, parent
booking exists, accepted values (case-sensitive, warn only), value ranges, export
freshness, bookings without tickets or passengers, price spikes and ticket-volume
drops.  ``health_report`` runs them all and grades each rule pass, warn or error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.quality import (
    count_failures, not_null_failures, orphan_keys, recent_data, repeated_values, unaccepted_values,
)
from farehouse.operators.trailing import count_drop, mean_spike
from farehouse.plans.staging import CLEAN_VIEWS_CTE as _CTE
from farehouse.plans.staging import StagingViews, TEST_TICKET_PREFIX, clean_bookings, clean_passengers, clean_segments, clean_tickets
from farehouse.plans.star import Star
from farehouse.functions import starts_with_ci
from farehouse.sources.tables import Tables

# Declared not-null rules per staging view.
NOT_NULL_RULES = {
    "clean_bookings": ["booking_id", "booking_created_at"],
    "clean_tickets": ["ticket_id", "booking_id", "issued_at"],
    "clean_segments": ["segment_id", "booking_id", "departure_date_time"],
    "clean_passengers": ["passenger_id", "booking_id"],
}
# Declared unique id of each staging view.
UNIQUE_RULES = {
    "clean_bookings": "booking_id",
    "clean_tickets": "ticket_id",
    "clean_segments": "segment_id",
    "clean_passengers": "passenger_id",
}
# Declared accepted values (case-sensitive).
ACCEPTED_VALUES = [
    ("clean_bookings", "booking_status", ["confirmed", "pending", "canceled"]),
    ("clean_bookings", "booking_currency", ["EUR", "USD", "GBP", "CHF", "DKK", "SEK", "NOK", "PLN", "CZK"]),
    ("clean_segments", "travel_mode", ["flight", "train", "bus", "ferry"]),
    ("clean_passengers", "passenger_type", ["Adult", "Child", "Infant"]),
]
CHILD_VIEWS = ["clean_tickets", "clean_segments", "clean_passengers"]

FRESHNESS_AS_OF = "2025-12-31 12:00:00"
FRESHNESS_LIMIT_HOURS = 12.0
SPIKE_FACTOR, SPIKE_DAYS = 2.5, 7
DROP_RATIO, DROP_DAYS = 0.5, 8
ALERT_DAY = "2025-12-31"


def _views(s: StagingViews) -> dict[str, DataFrame]:
    return {
        "clean_bookings": s.bookings,
        "clean_tickets": s.tickets,
        "clean_segments": s.segments,
        "clean_passengers": s.passengers,
    }


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_violations(views: dict[str, DataFrame]) -> DataFrame:
    return _union([not_null_failures(views[t], t, cols) for t, cols in NOT_NULL_RULES.items()])


def unique_violations(views: dict[str, DataFrame]) -> DataFrame:
    return _union([repeated_values(views[t], t, c) for t, c in UNIQUE_RULES.items()])


def relationship_violations(views: dict[str, DataFrame]) -> DataFrame:
    parent = views["clean_bookings"]
    return _union([orphan_keys(views[t], t, "booking_id", parent, "booking_id") for t in CHILD_VIEWS])


def accepted_values_violations(views: dict[str, DataFrame]) -> DataFrame:
    return _union([unaccepted_values(views[t], t, c, vals) for t, c, vals in ACCEPTED_VALUES])


def range_violations(passengers: DataFrame, tickets: DataFrame) -> DataFrame:
    age = F.col("age")
    return count_failures(passengers, "clean_passengers", [("age", (age < 0) | (age > 120))]).unionByName(
        count_failures(tickets, "clean_tickets", [("booking_price", F.col("booking_price") < 0)])
    )


def bookings_without_tickets(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    ids = tickets.select("booking_id").filter(F.col("booking_id").isNotNull())
    return (
        bookings.filter(F.col("booking_id").isNotNull())
        .join(ids, "booking_id", "left_anti")
        .select("booking_id", "booking_created_at")
    )


def bookings_without_passengers(bookings: DataFrame, dim_tickets: DataFrame, dim_passengers: DataFrame) -> DataFrame:
    """Bookings none of whose dimension tickets has a bridge row.  A dimension ticket has
    bridge rows exactly when its booking has a dimension passenger, so the bridge itself
    is not built."""
    t = dim_tickets.select("booking_id").filter(F.col("booking_id").isNotNull())
    p = dim_passengers.select("booking_id").filter(F.col("booking_id").isNotNull())
    reachable = t.join(p, "booking_id", "left_semi")
    return (
        bookings.filter(F.col("booking_id").isNotNull())
        .join(reachable, "booking_id", "left_anti")
        .select("booking_id", "booking_created_at")
    )


def daily_price_sums(fact: DataFrame) -> DataFrame:
    return (
        fact.filter(F.col("booking_created_at").isNotNull() & F.col("booking_price").isNotNull())
        .groupBy(F.to_date("booking_created_at").alias("day"))
        .agg(F.sum("booking_price").alias("s"), F.count(F.lit(1)).alias("n"))
    )


def daily_ticket_counts(tickets: DataFrame) -> DataFrame:
    return (
        tickets.filter(F.col("issued_at").isNotNull())
        .groupBy(F.to_date("issued_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def price_spike_days(fact: DataFrame, as_of: str | None = None) -> DataFrame:
    """Days (or the single day ``as_of``) whose mean price spikes above the trailing mean."""
    sums = daily_price_sums(fact)
    if as_of is not None:
        day = F.lit(as_of).cast("date")
        sums = sums.filter((F.col("day") <= day) & (F.col("day") >= F.date_sub(day, SPIKE_DAYS)))
        return mean_spike(sums, SPIKE_DAYS, SPIKE_FACTOR).filter(F.col("day") == day)
    return mean_spike(sums, SPIKE_DAYS, SPIKE_FACTOR)


def ticket_volume_drop_days(tickets: DataFrame, as_of: str | None = None) -> DataFrame:
    """Days (or the single day ``as_of``) whose ticket count drops below the trailing mean."""
    counts = daily_ticket_counts(tickets)
    if as_of is not None:
        day = F.lit(as_of).cast("date")
        counts = counts.filter((F.col("day") <= day) & (F.col("day") >= F.date_sub(day, DROP_DAYS)))
        return count_drop(counts, DROP_DAYS, DROP_RATIO).filter(F.col("day") == day)
    return count_drop(counts, DROP_DAYS, DROP_RATIO)


def orphan_links(ticket_segments: DataFrame, ticket_passengers: DataFrame, tickets: DataFrame,
                 segments: DataFrame, passengers: DataFrame) -> DataFrame:
    """Delivered links whose ticket or other end is missing from the cleaned views."""
    known_tickets = tickets.select(F.col("ticket_id").alias("_tid")).distinct().withColumn("_t", F.lit(True))

    def one(links: DataFrame, other: str, name: str, others: DataFrame, other_id: str) -> DataFrame:
        pairs = (
            links.select(F.col("ticketId").alias("ticket_id"), F.col(other).alias("other_id"))
            .filter(F.col("ticket_id").isNotNull() & F.col("other_id").isNotNull())
            .filter(~starts_with_ci("ticket_id", TEST_TICKET_PREFIX))
            .distinct()
        )
        known_other = others.select(F.col(other_id).alias("_oid")).distinct().withColumn("_o", F.lit(True))
        j = (
            pairs.join(known_tickets, pairs["ticket_id"] == known_tickets["_tid"], "left")
            .join(known_other, F.col("other_id") == known_other["_oid"], "left")
        )
        return j.select(
            F.lit(name).alias("link_table"), "ticket_id", "other_id",
            F.col("_t").isNull().alias("missing_ticket"), F.col("_o").isNull().alias("missing_other"),
        ).filter(F.col("missing_ticket") | F.col("missing_other"))

    return one(ticket_segments, "segmentId", "ticket_segment", segments, "segment_id").unionByName(
        one(ticket_passengers, "passengerId", "ticket_passenger", passengers, "passenger_id")
    )


def health_report(s: StagingViews, star: Star) -> DataFrame:
    """Every rule with its failure count, severity and outcome."""
    return health_report_from(s, star.dim_tickets, star.dim_passengers)


def health_report_from(s: StagingViews, dim_tickets: DataFrame, dim_passengers: DataFrame) -> DataFrame:
    """The health report over given dimension tickets and passengers (for example the
    tables just written by the core job)."""
    views = _views(s)
    nn = not_null_violations(views).select(
        F.concat(F.lit("not_null:"), "table_name", F.lit("."), "column_name").alias("rule"), "failures",
        F.lit("error").alias("severity"),
    )
    uq_counts = unique_violations(views).groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("n"))
    uq_rules = s.bookings.sparkSession.createDataFrame(list(UNIQUE_RULES.items()), "table_name string, column_name string")
    uq = uq_rules.join(uq_counts, ["table_name", "column_name"], "left").select(
        F.concat(F.lit("unique:"), "table_name", F.lit("."), "column_name").alias("rule"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("failures"), F.lit("error").alias("severity"),
    )
    av_counts = accepted_values_violations(views).groupBy("table_name", "column_name").agg(F.sum("failures").alias("n"))
    av_rules = s.bookings.sparkSession.createDataFrame(
        [(t, c) for t, c, _ in ACCEPTED_VALUES], "table_name string, column_name string"
    )
    av = av_rules.join(av_counts, ["table_name", "column_name"], "left").select(
        F.concat(F.lit("accepted_values:"), "table_name", F.lit("."), "column_name").alias("rule"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("failures"), F.lit("warn").alias("severity"),
    )
    rel_counts = relationship_violations(views).groupBy("table_name").agg(F.sum("child_rows").alias("n"))
    rel_rules = s.bookings.sparkSession.createDataFrame([(t,) for t in CHILD_VIEWS], "table_name string")
    rel = rel_rules.join(rel_counts, "table_name", "left").select(
        F.concat(F.lit("relationships:"), "table_name", F.lit(".booking_id")).alias("rule"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("failures"), F.lit("error").alias("severity"),
    )
    no_tickets = bookings_without_tickets(s.bookings, s.tickets).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("bookings_have_tickets").alias("rule"), "failures", F.lit("error").alias("severity")
    )
    no_pax = bookings_without_passengers(s.bookings, dim_tickets, dim_passengers).agg(
        F.count(F.lit(1)).alias("failures")
    ).select(F.lit("bookings_have_passengers").alias("rule"), "failures", F.lit("error").alias("severity"))
    rules = _union([nn, uq, av, rel, no_tickets, no_pax])
    return rules.select(
        "rule", F.col("failures").cast("bigint").alias("failures"), "severity",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("outcome"),
    )


# ---------------------------------------------------------------- jobs

def not_null_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """NULL count per declared not-null rule."""
    return not_null_violations(_views(StagingViews(spark, root)))


def unique_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Values repeated under a declared uniqueness rule.

    The exports are dealt out by id once, which serves the views and the counts alike.  The
    number of partitions is fixed, so that Spark doesn't merge them: nearly every id is
    different, and a task holds all of its ids in memory."""
    t, parts = StagingViews(spark, root).tables, int(spark.conf.get("spark.sql.shuffle.partitions"))
    return unique_violations({
        "clean_bookings": clean_bookings(t.export_bookings.repartition(parts, "bookingid")),
        "clean_tickets": clean_tickets(t.export_tickets.repartition(parts, "ticketid")),
        "clean_segments": clean_segments(t.export_segments.repartition(parts, "segmentid")),
        "clean_passengers": clean_passengers(t.export_passengers.repartition(parts, "passengerid")),
    })


def relationship_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Child booking ids with no parent booking."""
    return relationship_violations(_views(StagingViews(spark, root)))


def accepted_values_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the declared accepted lists."""
    return accepted_values_violations(_views(StagingViews(spark, root)))


def range_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Passenger ages outside 0..120 and negative ticket prices."""
    s = StagingViews(spark, root)
    return range_violations(s.passengers, s.tickets)


def export_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    """Has a booking export arrived in the 12 hours before the check time?"""
    StagingViews(spark, root)
    return recent_data(Tables(spark, root).export_bookings, "exported_at", FRESHNESS_AS_OF, FRESHNESS_LIMIT_HOURS)


def bookings_without_tickets_job(spark: SparkSession, root: str) -> DataFrame:
    """Bookings with no ticket."""
    s = StagingViews(spark, root)
    return bookings_without_tickets(s.bookings, s.tickets)


def bookings_without_passengers_job(spark: SparkSession, root: str) -> DataFrame:
    """Bookings with no passenger reachable through a ticket."""
    star = Star(spark, root)
    return bookings_without_passengers(star.staging.bookings, star.dim_tickets, star.dim_passengers)


def price_spike_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Every day with a mean-price spike."""
    return price_spike_days(Star(spark, root).fact)


def price_spike_today_job(spark: SparkSession, root: str) -> DataFrame:
    """Price spike alert for the check day."""
    return price_spike_days(Star(spark, root).fact, as_of=ALERT_DAY)


def ticket_volume_drop_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Every day with a ticket-volume drop."""
    return ticket_volume_drop_days(StagingViews(spark, root).tickets)


def ticket_volume_drop_today_job(spark: SparkSession, root: str) -> DataFrame:
    """Ticket-volume alert for the check day."""
    return ticket_volume_drop_days(StagingViews(spark, root).tickets, as_of=ALERT_DAY)


def orphan_link_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered links pointing to missing tickets, legs or passengers."""
    s = StagingViews(spark, root)
    t = Tables(spark, root)
    return orphan_links(t.export_ticket_segments, t.export_ticket_passengers, s.tickets, s.segments, s.passengers)


# ---------------------------------------------------------------- reference SQL (DuckDB)

NOT_NULL_VIOLATIONS_SQL = "WITH " + _CTE + """
SELECT 'clean_bookings' AS table_name, 'booking_id' AS column_name, count(*) FILTER (WHERE booking_id IS NULL) AS failures FROM cb
UNION ALL SELECT 'clean_bookings', 'booking_created_at', count(*) FILTER (WHERE booking_created_at IS NULL) FROM cb
UNION ALL SELECT 'clean_tickets', 'ticket_id', count(*) FILTER (WHERE ticket_id IS NULL) FROM ct
UNION ALL SELECT 'clean_tickets', 'booking_id', count(*) FILTER (WHERE booking_id IS NULL) FROM ct
UNION ALL SELECT 'clean_tickets', 'issued_at', count(*) FILTER (WHERE issued_at IS NULL) FROM ct
UNION ALL SELECT 'clean_segments', 'segment_id', count(*) FILTER (WHERE segment_id IS NULL) FROM cs
UNION ALL SELECT 'clean_segments', 'booking_id', count(*) FILTER (WHERE booking_id IS NULL) FROM cs
UNION ALL SELECT 'clean_segments', 'departure_date_time', count(*) FILTER (WHERE departure_date_time IS NULL) FROM cs
UNION ALL SELECT 'clean_passengers', 'passenger_id', count(*) FILTER (WHERE passenger_id IS NULL) FROM cp
UNION ALL SELECT 'clean_passengers', 'booking_id', count(*) FILTER (WHERE booking_id IS NULL) FROM cp
"""

UNIQUE_VIOLATIONS_SQL = "WITH " + _CTE + """
SELECT 'clean_bookings' AS table_name, 'booking_id' AS column_name, booking_id AS value, count(*) AS occurrences
  FROM cb WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
UNION ALL SELECT 'clean_tickets', 'ticket_id', ticket_id, count(*) FROM ct GROUP BY ticket_id HAVING count(*) > 1
UNION ALL SELECT 'clean_segments', 'segment_id', segment_id, count(*) FROM cs GROUP BY segment_id HAVING count(*) > 1
UNION ALL SELECT 'clean_passengers', 'passenger_id', passenger_id, count(*) FROM cp GROUP BY passenger_id HAVING count(*) > 1
"""

RELATIONSHIP_VIOLATIONS_SQL = "WITH " + _CTE + """
SELECT 'clean_tickets' AS table_name, booking_id, count(*) AS child_rows FROM ct
  WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM cb WHERE booking_id IS NOT NULL) GROUP BY booking_id
UNION ALL SELECT 'clean_segments', booking_id, count(*) FROM cs
  WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM cb WHERE booking_id IS NOT NULL) GROUP BY booking_id
UNION ALL SELECT 'clean_passengers', booking_id, count(*) FROM cp
  WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM cb WHERE booking_id IS NOT NULL) GROUP BY booking_id
"""

ACCEPTED_VALUES_VIOLATIONS_SQL = "WITH " + _CTE + """
SELECT 'clean_bookings' AS table_name, 'booking_status' AS column_name, booking_status AS value, count(*) AS failures
  FROM cb WHERE booking_status NOT IN ('confirmed', 'pending', 'canceled') GROUP BY 3
UNION ALL SELECT 'clean_bookings', 'booking_currency', booking_currency, count(*) FROM cb
  WHERE booking_currency NOT IN ('EUR', 'USD', 'GBP', 'CHF', 'DKK', 'SEK', 'NOK', 'PLN', 'CZK') GROUP BY 3
UNION ALL SELECT 'clean_segments', 'travel_mode', travel_mode, count(*) FROM cs
  WHERE travel_mode NOT IN ('flight', 'train', 'bus', 'ferry') GROUP BY 3
UNION ALL SELECT 'clean_passengers', 'passenger_type', passenger_type, count(*) FROM cp
  WHERE passenger_type NOT IN ('Adult', 'Child', 'Infant') GROUP BY 3
"""

RANGE_VIOLATIONS_SQL = "WITH " + _CTE + """
SELECT 'clean_passengers' AS table_name, 'age' AS column_name, count(*) FILTER (WHERE age < 0 OR age > 120) AS failures FROM cp
UNION ALL SELECT 'clean_tickets', 'booking_price', count(*) FILTER (WHERE booking_price < 0) FROM ct
"""

EXPORT_FRESHNESS_SQL = """
SELECT max(exported_at) AS latest_export,
       date_diff('second', max(exported_at), TIMESTAMPTZ '2025-12-31 12:00:00+00') / 3600.0 AS age_hours,
       coalesce(date_diff('second', max(exported_at), TIMESTAMPTZ '2025-12-31 12:00:00+00') / 3600.0 <= 12, false) AS passed
FROM export_bookings
"""

BOOKINGS_WITHOUT_TICKETS_SQL = "WITH " + _CTE + """
SELECT booking_id, booking_created_at FROM cb
WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM ct WHERE booking_id IS NOT NULL)
"""

BOOKINGS_WITHOUT_PASSENGERS_SQL = "WITH " + _CTE + """,
br AS (SELECT dt.ticket_id, dp.passenger_id FROM dt JOIN dp ON dt.booking_id = dp.booking_id)
SELECT booking_id, booking_created_at FROM cb
WHERE booking_id IS NOT NULL
  AND booking_id NOT IN (SELECT dt.booking_id FROM dt JOIN br ON br.ticket_id = dt.ticket_id WHERE dt.booking_id IS NOT NULL)
"""

PRICE_SPIKE_DAYS_SQL = "WITH " + _CTE + """,
fb AS (SELECT CAST(timezone('UTC', booking_created_at) AS DATE) AS d, booking_price FROM fact
       WHERE booking_created_at IS NOT NULL),
days AS (SELECT DISTINCT d FROM fb),
m AS (SELECT days.d AS day,
             (SELECT CAST(sum(booking_price) AS DOUBLE) / count(*) FROM fb WHERE fb.d = days.d) AS today_avg,
             (SELECT CAST(sum(booking_price) AS DOUBLE) / count(*) FROM fb
               WHERE fb.d BETWEEN days.d - INTERVAL 7 DAY AND days.d - INTERVAL 1 DAY) AS hist_avg
      FROM days)
SELECT day, today_avg, hist_avg FROM m WHERE hist_avg IS NOT NULL AND today_avg > 2.5 * hist_avg
"""

TICKET_VOLUME_DROP_DAYS_SQL = "WITH " + _CTE + """,
c AS (SELECT CAST(timezone('UTC', issued_at) AS DATE) AS day, count(*) AS tickets FROM ct
      WHERE issued_at IS NOT NULL GROUP BY 1),
m AS (SELECT c.day, c.tickets,
             (SELECT avg(CAST(h.tickets AS DOUBLE)) FROM c h
               WHERE h.day BETWEEN c.day - INTERVAL 8 DAY AND c.day - INTERVAL 1 DAY) AS hist_avg
      FROM c)
SELECT day, tickets, hist_avg FROM m WHERE hist_avg IS NOT NULL AND tickets < 0.5 * hist_avg
"""

ORPHAN_LINK_REPORT_SQL = "WITH " + _CTE + """,
l AS (SELECT DISTINCT 'ticket_segment' AS link_table, ticketId AS ticket_id, segmentId AS other_id,
             segmentId NOT IN (SELECT segment_id FROM cs) AS missing_other
      FROM export_ticket_segments WHERE ticketId IS NOT NULL AND segmentId IS NOT NULL
        AND lower(substr(ticketId, 1, 3)) <> 'tck'
      UNION ALL
      SELECT DISTINCT 'ticket_passenger', ticketId, passengerId, passengerId NOT IN (SELECT passenger_id FROM cp)
      FROM export_ticket_passengers WHERE ticketId IS NOT NULL AND passengerId IS NOT NULL
        AND lower(substr(ticketId, 1, 3)) <> 'tck')
SELECT link_table, ticket_id, other_id, ticket_id NOT IN (SELECT ticket_id FROM ct) AS missing_ticket, missing_other
FROM l WHERE ticket_id NOT IN (SELECT ticket_id FROM ct) OR missing_other
"""
