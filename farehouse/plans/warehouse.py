"""Warehouse jobs that write tables: staging refresh, star-schema refresh, the health
check and the nightly build that chains every layer in dependency order.

Tables are written under the session's shared checkpoint folder (one folder per run);
every job returns a small report DataFrame read back from what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.plans import checks, currency, history, marts, staging, star
from farehouse.plans.staging import StagingViews
from farehouse.session import stored, together, work_dir
from farehouse.sources.tables import Tables

STAGING_VIEWS = ["clean_bookings", "clean_tickets", "clean_segments", "clean_passengers", "clean_rates"]


def _count(df: DataFrame, name_col: str, name: str, count_col: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def publish_staging(spark: SparkSession, s: StagingViews) -> DataFrame:
    """Register the five staging views in the session and count their rows."""
    views = dict(zip(STAGING_VIEWS, [s.bookings, s.tickets, s.segments, s.passengers, s.rates]))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return _union([_count(spark.table(n), "view_name", n) for n in STAGING_VIEWS])


class TableWriter:
    """Writes named tables under one folder and reads them back."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.written: list[str] = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)  # ids and hashes take half the space
        self.written.append(name)
        return self.spark.read.parquet(path)

    def counts(self, names: list[str] | None = None) -> DataFrame:
        names = names or self.written
        return _union([_count(self.spark.read.parquet(f"{self.folder}/{n}"), "table_name", n) for n in names])


def refresh_star(spark: SparkSession, s: StagingViews, out: TableWriter) -> dict[str, DataFrame]:
    """Full load of dimensions, calendar, bridges and fact; repeated child ids go to
    quarantine tables.  Dimensions are written first.  With the quarantine tables they hold all
    rows of the staging views, so bridges, fact and all later readers of ``s`` start from them."""
    def bookings() -> DataFrame:
        return s.keep("bookings", out.write("dim_bookings", staging.clean_bookings(s.tables.export_bookings, s.load_ts, wide=())))

    def child(view: str, exports: DataFrame, id_field: str, clean: Callable[..., DataFrame]) -> DataFrame:
        # the few repeated ids are set aside in the export records, so the rows are shuffled and written once
        repeated = stored(star.ids_of_several_bookings(exports, id_field), work_dir(spark, "repeated-ids"), view)
        dimension = out.write(f"dim_{view}", clean(exports.join(repeated, id_field, "left_anti"), s.load_ts))
        s.keep(view, dimension.unionByName(out.write(f"quarantine_dim_{view}", clean(exports.join(repeated, id_field, "left_semi"), s.load_ts))))
        return dimension

    names = ["dim_bookings", "dim_tickets", "dim_segments", "dim_passengers", "dim_date"]
    written = dict(zip(names, together(
        bookings,
        lambda: child("tickets", s.tables.export_tickets, "ticketid", staging.clean_tickets),
        lambda: child("segments", s.tables.export_segments, "segmentid", staging.clean_segments),
        lambda: child("passengers", s.tables.export_passengers, "passengerid", staging.clean_passengers),
        lambda: out.write("dim_date", star.dim_date(spark))), strict=True))
    tickets = written["dim_tickets"]
    written["fact_booking"], written["bridge_ticket_passenger"], written["bridge_ticket_segment"] = together(
        lambda: out.write("fact_booking", star.fact_booking(s.bookings, s.tickets, s.segments, s.passengers, s.load_ts)),
        lambda: out.write("bridge_ticket_passenger", star.bridge(tickets, written["dim_passengers"], "passenger_id")),
        lambda: out.write("bridge_ticket_segment", star.bridge(tickets, written["dim_segments"], "segment_id")))
    return written


STAR_TABLES = ["dim_bookings", "dim_tickets", "dim_segments", "dim_passengers", "dim_date",
               "bridge_ticket_passenger", "bridge_ticket_segment", "fact_booking"]


def nightly_build(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Every layer in dependency order: staging, rate and booking/passenger histories,
    dimensions, calendar, bridges, fact, EUR fact, marts, KPIs and the health check.
    Returns one row per written table with its step number and row count."""
    s = StagingViews(spark, root)
    t = Tables(spark, root)
    out = TableWriter(spark, folder)
    steps: list[tuple[int, str]] = []

    def put(step: int, name: str, df: DataFrame) -> DataFrame:
        steps.append((step, name))
        return out.write(name, df)

    s.keep("rates", put(1, "stage_rates", s.rates))
    put(2, "rate_history", history.rate_history(t.fx_rates))
    put(2, "booking_status_history", history.booking_history(t.export_bookings, True))
    put(2, "passenger_history", history.passenger_history(t.export_passengers))
    written = refresh_star(spark, s, out)
    steps += [(3, n) for n in STAR_TABLES]
    eur = put(4, "bookings_in_eur", currency.convert_to_eur(s.bookings, s.rates))
    fact = written["fact_booking"]
    # the EUR fact and the three marts all start from the same counts per booking
    active = stored(marts.booking_child_counts(marts.with_eur_price(fact, eur), written["dim_tickets"], written["dim_passengers"]), folder, "work/active_bookings")
    put(4, "fact_booking_eur", marts.eur_fact(active))
    put(5, "mart_daily", marts.daily_activity(spark, active))
    put(5, "mart_monthly", marts.monthly_activity(spark, active))
    put(5, "mart_monthly_eur", marts.monthly_activity_eur(active.filter(F.col("booking_id").isNotNull())))
    put(5, "kpi_gross_booking_value", marts.kpi_gross_booking_value(s.bookings, eur))
    put(5, "partner_monthly_kpis", marts.partner_monthly_kpis(s.bookings, eur, t.partners))
    put(6, "health_check_report", checks.health_report_from(s, written["dim_tickets"], written["dim_passengers"]))
    order = spark.createDataFrame(steps, "step int, table_name string")
    return order.join(out.counts([n for _, n in steps]), "table_name").select("step", "table_name", "row_count")


# ---------------------------------------------------------------- jobs

def staging_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the five staging views and report their sizes."""
    return publish_staging(spark, StagingViews(spark, root))


def star_schema_refresh_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rebuild the star schema under ``folder`` (a fresh one if none is given), in place of
    what an earlier run wrote there, and report rows per written table."""
    s = StagingViews(spark, root)
    out = TableWriter(spark, folder or work_dir(spark, "star_schema"))
    refresh_star(spark, s, out)
    return out.counts(STAR_TABLES)


def health_check_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily health check, written as a table after the core tables."""
    s = StagingViews(spark, root)
    out = TableWriter(spark, work_dir(spark, "health_check"))
    written = refresh_star(spark, s, out)
    report = checks.health_report_from(s, written["dim_tickets"], written["dim_passengers"])
    return out.write("health_check_report", report)


def nightly_warehouse_build_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole nightly chain; one row per written table."""
    return nightly_build(spark, root, work_dir(spark, "nightly"))
