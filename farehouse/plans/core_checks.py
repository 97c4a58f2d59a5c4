"""Declared rules on the written core tables: dimensions, calendar, bridges, booking fact and
the open versions of the histories.

The rules are a list; ``check_tables`` turns it into one aggregate per table for all rules on
single rows, one count per unique id and one anti join per foreign key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.quality import count_failures
from farehouse.plans import history, warehouse
from farehouse.plans.checks import ACCEPTED_VALUES
from farehouse.plans.staging import StagingViews
from farehouse.session import work_dir
from farehouse.sources.tables import Tables

REQUIRED = {
    "dim_bookings": ["booking_id", "booking_created_at"],
    "fact_booking": ["booking_id", "booking_created_at", "booking_price", "dwh_loaddatetime"],
    "dim_tickets": ["ticket_id", "booking_id", "booking_price", "booking_currency", "vendor_code", "fare_class", "dwh_loaddatetime"],
    "dim_segments": ["segment_id", "booking_id", "carrier_name", "departure_date_time", "arrival_date_time", "travel_mode", "dwh_loaddatetime"],
    "dim_passengers": ["passenger_id", "booking_id", "first_name", "passenger_type", "age", "dwh_loaddatetime"],
    "dim_date": ["date_day"],
    "bridge_ticket_passenger": ["ticket_id", "passenger_id"],
    "bridge_ticket_segment": ["ticket_id", "segment_id"],
}
REQUIRED_IN_HISTORY = {"booking_status_history": ["booking_id", "booking_updated_at"], "passenger_history": ["passenger_id", "dwh_loaddatetime"]}
IDS = {"dim_bookings": "booking_id", "dim_tickets": "ticket_id", "dim_segments": "segment_id", "dim_passengers": "passenger_id",
       "dim_date": "date_day", "fact_booking": "booking_id"}
PARENTS = [("dim_tickets", "booking_id", "dim_bookings"), ("dim_segments", "booking_id", "dim_bookings"), ("dim_passengers", "booking_id", "dim_bookings"),
           ("bridge_ticket_passenger", "ticket_id", "dim_tickets"), ("bridge_ticket_passenger", "passenger_id", "dim_passengers"),
           ("bridge_ticket_segment", "ticket_id", "dim_tickets"), ("bridge_ticket_segment", "segment_id", "dim_segments")]
LISTED = {("clean_bookings", "booking_currency"): "dim_bookings", ("clean_segments", "travel_mode"): "dim_segments", ("clean_passengers", "passenger_type"): "dim_passengers"}
# Columns that may be missing for a good reason: their rules only warn.
TOLERATED = {("dim_segments", "carrier_name"), ("dim_passengers", "first_name"), ("dim_passengers", "passenger_type"), ("dim_passengers", "age"),
             *[("dim_tickets", c) for c in ("vendor_code", "fare_class", "booking_price", "booking_currency")]}


@dataclass(frozen=True)
class Rule:
    """``kind`` is not_null, unique, relationships (``other``: the parent table) or accepted_values (``other``: the values)."""

    kind: str
    table: str
    column: str
    other: str | tuple[str, ...] = ()
    severity: str = "error"

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.table}.{self.column}"


def core_rules(histories: bool = False) -> list[Rule]:
    """The declared rules of the core tables, and of the open history versions if wanted."""
    required, ids = REQUIRED | (REQUIRED_IN_HISTORY if histories else {}), IDS | ({t: c[0] for t, c in REQUIRED_IN_HISTORY.items()} if histories else {})
    return [
        *[Rule("not_null", t, c, severity="warn" if (t, c) in TOLERATED else "error") for t, columns in required.items() for c in columns],
        *[Rule("unique", t, c) for t, c in ids.items()],
        *[Rule("relationships", *parent) for parent in PARENTS],
        *[Rule("accepted_values", LISTED[t, c], c, tuple(values), "warn") for t, c, values in ACCEPTED_VALUES if (t, c) in LISTED],
    ]


def check_tables(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """(rule, failures, severity, outcome) of every rule.

    ``failures`` counts breaking rows, for a unique rule the values that repeat.  A NULL breaks only not_null."""
    found = []
    for name, table in tables.items():
        on_rows = [(r.name, F.col(r.column).isNull() if r.kind == "not_null" else ~F.col(r.column).isin(*r.other)) for r in rules if r.table == name and r.kind in ("not_null", "accepted_values")]
        if on_rows:
            found.append(count_failures(table, name, on_rows).select(F.col("column_name").alias("rule"), "failures"))
    for r in rules:
        present = tables[r.table].filter(F.col(r.column).isNotNull()).select(r.column)
        if r.kind == "unique":
            broken = present.groupBy(r.column).count().filter("count > 1")
        elif r.kind == "relationships":
            broken = present.join(tables[r.other].select(r.column), r.column, "left_anti")
        else:
            continue
        found.append(broken.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(r.name).alias("rule"), "failures"))
    severity = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.severity)])[F.col("rule")]
    return reduce(DataFrame.unionByName, found).select("rule", F.col("failures").cast("bigint").alias("failures"), severity.alias("severity")).withColumn(
        "outcome", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")))


def core_health_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the core tables and the open history versions, check the declared rules on them and write the report."""
    exports, out = Tables(spark, root), warehouse.TableWriter(spark, work_dir(spark, "core_health"))
    written = warehouse.refresh_star(spark, StagingViews(spark, root), out)
    for name, versions in (("booking_status_history", history.booking_history(exports.export_bookings)), ("passenger_history", history.passenger_history(exports.export_passengers))):
        written[name] = out.write(name, versions.filter(F.col("valid_to").isNull()))
    return out.write("core_health_report", check_tables(written, core_rules(histories=True)))
