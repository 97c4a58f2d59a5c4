"""The nightly job that carries the warehouse from one export day to the next.

Each night reads only the new day's export folder, replaces the stage tables with it, builds
the cleaned views on them and merges these into the stored dimensions.  All tables move to
the next day together (``operators.state``), so a night that stops half-way changes nothing
and a day that was loaded before is not loaded again.  Bridges, booking fact and monthly mart
follow from the dimensions, and the declared checks run last, over what was written.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.dedup import split_repeated_keys
from farehouse.operators.incremental import newer_than
from farehouse.operators.state import StateRun, StoredState
from farehouse.plans import core_checks, marts, staging, star
from farehouse.plans.dimensions import BOOKING_MARK_COLUMNS, LOAD_TIME_FLOOR
from farehouse.plans.warehouse import STAR_TABLES
from farehouse.session import ensure_utc, list_dirs, together
from farehouse.sources.exports import ENTITIES, entity_records, invalid_files, parse_exports, read_export_folder, unconverted_values
from farehouse.sources.extracts import replace_stage_table

CHILDREN = {
    "tickets": (staging.clean_tickets, "ticket_id", "ticketid"),
    "segments": (staging.clean_segments, "segment_id", "segmentid"),
    "passengers": (staging.clean_passengers, "passenger_id", "passengerid"),
}


def load_time(day: date) -> str:
    """A day's exports are loaded at the midnight that ends it."""
    return f"{day + timedelta(days=1)} 00:00:00"


def stage_day(spark: SparkSession, exports: str, day: date, folder: str) -> dict[str, DataFrame]:
    """Replace the stage tables with the records of one day's export folder.

    Files that are not valid documents and values that do not convert are reported per day under ``rejected`` and ``unconverted``."""
    parsed = parse_exports(read_export_folder(spark, f"{exports}/{day}")).cache()
    reports = {"rejected": invalid_files(parsed), "unconverted": unconverted_values(parsed)}
    tables = {e: entity_records(parsed, e, ["file_name", "export_date"]) for e in ENTITIES}
    together(*[partial(df.write.mode("overwrite").parquet, f"{folder}/{name}/process_date={day}") for name, df in reports.items()],
             *[partial(replace_stage_table, df, f"{folder}/stage", e) for e, df in tables.items()])
    parsed.unpersist()
    return {e: spark.read.schema(df.schema).parquet(f"{folder}/stage/{e}") for e, df in tables.items()}


def merge_bookings(run: StateRun, records: DataFrame, load_ts: str) -> None:
    """Merge the bookings that were created or updated after the newest stored one."""
    bookings = staging.clean_bookings(records, load_ts, wide=())
    if run.read("dim_bookings") is None:
        run.fill("dim_bookings", bookings.repartition(run.state.parts, "booking_id"), "booking_id", "quarantine_bookings")
        return
    newer = newer_than(run.highest("dim_bookings", BOOKING_MARK_COLUMNS))
    run.lay_over("dim_bookings", run.store("new_bookings", bookings if newer is None else bookings.filter(newer)), "booking_id")


def merge_children(run: StateRun, entity: str, records: DataFrame, load_ts: str) -> None:
    """Merge tickets, segments or passengers.  Ids that several rows of a load share go to a quarantine table instead."""
    clean, key, field = CHILDREN[entity]
    newer = newer_than(run.highest(f"dim_{entity}", ["dwh_loaddatetime"]), floor=LOAD_TIME_FLOOR)
    if run.read(f"dim_{entity}") is None:
        # one shuffle serves the newest rows, the search for repeated ids and the parts of the table
        run.fill(f"dim_{entity}", clean(records.repartition(run.state.parts, field), load_ts).filter(newer), key, f"quarantine_{entity}")
        return
    unique, repeated = split_repeated_keys(run.store(f"new_{entity}", clean(records, load_ts).filter(newer)), key)
    run.append(f"quarantine_{entity}", repeated)
    run.lay_over(f"dim_{entity}", unique, key)


def merge_records(run: StateRun, records: dict[str, DataFrame], load_ts: str) -> None:
    """Merge one load of export records into the four stored dimensions."""
    together(partial(merge_bookings, run, records["bookings"], load_ts), *[partial(merge_children, run, entity, records[entity], load_ts) for entity in CHILDREN])


def booking_fact(run: StateRun, load_ts: str) -> DataFrame:
    """Valid bookings of the stored dimensions with their children counted and the load that last wrote them."""
    bookings, children = run.read("dim_bookings"), [run.read(f"dim_{entity}") for entity in CHILDREN]
    return star.fact_booking(bookings, *children, load_ts, extra=[F.col("dwh_loaddatetime").alias("booking_loaded_at")])


def derive_tables(spark: SparkSession, run: StateRun, load_ts: str) -> DataFrame:
    """Bridges, calendar, booking fact and monthly mart of the stored dimensions, then the report of the declared checks on them."""
    tickets, segments, passengers = (run.read(f"dim_{entity}") for entity in CHILDREN)
    fact, *_ = together(
        lambda: run.replace("fact_booking", booking_fact(run, load_ts)),
        lambda: run.replace("bridge_ticket_passenger", star.bridge(tickets, passengers, "passenger_id")),
        lambda: run.replace("bridge_ticket_segment", star.bridge(tickets, segments, "segment_id")),
        lambda: run.replace("dim_date", star.dim_date(spark)))
    run.replace("mart_monthly", marts.mart_monthly(spark, fact, tickets, passengers))
    run.replace("core_checks", core_checks.check_tables({name: run.read(name) for name in STAR_TABLES}, core_checks.core_rules()))
    return fact


def first_load(state: StoredState, records: dict[str, DataFrame], before: date) -> None:
    """Load all records exported before a day into empty dimensions; nothing happens where a state is stored already."""
    if state.runs():
        return
    run = state.begin(str(before - timedelta(days=1)))
    earlier = F.col("export_date") < F.lit(before)
    merge_records(run, {entity: df.filter(earlier) for entity, df in records.items()}, load_time(before - timedelta(days=1)))
    run.commit()


def nightly_runs(spark: SparkSession, exports: str, state: StoredState, days: Iterable[date] | None = None) -> DataFrame:
    """Load every day of the folder ``exports`` (``<YYYY-MM-DD>/*.json``) that the stored state lacks, in order.

    Each day is committed by itself.  The tables that follow from the dimensions are written
    once, with the last of these days.  Returns the booking fact; where there is no new day,
    the stored one as it is."""
    ensure_utc(spark)
    found = days if days is not None else [date.fromisoformat(d) for d in list_dirs(spark, exports)]
    new = sorted(d for d in found if not state.runs() or str(d) > state.runs()[-1])
    for day in new:
        run = state.begin(str(day))
        merge_records(run, stage_day(spark, exports, day, state.folder), load_time(day))
        if day == new[-1]:
            derive_tables(spark, run, load_time(day))
        run.commit()
    return state.read("fact_booking")
