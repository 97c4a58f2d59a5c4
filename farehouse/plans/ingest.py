"""Ingest jobs: daily export load, typed raw tables, full backfill, load reports.

* ``daily_ingest``: one export day's files, all of them; split into the six entities,
  stamped with the run's load time, written as dated CSV extracts and into the stage
  tables; unparseable files and values of the wrong type are reported.
* ``typed_load``: the manual load into typed raw tables of a database created on
  first use.
* ``backfill``: every delivered file, bad ones skipped, each entity unioned by field
  name across files (unknown fields kept as text columns), saved under a run id.
* ``restore_backfill``: reload the stage tables from the newest (or a named) run.
* reports: schema drift per file, re-delivered files, record counts per day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farehouse.operators.incremental import VersionedTable
from farehouse.session import ensure_utc, list_dirs, work_dir
from farehouse.sources.exports import (
    ENTITIES, ENTITY_SCHEMAS, converted, entity_records, invalid_files, parse_exports, record_counts, stamp_load_time,
    unconverted_values, with_json_object,
)
from farehouse.sources.extracts import replace_stage_table, write_extract
from farehouse.sources.tables import Tables

INGEST_DAY = "2025-12-30"
INGEST_LOAD_TS = "2025-12-31 02:00:00"
TYPED_LOAD_DAY = "2025-12-31"
BACKFILL_RUN_ID = "20260101T000000Z"
RAW_DATABASE = "farehouse_raw"
STAGE_ENTITIES = ["bookings", "tickets", "segments", "passengers"]

# Booking fields of the fixed export schema.
BOOKING_EXPORT_FIELDS = [
    "bookingid", "createdAt", "updatedAt", "userSelectedCurrency", "partnerIdOffer", "totalPrice", "status", "raw_meta",
]


def _counts_by_entity(spark: SparkSession, parsed: DataFrame, name: str, count: str) -> DataFrame:
    totals = parsed.agg(*[F.sum(F.when(F.col("valid"), F.coalesce(F.size(f"doc.{e}"), F.lit(0))).otherwise(0)).alias(e)
                          for e in ENTITIES])
    stack = ", ".join(f"'{e}', {e}" for e in ENTITIES)
    return totals.selectExpr(f"stack({len(ENTITIES)}, {stack}) as ({name}, {count})").select(
        name, F.coalesce(F.col(count), F.lit(0)).cast("bigint").alias(count)
    )


def daily_ingest(spark: SparkSession, files: DataFrame, day: str, load_ts: str, work: str) -> DataFrame:
    """Load one export day; returns rows loaded per entity."""
    parsed = parse_exports(files.filter(F.col("export_date") == F.lit(day).cast("date"))).cache()
    invalid_files(parsed).write.mode("overwrite").parquet(f"{work}/rejected/process_date={day}")
    unconverted_values(parsed).write.mode("overwrite").parquet(f"{work}/unconverted/process_date={day}")
    for entity in ENTITIES:
        rows = stamp_load_time(entity_records(parsed, entity), load_ts)
        write_extract(rows, f"{work}/extract", entity, day)
        replace_stage_table(rows, f"{work}/stage", entity)
    report = _counts_by_entity(spark, parsed, "entity", "rows_loaded")
    out = VersionedTable(spark, f"{work}/report").write(report, day)
    parsed.unpersist()
    return out


def typed_load(spark: SparkSession, files: DataFrame, day: str, database: str, location: str) -> DataFrame:
    """Create the database and six typed tables if absent, then overwrite them with the
    day's records; returns rows per table.  Tables live at fixed paths under
    ``location``, so a later session finds the data of an earlier one."""
    parsed = parse_exports(files.filter(F.col("export_date") == F.lit(day).cast("date"))).cache()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for entity in ENTITIES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{entity} ({ENTITY_SCHEMAS[entity]}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{entity}'")
        fields = [f.name for f in T.StructType.fromDDL(ENTITY_SCHEMAS[entity]).fields]
        entity_records(parsed, entity).select(*fields).write.insertInto(f"{database}.{entity}", overwrite=True)
    invalid_files(parsed).write.mode("overwrite").parquet(f"{location}/_rejected/process_date={day}")
    parsed.unpersist()
    counts = [spark.table(f"{database}.{e}").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(e).alias("table_name"), "row_count") for e in ENTITIES]
    return reduce(lambda a, b: a.unionByName(b), counts)


def _record_maps(parsed_maps: DataFrame, entity: str) -> DataFrame:
    """Records of one array, as the known fields ``_r`` and as a map ``_m`` of all fields."""
    arrays = parsed_maps.filter(F.col("valid")).select(
        "file_name", "export_date", F.col(f"doc.{entity}").alias("_r"), F.col(f"maps.{entity}").alias("_m"))
    return arrays.select("file_name", "export_date", F.inline(F.arrays_zip("_r", "_m")))


def distinct_names(fields: list[str], taken: list[str]) -> dict[str, str]:
    """Column name for each field: its own, followed by underscores where it differs from another name by case at most."""
    used, names = {t.lower() for t in taken}, {}
    for field in fields:
        name = field
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        names[field] = name
    return names


def backfill(spark: SparkSession, files: DataFrame, run_id: str, folder: str) -> DataFrame:
    """Scan every file, skip bad ones, union each entity by field name across files and
    save it under ``folder/run_id=<id>/<entity>``; returns per-file validity and counts."""
    parsed = parse_exports(files)
    map_schema = "struct<" + ",".join(f"{e}:array<map<string,string>>" for e in ENTITIES) + ">"
    parsed = with_json_object(parsed, "body", map_schema, "maps").cache()
    for entity in ENTITIES:
        records = _record_maps(parsed, entity)
        known = T.StructType.fromDDL(ENTITY_SCHEMAS[entity])
        names = [f.name for f in known.fields]
        seen = [r[0] for r in records.select(F.explode(F.map_keys("_m"))).distinct().collect()]
        extra = sorted(k for k in seen if k not in names)
        cols = [converted("_r", f).alias(f.name) for f in known.fields]
        cols += [F.col("_m")[k].alias(name) for k, name in distinct_names(extra, [*names, "file_name", "export_date"]).items()]
        table = records.select(*cols, "file_name", "export_date")
        table.write.mode("overwrite").parquet(f"{folder}/run_id={run_id}/{entity}")
    counts = record_counts(parsed).select(
        "file_name", "valid", "bookings", "tickets", "segments", "passengers", "ticket_segment", "ticket_passenger"
    )
    out = VersionedTable(spark, f"{folder}/_reports").write(counts, run_id)
    parsed.unpersist()
    return out


def restore_backfill(spark: SparkSession, folder: str, stage_root: str, run_id: str | None = None,
                     entities: list[str] = STAGE_ENTITIES) -> DataFrame:
    """Replace the stage tables from a saved backfill run (the newest when none is
    named; run ids order as text); returns rows restored per entity."""
    runs = [d[len("run_id="):] for d in list_dirs(spark, folder) if d.startswith("run_id=")]
    if not runs:
        raise FileNotFoundError(f"no backfill run under {folder}")
    chosen = run_id or max(runs)
    rows = []
    for entity in entities:
        df = spark.read.parquet(f"{folder}/run_id={chosen}/{entity}")
        path = replace_stage_table(df, stage_root, entity)
        rows.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_restored")).select(
            F.lit(entity).alias("entity"), F.lit(chosen).alias("run_id"), "rows_restored"))
    return reduce(lambda a, b: a.unionByName(b), rows)


def schema_drift(files: DataFrame, fixed: list[str] = BOOKING_EXPORT_FIELDS) -> DataFrame:
    """Per valid file with booking records: fixed fields that no record carries and
    fields that are not in the fixed schema."""
    maps = with_json_object(files, "body", "struct<bookings:array<map<string,string>>>", "m").select("file_name", "m")
    keys = maps.select("file_name", F.explode("m.bookings").alias("r")).select(
        "file_name", F.explode(F.map_keys("r")).alias("k")
    )
    per_file = keys.groupBy("file_name").agg(F.collect_set("k").alias("seen"))
    has_records = maps.filter(F.size("m.bookings") > 0).select("file_name")
    fixed_arr = F.array(*[F.lit(f) for f in fixed])
    joined = has_records.join(per_file, "file_name", "left").withColumn(
        "seen", F.coalesce("seen", F.array().cast("array<string>"))
    )
    return joined.select(
        "file_name",
        F.array_sort(F.array_except(fixed_arr, F.col("seen"))).alias("missing_fields"),
        F.array_sort(F.array_except(F.col("seen"), fixed_arr)).alias("extra_fields"),
    )


def redelivered(files: DataFrame) -> DataFrame:
    """Files whose body equals an earlier delivery byte for byte, with that original.

    Bodies are grouped by SHA-256 and length instead of the full text, so only small
    keys are shuffled."""
    keyed = files.select(
        "file_name", "received_at", F.sha2(F.col("body").cast("binary"), 256).alias("_h"),
        F.octet_length("body").alias("_len"),
    )
    groups = keyed.groupBy("_h", "_len").agg(
        F.min(F.struct("received_at", "file_name")).alias("_first"), F.count(F.lit(1)).alias("_n")
    ).filter(F.col("_n") > 1)
    return keyed.join(groups, ["_h", "_len"]).filter(F.col("file_name") != F.col("_first.file_name")).select(
        "file_name", F.col("_first.file_name").alias("original_file_name")
    )


def record_counts_daily(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, files, exact repeats within a file and re-delivered rows per day and entity."""
    out = []
    for entity, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        per_file = per_row.groupBy("export_date", "file_name").agg(
            F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
        )
        out.append(per_file.groupBy("export_date").agg(
            F.sum("_rows").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("files"),
            F.sum(F.col("_rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
            F.sum(F.when(F.col("file_name").endswith("_r.json"), F.col("_rows")).otherwise(0)).cast("bigint").alias("redelivered_rows"),
        ).select("export_date", F.lit(entity).alias("entity"), "rows", "files", "repeated_rows", "redelivered_rows"))
    return reduce(lambda a, b: a.unionByName(b), out)


# ---------------------------------------------------------------- jobs

def daily_export_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the export day 2025-12-30 from the delivered files."""
    ensure_utc(spark)
    return daily_ingest(spark, Tables(spark, root).export_files, INGEST_DAY, INGEST_LOAD_TS, work_dir(spark, "daily_ingest"))


def typed_export_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load 2025-12-31 into the typed raw tables."""
    ensure_utc(spark)
    return typed_load(spark, Tables(spark, root).export_files, TYPED_LOAD_DAY, RAW_DATABASE,
                      work_dir(spark, "typed_load", "database"))


def full_backfill_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Back-fill every delivered file under one run id."""
    ensure_utc(spark)
    return backfill(spark, Tables(spark, root).export_files, BACKFILL_RUN_ID, work_dir(spark, "backfill"))


def export_schema_drift_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Booking fields missing or added per delivered file."""
    ensure_utc(spark)
    return schema_drift(Tables(spark, root).export_files)


def redelivered_file_detection_job(spark: SparkSession, root: str) -> DataFrame:
    """Files delivered again with identical content."""
    ensure_utc(spark)
    return redelivered(Tables(spark, root).export_files)


def export_record_counts_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Load report per export day and entity."""
    ensure_utc(spark)
    t = Tables(spark, root)
    return record_counts_daily({
        "bookings": t.export_bookings, "tickets": t.export_tickets, "segments": t.export_segments,
        "passengers": t.export_passengers, "ticket_segment": t.export_ticket_segments,
        "ticket_passenger": t.export_ticket_passengers,
    })


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COUNT_ENTITIES = {
    "bookings": "export_bookings", "tickets": "export_tickets", "segments": "export_segments",
    "passengers": "export_passengers", "ticket_segment": "export_ticket_segments",
    "ticket_passenger": "export_ticket_passengers",
}

EXPORT_RECORD_COUNTS_DAILY_SQL = "WITH " + ",\n".join(
    f"""{e}_f AS (
  SELECT a.export_date, a.file_name, a.r, d.n FROM
    (SELECT export_date, file_name, count(*) AS r FROM {t} GROUP BY ALL) a
    JOIN (SELECT export_date, file_name, count(*) AS n FROM (SELECT DISTINCT * FROM {t}) GROUP BY ALL) d
      ON a.export_date = d.export_date AND a.file_name = d.file_name)""" for e, t in _COUNT_ENTITIES.items()
) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT export_date, '{e}' AS entity, CAST(sum(r) AS BIGINT) AS rows, count(*) AS files,
       CAST(sum(r - n) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN suffix(file_name, '_r.json') THEN r ELSE 0 END) AS BIGINT) AS redelivered_rows
FROM {e}_f GROUP BY export_date""" for e in _COUNT_ENTITIES
)
