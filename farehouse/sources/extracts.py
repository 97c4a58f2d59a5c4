"""CSV extracts and stage tables.

The daily extract of an entity is UTF-8 CSV with a header, one folder per entity and
process day; a rerun replaces the day and an empty day leaves it empty.  Stage tables
hold only the last load and are replaced whole.  Extracts are read back by header and
bound to the export schema by column name, never by position, since the column order of
older extracts differs.  Values are converted from their own text: types detected first
would turn the id 00123 into 123 and round long prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farehouse.sources.exports import ENTITY_SCHEMAS

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
LOAD_STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def sorted_columns(df: DataFrame) -> DataFrame:
    """Columns in byte order of their names (capitals first)."""
    return df.select(*sorted(df.columns))


def write_extract(df: DataFrame, folder: str, entity: str, process_date: str, stamp: str | None = "dwh_load_time") -> str:
    """Write one entity's extract for a day as CSV; returns the folder written.  The load
    stamp is written as ``yyyy-MM-dd HH:mm:ss``."""
    out = df
    if stamp and stamp in df.columns:
        out = out.withColumn(stamp, F.date_format(stamp, LOAD_STAMP_FORMAT))
    path = f"{folder.rstrip('/')}/{entity}/process_date={process_date}"
    sorted_columns(out).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_extract(spark: SparkSession, path: str, entity: str, stamp: str | None = "dwh_load_time") -> DataFrame:
    """Read an extract by header and convert each export field by name to its export type;
    fields missing from the file, and values that do not convert, read as NULL."""
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    schema = T.StructType.fromDDL(ENTITY_SCHEMAS[entity])
    cols = []
    for f in schema.fields:
        if f.name in raw.columns:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    if stamp:
        cols.append(F.col(stamp).try_cast("timestamp").alias(stamp) if stamp in raw.columns
                    else F.lit(None).cast("timestamp").alias(stamp))
    return raw.select(*cols)


def replace_stage_table(df: DataFrame, stage_root: str, entity: str) -> str:
    """Replace the stage table of ``entity`` with ``df``."""
    path = f"{stage_root.rstrip('/')}/{entity}"
    df.write.mode("overwrite").parquet(path)
    return path
