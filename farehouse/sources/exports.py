"""Export documents: parsing, splitting into entity records and load stamping.

An export file is one JSON document holding ``exported_at`` and six arrays of records.
Files arrive as rows of (file_name, export_date, body): from the delivery table, or read
from a landing folder with ``read_export_folder``.  Each body is parsed on the executors
with ``from_json``; a body that is not one valid JSON object is marked invalid and loads
nothing.  Record fields are read untyped and then converted, so a value of the wrong type
becomes NULL (see ``unconverted_values``) and costs neither its record nor its file.  A multi-line document cannot be split, so parsing
scales with the number of files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fixed record schemas of the six export arrays (field names are case-sensitive).
ENTITY_SCHEMAS: dict[str, str] = {
    "bookings": (
        "bookingid string, createdAt timestamp, updatedAt timestamp, userSelectedCurrency string, "
        "partnerIdOffer string, totalPrice decimal(18,2), status string, raw_meta string"
    ),
    "segments": (
        "segmentid string, bookingid string, carriername string, departuredatetime timestamp, "
        "arrivaldatetime timestamp, travelmode string, origin string, destination string"
    ),
    "passengers": "passengerid string, bookingid string, type string, firstName string, lastName string, age bigint",
    "tickets": (
        "ticketid string, bookingid string, bookingPrice decimal(18,2), bookingCurrency string, "
        "vendorCode string, issuedAt timestamp, fareClass string"
    ),
    "ticket_segment": "ticketId string, segmentId string",
    "ticket_passenger": "ticketId string, passengerId string",
}
ENTITIES = list(ENTITY_SCHEMAS)


def _struct(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def export_schema() -> str:
    """The document type: ``exported_at`` and the six arrays, values as text and prices as
    variants, because JSON numbers lose digits when they are read as text."""
    arrays = []
    for name, ddl in ENTITY_SCHEMAS.items():
        fields = [f"{f.name}:{'variant' if isinstance(f.dataType, T.DecimalType) else 'string'}" for f in _struct(ddl).fields]
        arrays.append(f"{name}:array<struct<{','.join(fields)}>>")
    return f"struct<exported_at:string,{','.join(arrays)}>"


def converted(record: str, field: T.StructField) -> Column:
    """A field of a parsed record in its own type; NULL where the value does not fit."""
    value = F.col(f"{record}.{field.name}")
    if isinstance(field.dataType, T.DecimalType):
        return F.try_variant_get(value, "$", field.dataType.simpleString())
    return value.try_cast(field.dataType)


def _as_text(record: str, field: T.StructField) -> Column:
    value = F.col(f"{record}.{field.name}")
    return F.try_variant_get(value, "$", "string") if isinstance(field.dataType, T.DecimalType) else value


def with_json_object(df: DataFrame, text: str, schema: str, name: str) -> DataFrame:
    """Add ``name``: the JSON object in column ``text`` read as ``schema``, NULL unless the whole text is one valid object.

    The text is read inside a wrapping object that has a closing mark.  The parser reaches
    the mark only if the text is neither cut off nor followed by anything else."""
    wrapped = F.from_json(F.concat(F.lit('{"document":'), F.col(text), F.lit(',"complete":true}')),
                          f"document {schema}, complete boolean", {"allowSingleQuotes": "false"})
    return df.withColumn("_wrapped", wrapped).withColumn(name, F.when(F.col("_wrapped.complete"), F.col("_wrapped.document"))).drop("_wrapped")


def parse_exports(files: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed document) and ``valid`` to each file row."""
    return with_json_object(files, body, export_schema(), "doc").withColumn("valid", F.col("doc").isNotNull())


def record_counts(parsed: DataFrame) -> DataFrame:
    """Per file: validity and the number of records of each array (0 when missing)."""
    cols = [F.when(F.col("valid"), F.coalesce(F.size(f"doc.{e}"), F.lit(0))).otherwise(0).cast("bigint").alias(e) for e in ENTITIES]
    return parsed.select("file_name", "export_date", "valid", *cols)


def entity_records(parsed: DataFrame, entity: str, extra: list[str] | None = None) -> DataFrame:
    """Records of one array over the valid files, with delivery columns."""
    extra = extra or []
    rows = parsed.filter(F.col("valid")).select(
        F.explode(f"doc.{entity}").alias("_r"), F.col("doc.exported_at").try_cast("timestamp").alias("exported_at"), *extra
    )
    fields = _struct(ENTITY_SCHEMAS[entity]).fields
    return rows.select(*[converted("_r", f).alias(f.name) for f in fields], "exported_at", *extra)


def unconverted_values(parsed: DataFrame) -> DataFrame:
    """(file_name, export_date, entity, field, value) of record values that do not fit the type of their field."""
    found = []
    for entity, ddl in ENTITY_SCHEMAS.items():
        typed = [f for f in _struct(ddl).fields if not isinstance(f.dataType, T.StringType)]
        if typed:
            records = parsed.filter("valid").select("file_name", "export_date", F.explode(f"doc.{entity}").alias("_r"))
            values = F.array(*[F.when(converted("_r", f).isNull(), F.struct(
                F.lit(f.name).alias("field"), _as_text("_r", f).alias("value"))) for f in typed])
            found.append(records.select("file_name", "export_date", F.lit(entity).alias("entity"), F.inline(values)).filter("value is not null"))
    return reduce(DataFrame.unionByName, found)


def stamp_load_time(df: DataFrame, load_ts: str | Column, name: str = "dwh_load_time") -> DataFrame:
    """Add the run's load time, one UTC value in whole seconds."""
    ts = load_ts if isinstance(load_ts, Column) else F.lit(load_ts).cast("timestamp")
    return df.withColumn(name, F.date_trunc("second", ts))


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Export files under ``folder/<YYYY-MM-DD>/*.json`` as (file_name, export_date, body)."""
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json").text(folder, wholetext=True)
        .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("_path"))
    )
    rel = F.regexp_extract("_path", r"(\d{4}-\d{2}-\d{2}/[^/]+)$", 1)
    return raw.select(
        rel.alias("file_name"), F.to_date(F.substring(rel, 1, 10)).alias("export_date"), "body"
    )


def invalid_files(parsed: DataFrame) -> DataFrame:
    """Files whose body is not a valid export document."""
    return parsed.filter(~F.col("valid")).select("file_name", "export_date")
