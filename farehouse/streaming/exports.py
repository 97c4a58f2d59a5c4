"""Streaming ingest and continuously maintained tables.

* ``ingest_new_exports``: a file stream over a landing folder of export documents.
  The file source's checkpoint records which files each micro-batch took, so every
  file is processed once; each batch writes to a folder named after its batch id
  (overwritten if the batch is replayed after a crash), which makes the sink
  idempotent.
* ``maintain_latest``: a streaming aggregation in update mode whose changed groups are
  merged into a versioned table after each batch.  The aggregation state lives in the
  checkpoint; merging is keyed NULL-safely, so keys with NULL parts work.

All queries use ``trigger(availableNow=True)``: they process what has arrived and
stop, and a later start continues from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators.incremental import VersionedTable
from farehouse.session import list_dirs
from farehouse.sources.exports import ENTITIES, entity_records, parse_exports

BATCH_DIR = "batch_id="


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def export_file_stream(spark: SparkSession, landing: str, max_files: int = 16) -> DataFrame:
    """Export files arriving in ``landing/<YYYY-MM-DD>/*.json`` as a stream of
    (file_name, export_date, body), oldest first."""
    raw = (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        .text(f"{landing.rstrip('/')}/*/*.json", wholetext=True)
        .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("_path"))
    )
    rel = F.regexp_extract("_path", r"(\d{4}-\d{2}-\d{2}/[^/]+)$", 1)
    return raw.select(rel.alias("file_name"), F.to_date(F.substring(rel, 1, 10)).alias("export_date"), "body")


def ingest_new_exports(spark: SparkSession, files: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Start the ingest of newly arrived export files; returns the running query."""
    out = output.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_exports(batch).cache()
        name = _batch_name(batch_id)
        parsed.filter(~F.col("valid")).select("file_name", "export_date", "body").write.mode("overwrite").parquet(
            f"{out}/quarantine/{BATCH_DIR}{name}")
        for entity in ENTITIES:
            entity_records(parsed, entity, extra=["file_name", "export_date"]).write.mode("overwrite").parquet(
                f"{out}/stage/{entity}/{BATCH_DIR}{name}")
        parsed.unpersist()

    return files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def staged_record_counts(spark: SparkSession, output: str) -> DataFrame:
    """Records per export day and entity over everything the ingest has staged."""
    out = output.rstrip("/")
    parts = []
    for entity in ENTITIES:
        if list_dirs(spark, f"{out}/stage/{entity}"):
            df = spark.read.parquet(f"{out}/stage/{entity}")
            parts.append(df.groupBy("export_date").agg(F.count(F.lit(1)).alias("records"))
                         .select("export_date", F.lit(entity).alias("entity"), "records"))
    if not parts:
        return spark.createDataFrame([], "export_date date, entity string, records bigint")
    return reduce(lambda a, b: a.unionByName(b), parts)


def _null_safe_key(keys: Sequence[str], left: DataFrame, right: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def merge_changed(target: DataFrame | None, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose keys equal a changed row's (NULL equal to NULL)."""
    if target is None:
        return changed
    kept = target.join(changed, _null_safe_key(keys, target, changed), "left_anti")
    return kept.unionByName(changed)


def maintain_latest(aggregated: DataFrame, keys: Sequence[str], table_dir: str, checkpoint: str,
                    after_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Run an update-mode streaming aggregation and merge each batch's changed groups
    into the versioned table at ``table_dir``."""
    table = VersionedTable(aggregated.sparkSession, table_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        name = _batch_name(batch_id)
        earlier = [r for r in table.committed() if r < name]
        previous = table.read(max(earlier)) if earlier else None
        merged = table.write(merge_changed(previous, batch, keys), name)
        if after_batch is not None:
            after_batch(merged, batch_id)

    return (
        aggregated.writeStream.outputMode("update").foreachBatch(process)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def latest_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of a maintained table."""
    return VersionedTable(spark, table_dir).read()


# ---------------------------------------------------------------- stream definitions

def latest_booking_versions(bookings: DataFrame) -> DataFrame:
    """Per booking id: the version the staging view would choose (latest created, then
    updated, export time and file name; NULL oldest), whatever the arrival order."""
    order = ["createdAt", "updatedAt", "exported_at", "file_name"]
    rest = ["userSelectedCurrency", "partnerIdOffer", "totalPrice", "status", "raw_meta"]
    agg = bookings.filter(F.col("bookingid").isNotNull()).groupBy("bookingid").agg(
        F.max(F.struct(*order, *rest)).alias("_v"))
    return agg.select(
        F.col("bookingid").alias("booking_id"),
        F.col("_v.createdAt").alias("booking_created_at"),
        F.col("_v.updatedAt").alias("booking_updated_at"),
        F.col("_v.userSelectedCurrency").alias("booking_currency"),
        F.col("_v.partnerIdOffer").alias("partner_id_offer"),
        F.col("_v.totalPrice").alias("booking_price"),
        F.col("_v.status").alias("booking_status"),
        F.col("_v.raw_meta").alias("raw_meta"),
    )


def booking_days(bookings: DataFrame) -> DataFrame:
    """Distinct (creation day, booking id) pairs seen so far."""
    return (
        bookings.filter(F.col("bookingid").isNotNull() & F.col("createdAt").isNotNull())
        .groupBy(F.to_date("createdAt").alias("day"), "bookingid")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


RECORD_FIELDS = ["bookingid", "createdAt", "updatedAt", "userSelectedCurrency", "partnerIdOffer", "totalPrice",
                 "status", "raw_meta"]


def distinct_records(bookings: DataFrame) -> DataFrame:
    """Each distinct booking record with its earliest export day."""
    return bookings.groupBy(*RECORD_FIELDS).agg(F.min("export_date").alias("first_export_date"))


def latest_ticket_issue_days(tickets: DataFrame, test_prefix: str = "tck") -> DataFrame:
    """Per (ticket, booking) of the cleaned tickets: issue time of the latest delivery."""
    kept = tickets.filter(F.col("ticketid").isNotNull() & (F.lower(F.substring("ticketid", 1, len(test_prefix))) != test_prefix))
    agg = kept.groupBy("ticketid", "bookingid").agg(F.max(F.struct("exported_at", "file_name", "issuedAt")).alias("_v"))
    return agg.select("ticketid", "bookingid", F.col("_v.issuedAt").alias("issued_at"))
