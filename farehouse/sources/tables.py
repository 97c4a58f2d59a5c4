"""Access to the warehouse's input tables stored as Parquet under one root folder.

Each table is one Parquet dataset named ``<root>/<table>.parquet``.  Reading is
lazy: column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORT_BOOKINGS = "export_bookings"
EXPORT_TICKETS = "export_tickets"
EXPORT_SEGMENTS = "export_segments"
EXPORT_PASSENGERS = "export_passengers"
EXPORT_TICKET_SEGMENTS = "export_ticket_segments"
EXPORT_TICKET_PASSENGERS = "export_ticket_passengers"
EXPORT_FILES = "export_files"
FX_RATES = "fx_rates"
PARTNERS = "partners"

ALL_TABLES = (
    EXPORT_BOOKINGS, EXPORT_TICKETS, EXPORT_SEGMENTS, EXPORT_PASSENGERS,
    EXPORT_TICKET_SEGMENTS, EXPORT_TICKET_PASSENGERS, EXPORT_FILES, FX_RATES, PARTNERS,
)

# Delivery columns appended to every parsed export record.
DELIVERY_COLUMNS = ("export_date", "exported_at", "file_name")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Named accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
