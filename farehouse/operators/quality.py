"""Data-quality checks.  Each returns offending rows or failure counts; no rows (or a
zero count) is a pass.  Row rules over one table are fused into one aggregate, so a
table is scanned once for all of its not-null and range rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_failures(df: DataFrame, table: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per rule ``(column_name, failing predicate)``: table_name, column_name and
    the number of rows where the predicate is true, all from a single scan."""
    aggs = [F.count(F.when(pred, 1)).alias(f"_r{i}") for i, (_, pred) in enumerate(rules)]
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{name}', _r{i}" for i, (name, _) in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (column_name, failures)").select(
        F.lit(table).alias("table_name"), "column_name", F.col("failures").cast("bigint")
    )


def not_null_failures(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULL count per column."""
    return count_failures(df, table, [(c, F.col(c).isNull()) for c in columns])


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def orphan_keys(child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL foreign keys with no parent row, with the child rows carrying them."""
    per_key = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("child_rows"))
    parents = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    return per_key.join(parents, column, "left_anti").select(
        F.lit(table).alias("table_name"), F.col(column).alias(column), "child_rows"
    )


def unaccepted_values(df: DataFrame, table: str, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct values outside a case-sensitive list (NULL passes), with row counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "failures")
    )


def recent_data(df: DataFrame, column: str, as_of: str, limit_hours: float) -> DataFrame:
    """One row: latest value, its age in hours at ``as_of`` and whether it is recent enough."""
    latest = df.agg(F.max(column).alias("latest_export"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("latest_export")) / F.lit(3_600_000_000.0)
    return latest.select(
        "latest_export",
        age.alias("age_hours"),
        (F.col("latest_export").isNotNull() & (age <= F.lit(limit_hours))).alias("passed"),
    ).select("latest_export", "age_hours", F.coalesce("passed", F.lit(False)).alias("passed"))
