"""Incremental (type 1) dimensions: high-water-mark filter, upsert and schema sync.

Storage holds plain Parquet, which has no MERGE.  A dimension is therefore a sequence
of immutable versions ``<dir>/run=<id>``: each run reads the latest finished version,
computes the new one as a DataFrame and writes it to a new folder, then drops a commit
marker.  A stopped job resumes from the last committed version; re-running a run
rewrites its own folder only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.session import exists, list_dirs, write_marker

COMMIT_MARKER = "_COMMITTED"


def target_marks(target: DataFrame | None, cols: Sequence[str]) -> dict[str, object]:
    """Maximum of each column over the target (None for an empty or missing target).

    A single-row aggregate; only the scalars reach the Spark driver, and they return to the
    plan as literals that the batch scan can use as pushed filters.
    """
    if target is None:
        return {c: None for c in cols}
    row = target.agg(*[F.max(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def newer_than(marks: dict[str, object], floor=None) -> Column | None:
    """Predicate: any column strictly above its mark.  A column whose mark is missing
    compares against ``floor``; with no floor it lets no row pass.  Where no column has a
    mark (empty target) the filter is off."""
    bounds = {c: m if m is not None else floor for c, m in marks.items()}
    preds = [F.col(c) > F.lit(bound) for c, bound in bounds.items() if bound is not None]
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return F.coalesce(out, F.lit(False))


def upsert(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key equals a batch key, insert the rest, delete nothing.
    A NULL key never matches, so NULL-key batch rows are inserted again."""
    if target is None:
        return batch
    keys = batch.select(key).filter(F.col(key).isNotNull())
    kept = target.join(keys, on=key, how="left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def sync_columns(target: DataFrame | None, batch: DataFrame) -> DataFrame | None:
    """The target takes the batch's columns: new ones are NULL on old rows, dropped ones
    go and types follow the batch."""
    if target is None:
        return None
    cols = []
    for f in batch.schema.fields:
        if f.name in target.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


class VersionedTable:
    """A table kept as committed immutable versions under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def committed(self) -> list[str]:
        runs = [d[len("run="):] for d in list_dirs(self.spark, self.path) if d.startswith("run=")]
        return [r for r in runs if exists(self.spark, f"{self.path}/run={r}/{COMMIT_MARKER}")]

    def latest_run(self) -> str | None:
        runs = self.committed()
        return max(runs) if runs else None

    def read(self, run: str | None = None) -> DataFrame | None:
        run = run or self.latest_run()
        if run is None:
            return None
        return self.spark.read.parquet(f"{self.path}/run={run}")

    def write(self, df: DataFrame, run: str) -> DataFrame:
        """Write version ``run`` and commit it; returns the written data read back."""
        out = f"{self.path}/run={run}"
        df.write.mode("overwrite").parquet(out)
        write_marker(self.spark, f"{out}/{COMMIT_MARKER}")
        return self.spark.read.parquet(out)
