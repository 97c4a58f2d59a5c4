"""Tables that a nightly job carries from one run to the next.

All tables of a ``StoredState`` move together: a run writes new folders beside the old ones
and then commits one list of the folders that make up each table.  A run that stops half-way
leaves the last state as it was, and one that was committed before is not run again.

A keyed table is split into parts by a hash of its key.  An upsert reads and rewrites only
the parts that its batch touches; the files of all others stay where they are.  A small
batch can also be laid over a table: then no part is rewritten, and readers see its rows in
the place of older ones with their keys.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farehouse.operators.incremental import VersionedTable, sync_columns, target_marks, upsert
from farehouse.session import list_dirs

PART, REPEATED = "_part", "_repeated"
OVER = -1  # in the place of a part's number: rows that lie over the parts
MERGED_AT = 0.25  # rows over a table, as a share of those in its parts, from which they are merged into them
COMPRESSION = "zstd"  # ids and hashes take half the space
FOLDERS = "table_name string, part int, folder string, fields string"


class StoredState:
    """Tables under ``folder``, as the last committed run left them."""

    def __init__(self, spark: SparkSession, folder: str, parts: int = 16):
        """``parts``: into how many parts new keyed tables are split; choose it so that one part fits a task."""
        self.spark, self.folder, self.parts = spark, folder.rstrip("/"), parts
        self._commits = VersionedTable(spark, f"{self.folder}/commits")

    def runs(self) -> list[str]:
        """Committed runs; run names order as text."""
        return sorted(self._commits.committed())

    def folders(self) -> dict[str, list[tuple[int | None, str, str]]]:
        """Per table: (part, folder, schema) of everything that makes it up.  The list has one entry per part or appended run."""
        listed = self._commits.read()
        found: dict[str, list[tuple[int | None, str, str]]] = {}
        for r in listed.collect() if listed is not None else []:
            found.setdefault(r.table_name, []).append((r.part, r.folder, r.fields))
        return found

    def read(self, name: str, parts: list[int] | None = None) -> DataFrame | None:
        """A table, or some parts of it; None where no run has stored it."""
        return _read(self.spark, self.folder, self.folders().get(name, []), parts)

    def begin(self, run: str) -> StateRun:
        """Start a run; its changes count once it is committed."""
        return StateRun(self, run)


def _read(spark: SparkSession, base: str, folders: list[tuple[int | None, str, str]], parts: list[int] | None = None) -> DataFrame | None:
    if not folders:
        return None
    schema = T.StructType.fromJson(json.loads(folders[-1][2]))

    def files(entries: list[tuple[int | None, str, str]]) -> DataFrame:
        paths = [f"{base}/{folder}" for _, folder, _ in entries]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    chosen = files([entry for entry in folders if (entry[0] != OVER if parts is None else entry[0] in parts)])
    over = [entry for entry in folders if entry[0] == OVER and parts is None]
    return upsert(chosen, files(over), next(f.name for f in schema if f.metadata.get("key"))) if over else chosen


class StateRun:
    """The changes of one run, on top of the state that was committed last."""

    def __init__(self, state: StoredState, run: str):
        self.state, self.run, self._folders = state, run, state.folders()

    def read(self, name: str, parts: list[int] | None = None) -> DataFrame | None:
        """A table with the changes made so far in this run."""
        return _read(self.state.spark, self.state.folder, self._folders.get(name, []), parts)

    def _write(self, name: str, df: DataFrame) -> tuple[str, str]:
        folder = f"{name}/run={self.run}"
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{self.state.folder}/{folder}")
        return folder, df.schema.json()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result of this run and read it back; it is no table of the state."""
        folder, _ = self._write(f"work/{name}", df)
        return self.state.spark.read.schema(df.schema).parquet(f"{self.state.folder}/{folder}")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table anew."""
        folder, fields = self._write(name, df)
        self._folders[name] = [(None, folder, fields)]
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table without touching those it has."""
        folder, fields = self._write(name, df)
        self._folders[name] = [*self._folders.get(name, []), (None, folder, fields)]

    def part_of(self, key: str) -> Column:
        return F.pmod(F.hash(F.col(key)), F.lit(self.state.parts))

    def _recast(self, name: str, batch: DataFrame) -> bool:
        """Whether a column of the stored table has another type in the batch."""
        before, kinds = self._folders.get(name, []), {f.name: f.dataType for f in batch.schema}
        return bool(before) and any(kinds.get(f.name, f.dataType) != f.dataType for f in T.StructType.fromJson(json.loads(before[-1][2])))

    def fill(self, name: str, rows: DataFrame, key: str, aside: str) -> None:
        """Make a new keyed table.  Rows whose key repeats are added to the table ``aside`` instead; all are written at once.

        Deal ``rows``, or what they are made from, out by the key into as many partitions as the
        state has parts: then nothing is shuffled here, and a part is one file."""
        folder, fields = f"{name}/run={self.run}", rows.schema.json()
        repeated = F.count(F.lit(1)).over(Window.partitionBy(key)) > 1
        rows.select("*", repeated.alias(REPEATED), self.part_of(key).alias(PART)).write.mode("overwrite").option("compression", COMPRESSION).partitionBy(
            REPEATED, PART).parquet(f"{self.state.folder}/{folder}")
        for table, flag in ((name, "false"), (aside, "true")):
            written = [f"{folder}/{REPEATED}={flag}/{d}" for d in list_dirs(self.state.spark, f"{self.state.folder}/{folder}/{REPEATED}={flag}")]
            entries = [(int(path.rpartition("=")[2]) if table == name else None, path, fields) for path in written]
            self._folders[table] = [*self._folders.get(table, []), *entries]

    def lay_over(self, name: str, batch: DataFrame, key: str) -> None:
        """Like ``upsert``, for a batch that is small beside the table: the parts keep their files.

        Rows laid over a table are kept together.  Once they are many, they are merged into the parts."""
        below = [entry for entry in self._folders.get(name, []) if entry[0] != OVER]
        if not below or self._recast(name, batch):
            self.upsert(name, batch, key)
            return
        over = self.read(name, [OVER]) if len(below) < len(self._folders[name]) else None
        folder, _ = self._write(f"{name}_over", upsert(sync_columns(over, batch), batch, key))
        schema = T.StructType([T.StructField(f.name, f.dataType, f.nullable, {"key": True} if f.name == key else {}) for f in batch.schema])
        rows = self.state.spark.read.schema(schema).parquet(f"{self.state.folder}/{folder}")
        self._folders[name] = below
        if rows.count() > MERGED_AT * self.read(name).count():
            self.upsert(name, rows, key)
        else:
            self._folders[name] = [*below, (OVER, folder, schema.json())]

    def highest(self, name: str, columns: list[str]) -> dict[str, object]:
        """The greatest value of each column of a table, None where it has none.

        Rows laid over a table mostly hold it.  Of the parts, only rows with a greater value are looked at."""
        if not any(part == OVER for part, _, _ in self._folders.get(name, [])):
            return target_marks(self.read(name), columns)
        marks = target_marks(self.read(name, [OVER]), columns)
        greater = reduce(Column.__or__, [F.lit(True) if mark is None else F.col(c) > F.lit(mark) for c, mark in marks.items()])
        rest = target_marks(self.read(name).filter(greater), columns)
        return {c: max((m for m in (marks[c], rest[c]) if m is not None), default=None) for c in columns}

    def upsert(self, name: str, batch: DataFrame, key: str) -> list[int]:
        """Put the rows of ``batch`` (stored, one per key) in the place of those with their key, and add the others.

        The table takes the batch's columns.  Returns the parts that were rewritten."""
        before, recast = self._folders.get(name, []), self._recast(name, batch)
        if any(part == OVER for part, _, _ in before):
            batch = self.store(f"{name}_over", upsert(sync_columns(self.read(name, [OVER]), batch), batch, key))
            before = [entry for entry in before if entry[0] != OVER]
        # a part without rows is not written, so it must not be listed either; a changed type rewrites all parts
        touched = {r[0] for r in batch.select(self.part_of(key).alias(PART)).distinct().collect()} | ({part for part, _, _ in before} if recast else set())
        merged = upsert(sync_columns(self.read(name, sorted(touched)), batch), batch, key)
        folder = f"{name}/run={self.run}"
        merged.withColumn(PART, self.part_of(key)).repartition(PART).write.mode("overwrite").option("compression", COMPRESSION).partitionBy(PART).parquet(f"{self.state.folder}/{folder}")
        fields = batch.schema.json()
        self._folders[name] = [(part, old, fields) for part, old, _ in before if part not in touched] + [(part, f"{folder}/{PART}={part}", fields) for part in sorted(touched)]
        return sorted(touched)

    def commit(self) -> None:
        """Make the changes of this run the state that later runs start from."""
        rows = [(name, *entry) for name, entries in self._folders.items() for entry in entries]
        self.state._commits.write(self.state.spark.createDataFrame(rows, FOLDERS).coalesce(1), self.run)
