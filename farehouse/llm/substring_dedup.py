"""Remove long passages that occur more than once in a corpus.

A passage repeats when ``least`` bytes in a row also start somewhere else.  Equal windows of
``least`` bytes have the same smallest hash of the short strings inside them, so runs of
windows are dealt out by that hash and every repeat meets in one place.  There the runs
form one text, whose Burrows-Wheeler transform is searched breadth-first: extending the
intervals of all strings of length 0, 1, 2, ... to the left yields the common prefixes of
neighbouring suffixes by increasing length, and the search stops at ``least``.  Suffixes
still undivided then start the same passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.arrow_text import slices, texts, utf8
from farehouse.session import stored, work_dir
from farehouse.sources.tables import read_table

LEAST_BYTES = 400
ANCHOR_BYTES = 64  # length of the strings whose smallest hash places a window
SEGMENT = 1 << 21  # window starts handled at once
BLOCK = 1 << 20  # bytes searched together, or one larger group
END = 0xFF  # never occurs in UTF-8
_RUNS = "doc_id long, anchor long, start long, length long, content long, inner boolean"


def anchor_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on; ``size`` is a power of two."""
    key, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < size:
        mixed = key[:-width] * np.uint64(0x9E3779B97F4A7C15) ^ (key[width:] + np.uint64(width)) * np.uint64(0xC2B2AE3D27D4EB4F)
        key, width = mixed ^ (mixed >> np.uint64(29)), 2 * width
    return key


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value among the ``width`` values from each position on."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def window_runs(data: np.ndarray, offsets: np.ndarray, least: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring windows of one row with the same anchor: row, anchor, first and last
    start, and whether a window may repeat inside the run."""
    for begin in range(0, max(len(data) - least + 1, 0), SEGMENT):
        part = data[begin:begin + SEGMENT + least - 1]
        hashes = anchor_hashes(part, anchor)
        smallest = window_minima(hashes, least - anchor + 1)
        start = np.arange(begin, begin + len(smallest))
        row = np.searchsorted(offsets, start, side="right") - 1
        inside = start + least <= offsets[row + 1]
        leaves = np.zeros(len(start), dtype=bool)
        leaves[:-1] = (hashes[:len(start) - 1] == smallest[:-1]) & (smallest[1:] == smallest[:-1])
        start, row, smallest, leaves = start[inside], row[inside], smallest[inside], leaves[inside]
        if len(start):
            cut = np.flatnonzero((smallest[1:] != smallest[:-1]) | (row[1:] != row[:-1])) + 1
            first, last = np.r_[0, cut], np.r_[cut, len(start)] - 1
            yield row[first], smallest[first], start[first], start[last], np.logical_or.reduceat(leaves, first)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a text in the order of the ``depth`` or more bytes from them on (the text is read as a ring)."""
    key = np.zeros(len(text), dtype=np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | np.roll(text, -i).astype(np.uint64)
    width = 8
    while True:
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(len(text), dtype=np.uint64)
        rank[order] = np.r_[0, np.cumsum(ranked[1:] != ranked[:-1])]
        if width >= depth:
            return order
        key = rank * np.uint64(len(text)) + np.roll(rank, -width)
        width *= 2


def undivided(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order, and for each place in it whether the suffix shares ``least`` bytes with the one before.

    Level ``n`` of the search holds intervals of strings of length ``n``.  A string that one
    more byte on the left turns into a new interval whose right border is still open closes
    it with common prefix ``n``.
    """
    n = len(text)
    order = suffix_order(text, least)
    before = text[order - 1]
    to = np.empty(n, dtype=np.int64)  # place of the suffix that starts one byte earlier
    by_byte = np.argsort(before, kind="stable")
    to[by_byte] = np.arange(n)
    sorted_bytes = before[by_byte]
    byte_end = np.r_[sorted_bytes[1:] != sorted_bytes[:-1], True]
    open_border = np.ones(n + 1, dtype=bool)
    owner = np.full(n + 2, -1, dtype=np.int64)
    first, stop = np.array([0]), np.array([n])
    for _ in range(least):
        size = stop - first
        member = np.repeat(np.arange(len(size)), size)
        place = to[np.arange(len(member)) + np.repeat(first - np.cumsum(size) + size, size)]
        owner[place] = member
        ends = np.sort(place[(owner[place + 1] != member) | byte_end[place]]) + 1
        starts = np.sort(place[(owner[place - 1] != member) | byte_end[place - 1]])
        owner[place] = -1
        new = open_border[ends]
        first, stop = starts[new], ends[new]
        open_border[stop] = False
        if not len(first):
            break
    open_border[0] = False
    return order, open_border[:n]


def repeated_starts(runs: list[bytes], copies: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(run, first, last): windows of ``least`` bytes, by their start in the run, that occur more
    than once among the runs; ``copies`` says how often each run occurs."""
    text = np.frombuffer(b"".join(r + bytes([END]) for r in runs), dtype=np.uint8)
    sizes = np.array([len(r) + 1 for r in runs])
    begin = np.cumsum(sizes) - sizes
    order, joined = undivided(text, least)
    repeated = np.zeros(len(text), dtype=bool)
    repeated[order] = joined | np.r_[joined[1:], False]
    run = np.repeat(np.arange(len(runs)), sizes)
    at = np.arange(len(text)) - begin[run]
    repeated = (repeated | (copies[run] > 1)) & (at + least < sizes[run])
    edge = np.diff(np.r_[False, repeated, False].astype(np.int8))
    for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1, strict=True):
        yield int(run[a]), int(at[a]), int(at[b])


def repeated_spans(documents: DataFrame, least: int = LEAST_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """(doc_id, start, stop): byte ranges that passages of at least ``least`` repeated bytes cover; ranges may overlap."""
    folder = work_dir(documents.sparkSession, "repeated-passages")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SEGMENT):
            data, offsets = utf8(texts(batch))
            whole = data.tobytes()
            for row, key, first, last, inner in window_runs(data, offsets, least, anchor):
                content = [xxhash.xxh3_64_intdigest(whole[a:b]) for a, b in zip(first.tolist(), (last + least).tolist(), strict=True)]
                yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), pa.array(key.view(np.int64)), pa.array(first - offsets[row]), pa.array(last + least - first),
                                       pa.array(np.array(content, dtype=np.uint64).view(np.int64)), pa.array(inner)], ["doc_id", "anchor", "start", "length", "content", "inner"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist(), strict=True):
                data = text.as_py().encode()
                yield pa.record_batch([pa.array([w["anchor"] for w in wanted], pa.int64()), pa.array([w["content"] for w in wanted], pa.int64()), pa.array([w["copies"] for w in wanted], pa.int64()),
                                       pa.array([data[w["start"]:w["start"] + w["length"]] for w in wanted], pa.binary())], ["anchor", "content", "copies", "bytes"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            hits = list(repeated_starts(rows["bytes"].to_pylist(), np.asarray(rows["copies"]), least))
            run, first, last = np.array(hits, dtype=np.int64).reshape(-1, 3).T
            return pa.record_batch([rows["anchor"].combine_chunks().take(pa.array(run)), rows["content"].combine_chunks().take(pa.array(run)), pa.array(first), pa.array(last + least)], ["anchor", "content", "first", "stop"])

        held, size = [], 0
        for batch in batches:
            anchors = np.asarray(batch.column("anchor"))
            groups = np.r_[0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors)]
            for a, b in zip(groups[:-1].tolist(), groups[1:].tolist(), strict=True):
                group = batch.slice(a, b - a)
                if size >= BLOCK and held[-1].column("anchor")[0] != group.column("anchor")[0]:
                    yield found(pa.Table.from_batches(held))
                    held, size = [], 0
                held.append(group)
                size += sum(len(x) for x in group.column("bytes").to_pylist())
        if held:
            yield found(pa.Table.from_batches(held))

    runs = stored(documents.select("doc_id", "text").mapInArrow(place, _RUNS), folder, "runs")
    kinds = runs.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "length", "inner")).alias("sample"))
    shared = kinds.groupBy("anchor").agg(F.sum("copies").alias("total")).where("total > 1")
    wanted = kinds.join(shared, "anchor", "left").where("total > 1 OR sample.inner").select("sample.doc_id", F.struct("anchor", "content", "copies", "sample.start", "sample.length").alias("run"))
    holders = wanted.groupBy("doc_id").agg(F.collect_list("run").alias("wanted"))
    pieces = documents.select("doc_id", "text").join(holders, "doc_id").select("text", "wanted").mapInArrow(cut, "anchor long, content long, copies long, bytes binary")
    repeats = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "anchor long, content long, first long, stop long")
    repeats = stored(repeats, folder, "repeats")
    return runs.join(repeats, ["anchor", "content"]).select("doc_id", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("stop")).alias("stop"))


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """(doc_id, text, n_bytes, n_removed, n_spans, kept): ``kept`` holds the remaining bytes of each text.

    A passage may begin or end inside a character, so the rest is binary.  NULL texts are empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(texts(batch).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data, kept, at, removed, count = text.encode(), [], 0, 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if start > at or not count:
                        count += 1
                        kept.append(data[at:start])
                        at = start
                    removed += max(0, stop - at)
                    at = max(at, stop)
                rows.append((len(data), removed, count, b"".join([*kept, data[at:]])))
            yield pa.record_batch([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return documents.select("doc_id", "text").join(by_doc, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove all repeated passages from all documents; the remaining bytes are returned as their SHA-256."""
    documents = read_table(spark, root, "documents")
    return remove_spans(documents, repeated_spans(documents)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
