"""Find stretches of text that repeat with a period, and cut each to its first period.

A run is a stretch of words in which words one period apart are equal and which cannot be
made longer.  Seen from its repeats, a run of period q and length n is a pair of equal
passages of n - q words, q words apart, that differ in the word to the left and in the word
to the right: a maximal pair.  The maximal pairs come from the tree of LCP intervals of each
text's suffix array, built from the longest repeats to the shortest.  An interval holds the
places of its passage in text order, each in the class of the word to its left.  Where
intervals merge, neighbouring places of different intervals and classes form a maximal pair;
if their distance keeps to the length limits, that pair is a run as it stands.

Texts are told apart from the start, so a pair never spans two of them, and texts in which no
short group of words comes twice are left out before any sorting.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrow_text import codes, row_starts, slices, texts, words

LEAST_WORDS = 6  # shorter runs do not count
LEAST_PERIODS = 4  # a run holds its period at least this often
RUN = "start long, length long, period long"


def repeats_group(code: np.ndarray, row: np.ndarray, size: int) -> np.ndarray:
    """Rows in which some group of ``size`` neighbouring words occurs twice (rarely, one that only seems to)."""
    n = len(code) - size + 1
    if n <= 0:
        return row[:0]
    random = np.random.default_rng(1)
    weight = random.integers(0, 2**64, int(code.max()) + 1, dtype=np.uint64)[code]
    key = row[:n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i in range(size):
        key += weight[i:i + n] * np.uint64(2 * int(random.integers(0, 2**62)) + 1)
    inside = np.flatnonzero(row[:n] == row[size - 1:])
    order = inside[np.argsort(key[inside])]
    return np.unique(row[order[1:][key[order[1:]] == key[order[:-1]]]])


def suffix_array(code: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes (each up to the end of its row) in order, and the words that each shares with the next.

    The order by one word becomes that by two, four and so on; only suffixes that still tie are sorted again."""
    n = len(code)
    rank = row * (int(code.max(initial=0)) + 1) + code
    order, tied, width, levels = np.arange(n), np.arange(n), 1, []
    end = np.searchsorted(row, row, side="right")
    first = True
    while True:
        if first:
            key, group = rank, np.zeros(n, dtype=np.int64)
        else:
            ahead = tied + width // 2
            key, group = np.where(ahead < end[tied], rank[np.minimum(ahead, n - 1)] + 1, 0), rank[tied]
        by = np.lexsort((key, group))
        tied, key, group = tied[by], key[by], group[by]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new_value = new_group | np.r_[True, key[1:] != key[:-1]]
        at = np.arange(len(tied))
        # a rank is the place of its first suffix in the whole order
        within = at - np.maximum.accumulate(np.where(new_group, at, 0))
        place = group + within
        rank = rank.copy()
        rank[tied] = place[np.maximum.accumulate(np.where(new_value, at, 0))]
        order[place] = tied
        levels.append(rank)
        alone = new_value & np.r_[new_value[1:], True]
        tied = tied[~alone]
        if not len(tied):
            break
        first, width = False, width * 2
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(a), dtype=np.int64)
    for level in reversed(range(len(levels))):
        ranks = np.r_[levels[level], -1, -2]
        same = ranks[np.minimum(a + shared, n)] == ranks[np.where(b + shared < n, b + shared, n + 1)]
        shared += same.astype(np.int64) << level
    return order, shared


def maximal_pairs(places: list[int], shared: list[int], left: list[int], least: int, periods: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of the runs among suffixes in order; ``shared`` holds what each has in common with the next."""
    def merged(size: int, parts: list[list[int]]) -> Iterator[tuple[int, int, int]]:
        whole = max(parts, key=len)
        origin = {}
        for number, part in enumerate(parts):
            if part is not whole:
                for place in part:
                    insort(whole, place)
                    origin[place] = number
        for place, number in origin.items():
            at = bisect_left(whole, place)
            for a, b in zip(whole[max(at - 1, 0):at + 1], whole[max(at, 1):at + 2], strict=False):
                period = b - a
                if period * (periods - 1) <= size and period + size >= least and left[a] != left[b] and origin.get(a if b == place else b) != number:
                    yield a, size + period, period
        parts[:] = [whole]

    intervals: list[tuple[int, list[list[int]]]] = []
    part = [places[0]]
    for place, size in [*zip(places[1:], shared, strict=True), (-1, -1)]:
        while intervals and intervals[-1][0] > size:
            length, parts = intervals.pop()
            parts.append(part)
            yield from merged(length, parts)
            part = parts[0]
        if intervals and intervals[-1][0] == size:
            intervals[-1][1].append(part)
        else:
            intervals.append((size, [part]))
        part = [place]


def find_runs(code: np.ndarray, row: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """Runs as rows (start, length, period) over the words of all rows, by start, then period.

    ``code`` tells words apart and ``row``, ascending, the text of each; starts count from the first word of all."""
    shortest = min(max(least - q, (periods - 1) * q) for q in range(1, least + 1))
    chosen = np.flatnonzero(np.isin(row, repeats_group(code, row, shortest)))
    if not len(chosen):
        return np.zeros((0, 3), dtype=np.int64)
    some, text = code[chosen].astype(np.int64), row[chosen]
    order, shared = suffix_array(some, text)
    left = np.where(np.r_[True, text[1:] != text[:-1]], -1, np.r_[-1, some[:-1]]).tolist()
    long = np.r_[False, shared >= shortest, False]
    starts, ends = np.flatnonzero(~long[:-1] & long[1:]), np.flatnonzero(long[:-1] & ~long[1:])
    order, shared = order.tolist(), shared.tolist()
    found = {pair for a, b in zip(starts.tolist(), ends.tolist(), strict=True) for pair in maximal_pairs(order[a:b + 1], shared[a:b], left, least, periods)}
    runs = np.array(sorted(found), dtype=np.int64).reshape(-1, 3)
    runs[:, 0] = chosen[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(documents: DataFrame, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row of ``documents``.

    ``runs`` lists start (word number), length and smallest period of every run of at least
    ``least`` words and ``periods`` periods (three or more), by start and period.  ``collapsed`` is the
    text without the words that some run repeats, the others joined by one blank.  NULL and
    empty texts have no words and no runs; other columns are ignored.
    """
    if periods < 3:
        raise ValueError("a run must hold its period at least three times")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, row = words(texts(batch))
            starts = row_starts(row, batch.num_rows)
            runs = find_runs(codes(found)[0], row, least, periods) if len(row) else np.zeros((0, 3), dtype=np.int64)
            edge = np.zeros(len(row) + 1, dtype=np.int64)
            np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
            np.subtract.at(edge, runs[:, 0] + runs[:, 1], 1)
            kept = np.cumsum(edge)[:-1] == 0
            of = row[runs[:, 0]]
            listed = pa.StructArray.from_arrays([pa.array(c) for c in (runs[:, 0] - starts[of], runs[:, 1], runs[:, 2])], ["start", "length", "period"])
            runs_of = pa.ListArray.from_arrays(pa.array(row_starts(of, batch.num_rows), pa.int32()), listed)
            rest = pa.LargeListArray.from_arrays(pa.array(row_starts(row[kept], batch.num_rows), pa.int64()), found.filter(pa.array(kept)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(starts)), runs_of, pa.compute.binary_join(rest, " ").cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, n_words long, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_summary(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one (ties: first start, then smallest period), digests of all runs and of the collapsed text."""
    found = collapse_runs(documents)
    # the greatest struct is the longest run with the smallest start and period
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return found.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_best.start")).alias("start"), F.col("_best.length").alias("length"),
        (-F.col("_best.period")).alias("period"), F.floor(1000 * F.col("_best.length") / -F.col("_best.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
