"""What each document filter removes, alone and in every order of the filters.

Each filter keeps sorted lists of the ids that fail it: one list per part of the corpus and
range of ids, so that no list outgrows its range and a large part is spread over many tasks.
What a filter removes after others is the difference between its list and the union of
theirs.  Both are merged by galloping: the ids of one list are sought in the other by steps
that double from the place of the last find.  The sizes are summed over the ranges; every
order of the filters is then put together from these sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.arrow_text import codes, per_row, row_starts, slices, texts, utf8, words
from farehouse.session import stored, work_dir
from farehouse.sources.tables import read_table

RANGE = 1 << 16  # width of an id range: at most so many ids are in one list
STRIDE = 32  # ids that share one start of a galloping search
COMMON = 1000  # a text held by more than one document in so many is common; there are at most as many such texts
FILTERS = {
    "A": "under 200 words", "B": "under half of the words are distinct", "C": "over 2 % of the characters are A-Z",
    "D": "holds one of # $ % & * |", "E": "same text as a document with a smaller id",
}
_UPPER = np.isin(np.arange(256), list(range(65, 91)))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def failures(array: pa.Array) -> dict[str, np.ndarray]:
    """Which texts fail each filter that looks at one text alone."""
    n = len(array)
    data, offsets = utf8(array)
    found, row = words(array)
    code, distinct = codes(found)
    n_words = np.diff(row_starts(row, n))
    kinds = np.bincount(np.unique(row * (len(distinct) + 1) + code) // (len(distinct) + 1), minlength=n)
    return {
        "A": n_words < 200,
        "B": 100 * kinds < 50 * n_words,
        "C": 100 * per_row(_UPPER[data], offsets) > 2 * per_row(~_CONTINUES[data], offsets),
        "D": np.asarray(pc.match_substring_regex(array, r"[#$%&*|]"), dtype=bool),
    }


def judged(documents: DataFrame, part: str) -> DataFrame:
    """(doc_id, part, digest, A to D) of every document with an id; a NULL part or text is the empty string."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            array = texts(batch)
            digest = pa.array([hashlib.blake2b(v.as_buffer(), digest_size=16).digest() for v in array], pa.binary())
            fails = failures(array)
            yield pa.record_batch([batch.column("doc_id"), batch.column("part"), digest, *[pa.array(v) for v in fails.values()]], ["doc_id", "part", "digest", *fails])

    chosen = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    return chosen.mapInArrow(judge, "doc_id long, part string, digest binary, A boolean, B boolean, C boolean, D boolean")


def with_copies(found: DataFrame) -> DataFrame:
    """``found`` with E: whether a smaller doc_id has the same digest.  Common texts, of which there
    are at most ``COMMON``, are looked up by a broadcast, so their copies stay where they are."""
    first = found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    limit = found.count() / COMMON
    common, rare = (first.where(c).select("digest", F.col("first").alias(name)) for c, name in ((F.col("n") > limit, "common"), (F.col("n") <= limit, "rare")))
    known = found.join(F.broadcast(common), "digest", "left")
    # a NULL key keeps the copies of common texts out of the exchange by digest
    sought = known.withColumn("key", F.when(F.col("common").isNull(), F.col("digest")))
    spread = sought.where("key IS NOT NULL").join(rare.withColumnRenamed("digest", "key"), "key", "left").withColumn("common", F.col("rare")).drop("rare")
    both = spread.unionByName(sought.where("key IS NULL"))
    return both.withColumn("E", F.coalesce(F.col("doc_id") > F.col("common"), F.lit(False))).drop("digest", "key", "common")


def posting_lists(found: DataFrame, labels: DataFrame, filters: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """Per part and id range: sorted lists of all ids, of those that fail each filter, and of those with each mark of ``labels``.

    A document with several labels has a mark if one of them says 1."""
    marked = labels.groupBy("doc_id").agg(*[F.max(F.col(m) == 1).alias(m) for m in marks]).where(" OR ".join(marks))
    rows = found.join(marked.withColumn("doc_id", F.col("doc_id").cast("long")), "doc_id", "left")

    def ids(column: str):
        return F.array_sort(F.collect_set(F.when(F.col(column), F.col("doc_id")))).alias(column)

    return rows.withColumn("every", F.lit(True)).groupBy("part", F.floor(F.col("doc_id") / RANGE).alias("id_range")).agg(*[ids(c) for c in ("every", *filters, *marks)])


def gallop(ids: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Place of each of the ascending ``sought`` in the ascending ``ids``: how many of these are smaller."""
    n = len(ids)
    low = np.repeat(np.searchsorted(ids, sought[::STRIDE]), STRIDE)[:len(sought)]
    padded = np.r_[ids, np.iinfo(np.int64).max]
    step = np.ones(len(sought), dtype=np.int64)
    moving = np.flatnonzero(padded[low] < sought)
    high = low.copy()
    while len(moving):  # all before ``low`` is smaller; the steps double until one lands on an id that is not
        low[moving] = np.minimum(high[moving] + 1, n)
        high[moving] = np.minimum(low[moving] + step[moving], n)
        step[moving] *= 2
        moving = moving[padded[high[moving]] < sought[moving]]
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        less = padded[middle] < sought[open_]
        low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
    return low


def difference(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """``ids`` without those in ``other``; both ascending."""
    if not len(ids) or not len(other):
        return ids
    return ids[np.r_[other, other[-1]][gallop(other, ids)] != ids]


def union(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Ids in either list, ascending; the new ones of the shorter list are put where they belong in the longer."""
    long, short = (ids, other) if len(ids) >= len(other) else (other, ids)
    new = difference(short, long)
    return np.insert(long, gallop(long, new), new) if len(new) else long


def removals(lists: dict[str, np.ndarray], filters: Sequence[str], marks: Sequence[str]) -> np.ndarray:
    """For each filter and each set of others before it (a bit mask): ids removed by it, removed by all of
    them, and removed by it with each mark."""
    covered = [np.zeros(0, dtype=np.int64)]
    for before in range(1, 1 << len(filters)):
        last = before.bit_length() - 1
        covered.append(union(covered[before ^ 1 << last], lists[filters[last]]))
    sums = np.zeros((len(filters), 1 << len(filters), 2 + len(marks)), dtype=np.int64)
    for k, name in enumerate(filters):
        for before in range(1 << len(filters)):
            if not before >> k & 1:
                gone = difference(lists[name], covered[before])
                sums[k, before] = [len(gone), len(covered[before | 1 << k]), *[len(gone) - len(difference(gone, lists[m])) for m in marks]]
    return sums


def removal_sums(postings: DataFrame, filters: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """(part, filter, before, documents, removed, covered, one column per mark): sizes summed over the id ranges of each part."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[str, list] = {}
            for i, part in enumerate(batch.column("part").to_pylist()):
                lists = {c: np.asarray(batch.column(c)[i].values, dtype=np.int64) for c in ("every", *filters, *marks)}
                known = total.setdefault(part, [0, 0])
                known[0] += len(lists["every"])
                known[1] = known[1] + removals(lists, filters, marks)
            where = [(k, before) for k in range(len(filters)) for before in range(1 << len(filters)) if not before >> k & 1]
            rows = [(part, filters[k], before, count, *sums[k, before].tolist()) for part, (count, sums) in total.items() for k, before in where]
            yield pa.record_batch([pa.array(list(c)) for c in zip(*rows, strict=True)], names) if rows else pa.record_batch([pa.array([], t) for t in kinds], names)

    names = ["part", "filter", "before", "documents", "removed", "covered", *marks]
    kinds = [pa.string(), pa.string(), *[pa.int64()] * (len(names) - 2)]
    sizes = postings.mapInArrow(measure, f"part string, filter string, {', '.join(f'{c} long' for c in names[2:])}")
    return sizes.groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in names[3:]])


def every_order(sums: DataFrame, filters: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """One row per part, order of the filters and step: what is kept, removed and lost there.

    ``redundant`` ids fail the step's filter but were removed before, ``unique_fails`` fail no other,
    and ``shapley`` sums what the filter removes over all orders."""
    n, bit = len(filters), {name: 1 << k for k, name in enumerate(filters)}
    orders = [("".join(order), step + 1, name, sum(bit[f] for f in order[:step])) for order in permutations(filters) for step, name in enumerate(order)]
    steps = sums.sparkSession.createDataFrame(orders, "filter_order string, step int, filter string, before long")
    weight = F.element_at(F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)]), F.bit_count("before") + 1)
    rest = F.element_at(F.create_map(*[F.lit(x) for name in filters for x in (name, 2**n - 1 - bit[name])]), F.col("filter"))
    alone = sums.groupBy("part", "filter").agg(
        F.max(F.when(F.col("before") == 0, F.col("removed"))).alias("failing"), F.max(F.when(F.col("before") == rest, F.col("removed"))).alias("unique_fails"),
        F.sum(weight * F.col("removed")).cast("long").alias("shapley"))
    # ``steps`` has one row per order and step, whatever the input
    return sums.join(alone, ["part", "filter"]).join(F.broadcast(steps), ["filter", "before"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("covered")).alias("kept"), "removed", (F.col("failing") - F.col("removed")).alias("redundant"),
        "unique_fails", *marks, "shapley")


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What the five ``FILTERS`` keep and remove in every order, per value of the column ``part``.

    ``labels`` has doc_id, quality and toxic; ``good_lost`` and ``toxic_lost`` count the removed documents
    with a 1 there.  A NULL text is empty, a NULL part the empty string.  Documents are told
    apart by doc_id: rows without one are left out, and rows of one part with the same doc_id
    count once.  No documents: no rows.
    """
    folder, filters, marks = work_dir(documents.sparkSession, "filter-audit"), list(FILTERS), ["good_lost", "toxic_lost"]
    found = with_copies(stored(judged(documents, part), folder, "judged"))
    marked = labels.select("doc_id", F.col("quality").alias("good_lost"), F.col("toxic").alias("toxic_lost"))
    sums = stored(removal_sums(posting_lists(found, marked, filters, marks), filters, marks), folder, "sums")
    return every_order(sums, filters, marks)


def filter_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit the five document filters per source, in all 120 orders."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
