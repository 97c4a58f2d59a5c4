"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within the radius differ in so few bits that at least two of
``radius + 2`` bit blocks are equal, so candidates share a bucket keyed by two blocks.
Inside a bucket the comparison is bit-sliced: bit ``k`` of 64 fingerprints lies in one
word, so one XOR compares that bit for 64 pairs, carry-save counters add the differing
bits of all 64 pairs at once, and a block of pairs is dropped as soon as every pair in it
exceeds the radius.  A task reports a spanning set of the links it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.arrow_text import slices, texts
from farehouse.llm.components import connected_components
from farehouse.session import stored, work_dir
from farehouse.sources.tables import read_table

SEED = 42
TILE = 4096  # fingerprints of one bucket that are compared in one place
CHUNK = 1 << 17  # rows compared at once


def shingle_hashes(text: str, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words, lower-cased A-Z; a shorter text is one run, no word gives none."""
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return []
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    size = min(size, len(found))
    starts = np.r_[0, ends[:-1] + 1][:len(found) - size + 1]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist(), strict=True)]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fingerprint of each row: bits set in over half of its ``counts`` hashes (none: zero).

    Eight one-byte counters fit in a word, so runs of up to 255 hashes are added at once."""
    out = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    sizes = counts[full]
    runs = -(-sizes // 255)
    first = np.cumsum(sizes) - sizes
    run_first = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(run_first, runs)
    cuts = np.repeat(first, runs) + 255 * within
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), cuts)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), run_first, axis=0)
        for byte in range(8):
            out[full] |= (2 * ones[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            each = [shingle_hashes(t, shingle_words) for t in texts(batch).to_pylist()]
            counts = np.array([len(h) for h in each])
            prints = majority_bits(np.fromiter((h for hs in each for h in hs), dtype=np.uint64, count=counts.sum()), counts)
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, fingerprint long")


def bit_planes(prints: np.ndarray, spare: int) -> np.ndarray:
    """Plane k holds bit k of all fingerprints, 64 to a word, with ``spare`` zero words behind."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.stack([_packed(bits[:, k], spare) for k in range(64)])


def _packed(flags: np.ndarray, spare: int = 0) -> np.ndarray:
    words = np.zeros(-(-len(flags) // 64) + spare, dtype=np.uint64)
    octets = np.packbits(flags, bitorder="little")
    words.view(np.uint8)[:len(octets)] = octets
    return words


def close_pairs(prints: np.ndarray, bucket: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of fingerprints in the same bucket (rows sorted by bucket) within ``radius`` bits."""
    n = len(prints)
    ends = np.searchsorted(bucket, bucket, side="right")
    behind = ends - np.arange(n) - 1
    furthest = int(behind.max(initial=0))
    planes = bit_planes(prints, furthest // 64 + 2)
    digits = radius.bit_length()
    for step in range(1, furthest + 1):
        live = _packed(behind >= step)
        block = np.flatnonzero(live)
        live = live[block]
        jump, shift = divmod(step, 64)
        counter = [np.zeros(len(block), dtype=np.uint64) for _ in range(digits)]
        over = ~live
        for k in range(64):
            plane = planes[k]
            other = plane[block + jump]
            if shift:
                other = (other >> np.uint64(shift)) | (plane[block + jump + 1] << np.uint64(64 - shift))
            carry = plane[block] ^ other
            for c in range(digits):
                counter[c], carry = counter[c] ^ carry, counter[c] & carry
            over |= carry
            if k % 8 == 7:
                beyond = over | _greater(counter, radius)
                keep = beyond != np.uint64(0xFFFFFFFFFFFFFFFF)
                if not keep.all():
                    block, over, counter = block[keep], over[keep], [c[keep] for c in counter]
                if not len(block):
                    break
        if len(block):
            near = np.unpackbits((~(over | _greater(counter, radius))).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            word, lane = np.nonzero(near)
            at = block[word] * 64 + lane
            yield at, at + step


def _greater(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counted bits exceed the radius."""
    greater, equal = np.zeros_like(counter[0]), np.full_like(counter[0], 0xFFFFFFFFFFFFFFFF)
    for c in reversed(range(len(counter))):
        if radius >> c & 1:
            equal &= counter[c]
        else:
            greater |= equal & counter[c]
            equal &= ~counter[c]
    return greater


def spanning_links(prints: np.ndarray, bucket: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what ``close_pairs`` connects: each fingerprint with the first of its group."""
    root = np.arange(len(prints))
    for a, b in close_pairs(prints, bucket, radius):
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            if not apart.any():
                break
            np.minimum.at(root, high[apart], low[apart])
            while (root != root[root]).any():
                root = root[root]
    moved = np.flatnonzero(root != np.arange(len(root)))
    return prints[moved], prints[root[moved]]


def bucket_keys(fingerprint: Column, radius: int) -> Column:
    """One key for each pair of bit blocks, of which at least one is shared within the radius."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    masks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    return F.array(*[F.xxhash64(F.lit(i), fingerprint.bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)])


def fingerprint_links(prints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    A bucket of more than ``tile`` values is cut into parts, and each two parts meet in a
    task of their own."""
    keyed = prints.select("fingerprint", F.explode(bucket_keys(F.col("fingerprint"), radius)).alias("bucket"))
    large = keyed.groupBy("bucket").count().where(F.col("count") > tile).select("bucket", F.ceil(F.col("count") / tile).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint", F.lit(7)), F.col("parts")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.xxhash64("bucket", F.least(p, part), F.greatest(p, part)))
    placed = keyed.join(large, "bucket", "left").select(
        "fingerprint", F.explode(F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(met)).alias("bucket"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(prints: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
            a, b = spanning_links(prints.view(np.uint64), bucket, radius)
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        prints = bucket = np.zeros(0, dtype=np.int64)
        for batch in batches:
            prints = np.r_[prints, np.asarray(batch.column("fingerprint"))]
            bucket = np.r_[bucket, np.asarray(batch.column("bucket"))]
            if len(prints) >= CHUNK and bucket[0] != bucket[-1]:
                cut = int(np.searchsorted(bucket, bucket[-1]))
                yield linked(prints[:cut], bucket[:cut])
                prints, bucket = prints[cut:], bucket[cut:]
        if len(prints):
            yield linked(prints, bucket)

    return placed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents whose fingerprints differ in at most ``radius``
    bits are linked, and ``component_id`` is the smallest doc_id that links reach.

    Texts without a word (NULL, empty, blank) have fingerprint zero and are linked like any
    other.  Equal fingerprints are reduced to one row before any comparison.
    """
    folder = work_dir(documents.sparkSession, "simhash")
    prints = stored(fingerprints(documents, shingle_words), folder, "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), folder, "distinct")
    roots = connected_components(fingerprint_links(distinct, radius), folder).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").select("fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    classes = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents into near-duplicate classes; fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
