"""Web archives: write pages as WARC records, read them back and merge their capture index.

Spark's text writer produces the archives, so they may lie on any file system it knows.
A payload seen before is stored once; later captures become revisit records.  Reading an
archive gives a run of captures sorted by URL key, time and page.  The runs are cut at
common boundaries and each range is merged by a loser tree, which costs one comparison per
level for each capture and yields one global order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.session import work_dir
from farehouse.sources.tables import read_table

LEAST_BYTES = 1000  # smaller payloads are stored again each time
RECORDS_PER_FILE = 2048
CAPTURED_AT = "2025-01-01T00:00:00Z"  # of pages without a time of their own
RANGES = 64  # parts in which the runs are merged, at least
RANGE_CAPTURES = 100_000
_END = "\r\n\r\n"
_ID = re.compile(rb"<urn:page:(-?\d+)>")
_CAPTURE = "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, position long"


def write_archives(pages: DataFrame, path: str, captured_at: str = CAPTURED_AT, least: int = LEAST_BYTES) -> None:
    """Write one WARC record per page (page_id, url, html; NULL html is an empty payload) below ``path``.

    Of the pages with an equal payload of at least ``least`` bytes, the one with the
    largest page_id holds it and the others refer to it.
    """
    body = F.coalesce("html", F.lit(""))
    full = pages.select("page_id", F.coalesce(F.regexp_replace("url", r"[\s\x00-\x1F]+", "%20"), F.lit("")).alias("url"), body.alias("html"), F.sha1(body).alias("digest"), F.octet_length(body).alias("size"))
    first = (full.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("held_by"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").select("digest", "held_by"))
    record = full.join(first, "digest", "left").withColumn("again", F.coalesce(F.col("held_by") != F.col("page_id"), F.lit(False)) & (F.col("size") >= least))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(_END))
    block = F.concat(http, F.when(F.col("again"), F.lit("")).otherwise(F.col("html")))
    lines = [
        F.lit("WARC/1.0"),
        F.when(F.col("again"), F.lit("WARC-Type: revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")).otherwise(F.lit("WARC-Type: response")),
        F.format_string("WARC-Record-ID: <urn:page:%d>", "page_id"),
        F.when(F.col("again"), F.format_string("WARC-Refers-To: <urn:page:%d>", "held_by")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.format_string("Content-Length: %d", F.octet_length(block)),
    ]
    record.select(F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), block).alias("value")).write.option("lineSep", _END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def url_key(url: str) -> str:
    """Sort-friendly form of a URL: host labels reversed, then path and query, in lower case."""
    try:
        parts = urlsplit(url.strip().lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def records(content: bytes) -> Iterator[tuple[int, dict[bytes, bytes], bytes]]:
    """Offset, header fields and block of each record of an archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(b": ", 1) for line in content[at:end].split(b"\r\n")[1:])
        stop = end + 4 + int(fields[b"Content-Length"])
        yield at, fields, content[end + 4:stop]
        at = stop + 4


def capture(archive: str, at: int, fields: dict[bytes, bytes], block: bytes) -> tuple:
    """The index entry of a record; the digest of a stored payload is computed from its bytes."""
    head, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
    kind, digest = fields[b"WARC-Type"].decode(), fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{archive}: damaged record at byte {at}")
    refers = _ID.search(fields.get(b"WARC-Refers-To", b""))
    return (url_key(fields[b"WARC-Target-URI"].decode()), fields[b"WARC-Date"].decode(), int(_ID.search(fields[b"WARC-Record-ID"])[1]),
            size, digest, kind, int(refers[1]) if refers else None, archive, at)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: inner nodes keep the loser of their match, so a
    new head only meets the losers on its way up."""
    runs = [r for r in runs if r]
    k = len(runs)
    if k < 2:
        yield from runs[0] if runs else ()
        return
    place, heads = [1] * k, [(False, r[0][:3]) for r in runs]
    done = (True,)
    loser, winner = [0] * k, [0] * (2 * k)
    winner[k:] = range(k)
    for node in range(k - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], loser[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winner[1]
    while heads[best] != done:
        run, at = runs[best], place[best]
        yield run[at - 1]
        heads[best] = (False, run[at][:3]) if at < len(run) else done
        place[best] = at + 1
        node = (k + best) // 2
        while node:
            if heads[loser[node]] < heads[best]:
                best, loser[node] = loser[node], best
            node //= 2


def capture_histories(spark: SparkSession, path: str, boundaries: list[tuple[str, str, int]]) -> DataFrame:
    """Index entries of all archives below ``path`` in one global order (column ``capture_order``):
    by URL key, time and page.

    ``boundaries`` are ascending (URL key, time, page_id) that cut the index into ranges of
    similar size; captures of one busy URL may fall into several.
    """
    schema = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("archive", pa.string()), ("position", pa.int64())])
    names = schema.names

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from bisect import bisect_right

        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                run = sorted((capture(name.as_py(), *r) for r in records(content.as_py())), key=lambda c: c[:3])
                parts: dict[int, list[dict]] = {}
                for c in run:
                    parts.setdefault(bisect_right(boundaries, c[:3]), []).append(dict(zip(names, c, strict=True)))
                yield pa.record_batch([pa.array(list(parts), pa.int32()), pa.array(list(parts.values()), pa.list_(pa.struct(schema)))], ["part", "run"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, list[list[tuple]]] = {}
        for batch in batches:
            for part, run in zip(batch.column("part").to_pylist(), batch.column("run").to_pylist(), strict=True):
                runs.setdefault(part, []).append([tuple(c.values()) for c in run])
        for part in sorted(runs):
            merged = list(merge_runs(runs.pop(part)))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*merged, strict=True), schema, strict=True)]
            yield pa.record_batch([*columns, pa.array((part << 40) + np.arange(len(merged)))], [*names, "capture_order"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = files.mapInArrow(read, f"part int, run array<struct<{_CAPTURE.replace(' ', ':').replace(',:', ',')}>>")
    return runs.repartition(len(boundaries) + 1, "part").mapInArrow(merge, f"{_CAPTURE}, capture_order long")


def index_boundaries(pages: DataFrame, ranges: int = RANGES, captured_at: str = CAPTURED_AT) -> list[tuple[str, str, int]]:
    """Boundaries for ``capture_histories`` from a sample of 32 pages a range, drawn by a hash of the id."""
    ranges = max(ranges, pages.count() // RANGE_CAPTURES)
    drawn = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")).orderBy(F.xxhash64("page_id")).limit(32 * ranges).collect()
    keys = sorted((url_key(r.url), captured_at, r.page_id) for r in drawn)
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def archived_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and return what the archives hold, as a globally ordered capture index."""
    pages = read_table(spark, root, "pages")
    path = work_dir(spark, "warc")
    write_archives(pages, path)
    found = capture_histories(spark, path, index_boundaries(pages))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "capture_order", "archive", "position")
