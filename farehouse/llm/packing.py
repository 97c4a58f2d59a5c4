"""Packing token sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared
piece lengths).  Pieces are placed longest first, each into the open sequence that fits it
under every capacity and is best by the chosen rule: the smallest weighted norm of what
would remain, or the largest weighted product of demand and remaining room.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.arrow_text import slices, texts
from farehouse.llm.tokens import WordTokenizer
from farehouse.session import stored, work_dir
from farehouse.sources.tables import read_table

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 16384  # pieces packed together; each group leaves at most a few sequences half full
WEIGHTS = (1.0, 0.01, 0.01)


def cut_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end: int = 0) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids_crc32) of at most ``size`` tokens.

    Every document is closed by the id ``end``; a NULL or empty text is that id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        for batch in slices(batches):
            ids, offsets = encoder.encode(texts(batch), end)
            lengths = np.diff(offsets)
            counts = -(-lengths // size)
            row = np.repeat(np.arange(len(lengths)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * size
            length = np.minimum(size, lengths[row] - start)
            first = offsets[row] + start
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), (first + length).tolist(), strict=True)]
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(sums, pa.int64())],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float], rule: str = "norm", weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length; ``lengths`` must be in descending order."""
    full = np.array(capacity, dtype=np.float64)
    weight = np.array(weights)
    room = np.empty((len(lengths), 3))
    name = np.empty(len(lengths), dtype=np.int64)
    number, offset, open_, made = np.empty(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64), 0, 0
    smallest = float(lengths[-1]) if len(lengths) else 0.0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) * length])
        left = room[:open_] - need
        fits = (left >= 0).all(axis=1)
        if fits.any():
            if rule == "norm":
                rank = ((left / full) ** 2) @ weight
            else:
                rank = -(room[:open_] / full) @ (weight * need / full)
            at = int(np.argmin(np.where(fits, rank, np.inf)))
        else:
            at, open_ = open_, open_ + 1
            room[at], name[at], made = full, made, made + 1
        number[i], offset[i] = name[at], full[0] - room[at, 0]
        room[at] -= need
        if room[at, 0] < smallest or room[at, 1] < 1:
            open_ -= 1
            room[at], name[at] = room[open_], name[open_]
    return number, offset


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, documents: int | None = None, attention: float | None = None,
                rule: str = "norm", group: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens.

    ``documents`` and ``attention`` bound the pieces and the sum of squared lengths of a
    sequence; unset, neither binds before the tokens do.  Pieces are dealt by hash into
    groups of about ``group`` that are packed apart, so no task grows with the input.
    """
    capacity = (size, documents or size, attention or float(size) ** 2)
    columns = pieces.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        if rows.num_rows:
            rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
            number, offset = best_fit(np.asarray(rows["length"]), capacity, rule)
            number += TaskContext.get().partitionId() << 32
            yield from rows.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset)).to_batches(10_000)

    dealt = pieces.repartition(max(1, -(-pieces.count() // group)), F.xxhash64("doc_id", "piece"))
    return dealt.select(*columns).mapInArrow(_nonempty(pack), ", ".join(f"{c} {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long")


def _nonempty(pack):
    """Leave out tasks without a batch, whose table would have no schema."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield from pack(iter([first, *batches]))
    return run


def pack_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut and pack whole documents; one row per piece."""
    pieces = cut_documents(documents, tokenizer, size)
    return pack_pieces(stored(pieces, work_dir(documents.sparkSession, "packing"), "pieces"), size)


def packed_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents, tokenized with the word vocabulary of the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, root, "documents"), tokenizer)
