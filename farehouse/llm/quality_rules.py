"""Document quality: fixed base rules, then boosted trees over document statistics.

One pass over the texts computes the statistics of each document with array operations.
The trees learn from labelled documents (see ``boosted_trees``) and only travel to the
tasks as small node arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm import boosted_trees
from farehouse.llm.arrow_text import codes, flatten, per_row, row_starts, slices, texts, utf8, words
from farehouse.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 8  # words of a repeated window
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SAMPLE = 6000  # labelled documents the trees learn from, at most

# Direction in which each statistic may move the quality score (0: free).
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_word_share": -1,
    "distinct_word_share": 0, "same_as_previous_share": -1, "upper_case_share": -1, "exclamations_per_word": -1,
    "one_sign_word_share": -1, "words_per_line": 0,
}
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_UPPER = np.isin(np.arange(256), list(range(65, 91)))


def repeated_word_counts(code: np.ndarray, row: np.ndarray, n_rows: int, window: int = WINDOW) -> np.ndarray:
    """Words of each row that lie in a window of ``window`` words found at least twice in that row."""
    n = len(code) - window + 1
    if n <= 0:
        return np.zeros(n_rows, dtype=np.int64)
    random = np.random.default_rng(1)
    weight = random.integers(0, 2**64, int(code.max()) + 1, dtype=np.uint64)[code]
    step = random.integers(0, 2**63, window, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    key = row[:n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i in range(window):
        key += weight[i:i + n] * step[i]
    inside = np.flatnonzero(row[:n] == row[window - 1:])
    key = key[inside]
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(n_rows, dtype=np.int64)
    at = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
    starts = inside[twice[at] == key]
    edge = np.zeros(len(code) + 1, dtype=np.int32)
    edge[starts] += 1
    np.subtract.at(edge, starts + window, 1)
    return np.bincount(row[np.cumsum(edge)[:-1] > 0], minlength=n_rows)


def statistics(array: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts named in ``COUNTS`` and the feature matrix of each text."""
    n = len(array)
    data, offsets = utf8(array)
    found, row = words(array)
    code, distinct = codes(found)
    starts = row_starts(row, n)
    n_words = np.diff(starts)
    lines, line_row = flatten(pc.split_pattern(array, "\n"))
    full = np.asarray(pc.not_equal(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0))
    line_code, distinct_lines = codes(lines.filter(pa.array(full)))
    line_row = line_row[full]
    pairs = np.unique(line_row * (len(distinct_lines) + 1) + line_code)
    n_lines = np.bincount(line_row, minlength=n)
    counts = {
        "n_words": n_words,
        "word_chars": per_row(~(_SPACE | _CONTINUES)[data], offsets),
        "n_symbols": per_row(_SYMBOLS[data], offsets),
        "n_dup_lines": n_lines - np.bincount(pairs // (len(distinct_lines) + 1), minlength=n),
        "n_repeat_words": repeated_word_counts(code, row, n),
    }
    many = np.maximum(n_words, 1)
    same = np.zeros(len(code), dtype=bool)
    same[1:] = (code[1:] == code[:-1]) & (row[1:] == row[:-1])
    sign = np.asarray(pc.match_substring_regex(distinct, r"^[^\pL\pN]$"), dtype=bool)
    kinds = np.unique(row * (len(distinct) + 1) + code) // (len(distinct) + 1)
    features = np.stack([
        np.log1p(n_words), counts["word_chars"] / many, counts["n_symbols"] / many, counts["n_dup_lines"] / np.maximum(n_lines, 1),
        counts["n_repeat_words"] / many, np.bincount(kinds, minlength=n) / many, np.bincount(row[same], minlength=n) / many,
        per_row(_UPPER[data], offsets) / np.maximum(counts["word_chars"], 1), per_row(data == ord("!"), offsets) / many,
        np.bincount(row[sign[code]] if len(code) else row, minlength=n) / many, n_words / np.maximum(n_lines, 1),
    ], axis=1)
    return counts, features


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of at most ``size`` labelled documents, drawn by a hash of their id."""
    drawn = (labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("_label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    chosen = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = statistics(texts(batch))[1]
            yield pa.record_batch([batch.column("doc_id"), batch.column("_label"), pa.array(list(x), pa.list_(pa.float64()))], ["doc_id", "label", "x"])

    rows = chosen.mapInArrow(measure, "doc_id long, label double, x array<double>").collect()
    rows.sort(key=lambda r: r.doc_id)
    return np.array([r.x for r in rows]).reshape(-1, len(FEATURES)), np.array([r.label for r in rows])


def score_documents(documents: DataFrame, forest: boosted_trees.Forest, threshold: float = 0.5) -> DataFrame:
    """One row per document: its counts, ``base_failed``, the trees' ``score`` and ``kept``.

    A NULL or empty text has no words, so it fails the base rules.  Other columns of
    ``documents`` are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, features = statistics(texts(batch))
            failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
            quality = forest.score(features)
            yield pa.record_batch(
                [batch.column("doc_id"), *[pa.array(counts[c], pa.int64()) for c in COUNTS], pa.array(failed), pa.array(~failed & (quality >= threshold)), pa.array(quality)],
                ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    columns = ", ".join(f"{c} long" for c in COUNTS)
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id long, {columns}, base_failed boolean, kept boolean, score double")


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> boosted_trees.Forest:
    """Trees that tell good from bad documents, learnt from at most ``sample`` labelled ones."""
    x, y = labelled_sample(documents, labels, label, sample)
    return boosted_trees.fit(x, y, np.array(list(FEATURES.values())))


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document: counts, base rules and the learnt verdict."""
    documents = read_table(spark, root, "documents")
    return score_documents(documents, fit_quality(documents, read_table(spark, root, "labels")))
