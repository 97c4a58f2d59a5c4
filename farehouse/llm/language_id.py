"""Language identification with string kernels.

Two texts are as similar as the share of byte n-grams (one to three bytes) that occur in
both: the blended-spectrum presence kernel.  A bounded sample of labelled documents is
reduced to Nyström landmarks, and kernel ridge regression learns one scorer per language.
The kernel is linear in the presence vectors, so the landmarks fold into one weight
matrix, and texts are scored by a matrix product per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from farehouse.llm.arrow_text import slices, texts, utf8
from farehouse.sources.tables import read_table

UNDETERMINED = "und"
PER_LANGUAGE = 400  # labelled documents a language is learnt from, at most
LANDMARKS = 256
SPECTRUM = 32768  # n-grams kept, those found in most sampled documents first
RIDGE = 1e-2
TEMPERATURE = 8.0
_CODES = 256 + 256**2 + 256**3


def gram_codes(data: np.ndarray) -> list[np.ndarray]:
    """Codes of all n-grams that start at each byte, for n = 1, 2, 3."""
    wide = data.astype(np.int32)
    two = wide[:-1] * 256 + wide[1:]
    return [wide, two + 256, two[:-1] * 256 + wide[2:] + (256 + 256**2)] if len(data) > 1 else [wide]


@dataclass(frozen=True)
class LanguageModel:
    """``grams`` are the codes of the learnt spectrum; ``weights`` has a row for each, a column per language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def presence(self, array: pa.Array, place: np.ndarray) -> np.ndarray:
        """Which n-grams of the spectrum each text holds; ``place`` maps a code to its column + 1."""
        data, offsets = utf8(array)
        row = np.repeat(np.arange(len(array)), np.diff(offsets))
        held = np.zeros((len(array), len(self.grams) + 1), dtype=bool)
        for n, codes in enumerate(gram_codes(data)):
            column = place[codes]
            inside = (column > 0) & (row[:len(codes)] == row[n:])
            held[row[:len(codes)][inside], column[inside]] = True
        return held[:, 1:]

    def places(self) -> np.ndarray:
        place = np.zeros(_CODES, dtype=np.uint16)
        place[self.grams] = np.arange(1, len(self.grams) + 1)
        return place

    def score(self, held: np.ndarray) -> np.ndarray:
        """Share of belief in each language, for each row of presence flags."""
        size = np.sqrt(np.maximum(held.sum(axis=1), 1))[:, None]
        raw = held.astype(np.float32) @ self.weights / size + self.offset
        power = np.exp(TEMPERATURE * (raw - raw.max(axis=1, keepdims=True)))
        return power / power.sum(axis=1, keepdims=True)


def fit(grams: list[np.ndarray], languages: list[str], landmarks: int = LANDMARKS, spectrum: int = SPECTRUM) -> LanguageModel:
    """Learn from the distinct n-gram codes and the language of each sampled document."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros(0, dtype=np.int64), np.zeros((0, 0), dtype=np.float32), np.zeros(0))
    codes, found = np.unique(np.concatenate(grams), return_counts=True)
    kept = np.sort(codes[np.lexsort((codes, -found))[:spectrum]])
    held = np.zeros((len(grams), len(kept)), dtype=np.float32)
    for i, g in enumerate(grams):
        held[i, np.flatnonzero(np.isin(kept, g, assume_unique=True))] = 1
    held /= np.sqrt(np.maximum(held.sum(axis=1), 1))[:, None]
    marks = held[np.random.default_rng(0).permutation(len(held))[:landmarks]]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    strong = values > 1e-6 * values[-1]
    project = vectors[:, strong] / np.sqrt(values[strong])
    mapped = held @ (marks.T @ project)
    target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    share = np.sqrt(1 / np.maximum((target > 0).sum(axis=0), 1))[(target > 0).argmax(axis=1)][:, None]
    centre, level = np.average(mapped, axis=0, weights=share[:, 0]**2), np.average(target, axis=0, weights=share[:, 0]**2)
    a, b = (mapped - centre) * share, (target - level) * share
    beta = np.linalg.solve(a.T @ a + RIDGE * np.eye(a.shape[1]), a.T @ b)
    return LanguageModel(names, kept, (marks.T @ (project @ beta)).astype(np.float32), level - centre @ beta)


def sampled_grams(documents: DataFrame, per_language: int) -> tuple[list[np.ndarray], list[str]]:
    """Distinct n-gram codes and language of up to ``per_language`` documents of each language,
    drawn by a hash of the document's id."""
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    wanted = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, 1.3 * per_language / n))]) if sizes else F.lit(None)
    drawn = labelled.where(draw < wanted[F.col("lang")]) if sizes else labelled

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams = [np.unique(np.concatenate(gram_codes(np.frombuffer(t.encode(), dtype=np.uint8)))) for t in texts(batch).to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("lang"), pa.array(grams, pa.list_(pa.int32()))], ["doc_id", "lang", "grams"])

    rows = drawn.select("doc_id", "lang", "text").mapInArrow(measure, "doc_id long, lang string, grams array<int>").toArrow()
    order, seen = np.argsort(np.asarray(rows["doc_id"])), dict.fromkeys(sizes, 0)
    languages, grams = rows["lang"].to_pylist(), rows["grams"].combine_chunks()
    chosen = []
    for i in order:
        if seen[languages[i]] < per_language:
            seen[languages[i]] += 1
            chosen.append(i)
    return [np.asarray(grams[int(i)].values) for i in chosen], [languages[i] for i in chosen]


def predict(documents: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """(key, lang_pred, score) of every document; the key may be any column, a struct of the whole row too.

    A text that is NULL or has no letter gets ``und`` with score 0, as does every text when
    nothing was learnt.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, names = model.places(), np.array([*model.languages, UNDETERMINED], dtype=object)
        for part in slices(batches):
            for start in range(0, part.num_rows, 256):
                batch = part.slice(start, 256)
                text = texts(batch)
                best, score = np.full(len(text), -1), np.zeros(len(text))
                if model.languages:
                    shares = model.score(model.presence(text, place))
                    lettered = np.asarray(pc.match_substring_regex(text, r"\pL"), dtype=bool)
                    best, score = np.where(lettered, shares.argmax(axis=1), -1), np.where(lettered, shares.max(axis=1), 0.0)
                yield pa.record_batch([batch.column(key), pa.array(names[best], pa.string()), pa.array(score, pa.float64())], [key, "lang_pred", "score"])

    schema = StructType([documents.schema[key], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return documents.select(key, "text").mapInArrow(judge, schema)


def held_out(doc_id: str = "doc_id", folds: int = 5):
    """Documents kept apart from learning: those whose id's CRC-32 is divisible by ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == 0


def learn_languages(documents: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """A model of the languages named in ``documents``, learnt outside the held-out part."""
    return fit(*sampled_grams(documents.where(~held_out()), per_language))


def document_language_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, telling which ones the model has not seen."""
    documents = read_table(spark, root, "documents")
    found = predict(documents, learn_languages(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
