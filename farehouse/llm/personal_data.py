"""Find e-mail addresses, IP addresses, card and phone numbers in whole texts.

Fixed patterns find what is written in full.  A skip-chain conditional random field then
labels the words with digits or an @ that the patterns leave: words side by side share a
potential, and so do repeated or similar words far apart, so that a number that is written in
full once is known again where its prefix is missing.  Loopy message passing brings the
labels of a document into agreement.  The field learns from the patterns' own finds, some of
which are hidden from it, so that it has to use the look of a word and its neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.arrow_text import slices, texts
from farehouse.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 4000  # documents the field learns from, at most
SAMPLE_CHARS = 20_000  # longer documents are not drawn for learning
CERTAIN = 0.95  # probability from which a word counts as personal data
HIDDEN = 0.5  # share of the patterns' finds that learning hides
ROUNDS = 30  # of message passing, at most
SIMILAR_DIGITS = 7  # numbers that end in the same digits are similar

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MARK = re.compile(r"[0-9@]")
_CORE = re.compile(r"[A-Za-z0-9+(](?:.*[A-Za-z0-9)])?", re.S)
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DOUBLED = str.maketrans("0123456789", "0246813579")


def passes_luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    return (sum(map(int, digits[-1::-2])) + sum(map(int, digits[-2::-2].translate(_DOUBLED)))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of everything the patterns find, by start, then kind; matches of one kind don't overlap."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            start = at
            while start > last and (c := text[start - 1]) < "\x7f" and (c.isalnum() or c in "._%+-"):
                start -= 1
            if start < at:
                last = domain.end()
                found.append((start, last, 0))
        at = text.find("@", max(at + 1, last))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), m.end(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), m.end(), 2))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(m[0].count, "0123456789")) <= 15:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


@dataclass
class Words:
    """The words with digits or an @ of some texts, as a graph: ``pairs[t]`` lists the links of type t."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    looks: np.ndarray
    label: np.ndarray  # 0, or 1 + the kind of a pattern's find that covers the word
    pairs: tuple[np.ndarray, np.ndarray, np.ndarray]  # side by side, repeated, similar


def looks_of(core: str) -> list[int]:
    """What a word looks like, as 0 and 1."""
    digits = _NOT_DIGIT.sub("", core)
    n, letters = len(digits), bool(re.search(r"[^\W\d_]", core))
    size = [n == 0, n == 1, 2 <= n <= 3, 4 <= n <= 6, n == 7, 8 <= n <= 11, 12 <= n <= 15, n == 16, 17 <= n <= 19, n > 19]
    parts = core.split(".")
    return [1, *map(int, size), int(letters), int("@" in core), int("@" in core and "." in core.split("@")[-1]), int(core[0] == "+"), int("(" in core), int("-" in core),
            int(len(parts) == 4 and all(p.isdecimal() for p in parts)), int(len(parts) > 1 and not letters), int(12 <= n <= 19 and not letters and passes_luhn(digits))]


LOOKS = len(looks_of("0"))


def words_of(found: Iterator[tuple[int, str, list[tuple[int, int, int]]]]) -> Words:
    """The graph of several texts, each given with its number and the patterns' finds."""
    rows, looks, pairs = [], [], ([], [], [])
    for number, text, spans in found:
        seen: dict[str, list[int]] = {}
        behind, span = -2, 0
        for place, m in enumerate(_WORD.finditer(text)):
            if not _MARK.search(m[0]) or not (core := _CORE.search(m[0])):
                continue
            node, start, end = len(rows), m.start() + core.start(), m.start() + core.end()
            while span < len(spans) and spans[span][1] <= start:
                span += 1
            label = next((1 + kind for a, b, kind in spans[span:span + len(KINDS)] if a < end and b > start), 0)
            rows.append((number, start, end, label))
            looks.append(looks_of(core[0]))
            if behind == place - 1:
                pairs[0].append((node - 1, node))
            behind = place
            digits = _NOT_DIGIT.sub("", core[0])
            keys = [(1, core[0].lower())] + ([(2, digits[-SIMILAR_DIGITS:])] if len(digits) >= SIMILAR_DIGITS else [])
            for kind, key in keys:
                # the first and the previous occurrence: every repeat is near the others, with two links a word
                others = seen.setdefault((kind, key), [node, node])
                pairs[kind].extend((other, node) for other in set(others) - {node})
                others[1] = node
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    return Words(*table[:, :3].T, np.array(looks, dtype=np.float64).reshape(-1, LOOKS), table[:, 3], tuple(np.array(p, dtype=np.int64).reshape(-1, 2) for p in pairs))


@dataclass
class Field:
    """Weights of the words' looks and finds, and one table of label potentials per type of link."""

    own: np.ndarray
    links: np.ndarray


def _evidence(words: Words, shown: np.ndarray) -> np.ndarray:
    """Looks of the words, and the patterns' finds where they are shown."""
    return np.hstack([words.looks, np.eye(len(KINDS) + 1)[words.label * shown][:, 1:]])


def learn_field(words: Words, steps: int = 400, rate: float = 0.1, shrink: float = 1e-5) -> Field:
    """Weights under which each word's label is likeliest given those of its neighbours (pseudo-likelihood).

    A word that the patterns leave, but that repeats one of their finds, is taken to be of the same kind."""
    n, k = len(words.label), len(KINDS) + 1
    field = Field(np.zeros((LOOKS + k - 1, k)), np.zeros((3, k, k)))
    if not n:
        return field
    label, repeats = words.label.copy(), np.concatenate(words.pairs[1:])
    for a, b in (repeats.T, repeats[:, ::-1].T):
        left = words.label[a] == 0
        label[a[left]] = np.maximum(label[a[left]], words.label[b[left]])
    truth = np.eye(k)[label]
    x = _evidence(words, np.random.default_rng(0).random(n) >= HIDDEN)
    before, after = [], []
    for pair in words.pairs:
        a, b = np.zeros((n, k)), np.zeros((n, k))
        np.add.at(a, pair[:, 1], truth[pair[:, 0]])
        np.add.at(b, pair[:, 0], truth[pair[:, 1]])
        before.append(a)
        after.append(b)
    weights = [field.own, *field.links]
    speed, size = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        score = x @ weights[0] + sum(a @ w + b @ w.T for a, b, w in zip(before, after, weights[1:], strict=True))
        score -= score.max(axis=1, keepdims=True)
        chance = np.exp(score)
        error = truth - chance / chance.sum(axis=1, keepdims=True)
        slopes = [x.T @ error, *[a.T @ error + (b.T @ error).T for a, b in zip(before, after, strict=True)]]
        for i, slope in enumerate(slopes):
            slope = slope / n - shrink * weights[i]
            if i > 1:  # repeated and similar words have no order
                slope = (slope + slope.T) / 2
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            size[i] = 0.99 * size[i] + 0.01 * slope**2
            weights[i] = weights[i] + rate * (speed[i] / (1 - 0.9**step)) / (np.sqrt(size[i] / (1 - 0.99**step)) + 1e-8)
    return Field(weights[0], np.stack(weights[1:]))


def label_chances(words: Words, field: Field, rounds: int = ROUNDS) -> np.ndarray:
    """Probability of each label of each word, by loopy message passing."""
    own = _evidence(words, np.ones(len(words.label), dtype=np.int64)) @ field.own
    source = np.concatenate([p[:, side] for p in words.pairs for side in (0, 1)])
    target = np.concatenate([p[:, 1 - side] for p in words.pairs for side in (0, 1)])
    tables = [np.exp(w) for link in field.links for w in (link, link.T)]
    ends = np.cumsum([0, *[len(p) for p in words.pairs for _ in (0, 1)]])
    back = np.concatenate([np.arange(ends[i ^ 1], ends[(i ^ 1) + 1]) for i in range(len(tables))])
    message = np.zeros((len(source), own.shape[1]))
    for _ in range(rounds if len(source) else 0):
        total = own.copy()
        np.add.at(total, target, message)
        sent = total[source] - message[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        new = np.log(np.concatenate([sent[ends[i]:ends[i + 1]] @ table for i, table in enumerate(tables)]))
        new -= new.max(axis=1, keepdims=True)
        change = np.abs(new - message).max()
        message = (message + new) / 2
        if change < 1e-3:
            break
    total = own.copy()
    np.add.at(total, target, message)
    chance = np.exp(total - total.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def added_spans(words: Words, field: Field, certain: float = CERTAIN) -> Iterator[tuple[int, int, int, int]]:
    """(text, start, end, kind) of what the field finds beside the patterns; parts of one number that stand side by side are one span."""
    chance = label_chances(words, field)
    label = np.where((chance.max(axis=1, initial=0) >= certain) & (words.label == 0), chance.argmax(axis=1), 0)
    beside = set(words.pairs[0][:, 1].tolist())
    open_ = None
    for node in np.flatnonzero(label).tolist():
        kind = int(label[node]) - 1
        if open_ and open_[4] == node - 1 and node in beside and open_[3] == kind and KINDS[kind] in ("card", "phone"):
            open_ = (*open_[:2], int(words.end[node]), kind, node)
            continue
        if open_:
            yield open_[:4]
        open_ = (int(words.text[node]), int(words.start[node]), int(words.end[node]), kind, node)
    if open_:
        yield open_[:4]


def learn_personal_data(documents: DataFrame, sample: int = SAMPLE, chars: int = SAMPLE_CHARS) -> Field:
    """A field learnt from at most ``sample`` documents of at most ``chars`` characters that hold a digit or an @, drawn by a hash of their id."""
    drawn = documents.where(F.col("text").rlike("[0-9@]") & (F.char_length("text") <= chars)).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn.distinct()), "doc_id").where(F.char_length("text") <= chars).limit(sample).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return learn_field(words_of((i, r.text or "", pattern_spans(r.text or "")) for i, r in enumerate(rows)))


def find_personal_data(documents: DataFrame, field: Field) -> DataFrame:
    """(doc_id, found, added) of every row of ``documents``: start, end (exclusive) and kind of each span, in
    characters; ``found`` by the patterns, ``added`` by the field and apart from these.  A NULL text is
    empty and has none; other columns are ignored."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            array = texts(batch)
            some = np.flatnonzero(np.asarray(pc.match_substring_regex(array, "[0-9@]"), dtype=bool)).tolist()
            read = [(i, text := array[i].as_py(), pattern_spans(text)) for i in some]
            found, added = [[] for _ in range(len(array))], [[] for _ in range(len(array))]
            for i, _, spans in read:
                found[i] = [{"start": a, "end": b, "kind": KINDS[kind]} for a, b, kind in spans]
            for i, a, b, kind in added_spans(words_of(iter(read)), field):
                added[i].append({"start": a, "end": b, "kind": KINDS[kind]})
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, kinds), pa.array(added, kinds)], ["doc_id", "found", "added"])

    kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    spans, key = "array<struct<start: bigint, end: bigint, kind: string>>", documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id {key}, found {spans}, added {spans}")


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: what the patterns find, counted and digested, and all spans."""
    documents = read_table(spark, root, "documents")
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])

    def listed(spans):
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], rank[s["kind"]], s["end"], s["kind"])))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(documents, learn_personal_data(documents))
    kinds = F.col("found.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("found")).cast("binary"), 256).alias("base_sha256"), listed(F.concat("found", "added")).alias("spans"))
