"""Katz back-off language model: learn word-pair counts from a corpus and score its texts.

The probability of a word after another is its Good-Turing discounted share among the
words seen there; what the discounts free goes to all other words in proportion to their
own probability, so each history sums to one exactly.  The pair counts are a table
partitioned by history.  Every occurrence of a history comes to its partition, with the
number of the document it stands in, so a partition is counted, normalised and evaluated
in one place and only sums per document leave it.  A slice of the corpus names each
distinct pair once, which keeps this exchange small.  Histories too common for one
partition are counted beforehand, and their pairs are dealt out by both words.

Single words: every learnt word keeps its own probability.  The counts of the most frequent
ones are sent to every task; those of the others are joined to the partitions that need them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.arrow_text import codes, row_starts, slices, texts, words
from farehouse.session import stored, work_dir
from farehouse.sources.tables import read_table

FREQUENT_WORDS = 1 << 17  # words whose counts are sent to every task
PARTITION_TOKENS = 1_500_000
COMMON = PARTITION_TOKENS  # histories and pairs seen more often are dealt out to several partitions
DISCOUNTED = 5  # counts up to this are discounted
BEGIN, END = np.uint64(1), np.uint64(2)  # stand for the borders of a text among the word hashes
SUMS = ("n_tokens", "n_known", "log_counts", "score")
_LOW = np.uint64((1 << 48) - 1)


def token_hashes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token (lower-cased A-Z; each text is closed by ``END``) and the offsets of the texts."""
    n = len(array)
    found, row = words(pc.ascii_lower(array))
    code, distinct = codes(found)
    known = np.fromiter((xxhash.xxh3_64_intdigest(w.encode()) for w in distinct.to_pylist()), dtype=np.uint64, count=len(distinct))
    starts = row_starts(row, n)
    return np.insert(known[code] if len(code) else known, starts[1:], END), starts + np.arange(n + 1)


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, count) of all tokens, by hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=6 << 20):
            word, n = np.unique(token_hashes(texts(batch))[0], return_counts=True)
            yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(n)], ["word", "count"])

    return documents.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


class SingleWords:
    """Probability of single words from the ``total`` tokens and ``distinct`` words learnt."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        order, self.total = np.argsort(frequent & _LOW), total
        self.words, self.shares = (frequent & _LOW)[order], counts[order] / (total + 1)
        self.rest = (total + 1 - counts.sum()) / (total + 1) / (distinct - len(frequent) + 1)

    def extended(self, words: np.ndarray, counts: np.ndarray) -> SingleWords:
        """With other learnt words; those that are still missing count as unknown."""
        whole = SingleWords(words, counts, self.total, len(words))
        own, shares = np.r_[self.words, whole.words], np.r_[self.shares, whole.shares]
        order = np.argsort(own)
        whole.words, whole.shares, whole.rest = own[order], shares[order], 1 / (self.total + 1)
        return whole

    def probability(self, word: np.ndarray) -> np.ndarray:
        """For words given by the lower 48 bits of their hashes."""
        if not len(self.words):
            return np.full(len(word), self.rest)
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        return np.where(self.words[at] == word, self.shares[at], self.rest)


def discounts(counts: np.ndarray) -> np.ndarray:
    """Factor for counts 0 .. DISCOUNTED by Katz's form of Good-Turing; where the counts of
    counts are too thin for it, half an occurrence is taken off."""
    return discount_factors(np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3).astype(float))


def discount_factors(n: np.ndarray) -> np.ndarray:
    """The same from the number of pairs by count, the last for all larger counts."""
    r = np.arange(1, DISCOUNTED + 1)
    plain = (r - 0.5) / r
    if (n[1:DISCOUNTED + 2] > 0).all():
        common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        turing = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if common < 1 else plain
        plain = np.where((turing > 0) & (turing < 1), turing, plain)
    return np.r_[1.0, plain]


def back_off(history: np.ndarray, word: np.ndarray, counts: np.ndarray, single: SingleWords) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each distinct pair, and the learnt count of its history.

    ``counts`` may be zero: such a word was not learnt after this history and gets its own
    probability times the history's back-off weight (one for an unknown history)."""
    _, group = np.unique(history, return_inverse=True)
    own, factor = single.probability(word), discounts(counts)
    kept = counts * np.where(counts <= DISCOUNTED, factor[np.minimum(counts, DISCOUNTED)], 1.0)
    total, held = np.bincount(group, counts), np.bincount(group, kept)
    size = np.where(held < total, total, total + 1)  # nothing discounted: one more place for other words
    seen = np.bincount(group, np.where(counts > 0, own, 0.0))
    weight = np.where(total > 0, (1 - held / size) / np.maximum(1 - seen, 1e-12), 1.0)
    return np.where(counts > 0, kept / size[group], weight[group] * own), total[group]


def pair_keys(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    key = history * np.uint64(0x9E3779B97F4A7C15) ^ (word & _LOW) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (key ^ key >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)


class CommonHistories:
    """Histories whose pairs are dealt out by both words, and their common pairs by slice, too."""

    def __init__(self, history: np.ndarray):
        self.history = np.sort(history)
        self.total = self.size = self.weight = np.zeros(len(history))
        self.factor = discount_factors(np.zeros(DISCOUNTED + 3))
        self.pairs, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def learn(self, documents: DataFrame, counted: DataFrame, total: int, folder: str) -> None:
        """Count the pairs of these histories in ``documents``; only sums per history and the common pairs are collected."""
        histories = self.history

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, size=6 << 20):
                before, token, _ = followed_words(batch)
                here = np.isin(before, histories)
                before, token = before[here], token[here]
                _, first, n = np.unique(pair_keys(before, token), return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(before[first].view(np.int64)), pa.array(token[first].view(np.int64)), pa.array(n)], ["history", "word", "n"])

        pairs = documents.select("text").mapInArrow(count, "history long, word long, n long").groupBy("history", "word").agg(F.sum("n").alias("n"))
        pairs = stored(pairs, folder, "common-histories")
        sizes = np.zeros(DISCOUNTED + 3)
        for r in pairs.groupBy(F.least("n", F.lit(DISCOUNTED + 2)).alias("n")).count().collect():
            sizes[r["n"]] = r["count"]
        self.factor = discount_factors(sizes)
        kept = F.col("n") * F.coalesce(F.get(F.array(*map(F.lit, self.factor.tolist())), F.least("n", F.lit(DISCOUNTED + 1)).cast("int")), F.lit(1.0))
        sums = pairs.join(counted, "word").groupBy("history").agg(F.sum("n").alias("total"), F.sum(kept).alias("held"), (F.sum("count") / (total + 1)).alias("seen")).toPandas()
        sums = sums.set_index(sums.history.to_numpy(np.int64).view(np.uint64)).loc[self.history]
        self.total, held, seen = (sums[c].to_numpy(float) for c in ("total", "held", "seen"))
        self.size = np.where(held < self.total, self.total, self.total + 1)
        self.weight = (1 - held / self.size) / np.maximum(1 - seen, 1e-12)
        common = pairs.where(F.col("n") > COMMON).toPandas()
        keys = pair_keys(*(common[c].to_numpy(np.int64).view(np.uint64) for c in ("history", "word")))
        order = np.argsort(keys)
        self.pairs, self.counts = keys[order], common.n.to_numpy(np.int64)[order]

    def parts(self, before: np.ndarray, token: np.ndarray, partitions: int, number: int) -> np.ndarray:
        """Partition of each pair in slice ``number``; those from ``partitions`` on hold only common histories."""
        key, far = before * np.uint64(0x9E3779B97F4A7C15), np.isin(before, self.history)
        pair = pair_keys(before[far], token[far])
        key[far] = np.where(np.isin(pair, self.pairs), pair + np.uint64((number + 1) * 0xC2B2AE3D27D4EB4F % (1 << 64)), pair)
        return (key >> np.uint64(33)) % np.uint64(partitions) + far.astype(np.uint64) * np.uint64(partitions)

    def back_off(self, history: np.ndarray, word: np.ndarray, counts: np.ndarray, single: SingleWords) -> tuple[np.ndarray, np.ndarray]:
        """Like ``back_off`` for pairs of these histories."""
        if len(self.pairs):
            pair = pair_keys(history, word)
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            counts = np.where(self.pairs[at] == pair, self.counts[at], counts)
        at = np.searchsorted(self.history, history)
        kept = counts * np.where(counts <= DISCOUNTED, self.factor[np.minimum(counts, DISCOUNTED)], 1.0)
        return np.where(counts > 0, kept / self.size[at], self.weight[at] * single.probability(word)), self.total[at]


def followed_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before each token, the token and the offsets of the texts."""
    token, offsets = token_hashes(texts(batch))
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[offsets[:-1]] = BEGIN
    return before, token, offsets


def rare_words(documents: DataFrame, counted: DataFrame, partitions: int, single: SingleWords, common: CommonHistories) -> DataFrame:
    """(part, words, counts): the learnt words outside ``single`` that each partition of pairs holds."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, size=6 << 20)):
            before, token, _ = followed_words(batch)
            part = common.parts(before, token, partitions, (TaskContext.get().partitionId() << 32) + number)
            rare = ~np.isin(token & _LOW, single.words)
            found = np.unique(np.stack([part[rare], token[rare]]), axis=1)
            yield pa.record_batch([pa.array(found[0].astype(np.int32)), pa.array(found[1].view(np.int64))], ["part", "word"])

    found = documents.select("text").mapInArrow(find, "part int, word long").distinct().join(counted, "word")
    return found.groupBy("part").agg(F.collect_list(F.struct("word", "count")).alias("found")).select("part", F.col("found.word").alias("words"), F.col("found.count").alias("counts"))


def packed_pairs(documents: DataFrame, partitions: int, common: CommonHistories) -> DataFrame:
    """Occurrences of word pairs: for each slice of documents and partition one row of arrays."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, size=6 << 20)):
            here = (TaskContext.get().partitionId() << 32) + number
            docs, held = (pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(c)) for c in ("doc_id", "held_out"))
            before, token, offsets = followed_words(batch)
            part = common.parts(before, token, partitions, here)
            doc = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(offsets))
            order = np.lexsort((token, before, part))
            part, before, token, doc = part[order], before[order], token[order] & _LOW, doc[order]
            new = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (token[1:] != token[:-1])]) if len(part) else np.zeros(0, dtype=int)
            times = np.diff(np.r_[new, len(part)])
            cuts = np.r_[0, np.flatnonzero(np.diff(part[new])) + 1, len(new)]
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                pairs = new[a:b]
                head = np.flatnonzero(np.r_[True, before[pairs][1:] != before[pairs][:-1]])
                word = token[pairs]
                first, stop = pairs[0], pairs[-1] + times[b - 1]
                blobs = [before[pairs][head], np.diff(np.r_[head, len(pairs)]).astype(np.int32), (word & np.uint64(0xFFFFFFFF)).astype(np.uint32), (word >> np.uint64(32)).astype(np.uint16), times[a:b].astype(np.int32), doc[first:stop]]
                yield pa.record_batch([pa.array([int(part[first])], pa.int32()), pa.array([here]), docs, held, *[pa.array([x.tobytes()], pa.binary()) for x in blobs]],
                                      ["part", "slice", "docs", "held", "history", "pairs", "low", "high", "times", "doc"])

    return documents.mapInArrow(pack, "part int, slice long, docs array<long>, held array<boolean>, history binary, pairs binary, low binary, high binary, times binary, doc binary")


def evaluated_partition(rows: list[dict], back_off: Callable, single: SingleWords) -> pa.RecordBatch:
    """Sums per document over the occurrences of one partition of histories, in one row for each slice."""
    def joined(name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(r[name] for r in rows), dtype=kind)

    shift = np.cumsum([0, *[len(r["docs"]) for r in rows]])
    held = np.concatenate([np.asarray(r["held"], dtype=bool) for r in rows])
    doc = np.concatenate([np.frombuffer(r["doc"], dtype=np.int32) + s for r, s in zip(rows, shift, strict=False)])
    history = np.repeat(joined("history", "u8"), joined("pairs", "i4"))
    word = joined("low", "u4").astype(np.uint64) | joined("high", "u2").astype(np.uint64) << np.uint64(32)
    times = joined("times", "i4")
    order = np.lexsort((word, history))
    new = np.r_[True, (np.diff(history[order]) != 0) | (np.diff(word[order]) != 0)]
    pair = np.empty(len(order), dtype=np.int64)
    pair[order] = np.cumsum(new) - 1
    of = np.repeat(pair, times)
    first = order[new]
    counts = np.bincount(of[~held[doc]], minlength=len(first))
    probability, total = back_off(history[first], word[first], counts, single)
    inner = history[first] != BEGIN
    n = int(shift[-1])
    sums = np.stack([
        np.bincount(doc, minlength=n), np.bincount(doc, (inner & (total > 0))[of], n),
        np.bincount(doc, np.where(inner, np.log10(total + 1), 0.0)[of], n), np.bincount(doc, np.log10(probability)[of], n)])
    present = np.flatnonzero(sums[0])
    cuts = np.searchsorted(present, shift)
    doc_id = np.concatenate([np.asarray(r["docs"], dtype=np.int64) for r in rows])[present]
    place = present - np.repeat(shift[:-1], np.diff(cuts))
    lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(v)) for v in (doc_id, place, *sums[:, present])]
    return pa.record_batch([pa.array([r["slice"] for r in rows], pa.int64()), *lists], ["slice", "doc_id", "place", *SUMS])


def summed_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document from the rows of all partitions, which arrive ordered by slice."""
    def summed(rows: pa.Table) -> pa.RecordBatch:
        flat = {c: np.asarray(pc.list_flatten(rows[c])) for c in ("doc_id", "place", *SUMS)}
        doc, first, row = np.unique(flat["place"], return_index=True, return_inverse=True)
        return pa.record_batch([pa.array(flat["doc_id"][first]), *[pa.array(np.bincount(row, flat[c], len(doc))) for c in SUMS]], ["doc_id", *SUMS])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        number = np.asarray(batch.column("slice"))
        cuts = np.r_[0, np.flatnonzero(np.diff(number)) + 1, len(number)]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if held and a < b and held[0].column("slice")[0].as_py() != number[a]:
                yield summed(pa.Table.from_batches(held))
                held = []
            held += [batch.slice(a, b - a)] if a < b else []
    if held:
        yield summed(pa.Table.from_batches(held))


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    The model learns from the documents outside ``held_out``.  ``base_score`` comes from
    single words with one occurrence added to each, ``score`` from the back-off model; both
    are log10 probabilities of the whole text and its end.  A NULL text is empty.  Words
    are told apart by 64-bit hashes.
    """
    marked = documents.select("doc_id", "text", held_out.alias("held_out"))
    folder, learnt = work_dir(documents.sparkSession, "language-model"), marked.where(~F.col("held_out"))
    counted = stored(word_counts(learnt), folder, "words")
    total, distinct = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    ends = counted.where(F.col("word") == int(END)).select("count").first()
    ends = ends["count"] if ends else 0
    top = counted.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).toArrow()
    single = SingleWords(np.asarray(top["word"]).astype(np.int64).view(np.uint64), np.asarray(top["count"]).astype(np.int64), total, distinct)

    often = [r["word"] for r in counted.where((F.col("count") > COMMON) & (F.col("word") != int(END))).select("word").collect()]
    common = CommonHistories(np.r_[np.array(often, dtype=np.int64).view(np.uint64), np.full(int(ends > COMMON), BEGIN)])
    if len(common.history):
        common.learn(learnt, counted, total, folder)
    partitions = int(total // PARTITION_TOKENS + 1)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        known = everywhere = single.extended(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64))
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                row = {k: v.values if k in ("docs", "held", "words", "counts") else v.as_py() for k, v in row.items()}
                if held and held[0]["part"] != row["part"]:
                    yield evaluated_partition(held, back_off if held[0]["part"] < partitions else common.back_off, known)
                    held, known = [], everywhere
                if row["slice"] is None:  # comes first in its partition
                    known = single.extended(np.asarray(row["words"]).view(np.uint64), np.asarray(row["counts"]))
                else:
                    held.append(row)
        if held:
            yield evaluated_partition(held, back_off if held[0]["part"] < partitions else common.back_off, known)

    lists = ", ".join(f"{c} array<double>" for c in SUMS)
    pairs = packed_pairs(marked, partitions, common).unionByName(rare_words(marked, counted, partitions, single, common), allowMissingColumns=True)
    parts = pairs.repartition(partitions, "part").sortWithinPartitions("part", F.asc_nulls_first("slice")).mapInArrow(
        evaluate, f"slice long, doc_id array<long>, place array<long>, {lists}")
    sums = parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(summed_slices, "doc_id long, " + ", ".join(f"{c} double" for c in SUMS))
    base = F.col("log_counts") + F.log10(F.lit(float(ends + 1))) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return sums.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), (F.col("n_known") + int(ends > 0)).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def text_probability_job(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents, a seventh of them unseen by the model."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    scored = score_texts(read_table(spark, root, "documents"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
