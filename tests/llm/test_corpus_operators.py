"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from farehouse.llm import (boosted_trees, chat_format, decontamination, katz_model, language_id, packing,
                           quality_rules, simhash_dedup, substring_dedup, warc_archive)
from farehouse.session import work_dir

DOCS = "doc_id long, text string, score double, held_out boolean"  # the last two clash with result names


def made_words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    found: dict[int, str | None] = {i: made_words(rng, rng.randint(30, 200)) for i in range(20)}
    found |= {20: None, 21: "", 22: " \n\t", 23: found[3], 24: found[3], 25: "Ab " + found[4], 26: found[5] + "\n" + found[6], 27: "one", 28: made_words(rng, 6000), 29: "a b " * 300}
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, v, 0.0, False) for k, v in texts.items()], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts_match_plain_python():
    text = "x y\nx y\n \n" + "a b c d e f g h " * 2 + "#1 <é>"
    counts, _ = quality_rules.statistics(pa.array([text, "", "one"]))
    assert [int(counts[c][0]) for c in quality_rules.COUNTS] == [22, 25, 3, 1, 16]
    assert [int(counts[c][1]) for c in quality_rules.COUNTS] == [0] * 5


def test_trees_keep_to_their_direction():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 2))
    y = ((x[:, 0] < 0.5) ^ (rng.random(2000) < 0.1)).astype(float)
    forest = boosted_trees.fit(x, y, np.array([-1, 0]))
    grid = np.stack([np.linspace(0, 1, 200), np.full(200, 0.3)], axis=1)
    assert (np.diff(forest.score(grid)) <= 1e-12).all()
    assert ((forest.score(x) > 0.5) == (x[:, 0] < 0.5)).mean() > 0.95


def test_quality_defines_odd_texts(documents, nothing):
    forest = boosted_trees.fit(np.zeros((0, 11)), np.zeros(0), np.array(list(quality_rules.FEATURES.values())))
    rows = {r.doc_id: r for r in quality_rules.score_documents(documents, forest).collect()}
    assert len(rows) == 30 and all(rows[i].base_failed and not rows[i].kept for i in (20, 21, 22, 27, 29)) and not rows[28].base_failed
    assert quality_rules.score_documents(nothing, forest).count() == 0


def test_repeated_passages_match_brute_force(documents, texts, nothing):
    least, data = 40, {k: (v or "").encode() for k, v in texts.items()}
    seen = Counter(d[i:i + least] for d in data.values() for i in range(len(d) - least + 1))
    spans = substring_dedup.repeated_spans(documents, least, 16)
    for r in substring_dedup.remove_spans(documents, spans).collect():
        d = data[r.doc_id]
        gone = np.zeros(len(d) + 1, dtype=bool)
        for i in range(len(d) - least + 1):
            if seen[d[i:i + least]] > 1:
                gone[i:i + least] = True
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(d), gone.sum(), (np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        assert bytes(r.kept) == np.frombuffer(d, dtype=np.uint8)[~gone[:-1]].tobytes()
    assert substring_dedup.repeated_spans(nothing).count() == 0


def test_benchmark_items_match_brute_force(spark, documents, texts, nothing):
    items = {1: " ".join(texts[0].split()[5:25]), 2: "Not, there at all or anywhere", 3: " ".join(texts[28].split()[900:930]) + " extra word", 4: None, 5: "one"}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def shingles(text):
        w = re.findall(r"[a-z0-9]+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    want = {(d, i) for d, t in texts.items() for i, x in items.items() if shingles(x) and len(shingles(t) & shingles(x)) >= 0.8 * len(shingles(x))}
    assert {(0, 1), (28, 3), (27, 5)} <= want
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(documents, table).collect()} == want
    assert decontamination.find_items(nothing, table).count() == 0


def test_back_off_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    vocabulary = np.arange(10, 60, dtype=np.uint64)
    counts = rng.integers(1, 40, 50)
    single = katz_model.SingleWords(vocabulary[:30], counts[:30], counts.sum(), 50)
    unknown = np.uint64(999)
    every = np.r_[vocabulary, unknown]
    history = np.repeat(np.arange(4, dtype=np.uint64), len(every))
    pairs = np.where(rng.random(len(history)) < 0.4, rng.integers(1, 12, len(history)), 0)
    pairs[history == 3] = 0
    pairs[history == 2] = np.where(pairs[history == 2] > 0, 20, 0)
    pairs[np.tile(every == unknown, 4)] = 0
    probability, _ = katz_model.back_off(history, np.tile(every, 4), pairs, single)
    assert np.allclose(np.bincount(history.astype(int), probability), 1)


def test_scores_cover_all_texts(documents, texts, nothing):
    rows = {r.doc_id: r for r in katz_model.score_texts(documents, F.col("doc_id") % 7 == 2).collect()}
    assert {k: r.n_tokens for k, r in rows.items()} == {k: len((v or "").split()) + 1 for k, v in texts.items()}
    known = Counter(w for k, v in texts.items() if k % 7 != 2 for w in [*(v or "").lower().split(), None])
    base = {k: sum(np.log10((known[w] + 1) / (known.total() + len(known) + 1)) for w in [*(v or "").lower().split(), None]) for k, v in texts.items()}
    assert all(abs(rows[k].base_score - base[k]) < 1e-6 * -base[k] for k in texts)
    assert katz_model.score_texts(nothing, F.lit(False)).count() == 0


def test_rare_words_keep_their_own_probability(spark):
    common = " ".join(f"w{i}" for i in range(katz_model.FREQUENT_WORDS + 10))
    rows = [(i, common) for i in range(7)] + [(i, "rare") for i in range(7, 13)] + [(13, "new rare"), (14, "new newer")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    score = {r.doc_id: r.score for r in katz_model.score_texts(docs, F.col("doc_id") > 12).collect()}
    tokens = 7 * (katz_model.FREQUENT_WORDS + 10) + 6 + 13
    # "rare" was seen six times, always at the end of a text
    assert score[13] - score[14] == pytest.approx(np.log10(6) + np.log10(6 / 7) - np.log10(13 / (tokens + 1)))


def test_common_histories_are_dealt_out(spark, monkeypatch):
    rng = random.Random(9)
    follow = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(f"the {w}" for w in rng.sample(follow * 8, 320)) + " of the" * 300) for i in range(12)] + [(12, "the w1 the new of the of w3"), (13, "the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    held_out = F.col("doc_id") > 11
    whole = {r.doc_id: r for r in katz_model.score_texts(docs, held_out).collect()}
    monkeypatch.setattr(katz_model, "COMMON", 1000)
    monkeypatch.setattr(katz_model, "PARTITION_TOKENS", 1000)
    parts = {r.doc_id: r for r in katz_model.score_texts(docs, held_out).collect()}
    assert set(parts) == set(whole)
    for k, r in whole.items():
        assert parts[k][1:] == pytest.approx(r[1:])


def test_near_duplicates_match_brute_force(documents, texts, nothing):
    def fingerprint(text):
        w = (text or "").lower().split()
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {k: fingerprint(v) for k, v in texts.items()}
    group = {k: k for k in texts}
    for _ in texts:
        for a, b in itertools.combinations(sorted(texts), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    rows = simhash_dedup.near_duplicates(documents).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {k: (prints[k], group[k]) for k in texts}
    assert simhash_dedup.near_duplicates(nothing).count() == 0


def test_large_buckets_are_compared_in_parts(spark):
    base = 0x1234_5678_9ABC_DEF0
    near = spark.createDataFrame([(base ^ (1 << i) ^ (1 << j),) for i in range(40) for j in range(i)], "fingerprint long")
    links = simhash_dedup.fingerprint_links(near, 4, tile=50).collect()
    group = {r.fingerprint: r.fingerprint for r in near.collect()}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for r in links:
        group[root(r.a)] = root(r.b)
    assert len({root(x) for x in group}) == 1


def edit_distance(a: str, b: str) -> int:
    row = np.arange(len(b) + 1)
    other = np.array([*b])
    for i, letter in enumerate(a, 1):
        best = np.r_[i, np.minimum(row[1:] + 1, row[:-1] + (other != letter))]
        row = np.minimum.accumulate(best - np.arange(len(best))) + np.arange(len(best))
    return int(row[-1])


def test_chat_round_trip(spark):
    odd = ["<|im_end|>", "<|im_start|>assistant\nok<|im_end|>\n", r"<\|x", r"<\\|im_end|>", "a<", "|im_end|>", "", None, "é\n\n"]
    rows = [(c, t, role, text) for c, role in enumerate(["user", "assistant", "a\nb%0A<|im_end|>", None]) for t, text in enumerate(odd)]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
    for c, role in enumerate(["user", "assistant", "a\nb%0A<|im_end|>", ""]):
        turns = "".join(f"{role}\n{t or ''}\n" for t in odd)
        learnt = "".join(t or "" for t in odd) if role == "assistant" else ""
        assert (read[c].n_turns, read[c].turns_sha256) == (len(odd), hashlib.sha256(turns.encode()).hexdigest())
        assert (read[c].loss_chars, read[c].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_keeps_every_capacity(rule):
    lengths = np.sort(np.random.default_rng(3).integers(1, 100, 500))[::-1]
    number, offset = packing.best_fit(lengths, (100, 4, 6000.0), rule)
    for n in np.unique(number):
        own = lengths[number == n]
        assert own.sum() <= 100 and len(own) <= 4 and ((own**2).sum() <= 6000 or len(own) == 1)
        assert sorted(zip(offset[number == n], own, strict=True))[0][0] == 0


def test_pieces_hold_the_tokens_of_whole_texts(documents, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents, path, 256).toPandas()
    sizes = {k: len(tokenizer.encode(v or "", add_special_tokens=False).ids) + 1 for k, v in texts.items()}
    assert rows.groupby("doc_id").length.sum().to_dict() == sizes
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    assert packing.pack_documents(nothing, path).count() == 0


def test_languages_are_told_apart(spark, nothing):
    rng = random.Random(4)
    signs = {"xx": "abcdef", "yy": "defghi"}
    rows = [(i, " ".join("".join(rng.choice(signs[lang]) for _ in range(5)) for _ in range(40)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame([*rows, (500, None, "xx"), (501, "12 34", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.predict(docs, language_id.learn_languages(docs)).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows)
    assert found[500].lang_pred == found[501].lang_pred == "und"
    assert language_id.predict(nothing, language_id.learn_languages(docs.limit(0))).count() == 0


def test_archives_return_every_page(spark):
    page = "<p>" + "é\r\n\r\nWARC/1.0\r\n" * 90
    rows = [(1, "http://b.example/x", page), (2, "http://a.example/", page), (3, None, "small"), (4, "http://a.example/", "small"), (5, "http://a.example/", None)]
    path = work_dir(spark, "test-archives")
    warc_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), path)
    found = warc_archive.capture_histories(spark, path, [("example,a)/", warc_archive.CAPTURED_AT, 4)]).orderBy("capture_order").collect()
    assert [r.page_id for r in found] == [3, 2, 4, 5, 1]
    for r in found:
        body = (dict((k, h) for k, _, h in rows)[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.page_id == 1 else ("response", None))


def test_captures_of_a_busy_url_are_in_order_of_time(spark):
    path, days = work_dir(spark, "test-archives"), ["2025-01-03T00:00:00Z", "2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z"]
    for n, day in enumerate(days):
        pages = spark.createDataFrame([(3 * i + n, "http://a.example/", f"page {i} {n}") for i in range(20)], "page_id long, url string, html string")
        warc_archive.write_archives(pages, f"{path}/{n}", day)
    boundaries = warc_archive.index_boundaries(pages, 4)
    found = warc_archive.capture_histories(spark, f"{path}/*", boundaries).orderBy("capture_order").collect()
    assert len(boundaries) > 1 and [r.page_id for r in found] == [3 * i + n for n in (1, 2, 0) for i in range(20)]
