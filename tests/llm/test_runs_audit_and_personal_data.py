"""Periodic runs, the filter audit and personal data against plain Python versions.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from farehouse.llm import filter_audit, periodic_runs, personal_data

DOCS = "doc_id long, text string, source string, runs string, found string"  # the last two clash with result names
WORD = r"[^\x20\x09-\x0D]+"


def runs_by_hand(words: list, least: int = 6, periods: int = 4) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, periods * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_words_match_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        words, rows, expected = [], [], []
        for row in range(rng.randint(1, 4)):
            text = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 40))]
            text += ([rng.randrange(5) for _ in range(rng.randint(1, 6))] * 20)[:rng.randint(0, 40)]
            expected += [(s + len(words), n, q) for s, n, q in runs_by_hand(text)]
            words += text
            rows += [row] * len(text)
        if words:
            assert [tuple(r) for r in periodic_runs.find_runs(np.array(words), np.array(rows)).tolist()] == expected


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["ab", "cd", "ef", "Gh", "#i"]) for _ in range(rng.randint(1, 400))) for _ in range(40)]
    texts += [None, "", " \n", texts[3], texts[3], "x " * 5000, "go on and " * 9 + "stop", texts[5] + " "]
    return [(i * 40_000, t, None if i % 7 == 0 else f"s{i % 3 // 2}", "", "") for i, t in enumerate(texts)]


def test_collapse_keeps_the_first_period(spark, rows):
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(spark.createDataFrame([*rows, (None, "la " * 8, "", "", "")], DOCS).repartition(3)).collect()}
    assert len(got) == len(rows) + 1 and got[None].collapsed == "la"
    for doc_id, text, *_ in rows:
        words = re.findall(WORD, text or "")
        if len(words) < 2000:
            expected = runs_by_hand(words)
            gone = {i for s, n, q in expected for i in range(s + q, s + n)}
            assert [tuple(r) for r in got[doc_id].runs] == expected
            assert got[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert [tuple(r) for r in got[45 * 40_000].runs] == [(0, 5000, 1)]
    summary = periodic_runs.run_summary(spark.createDataFrame(rows, DOCS)).where("doc_id = 46 * 40000").first()
    assert (summary.n_runs, summary.start, summary.length, summary.period, summary.exponent_milli) == (1, 0, 27, 3, 9000)
    assert periodic_runs.run_summary(spark.createDataFrame([], DOCS)).count() == 0


def test_galloping_merges():
    rng = np.random.default_rng(0)
    for _ in range(300):
        a, b = (np.unique(rng.integers(-5, rng.integers(1, 300), rng.integers(0, 200))) for _ in range(2))
        assert (filter_audit.gallop(a, b) == np.searchsorted(a, b)).all()
        assert (filter_audit.union(a, b) == np.union1d(a, b)).all()
        assert (filter_audit.difference(a, b) == np.setdiff1d(a, b)).all()


def test_filter_audit_matches_counting_by_hand(spark, rows):
    labels = [(r[0], i % 2, int(i % 5 == 0)) for i, r in enumerate(rows) if i % 3]
    marks, seen, fails = {i: (q, t) for i, q, t in labels}, set(), {}
    for doc_id, text, source, *_ in rows:
        words, text = re.findall(WORD, text or ""), text or ""
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        fails.setdefault(source or "", []).append(({k for k, v in failed.items() if v}, *marks.get(doc_id, (0, 0))))
    expected = set()
    for part, documents in fails.items():
        steps, total = [], Counter()
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                left = [d for d in documents if not d[0] & set(order[:step])]
                gone = [d for d in left if name in d[0]]
                total[name] += len(gone)
                steps.append((name, (part, "".join(order), step + 1, len(left) - len(gone), len(gone), sum(name in d[0] for d in documents) - len(gone),
                                     sum(d[0] == {name} for d in documents), sum(d[1] for d in gone), sum(d[2] for d in gone))))
        expected |= {(*row, total[name]) for name, row in steps}
    # a repeated row and one without an id change nothing; a second label counts if it says 1
    documents = spark.createDataFrame([*rows, rows[1], (None, rows[3][1], "s0", "", "")], DOCS).repartition(3)
    marked = spark.createDataFrame([*labels, (labels[0][0], 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(documents, marked)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), marked).count() == 0


def patterns_by_hand(text: str) -> list[tuple[int, int, int]]:
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    found = [(m.start(), m.end(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), m.end(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern in ((2, r"[0-9]([\x20-]?[0-9])+"), (3, r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 9 <= len(digits) <= 15:
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_patterns_match_regular_expressions():
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choice("0123459+@.- ()ab%é") for _ in range(rng.randint(0, 40)))
        text += rng.choice(["", "4111 1111 1111 1111", "4111111111111111", "1.2.3.4", "a@b.c", "+1 (017) 555-7713"]) + text[:9]
        assert personal_data.pattern_spans(text) == patterns_by_hand(text)
    for text in ("1" * 500_000, "a" * 500_000 + "@", "1." * 250_000, "@" * 500_000):  # no pattern takes quadratic time
        personal_data.pattern_spans(text)


def made_up_call(rng: random.Random) -> tuple[str, str]:
    """Text with some numbers; half of the texts name a phone number in full, most of these once more without its +."""
    words = ["".join(rng.choice("abcdef") for _ in range(5)) for _ in range(60)]
    number = "".join(rng.choice("0123456789") for _ in range(10))
    for _ in range(rng.randint(0, 4)):
        words[rng.randrange(60)] = "".join(rng.choice("0123456789") for _ in range(rng.choice([1, 2, 4, 8, 10, 11])))
    if rng.random() < 0.5:
        words[rng.randrange(30)] = "+" + number
        if rng.random() < 0.7:
            words[rng.randrange(30, 60)] = number
    return " ".join(words), number


def test_repeats_of_a_number_get_its_label():
    rng = random.Random(1)

    def graph(texts):
        return personal_data.words_of((i, t, personal_data.pattern_spans(t)) for i, t in enumerate(texts))

    field = personal_data.learn_field(graph([made_up_call(rng)[0] for _ in range(1500)]))
    held_out = [made_up_call(rng) for _ in range(400)]
    got = set(personal_data.added_spans(graph([t for t, _ in held_out]), field))
    known = {(i, m.start(), m.end(), 3) for i, (t, number) in enumerate(held_out) if "+" + number in t for m in re.finditer(rf"(?<![+0-9]){number}(?![0-9])", t)}
    assert len(known) > 100 and len(got & known) >= 0.9 * len(known) and len(got - known) <= 0.1 * len(known)


def test_personal_data_defines_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "Ünï a.b@c.example.org, 10.0.0.1"), (3, "10.0.0.1"), (None, "+1 (017) 555-7713")]
    documents = spark.createDataFrame([(i, t, "", "", "") for i, t in rows], DOCS)
    field = personal_data.learn_personal_data(documents)
    got = sorted((r.doc_id or 0, [tuple(s) for s in r.found]) for r in personal_data.find_personal_data(documents, field).collect())
    assert got == [(0, [(0, 17, "phone")]), (1, []), (2, []), (3, [(0, 8, "ip")]), (3, [(4, 21, "email"), (23, 31, "ip")])]
    nothing = spark.createDataFrame([], DOCS)
    assert personal_data.find_personal_data(nothing, personal_data.learn_personal_data(nothing)).count() == 0
