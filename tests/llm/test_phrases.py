"""Phrase scores against brute force.  All texts are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n long, block string"


def _expected(rows, least, longest, top, covered=100):
    counts = {}
    for _, text, lang, *_ in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", lower):
            words = re.findall("[^\\x20\\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        n = sum(a for p, a in own.items() if len(p) == 1)
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
        scored = []
        for p, a in found.items():
            if any(inside(p, q) and 100 * b >= covered * a for q, b in found.items()):
                continue
            score, k = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def _rows(rng, n):
    """Words of uneven frequency with punctuation, odd signs and set phrases between them."""
    words = ["The", "of", "é", "ÉA", "x\x01", "x", "\x00", "New", "York", "city", "a b", "\U0001f600", "c" * 50, "z-z"]
    out = []
    for i in range(n):
        found = [words[min(int(rng.exponential(3)), 13)] for _ in range(rng.integers(0, 40))]
        for _ in range(3):
            found.insert(rng.integers(len(found) + 1), ["new YORK city hall", "of\tthe", "x .", "q,r\n", "  ", "x\x0by"][rng.integers(6)])
        out.append((i, " ".join(found), ["en", "de", None, "und", ""][min(int(rng.exponential(1)), 4)], "p", 1, "b"))
    return out + [(None, None, "en", None, None, None), (1, "", None, None, None, None), (2, "alone here", "fr", None, None, None)] + out[:20]


@pytest.mark.parametrize("least, longest, top, covered, block", [(5, 5, 2000, 100, 1 << 24), (3, 4, 7, 60, 500), (30, 5, 2000, 100, 2000), (10**6, 5, 9, 100, 500)])
def test_matches_brute_force(spark, monkeypatch, least, longest, top, covered, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    monkeypatch.setattr(phrases, "SLICE_BYTES", block // 3)
    rows = _rows(np.random.default_rng(least), 250)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in phrases.collocations(df, least, longest, top, covered).collect())
    assert found == _expected(rows, least, longest, top, covered)


def test_frequent_pairs_reach_the_texts_without_a_join(spark, capsys):
    df = spark.createDataFrame(_rows(np.random.default_rng(1), 50), SCHEMA).repartition(3)
    phrases.frequent_phrases(df, 5).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Join" not in plan and "CoGroup" not in plan


def test_tasks_learn_one_bit_for_each_frequent_pair(spark):
    texts = [("en", b"new york. " * 3), ("en", b"new york, york new"), ("de", b"new york " * 2), ("de", None)]
    found = [phrases._frequent_slots(spark.createDataFrame(texts * n, "lang string, text binary"), 4 * n) for n in (1, 20)]
    en, de = (phrases._slots(x, np.array([0, 1, 2, 0]), [b"\xff", b"new", b"york"])[1] for x in ("en", "de"))
    for bits in found:
        assert len(bits) == (1 << phrases.SLOT_BITS) // 8
        assert np.flatnonzero(np.unpackbits(bits, bitorder="little")).tolist() == [en] and en != de


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    a, n, left, right = 3_000_000_019, 900_000_000_000_000_007, 5_000_000_029, 70_000_000_003
    rows = [("en", None, 0, n), ("en", "u", 1, left), ("en", "v", 1, right), ("en", "u v", 2, a)]
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: spark.createDataFrame(rows, "lang string, phrase string, size int, n long"))
    found = phrases.collocations(spark.createDataFrame([], SCHEMA)).collect()
    assert [r.score for r in found] == [1000 * a * n // (left * right)]
