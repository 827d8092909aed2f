"""Toxicity scores against held-out rows.  All words and texts here are made up for the tests."""

from zlib import crc32

import numpy as np
import pytest

from tidemark.llm import queries, toxicity

PLAIN = ["".join(x) for x in np.random.default_rng(0).choice(list("aeioulmnrst"), (120, 6))]
INSULTS = ("blorgheads", "snarfwitted", "grumbletoad", "dimwabbler")


def _texts(n, seed, misspell=False):
    """Random texts; every third one holds an insult, misspelt on request."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        found = list(rng.choice(PLAIN, rng.integers(20, 60)))
        if i % 3 == 0:
            w = INSULTS[rng.integers(len(INSULTS))]
            at = rng.integers(2, len(w) - 2)
            found.insert(rng.integers(len(found)), (w[:at] + w[at + 1:]).capitalize() + "!" if misspell else w)
        rows.append((i, " ".join(found), int(i % 3 == 0)))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = _texts(600, 1)
    return toxicity.fit([r[1] for r in rows], [r[2] for r in rows], 1 / 3)


def test_unseen_misspellings_are_found(model):
    for misspell, least in (False, 0.97), (True, 0.9):
        rows = _texts(300, 2, misspell)
        found = model.scores([r[1] for r in rows], {}) >= 0.5
        assert np.mean(found == [r[2] for r in rows]) >= least


def test_every_part_of_a_long_word_counts(monkeypatch):
    word = "".join(np.random.default_rng(4).choice(list("abcdefghijklmnop"), 1000))
    whole = f"<{word}>"
    grams = {whole, *(whole[i:i + n] for n in (3, 4, 5) for i in range(len(whole) - n + 1))}
    buckets = {crc32(g.encode()) % toxicity.BUCKETS for g in grams}
    assert set(toxicity.subwords(word).tolist()) == buckets and len(toxicity.subwords(word)) == len(grams)
    monkeypatch.setattr(toxicity, "GRAM_STARTS", 100)
    assert set(toxicity.subwords(word).tolist()) == buckets


def test_odd_rows_get_a_score(spark, model):
    odd = [(1, None, "x"), (2, "", "x"), (3, " \n\t.. ", "x"), (None, "grumbletoad", "x"), (4, "grumbletoad " * 50_000, "x"), (4, "grumbletoad " * 50_000, "x"), (5, "y" * 200_000, None)]
    rows = toxicity.score(spark.createDataFrame(odd, "doc_id long, text string, score string"), model).collect()
    assert len(rows) == len(odd) and all(0 <= r.score <= 1 for r in rows)
    empty = {r.score for r in rows if r.doc_id in (1, 2, 3)}
    assert len(empty) == 1 and max(empty) < 0.5
    assert [r.score > 0.9 for r in rows if r.doc_id in (4, None)] == [True] * 3
    assert toxicity.score(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_one_class_or_no_labels_give_a_constant(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, toxic int, text string")
    for rows, low, high in ([], 0.49, 0.51), ([(1, 0, "z"), (2, None, "z"), (None, 1, "z")], 0, 0.01), ([(2, 1, "z")], 0.99, 1):
        found = toxicity.score(docs, toxicity.train(docs, labels(rows))).collect()
        assert len({r.score for r in found}) == 1 and low <= found[0].score <= high


def test_query_learns_from_the_other_rows_only(spark, scratch):
    rows = _texts(900, 3)
    spark.createDataFrame(rows, "doc_id long, text string, toxic int").select("doc_id", "text").write.parquet(scratch + "/documents.parquet")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    labels.write.parquet(scratch + "/labels.parquet")
    found = {r.doc_id: r for r in queries.toxic_documents(spark, scratch).collect()}
    truth = {i: t for i, _, t in rows}
    held = [r for r in found.values() if r.held_out]
    assert len(found) == 900 and 120 < len(held) < 240
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.95
    assert all(r.predicted == (r.score >= 0.5) for r in found.values())
    # Wrong labels of held-out rows change nothing.
    ids = [r.doc_id for r in held]
    flipped = [(i, 1 - t if i in ids else t) for i, _, t in rows]
    spark.createDataFrame(rows, "doc_id long, text string, toxic int").select("doc_id", "text").write.parquet(scratch + "/b/documents.parquet")
    spark.createDataFrame(flipped, "doc_id long, toxic int").write.parquet(scratch + "/b/labels.parquet")
    again = {r.doc_id: r.score for r in queries.toxic_documents(spark, scratch + "/b").collect()}
    assert all(again[i] == pytest.approx(r.score, abs=1e-9) for i, r in found.items())
