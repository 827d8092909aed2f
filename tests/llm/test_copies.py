"""Fingerprints, links, components and line dedup against brute force."""

import random

import numpy as np
import xxhash

from tidemark.llm import linededup, simhash
from tidemark.llm.components import connected_components


def _roots(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprint_counts_every_shingle():
    words = "A b c a B c a b".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(6)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert simhash.fingerprint(b"A b\tc a  B\nc a b ", 3, 42) % 2**64 == expected
    assert simhash.fingerprint(b"One two", 3, 42) % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(b" \n", 3, 42) == 0


def test_hash_equals_sparks(spark):
    from pyspark.sql import functions as F
    got = spark.createDataFrame([("one two three",)], "x string").select(F.xxhash64("x")).first()[0]
    assert got % 2**64 == xxhash.xxh64_intdigest("one two three", 42)


def test_bit_sliced_links_equal_pairwise_distances():
    rng = np.random.default_rng(3)
    for radius in (0, 1, 3, 5):
        base = rng.integers(0, 2**63, 12, dtype=np.uint64)
        prints = np.array([base[rng.integers(12)] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 3).astype(np.uint64))
                           for _ in range(300)], np.uint64)
        bucket = np.sort(rng.integers(0, 9, 300))
        near = [(i, j) for i in range(300) for j in range(i) if bucket[i] == bucket[j] and int(prints[i] ^ prints[j]).bit_count() <= radius]
        expected = _roots(300, near)
        found = simhash.near_in_buckets(prints, bucket, radius)
        got = _roots(300, list(enumerate(found.tolist())))
        assert got == expected


def test_components_of_a_path_a_star_and_loops(spark):
    nodes = random.Random(4).sample(range(10**6), 400)
    links = list(zip(nodes[:150], nodes[1:150])) + [(nodes[200], x) for x in nodes[201:390]] + [(nodes[395], nodes[395]), (nodes[0], nodes[1])]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [150, 190]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 4)  # so that buckets are compared in parts, too
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    texts = [None, "", " ", "one", "One"]
    for _ in range(12):
        words = [word() for _ in range(150)]
        for _ in range(6):
            words[rng.randrange(150)] = word()
            texts.append(" ".join(words))
    texts += texts[5:25]
    docs = spark.createDataFrame([(i * 7, x, "x") for i, x in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = [simhash.fingerprint((x or "").encode(), 3, 42) for x in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if ((prints[i] ^ prints[j]) % 2**64).bit_count() <= 3]
    expected = {i * 7: r * 7 for i, r in enumerate(_roots(len(texts), near))}
    found = simhash.near_duplicates(docs, 3, 3).collect()
    assert len(found) == len(texts) and {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < len(texts) - 25
    assert simhash.near_duplicates(docs.where("false"), 3, 3).count() == 0


def test_repeated_passages_go_and_the_first_stays(spark):
    passage = " ".join(f"passage{i}" for i in range(55))
    short = "\n".join(f"line {i} of a shared block" for i in range(12))
    rows = [(1, f"own start\n{passage}\nown end"), (2, f"other start\nmore\n{passage}\nother end"), (3, short), (4, "first\n" + short),
            (5, None), (6, ""), (7, "clean text\nwith two lines"), (None, passage), (8, f"{passage}\n\n\n")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_removed int")
    found = {r.doc_id: r for r in linededup.dedup_lines(docs).collect()}
    assert len(found) == len(rows)
    for i in (1, 3, 5, 6, 7, None):
        assert (found[i].text, found[i].n_removed) == (dict(rows)[i], 0)
    assert found[2].text == "other start\nmore\nother end" and found[2].n_removed == 1
    assert found[8].text == "\n\n"
    assert (found[4].text, found[4].n_removed) == ("first", 12)
    assert linededup.dedup_lines(docs.where("false")).count() == 0


def test_repeated_passages_of_short_lines_go_whole(spark):
    # Invented lines of 15 words, four to a passage.
    line = lambda *k: " ".join(f"w{'x'.join(map(str, k))}x{j}" for j in range(15))
    own = lambda d: [line(d, 100 + j) for j in range(3)]
    passages = [[line(p, j) for j in range(4)] for p in range(40)]
    rows = [(p, "\n".join(own(p) + passages[p] + own(1000 + p))) for p in range(40)]
    rows += [(100 + p, "\n".join(own(100 + p) + passages[p] + own(2000 + p))) for p in range(40)]
    rows += [(200, "\n".join(passages[3] + passages[5][:2])), (300, "\n".join(["tick", "tock"] * 20))]
    found = {r.doc_id: r for r in linededup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for p in range(40):
        assert found[p].n_removed == 0
        assert found[100 + p].text == "\n".join(own(100 + p) + own(2000 + p))
    assert (found[200].text, found[200].n_removed) == ("", 6)
    assert found[300].text == "tick\ntock"


def test_every_repeated_run_of_over_50_words_goes_and_nothing_else(spark):
    rng = random.Random(13)
    made = iter(range(10**6))
    line = lambda: " ".join(f"w{next(made)}" for _ in range(rng.choice([1, 2, 5, 9, 12, 14, 18, 30])))
    passages = []
    for _ in range(60):
        lines = []
        while sum(len(x.split()) for x in lines) <= 50:
            lines += [line()] + [""] * (rng.random() < 0.2)
        passages.append(lines[:-1] if not lines[-1] else lines)
    rows, expected = [], {}
    for i in range(150):
        parts = [([line() for _ in range(rng.randrange(1, 5))], p) for p in rng.choices(range(60), k=2)]
        rows.append((i, "\n".join(x for own, p in parts for x in own + passages[p])))
        seen = {p for _, before in expected.values() for p in before}
        left = []
        for own, p in parts:
            left += own + ([] if p in seen else passages[p])
            seen.add(p)
        expected[i] = "\n".join(left), [p for _, p in parts]
    found = linededup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {i: x for i, (x, _) in expected.items()}


def test_chunks_do_not_shift_and_five_lines_hold_one():
    rng = np.random.default_rng(14)
    for _ in range(500):
        shared = rng.integers(0, 2**63, rng.integers(5, 12), dtype=np.uint64)
        cuts = []
        for _ in range(2):
            before, after = (rng.integers(0, 2**63, rng.integers(0, 6), dtype=np.uint64) for _ in range(2))
            every = np.concatenate([before, shared, after])
            found = linededup.chunks(every, np.zeros(len(every), bool)) - len(before)
            cuts.append({(a, b) for a, b in zip(found.tolist(), found[1:].tolist()) if a >= 0 and b <= len(shared)})
        both = cuts[0] & cuts[1]
        assert both and min(a for a, _ in both) <= 2 and max(b for _, b in both) >= len(shared) - 2


def test_different_texts_with_one_id_are_told_apart(spark):
    block = "\n".join(f"shared line {i}" for i in range(6))
    own = "\n".join(f"line {i} that only this text has" for i in range(9))
    rows = [(1, block, "r", "i"), (2, "new\n" + block, "r", "i"), (2, own, "r", "i"), (2, own, "r", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string, _id string")
    assert sorted((r.text, r.n_removed, r.removed) for r in linededup.dedup_lines(docs).collect()) == sorted(
        [(block, 0, "r"), ("new", 6, "r"), (own, 0, "r"), (own, 0, "r")])


def test_runs_cover_all_windows_at_most_twice():
    rng = random.Random(7)
    for _ in range(300):
        found = [(rng.randrange(40), rng.randrange(1, 9), rng.randrange(3), rng.randrange(4)) for _ in range(rng.randrange(1, 30))]
        lines = [i for a, n, _, _ in linededup.grown(found) for i in range(a, a + n)]
        assert set(lines) == {i for a, n, _, _ in found for i in range(a, a + n)}
        assert max(map(lines.count, lines)) <= 2
