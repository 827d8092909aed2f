"""The tree of conversation beginnings against brute force.  All turns are made up for the tests."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tidemark.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string, parent string"


def _expected(convs):
    """Rows by (conv_id, depth), from the turns of each conversation in order."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    name = {p: (min(m), len(p)) for p, m in members.items()}
    rows = {}
    for p, m in members.items():
        below = [q for q in members if q[:len(p)] == p]
        children = {q for q in members if len(q) == len(p) + 1 and q[:-1] == p}
        ends = sorted(c for c in m if len(convs[c]) == len(p))
        rows[name[p]] = (
            name[p[:-1]][0] if p else None, len(m), len(children),
            sum(not any(len(r) > len(q) and r[:len(q)] == q for r in members) for q in below),
            sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q),
            sha256(",".join(map(str, ends)).encode()).hexdigest())
    return rows


def _found(df):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.ends_sha256) for r in df.collect()}


@pytest.mark.parametrize("trie_turns, piece_turns, joined", [(500_000, 1024, 10_000), (20, 1024, 2), (500_000, 2, 3), (7, 1, 1)])
def test_matches_brute_force(spark, monkeypatch, trie_turns, piece_turns, joined):
    for name, value in ("TRIE_TURNS", trie_turns), ("PIECE_TURNS", piece_turns), ("JOINED_IDS", joined):
        monkeypatch.setattr(prefixes, name, value)
    rng = np.random.default_rng(trie_turns + piece_turns)
    convs = {int(c): [("ab"[rng.integers(2)], "é" * int(rng.integers(1, 3))) for _ in range(rng.integers(0, 9))] for c in rng.permutation(150)}
    convs |= {c: [("a", "x"), ("b", "yy")] * 6 for c in range(200, 260)} | {300: [("a", "x"), ("b", "yy")] * 5 + [("a", "z")]}
    rows = [(c, i, *t, "n", "p") for c, turns in convs.items() for i, t in enumerate(turns)]
    df = spark.createDataFrame([rows[i] for i in rng.permutation(len(rows))], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert _found(prefixes.prefix_tree(df, ids)) == _expected(convs)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "n", "p"), (1, 0, "a", "", "n", "p"), (2, 5, "", "", "n", "p"), (2, 6, "a", None, "n", "p"),
            (3, 1, "a", "b", "n", "p"), (3, 1, "a", "b", "n", "p"), (None, 1, "a", "b", "n", "p"), (4, 0, "ab", "", "n", "p"), (5, 0, "a", "b" * 300_000, "n", "p")]
    convs = {1: [("", ""), ("a", "")], 2: [("", ""), ("a", "")], 3: [("a", "b")] * 2, 4: [("ab", "")], 5: [("a", "b" * 300_000)]}
    assert _found(prefixes.prefix_tree(spark.createDataFrame(rows, SCHEMA))) == _expected(convs)
    assert prefixes.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_ends_at_the_deepest_whole_node():
    rng = np.random.default_rng(4)
    trie, held = prefixes.Trie(), []
    path = lambda turns: [b""] + [bytes(turns[:d]) for d in range(1, len(turns) + 1)]
    for _ in range(400):
        turns = list(rng.integers(0, 3, rng.integers(1, 20)))
        trie.insert(path(turns), [0] * (len(turns) + 1), 0)
        held.append(turns)
        asked = path(list(rng.integers(0, 3, rng.integers(1, 20))))
        whole = [n.end for n in trie.nodes if n.end < len(asked) and n.path[n.end] == asked[n.end]]
        assert trie.last_whole(asked).end == max(whole, default=0)
    assert len(trie.handles) == len(trie.nodes) == len(trie.first)
