"""Quality rules, mixing, sharding and search against plain Python."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import mixing, quality, shards, topk

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    text = text or ""
    words = WORD.findall(text)
    grams = Counter(zip(words, words[1:], words[2:]))
    inside = {j for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_quality_counts_and_verdicts(spark):
    good = " ".join(f"word{i}" for i in range(60)) + "."
    menu = "\n".join("Home | News | Shop | Help" for _ in range(30))
    texts = [None, "", " \x0b\n", good, good + "\n" + menu, "a b c a b c a b", "a b " * 40, f" {good}\n{good}\n\n", "é 世 $$ x y", "one",
             good + "\nAll rights reserved."]
    docs = spark.createDataFrame([(i, x, "old") for i, x in enumerate(texts)], "doc_id long, text string, kept string")
    found = sorted(quality.assess(docs).collect(), key=lambda r: r.doc_id)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(r.text), r.text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert [r.doc_id for r in found if r.kept] == [3, 10]
    assert found[10].clean_text == good
    assert quality.assess(docs).where("kept and doc_id > 3").count() == 1
    assert quality.assess(docs.where("false")).count() == 0


def test_menus_go_and_short_lines_stay(spark):
    # Invented page texts.
    good = " ".join(f"word{i}" for i in range(60)) + "."
    menus = ["Home News Shop Login", "Home » News » Shop", "home | news | shop", "Home\nNews\nAbout us\n\nLog in", "***", "Buy!!! Now!!!", "a | b | c"]
    clean = ["Why?", "Are you?", "# Results", "What?!", "The Rise of Modern Physics", "Introduction", "two eggs\nsalt\nflour\nmilk", "Yes.\nNo.\nMaybe.",
             "## Related Work", "### Results", "The mass is $m$", "Is it? Yes!", "if (a && b) {", "**Note:** see below", "The Wind In The Willows",
             "from $5 to $6, up 5%"]
    docs = spark.createDataFrame([(i, f"{good}\n{x}\n{good}") for i, x in enumerate(menus + clean)], "doc_id long, text string")
    found = {r.doc_id: r for r in quality.assess(docs).collect()}
    for i, x in enumerate(menus + clean):
        assert found[i].clean_text.replace("\n\n", "\n") == (f"{good}\n{good}" if x in menus else f"{good}\n{x}\n{good}"), x


def test_formulas_and_code_stay(spark):
    latex = "\n".join(rf"\textbf{{Step {i}}}: let $x_{i}$ be in $[0, {i}]$ & put $y_{i} = \frac{{x_{i}}}{{2}}$ \\" for i in range(15))
    code = "\n".join(f"if (a{i} && b{i}) {{\n  total{i} += a{i} * b{i} % {i};\n}}" for i in range(15))
    found = quality.assess(spark.createDataFrame([(1, latex), (2, code)], "doc_id long, text string")).collect()
    assert [(r.kept, r.clean_text) for r in sorted(found, key=lambda r: r.doc_id)] == [(True, latex), (True, code)]


def _targets(sizes, weights, share, most):
    """Reshare what a source cannot take until none is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while True:
        level = left / max(1e-9, sum(weight[s] for s in open_))
        above = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not above:
            return out | {s: level * weight[s] for s in open_}
        for s in above:
            out[s] = most * sizes[s]
            left -= out[s]
            open_.remove(s)


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(6)
    rows = [(i, ["hot", "b", None, "", "é", "z"][min(5, int(rng.exponential(1.2)))], int(rng.integers(0, 400))) for i in range(6000)]
    rows += [(7000, "no words", 0), (7001, "single", 50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(5)
    sizes = Counter()
    for _, s, n in rows:
        sizes[s] += n
    expected = _targets(sizes, (3, 1, 2), 1.5, 2)
    mixed = mixing.with_copies(docs, mixing.plan_mix(docs, (3, 1, 2), 1.5, 2))
    found, taken = mixed.collect(), Counter()
    assert len(found) == len(rows) and {r.copies for r in found} <= {0, 1, 2}
    for r in found:
        taken[r.source] += r.size * r.copies
        assert r.source_size == sizes[r.source] and abs(r.target - expected[r.source]) < 1e-6 * (1 + r.target)
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= (200 if s != "single" else 50), s
    again = {r.doc_id: r.copies for r in mixing.with_copies(docs.repartition(2), mixing.plan_mix(docs, (3, 1, 2), 1.5, 2)).collect()}
    assert again == {r.doc_id: r.copies for r in found}
    empty = docs.where("false")
    assert mixing.with_copies(empty, mixing.plan_mix(empty, (3, 1, 2), 1.5, 2)).count() == 0


def test_shards_are_even_and_keep_groups(spark):
    rng = np.random.default_rng(7)
    rows = [(i, int(x), int(x) // 6, i % 3000 + 1) for i, x in enumerate(rng.lognormal(6, 1, 6000))]
    rows += [(10_000 + i, 300, 50, -1) for i in range(3000)]  # a group that holds a third of all rows
    rows += [(20_000, None, None, None)]
    items = spark.createDataFrame(rows, "doc_id long, bytes long, tokens long, group_key long")
    found = shards.assign_shards(items, 8).collect()
    assert len(found) == len(rows)
    for m in (lambda r: r.bytes or 0, lambda r: r.tokens or 0, lambda r: 1):
        sums = [sum(m(r) for r in found if r.shard == s) for s in range(8)]
        assert max(sums) < 1.02 * min(sums)
    for s in range(8):
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))
    homes = {}
    for r in found:
        homes.setdefault(r.group_key, set()).add(r.shard)
    assert len(homes[-1]) > 2 and all(len(v) == 1 for k, v in homes.items() if k != -1)
    assert shards.assign_shards(items.where("false"), 8).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 64)
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(0, 0.2, 16).astype(np.float32).tolist()) for i in range(500)]
    rows += [(500 + i, rows[i][1]) for i in range(100)]  # ties
    rows += [(700, [1e6] * 16), (702, [0.0] * 16), (704, None), (705, [float("nan")] * 16), (710, [None] * 16), (720, [0.5] * 3), (None, [0.1] * 16)]
    read, read_exact = [], topk.read_exact
    monkeypatch.setattr(topk, "read_exact", lambda file, pairs: read.append(pairs.count()) or read_exact(file, pairs))
    twice = rows + rows[:30]  # repeated rows, queries among them
    df = spark.createDataFrame(twice, "vec_id long, embedding array<float>").repartition(4)
    whole = {i: [int(np.floor(256 * float(np.float32(v)))) for v in x] for i, x in rows
             if i is not None and x and None not in x and np.isfinite(x).all()}
    found = {}
    for r in topk.top_k(df, F.col("vec_id") % 10 == 0, 5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
    for q in (i for i in whole if i % 10 == 0 and i != 720):
        best = sorted((-sum(a * b for a, b in zip(whole[q], x, strict=True)), i) for i, x in whole.items() if i != q and len(x) == 16)[:5]
        assert found.pop(q) == {n + 1: (i, -s) for n, (s, i) in enumerate(best)}
    assert not found
    assert sum(read) < 0.2 * 62 * len(whole)  # few exact vectors are read, of all pairs
    assert topk.top_k(df.where("false"), F.col("vec_id") % 10 == 0, 5).count() == 0
