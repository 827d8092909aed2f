"""Rolling profiles, sessions, versions, threads and other summaries against brute force."""

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidemark.jobs.tables import load
from tidemark.operators.asof import with_version_at
from tidemark.operators.dependence import correlations, merge_pair_sums, pair_sums
from tidemark.operators.profile import profile, summarize_flat
from tidemark.operators.segmentations import all_segmentations
from tidemark.operators.sessions import session_days, session_states
from tidemark.operators.textform import text_form

UTC = dt.timezone.utc
START = dt.datetime(2022, 1, 1, tzinfo=UTC)


def _close(a, b):
    return a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7))


def test_session_profiles_hold_every_column(spark):
    rows = [(START + dt.timedelta(hours=h), who, float(h)) for who in ("a", None) for h in (0, 23, 47, 71, 96, 120, 144.001)]
    df = spark.createDataFrame(rows, "ts timestamp, who string, x double")
    days = session_days(df, "ts", "who")
    found = summarize_flat(session_states(df, "ts", "who", days)).where("column_name = 'x'").orderBy("segment_key", "bucket_ts").collect()
    assert [(r.n, r["min"], r["max"]) for r in found] == [(4, 0, 71), (2, 96, 120), (1, 144.001, 144.001)] * 2


def test_versions_of_one_busy_record(spark):
    at = lambda h: START + dt.timedelta(hours=h)
    versions = [(1, at(h), x) for h, x in ((5, 1), (5, 3), (5, None), (5, 3), (400, 4), (900, 5))] + [(None, at(1), 9), (2, None, 9)]
    rows = [(1, at(h), "r") for h in range(0, 1200, 7)] + [(None, at(9), "r"), (1, None, "r"), (2, at(3), "r"), (1, at(5), "r"), (1, at(5), "r")]
    found = with_version_at(spark.createDataFrame(rows, "k long, t timestamp, version_of string"), "k", "t",
                            spark.createDataFrame(versions, "id long, t timestamp, x int"), "id", "t", ["x"]).collect()
    assert len(found) == len(rows)
    for r in found:
        known = [(h, x) for h, x in ((5, 3), (400, 4), (900, 5)) if r.k == 1 and r.t is not None and at(h) <= r.t.astimezone(UTC)]
        assert (r.version.x if r.version else None) == (known[-1][1] if known else None)


def test_correlations_equal_direct_ones_after_any_split(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(1e9, 1, 300)
    rows = [(START, float(x), float(-x + e), None if i % 5 else float(e), 7, [math.nan, math.inf, 2.0][i % 3]) for i, (x, e) in enumerate(zip(a, rng.normal(0, 1, 300)))]
    df = spark.createDataFrame(rows + [(None, 1.0, 1.0, 1.0, 1, 1.0)], "ts timestamp, a double, b double, c double, d long, e double")
    whole = sorted(tuple(r) for r in correlations(pair_sums(df, "ts")).collect())
    split = merge_pair_sums(pair_sums(df.where("b < -1e9"), "ts").union(pair_sums(df.where("b >= -1e9"), "ts")))
    assert whole == sorted(tuple(r) for r in correlations(split).collect()) and len(whole) == 10
    frame = pd.DataFrame(rows, columns=["ts", *"abcde"]).replace([math.inf], math.nan)
    for (x, y), r in zip(combinations("abcde", 2), whole, strict=True):
        both = frame[[x, y]].astype(float).dropna()
        assert r[1:4] == (x, y, len(both))
        constant = both[x].nunique() < 2 or both[y].nunique() < 2
        assert r[4] is None if constant else abs(r[4] - np.corrcoef(both[x] - both[x].mean(), both[y] - both[y].mean())[0, 1]) < 2e-6


def test_each_segmentation_equals_its_own_run(spark):
    rows = [(START + dt.timedelta(days=40 * (i % 5)), "ab"[i % 2], i % 3 == 0, i % 7, float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "ts timestamp, s string, t boolean, u int, x double").cache()
    found = summarize_flat(all_segmentations(df, "ts", "Q", ["s", "t", "u"])).cache()
    names = [",".join(c) for k in range(4) for c in combinations("stu", k)]
    assert {r.segment_name for r in found.select("segment_name").distinct().collect()} == set(names)
    short = lambda d: sorted((tuple(float(f"{v:.6g}") if isinstance(v, float) else tuple(v) if isinstance(v, list) else v for v in r) for r in d.collect()), key=repr)
    for name in names:
        assert short(found.where(F.col("segment_name") == name)) == short(profile(df, "ts", "Q", name))


@pytest.mark.parametrize("text, expected", [
    (None, (1, 0, 0, 0, 0)), ("", (0, 1, 0, 0, 0)), (" \t\r\n", (0, 1, 0, 0, 0)), (" a", (0, 0, 1, 0, 0)), ("a\n", (0, 0, 1, 0, 0)), ("a b", (0, 0, 0, 0, 0)),
    ("é", (0, 0, 0, 1, 0)), ("\U0001f600 ", (0, 0, 1, 1, 0)), ("a�", (0, 0, 0, 1, 1)), ("a\x0bb", (0, 0, 0, 0, 1)), ("\x00", (0, 0, 0, 0, 1)), ("\x7f", (0, 0, 0, 0, 0)), ("\xa0", (0, 0, 0, 1, 0))])
def test_form_of_texts(spark, text, expected):
    r = text_form(spark.createDataFrame([(START, text), (None, "x")], "ts timestamp, t string"), "ts", ["t"]).first()
    assert (r.n_null, r.n_blank, r.n_padded, r.n_non_ascii, r.n_broken) == expected and r.n == 1
    assert r.len_min == r.len_max == (None if text is None else len(text))
