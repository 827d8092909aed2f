import datetime as dt
import math
from collections import Counter

from tidemark.operators.exact import exact_distinct, exact_quantiles, exact_top_items
from tidemark.operators.profile import profile_state
from tidemark.operators.summarize import frequent_items

UTC = dt.timezone.utc


def _rows():
    # Made-up rows: repeats, ties, NaN, infinity, nulls, -0.0 and empty text.
    base = dt.datetime(2023, 3, 1, tzinfo=UTC)
    vals = [5.0, 5.0, 1.0, -0.0, 0.0, float("nan"), float("inf"), None, 2.5, 7.0, 7.0, 7.0, -3.0, 1e300]
    texts = ["a", "a", "b", "", None, "B", "a", "c", "c", "b", " a", "a", "z", "b"]
    rows = [(base + dt.timedelta(days=i * 40), v, t) for i, (v, t) in enumerate(zip(vals, texts))]
    return rows + [(None, 9.0, "q")]


def _brute_quantile(values, q):
    finite = sorted(v for v in values if v is not None and math.isfinite(v))
    n = len(finite)
    target = math.ceil(round(q * n, 9))
    count = 0
    for v in finite:
        count += 1
        if count >= target:
            return v


def test_exact_metrics_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "ts timestamp, x double, t string")
    years = {}
    for ts, x, t in rows:
        if ts is not None:
            years.setdefault(ts.year, []).append((x, t))
    got_q = {(r.bucket_ts.astimezone(UTC).year, r.q): r.value
             for r in exact_quantiles(df, "ts", "Y", ["x"], partitions=3).collect()}
    for year, vals in years.items():
        xs = [x for x, _ in vals]
        for q in (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99):
            want = _brute_quantile(xs, q)
            assert got_q.get((year, q)) == want, (year, q)
    got_d = {(r.bucket_ts.astimezone(UTC).year, r.column_name): r.n_distinct
             for r in exact_distinct(df, "ts", "Y", ["x", "t"]).collect()}
    for year, vals in years.items():
        assert got_d[(year, "t")] == len({t for _, t in vals if t is not None})
    got_top = {}
    for r in exact_top_items(df, "ts", "Y", ["t"], k=2).collect():
        got_top.setdefault(r.bucket_ts.astimezone(UTC).year, []).append((r["rank"], r["item"], r["count"]))
    for year, vals in years.items():
        counts = Counter(t for _, t in vals if t is not None)
        want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:2]
        assert [(i, c) for _, i, c in sorted(got_top[year])] == want


def test_frequent_items_bounds(spark, sf001):
    items = spark.read.parquet(f"{sf001}/news_items.parquet")
    state = profile_state(items, "timestamp", "Y", columns=["by", "type"], sketches=True)
    est = {(r.bucket_ts, r.column_name, r.item): r.est_count for r in frequent_items(state).collect()}
    exact = exact_top_items(items, "timestamp", "Y", ["by", "type"], k=1000).collect()
    totals = Counter()
    for r in exact:
        totals[(r.bucket_ts, r.column_name)] += r["count"]
    for r in exact:
        m = totals[(r.bucket_ts, r.column_name)]
        e = est.get((r.bucket_ts, r.column_name, r.item))
        if r["count"] > m / 64:
            assert e is not None
        if e is not None:
            assert abs(e - r["count"]) <= m / 128 and e <= m
