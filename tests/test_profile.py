import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators.merge import empty_state, merge_states, rollup_segments, rollup_time
from tidemark.operators.profile import profile, profile_state, summarize_flat

UTC = dt.timezone.utc
NAN, INF = float("nan"), float("inf")

# Small hand-made rows with the awkward cases: NaN, infinity, a 64-bit value
# above 2^53, empty and null strings, a null time.
EDGE_ROWS = [
    (dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC), 1.0, 1, "a"),
    (dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC), 3.0, 9007199254740993, ""),
    (dt.datetime(2024, 1, 1, 23, 59, 59, 999999, tzinfo=UTC), NAN, None, "a"),
    (dt.datetime(2024, 1, 3, 0, 0, tzinfo=UTC), None, -5, None),
    (dt.datetime(2024, 1, 3, 8, 0, tzinfo=UTC), INF, 7, "b"),
    (dt.datetime(2024, 1, 8, 0, 0, tzinfo=UTC), 10.0, 7, "b"),
    (None, 99.0, 0, "z"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, "ts timestamp, x double, k bigint, s string")


def _by(rows, column):
    return {(r.bucket_ts.astimezone(UTC).date(), tuple(r.segment_key)): r for r in rows if r.column_name == column}


def test_daily_profile_of_edge_rows(spark, edge):
    rows = profile(edge, "ts", "D").collect()
    x = _by(rows, "x")
    d1, d3, d8 = (dt.date(2024, 1, 1), ()), (dt.date(2024, 1, 3), ()), (dt.date(2024, 1, 8), ())
    assert set(x) == {d1, d3, d8}
    assert (x[d1].n, x[d1].n_null, x[d1].n_nan, x[d1].n_inf, x[d1].n_finite) == (3, 0, 1, 0, 2)
    assert x[d1].mean == 2.0 and math.isclose(x[d1].stddev, 1.414214, rel_tol=1e-6)
    assert (x[d1].min, x[d1].max) == (1.0, 3.0)
    assert (x[d3].n_null, x[d3].n_nan, x[d3].n_inf, x[d3].n_finite) == (1, 0, 1, 0)
    assert x[d3].mean is None and x[d3].stddev is None and x[d3].min is None
    assert x[d8].stddev is None and x[d8].mean == 10.0
    state = {(r.bucket_ts.astimezone(UTC).date(), r.column_name): r
             for r in profile_state(edge, "ts", "D").collect()}
    assert state[(dt.date(2024, 1, 1), "k")].int_max == 9007199254740993
    assert state[(dt.date(2024, 1, 3), "k")].int_min == -5
    assert state[(dt.date(2024, 1, 1), "s")].n_string == 3
    assert state[(dt.date(2024, 1, 1), "x")].n_fractional == 2
    assert state[(dt.date(2024, 1, 1), "ts")].n_other == 3
    # The time column is profiled and no helper column appears.
    assert {r.column_name for r in rows} == {"ts", "x", "k", "s"}


def test_single_segment_null_is_its_own_segment(spark, edge):
    rows = profile(edge, "ts", "D", "s").collect()
    keys = {(r.bucket_ts.astimezone(UTC).date(), tuple(r.segment_key)) for r in rows}
    assert (dt.date(2024, 1, 3), (None,)) in keys
    assert (dt.date(2024, 1, 1), ("",)) in keys
    assert {r.segment_name for r in rows} == {"s"}


def test_multi_segment_null_fails_naming_column(spark, edge):
    # Row 3 lacks k and row 4 lacks s, so either may be reported first.
    with pytest.raises(Exception, match="'k'|'s'"):
        profile(edge, "ts", "D", "k, s").collect()
    only_s = edge.where(F.col("k").isNotNull())
    with pytest.raises(Exception, match="'s'"):
        profile(only_s, "ts", "D", "k, s").collect()
    # Rows without a time are not profiled, so their nulls do not count.
    assert profile(edge.where(F.col("ts").isNull()), "ts", "D", "k, s").count() == 0
    ok = edge.where(F.col("k").isNotNull() & F.col("s").isNotNull())
    rows = profile(ok, "ts", "D", " k , s ").collect()
    assert {r.segment_name for r in rows} == {"k,s"}
    assert (("1", "a")) in {tuple(r.segment_key) for r in rows}


def test_numeric_time_column_is_rejected(spark, edge):
    with pytest.raises(TypeError, match="unit"):
        profile_state(edge, "k", "D")


def test_all_null_times_give_empty_profile(spark):
    df = spark.createDataFrame([(None, 1.0)], "ts timestamp, x double")
    assert profile(df, "ts", "D").count() == 0


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


def _assert_same(left, right):
    key = lambda r: (r.freq, r.bucket_ts, r.segment_name, tuple(r.segment_key), r.column_name)
    a = {key(r): r for r in left}
    b = {key(r): r for r in right}
    assert a.keys() == b.keys()
    for k in a:
        for f in ("n", "n_null", "n_nan", "n_inf", "n_finite"):
            assert a[k][f] == b[k][f], (k, f)
        for f in ("mean", "stddev", "min", "max"):
            assert _close(a[k][f], b[k][f]), (k, f, a[k][f], b[k][f])


def test_merge_of_any_split_equals_whole(spark, sf001):
    items = spark.read.parquet(f"{sf001}/comments.parquet")
    parts = items.randomSplit([0.3, 0.3, 0.4], seed=7)
    states = [profile_state(p, "time_ts", "Y") for p in parts]
    merged = summarize_flat(merge_states(*states, empty_state(spark))).collect()
    _assert_same(merged, profile(items, "time_ts", "Y").collect())


def test_rollups_equal_direct_profiles(spark, sf001):
    comments = spark.read.parquet(f"{sf001}/comments.parquet")
    monthly = summarize_flat(rollup_time(profile_state(comments, "time_ts", "D"), "M", source_freq="D"))
    _assert_same(monthly.collect(), profile(comments, "time_ts", "M").collect())
    items = spark.read.parquet(f"{sf001}/news_items.parquet")
    overall = summarize_flat(rollup_segments(profile_state(items, "timestamp", "Y", "type")))
    _assert_same(overall.collect(), profile(items, "timestamp", "Y").collect())
    with pytest.raises(ValueError):
        rollup_time(profile_state(comments, "time_ts", "W"), "M", source_freq="W")


def test_sketch_state_merges_and_stays_in_bounds(spark, sf001):
    chain = spark.read.parquet(f"{sf001}/coin_transactions.parquet")
    a, b = chain.randomSplit([0.5, 0.5], seed=3)
    cols = ["size", "fee_rate", "block_hash"]
    merged = merge_states(profile_state(a, "block_timestamp", "Y", columns=cols, sketches=True),
                          profile_state(b, "block_timestamp", "Y", columns=cols, sketches=True))
    got = {(r.bucket_ts, r.column_name): r for r in merged.select(
        "bucket_ts", "column_name", F.hll_sketch_estimate("hll").alias("d"),
        F.call_function("kll_sketch_get_quantile_double", "kll", F.lit(0.5)).alias("p50")).collect()}
    exact = chain.groupBy(F.year("block_timestamp").alias("y")).agg(
        F.count_distinct("block_hash").alias("d"), F.collect_list("size").alias("sizes")).collect()
    for r in exact:
        key = next(k for k in got if k[0].year == r.y and k[1] == "block_hash")
        assert abs(got[key].d - r.d) <= 0.05 * r.d + 2
        sizes = sorted(r.sizes)
        p50 = got[next(k for k in got if k[0].year == r.y and k[1] == "size")].p50
        below = sum(1 for s in sizes if s < p50) / len(sizes)
        at_or_below = sum(1 for s in sizes if s <= p50) / len(sizes)
        assert below <= 0.52 and at_or_below >= 0.48


def test_profile_plan_is_one_shuffle_with_partial_aggregation(spark, sf001):
    items = spark.read.parquet(f"{sf001}/news_items.parquet")
    state = profile_state(items, "timestamp", "Y", "by", columns=["score", "type"], sketches=True)
    plan = state._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_" in plan
    assert "EvalPython" not in plan
    # Only the profiled, time and segment columns are read.
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "text" not in read_schema and "loaded_at" not in read_schema
