"""Stored summaries kept right over many runs, against direct profiles and brute force."""

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tidemark.jobs.tables import load
from tidemark.operators.audiences import period_sets, retention
from tidemark.operators.histogram import histogram_quantiles, histograms, merge_histograms, range_value, value_range
from tidemark.operators.merge import _part, rollup_segments
from tidemark.operators.profile import profile, profile_state, summarize_flat
from tidemark.plans.buckets import read_buckets, replace_buckets
from tidemark.plans.corrections import new_files, profile_new_files, withdraw_rows
from tidemark.sinks.delivery import deliver_profiles
from tidemark.sinks.profiles import pack_profiles

UTC = dt.timezone.utc


def _same(found, expected):
    """Profiles are equal, doubles nearly so."""
    key = lambda r: (r.freq, r.bucket_ts, r.segment_name, tuple(r.segment_key), r.column_name)
    found, expected = ({key(r): r for r in x.collect()} for x in (found, expected))
    assert found.keys() == expected.keys()
    for k, r in expected.items():
        for name in ("n", "n_null", "n_nan", "n_inf", "n_finite", "mean", "stddev", "min", "max"):
            a, b = found[k][name], r[name]
            assert a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)), (k, name, a, b)


def test_ranges_cover_all_doubles_within_their_error(spark):
    values = [0.0, -0.0, 5e-324, 1e-320, 2.2e-308, 1.0, 1.01, -3.5, 1.7976931348623157e308, -1.7976931348623157e308]
    values += list(np.exp(np.random.default_rng(1).uniform(-700, 700, 2000)) * np.random.default_rng(2).choice([-1, 1], 2000))
    df = spark.createDataFrame([(float(v),) for v in values], "x double").withColumn("range", value_range(F.col("x")))
    rows = df.withColumn("value", range_value(F.col("range"))).orderBy("x").collect()
    assert all(abs(r["value"] - r.x) <= 0.00501 * abs(r.x) for r in rows)
    assert [r["range"] for r in rows] == sorted(r["range"] for r in rows)


def test_history_quantiles_are_close_and_do_not_depend_on_the_split(spark):
    rng = np.random.default_rng(3)
    values = [*rng.lognormal(3, 4, 900), *-rng.lognormal(0, 1, 300), *[0.0] * 100, math.nan, math.inf, None]
    rows = [(dt.datetime(2022, 1, 1 + i % 40 % 31, i % 24, tzinfo=UTC), None if v is None else float(v)) for i, v in enumerate(values)] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "ts timestamp, x double")
    answer = lambda *parts: sorted(tuple(r) for r in histogram_quantiles(
        merge_histograms(parts[0] if len(parts) == 1 else parts[0].union(parts[1]), "M", source_freq="D"), (0.01, 0.07, 0.5, 0.99)).collect())
    found = answer(histograms(df, "ts", ["x"]))
    assert found == answer(histograms(df.where("x < 2"), "ts", ["x"]), histograms(df.where("not x < 2").repartition(7), "ts", ["x"]))
    twice = answer(histograms(df.union(df), "ts", ["x"]))
    assert [(*r[:4], r[4] * 2, r[5]) for r in found] == twice
    finite = np.sort([v for v in values if v is not None and math.isfinite(v)])
    assert len(found) == 4
    for _, _, _, q, n, value in found:
        exact = finite[math.ceil(round(q * 100) * n / 100) - 1]
        assert n == len(finite) and abs(value - exact) <= 0.01 * abs(exact)


def _visits(months):
    return [(dt.datetime(2021 + m // 12, m % 12 + 1, 7, tzinfo=UTC), who) for m, people in months.items() for who in people]


def test_retention_matches_sets(spark):
    months = {0: ["a", "b", "", None, "a"], 1: ["a", "c"], 2: [None], 4: ["b", "c", "d"], 5: ["b", "a", "e"], 12: ["a"]}
    months = {m: [*people, *[f"u{i}" for i in range(m * 50, m * 50 + 120)]] for m, people in months.items()}
    months[2] = [None]
    df = spark.createDataFrame(_visits(months) + [(None, "z")], "ts timestamp, who string")
    found = {(t.year - 2021) * 12 + t.month - 1: tuple(r)[1:] for r in retention(period_sets(df, "ts", "who")).collect() for t in [r.bucket_ts.astimezone(UTC)]}
    ever, expected = set(), {}
    for m, people in sorted(months.items()):
        now, last = {p for p in people if p is not None}, {p for p in months.get(m - 1, []) if p is not None}
        old = now & ever
        ever |= now
        expected[m] = (len(ever), len(now), len(now - old), len(now & last), len(old - last), len(last - now))
    assert found == expected
    with pytest.raises(ValueError):
        retention(period_sets(df, "ts", "who", "D"), "D")


def test_retention_of_many_members_is_within_its_error(spark):
    each = lambda low, high, month: spark.range(low, high).select(F.lit(dt.datetime(2022, month, 3, tzinfo=UTC)).alias("ts"), F.col("id").cast("string").alias("who"))
    rows = each(0, 100_000, 1).union(each(60_000, 140_000, 2)).union(each(10_000, 90_000, 3))
    found = [tuple(r)[1:] for r in retention(period_sets(rows, "ts", "who")).orderBy("bucket_ts").collect()]
    expected = [(100_000, 100_000, 100_000, 0, 0, 0), (140_000, 80_000, 40_000, 40_000, 0, 60_000), (140_000, 80_000, 0, 30_000, 50_000, 50_000)]
    for a, b in zip(found, expected, strict=True):
        assert all(abs(x - y) <= 0.05 * 140_000 for x, y in zip(a, b, strict=True))


@pytest.mark.parametrize("segments, sketches", [(None, False), ("s", False), ("s", ("hll",))])
def test_only_touched_buckets_are_corrected(spark, scratch, segments, sketches):
    rng = np.random.default_rng(5)
    day = lambda d: dt.datetime(2022, 3, 1 + d, 8, tzinfo=UTC)
    rows = [(i, day(i % 4), "ab"[i % 3 % 2], float(rng.normal(1e6, 5)), int(rng.integers(0, 10**9))) for i in range(2000)] + [(5000, day(6), "a", 1.0, 1), (5001, None, "a", 1.0, 1)]
    df = spark.createDataFrame(rows, "id long, ts timestamp, s string, x double, y long")
    first = replace_buckets(profile_state(df, "ts", "D", segments, sketches=sketches), scratch)
    gone = (F.col("id") % 4 == 1) & F.col("id").between(400, 440) & F.col("x").between(999_995, 1_000_005) | (F.col("id") >= 5000)
    anew = withdraw_rows(scratch, df.where(gone), df.where(~gone), "ts", "D", segments)
    assert (anew > 0) == bool(sketches)
    _same(summarize_flat(read_buckets(spark, scratch)), profile(df.where(~gone), "ts", "D", segments))
    listed = spark.read.parquet(f"{scratch}/buckets/run={first + 1}").collect()
    assert {r.bucket_ts.astimezone(UTC).day for r in listed} == {2, 7}
    # The lowest value can't be corrected, so its day is read again.
    low = df.where(~gone & F.col("ts").isNotNull()).orderBy("x").first().id
    assert withdraw_rows(scratch, df.where(F.col("id") == low), df.where(~gone & (F.col("id") != low)), "ts", "D", segments) == 1
    _same(summarize_flat(read_buckets(spark, scratch)), profile(df.where(~gone & (F.col("id") != low)), "ts", "D", segments))


def test_each_file_is_profiled_once(spark, scratch, monkeypatch):
    landing, store, every = scratch + "/in", scratch + "/store", []

    def land(seed):
        rows = [(dt.datetime(2022, 1 + i % 3, 5, tzinfo=UTC), "ab"[i % 2], float(i + seed)) for i in range(seed, seed + 9)]
        every.extend(rows)
        spark.createDataFrame(rows, "ts timestamp, s string, x double").coalesce(1).write.mode("append").parquet(landing)

    run = lambda name: profile_new_files(spark, landing, store, "ts", "M", "s", run_name=name)
    check = lambda: _same(summarize_flat(read_buckets(spark, store)), profile(spark.createDataFrame(every, "ts timestamp, s string, x double"), "ts", "M", "s"))
    land(0)
    assert run("1") == 1 and run("1b") == 0
    land(3)
    land(40)
    assert len(new_files(spark, landing, store)) == 2
    # A run that stops before its list of buckets is complete changes nothing.
    write = DataFrameWriter.parquet
    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", lambda self, path, **k: (_ for _ in ()).throw(InterruptedError()) if "/buckets/" in path else write(self, path, **k))
        with pytest.raises(InterruptedError):
            run("stopped")
    assert len(new_files(spark, landing, store)) == 2
    assert run("2") == 2 and run("3") == 0
    check()
    spark.createDataFrame([(dt.datetime(2022, 2, 9, tzinfo=UTC), "a", 1.0)], "ts timestamp, s string, x double").coalesce(1).write.mode("append").parquet(landing)
    every.append((dt.datetime(2022, 2, 9, tzinfo=UTC), "a", 1.0))
    assert run("4") == 1
    check()
    last = {(r.bucket_ts.astimezone(UTC).month, r.segment_key[0]): r.metadata["last_run"] for r in read_buckets(spark, store).collect()}
    assert last[2, "a"] == "4" and set(last.values()) == {"2", "4"} and Counter(last.values())["4"] == 1


def test_each_profile_is_delivered_once(spark, scratch):
    rows = [(dt.datetime(2022, 1 + i % 9, 5, tzinfo=UTC), f"s{i % 7}", i) for i in range(200)]
    packed = pack_profiles(profile(spark.createDataFrame(rows, "ts timestamp, s string, x long"), "ts", "M", "s")).repartition(5).cache()
    os.mkdir(scratch + "/calls")

    def receiver(fails):
        def receive(profile):
            if fails and profile["delivery_id"] < "5":
                raise InterruptedError("stopped")
            with open(f"{scratch}/calls/{profile['delivery_id']}", "a") as out:
                out.write(json.dumps([profile["bucket_micros"], profile["segment_key"], [c["n"] for c in profile["columns"]]]) + "\n")
        return receive

    with pytest.raises(Exception, match="stopped"):
        deliver_profiles(packed, receiver(True), scratch + "/ledger")
    begun = len(os.listdir(scratch + "/calls"))
    deliver_profiles(packed, receiver(False), scratch + "/ledger")
    deliver_profiles(packed, receiver(False), "file:" + scratch + "/ledger")
    calls = [json.loads(line) for f in os.listdir(scratch + "/calls") for line in open(f"{scratch}/calls/{f}")]
    expected = defaultdict(int)
    for ts, s, _ in rows:
        expected[ts.month, s] += 1
    found = {(dt.datetime.fromtimestamp(us / 1e6, UTC).month, key[0]): n for us, key, n in calls}
    assert 0 < begun < len(calls) == len(found) == len(expected)
    assert all(found[k] == [n] * 3 for k, n in expected.items())


def test_states_of_many_segments_are_merged_in_many_parts(spark):
    rows = spark.range(4000).select(F.lit(dt.datetime(2022, 1, 1, tzinfo=UTC)).alias("ts"), F.col("id").cast("string").alias("s"))
    state = profile_state(rows, "ts", "D", "s")
    assert [r.n for r in rollup_segments(state).collect()] == [4000, 4000]
    parts = [r["count"] for r in state.groupBy(_part(state, "bucket_ts", "segment_key")).count().collect()]
    assert len(parts) == 8 and max(parts) < 2 * 8000 / 8
