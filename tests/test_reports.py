"""Jobs over stored and published profiles against direct profiles and brute force."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from tidemark.jobs import reports
from tidemark.jobs.tables import load
from tidemark.operators.checks import count_failures, transaction_checks, with_failed_checks
from tidemark.operators.drift import daily_drift
from tidemark.operators.profile import profile, profile_state
from tidemark.sinks.profiles import read_published
from tidemark.streaming.daily import compact_log, start_daily_profile

UTC = dt.timezone.utc


def _rows(df):
    """Rows in any order, with doubles rounded."""
    short = lambda v: float(f"{v:.6g}") if isinstance(v, float) else tuple(v) if isinstance(v, list) else v
    return sorted((tuple(short(v) for v in r) for r in df.collect()), key=repr)


def test_many_settings_in_one_scan_equal_their_own_runs(spark, sf001):
    rows = load(spark, sf001, "coin_transactions")
    found = reports.profile_many_configs(spark, sf001)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    found = found.cache()
    for time, freq, segments in reports.TRANSACTION_SETTINGS:
        own = found.where((F.col("time_column") == time) & (F.col("freq") == freq)).drop("time_column")
        assert _rows(own) == _rows(profile(rows, time, freq, segments))


def test_drift_matches_sorted_values(spark):
    rng = np.random.default_rng(5)
    days = {0: rng.normal(0, 1, 700), 2: rng.normal(1, 1, 900), 3: rng.integers(0, 3, 50).astype(float), 20: rng.normal(0, 1, 40)}
    rows = [(dt.datetime(2022, 1, 1, 5, tzinfo=UTC) + dt.timedelta(days=d), float(v), None if d == 3 else "a") for d, x in days.items() for v in x]
    df = spark.createDataFrame(rows, "ts timestamp, x double, s string")
    found = {((r.day), r.column_name): r for r in daily_drift(profile_state(df, "ts", "D", sketches=("kll",))).withColumn(
        "day", F.datediff(F.to_date(F.timestamp_micros(F.unix_micros("bucket_ts") + 43_200_000_000)), F.lit("2022-01-01"))).collect()}
    for d, x in days.items():
        r, base = found[d, "x"], np.concatenate([[], *[days[e] for e in days if d - 7 <= e < d]])
        assert (r.n, r.base_n) == (len(x), len(base)) and math.isclose(r.mean, x.mean())
        if not len(base):
            assert (r.base_null_share, r.base_mean, r.drift) == (None, None, None)
            continue
        points, share = np.concatenate([x, base]), lambda v, at: np.searchsorted(np.sort(v), at, side="right") / len(v)
        assert math.isclose(r.base_mean, base.mean()) and abs(r.drift - np.abs(share(x, points) - share(base, points)).max()) < 0.05
    assert found[3, "s"].null_share == 1 and found[3, "s"].base_null_share == 0 and found[2, "s"].drift is None


def test_each_broken_total_is_named(spark):
    part = lambda *values: [(None if v is None else Decimal(v),) for v in values]
    good = dict(ts=dt.datetime(2022, 1, 5, tzinfo=UTC), virtual_size=1, input_count=2, input_value=Decimal("0.300000001"),
                inputs=part("0.1", "0.200000001"), output_count=2, output_value=Decimal("0.3"), outputs=part("0.3", None),
                fee=Decimal("0.000000001"), is_coinbase=False, fee_rate=None)
    broken = [{}, {"virtual_size": 0}, {"input_count": 1}, {"output_value": Decimal("0.300000001"), "fee": Decimal(0)},
              {"is_coinbase": True}, {"fee_rate": float("nan")}, {"fee_rate": float("inf"), "virtual_size": -1},
              {"inputs": [], "input_count": 0, "input_value": Decimal(0), "is_coinbase": True, "fee": Decimal(0)}]
    schema = ("ts timestamp, virtual_size long, input_count long, input_value decimal(38,9), inputs array<struct<value:decimal(38,9)>>, "
              "output_count long, output_value decimal(38,9), outputs array<struct<value:decimal(38,9)>>, fee decimal(38,9), "
              "is_coinbase boolean, fee_rate double, place int")
    df = spark.createDataFrame([(*(good | b).values(), i) for i, b in enumerate(broken)], schema)
    checked = with_failed_checks(df, transaction_checks())
    assert [r.failed_checks for r in checked.orderBy("place").collect()] == [
        [], ["size"], ["inputs"], ["outputs"], ["fee"], ["fee_rate"], ["size", "fee_rate"], []]
    counts = {r.check_name: (r.n_rows, r.n_failed) for r in count_failures(checked, "ts", "M", transaction_checks()).collect()}
    assert counts == {"size": (8, 2), "inputs": (8, 1), "outputs": (8, 1), "fee": (8, 1), "fee_rate": (8, 2)}


def test_merged_runs_equal_one_profile_of_all_rows(spark, sf001):
    items = load(spark, sf001, "news_items")
    found = reports.merge_stored_runs_job(spark, sf001).cache()
    direct = profile(items, "timestamp", "Y")
    exact = found.join(direct.select("bucket_ts", "column_name", F.col("n").alias("_n"), F.col("mean").alias("_mean"), F.col("stddev").alias("_sd")),
                       ["bucket_ts", "column_name"], "full").collect()
    close = lambda a, b: a is b or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-3)
    assert exact and all(r.n == r._n and close(r["mean"], r._mean) and close(r["stddev"], r._sd) for r in exact)
    year = items.where("year(timestamp) = 2021 and score is not null and month(timestamp) between 1 and 12")
    scores = np.sort([r.score for r in year.select("score").collect()])
    r = found.where("column_name = 'score' and year(bucket_ts) = 2021").first()
    for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
        assert np.searchsorted(scores, v, "left") / len(scores) <= q + 0.02 and np.searchsorted(scores, v, "right") / len(scores) >= q - 0.02
    assert abs(r.distinct_est - len(set(scores))) <= 0.08 * len(set(scores)) + 2


def test_only_days_with_late_rows_are_published_again(spark, sf001):
    comments = load(spark, sf001, "comments")
    found = reports.republish_late_days_job(spark, sf001).cache()
    assert _rows(found.drop("metadata")) == _rows(profile(comments, "time_ts", "D"))
    late = comments.where(F.col("loaded_at") >= F.lit(reports.LATE_FROM))
    again = {r.bucket_ts for r in profile(late, "time_ts", "D").select("bucket_ts").distinct().collect()}
    versions = {r.bucket_ts: r.v for r in found.select("bucket_ts", F.col("metadata.integration_version").alias("v")).distinct().collect()}
    assert again and all(v == ("1.4.0" if day in again else "1.3.0") for day, v in versions.items())


def test_compacted_log_equals_direct_profile(spark, scratch):
    at = lambda d, h=0: dt.datetime(2022, 1, 1 + d, h, tzinfo=UTC)
    batches = [[(at(0), at(0, 1), 1), (at(1), at(1, 1), 2)], [(at(0, 2), at(1, 2), 3)], [(at(2), at(2), 4)]]
    schema, published = "ts timestamp, loaded timestamp, x long", []
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(scratch + "/in")
        start_daily_profile(spark.readStream.schema(schema).parquet(scratch + "/in"), "ts", "loaded", scratch + "/log",
                            scratch + "/saved").awaitTermination()
        if len(published) < 1 or batch is batches[-1]:
            published.append(compact_log(spark, scratch + "/log", scratch + "/out", "o", "d"))
    published.append(compact_log(spark, scratch + "/log", scratch + "/out", "o", "d"))
    assert published == [2, 2, 0]
    every = spark.createDataFrame([r for b in batches for r in b], schema)
    assert _rows(read_published(spark, scratch + "/out").drop("org_id", "dataset_id")) == _rows(profile(every, "ts", "D"))
