"""Whole jobs that build on stored or published profiles: reports, republishing, checks and drift."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.buckets import time_bucket
from ..operators.checks import count_failures, transaction_checks, with_failed_checks
from ..operators.drift import daily_drift
from ..operators.merge import merge_states
from ..operators.profile import profile, profile_state, profile_states, summarize_flat
from ..plans.job import TABLE, ProfileJob, read_states, run_job
from ..session import cut_lineage, run_folder
from ..sinks.profiles import PROFILE_SCHEMA, publish_profiles, read_published, stamp_metadata
from .runs import ORG_ID
from .tables import load

TRANSACTION_SETTINGS = (
    ("block_timestamp", "D", None), ("block_timestamp", "M", None), ("block_timestamp", "Y", "is_coinbase, version"),
    ("fake_time_2", "D", None), ("fake_time_2", "M", None), ("fake_time_2", "W", "is_coinbase"),
)


def profile_many_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions profiled for six settings of time column, frequency and segments in one scan."""
    state = profile_states(load(spark, data_dir, "coin_transactions"), TRANSACTION_SETTINGS)
    return summarize_flat(state, extra=("time_column",)).select("time_column", *PROFILE_SCHEMA.names)


def merge_stored_runs_job(spark: SparkSession, data_dir: str, parallel_runs: int = 4) -> DataFrame:
    """Yearly item reports merged from the stored profiles of one run for each landing year."""
    items, folder = load(spark, data_dir, "news_items"), run_folder(spark, "stored-runs")
    first, last = items.agg(*[F.unix_seconds(f("loaded_at")) for f in (F.min, F.max)]).first()
    if first is None:
        return yearly_report(profile_state(items, "timestamp", "Y", sketches=("kll", "hll")))
    first, last = (dt.datetime.fromtimestamp(x, dt.timezone.utc).year for x in (first, last))

    def run(year: int) -> str:
        start, end = (F.lit(dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc)) for y in (year, year + 1))
        job = ProfileJob(mode=TABLE, time_column="timestamp", freq="Y", sketches=("kll", "hll"), state_output=f"{folder}/{year}")
        run_job(spark, job, source=lambda *_: items.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end)))
        return job.state_output

    with ThreadPoolExecutor(parallel_runs) as pool:
        stored = list(pool.map(run, range(first, last + 1)))
    return yearly_report(merge_states(read_states(spark, *stored)))


def yearly_report(state: DataFrame) -> DataFrame:
    """Counts by type class, integer range, moments, quantiles and distinct values from merged profiles."""
    integral = lambda value, least=1: F.when(F.col("n_integral") >= least, value)
    quantile = lambda q: integral(F.call_function("kll_sketch_get_quantile_double", F.col("kll"), F.lit(q)))
    return state.select(
        "bucket_ts", "column_name", "n", "n_null", "n_integral", "n_boolean", "n_string", "n_other",
        integral(F.col("int_min")).alias("int_min"), integral(F.col("int_max")).alias("int_max"), integral(F.col("mean")).alias("mean"),
        integral(F.sqrt(F.greatest("m2", F.lit(0.0)) / (F.col("n_finite") - 1)), 2).alias("stddev"),
        quantile(0.05).alias("p05"), quantile(0.5).alias("p50"), quantile(0.95).alias("p95"),
        F.when(F.col("hll").isNotNull() & (F.col("n_other") == 0), F.hll_sketch_estimate("hll")).alias("distinct_est"))


LATE_FROM = dt.datetime(2022, 10, 15, tzinfo=dt.timezone.utc)


def republish_late_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily comment profiles published once, then again for just the days that late rows touch.

    Rows landed before the cutoff are published as version 1.3.0.  Later
    rows name the days that version 1.4.0 profiles from all rows and replaces.
    """
    comments, root = load(spark, data_dir, "comments"), run_folder(spark, "republished")
    day = time_bucket(F.col("time_ts"), "D", comments.schema["time_ts"].dataType)
    late = F.col("loaded_at") >= F.lit(LATE_FROM)
    touched = comments.where(late & F.col("time_ts").isNotNull()).select(day.alias("_day")).distinct()
    again = comments.join(touched, day == F.col("_day"), "left_semi")
    for rows, version in (comments.where(~late), "1.3.0"), (again, "1.4.0"):
        publish_profiles(stamp_metadata(profile(rows, "time_ts", "D"), version=version), root, ORG_ID, "comments-daily")
    return read_published(spark, root, ORG_ID, "comments-daily", keep_metadata=True).drop("org_id", "dataset_id")


def daily_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day of items compared with the seven days before it."""
    daily = cut_lineage(profile_state(load(spark, data_dir, "news_items"), "timestamp", "D", sketches=("kll",)))
    return daily_drift(daily)


def check_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions checked against their own totals: failures per month and check.

    Broken rows go to a quarantine table with the names of the failed checks;
    monthly profiles of the others are published.
    """
    folder, checks = run_folder(spark, "transactions"), transaction_checks()
    checked = with_failed_checks(load(spark, data_dir, "coin_transactions"), checks)
    checked.where(F.size("failed_checks") > 0).write.parquet(f"{folder}/quarantine")
    good = checked.where(F.size("failed_checks") == 0).drop("failed_checks")
    publish_profiles(profile(good, "block_timestamp", "M"), f"{folder}/published", ORG_ID, "chain-monthly")
    return count_failures(checked, "block_timestamp", "M", checks)
