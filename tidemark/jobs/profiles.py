"""Profile jobs: per-bucket, per-segment profiles of the warehouse tables,
their rollups, and the incremental store kept current as rows land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.counts import late_rows_by_day
from ..operators.merge import rollup_segments, rollup_time
from ..operators.profile import profile, profile_state, summarize_flat
from ..plans.incremental import upsert_profiles
from ..session import run_folder
from ..sources.derived import distinct_rows, explode_outputs, latest_version, with_parent_type
from .tables import load


def profile_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily profiles of every comments column, the time column included."""
    return profile(load(spark, data_dir, "comments"), "time_ts", "D")


def profile_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly item profiles per item type; no overall profile beside them."""
    return profile(load(spark, data_dir, "news_items"), "timestamp", "M", "type")


def profile_by_multi_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly transaction profiles per observed (version, is_coinbase) pair."""
    return profile(load(spark, data_dir, "coin_transactions"), "block_timestamp", "Q",
                   "version, is_coinbase")


def profile_by_author_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly item profiles per author, a heavily skewed segment with a null value.

    The hottest author's rows are combined inside each task before the
    shuffle, so their share of the data never lands on one task.
    """
    return profile(load(spark, data_dir, "news_items"), "timestamp", "Y", "by")


def profile_comments_by_parent_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly comment profiles per type of the item each comment answers."""
    comments = with_parent_type(load(spark, data_dir, "comments"), load(spark, data_dir, "news_items"))
    return profile(comments, "time_ts", "Y", "parent_type")


def profile_transaction_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profiles of transaction outputs, one row per output, per output type."""
    outputs = explode_outputs(load(spark, data_dir, "coin_transactions"))
    return profile(outputs, "block_timestamp", "M", "output_type")


def profile_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly profiles of the distinct rows of news_items."""
    return profile(distinct_rows(load(spark, data_dir, "news_items")), "timestamp", "Y")


def profile_latest_item_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly profiles of each item's current version (latest landing time)."""
    current = latest_version(load(spark, data_dir, "news_items"), "id", "loaded_at")
    return profile(current, "timestamp", "Y")


def rollup_days_to_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly comment profiles merged from daily ones, without re-reading rows."""
    daily = profile_state(load(spark, data_dir, "comments"), "time_ts", "D")
    return summarize_flat(rollup_time(daily, "M", source_freq="D"))


def rollup_segments_to_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsegmented yearly item profiles merged from the per-type ones."""
    per_type = profile_state(load(spark, data_dir, "news_items"), "timestamp", "Y", "type")
    return summarize_flat(rollup_segments(per_type))


def late_row_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: rows, rows landed too late for the daily run, and whether to re-run."""
    return late_rows_by_day(load(spark, data_dir, "news_items"), "timestamp", "loaded_at", 48)


INCREMENTAL_CUTOFF = dt.datetime(2022, 10, 1, tzinfo=dt.timezone.utc)


def incremental_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored daily profile table, kept current by merging in newly landed rows.

    Rows landed before the cutoff were profiled by earlier runs; the run
    profiles rows landed since (late ones included) and upserts the merged
    profiles into the store by key.
    """
    items = load(spark, data_dir, "news_items")
    store = run_folder(spark, "daily-store")
    earlier = items.where(F.col("loaded_at") < F.lit(INCREMENTAL_CUTOFF))
    landed = items.where(F.col("loaded_at") >= F.lit(INCREMENTAL_CUTOFF))
    upsert_profiles(spark, store, profile_state(earlier, "timestamp", "D"))
    current = upsert_profiles(spark, store, profile_state(landed, "timestamp", "D"))
    return summarize_flat(current)


LATE_ROW_RECONCILE_SQL = (
    "SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, COUNT(*)::BIGINT AS n_rows, "
    "COUNT(*) FILTER (WHERE loaded_at >= timezone('UTC', CAST(CAST(timezone('UTC', timestamp) AS DATE) "
    "AS TIMESTAMP)) + INTERVAL 48 HOUR)::BIGINT AS n_late, "
    "COUNT(*) FILTER (WHERE loaded_at >= timezone('UTC', CAST(CAST(timezone('UTC', timestamp) AS DATE) "
    "AS TIMESTAMP)) + INTERVAL 48 HOUR) > 0 AS needs_rerun, MAX(loaded_at) AS last_loaded_at "
    "FROM news_items WHERE timestamp IS NOT NULL GROUP BY 1")

# Daily profile of every comments column: each column's value is unpivoted
# with its type class flags, then counted per day.
PROFILE_BY_TIME_SQL = (
    "WITH r AS (SELECT timezone('UTC', CAST(date_trunc('day', timezone('UTC', time_ts)) AS TIMESTAMP)) AS b, * "
    "FROM comments WHERE time_ts IS NOT NULL), "
    "v AS ("
    + "\nUNION ALL\n".join(
        f"SELECT b, '{c}' AS column_name, \"{c}\" IS NULL AS is_missing, "
        + (f"CAST(\"{c}\" AS DOUBLE) AS f " if c in ("id", "time", "parent", "ranking") else "CAST(NULL AS DOUBLE) AS f ")
        + "FROM r"
        for c in ("id", "by", "author", "time", "time_ts", "text", "parent", "deleted", "dead", "ranking",
                  "loaded_at"))
    + ") SELECT 'D' AS freq, b AS bucket_ts, '' AS segment_name, CAST([] AS VARCHAR[]) AS segment_key, "
    "column_name, COUNT(*)::BIGINT AS n, COUNT(*) FILTER (WHERE is_missing)::BIGINT AS n_null, "
    "0::BIGINT AS n_nan, 0::BIGINT AS n_inf, COUNT(f)::BIGINT AS n_finite, AVG(f) AS mean, "
    "STDDEV_SAMP(g) AS stddev, MIN(f) AS min, MAX(f) AS max FROM ("
    "SELECT *, f - MIN(f) OVER (PARTITION BY b, column_name) AS g FROM v) GROUP BY ALL")
