"""Whole profiling runs over the warehouse tables, in table, SQL and offset mode.

Each run reads its input, leaves out rows with no event time (logging how
many), profiles every column, stamps the profiles' metadata, writes one file
per profile and publishes the same profiles to its destination.  The jobs
write under a fresh folder in the session's shared folder and return the
published profiles read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..plans.job import OFFSET, SQL, TABLE, ProfileJob, backfill, published, run_job
from ..session import run_folder
from ..sinks.profiles import PROFILE_SCHEMA
from .inputs import NEWS_FILLED_QUERY
from .tables import register_views, table_path

ORG_ID = "org-q7Xk2"


def _run(spark: SparkSession, job: ProfileJob) -> DataFrame:
    folder = run_folder(spark, "run")
    job = ProfileJob(**{**job.__dict__, "output": f"{folder}/files", "publish_root": f"{folder}/published"})
    run_job(spark, job)
    return published(spark, job).select(*PROFILE_SCHEMA.names)


def profile_news_yearly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table mode: every news_items column per calendar year."""
    return _run(spark, ProfileJob(mode=TABLE, table=table_path(data_dir, "news_items"),
                                  time_column="timestamp", freq="Y",
                                  org_id=ORG_ID, dataset_id="news-yearly"))


def profile_news_segmented_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table mode: news_items per year and item type."""
    return _run(spark, ProfileJob(mode=TABLE, table=table_path(data_dir, "news_items"),
                                  time_column="timestamp", freq="Y", segments="type",
                                  org_id=ORG_ID, dataset_id="news-by-type"))


def profile_news_sql_segmented_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL mode: items with dead filled as false, per year and (type, dead)."""
    register_views(spark, data_dir, "news_items")
    return _run(spark, ProfileJob(mode=SQL, sql=NEWS_FILLED_QUERY, time_column="timestamp", freq="Y",
                                  segments="type, dead", org_id=ORG_ID, dataset_id="news-by-type-dead"))


def profile_transactions_yearly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table mode: every coin_transactions column, nested and decimal ones included, per year."""
    return _run(spark, ProfileJob(mode=TABLE, table=table_path(data_dir, "coin_transactions"),
                                  time_column="block_timestamp", freq="Y",
                                  org_id=ORG_ID, dataset_id="chain-yearly"))


def profile_transactions_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL mode: ``select *`` over coin_transactions per year of ``fake_time_2``."""
    register_views(spark, data_dir, "coin_transactions")
    return _run(spark, ProfileJob(mode=SQL, sql="SELECT * FROM coin_transactions",
                                  time_column="fake_time_2", freq="Y",
                                  org_id=ORG_ID, dataset_id="chain-sql-yearly"))


def profile_transactions_day_offset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset mode: yesterday's transactions by ``fake_time_2`` (today 2022-11-02, UTC)."""
    return _run(spark, ProfileJob(mode=OFFSET, table=table_path(data_dir, "coin_transactions"),
                                  time_column="fake_time_2", freq="D", offset_days=-1,
                                  timezone="UTC", today="2022-11-02",
                                  org_id=ORG_ID, dataset_id="chain-daily"))


def profile_comments_day_offset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset mode on comments with the zone America/Chicago picking the date."""
    return _run(spark, ProfileJob(mode=OFFSET, table=table_path(data_dir, "comments"),
                                  time_column="time_ts", freq="D", offset_days=-1,
                                  timezone="America/Chicago", today="2022-11-02",
                                  org_id=ORG_ID, dataset_id="comments-daily"))


def comments_daily_job(data_dir: str, folder: str, dataset_id: str = "comments-daily") -> ProfileJob:
    """The daily comments run by offset -1 in UTC, publishing under ``folder``."""
    return ProfileJob(mode=OFFSET, table=table_path(data_dir, "comments"), time_column="time_ts",
                      freq="D", offset_days=-1, timezone="UTC", org_id=ORG_ID, dataset_id=dataset_id,
                      output=f"{folder}/files", publish_root=f"{folder}/published")


def backfill_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily comment profiles of 2022-10-01..2022-11-01, one offset run per run date."""
    job = comments_daily_job(data_dir, run_folder(spark, "backfill"))
    backfill(spark, job, dt.date(2022, 10, 2), dt.date(2022, 11, 2))
    return published(spark, job).select(*PROFILE_SCHEMA.names)
