"""Row counts per time bucket: one job per family of bucket frequencies.

Each job labels every row with a non-null time, once per frequency, and
counts rows per (frequency, bucket) in one scan and one aggregation.  The
``*_SQL`` constants state the same counts in DuckDB's dialect over the same
tables and serve as reference answers in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.counts import bucket_counts
from .tables import load


def _counts(spark: SparkSession, data_dir: str, table: str, column: str, *freqs: str) -> DataFrame:
    return bucket_counts(load(spark, data_dir, table), column, list(freqs))


def bucket_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per calendar day, labelled by the day's start."""
    return _counts(spark, data_dir, "comments", "time_ts", "D")


def bucket_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per clock hour (H) and minute (T) of ``fake_time_2``."""
    return _counts(spark, data_dir, "coin_transactions", "fake_time_2", "H", "T")


def bucket_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per week closing on Sunday (W) and on Wednesday (W-WED)."""
    return _counts(spark, data_dir, "news_items", "timestamp", "W", "W-WED")


def bucket_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per calendar month, labelled by the month's last day."""
    return _counts(spark, data_dir, "news_items", "timestamp", "M")


def bucket_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per calendar quarter (Q) and per quarter ending in January (Q-JAN)."""
    return _counts(spark, data_dir, "news_items", "timestamp", "Q", "Q-JAN")


def bucket_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per calendar year (Y) and per July-to-June year (A-JUN)."""
    return _counts(spark, data_dir, "coin_transactions", "block_timestamp", "Y", "A-JUN")


def bucket_period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per month, quarter and year labelled by the period's first day."""
    return _counts(spark, data_dir, "news_items", "timestamp", "MS", "QS", "YS", "AS-JUL")


def bucket_multiple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per 15 minutes, 6 hours and 2 days, anchored at the epoch."""
    return _counts(spark, data_dir, "coin_transactions", "fake_time_2", "15T", "6H", "2D")


def bucket_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per business day; weekends fold into the Friday before."""
    return _counts(spark, data_dir, "comments", "time_ts", "B")


def bucket_business_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per month (BM), quarter (BQ) and year (BY) ending on a business day, and per month starting on one (BMS)."""
    return _counts(spark, data_dir, "comments", "time_ts", "BM", "BQ", "BY", "BMS")


def bucket_semi_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per half-month: starts (SMS) and 15th/month-end (SM) labels."""
    return _counts(spark, data_dir, "comments", "time_ts", "SMS", "SM")


def bucket_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per non-empty clock hour; empty hours never appear."""
    return _counts(spark, data_dir, "news_items", "timestamp", "H")


# Reference answers in DuckDB SQL.  ``u`` is the time as a UTC wall clock.
_UTC = "timezone('UTC', {col})"
_OUT = "timezone('UTC', CAST({label} AS TIMESTAMP))"


def _sql(table: str, col: str, *labels: tuple[str, str]) -> str:
    parts = [
        f"SELECT '{freq}' AS freq, {_OUT.format(label=label)} AS bucket_ts, COUNT(*)::BIGINT AS n_rows "
        f"FROM (SELECT {_UTC.format(col=col)} AS u FROM {table} WHERE {col} IS NOT NULL) GROUP BY ALL"
        for freq, label in labels]
    return "\nUNION ALL\n".join(parts)


BUCKET_DAY_SQL = _sql("comments", "time_ts", ("D", "date_trunc('day', u)"))
BUCKET_HOUR_SQL = _sql("coin_transactions", "fake_time_2",
                       ("H", "date_trunc('hour', u)"), ("T", "date_trunc('minute', u)"))
BUCKET_WEEK_SQL = _sql("news_items", "timestamp",
                       ("W", "CAST(u AS DATE) + CAST((7 - isodow(u)) % 7 AS INTEGER)"),
                       ("W-WED", "CAST(u AS DATE) + CAST((3 - isodow(u) + 7) % 7 AS INTEGER)"))
BUCKET_MONTH_SQL = _sql("news_items", "timestamp", ("M", "last_day(u)"))
BUCKET_QUARTER_SQL = _sql(
    "news_items", "timestamp",
    ("Q", "last_day(make_date(year(u), ((month(u) - 1) // 3) * 3 + 3, 1))"),
    ("Q-JAN", "last_day(CAST(date_trunc('month', u) AS DATE) + to_months(CAST(((1 - month(u)) % 3 + 3) % 3 AS INTEGER)))"))
BUCKET_YEAR_SQL = _sql(
    "coin_transactions", "block_timestamp",
    ("Y", "make_date(year(u), 12, 31)"),
    ("A-JUN", "last_day(CAST(date_trunc('month', u) AS DATE) + to_months(CAST(((6 - month(u)) % 12 + 12) % 12 AS INTEGER)))"))
BUCKET_PERIOD_START_SQL = _sql(
    "news_items", "timestamp",
    ("MS", "date_trunc('month', u)"), ("QS", "date_trunc('quarter', u)"), ("YS", "date_trunc('year', u)"),
    ("AS-JUL", "CAST(date_trunc('month', u) AS DATE) - to_months(CAST(((month(u) - 7) % 12 + 12) % 12 AS INTEGER))"))
BUCKET_MULTIPLE_SQL = _sql(
    "coin_transactions", "fake_time_2",
    ("15T", "make_timestamp(epoch_us(u) - epoch_us(u) % 900000000)"),
    ("6H", "make_timestamp(epoch_us(u) - epoch_us(u) % 21600000000)"),
    ("2D", "make_timestamp(epoch_us(u) - epoch_us(u) % 172800000000)"))
BUCKET_BUSINESS_DAY_SQL = _sql("comments", "time_ts",
                               ("B", "CAST(u AS DATE) - CAST(greatest(isodow(u) - 5, 0) AS INTEGER)"))
BUCKET_SEMI_MONTH_SQL = _sql(
    "comments", "time_ts",
    ("SMS", "make_date(year(u), month(u), CASE WHEN day(u) < 15 THEN 1 ELSE 15 END)"),
    ("SM", "CASE WHEN CAST(u AS DATE) = last_day(u) THEN CAST(u AS DATE) "
           "WHEN day(u) >= 15 THEN make_date(year(u), month(u), 15) "
           "ELSE CAST(date_trunc('month', u) AS DATE) - 1 END"))
BUCKET_SPARSE_SQL = _sql("news_items", "timestamp", ("H", "date_trunc('hour', u)"))
