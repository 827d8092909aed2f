"""Row counts per bucket, and the late-landing rows that call for a re-run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.buckets import MICROS_PER_DAY, bucket_from_parts, epoch_micros, utc_date
from ..functions.frequency import parse_frequency
from .metrics import quote
from .profile import check_time_column


def bucket_counts(df: DataFrame, time_column: str, freqs: Sequence[str]) -> DataFrame:
    """``freq, bucket_ts, n_rows`` for every frequency and non-empty bucket.

    All frequencies come from one scan: each row is labelled once per
    frequency and the labels are counted in one aggregation.
    """
    time_type = check_time_column(df, time_column)
    ts = F.col(quote(time_column))
    parts = df.where(ts.isNotNull()).select(
        utc_date(ts, time_type).alias("_day"), epoch_micros(ts, time_type).alias("_us"))
    labels = F.array(*[
        F.struct(F.lit(f).alias("freq"),
                 bucket_from_parts(F.col("_day"), F.col("_us"), parse_frequency(f)).alias("bucket_ts"))
        for f in freqs])
    labelled = parts.select(F.inline(labels))
    return labelled.groupBy("freq", "bucket_ts").agg(F.count(F.lit(1)).alias("n_rows"))


def late_rows_by_day(df: DataFrame, time_column: str, loaded_column: str,
                     grace_hours: int = 48) -> DataFrame:
    """``day, n_rows, n_late, needs_rerun, last_loaded_at`` per UTC event day.

    A daily run for day D happens during D + 1, so a row of day D is late
    when it landed at or after D 00:00 UTC plus ``grace_hours``; a day with a
    late row needs its profile re-run.
    """
    time_type = check_time_column(df, time_column)
    ts = F.col(quote(time_column))
    loaded = F.col(quote(loaded_column))
    day = utc_date(ts, time_type)
    day_start_us = F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
    late = epoch_micros(loaded, df.schema[loaded_column].dataType) >= day_start_us + F.lit(grace_hours * 3_600_000_000)
    per_day = df.where(ts.isNotNull()).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max(loaded).alias("last_loaded_at"),
    )
    return per_day.select("day", "n_rows", "n_late", (F.col("n_late") > 0).alias("needs_rerun"),
                          "last_loaded_at")
