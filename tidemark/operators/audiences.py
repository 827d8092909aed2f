"""Who is new, who stayed and who left: set sketches of each period's visitors, compared without the rows.

A theta sketch is a sample of a set, chosen by hash, so that sketches of
different periods can be united, intersected and subtracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.buckets import month_number, time_bucket, utc_date
from ..functions.frequency import Frequency, parse_frequency
from .metrics import quote
from .profile import check_time_column

#: log2 of the values that a sketch keeps: 16,384 give an error of about 0.8% of the sets compared.
SKETCH_LG = 14


def period_sets(df: DataFrame, time_column: str, member: str, freq: str | Frequency = "M") -> DataFrame:
    """One row per non-empty period: bucket_ts and ``members``, a sketch of the distinct non-null texts of ``member``.

    Sketches take no empty text, so each value gets a letter in front.
    """
    bucket = time_bucket(F.col(quote(time_column)), freq, check_time_column(df, time_column)).alias("bucket_ts")
    rows = df.where(F.col(quote(time_column)).isNotNull()).select(bucket, F.concat(F.lit("v"), F.col(quote(member)).cast("string")).alias("member"))
    return rows.groupBy("bucket_ts").agg(F.theta_sketch_agg("member", SKETCH_LG).alias("members"))


def retention(sets: DataFrame, freq: str | Frequency = "M") -> DataFrame:
    """Members of each period and how they relate to earlier ones, from the stored sets alone.

    * n_ever: up to and including this period
    * n_active: in this period; of these, n_new: in no earlier one, n_kept: also in the one just before,
      n_returned: in an earlier one, but not in that
    * n_lost: in the period just before, but not in this one

    Periods without rows have no row, but still come between others.  All
    periods pass one task in order, a sketch of at most 128 KB each.
    """
    f = freq if isinstance(freq, Frequency) else parse_frequency(freq)
    if f.months_per_bucket is None or not f.kind.endswith("_end"):
        raise ValueError(f"retention needs months, quarters or years labelled by their end, not {f.alias!r}")
    order = Window.orderBy("bucket_ts")
    ever = F.theta_union_agg("members", SKETCH_LG)
    past = sets.select("bucket_ts", "members", ever.over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("ever"),
                       ever.over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                       F.lag("bucket_ts").over(order).alias("last_ts"), F.lag("members").over(order).alias("last"))
    month = lambda label: month_number(utc_date(F.col(label), T.TimestampType()))
    adjoins = month("bucket_ts") - month("last_ts") == f.months_per_bucket
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))
    both = lambda a, b: F.theta_intersection(a, b)
    minus = lambda a, b: F.theta_difference(a, b)
    last = F.when(adjoins, F.col("last"))
    now = F.col("members")
    old = both(now, F.col("earlier"))
    return past.select(
        "bucket_ts", size(F.col("ever")).alias("n_ever"), size(now).alias("n_active"),
        F.when(F.col("earlier").isNull(), size(now)).otherwise(size(minus(now, F.col("earlier")))).alias("n_new"),
        size(both(now, last)).alias("n_kept"),
        F.when(last.isNull(), size(old)).otherwise(size(minus(old, last))).alias("n_returned"),
        size(minus(last, now)).alias("n_lost"))
