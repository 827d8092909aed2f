"""Repeatable quantiles from histograms over logarithmic value ranges.

A value's range depends on the value alone, and histograms merge by adding
counts.  So any split of the rows, in any order and on any run, gives the
same quantiles, unlike sketches that sample.  Each is within ``ERROR`` of
the exact one, relative to its value.  A histogram has at most some 150,000
ranges, however many rows it counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.buckets import time_bucket
from ..functions.frequency import Frequency, parse_frequency
from .merge import check_nesting
from .metrics import finite_double, quote
from .profile import check_time_column
from .summarize import QUANTILE_RANKS

#: Greatest error of a quantile, relative to the exact value.
ERROR = 0.005
_STEP = 2 * math.log1p(ERROR)
#: The range of the smallest positive double; ranges of positive values count up from 1.
_LOWEST = math.floor(math.log(5e-324) / _STEP) - 1


def value_range(value: Column) -> Column:
    """The number of a finite double's range: 0 for zero, below 0 for negative values, ascending with the value."""
    place = F.ceil(F.log(F.abs(value)) / F.lit(_STEP)) - F.lit(_LOWEST)
    return F.when(value == 0, F.lit(0)).when(value > 0, place).otherwise(-place).cast("int")


def range_value(number: Column) -> Column:
    """The value that stands for a range: its geometric middle."""
    middle = F.exp((F.abs(number) + F.lit(_LOWEST) - F.lit(0.5)) * F.lit(_STEP))
    return F.when(number == 0, F.lit(0.0)).otherwise(F.signum(number) * F.least(middle, F.lit(1.7976931348623157e308)))


def histograms(df: DataFrame, time_column: str, columns: Sequence[str], freq: str | Frequency = "D") -> DataFrame:
    """One histogram per bucket and numeric column: freq, bucket_ts, column_name and ``ranges``, their numbers and counts.

    Only finite values count, decimals as doubles; buckets without any don't
    appear.  Rows without a time are left out.
    """
    f = freq if isinstance(freq, Frequency) else parse_frequency(freq)
    bucket = time_bucket(F.col(quote(time_column)), f, check_time_column(df, time_column))
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), value_range(finite_double(F.col(quote(c)), df.schema[c].dataType)).alias("range"))
                     for c in columns])
    counts = (df.where(F.col(quote(time_column)).isNotNull()).select(bucket.alias("bucket_ts"), F.inline(each))
              .where("range is not null").groupBy("bucket_ts", "column_name", "range").agg(F.count("*").alias("n")))
    return _gathered(counts.withColumn("freq", F.lit(f.alias)))


def _gathered(counts: DataFrame) -> DataFrame:
    return counts.groupBy("freq", "bucket_ts", "column_name").agg(F.sort_array(F.collect_list(F.struct("range", "n"))).alias("ranges"))


def merge_histograms(stored: DataFrame, freq: str | Frequency | None = None, *, source_freq: str | Frequency | None = None) -> DataFrame:
    """Histograms of the same bucket and column as one; with ``freq``, those of all buckets within a coarser one."""
    counts = stored.select("freq", "bucket_ts", "column_name", F.inline("ranges"))
    if freq is not None:
        target = check_nesting(source_freq, freq)
        counts = counts.withColumn("freq", F.lit(target.alias)).withColumn("bucket_ts", time_bucket(F.col("bucket_ts"), target))
    return _gathered(counts.groupBy("freq", "bucket_ts", "column_name", "range").agg(F.sum("n").alias("n")))


def histogram_quantiles(stored: DataFrame, ranks: Sequence[float] = QUANTILE_RANKS) -> DataFrame:
    """freq, bucket_ts, column_name, q, n_finite and value: the k-th smallest value, k being q times their number, rounded up."""
    key = Window.partitionBy("freq", "bucket_ts", "column_name")
    upto = F.sum("n").over(key.orderBy("range"))
    counts = stored.select("freq", "bucket_ts", "column_name", F.inline("ranges")).select("*", upto.alias("upto"), F.sum("n").over(key).alias("n_finite"))
    # Decimal arithmetic: 0.07 * 100 is above 7 in doubles.
    place = lambda q: F.ceil(F.lit(str(q)).cast("decimal(10,8)") * F.col("n_finite"))
    hit = F.filter(F.array(*[F.struct(F.lit(float(q)).alias("q"), place(q).alias("k")) for q in ranks]),
                   lambda x: (x["k"] <= F.col("upto")) & (x["k"] > F.col("upto") - F.col("n")))
    return counts.select("freq", "bucket_ts", "column_name", "n_finite", "range", F.inline(hit)).select(
        "freq", "bucket_ts", "column_name", "q", "n_finite", range_value(F.col("range")).alias("value"))
