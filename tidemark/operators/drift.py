"""Compare each day's profile with the days before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .merge import merge_states

#: Distributions are compared by this many quantiles of each.
STEPS = 200
_DAY_MICROS = 86_400_000_000


def _greatest_gap(day: str, base: str) -> Column:
    """The greatest difference, over all x, between the shares of values at or below x.

    A share is the number of quantiles at or below x, so the two are counted
    against each other in ascending order.  The error is that of the two
    sketches and of one step.
    """
    ranks = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)])
    counted = lambda sketch, sign: F.transform(F.call_function("kll_sketch_get_quantile_double", F.col(sketch), ranks),
                                               lambda v: F.struct(v.alias("v"), F.lit(sign).alias("sign")))
    start = F.struct(F.lit(None).cast("double").alias("v"), F.lit(0).alias("ahead"), F.lit(0).alias("gap"))
    # The difference counts once all quantiles equal to x are in.
    step = lambda done, x: F.struct(
        x["v"].alias("v"), (done["ahead"] + x["sign"]).alias("ahead"),
        F.when(done["v"] < x["v"], F.greatest(done["gap"], F.abs(done["ahead"]))).otherwise(done["gap"]).alias("gap"))
    return F.aggregate(F.sort_array(F.concat(counted(day, 1), counted(base, -1))), start, step, lambda done: done["gap"] / STEPS)


def daily_drift(state: DataFrame, days: int = 7) -> DataFrame:
    """Each day's profile beside that of all rows of the ``days`` calendar days before it.

    ``state`` holds daily profiles with quantile sketches (``kll``); rows are
    not read again.  Returns bucket_ts, column_name, n, null_share and mean,
    the same for the baseline (``base_``), and drift: the greatest difference
    between the two distributions, null where a side has no numbers.
    """
    later = F.transform(F.sequence(F.lit(1), F.lit(days)), lambda i: F.timestamp_micros(F.unix_micros("bucket_ts") + i * _DAY_MICROS))
    ahead = state.withColumn("bucket_ts", F.explode(later)).join(state.select("bucket_ts").distinct(), "bucket_ts", "left_semi")

    def part(s: DataFrame, prefix: str) -> DataFrame:
        return s.select("bucket_ts", "column_name", F.col("n").alias(f"{prefix}n"), (F.col("n_null") / F.col("n")).alias(f"{prefix}null_share"),
                        F.when(F.col("n_finite") > 0, F.col("mean")).alias(f"{prefix}mean"),
                        F.when(F.col("n_finite") > 0, F.col("kll")).alias(f"_{prefix}kll"))

    both = part(state, "").join(part(merge_states(ahead), "base_"), ["bucket_ts", "column_name"], "left")
    drift = F.when(F.col("_kll").isNotNull() & F.col("_base_kll").isNotNull(), _greatest_gap("_kll", "_base_kll"))
    return both.select("bucket_ts", "column_name", "n", "null_share", "mean", F.coalesce("base_n", F.lit(0)).cast("long").alias("base_n"),
                       "base_null_share", "base_mean", drift.alias("drift"))
