"""Readable summaries of profile state: quantiles, distinct counts, frequent items.

Summaries are computed from state only and are never merged; merge states
first, then summarise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .metrics import KEY_COLUMNS, TOP_ITEMS_LISTED

# Ranks reported by quantile summaries.
QUANTILE_RANKS = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def _quantile(q: float) -> Column:
    """Quantile of the finite values; null when the state has none."""
    return F.when(
        (F.col("n_finite") > 0) & F.col("kll").isNotNull(),
        F.call_function("kll_sketch_get_quantile_double", F.col("kll"), F.lit(q)),
    )


def _stddev() -> Column:
    nf = F.col("n_finite")
    return F.when(nf >= 2, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (nf - 1)))


def summarize(state: DataFrame) -> DataFrame:
    """One row per profile and column: counts, moments, quartiles, distinct count."""
    nf = F.col("n_finite")
    return state.select(
        *KEY_COLUMNS, "column_name", "n", "n_null",
        F.when(nf > 0, F.col("mean")).alias("mean"),
        _stddev().alias("stddev"),
        _quantile(0.25).alias("p25"),
        _quantile(0.50).alias("p50"),
        _quantile(0.75).alias("p75"),
        F.when(F.col("hll").isNotNull(), F.hll_sketch_estimate("hll")).alias("distinct_est"),
    )


def quantiles(state: DataFrame, ranks: Sequence[float] = QUANTILE_RANKS) -> DataFrame:
    """``bucket_ts, column_name, q, value`` from the quantile sketches.

    Only columns with at least one finite value in the bucket appear.
    """
    has = state.where((F.col("n_finite") > 0) & F.col("kll").isNotNull())
    values = F.call_function("kll_sketch_get_quantile_double", F.col("kll"),
                             F.array(*[F.lit(float(q)) for q in ranks]))
    return has.select(
        *KEY_COLUMNS, "column_name",
        F.arrays_zip(F.array(*[F.lit(float(q)) for q in ranks]).alias("q"), values.alias("value")).alias("_qv"),
    ).select(*KEY_COLUMNS, "column_name", F.inline("_qv"))


def cardinality(state: DataFrame) -> DataFrame:
    """``bucket_ts, column_name, distinct_est``: estimated distinct non-null values."""
    return state.where(F.col("hll").isNotNull()).select(
        *KEY_COLUMNS, "column_name", F.hll_sketch_estimate("hll").alias("distinct_est"))


def frequent_items(state: DataFrame, listed: int = TOP_ITEMS_LISTED) -> DataFrame:
    """``bucket_ts, column_name, item, est_count`` from the frequent-item sketches.

    Estimates never exceed the column's non-null count.
    """
    present = F.col("n") - F.col("n_null") - F.col("n_nan")
    has = state.where(F.col("top_items").isNotNull())
    listed_items = F.expr(f"approx_top_k_estimate(top_items, {int(listed)})")
    return has.select(*KEY_COLUMNS, "column_name", present.alias("_m"),
                      F.explode(listed_items).alias("_it")).select(
        *KEY_COLUMNS, "column_name",
        F.col("_it.item").alias("item"),
        F.least(F.col("_it.count"), F.col("_m")).cast("long").alias("est_count"),
    )
