"""How strongly pairs of numeric columns move together, in a form that later runs can merge.

For every bucket and pair of columns the state holds the number of rows in
which both are finite, their means and ranges, and the sums of squares and
products around those means.  Keeping them centred saves the digits that
sums of large raw products lose.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.buckets import time_bucket
from .metrics import finite_double, is_numeric, quote
from .profile import check_time_column

PAIR = ["bucket_ts", "column_a", "column_b"]


def pair_sums(df: DataFrame, time_column: str, freq: str = "M", columns: Sequence[str] | None = None) -> DataFrame:
    """The state of every pair of numeric columns (all by default) per bucket; rows without a time are left out.

    Pairs without a row in which both are finite are kept, with a count of 0.
    """
    names = sorted(columns or [f.name for f in df.schema.fields if is_numeric(f.dataType)])
    values = {c: finite_double(F.col(quote(c)), df.schema[c].dataType).alias(f"_v{i}") for i, c in enumerate(names)}
    bucket = time_bucket(F.col(quote(time_column)), freq, check_time_column(df, time_column)).alias("bucket_ts")
    wide = df.where(F.col(quote(time_column)).isNotNull()).select(bucket, *values.values())
    both = lambda i, j: F.col(f"_v{i}").isNotNull() & F.col(f"_v{j}").isNotNull()
    pairs = F.array(*[F.struct(F.lit(names[i]).alias("column_a"), F.lit(names[j]).alias("column_b"),
                               F.when(both(i, j), F.col(f"_v{i}")).alias("a"), F.when(both(i, j), F.col(f"_v{j}")).alias("b"))
                      for i, j in combinations(range(len(names)), 2)])
    n = F.count("a")
    return wide.select("bucket_ts", F.inline(pairs)).groupBy(*PAIR).agg(
        n.alias("n"), F.avg("a").alias("mean_a"), F.avg("b").alias("mean_b"), (F.var_pop("a") * n).alias("m2_a"), (F.var_pop("b") * n).alias("m2_b"),
        (F.covar_pop("a", "b") * n).alias("m_ab"), *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in "ab"])


def merge_pair_sums(states: DataFrame) -> DataFrame:
    """One state per bucket and pair from those of disjoint parts of the rows."""
    key = Window.partitionBy(*PAIR)
    pooled = lambda c: F.sum(F.col("n") * F.col(f"mean_{c}")).over(key) / F.nullif(F.sum("n").over(key), F.lit(0))
    near = states.withColumns({f"_{c}": pooled(c) for c in "ab"})
    apart = {c: F.col(f"mean_{c}") - F.col(f"_{c}") for c in "ab"}
    spread = lambda sums, x, y: F.sum(F.col(sums) + F.col("n") * apart[x] * apart[y]).alias(sums)
    return near.groupBy(*PAIR).agg(
        F.sum("n").alias("n"), F.first("_a").alias("mean_a"), F.first("_b").alias("mean_b"), spread("m2_a", "a", "a"), spread("m2_b", "b", "b"),
        spread("m_ab", "a", "b"), *[f(f"{f.__name__}_{c}").alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in "ab"])


def correlations(state: DataFrame) -> DataFrame:
    """bucket_ts, column_a, column_b, n_pairs and corr: Pearson's, to six decimals.

    It is null below two rows, and where either column has one value only.
    """
    varied = (F.col("n") > 1) & (F.col("min_a") < F.col("max_a")) & (F.col("min_b") < F.col("max_b"))
    value = F.col("m_ab") / F.sqrt("m2_a") / F.sqrt("m2_b")
    bounded = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)), 6) + F.lit(0.0)
    return state.select(*PAIR, F.col("n").alias("n_pairs"), F.when(varied, bounded).alias("corr"))
