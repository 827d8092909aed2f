"""Exact metrics for checking sketches and for small data.

Exact answers cost more shuffles than the mergeable sketches and cannot be
merged across runs, but each one is still a distributed plan whose tasks
hold a bounded share of the data, never a whole group:

* distinct counts use Spark's distinct aggregation (an ``Expand`` and a
  partial aggregation on each value);
* the ten most frequent values use a count per value and a ranked window
  that Spark limits per task before the shuffle;
* quantiles count each distinct value, range-partition the counts and add
  per-partition prefix sums, so a group of any size is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.buckets import time_bucket
from ..functions.frequency import Frequency, parse_frequency
from ..session import cut_lineage
from .metrics import finite_double, quote
from .profile import check_time_column
from .summarize import QUANTILE_RANKS


def _bucketed(df: DataFrame, time_column: str, freq: str | Frequency) -> tuple[DataFrame, Column]:
    f = freq if isinstance(freq, Frequency) else parse_frequency(freq)
    time_type = check_time_column(df, time_column)
    rows = df.where(F.col(quote(time_column)).isNotNull())
    return rows, time_bucket(F.col(quote(time_column)), f, time_type).alias("bucket_ts")


def exact_distinct(df: DataFrame, time_column: str, freq: str | Frequency,
                   columns: Sequence[str]) -> DataFrame:
    """``bucket_ts, column_name, n_distinct``: distinct non-null values, compared as stored."""
    rows, bucket = _bucketed(df, time_column, freq)
    keyed = rows.select(bucket, *[F.col(quote(c)).alias(f"_v{i}") for i, c in enumerate(columns)])
    wide = keyed.groupBy("bucket_ts").agg(
        *[F.count_distinct(F.col(f"_v{i}")).alias(f"_d{i}") for i in range(len(columns))])
    return wide.select("bucket_ts", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("long").alias("n_distinct"))
        for i, c in enumerate(columns)])))


def _long_values(rows: DataFrame, bucket: Column, columns: Sequence[str],
                 value: callable, name: str) -> DataFrame:
    keyed = rows.select(bucket, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), value(c).alias(name)) for c in columns])))
    return keyed.where(F.col(name).isNotNull())


def exact_top_items(df: DataFrame, time_column: str, freq: str | Frequency,
                    columns: Sequence[str], k: int = 10) -> DataFrame:
    """``bucket_ts, column_name, rank, item, count``: the ``k`` most frequent values.

    Order: count descending, ties by value ascending in binary order.  Nulls
    are not values.
    """
    rows, bucket = _bucketed(df, time_column, freq)
    items = _long_values(rows, bucket, columns, lambda c: F.col(quote(c)).cast("string"), "item")
    counts = items.groupBy("bucket_ts", "column_name", "item").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("bucket_ts", "column_name").orderBy(F.col("count").desc(), F.col("item").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("bucket_ts", "column_name", F.col("rank").cast("int"), "item",
                         F.col("count").cast("long"))


def exact_quantiles(df: DataFrame, time_column: str, freq: str | Frequency,
                    columns: Sequence[str], ranks: Sequence[float] = QUANTILE_RANKS,
                    partitions: int | None = None) -> DataFrame:
    """``bucket_ts, column_name, q, value``: exact quantiles of finite values.

    ``value`` is the smallest finite value v such that at least a fraction q
    of the group's finite values are <= v (repeats counted).  Groups with no
    finite value give no rows.
    """
    rows, bucket = _bucketed(df, time_column, freq)
    types = {c: df.schema[c].dataType for c in columns}
    values = _long_values(rows, bucket, columns,
                          lambda c: finite_double(F.col(quote(c)), types[c]), "v")
    counts = values.groupBy("bucket_ts", "column_name", "v").agg(F.count(F.lit(1)).alias("c"))
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range partitions split even one huge group across tasks; the
    # checkpoint fixes the partition of every value for both uses below.
    ranged = cut_lineage(counts.repartitionByRange(n_parts, "bucket_ts", "column_name", "v")
                         .withColumn("_part", F.spark_partition_id()))
    part_sums = ranged.groupBy("_part", "bucket_ts", "column_name").agg(F.sum("c").alias("_ps"))
    wg = Window.partitionBy("bucket_ts", "column_name")
    offsets = part_sums.select(
        "_part", "bucket_ts", "column_name",
        (F.sum("_ps").over(wg.orderBy("_part")) - F.col("_ps")).alias("_offset"),
        F.sum("_ps").over(wg).alias("_total"),
    )
    within = Window.partitionBy("_part", "bucket_ts", "column_name").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = ranged.join(offsets, ["_part", "bucket_ts", "column_name"]).withColumn(
        "_cum", F.col("_offset") + F.sum("c").over(within))
    total = F.col("_total").cast("decimal(38,0)")

    def answered(q: Column) -> Column:
        target = F.ceil(q.cast("decimal(10,6)") * total)
        return (F.col("_cum") - F.col("c") < target) & (target <= F.col("_cum"))

    qs = F.array(*[F.lit(float(q)) for q in ranks])
    hits = cum.select("bucket_ts", "column_name", "v", F.filter(qs, answered).alias("_qs"))
    return hits.select("bucket_ts", "column_name", F.explode("_qs").alias("q"), F.col("v").alias("value"))
