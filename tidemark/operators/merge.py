"""Merge profile states and roll them up to coarser keys.

Merging is an aggregation over the (small) state table keyed by
``(freq, bucket_ts, segment_name, segment_key, column_name)``: counts add,
minima and maxima combine, sketches union, and second moments are pooled
around the merged mean.  The empty state is the identity.  Merge only
disjoint parts of the data: merging the same rows twice counts them twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.buckets import time_bucket
from ..functions.frequency import Frequency, parse_frequency
from .metrics import STATE_KEY, STATE_SCHEMA, merged_metrics, without_sketches


def empty_state(spark: SparkSession) -> DataFrame:
    """A state table with no profiles: the identity of :func:`merge_states`."""
    return without_sketches(spark.createDataFrame([], STATE_SCHEMA))


def merge_states(*states: DataFrame) -> DataFrame:
    """Merge states that share a key into one state per key; sketches are merged where there are any."""
    if not states:
        raise ValueError("merge_states needs at least one state")
    union = reduce(lambda a, b: a.unionByName(b), [s.select(*STATE_SCHEMA.names) for s in states])
    return _merge_in_parts(union.withColumn("_part", _part(union, "n", "n_null", "mean", "m2", "min", "max")),
                           not all(s.schema["kll"].metadata.get("absent") for s in states))


def _part(state: DataFrame, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(int(state.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def _merge_in_parts(states: DataFrame, sketches: bool) -> DataFrame:
    """Merge within each ``_part`` of a key, then over the parts, so that no task holds all states of a key into which very many roll up."""
    merged = _merged(_merged(states, [*STATE_KEY, "_part"], sketches), STATE_KEY, sketches)
    return merged if sketches else without_sketches(merged)


def roll_up(state: DataFrame, **labels: Column) -> DataFrame:
    """Merge the states that get the same key from new ``labels``.  Their old keys deal them into parts."""
    parted = state.withColumn("_part", _part(state, "bucket_ts", "segment_name", "segment_key"))
    return _merge_in_parts(parted.withColumns(labels), not state.schema["kll"].metadata.get("absent"))


def _merged(states: DataFrame, keys: Sequence[str], sketches: bool) -> DataFrame:
    nf, w = F.col("n_finite"), Window.partitionBy(*keys)
    pooled = F.sum(F.when(nf > 0, nf * F.col("mean"))).over(w) / F.sum(F.when(nf > 0, nf)).over(w)
    merged = states.withColumn("_pooled_mean", pooled).groupBy(*keys).agg(*merged_metrics(sketches))
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in STATE_SCHEMA.fields])


def _nests(src: Frequency, dst: Frequency) -> bool:
    """True when every bucket of ``src`` lies wholly inside one bucket of ``dst``."""
    if src.day_or_finer:
        if dst.day_or_finer:
            return dst.fixed_micros % src.fixed_micros == 0
        # Calendar buckets are made of whole days.
        return 86_400_000_000 % src.fixed_micros == 0
    if src.months_per_bucket and dst.months_per_bucket and src.multiple == 1 and dst.multiple == 1:
        if src.months_per_bucket == 1:
            return True
        same_side = src.kind.endswith("_end") == dst.kind.endswith("_end")
        return (same_side and dst.months_per_bucket % src.months_per_bucket == 0
                and (dst.anchor - src.anchor) % src.months_per_bucket == 0)
    return False


def check_nesting(source: str | Frequency, target: str | Frequency) -> Frequency:
    """The target frequency, if all buckets of the source lie wholly inside its own."""
    src, dst = (f if isinstance(f, Frequency) else parse_frequency(f) for f in (source, target))
    if not _nests(src, dst):
        raise ValueError(f"buckets of {src.alias!r} do not nest in buckets of {dst.alias!r}")
    return dst


def rollup_time(state: DataFrame, freq: str | Frequency, *, source_freq: str | Frequency) -> DataFrame:
    """Merge the buckets of a state into coarser ones (days into months, say).

    Only nesting buckets roll up: each bucket of the source frequency must lie
    wholly inside one bucket of the target (days into weeks or months, never
    weeks into months).  A source bucket's label lies inside its own period,
    so re-bucketing the label finds the target bucket.
    """
    dst = check_nesting(source_freq, freq)
    return roll_up(state, freq=F.lit(dst.alias), bucket_ts=time_bucket(F.col("bucket_ts"), dst))


def rollup_segments(state: DataFrame) -> DataFrame:
    """Merge all segments of a bucket and column into the unsegmented profile."""
    return roll_up(state, segment_name=F.lit(""), segment_key=F.array().cast("array<string>"))
