"""Build profiles: group rows by time bucket and segment, summarise every column.

The plan is one scan, one partial aggregation per task, one shuffle on the
group key and one final aggregation, followed by an ``inline`` that turns the
single wide row per group into one row per profiled column.  Hot groups
(one author writing a third of all rows, say) cost nothing extra: each task
sends at most one partial row per group to the shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.buckets import time_bucket
from ..functions.frequency import Frequency, parse_frequency
from ..functions.segments import parse_segments, segment_name
from .metrics import (
    KEY_COLUMNS,
    OTHER,
    SKETCHES,
    STATE_SCHEMA,
    ColumnPlan,
    is_float,
    quote,
    row_aggregates,
    state_struct,
    without_sketches,
)

log = logging.getLogger(__name__)

PROFILE_COLUMNS = (
    "freq", "bucket_ts", "segment_name", "segment_key", "column_name",
    "n", "n_null", "n_nan", "n_inf", "n_finite", "mean", "stddev", "min", "max",
)

#: How the error ends that names a segment column with a null.
NULL_SEGMENT = "holds a null value; multi-column segments need every value present"

_TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def check_time_column(df: DataFrame, time_column: str) -> T.DataType:
    """Declared type of the time column; numeric or text columns are rejected.

    A numeric column has no unit a profile could assume; derive a timestamp
    first with :func:`tidemark.functions.timecols.event_time_coerce`.
    """
    if time_column not in df.columns:
        raise ValueError(f"time column {time_column!r} is not in the input")
    dt = df.schema[time_column].dataType
    if not isinstance(dt, _TIME_TYPES):
        raise TypeError(
            f"time column {time_column!r} has type {dt.simpleString()}; give a timestamp "
            "or date column, or derive one with event_time_coerce and an explicit unit")
    return dt


def check_setting(df: DataFrame, time_column: str, segments: Sequence[str]) -> T.DataType:
    """Declared type of the time column, where ``df`` has it and all segment columns."""
    kind = check_time_column(df, time_column)
    for s in segments:
        if s not in df.columns:
            raise ValueError(f"segment column {s!r} is not in the input")
    return kind


def segment_guard(cols: Sequence[str], types: Sequence[T.DataType]) -> list[Column]:
    """Segment key expressions that fail the query on a null (or NaN) value.

    The check sits inside the grouping key, so it costs no extra scan and
    only sees rows that are actually profiled.  Each row reports the first
    segment column, in the given order, that is missing.
    """
    missing = [F.col(quote(c)).isNull() | (F.isnan(F.col(quote(c))) if is_float(t) else F.lit(False))
               for c, t in zip(cols, types)]
    guarded = []
    for i, (c, t) in enumerate(zip(cols, types)):
        check = None
        for j in range(i + 1):
            err = F.raise_error(F.lit(f"segment column {cols[j]!r} {NULL_SEGMENT}"))
            check = F.when(missing[j], err) if check is None else check.when(missing[j], err)
        guarded.append(check.otherwise(F.col(quote(c))).cast(t).alias(f"_seg{i}"))
    return guarded


def profile_state(
    df: DataFrame,
    time_column: str,
    freq: str | Frequency = "D",
    segments: str | Sequence[str] | None = None,
    *,
    columns: Sequence[str] | None = None,
    sketches: bool | Collection[str] = False,
    group_extra: Sequence[str] = (),
    null_times: bool = False,
) -> DataFrame:
    """Mergeable profile state: one row per (bucket, segment, column).

    Rows whose time is null are left out; buckets without rows do not appear.
    With two or more segment columns a null segment value fails the query;
    with one, null forms its own segment.  ``sketches`` adds quantile,
    distinct-count and frequent-item sketches to the exact counts; a list picks
    some of them (``kll``, ``hll``, ``top_items``).
    ``group_extra`` names further grouping columns that do not appear in the
    output (a streaming watermark column, for instance).  ``null_times``
    keeps rows without a time, as one group with a null bucket and no
    segments, so that one scan also counts them.
    """
    f = freq if isinstance(freq, Frequency) else parse_frequency(freq)
    segs = parse_segments(segments)
    time_type = check_setting(df, time_column, segs)
    sketches = SKETCHES if sketches is True else tuple(sketches or ())
    names = list(columns) if columns is not None else list(df.columns)
    plans = [ColumnPlan(i, name, df.schema[name].dataType) for i, name in enumerate(names)]

    time = F.col(quote(time_column))
    rows = df if null_times else df.where(time.isNotNull())
    bucket = time_bucket(time, f, time_type).alias("_bucket")
    if len(segs) >= 2:
        seg_cols = segment_guard(segs, [df.schema[s].dataType for s in segs])
    else:
        seg_cols = [F.col(quote(s)).alias(f"_seg{i}") for i, s in enumerate(segs)]
    if null_times:
        seg_cols = [F.when(time.isNotNull(), c).alias(f"_seg{i}") for i, c in enumerate(seg_cols)]
    extra = [F.col(quote(c)) for c in group_extra]
    keyed = rows.select(bucket, *seg_cols, *extra, *[F.col(quote(p.name)) for p in plans])

    aggs = [F.count(F.lit(1)).alias("_n")]
    for p in plans:
        aggs += row_aggregates(p, sketches)
    wide = keyed.groupBy("_bucket", *[f"_seg{i}" for i in range(len(segs))], *extra).agg(*aggs)

    seg_key = (F.array(*[_segment_text(F.col(f"_seg{i}"), df.schema[s].dataType) for i, s in enumerate(segs)])
               if segs else F.array().cast("array<string>"))
    n = F.col("_n")
    long = wide.select(
        F.lit(f.alias).alias("freq"),
        F.col("_bucket").alias("bucket_ts"),
        F.lit(segment_name(segs)).alias("segment_name"),
        seg_key.alias("segment_key"),
        F.inline(F.array(*[state_struct(p, n, sketches) for p in plans])),
    )
    state = long.withColumn("metadata", F.create_map().cast("map<string,string>")).select(
        *[F.col(fld.name).cast(fld.dataType) for fld in STATE_SCHEMA.fields])
    return state if sketches else without_sketches(state)


def profile_states(df: DataFrame, settings: Sequence[tuple[str, str, str | Sequence[str] | None]], *,
                   keep_nulls: bool = False) -> DataFrame:
    """Profile state for many (time column, frequency, segments), from one scan of ``df``.

    Each setting's rows, told apart by an added ``time_column``, equal those of
    its own :func:`profile_state`; give each setting once.  Inside a task, a
    row goes to one group of each setting for which it has a time, and the
    groups are combined before the one shuffle.  With ``keep_nulls``, a null
    (or NaN) in one of several segment columns doesn't fail the query but
    stands as null in the segment key, so that the caller can tell which
    profiles to refuse.
    """
    plans = [ColumnPlan(i, name, df.schema[name].dataType) for i, name in enumerate(df.columns)]
    groups = []
    for time_column, freq, segments in settings:
        f, segs = parse_frequency(freq), parse_segments(segments)
        time_type = check_setting(df, time_column, segs)
        kinds = [df.schema[s].dataType for s in segs]
        values = [F.col(quote(s)) for s in segs]
        if len(segs) > 1:
            values = ([F.when(~F.isnan(v), v) if is_float(k) else v for v, k in zip(values, kinds)] if keep_nulls
                      else segment_guard(segs, kinds))
        time = F.col(quote(time_column))
        groups.append(F.when(time.isNotNull(), F.struct(
            F.lit(time_column).alias("time_column"), F.lit(f.alias).alias("freq"),
            time_bucket(time, f, time_type).alias("bucket_ts"),
            F.lit(segment_name(segs)).alias("segment_name"),
            F.array(*[_segment_text(v, k) for v, k in zip(values, kinds)]).cast("array<string>").alias("segment_key"))))
    # Of nested and time values only their presence counts, so they aren't copied for each setting.
    slim = [F.when(F.col(quote(p.name)).isNotNull(), F.lit(True)).alias(p.name) if p.cls == OTHER else F.col(quote(p.name))
            for p in plans]
    each = df.select(*slim, F.array_compact(F.array(*groups)).alias("_groups")).withColumn("_group", F.explode("_groups"))
    keys = ["time_column", *KEY_COLUMNS]
    aggs = [F.count(F.lit(1)).alias("_n")] + [a for p in plans for a in row_aggregates(p, ())]
    wide = each.groupBy(*[F.col(f"_group.{k}").alias(k) for k in keys]).agg(*aggs)
    long = wide.select(*keys, F.inline(F.array(*[state_struct(p, F.col("_n"), ()) for p in plans])))
    state = long.withColumn("metadata", F.create_map().cast("map<string,string>"))
    return without_sketches(state.select("time_column", *[F.col(x.name).cast(x.dataType) for x in STATE_SCHEMA.fields]))


def _segment_text(value: Column, kind: T.DataType) -> Column:
    """A segment value as text; timestamps in UTC, whatever the session's zone."""
    if isinstance(kind, T.TimestampType):
        seconds = (F.unix_micros(value) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
        value = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return value.cast("string")


def summarize_flat(state: DataFrame, keep_metadata: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Readable profile rows from state: counts, mean, sample stddev, min, max; ``extra`` columns stay."""
    nf = F.col("n_finite")
    extra = [*extra, *["metadata"] * keep_metadata]
    return state.select(
        *KEY_COLUMNS, "column_name", "n", "n_null", "n_nan", "n_inf", "n_finite",
        F.when(nf > 0, F.col("mean")).alias("mean"),
        F.when(nf >= 2, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (nf - 1))).alias("stddev"),
        F.when(nf > 0, F.col("min")).alias("min"),
        F.when(nf > 0, F.col("max")).alias("max"),
        *extra,
    )


def profile(
    df: DataFrame,
    time_column: str,
    freq: str | Frequency = "D",
    segments: str | Sequence[str] | None = None,
    *,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Profile rows per bucket and segment: one readable row per column.

    Columns: ``freq, bucket_ts, segment_name, segment_key, column_name, n,
    n_null, n_nan, n_inf, n_finite, mean, stddev, min, max``.
    """
    return summarize_flat(profile_state(df, time_column, freq, segments, columns=columns))
