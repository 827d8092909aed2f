"""Streaming daily profiles over rows as they land.

Rows arrive in landing order.  A row counts for its UTC event day D only if
it landed before D 00:00 + ``close_after_hours`` (72 hours: two days after D
ends); later rows, and rows without an event time, are set aside by
:func:`quarantine` instead.

Whether a row counts depends on that row alone, so no watermark is needed and
a row dated ahead of its time closes nothing.  Each micro-batch is profiled on
its own and its mergeable state is stored under its ``batch_id``; a replayed
batch overwrites its own part, so a restart neither loses nor double counts.
Readers merge the batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.buckets import epoch_micros, time_bucket
from ..functions.segments import parse_segments
from ..operators.merge import empty_state, merge_states
from ..operators.metrics import STATE_SCHEMA, quote, without_sketches
from ..operators.profile import profile_state, summarize_flat
from ..plans.incremental import latest_version, versions
from ..session import cut_lineage
from ..sinks.profiles import publish_profiles, stamp_metadata

CLOSE_AFTER_HOURS = 72


def _close_at(df: DataFrame, time_column: str, close_after_hours: int):
    ts = F.col(quote(time_column))
    day_start = time_bucket(ts, "D", df.schema[time_column].dataType)
    return F.timestamp_micros(F.unix_micros(day_start) + F.lit(close_after_hours * 3_600_000_000))


def on_time(df: DataFrame, time_column: str, loaded_column: str,
            close_after_hours: int = CLOSE_AFTER_HOURS) -> DataFrame:
    """Rows that count for their event day: a time, and landed before the day closed."""
    loaded = epoch_micros(F.col(quote(loaded_column)), df.schema[loaded_column].dataType)
    close = _close_at(df, time_column, close_after_hours)
    return df.where(F.col(quote(time_column)).isNotNull() & (loaded < F.unix_micros(close)))


def quarantine(df: DataFrame, time_column: str, loaded_column: str,
               close_after_hours: int = CLOSE_AFTER_HOURS) -> DataFrame:
    """Rows set aside, with ``reason`` ``null_time``, ``null_landing`` or ``late``; all columns kept."""
    ts = F.col(quote(time_column))
    loaded = epoch_micros(F.col(quote(loaded_column)), df.schema[loaded_column].dataType)
    late = loaded >= F.unix_micros(_close_at(df, time_column, close_after_hours))
    reason = F.when(ts.isNull(), F.lit("null_time")).when(loaded.isNull(), F.lit("null_landing")).when(late, F.lit("late"))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def log_batches(root: str, time_column: str, loaded_column: str, segments: str | Sequence[str] | None = None,
                close_after_hours: int = CLOSE_AFTER_HOURS,
                then: Callable[[SparkSession, DataFrame], None] | None = None):
    """A ``foreachBatch`` function that keeps mergeable profiles of each batch under ``root``.

    ``state`` gets the batch's own profiles, ``closed`` the final profiles of
    the days that closed since the batch before.  ``then`` is called with the
    buckets that the batch changed.
    """

    def store(rows: DataFrame, name: str, batch_id: int) -> None:
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{root}/{name}"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = on_time(batch, time_column, loaded_column, close_after_hours)
        store(profile_state(counted, time_column, "D", parse_segments(segments), columns=batch.columns), "state", batch_id)
        store(batch.agg(F.max(loaded_column).alias("landed")), "landed", batch_id)
        landed = spark.read.schema("landed timestamp, batch_id long").parquet(f"{root}/landed")
        before = F.coalesce(F.max(F.when(F.col("batch_id") < batch_id, F.unix_micros("landed"))), F.lit(-(1 << 62)))
        since, until = landed.agg(before, F.max(F.when(F.col("batch_id") <= batch_id, F.unix_micros("landed")))).first()
        log = read_log(spark, root).where(F.col("batch_id") <= batch_id)
        if until is not None:
            closes = F.unix_micros("bucket_ts") + close_after_hours * 3_600_000_000
            store(merge_states(log.where((closes > since) & (closes <= until))), "closed", batch_id)
        if then is not None:
            then(spark, log.where(F.col("batch_id") == batch_id).select("bucket_ts").distinct())

    return write


def read_log(spark: SparkSession, root: str, name: str = "state") -> DataFrame:
    """Profiles as the batches wrote them, with their ``batch_id``."""
    schema = T.StructType(STATE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return without_sketches(spark.read.schema(schema).parquet(f"{root}/{name}"))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The profile state of every day so far, open days included."""
    return merge_states(read_log(spark, root))


def read_closed(spark: SparkSession, root: str) -> DataFrame:
    """The final profile state of every closed day; each was written once, when it closed."""
    return read_log(spark, root, "closed").select(*STATE_SCHEMA.names)


def publish_changed(root: str, publish_root: str, org_id: str, dataset_id: str):
    """For :func:`log_batches`: publish the current profiles of the days a batch changed."""

    def publish(spark: SparkSession, changed: DataFrame) -> None:
        current = merge_states(read_log(spark, root).join(changed, "bucket_ts", "left_semi"))
        publish_profiles(stamp_metadata(summarize_flat(current, keep_metadata=True)), publish_root, org_id, dataset_id)

    return publish


def compact_log(spark: SparkSession, root: str, publish_root: str, org_id: str, dataset_id: str) -> int:
    """Merge the batches logged since the last compaction and publish the days they changed.

    The merged profiles are kept under ``root/compacted``, so a compaction
    reads its predecessor's result and the new batches only.  They are stored
    after publishing: a compaction that was stopped is done again in full.
    Returns the number of days published, 0 without new batches.
    """
    store = f"{root}/compacted"
    number = latest_version(spark, store)
    before = empty_state(spark).withColumn("upto", F.lit(-1)) if number is None else without_sketches(
        spark.read.schema(T.StructType(STATE_SCHEMA.fields + [T.StructField("upto", T.LongType())])).parquet(f"{store}/v={number}"))
    done = before.agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]
    fresh = read_log(spark, root).where(F.col("batch_id") > done)
    last = fresh.agg(F.max("batch_id")).first()[0]
    if last is None:
        return 0
    current = cut_lineage(merge_states(before, fresh))
    changed = fresh.select("bucket_ts").distinct()
    publish_profiles(stamp_metadata(summarize_flat(current.join(changed, "bucket_ts", "left_semi"), keep_metadata=True)),
                     publish_root, org_id, dataset_id)
    version = max(versions(spark, store), default=-1) + 1
    current.withColumn("upto", F.lit(last).cast("long")).write.parquet(f"{store}/v={version}")
    return changed.count()


def start_daily_profile(stream: DataFrame, time_column: str, loaded_column: str, root: str,
                        checkpoint: str, segments: str | Sequence[str] | None = None,
                        available_now: bool = True, close_after_hours: int = CLOSE_AFTER_HOURS,
                        then: Callable[[SparkSession, DataFrame], None] | None = None):
    """Start the streaming daily profile, kept under ``root``."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(log_batches(root, time_column, loaded_column, segments, close_after_hours, then)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_quarantine(stream: DataFrame, time_column: str, loaded_column: str, root: str,
                     checkpoint: str, available_now: bool = True,
                     close_after_hours: int = CLOSE_AFTER_HOURS):
    """Start writing set-aside rows to their own Parquet table under ``root``."""
    writer = (quarantine(stream, time_column, loaded_column, close_after_hours)
              .writeStream.outputMode("append").format("parquet")
              .option("path", root).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
