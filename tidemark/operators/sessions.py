"""Spells of activity: rows of one owner that follow each other without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.buckets import epoch_micros
from .merge import roll_up
from .metrics import quote
from .profile import profile_state

#: Rows at most this far apart belong together; slices of a day never hold a longer pause.
PAUSE_HOURS = 24
_PAUSE = PAUSE_HOURS * 3_600_000_000


def session_days(df: DataFrame, time_column: str, owner: str) -> DataFrame:
    """owner, day, session_start and session_end for each day on which an owner has rows; a null owner is one, too.

    Within a day no two rows are further apart than the pause, so only each
    day's first and last time count.  However many rows an owner has, the
    ordered pass over their days is short.
    """
    time = epoch_micros(F.col(quote(time_column)), df.schema[time_column].dataType)
    day = F.timestamp_micros(time - F.pmod(time, F.lit(_PAUSE)))
    days = df.where(F.col(quote(time_column)).isNotNull()).groupBy(F.col(quote(owner)).alias("owner"), day.alias("day")).agg(
        F.min(time).alias("first"), F.max(time).alias("last"))
    order = Window.partitionBy("owner").orderBy("day")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > _PAUSE, F.lit(True))
    number = F.sum(F.col("begins").cast("int")).over(order)
    session = Window.partitionBy("owner", "session")
    return days.withColumn("begins", begins).withColumn("session", number).select(
        "owner", "day", F.timestamp_micros(F.min("first").over(session)).alias("session_start"),
        F.timestamp_micros(F.max("last").over(session)).alias("session_end"))


def session_states(df: DataFrame, time_column: str, owner: str, days: DataFrame) -> DataFrame:
    """The profile state of every column per session: its start as ``bucket_ts``, its owner as segment.

    ``days`` comes from :func:`session_days`.  Profiles of an owner's days are merged; rows are read once.
    """
    daily = profile_state(df, time_column, "D", owner)
    joined = daily.join(days.select("day", F.col("owner").cast("string").alias("owner"), "session_start"),
                        (F.col("bucket_ts") == F.col("day")) & F.col("segment_key")[0].eqNullSafe(F.col("owner")))
    return roll_up(joined, freq=F.lit("session"), bucket_ts=F.col("session_start"))
