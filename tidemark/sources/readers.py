"""Profiling inputs: a table, a SQL query, or one UTC day of a table.

The day of an offset run is fixed once, on the driver, from today (or an
override), an offset in days and a time zone.  The zone only picks the date:
the calendar date of today's 00:00 UTC in that zone, plus the offset.  The
day's edges stay UTC midnights, and the filter is a literal range on the raw
column, so it reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache
from zoneinfo import ZoneInfo, available_timezones

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.metrics import quote


class InputError(ValueError):
    """A profiling input is missing or invalid; ``code`` names the problem."""

    def __init__(self, code: str, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


def read_table(spark: SparkSession, table: str | None, *, format: str | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Every row and column of a catalog table or of a data source path.

    A name containing ``/`` (or ending in ``.parquet``) is read as a path with
    ``format`` (Parquet by default); anything else is a catalog table.  The
    declared schema is kept as is; nothing is filtered or deduplicated.
    """
    if table is None or table.strip() == "":
        raise InputError("missing_table", "table mode needs a table name or path")
    if format is not None or "/" in table or table.endswith(".parquet"):
        return spark.read.format(format or "parquet").options(**(options or {})).load(table)
    return spark.read.table(table)


def read_sql(spark: SparkSession, query: str | None) -> DataFrame:
    """The result of a SQL query in Spark's dialect, planned with the profile."""
    if query is None or query.strip() == "":
        raise InputError("missing_sql", "SQL mode needs a query")
    return spark.sql(query)


@lru_cache(maxsize=1)
def known_zones() -> frozenset[str]:
    """Names in the IANA time zone database, without those that name no place."""
    return frozenset(available_timezones()) - {"Factory", "localtime", "posixrules"}


def is_known_zone(zone: str | None) -> bool:
    return zone is not None and zone in known_zones()


def parse_day(value: str | dt.date | None, what: str = "today") -> dt.date | None:
    """A ``YYYY-MM-DD`` date, or None when not given."""
    if value is None or isinstance(value, dt.date):
        return value
    try:
        if len(value) != 10:
            raise ValueError(value)
        return dt.date.fromisoformat(value)
    except ValueError:
        raise InputError("bad_today", f"{what} must be a YYYY-MM-DD date, got {value!r}") from None


def target_day(offset_days: int | str, timezone: str = "UTC",
               today: str | dt.date | None = None) -> dt.date:
    """The day an offset run profiles.

    It is the calendar date, in ``timezone``, of 00:00 UTC of ``today``
    (UTC today when not given), plus ``offset_days``.  West of UTC that date
    is the day before: today 2022-11-02, offset -1 and America/Chicago give
    2022-10-31, while UTC and Asia/Tokyo give 2022-11-01.
    """
    if not is_known_zone(timezone):
        raise InputError("unknown_zone", f"unknown time zone {timezone!r}")
    try:
        offset = int(str(offset_days).strip())
    except ValueError:
        raise InputError("bad_offset", f"offset must be an integer, got {offset_days!r}") from None
    base = parse_day(today) or dt.datetime.now(dt.timezone.utc).date()
    midnight = dt.datetime(base.year, base.month, base.day, tzinfo=dt.timezone.utc)
    return midnight.astimezone(ZoneInfo(timezone)).date() + dt.timedelta(days=offset)


def filter_calendar_day(df: DataFrame, time_column: str, day: dt.date | str) -> DataFrame:
    """Rows whose time lies in ``[day 00:00, next day 00:00)`` UTC; nulls never match."""
    d = parse_day(day, "day")
    col = F.col(quote(time_column))
    data_type = df.schema[time_column].dataType
    start = dt.datetime(d.year, d.month, d.day)
    end = start + dt.timedelta(days=1)
    if isinstance(data_type, T.TimestampType):
        lo = F.lit(start.replace(tzinfo=dt.timezone.utc))
        hi = F.lit(end.replace(tzinfo=dt.timezone.utc))
    elif isinstance(data_type, T.TimestampNTZType):
        lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    elif isinstance(data_type, T.DateType):
        return df.where(col == F.lit(d))
    else:
        raise TypeError(f"time column {time_column!r} must be a timestamp or date")
    return df.where((col >= lo) & (col < hi))


def filter_calendar_days(df: DataFrame, time_column: str, days: DataFrame) -> DataFrame:
    """Rows whose timestamp lies on one of the UTC days in ``days``, a frame of one date column.

    The first and the last day also bound the scan, as a pushed filter.
    """
    wanted = days.select(F.unix_date(days.columns[0]).cast("long").alias("_day")).distinct()
    first, last = wanted.agg(F.min("_day"), F.max("_day")).first()
    if first is None:
        return df.where(F.lit(False))
    col = F.col(quote(time_column))
    # Ten million days reach beyond every timestamp, and their seconds still fit.
    lo, hi = (F.timestamp_seconds(F.lit(86400 * max(-10**7, min(x, 10**7)))) for x in (first, last + 1))
    return df.where((col >= lo) & (col < hi)).join(F.broadcast(wanted), utc_day(col) == F.col("_day"), "left_semi")


def utc_day(time: Column) -> Column:
    """Days from 1970-01-01 to a timestamp's UTC day."""
    return F.floor(F.unix_seconds(time) / 86400)


def read_day(spark: SparkSession, table: str | None, time_column: str,
             offset_days: int | str | None, timezone: str | None = "UTC",
             today: str | dt.date | None = None, freq: str | None = "D", *,
             format: str | None = None) -> DataFrame:
    """One UTC calendar day of a table, chosen by offset, zone and today.

    Checks, in order: offset given, table given, zone given and known,
    frequency ``D`` (an offset run covers exactly one day), today parses.
    """
    if offset_days is None:
        raise InputError("missing_offset", "offset mode needs an offset in days")
    if table is None:
        raise InputError("missing_offset_table", "offset mode needs a table")
    if timezone is None:
        raise InputError("unknown_zone", "offset mode needs a time zone")
    if not is_known_zone(timezone):
        raise InputError("unknown_zone", f"unknown time zone {timezone!r}")
    if (freq or "D") != "D":
        raise InputError("offset_needs_daily", f"offset runs profile one day; frequency must be D, not {freq!r}")
    day = target_day(offset_days, timezone, today)
    return filter_calendar_day(read_table(spark, table, format=format), time_column, day)
