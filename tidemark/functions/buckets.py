"""Time-bucket labels as Spark column expressions.

Every bucket is labelled by a UTC instant, computed only from integer
microseconds, day numbers and month numbers, so the result does not depend
on the session time zone and stays inside whole-stage code generation.

Label rules (all UTC):

* seconds, minutes, hours, days and their multiples: the start of the bucket,
  with buckets anchored at the Unix epoch, so the label never depends on how
  the input is split;
* weeks: the closing weekday (Sunday by default), the whole closing day
  included;
* months, quarters and years (``M``, ``Q``, ``Y`` and anchored forms): midnight
  of the period's last day, which is wholly included;
* ``MS``, ``QS``, ``YS`` and anchored forms: the period's first day;
* ``SMS``: the 1st or the 15th; ``SM``: the latest 15th or month end on or
  before the day;
* ``BM``, ``BQ``, ``BY``: the period's last business day; ``BMS``: the month's
  first one; weekend days beyond them belong to the neighbouring period;
* ``B``: the day itself on weekdays, the preceding Friday on weekends.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from .frequency import Frequency, parse_frequency

MICROS_PER_DAY = 86_400_000_000
_EPOCH_NTZ = _dt.datetime(1970, 1, 1)
# 1969-12-29 is the Monday before the epoch; business days count from it.
_MONDAY_BEFORE_EPOCH = -3


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding towards minus infinity."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def epoch_micros(col: Column, data_type: DataType) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC, independent of the session zone.

    A ``timestamp_ntz`` value is read as a UTC wall-clock time and a date as
    its UTC midnight.
    """
    if isinstance(data_type, TimestampType):
        return F.unix_micros(col)
    if isinstance(data_type, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), col)
    if isinstance(data_type, DateType):
        return F.unix_date(col).cast("long") * F.lit(MICROS_PER_DAY)
    raise TypeError(f"time column must be a timestamp or date, not {data_type.simpleString()}")


def utc_date(col: Column, data_type: DataType) -> Column:
    """The UTC calendar day of a time value, as a ``date``."""
    if isinstance(data_type, DateType):
        return col
    return F.date_from_unix_date(floor_div(epoch_micros(col, data_type), MICROS_PER_DAY).cast("int"))


def date_to_instant(day: Column) -> Column:
    """Midnight UTC of a ``date``, as a ``timestamp``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86_400))


def month_number(day: Column) -> Column:
    """Months since January 1970."""
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def _date_of_month_number(ms: Column, dom: Column | int) -> Column:
    year = floor_div(ms, 12) + 1970
    month = F.pmod(ms, F.lit(12)) + 1
    return F.make_date(year.cast("int"), month.cast("int"), F.lit(dom) if isinstance(dom, int) else dom)


def _business_day_back(day: Column) -> Column:
    """The day itself, or the Friday before a weekend day."""
    return F.date_sub(day, F.greatest(F.weekday(day) - 4, F.lit(0)).cast("int"))


def _business_day_on(day: Column) -> Column:
    """The day itself, or the Monday after a weekend day."""
    return F.date_add(day, F.when(F.weekday(day) > 4, 7 - F.weekday(day)).otherwise(0).cast("int"))


def _calendar_label(day: Column, freq: Frequency) -> Column:
    kind, k = freq.kind, freq.multiple
    if kind == "week":
        weekday = F.weekday(day)  # 0 = Monday
        first_close = F.date_add(day, F.pmod(F.lit(freq.anchor) - weekday, F.lit(7)).cast("int"))
        if k == 1:
            return first_close
        # Closing days k weeks apart, counted from the first closing day on or
        # after the epoch.
        epoch_close = F.pmod(F.lit(freq.anchor) - F.lit(3), F.lit(7))  # epoch was a Thursday
        weeks = floor_div(F.unix_date(first_close) - epoch_close, 7)
        return F.date_from_unix_date((epoch_close + 7 * (weeks + F.pmod(-weeks, F.lit(k)))).cast("int"))
    if kind in ("month_end", "quarter_end", "year_end"):
        width = freq.months_per_bucket
        anchor = 12 if kind == "month_end" else freq.anchor
        ms = month_number(day)
        end = ms + F.pmod(F.lit(anchor - 1) - ms, F.lit(width))
        return F.last_day(_date_of_month_number(end, 1))
    if kind in ("month_start", "quarter_start", "year_start"):
        width = freq.months_per_bucket
        anchor = 1 if kind == "month_start" else freq.anchor
        ms = month_number(day)
        start = ms - F.pmod(ms - F.lit(anchor - 1), F.lit(width))
        return _date_of_month_number(start, 1)
    if kind == "semi_month_start":
        idx = 2 * month_number(day) + F.when(F.dayofmonth(day) >= 15, 1).otherwise(0)
        idx = idx - F.pmod(idx, F.lit(k))
        ms = floor_div(idx, 2)
        return _date_of_month_number(ms, F.when(F.pmod(idx, F.lit(2)) == 0, 1).otherwise(15))
    if kind == "semi_month_end":
        ms = month_number(day)
        idx = (F.when(day == F.last_day(day), 2 * ms + 1)
               .when(F.dayofmonth(day) >= 15, 2 * ms)
               .otherwise(2 * ms - 1))
        idx = idx - F.pmod(idx, F.lit(k))
        ms2 = floor_div(idx, 2)
        return F.when(F.pmod(idx, F.lit(2)) == 0, _date_of_month_number(ms2, 15)).otherwise(
            F.last_day(_date_of_month_number(ms2, 1)))
    if kind == "business_end":
        ms = month_number(day)
        # Weekend days after a month's last business day count for the next month.
        ms = ms + F.when(day > _business_day_back(F.last_day(day)), 1).otherwise(0)
        return _business_day_back(F.last_day(_date_of_month_number(ms + F.pmod(F.lit(11) - ms, F.lit(k)), 1)))
    if kind == "business_start":
        first = _date_of_month_number(month_number(day), 1)
        before = _date_of_month_number(month_number(day) - 1, 1)
        return F.when(day >= _business_day_on(first), _business_day_on(first)).otherwise(_business_day_on(before))
    if kind == "business_day":
        weekday = F.weekday(day)
        if k == 1:
            return F.date_sub(day, F.greatest(weekday - 4, F.lit(0)).cast("int"))
        since_monday = F.unix_date(day) - _MONDAY_BEFORE_EPOCH
        bday = 5 * floor_div(since_monday, 7) + F.least(weekday, F.lit(4))
        bday = bday - F.pmod(bday, F.lit(k))
        days = _MONDAY_BEFORE_EPOCH + 7 * floor_div(bday, 5) + F.pmod(bday, F.lit(5))
        return F.date_from_unix_date(days.cast("int"))
    raise ValueError(f"no calendar rule for {freq.alias!r}")


def time_bucket(col: Column, freq: str | Frequency, data_type: DataType = TimestampType()) -> Column:
    """Label of the bucket that each value of ``col`` falls in, as a UTC ``timestamp``.

    ``data_type`` is the declared type of ``col`` (timestamp, timestamp_ntz or
    date).  Null times give null labels.
    """
    f = freq if isinstance(freq, Frequency) else parse_frequency(freq)
    width = f.fixed_micros
    if width is not None:
        us = epoch_micros(col, data_type)
        return F.timestamp_micros(us - F.pmod(us, F.lit(width)))
    return date_to_instant(_calendar_label(utc_date(col, data_type), f))


def bucket_from_parts(day: Column, micros: Column, freq: str | Frequency) -> Column:
    """Bucket label from a value's UTC date and epoch microseconds, already computed.

    Labelling one value under several frequencies from shared parts keeps
    the generated code small.
    """
    f = freq if isinstance(freq, Frequency) else parse_frequency(freq)
    width = f.fixed_micros
    if width is not None:
        return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))
    return date_to_instant(_calendar_label(day, f))


def column_type(df, name: str) -> DataType:
    """Declared type of a top-level column of ``df``."""
    return df.schema[name].dataType
