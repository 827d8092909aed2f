"""Join rows to the version of a record that was valid at their time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.buckets import MICROS_PER_DAY, floor_div
from .metrics import quote

#: Both sides are cut into slices of this many days.
SLICE_DAYS = 7


def with_version_at(rows: DataFrame, key: str, time: str, versions: DataFrame, version_key: str, version_time: str,
                    columns: Sequence[str], name: str = "version", slice_days: int = SLICE_DAYS) -> DataFrame:
    """All ``rows`` with ``name``: the latest version of the record that ``key`` names, as of ``time``.

    It is a struct of ``version_time`` and ``columns``, from the version with
    the greatest time at or before the row's; among equal times the greatest
    ``columns`` win, in their order, nulls lowest.  It is null without such a
    version, key or time.  Repeated rows stay; repeated versions change nothing.

    Both sides are cut into slices of time, and each record's last version is
    carried on to the slices in which it is asked for.  So no task holds all
    rows of a record that very many of them name, and nothing is joined by range.
    """
    micros = lambda c: F.unix_micros(F.col(quote(c)))
    slice_of = lambda c: floor_div(micros(c), slice_days * MICROS_PER_DAY)
    version = F.struct(*[F.col(quote(c)) for c in (version_time, *columns)])
    known = versions.where(F.col(quote(version_key)).isNotNull() & F.col(quote(version_time)).isNotNull()).select(
        F.col(quote(version_key)).alias("_key"), slice_of(version_time).alias("_slice"), micros(version_time).alias("_at"), version.alias("_version"))
    asking = F.col(quote(key)).isNotNull() & F.col(quote(time)).isNotNull()
    asked = rows.where(asking).select(F.col(quote(key)).alias("_key"), slice_of(time).alias("_slice"), micros(time).alias("_at"),
                                      F.struct(*[F.col(quote(c)) for c in rows.columns]).alias("_row"))
    # A record has at most one row for each slice here.
    last = known.groupBy("_key", "_slice").agg(F.max("_version").alias("_version"))
    slices = last.unionByName(asked.select("_key", "_slice").distinct(), allowMissingColumns=True)
    slices = slices.groupBy("_key", "_slice").agg(F.max("_version").alias("_version"))
    before = F.max("_version").over(Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    carried = slices.select("_key", "_slice", (F.col("_slice") * slice_days * MICROS_PER_DAY).alias("_at"), before.alias("_version")).where("_version is not null")
    upto = Window.partitionBy("_key", "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    every = known.unionByName(carried).unionByName(asked, allowMissingColumns=True)
    found = every.withColumn("_found", F.max("_version").over(upto)).where("_row is not null").select("_row.*", F.col("_found").alias(name))
    return found.unionByName(rows.where(~asking).withColumn(name, F.lit(None).cast(found.schema[name].dataType)))
