"""Intermediate tables in the shared folder, and row numbers that no single task has to count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    A lost executor then costs a re-read, not the work behind the table.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> int:
    """Into how many parts a hot key is split: the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, keys: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within equal ``keys``, for keys of any size.

    Rows of a key are dealt into hashed parts; each part is numbered on its
    own and starts where the parts before it end.  ``df`` is read twice, so
    pass a stored table.  Keys must not be null.  Rows equal in ``order`` are
    numbered in either order.
    """
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(spread(df))))
    parts = [*keys, "_part"]
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(*parts).count()
              .select(*parts, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    own = F.row_number().over(Window.partitionBy(*parts).orderBy(*order))
    return (df.withColumn("_own", own).join(starts, parts)
            .withColumn(name, F.col("_start") + F.col("_own") - 1).drop("_part", "_start", "_own"))
