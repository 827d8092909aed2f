"""Keep stored profiles right as rows leave and files arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.buckets import time_bucket
from ..functions.frequency import parse_frequency
from ..operators.merge import merge_states
from ..operators.metrics import KEY_COLUMNS, quote
from ..operators.profile import check_time_column, profile_state
from ..operators.withdraw import subtract_states
from ..session import cut_lineage
from .buckets import BUCKET, read_buckets, recorded_files, replace_buckets


def withdraw_rows(store: str, removed: DataFrame, remaining: DataFrame, time_column: str, freq: str | None = "D",
                  segments: str | Sequence[str] | None = None) -> int:
    """Correct the stored profiles for rows that were taken out; returns the number of profiles that were read anew.

    ``removed`` are those rows and ``remaining`` all others, of which only
    the buckets are profiled again whose corrected profile can't be computed.
    Buckets without removed rows stay untouched; those without other rows vanish.
    """
    spark = removed.sparkSession
    f = parse_frequency(freq)
    gone = cut_lineage(profile_state(removed, time_column, f, segments))
    left = cut_lineage(subtract_states(read_buckets(spark, store), gone))
    key = [F.col(c) for c in KEY_COLUMNS]
    anew = left.where("n > 0").groupBy(*key).agg(F.max("again").alias("again")).where("again").drop("again")
    days = anew.select(F.col("bucket_ts").alias("_bucket")).distinct()
    bucket = time_bucket(F.col(quote(time_column)), f, check_time_column(remaining, time_column))
    profiled = profile_state(remaining.join(days, bucket == F.col("_bucket"), "left_semi"), time_column, f, segments)
    same = lambda a, b: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in KEY_COLUMNS]
    profiled = profiled.alias("p").join(anew.alias("a"), same("p", "a"), "left_semi")
    kept = left.where("n > 0").drop("again").alias("p").join(anew.alias("a"), same("p", "a"), "left_anti")
    # A bucket is replaced as a whole, so segments that lost no rows are carried over.
    touched = gone.select(*BUCKET).distinct()
    others = (read_buckets(spark, store).join(touched, BUCKET, "left_semi").alias("p")
              .join(gone.select(*key).distinct().alias("a"), same("p", "a"), "left_anti"))
    replace_buckets(kept.unionByName(profiled).unionByName(others), store, touched)
    return anew.count()


def new_files(spark: SparkSession, folder: str, store: str, pattern: str = "*.parquet") -> list[str]:
    """Files under ``folder`` that no complete run has recorded in ``store``; contents are not read."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
             .load(folder).select(F.col("path").alias("file")))
    return [r.file for r in found.join(recorded_files(spark, store), "file", "left_anti").orderBy("file").collect()]


def profile_new_files(spark: SparkSession, folder: str, store: str, time_column: str, freq: str | None = "D",
                      segments: str | Sequence[str] | None = None, run_name: str = "") -> int:
    """Profile the files that landed since the last complete run, merge them into the store and record them.

    Profiles and the list of files count from the same moment, so a stopped
    run, started again, misses no file and counts none twice.  Only buckets
    with new rows are rewritten; their metadata's ``last_run`` is
    ``run_name``.  Returns the number of files.  Files must be complete when
    they appear, and keep their names.
    """
    files = new_files(spark, folder, store)
    if not files:
        return 0
    fresh = cut_lineage(profile_state(spark.read.parquet(*files), time_column, freq, segments))
    stored = read_buckets(spark, store).join(fresh.select(*KEY_COLUMNS).distinct(), list(KEY_COLUMNS), "left_semi")
    others = (read_buckets(spark, store).join(fresh.select(*BUCKET).distinct(), BUCKET, "left_semi")
              .join(fresh.select(*KEY_COLUMNS).distinct(), list(KEY_COLUMNS), "left_anti"))
    merged = merge_states(stored, fresh).withColumn("metadata", F.create_map(F.lit("last_run"), F.lit(run_name)))
    replace_buckets(merged.unionByName(others), store, files=files)
    return len(files)
