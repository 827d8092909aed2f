"""Stored profiles in which a run replaces whole buckets, all at once.

Each run writes its profiles, then the list of the buckets that they
replace.  Readers take every bucket from the latest run that lists it, once
that list is complete; so a stopped run changes nothing, untouched buckets
are never rewritten, and a bucket that lost all its rows is listed without
profiles.  A run may also record the input files that it has read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.merge import empty_state
from ..operators.metrics import STATE_SCHEMA, without_sketches
from ..sinks.runs import run_folders

BUCKET = ["freq", "bucket_ts", "segment_name"]
_PROFILES = T.StructType([*STATE_SCHEMA.fields, T.StructField("run", T.LongType())])
_LIST = "freq string, bucket_ts timestamp, segment_name string, sketches boolean, run long"


def _lists(spark: SparkSession, store: str) -> dict[int, str]:
    """The lists of replaced buckets, by run, of all runs that came to their end."""
    return {int(run): f"{store}/buckets/run={run}" for run, whole in run_folders(spark, f"{store}/buckets", "run").items() if whole}


def replace_buckets(state: DataFrame, store: str, replaced: DataFrame | None = None, files: Sequence[str] = ()) -> int:
    """Store ``state`` as the new profiles of its buckets and of those in ``replaced``; returns the run's number.

    One run writes to a store at a time.
    """
    spark = state.sparkSession
    started = [*run_folders(spark, f"{store}/profiles", "run"), *_lists(spark, store)]
    run = max(map(int, started), default=0) + 1
    state.select(*STATE_SCHEMA.names).write.parquet(f"{store}/profiles/run={run}")
    if files:
        spark.createDataFrame([(f,) for f in files], "file string").write.parquet(f"{store}/files/run={run}")
    written = spark.read.schema(STATE_SCHEMA).parquet(f"{store}/profiles/run={run}").select(*BUCKET)
    listed = written if replaced is None else written.union(replaced.select(*BUCKET))
    has = F.lit(not state.schema["kll"].metadata.get("absent"))
    listed.distinct().withColumn("sketches", has).coalesce(1).write.parquet(f"{store}/buckets/run={run}")
    return run


def read_buckets(spark: SparkSession, store: str) -> DataFrame:
    """The current profiles of all buckets.  Runs of which no bucket is current are not read."""
    lists = _lists(spark, store)
    if not lists:
        return empty_state(spark)
    latest = (spark.read.schema(_LIST).option("basePath", f"{store}/buckets").parquet(*lists.values())
              .groupBy(*BUCKET).agg(F.max_by(F.struct("run", "sketches"), "run").alias("from")).select(*BUCKET, "from.*"))
    runs = latest.select("run", "sketches").distinct().collect()
    profiles = (spark.read.schema(_PROFILES)
                .option("basePath", f"{store}/profiles").parquet(*[f"{store}/profiles/run={r.run}" for r in runs]))
    current = profiles.join(latest, [*BUCKET, "run"], "left_semi").select(*STATE_SCHEMA.names)
    return current if any(r.sketches for r in runs) else without_sketches(current)


def recorded_files(spark: SparkSession, store: str) -> DataFrame:
    """``file``: the input files that complete runs have read."""
    runs = sorted(set(_lists(spark, store)) & set(map(int, run_folders(spark, f"{store}/files", "run"))))
    if not runs:
        return spark.createDataFrame([], "file string")
    return spark.read.schema("file string").parquet(*[f"{store}/files/run={r}" for r in runs])
