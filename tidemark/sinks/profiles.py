"""Profile sinks: metadata stamps, packed records, profile files and the published table.

* :func:`stamp_metadata` adds the integration name and version to each
  profile, keeping other entries; stamping twice changes nothing.
* :func:`pack_profiles` turns the rows of one profile into one
  self-contained record that carries its key; :func:`unpack_profiles`
  reverses it exactly.
* :func:`write_profile_files` writes one file per profile.
* :func:`publish_profiles` writes an (organisation, dataset) destination as a
  table partitioned by run, destination, frequency, segmentation and bucket;
  re-publishing a bucket replaces it at once and leaves other buckets alone.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import __version__
from ..operators.metrics import KEY_COLUMNS
from .runs import run_folders

INTEGRATION = "dataflow"

PROFILE_METRICS = [
    T.StructField("n", T.LongType()),
    T.StructField("n_null", T.LongType()),
    T.StructField("n_nan", T.LongType()),
    T.StructField("n_inf", T.LongType()),
    T.StructField("n_finite", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
]
KEY_FIELDS = [
    T.StructField("freq", T.StringType()),
    T.StructField("bucket_ts", T.TimestampType()),
    T.StructField("segment_name", T.StringType()),
    T.StructField("segment_key", T.ArrayType(T.StringType())),
]
PROFILE_SCHEMA = T.StructType(KEY_FIELDS + [T.StructField("column_name", T.StringType())] + PROFILE_METRICS)
COLUMN_ENTRY = T.StructType([T.StructField("column_name", T.StringType())] + PROFILE_METRICS)
PACKED_SCHEMA = T.StructType(KEY_FIELDS + [
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("columns", T.ArrayType(COLUMN_ENTRY)),
])
# Marks unsegmented profiles in partition paths, where an empty string
# would read back as null.
UNSEGMENTED = "__unsegmented__"
PUBLISHED_SCHEMA = T.StructType(
    [T.StructField("org_id", T.StringType()), T.StructField("dataset_id", T.StringType())]
    + list(PROFILE_SCHEMA.fields)
    + [T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
       T.StructField("segmentation", T.StringType()),
       T.StructField("bucket", T.LongType()),
       T.StructField("run", T.StringType())])
PARTITION_COLUMNS = ("org_id", "dataset_id", "freq", "segmentation", "bucket")


def stamp_metadata(df: DataFrame, integration: str = INTEGRATION,
                   version: str = __version__) -> DataFrame:
    """Set ``metadata['integration']`` and ``['integration_version']``, keeping other entries."""
    ours = F.create_map(F.lit("integration"), F.lit(integration),
                        F.lit("integration_version"), F.lit(version))
    base = (F.coalesce(F.col("metadata"), F.create_map().cast("map<string,string>"))
            if "metadata" in df.columns else F.create_map().cast("map<string,string>"))
    others = F.map_filter(base, lambda k, v: ~k.isin("integration", "integration_version"))
    return df.withColumn("metadata", F.map_concat(others, ours))


def pack_profiles(profiles: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One record per profile key: its metadata and one entry per column, sorted by name.

    A profile has one entry per profiled column, so a record's size depends
    on the table's width, never on its row count.  ``extra_keys`` are kept
    as further key columns (a request id, say).
    """
    stamped = profiles if "metadata" in profiles.columns else stamp_metadata(profiles)
    entry = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in COLUMN_ENTRY.fields])
    packed = stamped.groupBy(*extra_keys, *KEY_COLUMNS).agg(
        F.first("metadata", ignorenulls=True).alias("metadata"),
        F.sort_array(F.collect_list(entry)).alias("columns"))
    return packed.select(*extra_keys, *[F.col(f.name).cast(f.dataType) for f in PACKED_SCHEMA.fields])


def unpack_profiles(packed: DataFrame) -> DataFrame:
    """One row per profile and column, as before packing."""
    return packed.select(*KEY_COLUMNS, F.inline("columns")).select(
        *[F.col(f.name).cast(f.dataType) for f in PROFILE_SCHEMA.fields])


def write_profile_files(packed: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write each packed profile as its own Parquet file under ``path``.

    Each task writes at most one record per file, so the folder holds exactly
    one file per profile.  Writing again replaces the folder's files, or,
    with ``partition_by``, only the partitions being written.
    """
    writer = packed.write.mode("overwrite").option("maxRecordsPerFile", 1)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def read_profile_files(spark: SparkSession, path: str) -> DataFrame:
    """Packed profiles read back with their declared schema, plus the file of each."""
    return spark.read.schema(PACKED_SCHEMA).parquet(path).withColumn(
        "file_path", F.col("_metadata.file_path"))


def publish_profiles(profiles: DataFrame, root: str, org_id: str | None = None,
                     dataset_id: str | None = None, by_bucket: bool = True) -> None:
    """Publish profiles to the destination (org_id, dataset_id) under ``root``.

    Without ``org_id`` and ``dataset_id`` the rows' own ``org_id`` and
    ``dataset_id`` columns name each row's destination.

    Each call writes a run folder of its own.  Readers take every bucket from
    the latest complete run that has it, so all buckets of a run are replaced
    at the same moment, others stay, and a stopped run changes nothing.  Runs
    count in the order in which they started.

    Inside, rows are stored by destination, frequency, segmentation and,
    unless ``by_bucket`` is false, bucket.  Use one layout for a root.
    """
    stamped = profiles if "metadata" in profiles.columns else stamp_metadata(profiles)
    rows = stamped.select(
        (F.lit(org_id) if org_id is not None else F.col("org_id")).alias("org_id"),
        (F.lit(dataset_id) if dataset_id is not None else F.col("dataset_id")).alias("dataset_id"),
        *[F.col(f.name).cast(f.dataType) for f in PROFILE_SCHEMA.fields],
        F.col("metadata"),
        F.when(F.col("segment_name") == "", F.lit(UNSEGMENTED)).otherwise(F.col("segment_name"))
        .alias("segmentation"),
        F.unix_micros("bucket_ts").alias("bucket"),
    )
    parts = [c for c in PARTITION_COLUMNS if by_bucket or c != "bucket"]
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows.hint("rebalance", *parts).write.partitionBy(*parts).parquet(f"{root}/run={run}")


def _complete_runs(spark: SparkSession, root: str) -> DataFrame:
    """All rows of complete runs, those replaced since included."""
    runs = [f"{root}/run={run}" for run, whole in run_folders(spark, root, "run").items() if whole]
    if not runs:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    return spark.read.schema(PUBLISHED_SCHEMA).option("basePath", root).parquet(*runs)


def replaced_runs(spark: SparkSession, root: str) -> list[str]:
    """Run folders of which no bucket is read any more.  They may be deleted once no earlier reader is at work."""
    rows = _complete_runs(spark, root)
    used = rows.groupBy(*PARTITION_COLUMNS).agg(F.max("run").alias("run")).select("run").distinct()
    return [f"{root}/run={r.run}" for r in rows.select("run").distinct().join(used, "run", "left_anti").orderBy("run").collect()]


def read_published(spark: SparkSession, root: str, org_id: str | None = None,
                   dataset_id: str | None = None, keep_metadata: bool = False) -> DataFrame:
    """Published profiles, read with an explicit schema so values round-trip; their metadata on request.

    Partition values are typed by the schema, so segment values like ``'007'``
    stay text and unsegmented rows come back with ``''`` and ``[]``.
    """
    df = _complete_runs(spark, root)
    if org_id is not None:
        df = df.where(F.col("org_id") == org_id)
    if dataset_id is not None:
        df = df.where(F.col("dataset_id") == dataset_id)
    keys = [*PARTITION_COLUMNS, "run"]
    latest = df.groupBy(*PARTITION_COLUMNS).agg(F.max("run")).toDF(*[f"_{c}" for c in keys])
    return (df.join(latest, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], "left_semi")
            .select("org_id", "dataset_id", *PROFILE_SCHEMA.names, *["metadata"] * keep_metadata))
