"""Sink jobs: packed profile records, profile files and the published table.

Each job writes into a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and returns what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.profile import profile
from ..session import run_folder
from ..sinks.profiles import (
    pack_profiles as _pack_profiles,
    PACKED_SCHEMA,
    publish_profiles as _publish_profiles,
    read_profile_files,
    read_published,
    stamp_metadata,
    unpack_profiles as _unpack_profiles,
    write_profile_files as _write_profile_files,
)
from ..sources.derived import fill_segment
from .tables import load


def _yearly_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(load(spark, data_dir, "news_items"), "timestamp", "Y", "type")


def pack_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per yearly per-type item profile, with its stamped metadata."""
    return _pack_profiles(stamp_metadata(_yearly_by_type(spark, data_dir)))


def unpack_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed yearly per-type profiles written, read back with their schema, unpacked."""
    folder = run_folder(spark, "packed")
    _pack_profiles(stamp_metadata(_yearly_by_type(spark, data_dir))).write.parquet(folder)
    return _unpack_profiles(spark.read.schema(PACKED_SCHEMA).parquet(folder))


def write_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One file per yearly item profile; one row per file found, with its record's key."""
    folder = run_folder(spark, "profile-files")
    packed = _pack_profiles(stamp_metadata(profile(load(spark, data_dir, "news_items"), "timestamp", "Y")))
    _write_profile_files(packed, folder)
    files = read_profile_files(spark, folder)
    return files.select("freq", "bucket_ts", "segment_name", "segment_key",
                        F.size("columns").cast("int").alias("n_columns"))


def publish_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly item profiles published twice to one destination, read back."""
    root = run_folder(spark, "published")
    yearly = profile(load(spark, data_dir, "news_items"), "timestamp", "Y")
    for _ in range(2):
        _publish_profiles(yearly, root, "org-q7Xk2", "model-42")
    return read_published(spark, root, "org-q7Xk2", "model-42")


def publish_segmented_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly item profiles per (type, dead) published twice, read back."""
    root = run_folder(spark, "published")
    items = fill_segment(load(spark, data_dir, "news_items"), "dead", False)
    segmented = profile(items, "timestamp", "Y", "type, dead")
    for _ in range(2):
        _publish_profiles(segmented, root, "org-q7Xk2", "model-14")
    return read_published(spark, root, "org-q7Xk2", "model-14")
