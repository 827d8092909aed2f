"""Folders that one write fills: readers take a folder once Spark has marked it as complete."""

from __future__ import annotations

from pyspark.sql import SparkSession


def run_folders(spark: SparkSession, root: str, key: str) -> dict[str, bool]:
    """The values of ``key`` among the folders ``root/key=value``, and whether each was written to its end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{key}=*")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [x.getPath() for x in fs.globStatus(path) or []]
    return {p.getName()[len(key) + 1:]: fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in found}
