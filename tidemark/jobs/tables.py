"""Where the warehouse tables live: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.readers import read_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Every row of table ``name`` under ``data_dir``, with its declared schema."""
    return read_table(spark, table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Expose tables to SQL sources under their own names."""
    for name in names:
        load(spark, data_dir, name).createOrReplaceTempView(name)
