"""A stored profile table kept current by upserting merged profiles.

The store is a table partitioned by version ``v``, each version a complete
state table.  An upsert merges new profiles into the latest version (states
of the same key are merged, new keys inserted, untouched keys carried over)
and commits the result as the next version.  Readers take the latest
version that was written to its end; what a stopped upsert left behind is
passed over, and the next upsert takes a new number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.merge import empty_state, merge_states
from ..operators.metrics import STATE_SCHEMA, without_sketches
from ..sinks.runs import run_folders

_STORE_SCHEMA = T.StructType(STATE_SCHEMA.fields + [T.StructField("v", T.LongType())])


def versions(spark: SparkSession, store: str) -> dict[int, bool]:
    """The store's versions, and whether each was written to its end."""
    return {int(v): whole for v, whole in run_folders(spark, store, "v").items()}


def latest_version(spark: SparkSession, store: str) -> int | None:
    return max((v for v, whole in versions(spark, store).items() if whole), default=None)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The latest complete version of the store (empty when there is none)."""
    latest = latest_version(spark, store)
    if latest is None:
        return empty_state(spark)
    state = (spark.read.schema(_STORE_SCHEMA).parquet(store)
             .where(F.col("v") == latest).select(*STATE_SCHEMA.names))
    return without_sketches(state) if state.where("hll IS NOT NULL OR top_items IS NOT NULL").isEmpty() else state


def upsert_profiles(spark: SparkSession, store: str, new_state: DataFrame) -> DataFrame:
    """Merge ``new_state`` into the store by key; returns the new version.

    New rows must be disjoint from the rows already profiled in the store
    (for example, rows landed since the last run).
    """
    version = max(versions(spark, store), default=-1) + 1
    merged = merge_states(read_store(spark, store), new_state)
    merged.write.mode("errorifexists").parquet(f"{store}/v={version}")
    return (spark.read.schema(_STORE_SCHEMA).parquet(store)
            .where(F.col("v") == version).select(*STATE_SCHEMA.names))
