"""Sharding by vector bin packing: bytes, tokens and rows of all shards near equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import numbered, stored

MEASURES = ("bytes", "tokens", "rows")
#: Small groups are placed in bundles of about 1 / BUNDLES of a shard; larger ones on their own.
BUNDLES = 250
#: Bytes weigh more than tokens and rows, as room that is short of one measure only would else be filled unevenly.
WEIGHTS = np.array([10.0, 1.0, 1.0])


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each vector of sizes.

    From the largest down, a vector goes where its weighted dot product with the
    residual capacity is highest.  Capacities are equal shares of the sums.
    """
    share = sizes / np.maximum(sizes.sum(axis=0), 1)
    residual = np.full((shards, sizes.shape[1]), 1 / shards)
    found = np.empty(len(sizes), np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        found[i] = at = int(np.argmax(residual @ (WEIGHTS * share[i])))
        residual[at] -= share[i]
    return found


def assign_shards(items: DataFrame, shards: int, id_col: str = "doc_id") -> DataFrame:
    """Add shard and slot (gapless from 0 in each shard) to items.

    Items have an id, ``group_key`` (long), ``bytes`` and ``tokens``; other
    columns stay.  Items of a group share a shard unless the group is larger
    than one; then it is dealt over several.  The driver sees at most a few
    times ``shards * BUNDLES`` sums, whatever the number of groups.  Null
    sizes count as 0, null keys as one group, and no items give no rows.
    """
    items = stored(items, "items")
    sums = [F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
            F.count("*").alias("rows")]
    key = F.coalesce("group_key", F.lit(0)).alias("group_key")
    groups = stored(items.groupBy(key).agg(*sums), "groups")
    total = groups.agg(*(F.sum(x).alias(x) for x in MEASURES)).first()
    share = F.greatest(*(F.col(x) / F.lit(max(total[x] or 0, 1)) for x in MEASURES))
    # Fewer than 3 * shards * BUNDLES groups can be as large as this.
    large = (groups.withColumn("share", share * shards).where(F.col("share") > 1 / BUNDLES)
             .select(F.col("group_key").alias("_large"), F.when(F.col("share") > 1, F.ceil(F.col("share") * 16)).otherwise(1).alias("_parts")))
    bundle = (F.when(F.col("_large").isNull(), F.pmod(key, F.lit(shards * BUNDLES)))
              .otherwise(F.xxhash64("_large", F.pmod(F.xxhash64(id_col), F.col("_parts")))))
    bundled = stored(items.join(F.broadcast(large), key == F.col("_large"), "left")
                     .withColumn("_bundle", bundle).drop("_large", "_parts"), "bundles")
    sizes = bundled.groupBy("_bundle").agg(*sums).orderBy("_bundle").collect()
    found = place(np.array([[x[m] for m in MEASURES] for x in sizes], np.float64).reshape(-1, 3), shards)
    places = items.sparkSession.createDataFrame(
        [(x["_bundle"], int(at)) for x, at in zip(sizes, found, strict=True)], "_bundle long, shard int")
    placed = stored(bundled.join(F.broadcast(places), "_bundle").drop("_bundle"), "placed")
    return numbered(placed, ["shard"], [id_col], "slot")
