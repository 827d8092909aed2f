"""Follow items up to the head of their thread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def thread_heads(items: DataFrame) -> DataFrame:
    """id, root_id and depth of each row of ``items`` (distinct id, parent); both null if its parents end nowhere or in a circle.

    Each round doubles the steps that every item has gone up, so a thread of
    a thousand levels takes ten.  The head of a thread is 0 levels deep.
    """
    ends = F.col("parent").isNull()
    # ``up`` is an ancestor ``depth`` steps above; a head is its own.
    paths = cut_lineage(items.select("id", F.coalesce("parent", "id").alias("up"), F.when(ends, 0).otherwise(1).alias("depth"), ends.alias("done")))
    while True:
        above = paths.select(F.col("id").alias("_id"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("done").alias("_done"))
        climbing = paths.where("not done").join(above, F.col("up") == F.col("_id"))
        moved = cut_lineage(climbing.select("id", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_done").alias("done")))
        # Items whose parents are absent drop out.  In each round some item arrives, unless only circles are left.
        if moved.where("done").isEmpty():
            break
        paths = cut_lineage(paths.where("done").union(moved))
    found = paths.where("done").select("id", F.col("up").alias("root_id"), "depth")
    return items.select("id").join(found, "id", "left")
