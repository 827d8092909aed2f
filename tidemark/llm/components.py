"""Connected components of a graph whose links stay in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links`` (a long, b long).

    Returns node and root, one node of its component.  In each round every
    node points at the neighbour, or itself, that comes first in a hashed
    order new to the round; links then move to the nodes pointed at.  A fixed
    share of the nodes goes in each round, so rounds grow with the logarithm
    of the graph, and a node with very many links is only ever aggregated or
    joined to one row.  Links of a node to itself are left out.
    """
    pair = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    links = stored(links.where("a <> b").select(*pair).distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        order = lambda c, n=len(rounds): F.xxhash64(F.col(c), F.lit(n))
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(F.struct(order("b").alias("rank"), "b")).alias("to"))
        rounds.append(stored(nearest.select(
            F.col("a").alias("node"),
            F.when(F.col("to.rank") < order("a"), F.col("to.b")).otherwise(F.col("a")).alias("root")), "pointers"))
        moved = (links.join(rounds[-1].toDF("a", "_a"), "a").join(rounds[-1].toDF("b", "_b"), "b")
                 .select(F.col("_a").alias("a"), F.col("_b").alias("b")))
        links = stored(moved.where("a <> b").select(*pair).distinct(), "links")
    if not rounds:
        return links.toDF("node", "root")
    found = rounds.pop()
    while rounds:
        found = (rounds.pop().withColumnRenamed("root", "via").join(found.toDF("via", "root"), "via", "left")
                 .select("node", F.coalesce("root", "via").alias("root")))
    return found
