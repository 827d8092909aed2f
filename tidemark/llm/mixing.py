"""Mixing sources to target weights with hash thresholds, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of a document's hash, and how many of them each histogram resolves.
HASH_BITS, STEP_BITS = 60, 12


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _hash(doc_id: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id)), 64 - HASH_BITS)


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """The size each source should have in the mix, from rows (source, size).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times the total size by them.  No source exceeds ``most`` times
    its own size; what it cannot take goes to the others by weight.  The
    single ordered pass is over one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(x)) for x in weights)), (place % len(weights) + 1).cast("int"))
    # Sources that fill up first come first; each either fills up at the level that those left would get, or ends the filling.
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    every = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
            .withColumn("full_at", F.col("most") / F.col("weight")).withColumn("level", level)
            .withColumn("level", F.first(F.when(F.col("level") < F.col("full_at"), F.col("level")), ignorenulls=True).over(every))
            .select("source", "source_size", F.least(F.col("most"), F.col("level") * F.col("weight")).alias("target")))


def plan_mix(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """How often to take the documents of each source: (source, source_size, target, whole, cut).

    Every document is taken ``whole`` times, and once more if its hash lies
    below ``cut``.  The cut comes from sums of sizes by source and hash
    bucket: the bucket in which a source's budget ends is split again and
    again, by the next bits of the hash, until it holds a document or so.
    Cuts are nested: a smaller budget takes a part of what a larger one takes.
    ``sizes`` has doc_id, source and size; it is read once for each split.
    """
    aims = targets(sizes, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    aims = aims.withColumn("whole", whole).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    rows = sizes.where("size > 0").select(F.col("source").alias("_source"), "size", _hash("doc_id").alias("hash"))
    ends = aims.select("source", "budget", F.lit(0).cast("long").alias("below"), F.lit(0).cast("long").alias("bucket"))
    for bits in range(STEP_BITS, 3 * STEP_BITS + 1, STEP_BITS):
        inside = rows.join(ends, F.col("_source").eqNullSafe(F.col("source"))
                           & (F.shiftright("hash", HASH_BITS - bits + STEP_BITS) == F.col("bucket")))
        sums = (inside.groupBy("source", "budget", "below", F.shiftright("hash", HASH_BITS - bits).alias("next"))
                .agg(F.sum("size").alias("held")))
        upto = F.col("below") + F.sum("held").over(Window.partitionBy("source").orderBy("next"))
        ends = (sums.withColumn("upto", upto).where("upto > budget")
                .groupBy("source", "budget").agg(F.min(F.struct("next", "upto", "held")).alias("end"))
                .select("source", "budget", (F.col("end.upto") - F.col("end.held")).alias("below"),
                        F.col("end.next").alias("bucket"), F.col("end.upto").alias("upto")))
    nearer = F.when(F.col("upto") - F.col("budget") < F.col("budget") - F.col("below"), 1).otherwise(0)
    cuts = ends.select(F.col("source").alias("_source"), F.shiftleft(F.col("bucket") + nearer, HASH_BITS - bits).alias("cut"))
    plan = aims.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
    # Stored, its size is known: Spark sends a small plan to all tasks, and splits a hot source if it has to shuffle.
    return stored(plan.select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(0)).alias("cut")), "mix-plan")


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and copies (how often the mix takes the row) to rows with doc_id and source.

    A filter by hash: no sorting, and the same rows on every run.  Repeated
    rows share their hash and are taken alike; so are all rows without an id.
    """
    own = plan.select(F.col("source").alias("_source"), "source_size", "target", "whole", "cut")
    copies = F.col("whole") + F.when(_hash("doc_id") < F.col("cut"), 1).otherwise(0)
    return (documents.join(own, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies.cast("int")).drop("_source", "whole", "cut"))
