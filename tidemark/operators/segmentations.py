"""Profiles for every subset of the segment columns, from one scan."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.segments import segment_name
from ..session import cut_lineage
from .merge import roll_up
from .profile import profile_state


def all_segmentations(df: DataFrame, time_column: str, freq: str, segments: Sequence[str]) -> DataFrame:
    """Profile state for all subsets of ``segments``, in their order, the empty one included.

    Only the finest segmentation reads rows.  Each other one merges the
    stored profiles of that finer one, with one column more, which has the
    fewest groups.  With two or more columns, a null in any fails the query.
    """
    finest = cut_lineage(profile_state(df, time_column, freq, segments))
    subsets = [s for k in range(len(segments)) for s in combinations(range(len(segments)), k)]
    groups = lambda s: F.approx_count_distinct(F.struct("bucket_ts", *[F.col("segment_key")[i].alias(f"k{i}") for i in s]))
    sizes = dict(zip(subsets, finest.agg(*[groups(s) for s in subsets]).first() if subsets else [], strict=True)) | {tuple(range(len(segments))): 0}
    name = lambda s: segment_name([segments[i] for i in s])
    levels = [finest]
    for k in reversed(range(len(segments))):
        finer = {s: min((t for t in sizes if len(t) == k + 1 and set(s) < set(t)), key=sizes.get) for s in subsets if len(s) == k}
        labels = F.array(*[F.when(F.col("segment_name") == name(t), F.struct(
            F.lit(name(s)).alias("segment_name"),
            F.array(*[F.col("segment_key")[t.index(i)] for i in s]).cast("array<string>").alias("segment_key"))) for s, t in finer.items()])
        each = levels[-1].withColumn("_label", F.explode(F.array_compact(labels)))
        levels.append(cut_lineage(roll_up(each, segment_name=F.col("_label.segment_name"), segment_key=F.col("_label.segment_key"))))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found
