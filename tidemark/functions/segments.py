"""Segment column lists.

Segments are given either as a list of column names or as the comma list
a job parameter carries (``"type, dead"``).  Names are trimmed, empty names
dropped and order kept; an empty or missing list means no segmentation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_segments(segments: str | Sequence[str] | None) -> list[str]:
    """Ordered segment column names from a comma list or a sequence."""
    if segments is None:
        return []
    parts = segments.split(",") if isinstance(segments, str) else list(segments)
    return [p.strip() for p in parts if p is not None and p.strip() != ""]


def segment_name(segments: Sequence[str]) -> str:
    """The segmentation's name: its columns joined by commas, '' when none."""
    return ",".join(segments)


def segments_column(text: Column) -> Column:
    """Spark expression: a comma list column parsed into an array of names."""
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda s: F.trim(s))
    return F.filter(parts, lambda s: s != F.lit(""))
