"""Column-level building blocks: frequencies, bucket labels, time columns, segments."""

from .buckets import time_bucket, utc_date
from .frequency import Frequency, is_valid_frequency, parse_frequency
from .segments import parse_segments, segment_name

__all__ = [
    "Frequency", "is_valid_frequency", "parse_frequency", "parse_segments",
    "segment_name", "time_bucket", "utc_date",
]
