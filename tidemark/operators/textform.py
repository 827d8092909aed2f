"""The form of text columns: lengths, blanks, padding, scripts and encoding faults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.buckets import time_bucket
from .metrics import quote
from .profile import check_time_column

#: What counts as white space.
SPACES = " \t\n\r"
#: Control characters that aren't white space, and the sign that stands for an undecodable character.
BROKEN = r"[\x00-\x08\x0B\x0C\x0E-\x1F�]"


def text_form(df: DataFrame, time_column: str, columns: Sequence[str], freq: str = "M") -> DataFrame:
    """Counts and lengths per bucket and text column; rows without a time are left out.

    n rows, of which n_null are null; of the others n_blank are empty or
    white space only, n_padded have white space at an end, n_non_ascii a
    character beyond ASCII and n_broken an encoding fault.  Lengths are in
    characters, null without values.
    """
    bucket = time_bucket(F.col(quote(time_column)), freq, check_time_column(df, time_column)).alias("bucket_ts")
    rows = df.where(F.col(quote(time_column)).isNotNull()).select(bucket, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).alias("text")) for c in columns])))
    text, inner = F.col("text"), F.btrim("text", F.lit(SPACES))
    size = F.length(text).cast("long")
    return rows.groupBy("bucket_ts", "column_name").agg(
        F.count("*").alias("n"), F.count_if(text.isNull()).alias("n_null"), F.count_if(inner == "").alias("n_blank"),
        F.count_if((inner != "") & (inner != text)).alias("n_padded"), F.count_if(F.octet_length(text) > size).alias("n_non_ascii"),
        F.count_if(text.rlike(BROKEN)).alias("n_broken"),
        F.min(size).alias("len_min"), F.avg(size).alias("len_mean"), F.max(size).alias("len_max"))
