"""Take rows out of profiles: the inverse of merging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .metrics import SKETCHES, STATE_KEY, STATE_SCHEMA

COUNTS = [f.name for f in STATE_SCHEMA.fields if f.name == "n" or f.name.startswith("n_")]
#: A spread of which less than this share is left has lost too many digits to subtraction.
LEAST_LEFT = 1e-4


def subtract_states(stored: DataFrame, removed: DataFrame) -> DataFrame:
    """The stored profiles that ``removed`` touches, without its rows, and ``again``, whether rows must be read instead.

    Counts, means and spreads are subtracted.  What is left of a minimum or
    maximum that a removed row had can't be told, nor can a sketch be undone,
    and a spread that nearly vanishes loses its digits; such profiles, and
    others of the same bucket and segment, are marked.  ``removed`` must hold
    profiles of rows that are in ``stored``.
    """
    old, gone = (lambda c: F.col(f"s.{c}")), (lambda c: F.col(f"r.{c}"))
    joined = stored.alias("s").join(removed.alias("r"), [old(k).eqNullSafe(gone(k)) for k in STATE_KEY])
    left = old("n_finite") - gone("n_finite")
    mean = F.when(left > 0, old("mean") + (old("mean") - gone("mean")) * gone("n_finite") / left)
    apart = gone("mean") - mean
    m2 = old("m2") - gone("m2") - apart * apart * gone("n_finite") * left / old("n_finite")
    some = gone("n_finite") > 0
    new = {c: old(c) - gone(c) for c in COUNTS} | {
        "mean": F.when(some, mean).otherwise(old("mean")), "m2": F.when(left > 0, F.when(some, m2).otherwise(old("m2")))}
    edge = (gone("min") <= old("min")) | (gone("max") >= old("max")) | (m2 < LEAST_LEFT * old("m2")) | ((old("m2") > 0) & (m2 <= 0))
    sketched = F.lit(False)
    for c in SKETCHES:
        sketched = sketched | old(c).isNotNull()
    again = sketched | F.coalesce(some & edge, F.lit(False))
    return joined.select(*[new.get(c, old(c)).alias(c) for c in STATE_SCHEMA.names], again.alias("again"))
