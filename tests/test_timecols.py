"""Event times and time segments don't depend on the session's zone."""

import pytest
from pyspark.sql import functions as F
from tidemark.operators.profile import profile_state

NOON = 1_641_038_400_000_000  # 2022-01-01 12:00 UTC in microseconds


@pytest.fixture(params=["UTC", "America/Chicago"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_time_segments_are_labelled_in_utc(spark, zone):
    df = spark.range(1).select(F.timestamp_micros(F.lit(NOON)).alias("t"), "id")
    assert {tuple(r.segment_key) for r in profile_state(df, "t", "D", "t").collect()} == {("2022-01-01 12:00:00",)}
