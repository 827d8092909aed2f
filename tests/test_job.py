"""The profiling job on small inputs."""

import datetime as dt
from tidemark.sources.readers import target_day
from tidemark.streaming.daily import on_time, quarantine

AT = dt.datetime(2022, 3, 5, 8, tzinfo=dt.timezone.utc)


def test_every_row_is_counted_or_set_aside(spark):
    late = AT + dt.timedelta(days=9)
    rows = spark.createDataFrame([(AT, AT), (AT, late), (AT, None), (None, AT), (None, None)], "ts timestamp, loaded timestamp")
    assert on_time(rows, "ts", "loaded").count() == 1
    assert [r.reason for r in quarantine(rows, "ts", "loaded").orderBy("reason").collect()] == ["late", "null_landing", "null_time", "null_time"]


def test_zones_that_validation_accepts_have_a_day():
    assert target_day(-1, "ROC", "2022-11-02") == target_day(-1, "Asia/Taipei", "2022-11-02")
