"""Runs that meet no rows, rows dated ahead, stopped writes, repeated days and shared destinations."""

import datetime as dt
import os

from tidemark.functions.frequency import is_valid_frequency
from tidemark.operators.merge import merge_states
from tidemark.operators.profile import profile, profile_state
from tidemark.plans.incremental import read_store, upsert_profiles
from tidemark.sinks.profiles import publish_profiles, read_published, replaced_runs
from tidemark.streaming.daily import read_closed, read_current, start_daily_profile

UTC = dt.timezone.utc


def _day(d, hour=0):
    return dt.datetime(2022, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=d)


def test_merging_keeps_sketches(spark, scratch):
    df = spark.createDataFrame([(_day(0), i) for i in range(50)], "ts timestamp, x long")
    half = lambda p: profile_state(df.where(p), "ts", "D", sketches=True)
    merged = {r.column_name: r for r in merge_states(half("x < 20"), half("x >= 20")).collect()}
    assert merged["x"].n == 50 and merged["x"].kll is not None and merged["x"].hll is not None
    upsert_profiles(spark, scratch + "/s", half("x < 20"))
    upsert_profiles(spark, scratch + "/s", half("x >= 20"))
    stored = {r.column_name: r for r in read_store(spark, scratch + "/s").collect()}
    assert stored["x"].n == 50 and stored["x"].hll is not None


def test_stopped_upsert_is_passed_over(spark, scratch):
    df = spark.createDataFrame([(_day(0), 1)], "ts timestamp, x long")
    upsert_profiles(spark, scratch + "/s", profile_state(df, "ts", "D"))
    os.makedirs(scratch + "/s/v=1")  # what a killed write leaves behind
    assert {r.n for r in read_store(spark, scratch + "/s").collect()} == {1}
    upsert_profiles(spark, scratch + "/s", profile_state(df, "ts", "D"))
    assert {r.n for r in read_store(spark, scratch + "/s").collect()} == {2}


def test_stopped_publish_leaves_the_old_day(spark, scratch):
    daily = lambda *rows: profile(spark.createDataFrame(rows, "ts timestamp, x long"), "ts", "D")
    found = lambda: [(r.bucket_ts.day, r.n) for r in read_published(spark, scratch, "o", "d").where("column_name = 'x'").orderBy("bucket_ts").collect()]
    assert found() == []
    publish_profiles(daily((_day(0), 1), (_day(1), 1)), scratch, "o", "d")
    first = os.listdir(scratch)
    publish_profiles(daily((_day(1), 1), (_day(1), 2)), scratch, "o", "d")
    second = next(x for x in os.listdir(scratch) if x not in first)
    assert [n for _, n in found()] == [1, 2] and replaced_runs(spark, scratch) == []
    os.rename(f"{scratch}/{second}/_SUCCESS", f"{scratch}/{second}/_unfinished")  # as if stopped before its end
    assert [n for _, n in found()] == [1, 1]
    publish_profiles(daily((_day(0), 1), (_day(1), 1), (_day(1), 2), (_day(1), 3)), scratch, "o", "d")
    assert [n for _, n in found()] == [1, 3]
    assert replaced_runs(spark, scratch) == [f"{scratch}/{x}" for x in first if x.startswith("run=")]


def test_row_dated_ahead_loses_nothing_and_days_close_once(spark, scratch):
    rows = [(_day(0, 1), _day(0, 2), 1), (_day(150), _day(0, 3), 2)]  # the second is dated five months ahead
    later = [(_day(0, 5), _day(1), 3), (_day(1), _day(1, 1), 4)]
    last = [(_day(0), _day(4), 5), (_day(4), _day(4, 1), 6)]  # the first lands too late
    schema = "ts timestamp, loaded timestamp, x long"
    run = lambda: start_daily_profile(spark.readStream.schema(schema).parquet(scratch + "/in"), "ts", "loaded",
                                      scratch + "/out", scratch + "/saved").awaitTermination()
    for part in (rows, later, last):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(scratch + "/in")
        run()
    counts = lambda df: [r.n for r in df.where("column_name = 'x'").orderBy("bucket_ts").collect()]
    assert counts(read_current(spark, scratch + "/out")) == [2, 1, 1, 1]
    assert counts(read_closed(spark, scratch + "/out")) == [2, 1]


def test_alias_must_match_to_its_end():
    assert is_valid_frequency("D") and not is_valid_frequency("D\n")
