import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators.profile import profile
from tidemark.sinks.profiles import (
    PACKED_SCHEMA,
    pack_profiles,
    publish_profiles,
    read_published,
    stamp_metadata,
    unpack_profiles,
    write_profile_files,
)
from tidemark.sources.readers import InputError, read_day, read_sql, read_table, target_day


@pytest.mark.parametrize("offset,zone,today,want", [
    ("-1", "UTC", "2022-11-02", dt.date(2022, 11, 1)),
    (-1, "America/Chicago", "2022-11-02", dt.date(2022, 10, 31)),
    (-1, "Asia/Tokyo", "2022-11-02", dt.date(2022, 11, 1)),
    (0, "UTC", "2022-11-02", dt.date(2022, 11, 2)),
    (-2, "UTC", "2022-11-02", dt.date(2022, 10, 31)),
    (" +1 ", "UTC", "2022-11-02", dt.date(2022, 11, 3)),
])
def test_target_day(offset, zone, today, want):
    assert target_day(offset, zone, today) == want


def test_inputs_fail_before_reading(spark, sf001):
    with pytest.raises(InputError, match="missing_table"):
        read_table(spark, None)
    with pytest.raises(InputError, match="missing_sql"):
        read_sql(spark, "  ")
    table = f"{sf001}/comments.parquet"
    cases = [(dict(offset_days=None), "missing_offset"), (dict(table=None), "missing_offset_table"),
             (dict(timezone="Mars/Olympus"), "unknown_zone"), (dict(timezone=None), "unknown_zone"),
             (dict(freq="H"), "offset_needs_daily"), (dict(today="2022/11/02"), "bad_today")]
    for change, code in cases:
        args = dict(table=table, time_column="time_ts", offset_days=-1, timezone="UTC", today="2022-11-02",
                    freq="D")
        args.update(change)
        with pytest.raises(InputError, match=code):
            read_day(spark, **args)


def test_day_filter_is_pushed_to_the_scan(spark, sf001):
    day = read_day(spark, f"{sf001}/comments.parquet", "time_ts", -1, "UTC", "2022-11-02")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(time_ts" in plan and "LessThan(time_ts" in plan
    rows = day.collect()
    assert all(dt.date(2022, 11, 1) == r.time_ts.astimezone(dt.timezone.utc).date() for r in rows)


def _segment_rows(spark):
    # Made-up rows whose segment value looks like a number.
    return spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "007", 1.0),
         (dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), "007", 2.0),
         (dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), None, 3.0)], "ts timestamp, code string, x double")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_pack_unpack_round_trip(spark, scratch):
    flat = profile(_segment_rows(spark), "ts", "D", "code")
    packed = pack_profiles(stamp_metadata(flat))
    packed.write.parquet(f"{scratch}/packed")
    back = unpack_profiles(spark.read.schema(PACKED_SCHEMA).parquet(f"{scratch}/packed"))
    assert _rows(back) == _rows(flat)
    record = packed.first()
    assert [c.column_name for c in record.columns] == sorted(c.column_name for c in record.columns)
    assert record.metadata["integration"] == "dataflow"


def test_one_file_per_profile(spark, scratch):
    flat = profile(_segment_rows(spark), "ts", "D")
    for _ in range(2):
        write_profile_files(pack_profiles(flat), f"{scratch}/files")
    files = glob.glob(os.path.join(scratch, "files", "*.parquet"))
    assert len(files) == 2
    for f in files:
        assert spark.read.parquet(f).count() == 1


def test_publish_twice_keeps_one_row_per_key(spark, scratch):
    flat = profile(_segment_rows(spark), "ts", "D", "code")
    root = f"{scratch}/published"
    publish_profiles(flat, root, "org-1", "ds-1")
    publish_profiles(flat, root, "org-1", "ds-1")
    publish_profiles(profile(_segment_rows(spark), "ts", "D"), root, "org-1", "ds-1")
    back = read_published(spark, root, "org-1", "ds-1")
    segmented = back.where(F.col("segment_name") == "code").drop("org_id", "dataset_id")
    assert _rows(segmented) == _rows(flat)
    plain = back.where(F.col("segment_name") == "").collect()
    assert plain and all(list(r.segment_key) == [] for r in plain)
    assert ["007"] in [list(r.segment_key) for r in segmented.collect()]
