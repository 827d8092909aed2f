import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.functions.buckets import time_bucket
from tidemark.functions.frequency import is_valid_frequency, parse_frequency

UTC = dt.timezone.utc

# Bucket labels for a few instants, as pandas resampling labels them.
LABELS = [
    ("2023-12-31 23:59:59", {"6H": "2023-12-31 18:00", "D": "2023-12-31", "W": "2023-12-31",
                             "M": "2023-12-31", "Q": "2023-12-31", "Y": "2023-12-31"}),
    ("2024-01-01 00:00:00", {"6H": "2024-01-01 00:00", "D": "2024-01-01", "W": "2024-01-07",
                             "M": "2024-01-31", "Q": "2024-03-31", "Y": "2024-12-31"}),
    ("2024-01-07 23:59:59", {"6H": "2024-01-07 18:00", "D": "2024-01-07", "W": "2024-01-07",
                             "M": "2024-01-31", "Q": "2024-03-31", "Y": "2024-12-31"}),
    ("2024-01-08 00:00:00", {"6H": "2024-01-08 00:00", "D": "2024-01-08", "W": "2024-01-14",
                             "M": "2024-01-31", "Q": "2024-03-31", "Y": "2024-12-31"}),
    ("2024-02-29 13:47:31", {"6H": "2024-02-29 12:00", "D": "2024-02-29", "W": "2024-03-03",
                             "M": "2024-02-29", "Q": "2024-03-31", "Y": "2024-12-31"}),
]


def _ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def _labels(spark, instants, freq):
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    rows = df.select(time_bucket(F.col("ts"), freq).alias("b")).collect()
    return [r.b.astimezone(UTC) if r.b is not None else None for r in rows]


@pytest.mark.parametrize("freq", ["6H", "D", "W", "M", "Q", "Y"])
def test_known_labels(spark, freq):
    got = _labels(spark, [_ts(t) for t, _ in LABELS], freq)
    want = [_ts(labels[freq] if len(labels[freq]) > 10 else labels[freq] + " 00:00") for _, labels in LABELS]
    assert got == want


@pytest.mark.parametrize("freq", ["T", "H", "D", "15T", "6H", "W", "W-WED", "M", "MS", "Q", "QS", "Q-JAN",
                                  "Y", "YS", "A-JUN", "AS-JUL", "B", "SM", "SMS", "BM", "BMS", "BQ", "BY"])
def test_labels_match_pandas(spark, freq):
    # Instants spread over 21 months, including boundaries and leap day.
    base = pd.Timestamp("2023-05-01", tz="UTC")
    instants = [base + pd.Timedelta(minutes=617 * i + (i % 7) * 13) for i in range(1500)]
    instants += [pd.Timestamp(x, tz="UTC") for x in ("2024-02-29 23:59:59", "2024-03-15 00:00", "2024-03-31 00:00",
                                                      "2024-06-30 23:00", "2024-07-01 00:00", "2023-12-31 12:00")]
    series = pd.Series(1, index=pd.DatetimeIndex(instants)).sort_index()
    pandas_freq = {"T": "min", "H": "h", "15T": "15min", "6H": "6h", "M": "ME", "Q": "QE", "Q-JAN": "QE-JAN",
                   "Y": "YE", "BM": "BME", "BQ": "BQE", "BY": "BYE", "A-JUN": "YE-JUN", "AS-JUL": "YS-JUL"}.get(freq, freq)
    # pandas anchors multiples at the first day of the input; with a start on
    # a midnight that divides evenly the labels agree with epoch anchoring.
    grouper = pd.Grouper(freq=pandas_freq)
    labelled = series.groupby(grouper).cumcount()
    expected = []
    for key, group in series.groupby(grouper):
        expected += [key] * len(group)
    got = _labels(spark, [t.to_pydatetime() for t in series.index], freq)
    assert [e.to_pydatetime() for e in expected] == got
    assert len(labelled) == len(got)


def test_null_time_gives_null_label(spark):
    assert _labels(spark, [None], "D") == [None]


def test_timestamp_ntz_and_date_inputs(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 13, 47), dt.date(2024, 2, 29))], "t timestamp_ntz, d date")
    row = df.select(time_bucket(F.col("t"), "M", df.schema["t"].dataType).alias("a"),
                    time_bucket(F.col("d"), "W", df.schema["d"].dataType).alias("b")).first()
    assert row.a.astimezone(UTC) == _ts("2024-02-29 00:00")
    assert row.b.astimezone(UTC) == _ts("2024-03-03 00:00")


def test_frequency_grammar():
    for ok in ["D", "6H", "h", "15T", "min", "W-WED", "Q-JAN", "AS-JUL", "SMS", "2M", "YE-DEC", None]:
        assert is_valid_frequency(ok), ok
    for bad in ["d", "0D", "W-XYZ", "6 H", "Q-jan", "", "BM", "M-JAN"]:
        assert not is_valid_frequency(bad), bad
    assert parse_frequency("W").anchor == 6
    assert parse_frequency("A-JUN").anchor == 6
    with pytest.raises(ValueError):
        parse_frequency("fortnight")
