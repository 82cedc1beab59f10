"""Tests for datetime, timestamp and time-of-day functions, verified against Python's datetime."""

import random
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql.functions import col, lit, struct

from stowage.functions import times
from tests.support import evaluate, utc

ONE_MICROSECOND = timedelta(microseconds=1)

INVALID_DATETIMES = [
    None,
    "",
    "2020-01-01",
    "2020-01-01T00",
    "2020-1-1T00:00",
    " 2020-01-01T00:00",
    "2020-01-01T00:00\n",
    "2020-01-01t00:00",
    "2020-01-01  00:00",
    "2020-01-01T00:00Z",
    "2020-01-01T00:00.5",
    "2020-01-01T00:00:00.",
    "2020-01-01T00:00:00.1234567",
    "2020-01-01T24:00",
    "2016-12-31T23:59:60",
    "2020-13-01T00:00",
    "1900-02-29T00:00",
    "0000-01-01T00:00",
    "10000-01-01T00:00",
]
VALID_DATETIMES = [
    "0001-01-01T00:00",
    "0889-12-03T01:17:25.975",
    "1582-10-10 12:00:00.000000",
    "1969-12-31T23:59:59.999999",
    "2000-02-29T10:10:10.1",
    "2020-01-01T00:00:00.0001",
    "2020-10-04T02:30:00",
    "9999-12-31T23:59:59.999999",
]


def format_shortest_iso(dt):
    if dt.microsecond:
        return dt.isoformat(
            timespec="auto" if dt.microsecond % 1000 else "milliseconds"
        )
    return dt.isoformat(timespec="seconds" if dt.second else "minutes")


def parse_and_format(spark, texts):
    parsed = times.parse_datetime(col("x"))
    micros_and_text = struct(
        times.datetime_micros(parsed), times.format_datetime(parsed)
    )
    return evaluate(spark, micros_and_text, "STRING", texts)


def test_invalid_datetimes_parse_to_null(spark):
    assert parse_and_format(spark, INVALID_DATETIMES) == [(None, None)] * len(
        INVALID_DATETIMES
    )


def test_datetimes_round_trip_through_shortest_iso_format(spark):
    rng = random.Random(7)
    range_micros = (datetime.max - datetime.min) // ONE_MICROSECOND
    random_datetimes = (
        datetime.min + rng.randrange(range_micros) * ONE_MICROSECOND for _ in range(500)
    )
    texts = VALID_DATETIMES + [
        dt.isoformat()[: rng.choice([16, 19, 21, 23, 24, 26])]
        for dt in random_datetimes
    ]
    expected = [
        ((dt - datetime(1970, 1, 1)) // ONE_MICROSECOND, format_shortest_iso(dt))
        for dt in map(datetime.fromisoformat, texts)
    ]
    assert parse_and_format(spark, texts) == expected
    assert parse_and_format(spark, [text for _, text in expected]) == expected


def test_timestamp_round_trips_through_utc_date_and_time_of_day(spark):
    timestamps = [
        utc(1, 1, 2),
        utc(1970, 1, 1) - ONE_MICROSECOND,
        utc(1970, 1, 1),
        utc(2019, 3, 8, 1, 2, 3, 4),
    ]
    day = times.utc_date(col("x"))
    time = times.time_of_day(col("x"))
    parts = struct(day, times.format_time_of_day(time), times.at_time_of_day(day, time))
    expected = [(ts.date(), f"{ts:%H:%M:%S.%f}", ts) for ts in timestamps]
    assert evaluate(spark, parts, "TIMESTAMP", [*timestamps, None]) == [
        *expected,
        (None,) * 3,
    ]


def test_out_of_range_time_of_day_returns_null(spark):
    x = col("x")
    text_and_timestamp = struct(
        times.format_time_of_day(x), times.at_time_of_day(lit(date(2020, 1, 1)), x)
    )
    invalid_micros = [None, -1, times.MICROS_PER_DAY, 2**63 - 1, -(2**63)]
    assert evaluate(spark, text_and_timestamp, "BIGINT", invalid_micros) == [
        (None, None)
    ] * len(invalid_micros)


def test_local_datetime_handles_dst_transitions(spark):
    zone = "America/New_York"
    transitions = [utc(2020, 3, 8, 7), utc(2020, 11, 1, 6)]
    timestamps = [
        ts + offset
        for ts in transitions
        for offset in (-ONE_MICROSECOND, 0 * ONE_MICROSECOND, timedelta(hours=1))
    ]
    expected = [ts.astimezone(ZoneInfo(zone)).replace(tzinfo=None) for ts in timestamps]
    assert (
        evaluate(
            spark, times.to_local_datetime(col("x"), zone), "TIMESTAMP", timestamps
        )
        == expected
    )
