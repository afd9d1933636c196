"""Tests for wall-clock time expressions, run in a DST time zone to expose unintended conversions."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, unix_seconds, when

from tests.made_up_tables import DST_GAP_TIME
from tests.support import evaluate
from zonecast.functions import times

pytestmark = pytest.mark.usefixtures("daylight_saving")


def test_windows_are_start_inclusive_and_end_exclusive(spark):
    cases = {
        datetime(2024, 1, 1, 0, 14, 59, 999999): datetime(2024, 1, 1),
        datetime(2024, 1, 1, 0, 15): datetime(2024, 1, 1, 0, 15),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 45),
        DST_GAP_TIME: DST_GAP_TIME,
        None: None,
    }
    start = times.window_start("value", timedelta(minutes=15))
    assert evaluate(spark, start, "timestamp_ntz", cases) == cases


def test_parse_event_time_requires_valid_complete_timestamps(spark):
    cases = {
        "2024-03-10 02:30:00": DST_GAP_TIME,
        "2024-02-29 23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500000),
        "2024-02-29 23:59:59.9999999": datetime(2024, 2, 29, 23, 59, 59, 999999),
    }
    cases |= dict.fromkeys(
        ["2023-02-29 10:00:00", "2024-01-01 24:00:00", "2024-01-01 10:00:60"]
    )
    cases |= dict.fromkeys(
        ["2024-01-01 10:00", "2024-01-01 10:00:00Z", "2024-01-01 10:00:00\n"]
    )
    cases |= dict.fromkeys(
        ["2024-01-01 10:00:00.", "2024-1-1 10:00:00", "now", "", None]
    )
    assert (
        evaluate(spark, times.parse_event_time(col("value")), "string", cases) == cases
    )


def test_format_event_time_matches_python_str(spark):
    values = [DST_GAP_TIME, datetime(1, 1, 1), datetime(9999, 12, 31, 23, 59, 59)]
    values += [datetime(1969, 1, 1, 0, 0, 7, micros) for micros in (1, 120000, 999999)]
    formatted = evaluate(
        spark, times.format_event_time(col("value")), "timestamp_ntz", values
    )
    assert formatted == {value: str(value) for value in values}


def test_week_starts_on_monday(spark):
    days = [datetime(2024, 1, day, 23, 59) for day in range(1, 8)]
    calendar = times.calendar_fields(col("value"))
    fields = array(*calendar.values(), times.weekend_flag(calendar["day_of_week"]))
    expected = {day: [23, index, int(index >= 5)] for index, day in enumerate(days)}
    assert evaluate(spark, fields, "timestamp_ntz", days) == expected


def test_stream_clock_round_trips_and_stays_after_unix_epoch(spark):
    values = [datetime(1, 1, 1), DST_GAP_TIME, datetime(9999, 12, 31, 23, 59, 59)]
    instant = times.to_stream_clock(col("value"))
    round_tripped = when(unix_seconds(instant) > 0, times.from_stream_clock(instant))
    assert evaluate(spark, round_tripped, "timestamp_ntz", values) == dict(
        zip(values, values)
    )
