"""Tests for time grids, lag features and as-of lookups, on data small enough to verify by hand."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.made_up_tables import make_trip, write_table
from tests.support import to_sorted_tuples
from zonecast.models.training_table import TRAIN_FRACTION
from zonecast.operators.baselines import (
    rolled_mean_forecast,
    exponential_smoothing_forecast,
)
from zonecast.operators.features import build_training_rows
from zonecast.operators.patterns import autocorrelation, weekly_profile
from zonecast.operators.recent import forecast_inputs, with_demand_on_arrival
from zonecast.operators.series import DemandSeries, Grid, densify
from zonecast.plans.baselines import smoothed_zone_forecast
from zonecast.profiles import WINDOW
from zonecast.schemas import TRIP

START = datetime(2024, 1, 1)
COUNTS = [2, 0, 1, 3, 0, 4, 5]
LAGS = ("lag_1", "lag_2", "rolling_mean_4")


def create_series(spark, counts_by_zone, start=START):
    rows = [
        (start + index * WINDOW, zone, count)
        for zone, counts in counts_by_zone.items()
        for index, count in enumerate(counts)
        if count
    ]
    schema = "pickup_window timestamp_ntz, zone_id bigint, trip_count bigint"
    return DemandSeries.compute(spark.createDataFrame(rows, schema), "zone_id")


@settings(database=None, deadline=None)
@given(zones=st.integers(1, 40), windows=st.integers(1, 200))
def test_train_test_split_matches_interpolated_quantile(zones, windows):
    rows = np.repeat(np.arange(windows), zones)
    train, test = Grid(zones, START, windows).split(TRAIN_FRACTION)
    assert train.row_count == (rows <= np.quantile(rows, 0.8)).sum()
    assert train.row_count + test.row_count == len(rows)
    assert test.first == train.last + WINDOW


@settings(database=None, deadline=None)
@given(windows=st.integers(0, 20), minutes=st.integers(-60, 400))
def test_grid_cut_splits_windows_by_start_time(windows, minutes):
    earlier, later = Grid(2, START, windows).cut(START + timedelta(minutes=minutes))
    assert earlier.window_count == sum(15 * index < minutes for index in range(windows))
    assert earlier.window_count + later.window_count == windows


@settings(database=None, deadline=None)
@given(offset=st.integers(0, 700), windows=st.integers(0, 2000))
def test_windows_by_hour_of_week(offset, windows):
    starts = [START + (offset + index) * WINDOW for index in range(windows)]
    expected_counts = Counter(24 * start.weekday() + start.hour for start in starts)
    grid = Grid(1, START + offset * WINDOW, windows)
    assert grid.windows_by_hour_of_week() == [
        expected_counts[hour] for hour in range(168)
    ]


def test_training_lags_are_per_zone_and_exclude_current_window(spark):
    training_df = build_training_rows(
        create_series(spark, {1: COUNTS, 2: [0, 0, 0, 0, 0, 90, 0]})
    )
    assert to_sorted_tuples(
        training_df, "zone_id", "pickup_window", *LAGS, "target"
    ) == [
        (1, START + 4 * WINDOW, 3, 1, 1.5, 4),
        (1, START + 5 * WINDOW, 0, 3, 1.0, 5),
        (2, START + 4 * WINDOW, 0, 0, 0, 90),
        (2, START + 5 * WINDOW, 0, 0, 0, 0),
    ]


def test_short_series_produce_no_rows(spark):
    assert build_training_rows(create_series(spark, {1: [1, 1, 1, 1, 1]})).isEmpty()
    assert rolled_mean_forecast(create_series(spark, {1: [1, 1, 1]})).isEmpty()


@pytest.mark.parametrize(
    ("position", "expected"),
    [(4, []), (5, [(4, 3, 2.5)]), (None, [(5, 4, 3.25)]), (99, [(5, 4, 3.25)])],
)
def test_forecast_lags_skip_empty_windows(spark, position, expected):
    as_of = position and START + position * WINDOW
    inputs = forecast_inputs(create_series(spark, {1: COUNTS}).counts, "zone_id", as_of)
    assert to_sorted_tuples(inputs, *LAGS) == expected


def test_zone_with_insufficient_history_still_sets_default_as_of(spark):
    counts = create_series(spark, {1: COUNTS, 2: [0] * 9 + [1]}).counts
    inputs = forecast_inputs(counts, "zone_id")
    assert to_sorted_tuples(inputs, "zone_id", "as_of", "hour") == [
        (1, START + 9 * WINDOW, 2)
    ]


def test_request_asof_lookup_excludes_open_window(spark):
    window_end = START + 7 * WINDOW
    arrivals = [
        START - WINDOW,
        window_end - timedelta(microseconds=1),
        window_end,
        window_end + 999 * WINDOW,
    ]
    schema = "received_at timestamp_ntz, zone_id bigint"
    requests = spark.createDataFrame([(arrival, 1) for arrival in arrivals], schema)
    result = with_demand_on_arrival(requests, create_series(spark, {1: COUNTS}))
    assert to_sorted_tuples(result, "received_at", "lag_1") == list(
        zip(arrivals, [None, 4, 5, 5])
    )


def test_densify_fills_year_long_gap_without_duplicates(spark):
    windows = 365 * 96
    dense = densify(
        create_series(spark, {1: [3] + [0] * (windows - 2) + [4], 2: [0] * 4096 + [1]})
    )
    distinct_key_count = count_distinct("zone_id", "pickup_window")
    totals = dense.agg(F.count("*"), distinct_key_count, F.sum("trip_count")).first()
    assert totals == (2 * windows, 2 * windows, 8)


def test_constant_demand_has_zero_stddev_and_null_autocorrelation(spark):
    series = create_series(spark, {1: [7] * 8})
    assert to_sorted_tuples(weekly_profile(series), "mean_count", "std_count") == [
        (7, 0),
        (7, 0),
    ]
    assert to_sorted_tuples(autocorrelation(series, [1, 7, 8])) == [
        (1, 1, 7, None),
        (1, 7, 1, None),
        (1, 8, 0, None),
    ]


def test_exponential_smoothing_matches_iterative_reference(spark):
    start, windows = datetime(2024, 1, 1, 5, 45), 300
    samples = np.random.default_rng(3).poisson([[4.0], [0.1]], (2, windows))
    counts = {1: (samples[0] + 1).tolist(), 2: samples[1].tolist()}
    forecast = to_sorted_tuples(
        exponential_smoothing_forecast(create_series(spark, counts, start))
    )
    assert [row[:2] for row in forecast] == [
        (zone, start + windows * WINDOW) for zone in counts
    ]
    for zone, forecast_window, predicted, mae in forecast:
        level, seasonal_terms, errors = 0.0, Counter(), []
        for index, count in enumerate(counts[zone]):
            time_of_day = (start + index * WINDOW).time()
            errors.append(count - level - seasonal_terms[time_of_day])
            level += 0.2 * errors[-1]
            seasonal_terms[time_of_day] += 0.1 * errors[-1]
        assert predicted == pytest.approx(
            level + seasonal_terms[forecast_window.time()]
        )
        assert mae == pytest.approx(np.abs(errors).mean())


def test_smoothed_zone_forecast_matches_hand_computed_values(spark, tmp_path):
    trips = [make_trip(START, 1)] * 10 + [
        make_trip(START + WINDOW, 2),
        make_trip(datetime(2030, 1, 1), 3),
    ]
    write_table(tmp_path / "trips.parquet", TRIP, trips)
    first, second = to_sorted_tuples(smoothed_zone_forecast(spark, str(tmp_path)))
    assert first == (1, START + 2 * WINDOW, pytest.approx(1.6), 6.0)
    assert second == (2, START + 2 * WINDOW, 0.2, 0.5)
