"""Baseline forecasts that need no trained model, used as benchmarks and fallbacks."""

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, when

from zonecast.functions.times import moment
from zonecast.operators.features import HISTORY
from zonecast.operators.recent import has_history, latest_demand
from zonecast.operators.series import DemandSeries, repartition_by_zone
from zonecast.profiles import WINDOW

WINDOWS_PER_DAY = timedelta(days=1) // WINDOW

HORIZON = timedelta(hours=2) // WINDOW
"""Number of steps in a recursive forecast."""


def recent_mean_forecast(counts: DataFrame, zone_col: str) -> DataFrame:
    """Forecast demand as the mean of each zone's latest four non-empty windows."""
    latest = latest_demand(counts, zone_col).where(has_history())
    return latest.select(zone_col, col("rolling_mean_4").alias("predicted_demand"))


def rolled_mean_forecast(series: DemandSeries, steps: int = HORIZON) -> DataFrame:
    """Forecast recursively with a rolling mean, starting from the grid's last four windows."""
    last_window = series.grid.last
    value_cols = [f"before_{lag}" for lag in range(HISTORY)]
    trailing_counts = (
        F.sum(
            when(
                col("pickup_window") == moment(last_window - lag * WINDOW),
                col("trip_count"),
            )
        )
        for lag in range(HISTORY)
    )
    per_zone = (
        series.counts.where(lit(series.grid.window_count >= HISTORY))
        .groupBy(series.zone)
        .agg(
            *(
                coalesce(count, lit(0.0)).alias(name)
                for name, count in zip(value_cols, trailing_counts)
            )
        )
    )
    for step in range(steps):
        per_zone = per_zone.withColumn(
            f"ahead_{step}", sum(map(col, value_cols[:HISTORY])) / HISTORY
        )
        value_cols.insert(0, f"ahead_{step}")
    predictions = posexplode(array(*reversed(value_cols[:steps]))).alias(
        "index", "predicted_demand"
    )
    step_no = col("index") + 1
    return per_zone.select(series.zone, predictions).select(
        series.zone,
        step_no.alias("step_no"),
        (moment(last_window) + step_no * lit(WINDOW)).alias("forecast_window"),
        "predicted_demand",
    )


def exponential_smoothing_forecast(
    series: DemandSeries, smoothing_level: float = 0.2, smoothing_seasonal: float = 0.1
) -> DataFrame:
    """Forecast each zone's next window using exponential smoothing with daily seasonality.

    The result includes the mean absolute error. Each step depends on the previous one, which window
    functions cannot express, so a task iterates over one zone's counts at a time. A zone has at
    most one row per grid window.
    """
    zone_col, grid = series.zone, series.grid
    # Capture plain values in the closure so executors do not need to import this package.
    first_window = grid.first
    window_count = grid.window_count

    def forecast_zone(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        window_indices = (counts["pickup_window"] - first_window) // WINDOW
        counts_by_index = dict(
            zip(window_indices.tolist(), counts["trip_count"].tolist())
        )
        level = 0.0
        seasonal = [0.0] * WINDOWS_PER_DAY
        total_abs_error = 0.0
        for window_index in range(window_count):
            season_index = window_index % WINDOWS_PER_DAY
            error = (
                counts_by_index.get(window_index, 0) - level - seasonal[season_index]
            )
            level += smoothing_level * error
            seasonal[season_index] += smoothing_seasonal * error
            total_abs_error += abs(error)
        forecast = level + seasonal[window_count % WINDOWS_PER_DAY]
        return pd.DataFrame([(*key, forecast, total_abs_error / window_count)])

    schema = f"{zone_col} {dict(series.counts.dtypes)[zone_col]}, predicted_demand double, mae double"
    forecasts = (
        repartition_by_zone(series)
        .groupBy(zone_col)
        .applyInPandas(forecast_zone, schema)
    )
    forecast_window = (moment(grid.last) + WINDOW).alias("forecast_window")
    return forecasts.select(zone_col, forecast_window, "predicted_demand", "mae")
