"""Backtest forecast inputs against historical demand."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide

from zonecast.functions.times import moment
from zonecast.operators.features import complete_grid, training_lags
from zonecast.operators.ranking import top_zones_per_window
from zonecast.operators.recent import (
    non_empty_windows,
    forecast_input_history,
    has_history,
    running_demand,
)
from zonecast.operators.series import DemandSeries, zero_filled_count
from zonecast.profiles import WINDOW


def next_window_demand(series: DemandSeries) -> DataFrame:
    """Return ``actual_count`` per non-empty window, keyed by the preceding ``as_of`` window."""
    return series.counts.select(
        (col("pickup_window") - WINDOW).alias("as_of"),
        series.zone,
        col("trip_count").alias("actual_count"),
    )


def count_top_k_hits(series: DemandSeries) -> DataFrame:
    """Count, per window, the top-k zones by rolling mean that are in the next window's top k."""
    join_keys = ["as_of", series.zone]
    predicted = top_zones_per_window(
        forecast_input_history(series), series.zone, "rolling_mean_4"
    )
    actual = top_zones_per_window(
        next_window_demand(series), series.zone, "actual_count"
    )
    overlap = (
        predicted.select(*join_keys, lit(True).alias("predicted"))
        .join(actual.select(*join_keys, lit(True).alias("actual")), join_keys, "full")
        .groupBy("as_of")
        .agg(
            count("predicted").alias("predicted_zones"),
            count("actual").alias("actual_zones"),
            count_if(col("predicted") & col("actual")).alias("hits"),
        )
    )
    return (
        non_empty_windows(series)
        .filter(col("as_of") < moment(series.grid.last))
        .join(overlap, "as_of", "left")
        .fillna(0)
        .withColumn("hit_rate", try_divide("hits", "actual_zones"))
    )


def lag_skew(series: DemandSeries) -> DataFrame:
    """Measure the training-serving skew of the lag features for each zone."""
    training_lag_cols = training_lags(series.zone)
    lag_diffs = (
        running_demand(series)
        .withColumn("trip_count", zero_filled_count())
        .withColumns(
            {
                "lag_1_gap": col("lag_1") - training_lag_cols["lag_1"],
                "rolling_gap": col("rolling_mean_4")
                - training_lag_cols["rolling_mean_4"],
            }
        )
        .filter(complete_grid(series).contains("pickup_window") & has_history())
    )
    return lag_diffs.groupBy(series.zone).agg(
        count("*").alias("compared_rows"),
        count_if(col("lag_1_gap") != 0).alias("lag_1_differs"),
        avg("lag_1_gap").alias("mean_lag_1_gap"),
        avg("rolling_gap").alias("mean_rolling_gap"),
    )
