"""Queries that forecast and rank without a fitted model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonecast.models.evaluation import baseline_errors
from zonecast.operators.backtests import count_top_k_hits
from zonecast.operators.baselines import (
    recent_mean_forecast,
    rolled_mean_forecast,
    exponential_smoothing_forecast,
)
from zonecast.operators.ranking import chart_series, top_zones, top_zones_per_window
from zonecast.operators.recent import forecast_input_history
from zonecast.operators.zones import label_zones
from zonecast.plans.tables import Tables, save_result
from zonecast.profiles import BOOKINGS, TRIPS
from zonecast.sources.workspace import materialize


def top_trip_zones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top 20 trip zones by next-window demand, predicted from the recent mean."""
    return _materialize_and_save_chart(
        _get_top_trip_zones(Tables(spark, data_dir)), output
    )


def top_trip_zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 trip zones by recent mean, as names and values for a bar chart."""
    return chart_series(_get_top_trip_zones(Tables(spark, data_dir)))


def ranked_booking_zones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top 20 booking zones by next-window demand, predicted from the recent mean."""
    forecast = recent_mean_forecast(
        Tables(spark, data_dir).counts(BOOKINGS), "zone_name"
    )
    return _materialize_and_save_chart(top_zones(forecast, "zone_name"), output)


def booking_top_zones_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top 20 booking zones by recent mean for every selectable window."""
    history = forecast_input_history(Tables(spark, data_dir).series(BOOKINGS))
    rankings = top_zones_per_window(history, "zone_name", "rolling_mean_4").select(
        "as_of", "rank", "zone_name", col("rolling_mean_4").alias("predicted_demand")
    )
    return save_result(rankings, output, "booking_rankings")


def top_zone_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per window, the predicted top 20 trip zones in the next window's actual top 20."""
    return count_top_k_hits(Tables(spark, data_dir).series(TRIPS))


def trip_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors of four baseline predictors to benchmark the trip model."""
    return baseline_errors(Tables(spark, data_dir).series(TRIPS))


def booking_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors of four baseline predictors to benchmark the booking model."""
    return baseline_errors(Tables(spark, data_dir).series(BOOKINGS))


def recursive_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two hours ahead per booking zone by recursively applying the four-window mean."""
    return rolled_mean_forecast(Tables(spark, data_dir).series(BOOKINGS))


def smoothed_zone_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each trip zone's next window using exponential smoothing with daily seasonality."""
    return exponential_smoothing_forecast(Tables(spark, data_dir).series(TRIPS))


def _get_top_trip_zones(tables: Tables) -> DataFrame:
    ranked_zones = top_zones(
        recent_mean_forecast(tables.counts(TRIPS), "zone_id"), "zone_id"
    )
    labelled = label_zones(ranked_zones, tables.zone_lookup())
    return labelled.select(
        "zone_id", "zone_name", "borough", "predicted_demand", "rank"
    )


def _materialize_and_save_chart(
    ranked_zones: DataFrame, output: str | None
) -> DataFrame:
    """Materialize and return the ranking, saving its top zones as the ``chart`` series."""
    ranked_zones = materialize(ranked_zones)
    save_result(chart_series(ranked_zones), output, "chart")
    return ranked_zones
