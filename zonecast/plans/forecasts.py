"""Queries that run inference with saved models, training a model first if none is saved."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from zonecast.jobs import forecast
from zonecast.jobs.end_to_end import forecast_export
from zonecast.models.boosting import NotEnoughHistory
from zonecast.models.serving import UNKNOWN_ZONE, forecast_recursively
from zonecast.plans.tables import Tables
from zonecast.profiles import BOOKINGS, TRIPS, Profile
from zonecast.schemas import RECENT_DEMAND
from zonecast.sources.workspace import new_scratch_folder

NEW_EXPORTS_AS_OF = datetime(2025, 2, 10, 18)


def score_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip request, or set its outcome to "invalid" if it fails validation."""
    return _answers(Tables(spark, data_dir), TRIPS).select(
        "request_id", "outcome", TRIPS.answer
    )


def score_booking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each booking request; invalid bodies and unknown zone names get no prediction."""
    detail = when(col("outcome") == UNKNOWN_ZONE, col("reason")).alias("detail")
    predictions = _answers(Tables(spark, data_dir), BOOKINGS)
    return predictions.select(
        "request_id", "outcome", "zone_name", detail, BOOKINGS.answer
    )


def forecast_trip_zones(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Forecast the next 15 minutes of trips per zone with enough history, labelled and ranked."""
    tables = Tables(spark, data_dir)
    return forecast.forecast_trips(
        spark,
        source=tables.path("trips"),
        zones=tables.path("taxi_zones"),
        model=_train_model_if_possible(tables, TRIPS),
        output=output or new_scratch_folder(spark),
        as_of=as_of,
    )


def forecast_booking_zones(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Forecast the next 15 minutes of bookings per zone with enough history, and rank the zones."""
    tables = Tables(spark, data_dir)
    model_path = _train_model_if_possible(tables, BOOKINGS)
    output = output or new_scratch_folder(spark)
    return forecast.forecast_bookings(
        spark, tables.path("bookings"), model_path, output, as_of
    )


def export_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate model on the raw booking exports and return its ranked forecast."""
    source = Tables(spark, data_dir).path("booking_export_lines")
    return forecast_export(spark, source, new_scratch_folder(spark)).select(
        "zone_name", "as_of", *RECENT_DEMAND, "train_rows", "predicted_demand", "rank"
    )


def forecast_from_new_exports(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NEW_EXPORTS_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Forecast with the saved model after adding the new exports to the bookings.

    Zones that cannot be forecast are returned with a reason.
    """
    tables = Tables(spark, data_dir)
    return forecast.forecast_with_exports(
        spark,
        bookings=tables.path("bookings"),
        source=tables.path("booking_export_lines"),
        model=_train_model_if_possible(tables, BOOKINGS),
        output=output or new_scratch_folder(spark),
        as_of=as_of,
    )


def trip_forecast_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest trip zone forecasts against actuals for every window after the training period."""
    tables = Tables(spark, data_dir)
    model_path = tables.saved_model(TRIPS).path
    output = output or new_scratch_folder(spark)
    return forecast.backtest_trips(spark, tables.path("trips"), model_path, output)


def booking_forecast_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest booking zone forecasts against actuals for each window after the training period."""
    tables = Tables(spark, data_dir)
    model_path = tables.saved_model(BOOKINGS).path
    output = output or new_scratch_folder(spark)
    return forecast.backtest_bookings(
        spark, tables.path("bookings"), model_path, output
    )


def recursive_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two hours ahead per trip zone by feeding the model's predictions back as lags."""
    tables = Tables(spark, data_dir)
    return forecast_recursively(tables.counts(TRIPS), tables.saved_model(TRIPS).load())


def _train_model_if_possible(tables: Tables, profile: Profile) -> str:
    """Return the model path, training if needed. No model is saved if history is insufficient."""
    try:
        return tables.saved_model(profile).path
    except NotEnoughHistory:
        return tables.model_store(profile).path


def _answers(tables: Tables, profile: Profile) -> DataFrame:
    return forecast.score_requests(
        tables.spark,
        profile,
        source=tables.requests(profile).path,
        model=tables.saved_model(profile).path,
        output=new_scratch_folder(tables.spark),
    )
