"""Batch inference and backtesting with a saved model. These jobs never train a model."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from zonecast.functions.times import Period, moment
from zonecast.jobs.ingest import parse_export
from zonecast.models.evaluation import ErrorMetrics, error_metric_columns
from zonecast.models.serving import (
    UNKNOWN_ZONE,
    answer_requests,
    forecast_zones,
    backtest_forecasts,
)
from zonecast.models.store import ModelStore
from zonecast.operators.demand import (
    booking_pickups,
    bookings_as_of,
    count_demand,
    trip_pickups,
    window_end,
)
from zonecast.operators.ranking import TABLE_SIZE, chart_series, rank_zones
from zonecast.operators.recent import (
    forecast_inputs,
    has_history,
    latest_demand,
    select_forecastable_zones,
)
from zonecast.operators.series import DemandSeries
from zonecast.operators.zones import label_zones, unknown_zone_message
from zonecast.profiles import TRIP_PERIOD, Profile
from zonecast.schemas import BOOKING, RECENT_DEMAND
from zonecast.sources import storage
from zonecast.sources.records import read_bookings, read_requests, read_trips
from zonecast.sources.workspace import materialize
from zonecast.sources.zone_lookup import read_zone_lookup

logger = logging.getLogger(__name__)

FORECAST = "forecast"
SHORT_HISTORY = "short_history"

_FORECAST_COLUMNS = ("as_of", *RECENT_DEMAND, "predicted_demand", "rank")


def score_requests(
    spark: SparkSession, profile: Profile, source: str, model: str, output: str
) -> DataFrame:
    """Score logged prediction requests.

    ``answers`` is partitioned by outcome, so rejected requests are stored separately with a reason.
    """
    served_model = ModelStore(spark, model).load()
    responses = answer_requests(read_requests(spark, source), served_model, profile)
    return storage.write_table(responses, storage.join(output, "answers"), "outcome")


def list_zones(spark: SparkSession, model: str) -> DataFrame:
    """List the zone names in the served booking model's dictionary, ordered by zone ID."""
    dictionary = ModelStore(spark, model).dictionary()
    if dictionary is None:
        raise ValueError(
            f"the model at {model} takes numeric zones and has no dictionary"
        )
    return dictionary.orderBy("zone_id")


def forecast_trips(
    spark: SparkSession,
    source: str,
    zones: str,
    model: str,
    output: str,
    as_of: datetime | None = None,
    start: datetime = TRIP_PERIOD.start,
    end: datetime = TRIP_PERIOD.end,
) -> DataFrame:
    """Forecast, label and rank all trip zones for the window after ``as_of`` (default: the latest).

    The top 20 are written to ``top_zones``, and the top 15 to ``chart``.
    """
    period = Period(start, min(end, window_end(as_of)) if as_of else end)
    counts = count_demand(trip_pickups(read_trips(spark, source), period), "zone_id")
    forecast = _predict_demand(
        forecast_inputs(counts, "zone_id", as_of), ModelStore(spark, model)
    )
    ranked = label_zones(
        rank_zones(forecast, "zone_id"), read_zone_lookup(spark, zones)
    )
    _write_top_zones(ranked, ("zone_id", "zone_name", "borough"), output)
    return ranked.select("zone_id", "zone_name", "borough", *_FORECAST_COLUMNS)


def forecast_bookings(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Forecast and rank all named zones for the window after ``as_of`` (default: the latest).

    The top 20 are written to ``top_zones``, and the top 15 to ``chart``. Zones unseen in training
    cannot be forecast; they are written to ``rejected`` with their features and the reason.
    """
    bookings = read_bookings(spark, source)
    bookings = bookings_as_of(bookings, as_of) if as_of else bookings
    counts = count_demand(booking_pickups(bookings), "zone_name")
    features = forecast_inputs(counts, "zone_name", as_of)
    forecast = materialize(_predict_demand(features, ModelStore(spark, model)))
    storage.overwrite_writer(_find_unknown_zones(forecast)).parquet(
        storage.join(output, "rejected")
    )
    return _rank_named_zones(forecast, output).select("zone_name", *_FORECAST_COLUMNS)


def forecast_with_exports(
    spark: SparkSession,
    bookings: str,
    source: str,
    model: str,
    output: str,
    as_of: datetime,
) -> DataFrame:
    """Add raw exports to past bookings and forecast the window after ``as_of``, without training.

    Every zone with demand up to ``as_of`` is returned with an ``outcome``. Zones with fewer than
    four non-empty windows, or unseen in training, get no forecast and are written to ``rejected``
    with the reason. The top 20 go to ``top_zones``, and malformed export lines to ``quarantine``.
    """
    exported = parse_export(spark, source, output).select(*BOOKING)
    history = bookings_as_of(
        read_bookings(spark, bookings).unionByName(exported), as_of
    )
    counts = count_demand(booking_pickups(history), "zone_name")
    latest = materialize(latest_demand(counts, "zone_name"))
    features = select_forecastable_zones(latest, moment(as_of))
    forecast = materialize(_predict_demand(features, ModelStore(spark, model)))
    unknown_zones = _find_unknown_zones(forecast).withColumn(
        "outcome", lit(UNKNOWN_ZONE)
    )
    short_history_zones = latest.filter(~has_history()).select(
        "zone_name",
        moment(as_of).alias("as_of"),
        lit("Fewer than four windows with demand").alias("reason"),
        lit(SHORT_HISTORY).alias("outcome"),
    )
    rejected = unknown_zones.unionByName(short_history_zones, allowMissingColumns=True)
    rejected = storage.write_table(rejected, storage.join(output, "rejected"))
    ranked = _rank_named_zones(forecast, output).withColumn("outcome", lit(FORECAST))
    return ranked.unionByName(rejected, allowMissingColumns=True).select(
        "zone_name", "as_of", "outcome", *RECENT_DEMAND, "predicted_demand", "rank"
    )


def backtest_trips(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    start: datetime = TRIP_PERIOD.start,
    end: datetime = TRIP_PERIOD.end,
) -> DataFrame:
    """Backtest the all-zone forecast after the training period, writing results to ``backtest``.

    MAE, RMSE and other error metrics are written to ``errors`` as a single row.
    """
    counts = count_demand(
        trip_pickups(read_trips(spark, source), Period(start, end)), "zone_id"
    )
    return _backtest(counts, "zone_id", ModelStore(spark, model), output)


def backtest_bookings(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Backtest the named-zone forecast after the training period, writing results to ``backtest``.

    MAE, RMSE and other error metrics are written to ``errors`` as a single row. Zones unseen in
    training have no prediction and are excluded from the metrics.
    """
    counts = count_demand(booking_pickups(read_bookings(spark, source)), "zone_name")
    return _backtest(counts, "zone_name", ModelStore(spark, model), output)


def _backtest(
    counts: DataFrame, zone_col: str, store: ModelStore, output: str
) -> DataFrame:
    served_model = store.load()
    forecasts = backtest_forecasts(DemandSeries.compute(counts, zone_col), served_model)
    stored = storage.write_table(forecasts, storage.join(output, "backtest"))
    scored = stored.filter(isnotnull("predicted_demand")).select(
        col("predicted_demand").alias("prediction"), col("actual_count").alias("target")
    )
    metrics = storage.write_table(
        scored.agg(*error_metric_columns(served_model)), storage.join(output, "errors")
    )
    logger.info("Replayed forecasts: %s", ErrorMetrics(**metrics.first().asDict()))
    return stored


def _predict_demand(features: DataFrame, store: ModelStore) -> DataFrame:
    """Forecast with the served model. No model is required if no zone has enough history."""
    version = store.served_version()
    if version is None and features.isEmpty():
        return features.withColumn("predicted_demand", lit(None).cast("double"))
    return forecast_zones(features, store.load(version))


def _find_unknown_zones(forecast: DataFrame) -> DataFrame:
    return forecast.filter(isnull("predicted_demand")).select(
        "zone_name", "as_of", *RECENT_DEMAND, unknown_zone_message().alias("reason")
    )


def _rank_named_zones(forecast: DataFrame, output: str) -> DataFrame:
    ranked = rank_zones(forecast.filter(isnotnull("predicted_demand")), "zone_name")
    _write_top_zones(ranked, ("zone_name",), output)
    return ranked


def _write_top_zones(
    ranked: DataFrame, zone_cols: tuple[str, ...], output: str
) -> None:
    top_zones = (
        ranked.orderBy("rank")
        .limit(TABLE_SIZE)
        .select("rank", *zone_cols, "predicted_demand")
    )
    stored = storage.write_table(top_zones, storage.join(output, "top_zones"))
    storage.overwrite_writer(chart_series(stored)).parquet(
        storage.join(output, "chart")
    )
