"""Queries that build model features for training and forecasting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, when

from zonecast.functions.times import Period
from zonecast.jobs.deliveries import refresh_training_table
from zonecast.operators.backtests import lag_skew
from zonecast.operators.demand import (
    booking_pickups,
    bookings_as_of,
    count_demand,
    trip_pickups,
    window_end,
)
from zonecast.operators.features import TRAINING_VALUES, build_lag_features
from zonecast.operators.recent import (
    forecast_input_history,
    forecast_inputs,
    with_demand_on_arrival,
)
from zonecast.operators.requests import validate_requests
from zonecast.plans.tables import Tables, save_result
from zonecast.profiles import BOOKINGS, TRIP_PERIOD, TRIPS
from zonecast.schemas import DELIVERED_TRIP, RECENT_DEMAND
from zonecast.sources.records import read_trips
from zonecast.sources.workspace import new_scratch_folder

TRIP_AS_OF = datetime(2024, 1, 10, 18)
BOOKING_AS_OF = datetime(2025, 1, 20, 9)

_REQUEST_FEATURE_COLUMNS = ("last_window", "hour", "day_of_week", *RECENT_DEMAND)


def trip_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar, lag and rolling mean features to the dense trip series; keep warm-up rows."""
    return build_lag_features(Tables(spark, data_dir).series(TRIPS)).drop("target")


def trip_training_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the trip model's training table from rows with complete features and a target."""
    return save_result(
        Tables(spark, data_dir).training_table(TRIPS).rows, output, "trip_training"
    )


def booking_training_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the booking model's complete feature rows, with zone codes and a train/holdout flag."""
    output = output or new_scratch_folder(spark)
    table = Tables(spark, data_dir).training_table(BOOKINGS)
    train, _ = table.split()
    df = table.rows.join(
        save_result(table.dictionary, output, "zone_dictionary"), "zone_id"
    ).select(
        "pickup_window",
        "zone_name",
        "zone_id",
        "trip_count",
        "hour",
        "day_of_week",
        *RECENT_DEMAND,
        "target",
        train.grid.contains("pickup_window").alias("is_train"),
    )
    return save_result(df, output, "booking_training")


def trip_time_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the row count, time range and mean target of the trip training and holdout sets."""
    table = Tables(spark, data_dir).training_table(TRIPS)
    train, _ = table.split()
    split_name = when(train.grid.contains("pickup_window"), "train").otherwise("test")
    splits = save_result(
        table.rows.withColumn("split_name", split_name),
        output,
        "trip_sets",
        "split_name",
    )
    return splits.groupBy("split_name").agg(
        count("*").alias("row_count"),
        F.min("pickup_window").alias("first_window"),
        F.max("pickup_window").alias("last_window"),
        avg("target").alias("mean_target"),
    )


def refresh_trip_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table rows inserted or updated by the latest trip delivery."""
    source = Tables(spark, data_dir).path("trips")
    output = new_scratch_folder(spark)
    latest_date = (
        read_trips(spark, source, DELIVERED_TRIP).agg(F.max("delivered_on")).first()[0]
    )
    refresh_training_table(spark, source, output, delivered_before=latest_date)
    changes = refresh_training_table(spark, source, output)
    return changes.select("pickup_window", "zone_id", "change_kind", *TRAINING_VALUES)


def trip_asof_features(
    spark: SparkSession, data_dir: str, as_of: datetime = TRIP_AS_OF
) -> DataFrame:
    """Build prediction request features for every trip zone as of the given window."""
    period = Period(TRIP_PERIOD.start, min(TRIP_PERIOD.end, window_end(as_of)))
    counts = count_demand(
        trip_pickups(Tables(spark, data_dir).trips(), period), "zone_id"
    )
    return forecast_inputs(counts, "zone_id", as_of).select(
        "zone_id", *_REQUEST_FEATURE_COLUMNS
    )


def booking_asof_features(
    spark: SparkSession, data_dir: str, as_of: datetime = BOOKING_AS_OF
) -> DataFrame:
    """Build prediction request features for every booking zone as of the given window."""
    bookings = bookings_as_of(Tables(spark, data_dir).bookings(), as_of)
    counts = count_demand(booking_pickups(bookings), "zone_name")
    return forecast_inputs(counts, "zone_name", as_of).select(
        "zone_name", *_REQUEST_FEATURE_COLUMNS
    )


def trip_asof_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill forecast features for every trip zone and selectable window."""
    history = forecast_input_history(Tables(spark, data_dir).series(TRIPS))
    return save_result(history, output, "trip_feature_history")


def request_asof_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up recent demand as of each trip request's arrival, so callers need not supply it."""
    tables = Tables(spark, data_dir)
    requests = validate_requests(tables.requests(TRIPS).read(), {"zone_id": "bigint"})
    enriched = with_demand_on_arrival(
        requests.dropna(subset="zone_id"), tables.series(TRIPS)
    )
    return enriched.select("request_id", "zone_id", "last_window", *RECENT_DEMAND)


def feature_skew_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in the lag features of each trip zone."""
    return lag_skew(Tables(spark, data_dir).series(TRIPS))
