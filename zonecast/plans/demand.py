"""Queries that aggregate demand and compute descriptive statistics."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs.deliveries import merge_deliveries
from zonecast.operators import patterns
from zonecast.operators.baselines import WINDOWS_PER_DAY
from zonecast.operators.demand import selectable_windows
from zonecast.operators.series import densify
from zonecast.plans.tables import Tables, union_datasets
from zonecast.profiles import BOOKINGS, TRIPS
from zonecast.sources.workspace import new_scratch_folder

MIN_GAP_WINDOWS = 4
LAGS = (1, 2, 3, 4, WINDOWS_PER_DAY, 7 * WINDOWS_PER_DAY)
DEMAND_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def trip_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup zone and non-empty 15-minute window in the modelling period."""
    return Tables(spark, data_dir).counts(TRIPS)


def booking_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booking requests of any status per zone name and non-empty 15-minute window."""
    return Tables(spark, data_dir).counts(BOOKINGS)


def dense_trip_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a zero-filled time series of trip counts for every observed zone."""
    return densify(Tables(spark, data_dir).series(TRIPS))


def dense_booking_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a zero-filled time series of booking counts for every observed zone name."""
    return densify(Tables(spark, data_dir).series(BOOKINGS))


def available_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's selectable as-of windows for forecasting and flag the default."""
    tables = Tables(spark, data_dir)
    windows = union_datasets(
        lambda profile: selectable_windows(tables.pickups(profile), profile.zone)
    )
    return windows.orderBy("dataset", "pickup_window")


def merge_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries, including late-arriving trips, and return the stored demand table."""
    return merge_deliveries(
        spark, Tables(spark, data_dir).path("trips"), new_scratch_folder(spark)
    )


def zone_demand_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of an hour or more without trips, during which a zone's forecast goes stale."""
    return patterns.demand_gaps(Tables(spark, data_dir).series(TRIPS), MIN_GAP_WINDOWS)


def requested_vs_completed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking completion rate per zone and day."""
    return patterns.daily_completion(Tables(spark, data_dir).pickups(BOOKINGS))


def borough_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, active zone count and busiest zone per borough and hour."""
    tables = Tables(spark, data_dir)
    return patterns.borough_hours(tables.pickups(TRIPS), tables.zone_lookup())


def zone_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of each booking zone's demand by weekday and hour."""
    return patterns.weekly_profile(Tables(spark, data_dir).series(BOOKINGS))


def demand_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip zone's demand autocorrelation at lags from 15 minutes to one week."""
    return patterns.autocorrelation(Tables(spark, data_dir).series(TRIPS), LAGS)


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-window demand in each booking zone, for supply planning."""
    return patterns.demand_quantiles(
        Tables(spark, data_dir).series(BOOKINGS), DEMAND_QUANTILES
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per booking zone."""
    return patterns.distinct_customers(Tables(spark, data_dir).pickups(BOOKINGS))
