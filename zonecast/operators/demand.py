"""Count pickups per zone and window.

Demand includes every request. Cancelled rides, refunds and duplicate records all count, because
supply is planned for requested rides rather than completed ones.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from zonecast.functions.times import (
    EPOCH,
    Period,
    format_window_label,
    parse_booking_time,
    window_start,
)
from zonecast.profiles import WINDOW
from zonecast.sources.workspace import materialize


def trip_pickups(trips: DataFrame, period: Period | None = None) -> DataFrame:
    """Return trips with ``pickup_ts`` and ``zone_id`` columns, optionally filtered to a period."""
    pickups = trips.withColumnsRenamed(
        {"tpep_pickup_datetime": "pickup_ts", "pulocationid": "zone_id"}
    )
    return pickups.filter(period.contains("pickup_ts")) if period else pickups


def booking_pickups(bookings: DataFrame) -> DataFrame:
    """Return all bookings with ``zone_name`` and ``pickup_ts`` (null if it cannot be parsed)."""
    pickup_ts = parse_booking_time(col("booking_date"), col("booking_time"))
    renamed = bookings.withColumnRenamed("pickup_location", "zone_name")
    return renamed.withColumn("pickup_ts", pickup_ts)


def bookings_as_of(bookings: DataFrame, as_of: datetime) -> DataFrame:
    """Filter out bookings after the window containing ``as_of``, using predicate pushdown.

    Valid date and time strings sort chronologically, so no parsing is needed.
    """
    cutoff_date, cutoff_time = (
        window_end(as_of).isoformat(timespec="minutes").split("T")
    )
    date = col("booking_date")
    return bookings.filter(
        (date <= cutoff_date)
        & ((date < cutoff_date) | (col("booking_time") < cutoff_time))
    )


def window_end(timestamp: datetime) -> datetime:
    """Return the end of the window containing ``timestamp``."""
    return timestamp - (timestamp - EPOCH) % WINDOW + WINDOW


def pickup_window(length: timedelta = WINDOW) -> Column:
    """Round ``pickup_ts`` down to the start of its window."""
    return window_start("pickup_ts", length).alias("pickup_window")


def count_demand_with_null_windows(
    pickups: DataFrame, zone_col: str, *group_cols: str, length: timedelta = WINDOW
) -> DataFrame:
    """Like :func:`count_demand`, but null timestamps produce a null window with count 0.

    This lets a single scan return both the counts and every zone in the input.
    """
    return (
        pickups.filter(col(zone_col).isNotNull())
        .groupBy(pickup_window(length), zone_col, *group_cols)
        .agg(count("pickup_ts").alias("trip_count"))
    )


def count_demand(
    pickups: DataFrame, zone_col: str, *group_cols: str, length: timedelta = WINDOW
) -> DataFrame:
    """Compute ``trip_count`` per non-empty ``pickup_window`` and zone.

    Rows with a null timestamp or zone are dropped. This is the only step that processes every
    record. Partial aggregation runs before the shuffle, and even the busiest zone ends up with at
    most one row per window.
    """
    return count_demand_with_null_windows(
        pickups, zone_col, *group_cols, length=length
    ).filter(col("trip_count") > 0)


def selectable_windows(pickups: DataFrame, zone_col: str) -> DataFrame:
    """Return the labelled windows a forecast can start from, flagging the latest as the default."""
    windows = materialize(
        pickups.filter(col(zone_col).isNotNull()).select(pickup_window()).distinct()
    )
    latest_window = windows.select(F.max("pickup_window")).scalar()
    return windows.dropna().select(
        "pickup_window",
        format_window_label(col("pickup_window")).alias("window_label"),
        (col("pickup_window") == latest_window).alias("is_default"),
    )
