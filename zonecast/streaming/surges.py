"""Alerts for windows in which live demand is far above its baseline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, hour

from zonecast.functions.times import Period
from zonecast.operators.demand import trip_pickups
from zonecast.operators.zones import label_zones
from zonecast.profiles import WINDOW
from zonecast.sources.keyed_table import KeyedTable

# A surge exceeds three times the baseline plus a margin, so a single trip never triggers an alert.
SURGE_FACTOR = 3
SURGE_MARGIN = 1


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alert table, keyed by window and zone."""
    fields = {
        "window_start": "timestamp_ntz",
        "zone_id": "bigint",
        "zone_name": "string",
        "borough": "string",
        "trip_count": "bigint",
        "usual_count": "double",
    }
    return KeyedTable(spark, path, fields, ["window_start", "zone_id"], expire=True)


def compute_baseline_demand(trips: DataFrame, period: Period) -> DataFrame:
    """Compute mean trips per window for each zone and hour of day, over a period of whole days."""
    windows_per_hour_of_day = (period.end - period.start).days * (
        timedelta(hours=1) // WINDOW
    )
    return (
        trip_pickups(trips, period)
        .groupBy("zone_id", hour("pickup_ts").alias("hour"))
        .agg((count("*") / windows_per_hour_of_day).alias("usual_count"))
    )


def surge_alerts(
    demand: DataFrame, baseline: DataFrame, zone_lookup: DataFrame
) -> DataFrame:
    """Return the counts above the surge threshold, enriched with zone labels.

    Counts only increase, so alerts are never retracted.
    """
    surges = (
        demand.withColumn("hour", hour("pickup_window"))
        .join(baseline, ["zone_id", "hour"], "left")
        .fillna(0.0, "usual_count")
        .filter(col("trip_count") > SURGE_FACTOR * col("usual_count") + SURGE_MARGIN)
    )
    return label_zones(surges, zone_lookup).withColumnRenamed(
        "pickup_window", "window_start"
    )
