"""Incrementally update each zone's forecast features without a watermark.

The feature table holds all state: the latest four windows per zone. An evicted window can never
re-enter the latest four, so results stay exact however late messages arrive. Batches are
pre-aggregated before being merged into the state; grouped state functions would instead cause skew
by routing every message for a hot zone through one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from zonecast.operators.demand import count_demand
from zonecast.operators.recent import RECENT_WINDOWS_TYPE, latest_demand
from zonecast.profiles import Profile
from zonecast.schemas import RECENT_DEMAND
from zonecast.sources.keyed_table import KeyedTable


def feature_table(spark: SparkSession, path: str, profile: Profile) -> KeyedTable:
    """Return the per-zone feature table. The rolling mean is null until a zone has four windows."""
    fields = {
        profile.zone: profile.zone_type,
        "recent_windows": RECENT_WINDOWS_TYPE,
        "last_window": "timestamp_ntz",
        **RECENT_DEMAND,
    }
    return KeyedTable(
        spark, path, fields, [profile.zone], fold=2, levels=1, expire=True
    )


def forecast_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the current forecast for each trip zone."""
    zone_fields = {"zone_id": "bigint", "zone_name": "string", "borough": "string"}
    fields = {
        **zone_fields,
        "as_of": "timestamp_ntz",
        **RECENT_DEMAND,
        "predicted_demand": "double",
    }
    return KeyedTable(spark, path, fields, ["zone_id"], expire=True)


def absorb_pickups(features: KeyedTable, pickups: DataFrame, label: str) -> None:
    """Merge a batch of pickups into the stored window counts and upsert the zones that changed."""
    (zone_col,) = features.keys
    state = features.read().select(zone_col, "recent_windows")
    counts = (
        count_demand(pickups, zone_col)
        .unionByName(state.select(zone_col, inline("recent_windows")))
        .groupBy("pickup_window", zone_col)
        .agg(F.sum("trip_count").alias("trip_count"))
    )
    features.upsert(
        latest_demand(counts, zone_col).join(state, state.columns, "left_anti"), label
    )
