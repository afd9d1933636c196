"""Live demand: stateful counts per zone and window, finalized by a watermark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window

from zonecast.functions.times import format_duration, from_stream_clock, to_stream_clock
from zonecast.operators.events import decode_pickups
from zonecast.profiles import Profile
from zonecast.schemas import Fields
from zonecast.sources.keyed_table import KeyedTable


def count_fields(profile: Profile) -> Fields:
    """Return the output schema of :func:`live_counts`."""
    return {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        profile.event_zone: profile.event_fields[profile.event_zone],
        profile.live_count: "bigint",
    }


def count_table(spark: SparkSession, path: str, profile: Profile) -> KeyedTable:
    """Return the table of counts, keyed by window and zone."""
    keys = ["window_start", profile.event_zone]
    return KeyedTable(spark, path, count_fields(profile), keys, expire=True)


def live_counts(
    messages: DataFrame, profile: Profile, **extra_aggs: Column
) -> DataFrame:
    """Count messages with a pickup time per window and zone. Null zones form their own group.

    On a stream, a window's state is evicted once the maximum pickup time passes the window end by
    ``profile.lateness``, and later messages for that window are dropped. The watermark has no
    effect on batch input. ``extra_aggs`` adds named aggregate columns.
    """
    return (
        decode_pickups(messages, profile)
        .withColumn("event_time", to_stream_clock(col("pickup_ts")))
        .withWatermark("event_time", format_duration(profile.lateness))
        .groupBy(
            window("event_time", format_duration(profile.live_window)),
            profile.event_zone,
        )
        .agg(
            F.count("*").alias(profile.live_count),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .select(
            from_stream_clock(col("window.start")).alias("window_start"),
            from_stream_clock(col("window.end")).alias("window_end"),
            profile.event_zone,
            profile.live_count,
            *extra_aggs,
        )
    )


def to_batch_demand(counts: DataFrame, profile: Profile) -> DataFrame:
    """Convert live counts to the batch demand schema, dropping null zones."""
    return counts.dropna(subset=profile.event_zone).select(
        col("window_start").alias("pickup_window"),
        col(profile.event_zone).cast(profile.zone_type).alias(profile.zone),
        col(profile.live_count).alias("trip_count"),
    )


def find_undercounts(
    live: DataFrame, recount: DataFrame, profile: Profile
) -> DataFrame:
    """Return the windows and zones whose live count is lower than the full recount."""
    count = col(profile.live_count)
    combined = live.withColumns(
        {"live_count": count, "full_count": lit(0)}
    ).unionByName(recount.withColumns({"live_count": lit(0), "full_count": count}))
    return (
        combined.groupBy("window_start", "window_end", profile.event_zone)
        .agg(
            F.sum("live_count").alias("live_count"),
            F.sum("full_count").alias("full_count"),
        )
        .withColumn("missing_count", col("full_count") - col("live_count"))
        .filter(col("missing_count") > 0)
    )
