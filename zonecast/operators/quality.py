"""Data quality audits that report how many raw records are counted, dropped or defaulted."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, translate, when

from zonecast.functions.times import Period
from zonecast.functions.values import is_missing
from zonecast.operators.demand import booking_pickups
from zonecast.sources.workspace import materialize

# Each trip belongs to exactly one category and may have any number of quality flags.
_ROW_CATEGORIES = ("no_time", "out_of_range", "no_zone", "counted_rows")
_QUALITY_FLAGS = ("unlisted_zone", "default_passengers", "repeated_rows")

# Space, tab and no-break space are removed when normalizing zone names to find spelling variants.
_WHITESPACE_CHARS = " \t\xa0"


def audit_trips(trips: DataFrame, zone_lookup: DataFrame, period: Period) -> DataFrame:
    """Return one row per delivery with its total row count and counts per category and flag.

    Duplicates are aggregated before the shuffle, and the lookup is joined only to per-zone totals.
    """
    has_time = col("tpep_pickup_datetime").isNotNull()
    in_period = period.contains("tpep_pickup_datetime")
    has_zone = col("pulocationid").isNotNull()
    per_zone = (
        trips.groupBy(*trips.columns)
        .agg(count("*").alias("copies"))
        .groupBy("delivered_on", "pulocationid")
        .agg(
            F.sum("copies").alias("total_rows"),
            _count_rows_where(~has_time).alias("no_time"),
            _count_rows_where(~in_period).alias("out_of_range"),
            _count_rows_where(in_period & ~has_zone).alias("no_zone"),
            _count_rows_where(in_period & has_zone).alias("counted_rows"),
            _count_rows_where(is_missing(col("passenger_count"))).alias(
                "default_passengers"
            ),
            (F.sum("copies") - count("*")).alias("repeated_rows"),
        )
    )
    unmatched_count = when(
        has_zone & col("locationid").isNull(), col("total_rows")
    ).otherwise(0)
    return (
        per_zone.join(zone_lookup, col("pulocationid") == col("locationid"), "left")
        .withColumn("unlisted_zone", unmatched_count)
        .groupBy("delivered_on")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_rows", *_ROW_CATEGORIES, *_QUALITY_FLAGS)
            )
        )
    )


def audit_bookings(bookings: DataFrame) -> DataFrame:
    """Count the data quality issues that affect demand per exact zone name, including null."""
    needs_default = (
        col("vehicle_type").isNull()
        | is_missing(col("ride_distance"))
        | is_missing(col("booking_value"))
    )
    normalized_name = translate(
        "zone_name", string.ascii_uppercase + _WHITESPACE_CHARS, string.ascii_lowercase
    )
    per_zone = materialize(
        booking_pickups(bookings)
        .groupBy("zone_name")
        .agg(
            count("*").alias("total_rows"),
            count_if(col("pickup_ts").isNull()).alias("bad_time"),
            (count("*") - count_distinct("booking_id")).alias("repeated_ids"),
            count_if(needs_default).alias("defaulted_rows"),
        )
        .withColumn("spelling", normalized_name)
    )
    variant_counts = per_zone.groupBy("spelling").agg(
        (count("*") - 1).alias("other_spellings")
    )
    return (
        per_zone.join(variant_counts, "spelling", "left")
        .drop("spelling")
        .fillna(0, "other_spellings")
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("copies")).otherwise(0))
