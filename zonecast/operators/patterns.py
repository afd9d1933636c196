"""Descriptive demand statistics: seasonality, gaps, peaks and customer counts."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lead,
    lit,
    lower,
    min_by,
    percentile_approx,
    posexplode,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    trim,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from zonecast.functions.times import calendar_fields, moment, seconds_between
from zonecast.operators.demand import count_demand
from zonecast.operators.features import lagged_count
from zonecast.operators.series import DemandSeries, densify, zone_window_spec
from zonecast.operators.zones import label_zones
from zonecast.profiles import WINDOW

# 2^14 registers keep the standard error of a distinct count near 0.8%.
_HLL_LG_CONFIG_K = 14


def demand_gaps(series: DemandSeries, min_windows: int) -> DataFrame:
    """Find gaps of at least ``min_windows`` consecutive empty windows from the sparse counts."""
    window_spec = zone_window_spec(series.zone)
    window = col("pickup_window")
    is_first = F.lag(window).over(window_spec).isNull()
    gap_end = coalesce(
        lead(window).over(window_spec), moment(series.grid.last) + WINDOW
    )
    candidate_gaps = series.counts.select(
        series.zone,
        when(is_first, _gap_struct(moment(series.grid.first), window)).alias("before"),
        _gap_struct(window + WINDOW, gap_end).alias("after"),
    )
    gap_length = (
        seconds_between(col("gap_start"), col("gap_end")) / WINDOW.total_seconds()
    )
    return (
        candidate_gaps.select(series.zone, inline(array("before", "after")))
        .withColumn("empty_windows", gap_length.cast("bigint"))
        .filter(col("empty_windows") >= min_windows)
    )


def weekly_profile(series: DemandSeries) -> DataFrame:
    """Compute the mean, standard deviation and max of window counts by zone, weekday and hour.

    Empty windows are included without being materialized. Their number is derived from the grid,
    and they enter the variance as a second group with mean 0.
    """
    group_keys = [series.zone, "day_of_week", "hour"]
    non_empty_stats = (
        series.counts.withColumns(calendar_fields(col("pickup_window")))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("filled"),
            avg("trip_count").alias("mean"),
            var_pop("trip_count").alias("variance"),
            F.max("trip_count").alias("max_count"),
        )
    )
    windows_by_hour = lit(series.grid.windows_by_hour_of_week()).cast("array<bigint>")
    zone_hours = (
        non_empty_stats.select(series.zone)
        .distinct()
        .select(series.zone, posexplode(windows_by_hour).alias("slot", "window_count"))
        .filter(col("window_count") > 0)
        .withColumns(
            {"day_of_week": (col("slot") / 24).cast("int"), "hour": col("slot") % 24}
        )
    )
    fill_ratio = col("filled") / col("window_count")
    mean = col("mean")
    return (
        zone_hours.join(non_empty_stats, group_keys, "left")
        .fillna(0)
        .select(
            *group_keys,
            "window_count",
            (fill_ratio * mean).alias("mean_count"),
            sqrt(fill_ratio * (col("variance") + (1 - fill_ratio) * mean * mean)).alias(
                "std_count"
            ),
            "max_count",
        )
    )


def autocorrelation(series: DemandSeries, lags: Sequence[int]) -> DataFrame:
    """Compute Pearson autocorrelation per zone and lag, or null if either series is constant."""
    lag_structs = (
        struct(
            lit(lag).alias("lag_windows"),
            lagged_count(series.zone, lag).alias("earlier"),
        )
        for lag in lags
    )
    pairs = (
        densify(series)
        .withColumn("shifted", array(*lag_structs))
        .select(series.zone, "trip_count", inline("shifted"))
    )
    pair_cols = ("trip_count", "earlier")
    pearson = try_divide(
        regr_sxy(*pair_cols), sqrt(regr_sxx(*pair_cols) * regr_syy(*pair_cols))
    )
    return pairs.groupBy(series.zone, "lag_windows").agg(
        count("earlier").alias("pair_count"), F.round(pearson, 6).alias("correlation")
    )


def demand_quantiles(series: DemandSeries, quantiles: Mapping[str, float]) -> DataFrame:
    """Compute exact quantiles of each zone's window counts, including empty windows.

    Counts have low cardinality, so an exact histogram is as compact as a sketch. Empty windows are
    never materialized: their number is the grid's window count minus the histogram total.
    """
    total_windows = series.grid.window_count
    histogram = series.counts.groupBy(series.zone, "trip_count").agg(
        count("*").alias("windows")
    )
    window_spec = Window.partitionBy(series.zone).orderBy(desc("trip_count"))
    cumulative = histogram.withColumn(
        "windows_below", total_windows - F.sum("windows").over(window_spec)
    )
    quantile_exprs = (
        F.max(
            when(
                col("windows_below") < quantile * total_windows, col("trip_count")
            ).otherwise(0)
        )
        for quantile in quantiles.values()
    )
    return cumulative.groupBy(series.zone).agg(
        lit(total_windows).cast("bigint").alias("window_count"),
        F.max("trip_count").alias("max_count"),
        *(expr.alias(name) for name, expr in zip(quantiles, quantile_exprs)),
    )


def delay_quantiles(pickups: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Approximate quantiles of the seconds from pickup to ``received_at``, per arrival date."""
    delays = pickups.select(
        col("received_at").cast("date").alias("received_day"),
        seconds_between(col("pickup_ts"), col("received_at")).alias("delay"),
    )
    daily_stats = delays.groupBy("received_day").agg(
        count("delay").alias("message_count"),
        percentile_approx("delay", list(quantiles.values())).alias("estimates"),
    )
    quantile_exprs = (
        col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    non_empty_days = daily_stats.filter(col("message_count") > 0)
    return non_empty_days.select("received_day", "message_count", *quantile_exprs)


def distinct_customers(pickups: DataFrame) -> DataFrame:
    """Return each zone's exact request count and a HyperLogLog estimate of distinct customers."""
    # Hash the ID first because the sketch ignores empty strings.
    customer_hash = when(col("customer_id").isNotNull(), xxhash64("customer_id"))
    sketches = (
        pickups.dropna(subset=["zone_name", "pickup_ts"])
        .groupBy("zone_name")
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg(customer_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    # A merged sketch estimates from its registers alone, so the result is independent of row order.
    customer_count = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return sketches.select("zone_name", "requests", customer_count.alias("customers"))


def daily_completion(pickups: DataFrame) -> DataFrame:
    """Compute booking request counts, outcome counts and the completion rate per zone and day."""
    is_completed = lower(trim("booking_status")) == "completed"
    return (
        pickups.filter(col("zone_name").isNotNull())
        .groupBy("zone_name", col("pickup_ts").cast("date").alias("booking_day"))
        .agg(
            count("pickup_ts").alias("requests"),
            count_if(is_completed).alias("completed"),
            count_if("canceled_by_customer").alias("customer_cancels"),
            count_if("canceled_by_driver").alias("driver_cancels"),
            count_if("incomplete_ride").alias("incomplete_rides"),
        )
        .filter(col("requests") > 0)
        .withColumn("completion_rate", col("completed") / col("requests"))
    )


def borough_hours(pickups: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Count trips and find the busiest zone per borough and hour.

    Unlabelled zones are grouped under a null borough.
    """
    per_zone = count_demand(pickups, "zone_id", length=timedelta(hours=1))
    sort_key = struct(-col("trip_count"), "zone_id")
    return (
        label_zones(per_zone, zone_lookup)
        .groupBy("borough", col("pickup_window").alias("pickup_hour"))
        .agg(
            F.sum("trip_count").alias("trip_count"),
            count("*").alias("active_zones"),
            min_by("zone_id", sort_key).alias("busiest_zone_id"),
        )
    )


def _gap_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("gap_start"), end.alias("gap_end"))
