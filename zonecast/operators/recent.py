"""Build point-in-time forecast inputs from each zone's latest four non-empty windows.

Unlike the training lags, these skip empty windows and include the as-of window itself. ``lag_1`` is
the latest count regardless of its age, so it is never 0.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from zonecast.functions.times import calendar_fields, moment, window_start
from zonecast.operators.features import HISTORY, lagged_count, lag_columns
from zonecast.operators.ranking import with_row_index
from zonecast.operators.series import (
    DemandSeries,
    forward_fill,
    zone_window_spec,
    repartition_by_zone,
)
from zonecast.operators.sizing import with_join_hint, choose_partition_count
from zonecast.profiles import WINDOW
from zonecast.schemas import RECENT_DEMAND
from zonecast.sources.workspace import materialize

RECENT_WINDOWS_TYPE = "array<struct<pickup_window: timestamp_ntz, trip_count: bigint>>"


def has_history() -> Column:
    """Return a predicate matching rows that have all four windows of history."""
    return col("rolling_mean_4").isNotNull()


def latest_demand(counts: DataFrame, zone_col: str) -> DataFrame:
    """Return one row per zone with ``recent_windows`` (newest first), ``last_window`` and lags.

    Zones with insufficient history are retained. Each task shuffles only its latest four rows per
    zone.
    """
    window_spec = Window.partitionBy(zone_col).orderBy(desc("pickup_window"))
    sorted_windows = sort_array(
        collect_list(struct("pickup_window", "trip_count")), asc=False
    )
    latest = (
        counts.withColumn("recency", row_number().over(window_spec))
        .filter(col("recency") <= HISTORY)
        .groupBy(zone_col)
        .agg(sorted_windows.alias("recent_windows"))
    )
    recent_windows = [get("recent_windows", index) for index in range(HISTORY)]
    lags = lag_columns(
        [window["trip_count"].cast("double") for window in recent_windows]
    )
    return latest.withColumns(
        {"last_window": recent_windows[0]["pickup_window"], **lags}
    )


def select_forecastable_zones(
    latest: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Filter :func:`latest_demand` to zones with enough history; add ``as_of`` and calendar fields.

    ``as_of`` defaults to the latest window of any zone, which requires a second scan of ``latest``.
    """
    if as_of is None:
        as_of = moment(latest.agg(F.max("last_window")).first()[0])
    forecastable = latest.filter(has_history())
    return forecastable.withColumns({"as_of": as_of, **calendar_fields(as_of)})


def forecast_inputs(
    counts: DataFrame, zone_col: str, as_of: datetime | None = None
) -> DataFrame:
    """Build model inputs for zones with enough history, by default as of the latest window."""
    if as_of is None:
        return select_forecastable_zones(materialize(latest_demand(counts, zone_col)))
    # Referencing the count prevents this filter from being pushed below the aggregation, where it
    # would parse every timestamp a second time.
    counts_as_of = counts.filter(
        when(col("trip_count") > 0, col("pickup_window")) <= moment(as_of)
    )
    return select_forecastable_zones(
        latest_demand(counts_as_of, zone_col), moment(as_of)
    )


def running_demand(series: DemandSeries) -> DataFrame:
    """Compute each zone's forecast inputs as of every grid window.

    Lags are computed once per non-empty window and forward-filled across empty windows. Rows that
    fail :func:`has_history` are retained.
    """
    lags = lag_columns([lagged_count(series.zone, lag) for lag in range(HISTORY)])
    return forward_fill(
        repartition_by_zone(series).withColumns(lags), series.zone, series.grid
    )


def non_empty_windows(series: DemandSeries) -> DataFrame:
    """Return the distinct windows in which any zone has demand, in an ``as_of`` column."""
    return series.counts.select(col("pickup_window").alias("as_of")).distinct()


def forecast_input_history(series: DemandSeries) -> DataFrame:
    """Compute forecast inputs for zones with enough history, as of each non-empty window.

    Non-empty windows are indexed and values are forward-filled over that index, so periods with no
    demand in any zone add no work.
    """
    zone_col = series.zone
    windows = with_row_index(non_empty_windows(series), ["as_of"], "number")
    window_count = windows.count()
    windows = with_join_hint(windows, window_count)
    num_partitions = choose_partition_count(
        windows.sparkSession, series.grid.zone_count * window_count
    )
    lags = lag_columns([lagged_count(zone_col, lag) for lag in range(HISTORY)])
    fill_end_index = (
        coalesce(lead("number").over(zone_window_spec(zone_col)), lit(window_count)) - 1
    )
    return (
        series.counts.join(
            windows.withColumnRenamed("as_of", "pickup_window"), "pickup_window"
        )
        .repartition(num_partitions, zone_col)
        .withColumns({**lags, "until": fill_end_index})
        .filter(has_history())
        .withColumn("number", explode(sequence("number", "until")))
        .join(windows, "number")
        .select(
            "as_of", zone_col, col("pickup_window").alias("last_window"), *RECENT_DEMAND
        )
    )


def with_demand_on_arrival(requests: DataFrame, series: DemandSeries) -> DataFrame:
    """Add the zone's forecast inputs from the windows that had ended by ``received_at``.

    This as-of join is an equi-join on the last closed window, so each request matches at most one
    row. Requests after the end of the grid would all share its last window as their join key, so
    they use a table of the latest inputs per zone instead.
    """
    zone_col = series.zone
    grid = series.grid
    inputs = struct("last_window", *RECENT_DEMAND)
    history = running_demand(series).filter(has_history())
    history = history.select("pickup_window", zone_col, inputs.alias("then"))
    latest = latest_demand(series.counts, zone_col).filter(has_history())
    latest = latest.select(zone_col, inputs.alias("finally"))
    is_after_grid = col("pickup_window") > moment(grid.last)
    return (
        requests.withColumn(
            "pickup_window", window_start("received_at", WINDOW) - WINDOW
        )
        .join(
            with_join_hint(history, grid.row_count), ["pickup_window", zone_col], "left"
        )
        .join(with_join_hint(latest, grid.zone_count), zone_col, "left")
        .withColumn("found", when(is_after_grid, col("finally")).otherwise(col("then")))
        .select(*requests.columns, "found.*")
    )
