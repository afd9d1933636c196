"""Build training features from the dense demand series.

At window t the lags are the counts at t-1 and t-2 and the target is the count at t+1, so the count
at t itself is never a feature. Forecasts define their lags differently; see ``recent``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit, struct, when

from zonecast.functions.times import calendar_fields, weekend_flag
from zonecast.operators.series import DemandSeries, Grid, densify, zone_window_spec
from zonecast.profiles import WINDOW

HISTORY = 4
"""Number of windows averaged in ``rolling_mean_4``."""

TRAINING_VALUES = ("trip_count", "lag_1", "lag_2", "rolling_mean_4", "target")


def lagged_count(zone_col: str, offset: int) -> Column:
    """Return the zone's count from ``offset`` rows earlier, as a double."""
    return F.lag("trip_count", offset).over(zone_window_spec(zone_col)).cast("double")


def lag_columns(recent_counts: list[Column]) -> dict[str, Column]:
    """Build ``lag_1``, ``lag_2`` and ``rolling_mean_4`` from four counts ordered newest first.

    The mean is null if any count is null.
    """
    return {
        "lag_1": recent_counts[0],
        "lag_2": recent_counts[1],
        "rolling_mean_4": sum(recent_counts[1:], recent_counts[0]) / HISTORY,
    }


def training_lags(zone_col: str) -> dict[str, Column]:
    """Return the lag columns for a dense series. Each is null until the zone has enough history."""
    return lag_columns([lagged_count(zone_col, lag) for lag in range(1, HISTORY + 1)])


def build_lag_features(series: DemandSeries) -> DataFrame:
    """Densify the series and add calendar fields, lags and ``target``, keeping incomplete rows."""
    target = lead("trip_count").over(zone_window_spec(series.zone)).cast("double")
    lagged = densify(series).withColumns(
        {**training_lags(series.zone), "target": target}
    )
    return _with_calendar_features(lagged, series.zone)


def build_training_rows_for_cells(
    cells: DataFrame, counts: DataFrame, zone_col: str
) -> DataFrame:
    """Build training rows for the given (window, zone) pairs from the surrounding sparse counts."""

    def count_at_lag(lag: int) -> Column:
        lag_count = F.sum(when(col("back") == lag, col("trip_count")))
        return coalesce(lag_count, lit(0))

    shifted = counts.withColumn("back", explode(lit(list(range(-1, HISTORY + 1)))))
    shifted = shifted.withColumn(
        "pickup_window", col("pickup_window") + col("back") * WINDOW
    )
    lags = lag_columns(
        [count_at_lag(lag).cast("double") for lag in range(1, HISTORY + 1)]
    )
    agg_exprs = {
        "trip_count": count_at_lag(0),
        **lags,
        "target": count_at_lag(-1).cast("double"),
    }
    grouped = cells.join(shifted, ["pickup_window", zone_col], "left").groupBy(
        "pickup_window", zone_col
    )
    return _with_calendar_features(
        grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items())), zone_col
    )


def complete_grid(series: DemandSeries) -> Grid:
    """Trim the grid to the windows for which all lags and the target exist."""
    return series.grid.trim(HISTORY, 1)


def build_training_rows(series: DemandSeries) -> DataFrame:
    """Return the feature rows that contain no nulls."""
    return build_lag_features(series).filter(
        complete_grid(series).contains("pickup_window")
    )


def find_changed_rows(
    stored: DataFrame, rebuilt: DataFrame, zone_col: str
) -> DataFrame:
    """Return new or changed training rows, with ``change_kind`` set to insert or update."""
    values = struct(*TRAINING_VALUES)
    stored_values = stored.select("pickup_window", zone_col, values.alias("before"))
    change_kind = when(col("before").isNull(), "insert").when(
        col("before") != values, "update"
    )
    return (
        rebuilt.join(stored_values.hint("merge"), ["pickup_window", zone_col], "left")
        .withColumn("change_kind", change_kind)
        .filter(col("change_kind").isNotNull())
        .drop("before")
    )


def _with_calendar_features(df: DataFrame, zone_col: str) -> DataFrame:
    calendar_cols = calendar_fields(col("pickup_window"))
    calendar_cols["is_weekend"] = weekend_flag(calendar_cols["day_of_week"])
    count_col, *lag_and_target_cols = TRAINING_VALUES
    return df.withColumns(calendar_cols).select(
        "pickup_window", zone_col, count_col, *calendar_cols, *lag_and_target_cols
    )
