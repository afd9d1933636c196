"""Turn sparse window counts into gap-free time series."""

import math
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from zonecast.functions.times import EPOCH, moment
from zonecast.operators.sizing import choose_partition_count
from zonecast.profiles import WINDOW
from zonecast.sources.workspace import materialize

# Expand long gaps in chunks so that a single outlier date cannot produce a huge array.
_WINDOWS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Grid:
    """Dimensions of a dense table with one row per zone and window over a contiguous time range."""

    zone_count: int
    first: datetime
    window_count: int

    @property
    def last(self) -> datetime:
        """Start of the last window."""
        return self.first + (self.window_count - 1) * WINDOW

    @property
    def row_count(self) -> int:
        """Total number of rows in the grid."""
        return self.zone_count * self.window_count

    def contains(self, column: str) -> Column:
        """Return a predicate that checks whether the window start in ``column`` is in the grid."""
        return col(column).between(moment(self.first), moment(self.last))

    def windows_by_hour_of_week(self) -> list[int]:
        """Count the windows starting in each of the week's 168 hours, indexed from Monday 00:00."""
        windows_per_week = timedelta(weeks=1) // WINDOW
        full_weeks, remainder = divmod(self.window_count, windows_per_week)
        counts = [0] * (7 * 24)
        for offset in range(min(windows_per_week, self.window_count)):
            start = self.first + offset * WINDOW
            counts[24 * start.weekday() + start.hour] += full_weeks + (
                offset < remainder
            )
        return counts

    def trim(self, head: int, tail: int) -> "Grid":
        """Return the grid without its first ``head`` and last ``tail`` windows."""
        window_count = max(0, self.window_count - head - tail)
        return replace(
            self, first=self.first + head * WINDOW, window_count=window_count
        )

    def cut(self, cutoff: datetime) -> tuple["Grid", "Grid"]:
        """Split the grid into windows starting before ``cutoff`` and those at or after it."""
        windows_before = min(
            max(0, -((self.first - cutoff) // WINDOW)), self.window_count
        )
        return replace(self, window_count=windows_before), self.trim(windows_before, 0)

    def split(self, quantile: Fraction) -> tuple["Grid", "Grid"]:
        """Split the grid at the interpolated ``quantile`` of its rows' window start times.

        Rows at or before the quantile go to the first grid. Every window has the same row count, so
        the exact split needs no scan: the quantile lies at or after the window of the row at that
        position and before the next window.
        """
        if not self.row_count:
            return self, self
        position = math.floor(quantile * (self.row_count - 1))
        return self.cut(self.first + (position // self.zone_count + 1) * WINDOW)


@dataclass(frozen=True)
class DemandSeries:
    """Materialized sparse counts and the grid that spans them."""

    counts: DataFrame
    zone: str
    grid: Grid

    @classmethod
    def compute(cls, counts: DataFrame, zone_col: str) -> "DemandSeries":
        """Build a series, materializing the counts so later steps do not rescan the raw records."""
        return cls.measure(materialize(counts), zone_col)

    @classmethod
    def measure(cls, counts: DataFrame, zone_col: str) -> "DemandSeries":
        """Build a series from already materialized counts by computing their grid."""
        zone_count, first, last = (
            counts.groupBy(zone_col)
            .agg(
                F.min("pickup_window").alias("first"),
                F.max("pickup_window").alias("last"),
            )
            .agg(count("*"), F.min("first"), F.max("last"))
            .first()
        )
        if not zone_count:
            return cls(counts, zone_col, Grid(0, EPOCH, 0))
        return cls(
            counts, zone_col, Grid(zone_count, first, (last - first) // WINDOW + 1)
        )


def zone_window_spec(zone_col: str) -> WindowSpec:
    """Return a window spec partitioned by zone and ordered by ``pickup_window``.

    Partition size is bounded by the time range, regardless of trip volume.
    """
    return Window.partitionBy(zone_col).orderBy("pickup_window")


def repartition_by_zone(series: DemandSeries) -> DataFrame:
    """Repartition the counts by zone, sizing partitions for the row count after gap filling."""
    num_partitions = choose_partition_count(
        series.counts.sparkSession, series.grid.row_count
    )
    return series.counts.repartition(num_partitions, series.zone)


def forward_fill(df: DataFrame, zone_col: str, grid: Grid) -> DataFrame:
    """Forward-fill each zone's sparse rows across all windows in the grid.

    Windows before a zone's first row are backfilled from that row. ``last_window`` holds the source
    row's original window. Filled rows are generated after the shuffle by zone, without a join.
    """
    is_first = lag("pickup_window").over(zone_window_spec(zone_col)).isNull()
    next_window = lead("pickup_window").over(zone_window_spec(zone_col))
    spans = df.withColumns(
        {
            "since": when(is_first, moment(grid.first)).otherwise(col("pickup_window")),
            "until": coalesce(next_window - WINDOW, moment(grid.last)),
        }
    ).withColumnRenamed("pickup_window", "last_window")
    chunk_duration = _WINDOWS_PER_CHUNK * WINDOW
    chunk_end = least(col("piece") + (chunk_duration - WINDOW), col("until"))
    return (
        spans.withColumn(
            "piece", explode(sequence("since", "until", lit(chunk_duration)))
        )
        .withColumn("pickup_window", explode(sequence("piece", chunk_end, lit(WINDOW))))
        .drop("since", "until", "piece")
    )


def zero_filled_count() -> Column:
    """Return ``trip_count`` for observed rows and 0 for rows added by :func:`forward_fill`."""
    return when(
        col("pickup_window") == col("last_window"), col("trip_count")
    ).otherwise(0)


def densify(series: DemandSeries) -> DataFrame:
    """Return one row per observed zone and window in the series' time range, zero-filling gaps."""
    filled = forward_fill(repartition_by_zone(series), series.zone, series.grid)
    return filled.select(
        "pickup_window", series.zone, zero_filled_count().alias("trip_count")
    )
