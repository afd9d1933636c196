"""Feature rows with their grid metadata, so they can be split by time without a scan."""

from dataclasses import dataclass, replace
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zonecast.functions.times import Period
from zonecast.operators.demand import (
    booking_pickups,
    count_demand,
    count_demand_with_null_windows,
    trip_pickups,
)
from zonecast.operators.features import complete_grid, build_training_rows
from zonecast.operators.series import DemandSeries, Grid
from zonecast.operators.zones import encode_zones, build_zone_dictionary
from zonecast.sources import storage
from zonecast.sources.workspace import materialize, new_scratch_folder

TRAIN_FRACTION = Fraction(4, 5)


@dataclass(frozen=True)
class TrainingTable:
    """Complete feature rows with a numeric ``zone_id``, plus a dictionary for named zones."""

    rows: DataFrame
    grid: Grid
    dictionary: DataFrame | None = None

    @classmethod
    def from_series(
        cls, series: DemandSeries, dictionary: DataFrame | None = None
    ) -> "TrainingTable":
        """Build a table from counts per ``zone_id``."""
        return cls(build_training_rows(series), complete_grid(series), dictionary)

    @classmethod
    def from_trips(cls, trips_df: DataFrame, period: Period) -> "TrainingTable":
        """Build a table from the trips in a period."""
        counts_df = count_demand(trip_pickups(trips_df, period), "zone_id")
        return cls.from_series(DemandSeries.compute(counts_df, "zone_id"))

    @classmethod
    def from_named_counts(cls, counts_df: DataFrame) -> "TrainingTable":
        """Build a table from counts per ``zone_name``. Zero counts only add a dictionary entry."""
        counts_df = materialize(counts_df)
        # Write the dictionary as a table so Spark has size statistics when planning the joins.
        dictionary = storage.write_table(
            build_zone_dictionary(counts_df), new_scratch_folder(counts_df.sparkSession)
        )
        encoded_df = encode_zones(
            counts_df.filter(col("trip_count") > 0), dictionary
        ).drop("zone_name")
        return cls.from_series(DemandSeries.measure(encoded_df, "zone_id"), dictionary)

    @classmethod
    def from_bookings(cls, bookings_df: DataFrame) -> "TrainingTable":
        """Build a table from bookings. The dictionary also covers those without a valid timestamp."""
        return cls.from_named_counts(
            count_demand_with_null_windows(booking_pickups(bookings_df), "zone_name")
        )

    def split(self) -> tuple["TrainingTable", "TrainingTable"]:
        """Split chronologically into train (first 80% of the time range) and test tables."""
        train, test = self.grid.split(TRAIN_FRACTION)
        return self._within(train), self._within(test)

    def cut(self, cutoff: datetime) -> tuple["TrainingTable", "TrainingTable"]:
        """Split into rows whose window starts before ``cutoff`` and the remaining rows."""
        earlier, later = self.grid.cut(cutoff)
        return self._within(earlier), self._within(later)

    def materialized(self) -> "TrainingTable":
        """Return a copy with its rows materialized to avoid recomputation."""
        return replace(self, rows=materialize(self.rows))

    def _within(self, grid: Grid) -> "TrainingTable":
        return replace(
            self, rows=self.rows.filter(grid.contains("pickup_window")), grid=grid
        )
