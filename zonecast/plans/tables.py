"""Readers for the standard tables in a data directory, plus helpers shared across queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from zonecast.jobs.training import train_bookings, train_trips
from zonecast.models.store import ModelStore
from zonecast.models.training_table import TrainingTable
from zonecast.operators.demand import booking_pickups, count_demand, trip_pickups
from zonecast.operators.series import DemandSeries
from zonecast.profiles import BOOKINGS, TRIP_PERIOD, TRIPS, Profile
from zonecast.schemas import REQUEST
from zonecast.sources import storage
from zonecast.sources.records import read_bookings, read_trips
from zonecast.sources.topics import FolderTopic
from zonecast.sources.workspace import application_folder, new_scratch_folder
from zonecast.sources.zone_lookup import read_zone_lookup

_MESSAGE_TABLES = {TRIPS.name: "trip_messages", BOOKINGS.name: "booking_messages"}
_REQUEST_TABLES = {TRIPS.name: "trip_requests", BOOKINGS.name: "booking_requests"}


class Tables:
    """Catalog of tables, each stored as a file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return storage.join(self.data_dir, f"{table}.parquet")

    def trips(self) -> DataFrame:
        """Read all trips."""
        return read_trips(self.spark, self.path("trips"))

    def bookings(self) -> DataFrame:
        """Read all bookings."""
        return read_bookings(self.spark, self.path("bookings"))

    def zone_lookup(self) -> DataFrame:
        """Read the lookup table of trip zone names and boroughs."""
        return read_zone_lookup(self.spark, self.path("taxi_zones"))

    def messages(self, profile: Profile) -> FolderTopic:
        """Return the recorded message topic."""
        return FolderTopic(self.spark, self.path(_MESSAGE_TABLES[profile.name]))

    def requests(self, profile: Profile) -> FolderTopic:
        """Return the recorded prediction request topic."""
        return FolderTopic(
            self.spark, self.path(_REQUEST_TABLES[profile.name]), REQUEST
        )

    def pickups(self, profile: Profile) -> DataFrame:
        """Return all booking pickups, or the trip pickups within the modelling period."""
        if profile.named_zones:
            return booking_pickups(self.bookings())
        return trip_pickups(self.trips(), TRIP_PERIOD)

    def counts(self, profile: Profile) -> DataFrame:
        """Count pickups per zone and window, omitting empty windows."""
        return count_demand(self.pickups(profile), profile.zone)

    def series(self, profile: Profile) -> DemandSeries:
        """Materialize the demand counts and return them with their zone-window grid."""
        return DemandSeries.compute(self.counts(profile), profile.zone)

    def training_table(self, profile: Profile) -> TrainingTable:
        """Build the table used to train and test the profile's model."""
        if profile.named_zones:
            return TrainingTable.from_bookings(self.bookings())
        return TrainingTable.from_trips(self.trips(), TRIP_PERIOD)

    def model_store(self, profile: Profile) -> ModelStore:
        """Return this application's model store, keyed by profile and input file fingerprint."""
        name = (
            f"{profile.name}-{storage.fingerprint(self.spark, self.path(profile.name))}"
        )
        return ModelStore(
            self.spark, storage.join(application_folder(self.spark), "models", name)
        )

    def train(self, profile: Profile) -> DataFrame:
        """Fit and save the profile's model, and return the training report."""
        job = train_bookings if profile.named_zones else train_trips
        return job(self.spark, self.path(profile.name), self.model_store(profile).path)

    def saved_model(self, profile: Profile) -> ModelStore:
        """Return the model store, training a model first if it has no served version yet."""
        store = self.model_store(profile)
        if store.served_version() is None:
            self.train(profile)
        return store


def union_datasets(build_fn: Callable[[Profile], DataFrame]) -> DataFrame:
    """Union the results of ``build_fn`` for trips and bookings, prepending a ``dataset`` column."""
    trips_df, bookings_df = (
        build_fn(profile).select(lit(profile.name).alias("dataset"), "*")
        for profile in (TRIPS, BOOKINGS)
    )
    return trips_df.union(bookings_df)


def save_result(
    df: DataFrame, output: str | None, name: str, *partition_by: str
) -> DataFrame:
    """Write ``df`` as table ``name`` under ``output``, defaulting to a scratch directory."""
    output_dir = output or new_scratch_folder(df.sparkSession)
    return storage.write_table(df, storage.join(output_dir, name), *partition_by)


def new_stream_paths(spark: SparkSession) -> dict[str, str]:
    """Return new ``sink`` and ``checkpoint`` paths for a streaming job with no prior state."""
    scratch_dir = new_scratch_folder(spark)
    return {name: storage.join(scratch_dir, name) for name in ("sink", "checkpoint")}
