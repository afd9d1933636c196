"""Queries that clean raw input and audit its quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs import ingest
from zonecast.operators.quality import audit_bookings, audit_trips
from zonecast.plans.tables import Tables
from zonecast.profiles import BOOKINGS, TRIP_PERIOD, TRIPS, Profile
from zonecast.schemas import DELIVERED_TRIP
from zonecast.sources.booking_exports import classify_lines, malformed_export_lines
from zonecast.sources.lines import read_lines
from zonecast.sources.records import read_trips
from zonecast.sources.workspace import new_scratch_folder

NEW_LOOKUP_EFFECTIVE_DATE = date(2024, 1, 15)


def repair_booking_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the enclosing quotes from every line of the raw booking exports."""
    source = Tables(spark, data_dir).path("booking_export_lines")
    return ingest.repair_export(spark, source, new_scratch_folder(spark))


def load_booking_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw exports into typed bookings, each with its source file and line."""
    source = Tables(spark, data_dir).path("booking_export_lines")
    return ingest.load_export(spark, source, new_scratch_folder(spark))


def quarantined_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed export lines quarantined on load, to report to the data provider."""
    source = Tables(spark, data_dir).path("booking_export_lines")
    return malformed_export_lines(classify_lines(read_lines(spark, source)))


def load_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a newly delivered zone lookup file, with one row per id."""
    source = Tables(spark, data_dir).path("zone_file_lines")
    return ingest.load_zones(spark, source, new_scratch_folder(spark))


def roll_out_zone_lookup(
    spark: SparkSession,
    data_dir: str,
    in_force_from: date = NEW_LOOKUP_EFFECTIVE_DATE,
    output: str | None = None,
) -> DataFrame:
    """Merge the old and new zone lookups into entries with validity dates and trip counts."""
    tables = Tables(spark, data_dir)
    return ingest.roll_out_zones(
        spark,
        zones=tables.path("taxi_zones"),
        source=tables.path("zone_file_lines"),
        in_force_from=in_force_from,
        trips=tables.path("trips"),
        output=output or new_scratch_folder(spark),
    )


def trips_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup time, zone, window and day of each trip in the modelling period."""
    source = Tables(spark, data_dir).path("trips")
    return ingest.extract_pickups(spark, source, new_scratch_folder(spark))


def sample_trips_for_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 200 trips for testing the publisher."""
    return ingest.sample_trips(
        spark, Tables(spark, data_dir).path("trips"), new_scratch_folder(spark)
    )


def validate_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip request's typed values and the names of any invalid fields."""
    return _load_validated_requests(Tables(spark, data_dir), TRIPS)


def validate_booking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking request's typed values and the names of any invalid fields."""
    return _load_validated_requests(Tables(spark, data_dir), BOOKINGS)


def audit_trip_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count included, dropped, duplicate and default-filled trips per delivery."""
    tables = Tables(spark, data_dir)
    trips = read_trips(spark, tables.path("trips"), DELIVERED_TRIP)
    return audit_trips(trips, tables.zone_lookup(), TRIP_PERIOD)


def audit_booking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid times, duplicate ids, default values and spelling variants per zone name."""
    return audit_bookings(Tables(spark, data_dir).bookings())


def _load_validated_requests(tables: Tables, profile: Profile) -> DataFrame:
    spark = tables.spark
    source = tables.requests(profile).path
    validated = ingest.check_requests(spark, profile, source, new_scratch_folder(spark))
    return validated.select(
        "request_id", "is_valid", "bad_fields", *profile.request_fields
    )
