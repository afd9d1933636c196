"""Queries that publish and decode JSON messages and measure their latency."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs.publish import publish
from zonecast.operators.events import decode_events, decode_pickups, with_json_object
from zonecast.operators.patterns import delay_quantiles
from zonecast.plans.tables import Tables, union_datasets
from zonecast.profiles import BOOKINGS, TRIPS, Profile
from zonecast.sources import storage
from zonecast.sources.topics import FolderTopic
from zonecast.sources.workspace import new_scratch_folder

DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def publish_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every trip in pickup order, and read the messages back from the topic."""
    return _read_published_events(Tables(spark, data_dir), TRIPS)


def publish_booking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every booking in pickup order, and read the messages back from the topic."""
    return _read_published_events(Tables(spark, data_dir), BOOKINGS)


def decode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each trip message into typed fields and event time; invalid values become null."""
    return _read_decoded_events(Tables(spark, data_dir), TRIPS)


def decode_booking_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each booking message into typed fields and event time; invalid values become null."""
    return _read_decoded_events(Tables(spark, data_dir), BOOKINGS)


def approx_message_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles in seconds per topic and day, for tuning watermarks."""
    tables = Tables(spark, data_dir)

    def compute_delay_quantiles(profile: Profile) -> DataFrame:
        pickups_df = decode_pickups(tables.messages(profile).read(), profile)
        return delay_quantiles(pickups_df, DELAY_QUANTILES)

    return union_datasets(compute_delay_quantiles)


def _read_published_events(tables: Tables, profile: Profile) -> DataFrame:
    topic = FolderTopic(
        tables.spark, storage.join(new_scratch_folder(tables.spark), profile.topic)
    )
    publish(tables.spark, profile, tables.path(profile.name), topic.path)
    # Zone IDs are published as bigint; only the streaming count narrows them to 32 bits.
    fields = profile.event_fields
    payload_fields = {
        name: "bigint" if dtype == "int" else dtype for name, dtype in fields.items()
    }
    return with_json_object(topic.read(), "payload", payload_fields).select("json.*")


def _read_decoded_events(tables: Tables, profile: Profile) -> DataFrame:
    events_df = decode_events(tables.messages(profile).read(), profile.event_fields)
    return events_df.select("message_id", *profile.event_fields, "pickup_ts")
