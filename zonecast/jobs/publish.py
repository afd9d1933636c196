"""Publish recorded trips and bookings as JSON messages, in pickup order."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators.events import (
    booking_events,
    encode_in_pickup_order,
    encode_in_time_slices,
    trip_events,
)
from zonecast.profiles import Profile
from zonecast.sources import storage
from zonecast.sources.outbox import Outbox
from zonecast.sources.records import read_bookings, read_trips
from zonecast.sources.topics import KAFKA_SCHEME, Topic, open_topic

SEGMENTS = 3


def publish(
    spark: SparkSession,
    profile: Profile,
    source: str,
    destination: str,
    segments: int | None = None,
    publication: str | None = None,
) -> None:
    """Send one message per trip or booking to a Kafka topic or a topic directory.

    A rerun on the same files sends only unsent messages. A source that has changed since the last
    run is rejected: pass only the new files, or set a ``publication`` name to resend everything.

    A directory receives messages in exact order. On Kafka, tasks send in parallel, each in order,
    one pickup-time slice at a time. A slice spans the profile's allowed lateness, so a running
    consumer drops nothing. Set ``segments`` for Kafka only if the consumer starts afterwards.
    """
    if segments is None and not destination.startswith(KAFKA_SCHEME):
        segments = SEGMENTS
    prepare_messages(
        spark, profile, source, destination, segments, publication
    ).send_all()


def prepare_messages(
    spark: SparkSession,
    profile: Profile,
    source: str,
    destination: str,
    segments: int | None,
    publication: str | None = None,
) -> Outbox:
    """Encode, sort and stage the records in the topic's outbox without sending them."""

    def build_messages() -> DataFrame:
        if profile.named_zones:
            events = booking_events(read_bookings(spark, source))
        else:
            events = trip_events(read_trips(spark, source))
        if segments is None:
            return encode_in_time_slices(events, profile.lateness)
        return encode_in_pickup_order(events, segments)

    topic = open_topic(spark, destination, profile.topic)
    return Outbox(topic, publication or _resolve_publication_name(topic, source)).fill(
        build_messages
    )


def _resolve_publication_name(topic: Topic, source: str) -> str:
    """Record and return the source fingerprint, rejecting files published under a different one."""
    spark = topic.spark
    manifest_dir = storage.join(topic.outbox_folder, "sources")
    fingerprint = storage.fingerprint(spark, source)
    files = storage.list_data_files(spark, source)
    publications = storage.list_complete_folders(spark, storage.join(manifest_dir, "*"))
    if fingerprint in publications:
        return fingerprint
    if publications:
        published_files = spark.read.parquet(
            *(storage.join(manifest_dir, name) for name in publications)
        )
        if duplicate := files.join(published_files, "path", "left_semi").first():
            raise ValueError(
                f"{source} has changed since {duplicate.path} was published; "
                "give only the new files, or name a publication to send all of them again"
            )
    storage.overwrite_writer(files).parquet(storage.join(manifest_dir, fingerprint))
    return fingerprint
