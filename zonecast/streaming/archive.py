"""Typed topic archive. Valid and quarantined messages are written to one sink in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from zonecast.operators.events import decode_events
from zonecast.profiles import Profile
from zonecast.schemas import MESSAGE

ARCHIVED = "archived"
NOT_JSON = "not_json"
BAD_TIME = "bad_time"


def build_archive_rows(messages: DataFrame, profile: Profile) -> DataFrame:
    """Decode each message and add its ``outcome``. Only quarantined messages keep their payload."""
    outcome = (
        when(~col("is_object"), NOT_JSON)
        .when(col("pickup_ts").isNull(), BAD_TIME)
        .otherwise(ARCHIVED)
    )
    return (
        decode_events(messages, profile.event_fields)
        .withColumn("outcome", outcome)
        .withColumn("payload", when(col("outcome") != ARCHIVED, col("payload")))
        .drop("is_object")
    )


def archived_events(archive: DataFrame) -> DataFrame:
    """Return the valid events in the archive."""
    return archive.filter(col("outcome") == ARCHIVED).drop("payload", "outcome")


def quarantined_messages(archive: DataFrame) -> DataFrame:
    """Return the raw quarantined messages with their rejection reason."""
    return archive.filter(col("outcome") != ARCHIVED).select(*MESSAGE, "outcome")


def archive_summary(archive: DataFrame) -> DataFrame:
    """Return the message count and ID range per arrival date and outcome."""
    return archive.groupBy(
        col("received_at").cast("date").alias("received_day"), "outcome"
    ).agg(
        count("*").alias("message_count"),
        F.min("message_id").alias("first_id"),
        F.max("message_id").alias("last_id"),
    )
