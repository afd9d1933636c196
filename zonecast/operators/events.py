"""Serialize records to JSON messages and deserialize them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    try_validate_utf8,
    when,
    xxhash64,
)

from zonecast.functions.json_values import (
    json_raw_field,
    parse_json_document,
    json_object,
    json_string,
    to_json_bytes,
)
from zonecast.functions.times import format_event_time, parse_event_time, window_start
from zonecast.functions.values import evaluate_once, finite_or_null, fill_missing
from zonecast.operators.demand import booking_pickups
from zonecast.operators.sizing import with_join_hint
from zonecast.profiles import Profile
from zonecast.schemas import Fields
from zonecast.sources.workspace import materialize

MIN_MESSAGES_PER_SENDER = 250

# Matches Spark's parser output for non-string values that may contain a reformatted number.
_MAYBE_REFORMATTED_PATTERN = r'\A(?:["\[{]|-?[\d.]++(?:E-?\d++)?\z)'


def trip_events(trips: DataFrame) -> DataFrame:
    """Build one event per trip, defaulting a missing passenger count to 1."""
    numeric_cols = ("trip_distance", "fare_amount", "total_amount")
    return trips.select(
        col("tpep_pickup_datetime").alias("pickup_datetime"),
        col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        col("pulocationid").alias("pickup_zone_id"),
        col("dolocationid").alias("dropoff_zone_id"),
        fill_missing(col("passenger_count"), 1.0).alias("passenger_count"),
        *(fill_missing(col(name), None).alias(name) for name in numeric_cols),
    )


def booking_events(bookings: DataFrame) -> DataFrame:
    """Build one event per booking, with defaults for a missing vehicle type, distance or price."""
    return booking_pickups(bookings).select(
        col("pickup_ts").alias("pickup_datetime"),
        col("zone_name").alias("pickup_zone"),
        col("drop_location").alias("drop_zone"),
        "booking_status",
        coalesce("vehicle_type", lit("unknown")).alias("vehicle_type"),
        *(
            fill_missing(col(name), 0.0).alias(name)
            for name in ("ride_distance", "booking_value")
        ),
    )


def encode_in_pickup_order(events: DataFrame, segments: int) -> DataFrame:
    """Encode events as messages, sorted by ascending pickup time with nulls last.

    ``message_id`` and ``segment`` both increase in that order. ``segment`` splits the messages into
    at most ``segments`` contiguous ranges of similar size. Serialization runs after the sort to
    avoid shuffling the larger JSON payloads. Events with the same timestamp are distributed across
    partitions by their source partition ID.
    """
    if segments < 1:
        raise ValueError("segments must be at least 1")
    num_partitions = max(segments, _task_count(events))
    pickup_order = asc_nulls_last("pickup_datetime")
    sorted_events = (
        events.withColumn("read_by", spark_partition_id())
        .repartitionByRange(num_partitions, pickup_order, "read_by")
        .withColumn(
            "segment",
            (spark_partition_id() * float(segments) / num_partitions).cast("int"),
        )
        .sortWithinPartitions("segment", pickup_order)
    )
    return _encode_messages(sorted_events, events)


def encode_in_time_slices(events: DataFrame, slice_duration: timedelta) -> DataFrame:
    """Encode events for parallel senders, keeping event-time skew below ``slice_duration``.

    Each high-volume time slice becomes a ``segment`` spread over multiple partitions, each sorted
    by pickup time. Adjacent slices with too few messages for two senders are merged into a
    single-partition segment. Null timestamps come last.
    """
    num_partitions = _task_count(events)
    pickup_order = asc_nulls_last("pickup_datetime")
    sliced_events = events.withColumn(
        "slice", window_start("pickup_datetime", slice_duration)
    )
    parallelism = lit(events.sparkSession.sparkContext.defaultParallelism)
    num_senders = greatest(
        least(count("*") / MIN_MESSAGES_PER_SENDER, parallelism), lit(1)
    )
    # An unpartitioned window is safe here: there is one row per slice, regardless of event volume.
    window_spec = Window.orderBy(asc_nulls_last("start"))
    slices = materialize(
        sliced_events.groupBy(col("slice").alias("start"))
        .agg(num_senders.cast("int").alias("senders"))
        .withColumn("apart", greatest("senders", lag("senders").over(window_spec)) > 1)
        .withColumn("segment", count_if("apart").over(window_spec))
    )
    sender_id = pmod(xxhash64(*events.columns, "read_by"), col("senders"))
    sorted_events = (
        sliced_events.withColumn("read_by", spark_partition_id())
        .join(
            with_join_hint(slices, slices.count()),
            col("slice").eqNullSafe(col("start")),
        )
        .repartition(num_partitions, "segment", sender_id)
        .sortWithinPartitions("segment", pickup_order)
    )
    return _encode_messages(sorted_events, events)


def with_json_object(df: DataFrame, source_col: str, fields: Fields) -> DataFrame:
    """Add a ``json`` struct of ``fields``, null unless ``source_col`` is a UTF-8 JSON object."""
    text = col(source_col).cast("string")
    document = parse_json_document(try_validate_utf8(text), fields)
    parsed = df.select("*", evaluate_once(document.alias("document")))
    validated_json = json_object(col("document"), text).alias("json")
    return parsed.select(*df.columns, evaluate_once(validated_json))


def decode_events(messages: DataFrame, fields: Fields) -> DataFrame:
    """Add the payload's fields, ``is_object`` and the event time ``pickup_ts`` to every message.

    Malformed payloads never fail the job: unparseable values become null.
    """
    event = col("json")
    payload_cols = {
        name: _extract_payload_field(name, sql_type)
        for name, sql_type in fields.items()
    }
    pickup_ts = parse_event_time(event["pickup_datetime"])
    return (
        with_json_object(messages, "payload", fields)
        .withColumns(
            {**payload_cols, "is_object": event.isNotNull(), "pickup_ts": pickup_ts}
        )
        .drop("json")
    )


def decode_pickups(messages: DataFrame, profile: Profile) -> DataFrame:
    """Run :func:`decode_events` with the profile's schema pruned to the pickup time and zone."""
    required_fields = ("pickup_datetime", profile.event_zone)
    return decode_events(
        messages, {name: profile.event_fields[name] for name in required_fields}
    )


def decode_zoned_pickups(messages: DataFrame, profile: Profile) -> DataFrame:
    """Decode ``pickup_ts`` and the zone to the batch operators' schema. Either may be null.

    Zone names must be JSON strings here, whereas the streaming counts also accept numbers like 7.
    """
    wire_type = (
        "variant" if profile.named_zones else profile.event_fields[profile.event_zone]
    )
    decoded = decode_events(
        messages, {"pickup_datetime": "string", profile.event_zone: wire_type}
    )
    raw_zone = col(profile.event_zone)
    zone = (
        json_string(raw_zone)
        if profile.named_zones
        else raw_zone.cast(profile.zone_type)
    )
    return decoded.select("pickup_ts", zone.alias(profile.zone))


def _extract_payload_field(name: str, sql_type: str) -> Column:
    """Extract a field, nulling non-finite doubles and preserving number formatting in strings."""
    parsed = col("json")[name]
    if sql_type == "double":
        return finite_or_null(parsed)
    if sql_type == "string":
        raw_value = json_raw_field(col("payload").cast("string"), name)
        return when(parsed.rlike(_MAYBE_REFORMATTED_PATTERN), raw_value).otherwise(
            parsed
        )
    return parsed


def _encode_messages(sorted_events: DataFrame, events: DataFrame) -> DataFrame:
    wire_fields = (
        (
            format_event_time(col(name)).alias(name)
            if sql_type == "timestamp_ntz"
            else name
        )
        for name, sql_type in events.dtypes
    )
    return sorted_events.select(
        monotonically_increasing_id().alias("message_id"),
        localtimestamp().alias("received_at"),
        to_json_bytes(struct(*wire_fields)).alias("payload"),
        "segment",
    )


def _task_count(events: DataFrame) -> int:
    return max(
        events.sparkSession.sparkContext.defaultParallelism,
        events.rdd.getNumPartitions(),
    )
