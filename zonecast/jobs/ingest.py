"""Ingest raw files into typed tables and quarantine malformed records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from zonecast.functions.times import Period
from zonecast.operators.demand import pickup_window, trip_pickups
from zonecast.operators.requests import validate_requests
from zonecast.operators.sampling import sample_rows
from zonecast.operators.zone_history import (
    build_versioned_lookup,
    label_at_pickup,
    count_trips_per_entry,
)
from zonecast.profiles import TRIP_PERIOD, Profile
from zonecast.sources import storage
from zonecast.sources.booking_exports import (
    HEADER_PREFIX,
    classify_lines,
    valid_export_records,
    malformed_export_lines,
    repair_lines,
)
from zonecast.sources.lines import read_lines
from zonecast.sources.records import read_requests, read_trips, write_bookings_csv
from zonecast.sources.workspace import new_scratch_folder
from zonecast.sources.zone_lookup import (
    malformed_zone_lines,
    read_zone_lookup,
    parse_zone_records,
)


def repair_export(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Unwrap the lines of raw booking exports and write them as text.

    Each source file becomes a partition of ``repaired`` whose part files, sorted by name, preserve
    line order. This lets multiple tasks write a large file in parallel.
    """
    lines = read_lines(spark, source)
    sorted_lines = repair_lines(lines.orderBy("file_name", "line_no")).select(
        "file_name", "clean_line"
    )
    storage.overwrite_writer(sorted_lines).partitionBy("file_name").text(
        storage.join(output, "repaired")
    )
    return repair_lines(lines).select("file_name", "line_no", "clean_line")


def load_export(
    spark: SparkSession, source: str, output: str, header_start: str = HEADER_PREFIX
) -> DataFrame:
    """Parse raw booking exports into CSV files with headers.

    Records go to ``bookings`` and lines with a wrong field count to ``quarantine``. Lines whose
    first field is ``header_start`` are treated as headers.
    """
    records = parse_export(spark, source, output, header_start)
    write_bookings_csv(records, storage.join(output, "bookings"))
    return records


def parse_export(
    spark: SparkSession, source: str, output: str, header_start: str = HEADER_PREFIX
) -> DataFrame:
    """The records of raw booking exports. Lines with a wrong field count go to ``quarantine``."""
    lines = classify_lines(read_lines(spark, source), header_start)
    lines = storage.write_table(lines, new_scratch_folder(spark))
    storage.overwrite_writer(malformed_export_lines(lines)).parquet(
        storage.join(output, "quarantine")
    )
    return valid_export_records(lines)


def load_zones(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load a zone lookup file into the ``zones`` table; malformed lines go to ``quarantine``."""
    lines = read_lines(spark, source)
    storage.overwrite_writer(malformed_zone_lines(lines)).parquet(
        storage.join(output, "quarantine")
    )
    return storage.write_table(parse_zone_records(lines), storage.join(output, "zones"))


def roll_out_zones(
    spark: SparkSession,
    zones: str,
    source: str,
    in_force_from: date,
    trips: str,
    output: str,
) -> DataFrame:
    """Apply a new zone lookup version from its effective date and count the trips per entry.

    Writes old and new entries with their validity ranges to ``dated_zones``, trips with the labels
    valid at pickup time to ``labelled_trips``, and malformed lookup lines to ``quarantine``. A
    rerun rewrites only the tables whose inputs have changed.
    """
    lines = read_lines(spark, source)
    fingerprint = storage.fingerprint(spark, source)
    storage.write_table_if_stale(
        malformed_zone_lines(lines), storage.join(output, "quarantine"), fingerprint
    )
    fingerprint += f"-{storage.fingerprint(spark, zones)}-{in_force_from}"
    entries = build_versioned_lookup(
        read_zone_lookup(spark, zones), parse_zone_records(lines), in_force_from
    )
    entries = storage.write_table_if_stale(
        entries, storage.join(output, "dated_zones"), fingerprint
    )
    fingerprint += f"-{storage.fingerprint(spark, trips)}"
    labelled = label_at_pickup(read_trips(spark, trips), entries)
    labelled = storage.write_table_if_stale(
        labelled, storage.join(output, "labelled_trips"), fingerprint
    )
    return count_trips_per_entry(labelled, entries)


def extract_pickups(
    spark: SparkSession,
    source: str,
    output: str,
    start: date = TRIP_PERIOD.start.date(),
    end: date = TRIP_PERIOD.end.date(),
) -> DataFrame:
    """Write the time and zone of trips in ``[start, end)`` to ``pickups``, partitioned by day.

    A rerun overwrites only the partitions in that range, including any that are now empty.
    """
    period = Period.of_days(start, end)
    table_path = storage.join(output, "pickups")
    pickups = trip_pickups(read_trips(spark, source), period).select(
        "pickup_ts",
        "zone_id",
        pickup_window(),
        col("pickup_ts").cast("date").alias("pickup_day"),
    )
    partition_paths = [
        storage.join(table_path, name)
        for name in storage.list_names(spark, table_path)
        if f"pickup_day={start}" <= name < f"pickup_day={end}"
    ]
    previous_files = {path: storage.list_names(spark, path) for path in partition_paths}
    writer = pickups.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("pickup_day").parquet(table_path)
    for path, files in previous_files.items():
        if storage.list_names(spark, path) == files:
            storage.overwrite_writer(
                pickups.drop("pickup_day").filter(lit(False))
            ).parquet(path)
    stored = spark.read.schema(pickups.schema).parquet(table_path)
    return stored.filter(
        (col("pickup_day") >= str(start)) & (col("pickup_day") < str(end))
    )


def sample_trips(
    spark: SparkSession, source: str, output: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Write a reproducible uniform sample of trips to ``sample``, which the publisher can read."""
    sample = sample_rows(read_trips(spark, source), size, seed)
    return storage.write_table(sample, storage.join(output, "sample"))


def check_requests(
    spark: SparkSession, profile: Profile, source: str, output: str
) -> DataFrame:
    """Validate the field types of logged prediction requests.

    A single pass writes valid requests to ``requests/status=valid``, and the rest, with their body
    and invalid fields, to ``requests/status=quarantined``.
    """
    validated = validate_requests(read_requests(spark, source), profile.request_fields)
    is_valid = col("is_valid")
    with_status = validated.withColumns(
        {
            "body": when(~is_valid, col("body")),
            "status": when(is_valid, "valid").otherwise("quarantined"),
        }
    )
    return storage.write_table(with_status, storage.join(output, "requests"), "status")
