"""Queries that build, apply and audit the dictionary encoding of zone names."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators.events import decode_zoned_pickups
from zonecast.operators.requests import validate_requests
from zonecast.operators.zones import (
    code_drift,
    encode_records,
    summarize_unknown_zones,
    build_zone_dictionary,
)
from zonecast.plans.tables import Tables, save_result
from zonecast.profiles import BOOKINGS


def list_known_zones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the zone names used to train the booking model, ordered by ``zone_id``."""
    return _save_zone_dictionary(Tables(spark, data_dir), output).orderBy("zone_id")


def encode_booking_zones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each booking's pickup zone as a numeric ID, dropping bookings with a null zone."""
    tables = Tables(spark, data_dir)
    pickups_df = tables.pickups(BOOKINGS).dropna(subset="zone_name")
    encoded_df = encode_records(
        pickups_df, _save_zone_dictionary(tables, output), "booking_id"
    )
    return encoded_df.select("booking_id", "zone_name", "zone_id")


def unknown_zone_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests for zone names missing from the booking model's dictionary."""
    tables = Tables(spark, data_dir)
    requests_df = validate_requests(
        tables.requests(BOOKINGS).read(), {"zone_name": "string"}
    )
    return summarize_unknown_zones(requests_df, tables.pickups(BOOKINGS))


def zone_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which zone codes would shift if names from the stream were added to the dictionary.

    Shifted codes would make the saved model stale.
    """
    tables = Tables(spark, data_dir)
    live_pickups_df = decode_zoned_pickups(tables.messages(BOOKINGS).read(), BOOKINGS)
    return code_drift(build_zone_dictionary(tables.pickups(BOOKINGS)), live_pickups_df)


def _save_zone_dictionary(tables: Tables, output: str | None) -> DataFrame:
    return save_result(
        build_zone_dictionary(tables.pickups(BOOKINGS)), output, "zone_dictionary"
    )
