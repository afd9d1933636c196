"""Readers and writers for trip, booking and request records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonecast import schemas
from zonecast.functions.text import CSV_DIALECT
from zonecast.sources import storage

# Spaces and carriage returns inside a field are data and must survive a round trip.
_BOOKING_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_trips(
    spark: SparkSession, path: str, fields: schemas.Fields = schemas.TRIP
) -> DataFrame:
    """Read Parquet trip files, normalizing column name case and types to match ``fields``."""
    trips = spark.read.parquet(path)
    return trips.select(
        *(col(name).cast(sql_type).alias(name) for name, sql_type in fields.items())
    )


def read_bookings(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read bookings from Parquet, or from CSV with a header and the 20 columns in schema order.

    Dates and times remain strings. CSV values that cannot be parsed as their type become null.
    """
    reader = spark.read.schema(schemas.to_ddl(schemas.BOOKING))
    if storage.is_parquet(spark, path, file_format):
        return reader.parquet(path)
    return reader.options(**_BOOKING_CSV_OPTIONS).csv(path)


def write_bookings_csv(bookings: DataFrame, path: str) -> None:
    """Write bookings as CSV files with headers that round-trip through :func:`read_bookings`."""
    storage.overwrite_writer(bookings.select(*schemas.BOOKING)).options(
        **_BOOKING_CSV_OPTIONS
    ).csv(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read logged prediction requests: ID, arrival time and JSON body."""
    return spark.read.schema(schemas.to_ddl(schemas.REQUEST)).parquet(path)
