"""DuckDB reference SQL for the queries in ``messages``."""

from zonecast.plans.tables_sql import BOOKING_PICKUPS, decoded, json_double, json_int
from zonecast.schemas import BOOKING_EVENT, TRIP_EVENT, Fields


def _event_columns(fields: Fields) -> str:
    parsers = {
        "int": json_int,
        "double": json_double,
        "string": "(doc ->> '$.{}')".format,
    }
    return ", ".join(
        f"{parsers[dtype](name)} AS {name}" for name, dtype in fields.items()
    )


PUBLISHED_TRIPS = """
SELECT replace(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
        AS pickup_datetime,
    replace(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
        AS dropoff_datetime,
    pulocationid AS pickup_zone_id, dolocationid AS dropoff_zone_id,
    coalesce(if(isnan(passenger_count), NULL, passenger_count), 1.0) AS passenger_count,
    if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
    if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
    if(isnan(total_amount), NULL, total_amount) AS total_amount
FROM trips"""

PUBLISHED_BOOKINGS = f"""
WITH {BOOKING_PICKUPS}
SELECT strftime(ts, '%Y-%m-%d %H:%M:00') AS pickup_datetime, zone AS pickup_zone,
    drop_location AS drop_zone, booking_status, coalesce(vehicle_type, 'unknown') AS vehicle_type,
    coalesce(if(isnan(ride_distance), NULL, ride_distance), 0.0) AS ride_distance,
    coalesce(if(isnan(booking_value), NULL, booking_value), 0.0) AS booking_value
FROM pickups"""

DECODED_TRIPS = f"""
SELECT message_id, {_event_columns(TRIP_EVENT)}, ts AS pickup_ts FROM {decoded("trip_messages")}"""

DECODED_BOOKINGS = f"""
SELECT message_id, {_event_columns(BOOKING_EVENT)}, ts AS pickup_ts
FROM {decoded("booking_messages")}"""
