"""Column names and SQL types for every record the library reads or publishes."""

from collections.abc import Mapping

Fields = Mapping[str, str]

TRIP: Fields = {
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "total_amount": "double",
}

DELIVERED_TRIP: Fields = {**TRIP, "delivered_on": "date"}

BOOKING: Fields = {
    "booking_date": "string",
    "booking_time": "string",
    "booking_id": "string",
    "booking_status": "string",
    "customer_id": "string",
    "vehicle_type": "string",
    "pickup_location": "string",
    "drop_location": "string",
    "avg_vtat": "double",
    "avg_ctat": "double",
    "canceled_by_customer": "boolean",
    "customer_cancel_reason": "string",
    "canceled_by_driver": "boolean",
    "driver_cancel_reason": "string",
    "incomplete_ride": "boolean",
    "incomplete_reason": "string",
    "booking_value": "double",
    "ride_distance": "double",
    "driver_rating": "double",
    "customer_rating": "double",
}

ZONE: Fields = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}

ZONE_LABELS = ("borough", "zone_name", "service_zone")

ZONE_CODE: Fields = {"zone_name": "string", "zone_id": "bigint"}

MESSAGE: Fields = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "binary",
}

REQUEST: Fields = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "body": "string",
}

TRIP_EVENT: Fields = {
    "pickup_datetime": "string",
    "dropoff_datetime": "string",
    "pickup_zone_id": "int",
    "dropoff_zone_id": "int",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "total_amount": "double",
}

BOOKING_EVENT: Fields = {
    "pickup_datetime": "string",
    "pickup_zone": "string",
    "drop_zone": "string",
    "booking_status": "string",
    "vehicle_type": "string",
    "ride_distance": "double",
    "booking_value": "double",
}

RECENT_DEMAND: Fields = {
    "lag_1": "double",
    "lag_2": "double",
    "rolling_mean_4": "double",
}


def to_ddl(fields: Fields) -> str:
    """Format the fields as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in fields.items())
