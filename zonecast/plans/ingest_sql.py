"""DuckDB reference SQL for the queries in ``ingest``."""

from functools import partial

from zonecast.plans.tables_sql import (
    BOOKING_PICKUPS,
    IN_PERIOD,
    TRIP_PICKUPS,
    json_double,
    json_object,
    json_text,
    json_whole,
)
from zonecast.profiles import BOOKINGS, TRIPS
from zonecast.schemas import BOOKING, Fields

_CSV_FIELDS = r"""list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|"[^"]*|[^,]*),', 1),
    lambda f: nullif(CASE WHEN f LIKE '"%'
        THEN replace(regexp_replace(f, '^"|"$', '', 'g'), '""', '"') ELSE f END, ''))"""

_CAST_TEMPLATES = {
    "string": "{0}",
    "double": r"CASE WHEN regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)') THEN {0}::DOUBLE END",
    "boolean": "CASE lower({0}) WHEN 'true' THEN true WHEN 'false' THEN false END",
}

_BOOKING_FIELDS = ", ".join(
    _CAST_TEMPLATES[dtype].format(f"fields[{position}]") + f" AS {name}"
    for position, (name, dtype) in enumerate(BOOKING.items(), start=1)
)

REPAIRED_EXPORT_LINES = r"""
SELECT file_name, line_no, trim(regexp_replace(
    regexp_replace(line_text, '^\x{FEFF}', ''),
    '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), '"') AS clean_line
FROM booking_export_lines"""

EXPORTED_BOOKINGS = f"""
SELECT file_name, line_no, {_BOOKING_FIELDS}
FROM (SELECT *, clean_line AS line, {_CSV_FIELDS} AS fields FROM ({REPAIRED_EXPORT_LINES}))
WHERE len(fields) = 20 AND fields[1] IS DISTINCT FROM 'booking_date'"""

QUARANTINED_EXPORT_LINES = f"""
SELECT file_name, line_no, line_text
FROM booking_export_lines JOIN ({REPAIRED_EXPORT_LINES}) USING (file_name, line_no)
ANTI JOIN ({EXPORTED_BOOKINGS}) USING (file_name, line_no)
WHERE clean_line <> '' AND split_part(clean_line, ',', 1) <> 'booking_date'
"""

LOADED_ZONES = rf"""
SELECT try_cast(fields[1] AS INT)::BIGINT AS locationid, nullif(fields[2], 'N/A') AS borough,
    nullif(fields[3], 'N/A') AS zone_name, nullif(fields[4], 'N/A') AS service_zone
FROM (SELECT line_no, regexp_replace(line_text, '\r$', '') AS line, {_CSV_FIELDS} AS fields
      FROM zone_file_lines)
WHERE len(fields) = 4 AND regexp_full_match(fields[1], '[+-]?\d+') AND locationid IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY locationid)"""

TRIPS_PER_DATED_ZONE = f"""
WITH before AS (
    SELECT locationid, nullif(borough, 'N/A') AS borough, nullif(zone_name, 'N/A') AS zone_name,
        nullif(service_zone, 'N/A') AS service_zone
    FROM taxi_zones
),
after AS ({LOADED_ZONES}),
entries AS (
    SELECT *, 'unchanged' AS entry_kind FROM (FROM before INTERSECT FROM after)
    UNION ALL BY NAME
    SELECT *, 'old' AS entry_kind, DATE '2024-01-15' AS valid_to
    FROM (FROM before EXCEPT FROM after)
    UNION ALL BY NAME
    SELECT *, 'new' AS entry_kind, DATE '2024-01-15' AS valid_from
    FROM (FROM after EXCEPT FROM before)
),
counts AS (
    SELECT pulocationid AS locationid, coalesce(entry_kind, 'unlisted') AS entry_kind, count(*) AS n
    FROM trips LEFT JOIN entries ON pulocationid = locationid
        AND entry_kind <> if(tpep_pickup_datetime < '2024-01-15', 'new', 'old')
    WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL GROUP BY 1, 2
)
SELECT locationid, entry_kind, valid_from, valid_to, borough, zone_name, service_zone,
    coalesce(n, 0) AS trip_count
FROM entries FULL JOIN counts USING (locationid, entry_kind)"""

PICKUPS_IN_PERIOD = f"""
WITH {TRIP_PICKUPS}
SELECT ts AS pickup_ts, zone AS zone_id, time_bucket(INTERVAL 15 MINUTE, ts) AS pickup_window,
    ts::DATE AS pickup_day
FROM pickups"""


def _build_validation_query(table: str, fields: Fields) -> str:
    parse_double = partial(json_double, quoted=True)
    parsers = {"bigint": json_whole, "double": parse_double, "string": json_text}
    columns = ", ".join(
        f"{parsers[dtype](name)} AS {name}" for name, dtype in fields.items()
    )
    null_checks = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in fields
    )
    return f"""
SELECT request_id, concat_ws(',', {null_checks}) = '' AS is_valid,
    concat_ws(',', {null_checks}) AS bad_fields, * EXCLUDE (request_id)
FROM (SELECT request_id, {columns} FROM (SELECT *, {json_object("body")} AS doc FROM {table}))"""


VALIDATED_TRIP_REQUESTS = _build_validation_query("trip_requests", TRIPS.request_fields)
VALIDATED_BOOKING_REQUESTS = _build_validation_query(
    "booking_requests", BOOKINGS.request_fields
)

TRIP_AUDIT = f"""
SELECT delivered_on, count(*) AS total_rows,
    count(*) FILTER (tpep_pickup_datetime IS NULL) AS no_time,
    count(*) FILTER (NOT ({IN_PERIOD})) AS out_of_range,
    count(*) FILTER ({IN_PERIOD} AND pulocationid IS NULL) AS no_zone,
    count(*) FILTER ({IN_PERIOD} AND pulocationid IS NOT NULL) AS counted_rows,
    count(pulocationid) FILTER (pulocationid NOT IN (SELECT locationid FROM taxi_zones))
        AS unlisted_zone,
    count(*) FILTER (passenger_count IS NULL OR isnan(passenger_count)) AS default_passengers,
    count(*) - count(DISTINCT trips) AS repeated_rows
FROM trips GROUP BY delivered_on"""

BOOKING_AUDIT = f"""
WITH {BOOKING_PICKUPS}
SELECT zone AS zone_name, count(*) AS total_rows, count(*) - count(ts) AS bad_time,
    count(*) - count(DISTINCT booking_id) AS repeated_ids,
    count(*) FILTER (vehicle_type IS NULL OR coalesce(isnan(ride_distance), true)
        OR coalesce(isnan(booking_value), true)) AS defaulted_rows,
    count(*) OVER (PARTITION BY translate(zone,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ ' || chr(9) || chr(160), 'abcdefghijklmnopqrstuvwxyz')) - 1
        AS other_spellings
FROM pickups GROUP BY zone"""
