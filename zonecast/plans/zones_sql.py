"""DuckDB reference SQL for the queries in ``zones``."""

from zonecast.plans.tables_sql import DICTIONARY, decoded, json_object, json_text

KNOWN_ZONES = f"WITH {DICTIONARY} FROM dictionary ORDER BY zone_id"

ENCODED_BOOKINGS = f"""
WITH {DICTIONARY}
SELECT booking_id, zone_name, zone_id
FROM bookings JOIN dictionary ON zone_name = pickup_location"""

UNKNOWN_ZONES = f"""
WITH {DICTIONARY}
SELECT zone_name, count(*) AS request_count, min(received_at) AS first_seen,
    max(received_at) AS last_seen, 'Unknown zone: ' || zone_name AS detail
FROM (SELECT received_at, {json_object("body")} AS doc, {json_text("zone_name")} AS zone_name
      FROM booking_requests)
ANTI JOIN dictionary USING (zone_name)
WHERE zone_name IS NOT NULL GROUP BY zone_name"""

CODE_DRIFT = f"""
WITH {DICTIONARY},
names AS (
    SELECT zone_name FROM dictionary
    UNION SELECT {json_text("pickup_zone")} FROM {decoded("booking_messages")}
)
SELECT zone_name, zone_id AS old_code, row_number() OVER (ORDER BY zone_name) - 1 AS new_code,
    CASE WHEN old_code IS NULL THEN 'new' WHEN old_code = new_code THEN 'same' ELSE 'shifted' END
        AS change_kind
FROM names LEFT JOIN dictionary USING (zone_name) WHERE zone_name IS NOT NULL"""
