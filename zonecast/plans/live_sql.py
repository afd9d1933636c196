"""DuckDB reference SQL for the queries in ``live``."""

from zonecast.plans.ingest_sql import EXPORTED_BOOKINGS
from zonecast.plans.tables_sql import (
    BOOKING_TIME,
    COUNTS,
    IN_PERIOD,
    LABELS,
    LATEST_PER_ZONE,
    RECENT,
    decoded,
    json_int,
    json_text,
)

_TRIPS = f"""
pickups AS (SELECT *, {json_int("pickup_zone_id")} AS zone FROM {decoded("trip_messages")})"""

_BOOKINGS = f"""
pickups AS (SELECT *, doc ->> '$.pickup_zone' AS zone FROM {decoded("booking_messages")})"""


def _build_daily_batch_ctes(window: int, lateness: int, batches_back: int) -> str:
    """Build CTEs that simulate watermarking over daily batches.

    ``judged`` assigns each message a window and flags it as late if an earlier batch had already
    closed that window.
    """
    return f"""
batches AS (
    SELECT received_at::DATE AS batch_day,
        max(max(ts)) OVER (ORDER BY batch_day) AS max_pickup_ts,
        max(max(ts)) OVER (ORDER BY batch_day
            ROWS BETWEEN UNBOUNDED PRECEDING AND {batches_back} PRECEDING) AS known
    FROM pickups GROUP BY batch_day
),
judged AS (
    SELECT *, time_bucket(INTERVAL {window} MINUTE, ts) AS window_start,
        coalesce(window_start + INTERVAL {window + lateness} MINUTE <= known, false) AS is_late
    FROM pickups JOIN batches ON batch_day = received_at::DATE
)"""


LIVE_TRIP_COUNTS = f"""
WITH {_TRIPS}
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end, zone AS pickup_zone_id, count(*) AS trip_count
FROM pickups WHERE ts IS NOT NULL GROUP BY window_start, zone"""

LIVE_BOOKING_COUNTS = f"""
WITH {_BOOKINGS}
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end, zone AS pickup_zone, count(*) AS booking_count
FROM pickups WHERE ts IS NOT NULL GROUP BY window_start, zone"""

REPLAYED_TRIP_COUNTS = """
SELECT time_bucket(INTERVAL 5 MINUTE, tpep_pickup_datetime) AS window_start,
    try_cast(pulocationid AS INT) AS pickup_zone_id, count(*) AS trip_count
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL"""

EXPORTED_BOOKING_COUNTS = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, {BOOKING_TIME}) AS window_start,
    pickup_location AS pickup_zone, count(*) AS booking_count
FROM ({EXPORTED_BOOKINGS}) WHERE window_start IS NOT NULL GROUP BY ALL"""

TRIP_COUNT_CHANGES = f"""
WITH {_TRIPS}, {_build_daily_batch_ctes(window=5, lateness=10, batches_back=2)}
SELECT batch_day, window_start, zone AS pickup_zone_id,
    (sum(count(*)) OVER (PARTITION BY window_start, zone ORDER BY batch_day))::BIGINT AS trip_count
FROM judged WHERE ts IS NOT NULL AND NOT is_late GROUP BY batch_day, window_start, zone"""

TRIP_LATENESS_REPORT = f"""
WITH {_TRIPS}, {_build_daily_batch_ctes(window=5, lateness=10, batches_back=2)}
SELECT batch_day, count(*) AS messages, count(*) - count(ts) AS unreadable,
    count(*) FILTER (is_late) AS late, count(ts) FILTER (NOT is_late) AS accepted, max_pickup_ts
FROM judged GROUP BY batch_day, max_pickup_ts"""

BOOKING_COUNTS_OF_DAILY_RUNS = f"""
WITH {_BOOKINGS}, {_build_daily_batch_ctes(window=15, lateness=30, batches_back=1)}
SELECT window_start, zone AS pickup_zone, count(*) AS booking_count
FROM judged WHERE ts IS NOT NULL AND NOT is_late GROUP BY ALL"""

CLOSED_TRIP_WINDOWS = f"""
WITH {_TRIPS}, {_build_daily_batch_ctes(window=15, lateness=10, batches_back=2)}
SELECT window_start, zone AS pickup_zone_id, count(*) AS trip_count
FROM judged
WHERE NOT is_late AND window_start + INTERVAL 25 MINUTE <= (SELECT max(ts) FROM pickups)
GROUP BY ALL"""

BOOKING_SHORTFALLS = f"""
WITH {_BOOKINGS}, {_build_daily_batch_ctes(window=15, lateness=30, batches_back=2)}
SELECT window_start, zone AS pickup_zone, count(*) FILTER (NOT is_late) AS live_count,
    count(*) AS full_count, count(*) FILTER (is_late) AS missing_count
FROM judged GROUP BY ALL HAVING missing_count > 0"""

ARCHIVE_SUMMARY = f"""
SELECT dataset, received_at::DATE AS received_day,
    CASE WHEN doc IS NULL THEN 'not_json' WHEN ts IS NULL THEN 'bad_time' ELSE 'archived' END
        AS outcome,
    count(*) AS message_count, min(message_id) AS first_id, max(message_id) AS last_id
FROM (SELECT 'trips' AS dataset, * FROM {decoded("trip_messages")}
      UNION ALL SELECT 'bookings', * FROM {decoded("booking_messages")})
GROUP BY ALL"""

LIVE_ZONE_FEATURES = f"""
WITH pickups AS (SELECT ts, {json_text("pickup_zone")} AS zone FROM {decoded("booking_messages")}),
{COUNTS}, {RECENT}
SELECT zone AS zone_name, * EXCLUDE (zone) FROM recent {LATEST_PER_ZONE}"""

SURGE_ALERTS = f"""
WITH {_TRIPS}, {COUNTS}, {LABELS},
usual AS (
    SELECT pulocationid, hour(tpep_pickup_datetime) AS pickup_hour, count(*) / 56 AS level
    FROM trips WHERE {IN_PERIOD} GROUP BY ALL
)
SELECT w AS window_start, counts.zone::BIGINT AS zone_id, zone_name, borough, n AS trip_count,
    coalesce(level, 0) AS usual_count
FROM counts
LEFT JOIN usual ON pulocationid = counts.zone AND pickup_hour = hour(w)
LEFT JOIN labelled ON labelled.zone = counts.zone
WHERE n > 3 * usual_count + 1"""
