"""DuckDB reference SQL for the queries in ``features``."""

from zonecast.plans.tables_sql import (
    BOOKING_COUNTS,
    COUNTS,
    DICTIONARY,
    FEATURES,
    HISTORY,
    IN_PERIOD,
    LATEST_PER_ZONE,
    RECENT,
    SPLIT,
    TRIP_COUNTS,
    json_object,
    json_whole,
)

TRIP_LAG_FEATURES = f"""
WITH {TRIP_COUNTS}, {FEATURES}
SELECT w AS pickup_window, zone AS zone_id, n AS trip_count, * EXCLUDE (w, zone, n, target)
FROM features"""

TRIP_TRAINING_ROWS = f"""
WITH {TRIP_COUNTS}, {FEATURES}
SELECT w AS pickup_window, zone AS zone_id, n AS trip_count, * EXCLUDE (w, zone, n) FROM complete"""

BOOKING_TRAINING_ROWS = f"""
WITH {BOOKING_COUNTS}, {SPLIT}, {DICTIONARY}
SELECT w AS pickup_window, zone_name, zone_id, n AS trip_count, hour, day_of_week,
    lag_1, lag_2, rolling_mean_4, target, is_train
FROM split JOIN dictionary ON zone_name = zone"""

TRIP_SPLIT_SUMMARY = f"""
WITH {TRIP_COUNTS}, {SPLIT}
SELECT if(is_train, 'train', 'test') AS split_name, count(*) AS row_count,
    min(w) AS first_window, max(w) AS last_window, avg(target) AS mean_target
FROM split GROUP BY is_train"""

CHANGED_TRAINING_ROWS = f"""
WITH earlier AS (
    WITH pickups AS (
        SELECT tpep_pickup_datetime AS ts, pulocationid AS zone FROM trips
        WHERE {IN_PERIOD} AND delivered_on < (SELECT max(delivered_on) FROM trips)
    ), {COUNTS}, {FEATURES} FROM complete
),
rebuilt AS (WITH {TRIP_COUNTS}, {FEATURES} FROM complete)
SELECT w AS pickup_window, zone AS zone_id, if(known, 'update', 'insert') AS change_kind,
    n AS trip_count, lag_1, lag_2, rolling_mean_4, target
FROM (FROM rebuilt EXCEPT FROM earlier)
LEFT JOIN (SELECT w, zone, true AS known FROM earlier) USING (w, zone)"""

TRIP_FORECAST_INPUTS = f"""
WITH {TRIP_COUNTS}, {RECENT}
SELECT zone AS zone_id, last_window, 18 AS hour, 2 AS day_of_week, lag_1, lag_2, rolling_mean_4
FROM recent WHERE last_window <= '2024-01-10 18:00:00' {LATEST_PER_ZONE}"""

BOOKING_FORECAST_INPUTS = f"""
WITH {BOOKING_COUNTS}, {RECENT}
SELECT zone AS zone_name, last_window, 9 AS hour, 0 AS day_of_week, lag_1, lag_2, rolling_mean_4
FROM recent WHERE last_window <= '2025-01-20 09:00:00' {LATEST_PER_ZONE}"""

TRIP_FORECAST_INPUT_HISTORY = f"""
WITH {TRIP_COUNTS}, {HISTORY}
SELECT as_of, zone AS zone_id, last_window, lag_1, lag_2, rolling_mean_4 FROM history"""

DEMAND_ON_ARRIVAL = f"""
WITH {TRIP_COUNTS}, {RECENT},
asked AS (
    SELECT request_id, received_at - INTERVAL 15 MINUTE AS latest_start,
        {json_object("body")} AS doc, {json_whole("zone_id")} AS zone_id
    FROM trip_requests
)
SELECT request_id, zone_id, last_window, lag_1, lag_2, rolling_mean_4
FROM asked ASOF LEFT JOIN recent ON zone_id = zone AND latest_start >= last_window
WHERE zone_id IS NOT NULL"""

LAG_SKEW = f"""
WITH {TRIP_COUNTS}, {FEATURES}, {RECENT}
SELECT complete.zone AS zone_id, count(*) AS compared_rows,
    count(*) FILTER (recent.lag_1 <> complete.lag_1) AS lag_1_differs,
    avg(recent.lag_1 - complete.lag_1) AS mean_lag_1_gap,
    avg(recent.rolling_mean_4 - complete.rolling_mean_4) AS mean_rolling_gap
FROM complete ASOF JOIN recent ON complete.zone = recent.zone AND w >= last_window
GROUP BY ALL"""
