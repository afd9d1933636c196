"""DuckDB reference SQL for the queries in ``demand``."""

from zonecast.plans.tables_sql import (
    BOOKING_COUNTS,
    BOOKING_PICKUPS,
    DENSE,
    LABELS,
    TRIP_COUNTS,
)

TRIP_DEMAND = f"""
WITH {TRIP_COUNTS} SELECT w AS pickup_window, zone AS zone_id, n AS trip_count FROM counts"""

BOOKING_DEMAND = f"""
WITH {BOOKING_COUNTS} SELECT w AS pickup_window, zone AS zone_name, n AS trip_count FROM counts"""

DENSE_TRIP_DEMAND = f"""
WITH {TRIP_COUNTS}, {DENSE}
SELECT w AS pickup_window, zone AS zone_id, n AS trip_count FROM dense"""

DENSE_BOOKING_DEMAND = f"""
WITH {BOOKING_COUNTS}, {DENSE}
SELECT w AS pickup_window, zone AS zone_name, n AS trip_count FROM dense"""

SELECTABLE_WINDOWS = f"""
SELECT dataset, w AS pickup_window, strftime(w, '%Y-%m-%d %H:%M') AS window_label,
    w = max(w) OVER (PARTITION BY dataset) AS is_default
FROM ((WITH {TRIP_COUNTS} SELECT 'trips' AS dataset, w FROM counts)
      UNION (WITH {BOOKING_COUNTS} SELECT 'bookings', w FROM counts))"""

DELIVERED_DEMAND = """
SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS pickup_window,
    pulocationid AS zone_id, count(*) AS trip_count,
    min(delivered_on) AS first_delivery, max(delivered_on) AS last_delivery
FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL GROUP BY ALL"""

DEMAND_GAPS = f"""
WITH {TRIP_COUNTS}, {DENSE}
SELECT zone AS zone_id, min(w) AS gap_start, max(w) + INTERVAL 15 MINUTE AS gap_end,
    count(*) AS empty_windows
FROM (SELECT *, sum(n) OVER (PARTITION BY zone ORDER BY w) AS so_far FROM dense)
WHERE n = 0 GROUP BY zone, so_far HAVING count(*) >= 4"""

DAILY_COMPLETION = f"""
WITH {BOOKING_PICKUPS}
SELECT zone AS zone_name, ts::DATE AS booking_day, count(*) AS requests,
    count(*) FILTER (lower(trim(booking_status, ' ')) = 'completed') AS completed,
    count(*) FILTER (canceled_by_customer) AS customer_cancels,
    count(*) FILTER (canceled_by_driver) AS driver_cancels,
    count(*) FILTER (incomplete_ride) AS incomplete_rides,
    completed / requests AS completion_rate
FROM pickups WHERE zone IS NOT NULL AND ts IS NOT NULL GROUP BY zone, booking_day"""

BOROUGH_HOURS = f"""
WITH {TRIP_COUNTS}, {LABELS}
SELECT borough, pickup_hour, sum(n)::BIGINT AS trip_count, count(*) AS active_zones,
    first(zone ORDER BY n DESC, zone) AS busiest_zone_id
FROM (SELECT zone, date_trunc('hour', w) AS pickup_hour, sum(n) AS n FROM counts GROUP BY ALL)
LEFT JOIN labelled USING (zone) GROUP BY ALL"""

WEEKLY_PROFILE = f"""
WITH {BOOKING_COUNTS}, {DENSE}
SELECT zone AS zone_name, (isodow(w) - 1)::INT AS day_of_week, hour(w)::INT AS hour,
    count(*) AS window_count, avg(n) AS mean_count, stddev_pop(n) AS std_count, max(n) AS max_count
FROM dense GROUP BY ALL"""

AUTOCORRELATION = f"""
WITH {TRIP_COUNTS}, {DENSE}
SELECT later.zone AS zone_id, lag_windows, count(earlier.n) AS pair_count,
    nullif(round(corr(later.n, earlier.n), 6), 'NaN'::DOUBLE) AS correlation
FROM (SELECT *, unnest([1, 2, 3, 4, 96, 672]) AS lag_windows FROM dense) later
LEFT JOIN dense earlier
    ON earlier.zone = later.zone AND earlier.w = later.w - lag_windows * INTERVAL 15 MINUTE
GROUP BY ALL"""

DEMAND_QUANTILES = f"""
WITH {BOOKING_COUNTS}, {DENSE}
SELECT zone AS zone_name, count(*) AS window_count, max(n) AS max_count,
    quantile_disc(n, 0.5) AS p50, quantile_disc(n, 0.9) AS p90, quantile_disc(n, 0.99) AS p99
FROM dense GROUP BY zone"""
