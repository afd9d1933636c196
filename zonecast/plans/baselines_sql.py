"""DuckDB reference SQL for the queries in ``baselines``."""

from zonecast.plans.tables_sql import (
    BOOKING_COUNTS,
    DENSE,
    HISTORY,
    LABELS,
    LATEST_PER_ZONE,
    RECENT,
    SPLIT,
    TRIP_COUNTS,
)

_TOP_TWENTY = f"""{RECENT},
leaders AS (
    SELECT zone, rolling_mean_4 AS predicted_demand,
        (row_number() OVER (ORDER BY rolling_mean_4 DESC, zone))::INT AS rank
    FROM (FROM recent {LATEST_PER_ZONE}) QUALIFY rank <= 20
)"""

_TOP_TWENTY_HISTORY = f"""{HISTORY},
leaders AS (
    SELECT as_of,
        (row_number() OVER (PARTITION BY as_of ORDER BY rolling_mean_4 DESC, zone))::INT AS rank,
        zone, rolling_mean_4 AS predicted_demand
    FROM history QUALIFY rank <= 20
)"""

TOP_TRIP_ZONES = f"""
WITH {TRIP_COUNTS}, {_TOP_TWENTY}, {LABELS}
SELECT zone AS zone_id, zone_name, borough, predicted_demand, rank
FROM leaders LEFT JOIN labelled USING (zone)"""

TOP_TRIP_ZONE_SERIES = f"""
SELECT zone_name AS name, predicted_demand AS value FROM ({TOP_TRIP_ZONES}) WHERE rank <= 15"""

TOP_BOOKING_ZONES = f"""
WITH {BOOKING_COUNTS}, {_TOP_TWENTY}
SELECT zone AS zone_name, predicted_demand, rank FROM leaders"""

BOOKING_RANKING_HISTORY = f"""
WITH {BOOKING_COUNTS}, {_TOP_TWENTY_HISTORY}
SELECT as_of, rank, zone AS zone_name, predicted_demand FROM leaders"""

TOP_LIST_HITS = f"""
WITH {TRIP_COUNTS}, {_TOP_TWENTY_HISTORY},
actual AS (
    SELECT w - INTERVAL 15 MINUTE AS as_of, zone FROM counts
    QUALIFY row_number() OVER (PARTITION BY w ORDER BY n DESC, zone) <= 20
)
SELECT w AS as_of,
    (SELECT count(*) FROM leaders WHERE as_of = w) AS predicted_zones,
    (SELECT count(*) FROM actual WHERE as_of = w) AS actual_zones,
    (SELECT count(*) FROM leaders JOIN actual USING (as_of, zone) WHERE as_of = w) AS hits
FROM (SELECT DISTINCT w FROM counts WHERE w < (SELECT max(w) FROM counts))"""

TOP_LIST_HIT_RATE = (
    f"SELECT *, hits / nullif(actual_zones, 0) AS hit_rate FROM ({TOP_LIST_HITS})"
)

_BASELINE_ERRORS = f"""{SPLIT},
guesses AS (
    SELECT target, (SELECT avg(target) FROM split WHERE is_train) AS train_mean,
        lag_1, rolling_mean_4, coalesce(counts.n, 0)::DOUBLE AS day_before
    FROM split LEFT JOIN counts
        ON counts.zone = split.zone AND counts.w = split.w + INTERVAL 15 MINUTE - INTERVAL 24 HOUR
    WHERE NOT is_train
)
SELECT predictor, count(*) AS test_rows, avg(abs(guess - target)) AS mae,
    sqrt(avg((guess - target) ** 2)) AS rmse
FROM guesses UNPIVOT (guess FOR predictor IN (train_mean, lag_1, rolling_mean_4, day_before))
GROUP BY predictor"""

TRIP_BASELINE_ERRORS = f"WITH {TRIP_COUNTS}, {_BASELINE_ERRORS}"
BOOKING_BASELINE_ERRORS = f"WITH {BOOKING_COUNTS}, {_BASELINE_ERRORS}"

ROLLED_MEAN_FORECAST = f"""
WITH RECURSIVE {BOOKING_COUNTS}, {DENSE},
rolled AS (
    SELECT zone, 0 AS step_no, max(w) AS w, list(n::DOUBLE ORDER BY w)[-4:] AS tail
    FROM dense GROUP BY zone HAVING count(*) >= 4
    UNION ALL
    SELECT zone, step_no + 1, w + INTERVAL 15 MINUTE, list_append(tail[2:], list_sum(tail) / 4)
    FROM rolled WHERE step_no < 8
)
SELECT zone AS zone_name, step_no, w AS forecast_window, tail[4] AS predicted_demand
FROM rolled WHERE step_no > 0"""
