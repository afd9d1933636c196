"""CTEs shared by the DuckDB reference queries. They favour readability over performance."""

IN_PERIOD = (
    "tpep_pickup_datetime >= '2024-01-01' AND tpep_pickup_datetime < '2024-01-15'"
)

TRIP_PICKUPS = f"""
pickups AS (
    SELECT *, tpep_pickup_datetime AS ts, pulocationid AS zone FROM trips WHERE {IN_PERIOD}
)"""

BOOKING_TIME = r"""
CASE WHEN regexp_full_match(booking_date, '\d{4}-\d\d-\d\d') AND booking_date >= '0001'
      AND regexp_full_match(booking_time, '([01]\d|2[0-3]):[0-5]\d')
     THEN try_strptime(booking_date || ' ' || booking_time, '%Y-%m-%d %H:%M') END"""

BOOKING_PICKUPS = f"""
pickups AS (SELECT *, {BOOKING_TIME} AS ts, pickup_location AS zone FROM bookings)"""

COUNTS = """
counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS w, zone, count(*) AS n
    FROM pickups WHERE ts IS NOT NULL AND zone IS NOT NULL GROUP BY ALL
)"""

TRIP_COUNTS = f"{TRIP_PICKUPS}, {COUNTS}"
BOOKING_COUNTS = f"{BOOKING_PICKUPS}, {COUNTS}"

DENSE = """
cells AS (
    SELECT zone, unnest(generate_series(
        (SELECT min(w) FROM counts), (SELECT max(w) FROM counts), INTERVAL 15 MINUTE)) AS w
    FROM (SELECT DISTINCT zone FROM counts)
),
dense AS (SELECT w, zone, coalesce(n, 0) AS n FROM cells LEFT JOIN counts USING (w, zone))"""

FEATURES = f"""{DENSE},
features AS (
    SELECT *, hour(w)::INT AS hour, (isodow(w) - 1)::INT AS day_of_week,
        (isodow(w) >= 6)::INT AS is_weekend,
        (lag(n, 1) OVER z)::DOUBLE AS lag_1, (lag(n, 2) OVER z)::DOUBLE AS lag_2,
        CASE WHEN count(*) OVER four = 4 THEN avg(n) OVER four END AS rolling_mean_4,
        (lead(n) OVER z)::DOUBLE AS target
    FROM dense
    WINDOW z AS (PARTITION BY zone ORDER BY w),
        four AS (PARTITION BY zone ORDER BY w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
),
complete AS (FROM features WHERE rolling_mean_4 IS NOT NULL AND target IS NOT NULL)"""

SPLIT = f"""{FEATURES},
split AS (
    SELECT *, epoch(w) <= (SELECT quantile_cont(epoch(w), 0.8) + 0.001 FROM complete) AS is_train
    FROM complete
)"""

RECENT = """
recent AS (
    SELECT zone, w AS last_window, n::DOUBLE AS lag_1, (lag(n) OVER four)::DOUBLE AS lag_2,
        avg(n) OVER four AS rolling_mean_4
    FROM counts
    WINDOW four AS (PARTITION BY zone ORDER BY w ROWS 3 PRECEDING)
    QUALIFY count(*) OVER four = 4
)"""

LATEST_PER_ZONE = "QUALIFY last_window = max(last_window) OVER (PARTITION BY zone)"

HISTORY = f"""{RECENT},
history AS (
    SELECT as_of, recent.*
    FROM (SELECT zone, unnest((SELECT list(DISTINCT w) FROM counts)) AS as_of
          FROM (SELECT DISTINCT zone FROM counts)) asked
    ASOF JOIN recent ON asked.zone = recent.zone AND as_of >= last_window
)"""

LABELS = """
labelled AS (
    SELECT locationid AS zone, nullif(zone_name, 'N/A') AS zone_name,
        nullif(borough, 'N/A') AS borough
    FROM taxi_zones
)"""

DICTIONARY = """
dictionary AS (
    SELECT zone_name, row_number() OVER (ORDER BY zone_name) - 1 AS zone_id
    FROM (SELECT DISTINCT pickup_location AS zone_name FROM bookings WHERE zone_name IS NOT NULL)
)"""


def json_object(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is a JSON object, otherwise null."""
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


def json_text(field: str) -> str:
    """Build SQL that extracts a field from ``doc`` if it is a JSON string."""
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN doc ->> '$.{field}' END"


def json_int(field: str) -> str:
    """Build SQL that extracts a field from ``doc`` if it is a 32-bit JSON integer."""
    return f"""CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.{field}' AS INT) END"""


def json_double(field: str, quoted: bool = False) -> str:
    """Build SQL that extracts a field from ``doc`` if it is a finite JSON number.

    If ``quoted`` is true, strings in plain decimal notation are also accepted.
    """
    expr = f"(doc ->> '$.{field}')"
    return rf"""CASE WHEN (json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR ({quoted} AND regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)')))
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN {expr}::DOUBLE END"""


def json_whole(field: str) -> str:
    """Build SQL that extracts a field from ``doc`` if it holds a 64-bit integer, quoted or not."""
    return f"""CASE WHEN {json_double(field, quoted=True)} % 1 = 0
        THEN try_cast(doc ->> '$.{field}' AS BIGINT) END"""


def decoded(table: str) -> str:
    """Build a subquery that decodes messages into a JSON object ``doc`` and pickup time ``ts``."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"""(
    SELECT *, CASE WHEN regexp_full_match(doc ->> '$.pickup_datetime', '{pattern}')
        THEN try_cast(doc ->> '$.pickup_datetime' AS TIMESTAMP) END AS ts
    FROM (SELECT *, {json_object("try(decode(payload))")} AS doc FROM {table}))"""
