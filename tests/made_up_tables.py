"""Small input tables for tests. All rows, including the corrupt text, are synthetic."""

import csv
import io
import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from zonecast import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

LINE_FIELDS = {"line_no": "bigint", "line_text": "string"}

TABLE_SCHEMAS = {
    "trips": schemas.DELIVERED_TRIP,
    "taxi_zones": schemas.ZONE,
    "zone_file_lines": LINE_FIELDS,
    "bookings": schemas.BOOKING,
    "booking_export_lines": {"file_name": "string", **LINE_FIELDS},
    "trip_messages": schemas.MESSAGE,
    "booking_messages": schemas.MESSAGE,
    "trip_requests": schemas.REQUEST,
    "booking_requests": schemas.REQUEST,
}

EDGE_CASE_NAMES = [
    *(
        "Quay",
        "quay",
        "Quay ",
        "Qu\xa0ay",
        "QX 1",
        "QX 10",
        "QX 2",
        "ＱＸ 2",
        "📍 QX 2",
    ),
    *(
        "Caf\xe9",
        "Cafe\u0301",
        "CAF\xc9",
        'Yard, "East"',
        "back\\slash",
        "nan",
        "17",
        "",
        None,
    ),
]
EDGE_CASE_IDS = [0, -4, 2, 3, 5, 8, 2**31, -(2**63), None]
DAYLIGHT_SAVING_ZONE = "America/St_Johns"
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

MALFORMED_JSON = [
    None,
    "",
    "ping",
    "[]",
    "5",
    "null",
    "{",
    '{"a": 1',
    "{'a': 1}",
    "{} {}",
    "{}}",
]


def write_table(
    path: Path, fields: schemas.Fields, rows: Sequence[Mapping], files: int = 1
) -> str:
    """Append rows to a directory of Parquet files. Missing columns are written as null."""
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields.items()])
    path.mkdir(parents=True, exist_ok=True)
    num_existing = len(list(path.glob("*.parquet")))
    for part in range(files):
        table = pa.Table.from_pylist(list(rows[part::files]), schema)
        pq.write_table(table, path / f"part-{num_existing + part}.parquet")
    return str(path)


def make_trip(
    pickup_ts: datetime | None, zone: int | None, delivered_on: date = date(2024, 2, 1)
) -> dict:
    return {
        "tpep_pickup_datetime": pickup_ts,
        "pulocationid": zone,
        "delivered_on": delivered_on,
    }


def make_booking(
    booking_ts: datetime, zone: str | None, booking_id: str = "BK1"
) -> dict:
    return {
        "booking_date": f"{booking_ts:%Y-%m-%d}",
        "booking_time": f"{booking_ts:%H:%M}",
        "booking_id": booking_id,
        "pickup_location": zone,
    }


def messages(
    arrivals: Sequence[tuple[datetime, dict | str | bytes | None]],
) -> list[dict]:
    """Build message rows with descending IDs, so ID order is the reverse of input order."""
    return [
        {
            "message_id": -index,
            "received_at": received_at,
            "payload": _serialize_content(payload),
        }
        for index, (received_at, payload) in enumerate(arrivals)
    ]


def requests(
    arrivals: Sequence[tuple[datetime, dict | str | None]], first_id: int = 0
) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "received_at": received_at,
            "body": _serialize_content(body),
        }
        for request_id, (received_at, body) in enumerate(arrivals, start=first_id)
    ]


def make_request_body(demand: float = 1.0, **fields: object) -> dict:
    lags = {"lag_1": demand, "lag_2": demand, "rolling_mean_4": demand}
    return {"hour": 8, "day_of_week": 2, **lags, **fields}


def export_line(record: Mapping) -> str:
    """Serialize a booking as a raw export line: a CSV row wrapped in double quotes."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        record.get(name) for name in schemas.BOOKING
    )
    return f'"{buffer.getvalue()}"'


def write_empty_tables(data_dir: Path) -> str:
    return _write_tables(data_dir, {}, files=1)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all tables with assorted invalid data and skew (one zone has a third of the rows)."""
    rng = random.Random(7)
    bookings = _make_edge_case_bookings(rng)
    zones = [
        (1, "North", "Pier"),
        (2, "N/A", "Pier"),
        (3, None, "N/A"),
        (5, "North ", "N/A "),
    ]
    zone_lines = [
        '"locationid","borough","zone_name","service_zone"\r',
        *(
            '1,"Old","Old","Old"\r',
            '1,"N/A",N/A,""\r',
            '"2"," a ","The ""Loop"", East",\r',
        ),
        *(
            '3,"a","b"\r',
            '4,"a","b","c",\r',
            '5.0,"a","b","c"',
            '2147483648,"a","b","c"',
        ),
        *("-6,a,b\\,c", '1,"too","short"', ',"a","b","c"\r', "\r", ""),
    ]
    tables = {
        "trips": _make_edge_case_trips(rng),
        "taxi_zones": [dict(zip(schemas.ZONE, zone)) for zone in zones],
        "zone_file_lines": [
            dict(zip(LINE_FIELDS, line)) for line in enumerate(zone_lines, start=1)
        ],
        "bookings": bookings,
        "booking_export_lines": _make_edge_case_export(rng, bookings),
        "trip_messages": _make_edge_case_messages(
            rng, "pickup_zone_id", [1] * 6 + [*EDGE_CASE_IDS, "1", 1.5, [1]]
        ),
        "booking_messages": _make_edge_case_messages(
            rng, "pickup_zone", ["Hub"] * 9 + [*EDGE_CASE_NAMES, 17, "A"]
        ),
        "trip_requests": _make_edge_case_requests(
            rng, "zone_id", [1, 1, 1, 1.0, "1", "2.00", 99, *EDGE_CASE_IDS]
        ),
        "booking_requests": _make_edge_case_requests(
            rng, "zone_name", [*EDGE_CASE_NAMES, "QUAY", "Nowhere", 18]
        ),
    }
    return _write_tables(data_dir, tables, files=3)


def write_seasonal_tables(data_dir: Path) -> str:
    """Write clean tables where demand depends on zone and hour, giving models a signal to learn."""
    rng = random.Random(11)
    zone_names = {1: "Quay", 2: "QX 10", 3: "dock", 4: "Avenue"}

    def make_pickups(
        start: datetime, days: int, zones: Sequence[int]
    ) -> list[tuple[datetime, int]]:
        windows = (start + step * timedelta(minutes=15) for step in range(days * 96))
        return [
            (window + timedelta(minutes=rng.randrange(15)), zone)
            for window in windows
            for zone in zones
            for _ in range(
                int(zone * (1 + math.sin(window.hour / 24 * math.tau)) + rng.random())
            )
        ]

    def make_messages(
        zone_field: str, events: Sequence[tuple[datetime, object]]
    ) -> list[dict]:
        return messages(
            [
                (ts, {"pickup_datetime": str(ts), zone_field: zone})
                for ts, zone in events
            ]
        )

    def make_requests(start: datetime, zone_field: str, zones: Sequence) -> list[dict]:
        bodies = [
            make_request_body(rng.randrange(7), **{zone_field: rng.choice(zones)})
            for _ in range(140)
        ]
        return requests(
            [(start + timedelta(hours=hour), body) for hour, body in enumerate(bodies)]
        )

    jan_pickups = make_pickups(datetime(2025, 1, 12), 20, (1, 2, 3))
    feb_pickups = make_pickups(datetime(2025, 2, 1), 6, (1, 2, 3, 4))
    bookings = [make_booking(ts, zone_names[zone]) for ts, zone in jan_pickups]
    tables = {
        "trips": [
            make_trip(*pickup)
            for pickup in make_pickups(datetime(2024, 1, 1), 14, (1, 2, 3))
        ],
        "taxi_zones": [{"locationid": 1, "borough": "North", "zone_name": "Pier"}],
        "bookings": bookings,
        "booking_export_lines": [
            {"file_name": "a.csv", "line_no": line_no, "line_text": export_line(record)}
            for line_no, record in enumerate(bookings[:2000], start=1)
        ],
        "trip_messages": make_messages(
            "pickup_zone_id", make_pickups(datetime(2024, 2, 1), 2, (1, 2, 3))
        ),
        "booking_messages": make_messages(
            "pickup_zone", [(ts, zone_names[zone]) for ts, zone in feb_pickups]
        ),
        "trip_requests": make_requests(
            datetime(2024, 1, 1), "zone_id", [1, 2, 3, "3", 99, None]
        ),
        "booking_requests": make_requests(
            datetime(2025, 2, 1), "zone_name", [*zone_names.values(), "quay", 7]
        ),
    }
    return _write_tables(data_dir, tables, files=1)


def _write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], files: int
) -> str:
    for name, fields in TABLE_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", fields, tables.get(name, []), files)
    return str(data_dir)


def _serialize_content(content: dict | str | bytes | None) -> str | bytes | None:
    return json.dumps(content) if isinstance(content, dict) else content


def _make_edge_case_trips(rng: random.Random) -> list[dict]:
    start = datetime(2024, 1, 9, 22)
    delivery_dates = [date(2024, 1, 11), date(2024, 1, 18), date(2024, 2, 8)]
    timestamps = [
        start + timedelta(seconds=rng.randrange(36 * 3600)) for _ in range(700)
    ]
    timestamps = [ts for ts in timestamps if not 3 <= ts.hour < 5]
    timestamps += [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(1901, 5, 5, 5, 5),
    ]
    timestamps += [datetime(2037, 3, 8), DST_GAP_TIME, datetime(2024, 1, 15)]
    timestamps += [
        datetime(2024, 1, 10, 18, 14, 59, 999999),
        datetime(2024, 1, 10, 18, 15),
    ]
    zones = [1] * 17 + [*EDGE_CASE_IDS, *range(10, 35)]
    trips = [
        make_trip(ts, rng.choice(zones), rng.choices(delivery_dates, [9, 9, 1])[0])
        for ts in timestamps
    ]
    trips += [make_trip(ts, 1, delivery_dates[0]) for ts in timestamps[-8:]]
    # The last delivery adds a new zone and extends the time series at both ends.
    trips += [
        make_trip(start + timedelta(hours=hours), 77, delivery_dates[-1])
        for hours in (-2, 38)
    ]
    for record in trips:
        record["tpep_dropoff_datetime"] = rng.choice(timestamps[-20:])
        record["dolocationid"] = rng.choice(zones)
        for name in ("passenger_count", "trip_distance", "fare_amount", "total_amount"):
            record[name] = rng.choice([None, math.nan, 0.0, -2.5, 1e21, 1 / 3])
    return trips + trips[:40]


def _make_edge_case_bookings(rng: random.Random) -> list[dict]:
    choices = {
        "booking_status": [
            "Completed",
            " COMPLETED ",
            "Completed\t",
            "Broken off",
            None,
        ],
        "customer_id": ["", None, *(f"RD{number}" for number in range(60))],
        "vehicle_type": ["Van", "", None],
        "drop_location": EDGE_CASE_NAMES,
        "canceled_by_customer": [True, False, None],
        "canceled_by_driver": [True, False, None],
        "incomplete_ride": [True, False, None],
        "booking_value": [120.0, 0.0, math.nan, None],
        "ride_distance": [2.5, -1.0, math.nan, None],
    }
    bookings = []
    for _ in range(600):
        ts = datetime(2025, 1, 19, 10, 20) + timedelta(minutes=rng.randrange(30 * 60))
        record = make_booking(
            ts, rng.choice(["Hub"] * 9 + EDGE_CASE_NAMES), f"BK{rng.randrange(400)}"
        )
        bookings.append(
            record | {name: rng.choice(values) for name, values in choices.items()}
        )
    bad_dates = [
        None,
        "",
        "2025-02-30",
        "2025-1-20",
        "20/01/2025",
        " 2025-01-20",
        "0000-01-20",
    ]
    bad_times = [
        None,
        "",
        "24:00",
        "9:05",
        "09:60",
        "09:05:00",
        "09:05 ",
        "09:05\n",
        "٠٩:٠٥",
    ]
    base_booking = bookings[0]
    bookings += [
        base_booking | {"booking_date": day, "pickup_location": "Lost"}
        for day in bad_dates
    ]
    bookings += [
        base_booking | {"booking_time": time, "pickup_location": "Hub"}
        for time in bad_times
    ]
    return bookings + bookings[:20]


def _make_edge_case_export(
    rng: random.Random, bookings: Sequence[Mapping]
) -> list[dict]:
    header = export_line({name: name for name in schemas.BOOKING})
    overrides = {
        "avg_vtat": "1,240",
        "avg_ctat": "1e3",
        "booking_value": " 5",
        "incomplete_ride": "no",
    }
    lines = [
        export_line(record) for record in [*bookings[:300], bookings[1] | overrides]
    ]
    lines += [
        header,
        '""',
        "  ",
        "",
        lines[0][:40],
        lines[1][:-1] + ',spare"',
        '" "',
        "," * 19,
    ]
    templates = [
        "{}",
        "{}\r",
        "\ufeff{}",
        ' \t"{}"\u2003',
        "\xa0{}\x85",
        " \ufeff{}",
        '" {}',
    ]
    rng.shuffle(lines)
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": rng.choice(templates).format(line),
        }
        for name, file_lines in (("a b.csv", lines[:200]), ("_c=d.csv", lines[200:]))
        for line_no, line in enumerate([header, *file_lines], start=1)
    ]


def _make_edge_case_messages(
    rng: random.Random, zone_field: str, zones: Sequence
) -> list[dict]:
    start = datetime(2024, 3, 8)
    arrivals = []
    for day in (0, 1, 2, 5, 6, 7):
        for _ in range(80):
            received_at = start + timedelta(days=day, seconds=rng.randrange(4 * 3600))
            delay = timedelta(
                seconds=rng.choice([-5, 0, 0.25, 30, 900, 86400, 172800, 345600])
            )
            event = {
                zone_field: rng.choice(zones),
                "pickup_datetime": str(received_at - delay),
            }
            numeric_fields = {
                "trip_distance": math.nan,
                "fare_amount": "12.5",
                "booking_value": 7,
            }
            arrivals.append(
                (
                    received_at,
                    event | rng.choice([{}, numeric_fields, {"app": {zone_field: 3}}]),
                )
            )
    valid_json = json.dumps(
        {"pickup_datetime": str(DST_GAP_TIME), zone_field: zones[0]}
    )
    corrupt_json = [
        valid_json + " x",
        valid_json[:-1],
        f"[{valid_json}]",
        valid_json[:-1].encode() + b', "note": "\xff"}',
    ]
    bad_times = [
        "NaT",
        "",
        None,
        5,
        "2024-02-30 10:00:00",
        "2024-03-08T10:00:00",
        "2024-03-08",
    ]
    bad_payloads = [
        *MALFORMED_JSON,
        *corrupt_json,
        {},
        *({"pickup_datetime": ts} for ts in bad_times),
    ]
    arrivals += [(start + timedelta(days=3), payload) for payload in bad_payloads]
    arrivals += [(start + timedelta(days=2), f" {valid_json}\n")]
    arrivals += [
        (start, {"pickup_datetime": "1969-07-20 20:17:40", zone_field: zones[0]})
    ]
    return messages(arrivals + arrivals[:10])


def _make_edge_case_requests(
    rng: random.Random, zone_field: str, zones: Sequence
) -> list[dict]:
    values = [
        7,
        "7",
        18.0,
        3.5,
        "noon",
        "",
        None,
        [1.0],
        True,
        "1,25",
        "1e3",
        2**64,
        math.nan,
        -1,
    ]
    bodies = [*MALFORMED_JSON, {}, {zone_field.upper(): zones[0]}]
    for _ in range(300):
        body = make_request_body(**{zone_field: rng.choice(zones)})
        bodies.append(
            body | rng.choice([{}, {rng.choice(list(body)): rng.choice(values)}])
        )
    start = datetime(2024, 1, 9, 18)
    return requests(
        [(start + rng.randrange(600) * timedelta(minutes=5), body) for body in bodies]
    )
