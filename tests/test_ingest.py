"""Test the output of the ingest jobs. File contents, including malformed data, are synthetic."""

import csv
import random
import shutil
from collections import Counter
from datetime import date, datetime, timedelta
from io import StringIO
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col

from tests.made_up_tables import make_booking, export_line, make_trip, write_table
from tests.support import evaluate, to_sorted_tuples
from zonecast import schemas
from zonecast.functions.text import parse_csv_fields
from zonecast.jobs import ingest
from zonecast.plans.ingest import sample_trips_for_replay
from zonecast.profiles import TRIPS
from zonecast.session import session_settings
from zonecast.sources.booking_exports import classify_lines
from zonecast.sources.lines import read_lines
from zonecast.sources.records import read_bookings, read_trips
from zonecast.sources.zone_lookup import read_zone_lookup

NOON = datetime(2024, 1, 3, 12)


def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, many_partitions
):
    files = {
        "big.csv": [f"line {n}\r" * (n % 3) for n in range(3000)],
        "a b+c%.csv": ["", "x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    assert to_sorted_tuples(read_lines(spark, str(tmp_path))) == sorted(
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], start=1)
    )


def test_repair_preserves_line_order_per_file(
    spark, odd_dir, tmp_path, many_partitions
):
    source = f"{odd_dir}/booking_export_lines.parquet"
    repaired = to_sorted_tuples(ingest.repair_export(spark, source, str(tmp_path)))
    partition_dirs = list((tmp_path / "repaired").glob("file_name=*"))
    assert len(partition_dirs) == 2
    for path in partition_dirs:
        name, parts = unquote(path.name.removeprefix("file_name=")), sorted(
            path.glob("part-*")
        )
        assert len(parts) > 1
        content = b"".join(part.read_bytes() for part in parts).decode()
        assert content == "".join(
            f"{line}\n" for file, _, line in repaired if file == name
        )


def test_repair_rerun_overwrites_only_previous_output(spark, tmp_path):
    for name in ("first.csv", "second.csv"):
        (tmp_path / name).write_bytes('\ufeff\t"" a,"b" ,c "\u2003\r\n'.encode())
        repaired_df = ingest.repair_export(spark, str(tmp_path / name), str(tmp_path))
    assert to_sorted_tuples(repaired_df) == [("second.csv", 1, ' a,"b" ,c ')]
    assert [path.name for path in (tmp_path / "repaired").glob("file*")] == [
        "file_name=second.csv"
    ]
    assert (tmp_path / "first.csv").exists()


def test_loaded_bookings_round_trip(spark, odd_dir, tmp_path):
    loaded_df = ingest.load_export(
        spark, f"{odd_dir}/booking_export_lines.parquet", str(tmp_path)
    )
    stored_df = read_bookings(spark, str(tmp_path / "bookings"))
    assert to_sorted_tuples(stored_df) == to_sorted_tuples(loaded_df, *schemas.BOOKING)
    for part in (tmp_path / "bookings").glob("part-*"):
        assert part.read_text(encoding="utf-8").startswith(",".join(schemas.BOOKING))


def test_load_export_handles_custom_header_and_malformed_lines(spark, tmp_path):
    record = make_booking(NOON, ' Yard, "East"\r\\ ') | {
        "booking_value": 120000000,
        "avg_vtat": "free",
    }
    record["incomplete_reason"] = "no, " * 30_000
    valid_line = export_line(record)
    header = export_line(dict.fromkeys(schemas.BOOKING, "Day"))
    lines = [
        header,
        valid_line,
        '""',
        valid_line[:30],
        header,
        valid_line[:-1] + ',x"',
        "a," * 30_000,
    ]
    (tmp_path / "raw.csv").write_bytes("\r\n".join(lines).encode())
    ingest.load_export(
        spark, str(tmp_path / "raw.csv"), str(tmp_path), header_start="Day"
    )
    stored_df = read_bookings(spark, str(tmp_path / "bookings"))
    columns = ("pickup_location", "booking_value", "avg_vtat")
    assert to_sorted_tuples(stored_df, *columns) == [
        (record["pickup_location"], 1.2e8, None)
    ]
    assert stored_df.first().incomplete_reason == record["incomplete_reason"]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert to_sorted_tuples(quarantine_df, "file_name", "line_no") == [
        ("raw.csv", n) for n in (4, 6, 7)
    ]


def test_export_lines_with_special_characters_are_not_dropped(spark, tmp_path):
    rng = random.Random(2)
    special_chars = [
        "\uffff",
        "\ufffe",
        "\ufeff",
        "\x01",
        "\x85",
        "\u2028",
        "#",
        ",",
        '"',
        "\\",
        "'",
    ]
    special_chars += [chr(rng.randrange(0xE000, 0x110000)) for _ in range(50)]
    names = [f"a{char}z" for char in special_chars for _ in range(2)]
    lines = [export_line(make_booking(NOON, name)) for name in names]
    lines += ["", "booking_date" + "," * 30_000, "\uffff"]
    (tmp_path / "raw.csv").write_bytes("\n".join(lines).encode())
    counts_df = (
        classify_lines(read_lines(spark, str(tmp_path / "raw.csv")))
        .groupBy("kind")
        .count()
    )
    assert dict(counts_df.collect()) == {
        "record": len(names),
        "blank": 1,
        "header": 1,
        "malformed": 1,
    }
    ingest.load_export(spark, str(tmp_path / "raw.csv"), str(tmp_path))
    stored = to_sorted_tuples(
        read_bookings(spark, str(tmp_path / "bookings")), "pickup_location"
    )
    assert stored == sorted((name,) for name in names)
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "quarantine")), "line_no"
    ) == [(len(lines),)]


def test_parse_csv_fields_round_trips_csv_writer_output(spark):
    rng, expected = random.Random(3), {}
    for _ in range(500):
        fields = ["".join(rng.choices('ab ,"\\', k=rng.randrange(4))) for _ in range(3)]
        csv.writer(buffer := StringIO(), lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    assert (
        evaluate(spark, parse_csv_fields(col("value")), "string", expected) == expected
    )


def test_detects_format_from_content_and_rejects_mixed_formats(spark, tmp_path):
    write_table(tmp_path / "named", schemas.BOOKING, [make_booking(NOON, "Quay")] * 3)
    source_dir = tmp_path / "a b+c%20"
    source_dir.mkdir()
    shutil.copy(next((tmp_path / "named").iterdir()), source_dir / "000000_0")
    assert (
        to_sorted_tuples(read_bookings(spark, str(source_dir)), "pickup_location")
        == [("Quay",)] * 3
    )
    with pytest.raises(ValueError, match="parquet files, not text"):
        read_bookings(spark, str(source_dir), file_format="text")
    (source_dir / "0.csv").write_text("header\n" * 5000)
    with pytest.raises(ValueError, match="both"):
        read_bookings(spark, str(source_dir))


def test_booking_csv_is_read_by_position_with_times_as_strings(spark, tmp_path):
    record = make_booking(NOON, "Quay") | {
        "incomplete_ride": True,
        "customer_rating": 4.5,
    }
    lines = [",".join(f"Column {n}" for n in range(20)), export_line(record)[1:-1], ""]
    (tmp_path / "clean.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    (row,) = read_bookings(spark, str(tmp_path / "clean.csv")).collect()
    assert row.asDict() == dict.fromkeys(schemas.BOOKING) | record


def test_read_trips_normalizes_column_case_and_numeric_types(spark, tmp_path):
    source_schema = {**schemas.TRIP, "pulocationid": "int", "passenger_count": "bigint"}
    fields = {name.upper(): dtype for name, dtype in source_schema.items()}
    path = write_table(tmp_path, fields, [{"PULOCATIONID": 7, "PASSENGER_COUNT": 2}])
    trips_df = read_trips(spark, path)
    assert dict(trips_df.dtypes) == schemas.TRIP
    assert to_sorted_tuples(trips_df, "pulocationid", "passenger_count") == [(7, 2.0)]


def test_load_zones_quarantines_invalid_csv_rows(spark, tmp_path):
    lines = [
        '"LocationID","a","b","c"',
        '1,"N/A","Pier, Upper",""',
        'Z2,"a","b","c"',
        '3,"a"',
        "",
    ]
    source = tmp_path / "zones.csv"
    source.write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    ingest.load_zones(spark, str(source), str(tmp_path))
    for path in (source, tmp_path / "zones"):
        assert to_sorted_tuples(read_zone_lookup(spark, str(path))) == [
            (1, None, "Pier, Upper", None)
        ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert to_sorted_tuples(quarantine_df, "line_no", "reason") == [
        (3, "bad id"),
        (4, "wrong field count"),
    ]


def test_extract_rerun_overwrites_only_dates_in_range(spark, tmp_path):
    days = [NOON + timedelta(days=offset) for offset in range(4)]
    first_path = write_table(
        tmp_path / "first", schemas.TRIP, [make_trip(day, 1) for day in days]
    )
    second_path = write_table(
        tmp_path / "second",
        schemas.TRIP,
        [make_trip(days[0], 2), make_trip(days[1], 2)],
    )
    ingest.extract_pickups(spark, first_path, str(tmp_path))
    rerun_df = ingest.extract_pickups(
        spark, second_path, str(tmp_path), date(2024, 1, 4), date(2024, 1, 6)
    )
    assert to_sorted_tuples(rerun_df, "pickup_ts", "zone_id") == [(days[1], 2)]
    stored_df = spark.read.parquet(str(tmp_path / "pickups"))
    assert to_sorted_tuples(stored_df, "pickup_ts", "zone_id") == [
        (days[0], 1),
        (days[1], 2),
        (days[3], 1),
    ]


def test_invalid_requests_are_quarantined_with_their_body(spark, odd_dir, tmp_path):
    source = f"{odd_dir}/trip_requests.parquet"
    ingest.check_requests(spark, TRIPS, source, str(tmp_path))
    valid, quarantined = (
        spark.read.parquet(str(tmp_path / "requests" / f"status={status}")).collect()
        for status in ("valid", "quarantined")
    )
    bodies = dict(to_sorted_tuples(spark.read.parquet(source), "request_id", "body"))
    assert len(valid) + len(quarantined) == len(bodies)
    assert all(
        None not in (row[name] for name in TRIPS.request_fields) for row in valid
    )
    assert all(
        row.bad_fields and row.body == bodies[row.request_id] for row in quarantined
    )


def test_samples_duplicates_independently_and_deterministically(spark, tmp_path):
    trips = [make_trip(NOON, 1)] * 1000 + [make_trip(None, None)] * 500
    trips += [make_trip(NOON + timedelta(seconds=second), 2) for second in range(1500)]
    source = write_table(tmp_path / "trips", schemas.TRIP, trips, files=4)
    sample = to_sorted_tuples(
        ingest.sample_trips(spark, source, str(tmp_path / "first"))
    )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        assert (
            to_sorted_tuples(
                ingest.sample_trips(spark, source, str(tmp_path / "second"))
            )
            == sample
        )
    zone_counts = Counter(row[2] for row in sample)
    assert zone_counts.total() == 200
    for zone, fraction in {1: 1 / 3, None: 1 / 6, 2: 1 / 2}.items():
        assert abs(zone_counts[zone] / 200 - fraction) < 0.2
    assert len({row for row in sample if row[2] == 2}) == zone_counts[2]
    assert (
        to_sorted_tuples(read_trips(spark, str(tmp_path / "first" / "sample")))
        == sample
    )


def test_sampling_small_table_returns_all_rows(spark, tmp_path):
    source = write_table(tmp_path / "trips", schemas.TRIP, [make_trip(NOON, 1)] * 3)
    assert ingest.sample_trips(spark, source, str(tmp_path)).count() == 3


def test_replay_sample_is_200_row_subset_of_trips(spark, sample_dir):
    sample_df = sample_trips_for_replay(spark, sample_dir)
    trips_df = spark.read.parquet(f"{sample_dir}/trips.parquet").select(
        *sample_df.columns
    )
    assert sample_df.count() == 200 and sample_df.exceptAll(trips_df).isEmpty()
