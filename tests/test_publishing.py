"""Tests for topics and for the ordering and completeness of published messages."""

import json
import uuid
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.made_up_tables import make_trip, write_table
from tests.support import assert_matches_sql, to_sorted_tuples
from zonecast.jobs.end_to_end import replay_history
from zonecast.jobs.live import count_live
from zonecast.jobs.publish import publish
from zonecast.plans.live_sql import REPLAYED_TRIP_COUNTS
from zonecast.profiles import BOOKINGS, TRIPS
from zonecast.schemas import MESSAGE, REQUEST, TRIP
from zonecast.sources import topics
from zonecast.sources.topics import FolderTopic, open_topic


def read_message_files(topic_dir):
    return [pq.read_table(path) for path in sorted(topic_dir.glob("[!_]*/part-*"))]


@pytest.mark.parametrize("profile", [TRIPS, BOOKINGS], ids=lambda profile: profile.name)
def test_messages_are_strict_json_in_pickup_order(spark, odd_dir, tmp_path, profile):
    source = f"{odd_dir}/{profile.name}.parquet"
    publish(spark, profile, source, str(tmp_path))
    messages = [
        message
        for table in read_message_files(tmp_path)
        for message in table.to_pylist()
    ]
    events = [
        json.loads(message["payload"], parse_constant=pytest.fail)
        for message in messages
    ]
    assert len(events) == spark.read.parquet(source).count()
    assert {tuple(event) for event in events} == {tuple(profile.event_fields)}
    times = [event["pickup_datetime"] for event in events]
    assert times[-1] is None
    assert times == sorted(times, key=lambda ts: (ts is None, ts))
    ids = [message["message_id"] for message in messages]
    assert ids == sorted(set(ids))


def test_consuming_one_file_per_trigger_drops_no_events(spark, odd_dir, tmp_path):
    topic, *paths = (str(tmp_path / name) for name in ("topic", "sink", "checkpoint"))
    publish(spark, TRIPS, f"{odd_dir}/trips.parquet", topic, segments=2)
    totals = count_live(spark, TRIPS, f"{topic}?maxFilesPerTrigger=1", *paths)
    assert_matches_sql(totals.drop("window_end"), REPLAYED_TRIP_COUNTS, odd_dir)


def test_duplicate_trips_are_spread_across_partitions(spark, tmp_path):
    trips = [make_trip(datetime(2024, 1, 1), 1)] * 4000
    source = write_table(tmp_path / "trips", TRIP, trips, files=8)
    publish(spark, TRIPS, source, str(tmp_path / "topic"))
    row_counts = [table.num_rows for table in read_message_files(tmp_path / "topic")]
    assert sum(row_counts) == 4000 and max(row_counts) <= 2000


def test_publish_is_idempotent_per_publication_id(spark, tmp_path):
    source = write_table(tmp_path / "trips", TRIP, [make_trip(None, 1)] * 5)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for publication_id, expected_count in ((None, 5), (None, 5), ("encore", 10)):
        publish(spark, TRIPS, source, topic.path, publication=publication_id)
        assert topic.read().count() == expected_count


def test_replay_rejects_changed_source_but_accepts_new_file(spark, tmp_path):
    source = write_table(
        tmp_path / "trips", TRIP, [make_trip(datetime(2024, 1, 1), 1)] * 5
    )
    initial_files = set((tmp_path / "trips").iterdir())
    output = str(tmp_path / "output")
    replay_history(spark, TRIPS, source, output)
    write_table(tmp_path / "trips", TRIP, [make_trip(datetime(2024, 1, 1), 1)])
    with pytest.raises(ValueError, match="has changed since"):
        replay_history(spark, TRIPS, source, output)
    (new_file,) = set((tmp_path / "trips").iterdir()) - initial_files
    assert to_sorted_tuples(
        replay_history(spark, TRIPS, str(new_file), output), "trip_count"
    ) == [(6,)]


@pytest.mark.parametrize("sent", [2, 3])
def test_interrupted_replay_resumes_without_gaps_or_duplicates(
    spark, odd_dir, tmp_path, fail_once, sent
):
    source = f"{odd_dir}/trips.parquet"
    fail_once(FolderTopic, "send", after_call=sent)
    with pytest.raises(RuntimeError, match="simulated"):
        replay_history(spark, TRIPS, source, str(tmp_path), segments=3)
    totals = replay_history(spark, TRIPS, source, str(tmp_path), segments=3)
    assert_matches_sql(totals.drop("window_end"), REPLAYED_TRIP_COUNTS, odd_dir)


def test_kafka_publish_resumes_in_order(
    spark, odd_dir, tmp_path, monkeypatch, fail_once
):
    # Fake the broker with a Parquet directory; its files record what was sent and when.
    monkeypatch.setattr(topics, "KAFKA_FORMAT", "parquet")
    topic_uri = f"kafka://broker:9092/{uuid.uuid4().hex}?path={tmp_path}"
    fail_once(topics.KafkaTopic, "send")
    with pytest.raises(RuntimeError, match="simulated"):
        publish(spark, TRIPS, f"{odd_dir}/trips.parquet", topic_uri)
    publish(spark, TRIPS, f"{odd_dir}/trips.parquet", topic_uri)
    files = sorted(tmp_path.glob("part-*"), key=lambda path: path.stat().st_mtime_ns)
    events = [
        json.loads(row["value"])
        for path in files
        for row in pq.read_table(path).to_pylist()
    ]
    times = [event["pickup_datetime"] for event in events]
    assert len(times) == spark.read.parquet(f"{odd_dir}/trips.parquet").count()
    assert times == sorted(times, key=lambda ts: (ts is None, ts))


def test_parallel_kafka_writes_stay_within_allowed_lateness(
    spark, tmp_path, monkeypatch
):
    # Fake the broker with a Parquet directory. File names from the same write share an ID.
    monkeypatch.setattr(topics, "KAFKA_FORMAT", "parquet")
    times = [datetime(2024, 1, 1) + timedelta(seconds=n / 5) for n in range(9000)]
    times += [datetime(2023, 1, day) for day in range(1, 20)] + [datetime(2024, 3, 1)]
    source = write_table(
        tmp_path / "trips", TRIP, [make_trip(ts, 1) for ts in times], files=3
    )
    publish(
        spark,
        TRIPS,
        source,
        f"kafka://broker:9092/{uuid.uuid4().hex}?path={tmp_path}/sent",
    )
    writes = {}
    for path in sorted(
        tmp_path.glob("sent/part-*"), key=lambda path: path.stat().st_mtime_ns
    ):
        events = map(json.loads, pq.read_table(path)["value"].to_pylist())
        task_times = [
            datetime.fromisoformat(event["pickup_datetime"]) for event in events
        ]
        assert task_times == sorted(task_times)
        writes.setdefault(path.name.split("-", 2)[2], []).append(task_times)
    assert [len(tasks) > 1 for tasks in writes.values()] == [
        False,
        True,
        True,
        True,
        False,
    ]
    batches = [sorted(sum(tasks, [])) for tasks in writes.values()]
    assert sum(batches, []) == sorted(times)
    assert all(batch[-1] - batch[0] < TRIPS.lateness for batch in batches[1:-1])


def test_open_topic_parses_kafka_uris(spark):
    topic = open_topic(spark, "kafka://a:9092,b:9092", TRIPS.topic)
    assert topic.reader_options == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "trip-events",
        "startingOffsets": "earliest",
    }
    explicit_topic = open_topic(
        spark, "kafka://a:9092/rides?kafka.acks=all", TRIPS.topic
    )
    assert explicit_topic.writer_options == {
        "kafka.bootstrap.servers": "a:9092",
        "topic": "rides",
        "kafka.acks": "all",
    }
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://a:9092")


@pytest.mark.parametrize("fields", [MESSAGE, REQUEST], ids=["messages", "requests"])
def test_kafka_rows_get_unique_ids_and_are_written_without_a_key(spark, fields):
    topic = open_topic(spark, "kafka://a:9092/rides", fields=fields)
    arrival_time = datetime(2024, 2, 1)
    rows = [
        (partition, offset, arrival_time, b"{}")
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages = topic.as_messages(spark.createDataFrame(rows, schema))
    assert dict(messages.dtypes) == fields
    assert len({row[0] for row in messages.collect()}) == 4
    records = topic.as_records(messages)
    assert (records.columns, to_sorted_tuples(records)) == (["value"], [(b"{}",)] * 4)
