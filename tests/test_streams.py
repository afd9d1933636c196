"""Tests for late data, state size and recovery in the streaming jobs, using synthetic messages."""

import json
import os
import random
import re
from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up_tables import messages, make_trip, write_table
from tests.support import assert_matches_sql, connect, physical_plan, to_sorted_tuples
from zonecast.jobs import live
from zonecast.plans import live_sql
from zonecast.plans.live import approx_busiest_zones, live_demand_feed
from zonecast.plans.tables import Tables
from zonecast.plans.tables_sql import decoded, json_int, json_text
from zonecast.profiles import BOOKINGS, TRIPS
from zonecast.schemas import MESSAGE, TRIP
from zonecast.session import session_settings
from zonecast.sources.keyed_table import KeyedTable
from zonecast.sources.topics import FolderTopic
from zonecast.streaming import runner
from zonecast.streaming.archive import (
    archive_summary,
    archived_events,
    quarantined_messages,
)
from zonecast.streaming.busiest import summary_table
from zonecast.streaming.counts import count_table, live_counts
from zonecast.streaming.features import feature_table
from zonecast.streaming.replay import backfill, segment_by_size

DAY = datetime(2024, 2, 1)

# Pickup times for five micro-batches. 10:03 is still counted because late events are filtered using
# the watermark from the start of the previous batch; 10:04 and 10:16 arrive one batch too late.
BATCHES = [
    ["10:01", "10:02"],
    ["10:30"],
    ["10:03"],
    ["10:04", "10:16", "10:21"],
    ["10:31"],
]


@pytest.fixture
def stream(tmp_path):
    return {name: str(tmp_path / name) for name in ("source", "sink", "checkpoint")}


@pytest.fixture
def send(tmp_path):
    def send_batch(times, names=("Quay",)):
        events = [
            {
                "pickup_datetime": f"2024-02-01 {time}:00",
                "pickup_zone_id": 1,
                "pickup_zone": name,
            }
            for time in times
            for name in names
        ]
        write_table(
            tmp_path / "source", MESSAGE, messages([(DAY, event) for event in events])
        )

    return send_batch


def counts_by_minute(df, count_col="trip_count"):
    return {
        f"{start:%H:%M}": total
        for start, total in to_sorted_tuples(df, "window_start", count_col)
    }


def test_each_batch_logs_updated_running_totals(spark, stream, send):
    for times in BATCHES:
        send(times)
        changelog_df = live.log_count_changes(spark, TRIPS, **stream)
    entries = to_sorted_tuples(changelog_df, "batch", "window_start", "trip_count")
    changes = [(f"{start:%H:%M}", total) for _, start, total in entries]
    assert changes == [
        ("10:00", 2),
        ("10:30", 1),
        ("10:00", 3),
        ("10:20", 1),
        ("10:30", 2),
    ]


def test_lateness_report_captures_messages_dropped_by_watermark(
    spark, stream, send, fail_once
):
    fail_once(KeyedTable, "upsert", after_call=3)
    for batch_number, times in enumerate(BATCHES, start=1):
        send(times)
        if batch_number == 3:
            with pytest.raises(StreamingQueryException, match="simulated"):
                live.report_lateness(spark, TRIPS, **stream)
        report_df = live.report_lateness(spark, TRIPS, **stream)
    assert to_sorted_tuples(report_df, "late", "accepted") == [
        (0, 1),
        (0, 1),
        (0, 1),
        (0, 2),
        (2, 1),
    ]
    late_messages = FolderTopic(spark, f"{stream['sink']}/late").read().collect()
    times = sorted(
        json.loads(message.payload)["pickup_datetime"] for message in late_messages
    )
    assert times == ["2024-02-01 10:04:00", "2024-02-01 10:16:00"]


def test_batch_replayed_after_crash_is_counted_exactly_once(
    spark, stream, send, fail_once
):
    fail_once(KeyedTable, "upsert")
    send(["10:01", "10:02"])
    with pytest.raises(StreamingQueryException, match="simulated"):
        live.count_live(spark, TRIPS, **stream)
    send(["10:03"])
    assert counts_by_minute(live.count_live(spark, TRIPS, **stream)) == {"10:00": 3}
    assert counts_by_minute(live.count_live(spark, TRIPS, **stream)) == {"10:00": 3}
    assert len(count_table(spark, stream["sink"], TRIPS).labels()) == 2


def test_new_checkpoint_reprocesses_into_same_table(spark, stream, send, tmp_path):
    send(["10:01"])
    live.count_live(spark, TRIPS, **stream)
    send(["10:02"])
    restart_paths = stream | {"checkpoint": str(tmp_path / "anew")}
    assert counts_by_minute(live.count_live(spark, TRIPS, **restart_paths)) == {
        "10:00": 2
    }


def test_closed_windows_are_evicted_from_state_and_session_conf_is_unchanged(
    spark, stream, send
):
    send(["08:00", "09:00", "09:49", "09:50", "10:00"])
    counts_df = live_counts(FolderTopic(spark, stream["source"]).subscribe(), TRIPS)
    original_conf = spark.conf.getAll
    query = runner.start(
        counts_df, runner.console_sink(), stream["checkpoint"], settle=True
    )
    query.awaitTermination()
    assert [batch.stateOperators[0].numRowsTotal for batch in query.recentProgress] == [
        5,
        2,
    ]
    live.watch_live(spark, TRIPS, stream["source"])
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("max_rows", "printed"), [(None, 30), (7, 7)])
def test_console_sink_prints_updated_totals_up_to_max_rows(
    spark, stream, send, max_rows, printed
):
    send(["10:01", "10:02"], names=[f"zone {i}" for i in range(30)])
    # Threads started after this redirect inherit the Scala console's output stream.
    console = spark._jvm.scala.Console
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    console_module = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    original_out = console.out()
    console_module.setOutDirect(spark._jvm.java.io.PrintStream(buffer))
    try:
        live.watch_live(spark, BOOKINGS, stream["source"], max_rows=max_rows)
    finally:
        console_module.setOutDirect(original_out)
    row_pattern = r"\|2024-02-01 10:00:00\|2024-02-01 10:15:00\|zone \d+ *\|2 *\|"
    assert len(set(re.findall(row_pattern, buffer.toString()))) == printed


def test_file_with_old_modification_time_is_counted_on_resume(
    spark, stream, send, tmp_path
):
    send(["10:01"])
    live.count_live(spark, TRIPS, **stream)
    processed_files = set((tmp_path / "source").iterdir())
    send(["10:02", "10:03"])
    for path in set((tmp_path / "source").iterdir()) - processed_files:
        os.utime(path, (1, 1))
    assert counts_by_minute(live.count_live(spark, TRIPS, **stream)) == {"10:00": 3}


def test_state_store_uses_configured_shuffle_partitions(spark, stream, send, tmp_path):
    send(["10:01"])
    num_partitions = spark.sparkContext.defaultParallelism + 9
    with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
        live.count_live(spark, TRIPS, **stream)
    assert (
        len(list((tmp_path / "checkpoint" / "state" / "0").glob("[0-9]*")))
        == num_partitions
    )


@pytest.mark.parametrize(
    "job",
    [partial(live.track_zone_features, profile=BOOKINGS), live.track_busiest_zones],
)
def test_stored_state_per_zone_stays_bounded(spark, stream, send, tmp_path, job):
    for hour in range(10, 18):
        send([f"{hour}:00"])
    job(spark, **stream | {"source": stream["source"] + "?maxFilesPerTrigger=1"})
    assert len(list((tmp_path / "sink").iterdir())) <= 4
    assert spark.read.parquet(stream["sink"]).filter("zone_name = 'Quay'").count() <= 4


def test_reconciliation_corrects_totals_and_is_idempotent(spark, stream, send):
    for times in (["10:01", "12:00"], ["10:02", "10:20", "12:01"]):
        send(times, names=[None])
        live.count_live(spark, BOOKINGS, settle=True, **stream)
    reconcile = partial(
        live.reconcile_counts, spark, BOOKINGS, stream["source"], stream["sink"]
    )
    assert counts_by_minute(reconcile(), "live_count") == {"10:00": 1, "10:15": 0}
    table = count_table(spark, stream["sink"], BOOKINGS)
    assert counts_by_minute(table.read(), "booking_count") == {
        "10:00": 2,
        "10:15": 1,
        "12:00": 2,
    }
    labels = table.labels()
    assert reconcile().isEmpty() and table.labels() == labels


def test_size_limited_batches_drop_only_late_messages(spark, odd_dir):
    query = f"""
        SELECT ts, time_bucket(INTERVAL 5 MINUTE, ts), {json_int("pickup_zone_id")}
        FROM {decoded("trip_messages")} WHERE ts IS NOT NULL ORDER BY received_at, message_id"""
    on_time_counts = Counter()
    all_counts = Counter()
    max_event_time = datetime.min
    for event_time, window, zone in connect(odd_dir).sql(query).fetchall():
        all_counts[window, zone] += 1
        on_time_counts[window, zone] += window + timedelta(minutes=15) > max_event_time
        max_event_time = max(max_event_time, event_time)
    stream_counts = Counter(
        {
            row[:2]: row[2]
            for row in to_sorted_tuples(live_demand_feed(spark, odd_dir, 120))
        }
    )
    assert on_time_counts <= stream_counts < all_counts


def test_empty_recording_produces_no_live_counts(spark, empty_dir):
    assert live_demand_feed(spark, empty_dir).collect() == []


def test_segments_respect_max_batch_size(spark, odd_dir, many_partitions):
    segmented_df = segment_by_size(120, Tables(spark, odd_dir).messages(TRIPS).read())
    segments = [
        row[2]
        for row in to_sorted_tuples(
            segmented_df, "received_at", "message_id", "segment"
        )
    ]
    assert segments == [position // 120 for position in range(len(segments))]
    assert "FileScan" in physical_plan(
        segmented_df
    ) and "Exchange" not in physical_plan(segmented_df)


def test_zone_features_recover_after_crash_and_retain_four_windows(
    spark, odd_dir, stream, fail_once
):
    recording = Tables(spark, odd_dir).messages(BOOKINGS)
    paths = {"sink": stream["sink"], "checkpoint": stream["checkpoint"]}
    job = partial(live.track_zone_features, spark, BOOKINGS, **paths)
    fail_once(KeyedTable, "upsert", after_call=2)
    with pytest.raises(StreamingQueryException, match="simulated"):
        backfill(recording, job, stream["source"])
    features_df = backfill(recording, job, stream["source"])
    assert_matches_sql(features_df, live_sql.LIVE_ZONE_FEATURES, odd_dir)
    state_table = feature_table(spark, stream["sink"], BOOKINGS)
    assert len(state_table.labels()) == 3
    assert max(len(row.recent_windows) for row in state_table.read().collect()) == 4


def test_archive_stores_each_message_exactly_once_across_runs(spark, stream, send):
    for times in (["10:01", "25:00"], ["10:01"], []):
        send(times)
        archive_df = live.archive_messages(spark, TRIPS, **stream)
    summary = to_sorted_tuples(archive_summary(archive_df), "outcome", "message_count")
    assert summary == [("archived", 2), ("bad_time", 1)]
    events = to_sorted_tuples(
        archived_events(archive_df), "pickup_ts", "pickup_zone_id"
    )
    assert events == [(DAY.replace(hour=10, minute=1), 1)] * 2
    assert b"25:00" in quarantined_messages(archive_df).first().payload


def test_surge_alert_is_upserted_with_latest_count(
    spark, odd_dir, stream, send, tmp_path
):
    trips_path = write_table(
        tmp_path / "trips", TRIP, [make_trip(datetime(2024, 1, 5, 10), 1)] * 56
    )
    zones_path = f"{odd_dir}/taxi_zones.parquet"
    for batch_size, expected in (
        (4, []),
        (1, [("Pier", 5, 1.0)]),
        (2, [("Pier", 7, 1.0)]),
    ):
        send(["10:05"] * batch_size)
        alerts_df = live.alert_on_surges(spark, trips_path, zones_path, **stream)
        assert (
            to_sorted_tuples(alerts_df, "zone_name", "trip_count", "usual_count")
            == expected
        )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark, stream, send):
    rng = random.Random(5)
    num_counters = 20
    true_counts = Counter()
    batches = [["early"] * 150, [], ["late"] * 150 + ["rare"] * 40]
    for frequent_names in batches:
        names = frequent_names + [f"name {rng.random()}" for _ in range(300)]
        true_counts.update(names)
        send(["10:00"], names)
        heavy_hitters = live.track_busiest_zones(
            spark, share=0.1, counters=num_counters, **stream
        ).collect()
        assert summary_table(spark, stream["sink"]).read().count() <= num_counters + 1
    assert {row.zone_name for row in heavy_hitters} == {"early", "late"}
    for name, estimate, total in heavy_hitters:
        assert total == true_counts.total()
        assert 0 <= true_counts[name] - estimate <= total / (num_counters + 1)


def test_approx_busiest_zones_meets_error_bounds_on_sample_stream(spark, sample_dir):
    query = f"""
        SELECT {json_text("pickup_zone")} AS name, count(ts) FROM {decoded("booking_messages")}
        WHERE name IS NOT NULL GROUP BY name"""
    true_counts = Counter(dict(connect(sample_dir).sql(query).fetchall()))
    total = true_counts.total()
    heavy_hitters = {
        row.zone_name: row for row in approx_busiest_zones(spark, sample_dir).collect()
    }
    assert {
        name for name, count in true_counts.items() if count >= 0.02 * total
    } <= set(heavy_hitters)
    for name, estimate, total_messages in heavy_hitters.values():
        assert total_messages == total and true_counts[name] >= 0.015 * total
        assert abs(estimate - true_counts[name]) <= 0.005 * total
