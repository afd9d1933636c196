"""Streaming jobs.

``source`` is a Kafka topic or a topic directory and ``checkpoint`` is the checkpoint location.
Without ``every``, a job processes the available messages, stops and returns its stored result; the
next run resumes from there. Set ``every`` to a trigger interval ("30 seconds") to run until stopped.
"""

import uuid
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.times import Period
from zonecast.models.serving import answer_requests
from zonecast.models.store import ModelStore
from zonecast.operators.events import decode_zoned_pickups
from zonecast.operators.recent import has_history, select_forecastable_zones
from zonecast.operators.zones import label_zones
from zonecast.profiles import BOOKINGS, TRIP_PERIOD, TRIPS, WINDOW, Profile
from zonecast.schemas import REQUEST
from zonecast.sources import storage
from zonecast.sources.records import read_trips
from zonecast.sources.topics import FolderTopic, open_topic
from zonecast.sources.workspace import materialize, new_scratch_folder
from zonecast.sources.zone_lookup import read_zone_lookup
from zonecast.streaming import busiest, lateness, runner
from zonecast.streaming.archive import build_archive_rows
from zonecast.streaming.counts import (
    to_batch_demand,
    count_table,
    live_counts,
    find_undercounts,
)
from zonecast.streaming.features import absorb_pickups, feature_table, forecast_table
from zonecast.streaming.monitor import PredictionMonitor, union_streams
from zonecast.streaming.replay import by_day_and_size, replay
from zonecast.streaming.surges import alert_table, surge_alerts, compute_baseline_demand

MAX_BATCH_SIZE = 10_000_000


def count_live(
    spark: SparkSession,
    profile: Profile,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
    settle: bool = False,
) -> DataFrame:
    """Count messages per zone and window, and upsert the changed totals after each batch.

    With ``settle``, windows that the watermark has passed are finalized before the run stops.
    """
    table = count_table(spark, sink, profile)
    counts = live_counts(_subscribe(spark, source, profile), profile)
    runner.run_stream(counts, runner.upsert_sink(table), checkpoint, every, settle)
    return table.read()


def count_recording(
    spark: SparkSession,
    profile: Profile,
    source: str,
    output: str,
    max_batch_size: int = MAX_BATCH_SIZE,
) -> DataFrame:
    """Replay a recorded topic directory in size-limited batches and aggregate it into ``counts``.

    Batches follow arrival order and never span midnight. A rerun resumes. On Kafka, set the same
    limit for ``count-live`` by appending ``?maxOffsetsPerTrigger=`` to the topic.
    """
    storage.pin_settings(
        spark, output, "recording", {"files": storage.fingerprint(spark, source)}
    )
    paths = [storage.join(output, name) for name in ("counts", "progress")]
    return replay(
        FolderTopic(spark, source),
        partial(by_day_and_size, max_batch_size),
        lambda topic: count_live(spark, profile, topic, *paths),
        storage.join(output, profile.topic),
    )


def watch_live(
    spark: SparkSession,
    profile: Profile,
    source: str,
    every: str | None = None,
    max_rows: int | None = None,
) -> None:
    """Print the changed totals after each batch, reading the topic from the beginning.

    All rows are printed unless ``max_rows`` is set. For a persistent log, use ``log-count-changes``.
    """
    counts = live_counts(_subscribe(spark, source, profile), profile)
    runner.run_stream(
        counts, runner.console_sink(max_rows), new_scratch_folder(spark), every
    )


def log_count_changes(
    spark: SparkSession,
    profile: Profile,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Append each batch's changed totals to a changelog, with their latest arrival times."""
    messages = _subscribe(spark, source, profile)
    counts = live_counts(messages, profile, last_received_at=F.max("received_at"))

    def write_batch(changes: DataFrame, batch_label: str) -> None:
        storage.overwrite_writer(changes).parquet(
            storage.join(sink, f"batch={batch_label}")
        )

    storage.make_folder(spark, sink)
    runner.run_stream(counts, runner.foreach_batch_sink(write_batch), checkpoint, every)
    return spark.read.schema(counts.schema).parquet(sink)


def append_closed_windows(
    spark: SparkSession,
    profile: Profile,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
    settle: bool = True,
) -> DataFrame:
    """Append finalized counts to a history table, using the same window duration as training."""
    counts = live_counts(
        _subscribe(spark, source, profile), replace(profile, live_window=WINDOW)
    )
    runner.run_stream(
        counts, runner.parquet_append_sink(sink), checkpoint, every, settle
    )
    return spark.read.schema(counts.schema).parquet(sink)


def report_lateness(
    spark: SparkSession,
    profile: Profile,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Report how many messages the streaming count accepts, cannot parse or drops as late.

    Per-batch metrics go to ``report``. Late messages go to ``late``, which can be read as a topic.
    """
    report = lateness.report_table(spark, storage.join(sink, "report"))
    record_batch = partial(
        lateness.record_batch, report, storage.join(sink, "late"), profile
    )
    messages = _subscribe(spark, source, profile)
    runner.run_stream(
        messages, runner.foreach_batch_sink(record_batch), checkpoint, every
    )
    return report.read().select(*lateness.REPORT_FIELDS)


def reconcile_counts(
    spark: SparkSession, profile: Profile, source: str, counts: str
) -> DataFrame:
    """Recount the full topic and correct streaming totals that missed late messages.

    Run this between runs of the streaming count: the table does not support concurrent writers.
    """
    table = count_table(spark, counts, profile)
    recount = live_counts(open_topic(spark, source, profile.topic).read(), profile)
    undercounts = materialize(find_undercounts(table.read(), recount, profile))
    if not undercounts.isEmpty():
        corrections = undercounts.withColumnRenamed("full_count", profile.live_count)
        table.upsert(corrections, f"repair-{uuid.uuid4().hex}")
    return undercounts


def archive_messages(
    spark: SparkSession,
    profile: Profile,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Archive each message once: parsed under ``outcome=archived``, or raw under its error type."""
    rows = build_archive_rows(_subscribe(spark, source, profile), profile)
    runner.run_stream(
        rows, runner.parquet_append_sink(sink, "outcome"), checkpoint, every
    )
    return spark.read.schema(rows.schema).parquet(sink)


def track_zone_features(
    spark: SparkSession,
    profile: Profile,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each zone's forecast features. Late messages are never dropped."""
    features = feature_table(spark, sink, profile)
    pickups = decode_zoned_pickups(_subscribe(spark, source, profile), profile)
    batch_sink = runner.foreach_batch_sink(partial(absorb_pickups, features))
    runner.run_stream(pickups, batch_sink, checkpoint, every)
    return features.read().filter(has_history()).drop("recent_windows")


def forecast_live(
    spark: SparkSession,
    zones: str,
    model: str,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Refresh the ``forecast`` table for all trip zones after each batch, using the saved model."""
    served_model = ModelStore(spark, model).load()
    lookup = read_zone_lookup(spark, zones)
    features = feature_table(spark, storage.join(sink, "features"), TRIPS)
    forecasts = forecast_table(spark, storage.join(sink, "forecast"))

    def refresh_forecast(pickups: DataFrame, batch_label: str) -> None:
        absorb_pickups(features, pickups, batch_label)
        forecast = served_model.forecast(select_forecastable_zones(features.read()))
        forecasts.replace(label_zones(forecast, lookup), batch_label)

    pickups = decode_zoned_pickups(_subscribe(spark, source, TRIPS), TRIPS)
    runner.run_stream(
        pickups, runner.foreach_batch_sink(refresh_forecast), checkpoint, every
    )
    return forecasts.read()


def alert_on_surges(
    spark: SparkSession,
    trips: str,
    zones: str,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
    start: date = TRIP_PERIOD.start.date(),
    end: date = TRIP_PERIOD.end.date(),
) -> DataFrame:
    """Upsert an alert for each window far above its zone and hour baseline from ``trips``."""
    period = Period.of_days(start, end)
    baseline = storage.write_table(
        compute_baseline_demand(read_trips(spark, trips), period),
        new_scratch_folder(spark),
    )
    counts = live_counts(
        _subscribe(spark, source, TRIPS), replace(TRIPS, live_window=WINDOW)
    )
    alerts = surge_alerts(
        to_batch_demand(counts, TRIPS), baseline, read_zone_lookup(spark, zones)
    )
    table = alert_table(spark, sink)
    runner.run_stream(alerts, runner.upsert_sink(table), checkpoint, every)
    return table.read()


def track_busiest_zones(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
    share: float = busiest.HEAVY_HITTER_SHARE,
    counters: int = busiest.NUM_COUNTERS,
) -> DataFrame:
    """Track heavy-hitter zones (at least ``share`` of bookings) in a fixed number of counters."""
    summary = busiest.summary_table(spark, sink)
    pickups = decode_zoned_pickups(_subscribe(spark, source, BOOKINGS), BOOKINGS)
    batch_sink = runner.foreach_batch_sink(
        partial(busiest.absorb_names, summary, counters)
    )
    runner.run_stream(pickups, batch_sink, checkpoint, every)
    return busiest.find_heavy_hitters(summary.read(), counters, share)


def score_live(
    spark: SparkSession,
    profile: Profile,
    model: str,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Score a stream of requests exactly once into a table partitioned by outcome."""
    requests = open_topic(spark, source, fields=REQUEST).subscribe()
    responses = answer_requests(requests, ModelStore(spark, model).load(), profile)
    runner.run_stream(
        responses, runner.parquet_append_sink(sink, "outcome"), checkpoint, every
    )
    return spark.read.schema(responses.schema).parquet(sink)


def monitor_predictions(
    spark: SparkSession,
    profile: Profile,
    model: str,
    requests: str,
    source: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Score requests, count messages, and track daily prediction error per zone in ``errors``.

    Late messages are never dropped: they update the error metrics for their event date.
    """
    monitor = PredictionMonitor(spark, sink, ModelStore(spark, model).load(), profile)
    request_stream = open_topic(spark, requests, fields=REQUEST).subscribe()
    combined_stream = union_streams(request_stream, _subscribe(spark, source, profile))
    runner.run_stream(
        combined_stream, runner.foreach_batch_sink(monitor.absorb), checkpoint, every
    )
    return monitor.errors.read()


def _subscribe(spark: SparkSession, source: str, profile: Profile) -> DataFrame:
    return open_topic(spark, source, profile.topic).subscribe()
