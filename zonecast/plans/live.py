"""Queries that run the streaming jobs over recorded topics and return the sink contents."""

from datetime import timedelta
from functools import partial
from itertools import groupby, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonecast.functions.times import EPOCH
from zonecast.jobs import end_to_end, live
from zonecast.plans.tables import Tables, union_datasets, new_stream_paths
from zonecast.profiles import BOOKINGS, TRIPS, Profile
from zonecast.sources.workspace import new_scratch_folder
from zonecast.streaming.archive import archive_summary
from zonecast.streaming.replay import (
    BACKFILL_BATCHES,
    backfill,
    by_arrival_day,
    by_arrival_span,
    replay,
    stage_segments,
)
from zonecast.streaming.service import ForecastService

RETRAIN_DAYS = 4


def stream_trip_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per zone and 5-minute window by streaming the full backlog."""
    source = Tables(spark, data_dir).messages(TRIPS).path
    return live.count_live(spark, TRIPS, source, **new_stream_paths(spark))


def stream_booking_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per zone name and 15-minute window by streaming the full backlog."""
    source = Tables(spark, data_dir).messages(BOOKINGS).path
    return live.count_live(spark, BOOKINGS, source, **new_stream_paths(spark))


def replay_trips_to_live_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and count historical trips as a stream, in event-time order to avoid late data."""
    source = Tables(spark, data_dir).path("trips")
    return end_to_end.replay_history(
        spark, TRIPS, source, new_scratch_folder(spark)
    ).drop("window_end")


def export_to_live_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and publish raw booking exports, then count them as a stream."""
    source = Tables(spark, data_dir).path("booking_export_lines")
    return end_to_end.count_export(spark, source, new_scratch_folder(spark)).drop(
        "window_end"
    )


def stream_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count changelog per daily batch. Late trips only update open windows."""
    job = partial(live.log_count_changes, spark, TRIPS, **new_stream_paths(spark))
    changelog_df = replay(Tables(spark, data_dir).messages(TRIPS), by_arrival_day, job)
    batch_day = col("last_received_at").cast("date").alias("batch_day")
    return changelog_df.select(
        batch_day, "window_start", "pickup_zone_id", "trip_count"
    )


def stream_trip_late_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, malformed and dropped late trip messages per daily batch."""
    job = partial(live.report_lateness, spark, TRIPS, **new_stream_paths(spark))
    return replay(Tables(spark, data_dir).messages(TRIPS), by_arrival_day, job)


def stream_booking_demand_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings with a job that restarts daily, finalizes expired windows and stops."""
    job = partial(
        live.count_live, spark, BOOKINGS, settle=True, **new_stream_paths(spark)
    )
    totals_df = replay(Tables(spark, data_dir).messages(BOOKINGS), by_arrival_day, job)
    return totals_df.drop("window_end")


def stream_closed_trip_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay daily batches and return the finalized 15-minute trip counts for training."""
    outbox = stage_segments(Tables(spark, data_dir).messages(TRIPS), by_arrival_day)
    job = partial(live.append_closed_windows, spark, TRIPS, **new_stream_paths(spark))
    for days_left in outbox.send_in_steps():
        finalized_df = job(outbox.topic.path, settle=days_left == 0)
    return finalized_df.drop("window_end")


def live_demand_feed(
    spark: SparkSession, data_dir: str, max_batch_size: int = live.MAX_BATCH_SIZE
) -> DataFrame:
    """Count trips in micro-batches capped at one arrival day and ``max_batch_size`` messages."""
    source = Tables(spark, data_dir).messages(TRIPS).path
    output = new_scratch_folder(spark)
    return live.count_recording(spark, TRIPS, source, output, max_batch_size).drop(
        "window_end"
    )


def reconcile_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct and return the booking windows whose late messages were dropped in daily batches."""
    topic = Tables(spark, data_dir).messages(BOOKINGS)
    paths = new_stream_paths(spark)
    replay(topic, by_arrival_day, partial(live.count_live, spark, BOOKINGS, **paths))
    return live.reconcile_counts(spark, BOOKINGS, topic.path, paths["sink"]).drop(
        "window_end"
    )


def stream_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both topics and summarize the archived messages by day and outcome."""
    tables = Tables(spark, data_dir)

    def archive(profile: Profile) -> DataFrame:
        source = tables.messages(profile).path
        return archive_summary(
            live.archive_messages(spark, profile, source, **new_stream_paths(spark))
        )

    return union_datasets(archive)


def stream_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest forecast features per zone name from the booking stream."""
    job = partial(live.track_zone_features, spark, BOOKINGS, **new_stream_paths(spark))
    return backfill(Tables(spark, data_dir).messages(BOOKINGS), job)


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming windows where a zone's trip count far exceeds its baseline for that hour."""
    tables = Tables(spark, data_dir)
    return live.alert_on_surges(
        spark,
        trips=tables.path("trips"),
        zones=tables.path("taxi_zones"),
        source=tables.messages(TRIPS).path,
        **new_stream_paths(spark),
    )


def approx_busiest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy-hitter zones (2% or more of the booking stream) with a fixed-size sketch."""
    job = partial(live.track_busiest_zones, spark, **new_stream_paths(spark))
    return backfill(Tables(spark, data_dir).messages(BOOKINGS), job)


def stream_live_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each zone's next-window forecast from the trip stream using the saved model."""
    tables = Tables(spark, data_dir)
    zones_path = tables.path("taxi_zones")
    model_path = tables.saved_model(TRIPS).path
    job = partial(
        live.forecast_live, spark, zones_path, model_path, **new_stream_paths(spark)
    )
    return backfill(tables.messages(TRIPS), job)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of trip prediction requests with exactly-once semantics."""
    tables = Tables(spark, data_dir)
    model_path = tables.saved_model(TRIPS).path
    job = partial(live.score_live, spark, TRIPS, model_path, **new_stream_paths(spark))
    return backfill(tables.requests(TRIPS), job).select(
        "request_id", "outcome", TRIPS.answer
    )


def monitor_served_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of served booking predictions against actual demand per day and zone."""
    tables = Tables(spark, data_dir)
    segment_by = partial(by_arrival_span, BACKFILL_BATCHES)
    model_path = tables.saved_model(BOOKINGS).path
    job = partial(
        live.monitor_predictions, spark, BOOKINGS, model_path, **new_stream_paths(spark)
    )
    outboxes = stage_segments(tables.requests(BOOKINGS), segment_by), stage_segments(
        tables.messages(BOOKINGS), segment_by
    )
    for _ in zip_longest(*(outbox.send_in_steps() for outbox in outboxes)):
        metrics_df = job(*(outbox.topic.path for outbox in outboxes))
    return metrics_df


def continuous_retrain_and_serve(
    spark: SparkSession, data_dir: str, retrain_days: int = RETRAIN_DAYS
) -> DataFrame:
    """Return each booking request's response and model version under periodic retraining.

    Recorded days are replayed in order into the running service. It starts with the saved booking
    model and trains a challenger every ``retrain_days``, so counts from later days never leak into
    a prediction.
    """
    tables = Tables(spark, data_dir)
    topics = (tables.messages(BOOKINGS), tables.requests(BOOKINGS))
    outboxes = [stage_segments(topic, by_arrival_day) for topic in topics]
    segments = sorted(
        ((day, outbox) for outbox in outboxes for day in outbox.waiting()),
        key=lambda pair: pair[0],
    )
    messages, requests = (outbox.topic.subscribe() for outbox in outboxes)
    service = ForecastService(
        spark,
        tables.bookings(),
        messages,
        requests,
        new_scratch_folder(spark),
        "250 milliseconds",
    )
    store = tables.saved_model(BOOKINGS)
    service.models.serve(service.models.save(store.load(), store.errors()))
    with service:
        first_day = segments[0][0] if segments else 0
        for cycle, cycle_segments in groupby(
            segments, lambda pair: (pair[0] - first_day) // retrain_days
        ):
            if cycle:
                service.retrain(
                    EPOCH + timedelta(days=first_day + cycle * retrain_days)
                )
            for day, outbox in cycle_segments:
                outbox.send(day)
            service.catch_up()
    return service.answers().select(
        "request_id", "model_version", "outcome", "zone_name", "reason", BOOKINGS.answer
    )
