"""End-to-end pipelines that chain several jobs. Rerun with the same output path to resume."""

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from zonecast.jobs.forecast import forecast_bookings
from zonecast.jobs.ingest import load_export
from zonecast.jobs.live import count_live
from zonecast.jobs.publish import SEGMENTS, prepare_messages
from zonecast.jobs.training import train_bookings
from zonecast.models.store import ModelStore
from zonecast.profiles import BOOKINGS, Profile
from zonecast.schemas import REQUEST
from zonecast.sources import storage
from zonecast.sources.booking_exports import HEADER_PREFIX
from zonecast.sources.records import read_bookings
from zonecast.sources.topics import open_topic
from zonecast.streaming.service import ForecastService


def replay_history(
    spark: SparkSession,
    profile: Profile,
    source: str,
    output: str,
    topic: str | None = None,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Publish historical trips or bookings and aggregate the stream into ``counts``.

    The publisher and consumer alternate, one pickup-time segment at a time, so no message is late.
    The topic defaults to a directory under ``output``.
    """
    topic = topic or storage.join(output, profile.topic)
    counts_path = storage.join(output, "counts")
    checkpoint = storage.join(output, "progress")
    for _ in prepare_messages(spark, profile, source, topic, segments).send_in_steps():
        totals = count_live(spark, profile, topic, counts_path, checkpoint)
    return totals


def count_export(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str | None = None,
    header_start: str = HEADER_PREFIX,
) -> DataFrame:
    """Repair raw booking exports, publish them and compute streaming counts."""
    bookings_path = _ensure_export_loaded(spark, source, output, header_start)
    return replay_history(spark, BOOKINGS, bookings_path, output, topic)


def forecast_export(
    spark: SparkSession, source: str, output: str, header_start: str = HEADER_PREFIX
) -> DataFrame:
    """Repair raw booking exports, train a model and produce a ranked forecast.

    Each stage reads only persisted upstream output and is skipped if already complete.
    """
    bookings_path = _ensure_export_loaded(spark, source, output, header_start)
    store = ModelStore(spark, storage.join(output, "model"))
    if store.served_version() is None:
        train_bookings(spark, bookings_path, store.path)
    forecast_path = storage.join(output, "forecast")
    if not storage.is_complete(spark, forecast_path):
        ranked = forecast_bookings(spark, bookings_path, store.path, output)
        train_rows = lit(store.describe()["train_rows"]).cast("bigint")
        storage.overwrite_writer(ranked.withColumn("train_rows", train_rows)).parquet(
            forecast_path
        )
    return spark.read.parquet(forecast_path)


def serve_bookings(
    spark: SparkSession,
    bookings: str,
    messages: str,
    requests: str,
    output: str,
    every: str = "10 seconds",
    retrain_hours: float = 24.0,
) -> None:
    """Serve booking predictions until stopped, periodically retraining on the streaming counts.

    The system clock must be set to the city's local time.
    """
    service = ForecastService(
        spark,
        read_bookings(spark, bookings),
        open_topic(spark, messages, BOOKINGS.topic).subscribe(),
        open_topic(spark, requests, fields=REQUEST).subscribe(),
        output,
        every,
    )
    with service:
        trained_at = time.monotonic()
        while not any(query.awaitTermination(1) for query in service.queries):
            if time.monotonic() - trained_at >= retrain_hours * 3600:
                trained_at = time.monotonic()
                service.retrain(datetime.now())


def _ensure_export_loaded(
    spark: SparkSession, source: str, output: str, header_start: str
) -> str:
    """Write the repaired CSV files unless already complete, and return their directory."""
    fingerprint = storage.fingerprint(spark, source)
    storage.pin_settings(
        spark, output, "export", {"files": fingerprint, "header_start": header_start}
    )
    bookings_path = storage.join(output, "bookings")
    if not storage.is_complete(spark, bookings_path):
        load_export(spark, source, output, header_start)
    return bookings_path
