"""Evaluate served predictions against actual demand.

Each prediction targets the window after the one in which its request arrived. It is evaluated once
the message stream reaches the end of that window, and re-evaluated whenever a late message changes
the count. There is no watermark, and the stored tables are the only state. They are partitioned by
day, and each batch reads only the partitions it can affect.
"""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, lit, when

from zonecast.functions.times import moment, window_start
from zonecast.models.boosting import DemandModel
from zonecast.models.evaluation import mae, rmse
from zonecast.models.serving import SCORED, answer_requests
from zonecast.profiles import WINDOW, Profile
from zonecast.sources import storage
from zonecast.sources.keyed_table import KeyedTable
from zonecast.sources.workspace import materialize
from zonecast.streaming.counts import to_batch_demand, live_counts

_METRIC_FIELDS = {
    "scored_requests": "bigint",
    "judged_requests": "bigint",
    **dict.fromkeys(
        ["mean_actual", "mean_prediction", "mae", "rmse", "baseline_mae"], "double"
    ),
}


def union_streams(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both streams so that they share micro-batches and the tables have a single writer."""
    return requests.withColumn("is_request", lit(True)).unionByName(
        messages.withColumn("is_request", lit(False)), allowMissingColumns=True
    )


def daily_errors(
    responses: DataFrame,
    counts: DataFrame,
    stream_time: datetime | None,
    profile: Profile,
) -> DataFrame:
    """Compute error metrics per day and zone for windows that ended by ``stream_time``.

    ``baseline_mae`` is the error of the rolling mean supplied in the request.
    """
    prediction = col(profile.answer)
    has_ended = col("pickup_window") + WINDOW <= moment(stream_time)
    return (
        responses.filter(col("outcome") == SCORED)
        .withColumn("pickup_window", window_start("received_at", WINDOW) + WINDOW)
        .join(counts, ["pickup_window", profile.zone], "left")
        .withColumn("target", when(has_ended, coalesce("trip_count", lit(0))))
        .groupBy(_request_day(col("received_at")), profile.zone)
        .agg(
            count("*").alias("scored_requests"),
            count("target").alias("judged_requests"),
            avg("target").alias("mean_actual"),
            avg(when(isnotnull("target"), prediction)).alias("mean_prediction"),
            mae(prediction).alias("mae"),
            rmse(prediction).alias("rmse"),
            mae(col("rolling_mean_4")).alias("baseline_mae"),
        )
    )


class PredictionMonitor:
    """Maintains the ``answers``, ``counts``, ``clock`` and ``errors`` tables under one folder.

    Every write is tagged with its batch label, so retrying a batch after a restart is idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: DemandModel, profile: Profile
    ):
        def make_table(
            name: str, keys: dict, values: dict, day_of: str | None = None
        ) -> KeyedTable:
            path = storage.join(folder, name)
            return KeyedTable(
                spark, path, keys | values, list(keys), expire=True, day_of=day_of
            )

        self.spark = spark
        self.model = model
        self.profile = profile
        window_keys = {
            "pickup_window": "timestamp_ntz",
            profile.zone: profile.zone_type,
        }
        day_keys = {"request_day": "date", profile.zone: profile.zone_type}
        self.counts = make_table(
            "counts", window_keys, {"trip_count": "bigint"}, "pickup_window"
        )
        self.errors = make_table("errors", day_keys, _METRIC_FIELDS, "request_day")
        self._clock = make_table("clock", {}, {"received_at": "timestamp_ntz"})
        self._answers = storage.join(folder, "answers")

    def absorb(self, batch: DataFrame, label: str) -> None:
        """Score a batch's requests, count its messages and recompute errors for affected days."""
        requests = batch.filter("is_request")
        messages = batch.filter("NOT is_request")
        self._answer(requests, label)
        batch_counts = self._count(messages, label)
        stream_time = self._advance_clock(messages, label)
        stored_errors = self.errors.read()
        pending_evaluation = stored_errors.filter(
            (col("judged_requests") < col("scored_requests"))
            & (col("request_day") <= _request_day(moment(stream_time)))
        )
        updated_days = batch_counts.select(_request_day(col("pickup_window") - WINDOW))
        days = _distinct_days(
            requests.select(_request_day(col("received_at")))
            .union(pending_evaluation.select("request_day"))
            .union(
                updated_days.distinct().intersect(stored_errors.select("request_day"))
            )
        )
        if days:
            # A day's last requests target the first window of the next day.
            counts = self.counts.read(
                {*days, *(day + timedelta(days=1) for day in days)}
            )
            errors = daily_errors(
                self._answers_of(days), counts, stream_time, self.profile
            )
            self.errors.upsert(errors, label)

    def _answer(self, requests: DataFrame, label: str) -> None:
        passthrough_cols = "received_at", "rolling_mean_4"
        responses = answer_requests(
            requests, self.model, self.profile, *passthrough_cols
        )
        output = responses.select(
            "*", _request_day(col("received_at")), lit(label).alias("batch")
        )
        writer = output.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("request_day", "batch").parquet(self._answers)

    def _answers_of(self, days: list[date]) -> DataFrame:
        partition_paths = (
            storage.join(self._answers, f"request_day={day}") for day in days
        )
        return self.spark.read.option("recursiveFileLookup", "true").parquet(
            *partition_paths
        )

    def _count(self, messages: DataFrame, label: str) -> DataFrame:
        """Add the messages to the stored counts and return the counts for this batch only."""
        profile = replace(self.profile, live_window=WINDOW)
        keys = self.counts.keys
        batch_counts = materialize(
            to_batch_demand(live_counts(messages, profile), profile)
        )
        days = _distinct_days(batch_counts.select(_request_day(col("pickup_window"))))
        stored_counts = self.counts.read(days).withColumnRenamed("trip_count", "before")
        total = col("trip_count") + coalesce("before", lit(0))
        updates = batch_counts.join(stored_counts, keys, "left").withColumn(
            "trip_count", total
        )
        self.counts.upsert(updates, label)
        return batch_counts

    def _advance_clock(self, messages: DataFrame, label: str) -> datetime | None:
        """Update and return the latest arrival time of any message, including malformed ones."""
        arrival_times = messages.select("received_at").union(self._clock.read())
        self._clock.replace(
            arrival_times.agg(F.max("received_at").alias("received_at")), label
        )
        return self._clock.read().first().received_at


def _request_day(timestamp: Column) -> Column:
    return timestamp.cast("date").alias("request_day")


def _distinct_days(days: DataFrame) -> list[date]:
    return [day for (day,) in days.dropna().distinct().collect()]
