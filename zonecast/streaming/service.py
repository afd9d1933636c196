"""A booking forecast service that retrains on its own live counts while serving requests."""

import logging
from contextlib import ExitStack
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.times import moment
from zonecast.models.boosting import DemandModel, NotEnoughHistory
from zonecast.models.evaluation import evaluate_by_name
from zonecast.models.promotion import promote_if_better, train_and_promote
from zonecast.models.serving import response_fields, answer_requests
from zonecast.models.store import ModelStore
from zonecast.models.training_table import TrainingTable
from zonecast.models.trials import run_trial
from zonecast.operators.demand import booking_pickups, count_demand_with_null_windows
from zonecast.profiles import BOOKINGS, WINDOW, Profile
from zonecast.schemas import to_ddl
from zonecast.sources import storage
from zonecast.sources.workspace import materialize
from zonecast.streaming.counts import to_batch_demand, count_table, live_counts
from zonecast.streaming.runner import foreach_batch_sink, start, upsert_sink

logger = logging.getLogger(__name__)

HOLDOUT_SPAN = timedelta(days=1)


class ForecastService:
    """Context manager that runs two concurrent streaming queries: a counter and a scorer.

    The scorer looks up the served model version before every batch, so :meth:`retrain` takes effect
    without a restart. Each response records the model version that produced it.
    """

    def __init__(
        self,
        spark: SparkSession,
        bookings: DataFrame,
        messages: DataFrame,
        requests: DataFrame,
        output: str,
        every: str,
        profile: Profile = BOOKINGS,
    ):
        self.spark = spark
        self.profile = profile
        self.models = ModelStore(spark, storage.join(output, "model"))
        self.queries: list[StreamingQuery] = []
        self._history = materialize(
            count_demand_with_null_windows(booking_pickups(bookings), "zone_name")
        )
        self._messages = messages
        self._requests = requests
        self._output, self._every = output, every
        self._counts = storage.join(output, "counts")
        self._answers = storage.join(output, "answers")
        self._loaded: dict[int, DemandModel] = {}
        self._running = ExitStack()

    def __enter__(self) -> "ForecastService":
        if self.models.served_version() is None:
            table = TrainingTable.from_named_counts(self._history)
            train_and_promote(table, self.profile, self.models)
        storage.make_folder(self.spark, self._answers)
        counts_sink = upsert_sink(count_table(self.spark, self._counts, self.profile))
        streams = {
            "counter": (live_counts(self._messages, self.profile), counts_sink),
            "scorer": (self._requests, foreach_batch_sink(self._answer)),
        }
        with ExitStack() as stack:
            self.queries = []
            for name, (stream, sink) in streams.items():
                checkpoint = storage.join(self._output, "progress", name)
                query = start(stream, sink, checkpoint, self._every)
                stack.callback(query.stop)
                self.queries.append(query)
            self._running = stack.pop_all()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._running.close()

    def catch_up(self) -> None:
        """Block until all available messages and requests have been processed."""
        for query in self.queries:
            # Call twice: a source poll already in progress can make the first call return early.
            query.processAllAvailable()
            query.processAllAvailable()

    def retrain(self, now: datetime) -> int:
        """Train a challenger on historical and live counts and return the resulting served version.

        The challenger covers every zone name in the champion's dictionary. It is promoted only if
        it performs better on the holdout set, the last day before ``now``.
        """
        champion = self.models.load()
        live_demand = to_batch_demand(
            count_table(self.spark, self._counts, self.profile).read(), self.profile
        )
        known_zones = champion.dictionary.select(
            "zone_name", lit(0).alias("trip_count")
        )
        counts = (
            self._history.unionByName(live_demand)
            .unionByName(known_zones, allowMissingColumns=True)
            .filter(
                (col("trip_count") == 0)
                | (col("pickup_window") <= moment(now - WINDOW))
            )
            .groupBy("pickup_window", "zone_name")
            .agg(F.sum("trip_count").alias("trip_count"))
        )
        train, test = TrainingTable.from_named_counts(counts).cut(now - HOLDOUT_SPAN)
        try:
            challenger = run_trial(train, test, self.profile)
        except NotEnoughHistory:
            logger.warning("Too few counts before %s to retrain", now)
        else:
            promote_if_better(self.models, challenger, evaluate_by_name(champion, test))
        return self.models.served_version()

    def answers(self) -> DataFrame:
        """Return all responses written so far."""
        fields = {**response_fields(self.profile), "model_version": "int"}
        return (
            self.spark.read.schema(to_ddl(fields))
            .parquet(self._answers)
            .select(*fields)
        )

    def _answer(self, requests: DataFrame, label: str) -> None:
        folder = storage.join(self._answers, f"batch={label}")
        if storage.is_complete(self.spark, folder):
            return
        version = self.models.served_version()
        if version not in self._loaded:
            self._loaded = {version: self.models.load(version)}
        responses = answer_requests(requests, self._loaded[version], self.profile)
        storage.overwrite_writer(
            responses.withColumn("model_version", lit(version))
        ).parquet(folder)
