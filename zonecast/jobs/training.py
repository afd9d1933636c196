"""Train demand models and save them to a model store."""

from dataclasses import asdict, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from zonecast.functions.times import Period
from zonecast.models.evaluation import evaluate_by_name
from zonecast.models.promotion import promote_if_better, train_and_promote
from zonecast.models.store import ModelStore
from zonecast.models.training_table import TrainingTable
from zonecast.models.trials import TRIAL_FIELDS, Trial, report, run_trial, grid_search
from zonecast.profiles import BOOKINGS, TRIP_PERIOD, TRIPS
from zonecast.sources.records import read_bookings, read_trips
from zonecast.streaming.counts import to_batch_demand, count_table

TREE_COUNTS = (80, 100)
DEPTHS = (4, 5)


def train_trips(
    spark: SparkSession,
    source: str,
    model: str,
    start: datetime = TRIP_PERIOD.start,
    end: datetime = TRIP_PERIOD.end,
) -> DataFrame:
    """Train the trip model on pickups from ``start`` up to ``end`` and promote it."""
    table = TrainingTable.from_trips(read_trips(spark, source), Period(start, end))
    return _build_trial_report(
        spark, train_and_promote(table, TRIPS, ModelStore(spark, model))
    )


def train_bookings(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Train the booking model on CSV or Parquet data and promote it with its zone dictionary."""
    table = TrainingTable.from_bookings(read_bookings(spark, source))
    return _build_trial_report(
        spark, train_and_promote(table, BOOKINGS, ModelStore(spark, model))
    )


def train_from_counts(spark: SparkSession, counts: str, model: str) -> DataFrame:
    """Train the booking model on the table maintained by ``count-live`` and promote it."""
    demand = to_batch_demand(count_table(spark, counts, BOOKINGS).read(), BOOKINGS)
    table = TrainingTable.from_named_counts(demand)
    return _build_trial_report(
        spark, train_and_promote(table, BOOKINGS, ModelStore(spark, model))
    )


def tune_trips(
    spark: SparkSession,
    source: str,
    model: str,
    start: datetime = TRIP_PERIOD.start,
    end: datetime = TRIP_PERIOD.end,
) -> DataFrame:
    """Tune tree count and depth without the holdout set, then refit and promote the best model."""
    table = TrainingTable.from_trips(
        read_trips(spark, source), Period(start, end)
    ).materialized()
    train, _ = table.split()
    candidates = grid_search(train, TRIPS, TREE_COUNTS, DEPTHS)
    train_and_promote(
        table, replace(TRIPS, trees=candidates[0].settings), ModelStore(spark, model)
    )
    rows = [
        {
            **asdict(candidate),
            **asdict(candidate.settings),
            "is_chosen": candidate is candidates[0],
        }
        for candidate in candidates
    ]
    fields = {
        "tree_count": "int",
        "max_depth": "int",
        "fit_rows": "bigint",
        "validation_rows": "bigint",
        "baseline_rmse": "double",
        "rmse": "double",
        "is_chosen": "boolean",
    }
    return report(spark, rows, fields)


def retrain_bookings(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Retrain the booking model; promote it only if it beats the served model on the holdout."""
    train, test = TrainingTable.from_bookings(read_bookings(spark, source)).split()
    store = ModelStore(spark, model)
    challenger = run_trial(train, test, BOOKINGS)
    incumbent = evaluate_by_name(store.load(), test) if store.served_version() else None
    row = {
        **challenger.figures(),
        "is_served": promote_if_better(store, challenger, incumbent),
    }
    return report(spark, [row], {**TRIAL_FIELDS, "is_served": "boolean"})


def _build_trial_report(spark: SparkSession, trial: Trial) -> DataFrame:
    return report(spark, [trial.figures()], TRIAL_FIELDS)
