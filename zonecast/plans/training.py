"""Queries for model training and evaluation."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from zonecast.functions.times import Period
from zonecast.jobs import training
from zonecast.jobs.live import count_live
from zonecast.models.boosting import run_fits_concurrently
from zonecast.models.evaluation import (
    error_metric_columns,
    evaluate,
    permutation_importance,
    rmse_by_tree_count,
)
from zonecast.models.promotion import promote_if_better, train_and_promote
from zonecast.models.store import ModelStore
from zonecast.models.training_table import TrainingTable
from zonecast.models.trials import (
    Trial,
    compare_trials,
    report,
    run_trial,
    walk_forward_validate,
)
from zonecast.operators.series import DemandSeries
from zonecast.plans.tables import Tables, new_stream_paths, save_result
from zonecast.profiles import BOOKINGS, PROFILES, TRIP_PERIOD, TRIPS, Profile
from zonecast.sources.workspace import materialize, new_scratch_folder
from zonecast.streaming.counts import to_batch_demand

SPAN_DAYS = (7, 14)
TEST_DAYS = (date(2024, 1, 12), date(2024, 1, 13), date(2024, 1, 14))
INCUMBENT_TRAINED_AT = datetime(2025, 1, 15)

_ROW_COUNT_COLUMNS = ("train_rows", "test_rows")
_METRIC_COLUMNS = ("baseline_rmse", "mae", "rmse")


def train_trip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the 15-minute-ahead trip demand model, and report holdout metrics."""
    return (
        Tables(spark, data_dir)
        .train(TRIPS)
        .select(*_ROW_COUNT_COLUMNS, "last_train_window", *_METRIC_COLUMNS)
    )


def train_booking_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the booking model with its zone dictionary, and report holdout metrics."""
    return (
        Tables(spark, data_dir)
        .train(BOOKINGS)
        .select(*_ROW_COUNT_COLUMNS, "last_train_window", *_METRIC_COLUMNS)
    )


def train_from_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the booking model on counts from the streaming sink instead of batch files."""
    paths = new_stream_paths(spark)
    totals_df = count_live(
        spark, BOOKINGS, Tables(spark, data_dir).messages(BOOKINGS).path, **paths
    )
    booking_count = (
        to_batch_demand(totals_df, BOOKINGS).select(F.sum("trip_count")).scalar()
    )
    report_df = training.train_from_counts(
        spark, paths["sink"], new_scratch_folder(spark)
    )
    return report_df.select(
        booking_count.alias("counted_bookings"),
        "zone_count",
        *_ROW_COUNT_COLUMNS,
        *_METRIC_COLUMNS,
    )


def tune_trip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the trip model's tree count and depth; report validation metrics and the best pair."""
    return training.tune_trips(
        spark, Tables(spark, data_dir).path("trips"), new_scratch_folder(spark)
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a mid-month booking model with one retrained on newer data and promote the better."""
    train, test = (
        Tables(spark, data_dir).training_table(BOOKINGS).materialized().split()
    )
    incumbent_train, _ = train.cut(INCUMBENT_TRAINED_AT)
    fit_tasks = {
        name: partial(run_trial, train_split, test, BOOKINGS)
        for name, train_split in {
            "incumbent": incumbent_train,
            "challenger": train,
        }.items()
        if train_split.grid.row_count
    }
    trials = run_fits_concurrently(spark, fit_tasks)
    store = ModelStore(spark, new_scratch_folder(spark))
    served_name = served_metrics = None
    for name, trial in trials.items():
        if promote_if_better(store, trial, served_metrics):
            served_name, served_metrics = name, trial.errors
    is_served = (col("model_name") == served_name).alias("is_served")
    comparison_df = compare_trials(spark, trials, "model_name", "string")
    return comparison_df.select(
        "model_name", *_ROW_COUNT_COLUMNS, "baseline_rmse", "rmse", is_served
    )


def trip_holdout_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the holdout set with both a newly fitted trip model and its reloaded copy."""
    tables = Tables(spark, data_dir)
    table = tables.training_table(TRIPS)
    store = tables.model_store(TRIPS)
    model = train_and_promote(table, TRIPS, store).model
    _, test = table.split()
    scored_df = model.predict(store.load().predict(test.rows, "reloaded_prediction"))
    columns = (
        "pickup_window",
        "zone_id",
        "target",
        "prediction",
        "reloaded_prediction",
    )
    return save_result(scored_df.select(*columns), output, "scored_holdout")


def booking_errors_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the booking model's holdout metrics and mean demand per zone."""
    tables = Tables(spark, data_dir)
    model = tables.saved_model(BOOKINGS).load()
    _, test = tables.training_table(BOOKINGS).split()
    metrics_df = (
        model.predict(test.rows).groupBy("zone_id").agg(*error_metric_columns(model))
    )
    enriched_df = metrics_df.join(model.dictionary, "zone_id", "left")
    return enriched_df.select(
        "zone_name", "test_rows", "mean_target", *_METRIC_COLUMNS, "bias"
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the booking model's RMSE per boosting round and flag the best tree count."""
    tables = Tables(spark, data_dir)
    store = tables.saved_model(BOOKINGS)
    model = store.load()
    baseline = store.errors().baseline_rmse
    curves = [
        rmse_by_tree_count(model, split)
        for split in tables.training_table(BOOKINGS).split()
    ]
    rows = [
        {
            "tree_count": count,
            "baseline_rmse": baseline,
            "train_rmse": train,
            "test_rmse": test,
        }
        for count, (train, test) in enumerate(zip(*curves), start=1)
    ]
    best_round = min(rows, key=lambda row: row["test_rmse"] or 0.0)
    fields = dict.fromkeys(best_round, "double") | {"tree_count": "int"}
    is_best = col("tree_count") == best_round["tree_count"]
    return report(spark, rows, fields).withColumn("is_best", is_best)


def trip_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip model's permutation feature importance on the holdout set."""
    tables = Tables(spark, data_dir)
    _, test = tables.training_table(TRIPS).split()
    return permutation_importance(tables.saved_model(TRIPS).load(), test)


def weekend_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip models with and without ``is_weekend``, which is implied by ``day_of_week``."""
    train, test = Tables(spark, data_dir).training_table(TRIPS).materialized().split()
    feature_subset = tuple(name for name in TRIPS.features if name != "is_weekend")
    variants = {
        "with_weekend": TRIPS,
        "without_weekend": replace(TRIPS, features=feature_subset),
    }
    fit_tasks = {
        name: partial(run_trial, train, test, profile)
        for name, profile in variants.items()
    }
    comparison_df = compare_trials(
        spark, run_fits_concurrently(spark, fit_tasks), "variant", "string"
    )
    return comparison_df.select(
        "variant", "feature_count", *_ROW_COUNT_COLUMNS, *_METRIC_COLUMNS
    )


def training_span_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip models built from one week and two weeks of data."""
    counts_df = materialize(Tables(spark, data_dir).counts(TRIPS))

    def run_span_trial(days: int) -> Trial:
        span = Period(TRIP_PERIOD.start, TRIP_PERIOD.start + timedelta(days=days))
        series = DemandSeries.measure(
            counts_df.filter(span.contains("pickup_window")), "zone_id"
        )
        return run_trial(*TrainingTable.from_series(series).split(), TRIPS)

    trials = run_fits_concurrently(
        spark, {days: partial(run_span_trial, days) for days in SPAN_DAYS}
    )
    comparison_df = compare_trials(spark, trials, "span_days", "int")
    return comparison_df.select(
        "span_days",
        "zone_count",
        *_ROW_COUNT_COLUMNS,
        "last_train_window",
        *_METRIC_COLUMNS,
    )


def compare_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout metrics of the trip and booking models.

    MAE is also normalized by mean demand, since low volume makes absolute errors look small.
    """
    tables = Tables(spark, data_dir)

    def evaluate_model(profile: Profile) -> Trial:
        model = tables.saved_model(profile).load()
        _, test = tables.training_table(profile).split()
        return Trial(model, evaluate(model, test), test.grid.zone_count)

    trials = run_fits_concurrently(
        spark, {name: partial(evaluate_model, PROFILES[name]) for name in PROFILES}
    )
    return compare_trials(spark, trials, "dataset", "string").select(
        "dataset",
        "zone_count",
        "test_rows",
        "mean_target",
        "std_target",
        *_METRIC_COLUMNS,
        try_divide("mae", "mean_target").alias("relative_mae"),
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining in three folds, each fit on prior days and tested on the next."""
    table = Tables(spark, data_dir).training_table(TRIPS).materialized()
    folds_df = compare_trials(
        spark, walk_forward_validate(table, TRIPS, TEST_DAYS), "test_day", "date"
    )
    return folds_df.select("test_day", *_ROW_COUNT_COLUMNS, *_METRIC_COLUMNS)
