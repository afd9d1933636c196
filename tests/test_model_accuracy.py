"""Test the full-size models on the sample tables: row counts, holdout accuracy and predictions."""

from functools import partial

import numpy as np
import pytest

from tests.support import connect, to_sorted_tuples
from zonecast.models.boosting import run_fits_concurrently
from zonecast.plans import forecasts, training
from zonecast.plans.ingest import validate_trip_requests
from zonecast.plans.tables import Tables
from zonecast.plans.tables_sql import BOOKING_COUNTS, SPLIT, TRIP_COUNTS
from zonecast.profiles import BOOKINGS, TRIPS

pytestmark = pytest.mark.slow

# (study query, number of fits, upper bound on RMSE relative to a constant baseline). The sample
# stream has under 2,000 bookings, too few to reliably beat the baseline.
STUDIES = [
    (training.tune_trip_model, 4, 1),
    (training.weekend_feature_ablation, 2, 1),
    (training.training_span_comparison, 2, 1),
    (training.walk_forward_validation, 3, 1),
    (training.retrain_and_promote, 2, 1),
    (training.train_from_stream_counts, 1, 1.1),
]


@pytest.fixture(scope="module")
def studies(spark, sample_dir):
    tasks = {query: partial(query, spark, sample_dir) for query, *_ in STUDIES}
    return {
        query: df.collect() for query, df in run_fits_concurrently(spark, tasks).items()
    }


def compute_correlation(df, x_col, y_col):
    return np.corrcoef(to_sorted_tuples(df, x_col, y_col), rowvar=False)[0, 1]


@pytest.mark.parametrize(
    ("query", "profile", "counts", "shape"),
    [
        (training.train_trip_model, TRIPS, TRIP_COUNTS, (80, 4, 7)),
        (training.train_booking_model, BOOKINGS, BOOKING_COUNTS, (100, 5, 6)),
    ],
    ids=["trips", "bookings"],
)
def test_model_beats_constant_baseline_on_holdout(
    spark, sample_dir, query, profile, counts, shape
):
    sql = f"""
        WITH {counts}, {SPLIT}
        SELECT count(*) FILTER (is_train), count(*) FILTER (NOT is_train), max(w) FILTER (is_train),
            sqrt(avg((target - (SELECT avg(target) FROM split WHERE is_train)) ** 2)
                FILTER (NOT is_train))
        FROM split"""
    *split_stats, baseline_rmse = connect(sample_dir).sql(sql).fetchall()[0]
    (report,) = query(spark, sample_dir).collect()
    assert [
        report.train_rows,
        report.test_rows,
        report.last_train_window,
    ] == split_stats
    assert report.baseline_rmse == pytest.approx(baseline_rmse, rel=1e-9)
    assert report.mae <= report.rmse < baseline_rmse
    model = Tables(spark, sample_dir).model_store(profile).load().trees
    assert (model.getNumTrees, model.getMaxDepth(), model.numFeatures) == shape


@pytest.mark.parametrize(("query", "fits", "bound"), STUDIES)
def test_study_fits_are_within_relative_rmse_bound(studies, query, fits, bound):
    rows = studies[query]
    assert len(rows) == fits
    assert max(row.rmse / row.baseline_rmse for row in rows) < bound


def test_training_rmse_decreases_monotonically(spark, sample_dir):
    curve = sorted(training.boosting_round_curve(spark, sample_dir).collect())
    assert [row.tree_count for row in curve] == list(range(1, 101))
    assert (np.diff([row.train_rmse for row in curve]) <= 1e-12).all()
    assert [row for row in curve if row.is_best] == [
        min(curve, key=lambda row: row.test_rmse)
    ]
    saved_metrics = Tables(spark, sample_dir).model_store(BOOKINGS).errors()
    assert curve[-1].test_rmse == pytest.approx(saved_metrics.rmse)


def test_rolling_mean_has_higher_importance_than_weekend_flag(spark, sample_dir):
    importance_df = training.trip_feature_importance(spark, sample_dir)
    importance = dict(to_sorted_tuples(importance_df, "feature", "importance"))
    assert set(importance) == set(TRIPS.features)
    assert importance["rolling_mean_4"] > max(0, importance["is_weekend"])


def test_backtest_forecasts_correlate_with_actuals(spark, sample_dir):
    backtest_df = forecasts.trip_forecast_backtest(spark, sample_dir)
    assert compute_correlation(backtest_df, "predicted_demand", "actual_count") > 0.1


def test_predictions_correlate_with_recent_demand(spark, sample_dir):
    valid_df = validate_trip_requests(spark, sample_dir).filter("is_valid")
    predictions_df = forecasts.score_trip_requests(spark, sample_dir).join(
        valid_df, "request_id"
    )
    assert (
        compute_correlation(predictions_df, "predicted_trip_count", "rolling_mean_4")
        > 0
    )
    zone_forecasts_df = forecasts.forecast_trip_zones(spark, sample_dir)
    assert (
        compute_correlation(zone_forecasts_df, "predicted_demand", "rolling_mean_4") > 0
    )
