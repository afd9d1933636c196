"""Tests for model training, comparison, persistence and promotion on synthetic seasonal demand."""

from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, pmod, when

from tests.made_up_tables import make_booking, make_trip, write_table
from tests.support import to_sorted_tuples
from zonecast.functions.times import moment
from zonecast.jobs import training as jobs
from zonecast.models import boosting
from zonecast.models.evaluation import (
    evaluate,
    evaluate_by_name,
    permutation_importance,
    rmse_by_tree_count,
)
from zonecast.models.store import ModelStore
from zonecast.models.training_table import TrainingTable
from zonecast.models.trials import run_trial
from zonecast.operators.series import Grid
from zonecast.plans import training
from zonecast.plans.tables import Tables
from zonecast.profiles import BOOKINGS, TRIPS, WINDOW, TreeParams
from zonecast.schemas import BOOKING, TRIP, to_ddl

pytestmark = pytest.mark.usefixtures("few_trees")

# The seasonal trips cover 3 zones and 1339 complete windows. The 0.8 quantile falls at row 3212.8,
# just before window 1072.
TRAIN_ROWS, TEST_ROWS = 3 * 1071, 3 * 268


def test_trees_after_the_first_correct_one_tenth_of_the_residual(spark):
    rows = [(a, b, 10.0 * a + 2.0 * b) for a in (0, 1) for b in (0, 1)] * 25
    df = spark.createDataFrame(rows, "a int, b int, target double")
    table = TrainingTable(df, Grid(1, datetime(2024, 1, 1), len(rows)))
    model = boosting.fit_model(table, ["a", "b"], TreeParams(tree_count=2, max_depth=1))
    predictions = [
        row[0] for row in to_sorted_tuples(model.predict(df.distinct()), "prediction")
    ]
    assert predictions == pytest.approx([0.9, 1.1, 10.9, 11.1])
    assert model.mean_target == 6.0


def test_weighted_deduplication_does_not_change_predictions(spark, seasonal_dir):
    train, _ = Tables(spark, seasonal_dir).training_table(TRIPS).materialized().split()
    weighted = boosting.fit_model(
        train, TRIPS.features, TreeParams(tree_count=3, max_depth=3)
    )
    params = {
        param.name: value for param, value in weighted.trees.extractParamMap().items()
    }
    train_df = boosting.with_feature_vector(train.rows, TRIPS.features).withColumn(
        "weight", lit(1)
    )
    unweighted = replace(weighted, trees=GBTRegressor(**params).fit(train_df))
    predictions = np.array(
        to_sorted_tuples(
            unweighted.predict(weighted.predict(train.rows, "a"), "b"), "a", "b"
        )
    )
    assert predictions[:, 0] == pytest.approx(predictions[:, 1])


def test_binning_high_cardinality_zones_fits_same_model_on_fewer_rows(
    spark, tmp_path, monkeypatch
):
    zone = col("id") % 6000
    step = (col("id") / 6000).cast("int")
    has_demand = pmod(F.hash("id"), lit(1000)) < 3 + zone % 7
    demand = when(zone % 150 == 0, zone % 311 + step).otherwise(has_demand.cast("int"))
    counts_df = spark.range(6000 * 96).select(
        (moment(datetime(2025, 1, 1)) + step * WINDOW).alias("pickup_window"),
        format_string("zone %04d", zone).alias("zone_name"),
        demand.alias("trip_count"),
    )
    table = TrainingTable.from_named_counts(counts_df)
    fit_row_counts = []
    original_fit = GBTRegressor.fit

    def spy_fit(estimator, df):
        fit_row_counts.append(df.count())
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    model = boosting.fit_model(table, BOOKINGS.features, TreeParams(3, 3))
    distinct_count = table.rows.select(*BOOKINGS.features).distinct().count()
    assert 3 * fit_row_counts[0] < distinct_count > boosting.MAX_BINS**2

    monkeypatch.setattr(boosting, "MIN_NAMES_TO_BIN", 10**9)
    unbinned = boosting.fit_model(table, BOOKINGS.features, TreeParams(3, 3))
    store = ModelStore(spark, str(tmp_path))
    binned = store.load(store.save(model, evaluate(model, table)))
    assert (binned.train_rows, binned.mean_target) == (
        unbinned.train_rows,
        unbinned.mean_target,
    )
    assert rmse_by_tree_count(binned, table) == pytest.approx(
        rmse_by_tree_count(unbinned, table)
    )
    # Steps of 1/8 hit every split threshold exactly, and the values extend past the training range.
    feature_spans = zip(BOOKINGS.features, (6101, 29, 11, 419, 421, 431))
    unseen_df = spark.range(100_000).select(
        *((col("id") % (8 * span) / 8 - 2).alias(name) for name, span in feature_spans)
    )
    predictions = np.array(
        to_sorted_tuples(
            unbinned.predict(binned.predict(unseen_df, "a"), "b"), "a", "b"
        )
    )
    assert predictions[:, 0] == pytest.approx(predictions[:, 1])


def test_insufficient_history_raises_and_saves_no_model(spark, empty_dir, tmp_path):
    with pytest.raises(boosting.NotEnoughHistory):
        jobs.train_trips(spark, f"{empty_dir}/trips.parquet", str(tmp_path))
    with pytest.raises(FileNotFoundError, match="train one first"):
        ModelStore(spark, str(tmp_path)).load()


def test_model_store_path_changes_with_input_files(spark, tmp_path):
    store_paths = set()
    for zone in (1, 2):
        write_table(tmp_path / "trips.parquet", TRIP, [make_trip(None, zone)])
        store_paths |= {
            Tables(spark, str(tmp_path)).model_store(TRIPS).path for _ in range(2)
        }
    assert len(store_paths) == 2


def test_reloaded_model_produces_identical_predictions(spark, seasonal_dir):
    scored = training.trip_holdout_predictions(spark, seasonal_dir).toPandas()
    assert len(scored) == TEST_ROWS
    assert (scored.prediction == scored.reloaded_prediction).all()
    assert (
        np.sqrt(((scored.prediction - scored.target) ** 2).mean())
        < 0.5 * scored.target.std()
    )


def test_zone_metrics_aggregate_to_city_metrics(spark, seasonal_dir):
    zone_metrics = training.booking_errors_by_zone(spark, seasonal_dir).toPandas()
    assert sorted(zone_metrics.zone_name) == ["QX 10", "Quay", "dock"]
    assert (
        (zone_metrics.bias.abs() <= zone_metrics.mae)
        & (zone_metrics.mae <= zone_metrics.rmse)
    ).all()
    bookings, trips = sorted(
        training.compare_city_models(spark, seasonal_dir).collect()
    )
    assert (trips.dataset, trips.zone_count, trips.test_rows) == ("trips", 3, TEST_ROWS)
    assert bookings.test_rows == zone_metrics.test_rows.sum()
    assert bookings.rmse == pytest.approx(np.sqrt((zone_metrics.rmse**2).mean()))
    assert bookings.relative_mae == pytest.approx(
        zone_metrics.mae.mean() / zone_metrics.mean_target.mean()
    )


def test_unused_feature_has_zero_permutation_importance(spark, seasonal_dir):
    train, test = Tables(spark, seasonal_dir).training_table(TRIPS).split()
    model = boosting.fit_model(
        train, ["is_weekend", "rolling_mean_4"], TreeParams(1, 1)
    )
    unused_feature, used_feature = sorted(permutation_importance(model, test).collect())
    assert (unused_feature.test_rows, unused_feature.importance) == (TEST_ROWS, 0.0)
    assert used_feature.rmse == pytest.approx(evaluate(model, test).rmse)
    assert used_feature.importance > 0.5


def test_weekend_flag_ablation_has_little_effect_on_rmse(spark, seasonal_dir):
    with_flag, without_flag = sorted(
        training.weekend_feature_ablation(spark, seasonal_dir).collect()
    )
    assert with_flag[:4] == ("with_weekend", 7, TRAIN_ROWS, TEST_ROWS)
    assert without_flag[:4] == ("without_weekend", 6, TRAIN_ROWS, TEST_ROWS)
    assert with_flag.rmse == pytest.approx(without_flag.rmse, rel=0.1)


def test_each_training_span_has_its_own_train_test_split(spark, seasonal_dir):
    one_week, two_weeks = sorted(
        training.training_span_comparison(spark, seasonal_dir).collect()
    )
    assert one_week[:5] == (7, 3, 3 * 534, 3 * 133, datetime(2024, 1, 6, 14, 15))
    assert two_weeks[:5] == (14, 3, TRAIN_ROWS, TEST_ROWS, datetime(2024, 1, 12, 4, 30))
    assert one_week.rmse < one_week.baseline_rmse


def test_walk_forward_folds_have_no_target_leakage(spark, seasonal_dir):
    folds = sorted(training.walk_forward_validation(spark, seasonal_dir).collect())
    assert [fold[:3] for fold in folds] == [
        (date(2024, 1, day), 3 * ((day - 1) * 96 - 5), 3 * (95 if day == 14 else 96))
        for day in (12, 13, 14)
    ]
    assert all(fold.mae <= fold.rmse < fold.baseline_rmse for fold in folds)


def test_tuning_splits_validation_set_from_training_set(
    spark, seasonal_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "TREE_COUNTS", (2, 4))
    trials = jobs.tune_trips(
        spark, f"{seasonal_dir}/trips.parquet", str(tmp_path)
    ).collect()
    assert sorted(row[:2] for row in trials) == [(2, 4), (2, 5), (4, 4), (4, 5)]
    assert {row.fit_rows + row.validation_rows for row in trials} == {TRAIN_ROWS}
    (best_trial,) = (row for row in trials if row.is_chosen)
    assert best_trial.rmse == min(row.rmse for row in trials)
    served_model = ModelStore(spark, str(tmp_path)).load()
    assert (
        served_model.trees.getNumTrees,
        served_model.trees.getMaxDepth(),
    ) == best_trial[:2]
    assert served_model.train_rows == TRAIN_ROWS
    train, _ = Tables(spark, seasonal_dir).training_table(TRIPS).split()
    standalone_trial = run_trial(*train.split(), replace(TRIPS, trees=TreeParams(2, 4)))
    assert min(trials).rmse == pytest.approx(standalone_trial.errors.rmse)


def test_training_from_stream_counts(spark, seasonal_dir):
    (report,) = training.train_from_stream_counts(spark, seasonal_dir).collect()
    message_count = Tables(spark, seasonal_dir).messages(BOOKINGS).read().count()
    assert (report.counted_bookings, report.zone_count) == (message_count, 4)
    assert report.train_rows + report.test_rows == 4 * (6 * 96 - 5)
    assert report.rmse < 0.9 * report.baseline_rmse


def test_model_version_with_lower_rmse_is_served(spark, seasonal_dir):
    challenger, incumbent = sorted(
        training.retrain_and_promote(spark, seasonal_dir).collect()
    )
    assert incumbent.train_rows == 3 * (3 * 96 - 4) < challenger.train_rows
    assert (
        challenger.is_served
        == (challenger.rmse < incumbent.rmse)
        != incumbent.is_served
    )


def test_retrain_and_promote_returns_empty_without_training_data(spark, empty_dir):
    assert training.retrain_and_promote(spark, empty_dir).collect() == []


@pytest.mark.parametrize(("rare", "leaves"), [(19, 1), (20, 2)])
def test_min_leaf_size_of_twenty_applies_to_small_tables(spark, rare, leaves):
    df = spark.createDataFrame(
        [(0, 0.0)] * 60 + [(1, 9.0)] * rare, "a int, target double"
    )
    table = TrainingTable(df, Grid(1, datetime(2024, 1, 1), 60 + rare))
    model = boosting.fit_model(table, ["a"], TreeParams(tree_count=1, max_depth=1))
    assert model.predict(df).select("prediction").distinct().count() == leaves


def test_incumbent_is_still_served_after_tie_or_crash(
    spark, seasonal_dir, tmp_path, fail_once
):
    source = f"{seasonal_dir}/bookings.parquet"
    store = ModelStore(spark, str(tmp_path))
    assert jobs.retrain_bookings(spark, source, store.path).first().is_served
    assert not jobs.retrain_bookings(spark, source, store.path).first().is_served
    fail_once(ModelStore, "save")
    with pytest.raises(RuntimeError, match="simulated"):
        jobs.train_bookings(spark, source, store.path)
    (tmp_path / "versions" / "00000004" / "trees").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no complete version"):
        store.serve(4)
    assert store.served_version() == 1
    assert to_sorted_tuples(store.load().dictionary) == [
        ("QX 10", 0),
        ("Quay", 1),
        ("dock", 2),
    ]
    store.serve(2)
    assert store.served_version() == 2


def test_incumbent_is_evaluated_with_its_own_zone_encoding(spark, seasonal_dir):
    tables = Tables(spark, seasonal_dir)
    model = tables.saved_model(BOOKINGS).load()
    undated = make_booking(datetime(2025, 1, 1), "Ahead of every other name") | {
        "booking_date": None
    }
    extended_df = tables.bookings().unionByName(
        spark.createDataFrame([undated], to_ddl(BOOKING))
    )
    _, reencoded_test = TrainingTable.from_bookings(extended_df).split()
    _, test = tables.training_table(BOOKINGS).split()
    assert to_sorted_tuples(reencoded_test.rows.select("zone_id").distinct()) == [
        (1,),
        (2,),
        (3,),
    ]
    assert evaluate_by_name(model, reencoded_test).rmse == pytest.approx(
        evaluate(model, test).rmse
    )
