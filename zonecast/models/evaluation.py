"""Evaluate models and baselines on holdout data."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    pmod,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from zonecast.models.boosting import SEED, DemandModel, with_feature_vector
from zonecast.models.training_table import TRAIN_FRACTION, TrainingTable
from zonecast.operators.backtests import next_window_demand
from zonecast.operators.baselines import WINDOWS_PER_DAY
from zonecast.operators.features import complete_grid, lagged_count, build_lag_features
from zonecast.operators.ranking import with_row_index
from zonecast.operators.series import DemandSeries
from zonecast.operators.sizing import with_join_hint
from zonecast.operators.zones import encode_zones


@dataclass(frozen=True)
class ErrorMetrics:
    """Error metrics on a test set. The metrics are None if the test set is empty.

    ``baseline_rmse`` is the RMSE of always predicting the mean training target. Sparse demand is
    close to noise, so a model's errors mean little without this baseline.
    """

    test_rows: int
    mean_target: float | None
    std_target: float | None
    baseline_rmse: float | None
    mae: float | None
    rmse: float | None
    bias: float | None

    def __str__(self) -> str:
        if not self.test_rows:
            return "no test rows"
        return (
            f"{self.test_rows} test rows, MAE {self.mae:.3f}, RMSE {self.rmse:.3f} "
            f"(a constant scores {self.baseline_rmse:.3f})"
        )


def mae(prediction: Column) -> Column:
    """Return the mean absolute error against ``target``."""
    return avg(F.abs(prediction - col("target")))


def rmse(prediction: Column) -> Column:
    """Return the root mean squared error against ``target``."""
    error = prediction - col("target")
    return sqrt(avg(error * error))


def error_metric_columns(model: DemandModel) -> list[Column]:
    """Return the :class:`ErrorMetrics` fields as aggregates over ``prediction`` and ``target``."""
    prediction = col("prediction")
    return [
        count("*").alias("test_rows"),
        avg("target").alias("mean_target"),
        stddev_pop("target").alias("std_target"),
        rmse(lit(model.mean_target)).alias("baseline_rmse"),
        mae(prediction).alias("mae"),
        rmse(prediction).alias("rmse"),
        avg(prediction - col("target")).alias("bias"),
    ]


def measure(scored_df: DataFrame, model: DemandModel) -> ErrorMetrics:
    """Compute all error metrics for ``prediction`` against ``target`` in a single pass."""
    return ErrorMetrics(**scored_df.agg(*error_metric_columns(model)).first().asDict())


def evaluate(model: DemandModel, test: TrainingTable) -> ErrorMetrics:
    """Evaluate the model on test rows that use its own zone encoding."""
    return measure(model.predict(test.rows), model)


def evaluate_by_name(model: DemandModel, test: TrainingTable) -> ErrorMetrics:
    """Evaluate a model whose zone dictionary may differ from that of the test set.

    Predictions for zone names unknown to the model fall back to its mean training target.
    """
    decoded_df = test.rows.join(test.dictionary, "zone_id").drop("zone_id")
    encoded_df = encode_zones(decoded_df, model.dictionary).withColumn(
        "known", isnotnull("zone_id")
    )
    prediction = when(col("known"), col("prediction")).otherwise(model.mean_target)
    scored_df = model.predict(encoded_df.fillna(0, "zone_id")).withColumn(
        "prediction", prediction
    )
    return measure(scored_df, model)


def rmse_by_tree_count(model: DemandModel, table: TrainingTable) -> list[float | None]:
    """Compute the RMSE after each boosting iteration in a single pass."""
    if not table.grid.row_count:
        return [None] * model.trees.getNumTrees
    weighted_df = table.rows.withColumn("weight", lit(1.0))
    features_df = with_feature_vector(weighted_df, model.features, model.bin_edges)
    return [
        math.sqrt(mse)
        for mse in model.trees.evaluateEachIteration(features_df, "squared")
    ]


def baseline_errors(series: DemandSeries) -> DataFrame:
    """Compute holdout metrics for four naive baselines, with one row per baseline."""
    train, test = complete_grid(series).split(TRAIN_FRACTION)
    day_before = coalesce(lagged_count(series.zone, WINDOWS_PER_DAY - 1), lit(0.0))
    train_targets_df = next_window_demand(series).filter(train.contains("as_of"))
    train_total = coalesce(
        train_targets_df.select(F.sum("actual_count")).scalar(), lit(0)
    )
    predictors = ["train_mean", "lag_1", "rolling_mean_4", "day_before"]
    return (
        build_lag_features(series)
        .withColumn("day_before", day_before)
        .filter(test.contains("pickup_window"))
        .withColumn("train_mean", try_divide(train_total, lit(train.row_count)))
        .unpivot("target", predictors, "predictor", "prediction")
        .groupBy("predictor")
        .agg(
            count("*").alias("test_rows"),
            mae(col("prediction")).alias("mae"),
            rmse(col("prediction")).alias("rmse"),
        )
    )


def permutation_importance(model: DemandModel, test: TrainingTable) -> DataFrame:
    """Compute the increase in RMSE when each feature is permuted across all test rows.

    The permutation orders the rows randomly and circularly shifts the feature by one row.
    """
    row_count = test.grid.row_count
    random_key = xxhash64(lit(SEED), "zone_id", "pickup_window")
    indexed_df = with_row_index(
        test.rows, [random_key, "zone_id", "pickup_window"], "seat"
    )
    shifted_df = indexed_df.select(
        pmod(col("seat") + 1, lit(max(1, row_count))).alias("seat"),
        struct(*model.features).alias("borrowed"),
    )
    original = struct(*model.features, lit(None).cast("string").alias("shuffled"))
    permuted_variants = (
        original.withField(name, col("borrowed")[name]).withField("shuffled", lit(name))
        for name in model.features
    )
    joined_df = indexed_df.join(with_join_hint(shifted_df, row_count), "seat")
    scored_df = model.predict(
        joined_df.select("target", inline(array(original, *permuted_variants)))
    )

    def permuted_rmse(name: str | None) -> Column:
        return rmse(when(col("shuffled").eqNullSafe(name), col("prediction")))

    # A single aggregation sums every variant in the same order, so an unused feature scores exactly 0.
    return (
        scored_df.agg(
            count_if(col("shuffled").isNull()).alias("test_rows"),
            permuted_rmse(None).alias("rmse"),
            *(permuted_rmse(name).alias(name) for name in model.features),
        )
        .unpivot(
            ["test_rows", "rmse"], list(model.features), "feature", "shuffled_rmse"
        )
        .select("feature", "test_rows", "rmse", "shuffled_rmse")
        .withColumn("importance", col("shuffled_rmse") - col("rmse"))
    )
