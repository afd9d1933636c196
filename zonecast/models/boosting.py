"""Gradient-boosted regression trees from MLlib, fitted and applied on the executors."""

import math
import re
import sys
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, rint

from zonecast.functions.times import weekend_flag
from zonecast.models.training_table import TrainingTable
from zonecast.operators.sizing import choose_partition_count
from zonecast.profiles import TreeParams
from zonecast.sources.workspace import materialize

SEED = 42
MAX_BINS = 256

MIN_LEAF_ROWS = 20
"""MLlib does not regularize leaf values, so a leaf needs enough rows to outweigh a demand spike."""

# The largest minWeightFractionPerNode that MLlib accepts. It applies only when there are too few
# rows to fill two leaves.
_MAX_LEAF_SHARE = 0.499999

MIN_NAMES_TO_BIN = 2 * MAX_BINS
"""With fewer zone names, too few rows share the same bins to justify the cost of pre-binning."""

# MLlib samples maxBins squared rows to find split thresholds, so it could miss a rare bin index.
# This is the largest value whose square does not overflow. A feature never gets more bins than it
# has distinct values.
_UNSAMPLED_BINS = 46_340

# Low-cardinality features: each value is already its own bin.
_CALENDAR_FEATURES = ("hour", "day_of_week", "is_weekend")

BinEdges = Mapping[str, Sequence[float]]
"""Ascending bin edges per feature. Each bin includes its upper edge."""

Key = TypeVar("Key")
Result = TypeVar("Result")


class NotEnoughHistory(ValueError):
    """Raised when the counts span too few windows to produce a training row."""


@dataclass(frozen=True)
class DemandModel:
    """A tree ensemble that predicts a zone's next-window demand, with its training metadata.

    Features in ``bin_edges`` are passed to the trees as bin indices instead of raw values.
    """

    trees: GBTRegressionModel
    features: tuple[str, ...]
    train_rows: int
    last_train_window: datetime
    mean_target: float
    dictionary: DataFrame | None = None
    bin_edges: BinEdges | None = None

    def predict(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the unclipped prediction. All feature columns must be present and non-null."""
        scored_df = self.trees.transform(
            with_feature_vector(rows, self.features, self.bin_edges)
        )
        return scored_df.drop("features").withColumnRenamed("prediction", output)

    def forecast(
        self, inputs_df: DataFrame, output: str = "predicted_demand"
    ) -> DataFrame:
        """Call :meth:`predict` with ``is_weekend`` derived from ``day_of_week``."""
        features_df = inputs_df.withColumn(
            "is_weekend", weekend_flag(col("day_of_week"))
        )
        return self.predict(features_df, output).drop("is_weekend")


def with_feature_vector(
    rows: DataFrame, features: Sequence[str], bin_edges: BinEdges | None = None
) -> DataFrame:
    """Add the ``features`` vector column. The zone is treated as numeric, not categorical."""
    if bin_edges is None:
        return VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(rows)
    binned_df, input_cols = _with_bin_indices(rows, features, bin_edges)
    return with_feature_vector(binned_df, input_cols).drop(
        *set(input_cols).difference(features)
    )


def fit_model(
    table: TrainingTable, features: Sequence[str], settings: TreeParams
) -> DemandModel:
    """Fit gradient-boosted trees with squared-error loss on all rows of the table.

    Boosting scans its input once per level of every tree, so the input is pre-aggregated. Rows with
    identical features collapse into one row with their mean target, weighted by their count, which
    preserves every split gain and leaf value. Trees split only between bins, so the same holds for
    rows in identical bins. Aggregating those too keeps the scan cost from growing with every new
    zone name.
    """
    row_count = table.grid.row_count
    if not row_count:
        raise NotEnoughHistory("training needs demand that spans at least six windows")
    num_partitions = choose_partition_count(table.rows.sparkSession, row_count)
    train_df = _aggregate_duplicate_rows(
        table.rows, features, num_partitions, avg("target"), count("*")
    )
    target_sum = F.sum(rint(col("target") * col("weight")))
    weight_sum = F.sum("weight")
    input_cols, bin_edges = features, None
    if table.dictionary is not None and table.grid.zone_count >= MIN_NAMES_TO_BIN:
        bin_edges = _find_bin_edges(
            train_df, [name for name in features if name not in _CALENDAR_FEATURES]
        )
        binned_df, input_cols = _with_bin_indices(train_df, features, bin_edges)
        train_df = _aggregate_duplicate_rows(
            binned_df, input_cols, num_partitions, target_sum / weight_sum, weight_sum
        )
    total_demand = train_df.agg(target_sum).first()[0]
    estimator = GBTRegressor(
        labelCol="target",
        weightCol="weight",
        lossType="squared",
        maxIter=settings.tree_count,
        maxDepth=settings.max_depth,
        # MLlib fits each tree to twice the residual, so halve the step to match the learning rate.
        stepSize=settings.learning_rate / 2,
        maxBins=MAX_BINS if bin_edges is None else _UNSAMPLED_BINS,
        minWeightFractionPerNode=min(MIN_LEAF_ROWS / row_count, _MAX_LEAF_SHARE),
        seed=SEED,
    )
    return DemandModel(
        trees=estimator.fit(with_feature_vector(train_df, input_cols)),
        features=tuple(features),
        train_rows=row_count,
        last_train_window=table.grid.last,
        mean_target=total_demand / row_count,
        dictionary=table.dictionary,
        bin_edges=bin_edges,
    )


def run_fits_concurrently(
    spark: SparkSession, fits: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent fits in parallel. Each is a chain of short Spark jobs that leaves cores idle."""
    with ThreadPoolExecutor(max_workers=max(1, len(fits))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit)) for fit in fits.values()
        ]
        return {key: future.result() for key, future in zip(fits, futures)}


def _aggregate_duplicate_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    num_partitions: int,
    target: Column,
    weight: Column,
) -> DataFrame:
    return materialize(
        rows.repartition(num_partitions, *group_cols)
        .groupBy(*group_cols)
        .agg(target.alias("target"), weight.alias("weight"))
        .sortWithinPartitions(*group_cols)
    )


def _find_bin_edges(train_df: DataFrame, features: Sequence[str]) -> BinEdges:
    """Find the candidate split thresholds that boosting on this data would use for each feature.

    The thresholds depend on the rows, their weights and the seed, but not on the target. A deep
    tree that predicts a feature from itself therefore gets the same thresholds and uses all of them.
    """

    def find_feature_edges(name: str) -> list[float]:
        estimator = DecisionTreeRegressor(
            labelCol=name, weightCol="weight", maxDepth=30, maxBins=MAX_BINS, seed=SEED
        )
        single_feature_df = train_df.withColumn(
            "features", array_to_vector(array(name))
        )
        debug_string = estimator.fit(single_feature_df).toDebugString
        return sorted(map(float, re.findall(r"<= (\S+)\)", debug_string)))

    train_df.cache()
    try:
        fits = {name: partial(find_feature_edges, name) for name in features}
        return run_fits_concurrently(train_df.sparkSession, fits)
    finally:
        train_df.unpersist()


def _with_bin_indices(
    rows: DataFrame, features: Sequence[str], bin_edges: BinEdges
) -> tuple[DataFrame, list[str]]:
    """Add bin index columns and return the DataFrame with the model's input column names."""
    bin_cols = {name: f"{name}_bin" for name in bin_edges}
    # Bucketizer excludes upper bounds and requires two buckets, even for a constant feature.
    upper_bounds = [
        [math.nextafter(edge, math.inf) for edge in edges]
        for edges in bin_edges.values()
    ]
    splits = [
        [-math.inf, *bounds, sys.float_info.max, math.inf] for bounds in upper_bounds
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=[*bin_cols], outputCols=[*bin_cols.values()]
    )
    binned_df = bucketizer.transform(rows)
    # Bucketizer marks its output as categorical, which would make the trees ignore the bin order.
    for column in bin_cols.values():
        binned_df = binned_df.withMetadata(column, {"ml_attr": {"type": "numeric"}})
    return binned_df, [bin_cols.get(name, name) for name in features]
