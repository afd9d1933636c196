"""Train, evaluate and compare models."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, time, timedelta
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from zonecast.models.boosting import DemandModel, fit_model, run_fits_concurrently
from zonecast.models.evaluation import ErrorMetrics, evaluate, rmse_by_tree_count
from zonecast.models.training_table import TrainingTable
from zonecast.profiles import WINDOW, Profile, TreeParams
from zonecast.schemas import Fields, to_ddl

TRIAL_FIELDS: Fields = {
    "feature_count": "int",
    "zone_count": "bigint",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "last_train_window": "timestamp_ntz",
    "mean_target": "double",
    "std_target": "double",
    "baseline_rmse": "double",
    "mae": "double",
    "rmse": "double",
}


@dataclass(frozen=True)
class Trial:
    """A fitted model and its holdout metrics."""

    model: DemandModel
    errors: ErrorMetrics
    zone_count: int

    def figures(self) -> dict[str, Any]:
        """Return the training statistics and metrics for :data:`TRIAL_FIELDS`."""
        return {
            "feature_count": len(self.model.features),
            "zone_count": self.zone_count,
            "train_rows": self.model.train_rows,
            "last_train_window": self.model.last_train_window,
            **asdict(self.errors),
        }

    def __str__(self) -> str:
        return f"{self.model.train_rows} training rows, {self.errors}"


@dataclass(frozen=True)
class Candidate:
    """A hyperparameter combination and its validation metrics."""

    settings: TreeParams
    fit_rows: int
    validation_rows: int
    baseline_rmse: float | None
    rmse: float | None


def run_trial(train: TrainingTable, test: TrainingTable, profile: Profile) -> Trial:
    """Fit the profile's model on ``train`` only and evaluate it on ``test``."""
    model = fit_model(train, profile.features, profile.trees)
    return Trial(model, evaluate(model, test), train.grid.zone_count)


def walk_forward_validate(
    table: TrainingTable, profile: Profile, days: Iterable[date]
) -> dict[date, Trial]:
    """For each day, train on the data available at its start and evaluate on that day.

    A row is available once its target window has begun. Days with an empty train or test set are
    skipped.
    """
    folds = {}
    for day in days:
        day_start = datetime.combine(day, time())
        train, _ = table.cut(day_start - WINDOW)
        _, holdout = table.cut(day_start)
        test, _ = holdout.cut(day_start + timedelta(days=1))
        if train.grid.row_count and test.grid.row_count:
            folds[day] = partial(run_trial, train, test, profile)
    return run_fits_concurrently(table.rows.sparkSession, folds)


def grid_search(
    table: TrainingTable,
    profile: Profile,
    tree_counts: Sequence[int],
    depths: Sequence[int],
) -> list[Candidate]:
    """Validate every combination on the last 20% of the table and sort by ascending RMSE.

    A smaller ensemble is a prefix of a larger one, so only one fit per depth is needed. Ties are
    broken by lower tree count, then by lower depth.
    """
    train, validation = table.split()

    def evaluate_depth(depth: int) -> list[Candidate]:
        settings = replace(profile.trees, tree_count=max(tree_counts), max_depth=depth)
        trial = run_trial(train, validation, replace(profile, trees=settings))
        rmse_curve = rmse_by_tree_count(trial.model, validation)
        return [
            Candidate(
                settings=replace(settings, tree_count=tree_count),
                fit_rows=trial.model.train_rows,
                validation_rows=trial.errors.test_rows,
                baseline_rmse=trial.errors.baseline_rmse,
                rmse=rmse_curve[tree_count - 1],
            )
            for tree_count in tree_counts
        ]

    fits = {depth: partial(evaluate_depth, depth) for depth in depths}
    candidates_per_depth = run_fits_concurrently(table.rows.sparkSession, fits).values()
    return sorted(
        (candidate for candidates in candidates_per_depth for candidate in candidates),
        key=lambda c: (c.rmse or 0.0, c.settings.tree_count, c.settings.max_depth),
    )


def report(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], fields: Fields
) -> DataFrame:
    """Build a small DataFrame of metrics, with one row per fitted model or tree."""
    columns = {name: [row[name] for row in rows] for name in fields}
    return spark.createDataFrame(pa.table(columns), to_ddl(fields))


def compare_trials(
    spark: SparkSession, trials: Mapping[Any, Trial], key: str, key_type: str
) -> DataFrame:
    """Return one row of :data:`TRIAL_FIELDS` per trial, identified by the ``key`` column."""
    rows = [{key: name, **trial.figures()} for name, trial in trials.items()]
    return report(spark, rows, {key: key_type, **TRIAL_FIELDS})
