"""Promote trained models to serving."""

import logging

from zonecast.models.evaluation import ErrorMetrics
from zonecast.models.store import ModelStore
from zonecast.models.training_table import TrainingTable
from zonecast.models.trials import Trial, run_trial
from zonecast.profiles import Profile

logger = logging.getLogger(__name__)


def train_and_promote(
    table: TrainingTable, profile: Profile, store: ModelStore
) -> Trial:
    """Train and evaluate on a chronological 80/20 split, then promote the model without refitting."""
    trial = run_trial(*table.split(), profile)
    store.serve(store.save(trial.model, trial.errors))
    logger.info("Model for %s: %s", profile.name, trial)
    return trial


def promote_if_better(
    store: ModelStore, challenger: Trial, incumbent_metrics: ErrorMetrics | None
) -> bool:
    """Save the challenger, and promote it if there is no incumbent or its RMSE is strictly lower.

    ``incumbent_metrics`` holds the served model's metrics on the challenger's test set.
    """
    metrics = challenger.errors
    should_promote = incumbent_metrics is None or (
        metrics.test_rows > 0 and metrics.rmse < incumbent_metrics.rmse
    )
    version = store.save(challenger.model, metrics)
    if should_promote:
        store.serve(version)
    status = "served" if should_promote else "not served"
    logger.info(
        "Version %d is %s: %s; incumbent: %s",
        version,
        status,
        metrics,
        incumbent_metrics,
    )
    return should_promote
