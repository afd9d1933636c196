"""Versioned model storage that tracks the currently served version."""

from dataclasses import asdict
from datetime import datetime
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from zonecast.models.boosting import DemandModel
from zonecast.models.evaluation import ErrorMetrics
from zonecast.schemas import ZONE_CODE, to_ddl
from zonecast.sources import storage

_METADATA_FILE = "model.json"


class ModelStore:
    """An append-only, single-writer directory of model versions.

    ``versions/<n>`` holds the trees, zone dictionary and error metrics. The latest file in
    ``served`` points to the served version. It is written last and atomically, so the trees and
    dictionary switch together and a crash at any point leaves a complete version served.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = storage.join(path, "versions")
        self._served = storage.join(path, "served")

    def save(self, model: DemandModel, metrics: ErrorMetrics) -> int:
        """Save a new version without serving it, and return its version number."""
        version = self._next_number(self._versions)
        version_dir = self._folder(version)
        model.trees.write().save(storage.join(version_dir, "trees"))
        if model.dictionary is not None:
            model.dictionary.write.parquet(storage.join(version_dir, "zones"))
        metadata = {
            "features": model.features,
            "train_rows": model.train_rows,
            "last_train_window": model.last_train_window.isoformat(),
            "mean_target": model.mean_target,
            "errors": asdict(metrics),
            "report": f"{model.train_rows} training rows, {metrics}",
            "bin_edges": model.bin_edges,
        }
        storage.write_json(self.spark, version_dir, _METADATA_FILE, metadata)
        return version

    def serve(self, version: int) -> None:
        """Make a saved version the default for subsequent loads. Pass an older one to roll back."""
        if not storage.exists(
            self.spark, storage.join(self._folder(version), _METADATA_FILE)
        ):
            raise FileNotFoundError(f"{self.path} has no complete version {version}")
        pointer_file = f"{self._next_number(self._served):08d}.json"
        storage.write_json(self.spark, self._served, pointer_file, {"version": version})

    def served_version(self) -> int | None:
        """Return the currently served version, or None if there is none."""
        pointer_files = storage.list_names(self.spark, self._served)
        if not pointer_files:
            return None
        return storage.read_json(self.spark, self._served, pointer_files[-1])["version"]

    def load(self, version: int | None = None) -> DemandModel:
        """Load a model version entirely from storage. Defaults to the served version."""
        version = version or self.served_version()
        metadata = self.describe(version)
        return DemandModel(
            trees=GBTRegressionModel.load(storage.join(self._folder(version), "trees")),
            features=tuple(metadata["features"]),
            train_rows=metadata["train_rows"],
            last_train_window=datetime.fromisoformat(metadata["last_train_window"]),
            mean_target=metadata["mean_target"],
            dictionary=self.dictionary(version),
            bin_edges=metadata.get("bin_edges"),
        )

    def dictionary(self, version: int | None = None) -> DataFrame | None:
        """Return a version's mapping of zone names to IDs, or None for numeric zones."""
        zones_path = storage.join(
            self._folder(version or self.served_version()), "zones"
        )
        if not storage.exists(self.spark, zones_path):
            return None
        return self.spark.read.schema(to_ddl(ZONE_CODE)).parquet(zones_path)

    def describe(self, version: int | None = None) -> dict[str, Any]:
        """Return a version's metadata: features, training statistics and holdout metrics."""
        version_dir = self._folder(version or self.served_version())
        return storage.read_json(self.spark, version_dir, _METADATA_FILE)

    def errors(self, version: int | None = None) -> ErrorMetrics:
        """Return the holdout metrics saved with a version."""
        return ErrorMetrics(**self.describe(version)["errors"])

    def _folder(self, version: int | None) -> str:
        if version is None:
            raise FileNotFoundError(
                f"no model is served at {self.path}; train one first"
            )
        return storage.join(self._versions, f"{version:08d}")

    def _next_number(self, directory: str) -> int:
        names = storage.list_names(self.spark, directory)
        return int(names[-1].removesuffix(".json")) + 1 if names else 1
