"""Shared document classifier utilities: folds, sampling, gradient descent and model persistence."""

import base64
import io
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from zonecast.llm.arrays import (
    flatten_lists,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    struct_array,
)
from zonecast.llm.frames import text_or_empty
from zonecast.sources import storage
from zonecast.sources.workspace import materialize

SPARSE_TYPE = "array<struct<feature: int, value: float>>"

Model = TypeVar("Model")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if a row is in ``fold``, using the CRC-32 of ``doc_id`` as a string; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return labelled documents with their ``label``, sampled uniformly if they exceed the limits.

    ``labels`` has ``doc_id`` and ``label``. Values other than 0 and 1 are ignored, and multiple
    labels for an id are averaged. Texts are never truncated, and the sample does not depend on
    how the inputs are partitioned.
    """
    label = col("label").cast("double")
    valid_labels = (
        labels.filter(label.isin(0, 1)).groupBy("doc_id").agg(avg(label).alias("label"))
    )
    sizes = docs.groupBy("doc_id").agg(
        count("*").alias("rows"), F.sum(octet_length(text_or_empty())).alias("bytes")
    )
    eligible = sizes.filter((col("rows") <= max_rows) & (col("bytes") <= max_bytes))
    sample_key = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    candidates = materialize(
        eligible.join(valid_labels.hint("merge"), "doc_id").withColumn(
            "draw", sample_key
        )
    )
    total_rows, total_bytes = candidates.select(F.sum("rows"), F.sum("bytes")).first()
    fraction = min(max_rows / (total_rows or 1), max_bytes / (total_bytes or 1))
    sample = (
        candidates.filter(col("draw") < fraction)
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    within_limits = (np.cumsum(sample["rows"]) <= max_rows) & (
        np.cumsum(sample["bytes"]) <= max_bytes
    )
    sampled_labels = docs.sparkSession.createDataFrame(
        sample.filter(within_limits).select(["doc_id", "label"])
    )
    return docs.join(broadcast(sampled_labels), "doc_id")


def save_model(spark: SparkSession, model: object, folder: str) -> None:
    """Save a language model, a toxicity model or a quality model's ``machine`` to a new folder."""
    np.savez_compressed(archive := io.BytesIO(), allow_pickle=False, **vars(model))
    content = {"arrays": base64.b64encode(archive.getvalue()).decode()}
    storage.write_json(spark, folder, f"{type(model).__name__}.json", content)


def load_model(spark: SparkSession, model_class: type[Model], folder: str) -> Model:
    """Load a model written by :func:`save_model` so later jobs can score without refitting."""
    content = storage.read_json(spark, folder, f"{model_class.__name__}.json")
    return model_class(**np.load(io.BytesIO(base64.b64decode(content["arrays"]))))


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix with one row per document."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> "SparseRows":
        """Build the matrix from an Arrow column of ``SPARSE_TYPE``."""
        entries, offsets = flatten_lists(column)
        return cls(offsets, *(field.to_numpy() for field in entries.flatten()))

    def to_arrow(self) -> pa.Array:
        """Convert the matrix to an Arrow column of ``SPARSE_TYPE``."""
        entries = struct_array(
            feature=self.features.astype("i4"), value=self.values.astype("f4")
        )
        return list_array(self.offsets, entries)

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.features[entries], self.values[entries]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per feature."""
        return row_sums(self.values * weights.take(self.features), self.offsets)

    def transposed_times(
        self, row_weights: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        weighted_values = self.values * np.repeat(row_weights, np.diff(self.offsets))
        return np.bincount(self.features, weighted_values, num_features)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise_with_adam(
    initial_params: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise with Adam and linear learning rate decay, clipping parameters at ``lower_bound``."""
    params, mean, mean_sq = initial_params, 0.0, 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        mean = 0.9 * mean + 0.1 * gradient
        mean_sq = 0.99 * mean_sq + 0.01 * gradient**2
        direction = (
            mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
        )
        params = np.maximum(
            params - learning_rate * (1 - (step - 1) / steps) * direction, lower_bound
        )
    return params
