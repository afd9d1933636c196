"""Document quality scoring with a factorisation machine (Rendle, 2010).

The features are hashed words, structural text statistics and hashed metadata. Each has a linear
weight and a short latent vector, and each pairwise interaction is the dot product of two vectors.
All interactions are computed in linear time as ``(square of sum - sum of squares) / 2``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from zonecast.llm.arrays import sizes_to_offsets, row_indices, row_sums
from zonecast.llm.fitting import (
    SPARSE_TYPE,
    SparseRows,
    minimise_with_adam,
    sample_labelled_documents,
    sigmoid,
)
from zonecast.llm.frames import apply_text_udf
from zonecast.llm.words import CHARACTER_KINDS, Words

HASH_BITS = 14
NUM_STATISTICS = CHARACTER_KINDS + 8
NUM_FEATURES = NUM_STATISTICS + (1 << HASH_BITS)
STEPS, BATCH_ROWS, RATE = 400, 128, 0.05
WEIGHT_DECAY, FACTOR_DECAY = 1e-4, 2e-3


@dataclass(frozen=True)
class FactorisationMachine:
    """Fitted parameters. ``table`` has a row of linear weights, then one row per latent factor."""

    bias: float
    table: np.ndarray
    centres: np.ndarray
    scales: np.ndarray

    def standardised(self, rows: SparseRows) -> SparseRows:
        """Convert the text statistics to clipped z-scores using the training mean and scale."""
        values = (rows.values - self.centres[rows.features]) / self.scales[
            rows.features
        ]
        return replace(
            rows, features=rows.features.astype(np.intp), values=values.clip(-6, 6)
        )

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and per-factor sums for standardised rows."""
        linear, *factor_sums = (rows.times(weights) for weights in self.table)
        sum_of_squares = replace(rows, values=rows.values**2).times(
            (self.table[1:] ** 2).sum(axis=0)
        )
        return (
            self.bias
            + linear
            + (np.square(factor_sums).sum(axis=0) - sum_of_squares) / 2,
            factor_sums,
        )


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine and the metadata columns it was trained with."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str] = ()

    def score(self) -> Column:
        """Return the probability of label 1 for a document's full ``text``, treating null as empty.

        Rows are scored independently, without a shuffle, using only text and metadata columns.
        """
        model = self.machine

        def predict_proba(texts: list[bytes], metadata: pa.Array) -> pa.Array:
            logits, _ = model.logits(
                model.standardised(_extract_features(texts, metadata))
            )
            return pa.array(sigmoid(logits))

        return apply_text_udf(predict_proba, "double", _hash_metadata(self.metadata))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    factors: int = 4,
    max_rows: int = 12_000,
    max_bytes: int = 48 << 20,
) -> QualityModel:
    """Fit a quality model on a sample of the documents in ``labels`` (``doc_id``, ``label``).

    The sample is limited to ``max_rows`` full texts and ``max_bytes`` in total. ``metadata``
    columns are categorical, with null as its own category. Null labels are dropped and multiple
    labels for a document are averaged. A model fitted without labels scores every document 0.5.
    """
    docs_with_metadata = docs.select(
        "doc_id", "text", _hash_metadata(metadata).alias("metadata")
    )
    features = apply_text_udf(
        lambda *args: _extract_features(*args).to_arrow(), SPARSE_TYPE, col("metadata")
    )
    sample = sample_labelled_documents(
        docs_with_metadata, labels, max_rows, max_bytes
    ).select(
        "label",
        features.alias("features"),
        xxhash64("text", "metadata", "label").alias("order"),
    )
    return QualityModel(_fit(sample.toArrow().sort_by("order"), factors), metadata)


def _fit(sample: pa.Table, factors: int) -> FactorisationMachine:
    rows = SparseRows.from_arrow(sample["features"])
    labels = sample["label"].to_numpy()
    centres = np.zeros(NUM_FEATURES)
    scales = np.ones(NUM_FEATURES)
    weights = np.zeros((1 + factors, NUM_FEATURES))
    if not len(labels):
        return FactorisationMachine(0.0, weights, centres, scales)
    statistics = rows.values[rows.features < NUM_STATISTICS].reshape(-1, NUM_STATISTICS)
    centres[:NUM_STATISTICS], scales[:NUM_STATISTICS] = (
        statistics.mean(0),
        statistics.std(0) + 0.01,
    )
    rng = np.random.default_rng(0)
    weights[1:] = rng.normal(0, 0.02, (factors, NUM_FEATURES))
    decay = np.array([[WEIGHT_DECAY], *[[FACTOR_DECAY]] * factors])

    def build_model(parameters: np.ndarray) -> FactorisationMachine:
        bias = parameters[0]
        weights = parameters[1:].reshape(-1, NUM_FEATURES)
        return FactorisationMachine(bias, weights, centres, scales)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        model = build_model(parameters)
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        batch = model.standardised(rows.take(batch_indices))
        logits, factor_sums = model.logits(batch)
        errors = (sigmoid(logits) - labels[batch_indices]) / BATCH_ROWS
        gradients = np.array(
            [
                batch.transposed_times(errors * s, NUM_FEATURES)
                for s in (1, *factor_sums)
            ]
        )
        self_interactions = replace(batch, values=batch.values**2).transposed_times(
            errors, NUM_FEATURES
        )
        gradients[1:] -= model.table[1:] * self_interactions
        return np.append(errors.sum(), gradients + decay * model.table)

    return build_model(
        minimise_with_adam(np.append(0.0, weights), compute_gradient, STEPS, RATE)
    )


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = (xxhash64(lit(index), column) for index, column in enumerate(metadata))
    return array(*hashes).cast("array<long>")


def _extract_features(texts: list[bytes], metadata: pa.Array) -> SparseRows:
    """Build sparse features from text statistics, square-root term frequencies and one-hot metadata."""
    words, mask = Words(texts), (1 << HASH_BITS) - 1
    hashes = words.hashes().view(np.int64)
    packed_keys, counts = np.unique(
        words.rows << HASH_BITS | hashes & mask, return_counts=True
    )
    word_rows = packed_keys >> HASH_BITS
    categories = metadata.flatten().to_numpy()
    term_freqs = counts / np.diff(words.offsets)[word_rows]
    statistic_rows, statistic_indices = np.divmod(
        np.arange(len(texts) * NUM_STATISTICS), NUM_STATISTICS
    )
    rows = np.concatenate(
        [statistic_rows, word_rows, row_indices(metadata.offsets.to_numpy())]
    )
    features = np.append(
        statistic_indices, NUM_STATISTICS + (np.append(packed_keys, categories) & mask)
    )
    values = [
        _compute_text_statistics(texts, words, hashes).ravel(),
        np.sqrt(term_freqs),
        np.ones(len(categories)),
    ]
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        sizes_to_offsets(np.bincount(rows)),
        features[order],
        np.concatenate(values)[order],
    )


def _compute_text_statistics(
    texts: list[bytes], words: Words, hashes: np.ndarray
) -> np.ndarray:
    """Compute character class, text length, word length and repetition statistics for each text."""
    word_counts = np.diff(words.offsets)

    def average_per_word(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)) / (word_counts + 1)

    def count_duplicates(
        rows: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        packed_keys, counts = np.unique(
            rows << 40 | values >> 24 & 2**40 - 1, return_counts=True
        )
        return packed_keys >> 40, counts - 1

    char_class_counts = [
        row_sums(words.kinds == char_class, words.character_offsets, np.int32)
        for char_class in range(CHARACTER_KINDS)
    ]
    bigram_starts, bigram_hashes = words.sequences(2)
    bigram_rows = words.rows[bigram_starts]
    lines_per_text = [text.split(b"\n") for text in texts]
    return np.column_stack(
        [
            *np.sqrt(char_class_counts / np.diff(words.character_offsets)),
            np.log1p(word_counts),
            1 / np.sqrt(word_counts + 1),
            np.log1p(average_per_word(words.rows, words.lengths)),
            average_per_word(words.rows, words.lengths <= 3),
            average_per_word(*count_duplicates(words.rows, hashes)),
            average_per_word(
                *count_duplicates(bigram_rows, bigram_hashes.view(np.int64))
            ),
            average_per_word(
                bigram_rows, hashes[bigram_starts] == hashes[bigram_starts + 1]
            ),
            [1 - len(set(lines)) / len(lines) for lines in lines_per_text],
        ]
    )
