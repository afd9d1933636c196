"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a binary classifier over character n-grams
separates the languages with that bit set from the rest. Loss-weighted decoding (Escalera et al.,
2010) selects the codeword with the lowest loss over the classifier margins, weighting each bit by
its training accuracy for that language. This makes predictions robust to a few misclassified bits.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, count_if, lit, posexplode

from zonecast.llm.arrays import list_array, struct_array
from zonecast.llm.frames import apply_text_udf, text_or_empty, with_derived_columns
from zonecast.llm.words import CAPITAL, MARK, classify_characters

UNDETERMINED = "und"
LONGEST_NGRAM = 4
HASH_BITS = 15
SMOOTHING = 0.01 / (1 << HASH_BITS)
# Fixed loss scale: all bits use the same n-grams, so a longer code must not inflate confidence.
SHARPNESS = 8
MIN_MARGIN = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. ``code`` and ``reliability`` have a row per language, ``weights`` per n-gram."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Classify each full text, adding ``lang_pred``, its ``score`` (0 to 1) and ``ambiguous``.

        A text is ambiguous if its top two scores differ by less than ``min_margin``. Null texts and
        texts without letters are marked ``und`` and ambiguous with score 0, as are all texts if the
        model has no languages. Rows are classified independently of their ids, without a shuffle.
        """
        labels = np.array([*self.languages, UNDETERMINED])
        weights = self.weights
        code, reliability = self.code, self.reliability

        def predict_batch(texts: list[bytes]) -> pa.Array:
            margins, has_letter = _compute_margins(weights, texts)
            scores = decode(margins, code, reliability) * has_letter[:, None]
            scores = np.pad(scores, [(0, 0), (0, 2)])
            second_best, best = np.sort(scores)[:, -2:].T
            return struct_array(
                lang_pred=pa.array(
                    labels[np.where(best > 0, scores.argmax(axis=1), -1)]
                ),
                score=pa.array(best),
                ambiguous=pa.array((best - second_best < min_margin) | (best == 0)),
            )

        prediction = apply_text_udf(
            predict_batch, "lang_pred string, score double, ambiguous boolean"
        )
        fields = "lang_pred", "score", "ambiguous"
        return with_derived_columns(
            docs, prediction, lambda result: {name: result[name] for name in fields}
        )


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows where ``lang`` is null.

    N-gram counts are aggregated on the executors, so the driver holds a fixed-size table per
    language regardless of row count. Raises ``ValueError`` if ``lang`` has more than
    ``max_languages`` distinct values.
    """
    labelled = docs.select(col("lang").cast("string"), "text").dropna(subset="lang")
    language_rows = (
        labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    languages = sorted(name for (name,) in language_rows)
    code = build_output_code(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, code, np.zeros((1 << HASH_BITS, 0)), np.ones(code.shape)
        )
    language_index = array_position(lit(languages), col("lang")) - 1
    train_docs = labelled.select(language_index.alias("language"), "text")
    profiles = _compute_ngram_profiles(train_docs, len(languages))
    # For each bit, compare an n-gram's maximum frequency in the positive and negative languages.
    log_ratios = [
        np.log(profiles[bit > 0].max(0) / profiles[bit < 0].max(0)) for bit in code.T
    ]
    weights = np.column_stack(log_ratios)
    return LanguageModel(
        languages, code, weights, _compute_reliability(train_docs, code, weights)
    )


def build_output_code(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix: exhaustive for few languages, else the best of many random codes."""
    num_bits = math.ceil(10 * math.log2(max(num_languages, 1)))
    num_splits = 2 ** max(num_languages - 1, 0) - 1
    if num_splits <= num_bits:
        return (
            2 * (np.arange(1, num_splits + 1) >> np.arange(num_languages)[:, None] & 1)
            - 1
        )
    balanced_code = np.tile(np.resize([[1], [-1]], (num_languages, 1)), num_bits)
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def decode(
    margins: np.ndarray, code: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Score each text with a softmax over the codewords' negated weighted logistic losses."""
    bit_weights = reliability / reliability.sum(axis=1, keepdims=True) * SHARPNESS
    losses = sum(
        np.logaddexp(0, -sign * margins) @ (bit_weights * (code == sign)).T
        for sign in (1, -1)
    )
    scores = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
    return scores / scores.sum(axis=1, keepdims=True)


def _compute_ngram_profiles(train_docs: DataFrame, num_languages: int) -> np.ndarray:
    """Return the smoothed relative frequency of each n-gram in each language."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(1 << HASH_BITS, np.int64))
        for batch in batches:
            for language, text in zip(batch["language"].to_pylist(), batch["text"]):
                np.add.at(totals[language], _hash_ngrams(text.as_py()), 1)
        for language, counts in totals.items():
            ngram_ids = np.flatnonzero(counts)
            columns = np.full(len(ngram_ids), language), ngram_ids, counts[ngram_ids]
            yield pa.record_batch(list(columns), ["language", "ngram", "count"])

    texts = train_docs.withColumn("text", text_or_empty().cast("binary"))
    partial_counts = texts.mapInArrow(
        count_ngrams, "language long, ngram long, count long"
    )
    counts = _to_matrix(
        partial_counts.groupBy("language", "ngram").sum("count"),
        (num_languages, 1 << HASH_BITS),
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) + SMOOTHING


def _compute_reliability(
    train_docs: DataFrame, code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the smoothed training accuracy of each bit's classifier for each language."""

    def evaluate_bits(texts: list[bytes], languages: pa.Array) -> pa.Array:
        is_correct = (
            _compute_margins(weights, texts)[0] * code[languages.to_numpy()] > 0
        )
        return list_array(np.arange(len(texts) + 1) * code.shape[1], is_correct.ravel())

    bit_results = posexplode(
        apply_text_udf(evaluate_bits, "array<boolean>", col("language"))
    )
    grouped = train_docs.select("language", bit_results.alias("bit", "right")).groupBy(
        "language", "bit"
    )
    return _to_matrix(
        grouped.agg((count_if("right") + 1) / (count("*") + 2)), code.shape
    )


def _to_matrix(entries: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    rows, columns, values = (column.to_numpy() for column in entries.toArrow().columns)
    matrix = np.zeros(shape)
    matrix[rows, columns] = values
    return matrix


def _compute_margins(
    weights: np.ndarray, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bit's log-odds per character, shrunk for short texts, and a has-letter mask."""
    margins = np.zeros((len(texts), weights.shape[1]))
    has_letter = np.zeros(len(texts), bool)
    for row, ngrams in enumerate(map(_hash_ngrams, texts)):
        ngram_ids, counts = np.unique(ngrams, return_counts=True)
        margins[row] = (
            counts
            @ weights.take(ngram_ids, axis=0)
            / (len(ngrams) / LONGEST_NGRAM + 10)
        )
        has_letter[row] = len(ngrams) > 0
    return margins, has_letter


def _hash_ngrams(text: bytes) -> np.ndarray:
    """Hash all character n-grams after lowercasing and collapsing non-letters to one separator."""
    char_classes, lowercased = classify_characters(f" {text.decode(errors='replace')} ")
    if char_classes.max() < CAPITAL:
        return np.zeros(0, np.uint32)
    in_word = char_classes >= MARK
    letters = (lowercased * in_word + 1)[in_word | np.append(True, in_word[:-1])]
    hashes = [letters * np.uint32(0x9E3779B1)]
    for length in range(1, LONGEST_NGRAM):
        hashes.append((hashes[-1][:-1] + letters[length:]) * np.uint32(0x9E3779B1))
    return np.concatenate(hashes) >> 32 - HASH_BITS
