"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions an identity group, so a naive classifier learns that the mention itself
is toxic. To reduce this bias, labelled texts are paired with counterfactuals that have their
identity terms swapped, and any change in the logit is penalised. The model is a logistic regression
over words and word stems, selected in Spark, that are significantly more common in toxic texts.
"""

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    log,
    posexplode,
    signum,
    size,
    split,
    try_divide,
    when,
    xxhash64,
)

from zonecast.llm.arrays import list_array, struct_array
from zonecast.llm.fitting import (
    SPARSE_TYPE,
    SparseRows,
    minimise_with_adam,
    sample_labelled_documents,
    sigmoid,
)
from zonecast.llm.frames import apply_text_udf, text_or_empty, written
from zonecast.llm.words import Words

# Each line is a group of identity terms that are interchangeable in a sentence.
IDENTITY_TERMS = (
    "atheist buddhist catholic christian hindu jewish muslim sikh",
    "atheists buddhists catholics christians hindus jews muslims sikhs",
    "african american arab asian black chinese european hispanic indian mexican white",
    "africans americans arabs asians europeans hispanics immigrants indians mexicans refugees",
    "bisexual gay heterosexual homosexual lesbian nonbinary queer straight transgender",
    "boy girl man woman",
    "boys girls men women",
    "female male",
    "autistic blind deaf disabled elderly young",
)
STEM_LENGTHS = (4, 5, 6, 7, 8)
SWAPS_PER_TEXT = 2
MIN_WORDS_TO_SUBSAMPLE = 60
# Critical value of the G-test at p = 0.001.
MIN_EVIDENCE = 10.8
STEPS, RATE, SPARSITY = 600, 0.2, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the selected terms, two weights per term (density, presence), and a bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return the probability of label 1 for a document's full ``text``.

        Null or empty text scores the same as text with none of the selected terms. Rows are scored
        independently and without a shuffle, so ids and other columns do not affect the result.
        """
        terms = self.terms
        weights = self.weights
        bias = self.bias
        return apply_text_udf(
            lambda texts: pa.array(
                sigmoid(bias + _extract_features(terms, texts).times(weights))
            ),
            "double",
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    penalty: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_terms: int = 2000,
    max_rows: int = 30_000,
    max_bytes: int = 128 << 20,
) -> ToxicityModel:
    """Fit a classifier to ``labels`` (``doc_id``, ``label``) on a sample of labelled documents.

    The sample is capped at ``max_rows`` untruncated texts and ``max_bytes`` in total, and the model
    at ``max_terms`` terms. ``penalty`` weights the mean squared logit difference between texts and
    their counterfactuals. Null labels are dropped and duplicate labels are averaged. A model fitted
    without any labels scores 0.5.
    """
    sample_df = sample_labelled_documents(
        docs.select("doc_id", "text"), labels, max_rows, max_bytes
    )
    sample_df = written(_drop_near_duplicates(sample_df))
    terms = _select_discriminative_terms(sample_df, max_terms)
    identity_groups = {
        term: group.split() for group in identity_terms for term in group.split()
    }

    def extract_variant_features(variant_index: int, texts: list[bytes]) -> pa.Array:
        variants = [
            (
                swap_identities(text, identity_groups, variant_index)
                if variant_index
                else text
            )
            for text in texts
        ]
        features = _extract_features(
            terms, [text or b"" for text in variants]
        ).to_arrow()
        return pc.if_else([text is not None for text in variants], features, None)

    variant_cols = [
        apply_text_udf(partial(extract_variant_features, i), SPARSE_TYPE).alias(
            f"variant_{i}"
        )
        for i in range(1 + SWAPS_PER_TEXT)
    ]
    table = (
        _augment_with_subsamples(sample_df)
        .select("family", "copy", "label", *variant_cols)
        .toArrow()
    )
    # A subsample of a toxic text may no longer be toxic if it has none of the selected terms.
    has_terms = pc.list_value_length(pc.field("variant_0")) > 0
    table = table.filter((pc.field("copy") == 0) | (pc.field("label") == 0) | has_terms)
    sort_keys = [("family", "ascending"), ("copy", "ascending")]
    _, _, sample_labels, original, *counterfactuals = table.sort_by(sort_keys).columns
    bias, *weights = _fit(
        sample_labels.to_numpy(), original, counterfactuals, 2 * len(terms), penalty
    )
    return ToxicityModel(terms, np.array(weights), bias)


def swap_identities(
    text: bytes, identity_groups: dict[str, list[str]], seed: int
) -> bytes | None:
    """Lowercase the text and swap each identity term within its group; return None if it has none."""
    tokens = re.split(r"(\w+)", text.decode(errors="replace").lower())
    matched_terms = sorted(
        term
        for term in identity_groups.keys() & tokens
        if len(identity_groups[term]) > 1
    )
    if not matched_terms:
        return None
    choose = random.Random(text + bytes([seed])).choice
    replacements = {
        term: choose([other for other in identity_groups[term] if other != term])
        for term in matched_terms
    }
    return "".join(replacements.get(token, token) for token in tokens).encode()


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Keep one text per MinHash and label, so duplicates do not inflate term significance."""

    def compute_min_hashes(texts: list[bytes]) -> pa.Array:
        words = Words(texts)
        signatures = np.full((2, len(texts)), 2**64 - 1, np.uint64)
        for min_hashes, ngram_size in zip(signatures, (1, 5)):
            start_indices, hashes = words.sequences(ngram_size)
            np.minimum.at(min_hashes, words.rows[start_indices], hashes)
        return pa.array((signatures[0] ^ signatures[1]).view(np.int64))

    keyed_df = sample_df.withColumn(
        "family", xxhash64(apply_text_udf(compute_min_hashes, "long"), "label")
    )
    return keyed_df.groupBy("family", "label").agg(F.min("text").alias("text"))


def _augment_with_subsamples(sample_df: DataFrame) -> DataFrame:
    """Emit each text as ``copy`` 0 and, if long enough, its odd and even words as copies 1 and 2.

    When a text contains several insults, the model relies on the most common one and underweights
    the rarer ones. Subsampling forces the rarer terms to predict the label on their own.
    """

    def every_other_word(offset: int) -> Column:
        return array_join(F.filter("words", lambda _, i: i % 2 == offset), " ")

    augmented = array("text", every_other_word(0), every_other_word(1))
    copies = when(size("words") >= MIN_WORDS_TO_SUBSAMPLE, augmented).otherwise(
        array("text")
    )
    tokenized_df = sample_df.withColumn("words", split(text_or_empty(), r"\s+"))
    return tokenized_df.select(
        "family", "label", posexplode(copies).alias("copy", "text")
    )


def _select_discriminative_terms(sample_df: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most overrepresented in toxic texts, ranked by signed G statistic."""

    def compute_densities(texts: list[bytes]) -> pa.Array:
        words = Words(texts)
        rows, terms, densities = _compute_term_densities(words, *_hash_terms(words))
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return list_array(offsets, struct_array(term=terms, density=densities))

    def g_component(observed: Column, class_prior: float) -> Column:
        return coalesce(
            2 * observed * log(try_divide(observed, F.sum("density") * class_prior)),
            lit(0),
        )

    toxic_rate = sample_df.select(avg("label")).first()[0] or 0.0
    term_densities = apply_text_udf(
        compute_densities, "array<struct<term: long, density: double>>"
    )
    toxic_sum = expr("sum(density * label)")
    clean_sum = expr("sum(density * (1 - label))")
    sign = signum(toxic_sum - F.sum("density") * toxic_rate)
    g_statistic = F.round(
        sign
        * (g_component(toxic_sum, toxic_rate) + g_component(clean_sum, 1 - toxic_rate)),
        6,
    )
    scores_df = (
        sample_df.select("label", inline(term_densities))
        .groupBy("term")
        .agg(g_statistic.alias("g"))
    )
    top_terms_df = (
        scores_df.filter(col("g") >= MIN_EVIDENCE)
        .orderBy(desc("g"), "term")
        .limit(max_terms)
    )
    return np.array([row.term for row in top_terms_df.collect()], np.int64)


def _fit(
    labels: np.ndarray,
    original: pa.ChunkedArray,
    counterfactuals: list,
    num_features: int,
    penalty: float,
) -> np.ndarray:
    """Fit the bias and weights. Weights are non-negative so benign words cannot offset toxic ones."""
    if not len(labels):
        return np.zeros(1 + num_features)
    features = SparseRows.from_arrow(original)
    swapped_features = SparseRows.from_arrow(
        pa.chunked_array(c.drop_null().combine_chunks() for c in counterfactuals)
    )
    source_rows = np.concatenate(
        [np.flatnonzero(column.is_valid()) for column in counterfactuals]
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        bias, weights = parameters[0], parameters[1:]
        scores = features.times(weights)
        errors = (sigmoid(bias + scores) - labels) / len(labels)
        pair_grad = (
            2
            * penalty
            * (scores[source_rows] - swapped_features.times(weights))
            / max(len(source_rows), 1)
        )
        weight_grad = features.transposed_times(
            errors + np.bincount(source_rows, pair_grad, len(labels)), num_features
        )
        weight_grad = (
            weight_grad
            - swapped_features.transposed_times(pair_grad, num_features)
            + SPARSITY / len(labels)
        )
        return np.append(errors.sum(), weight_grad)

    lower_bounds = np.append(-np.inf, np.zeros(num_features))
    return minimise_with_adam(
        np.zeros(1 + num_features), compute_gradient, STEPS, RATE, lower_bounds
    )


def _extract_features(terms: np.ndarray, texts: list[bytes]) -> SparseRows:
    """Compute density and presence features for each selected term in each text."""
    words = Words(texts)
    rows, hashes = _hash_terms(words)
    term_ids = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    rows, term_ids, densities = _compute_term_densities(
        words, rows[term_ids >= 0], term_ids[term_ids >= 0]
    )
    return SparseRows(
        2 * np.searchsorted(rows, np.arange(len(texts) + 1)),
        np.column_stack([2 * term_ids, 2 * term_ids + 1]).ravel(),
        np.column_stack([densities, np.ones(len(term_ids))]).ravel(),
    )


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 48-bit hash of every word and each of its stems."""
    rows, hashes = [words.rows], [~words.hashes()]
    for length in STEM_LENGTHS:
        eligible_indices = np.flatnonzero(words.lengths >= length)
        rows.append(words.rows[eligible_indices])
        hashes.append(words.hashes(length)[eligible_indices])
    return np.concatenate(rows), (np.concatenate(hashes) >> 16).view(np.int64)


def _compute_term_densities(
    words: Words, rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's distinct terms with their smoothed, log-scaled frequency per 400 words."""
    packed_keys, counts = np.unique(rows << 48 | terms, return_counts=True)
    rows = packed_keys >> 48
    return (
        rows,
        packed_keys & 2**48 - 1,
        np.log1p(400 * counts / (np.diff(words.offsets)[rows] + 150)),
    )
