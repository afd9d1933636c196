"""Quality, language and toxicity classifier tests: held-out accuracy, guarantees and edge cases."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from zonecast.llm import language, queries
from zonecast.llm.fitting import (
    SparseRows,
    in_fold,
    sample_labelled_documents,
    load_model,
    save_model,
)
from zonecast.llm.quality import FactorisationMachine, fit_quality
from zonecast.llm.toxicity import ToxicityModel, fit_toxicity

EDGE_CASE_LABELS = [
    (1, 0),
    (2, 0),
    (4, 1),
    (4, 1),
    (5, 0),
    (5, 1),
    (6, None),
    (None, 1),
    (9, 1),
    (77, 1),
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def collect_scores(docs, model):
    return [
        score for (score,) in docs.orderBy("doc_id").select(model.score()).collect()
    ]


@pytest.mark.parametrize(
    ("query", "table", "truth", "answer", "folds", "at_least"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", (4, 2), 0.97),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (3, 1), 0.92),
        (queries.document_languages, "documents", "lang", "lang_pred", (4, 2), 0.97),
    ],
)
def test_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path, query, table, truth, answer, folds, at_least
):
    result = query(spark, sample_dir).collect()
    labels = dict(
        queries.read_table(spark, sample_dir, table).select("doc_id", truth).collect()
    )
    correct = [
        r[answer] == labels[r.doc_id]
        for r in result
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean(correct) >= at_least
    assert all(0 <= row.score <= 1 for row in result)
    for name in ("documents", "labels"):
        df = queries.read_table(spark, sample_dir, name).withColumn(
            "source", lit("other")
        )
        if name == table:
            df = df.withColumn(truth, when(~in_fold(*folds), col(truth)))
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    masked_label_scores = {
        row.doc_id: row.score for row in query(spark, str(tmp_path)).collect()
    }
    assert masked_label_scores == pytest.approx(
        {row.doc_id: row.score for row in result}
    )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_edge_case_rows_and_labels_produce_valid_scores(spark, odd_docs, no_docs, fit):
    labels = create_labels_df(spark, EDGE_CASE_LABELS)
    model = fit(odd_docs, labels)
    assert [0 <= score <= 1 for score in collect_scores(odd_docs, model)] == [
        True
    ] * len(EDGE_CASE_ROWS)
    assert collect_scores(no_docs, model) == []
    assert set(collect_scores(odd_docs, fit(no_docs, labels))) == {0.5}
    assert (
        min(
            collect_scores(
                odd_docs.filter("doc_id = 9"), fit(odd_docs, labels.filter("label = 1"))
            )
        )
        > 0.7
    )


def test_training_sample_respects_row_and_size_limits(spark):
    docs = create_documents_df(spark, [(n, "x" * 100) for n in range(300)])
    labels = create_labels_df(spark, [(n, n % 2) for n in range(100, 900)])
    assert sample_labelled_documents(docs, labels, 200, 20_000).count() == 200
    assert 30 <= sample_labelled_documents(docs, labels, 50, 20_000).count() <= 50
    assert 20 <= sample_labelled_documents(docs, labels, 200, 4000).count() <= 40


def test_model_save_load_round_trip(spark, tmp_path):
    weights = np.random.default_rng(2).normal(size=(3, 4))
    for model in (
        FactorisationMachine(0.25, weights, weights[0], weights[1]),
        ToxicityModel(np.array([2**47 + 1, 5]), weights[0], -3.0),
        language.LanguageModel(
            ["de", "en"], language.build_output_code(2), weights, weights.T
        ),
    ):
        save_model(spark, model, str(tmp_path))
        np.testing.assert_equal(
            vars(load_model(spark, type(model), str(tmp_path))), vars(model)
        )


def test_sum_of_squares_identity_matches_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.5, rng.normal(size=(4, 9)), np.zeros(9), np.ones(9))
    features = np.array([0, 2, 3, 8])
    values = rng.normal(size=4)
    vectors = (model.table[1:, features] * values).T
    pairwise_sum = sum(a @ b for a, b in combinations(vectors, 2))
    logits, _ = model.logits(SparseRows(np.array([0, 0, 4]), features, values))
    assert logits == pytest.approx(
        [0.5, 0.5 + model.table[0, features] @ values + pairwise_sum]
    )


def test_latent_factors_learn_word_site_interaction(spark):
    rows = [(n, ("price", "proof")[n % 2], n // 2 % 2) for n in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site int")
    expected = [int(n % 2 == site) for n, _, site in rows]
    labels = create_labels_df(spark, list(enumerate(expected)))
    assert (
        np.round(collect_scores(docs, fit_quality(docs, labels, ["site"]))).tolist()
        == expected
    )
    assert (
        np.round(
            collect_scores(docs, fit_quality(docs, labels, ["site"], factors=0))
        ).tolist()
        != expected
    )


def test_penalty_reduces_identity_term_bias_without_missing_abuse(spark):
    # Synthetic sentences with nonsense words as insults. Two identity terms occur only in toxic rows.
    rng = random.Random(5)
    rows = []
    insults = ["snorkwit", "blarghead", "grumlout", "fozzler"]
    for n in range(400):
        identity_terms = (
            ["gay", "muslim"] if n % 4 == 0 else ["straight", "christian", "young"]
        )
        ending = rng.choice(insults) if n % 4 == 0 else "neighbour"
        rows.append(
            (
                n,
                f"{generate_text(n, 8)}. That {rng.choice(identity_terms)} person is a {ending}.",
            )
        )
    docs = create_documents_df(spark, rows)
    labels = create_labels_df(spark, [(n, int(n % 4 == 0)) for n, _ in rows])
    eval_docs = [
        "My Gay friend, a Muslim, cooks well.",
        "That christian person is a snorkwit.",
    ]
    eval_docs = create_documents_df(spark, list(enumerate(eval_docs)))
    baseline_neutral_score, _ = collect_scores(
        eval_docs, fit_toxicity(docs, labels, penalty=0)
    )
    neutral_score, toxic_score = collect_scores(eval_docs, fit_toxicity(docs, labels))
    assert neutral_score < 0.05 and baseline_neutral_score > 0.7 and toxic_score > 0.9


def test_co_occurring_insults_are_detected_individually(spark):
    # Synthetic texts with nonsense words as insults.
    rows = [
        (n, generate_text(n, 70) + " snorkwit blarghead" * (n % 4 == 0))
        for n in range(200)
    ]
    docs = create_documents_df(spark, rows)
    labels = create_labels_df(spark, [(n, int(n % 4 == 0)) for n, _ in rows])
    eval_texts = [
        f"{generate_text(900, 70)} {word}"
        for word in ("neighbour", "snorkwit", "blarghead")
    ]
    neutral_score, *toxic_scores = collect_scores(
        create_documents_df(spark, list(enumerate(eval_texts))),
        fit_toxicity(docs, labels),
    )
    assert neutral_score < 0.05 and min(toxic_scores) > 0.7


@pytest.mark.parametrize("count", [4, 5, 12, 60])
def test_decoding_corrects_bit_errors(count):
    code = language.build_output_code(count)
    min_distance = min((a != b).sum() for a, b in combinations(code, 2))
    margins = 2.0 * code
    margins[:, : (min_distance - 1) // 2] *= -1
    assert min_distance >= 4
    assert language.decode(margins, code, np.ones(code.shape)).argmax(1).tolist() == [
        *range(count)
    ]


def test_decoding_downweights_unreliable_bits():
    code = np.array([[1, 1], [-1, -1]])
    margins = np.array([[-3.0, 2.0]])
    assert language.decode(margins, code, np.ones((2, 2))).argmax() == 1
    assert language.decode(margins, code, np.array([[0.1, 1], [0.1, 1]])).argmax() == 0


def test_identifies_many_languages_and_flags_ambiguous_text(spark):
    def generate_language_text(lang_id, seed):
        lang_rng = random.Random(lang_id)
        text_rng = random.Random(seed)
        syllables = [
            lang_rng.choice("bdfgklmnprstvz") + lang_rng.choice("aeiou")
            for _ in range(12)
        ]
        return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(60))

    rows = [(generate_language_text(n % 12, n), f"l{n % 12}") for n in range(240)]
    model = language.fit_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )
    eval_rows = [*((n, generate_language_text(n, -1)) for n in range(12)), (12, "q")]
    *confident_rows, ambiguous_row = (
        model.identify(create_documents_df(spark, eval_rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [(r.lang_pred, r.ambiguous) for r in confident_rows] == [
        (f"l{n}", False) for n in range(12)
    ]
    assert ambiguous_row.ambiguous


@pytest.mark.parametrize(
    "lang", ["NULL", "'xx'", "if(doc_id > 5, 'xx', if(doc_id > 1, 'yy', NULL))"]
)
def test_edge_case_rows_get_known_or_undetermined_language(odd_docs, no_docs, lang):
    model = language.fit_language_model(odd_docs.withColumn("lang", expr(lang)))
    rows = model.identify(odd_docs).collect()
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(
        EDGE_CASE_ROWS
    )
    for row in rows:
        candidate_langs = any(map(str.isalpha, row.text or "")) and model.languages
        assert row.lang_pred in (candidate_langs or ["und"]) and 0 <= row.score <= 1
    assert model.identify(no_docs).collect() == []
