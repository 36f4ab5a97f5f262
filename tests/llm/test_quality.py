"""Test the quality classifier's features, gradient, and accuracy on held-out rows."""

import numpy as np
import pytest

from shelfcast.llm import quality, queries
from shelfcast.llm.corpus import sample_labelled_docs, read_table
from shelfcast.llm.quality import (
    QualityModel,
    QualitySettings,
    fit_quality_model,
    score_quality,
)
from shelfcast.llm.texts import character_block
from shelfcast.session import create_small_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    run_on_edge_cases,
    generate_text,
)

FAST_SETTINGS = QualitySettings(shards=2, steps=600)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, label int")


def make_random_model() -> QualityModel:
    untrained = QualityModel.untrained(FAST_SETTINGS)
    return untrained.with_vector(
        np.random.default_rng(1).normal(size=untrained.to_vector().size)
    )


def test_features_are_unigrams_bigrams_and_subword_ngrams():
    feature_groups = list(
        quality.feature_slots(
            character_block(["a abcd", "", "abcd abcd x x"]), FAST_SETTINGS
        )
    )
    counts = [group.lengths.tolist() for group in feature_groups]
    assert counts == [[2, 0, 4], [1, 0, 3], [5, 0, 10], [3, 0, 6], [2, 0, 4]]
    unigrams = feature_groups[0].symbols
    bigrams = feature_groups[1].symbols
    assert (
        unigrams[1] == unigrams[2] != unigrams[0]
        and bigrams[1] == bigrams[3] != bigrams[2]
    )


def test_sgd_step_follows_cross_entropy_gradient():
    slots = np.array([3, 9])
    weights = np.array([0.25, 0.75])
    model = make_random_model()

    def loss(params):
        candidate = model.with_vector(params)
        logits = (
            weights @ candidate.embeddings[slots] @ candidate.output + candidate.biases
        )
        return np.logaddexp(*logits) - logits[1]

    initial_params = model.to_vector()
    model.step(slots, weights, label=1, rate=1e-6)
    delta = model.to_vector() - initial_params
    assert loss(initial_params) - loss(initial_params + delta) == pytest.approx(
        delta @ delta / 1e-6, rel=1e-3
    )


def test_score_is_softmax_of_mean_embedding_logits(spark):
    model = make_random_model()
    text = generate_text(1, 30)
    feature_groups = quality.feature_slots(character_block([text]), FAST_SETTINGS)
    hidden = model.embeddings[
        np.concatenate([group.symbols for group in feature_groups])
    ].mean(axis=0)
    exp_logits = np.exp(hidden @ model.output + model.biases)
    (row,) = score_quality(make_documents(spark, [(1, text)]), model).collect()
    assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum())


def test_long_text_is_not_truncated(spark):
    docs = make_documents(spark, [(1, LONG_TEXT + "a"), (2, LONG_TEXT + "b")])
    assert (
        len({row.score for row in score_quality(docs, make_random_model()).collect()})
        == 2
    )


def test_per_class_recall_on_held_out_documents(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir)
    assert scores_df.dtypes[1:] == [
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    labels_df = read_table(spark, medium_dir, "labels")
    rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.9
        )


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = make_documents(
        spark, [*((doc_id, "a") for doc_id in range(20)), (0, "b"), (None, "c")]
    )
    labels_df = labels(spark, [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (99, 1)])
    assert sample_labelled_docs(docs, labels_df, 10).collect() == [(0, 1, "b")]
    assert (
        sample_labelled_docs(
            docs, labels(spark, [(doc_id, 1) for doc_id in range(20)]), 5
        ).count()
        == 5
    )


def test_training_and_scoring_handle_edge_cases(spark):
    labels_df = labels(
        spark, [(doc_id, index % 2) for index, (doc_id, _) in enumerate(EDGE_CASE_ROWS)]
    )
    model = fit_quality_model(
        make_edge_case_documents(spark), labels_df, QualitySettings(steps=20)
    )
    rows = run_on_edge_cases(
        spark, lambda docs: score_quality(docs, model), "score", "predicted"
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1


def test_score_is_one_half_without_training_labels(spark):
    docs = make_documents(spark, [(1, "a")])
    assert (
        score_quality(docs, fit_quality_model(docs, labels(spark, []))).first().score
        == 0.5
    )
