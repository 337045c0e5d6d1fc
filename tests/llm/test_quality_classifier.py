"""Tests for the positive-unlabelled (PU) quality classifier, evaluated on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from riskmesh.llm import corpus, pu_learning
from riskmesh.llm.quality_classifier import (
    FEATURE_NAMES,
    fit_quality_model,
    extract_text_features,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_text

# Transformations that turn synthetic text into low-quality examples.
CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text[:40] * 30,
    lambda text: text[:15],
)


def make_two_clusters(n_positive: int, n_negative: int, seed: int) -> np.ndarray:
    centres = np.repeat([[2, 2], [-2, -2]], [n_positive, n_negative], axis=0)
    points = centres + np.random.default_rng(seed).normal(size=centres.shape)
    return np.column_stack([np.ones(len(points)), points])


@pytest.fixture(scope="module")
def table(spark):
    """Return a synthetic corpus in which every fifth document is corrupted."""
    texts = [generate_text(80 + seed * 7 % 300, seed) for seed in range(800)]
    texts[::5] = [CORRUPTIONS[i % 4](text) for i, text in enumerate(texts[::5])]
    return documents(spark, enumerate(texts))


@pytest.fixture(scope="module")
def model(table):
    return fit_quality_model(
        table, table.filter("doc_id % 5 > 0 AND doc_id < 400"), sample_rows=600
    )


@pytest.mark.parametrize("prior", [0.3, 0.9])
def test_recovers_class_prior_and_labels(prior):
    positive = make_two_clusters(3000, 0, seed=1)
    unlabelled = make_two_clusters(
        round(6000 * prior), round(6000 * (1 - prior)), seed=2
    )
    estimated_prior = pu_learning.estimate_prior(positive, unlabelled)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    weights = pu_learning.fit_weights(positive, unlabelled, estimated_prior)
    assert (
        (make_two_clusters(500, 500, seed=3) @ weights > 0) == (np.arange(1000) < 500)
    ).mean() > 0.97


@pytest.mark.parametrize("prior", [0.3, 1.0])
def test_risk_is_non_negative_and_gradient_matches_finite_differences(prior):
    risk_args = (make_two_clusters(50, 0, 1), make_two_clusters(25, 25, 2), prior)
    weights = np.array([0.1, 1, 2])
    risk, gradient = pu_learning.non_negative_risk(weights, *risk_args)
    perturbed_weights = weights + np.eye(3) * 1e-7
    perturbed_risks = [
        pu_learning.non_negative_risk(w, *risk_args)[0] for w in perturbed_weights
    ]
    assert risk >= 0 and gradient == pytest.approx(
        (np.array(perturbed_risks) - risk) / 1e-7, abs=1e-6
    )


def test_repetition_is_measured_across_segments(monkeypatch):
    repeated_text = "\n".join([LONG_TEXT[:300_000]] * 10)
    features = extract_text_features(repeated_text)
    assert np.exp(
        features[FEATURE_NAMES.index("repeated_lines")]
    ) - 0.02 == pytest.approx(0.9, abs=0.01)
    monkeypatch.setattr(corpus, "SEGMENT_CHARS", len(repeated_text))
    assert features == extract_text_features(repeated_text)


def test_classifies_held_out_documents_without_negative_labels(table, model):
    scores = model.score(table.filter("doc_id >= 400")).collect()
    assert model.prior == pytest.approx(0.8, abs=0.06)
    assert (
        np.mean([(score >= 0.3) == (doc_id % 5 > 0) for doc_id, score in scores]) > 0.98
    )


def test_positive_sample_limit_does_not_downsample_unlabelled_corpus(table, model):
    positive_df = table.filter("doc_id % 5 > 0 AND doc_id < 400")
    capped_model = fit_quality_model(
        table, positive_df, sample_rows=positive_df.count()
    )
    assert (capped_model.prior, capped_model.weights.tolist()) == (
        model.prior,
        model.weights.tolist(),
    )


def test_frequency_weights_are_equivalent_to_repeated_rows():
    positive = make_two_clusters(200, 0, 1)
    unlabelled = make_two_clusters(60, 40, 2)
    counts = np.arange(100) % 7 + 1
    repeated = np.repeat(unlabelled, counts, axis=0)
    prior = pu_learning.estimate_prior(positive, unlabelled, counts)
    assert prior == pytest.approx(pu_learning.estimate_prior(positive, repeated))
    weights = pu_learning.fit_weights(positive, unlabelled, prior, counts)
    assert weights == pytest.approx(pu_learning.fit_weights(positive, repeated, prior))


def test_model_is_independent_of_partitioning_and_duplicate_positives(table, model):
    positive_df = table.filter("doc_id % 5 > 0 AND doc_id < 400")
    retrained_model = fit_quality_model(
        table.repartition(5), positive_df.union(positive_df), sample_rows=600
    )
    assert retrained_model.weights.tolist() == model.weights.tolist()


def test_scores_every_row_using_only_its_text(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, ""), (0, None, "other source")]
    scores = model.score(documents(spark, rows)).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    (empty_text_score,) = {score for doc_id, score in scores if doc_id in (None, 0, 1)}
    assert empty_text_score < 0.3


@pytest.mark.parametrize("rows", [[], [(1, "a"), (None, "b")]])
def test_scores_default_to_half_without_positive_examples(spark, rows):
    docs_df = documents(spark, rows)
    model = fit_quality_model(docs_df, documents(spark, [(None, ""), (2, "absent")]))
    assert [row.score for row in model.score(docs_df).collect()] == [0.5] * len(rows)


def test_clean_corpus_has_no_rejected_documents(table):
    clean_df = table.filter("doc_id % 5 > 0")
    model = fit_quality_model(clean_df, clean_df.filter("doc_id % 3 = 0"))
    assert model.score(clean_df).filter("score < 0.3").count() == 0
