"""Positive-unlabelled (PU) learning of a linear classifier.

The unlabelled examples are a mixture of both classes. Given the positive class prior, the risk on
negatives is the unlabelled risk minus the prior-weighted risk on positives. That estimate is
unbiased, and clamping it at zero prevents overfitting (Kiryo et al., 2017).

The optional `counts` are frequency weights: the number of examples each unlabelled row represents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_NUM_ITERATIONS = 300
_LEARNING_RATE = 0.1
_L2_PENALTY = 0.1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def estimate_prior(
    positive: np.ndarray, unlabelled: np.ndarray, counts: np.ndarray | None = None
) -> float:
    """Estimate the positive fraction of unlabelled rows by best bin estimation (Garg et al., 2021).

    Rows are scored out of fold by a positive-versus-unlabelled classifier. Above some threshold
    nearly all rows are positive, and the ratio of the two samples' tail fractions is the prior.
    Overestimating hides negatives while underestimating is harmless, so the estimate is shrunk for
    small samples.
    """
    counts = _counts_or_ones(counts, unlabelled)
    if min(len(positive), counts.sum()) < 2:
        return 1.0
    # Assign examples to the two folds round-robin.
    odd_counts = np.diff(np.cumsum(counts) // 2, prepend=0)
    fold_counts = np.array([counts - odd_counts, odd_counts])
    pos_scores = np.empty(len(positive))
    unl_scores = np.empty(fold_counts.shape)
    for fold in (0, 1):
        train_mask = fold_counts[1 - fold] > 0
        weights = _fit_balanced_logistic(
            positive[1 - fold :: 2],
            unlabelled[train_mask],
            fold_counts[1 - fold, train_mask],
        )
        pos_scores[fold::2], unl_scores[fold] = (
            positive[fold::2] @ weights,
            unlabelled @ weights,
        )
    pos_scores = np.sort(pos_scores)
    order = np.argsort(unl_scores, axis=None)
    unl_cdf = np.append(0, np.cumsum(fold_counts.flat[order])) / counts.sum()
    pos_tail = 1 - np.searchsorted(pos_scores, pos_scores) / len(pos_scores)
    unl_tail = 1 - unl_cdf[np.searchsorted(unl_scores.flat[order], pos_scores)]
    error_bound = 1.5 * (len(pos_scores) ** -0.5 + counts.sum() ** -0.5)
    best = np.argmin((unl_tail + error_bound) / pos_tail)
    return float(
        min(unl_tail[best] / pos_tail[best], 1.0) * (1 - len(pos_scores) ** -0.5 / 2)
    )


def non_negative_risk(
    weights: np.ndarray,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    counts: np.ndarray | None = None,
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss, and its gradient."""
    counts = _counts_or_ones(counts, unlabelled)
    pos_probs = sigmoid(positive @ weights)
    unl_probs = sigmoid(unlabelled @ weights)
    pos_grad = (pos_probs * (1 - pos_probs)) @ positive / len(positive)
    risk = prior * (1 - pos_probs.mean())
    grad = -prior * pos_grad
    if (
        neg_risk := np.average(unl_probs, weights=counts) - prior * pos_probs.mean()
    ) > 0:
        unl_grad = (counts * unl_probs * (1 - unl_probs)) @ unlabelled / counts.sum()
        risk = risk + neg_risk
        grad = grad + unl_grad - prior * pos_grad
    return risk, grad


def fit_weights(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise the non-negative risk. It is non-convex, so warm-start from logistic regression."""
    return _minimise_with_adam(
        lambda weights: non_negative_risk(weights, positive, unlabelled, prior, counts)[
            1
        ],
        _fit_balanced_logistic(
            positive, unlabelled, _counts_or_ones(counts, unlabelled)
        ),
        len(positive),
    )


def _counts_or_ones(counts: np.ndarray | None, rows: np.ndarray) -> np.ndarray:
    return np.ones(len(rows), np.int64) if counts is None else counts


def _fit_balanced_logistic(
    positive: np.ndarray, unlabelled: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a positive-versus-unlabelled logistic regression with balanced class weights."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        pos_term = sigmoid(-positive @ weights) @ positive / len(positive)
        return (
            counts * sigmoid(unlabelled @ weights)
        ) @ unlabelled / counts.sum() - pos_term

    return _minimise_with_adam(gradient, np.zeros(positive.shape[1]), len(positive))


def _minimise_with_adam(
    grad_fn: Callable, weights: np.ndarray, num_rows: int
) -> np.ndarray:
    """Run full-batch Adam (Kingma and Ba, 2015) with an L2 penalty scaled by 1 / `num_rows`."""
    moment1 = moment2 = np.zeros_like(weights)
    for step in range(1, _NUM_ITERATIONS + 1):
        grad = grad_fn(weights) + _L2_PENALTY / num_rows * weights
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.999 * moment2 + 0.001 * grad**2
        denominator = np.sqrt(moment2 / (1 - 0.999**step)) + 1e-4
        weights = weights - _LEARNING_RATE * moment1 / (1 - 0.9**step) / denominator
    return weights
