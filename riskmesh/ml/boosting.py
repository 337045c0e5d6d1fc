"""Gradient boosting (Friedman 2001) with Tweedie loss, which MLlib's boosted trees do not support.

Each tree level uses the best split across all features and bin borders. Splits are chosen from
histograms of the loss remaining after the completed trees, aggregated over all training rows in a
distributed pass. Each leaf value is the exact Newton step after all earlier trees.

A pass can add only one level to a tree, so trees are pipelined: several grow at once, each a level
behind the previous one. Each pass then completes a tree, giving one scan per tree, not per level.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskmesh.ml.aggregations import (
    update_margins,
    take_histograms,
    compute_dataset_stats,
)
from riskmesh.ml.blocks import BlockTable, bin_block
from riskmesh.ml.trees import Ensemble, Split, Tree
from riskmesh.ml.tweedie import TweedieLoss

MAX_ROUNDS = 2500

_TREES_BETWEEN_REWRITES = 16


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    Training stops early after `patience` rounds without an improvement in validation error.
    Setting `trees_at_once` to 1 grows trees sequentially, which takes `depth` times as many passes
    over the data.
    """

    round_limit: int = MAX_ROUNDS
    patience: int = 100
    power: float = 1.6
    depth: int = 6
    rate: float = 0.05
    leaf_penalty: float = 3.0
    seed: int = 42
    trees_at_once: int = 6

    def __post_init__(self) -> None:
        if not 1 < self.power < 2:
            raise ValueError("the Tweedie power must lie between 1 and 2")
        counts = self.round_limit, self.patience, self.depth, self.trees_at_once
        if min(*counts, self.rate, self.leaf_penalty) <= 0:
            raise ValueError(
                "all counts, the rate and the leaf penalty must be positive"
            )


class LearningCurve(NamedTuple):
    """Training and validation errors per round, and the best round (one-based)."""

    train_deviance: list[float]
    validation_mae: list[float]
    best_round: int


def fit_ensemble(
    rows: DataFrame, num_features: int, settings: BoostingSettings
) -> tuple[Ensemble, LearningCurve]:
    """Fit an ensemble on rows with `trains`, `label`, `weight` and `num_features` numeric `inputs`.

    Validation rows are used only for early stopping and to select the number of trees.
    """
    loss = TweedieLoss(settings.power, settings.leaf_penalty)
    trees = []
    partial_trees = []
    deviances = []
    validation_errors = []
    num_applied = 0
    with BlockTable(rows, num_features) as blocks:
        stats = compute_dataset_stats(blocks, num_features, loss)
        blocks.rewrite(lambda block: bin_block(block, stats.borders))
        base_ensemble = Ensemble(stats.borders, math.log(stats.mean_label), [])
        depth = min(settings.depth, sum(map(len, stats.borders)))
        while True:
            if len(partial_trees) < min(
                settings.trees_at_once, settings.round_limit - len(trees)
            ):
                partial_trees.append([])
            pending_ensemble = base_ensemble._replace(trees=trees[num_applied:])
            pass_result = take_histograms(
                blocks, stats, loss, pending_ensemble, partial_trees
            )
            if len(validation_errors) < len(trees):
                trees[-1] = trees[-1]._replace(rows=pass_result.latest_leaf_rows)
                validation_errors.append(pass_result.validation_mae)
                best_round = validation_errors.index(min(validation_errors)) + 1
                if len(trees) == min(
                    settings.round_limit, best_round + settings.patience
                ):
                    curve = LearningCurve(deviances, validation_errors, best_round)
                    return base_ensemble._replace(trees=trees[:best_round]), curve
            if len(pending_ensemble.trees) >= _TREES_BETWEEN_REWRITES:
                update_margins(blocks, pending_ensemble)
                num_applied = len(trees)

            terms, *_ = [
                _add_best_split(*tree, loss)
                for tree in zip(partial_trees, pass_result.histograms)
            ]
            if len(partial_trees[0]) == depth:
                leaf_values = settings.rate * loss.newton_step(terms)
                trees.append(Tree(partial_trees.pop(0), leaf_values.tolist(), rows=[]))
                train_loss = loss.value(terms * loss.scaling(leaf_values))
                deviances.append(
                    2 * max(train_loss - stats.least_loss, 0) / stats.weight
                )


def _add_best_split(
    splits: list[Split], histograms: list[np.ndarray], loss: TweedieLoss
) -> np.ndarray:
    """Append the unused split with the highest gain and return the loss terms of the new leaves."""
    candidates, child_terms = [], []
    for feature, histogram in enumerate(histograms):
        cumulative = histogram.cumsum(axis=1)
        candidates += [
            (feature, threshold) for threshold in range(cumulative.shape[1] - 1)
        ]
        child_terms.append(
            np.stack([cumulative, cumulative[:, -1:] - cumulative], axis=-1)[:, :-1]
        )
    terms = np.concatenate(child_terms, axis=1).reshape(2, len(candidates), -1)
    gains = loss.gain(terms).sum(axis=-1)
    gains[[candidates.index(split) for split in splits]] = -math.inf
    splits.append(candidates[gains.argmax()])
    return terms[:, gains.argmax()]
