"""Full-dataset aggregations for gradient boosting. Each is a Spark job with a fixed-size result."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple
from typing import NamedTuple

import numpy as np

from riskmesh.ml.binning import NUM_STEPS, choose_bin_borders, count_steps
from riskmesh.ml.blocks import Block, BlockTable
from riskmesh.ml.histograms import Histograms
from riskmesh.ml.trees import Ensemble, Split, Tree, compute_leaf_indices
from riskmesh.ml.tweedie import TweedieLoss


class DatasetStats(NamedTuple):
    """Statistics computed before boosting. All but `validation_rows` describe the training set."""

    weight: float
    mean_label: float
    least_loss: float
    validation_rows: float
    borders: list[list[int]]

    def on_grid(self, values: np.ndarray, total_weight: float) -> np.ndarray:
        """Round to a fixed-point grid so sums are order-independent, at negligible precision loss."""
        max_sum = 8 * max(self.mean_label, 1.0) * total_weight
        resolution = 2.0 ** (math.ceil(math.log2(max_sum)) - 52)
        scaled = values * (1 / resolution)
        return np.multiply(np.rint(scaled, out=scaled), resolution, out=scaled)


class PassStats(NamedTuple):
    """Results of one pass. Each growing tree has a `[term, bin, leaf]` histogram per feature."""

    validation_mae: float
    latest_leaf_rows: list[float]
    histograms: list[list[np.ndarray]]


def compute_dataset_stats(
    blocks: BlockTable, num_features: int, loss: TweedieLoss
) -> DatasetStats:
    """Aggregate weights and labels, and compute the bin borders of each feature."""

    def compute_block_stats(block: Block) -> np.ndarray:
        if not block.trains:
            return np.append(
                [0, 0, 0, len(block.label)], np.zeros(num_features * NUM_STEPS)
            )
        label, weight = block.label, block.weight
        sums = [weight.sum(), weight @ label, loss.least_value(label, weight), 0]
        return np.append(sums, count_steps(block.codes))

    totals = blocks.total(
        lambda share: sum(map(compute_block_stats, share)), 4 + num_features * NUM_STEPS
    )
    sums, step_counts = np.split(totals, [4])
    weight_sum, label_sum, min_loss, validation_rows = sums.tolist()
    if label_sum <= 0 or not validation_rows:
        raise ValueError(
            "boosting needs validation rows, and training rows with a positive label"
        )
    borders = [
        choose_bin_borders(counts)
        for counts in step_counts.reshape(num_features, NUM_STEPS)
    ]
    return DatasetStats(
        weight_sum, label_sum / weight_sum, min_loss, validation_rows, borders
    )


def take_histograms(
    blocks: BlockTable,
    totals: DatasetStats,
    loss: TweedieLoss,
    unsettled: Ensemble,
    growing: list[list[Split]],
) -> PassStats:
    """Compute histograms, leaf counts and validation MAE for the current model.

    Predictions combine the cached margins with the `unsettled` trees not yet applied to them.
    """
    latest_splits = unsettled.trees[-1].splits if unsettled.trees else []
    bins_per_feature = [len(borders) + 1 for borders in totals.borders]
    leaves_per_tree = [1 << len(splits) for splits in growing]
    shape = 2, sum(bins_per_feature), sum(leaves_per_tree)
    offsets = np.cumsum([1, 1 << len(latest_splits), math.prod(shape)])
    trees = [tuple(tree) for tree in unsettled.trees]
    state = tuple(totals), astuple(loss), unsettled.start, trees, growing
    abs_error_sum, leaf_counts, sums = np.split(
        blocks.total(_compute_partition_histograms, offsets[-1], *state), offsets[:-1]
    )
    sums_by_tree = np.split(
        sums.reshape(shape), np.cumsum(leaves_per_tree, dtype=int), axis=2
    )[:-1]
    histograms = [
        np.split(tree_sums, np.cumsum(bins_per_feature[:-1], dtype=int), axis=1)
        for tree_sums in sums_by_tree
    ]
    return PassStats(
        abs_error_sum.item() / totals.validation_rows, leaf_counts.tolist(), histograms
    )


def _compute_partition_histograms(
    share: Iterator[Block],
    total_fields: tuple,
    loss_fields: tuple,
    start: float,
    trees: list[tuple],
    growing: list[list[Split]],
) -> np.ndarray:
    """Aggregate one partition for `take_histograms`. State uses tuples to avoid pickling classes."""
    totals = DatasetStats(*total_fields)
    loss = TweedieLoss(*loss_fields)
    pending_ensemble = Ensemble(
        totals.borders, start, [Tree(*fields) for fields in trees]
    )
    latest_splits = pending_ensemble.trees[-1].splits if trees else []
    histograms = Histograms(growing, [len(borders) + 1 for borders in totals.borders])
    abs_error_sum = 0
    leaf_counts = np.zeros(1 << len(latest_splits))
    for block in share:
        margin = start + pending_ensemble.add_trees(block.codes, block.margin)
        if block.trains:
            terms = loss.terms(block.label, block.weight, margin)
            histograms.add(block.codes, totals.on_grid(terms, totals.weight))
            leaf_counts += np.bincount(
                compute_leaf_indices(block.codes, latest_splits),
                minlength=len(leaf_counts),
            )
        else:
            abs_errors = abs(np.exp(margin) - block.label)
            abs_error_sum += totals.on_grid(abs_errors, totals.validation_rows).sum()
    return np.concatenate([[abs_error_sum], leaf_counts, histograms.sums().ravel()])


def update_margins(blocks: BlockTable, trees: Ensemble) -> None:
    """Add the trees' outputs to the cached margins so later passes need not re-evaluate them."""
    blocks.rewrite(
        lambda block: block._replace(margin=trees.add_trees(block.codes, block.margin))
    )
