"""Oblivious decision trees, with vectorised evaluation on batches of binned rows.

All nodes at a level share the same split, so a row's leaf index is its split outcomes read as a
binary number, and anything that depends only on the leaf is a table lookup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from math import comb
from typing import NamedTuple

import numpy as np

# (feature index, bin threshold), representing the condition `bins[feature] > threshold`.
Split = tuple[int, int]

# (per-row accumulator, per-leaf values to add to it).
LeafUpdate = tuple[np.ndarray, np.ndarray]

_TREE_BATCH_SIZE = 64
_ROWS_PER_STRIDE = 14_000
_MAX_MERGED_SPLITS = 10


def compute_leaf_indices(bins: np.ndarray, splits: Sequence[Split]) -> np.ndarray:
    """Return each row's leaf index for up to 16 splits, with the first split in the highest bit."""
    return next(_iter_leaf_indices(bins, [splits])).astype(np.intp)


def _iter_leaf_indices(
    bins: np.ndarray, trees: Iterable[Sequence[Split]]
) -> Iterator[np.ndarray]:
    """Yield each tree's leaf indices in a narrow dtype.

    Results for leading splits shared with the previous tree are reused.
    """
    cached_splits = []
    level_indices = [np.zeros(bins.shape[1], np.uint8)]
    for splits in trees:
        for level, (feature, threshold) in enumerate(splits):
            if cached_splits[level : level + 1] != [(feature, threshold)]:
                dtype = np.uint8 if level < 8 else np.uint16
                indices = np.add(
                    level_indices[level], level_indices[level], dtype=dtype
                )
                indices += (bins[feature] > threshold).view(np.uint8)
                cached_splits[level:], level_indices[level + 1 :] = [
                    (feature, threshold)
                ], [indices]
        yield level_indices[len(splits)]


def _look_up(per_leaf: Sequence[float], leaves: np.ndarray) -> np.ndarray:
    """Look up each row's leaf value. Indices are always in range, so use the fastest `take` mode."""
    return np.asarray(per_leaf).take(leaves, mode="wrap")


def _accumulate_leaf_values(
    bins: np.ndarray, trees: Iterable[tuple[list[Split], list[LeafUpdate]]]
) -> None:
    """Add each row's leaf values to its accumulators, in tree order.

    Each chunk of rows runs through a whole batch of trees, so its accumulators stay in the cache.
    """
    for tree_batch in batched(trees, _TREE_BATCH_SIZE):
        batch_splits, batch_updates = zip(*tree_batch)
        indexed_updates = list(
            zip(_iter_leaf_indices(bins, batch_splits), batch_updates)
        )
        for start in range(0, bins.shape[1], _ROWS_PER_STRIDE):
            chunk = slice(start, start + _ROWS_PER_STRIDE)
            for all_leaves, updates in indexed_updates:
                leaves = all_leaves[chunk].astype(np.intp)
                for sums, per_leaf in updates:
                    chunk_sums = sums[chunk]
                    chunk_sums += _look_up(per_leaf, leaves)


class Tree(NamedTuple):
    """An oblivious tree: one split per level, and a value and training row count per leaf."""

    splits: list[Split]
    values: list[float]
    rows: list[float]

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return _look_up(self.values, compute_leaf_indices(bins, self.splits))

    def mean(self) -> float:
        """Return the mean prediction over the training rows, which is the tree's SHAP base value."""
        return float(np.average(self.values, weights=self.rows))

    def shapley_values(self) -> dict[int, np.ndarray]:
        """Compute exact per-leaf Shapley values for each feature the tree splits on.

        A coalition's value averages over the splits on the other features, weighted by training
        row counts (Lundberg, Erion and Lee 2018). A tree has at most one feature per level, so
        all coalitions are enumerated, once per tree rather than once per row.
        """
        features = sorted({feature for feature, _ in self.splits})
        depth = len(self.splits)
        num_features = len(features)
        membership = (
            np.arange(1 << num_features)[:, None] >> np.arange(num_features) & 1
        ).astype(bool)
        coalition_values = np.reshape(self.values, (1,) + (2,) * depth)
        row_counts = np.reshape(self.rows, coalition_values.shape)
        for level in range(depth, 0, -1):
            parent_counts = row_counts.sum(axis=level, keepdims=True)
            branch_weights = np.divide(
                row_counts,
                parent_counts,
                out=np.full(row_counts.shape, 0.5),
                where=parent_counts > 0,
            )
            in_coalition = membership[
                :, features.index(self.splits[level - 1][0])
            ].reshape(-1, *[1] * depth)
            coalition_values = np.where(
                in_coalition,
                coalition_values,
                (coalition_values * branch_weights).sum(axis=level, keepdims=True),
            )
            row_counts = parent_counts
        coalition_values = coalition_values.reshape(len(membership), -1)
        shapley_weights = np.array(
            [
                1 / (num_features * comb(num_features - 1, size))
                for size in range(num_features)
            ]
        )
        return {
            feature: shapley_weights[membership[~has_feature].sum(axis=1)]
            @ (coalition_values[has_feature] - coalition_values[~has_feature])
            for feature, has_feature in zip(features, membership.T)
        }


def _group_consecutive_trees(
    trees: Sequence[Tree],
) -> Iterator[tuple[list[Split], range]]:
    """Group consecutive trees with few distinct splits, yielding the splits and tree indices."""
    group_splits: dict[Split, None] = {}
    group_start = 0
    for tree_index, tree in enumerate(trees):
        tree_splits = dict.fromkeys(map(tuple, tree.splits))
        if (
            tree_index > group_start
            and len(group_splits | tree_splits) > _MAX_MERGED_SPLITS
        ):
            yield list(group_splits), range(group_start, tree_index)
            group_splits, group_start = {}, tree_index
        group_splits |= tree_splits
    if trees:
        yield list(group_splits), range(group_start, len(trees))


class Ensemble(NamedTuple):
    """An additive ensemble whose log prediction is `start` plus one leaf value per tree."""

    borders: list[list[int]]
    start: float
    trees: list[Tree]

    def add_trees(self, bins: np.ndarray, margin: np.ndarray) -> np.ndarray:
        """Return a copy of `margin` with every tree's output added."""
        margin = margin.copy()
        trees = (
            (tree.splits, [(margin, np.asarray(tree.values))]) for tree in self.trees
        )
        _accumulate_leaf_values(bins, trees)
        return margin

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's prediction on the label scale."""
        return np.exp(self.start + self.add_trees(bins, np.zeros(bins.shape[1])))

    def merged(
        self, per_leaf: Sequence[dict[int, np.ndarray]] = ()
    ) -> tuple[Ensemble, list[dict[int, np.ndarray]]]:
        """Return an equivalent scoring model of fewer, deeper trees, and matching `per_leaf` values.

        Consecutive trees tend to share splits. Each group is merged into one tree with the union
        of their splits, whose leaves hold the sums of their values and of their `shapley_values`.
        """
        trees, merged_per_leaf = [], []
        for group_splits, tree_indices in _group_consecutive_trees(self.trees):
            shifts = np.arange(len(group_splits))[::-1, None]
            outcomes = np.arange(1 << len(group_splits)) >> shifts & 1
            values, shap_sums = 0, {}
            for tree_index in tree_indices:
                tree = self.trees[tree_index]
                remapped_splits = [
                    (group_splits.index(tuple(split)), 0) for split in tree.splits
                ]
                leaves = compute_leaf_indices(outcomes, remapped_splits)
                values = values + _look_up(tree.values, leaves)
                for feature, leaf_shap in (
                    per_leaf[tree_index].items() if per_leaf else ()
                ):
                    shap_sums[feature] = shap_sums.get(feature, 0) + _look_up(
                        leaf_shap, leaves
                    )
            trees.append(Tree(group_splits, values, rows=[]))
            merged_per_leaf.append(shap_sums)
        return self._replace(trees=trees), merged_per_leaf

    def explain(
        self, bins: np.ndarray, per_leaf: Sequence[dict[int, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return predictions and the trees' summed `shapley_values`, indexed by `[feature, row]`."""
        margin = np.zeros(bins.shape[1])
        contributions = np.zeros(bins.shape)

        def build_leaf_updates(
            tree: Tree, shap_values: dict[int, np.ndarray]
        ) -> tuple[list[Split], list[LeafUpdate]]:
            shap_updates = (
                (contributions[feature], leaf_shap)
                for feature, leaf_shap in shap_values.items()
            )
            return tree.splits, [(margin, np.asarray(tree.values)), *shap_updates]

        _accumulate_leaf_values(bins, map(build_leaf_updates, self.trees, per_leaf))
        return np.exp(self.start + margin), contributions
