"""Per-task histogram accumulation for several partially grown trees.

Histogram updates dominate the cost of a pass, so they are combined: trees with few distinct splits
share a joint histogram, as do features with few bins, and the two loss terms are packed into one
complex number. Per-tree and per-feature sums are recovered by marginalising at the end.

Trees tend to split on the same few features. The `k` splits on one feature have only `k + 1`
possible outcomes, so a joint leaf is indexed by one interval per feature, not one bit per split.

Together, the histograms are far larger than the CPU cache. Rows are therefore buffered, and each
flush updates one histogram at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from riskmesh.ml.trees import Split, compute_leaf_indices

# Start a new joint histogram beyond these sizes, so that each fits in the CPU cache.
_MAX_JOINT_LEAVES = 256
_MAX_JOINT_SLOTS = 32_768

_ROWS_ADDED_AT_ONCE = 1 << 20
_ROWS_PER_STRIDE = 16_384

# Maps each split feature to its bin thresholds (`bin > threshold`), in ascending order.
SplitThresholds = dict[int, list[int]]


class Histograms:
    """Accumulates loss terms by leaf and bin, given the current splits of each partial tree."""

    def __init__(
        self, partial_trees: Sequence[Sequence[Split]], bin_counts: Sequence[int]
    ) -> None:
        self._growing = partial_trees
        self._bins = bin_counts
        self._tables = [
            (
                thresholds,
                np.zeros(
                    sum(math.prod(shape) for _, shape in self._shapes(thresholds)),
                    complex,
                ),
            )
            for thresholds in map(_get_split_thresholds, _pool_splits(partial_trees))
        ]
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, codes: np.ndarray, terms: np.ndarray) -> None:
        """Add rows with bin indices `codes[feature, row]` and loss terms `terms[term, row]`."""
        packed_terms = np.empty(codes.shape[1], complex)
        packed_terms.real, packed_terms.imag = terms
        self._waiting.append((codes, packed_terms))
        if (
            sum(len(packed_terms) for _, packed_terms in self._waiting)
            >= _ROWS_ADDED_AT_ONCE
        ):
            self._fill()

    def sums(self) -> np.ndarray:
        """Return sums indexed by `[term, bin, leaf]`, concatenated across features and trees."""
        self._fill()
        pools = [
            (thresholds, self._by_feature(thresholds, table))
            for thresholds, table in self._tables
        ]
        by_leaf = (_marginalise_histogram(splits, pools) for splits in self._growing)
        packed_sums = np.vstack([np.zeros((0, sum(self._bins)), complex), *by_leaf]).T
        return np.array([packed_sums.real, packed_sums.imag])

    def _fill(self) -> None:
        for thresholds, table in self._tables:
            leaves_by_batch = [
                _compute_joint_leaf_indices(codes, thresholds)
                for codes, _ in self._waiting
            ]
            for bundle, histogram in self._histograms(thresholds, table):
                for leaf_indices, (codes, packed_terms) in zip(
                    leaves_by_batch, self._waiting
                ):
                    slots = leaf_indices.astype(np.min_scalar_type(histogram.size))
                    for feature in bundle:
                        slots *= self._bins[feature]
                        slots += codes[feature]
                    _scatter_add(histogram.reshape(-1), slots, packed_terms)
        self._waiting = []

    def _shapes(
        self, thresholds: SplitThresholds
    ) -> Iterator[tuple[list[int], list[int]]]:
        """Yield each feature bundle and its histogram shape. Fewer leaves allow more bins."""
        num_leaves = math.prod(_count_intervals(thresholds))
        for bundle in _bundle_features(
            self._bins, max(_MAX_JOINT_SLOTS // num_leaves, *self._bins)
        ):
            yield bundle, [num_leaves, *(self._bins[feature] for feature in bundle)]

    def _histograms(
        self, thresholds: SplitThresholds, table: np.ndarray
    ) -> Iterator[tuple[list[int], np.ndarray]]:
        """Yield each feature bundle and its `[joint leaf, bin, bin, ...]` view of `table`."""
        for bundle, shape in self._shapes(thresholds):
            histogram, table = np.split(table, [math.prod(shape)])
            yield bundle, histogram.reshape(shape)

    def _by_feature(self, thresholds: SplitThresholds, table: np.ndarray) -> np.ndarray:
        """Return a table's sums indexed by `[joint leaf, bin]`, concatenated across features."""
        sums = {}
        for bundle, histogram in self._histograms(thresholds, table):
            for axis, feature in enumerate(bundle, 1):
                sums[feature] = np.einsum(histogram, range(histogram.ndim), [0, axis])
        return np.hstack([sums[feature] for feature in sorted(sums)])


def _scatter_add(sums: np.ndarray, slots: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add in chunks, so that the upcast slot indices do not evict `sums` from the cache."""
    for start in range(0, len(slots), _ROWS_PER_STRIDE):
        chunk = slice(start, start + _ROWS_PER_STRIDE)
        np.add.at(sums, slots[chunk].astype(np.intp), values[chunk])


def _marginalise_histogram(
    splits: Sequence[Split], pools: Sequence[tuple[SplitThresholds, np.ndarray]]
) -> np.ndarray:
    """Return one tree's sums indexed by `[leaf, bin]`, marginalising out other trees' splits."""
    thresholds, table = next(
        (thresholds, table)
        for thresholds, table in pools
        if all(
            threshold in thresholds.get(feature, ()) for feature, threshold in splits
        )
    )
    tree_thresholds = _get_split_thresholds(splits)
    num_bins = table.shape[1]
    other_axes = tuple(
        axis
        for axis, feature in enumerate(thresholds)
        if feature not in tree_thresholds
    )
    joint = table.reshape(*_count_intervals(thresholds), num_bins).sum(other_axes)
    for axis, (feature, feature_thresholds) in enumerate(tree_thresholds.items()):
        if feature_thresholds != thresholds[feature]:
            parts = np.split(
                joint,
                [
                    thresholds[feature].index(threshold) + 1
                    for threshold in feature_thresholds
                ],
                axis,
            )
            joint = np.stack([part.sum(axis) for part in parts], axis)
    intervals = np.indices(_count_intervals(tree_thresholds)).reshape(
        len(tree_thresholds), joint.size // num_bins
    )
    remapped_splits = [
        (
            list(tree_thresholds).index(feature),
            tree_thresholds[feature].index(threshold),
        )
        for feature, threshold in splits
    ]
    sums = np.zeros((1 << len(splits), num_bins), complex)
    sums[compute_leaf_indices(intervals, remapped_splits)] = joint.reshape(-1, num_bins)
    return sums


def _get_split_thresholds(questions: Iterable[Split]) -> SplitThresholds:
    thresholds: SplitThresholds = {}
    for feature, threshold in sorted(questions):
        thresholds.setdefault(feature, []).append(threshold)
    return thresholds


def _count_intervals(thresholds: SplitThresholds) -> list[int]:
    return [len(feature_thresholds) + 1 for feature_thresholds in thresholds.values()]


def _compute_joint_leaf_indices(
    codes: np.ndarray, thresholds: SplitThresholds
) -> np.ndarray:
    """Encode each row's intervals as a mixed-radix index, first feature most significant."""
    leaf_indices = np.zeros(
        codes.shape[1], np.min_scalar_type(math.prod(_count_intervals(thresholds)) - 1)
    )
    for feature, feature_thresholds in thresholds.items():
        leaf_indices *= len(feature_thresholds) + 1
        for threshold in feature_thresholds:
            leaf_indices += (codes[feature] > threshold).view(np.uint8)
    return leaf_indices


def _pool_splits(partial_trees: Sequence[Sequence[Split]]) -> list[list[Split]]:
    """Greedily pack splits into a few pools, keeping each tree's splits together in one pool."""

    def count_leaves(questions: set[Split]) -> int:
        return math.prod(_count_intervals(_get_split_thresholds(questions)))

    pools: list[set[Split]] = []
    for splits in map(set, partial_trees):
        pool = next(
            (
                pool
                for pool in pools
                if count_leaves(pool | splits) <= _MAX_JOINT_LEAVES
            ),
            None,
        )
        if pool is None:
            pools.append(splits)
        else:
            pool |= splits
    return [sorted(pool) for pool in pools]


def _bundle_features(bin_counts: Sequence[int], max_bins: int) -> list[list[int]]:
    """Bundle features by descending bin count, adding each to the smallest bundle if it fits."""

    def count_joint_bins(bundle: list[int]) -> int:
        return math.prod(bin_counts[feature] for feature in bundle)

    bundles: list[list[int]] = []
    for feature in sorted(
        range(len(bin_counts)), key=bin_counts.__getitem__, reverse=True
    ):
        smallest = min(bundles, key=count_joint_bins, default=None)
        if smallest and count_joint_bins(smallest) * bin_counts[feature] <= max_bins:
            smallest.append(feature)
        else:
            bundles.append([feature])
    return bundles
