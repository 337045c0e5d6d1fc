"""Vantage-point trees (Yianilos, 1993) for finding all close pairs of 64-bit fingerprints.

Each node partitions fingerprints by Hamming distance to its vantage point. By the triangle
inequality, two fingerprints within `reach` of each other differ by at most `reach` in that distance.
Extending the inner branch past the boundary by `reach` therefore puts every close pair in a common
branch, so the branches can be searched independently.

Points in the overlap are replicated at every level, so it should be narrow. Two fingerprints that
differ in d bits differ in at most d // 2 bits in one of their halves. The search thus uses two trees,
each comparing one half of the bits with half the reach, and falling back to all 64 bits only when
its half cannot split the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
LEAF_SIZE = 256

_FULL_MASK = 0xFFFFFFFFFFFFFFFF
_VANTAGE_CANDIDATES = 8
_SPLIT_SAMPLE_SIZE = 256
_MAX_REMAINING_PAIR_RATIO = 0.9
_COMPARISON_BATCH_SIZE = 1 << 20

# `inner` is the index of the inner child, or 0 for a leaf. The outer child is at `inner + 1`.
_NODE_DTYPE = np.dtype(
    [
        ("vantage", "u8"),
        ("mask", "u8"),
        ("radius", "u1"),
        ("reach", "u1"),
        ("inner", "i4"),
    ]
)


def fit_tree(
    sample: np.ndarray, half_index: int, max_distance: int, leaf_size: int
) -> np.ndarray:
    """Return the nodes of a tree that partitions `sample` into leaves of about `leaf_size` points."""
    splits = {
        node_id: split
        for node_id, split, _ in _grow_tree(sample, half_index, max_distance, leaf_size)
    }
    tree = np.zeros(len(splits), _NODE_DTYPE)
    for node_id, split in splits.items():
        if split is not None:
            tree[node_id] = split
    return tree


def route_to_leaves(
    tree: np.ndarray, points: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (point indices, leaf ids) per level. Points near a boundary reach multiple leaves."""
    indices = np.arange(len(points))
    node_ids = np.zeros(len(points), np.int32)
    while len(indices):
        is_leaf = tree["inner"][node_ids] == 0
        yield indices[is_leaf], node_ids[is_leaf]
        indices = indices[~is_leaf]
        nodes = tree[node_ids[~is_leaf]]
        is_inner, is_outer = _branch_masks(nodes, points[indices])
        indices = np.concatenate([indices[is_inner], indices[is_outer]])
        node_ids = np.concatenate(
            [nodes["inner"][is_inner], nodes["inner"][is_outer] + 1]
        )


def find_close_pairs(
    points: np.ndarray, half_index: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs for points within `max_distance` of each other.

    Searching both halves finds every such pair at least once.
    """
    for _, split, indices in _grow_tree(points, half_index, max_distance, LEAF_SIZE):
        if split is None:
            leaf_points = points[indices]
            batch_size = max(1, _COMPARISON_BATCH_SIZE // max(len(indices), 1))
            for start in range(0, len(leaf_points), batch_size):
                distances = np.bitwise_count(
                    leaf_points[start : start + batch_size, None] ^ leaf_points[start:]
                )
                pairs = np.stack(np.nonzero(distances <= max_distance))
                if (pairs := pairs[:, pairs[0] < pairs[1]]).size:
                    yield indices[start + pairs]


def _branch_masks(
    nodes: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count((points ^ nodes["vantage"]) & nodes["mask"])
    return distances <= nodes["radius"] + nodes["reach"], distances > nodes["radius"]


def _grow_tree(
    points: np.ndarray, half_index: int, max_distance: int, leaf_size: int
) -> Iterator[tuple]:
    """Yield (node id, split, point indices) for each node. The split is None for a leaf."""
    mask_reach_pairs = (HALF_MASKS[half_index], max_distance // 2), (
        _FULL_MASK,
        max_distance,
    )
    stack = [(0, np.arange(len(points)))]
    num_nodes = 1
    while stack:
        node_id, indices = stack.pop()
        split = (
            _find_best_split(points[indices], mask_reach_pairs)
            if len(indices) > leaf_size
            else None
        )
        if split is not None:
            split["inner"] = num_nodes
            is_inner, is_outer = _branch_masks(split, points[indices])
            stack += [
                (num_nodes, indices[is_inner]),
                (num_nodes + 1, indices[is_outer]),
            ]
            num_nodes += 2
        yield node_id, split, indices


def _find_best_split(points: np.ndarray, mask_reach_pairs: tuple) -> np.ndarray | None:
    """Return the split that minimises pairwise comparisons, or None if none saves enough work."""
    sample = points[:: max(1, len(points) // _SPLIT_SAMPLE_SIZE)]
    candidates = sample[:: max(1, len(sample) // _VANTAGE_CANDIDATES)]
    for mask, reach in mask_reach_pairs:
        distances = np.bitwise_count((candidates[:, None] ^ sample) & np.uint64(mask))
        counts = np.stack([np.bincount(row, minlength=65 + reach) for row in distances])
        cdf = counts.cumsum(axis=1) / len(sample)
        remaining_pair_ratio = cdf[:, reach:] ** 2 + (1 - cdf[:, :65]) ** 2
        best_index, radius = np.unravel_index(
            remaining_pair_ratio.argmin(), remaining_pair_ratio.shape
        )
        if remaining_pair_ratio[best_index, radius] <= _MAX_REMAINING_PAIR_RATIO:
            return np.array(
                (candidates[best_index], mask, radius, reach, 0), _NODE_DTYPE
            )
    return None
