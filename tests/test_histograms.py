"""Tests for joint histogram layout and accumulation, using synthetic bins."""

from __future__ import annotations

import numpy as np
import pytest

from riskmesh.ml import histograms
from riskmesh.ml.histograms import Histograms
from riskmesh.ml.trees import compute_leaf_indices


@pytest.mark.parametrize("depth, additions", [(3, 3), (6, 6)])
def test_shallow_trees_need_fewer_histogram_updates_per_row(depth, additions):
    joint = Histograms([[(feature, 9) for feature in range(depth)]], [64] * 6)
    arrays = [array for _, array in joint._histograms(*joint._tables[0])]
    assert len(arrays) == additions
    assert all(
        array.flags.c_contiguous and array.nbytes <= 512 << 10 for array in arrays
    )


@pytest.mark.parametrize("bins", [[64, 64, 2], [16, 2, 2], [2, 2, 2]])
def test_buffer_is_bounded_and_rows_are_accumulated_once(monkeypatch, bins):
    monkeypatch.setattr(histograms, "_ROWS_ADDED_AT_ONCE", 250)
    monkeypatch.setattr(histograms, "_ROWS_PER_STRIDE", 33)
    rng = np.random.default_rng(3)
    splits = [(0, 0), (1, 0)]
    codes = np.array([rng.integers(count, size=1000) for count in bins], np.uint8)
    terms = rng.integers(1000, size=(2, 1000)).astype(float)
    joint = Histograms([splits], bins)
    for batch_indices in np.split(np.arange(1000), 10):
        joint.add(codes[:, batch_indices], terms[:, batch_indices])
        assert len(joint._waiting) <= 2

    expected = np.zeros((2, sum(bins), 4))
    for feature, feature_codes in enumerate(codes):
        for sums, term in zip(expected, terms):
            np.add.at(
                sums,
                (
                    feature_codes + sum(bins[:feature]),
                    compute_leaf_indices(codes, splits),
                ),
                term,
            )
    assert np.array_equal(joint.sums(), expected)
