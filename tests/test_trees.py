"""Tests comparing batched ensemble evaluation with per-tree evaluation on synthetic trees."""

from __future__ import annotations

import numpy as np
import pytest

from riskmesh.ml import trees
from riskmesh.ml.trees import Ensemble, Tree, compute_leaf_indices


@pytest.mark.parametrize("rows, count", [(0, 3), (5, 0), (40_001, 70)])
def test_explain_uses_small_chunks_and_matches_per_tree_results(
    monkeypatch, rows, count
):
    rng = np.random.default_rng(11)
    bins = rng.integers(9, size=(8, rows)).astype(np.uint8)
    forest = [
        Tree(
            rng.integers(8, size=(6, 2)).tolist(),
            rng.normal(size=64).tolist(),
            [1] * 64,
        )
        for _ in range(count)
    ]
    shap_tables = [tree.shapley_values() for tree in forest]
    margin = np.zeros(rows)
    expected = np.zeros(bins.shape)
    for tree, shap_table in zip(forest, shap_tables):
        margin += tree.predict(bins)
        for feature, leaf_contributions in shap_table.items():
            expected[feature] += leaf_contributions[
                compute_leaf_indices(bins, tree.splits)
            ]

    def look_up_with_size_check(table, leaves, original=trees._look_up):
        assert leaves.nbytes <= 128 << 10
        return original(table, leaves)

    monkeypatch.setattr(trees, "_look_up", look_up_with_size_check)
    ensemble = Ensemble([], 0.5, forest)
    prediction, contributions = ensemble.explain(bins, shap_tables)
    assert np.array_equal(contributions, expected)
    assert np.array_equal(prediction, np.exp(0.5 + margin))
    assert np.array_equal(prediction, ensemble.predict(bins))


@pytest.mark.parametrize(
    "choices, count, most", [(3, 0, 0), (3, 50, 1), (4, 50, 35), (8, 50, 50)]
)
def test_merging_trees_with_shared_splits_preserves_scores(choices, count, most):
    rng = np.random.default_rng(13)
    bins = rng.integers(9, size=(8, 3000)).astype(np.uint8)
    tree_splits = rng.integers(choices, size=(count, 6, 2)).tolist()
    forest = [
        Tree(splits, rng.normal(size=64).tolist(), [1] * 64) for splits in tree_splits
    ]
    ensemble = Ensemble([], 0.5, forest)
    shap_tables = [tree.shapley_values() for tree in forest]
    merged, merged_shap_tables = ensemble.merged(shap_tables)
    assert len(merged.trees) <= most and all(
        len(tree.values) <= 1024 for tree in merged.trees
    )
    prediction, contributions = merged.explain(bins, merged_shap_tables)
    assert prediction == pytest.approx(ensemble.predict(bins), rel=1e-12)
    assert np.allclose(
        contributions, ensemble.explain(bins, shap_tables)[1], rtol=0, atol=1e-12
    )
    assert np.array_equal(prediction, ensemble.merged()[0].predict(bins))


def test_shared_split_prefixes_are_evaluated_once():
    class AccessTrackingArray(np.ndarray):
        def __getitem__(self, feature):
            accessed_features.append(feature)
            return np.asarray(self)[feature]

    accessed_features = []
    rng = np.random.default_rng(17)
    bins = rng.integers(4, size=(5, 200)).astype(np.uint8)
    forest, expected = [], np.zeros(200)
    for features in ([0, 1, 2], [0, 1, 3], [0, 1], [0, 4, 3]):
        leaf_values = rng.normal(size=1 << len(features))
        forest.append(
            Tree([(feature, 1) for feature in features], leaf_values.tolist(), [])
        )
        expected += leaf_values[
            2 ** np.arange(len(features))[::-1] @ (bins[features] > 1)
        ]
    margin = Ensemble([], 0.0, forest).add_trees(
        bins.view(AccessTrackingArray), np.zeros(200)
    )
    assert np.array_equal(margin, expected)
    assert accessed_features == [0, 1, 2, 3, 4, 3]
