"""Test SimHash fingerprints and vantage-point tree search against brute-force references."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from riskmesh.llm import vantage_trees
from riskmesh.llm.simhash import (
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
    simhash,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(
    points: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    return set(map(tuple, np.argwhere(is_close).tolist()))


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return random fingerprints, their near neighbours, and a dense cluster varying in one 32-bit half."""
    rng = np.random.default_rng(3)
    uniform = rng.integers(0, 2**64, 1500, np.uint64)
    flip_masks = np.uint64(1) << rng.integers(0, 64, (1500, 5), np.uint64)
    flip_masks = np.bitwise_xor.reduce(
        flip_masks * (rng.random(flip_masks.shape) < 0.6), axis=1
    )
    cluster = uniform[0] ^ np.arange(1024, dtype=np.uint64) << np.uint64(7)
    return rng.permutation(
        np.unique(np.concatenate([uniform, uniform ^ flip_masks, cluster]))
    )


@pytest.fixture(scope="module")
def edited() -> list[tuple[int, str | None]]:
    """Return synthetic rows with edge cases, exact duplicates and chains of single-word edits."""
    texts = [*EDGE_CASE_TEXTS[:-1], *[generate_text(80, 1)] * 40]
    for seed in range(6):
        words = generate_text(400, seed).split()
        for edit_index in range(40):
            words[edit_index * 7] = "changed"
            texts.append(" ".join(words))
    return [(i * 37 % 1009 - 50, text) for i, text in enumerate(texts)]


def test_simhash_matches_reference():
    for text in [
        *EDGE_CASE_TEXTS[1:],
        generate_text(3, 1),
        generate_text(4, 1),
        generate_text(500, 1),
    ]:
        assert simhash(text, 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_tree_search_over_overlapping_shards_finds_all_pairs(points, distance):
    actual_pairs = set()
    for half in (0, 1):
        tree = vantage_trees.fit_tree(points[::8], half, distance, leaf_size=100)
        point_indices, leaf_ids = map(
            np.concatenate, zip(*vantage_trees.route_to_leaves(tree, points))
        )
        assert len(set(leaf_ids)) > 3
        for leaf_id in set(leaf_ids):
            shard = np.sort(point_indices[leaf_ids == leaf_id])
            for pairs in vantage_trees.find_close_pairs(points[shard], half, distance):
                actual_pairs |= set(zip(*shard[pairs].tolist()))
    assert actual_pairs == brute_force_close_pairs(points, distance)


def test_tree_splits_dense_cluster_with_bounded_replication():
    uniform = np.random.default_rng(1).integers(0, 2**64, 1 << 17, np.uint64)
    cluster = uniform[0] ^ np.unique(uniform & np.uint64(0x0303_0303_0303_0303))
    all_points = np.random.default_rng(2).permutation(
        np.concatenate([uniform, cluster])
    )
    tree = vantage_trees.fit_tree(all_points[::32], 0, 3, leaf_size=10_000 // 32)
    _, leaf_ids = map(
        np.concatenate, zip(*vantage_trees.route_to_leaves(tree, all_points))
    )
    assert np.bincount(leaf_ids).max() < len(cluster) / 3
    assert len(leaf_ids) < 4 * len(all_points)


def test_groups_and_pairs_match_brute_force(spark, edited, either_join):
    rows = sorted(edited)
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    is_close = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    component_ids = np.array(ids)
    for _ in rows:
        component_ids = np.where(is_close, component_ids, component_ids.max()).min(
            axis=1
        )
    assert not is_close[np.arange(len(ids)), np.searchsorted(ids, component_ids)].all()

    docs_df = documents(spark, edited)
    expected = list(
        zip(ids, fingerprints.view(np.int64).tolist(), component_ids.tolist())
    )
    assert (
        sorted(find_near_duplicate_groups(docs_df, shard_rows=40).collect()) == expected
    )
    unique_idx = np.sort(np.unique(fingerprints, return_index=True)[1])
    pairs = [
        (ids[unique_idx[a]], ids[unique_idx[b]])
        for a, b in brute_force_close_pairs(fingerprints[unique_idx], 3)
    ]
    assert sorted(
        find_near_duplicate_pairs(docs_df, shard_rows=40).collect()
    ) == sorted(pairs)


def test_handles_empty_input_and_null_or_duplicate_ids(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    docs_df = documents(
        spark, [(None, ""), (5, None), (5, None), (7, " "), (7, "other words")]
    )
    assert sorted(find_near_duplicate_groups(docs_df).collect()) == [
        (5, 0, 5),
        (7, 0, 5),
    ]
