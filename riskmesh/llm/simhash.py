"""Near-duplicate detection using SimHash (Charikar, 2002) and vantage-point trees.

The top levels of each tree partition the distinct fingerprints into shards that overlap at their
boundaries, and each shard builds its subtree in its own task. No close pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskmesh.llm import vantage_trees
from riskmesh.llm.components import connected_components, find_component_roots
from riskmesh.llm.corpus import (
    map_texts,
    deduplicate_by_id,
    iter_text_segments,
    select_texts,
)
from riskmesh.operators.joins import lookup_join
from riskmesh.sources.scratch import materialize, materialize_observed

SHINGLE_SEED = 42
SMALLEST_SHARD, LARGEST_SHARD = 1 << 13, 1 << 21

# Shard boundaries are fitted on a sample, which affects shard balance but not the result.
_SAMPLES_PER_SHARD = 64
_MAX_SAMPLE_SIZE = 1 << 20


def simhash(text: str, shingle_words: int) -> int:
    """Return the bitwise majority of the word shingles' XXH64 hashes, as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words hashes to zero.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for segment in iter_text_segments(text):
        words += segment.encode().lower().split()
        shingles = zip(*(words[start:] for start in range(shingle_words)))
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
        del words[: len(bits)]
    if words and not num_shingles:
        return simhash(text, len(words))
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the minimum id in the connected component.

    Fingerprints share an edge if their Hamming distance is at most `max_distance`. They are
    deduplicated before the search and each shard emits only a spanning forest, so duplicates add no
    pairs. `shard_rows` defaults to the number of fingerprints per core, clamped to fixed bounds.

    Null texts are treated as empty, and texts without words form one group. Rows with a null id are
    dropped, and duplicate ids keep the text that sorts first. Extra columns are ignored.
    """

    def iter_spanning_edges(
        num_nodes: int, pairs: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        roots = find_component_roots(num_nodes, pairs)
        non_roots = np.flatnonzero(roots != np.arange(num_nodes))
        yield np.stack([roots[non_roots], non_roots])

    fingerprints = _compute_fingerprints(documents, shingle_words)
    nodes, edges = _build_similarity_graph(
        fingerprints, max_distance, shard_rows, iter_spanning_edges
    )
    # Omit singleton documents to keep the lookup table small.
    groups = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .filter("documents > 1 OR lower IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(lower, node) AS component_id")
    )
    return lookup_join(fingerprints, groups, ["fingerprint"]).selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def find_near_duplicate_pairs(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return every close pair of distinct fingerprints, as `doc_id` and a greater `other_id`.

    Fingerprints are identified by minimum `doc_id`. See `find_near_duplicate_groups` for details.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    _, edges = _build_similarity_graph(
        fingerprints, max_distance, shard_rows, lambda _, pairs: pairs
    )
    return edges.selectExpr("lower AS doc_id", "node AS other_id").distinct()


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def hash_batch(texts: pa.Array) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in texts.to_pylist()]]

    texts = select_texts(deduplicate_by_id(documents))
    return materialize(map_texts(texts, hash_batch, "fingerprint bigint"))


def _build_similarity_graph(
    fingerprints: DataFrame,
    max_distance: int,
    shard_rows: int | None,
    make_edges: Callable,
) -> tuple[DataFrame, DataFrame]:
    """Return distinct fingerprints as nodes, and the edges `make_edges` builds from shard pairs."""
    nodes, metrics = materialize_observed(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("documents")
        ),
        "count(*) AS rows",
    )
    if shard_rows is None:
        rows_per_core = (
            metrics["rows"] // fingerprints.sparkSession.sparkContext.defaultParallelism
        )
        shard_rows = min(max(rows_per_core, SMALLEST_SHARD), LARGEST_SHARD)

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches).sort_by("node")
        node_ids = shard["node"].to_numpy()
        half = shard["half"][0].as_py()
        pairs = vantage_trees.find_close_pairs(
            _to_fingerprint_array(shard), half, max_distance
        )
        for lower, higher in make_edges(len(node_ids), pairs):
            yield pa.record_batch({"node": node_ids[higher], "lower": node_ids[lower]})

    shards = _assign_shards(nodes, metrics["rows"], max_distance, shard_rows)
    edges = shards.groupBy("half", "leaf").applyInArrow(
        search_shard, "node bigint, lower bigint"
    )
    return nodes, edges


def _assign_shards(
    nodes: DataFrame, num_rows: int, max_distance: int, shard_rows: int
) -> DataFrame:
    """Replicate each fingerprint to every shard that needs it, keyed by `half` and `leaf`."""
    fraction = min(
        _SAMPLES_PER_SHARD / shard_rows, _MAX_SAMPLE_SIZE / max(num_rows, 1), 0.5
    )
    sample = np.empty(0, np.uint64)
    if num_rows > shard_rows:
        sample = _to_fingerprint_array(
            nodes.select("fingerprint").sample(fraction=fraction, seed=1).toArrow()
        )
    leaf_size = max(1, round(fraction * shard_rows))
    trees = [
        vantage_trees.fit_tree(sample, half, max_distance, leaf_size) for half in (0, 1)
    ]

    def route_to_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half, tree in enumerate(trees):
                for indices, leaves in vantage_trees.route_to_leaves(
                    tree, _to_fingerprint_array(batch)
                ):
                    routed = batch.take(indices).append_column("leaf", pa.array(leaves))
                    yield routed.append_column(
                        "half", pa.array(np.full_like(leaves, half))
                    )

    schema = "node bigint, fingerprint bigint, leaf int, half int"
    return nodes.select("node", "fingerprint").mapInArrow(route_to_shards, schema)


def _to_fingerprint_array(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
