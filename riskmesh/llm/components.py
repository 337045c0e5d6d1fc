"""Connected components, computed in memory within a task or distributed over a whole graph."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskmesh.operators.joins import lookup_join
from riskmesh.sources.scratch import materialize, materialize_observed

_EDGE_BATCH_SIZE = 1 << 20


def find_component_roots(n_nodes: int, pairs: Iterable[np.ndarray]) -> np.ndarray:
    """Return the smallest node index in each node's component, given `pairs` as edges."""
    roots = np.arange(n_nodes)
    for batch in _batch_pairs(pairs, _EDGE_BATCH_SIZE):
        roots = _union_components(roots, *batch)
    return roots


def connected_components(
    edges: DataFrame, batch_size: int = _EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each node to its component's smallest node, given edges from `node` to a `lower` node.

    Large-star and small-star steps alternate (Kiveris et al., 2014). They never add edges, and a
    chain of n nodes takes about log n steps. Before each pair of steps, tasks merge components
    locally in batches of `batch_size` edges. A component's smallest node has no output row.
    """

    def merge_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _batch_pairs(
            (np.array(batch.columns) for batch in batches), batch_size
        ):
            nodes, endpoints = np.unique(pairs, return_inverse=True)
            roots = nodes[_union_components(np.arange(len(nodes)), *endpoints)]
            yield pa.record_batch({"node": nodes, "lower": roots}).filter(
                nodes != roots
            )

    while True:
        edges, metrics = materialize_observed(edges.distinct(), "count(*) AS links")
        edges = edges.coalesce(metrics["links"] // batch_size + 1)
        edges = materialize(
            edges.mapInArrow(merge_locally, "node bigint, lower bigint")
        )
        endpoints = edges.selectExpr(
            "stack(2, node, lower, lower, NULL) AS (node, lower)"
        )
        # The graph has converged to stars once every node with a lower neighbour has degree 1.
        min_neighbours, metrics = materialize_observed(
            endpoints.groupBy("node")
            .agg(F.min("lower").alias("least"), count("*").alias("degree"))
            .filter("least IS NOT NULL AND degree > 1")
            .drop("degree"),
            "count(*) AS unsettled",
        )
        if not metrics["unsettled"]:
            return edges
        large_star = lookup_join(
            edges, min_neighbours.withColumnRenamed("node", "lower"), ["lower"]
        )
        large_star = materialize(
            large_star.selectExpr("node", "coalesce(least, lower) AS lower")
        )
        min_neighbours = materialize(
            large_star.groupBy("node").agg(F.min("lower").alias("least"))
        )
        small_star = lookup_join(large_star, min_neighbours, ["node"], "inner").filter(
            "lower != least"
        )
        edges = min_neighbours.union(small_star.select("lower", "least")).toDF(
            "node", "lower"
        )


def _batch_pairs(pairs: Iterable[np.ndarray], batch_size: int) -> Iterator[np.ndarray]:
    """Rebatch arrays of pairs, one pair per column, into arrays of at most `batch_size` pairs."""
    buffer, n_buffered = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered > batch_size:
            *batches, rest = np.hsplit(
                np.hstack(buffer), range(batch_size, n_buffered, batch_size)
            )
            yield from batches
            buffer, n_buffered = [rest], rest.shape[1]
    if buffer:
        yield np.hstack(buffer)


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
