"""Connected components of grid cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from riskmesh.functions import hexgrid
from riskmesh.operators.joins import lookup_join
from riskmesh.sources.scratch import materialize, materialize_observed

# Log2 of the side length, in cells, of each nested block. The last one spans the whole grid.
BLOCK_BITS = (8, 12, 15, hexgrid.AXIS_BITS)


def with_zone(cells: DataFrame, cell_col: str) -> DataFrame:
    """Add `zone` to distinct cells: the lowest cell number in each cell's connected component.

    Edges are first resolved within blocks of 256 by 256 cells. Each later step uses larger blocks
    but processes only the edges that cross the boundaries of the smaller ones. A task's input is
    thus bounded by the grid, and the number of steps is independent of component diameter.
    """
    zones = cells.withColumn("zone", col(cell_col))
    forward_offsets = [offset for offset in hexgrid.NEIGHBOUR_OFFSETS if offset > 0]
    src, dst = col("one"), col("other")
    common_block_bits = coalesce(
        *(
            when(
                hexgrid.spatial_block_key(src, n) == hexgrid.spatial_block_key(dst, n),
                n,
            )
            for n in BLOCK_BITS
        )
    )
    edges, metrics = materialize_observed(
        cells.select(
            col(cell_col).alias("one"), explode(lit(forward_offsets)).alias("offset")
        )
        .select(src, (src + col("offset")).alias("other"))
        .join(cells.select(col(cell_col).alias("other")), "other", "left_semi")
        .withColumn("bits", common_block_bits),
        "collect_set(bits) AS bits",
    )
    for step, bits in enumerate(sorted(metrics["bits"])):
        block_edges = edges.filter(col("bits") == bits).withColumn(
            "block", hexgrid.spatial_block_key(src, bits)
        )
        for endpoint in ("one", "other") if step else ():
            zone_lookup = zones.select(col(cell_col).alias(endpoint), "zone")
            block_edges = (
                block_edges.join(zone_lookup, endpoint)
                .drop(endpoint)
                .withColumnRenamed("zone", endpoint)
            )
        zone_mapping = block_edges.groupBy("block").applyInArrow(
            _find_connected_components, "zone bigint, merged bigint"
        )
        zones = lookup_join(zones, materialize(zone_mapping), ["zone"])
        zones = materialize(
            zones.withColumn("zone", coalesce("merged", "zone")).drop("merged")
        )
    return zones


def _find_connected_components(links: pa.Table) -> pa.Table:
    """Map each zone in a block to the lowest connected zone, using hooking and pointer jumping."""
    endpoints = np.concatenate([links["one"].to_numpy(), links["other"].to_numpy()])
    zones, endpoints = np.unique(endpoints, return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(zones))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"zone": zones, "merged": zones[root]})
