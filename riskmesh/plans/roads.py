"""Score roads using the crime severity of the cells they cross."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    col,
    expr,
    flatten,
    forall,
)

from riskmesh.functions import geometry, hexgrid
from riskmesh.operators.crossings import length_per_cell
from riskmesh.operators.joins import lookup_join
from riskmesh.plans.features import LABEL
from riskmesh.session import run_concurrently
from riskmesh.sources.scratch import materialize

ROAD_SCORES = "road_scores"
MOTORIST = "MOTORISTA"

# Shorter segments barely intersect their cell, so they are ignored when selecting `worst_cell`.
MIN_SEGMENT_LENGTH_M = 1.0


def select_roads(features: DataFrame) -> DataFrame:
    """Select line features with a `highway` tag, non-empty geometry and only valid coordinates."""
    vertices = flatten(array_compact("geom.paths"))
    return features.filter("feature_type = 'lines'").filter(
        array_contains("all_tags.key", "highway")
        & geometry.is_complete("geom")
        & forall(
            vertices,
            lambda vertex: hexgrid.is_valid_coordinate(vertex["y"], vertex["x"]),
        )
    )


def score_roads(features: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute each road's total length, length exposed to crime against motorists, and severity.

    A cell's load is the total severity of those crimes. `mean_load` is its length-weighted mean.
    """
    cell_loads = (
        incidents.filter(col("feat_perfil_vitima") == MOTORIST)
        .groupBy(hexgrid.to_cell_number("cell").alias("cell_number"))
        .agg(F.sum(LABEL).alias("load"))
    )
    segments, cell_loads = run_concurrently(
        features.sparkSession,
        lambda: materialize(
            length_per_cell(select_roads(features), "feature_id", "geom")
        ),
        lambda: materialize(cell_loads),
    )
    candidate_filter = f"load > 0 AND length_m >= {MIN_SEGMENT_LENGTH_M}"
    worst_cell = expr(
        f"min_by(cell_number, struct(-load, cell_number)) FILTER (WHERE {candidate_filter})"
    )
    return (
        lookup_join(segments, cell_loads, ["cell_number"])
        .fillna(0, "load")
        .groupBy("feature_id")
        .agg(
            expr("sum(length_m) AS length_m"),
            expr("sum(if(load > 0, length_m, 0)) AS exposed_m"),
            expr("try_divide(sum(length_m * load), sum(length_m)) AS mean_load"),
            hexgrid.to_cell_id(worst_cell).alias("worst_cell"),
        )
    )
