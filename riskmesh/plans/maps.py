"""Clip and profile OpenStreetMap extracts, and select highways and points of interest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    expr,
    inline,
    sort_array,
    xxhash64,
)

from riskmesh.functions import geometry
from riskmesh.functions.geometry import Box
from riskmesh.functions.hexgrid import EARTH_RADIUS_M
from riskmesh.operators.frames import filter_without_pushdown
from riskmesh.operators.joins import lookup_join
from riskmesh.operators.nearest import nearest_segment
from riskmesh.sources.lake import Lake
from riskmesh.sources.scratch import materialize

CLIPPED_NODES = "clipped_nodes"
CLIPPED_WAYS = "clipped_way_nodes"

# The state's bounding box, and a padded version for clipping extracts.
STATE_BOX = Box(west=-53.1, south=-25.3, east=-44.1, north=-19.7)
CLIP_BOX = Box(west=-53.15, south=-25.35, east=-44.10, north=-19.70)

# Road classes treated as highways, and point-of-interest classes relevant to crime.
HIGHWAY_CLASSES = ("motorway", "trunk", "primary")
POI_CLASSES = ("police", "hospital", "bar", "bank", "fuel")


def clip_extract(
    nodes: DataFrame, way_nodes: DataFrame, lake: Lake, bbox: Box = CLIP_BOX
) -> tuple[DataFrame, DataFrame]:
    """Write the nodes in `bbox` and the complete ways that use them; return `(nodes, way_nodes)`.

    The output keeps the input grain of one row per way node, so ways are never aggregated.
    """
    is_inside = bbox.contains("lat", "lon")
    inside_node_ids = nodes.filter(is_inside).select("node_id")
    matched_way_ids = lookup_join(
        way_nodes, inside_node_ids, ["node_id"], "left_semi"
    ).select("way_id")
    clipped_ways = lookup_join(
        way_nodes, materialize(matched_way_ids.distinct()), ["way_id"], "left_semi"
    )
    clipped_ways = lake.write(CLIPPED_WAYS, clipped_ways.select(way_nodes.columns))
    referenced_outside_nodes = nodes.filter(~is_inside.eqNullSafe(True)).join(
        clipped_ways.groupBy("node_id").count(), "node_id"
    )
    clipped_nodes = nodes.filter(is_inside).unionByName(
        referenced_outside_nodes.drop("count")
    )
    return lake.write(CLIPPED_NODES, clipped_nodes), clipped_ways


def list_elements(nodes: DataFrame, way_nodes: DataFrame) -> DataFrame:
    """List elements as map tools do: one row per node, and one per way with its ordered node IDs."""
    ways = way_nodes.groupBy("way_id").agg(
        expr("sort_array(collect_list(struct(seq, node_id))).node_id AS node_ids")
    )
    return nodes.selectExpr(
        "'node' AS element", "node_id AS element_id", "lat", "lon"
    ).unionByName(
        ways.selectExpr("'way' AS element", "way_id AS element_id", "node_ids"),
        allowMissingColumns=True,
    )


def describe_columns(df: DataFrame) -> list[Row]:
    """Return the name and data type of each column."""
    return [Row(name=name, type=dtype) for name, dtype in df.dtypes]


def profile_features(features: DataFrame, max_examples: int = 10) -> DataFrame:
    """Count rows per geometry type and sample their unstructured tags.

    If there is no geometry column, only the total is returned.
    """
    kind_expr = (
        "coalesce(geom.kind, 'NONE')" if "geom" in features.columns else "'TOTAL'"
    )
    tags_expr = "other_tags" if "other_tags" in features.columns else "string(NULL)"
    projected = features.selectExpr(f"{kind_expr} AS kind", f"{tags_expr} AS tags")
    counts = projected.groupBy("kind").agg(
        count("*").alias("features"), count("tags").alias("with_other_tags")
    )
    # Spark applies a limit on `row_number` in each map task, so only the examples are shuffled.
    row_number = F.row_number().over(
        Window.partitionBy("kind").orderBy(xxhash64("tags"))
    )
    sampled_tags = (
        projected.filter("tags IS NOT NULL")
        .withColumn("place", row_number)
        .filter(col("place") <= max_examples)
        .groupBy("kind")
        .agg(sort_array(collect_list("tags")).alias("examples"))
    )
    return counts.join(sampled_tags, "kind", "left").withColumn(
        "examples", coalesce("examples", array())
    )


def select_highways(
    features: DataFrame, bbox: Box = STATE_BOX, classes: Sequence[str] = HIGHWAY_CLASSES
) -> DataFrame:
    """Return the lines tagged as highways that intersect `bbox`, without clipping them."""
    is_highway = exists(
        "all_tags", lambda tag: (tag["key"] == "highway") & tag["value"].isin(*classes)
    )
    lines = features.filter("feature_type = 'lines'").filter(is_highway)
    lines = lines.withColumn("pieces", geometry.segments("geom"))
    intersects_bbox = geometry.is_complete("geom") & geometry.intersects_box(
        "pieces", bbox
    )
    return filter_without_pushdown(lines, intersects_bbox).select("feature_id", "geom")


def points_of_interest(
    features: DataFrame, classes: Sequence[str] = POI_CLASSES
) -> DataFrame:
    """Return `feature_id`, `fclass`, `lat` and `lon` for non-empty points in the given classes."""
    return (
        features.filter(col("fclass").isin(*classes))
        .filter("geom.kind = 'POINT'")
        .withColumn("point", geometry.first_vertex("geom"))
        .filter("point IS NOT NULL")
        .selectExpr("feature_id", "fclass", "point.y AS lat", "point.x AS lon")
    )


def with_highway_distance(
    points: DataFrame, highways: DataFrame, max_distance_m: float | None = None
) -> DataFrame:
    """Add `distance_m` to the nearest highway, using a planar projection local to each point.

    The input points must be distinct.
    """

    def to_metres(degrees: str) -> str:
        return f"radians({degrees}) * {EARTH_RADIUS_M}D"

    projected_points = points.selectExpr(
        "*",
        f"{to_metres('lon')} AS x",
        f"{to_metres('lat')} AS y",
        "abs(cos(radians(lat))) AS stretch",
    )
    segments = highways.select(
        "feature_id", inline(geometry.segments("geom"))
    ).selectExpr(
        "feature_id AS target",
        *(f"{to_metres(coord)} AS {coord}" for coord in ("x1", "y1", "x2", "y2")),
    )
    return nearest_segment(projected_points, segments, max_distance_m).select(
        *points.columns, "distance_m"
    )
