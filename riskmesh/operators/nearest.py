"""Exact nearest-neighbour join of points to segments, at any distance.

Segments are indexed in a tree of bounding boxes with up to sixteen children per node. Points are
grouped into small grid patches. Each patch traverses the tree top-down, with one equi-join per
level, pruning boxes that cannot contain the nearest segment of any of its points. Distances are
then computed only to the patch's candidate segments, so a remote point costs little more than a
nearby one, and a dense patch traverses the tree only once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from riskmesh.operators.frames import repartition_small_scan
from riskmesh.operators.joins import get_broadcast_threshold, lookup_join, salted_join
from riskmesh.session import run_concurrently
from riskmesh.sources.scratch import materialize, materialize_observed

# A box at level n groups the segments whose midpoints fall in the same square of side 4**n metres.
_LEVELS = range(14)
_SEGMENT_LEVEL = _ROOT = -1
_HALF_WORLD_M = 3e7

# Traversal starts at a level with at most this many boxes, and ends at one with at most this many
# segments per box.
_TARGET_CANDIDATES = 48

# Patches are squares at this level, or at a finer one if any box there has too many segments.
_PATCH_LEVEL = 4
_MAX_CANDIDATES = 1000

_ROW_BYTES = 64
_PATCH = ("patch_x", "patch_y")
_PATCH_EXTENT = ("west", "east", "south", "north", "least_stretch", "most_stretch")
_CORNERS = ("x1", "y1", "x2", "y2")


class _SpatialIndex(NamedTuple):
    nodes: DataFrame
    rows_per_level: dict[int, int]
    patch_m: int


def nearest_segment(
    points: DataFrame, segments: DataFrame, max_distance_m: float | None = None
) -> DataFrame:
    """Add the `distance_m` and `target` of the nearest segment to each distinct point.

    Points have `x` and `y` in metres, and `stretch`, the scale factor for east-west distances at
    that point. Segments have `x1`, `y1`, `x2`, `y2` and a bigint `target`; ties go to the lowest
    `target`. Both columns are null if there are no segments, or none within `max_distance_m`.
    """
    points, index = run_concurrently(
        points.sparkSession,
        lambda: materialize(points),
        lambda: _build_spatial_index(segments),
    )
    keyed_points = points.selectExpr(
        "*", *(f"floor({axis} / {index.patch_m}) AS patch_{axis}" for axis in "xy")
    )
    radius_sql = (
        "double('inf')" if max_distance_m is None else f"double({max_distance_m!r})"
    )
    candidates = lookup_join(
        keyed_points,
        materialize(_find_candidate_segments(keyed_points, index, radius_sql)),
        _PATCH,
    )
    nearest = expr(
        f"min(struct(distance_m, target)) FILTER (WHERE distance_m <= {radius_sql})"
    )
    return (
        _with_distance(candidates)
        .groupBy(*points.columns)
        .agg(nearest.alias("nearest"))
        .select(*points.columns, "nearest.*")
    )


def _with_distance(pairs: DataFrame) -> DataFrame:
    """Add `distance_m` from each point to the closest point on its paired segment."""
    start_offset = ("(x1 - x) * stretch AS ax", "y1 - y AS ay")
    direction = ("(x2 - x1) * stretch AS dx", "y2 - y1 AS dy")
    projection = (
        "least(1, greatest(0, try_divide(-(ax * dx + ay * dy), dx * dx + dy * dy)))"
    )
    return (
        pairs.selectExpr("*", *start_offset, *direction)
        .selectExpr("*", f"{projection} AS along")
        .selectExpr(
            "*", "sqrt(pow(ax + along * dx, 2) + pow(ay + along * dy, 2)) AS distance_m"
        )
    )


def _box_id(level: str) -> str:
    x, y = (f"shiftright({axis}, 2 * ({level}))" for axis in ("box_x", "box_y"))
    return f"shiftleft(bigint({level}), 56) + shiftleft({x}, 28) + {y}"


def _finest_box_sql(axis: str) -> str:
    shifted_midpoint = f"({axis}1 + {axis}2) / 2 + {_HALF_WORLD_M}"
    return f"floor(least(greatest({shifted_midpoint}, 0), {2 * _HALF_WORLD_M})) AS box_{axis}"


def _build_spatial_index(segments: DataFrame) -> _SpatialIndex:
    """Build the bounding box tree. Boxes enclose whole segments, so long ones need no splitting."""
    distinct_segments = materialize(
        segments.groupBy(*_CORNERS)
        .agg(F.min("target").alias("target"))
        .selectExpr("*", _finest_box_sql("x"), _finest_box_sql("y"))
    )
    boxes, metrics = materialize_observed(
        distinct_segments.selectExpr(
            "*", f"explode(sequence(0, {_LEVELS[-1]})) AS level"
        )
        .selectExpr(
            "*", f"{_box_id('level + 1')} AS parent", f"{_box_id('level')} AS id"
        )
        .groupBy("level", "parent", "id")
        .agg(
            expr("min(least(x1, x2)) AS x1"),
            expr("min(least(y1, y2)) AS y1"),
            expr("max(greatest(x1, x2)) AS x2"),
            expr("max(greatest(y1, y2)) AS y2"),
            expr("count(*) AS members"),
        ),
        *(f"count_if(level = {n}) AS boxes_{n}" for n in _LEVELS),
        *(
            f"coalesce(max(if(level = {n}, members, 0)), 0) AS fullest_{n}"
            for n in _LEVELS
        ),
    )

    def find_coarsest_level(max_segments: int, max_level: int) -> int:
        return max(
            (
                n
                for n in range(max_level + 1)
                if metrics[f"fullest_{n}"] <= max_segments
            ),
            default=0,
        )

    top_level = min(n for n in _LEVELS if metrics[f"boxes_{n}"] <= _TARGET_CANDIDATES)
    bottom_level = find_coarsest_level(_TARGET_CANDIDATES, max_level=top_level)
    boxes = boxes.selectExpr(
        "level", f"if(level = {top_level}, {_ROOT}, parent) parent", "id", *_CORNERS
    )
    leaves = distinct_segments.selectExpr(
        str(_SEGMENT_LEVEL), _box_id(str(bottom_level)), "target", *_CORNERS
    )
    rows_per_level = {
        n: metrics[f"boxes_{n}"] for n in range(top_level, bottom_level - 1, -1)
    }
    # The coarsest level has a single box containing every segment.
    rows_per_level[_SEGMENT_LEVEL] = metrics[f"fullest_{_LEVELS[-1]}"]
    return _SpatialIndex(
        boxes.union(leaves),
        rows_per_level,
        4 ** find_coarsest_level(_MAX_CANDIDATES, max_level=_PATCH_LEVEL),
    )


def _find_candidate_segments(
    points: DataFrame, index: _SpatialIndex, radius_sql: str
) -> DataFrame:
    """Return, for each patch, every segment that could be the nearest to one of its points."""
    candidates = (
        repartition_small_scan(points, *_PATCH, fan_out=4)
        .groupBy(*_PATCH)
        .agg(
            *(
                agg_fn(name)
                for name in ("x", "y", "stretch")
                for agg_fn in (F.min, F.max)
            )
        )
        .toDF(*_PATCH, *_PATCH_EXTENT)
        .selectExpr("*", f"explode(array({_ROOT}L)) AS id")
    )
    for level, row_count in index.rows_per_level.items():
        parents = candidates.selectExpr(*_PATCH, *_PATCH_EXTENT, "id AS parent")
        children = index.nodes.filter(f"level = {level}")
        if row_count * _ROW_BYTES <= get_broadcast_threshold(points.sparkSession):
            candidates = parents.join(broadcast(children), "parent")
        else:
            candidates = salted_join(
                materialize(parents), children, ["parent"], "inner"
            )
        candidates = _prune_candidates(candidates, radius_sql)
    return candidates.selectExpr(*_PATCH, *_CORNERS, "id AS target")


def _prune_candidates(pairs: DataFrame, radius_sql: str) -> DataFrame:
    """Drop boxes whose distance lower bound exceeds the radius or the patch's best upper bound.

    A minimum bounding box touches a segment on each of its four sides, so the far end of its
    nearer side gives an upper bound on the distance to that segment.
    """
    min_dx = (
        "greatest(0, least(x1, x2) - east, west - greatest(x1, x2)) * least_stretch"
    )
    min_dy = "greatest(0, least(y1, y2) - north, south - greatest(y1, y2))"
    max_dx = ", ".join(
        f"greatest({x} - west, east - {x}) * most_stretch" for x in ("x1", "x2")
    )
    max_dy = ", ".join(f"greatest({y} - south, north - {y})" for y in ("y1", "y2"))
    upper_bound = f"""sqrt(least(
        pow(least({max_dx}), 2) + pow(greatest({max_dy}), 2),
        pow(greatest({max_dx}), 2) + pow(least({max_dy}), 2)))"""
    return (
        pairs.selectExpr(
            "*", f"sqrt(pow({min_dx}, 2) + pow({min_dy}, 2)) - 1e-6 AS at_least"
        )
        .filter(f"at_least <= {radius_sql}")
        .selectExpr(
            "*", f"min({upper_bound}) OVER (PARTITION BY patch_x, patch_y) AS assured"
        )
        .filter("at_least <= assured")
    )
