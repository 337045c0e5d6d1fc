"""Planar geometry over `struct<kind, paths>` columns, where x is longitude and y is latitude.

Each path is a point, line or ring. The formulas are written in SQL for readability, so these
functions take column names.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

GEOMETRY_TYPE = "struct<kind:string,paths:array<array<struct<x:double,y:double>>>>"


class Box(NamedTuple):
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def contains(self, lat: str, lon: str) -> Column:
        """Check whether the point is in the box; null coordinates follow SQL null semantics."""
        return col(lon).between(self.west, self.east) & col(lat).between(
            self.south, self.north
        )


def _non_empty_paths_sql(geom: str) -> str:
    return f"filter({geom}.paths, path -> size(path) > 0)"


def _is_finite_sql(vertex: str) -> str:
    return f"coalesce(abs({vertex}.x) + abs({vertex}.y) < double('inf'), false)"


def is_complete(geom: str) -> Column:
    """Check that the geometry is non-empty and every vertex has finite coordinates."""
    return expr(
        f"exists({geom}.paths, path -> size(path) > 0)"
        f" AND forall(flatten({_non_empty_paths_sql(geom)}), v -> {_is_finite_sql('v')})"
    )


def first_vertex(geom: str) -> Column:
    """Return the first vertex as `struct<x, y>` if both coordinates are finite, otherwise null."""
    vertex = f"get(get({_non_empty_paths_sql(geom)}, 0), 0)"
    return expr(f"CASE WHEN {_is_finite_sql(vertex)} THEN {vertex} END")


def _vertex_pairs(geom: str, start_vertices: str, next_index: str) -> Column:
    return expr(
        f"""
        flatten(transform({_non_empty_paths_sql(geom)}, path -> transform({start_vertices}, (v, i) -> named_struct(
            'x1', v.x, 'y1', v.y, 'x2', path[{next_index}].x, 'y2', path[{next_index}].y))))"""
    )


def segments(geom: str) -> Column:
    """Split lines into `struct<x1, y1, x2, y2>` segments (zero-length for a single vertex)."""
    start_vertices = "slice(path, 1, greatest(size(path) - 1, 1))"
    return _vertex_pairs(geom, start_vertices, "least(i + 1, size(path) - 1)")


def ring_edges(geom: str) -> Column:
    """Return the `struct<x1, y1, x2, y2>` edges of all rings, treating each ring as closed."""
    return _vertex_pairs(geom, "path", "(i + 1) % size(path)")


def _weighted_centroid(edges: str, weight_template: str, num_vertices: int) -> Column:
    """Compute the weighted centroid of segments, or of a triangle fan from the first vertex.

    Coordinates are relative to the first vertex to avoid precision loss for small shapes far from
    the origin. Falls back to that vertex when the weights cancel out.
    """
    x0, y0 = f"{edges}[0].x1", f"{edges}[0].y1"
    return expr(f"""
        aggregate(
            transform({edges}, e -> named_struct(
                'w', {weight_template.format(x0=x0, y0=y0)},
                'x', ((e.x1 - {x0}) + (e.x2 - {x0})) / {num_vertices},
                'y', ((e.y1 - {y0}) + (e.y2 - {y0})) / {num_vertices})),
            named_struct('w', 0D, 'gross', 0D, 'x', 0D, 'y', 0D),
            (total, e) -> named_struct(
                'w', total.w + e.w, 'gross', total.gross + abs(e.w),
                'x', total.x + e.w * e.x, 'y', total.y + e.w * e.y),
            total -> if(
                abs(total.w) > 1e-12 * total.gross,
                named_struct('x', {x0} + total.x / total.w, 'y', {y0} + total.y / total.w),
                named_struct('x', get({edges}, 0).x1, 'y', get({edges}, 0).y1)))""")


def line_centroid(line_segments: str) -> Column:
    """Compute the length-weighted centroid of a `segments` column as `struct<x, y>`."""
    return _weighted_centroid(
        line_segments, "sqrt(pow(e.x2 - e.x1, 2) + pow(e.y2 - e.y1, 2))", 2
    )


def area_centroid(edges: str) -> Column:
    """Compute the area centroid of a `ring_edges` column; clockwise rings have negative area."""
    signed_area = "(e.x1 - {x0}) * (e.y2 - {y0}) - (e.x2 - {x0}) * (e.y1 - {y0})"
    return _weighted_centroid(edges, signed_area, 3)


def _cross_product_sql(x: str, y: str) -> str:
    """Build cross product SQL: positive if the point is left of edge `e`, zero if collinear."""
    return f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"


def intersects_box(line_segments: str, box: Box) -> Column:
    """Check whether any of the `segments` intersects the box, even with no vertex inside it.

    A segment intersects if the extents overlap and the box is not entirely on one side of it.
    """
    west, south, east, north = (f"({bound!r}D)" for bound in box)
    cross_products = ", ".join(
        _cross_product_sql(x, y) for x in (west, east) for y in (south, north)
    )
    return expr(f"""
        exists({line_segments}, e ->
            least(e.x1, e.x2) <= {east} AND greatest(e.x1, e.x2) >= {west}
            AND least(e.y1, e.y2) <= {north} AND greatest(e.y1, e.y2) >= {south}
            AND least({cross_products}) <= 0 AND greatest({cross_products}) >= 0)""")


def contains_point(edges: str, x: str, y: str) -> Column:
    """Run a point-in-polygon test on `ring_edges` using eastward ray casting (even-odd rule).

    Boundary points count as outside: they set the parity to null, which propagates to the end.
    """
    cross_product = _cross_product_sql(x, y)
    return expr(f"""
        aggregate({edges}, false, (inside, e) -> CASE
            WHEN ({y} < e.y1 AND {y} < e.y2) OR ({y} > e.y1 AND {y} > e.y2) THEN inside
            WHEN {cross_product} = 0 AND {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2) THEN NULL
            WHEN (e.y1 > {y}) != (e.y2 > {y}) AND ({cross_product} > 0) = (e.y2 > e.y1) THEN NOT inside
            ELSE inside END) IS TRUE""")
