"""Aggregation of events within a great-circle radius of each site.

Points are converted to 3D Cartesian coordinates and joined on a grid of cubes, which needs no
special handling at the poles or the antimeridian. Events are pre-aggregated into progressively
smaller cubes. A cube entirely within the radius contributes a single row and only boundary cubes
are subdivided, which avoids a cross join of events and sites in dense areas.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskmesh.functions.hexgrid import EARTH_RADIUS_M
from riskmesh.operators.joins import lookup_join
from riskmesh.session import run_concurrently
from riskmesh.sources.scratch import materialize, materialize_observed

_AXES = ("x", "y", "z")
_CUBE_KEYS = [f"cube_{axis}" for axis in _AXES]
_SITE_COLUMNS = ["lat", "lon", *(f"site_{axis}" for axis in _AXES)]

# Each iteration divides the cube side by this factor, until boundary cubes are sparse on average.
_CUBE_SUBDIVISIONS = 16
_SPARSE_CUBE_MAX_POINTS = 32


def sum_within_radius(
    sites: DataFrame, events: DataFrame, measures: Sequence[str], radius_m: float
) -> DataFrame:
    """For each site, sum every measure over the events within `radius_m`, defaulting to 0.

    Both DataFrames must have `lat` and `lon` columns.
    """
    chord_m = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    sum_exprs = [F.sum(name).alias(name) for name in measures]

    def build_radius_predicate(offset_template: str) -> str:
        squared_offsets = (
            f"pow({offset_template.format(a=axis)}, 2)" for axis in _AXES
        )
        return f"{' + '.join(squared_offsets)} <= {chord_m**2!r}D"

    is_in_radius = build_radius_predicate("{a} - site_{a}")
    is_intersecting = build_radius_predicate(
        "greatest(0, min_{a} - site_{a}, site_{a} - max_{a})"
    )
    is_contained = build_radius_predicate(
        "greatest(max_{a} - site_{a}, site_{a} - min_{a})"
    )

    points = _with_cartesian_coordinates(
        events.groupBy("lat", "lon").agg(*sum_exprs)
    ).drop("lat", "lon")
    points, pending_cubes = run_concurrently(
        sites.sparkSession,
        lambda: materialize(points),
        lambda: materialize(_find_candidate_cubes(sites, chord_m)),
    )
    partial_sums = []
    side_m = 2 * chord_m
    avg_points_per_cube = math.inf
    while avg_points_per_cube > _SPARSE_CUBE_MAX_POINTS:
        cube_totals = _aggregate_by_cube(points, sum_exprs, side_m / _CUBE_SUBDIVISIONS)
        candidates = lookup_join(
            _with_cube_keys(cube_totals, "min_", side_m),
            pending_cubes,
            _CUBE_KEYS,
            "inner",
        )
        candidates = candidates.filter(is_intersecting)
        side_m = side_m / _CUBE_SUBDIVISIONS
        partial_sums.append(candidates.filter(is_contained))
        boundary_cubes = _with_cube_keys(
            candidates.filter(f"NOT ({is_contained})"), "min_", side_m
        )
        pending_cubes, metrics = materialize_observed(
            boundary_cubes.select(*_CUBE_KEYS, *_SITE_COLUMNS, "spots"),
            "avg(spots) mean",
        )
        pending_cubes = pending_cubes.drop("spots")
        avg_points_per_cube = metrics["mean"] or 0
    partial_sums.append(
        lookup_join(
            _with_cube_keys(points, "", side_m), pending_cubes, _CUBE_KEYS, "inner"
        ).filter(is_in_radius)
    )

    combined_df = reduce(
        DataFrame.union, (df.select("lat", "lon", *measures) for df in partial_sums)
    )
    totals = materialize(combined_df.groupBy("lat", "lon").agg(*sum_exprs))
    return lookup_join(sites, totals, ["lat", "lon"]).fillna(0, list(measures))


def _with_cartesian_coordinates(points: DataFrame, prefix: str = "") -> DataFrame:
    xy_radius = f"{EARTH_RADIUS_M}D * cos(radians(lat))"
    return points.selectExpr(
        "*",
        f"{xy_radius} * cos(radians(lon)) AS {prefix}x",
        f"{xy_radius} * sin(radians(lon)) AS {prefix}y",
        f"{EARTH_RADIUS_M}D * sin(radians(lat)) AS {prefix}z",
    )


def _with_cube_keys(df: DataFrame, prefix: str, side_m: float) -> DataFrame:
    return df.withColumns(
        {f"cube_{a}": expr(f"floor({prefix}{a} / {side_m!r}D)") for a in _AXES}
    )


def _find_candidate_cubes(sites: DataFrame, chord_m: float) -> DataFrame:
    """Pair each distinct site with the cubes of side `2 * chord_m` its radius may intersect."""
    candidates = _with_cartesian_coordinates(
        sites.select("lat", "lon").distinct(), "site_"
    )
    for axis in _AXES:
        first, last = (
            f"floor((site_{axis} {sign} {chord_m!r}D) / {2 * chord_m!r}D)"
            for sign in "-+"
        )
        candidates = candidates.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cube_{axis}"
        )
    return candidates


def _aggregate_by_cube(points: DataFrame, sum_exprs: list, side_m: float) -> DataFrame:
    """Compute the measure totals, point count and bounding box of the points in each cube."""
    bounds = (
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in _AXES
    )
    return (
        _with_cube_keys(points, "", side_m)
        .groupBy(*_CUBE_KEYS)
        .agg(*sum_exprs, expr("count(*) spots"), *bounds)
    )
