"""Build crime maps at multiple grid resolutions for zoomable map viewers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from riskmesh.functions import hexgrid, text
from riskmesh.plans import reports as report_plans
from riskmesh.plans.geocoding import (
    GEOCODE_INPUT_COLUMNS,
    GPS,
    Geocoder,
    geocode_and_drop_unmatched,
    with_geocode_inputs,
)
from riskmesh.plans.mesh import AREA, Mesh, index_boundaries
from riskmesh.session import run_concurrently
from riskmesh.sources.lake import Lake
from riskmesh.sources.scratch import materialize

ZOOM_LEVELS = "zoom_levels"
RESOLUTIONS = (8, 9, 10)


def build_zoom_levels(
    reports: DataFrame,
    faces: DataFrame,
    census: DataFrame,
    shapes: DataFrame,
    lake: Lake,
    resolutions: Sequence[int] = RESOLUTIONS,
) -> DataFrame:
    """Write area names, face counts and crime totals for each non-empty cell, by resolution.

    Hexagons do not nest, so each resolution builds its own mesh and geocodes addresses separately.
    Reports are parsed and aggregated only once, and street faces are located only once.
    """
    resolutions = sorted(set(resolutions))
    (fixes, addresses), meshes = run_concurrently(
        lake.spark,
        lambda: _aggregate_reports(reports, resolutions),
        lambda: _build_meshes(faces, census, shapes, resolutions),
    )
    tasks = (
        partial(_build_crime_map, fixes, addresses, *level)
        for level in zip(meshes, resolutions)
    )
    crime_maps = reduce(DataFrame.union, run_concurrently(lake.spark, *tasks))
    return lake.write(ZOOM_LEVELS, crime_maps, ["resolution"])


def _gps_cell_column(resolution: int) -> str:
    return f"gps_cell_{resolution}"


def _aggregate_reports(
    reports: DataFrame, resolutions: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Pre-aggregate report counts and severity for all resolutions into `(fixes, addresses)`.

    Reports with a GPS fix are grouped by their cell at every resolution, and the rest by address.
    """
    has_gps = isnotnull("cell_number")
    gps_cells = {
        _gps_cell_column(resolution): when(
            has_gps, hexgrid.latlon_to_cell_number("lat", "lon", resolution)
        )
        for resolution in resolutions
    }
    totals = materialize(
        report_plans.with_offence(with_geocode_inputs(reports))
        .withColumns(gps_cells)
        .groupBy(*gps_cells, *GEOCODE_INPUT_COLUMNS)
        .agg(expr("count(*) AS reports"), expr("sum(severity) AS severity"))
    )
    # Materialize once here so that each resolution's geocoder does not write its own copy.
    addresses = materialize(totals.filter(~has_gps).drop(*gps_cells))
    return totals.filter(has_gps), addresses


def _build_meshes(
    faces: DataFrame, census: DataFrame, shapes: DataFrame, resolutions: Sequence[int]
) -> list[Mesh]:
    """Build one mesh per resolution. Only the first reads the raw faces and census data."""
    first_resolution, *other_resolutions = resolutions
    mesh = Mesh.build(faces, census, shapes, first_resolution)
    if not other_resolutions:
        return [mesh]
    boundaries = index_boundaries(shapes)
    regrid_tasks = (
        partial(mesh.regrid, resolution, boundaries) for resolution in other_resolutions
    )
    return [mesh, *run_concurrently(faces.sparkSession, *regrid_tasks)]


def _build_crime_map(
    fixes: DataFrame, addresses: DataFrame, mesh: Mesh, resolution: int
) -> DataFrame:
    address_matches = geocode_and_drop_unmatched(
        addresses, Geocoder.build(mesh.streets())
    )
    gps_matches = geocode_and_drop_unmatched(
        fixes.withColumn("cell_number", col(_gps_cell_column(resolution))), None
    )
    geocoded = address_matches.union(gps_matches.select(*address_matches.columns))
    crime_totals = geocoded.groupBy("cell").agg(
        expr("sum(reports) AS incidents"),
        expr(f"sum(if(match_stage = '{GPS}', 0, reports)) AS by_address"),
        expr("sum(severity) AS severity_sum"),
    )
    cells = mesh.cells.select("cell", *AREA, "faces").join(crime_totals, "cell", "full")
    return (
        cells.fillna(0)
        .fillna(text.UNKNOWN)
        .select(lit(resolution).alias("resolution"), "*")
    )
