"""Spatial joins of crime reports to boundaries, highways, police stations and businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, when

from riskmesh.functions import dates, hexgrid, text
from riskmesh.operators.frames import repartition_small_scan
from riskmesh.operators.joins import lookup_join
from riskmesh.operators.nearest import nearest_segment
from riskmesh.operators.radius import sum_within_radius
from riskmesh.plans import businesses, maps
from riskmesh.plans import reports as report_plans
from riskmesh.plans.hotspots import cell_totals
from riskmesh.plans.mesh import index_boundaries
from riskmesh.session import run_concurrently
from riskmesh.sources.scratch import materialize

# Highway distance bands and their exclusive upper bounds in metres.
HIGHWAY_BANDS = {"under_100m": 100.0, "under_500m": 500.0, "under_2km": 2000.0}
FARTHEST_BAND = "far"


def label_by_boundary(reports: DataFrame, shapes: DataFrame) -> DataFrame:
    """Label each GPS report with its official neighbourhood and whether the reported city matches.

    The point-in-polygon lookup runs once per distinct point and is joined back to the reports.
    """
    gps_reports = report_plans.with_city(report_plans.gps_reports(reports))

    def materialize_points() -> tuple[DataFrame, DataFrame]:
        materialized = materialize(gps_reports.select("row_id", "lat", "lon", "city"))
        return materialized, materialize(materialized.select("lat", "lon").distinct())

    (points, distinct_points), boundaries = run_concurrently(
        reports.sparkSession, materialize_points, lambda: index_boundaries(shapes)
    )
    located = boundaries.locate(
        repartition_small_scan(distinct_points), distinct_points.columns, "lat", "lon"
    ).select(
        *distinct_points.columns,
        "containing_shapes",
        "shape.shape_id",
        when(isnotnull("shape"), text.normalise_label("shape.nm_mun")).alias("cidade"),
        when(isnotnull("shape"), text.normalise_label("shape.nm_bairro")).alias(
            "bairro"
        ),
    )
    located = materialize(located.withColumn("official", text.label_key("cidade")))
    return lookup_join(points, located, distinct_points.columns).selectExpr(
        "row_id",
        "containing_shapes",
        "shape_id",
        "cidade",
        "bairro",
        f"CASE WHEN '{text.UNKNOWN}' NOT IN (city, official) THEN city = official END city_agrees",
    )


def risk_by_highway_distance(reports: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the report count and mean severity per victim profile and highway distance band."""
    point_totals = (
        report_plans.gps_reports(reports)
        .groupBy("lat", "lon", "profile")
        .agg(count("*").alias("reports"), F.sum("severity").alias("severity"))
    )
    highways = maps.select_highways(features)
    max_distance_m = max(HIGHWAY_BANDS.values())
    bands = (
        when(col("distance_m") < upper_m, name)
        for name, upper_m in HIGHWAY_BANDS.items()
    )
    return (
        maps.with_highway_distance(point_totals, highways, max_distance_m)
        .groupBy(
            coalesce(*bands, lit(FARTHEST_BAND)).alias("band"),
            col("profile").alias("feat_perfil_vitima"),
        )
        .agg(
            expr("sum(reports) AS reports"),
            expr("sum(severity) / sum(reports) AS mean_severity"),
        )
    )


def poi_crime_exposure(
    reports: DataFrame, features: DataFrame, radius_m: float = 250.0
) -> DataFrame:
    """Sum reports, night-time reports and severity within `radius_m` of each point of interest."""
    reports_with_period = report_plans.with_day_period(
        report_plans.gps_reports(reports)
    )
    events = report_plans.with_clock_period(reports_with_period).selectExpr(
        "lat",
        "lon",
        "1 AS reports",
        f"int(sazon_periodo IN {dates.NIGHT_PERIODS}) AS night_reports",
        "severity AS severity_sum",
    )
    pois = maps.points_of_interest(features)
    return sum_within_radius(pois, events, events.columns[2:], radius_m).drop(
        "lat", "lon"
    )


def nearest_police_station(reports: DataFrame, features: DataFrame) -> DataFrame:
    """For each cell with reports, find the nearest police station and its distance to the centre."""
    x, y = hexgrid.cell_centre(col("cell_number"))
    cells = cell_totals(reports).withColumns({"x": x, "y": y, "stretch": lit(1.0)})
    x, y = hexgrid.project("lat", "lon")
    stations = maps.points_of_interest(features, ["police"]).withColumns(
        {"x1": x, "y1": y, "x2": x, "y2": y, "target": col("feature_id")}
    )
    return nearest_segment(cells, stations).select(
        hexgrid.to_cell_id("cell_number").alias("cell"),
        "reports",
        "severity_sum",
        col("target").alias("station_id"),
        "distance_m",
    )


def businesses_open_at_incident(
    reports: DataFrame, registry: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """For each report with coordinates and a date, count companies open in its cell on that date."""
    events = report_plans.dated_reports(report_plans.gps_reports(reports))
    events = materialize(events.select("row_id", "cell_number", "event_date"))
    latest_companies = materialize(
        businesses.get_latest_companies(registry).drop("cnpj")
    )
    companies = businesses.locate_businesses(latest_companies, postcodes)
    return businesses.count_open_on_day(events, companies).select(
        "row_id",
        hexgrid.to_cell_id("cell_number").alias("cell"),
        "event_date",
        "open_businesses",
        *businesses.MACRO_GROUPS,
    )
