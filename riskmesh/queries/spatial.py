"""Spatial queries for map extracts, auxiliary grids, hotspots and crime exposure."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskmesh.plans import exposure, grids, hotspots, maps
from riskmesh.queries.workbench import Workbench
from riskmesh.sources.tables import table_path


def clip_map_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the map extract to the state's bounding box, keeping complete ways."""
    workbench = Workbench(spark, data_dir)
    clipped = maps.clip_extract(
        workbench.scan("map_nodes"), workbench.scan("way_nodes"), workbench.lake
    )
    return maps.list_elements(*clipped)


def profile_map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile map features by geometry type and write an audit of the extract's columns."""
    workbench = Workbench(spark, data_dir)
    features = spark.read.parquet(table_path(workbench.data_dir, "map_features"))
    workbench.lake.write_figures("map_feature_columns", maps.describe_columns(features))
    return maps.profile_features(features)


def select_highways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select motorways, trunk roads and primary roads that intersect the state's bounding box."""
    return maps.select_highways(Workbench(spark, data_dir).scan("map_features"))


def sector_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid and grid cell of each census sector in the state."""
    return grids.sector_centroids(Workbench(spark, data_dir).table("sector_shapes"))


def sector_highway_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance in metres from each sector centroid to the nearest highway."""
    workbench = Workbench(spark, data_dir)
    sectors = workbench.table("sector_shapes")
    features = workbench.scan("map_features")
    return grids.sector_highway_distances(sectors, features).select(
        "id_setor", "distance_m"
    )


def sector_job_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each municipality's jobs to its sectors in proportion to population."""
    workbench = Workbench(spark, data_dir)
    return grids.sector_job_shares(
        workbench.scan("sector_shapes"), workbench.scan("employers")
    )


def build_master_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the grid of population, jobs, highway distance and density."""
    workbench = Workbench(spark, data_dir)
    tables = ("sector_shapes", "employers", "map_features")
    views = [f"{name}_{uuid.uuid4().hex}" for name in tables]
    try:
        for name, view in zip(tables, views):
            workbench.scan(name).createTempView(view)
        return grids.build_master_grid(workbench.lake, *views)
    finally:
        for view in views:
            spark.catalog.dropTempView(view)


def build_poi_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-cell counts of police stations, hospitals, bars, banks and fuel stations."""
    workbench = Workbench(spark, data_dir)
    return grids.build_poi_grid(workbench.scan("map_features"), workbench.lake)


def top_risk_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (cell, year, day period) groups by severity, with prior-year metrics."""
    return hotspots.top_risk_cells(Workbench(spark, data_dir).reports)


def neighbour_cell_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each year's severity over adjacent cells."""
    return hotspots.smooth_over_neighbours(Workbench(spark, data_dir).reports)


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-severity cells into contiguous zones."""
    return hotspots.hotspot_zones(Workbench(spark, data_dir).reports)


def label_reports_by_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label GPS points by official neighbourhood and flag whether the reported city matches."""
    workbench = Workbench(spark, data_dir)
    return exposure.label_by_boundary(
        workbench.reports, workbench.table("neighbourhood_shapes")
    )


def risk_by_highway_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crime by victim profile and highway distance band."""
    workbench = Workbench(spark, data_dir)
    return exposure.risk_by_highway_distance(
        workbench.reports, workbench.scan("map_features")
    )


def poi_crime_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crime within 250 metres of each point of interest."""
    workbench = Workbench(spark, data_dir)
    return exposure.poi_crime_exposure(
        workbench.reports, workbench.scan("map_features")
    )


def nearest_police_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest police station to each cell with reported crime."""
    workbench = Workbench(spark, data_dir)
    return exposure.nearest_police_station(
        workbench.reports, workbench.scan("map_features")
    )


def businesses_open_at_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses active in each report's cell as of the incident date."""
    workbench = Workbench(spark, data_dir)
    registry = workbench.table("company_registry")
    postcodes = workbench.scan("postcodes")
    return exposure.businesses_open_at_incident(workbench.reports, registry, postcodes)
