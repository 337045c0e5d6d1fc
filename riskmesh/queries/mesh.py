"""Queries on companies, and on the mesh of streets, census values and businesses per cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmesh.functions import hexgrid
from riskmesh.plans import businesses, mesh
from riskmesh.plans.refresh import COMPANY_TABLES, MESH_TABLES
from riskmesh.queries.workbench import EXAMPLE_SECRETS, Workbench
from riskmesh.session import run_concurrently
from riskmesh.sources.lake import Lake
from riskmesh.sources.tables import has_table


def export_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the state's active or recently changed companies, geocoded and pseudonymised."""
    workbench = Workbench(spark, data_dir)
    registry = workbench.table("company_registry")
    postcodes = workbench.scan("postcodes")
    return businesses.export_businesses(
        registry, postcodes, workbench.lake, EXAMPLE_SECRETS
    )


def upsert_registry_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert successive registry extracts, keeping the latest row per company."""
    workbench = Workbench(spark, data_dir)
    return businesses.upsert_extracts(
        workbench.scan("company_registry"), workbench.lake, EXAMPLE_SECRETS
    )


def project_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed census row per valid sector."""
    return mesh.project_census(Workbench(spark, data_dir).table("census_aggregates"))


def locate_street_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each street face with its centroid, cell, street name and census values."""
    workbench = Workbench(spark, data_dir)
    return mesh.locate_faces(
        workbench.table("street_faces"), workbench.table("census_aggregates")
    )


def label_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and neighbourhood of each cell that has streets."""
    cells = Workbench(spark, data_dir).mesh.cells
    return cells.select("cell", "face_id", *mesh.AREA, "match_poligonal")


def build_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gazetteer, with cells nested by city, neighbourhood and street."""
    return mesh.nest_gazetteer(Workbench(spark, data_dir).mesh.streets())


def flatten_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested gazetteer, then flatten it to one row per street with its cells."""
    gazetteer = Lake.scratch(spark).write(
        mesh.GAZETTEER, build_gazetteer(spark, data_dir)
    )
    return mesh.street_directory(gazetteer)


def cell_social_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate homes, population and income for each cell that has streets."""
    return Workbench(spark, data_dir).mesh.social()


def cell_business_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pivoted business counts, then unpivot to one row per cell and industry division."""
    workbench = Workbench(spark, data_dir)
    pivoted_counts, cell_names = run_concurrently(
        spark,
        lambda: businesses.pivot_divisions(workbench.business_counts),
        lambda: workbench.mesh.names(),
    )
    return businesses.unpivot_divisions(
        mesh.store_business_table(pivoted_counts, cell_names, workbench.lake)
    )


def cell_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social and business features of every cell that has either."""
    return Workbench(spark, data_dir).universe


def cell_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names, centre and boundary of each cell that has streets, for map rendering."""
    return mesh.cell_outlines(Workbench(spark, data_dir).mesh.names())


def mesh_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit of mesh size, census coverage and name coverage."""
    workbench = Workbench(spark, data_dir)
    return workbench.lake.write_audit(mesh.COVERAGE, workbench.mesh.coverage())


def build_mesh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the full mesh, then return a per-cell summary."""
    workbench = Workbench(spark, data_dir)
    tables_exist = (
        has_table(spark, workbench.data_dir, name) for name in COMPANY_TABLES
    )
    companies = workbench.businesses if all(tables_exist) else None
    return mesh.build_mesh(
        *map(workbench.table, MESH_TABLES), companies, workbench.lake
    )


def _with_cell_ids(lookup: DataFrame) -> DataFrame:
    renamed = lookup.withColumnRenamed("cell_number", "cell")
    return renamed.withColumn("cell", hexgrid.to_cell_id("cell"))


def street_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table that maps each full address to a cell."""
    return _with_cell_ids(Workbench(spark, data_dir).geocoder.by_street())


def prefix_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street prefixes that map to exactly one cell within their city."""
    return _with_cell_ids(Workbench(spark, data_dir).geocoder.by_prefix())


def neighbourhood_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood's fallback cell, used when no street matches."""
    return _with_cell_ids(Workbench(spark, data_dir).geocoder.by_neighbourhood())
