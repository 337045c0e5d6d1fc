"""Queries over the landed files: workbooks, census CSVs, face archives, shapefiles and shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmesh.plans import audits, businesses, grids, incidents, mesh
from riskmesh.queries.workbench import EXAMPLE_SECRETS, Workbench
from riskmesh.session import run_concurrently
from riskmesh.sources import face_archives, shapefiles, workbooks
from riskmesh.sources.census_csv import CENSUS_FILES
from riskmesh.sources.lake import Lake
from riskmesh.sources.landing import DecodeResult, decode
from riskmesh.sources.scratch import materialize, scratch_scope
from riskmesh.sources.tables import read_table


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, str(data_dir), "landed_files")


def _audit_and_get_rows(decoded: DecodeResult, audit_name: str) -> DataFrame:
    Lake.scratch(decoded.rows.sparkSession).write_audit(audit_name, decoded.skipped)
    return decoded.rows


def read_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every row of every data sheet as an array of strings."""
    sheets = decode(_read_landed_files(spark, data_dir), workbooks.WORKBOOKS)
    return _audit_and_get_rows(sheets, "skipped_workbooks").drop("may_be_header")


def resolve_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sheet's columns to report fields."""
    sheets = decode(_read_landed_files(spark, data_dir), workbooks.WORKBOOKS)
    headers = workbooks.find_headers(sheets)
    return workbooks.list_header_columns(
        _audit_and_get_rows(headers, "skipped_workbooks")
    )


def read_workbook_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data rows of all sheets into one table of raw reports."""
    return _audit_and_get_rows(
        workbooks.read_reports(_read_landed_files(spark, data_dir)), "skipped_workbooks"
    )


def read_census_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all census CSV files, regardless of encoding and delimiter."""
    return decode(_read_landed_files(spark, data_dir), CENSUS_FILES).rows.drop(
        "absent_columns"
    )


def read_face_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the street faces from all zipped GeoJSON files."""
    return _audit_and_get_rows(
        face_archives.read_faces(_read_landed_files(spark, data_dir)),
        "skipped_archives",
    )


def read_shapefile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read polygons, points and their attributes from all shapefile layers."""
    return _audit_and_get_rows(
        shapefiles.read_layers(_read_landed_files(spark, data_dir)), "skipped_layers"
    )


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's read status (full, partial or unread) and summarise its output."""
    return audits.audit_landed_files(_read_landed_files(spark, data_dir))


def skipped_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreadable files, sheets and archive members with their skip reasons."""
    return audits.list_skipped_inputs(_read_landed_files(spark, data_dir))


def compact_business_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the company shards to their target types and compact them into a few files."""
    return businesses.compact_shards(
        _read_landed_files(spark, data_dir), Lake.scratch(spark)
    )


def build_mesh_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mesh directly from landed files and return a per-cell summary."""
    return mesh.build_mesh_from_files(
        _read_landed_files(spark, data_dir), Lake.scratch(spark)
    )


def build_poi_grid_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the point-of-interest grid from the landed shapefile layers."""
    return grids.build_poi_grid_from_files(
        _read_landed_files(spark, data_dir), Lake.scratch(spark)
    )


def ingest_incident_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed workbooks into the incident table."""
    workbench = Workbench(spark, data_dir)
    files = workbench.scan("landed_files")
    lake = workbench.lake
    with scratch_scope(spark):
        staged_incidents, geocoder = run_concurrently(
            spark,
            lambda: materialize(
                incidents.stage_workbooks(files, lake, EXAMPLE_SECRETS.pepper)
            ),
            lambda: workbench.geocoder,
        )
        return incidents.load_staged_incidents(staged_incidents, geocoder, lake).drop(
            "row_id"
        )
