"""Queries that geocode reports to cells and analyse the resulting incident table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskmesh.plans import (
    audits,
    evaluation,
    features,
    geocoding,
    hotspots,
    incidents,
    roads,
    zoom,
)
from riskmesh.plans.features import LABEL
from riskmesh.plans.refresh import MESH_TABLES
from riskmesh.queries.workbench import EXAMPLE_SECRETS, Workbench


def geocode_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each report and return its cell and match stage."""
    geocode_inputs, geocoder = Workbench(spark, data_dir).beside_geocoder(
        lambda reports: geocoding.with_geocode_inputs(reports).select(
            "row_id", *geocoding.GEOCODE_INPUT_COLUMNS
        )
    )
    return geocoding.geocode_rows(geocode_inputs, geocoder)


def build_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the incident table from all reports that can be geocoded."""
    workbench = Workbench(spark, data_dir)
    staged_incidents, geocoder = workbench.beside_geocoder(
        lambda reports: incidents.draft_incidents(reports, EXAMPLE_SECRETS.pepper)
    )
    return incidents.load_staged_incidents(staged_incidents, geocoder, workbench.lake)


def replace_incident_years(
    spark: SparkSession,
    data_dir: str,
    loaded_on: str = "2025-01-01",
    years: Sequence[int] = (2024, 2025),
) -> DataFrame:
    """Load the incident table as of `loaded_on`, then backfill `years` with late reports."""
    workbench = Workbench(spark, data_dir)
    key_columns = ["row_id", "published_at"]
    is_on_time = col("published_at") < lit(loaded_on).cast("timestamp_ntz")
    is_backfill_year = col(incidents.YEAR).isin(*years)
    staged_incidents, geocoder = workbench.beside_geocoder(
        lambda reports: incidents.draft_incidents(
            reports.filter(is_on_time | is_backfill_year),
            EXAMPLE_SECRETS.pepper,
            key_columns,
        )
    )
    geocoded = incidents.finalise_for_multiple_loads(staged_incidents, geocoder)

    def load_batch(batch: DataFrame, years: Sequence[int] | None) -> DataFrame:
        return incidents.overwrite_year_partitions(
            batch.drop("published_at"), workbench.lake, years
        )

    load_batch(geocoded.filter(is_on_time), None)
    return load_batch(geocoded.filter(is_backfill_year), years).select(
        "row_id",
        "ano_arquivo",
        "num_bo",
        "dataocorrencia",
        "cell",
        "match_stage",
        "sazon_periodo",
    )


def geocode_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows read, matched at each stage and retained, per file year and overall."""
    workbench = Workbench(spark, data_dir)
    required_columns = [
        incidents.YEAR,
        "sazon_periodo",
        *geocoding.GEOCODE_INPUT_COLUMNS,
    ]
    geocoded = geocoding.geocode_and_drop_unmatched(
        *workbench.beside_geocoder(
            lambda reports: incidents.parse_incidents(reports).select(required_columns)
        )
    )
    funnel = incidents.geocode_funnel(workbench.scan("police_reports"), geocoded)
    return incidents.store_funnel(funnel, workbench.lake)


def geocode_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each address match stage's distance error against the reports' GPS fixes."""
    workbench = Workbench(spark, data_dir)
    return audits.geocode_accuracy(workbench.reports, workbench.geocoder)


def unplaced_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations whose reports could not be geocoded, with the failure reason."""
    workbench = Workbench(spark, data_dir)
    return audits.list_unmatched_addresses(workbench.reports, workbench.geocoder)


def suggest_place_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an official neighbourhood for each unrecognised spelling, based on GPS fixes."""
    workbench = Workbench(spark, data_dir)
    return audits.suggest_place_aliases(workbench.reports, workbench.mesh.names())


def cell_year_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident count and mean severity per cell and year, with prior-year values."""
    return features.cell_year_history(
        Workbench(spark, data_dir).incidents("event_year", LABEL)
    )


def cell_severity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write the severity index, which contains no PII."""
    workbench = Workbench(spark, data_dir)
    enriched_incidents = workbench.incidents("event_year", "sazon_periodo", LABEL)
    index = hotspots.severity_index(enriched_incidents, workbench.mesh.names())
    return hotspots.publish_severity_index(index, workbench.lake)


def neighbourhood_crime_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's neighbourhoods by yearly incidents per thousand homes."""
    workbench = Workbench(spark, data_dir)
    enriched_incidents = workbench.incidents("event_year", LABEL)
    return hotspots.neighbourhood_crime_rates(
        enriched_incidents, workbench.mesh.social()
    )


def build_zoom_levels(
    spark: SparkSession, data_dir: str, resolutions: Sequence[int] = zoom.RESOLUTIONS
) -> DataFrame:
    """Build and write the crime map at each grid resolution."""
    workbench = Workbench(spark, data_dir)
    mesh_tables = map(workbench.table, MESH_TABLES)
    return zoom.build_zoom_levels(
        workbench.reports, *mesh_tables, workbench.lake, resolutions
    )


def hotspot_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each year's severity captured by the prior year's hotspot cells."""
    return evaluation.hotspot_hit_rate(
        Workbench(spark, data_dir).incidents("event_year", LABEL)
    )


def score_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each road for crime against motorists, weighted by its length in each cell."""
    workbench = Workbench(spark, data_dir)
    enriched_incidents = workbench.incidents("feat_perfil_vitima", LABEL)
    return roads.score_roads(workbench.table("map_features"), enriched_incidents)
