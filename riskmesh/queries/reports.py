"""Parsing, data quality and monitoring queries that read only police reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmesh.functions import hexgrid, text
from riskmesh.plans import audits, monitoring, reports
from riskmesh.queries.workbench import EXAMPLE_SECRETS, Workbench


def clean_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean free-text fields and pseudonymise report numbers."""
    cleaned = reports.clean_fields(Workbench(spark, data_dir).reports)
    return reports.pseudonymise(cleaned, EXAMPLE_SECRETS.pepper).select(
        "row_id", "num_bo", *reports.FREE_TEXT_FIELDS
    )


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join keys used to match each report's address to the gazetteer."""
    normalized = reports.with_address(Workbench(spark, data_dir).reports)
    return normalized.select(
        "row_id", "city", "neighbourhood", "street", "street_prefix"
    )


def parse_report_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's dates and reported day period."""
    parsed = reports.with_day_period(
        reports.with_event_date(Workbench(spark, data_dir).reports)
    )
    return parsed.select("row_id", "occurred", "registered", "event_date", "day_period")


def assign_report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's coordinates and assign a grid cell if they are valid."""
    parsed = reports.with_gps(Workbench(spark, data_dir).reports)
    return parsed.withColumn("cell", hexgrid.to_cell_id("cell_number")).selectExpr(
        "row_id", "lat AS latitude", "lon AS longitude", "cell", "cell_number"
    )


def classify_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's normalized offence, victim profile and severity."""
    classified = reports.with_offence(Workbench(spark, data_dir).reports)
    return classified.withColumn("rubrica", text.place_key("rubrica")).selectExpr(
        "row_id",
        "rubrica",
        "profile AS feat_perfil_vitima",
        "severity AS label_peso_risco",
    )


def report_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the temporal model features for each report."""
    parsed = reports.with_day_period(
        reports.with_event_date(Workbench(spark, data_dir).reports)
    )
    return reports.with_calendar(reports.with_clock_period(parsed)).select(
        "row_id",
        "event_hour",
        "sazon_periodo",
        "event_year",
        "feat_mes",
        "feat_dia_semana",
        "feat_tipo_dia",
    )


def raw_report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per column and source file year."""
    return audits.raw_report_quality(Workbench(spark, data_dir).reports)


def repeated_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate reports inflate each year's totals."""
    return audits.audit_duplicate_reports(
        Workbench(spark, data_dir).scan("police_reports")
    )


def incident_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a calendar table for 2020 to 2030 with daily report counts."""
    return monitoring.incident_calendar(Workbench(spark, data_dir).reports)


def monthly_city_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly report counts per city with the year-over-year change."""
    return monitoring.monthly_city_trends(Workbench(spark, data_dir).reports)


def approx_city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct report, cell and street counts per city, by year and overall."""
    return monitoring.estimate_city_coverage(Workbench(spark, data_dir).reports)


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay, in days, between a crime and its registration."""
    return monitoring.estimate_reporting_delay(Workbench(spark, data_dir).reports)


def approx_busiest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streets that account for at least 0.1% of reports."""
    return monitoring.busiest_streets(Workbench(spark, data_dir).reports)
