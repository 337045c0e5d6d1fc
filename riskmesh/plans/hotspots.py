"""Crime hotspot analysis: rankings, indices, spatial smoothing and zones over the grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, row_number, year

from riskmesh.functions import hexgrid, text
from riskmesh.operators import quality
from riskmesh.operators.joins import lookup_join
from riskmesh.operators.ordering import with_rank
from riskmesh.operators.zones import with_zone
from riskmesh.plans.features import LABEL, severity_checks
from riskmesh.plans.geocoding import GPS
from riskmesh.plans.mesh import AREA
from riskmesh.plans.reports import dated_reports, gps_reports, with_day_period
from riskmesh.sources.lake import Lake
from riskmesh.sources.scratch import materialize, materialize_observed

SEVERITY_INDEX = "severity_index"


def cell_totals(reports: DataFrame) -> DataFrame:
    """Count reports with a GPS fix and sum their severity per `cell_number`."""
    return (
        gps_reports(reports)
        .groupBy("cell_number")
        .agg(count("*").alias("reports"), F.sum("severity").alias("severity_sum"))
    )


def _filter_located_and_dated(reports: DataFrame) -> DataFrame:
    return dated_reports(gps_reports(reports)).withColumn(
        "event_year", year("event_date")
    )


def top_risk_cells(reports: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top (cell, year, day period) groups by severity, with prior-year cell metrics."""
    groups = (
        with_day_period(_filter_located_and_dated(reports))
        .groupBy("cell_number", "event_year", "day_period")
        .agg(count("*").alias("incidents"), F.sum("severity").alias("severity_sum"))
    )
    # Both windows stay small: a cell has at most five groups per year, and only the top N are ranked.
    prior_year_window = (
        Window.partitionBy("cell_number").orderBy("event_year").rangeBetween(-1, -1)
    )
    sort_order = [desc("severity_sum"), "cell_number", "event_year", "day_period"]
    return (
        groups.withColumn("prior_incidents", F.sum("incidents").over(prior_year_window))
        .withColumn("prior_severity", F.sum("severity_sum").over(prior_year_window))
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            hexgrid.to_cell_id("cell_number").alias("cell"),
            "event_year",
            "day_period",
            row_number().over(Window.orderBy(*sort_order)).alias("risk_rank"),
            "incidents",
            "severity_sum",
            "prior_incidents",
            expr("prior_severity / prior_incidents AS prior_mean_severity"),
        )
    )


def smooth_over_neighbours(reports: DataFrame) -> DataFrame:
    """Distribute each cell's yearly severity evenly across the cell and its six neighbours."""
    offsets = [0, *hexgrid.NEIGHBOUR_OFFSETS]
    return (
        _filter_located_and_dated(reports)
        .groupBy("cell_number", "event_year")
        .agg(F.sum("severity").alias("severity"))
        .withColumn("step", explode(lit(offsets)))
        .groupBy(expr("cell_number + step").alias("cell"), "event_year")
        .agg(
            expr("sum(if(step = 0, severity, 0)) AS own_severity"),
            expr("sum(if(step != 0, severity, 0)) AS neighbour_severity"),
            expr("int(count_if(step != 0)) AS active_neighbours"),
            expr(f"sum(severity) / {len(offsets)} AS smoothed_severity"),
        )
        .withColumn("cell", hexgrid.to_cell_id("cell"))
    )


def hotspot_zones(reports: DataFrame, threshold_factor: float = 2.0) -> DataFrame:
    """Group adjacent cells with at least `threshold_factor` times the mean severity into zones."""
    cells, metrics = materialize_observed(
        cell_totals(reports), "avg(severity_sum) AS mean"
    )
    hotspot_cells = cells.filter(
        col("severity_sum") >= lit(metrics["mean"]) * threshold_factor
    )
    zoned_cells = with_zone(hotspot_cells.drop("reports"), "cell_number")
    zone_totals = zoned_cells.groupBy("zone").agg(
        count("*").alias("zone_cells"), F.sum("severity_sum").alias("zone_severity")
    )
    return lookup_join(zoned_cells, zone_totals, ["zone"]).select(
        hexgrid.to_cell_id("cell_number").alias("cell"),
        "severity_sum",
        hexgrid.to_cell_id("zone").alias("zone_id"),
        "zone_cells",
        "zone_severity",
    )


def severity_index(enriched_incidents: DataFrame, cell_names: DataFrame) -> DataFrame:
    """Aggregate incident count and severity per cell, year and day period, and join area names."""
    totals = (
        enriched_incidents.filter("event_year IS NOT NULL")
        .groupBy("cell", "event_year", "sazon_periodo")
        .agg(
            expr("count(*) AS total_crimes"),
            expr(f"count_if(match_stage != '{GPS}') AS by_address"),
            expr(f"sum({LABEL}) AS indice_gravidade"),
        )
    )
    return totals.join(cell_names, "cell", "left").selectExpr(
        "cell",
        "event_year AS ano_ref",
        "sazon_periodo AS periodo_dia",
        f"coalesce(cidade, '{text.UNKNOWN}') AS nm_mun",
        f"coalesce(bairro, '{text.UNKNOWN}') AS nm_bairro",
        "total_crimes",
        "by_address",
        "indice_gravidade",
    )


def publish_severity_index(index: DataFrame, lake: Lake) -> DataFrame:
    """Validate and write the index. If a quality check fails, the existing table is unchanged."""
    index = materialize(index)
    checks = [
        quality.cell_format("cell"),
        *severity_checks("indice_gravidade", "total_crimes"),
        *quality.forbidden(index),
    ]
    quality.enforce(index, checks)
    return lake.write(SEVERITY_INDEX, index)


def neighbourhood_crime_rates(
    enriched_incidents: DataFrame, social: DataFrame
) -> DataFrame:
    """Compute yearly incidents per 1,000 homes for each neighbourhood, ranked within its city."""
    per_cell = (
        enriched_incidents.filter("event_year IS NOT NULL")
        .groupBy("cell", "event_year")
        .agg(count("*").alias("incidents"), F.sum(LABEL).alias("severity_sum"))
    )
    per_area = (
        per_cell.join(social.select("cell", *AREA), "cell")
        .groupBy(*AREA, "event_year")
        .agg(
            F.sum("incidents").alias("incidents"),
            F.sum("severity_sum").alias("severity_sum"),
        )
    )
    homes = social.groupBy(*AREA).agg(F.sum("micro_populacao_faces").alias("homes"))
    rates = per_area.join(homes, AREA).selectExpr(
        *AREA,
        "event_year",
        "homes",
        "incidents",
        "severity_sum",
        "CASE WHEN homes > 0 THEN 1000 * incidents / homes END AS per_1000_homes",
    )
    return with_rank(rates, ["cidade", "event_year"], "per_1000_homes", "city_rank")
