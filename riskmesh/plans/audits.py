"""Audits of landed files, data quality and geocoding results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when, zeroifnull

from riskmesh.functions import dates, hexgrid, text
from riskmesh.functions.numbers import parse_coordinate
from riskmesh.operators.frames import filter_without_pushdown
from riskmesh.operators.joins import lookup_join
from riskmesh.operators.ordering import exact_median
from riskmesh.plans import reports as report_plans
from riskmesh.plans.geocoding import ADDRESS_KEYS, Geocoder
from riskmesh.sources.business_shards import BUSINESS_SHARDS
from riskmesh.sources.census_csv import CENSUS_FILES
from riskmesh.sources.face_archives import FACE_ARCHIVES
from riskmesh.sources.landing import count_records
from riskmesh.sources.scratch import materialize
from riskmesh.sources.shapefiles import LAYERS
from riskmesh.sources.tables import REPORT_FIELDS
from riskmesh.sources.workbooks import WORKBOOKS

FILE_FORMATS = (WORKBOOKS, CENSUS_FILES, FACE_ARCHIVES, LAYERS, BUSINESS_SHARDS)


def audit_landed_files(files: DataFrame) -> DataFrame:
    """Return the type, size, read status and record count of every landed file."""
    file_sizes = files.selectExpr("file_path", "bigint(length(content)) AS size_bytes")
    status = """CASE
        WHEN count(file_kind) = 0 THEN 'ignored'
        WHEN count_if(reason IS NOT NULL AND part IS NULL) > 0 THEN 'unreadable'
        WHEN count(reason) > 0 THEN 'partial'
        ELSE 'read' END"""
    return (
        count_records(files, FILE_FORMATS)
        .unionByName(file_sizes, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.expr("coalesce(max(file_kind), 'other') AS file_kind"),
            F.expr("max(size_bytes) AS size_bytes"),
            F.expr(f"{status} AS status"),
            F.expr("coalesce(sum(records), 0) AS records"),
        )
        .filter("size_bytes IS NOT NULL")
    )


def list_skipped_inputs(files: DataFrame) -> DataFrame:
    """List the unreadable files, sheets and archive members that need redelivery, with reasons."""
    return (
        count_records(files, FILE_FORMATS).filter("reason IS NOT NULL").drop("records")
    )


def raw_report_quality(reports: DataFrame) -> DataFrame:
    """Count null, placeholder, unparseable and usable values per delivery year and column."""
    column_name = col("column_name")
    is_unparseable = (
        when(
            column_name.isin("dataocorrencia", "dataregistro"),
            isnull(dates.parse_date("value")),
        )
        .when(column_name == "horaocorrencia", isnull(dates.parse_hour("value")))
        .when(
            column_name.isin("latitude", "longitude"),
            zeroifnull(parse_coordinate("value")) == 0,
        )
    )
    status = (
        when(isnull("value"), "null")
        .when(text.is_unknown("value"), "unknown")
        .when(is_unparseable, "unreadable")
        .otherwise("usable")
    )
    statuses = ("null", "unknown", "unreadable", "usable")
    field_structs = ", ".join(
        f"struct('{name}' column_name, {name} value)" for name in REPORT_FIELDS
    )
    return (
        reports.selectExpr("ano_arquivo", f"inline(array({field_structs}))")
        .withColumn("verdict", status)
        .groupBy("ano_arquivo", "column_name")
        .agg(
            *(
                F.expr(f"count_if(verdict = '{name}') AS {name}_values")
                for name in statuses
            ),
            F.expr("max(length(value)) AS max_length"),
        )
    )


def audit_duplicate_reports(reports: DataFrame) -> DataFrame:
    """Measure how much duplicate report numbers inflate counts and severity per delivery year."""
    versions = reports.groupBy("ano_arquivo", *REPORT_FIELDS).agg(
        count("*").alias("rows")
    )
    report_number = when(~text.is_unknown("num_bo"), text.clean_text("num_bo"))
    report_totals = (
        report_plans.with_offence(versions)
        .groupBy("ano_arquivo", report_number.alias("number"))
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr("count(*) AS versions"),
            F.expr("sum(rows * severity) AS severity"),
            F.expr("max(severity) AS worst"),
        )
    )
    metric_exprs = {
        "numbered_rows": "rows",
        "reports": "1",
        "repeated_reports": "int(rows > 1)",
        "identical_rows": "rows - versions",
        "severity_by_row": "severity",
        "severity_by_report": "worst",
    }
    return report_totals.groupBy("ano_arquivo").agg(
        F.expr("sum(if(number IS NULL, rows, 0)) AS unnumbered_rows"),
        *(
            F.expr(f"sum(if(number IS NULL, 0, {expr})) {name}")
            for name, expr in metric_exprs.items()
        ),
    )


def geocode_accuracy(reports: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Measure geocoding error per match stage, using reports with GPS as the ground truth."""
    geocoded_df = geocoder.match(
        report_plans.with_address(report_plans.gps_reports(reports)).select(
            "cell_number", *ADDRESS_KEYS, "street_prefix"
        )
    )
    error_m = hexgrid.centre_distance_m(col("cell_number"), col("address_cell"))
    error_counts = materialize(
        geocoded_df.groupBy(
            col("address_stage").alias("match_stage"), error_m.alias("error_m")
        ).count()
    )
    medians = exact_median(
        error_counts.dropna(), "match_stage", "error_m", F.expr("floor(error_m / 1000)")
    )
    totals = error_counts.groupBy("match_stage").agg(
        F.expr("sum(count) AS reports"),
        F.expr("sum(if(error_m = 0, count, 0)) AS same_cell"),
        F.expr("sum(error_m * count) / sum(count) AS mean_error_m"),
    )
    return totals.join(
        medians.withColumnRenamed("median", "median_error_m"), "match_stage", "left"
    )


def list_unmatched_addresses(reports: DataFrame, geocoder: Geocoder) -> DataFrame:
    """List places that failed geocoding and why, to identify missing aliases and coverage gaps."""
    reports_without_gps = filter_without_pushdown(
        report_plans.with_gps(reports), isnull("cell_number")
    )
    addresses = (
        report_plans.with_offence(report_plans.with_address(reports_without_gps))
        .groupBy(*ADDRESS_KEYS, "street_prefix")
        .agg(count("*").alias("reports"), F.sum("severity").alias("severity"))
    )
    unmatched_places = (
        geocoder.match(addresses)
        .filter("address_cell IS NULL")
        .groupBy("city", "neighbourhood")
        .agg(
            F.expr("sum(reports) AS reports"),
            F.expr(f"count_if(street != '{text.UNKNOWN}') AS streets"),
            F.expr("sum(severity) AS severity_sum"),
        )
    )
    mesh_cities = (
        geocoder.by_neighbourhood().selectExpr("city", "true AS in_mesh").distinct()
    )
    reason = f"""CASE
        WHEN city = '{text.UNKNOWN}' THEN 'no_city'
        WHEN in_mesh IS NULL THEN 'city_not_in_mesh'
        WHEN neighbourhood = '{text.UNKNOWN}' THEN 'no_neighbourhood'
        ELSE 'neighbourhood_not_in_mesh' END"""
    return lookup_join(unmatched_places, mesh_cities, ["city"]).selectExpr(
        "city",
        "neighbourhood",
        f"{reason} AS reason",
        "reports",
        "streets",
        "severity_sum",
    )


def suggest_place_aliases(reports: DataFrame, cell_names: DataFrame) -> DataFrame:
    """Suggest an alias for each reported neighbourhood that is missing from the mesh.

    The suggestion is the mesh neighbourhood containing the most of its GPS fixes, with ties broken
    alphabetically, or null if there is none. `votes` counts the `located_reports` that support the
    suggestion. `reports_without_gps` counts the reports that can only be geocoded by name.
    """
    place_keys = ["city", "neighbourhood"]
    is_named = f"'{text.UNKNOWN}' NOT IN (city, neighbourhood)"
    key_exprs = {
        "city": text.label_key("cidade"),
        "neighbourhood": text.label_key("bairro"),
    }
    mesh_places = cell_names.withColumns(
        {"cell_number": hexgrid.to_cell_number("cell"), **key_exprs}
    )
    reported_places = report_plans.with_address(report_plans.with_gps(reports))
    mesh_places, reported_places = (
        materialize(df).filter(is_named)
        for df in (
            mesh_places,
            reported_places.groupBy(*place_keys, "cell_number").count(),
        )
    )
    unmatched_places = lookup_join(
        reported_places,
        mesh_places.select(place_keys).distinct(),
        place_keys,
        "left_anti",
    )
    cell_areas = mesh_places.selectExpr(
        "cell_number", "struct(city, neighbourhood) AS area"
    )
    return (
        lookup_join(
            unmatched_places, cell_areas, ["cell_number"], keys_like=reported_places
        )
        .groupBy(*place_keys, "area")
        .agg(
            F.expr("sum(if(area IS NULL, 0, count)) AS votes"),
            F.expr("sum(if(cell_number IS NULL, count, 0)) AS without_gps"),
        )
        .groupBy(*place_keys)
        .agg(
            F.expr("min_by(area, struct(-votes, area)).city AS suggested_city"),
            F.expr(
                "min_by(area, struct(-votes, area)).neighbourhood AS suggested_neighbourhood"
            ),
            F.expr("max(votes) AS votes"),
            F.expr("sum(votes) AS located_reports"),
            F.expr("sum(without_gps) AS reports_without_gps"),
        )
    )
