"""Build the trusted incident table by cleaning, parsing, geocoding and pseudonymising reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from riskmesh.functions import dates, text
from riskmesh.functions.hexgrid import RESOLUTION
from riskmesh.functions.numbers import percentage
from riskmesh.operators.joins import fits_broadcast
from riskmesh.plans import reports as report_plans
from riskmesh.plans.geocoding import (
    GEOCODE_INPUT_COLUMNS,
    GPS,
    MATCH_PASSES,
    Geocoder,
    geocode_and_drop_unmatched,
    with_geocode_inputs,
)
from riskmesh.sources import filesystem, workbooks
from riskmesh.sources.lake import Lake
from riskmesh.sources.scratch import materialize, scratch_scope
from riskmesh.sources.timings import timed

INCIDENTS, FUNNEL = "incidents", "geocode_funnel"
YEAR = "ano_arquivo"
ALL_YEARS = "TOTAL"

INCIDENT_FIELDS = {
    "ano_arquivo": "int",
    "num_bo": "string",
    "municipio": "string",
    "bairro": "string",
    "logradouro": "string",
    "dataocorrencia": "date",
    "horaocorrencia": "string",
    "rubrica": "string",
    "latitude": "double",
    "longitude": "double",
    "descr_tipolocal": "string",
    "cell": "string",
    "match_stage": "string",
    "sazon_periodo": "string",
}
INCIDENT_SCHEMA = ", ".join(
    map(" ".join, {"row_id": "bigint", **INCIDENT_FIELDS}.items())
)


def parse_incidents(
    reports: DataFrame,
    passthrough_columns: Sequence[str] = ("row_id",),
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Parse the incident fields derivable from raw reports alone, plus `GEOCODE_INPUT_COLUMNS`."""
    dated = report_plans.with_event_date(with_geocode_inputs(reports, resolution))
    parsed = report_plans.with_day_period(dated)
    cleaned = report_plans.clean_fields(
        parsed.withColumn("offence", text.place_key("rubrica"))
    )
    return cleaned.selectExpr(
        *passthrough_columns,
        YEAR,
        "municipio",
        "bairro",
        "logradouro",
        "event_date AS dataocorrencia",
        "horaocorrencia",
        "offence AS rubrica",
        "lat AS latitude",
        "lon AS longitude",
        "descr_tipolocal",
        "day_period AS sazon_periodo",
        *GEOCODE_INPUT_COLUMNS,
    )


def draft_incidents(
    reports: DataFrame,
    pepper: str,
    key: Sequence[str] = ("row_id",),
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Run `parse_incidents` and pseudonymise, so no raw report number is passed downstream."""
    return report_plans.pseudonymise(
        parse_incidents(reports, [*key, "num_bo"], resolution), pepper
    )


def finalise_incidents(staged: DataFrame, geocoder: Geocoder | None) -> DataFrame:
    """Geocode staged incidents and drop unmatched rows. Duplicate and undated reports are kept."""
    geocoded = geocode_and_drop_unmatched(staged, geocoder)
    key_columns = [name for name in geocoded.columns if name not in INCIDENT_FIELDS]
    return geocoded.select(*key_columns, *INCIDENT_FIELDS)


def finalise_for_multiple_loads(staged: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Apply `finalise_incidents` so that multiple loads can select their rows without a shuffle.

    A gazetteer within the broadcast limit is joined directly by each load. With a larger one,
    staged rows with an address to match are geocoded once and materialized; the rest need no join.
    """
    if fits_broadcast(geocoder.entries):
        return finalise_incidents(staged, geocoder)
    has_address = col("city") != text.UNKNOWN
    address_matches = materialize(
        finalise_incidents(staged.filter(has_address), geocoder)
    )
    return finalise_incidents(staged.filter(~has_address), None).unionByName(
        address_matches
    )


def overwrite_year_partitions(
    incidents: DataFrame, lake: Lake, years: Sequence[int] | None = None
) -> DataFrame:
    """Overwrite the given delivery years (default: those in the input) and return the full table.

    Rows are not repartitioned by year first, so each task writes its own file to each partition.
    """
    return lake.replace_partitions(INCIDENTS, incidents, [YEAR], years)


def load_staged_incidents(
    staged: DataFrame,
    geocoder: Geocoder | None,
    lake: Lake,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Geocode and write the selected years, audit the load and return the full table."""
    if years is None and filesystem.exists(lake.spark, lake.path(INCIDENTS)):
        years = [row[YEAR] for row in staged.select(YEAR).distinct().collect()]
    if years is not None:
        staged = staged.filter(col(YEAR).isin(*years))
    all_incidents = overwrite_year_partitions(
        finalise_incidents(staged, geocoder), lake, years
    )
    loaded = (
        all_incidents if years is None else all_incidents.filter(col(YEAR).isin(*years))
    )
    store_funnel(geocode_funnel(staged, loaded), lake)
    return all_incidents


def _check_resolution(geocoder: Geocoder | None, resolution: int) -> None:
    if geocoder is not None and geocoder.resolution not in (None, resolution):
        raise ValueError(
            f"the gazetteer has resolution {geocoder.resolution}, not {resolution}"
        )


@timed("build_incidents")
def build_incidents(
    reports: DataFrame,
    geocoder: Geocoder | None,
    lake: Lake,
    pepper: str,
    years: Sequence[int] | None = None,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Load raw reports for the selected delivery years (default: all) into the incident table.

    Other partitions are untouched, so late-arriving reports only require reloading their years.
    """
    _check_resolution(geocoder, resolution)
    staged = draft_incidents(reports, pepper, resolution=resolution)
    return load_staged_incidents(staged, geocoder, lake, years)


def stage_workbooks(
    files: DataFrame, lake: Lake, pepper: str, resolution: int = RESOLUTION
) -> DataFrame:
    """Run `draft_incidents` on landed workbooks and record skipped input in an audit.

    Sheet rows have no load sequence number, so `row_id` is a hash of the sheet key and row number.
    """
    reports, skipped = workbooks.read_reports(files)
    lake.write_audit("skipped_workbooks", skipped)
    lineage_columns = [*workbooks.SHEET_KEY, "row_no"]
    reports_with_id = reports.withColumn("row_id", xxhash64(*lineage_columns))
    return draft_incidents(
        reports_with_id, pepper, ["row_id", *lineage_columns], resolution
    )


@timed("ingest_incident_workbooks")
def ingest_workbooks(
    files: DataFrame,
    geocoder: Geocoder | None,
    lake: Lake,
    pepper: str,
    years: Sequence[int] | None = None,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Load landed workbooks into the incident table, opening only those for the selected years.

    Decoded sheets contain raw report numbers, so their scratch tables are deleted when the load ends.
    """
    _check_resolution(geocoder, resolution)
    if years is not None:
        files = files.filter(workbooks.delivery_year().isin(*years))
    with scratch_scope(lake.spark):
        return load_staged_incidents(
            stage_workbooks(files, lake, pepper, resolution), geocoder, lake, years
        )


def geocode_funnel(reports: DataFrame, incidents: DataFrame) -> DataFrame:
    """Count input rows and geocoding outcomes for each delivery year in `reports` and overall.

    Only the year column is read from `reports`, so auditing a stored load does not recompute it.
    """
    stage_conditions = {
        "raw_rows": "match_stage IS NULL",
        "with_gps": f"match_stage = '{GPS}'",
        **{f"by_{stage}": f"match_stage = '{stage}'" for stage in MATCH_PASSES},
    }
    period_conditions = {
        period.lower(): f"sazon_periodo = '{period}'"
        for period in (*dates.DAY_PERIODS, dates.UNCERTAIN)
    }
    measures = stage_conditions | period_conditions
    yearly_counts = (
        incidents.select(YEAR, "match_stage", "sazon_periodo")
        .unionByName(reports.select(YEAR), allowMissingColumns=True)
        .groupBy(YEAR)
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in measures.items()
            )
        )
        .filter("raw_rows > 0")
    )
    default_total_row = reports.sparkSession.sql(f"SELECT '{ALL_YEARS}' AS scope")
    return (
        yearly_counts.selectExpr(
            f"explode(array(string({YEAR}), '{ALL_YEARS}')) AS scope", *measures
        )
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("scope")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures))
        .selectExpr(
            "*", f"{' + '.join(f'by_{stage}' for stage in MATCH_PASSES)} AS recovered"
        )
        .selectExpr("*", "with_gps + recovered AS kept")
        .withColumn("kept_pct", percentage(col("kept"), col("raw_rows"), 1))
        .select(
            "scope",
            *stage_conditions,
            "recovered",
            "kept",
            "kept_pct",
            *period_conditions,
        )
    )


def store_funnel(funnel: DataFrame, lake: Lake) -> DataFrame:
    """Write the funnel as a single JSON document with nested yearly metrics and return its rows."""
    document = funnel.selectExpr("struct(*) AS figures").selectExpr(
        f"max(figures) FILTER (WHERE figures.scope = '{ALL_YEARS}') AS total",
        f"sort_array(collect_list(figures) FILTER (WHERE figures.scope != '{ALL_YEARS}')) AS years",
    )
    return lake.write_audit(FUNNEL, document).selectExpr(
        "inline(array_append(years, total))"
    )
