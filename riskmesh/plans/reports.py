"""Row-level transformations for raw police reports, with no joins or shuffles.

Each `with_` function adds columns and preserves the raw fields, so calls can be chained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, month, when, year

from riskmesh.functions import dates, hexgrid, offences, text
from riskmesh.functions.numbers import parse_coordinate
from riskmesh.functions.privacy import pseudonym
from riskmesh.operators.frames import filter_without_pushdown

FREE_TEXT_FIELDS = (
    "municipio",
    "bairro",
    "logradouro",
    "horaocorrencia",
    "rubrica",
    "descr_tipolocal",
    "periodo_nativo",
)

# Latitudes at or above this value, especially zero, are form defaults rather than GPS fixes.
GPS_MAX_LATITUDE = -10.0


def clean_fields(reports: DataFrame) -> DataFrame:
    """Replace the free-text fields with their cleaned text."""
    return reports.withColumns(
        {name: text.clean_text(name) for name in FREE_TEXT_FIELDS}
    )


def pseudonymise(reports: DataFrame, pepper: str) -> DataFrame:
    """Pseudonymise the report number, normalising it first so formatting variants match."""
    report_pseudonym = pseudonym(
        reports.sparkSession, text.clean_text("num_bo"), pepper
    )
    return reports.withColumn("num_bo", report_pseudonym)


def with_city(reports: DataFrame) -> DataFrame:
    """Add the `city` key."""
    return reports.withColumn("city", text.place_key("municipio"))


def with_address(reports: DataFrame, condition: str = "true") -> DataFrame:
    """Add the `city`, `neighbourhood`, `street` and `street_prefix` keys.

    Rows that do not match the SQL `condition` skip normalisation and get unknown keys.
    """
    source_columns = {
        "city": "municipio",
        "neighbourhood": "bairro",
        "street": "logradouro",
    }
    place_keys = {
        key: text.place_key(expr(f"if({condition}, {column}, NULL)"))
        for key, column in source_columns.items()
    }
    keyed = reports.withColumns(place_keys).withColumn(
        "street", text.street_key(col("street"))
    )
    return keyed.withColumn("street_prefix", text.street_prefix(col("street")))


def with_gps(reports: DataFrame, resolution: int = hexgrid.RESOLUTION) -> DataFrame:
    """Add parsed `lat` and `lon`, and `cell_number` when the coordinates are plausible."""
    cell_number = hexgrid.latlon_to_cell_number("lat", "lon", resolution)
    return reports.withColumns(
        {"lat": parse_coordinate("latitude"), "lon": parse_coordinate("longitude")}
    ).withColumn("cell_number", when(col("lat") < GPS_MAX_LATITUDE, cell_number))


def with_occurrence_and_registration_dates(reports: DataFrame) -> DataFrame:
    """Add the parsed `occurred` and `registered` dates."""
    return reports.withColumns(
        {
            "occurred": dates.parse_date("dataocorrencia"),
            "registered": dates.parse_date("dataregistro"),
        }
    )


def with_event_date(reports: DataFrame) -> DataFrame:
    """Add `event_date`: the occurrence date, falling back to the registration date."""
    return with_occurrence_and_registration_dates(reports).withColumn(
        "event_date", coalesce("occurred", "registered")
    )


def with_day_period(reports: DataFrame) -> DataFrame:
    """Add the reported `day_period`, giving the hour and the period text equal precedence."""
    return reports.withColumn(
        "day_period", dates.day_period("horaocorrencia", "periodo_nativo")
    )


def with_clock_period(reports: DataFrame) -> DataFrame:
    """Add `event_hour` and derive `sazon_periodo` from it, falling back to `day_period`."""
    period = dates.period_from_hour(col("event_hour"), otherwise=col("day_period"))
    return reports.withColumn(
        "event_hour", dates.parse_hour("horaocorrencia")
    ).withColumn("sazon_periodo", period)


def with_calendar(reports: DataFrame) -> DataFrame:
    """Add the year, month, weekday and day type of the `event_date`."""
    return reports.withColumns(
        {
            "event_year": year("event_date"),
            "feat_mes": month("event_date"),
            "feat_dia_semana": dates.iso_weekday("event_date"),
            "feat_tipo_dia": dates.day_type("event_date"),
        }
    )


def with_offence(reports: DataFrame) -> DataFrame:
    """Add the `severity` and the victim `profile`, from the raw or the cleaned offence."""
    offence = col("_offence")
    return (
        reports.withColumn("_offence", text.fold("rubrica"))
        .withColumns(
            {
                "severity": offences.severity(offence),
                "profile": offences.victim_profile(offence),
            }
        )
        .drop("_offence")
    )


def filter_not_null(reports: DataFrame, *derived_columns: str) -> DataFrame:
    """Keep rows where all `derived_columns` are non-null."""
    return filter_without_pushdown(
        reports, expr(" AND ".join(f"{name} IS NOT NULL" for name in derived_columns))
    )


def gps_reports(reports: DataFrame) -> DataFrame:
    """Return reports that have a GPS fix, with their cell, severity and victim profile."""
    return with_offence(filter_not_null(with_gps(reports), "cell_number"))


def dated_reports(reports: DataFrame) -> DataFrame:
    """Return reports with a non-null `event_date`."""
    return filter_not_null(with_event_date(reports), "event_date")
