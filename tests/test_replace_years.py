"""Tests for combining two loads in one incident table and reusing intermediate results."""

from __future__ import annotations

from datetime import datetime

from riskmesh.queries import incidents, incidents_sql
from tests.support import assert_same_rows, geom, make_reports, run_sql, write_tables

# Synthetic data for a single street and its police reports.
SECTOR = {"cd_setor": "350000000000001"}
STREET_TABLES = {
    "street_faces": [
        SECTOR
        | {
            "face_id": 1,
            "nm_log": "Direita",
            "geom": geom("LINESTRING", [(-46.6, -23.5)]),
        }
    ],
    "census_aggregates": [SECTOR | {"nm_mun": "Vila", "nm_bairro": "Centro"}],
    "neighbourhood_shapes": [],
}
ADDRESS = {"municipio": "Vila", "bairro": "Centro", "logradouro": "Direita"}
GPS_FIX = {"latitude": "-23.5", "longitude": "-46.6"}
LATE = {"published_at": datetime(2025, 1, 1)}
OLD = {"ano_arquivo": 2023}


def test_addresses_are_matched_once_for_both_loads(
    spark, odd_dir, no_broadcast, written
):
    result_df = incidents.replace_incident_years(spark, odd_dir)
    assert_same_rows(
        result_df, run_sql(incidents_sql.INCIDENTS_AFTER_REBUILT_YEARS, odd_dir)
    )
    assert sum("address_stage" in df.columns for df in written) == 1


def test_reports_excluded_from_both_loads_are_not_parsed(spark, tmp_path, written):
    reports = make_reports(GPS_FIX | LATE, GPS_FIX | LATE | OLD)
    data_dir = write_tables(tmp_path, police_reports=reports, **STREET_TABLES)
    incidents.replace_incident_years(spark, data_dir)
    (parsed_df,) = (
        df for df in written if {"row_id", "street_prefix"} <= set(df.columns)
    )
    assert parsed_df.select("row_id").collect() == [(1,)]


def test_keeps_duplicate_ids_and_limits_late_or_null_timestamp_reports_to_rebuilt_years(
    spark, tmp_path, either_join
):
    null_timestamp = {"published_at": None}
    included = [
        GPS_FIX,
        ADDRESS | LATE,
        ADDRESS | OLD,
        GPS_FIX | null_timestamp,
        ADDRESS | {"ano_arquivo": None},
    ]
    excluded = [
        ADDRESS | LATE | OLD,
        GPS_FIX | null_timestamp | OLD,
        {"municipio": "Nowhere"},
        {},
    ]
    data_dir = write_tables(
        tmp_path, police_reports=make_reports(*included, *excluded) * 2, **STREET_TABLES
    )
    result_df = incidents.replace_incident_years(spark, data_dir).select(
        "row_id", "match_stage"
    )
    expected_stages = [(1, "gps"), (2, "exact"), (3, "exact"), (4, "gps"), (5, "exact")]
    assert sorted(result_df.collect()) == sorted(expected_stages * 2)


def test_empty_input_returns_empty_table(spark, tmp_path, no_broadcast):
    data_dir = write_tables(tmp_path, police_reports=[], **STREET_TABLES)
    assert incidents.replace_incident_years(spark, data_dir).isEmpty()
