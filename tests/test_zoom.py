"""Tests for multi-resolution crime maps and reuse of intermediate results across zoom levels."""

from __future__ import annotations

from riskmesh.plans.refresh import MESH_TABLES
from riskmesh.queries import incidents, incidents_sql
from tests.support import assert_same_rows, geom, make_reports, run_sql, write_tables

# Synthetic data for a single street and its police reports.
SECTOR = {"cd_setor": "350000000000001"}
STREET_MESH = dict.fromkeys(MESH_TABLES, ()) | {
    "street_faces": [
        SECTOR
        | {
            "face_id": 1,
            "nm_log": "Direita",
            "geom": geom("LINESTRING", [(-46.6, -23.5)]),
        }
    ],
    "census_aggregates": [SECTOR | {"nm_mun": "Vila", "nm_bairro": "Centro"}],
}
ADDRESS = {
    "municipio": "Vila",
    "bairro": "Centro",
    "logradouro": "Direita",
    "rubrica": "Roubo",
}
COORDINATES = {"latitude": "-23.5", "longitude": "-46.6"}


def test_source_tables_are_scanned_once_for_all_zoom_levels(spark, small_dir, written):
    incidents.build_zoom_levels(spark, small_dir)
    scanned_files = [file for df in written for file in df.inputFiles()]
    for table in ("street_faces", "census_aggregates", "police_reports"):
        assert sum(table in file for file in scanned_files) == 1


def test_reports_are_aggregated_by_location_before_materializing(
    spark, tmp_path, no_broadcast, written
):
    data_dir = write_tables(
        tmp_path,
        police_reports=make_reports(*[ADDRESS, COORDINATES] * 50),
        **STREET_MESH,
    )
    levels_df = incidents.build_zoom_levels(spark, data_dir, [10])
    assert levels_df.select("incidents", "by_address").collect() == [(100, 50)]
    assert max(df.count() for df in written if "severity" in df.columns) == 2


def test_counts_duplicate_ids_and_null_offences_but_not_reports_without_location(
    spark, tmp_path
):
    zero_coords = {"latitude": "0.0", "longitude": "0.0"}
    reports = make_reports(
        COORDINATES,
        ADDRESS | COORDINATES,
        ADDRESS,
        ADDRESS | zero_coords,
        zero_coords,
        {},
    )
    data_dir = write_tables(tmp_path, police_reports=reports * 2, **STREET_MESH)
    levels_df = incidents.build_zoom_levels(spark, data_dir, [11, 7, 11]).drop("cell")
    assert sorted(levels_df.collect()) == [
        (level, "VILA", "CENTRO", 1, 8, 4, 32) for level in (7, 11)
    ]


def test_edge_cases_match_reference_sql_with_broadcast_disabled(
    spark, odd_dir, no_broadcast
):
    expected = run_sql(incidents_sql.ZOOM_LEVELS, odd_dir)
    assert_same_rows(incidents.build_zoom_levels(spark, odd_dir), expected)
