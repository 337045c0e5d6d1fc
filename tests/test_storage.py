"""Tests for persisted job output: reruns, partial reloads, corrupt files and interrupted writes."""

from __future__ import annotations

import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import every, expr, length, lit

from riskmesh.functions.privacy import Secrets
from riskmesh.operators.frames import create_small_dataframe
from riskmesh.plans import businesses, incidents, maps, mesh
from riskmesh.plans.geocoding import Geocoder
from riskmesh.plans.refresh import MESH_TABLES
from riskmesh.queries import mesh as mesh_queries
from riskmesh.queries import mesh_sql
from riskmesh.sources import catalog, scratch
from riskmesh.sources.lake import Lake
from riskmesh.sources.tables import read_table
from riskmesh.sources.timings import read_timings
from riskmesh.sources.upserts import UpsertTable
from tests.support import (
    assert_same_rows,
    geom,
    make_reports,
    raw_table,
    collect_rows,
    run_sql,
)

# Dummy secrets for testing.
TEST_SECRETS = Secrets("made-up-pepper", "made-up-salt")
GEOLOCATED_REPORT = {"latitude": "-23.5", "longitude": "-46.6", "num_bo": "RAW123/2024"}


def list_parquet_files(lake: Lake, name: str) -> list[Path]:
    return sorted(Path(lake.path(name)).rglob("*.parquet"))


def load(spark, lake, reports, years=None):
    reports_df = raw_table(spark, "police_reports", reports)
    return incidents.build_incidents(reports_df, None, lake, TEST_SECRETS.pepper, years)


def test_export_is_skipped_if_complete_and_rewritten_if_partial(spark, small_dir, lake):
    tables = [
        read_table(spark, small_dir, name) for name in ("company_registry", "postcodes")
    ]
    rows = collect_rows(businesses.export_businesses(*tables, lake, TEST_SECRETS))
    initial_files = list_parquet_files(lake, businesses.EXPORT)
    column_types = dict(lake.read(businesses.EXPORT).dtypes)
    assert set(column_types.values()) == {"string"} and "cnpj" not in column_types

    businesses.export_businesses(*tables, lake, TEST_SECRETS)
    assert list_parquet_files(lake, businesses.EXPORT) == initial_files

    Path(lake.path(businesses.EXPORT), "_SUCCESS").unlink()
    assert_same_rows(businesses.export_businesses(*tables, lake, TEST_SECRETS), rows)
    assert not set(initial_files) & set(list_parquet_files(lake, businesses.EXPORT))


def test_reload_overwrites_only_selected_year_partitions(spark, lake):
    load(
        spark,
        lake,
        make_reports(
            *({"ano_arquivo": year, **GEOLOCATED_REPORT} for year in range(2022, 2025))
        ),
    )
    files_2022 = list_parquet_files(lake, "incidents/ano_arquivo=2022")
    late_reports = make_reports(
        {"ano_arquivo": 2022, **GEOLOCATED_REPORT},
        {"ano_arquivo": 2023},
        GEOLOCATED_REPORT,
        first_id=10,
    )
    for _ in range(2):
        incidents_df = load(spark, lake, late_reports, years=[2023, 2024])
        assert sorted(incidents_df.select("row_id", "ano_arquivo").collect()) == [
            (1, 2022),
            (12, 2024),
        ]
    assert list_parquet_files(lake, "incidents/ano_arquivo=2022") == files_2022
    assert "RAW123" not in str(collect_rows(incidents_df))

    (audit_file,) = Path(lake.path("audits/geocode_funnel")).glob("*.json")
    audit = json.loads(audit_file.read_text())
    assert (audit["total"]["raw_rows"], audit["total"]["kept_pct"]) == (2, 50.0)
    assert [(year["scope"], year["kept"]) for year in audit["years"]] == [
        ("2023", 0),
        ("2024", 1),
    ]


def test_failed_load_preserves_existing_partition(spark, lake):
    incidents_df = load(spark, lake, make_reports(GEOLOCATED_REPORT))
    initial_files = list_parquet_files(lake, incidents.INCIDENTS)
    failing_df = scratch.materialize(incidents_df).withColumn(
        "cell", expr("string(raise_error('stop'))")
    )
    with pytest.raises(Exception, match="stop"):
        incidents.overwrite_year_partitions(failing_df, lake, [2024])
    assert list_parquet_files(lake, incidents.INCIDENTS) == initial_files


def test_corrupt_files_are_skipped_and_reported(spark, lake):
    reports = (
        {"ano_arquivo": year, **GEOLOCATED_REPORT} for year in (2024, 2023, 2022)
    )
    load(spark, lake, make_reports(*reports))
    no_footer, bad_pages, _ = list_parquet_files(lake, incidents.INCIDENTS)
    no_footer.write_bytes(no_footer.read_bytes()[:50])
    bad_pages.write_bytes(b"PAR1" + b"\xff" * 96 + bad_pages.read_bytes()[100:])
    bad_pages.with_name(f".{bad_pages.name}.crc").unlink()
    recovered_df, skipped_df = lake.salvage(
        incidents.INCIDENTS, "absent string, row_id bigint"
    )
    assert recovered_df.select("absent", "row_id").collect() == [(None, 1)]
    skipped_paths = sorted(row.file_path for row in skipped_df.collect())
    assert skipped_paths == [f"file:{no_footer}", f"file:{bad_pages}"]


def test_zero_byte_file_is_reported_but_zero_row_file_is_not(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "a lake"))
    load(
        spark,
        lake,
        make_reports(GEOLOCATED_REPORT, {"ano_arquivo": 2023, **GEOLOCATED_REPORT}),
    )
    load(spark, lake, [], years=[2023])
    assert len(list_parquet_files(lake, "incidents/ano_arquivo=2023")) == 1
    zero_byte_file = Path(lake.path("incidents/ano_arquivo=2024/part-9.parquet"))
    zero_byte_file.touch()
    recovered_df, skipped_df = lake.salvage(
        incidents.INCIDENTS, "row_id bigint, ano_arquivo int"
    )
    assert recovered_df.collect() == [(1, 2024)]
    assert skipped_df.collect() == [(f"file:{zero_byte_file}", "no readable footer")]


def test_directory_count_stays_bounded_after_many_merges(spark, lake):
    table = UpsertTable(lake, "keyed", "key int, value int", ["key"], snapshot_every=4)
    for version in range(40):
        table.merge(
            create_small_dataframe(
                spark, [(version, version), (-1, version)], table.schema
            )
        )
    assert dict(table.read().collect()) == {-1: 39} | {
        version: version for version in range(40)
    }
    assert len(list(Path(lake.path("keyed")).iterdir())) == 8


def test_upsert_is_atomic_and_idempotent(spark, lake):
    table = UpsertTable(lake, "keyed", "key int, value int", ["key"], snapshot_every=3)
    assert table.read().isEmpty()
    expected = {}
    for version in range(8):
        changes = {version: version, 0: -version}
        batch_df = create_small_dataframe(spark, changes.items(), table.schema)
        with pytest.raises(Exception, match="stop"):
            table.merge(
                batch_df.repartition(1).withColumn(
                    "value", expr("int(raise_error('stop'))")
                )
            )
        assert dict(table.read().collect()) == expected
        table.merge(batch_df, version)
        table.merge(batch_df.withColumn("value", lit(99)), version)
        expected |= changes
    assert dict(table.read().collect()) == expected


def test_extract_upserts_are_order_independent_and_idempotent(spark, odd_dir, lake):
    registry_df = read_table(spark, odd_dir, "company_registry")
    secrets = Secrets("test-pepper", "test-salt")
    businesses.upsert_extracts(
        registry_df.filter("year(data_extracao) >= 2025"), lake, secrets
    )
    merged_df = businesses.upsert_extracts(
        registry_df.filter("year(data_extracao) <= 2025"), lake, secrets
    )
    assert_same_rows(merged_df, run_sql(mesh_sql.CURRENT_COMPANIES, odd_dir))
    assert (
        lake.read_audit("registry_extracts")
        .agg(F.sum("rows_without_number"))
        .first()[0]
        > 0
    )


def test_mesh_requires_street_faces_but_not_companies(spark, small_dir, lake, tmp_path):
    mesh_df = mesh.build_mesh(
        *(read_table(spark, small_dir, name) for name in MESH_TABLES), None, lake
    )
    assert mesh_df.agg(F.min("streets"), F.max("businesses")).first() == (1, 0)
    assert lake.read_audit(mesh.COVERAGE).first().status == "without_businesses"
    assert_same_rows(
        mesh.read_stored_streets(lake), run_sql(mesh_sql.STREET_CELLS, small_dir)
    )
    with pytest.raises(AnalysisException):
        mesh_queries.build_mesh(spark, str(tmp_path))


def test_read_stored_streets_falls_back_to_nested_gazetteer(spark, small_dir, lake):
    lake.write(mesh.GAZETTEER, mesh_queries.build_gazetteer(spark, small_dir))
    assert_same_rows(
        mesh.read_stored_streets(lake), run_sql(mesh_sql.STREET_CELLS, small_dir)
    )


def test_stored_gazetteer_is_complete_and_invalid_coordinates_are_counted(
    spark, small_dir, lake
):
    faces_df, *other_dfs = (read_table(spark, small_dir, name) for name in MESH_TABLES)
    # Synthetic coordinates that are out of range because the decimal point is missing.
    invalid_face = {"face_id": -1, "geom": geom("LINESTRING", [(-4663333333.0, -23.5)])}
    companies = [("47", -23.5, lon) for lon in (-46.6, -46633333.0, -4663333333.0)]
    companies = create_small_dataframe(
        spark, companies, "cnae_fiscal_principal string, lat float, lon float"
    )
    faces_df = faces_df.union(raw_table(spark, "street_faces", [invalid_face]))
    mesh_df = mesh.build_mesh(faces_df, *other_dfs, companies, lake)
    all_cell_ids_valid = every(length("cell").eqNullSafe(15))
    assert mesh_df.agg(F.sum("businesses"), all_cell_ids_valid).first() == (1, True)
    audit = lake.read_audit(mesh.COVERAGE).first()
    assert (audit.faces_off_earth, audit.businesses_off_earth) == (1, 2)
    assert_same_rows(lake.read(mesh.GAZETTEER), run_sql(mesh_sql.GAZETTEER, small_dir))


def test_incident_resolution_must_match_gazetteer(spark, small_dir, lake):
    mesh.build_mesh(
        *(read_table(spark, small_dir, name) for name in MESH_TABLES), None, lake, 8
    )
    reports_df = read_table(spark, small_dir, "police_reports")
    job_args = (
        reports_df,
        Geocoder.build(mesh.read_stored_streets(lake)),
        lake,
        TEST_SECRETS.pepper,
    )
    with pytest.raises(ValueError, match="resolution 8, not 9"):
        incidents.build_incidents(*job_args)
    incidents_df = incidents.build_incidents(*job_args, resolution=8)
    assert incidents_df.selectExpr("left(cell, 2)").distinct().collect() == [("a8",)]
    timings = sorted(
        read_timings(lake).select("started_at", "finished_at", "stage").collect()
    )
    assert [row.stage for row in timings] == ["build_mesh", "build_incidents"]
    assert (
        timings[0].started_at
        < timings[0].finished_at
        <= timings[1].started_at
        < timings[1].finished_at
    )


def test_clip_extract_is_idempotent(spark, small_dir, lake, tmp_path):
    extract_dfs = (
        read_table(spark, small_dir, name) for name in ("map_nodes", "way_nodes")
    )
    clipped_dfs = maps.clip_extract(*extract_dfs, lake)
    for actual_df, expected_df in zip(
        maps.clip_extract(*clipped_dfs, Lake(spark, str(tmp_path / "again"))),
        clipped_dfs,
    ):
        assert_same_rows(actual_df, expected_df)


def test_profile_without_geometry_returns_only_total_row(spark):
    assert maps.profile_features(spark.range(7)).collect() == [("TOTAL", 7, 0, [])]


def test_table_can_be_registered_with_relative_path(spark, tmp_path):
    lake = Lake(spark, os.path.relpath(tmp_path))
    lake.write("numbers", spark.range(3))
    catalog.create_database(spark, "relative", lake.root)
    table_name = catalog.replace_table(
        spark, "relative", "numbers", lake.path("numbers")
    )
    assert spark.table(table_name).count() == 3


def test_replace_table_rejects_managed_table(spark, lake):
    catalog.create_database(spark, "managed", lake.root)
    spark.range(3).write.saveAsTable("managed.numbers")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.replace_table(spark, "managed", "numbers", lake.path("other"))


def test_scratch_tables_use_scratch_root_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file, *_ = scratch.materialize(spark.range(3)).inputFiles()
        assert scratch.get_scratch_root(spark).removeprefix("file:") in scoped_file
    assert not Path(scoped_file.removeprefix("file:")).exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_scratch_root_uses_checkpoint_dir_or_falls_back_to_warehouse(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:/data"}
    )
    assert scratch.get_scratch_root(session).startswith("hdfs:/data/")
    session.conf["spark.checkpoint.dir"] = "hdfs:/shared/"
    assert scratch.get_scratch_root(session) == "hdfs:/shared"
