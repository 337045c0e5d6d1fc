"""Tests for the training table audits and the file scans they require."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from riskmesh.operators.frames import create_small_dataframe
from riskmesh.plans import features, incidents
from riskmesh.plans.businesses import MACRO_GROUPS
from riskmesh.plans.mesh import SOCIAL_FEATURES
from riskmesh.sources.lake import Lake, audit
from tests.support import make_reports, raw_table, setting

# Synthetic police reports.
COORDINATES = {"latitude": "-23.5", "longitude": "-46.6"}
FATAL_ROBBERY_REPORT = COORDINATES | {
    "rubrica": "Latrocínio",
    "dataocorrencia": "2024-03-05",
}
THEFT_REPORT = COORDINATES | {"rubrica": "Furto", "ano_arquivo": 2023}


def write_incidents(lake: Lake, reports: list[dict]) -> None:
    reports_df = raw_table(lake.spark, "police_reports", reports)
    incidents.build_incidents(reports_df, None, lake, "made-up-pepper")


def build(lake: Lake):
    numeric_schema = ", ".join(
        f"{name} double" for name in (*SOCIAL_FEATURES, *MACRO_GROUPS)
    )
    empty_mesh_df = create_small_dataframe(
        lake.spark, [], f"cell string, cidade string, bairro string, {numeric_schema}"
    )
    return features.build_training_table(empty_mesh_df, lake)


def read_audit_records(lake: Lake, name: str) -> list[dict]:
    files = Path(lake.path(audit(name))).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


@pytest.mark.parametrize(
    ("reports", "per_label"),
    [
        (
            make_reports(
                FATAL_ROBBERY_REPORT, COORDINATES, THEFT_REPORT, THEFT_REPORT, {}
            )
            * 2,
            {1: 2, 2: 4, 10: 2},
        ),
        ([], {}),
    ],
    ids=["repeated_undated_and_null", "empty"],
)
def test_audit_lists_observed_labels_in_sorted_order(
    lake, either_join, reports, per_label
):
    write_incidents(lake, reports)
    row_count = build(lake).count()
    assert row_count == sum(per_label.values())
    label_counts = [
        {features.LABEL: label, "rows": count} for label, count in per_label.items()
    ]
    assert read_audit_records(lake, features.TRAINING_TABLE) == [
        {"rows": row_count, "labels": label_counts}
    ]


def test_audit_does_not_rescan_training_table(lake, monkeypatch):
    write_incidents(lake, make_reports(FATAL_ROBBERY_REPORT))
    scanned_files, write_audit = {}, Lake.write_audit

    def spy(lake, name, metrics_df):
        scanned_files[name] = metrics_df.inputFiles()
        return write_audit(lake, name, metrics_df)

    monkeypatch.setattr(Lake, "write_audit", spy)
    build(lake)
    assert scanned_files[features.TRAINING_TABLE] == []


def test_valid_files_are_checked_in_single_scan(spark, lake, monkeypatch, capsys):
    write_incidents(lake, make_reports(FATAL_ROBBERY_REPORT, THEFT_REPORT))
    dataframe_cls = type(spark.range(0))
    collect = dataframe_cls.collect

    def spy(df):
        df.explain()
        return collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", spy)
    lake.salvage(incidents.INCIDENTS, incidents.INCIDENT_SCHEMA)
    assert capsys.readouterr().out.count("FileScan") == 1


@pytest.mark.parametrize("session_ignores_damage", ["false", "true"])
def test_file_with_corrupt_pages_is_reported_and_not_counted(
    spark, lake, session_ignores_damage
):
    write_incidents(lake, make_reports(FATAL_ROBBERY_REPORT, THEFT_REPORT))
    (corrupt_file,) = Path(lake.path("incidents/ano_arquivo=2023")).glob("*.parquet")
    # Simulate corruption by overwriting the first page and leaving the footer intact.
    corrupt_file.write_bytes(b"PAR1" + b"\xff" * 96 + corrupt_file.read_bytes()[100:])
    corrupt_file.with_name(f".{corrupt_file.name}.crc").unlink()
    with setting(spark, "spark.sql.files.ignoreCorruptFiles", session_ignores_damage):
        assert build(lake).select("row_id").collect() == [(1,)]
    expected_record = {
        "file_path": f"file:{corrupt_file}",
        "reason": "1 rows cannot be read",
    }
    assert read_audit_records(lake, "skipped_incident_files") == [expected_record]
    assert read_audit_records(lake, features.TRAINING_TABLE)[0]["rows"] == 1
