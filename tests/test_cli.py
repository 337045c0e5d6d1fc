"""End-to-end CLI tests that run jobs sequentially against a single data lake."""

from __future__ import annotations

from pathlib import Path

import pytest

from riskmesh import cli
from riskmesh.plans import (
    businesses,
    evaluation,
    forecast,
    grids,
    incidents,
    maps,
    mesh,
    roads,
)
from riskmesh.streaming import inbox
from tests.support import read_rows


@pytest.fixture
def run(lake, monkeypatch):
    # Dummy secrets for testing.
    monkeypatch.setenv(cli.PEPPER_VARIABLE, "made-up-pepper")
    monkeypatch.setenv(cli.SALT_VARIABLE, "made-up-salt")

    def run_job(command: str, input_dir: str | None = None) -> None:
        cli.main(
            [
                *command.split(),
                "--output",
                lake.root,
                *(["--input", input_dir] if input_dir else []),
            ]
        )

    return run_job


@pytest.mark.parametrize(
    "command, output",
    [
        ("export-businesses", businesses.EXPORT),
        ("merge-registry", businesses.COMPANIES),
        (
            "load-incidents --gps-only --years 2024",
            f"{incidents.INCIDENTS}/ano_arquivo=2024",
        ),
        ("side-grids", grids.MASTER_GRID),
        ("zoom-levels --resolutions 7", "zoom_levels/resolution=7"),
        ("clip-map", maps.CLIPPED_WAYS),
    ],
)
def test_raw_table_job_writes_output(run, lake, small_dir, command, output):
    run(command, small_dir)
    assert not lake.read(output).isEmpty()


def test_pipeline_stages_run_individually(spark, run, lake, small_dir):
    for command in ("mesh", "load-incidents"):
        run(command, small_dir)
    for command in (
        "features",
        "train --round-limit 5",
        "score --forecast-day 2027-01-03",
    ):
        run(command)
    run("publish --database one_by_one")
    forecasts = spark.table("one_by_one.risk_report").filter("is_forecast")
    days = forecasts.selectExpr(
        "string(data_fato)", "feat_dia_semana", "nome_mes_pt"
    ).distinct()
    assert days.collect() == [("2027-01-03", 7, "Janeiro")]

    for command in (
        "publish-scores --database one_by_one",
        "forecast --year 2026",
        "evaluate",
    ):
        run(command)
    run("score-roads", small_dir)
    assert 4 * spark.table("one_by_one.cell_risk_scores").count() == forecasts.count()
    assert lake.read_audit(evaluation.DRIFT).count() == 15
    assert lake.has(forecast.FORECAST) and lake.has(roads.ROAD_SCORES)


@pytest.fixture
def landing(small_dir, tmp_path) -> str:
    for file in read_rows(small_dir, "landed_files"):
        path = Path(tmp_path, "landing", file["file_path"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
    return str(tmp_path / "landing")


def test_refresh_from_files_populates_report_view(spark, run, lake, landing):
    run("refresh --from-files --round-limit 5 --database from_files", landing)
    history = spark.table("from_files.risk_report").filter("NOT is_forecast")
    scored = (
        history.filter("risco_predito_ia BETWEEN 0.5 AND 10")
        .select("dossier_id")
        .distinct()
    )
    assert scored.count() == lake.read(incidents.INCIDENTS).count() > 1


def test_landing_folder_jobs_write_outputs(run, lake, landing):
    for command in (
        "mesh-from-files",
        "load-workbooks",
        "compact-shards",
        "drain-inbox",
    ):
        run(command, landing)
    for command in ("load-changed", "poi-grid-from-files"):
        run(command, landing)
    assert lake.has(grids.POI_GRID)
    assert lake.has(mesh.GAZETTEER) and not lake.read(incidents.INCIDENTS).isEmpty()
    assert (
        lake.read(inbox.COMPACTED_TABLE).count()
        == lake.read(businesses.COMPACTED).count()
        > 0
    )


def test_job_exits_when_secret_or_gazetteer_is_missing(run, small_dir, monkeypatch):
    with pytest.raises(SystemExit, match="gazetteer"):
        run("load-incidents", small_dir)
    monkeypatch.delenv(cli.PEPPER_VARIABLE)
    with pytest.raises(SystemExit, match=cli.PEPPER_VARIABLE):
        run("refresh", small_dir)
