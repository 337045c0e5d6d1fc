"""Test skipping, resuming and forcing the stages of the full refresh."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from riskmesh.functions.privacy import Secrets
from riskmesh.plans import publishing, refresh
from riskmesh.queries import models
from riskmesh.queries.incidents_sql import GEOCODE_FUNNEL
from riskmesh.sources import filesystem
from tests.support import run_sql


@pytest.fixture
def job(small_dir, lake, monkeypatch) -> refresh.RefreshContext:
    monkeypatch.setattr(publishing, "register_report", lambda *_: None)
    # Dummy secrets for testing.
    return refresh.RefreshContext(
        small_dir, lake, Secrets("made-up-pepper", "made-up-salt")
    )


def run_stub_refresh(
    job: refresh.RefreshContext, force: bool = False, failing: str | None = None
) -> list[str]:
    """Run a refresh with three stub stages and return the outcome of each."""

    def make_stage(name: str) -> refresh.Stage:
        def run(_: refresh.RefreshContext):
            if name == failing:
                raise InterruptedError
            filesystem.write_json(job.lake.spark, job.lake.path(f"{name}/data"), name)
            return job.lake.spark.range(2)

        return refresh.Stage(name, [name], run)

    if failing:
        with pytest.raises(InterruptedError):
            refresh.run_refresh(job, force, list(map(make_stage, "abc")))
    else:
        refresh.run_refresh(job, force, list(map(make_stage, "abc")))
    return [
        row.outcome for row in sorted(refresh.read_run_history(job.lake).collect())[-3:]
    ]


def test_finished_stages_are_skipped_unless_forced(job):
    assert run_stub_refresh(job) == ["ran"] * 3
    assert run_stub_refresh(job) == ["skipped"] * 3
    assert run_stub_refresh(job, force=True) == ["ran"] * 3


def test_corrupt_output_reruns_its_stage_and_downstream_stages(job):
    run_stub_refresh(job)
    Path(job.lake.path("b/data")).write_text("")
    assert run_stub_refresh(job) == ["skipped", "ran", "ran"]


def test_upstream_rerun_invalidates_downstream_output(job):
    run_stub_refresh(job)
    assert run_stub_refresh(job, force=True, failing="b") == [
        "ran",
        "failed",
        "not_reached",
    ]
    assert run_stub_refresh(job) == ["skipped", "ran", "ran"]


def test_inputs_are_checked_before_any_stage_starts(job, tmp_path):
    with pytest.raises(FileNotFoundError, match="police_reports"):
        refresh.run_refresh(replace(job, input_folder=str(tmp_path)))
    assert not Path(job.lake.root).exists()


def test_operations_report_matches_refresh_audits(spark, small_dir):
    rows = {
        row.stage: row
        for row in models.operations_report(spark, small_dir, 3).collect()
    }
    stages = [rows.pop(stage.name) for stage in refresh.STAGES]
    total = rows.pop("TOTAL")
    (funnel,) = (
        row for row in run_sql(GEOCODE_FUNNEL, small_dir) if row["scope"] == "TOTAL"
    )
    recovery = (funnel["recovered"], funnel["kept_pct"])
    nulls = (None, None, None)
    assert (
        not rows and total[1:4] == (stages[-1].output_rows, *recovery) and total.mae > 0
    )
    assert [row[2:5] for row in stages] == [
        nulls,
        nulls,
        (*recovery, None),
        nulls,
        (None, None, total.mae),
        nulls,
        nulls,
    ]
    assert stages[2].output_rows == stages[3].output_rows == funnel["kept"]
    times = [
        timestamp for row in stages for timestamp in (row.started_at, row.finished_at)
    ]
    assert times == sorted(times) and (total.started_at, total.finished_at) == (
        times[0],
        times[-1],
    )
    for row in [*stages, total]:
        seconds = (row.finished_at - row.started_at).total_seconds()
        assert 0 < row.duration_s == pytest.approx(seconds, abs=0.0051)
