"""Resumable end-to-end refresh, from raw input to the report view."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from riskmesh.functions.hexgrid import RESOLUTION
from riskmesh.functions.numbers import round_half_up
from riskmesh.functions.privacy import Secrets
from riskmesh.ml.boosting import BoostingSettings
from riskmesh.operators.frames import create_small_dataframe, repartition_small_scan
from riskmesh.plans import (
    businesses,
    dossier,
    features,
    incidents,
    mesh,
    publishing,
    training,
)
from riskmesh.plans.geocoding import Geocoder
from riskmesh.sources import filesystem
from riskmesh.sources.lake import Lake, audit
from riskmesh.sources.landing import read_folder
from riskmesh.sources.scratch import scratch_scope
from riskmesh.sources.tables import read_table
from riskmesh.sources.timings import read_timings

RUNS = "refresh/runs"
RECEIPTS = "refresh/receipts"
OPERATIONS = "operations_report"
WHOLE_RUN = "TOTAL"
MESH_TABLES = ("street_faces", "census_aggregates", "neighbourhood_shapes")
COMPANY_TABLES = ("company_registry", "postcodes")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshContext:
    """Configuration and resources for a refresh run."""

    input_folder: str
    lake: Lake
    secrets: Secrets
    boosting: BoostingSettings = BoostingSettings()
    database: str = publishing.DEFAULT_DATABASE
    forecast_day: date = dossier.FORECAST_DAY
    resolution: int = RESOLUTION

    def table(self, name: str) -> DataFrame:
        """Read a raw table from the input folder."""
        return repartition_small_scan(
            read_table(self.lake.spark, self.input_folder, name)
        )


class Stage(NamedTuple):
    """A pipeline stage with its required input paths and its outputs in the lake."""

    name: str
    outputs: Sequence[str]
    run: Callable[[RefreshContext], DataFrame]
    inputs: Sequence[str] = ()


def _run_business_export(job: RefreshContext) -> DataFrame:
    registry, postcodes = map(job.table, COMPANY_TABLES)
    return businesses.export_businesses(
        registry, postcodes, job.lake, job.secrets, force=True
    )


def _run_mesh(job: RefreshContext) -> DataFrame:
    business_export = businesses.read_export(job.lake)
    return mesh.build_mesh(
        *map(job.table, MESH_TABLES), business_export, job.lake, job.resolution
    )


def _run_incidents(job: RefreshContext) -> DataFrame:
    reports = job.table("police_reports")
    geocoder = Geocoder.build(mesh.read_stored_streets(job.lake))
    pepper = job.secrets.pepper
    return incidents.build_incidents(
        reports, geocoder, job.lake, pepper, resolution=job.resolution
    )


def _run_mesh_from_files(job: RefreshContext) -> DataFrame:
    files = read_folder(job.lake.spark, job.input_folder)
    return mesh.build_mesh_from_files(files, job.lake, job.resolution)


def _run_incidents_from_files(job: RefreshContext) -> DataFrame:
    files = read_folder(job.lake.spark, job.input_folder)
    geocoder = Geocoder.build(mesh.read_stored_streets(job.lake))
    pepper = job.secrets.pepper
    return incidents.ingest_workbooks(
        files, geocoder, job.lake, pepper, resolution=job.resolution
    )


def _run_features(job: RefreshContext) -> DataFrame:
    return features.build_training_table(mesh.read_cell_universe(job.lake), job.lake)


def _run_training(job: RefreshContext) -> DataFrame:
    table = job.lake.read(features.TRAINING_TABLE)
    return training.train_risk_model(table, job.lake, job.boosting).validation


def _score(job: RefreshContext) -> DataFrame:
    table = job.lake.read(features.TRAINING_TABLE)
    return dossier.build_dossier(table, job.lake, job.forecast_day).dossier


def _run_publishing(job: RefreshContext) -> DataFrame:
    scored = job.lake.read(dossier.DOSSIER)
    areas = job.lake.read(dossier.AREA_ATTRIBUTION)
    return publishing.publish_report(scored, areas, job.lake, job.database)


def _parquet_file_names(*tables: str) -> list[str]:
    return [f"{name}.parquet" for name in tables]


_MESH_OUTPUTS = [*mesh.STORED_TABLES, audit(mesh.COVERAGE)]
_INCIDENT_OUTPUTS = [incidents.INCIDENTS, audit(incidents.FUNNEL)]
_DOSSIER_OUTPUTS = [dossier.DOSSIER, dossier.AREA_ATTRIBUTION, dossier.SCORE_RANGE]
_MODEL_STAGES = (
    Stage(
        "build_training_table",
        [features.TRAINING_TABLE, features.YEARLY_HISTORY],
        _run_features,
    ),
    Stage(
        "train_risk_model",
        [training.RISK_MODEL, audit(training.TRAINING_AUDIT)],
        _run_training,
    ),
    Stage("build_dossier", _DOSSIER_OUTPUTS, _score),
    Stage("publish_report_view", [publishing.PUBLISHED], _run_publishing),
)

# Stages used when the input folder contains the raw tables.
STAGES = (
    Stage(
        "export_businesses",
        [businesses.EXPORT],
        _run_business_export,
        _parquet_file_names(*COMPANY_TABLES),
    ),
    Stage("build_mesh", _MESH_OUTPUTS, _run_mesh, _parquet_file_names(*MESH_TABLES)),
    Stage(
        "build_incidents",
        _INCIDENT_OUTPUTS,
        _run_incidents,
        _parquet_file_names("police_reports"),
    ),
    *_MODEL_STAGES,
)

# Stages used when the input folder is the landing folder.
STAGES_FROM_FILES = (
    Stage(
        "build_mesh_from_files",
        _MESH_OUTPUTS,
        _run_mesh_from_files,
        ["census", "faces", "layers"],
    ),
    Stage(
        "ingest_incident_workbooks",
        _INCIDENT_OUTPUTS,
        _run_incidents_from_files,
        ["reports"],
    ),
    *_MODEL_STAGES,
)


def run_refresh(
    job: RefreshContext, force: bool = False, stages: Sequence[Stage] = STAGES
) -> None:
    """Resume from the first incomplete stage, or run every stage if `force` is set.

    A stage is complete when its commit marker matches the current fingerprints of its outputs.
    The markers of all pending stages are invalidated before the first one starts, so partial or
    stale output is never treated as complete.
    """
    lake = job.lake
    required_paths = [
        f"{job.input_folder}/{name}" for stage in stages for name in stage.inputs
    ]
    if missing_paths := [
        path for path in required_paths if not filesystem.exists(lake.spark, path)
    ]:
        raise FileNotFoundError(", ".join(missing_paths))

    outcomes = {stage.name: ("not_reached", None) for stage in stages}
    pending = list(stages)
    while (
        pending
        and not force
        and (row_count := _get_completed_row_count(lake, pending[0])) is not None
    ):
        outcomes[pending.pop(0).name] = ("skipped", row_count)
    for stage in reversed(pending):
        filesystem.write_json(lake.spark, _receipt(lake, stage), {})
    try:
        for stage in pending:
            log.info("running %s", stage.name)
            outcomes[stage.name] = ("failed", None)
            with scratch_scope(lake.spark):
                row_count = stage.run(job).count()
            marker = {
                "rows": row_count,
                "outputs": _get_output_fingerprints(lake, stage),
            }
            filesystem.write_json(lake.spark, _receipt(lake, stage), marker)
            outcomes[stage.name] = ("ran", row_count)
    finally:
        _record_run(lake, outcomes)
    if not pending:
        # Publishing was skipped, so a session-scoped catalog may not have the view yet.
        publishing.register_report(lake, job.database)


def read_run_history(lake: Lake) -> DataFrame:
    """Read the stage outcomes of all recorded runs."""
    schema = "run_no int, stage string, outcome string, output_rows bigint"
    return lake.spark.read.schema(schema).json(lake.path(RUNS))


def build_operations_report(lake: Lake, stages: Sequence[Stage] = STAGES) -> DataFrame:
    """Write a report from a completed refresh's audits, with one row per stage and a total row.

    Address recovery and model error metrics appear on the stages whose audits contain them.
    """
    funnel, training_audit = (
        lake.spark.read.json(lake.path(audit(name)), schema).first()
        for name, schema in (
            (incidents.FUNNEL, "total struct<recovered:bigint, kept_pct:double>"),
            (training.TRAINING_AUDIT, "mae double"),
        )
    )
    stage_metrics = [
        (
            stage.name,
            _get_completed_row_count(lake, stage),
            *(
                funnel.total
                if audit(incidents.FUNNEL) in stage.outputs
                else (None, None)
            ),
            (
                training_audit.mae
                if audit(training.TRAINING_AUDIT) in stage.outputs
                else None
            ),
        )
        for stage in stages
    ]
    stage_metrics.append(
        (WHOLE_RUN, stage_metrics[-1][1], *funnel.total, training_audit.mae)
    )
    schema = "stage string, output_rows bigint, recovered bigint, kept_pct double, mae double"
    duration_s = expr("timestampdiff(MILLISECOND, started_at, finished_at) / 1000")
    timings = (
        read_timings(lake)
        .filter(col("stage").isin(*(stage.name for stage in stages)))
        .withColumn("stage", explode(array("stage", lit(WHOLE_RUN))))
        .groupBy("stage")
        .agg(expr("min(started_at) started_at"), expr("max(finished_at) finished_at"))
        .withColumn("duration_s", round_half_up(duration_s, 2))
    )
    report = create_small_dataframe(lake.spark, stage_metrics, schema).join(
        timings, "stage"
    )
    return lake.write_audit(OPERATIONS, report.coalesce(1))


def _receipt(lake: Lake, stage: Stage) -> str:
    return lake.path(f"{RECEIPTS}/{stage.name}.json")


def _get_output_fingerprints(lake: Lake, stage: Stage) -> dict:
    return {
        name: filesystem.get_content_summary(lake.spark, lake.path(name))
        for name in stage.outputs
    }


def _get_completed_row_count(lake: Lake, stage: Stage) -> int | None:
    marker = filesystem.read_commit_marker(lake.spark, _receipt(lake, stage))
    return (
        marker["rows"]
        if marker.get("outputs") == _get_output_fingerprints(lake, stage)
        else None
    )


def _record_run(lake: Lake, outcomes: dict[str, tuple]) -> None:
    run_no = len(filesystem.list_dir(lake.spark, lake.path(RUNS))) + 1
    records = [
        {"run_no": run_no, "stage": stage, "outcome": outcome, "output_rows": row_count}
        for stage, (outcome, row_count) in outcomes.items()
    ]
    filesystem.write_json(lake.spark, lake.path(f"{RUNS}/{run_no:06}.json"), records)
