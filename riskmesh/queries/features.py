"""Queries for the training table and derived outputs that do not require a model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskmesh.plans import dossier, evaluation, features, incidents, training
from riskmesh.queries.workbench import EXAMPLE_SECRETS, Workbench
from riskmesh.session import run_concurrently
from riskmesh.sources.scratch import materialize


def _load_incident_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date, location and severity of each incident."""
    workbench = Workbench(spark, data_dir)
    return materialize(
        workbench.incidents("row_id", "dataocorrencia", "event_year", features.LABEL)
    )


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the training table from the stored incident table and the mesh."""
    workbench = Workbench(spark, data_dir)

    def write_incidents() -> None:
        build_draft = partial(incidents.draft_incidents, pepper=EXAMPLE_SECRETS.pepper)
        incidents.overwrite_year_partitions(
            incidents.finalise_incidents(*workbench.beside_geocoder(build_draft)),
            workbench.lake,
        )

    cell_universe, _ = run_concurrently(
        spark, lambda: workbench.universe, write_incidents
    )
    return features.build_training_table(cell_universe, workbench.lake)


def check_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count for each release check on the training table."""
    return features.check_training_table(Workbench(spark, data_dir).feature_rows)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's chronological position, train/validation subset and weight."""
    return training.split_with_row_position(_load_incident_timeline(spark, data_dir))


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per severity, overall and by train/validation subset."""
    return training.severity_distribution(_load_incident_timeline(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's drift between the training and validation sets."""
    return evaluation.feature_drift(Workbench(spark, data_dir).training_table)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric encoding used for each category at scoring time."""
    workbench = Workbench(spark, data_dir)
    return training.encode_categories(workbench.described_incidents, workbench.lake)


def cell_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's location and features as of its latest incident."""
    return dossier.cell_profiles(Workbench(spark, data_dir).feature_rows)


def expand_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 16 forecast scenarios for every cell with incidents."""
    return dossier.expand_scenarios(cell_profiles(spark, data_dir))


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic fixed-size samples of the validation set and the dossier."""
    return dossier.explanation_samples(_load_incident_timeline(spark, data_dir))


def baseline_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline risk and alert levels using only the previous year's mean severity."""
    timeline = _load_incident_timeline(spark, data_dir)
    history = materialize(features.cell_year_history(timeline))
    return dossier.baseline_risk_report(features.with_previous_year(timeline, history))
