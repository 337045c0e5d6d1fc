"""Lazily computed intermediate results for a single query."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from riskmesh.functions.privacy import Secrets
from riskmesh.ml.boosting import MAX_ROUNDS, BoostingSettings
from riskmesh.operators.frames import repartition_small_scan
from riskmesh.plans import businesses, dossier, features, publishing, training
from riskmesh.plans.geocoding import (
    GEOCODE_INPUT_COLUMNS,
    Geocoder,
    geocode_and_drop_unmatched,
)
from riskmesh.plans.incidents import parse_incidents
from riskmesh.plans.mesh import Mesh, cell_universe
from riskmesh.plans.refresh import MESH_TABLES, RefreshContext
from riskmesh.session import run_concurrently
from riskmesh.sources import filesystem
from riskmesh.sources.lake import Lake
from riskmesh.sources.scratch import materialize
from riskmesh.sources.tables import read_table, stream_table

# Dummy secrets that keep query pseudonyms deterministic. They provide no security.
EXAMPLE_SECRETS = Secrets(pepper="test-pepper", salt="test-salt")

# Queries publish to this database, which is separate from the one dashboards read.
PREVIEW_DATABASE = "riskmesh_preview"


class locked_cached_property(cached_property):
    """A thread-safe `cached_property` that is computed only once under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)


class Workbench:
    """Lazy access to the raw tables in a data directory and the results derived from them."""

    def __init__(
        self, spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
    ) -> None:
        self.spark, self.data_dir = spark, str(data_dir)
        self.boosting = BoostingSettings(round_limit)

    def scan(self, name: str) -> DataFrame:
        """Read a raw table without repartitioning."""
        return read_table(self.spark, self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read a raw table, repartitioning small scans to parallelize expensive per-row work."""
        return repartition_small_scan(self.scan(name))

    def arriving_reports(self) -> DataFrame:
        """Read the police reports as a streaming DataFrame."""
        return stream_table(self.spark, self.data_dir, "police_reports")

    def refresh_job(self) -> RefreshContext:
        """Build the context for a full refresh from the raw tables into this query's lake."""
        return RefreshContext(
            self.data_dir, self.lake, EXAMPLE_SECRETS, self.boosting, PREVIEW_DATABASE
        )

    @locked_cached_property
    def lake(self) -> Lake:
        """The scratch lake that this query's jobs write to."""
        return Lake.scratch(self.spark)

    @locked_cached_property
    def reports(self) -> DataFrame:
        """The raw police reports."""
        return self.table("police_reports")

    @locked_cached_property
    def mesh(self) -> Mesh:
        """The mesh of geolocated street faces and cell attributes."""
        return Mesh.build(*map(self.table, MESH_TABLES))

    @locked_cached_property
    def geocoder(self) -> Geocoder:
        """The geocoder, with address lookup tables built from the mesh's streets."""
        return Geocoder.build(self.mesh.streets())

    @locked_cached_property
    def businesses(self) -> DataFrame:
        """The company registry records eligible for export."""
        return businesses.locate_businesses(
            self.scan("company_registry"), self.scan("postcodes")
        )

    @locked_cached_property
    def business_counts(self) -> DataFrame:
        """Business counts per cell and industry division."""
        return materialize(businesses.count_by_cell(self.businesses)).filter(
            "cell IS NOT NULL"
        )

    @locked_cached_property
    def universe(self) -> DataFrame:
        """The feature table covering all cells."""
        mesh, counts = run_concurrently(
            self.spark, lambda: self.mesh, lambda: self.business_counts
        )
        return materialize(cell_universe(mesh.social(), counts))

    def beside_geocoder(
        self, parse: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, Geocoder]:
        """Parse the reports and build the geocoder concurrently, as they are independent."""
        parsed, geocoder = run_concurrently(
            self.spark, lambda: materialize(parse(self.reports)), lambda: self.geocoder
        )
        return parsed, geocoder

    def incidents(self, *columns: str) -> DataFrame:
        """Return geocoded reports with `cell`, `match_stage` and `columns` (default: all)."""

        def extract_features(reports: DataFrame) -> DataFrame:
            features_df = features.extract_incident_features(parse_incidents(reports))
            return (
                features_df.select(*columns, *GEOCODE_INPUT_COLUMNS)
                if columns
                else features_df
            )

        return geocode_and_drop_unmatched(*self.beside_geocoder(extract_features))

    @locked_cached_property
    def described_incidents(self) -> DataFrame:
        """The materialized result of `incidents` with all columns."""
        return materialize(self.incidents())

    @locked_cached_property
    def history(self) -> DataFrame:
        """Incident aggregates per cell and year."""
        return materialize(features.cell_year_history(self.described_incidents))

    @locked_cached_property
    def feature_rows(self) -> DataFrame:
        """Training rows: incidents joined with cell features and history."""
        universe, history = run_concurrently(
            self.spark, lambda: self.universe, lambda: self.history
        )
        return features.join_features(self.described_incidents, universe, history)

    @locked_cached_property
    def training_table(self) -> DataFrame:
        """The training table, written to the lake."""
        return self.lake.write(features.TRAINING_TABLE, self.feature_rows)

    @locked_cached_property
    def training_run(self) -> training.TrainingRun:
        """The saved model and its validation results."""
        return training.train_risk_model(self.training_table, self.lake, self.boosting)

    @locked_cached_property
    def scoring_run(self) -> dossier.ScoringRun:
        """The saved dossier. Fits the model if none is saved, skipping the training audits."""
        if not filesystem.exists(self.spark, self.lake.path(training.RISK_MODEL)):
            model, _ = training.fit_risk_model(
                training.split(self.training_table), self.boosting
            )
            model.save(self.lake, training.RISK_MODEL)
        return dossier.build_dossier(self.training_table, self.lake)

    @locked_cached_property
    def report_view(self) -> DataFrame:
        """The report view, published to the preview database."""
        scored, areas, _ = self.scoring_run
        return publishing.publish_report(scored, areas, self.lake, PREVIEW_DATABASE)
