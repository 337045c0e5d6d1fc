"""Queries for model training, scoring, explainability and downstream reporting.

Each query retrains its model, but training is deterministic, so results are consistent.
Boosting stops early when validation error stops improving, or otherwise at `round_limit`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmesh.ml.boosted import SHAP_PREFIX
from riskmesh.ml.boosting import MAX_ROUNDS
from riskmesh.plans import forecast, publishing, refresh, training
from riskmesh.plans.dossier import RISK
from riskmesh.plans.features import LABEL
from riskmesh.queries.workbench import PREVIEW_DATABASE, Workbench

DASHBOARD_COLUMNS = (
    "dossier_id",
    "cell",
    "cidade",
    "bairro",
    "data_fato",
    "ano",
    "nome_mes_pt",
    "cal_tipo_dia",
    "geometria_ponto",
    LABEL,
    RISK,
    "score_impacto_ponderado",
    "is_high_signal",
    "nivel_alerta",
    "status_dado",
    "qualidade_predicao",
    "rubrica_cenario",
)


def train_risk_model(
    spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
) -> DataFrame:
    """Train and save the boosted model, and return its validation predictions."""
    validation = Workbench(spark, data_dir, round_limit).training_run.validation
    return validation.select("row_id", LABEL, "prediction")


def fit_tweedie_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the log-linear baseline, and return its validation predictions."""
    workbench = Workbench(spark, data_dir)
    return training.train_baseline(workbench.training_table, workbench.lake)


def boosting_learning_curve(
    spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
) -> DataFrame:
    """Return training and validation error per boosting round, and the selected round."""
    return Workbench(spark, data_dir, round_limit).training_run.curve


def training_audit(
    spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
) -> DataFrame:
    """Summarise a training run in one row: size, trees and error versus a constant baseline."""
    return Workbench(spark, data_dir, round_limit).training_run.audit


def explain_predictions(
    spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
) -> DataFrame:
    """Return per-feature SHAP values for each validation prediction."""
    return Workbench(spark, data_dir, round_limit).training_run.validation.drop(LABEL)


def feature_importance(
    spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
) -> DataFrame:
    """Rank features by mean absolute SHAP value."""
    return Workbench(spark, data_dir, round_limit).training_run.importance


def backtest_by_year(
    spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
) -> DataFrame:
    """Return the error for each year, using a model trained only on earlier years."""
    workbench = Workbench(spark, data_dir, round_limit)
    return training.backtest_by_year(workbench.training_table, workbench.boosting)


def build_dossier(
    spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
) -> DataFrame:
    """Score all historical incidents and future scenarios on a scale of 0.5 to 10."""
    return Workbench(spark, data_dir, round_limit).scoring_run.dossier


def area_attribution(
    spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
) -> DataFrame:
    """Return signed feature contributions to risk for each neighbourhood."""
    return Workbench(spark, data_dir, round_limit).scoring_run.areas


def dossier_summary(
    spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
) -> DataFrame:
    """Summarise a scoring run in one row: row count, area count and risk range."""
    return Workbench(spark, data_dir, round_limit).scoring_run.summary


def publish_report_view(
    spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
) -> DataFrame:
    """Publish the report view and return its dashboard and SHAP columns."""
    view = Workbench(spark, data_dir, round_limit).report_view
    return view.select(*DASHBOARD_COLUMNS, view.colRegex(f"`{SHAP_PREFIX}.*`"))


def prediction_quality_matrix(
    spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
) -> DataFrame:
    """Summarise where published risk matches, overestimates or underestimates actual severity."""
    return publishing.prediction_quality_matrix(
        build_dossier(spark, data_dir, round_limit)
    )


def neighbourhood_alert_board(
    spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
) -> DataFrame:
    """Return forecast alerts per neighbourhood and scenario."""
    return publishing.alert_board(build_dossier(spark, data_dir, round_limit))


def cell_risk_scores(
    spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
) -> DataFrame:
    """Publish mean forecast risk per cell and day period, excluding personal data."""
    workbench = Workbench(spark, data_dir, round_limit)
    scores = publishing.cell_scores(
        workbench.scoring_run.dossier, workbench.mesh.names()
    )
    return publishing.publish_cell_scores(scores, workbench.lake, PREVIEW_DATABASE)


def operations_report(
    spark: SparkSession, data_dir: str, round_limit: int = MAX_ROUNDS
) -> DataFrame:
    """Run a full refresh and return timings, row counts and key metrics per stage."""
    context = Workbench(spark, data_dir, round_limit).refresh_job()
    refresh.run_refresh(context)
    return refresh.build_operations_report(context.lake)


def forecast_cell_severity(
    spark: SparkSession, data_dir: str, year: int = forecast.FORECAST_YEAR
) -> DataFrame:
    """Forecast total severity per cell and day period for `year`, training on earlier years."""
    workbench = Workbench(spark, data_dir)
    incidents = workbench.incidents("event_year", "sazon_periodo", LABEL)
    return forecast.forecast_severity(
        incidents, workbench.universe, workbench.lake, year
    )
