"""Build the dossier: past incidents and 16 forecast scenarios per cell, on a common risk scale."""

from __future__ import annotations

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, explode, expr, lit

from riskmesh.functions import alerts, dates, offences
from riskmesh.functions.alerts import ScoreRange
from riskmesh.functions.numbers import round_half_up
from riskmesh.ml.boosted import BoostedModel
from riskmesh.ml.split import IS_VALIDATION
from riskmesh.operators.frames import (
    first_per_key,
    repartition_small_scan,
    union_common_columns,
)
from riskmesh.operators.ordering import sample_exact
from riskmesh.plans import training
from riskmesh.plans.features import (
    LABEL,
    NUMBER_FEATURES,
    PLACE_COLUMNS,
    TRAINING_COLUMNS,
)
from riskmesh.plans.mesh import AREA
from riskmesh.session import run_concurrently
from riskmesh.sources import filesystem
from riskmesh.sources.lake import Lake
from riskmesh.sources.scratch import materialize, materialize_observed, scratch_scope
from riskmesh.sources.timings import timed

DOSSIER = "dossier"
AREA_ATTRIBUTION = "area_attribution"
SUMMARY = "dossier_summary"
SCORE_RANGE = "models/score_range.json"
RISK = "risco_predito_ia"

FORECAST_DAY = date(2026, 6, 15)

# Each combination of these values is one scenario.
SCENARIOS = {
    "sazon_periodo": list(dates.DAY_PERIODS),
    "feat_tipo_dia": [dates.WORKDAY, dates.WEEKEND],
    "feat_perfil_vitima": list(offences.PROFILE_RULES.values()),
}
SCENARIOS_PER_CELL = math.prod(map(len, SCENARIOS.values()))

# Sample sizes for explainability tools that cannot process the full dataset.
SAMPLE_SIZES = {"validation": 3_000, "dossier": 35_000}


class ScoringRun(NamedTuple):
    """The tables written by a scoring run."""

    dossier: DataFrame
    areas: DataFrame
    summary: DataFrame


def cell_profiles(table: DataFrame) -> DataFrame:
    """Return each cell's location and numeric features as of its latest incident."""
    incidents = table.select(
        "cell", "dataocorrencia", "row_id", *PLACE_COLUMNS, *NUMBER_FEATURES
    )
    latest = first_per_key(
        incidents, ["cell"], ["dataocorrencia", "row_id"], descending=True
    )
    return latest.drop("dataocorrencia")


def _cross_join_scenarios(cells: DataFrame) -> DataFrame:
    for name, values in SCENARIOS.items():
        cells = cells.withColumn(name, explode(lit(values)))
    return cells.withColumn("dossier_id", concat_ws("|", "cell", *SCENARIOS))


def expand_scenarios(profiles: DataFrame, day: date = FORECAST_DAY) -> DataFrame:
    """Build one scoring input row per cell and scenario for the forecast day."""
    scenarios = _cross_join_scenarios(profiles)
    return scenarios.withColumns(
        {
            "dataocorrencia": lit(day),
            "feat_mes": lit(day.month),
            "feat_dia_semana": lit(day.isoweekday()),
            "feat_contexto_critico": offences.context(
                "sazon_periodo", "feat_perfil_vitima"
            ),
            LABEL: lit(0.0),
        }
    ).select("dossier_id", *TRAINING_COLUMNS[1:])


def build_scoring_input(table: DataFrame, day: date = FORECAST_DAY) -> DataFrame:
    """Union historical incidents with forecast scenarios, flagged by `is_forecast`."""
    history = table.selectExpr(
        "string(row_id) AS dossier_id", "false AS is_forecast", "*"
    )
    profiles = repartition_small_scan(
        materialize(cell_profiles(table)), fan_out=SCENARIOS_PER_CELL
    )
    scenarios = expand_scenarios(profiles, day)
    return union_common_columns(history, scenarios.withColumn("is_forecast", lit(True)))


@timed("build_dossier")
def build_dossier(table: DataFrame, lake: Lake, day: date = FORECAST_DAY) -> ScoringRun:
    """Score history and scenarios with the saved model, and average the SHAP values by area.

    Inference runs once. The score range needed for calibration is observed while the predictions
    are materialized, and both the dossier and the area means read their columns from that result.
    """
    model = BoostedModel.load(lake, training.RISK_MODEL)
    input_df = build_scoring_input(table, day)
    raw_score = col("raw_score")
    with scratch_scope(lake.spark):
        explained = model.explain_groups(input_df, AREA).withColumnRenamed(
            "prediction", "raw_score"
        )
        range_exprs = "min(raw_score) AS low", "max(raw_score) AS high"
        explained, metrics = materialize_observed(explained, *range_exprs)
        score_range = ScoreRange(**metrics)
        scored = explained.select(
            *input_df.columns, raw_score, score_range.risk(raw_score).alias(RISK)
        )
        area_means = explained.groupBy(*AREA).agg(
            expr("count(*) AS dossier_rows"),
            expr("max(base_value) AS base_value"),
            expr("avg(ln(raw_score)) AS mean_log_score"),
            *(expr(f"sum({name}) / count(*) AS {name}") for name in model.shap_columns),
        )
        dossier, areas = run_concurrently(
            lake.spark,
            lambda: lake.write(DOSSIER, scored),
            lambda: lake.write(AREA_ATTRIBUTION, area_means),
        )
    filesystem.write_json(lake.spark, lake.path(SCORE_RANGE), score_range._asdict())
    summary = dossier.withColumn("risk", score_range.calibrate(raw_score)).agg(
        expr("count_if(NOT is_forecast) AS history_rows"),
        expr("count_if(is_forecast) AS forecast_rows"),
        expr("count(*) AS total_rows"),
        lit(areas.count()).cast("long").alias("areas"),
        round_half_up(F.min("risk"), 4).alias("min_risk"),
        round_half_up(avg("risk"), 4).alias("mean_risk"),
        round_half_up(F.max("risk"), 4).alias("max_risk"),
    )
    return ScoringRun(dossier, areas, lake.write_audit(SUMMARY, summary))


def read_score_range(lake: Lake) -> ScoreRange:
    """Read the calibration range of the latest dossier."""
    return ScoreRange(**filesystem.read_json(lake.spark, lake.path(SCORE_RANGE)))


def explanation_samples(table: DataFrame, seed: int = 42) -> DataFrame:
    """Return deterministic, fixed-size samples of the validation set and the dossier."""

    def sample_ids(name: str, df: DataFrame) -> DataFrame:
        ids = df.select(lit(name).alias("sample_name"), "dossier_id")
        return sample_exact(ids, "dossier_id", SAMPLE_SIZES[name], seed)

    def get_validation_ids() -> DataFrame:
        return (
            training.split(table)
            .filter(IS_VALIDATION)
            .selectExpr("string(row_id) dossier_id")
        )

    history = table.selectExpr("string(row_id) AS dossier_id")
    scenarios = _cross_join_scenarios(table.select("cell").distinct())
    validation, dossier = run_concurrently(
        table.sparkSession,
        lambda: sample_ids("validation", get_validation_ids()),
        lambda: sample_ids("dossier", union_common_columns(history, scenarios)),
    )
    return validation.union(dossier)


def baseline_risk_report(table: DataFrame) -> DataFrame:
    """Build a baseline from each cell's prior-year mean severity, calibrated like model scores."""
    scores = table.selectExpr("row_id", LABEL, "fs_risco_medio_ano_ant AS raw_score")
    score_range = ScoreRange(
        *scores.agg(F.min("raw_score"), F.max("raw_score")).first()
    )
    labels = alerts.risk_labels_sql("risk", LABEL, is_forecast="false")
    return (
        scores.withColumn("risk", score_range.risk(col("raw_score")))
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in labels.items()))
        .drop("status_dado")
    )
