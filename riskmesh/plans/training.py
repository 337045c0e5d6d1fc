"""Train and evaluate the severity models on the training table."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, lit

from riskmesh.functions.numbers import round_half_up
from riskmesh.ml import metrics
from riskmesh.ml.boosted import BoostedModel
from riskmesh.ml.boosting import BoostingSettings, LearningCurve
from riskmesh.ml.encoding import CategoryEncoder, assign_fold
from riskmesh.ml.linear import LinearModel
from riskmesh.ml.split import IS_TRAIN, IS_VALIDATION, split_by_time
from riskmesh.operators.frames import create_small_dataframe
from riskmesh.operators.ordering import with_global_row_number
from riskmesh.plans.features import LABEL, get_feature_columns
from riskmesh.session import run_concurrently
from riskmesh.sources.lake import Lake
from riskmesh.sources.timings import timed

RISK_MODEL = "models/risk"
BASELINE_MODEL = "models/baseline"
ENCODINGS = "models/category_encodings"
VALIDATION_ROWS = "validation_predictions"
TRAINING_AUDIT = "training"
IMPORTANCE = "feature_importance"
CURVE = "learning_curve"

CURVE_SCHEMA = """
    round_no int, round_limit int, train_deviance double, validation_mae double, is_best boolean"""

DAY = "dataocorrencia"
TIE_BREAKS = ("cell", "row_id")
FIRST_BACKTEST_YEAR = 2023
MIN_BACKTEST_HISTORY = 100


class TrainingRun(NamedTuple):
    """Saved training outputs: the model, validation predictions with SHAP values, and audits."""

    model: BoostedModel
    validation: DataFrame
    audit: DataFrame
    importance: DataFrame
    curve: DataFrame


def split(table: DataFrame) -> DataFrame:
    """Add `subset` and `weight`, assigning the earliest 85% of incidents to the training set."""
    return split_by_time(table, DAY, TIE_BREAKS, LABEL)


def split_with_row_position(table: DataFrame) -> DataFrame:
    """Return each incident's chronological `row_position`, with its `subset` and `weight`."""
    split_df = split(table.select(DAY, *TIE_BREAKS, LABEL)).drop(LABEL)
    numbered = with_global_row_number(split_df, [DAY, *TIE_BREAKS], "row_position")
    return numbered.select("row_id", "row_position", "subset", "weight")


def severity_distribution(table: DataFrame) -> DataFrame:
    """Count rows per label, overall and by train/validation subset, to show label drift."""
    return (
        split(table)
        .groupBy(LABEL)
        .agg(
            expr("count(*) AS incidents"),
            expr(f"count_if({IS_TRAIN}) AS train_rows"),
            expr(f"count_if({IS_VALIDATION}) AS validation_rows"),
        )
    )


def encode_categories(
    table: DataFrame, lake: Lake, seed: int = BoostingSettings.seed
) -> DataFrame:
    """Fit and save the category encoder, and return the encoding of every category in the table."""
    categorical_columns, _ = get_feature_columns(table)
    encoder = CategoryEncoder.fit(
        split(table), categorical_columns, LABEL, assign_fold("row_id", seed)
    )
    encoder.save(lake, ENCODINGS)
    return CategoryEncoder.load(lake, ENCODINGS).table.drop("by_fold")


def fit_risk_model(
    split_df: DataFrame, settings: BoostingSettings
) -> tuple[BoostedModel, LearningCurve]:
    """Fit the boosted model to a training table returned by `split`."""
    return BoostedModel.fit(
        split_df, "row_id", *get_feature_columns(split_df), LABEL, settings
    )


@timed("train_risk_model")
def train_risk_model(
    table: DataFrame, lake: Lake, settings: BoostingSettings
) -> TrainingRun:
    """Train and save the boosted model, then reload it to compute metrics and SHAP values."""
    split_df = split(table)
    (model, curve), train_stats = run_concurrently(
        lake.spark,
        lambda: fit_risk_model(split_df, settings),
        split_df.filter(IS_TRAIN).agg(count("*"), F.max("weight"), avg(LABEL)).first,
    )
    model.save(lake, RISK_MODEL)
    model = BoostedModel.load(lake, RISK_MODEL)
    explanations = model.explain(split_df.filter(IS_VALIDATION))
    validation = lake.write(
        VALIDATION_ROWS,
        explanations.select(
            "row_id", LABEL, "prediction", "base_value", *model.shap_columns
        ),
    )

    train_count, max_weight, mean_label = train_stats
    audit_metrics = metrics.regression_metrics(validation, LABEL, mean_label).select(
        (col("rows") + train_count).alias("total_rows"),
        lit(train_count).cast("long").alias("train_rows"),
        col("rows").alias("validation_rows"),
        lit(max_weight).alias("weight"),
        lit(settings.round_limit).alias("round_limit"),
        lit(curve.best_round).alias("trees"),
        *(
            round_half_up(col(name), 4).alias(name)
            for name in ("mae", "r2", "baseline_mae")
        ),
    )
    curve_df = create_small_dataframe(
        lake.spark,
        (
            (round_no, settings.round_limit, *errors, round_no == curve.best_round)
            for round_no, errors in enumerate(
                zip(curve.train_deviance, curve.validation_mae), 1
            )
        ),
        CURVE_SCHEMA,
    )
    audits = run_concurrently(
        lake.spark,
        lambda: lake.write_audit(TRAINING_AUDIT, audit_metrics),
        lambda: lake.write_audit(IMPORTANCE, metrics.feature_importance(validation)),
        lambda: lake.write_audit(CURVE, curve_df.coalesce(1)),
    )
    return TrainingRun(model, validation, *audits)


def train_baseline(table: DataFrame, lake: Lake) -> DataFrame:
    """Train and save the log-linear baseline, and return its validation predictions."""
    split_df = split(table)
    model = LinearModel.fit(split_df, "row_id", *get_feature_columns(split_df), LABEL)
    model.save(lake, BASELINE_MODEL)
    predictions = LinearModel.load(lake, BASELINE_MODEL).predict(
        split_df.filter(IS_VALIDATION)
    )
    return predictions.select("row_id", LABEL, "prediction")


def backtest_by_year(
    table: DataFrame, settings: BoostingSettings, first_year: int = FIRST_BACKTEST_YEAR
) -> DataFrame:
    """Run a yearly walk-forward backtest, using only prior years for training and early stopping.

    The regular validation set also selects the number of trees, so its error is optimistic.
    """

    def evaluate_year(year: int, prior_count: int, mean_label: float) -> DataFrame:
        model, _ = fit_risk_model(
            split(table.filter(col(DAY) < date(year, 1, 1))), settings
        )
        test_df = table.filter(col(DAY).between(date(year, 1, 1), date(year, 12, 31)))
        return metrics.regression_metrics(
            model.predict(test_df), LABEL, mean_label
        ).select(lit(year), lit(prior_count), "rows", "baseline_mae", "mae", "r2")

    yearly_totals = (
        table.filter(isnotnull(DAY)).groupBy(F.year(DAY)).agg(count("*"), F.sum(LABEL))
    )
    tasks, prior_count, prior_label_sum = [], 0, 0.0
    for year, row_count, label_sum in sorted(yearly_totals.collect()):
        if year >= first_year and prior_count >= MIN_BACKTEST_HISTORY:
            tasks.append(
                partial(evaluate_year, year, prior_count, prior_label_sum / prior_count)
            )
        prior_count, prior_label_sum = (
            prior_count + row_count,
            prior_label_sum + label_sum,
        )
    empty_df = create_small_dataframe(
        table.sparkSession,
        [],
        "test_year int, earlier_rows bigint, test_rows bigint,"
        " baseline_mae double, mae double, r2 double",
    )
    return reduce(
        DataFrame.union, run_concurrently(table.sparkSession, *tasks), empty_df
    )
