"""Test the model queries' round limit and their handling of empty input."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from riskmesh.plans import training
from riskmesh.plans.features import CATEGORY_FEATURES, LABEL, NUMBER_FEATURES
from riskmesh.queries import features_sql, models
from riskmesh.queries.workbench import Workbench
from riskmesh.sources.tables import SCHEMAS
from tests.support import run_sql, write_tables

FEATURE_COLUMNS = CATEGORY_FEATURES + NUMBER_FEATURES
SHAP_COLUMNS = [f"shap_{name}" for name in FEATURE_COLUMNS]
AREA_COLUMNS = ["cidade", "bairro"]


@pytest.fixture(scope="module")
def table(medium_dir):
    """Build the training table and its train/validation split from the reference SQL."""
    statements = (features_sql.TRAINING_TABLE, features_sql.TEMPORAL_SPLIT)
    return pd.merge(
        *(pd.DataFrame(run_sql(statement, medium_dir)) for statement in statements)
    )


def compute_mae_and_r2(labels, predictions) -> tuple[float, float]:
    residuals = labels - predictions
    return residuals.abs().mean(), 1 - (residuals**2).mean() / labels.var(ddof=0)


def round_two_decimals(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_custom_round_limit_is_applied_and_reported(spark, small_dir, monkeypatch):
    monkeypatch.setattr(models, "Workbench", Workbench)
    curve = models.boosting_learning_curve(spark, small_dir, round_limit=3)
    assert curve.select("round_no", "round_limit").collect() == [(1, 3), (2, 3), (3, 3)]


def test_training_without_incidents_raises_descriptive_error(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(models, "Workbench", Workbench)
    with pytest.raises(
        ValueError, match="boosting needs validation rows, and training rows"
    ):
        models.dossier_summary(
            spark, write_tables(tmp_path, **dict.fromkeys(SCHEMAS, ()))
        )
