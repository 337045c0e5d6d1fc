"""Regression metrics and SHAP feature importance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskmesh.ml.boosted import SHAP_PREFIX


def regression_metrics(
    scored_df: DataFrame, label_col: str, baseline: float
) -> DataFrame:
    """Return one row: `rows`, `mae` and `r2` for `prediction`, and `baseline_mae` for a constant."""
    return scored_df.selectExpr(
        "count(*) AS rows",
        f"avg(abs(prediction - {label_col})) AS mae",
        f"1 - try_divide(avg(pow(prediction - {label_col}, 2)), var_pop({label_col})) AS r2",
        f"avg(abs({baseline!r}D - {label_col})) AS baseline_mae",
    )


def feature_importance(shap_df: DataFrame) -> DataFrame:
    """Rank features by mean absolute SHAP value, breaking ties by name."""
    importance_structs = ", ".join(
        f"struct(-coalesce(avg(abs({name})), 0) AS rank_by, '{name[len(SHAP_PREFIX):]}' AS feature)"
        for name in shap_df.columns
        if name.startswith(SHAP_PREFIX)
    )
    ranked_sql = f"sort_array(array({importance_structs}))"
    return (
        shap_df.selectExpr(f"{ranked_sql} AS ranked", "count(*) AS explained_rows")
        .selectExpr("posexplode(ranked) AS (place, item)", "explained_rows")
        .selectExpr(
            "item.feature",
            "abs(item.rank_by) AS impacto_medio",
            "place + 1 AS importance_rank",
            "explained_rows",
        )
    )
