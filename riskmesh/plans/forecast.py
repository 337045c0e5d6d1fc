"""Forecast next year's total severity per cell and day period, including cells with no incidents.

The risk model predicts severity given that an incident occurred. This log-linear Tweedie model is
also trained on the cells and periods with zero incidents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from riskmesh.functions.dates import DAY_PERIODS
from riskmesh.ml.linear import fit_tweedie, log_term_sql, build_margin_sql
from riskmesh.plans.businesses import MACRO_GROUPS
from riskmesh.plans.features import LABEL
from riskmesh.plans.mesh import SOCIAL_FEATURES
from riskmesh.sources import filesystem
from riskmesh.sources.lake import Lake
from riskmesh.sources.scratch import materialize

FORECAST = "severity_forecast"
FORECAST_MODEL = "models/severity_forecast.json"
FORECAST_YEAR = 2025

_CELL_NUMBERS = [*SOCIAL_FEATURES, *MACRO_GROUPS]
_MAX_MARGIN = 30
# Round for reproducibility: distributed floating-point sums vary slightly between runs.
_COEFFICIENT_DECIMALS = 6


def forecast_severity(
    incidents: DataFrame,
    universe: DataFrame,
    lake: Lake,
    year: int = FORECAST_YEAR,
    training_years: int = 2,
) -> DataFrame:
    """Write the expected, actual and prior-year severity per cell and day period for `year`.

    The model is fitted on the preceding `training_years`, each with features from earlier years,
    so no data from `year` or later leaks into the forecast. If the training years have no
    incidents, the forecast is close to zero.
    """
    yearly_totals = materialize(
        incidents.filter("event_year IS NOT NULL")
        .groupBy("cell", "sazon_periodo", "event_year")
        .agg(F.sum(LABEL).alias("severity"), F.count("*").alias("incidents"))
    )
    known_period_totals = yearly_totals.filter(col("sazon_periodo").isin(*DAY_PERIODS))
    counts_by_year = dict(
        known_period_totals.groupBy("event_year").sum("incidents").collect()
    )
    target_years = range(year - training_years, year + 1)
    features_df = materialize(
        _build_target_year_features(
            yearly_totals, universe, target_years, counts_by_year
        )
    )

    terms = _build_terms()
    intercept, coefficients = -float(_MAX_MARGIN), dict.fromkeys(terms, 0.0)
    if any(target in counts_by_year for target in target_years[:-1]):
        train_df = features_df.filter(col("target") < year).withColumn(
            "weight", lit(1.0)
        )
        intercept, coefficients = fit_tweedie(train_df, terms, "actual_severity")
    model = {
        "intercept": round(intercept, _COEFFICIENT_DECIMALS),
        "coefficients": {
            name: round(coefficients[name], _COEFFICIENT_DECIMALS) for name in terms
        },
    }
    filesystem.write_json(
        lake.spark, lake.path(FORECAST_MODEL), {"year": year, **model}
    )

    margin = f"greatest(least({build_margin_sql(terms, **model)}, {_MAX_MARGIN}), -{_MAX_MARGIN})"
    forecast = features_df.filter(col("target") == year).selectExpr(
        "cell",
        "periodo_dia",
        "prior_severity",
        "actual_severity",
        f"exp({margin}) AS expected_severity",
    )
    return lake.write(FORECAST, forecast)


def _build_terms() -> dict[str, str]:
    """Return each model term's SQL by name. The first day period is the reference category."""
    _, *periods = DAY_PERIODS
    return {
        **{name: log_term_sql(name) for name in ["prior_severity", *_CELL_NUMBERS]},
        **{
            name: f"ln(0.3 + {name})"
            for name in ("usual_incidents", "usual_cell_incidents")
        },
        **{f"is {period}": f"double(periodo_dia = '{period}')" for period in periods},
        "is new": "double(is_new)",
    }


def _build_target_year_features(
    yearly_totals: DataFrame,
    universe: DataFrame,
    target_years: Sequence[int],
    counts_by_year: dict[int, int],
) -> DataFrame:
    """Build point-in-time features for each cell, day period and `target` year.

    The `usual_*` columns count incidents over all earlier years, scaled to the prior year's volume.
    `is_new` flags cells that appear only because of incidents in or after the target year, so they
    are not mistaken for known cells with no past incidents.
    """

    def get_scale_factor(target: int) -> float:
        historical_count = sum(
            count for year, count in counts_by_year.items() if year < target
        )
        return counts_by_year.get(target - 1, 0) / max(historical_count, 1)

    def sum_if_sql(measure: str, condition: str) -> str:
        return f"aggregate(past, 0D, (sum, one) -> sum + if({condition}, one.{measure}, 0))"

    # Each cell's array has at most one entry per period and calendar year.
    history_expr = expr(
        "collect_list(struct(sazon_periodo, event_year, severity, incidents)) AS past"
    )
    history = yearly_totals.groupBy("cell").agg(
        history_expr, F.min("event_year").alias("since")
    )
    mapped_cells = universe.select("cell", *_CELL_NUMBERS, lit(True).alias("mapped"))
    scale_entries = ", ".join(
        f"{target}, {get_scale_factor(target)!r}D" for target in target_years
    )
    in_period = "one.sazon_periodo = periodo_dia"
    before_target = "one.event_year < target"
    return (
        mapped_cells.join(history, "cell", "full")
        .filter(f"mapped OR since < {target_years[-1]}")
        .withColumn("past", expr("coalesce(past, array())"))
        .withColumn("periodo_dia", explode(lit(list(DAY_PERIODS))))
        .selectExpr("*", f"explode(map({scale_entries})) AS (target, scale)")
        .selectExpr(
            "cell",
            "periodo_dia",
            "target",
            f"{sum_if_sql('severity', f'{in_period} AND one.event_year = target - 1')} prior_severity",
            f"{sum_if_sql('severity', f'{in_period} AND one.event_year = target')} actual_severity",
            f"{sum_if_sql('incidents', f'{in_period} AND {before_target}')} * scale AS usual_incidents",
            f"{sum_if_sql('incidents', before_target)} * scale AS usual_cell_incidents",
            "mapped IS NULL AND since >= target AS is_new",
            *_CELL_NUMBERS,
        )
    )
