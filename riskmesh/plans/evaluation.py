"""Evaluate predictive stability over time with hotspot hit rates and feature drift."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    when,
)

from riskmesh.functions.numbers import signed_log
from riskmesh.ml.split import IS_TRAIN, IS_VALIDATION
from riskmesh.operators.frames import create_small_dataframe
from riskmesh.operators.ordering import with_global_row_number, with_cumulative_counts
from riskmesh.plans import training
from riskmesh.plans.features import LABEL, get_feature_columns
from riskmesh.sources.scratch import materialize

HIT_RATE = "hotspot_hit_rate"
DRIFT = "feature_drift"

TOP_PERCENTS = (1, 5, 10, 25, 100)
DRIFT_DECIMALS = 6


def hotspot_hit_rate(
    incidents: DataFrame,
    top_percents: Sequence[int] = TOP_PERCENTS,
    first_year: int = training.FIRST_BACKTEST_YEAR,
) -> DataFrame:
    """Measure how much of each year's crime occurred in the prior year's top cells by severity.

    `best_share` is the upper bound: the severity share of the same number of cells, ranked on the
    test year itself.
    """
    totals = materialize(
        incidents.filter("event_year IS NOT NULL")
        .groupBy("event_year", "cell")
        .agg(count("*").alias("rows"), F.sum(LABEL).alias("severity"))
    ).filter(col("event_year") >= first_year - 1)
    # Safe to collect: one row per calendar year.
    cell_counts = dict(sorted(totals.groupBy("event_year").count().collect()))
    offsets = dict(zip(cell_counts, accumulate(cell_counts.values(), initial=0)))
    backtests = [
        (
            year,
            percent,
            num_ranked,
            -(-num_ranked * percent // 100),
            offsets[year],
            offsets[year - 1],
        )
        for year in cell_counts
        if (num_ranked := cell_counts.get(year - 1))
        for percent in top_percents
    ]
    backtests = create_small_dataframe(
        incidents.sparkSession,
        backtests,
        """test_year int, top_pct int, ranked_cells bigint, flagged_cells bigint,
        before bigint, earlier_before bigint""",
    )
    ranked = with_global_row_number(
        totals, ["event_year", desc("severity"), "cell"], "position"
    )
    prior_ranks = ranked.selectExpr(
        "event_year + 1 AS test_year", "cell", "position AS earlier"
    )
    is_flagged = "earlier - earlier_before <= flagged_cells"
    is_actual_hotspot = "position - before <= flagged_cells"
    return (
        ranked.withColumnRenamed("event_year", "test_year")
        .join(prior_ranks, ["test_year", "cell"], "left")
        .join(broadcast(backtests), "test_year")
        .groupBy("test_year", "top_pct", "ranked_cells", "flagged_cells")
        .agg(
            expr("sum(rows) AS incidents"),
            expr(f"sum(if({is_flagged}, rows, 0)) AS hits"),
            expr(
                f"sum(if({is_flagged}, severity, 0)) / sum(severity) AS severity_share"
            ),
            expr(
                f"sum(if({is_actual_hotspot}, severity, 0)) / sum(severity) AS best_share"
            ),
        )
    )


def feature_drift(table: DataFrame) -> DataFrame:
    """Measure each feature's distribution drift between the training and validation sets.

    `distance` is the total variation distance for categorical features and the Kolmogorov-Smirnov
    statistic for numeric features. Both are exact, computed from counts per distinct value.
    """
    categorical_cols, numeric_cols = get_feature_columns(table)
    stack_args = [
        f"'{name}', string({name}), double(NULL)" for name in categorical_cols
    ]
    stack_args += [
        f"'{name}', NULL, round(double({name}), {DRIFT_DECIMALS})"
        for name in numeric_cols
    ]
    stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, category, number)"
    counts = materialize(
        training.split(table)
        .selectExpr("subset", stack_sql)
        .groupBy("feature", "category", "number")
        .agg(
            expr(f"count_if({IS_TRAIN}) train"),
            expr(f"count_if({IS_VALIDATION}) validation"),
        )
    )
    feature_names = create_small_dataframe(
        table.sparkSession, zip(categorical_cols + numeric_cols), "feature string"
    )
    is_null = "category IS NULL AND number IS NULL"
    count_exprs = (
        expr(
            f"coalesce(sum({subset}) FILTER (WHERE {condition}), 0) AS {subset}_{suffix}"
        )
        for subset in ("train", "validation")
        for suffix, condition in (("values", f"NOT ({is_null})"), ("nulls", is_null))
    )
    # One row per feature, even if the table is empty.
    totals = (
        counts.unionByName(feature_names, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*count_exprs)
    )
    freq_diff_sql = "try_divide(train, train_values) - try_divide(validation, validation_values) AS count"
    freq_diffs = counts.join(broadcast(totals), "feature").selectExpr(
        *counts.columns, freq_diff_sql
    )

    categorical_drift = (
        freq_diffs.filter("category IS NOT NULL")
        .groupBy("feature")
        .agg(
            expr("sum(if(train = 0, validation, 0)) AS unseen"),
            expr("sum(abs(count)) / 2 AS distance"),
        )
    )
    bucket = floor(signed_log(col("number")) * 64)
    cumulative = with_cumulative_counts(
        freq_diffs.filter("number IS NOT NULL"), ["feature"], "number", bucket
    )
    numeric_drift = cumulative.groupBy("feature").agg(
        expr("max(abs(rows_before + count)) distance")
    )
    distances = categorical_drift.unionByName(numeric_drift, allowMissingColumns=True)
    unseen = when(col("feature").isin(categorical_cols), coalesce("unseen", lit(0)))
    return totals.join(distances, "feature", "left").select(
        *totals.columns,
        unseen.alias("unseen_rows"),
        expr("if(distance > 1, 1, distance) AS distance"),
    )
