"""Aggregation over the intervals that cover a date, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskmesh.operators.joins import lookup_join
from riskmesh.sources.scratch import materialize


def sum_covering_intervals(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    date_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """For each event, sum every measure over the intervals with the same key that cover its date.

    Intervals are half-open, [`start`, `end`), and open-ended if `end` is null. Each becomes a
    positive delta at its start and a negative delta at its end. Deltas and event dates are
    aggregated by day before the running sum, so a window partition has at most one row per
    calendar day regardless of key skew.
    """
    deltas = (
        intervals.filter("start IS NOT NULL AND (end IS NULL OR end > start)")
        .selectExpr(
            key, *measures, f"stack(2, start, 1, end, -1) AS ({date_col}, sign)"
        )
        .filter(col(date_col).isNotNull())
        .selectExpr(
            key,
            date_col,
            "false AS asked",
            *(f"sign * {name} AS {name}" for name in measures),
        )
    )
    event_dates = events.selectExpr(
        key, date_col, "true AS asked", *(f"0 AS {name}" for name in measures)
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        deltas.union(event_dates)
        .groupBy(key, date_col)
        .agg(
            F.max("asked").alias("asked"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .withColumns({name: F.sum(name).over(running_window) for name in measures})
        .filter("asked")
        .drop("asked")
    )
    return lookup_join(events, materialize(running_totals), [key, date_col])
