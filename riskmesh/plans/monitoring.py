"""Monitoring of incoming reports: volumes, trends, delays and approximate coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    datediff,
    expr,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from riskmesh.functions import text
from riskmesh.operators.frames import filter_without_pushdown
from riskmesh.plans import reports as report_plans
from riskmesh.plans.calendar import CALENDAR_END, CALENDAR_START, calendar_dimension
from riskmesh.plans.incidents import ALL_YEARS
from riskmesh.sources.scratch import materialize_observed

FIRST_DELIVERY_MONTH = date(2022, 1, 1)
LATE_AFTER_DAYS = 30


def incident_calendar(reports: DataFrame) -> DataFrame:
    """Join daily report counts to the calendar dimension, filling gaps with zero."""
    dated = report_plans.with_event_date(reports)
    daily_counts = (
        filter_without_pushdown(
            dated, col("event_date").between(CALENDAR_START, CALENDAR_END)
        )
        .groupBy(col("event_date").alias("data_base"))
        .agg(count("*").alias("reports"))
    )
    calendar = calendar_dimension(reports.sparkSession)
    return calendar.join(daily_counts, "data_base", "left").fillna(0, "reports")


def daily_city_counts(reports: DataFrame) -> DataFrame:
    """Aggregate report counts, severity and late publications by city and event date."""
    dated = report_plans.with_offence(
        report_plans.with_city(report_plans.dated_reports(reports))
    )
    return dated.groupBy("city", "event_date").agg(
        expr("count(*) AS reports"),
        expr("sum(severity) AS severity_sum"),
        expr(
            f"count_if(datediff(published_at, event_date) > {LATE_AFTER_DAYS}) AS late_reports"
        ),
        expr("max(published_at) AS last_published_at"),
    )


def monthly_city_trends(
    reports: DataFrame,
    first_month: date = FIRST_DELIVERY_MONTH,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Return monthly city totals with year-over-year change, zero-filled to the latest month."""
    dated = report_plans.with_event_date(reports)
    in_range = filter_without_pushdown(
        dated, col("event_date").between(first_month, last_day)
    )
    monthly, observed_metrics = materialize_observed(
        report_plans.with_offence(report_plans.with_city(in_range))
        .groupBy("city", trunc("event_date", "month").alias("month_start"))
        .agg(count("*").alias("reports"), F.sum("severity").alias("severity_sum")),
        "string(max(month_start)) AS latest",
    )
    # Each city's map is bounded: at most one entry per month in the date range.
    month_map_sql = "map_from_entries(collect_list(struct(month_start, struct(reports, severity_sum))))"
    return (
        monthly.groupBy("city")
        .agg(expr(f"{month_map_sql} AS months"))
        .withColumns(
            {
                "first": lit(first_month),
                "latest": lit(observed_metrics["latest"]).cast("date"),
            }
        )
        .selectExpr(
            "*", "explode(sequence(first, latest, INTERVAL 1 MONTH)) AS month_start"
        )
        .selectExpr("*", "add_months(month_start, -12) AS before")
        .selectExpr(
            "city",
            "month_start",
            "coalesce(months[month_start].reports, 0) AS reports",
            "coalesce(months[month_start].severity_sum, 0) AS severity_sum",
            "if(before < first, NULL, coalesce(months[before].reports, 0)) AS reports_year_before",
        )
        .selectExpr(
            "*",
            "try_divide(100 * (reports - reports_year_before), reports_year_before) change_pct",
        )
    )


def estimate_city_coverage(reports: DataFrame, lg_nom_entries: int = 13) -> DataFrame:
    """Estimate distinct reports, cells and streets per city, yearly and overall (about 1% error).

    A single scan builds yearly Theta sketches, which are merged for the total. A sketch keeps the
    2**`lg_nom_entries` lowest hashes, so smaller counts are exact and duplicates have no effect.
    """
    keyed = report_plans.with_address(report_plans.with_gps(reports))
    report_key = concat_ws("/", "ano_arquivo", text.clean_text("num_bo"))
    sketch_inputs = {
        "reports": when(~text.is_unknown("num_bo"), report_key),
        "cells": col("cell_number"),
        "streets": expr(f"nullif(street, '{text.UNKNOWN}')"),
    }
    yearly_sketches = (
        keyed.select(
            "city",
            "ano_arquivo",
            *(value.alias(name) for name, value in sketch_inputs.items()),
        )
        .groupBy("city", "ano_arquivo")
        .agg(
            count("*").alias("raw_rows"),
            *(
                theta_sketch_agg(name, lg_nom_entries).alias(name)
                for name in sketch_inputs
            ),
        )
    )
    return (
        yearly_sketches.selectExpr(
            "*", f"explode(array(string(ano_arquivo), '{ALL_YEARS}')) AS scope"
        )
        .groupBy("city", "scope")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            *(
                theta_union_agg(name, lg_nom_entries).alias(name)
                for name in sketch_inputs
            ),
        )
        .withColumns({name: theta_sketch_estimate(name) for name in sketch_inputs})
    )


def estimate_reporting_delay(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quantiles of days from crime to registration, with rank error <= 1/`accuracy`."""
    dated = report_plans.filter_not_null(
        report_plans.with_occurrence_and_registration_dates(reports),
        "occurred",
        "registered",
    )
    quantiles = percentile_approx(
        datediff("registered", "occurred"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        report_plans.with_offence(dated)
        .groupBy("ano_arquivo", col("severity").alias("label_peso_risco"))
        .agg(count("*").alias("reports"), quantiles.alias("days"))
        .selectExpr(
            "* EXCEPT (days)",
            "days[0] p50_days",
            "days[1] p90_days",
            "days[2] p99_days",
        )
    )


def busiest_streets(reports: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return streets with at least 1/`share_denominator` of the reports that have a known street.

    With map-side partial aggregation, exact counts are as cheap as a sketch here.
    """
    keyed = report_plans.with_address(reports)
    counts, observed_metrics = materialize_observed(
        filter_without_pushdown(keyed, expr(f"'{text.UNKNOWN}' NOT IN (city, street)"))
        .groupBy("city", "street")
        .agg(count("*").alias("reports")),
        "sum(reports) AS total",
    )
    total = lit(observed_metrics["total"]).cast("long")
    return counts.withColumn("total_rows", total).filter(
        f"reports * {share_denominator} >= total_rows"
    )
