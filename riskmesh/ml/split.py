"""Chronological train/validation split for out-of-time model evaluation."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, unix_date, when

from riskmesh.operators.ordering import take_first_rows

TRAIN, VALIDATION = "train", "validation"
IS_TRAIN = f"subset = '{TRAIN}'"
IS_VALIDATION = f"subset = '{VALIDATION}'"

_MIN_DAY_SENTINEL = -(2**31)


def split_by_time(
    df: DataFrame,
    date_col: str,
    tiebreak_cols: Sequence[str],
    label_col: str,
    train_percent: int = 85,
) -> DataFrame:
    """Add `subset` and `weight`, assigning the earliest rows (null dates first) to training.

    Training rows with a positive label are weighted by the maximum training label, others by 1.

    To avoid a global sort, daily row counts locate the cutoff day and only that day's rows are
    ordered. Each row is then assigned by comparing it with the last training row.
    """
    day_number = coalesce(unix_date(date_col), lit(_MIN_DAY_SENTINEL))
    daily_stats_df = df.groupBy(day_number.alias("day")).agg(
        count("*").alias("rows"), F.max(label_col).alias("top")
    )
    # Safe to collect: one small row per calendar day, regardless of table size.
    daily_stats = sorted(daily_stats_df.collect())
    row_offsets = [0, *accumulate(row.rows for row in daily_stats)]
    num_train_rows = row_offsets[-1] * train_percent // 100
    if not num_train_rows:
        return df.withColumns({"subset": lit(VALIDATION), "weight": lit(1.0)})

    cutoff_index = bisect_left(row_offsets, num_train_rows) - 1
    cutoff = daily_stats[cutoff_index]
    cutoff_day_df = df.filter(day_number == cutoff.day).select(
        *tiebreak_cols, label_col
    )
    last_train_key, cutoff_max_label = (
        take_first_rows(
            cutoff_day_df,
            tiebreak_cols,
            num_train_rows - row_offsets[cutoff_index],
            cutoff.rows,
        )
        .agg(F.max(struct(*tiebreak_cols)), F.max(label_col))
        .first()
    )
    max_label = max(
        value or 0.0
        for value in [
            cutoff_max_label,
            *(row.top for row in daily_stats[:cutoff_index]),
        ]
    )
    last_key_literals = (
        lit(last_train_key[name]).cast(df.schema[name].dataType)
        for name in tiebreak_cols
    )
    within_cutoff = struct(*tiebreak_cols) <= struct(*last_key_literals)
    is_train = (day_number < cutoff.day) | ((day_number == cutoff.day) & within_cutoff)
    return df.withColumns(
        {
            "subset": when(is_train, TRAIN).otherwise(VALIDATION),
            "weight": when(is_train & (col(label_col) > 0), max_label).otherwise(1.0),
        }
    )
