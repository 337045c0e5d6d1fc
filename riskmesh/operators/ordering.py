"""Global ordering, ranking, sampling and medians without shuffling a table to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat,
    floor,
    lit,
    md5,
    monotonically_increasing_id,
    shiftright,
)

from riskmesh.functions.numbers import signed_log
from riskmesh.operators.frames import create_small_dataframe
from riskmesh.operators.joins import lookup_join
from riskmesh.sources.scratch import materialize

ROWS_FOR_ONE_TASK = 200_000

# `monotonically_increasing_id` stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based global row number in the given order, which must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    counts of the preceding partitions. Ranges use the full sort key, so a hot leading key is split
    across partitions too.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright("_id", _ROW_BITS))
    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=1))
    offsets = create_small_dataframe(
        df.sparkSession, offsets, "_range bigint, _start bigint"
    )
    row_number = col("_start") + col("_id") % (1 << _ROW_BITS)
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, row_number.alias(name)
    )


def take_first_rows(
    df: DataFrame, order: Sequence[str], limit: int, total_rows: int
) -> DataFrame:
    """Return the first `limit` of `total_rows` rows by `order`, scaling to large values of both."""
    if total_rows <= ROWS_FOR_ONE_TASK:
        return df.orderBy(*order).limit(limit)
    numbered_df = with_global_row_number(df, order, "_position")
    return numbered_df.filter(col("_position") <= limit).drop("_position")


def sample_exact(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows, or all if there are fewer, and number them in `draw_no`.

    Rows are selected by the MD5 of the seed and their unique key, so the sample is deterministic.
    Hashes are uniformly distributed, so only rows below a hash threshold need sorting. The
    threshold is raised in the unlikely case that it selects too few rows.
    """
    hashed_df = df.withColumn("_hash", md5(concat(lit(str(seed)), key)))
    total_rows = df.count()
    candidates = hashed_df
    fraction = (1.2 * size + 100) / max(total_rows, 1)
    while fraction < 1 and total_rows > ROWS_FOR_ONE_TASK:
        filtered_df = materialize(
            hashed_df.filter(col("_hash") < f"{int(fraction * 2**128):032x}")
        )
        if filtered_df.count() >= size:
            candidates = filtered_df
            break
        fraction *= 4
    sample_df = candidates.orderBy("_hash", key).limit(size)
    # This unpartitioned window only processes the sampled rows.
    row_number = F.row_number().over(Window.orderBy("_hash", key))
    return sample_df.withColumn("draw_no", row_number).drop("_hash")


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value: str, bucket: Column
) -> DataFrame:
    """Add `rows_before` and `rows_in_all`, given the `count` of each distinct value per key.

    `bucket` is a non-decreasing function of the value with bounded cardinality. One window sums
    across a key's buckets and another across the values within a bucket, so no window partition
    holds all the values of a key.
    """
    counts = counts.withColumn("_bucket", bucket)
    row_count = col("count")
    key_window = Window.partitionBy(*keys)
    bucket_window = Window.partitionBy(*keys, "_bucket")
    bucket_totals = (
        counts.groupBy(*keys, "_bucket")
        .agg(F.sum(row_count).alias("count"))
        .withColumn(
            "rows_before",
            F.sum(row_count).over(key_window.orderBy("_bucket")) - row_count,
        )
        .withColumn("rows_in_all", F.sum(row_count).over(key_window))
        .drop("count")
    )
    rows_before = (
        col("rows_before")
        + F.sum(row_count).over(bucket_window.orderBy(value))
        - row_count
    )
    joined_df = counts.join(bucket_totals, [*keys, "_bucket"])
    return joined_df.withColumn("rows_before", rows_before).drop("_bucket")


def exact_median(counts: DataFrame, key: str, value: str, bucket: Column) -> DataFrame:
    """Compute each key's `median` from the `count` of each value. See `with_cumulative_counts`."""
    return (
        with_cumulative_counts(counts, [key], value, bucket)
        .filter("rows_in_all / 2 BETWEEN rows_before AND rows_before + count")
        .groupBy(key)
        .agg(avg(value).alias("median"))
    )


def with_rank(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Rank rows per key by `measure` descending. Ties share a rank; nulls get a null rank."""
    keyed_df = materialize(df.withColumn("_order", -col(measure)))
    counts = keyed_df.filter("_order IS NOT NULL").groupBy(*keys, "_order").count()
    ranks = with_cumulative_counts(
        counts, keys, "_order", floor(signed_log(col("_order")) * 64)
    )
    ranks = materialize(
        ranks.selectExpr(*keys, "_order", f"int(rows_before + 1) AS {name}")
    )
    return lookup_join(keyed_df, ranks, [*keys, "_order"]).select(*df.columns, name)
