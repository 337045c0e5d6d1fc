"""Per-key running totals for skewed data, where one key may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from riskmesh.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, key: Column, order: Sequence[Column | str], amount: Column, name: str
) -> DataFrame:
    """Add column `name`: the sum of `amount` over preceding rows with the same `key`.

    `key` must not be null. Rows are range-partitioned by key and order, so a hot key spans many
    partitions. Each adds its local prefix sum to the total from earlier partitions. `df` is read
    twice, so materialize it first if it is expensive to compute.
    """
    partitioned = materialize(
        df.withColumns({"_key": key, "_amount": amount})
        .repartitionByRange("_key", *order)
        .withColumn("_range", spark_partition_id())
    )

    def sum_preceding(keys: Sequence[str], order_by: Sequence[Column | str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("_amount").over(window), lit(0))

    # Only a partition's first key can continue from an earlier one: at most one row per partition.
    partition_offsets = (
        partitioned.groupBy("_key", "_range")
        .agg(F.sum("_amount").alias("_amount"))
        .select("_key", "_range", sum_preceding(["_key"], ["_range"]).alias("_carried"))
        .filter("_carried != 0")
    )
    prefix_sum = col("_within") + coalesce("_carried", lit(0))
    return (
        partitioned.withColumn("_within", sum_preceding(["_key", "_range"], order))
        .join(broadcast(partition_offsets), ["_key", "_range"], "left")
        .select(*df.columns, prefix_sum.alias(name))
    )
