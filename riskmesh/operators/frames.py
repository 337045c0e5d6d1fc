"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, isnull, max_by, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskmesh.sources.filesystem import count_row_groups

_MIN_BYTES_PER_TASK = 64 << 10
_MAX_SINGLE_KEY_BYTES = 16 << 20
_SMALL_SCAN_BYTES_PER_CORE = 32 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the file size for a scan, an overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_scan(
    df: DataFrame, *cols: Column | str, fan_out: int = 1
) -> DataFrame:
    """Repartition a small Parquet table so that expensive per-row work uses every core.

    Spark sizes tasks by bytes and would read such a table in a single task. Passing the keys of a
    downstream aggregation as `cols` keeps that parallel too. A large table is returned unchanged,
    preserving the partial aggregation that mitigates skew. `fan_out` is the expected number of
    output rows per input row.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df) * fan_out
    cores = spark.sparkContext.defaultParallelism
    num_tasks = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_tasks < 2 or size_bytes >= (
        _MAX_SINGLE_KEY_BYTES if cols else cores * _SMALL_SCAN_BYTES_PER_CORE
    ):
        return df
    if not cols:
        files = df.inputFiles()
        if (
            len(files) >= num_tasks
            or sum(count_row_groups(spark, file) for file in files) >= num_tasks
        ):
            return df
    return df.repartition(num_tasks, *(cols or ["_metadata.row_index"]))


def repartition_micro_batch(batch_df: DataFrame) -> DataFrame:
    """Repartition a micro-batch by its leading ID column if it has too few partitions per core."""
    cores = batch_df.sparkSession.sparkContext.defaultParallelism
    if 2 * batch_df.rdd.getNumPartitions() > cores:
        return batch_df
    return batch_df.repartition(cores, batch_df.columns[0])


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Catalyst pushes a predicate below a projection by inlining each column's full expression, once
    per reference. It does not push a predicate below the generator that produces its input.
    """
    return (
        df.withColumn("_keep", explode(array(condition))).where("_keep").drop("_keep")
    )


def nulls_last(value: Column | str) -> Column:
    """Return a sort key for `first_per_key` that orders nulls after all other values."""
    return struct(isnull(value), value)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    descending: bool = False,
) -> DataFrame:
    """Deduplicate to the first row per key by `order`, treating null as the smallest value.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    agg_fn = max_by if descending else min_by
    first_row = agg_fn(struct(*value_cols), struct(*order)).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def union_common_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames, keeping only the columns present in both."""
    common_cols = [name for name in left.columns if name in right.columns]
    return left.select(*common_cols).union(right.select(*common_cols))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
