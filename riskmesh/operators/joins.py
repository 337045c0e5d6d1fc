"""Joining a large, skewed table to a lookup that grows with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from riskmesh.operators.frames import estimate_size_bytes, create_small_dataframe
from riskmesh.sources.scratch import materialize_observed

HOT_KEY_SAMPLE_FRACTION = 0.02

# Salts are hash-partitioned, so an even distribution requires many salts per task.
SALTS_PER_TASK = 32

_HASH_COLUMN_COUNT = 3
_HASHED_BYTES_PER_TASK = 2 << 20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table, or a reduction of one, is within the broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition of a stored table fits in memory, assuming no skew."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return estimate_size_bytes(df) <= num_partitions * _HASHED_BYTES_PER_TASK


def get_max_salt_count(spark: SparkSession) -> int:
    """Return the salt count for a key present in every row. Others get proportionally fewer."""
    return int(spark.conf.get("spark.sql.shuffle.partitions")) * SALTS_PER_TASK


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    unique_keys: bool = False,
) -> DataFrame:
    """Join `facts` to `lookup` without shuffling all rows of a hot key to a single task.

    A lookup within the broadcast threshold is broadcast to avoid shuffling the facts. A larger
    one falls back to `salted_join`. `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, keys_like, unique_keys)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    unique_keys: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its share of the fact rows.

    Only the lookup rows of hot keys are replicated. Hot keys are detected by sampling `keys_like`
    (a cheaper DataFrame with the same keys) if given, or `facts` otherwise. Sampling affects only
    partition balance, never the result. Streams cannot be sampled, so join each micro-batch.

    A lookup with `unique_keys` is evenly distributed across partitions. If those are small enough,
    a shuffle hash join is used to avoid sorting the facts.
    """
    join_hint = "shuffle_hash" if unique_keys and fits_hash_join(lookup) else None

    def join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        return left.join(
            right.hint(join_hint) if join_hint else right, list(join_keys), how
        )

    hot_keys = _find_hot_keys(facts if keys_like is None else keys_like, on)
    if not hot_keys:
        return join(facts, lookup, on)

    def with_salt_count(df: DataFrame) -> DataFrame:
        salt_counts = create_small_dataframe(
            df.sparkSession, (key[:2] for key in hot_keys), "_key long, _salts long"
        )
        keyed_df = df.withColumn("_key", xxhash64(*on))
        return (
            keyed_df.join(broadcast(salt_counts), "_key", "left")
            .drop("_key")
            .fillna(1, "_salts")
        )

    if any(key.all_copies for key in hot_keys):
        # Duplicate rows have the same hash, so salt by row ID. Sort first for deterministic retries.
        sorted_facts = facts.sortWithinPartitions(*facts.columns)
        facts = sorted_facts.withColumn("_salt", monotonically_increasing_id())
    else:
        facts = facts.withColumn(
            "_salt", xxhash64(spark_partition_id(), _row_hash(facts, on))
        )
    facts = with_salt_count(facts).withColumn("_salt", expr("pmod(_salt, _salts)"))
    lookup = with_salt_count(lookup).selectExpr(
        "*", "explode(sequence(0, _salts - 1)) AS _salt"
    )
    return join(facts.drop("_salts"), lookup.drop("_salts"), [*on, "_salt"]).drop(
        "_salt"
    )


def _row_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the leading non-key columns, typically IDs, to distinguish rows with the same join key.

    The hash must be deterministic across task retries, so floating-point columns are excluded:
    their sums can differ slightly between attempts.
    """
    non_float_cols = [
        name
        for name, dtype in rows.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    return xxhash64(
        lit(0),
        *[name for name in non_float_cols if name not in on][:_HASH_COLUMN_COUNT],
    )


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> list[Row]:
    """Return keys that fill over a quarter of a shuffle partition (at most four per partition)."""
    row_hash = _row_hash(rows, on)
    key_stats, metrics = materialize_observed(
        rows.sample(fraction=HOT_KEY_SAMPLE_FRACTION, seed=1)
        .groupBy(xxhash64(*on).alias("key"))
        .agg(
            count("*").alias("rows"),
            (F.min(row_hash) == F.max(row_hash)).alias("alike"),
        ),
        "coalesce(sum(rows), 1) AS rows",
    )
    salt_count_expr = (
        f"ceil(rows / {metrics['rows']} * {get_max_salt_count(rows.sparkSession)})"
    )
    return (
        key_stats.selectExpr(
            "key", f"{salt_count_expr} AS salts", "alike AND rows > 1 AS all_copies"
        )
        .filter(col("salts") > SALTS_PER_TASK / 4)
        .collect()
    )
