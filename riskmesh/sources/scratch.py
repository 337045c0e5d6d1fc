"""Intermediate tables in the shared folder configured by `spark.checkpoint.dir`.

A materialized table survives executor loss, supports column pruning, and has a known size, which
joins use to decide whether to broadcast it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from riskmesh.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_scans: WeakSet[DataFrame] = WeakSet()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a folder in its warehouse."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/riskmesh-scratch"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when its `scratch_scope` or the application exits."""
    scope = _current_scope.get()
    folder = f"{scope or get_scratch_root(spark)}/riskmesh-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Required for long-running jobs."""
    folder = create_scratch_folder(spark)
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = filesystem.resolve_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the DataFrame to a scratch table once and return a scan of that table."""
    if frame in _scans and not partition_by:
        return frame
    spark = frame.sparkSession
    folder = create_scratch_folder(spark)
    frame.write.parquet(folder, mode="append", partitionBy=list(partition_by))
    materialized_df = spark.read.schema(frame.schema).parquet(folder)
    _scans.add(materialized_df)
    return materialized_df


def materialize_observed(frame: DataFrame, *aggregates: str) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and collect named SQL aggregates as observed metrics.

    This avoids a second pass. The write tasks run in the job's result stage, so each is counted
    exactly once even if it is retried.
    """
    observation = Observation()
    materialized_df = materialize(frame.observe(observation, *map(expr, aggregates)))
    return materialized_df, observation.get
