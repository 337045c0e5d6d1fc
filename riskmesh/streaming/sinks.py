"""Exactly-once streaming sinks that append or upsert to lake tables.

Checkpoints are stored in the lake under `streams/<table>`, so the next run resumes from there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from riskmesh.operators.frames import repartition_micro_batch
from riskmesh.sources import filesystem
from riskmesh.sources.lake import Lake
from riskmesh.sources.scratch import scratch_scope
from riskmesh.sources.upserts import UpsertTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_stream_start_lock = Lock()


class StreamOptions(NamedTuple):
    """Trigger and state partitioning options for a streaming query.

    The query triggers every `interval` or, if unset, processes the available data and stops.
    `state_partitions` defaults to the session's shuffle partition count. Spark cannot adjust it
    adaptively and keeps the value from the first run.
    """

    interval: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamOptions()


class BatchOutput(NamedTuple):
    """A batch's output rows and an optional callback that builds a small audit after the write."""

    rows: DataFrame
    audit: Callable[[DataFrame], list[Row]] | None = None


def batch_audit_name(table: str) -> str:
    """Return the name of the audit table for a stream into `table`, partitioned by batch."""
    return f"{table}_batches"


def batch_staging_path(lake: Lake, table: str, batch_id: int) -> str:
    """Return the path where a batch's files are staged before being moved into the table."""
    return lake.path(f"streams/{table}/staged/{batch_id}")


def is_batch_committed(lake: Lake, table: str, batch_id: int) -> bool:
    """Return whether a batch was fully written and committed to the table."""
    return filesystem.exists(
        lake.spark, f"{batch_staging_path(lake, table, batch_id)}/_SEALED"
    )


def seal(lake: Lake, table: str, batch_id: int) -> None:
    """Write the commit marker for a fully written batch."""
    filesystem.write_json(
        lake.spark, f"{batch_staging_path(lake, table, batch_id)}/_SEALED", {}
    )


def append_batch(
    process: Callable[[], BatchOutput],
    lake: Lake,
    table: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Idempotently append a batch to a plain Parquet table.

    The batch is staged, committed, and only then moved into the table. Replaying a committed
    batch just moves any remaining files, so no rows are duplicated.
    """
    staging_path = batch_staging_path(lake, table, batch_id)
    if not is_batch_committed(lake, table, batch_id):
        with scratch_scope(lake.spark):
            output_df, build_audit = process()
            output_df.write.parquet(
                staging_path, "overwrite", list(partition_by), compression="zstd"
            )
            if build_audit:
                audit_rows = build_audit(
                    lake.spark.read.schema(output_df.schema).parquet(staging_path)
                )
                lake.write_figures(
                    f"{batch_audit_name(table)}/batch={batch_id}", audit_rows
                )
        seal(lake, table, batch_id)
    filesystem.move_data_files(lake.spark, staging_path, lake.path(table))


def append_stream(
    stream: DataFrame,
    process: Callable[[DataFrame], BatchOutput],
    lake: Lake,
    table: str,
    partition_by: Sequence[str] = (),
    options: StreamOptions = AVAILABLE_NOW,
) -> None:
    """Process each micro-batch of a stream and append it with `append_batch`."""

    def append_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            lambda: process(repartition_micro_batch(batch_df)),
            lake,
            table,
            batch_id,
            partition_by,
        )

    filesystem.make_folder(lake.spark, lake.path(table))
    run_stream(stream, append_micro_batch, "append", lake, table, options)


def merge_stream(
    stream: DataFrame,
    compute_changes: Callable[[DataFrame], DataFrame],
    target: UpsertTable,
    options: StreamOptions = AVAILABLE_NOW,
) -> None:
    """Upsert each micro-batch's changes once. `compute_changes` may read the current table."""

    def merge_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= target.next_version():
            with scratch_scope(target.lake.spark):
                target.merge(
                    compute_changes(repartition_micro_batch(batch_df)), batch_id
                )

    run_stream(stream, merge_micro_batch, "append", target.lake, target.name, options)


def upsert_stream(
    agg_df: DataFrame,
    lake: Lake,
    table: str,
    keys: Sequence[str],
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows in each micro-batch, and return the table."""
    target = UpsertTable(lake, table, agg_df.schema.toDDL(), keys)
    run_stream(agg_df, target.merge, "update", lake, table, options)
    return target.read()


def run_stream(
    stream: DataFrame,
    sink: Callable,
    mode: str,
    lake: Lake,
    table: str,
    options: StreamOptions,
) -> None:
    """Call `sink` with each micro-batch and its ID, resuming from the table's checkpoint."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", lake.path(f"streams/{table}/checkpoint"))
        .trigger(**trigger)
    )
    # A streaming query copies the session config on start, so the override can be temporary.
    conf = stream.sparkSession.conf
    with _stream_start_lock:
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
        conf.set(
            _SHUFFLE_PARTITIONS_KEY, options.state_partitions or original_partitions
        )
        try:
            query = writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()
