"""Incremental compaction of the small business files in the landing zone."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import broadcast, col, expr

from riskmesh.operators.frames import create_small_dataframe
from riskmesh.operators.ordering import with_global_row_number
from riskmesh.sources import business_shards as shards
from riskmesh.sources import filesystem
from riskmesh.sources.lake import Lake
from riskmesh.sources.landing import decode_lazily
from riskmesh.sources.scratch import materialize_observed, scratch_scope
from riskmesh.streaming import sinks

COMPACTED_TABLE = "businesses_drained"

_PROCESSED_FILES_PATH = f"streams/{COMPACTED_TABLE}/taken"
_BATCH_GROUP_PATH = f"streams/{COMPACTED_TABLE}/wave"
_FILE_SCHEMA = "file_path string, content binary, batch bigint"
_MAX_CONCURRENT_BATCHES = 256
_BATCH_GROUP_GROWTH_FACTOR = 4


def drain_business_inbox(
    files: DataFrame, lake: Lake, files_per_batch: int = 100
) -> DataFrame:
    """Cast pending shards to the typed schema, append them as compacted files, and stop.

    `files` is a batch or streaming DataFrame of landing files. Shards are left in place; the lake
    tracks the paths of each committed batch. Unreadable shards are recorded in their batch's
    audit. Returns all rows ingested so far.
    """

    def process_batch(landing_df: DataFrame, *_: int) -> None:
        with scratch_scope(lake.spark):
            _process_pending_files(landing_df, lake, files_per_batch)

    filesystem.make_folder(lake.spark, lake.path(COMPACTED_TABLE))
    if files.isStreaming:
        sinks.run_stream(
            files, process_batch, "append", lake, COMPACTED_TABLE, sinks.AVAILABLE_NOW
        )
    else:
        process_batch(files)
    return lake.read(COMPACTED_TABLE, f"file_path string, {shards.TYPED_SCHEMA}")


def _process_pending_files(files: DataFrame, lake: Lake, files_per_batch: int) -> None:
    next_batch_id, processed_paths = _recover_committed_batches(lake)
    paths = shards.BUSINESS_SHARDS.select(files).select("file_path")
    pending_paths, metrics = materialize_observed(
        paths.subtract(processed_paths), "count(*) AS files"
    )
    if not metrics["files"]:
        return
    batched_paths = with_global_row_number(
        pending_paths, ["file_path"], "place"
    ).selectExpr(
        "file_path", f"{next_batch_id} + (place - 1) div {files_per_batch} AS batch"
    )
    groups = list(
        _group_batches(
            range(
                next_batch_id,
                next_batch_id + math.ceil(metrics["files"] / files_per_batch),
            )
        )
    )
    batch_to_group = ((batch_id, group.start) for group in groups for batch_id in group)
    batched_paths = batched_paths.join(
        create_small_dataframe(lake.spark, batch_to_group, "batch bigint, wave bigint"),
        "batch",
    )
    # Partition by batch group to avoid rescanning the landing files for each group.
    scratch_lake = Lake.scratch(lake.spark)
    scratch_lake.write(
        "files",
        files["file_path", "content"].join(batched_paths, "file_path"),
        ["wave"],
    )
    for group in groups:
        unreadable_files = _compact(
            scratch_lake.read(f"files/wave={group.start}", _FILE_SCHEMA), lake
        )
        for batch_id in group:
            lake.write_figures(
                f"{sinks.batch_audit_name(COMPACTED_TABLE)}/batch={batch_id}",
                unreadable_files[batch_id],
            )
            sinks.seal(lake, COMPACTED_TABLE, batch_id)
            _publish_batch(lake, batch_id)


def _group_batches(batch_ids: range) -> Iterator[range]:
    """Yield groups of batches to process in parallel, as one batch underutilizes the cluster.

    Groups start small so that retries make progress up to a batch that always fails.
    """
    group_size = 1
    while batch_ids:
        yield batch_ids[:group_size]
        batch_ids = batch_ids[group_size:]
        group_size = min(
            group_size * _BATCH_GROUP_GROWTH_FACTOR, _MAX_CONCURRENT_BATCHES
        )


def _recover_committed_batches(lake: Lake) -> tuple[int, DataFrame]:
    """Return the committed batch count and file paths, publishing the last batch if needed."""
    started_batches = range(
        len(filesystem.list_dir(lake.spark, lake.path(_PROCESSED_FILES_PATH)))
    )
    # Batches are committed in order, so uncommitted ones come last.
    num_committed = bisect_left(
        started_batches,
        True,
        key=lambda batch_id: not sinks.is_batch_committed(
            lake, COMPACTED_TABLE, batch_id
        ),
    )
    if not num_committed:
        return 0, create_small_dataframe(lake.spark, [], "file_path string")
    _publish_batch(lake, num_committed - 1)
    # An individually staged batch has its files in the same directory as its commit marker.
    staging_path = sinks.batch_staging_path(lake, COMPACTED_TABLE, num_committed - 1)
    filesystem.move_data_files(lake.spark, staging_path, lake.path(COMPACTED_TABLE))
    processed_paths = lake.read(_PROCESSED_FILES_PATH, "file_path string, batch int")
    return num_committed, processed_paths.filter(col("batch") < num_committed).drop(
        "batch"
    )


def _publish_batch(lake: Lake, batch_id: int) -> None:
    staging_path = lake.path(f"{_BATCH_GROUP_PATH}/batch={batch_id}")
    filesystem.move_data_files(
        lake.spark, staging_path, lake.path(COMPACTED_TABLE), f"batch-{batch_id}-"
    )


def _compact(files: DataFrame, lake: Lake) -> dict[int, list[Row]]:
    """Stage the paths and rows of a batch group, and return its unreadable files by batch ID."""
    paths = files.select("file_path", "batch").distinct()
    writer = paths.hint("rebalance", "batch").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        lake.path(_PROCESSED_FILES_PATH), "overwrite", ["batch"], compression="zstd"
    )

    # The broadcast paths and this collected list each have at most one entry per file in the group.
    failures = expr(
        "collect_list(if(reason IS NULL, NULL, struct(batch, file_path, reason)))"
    )
    typed_df = shards.with_types(decode_lazily(files, shards.BUSINESS_SHARDS))
    observation = Observation()
    typed_df = typed_df.join(broadcast(paths), "file_path").hint("rebalance", "batch")
    located_df = shards.only_located(
        typed_df.observe(observation, failures.alias("files")), "batch"
    )
    writer = located_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        lake.path(_BATCH_GROUP_PATH), "overwrite", ["batch"], compression="zstd"
    )
    unreadable_files = defaultdict(list)
    for batch_id, file_path, reason in observation.get["files"]:
        unreadable_files[batch_id].append(Row(file_path=file_path, reason=reason))
    return unreadable_files
