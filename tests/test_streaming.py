"""Tests for streaming jobs: out-of-order input, failure recovery and batch replay."""

from __future__ import annotations

import itertools
import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskmesh.operators.frames import repartition_micro_batch
from riskmesh.plans import incidents
from riskmesh.queries import files
from riskmesh.queries.workbench import Workbench
from riskmesh.sources import filesystem
from riskmesh.sources.landing import read_folder
from riskmesh.sources.tables import read_table, stream_table
from riskmesh.streaming import inbox, sinks
from riskmesh.streaming.sinks import batch_audit_name
from tests.file_builders import shard_bytes
from tests.support import arrow_table, read_rows

SAMPLE_SHARD = shard_bytes([{"lat": "-23,5", "lon": "-46,6"}])


@pytest.fixture(scope="module")
def geocoder(spark, small_dir):
    return Workbench(spark, small_dir).geocoder


@pytest.fixture
def feed(spark, small_dir, tmp_path):
    """Stream reports in random order across three files, injecting one failure after a batch write.

    Each file's modification time is a year before the previous one's, simulating a backfill
    that preserves timestamps.
    """

    def run(job, writer, step: str):
        rows = read_rows(small_dir, "police_reports")
        source_dir = tmp_path / "police_reports.parquet"
        random.Random(3).shuffle(rows)
        source_dir.mkdir()

        def write_and_process_part(part: int):
            pq.write_table(
                arrow_table("police_reports", rows[part::3]),
                source_dir / f"{part}.parquet",
            )
            os.utime(
                source_dir / f"{part}.parquet", (time.time() - part * 366 * 86400,) * 2
            )
            return job(
                stream_table(spark, str(tmp_path), "police_reports", files_per_batch=1)
            )

        def fail_after_write(*args, original=getattr(writer, step)):
            original(*args)
            raise InterruptedError("made-up crash")

        write_and_process_part(0)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(writer, step, fail_after_write)
            write_and_process_part(1)
        return write_and_process_part(2)

    return run


def test_micro_batch_is_repartitioned_only_when_it_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_micro_batch(partitioned_df) is partitioned_df
    assert (
        repartition_micro_batch(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )


@pytest.fixture
def waiting(tmp_path) -> Path:
    inbox_dir = tmp_path / "landing" / "businesses" / "batch"
    inbox_dir.mkdir(parents=True)
    return inbox_dir


@pytest.fixture
def drain(lake, waiting):
    """Provide a function that drains the inbox and returns per-row shard names and output files."""

    def run() -> tuple[list[str], list[Path]]:
        landing = read_folder(lake.spark, str(waiting.parents[1]))
        rows = inbox.drain_business_inbox(landing, lake, files_per_batch=2).collect()
        output_files = sorted(Path(lake.path(inbox.COMPACTED_TABLE)).glob("*.parquet"))
        return (
            sorted(row.file_path.removeprefix("businesses/batch/") for row in rows),
            output_files,
        )

    return run


def test_inbox_ingests_each_file_once_and_leaves_it_in_place(lake, waiting, drain):
    assert drain() == ([], [])
    for name in ("_a.parquet", "b.parquet", "c.parquet", "d.parquet.tmp"):
        (waiting / name).write_bytes(SAMPLE_SHARD)
    (waiting / "cut.parquet").write_bytes(b"PAR1")
    first_result = shard_names, output_files = drain()
    assert (shard_names, len(output_files)) == (
        ["_a.parquet", "b.parquet", "c.parquet"],
        2,
    )
    assert drain() == first_result

    os.utime((waiting / "d.parquet.tmp").rename(waiting / "d.parquet"), (1e9, 1e9))
    (waiting / "nothing.parquet").touch()
    updated_names, updated_files = drain()
    assert updated_names == [*shard_names, "d.parquet"] and set(output_files) < set(
        updated_files
    )
    audit_df = lake.read_audit(batch_audit_name(inbox.COMPACTED_TABLE))
    skipped_paths = sorted(row.file_path for row in audit_df.collect())
    assert skipped_paths == [
        "businesses/batch/cut.parquet",
        "businesses/batch/nothing.parquet",
    ]
    assert len(list(waiting.iterdir())) == 6


@pytest.mark.parametrize(
    "module, step", [(inbox, "_compact"), (filesystem, "move_data_files")]
)
def test_failed_inbox_batch_is_retried_on_next_run(waiting, drain, module, step):
    def fail_on_second_batch(
        *args, original=getattr(module, step), call_counter=itertools.count()
    ):
        if next(call_counter):
            raise InterruptedError("made-up crash")
        return original(*args)

    for name in "bcdef":
        (waiting / f"{name}.parquet").write_bytes(SAMPLE_SHARD)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, step, fail_on_second_batch)
        drain()
    (waiting / "a.parquet").write_bytes(SAMPLE_SHARD)
    assert drain()[0] == [f"{name}.parquet" for name in "abcdef"]


def test_inbox_batches_share_jobs_but_write_separate_files(
    lake, waiting, drain, written
):
    shard_names = [f"{index:02}.parquet" for index in range(42)]
    # Simulate one truncated file.
    for name in shard_names:
        (waiting / name).write_bytes(b"PAR1" if name == "31.parquet" else SAMPLE_SHARD)
    ingested_names, output_files = drain()
    assert ingested_names == shard_names[:31] + shard_names[32:]
    assert len(output_files) == 21 and all(
        pq.read_table(file).num_rows <= 2 for file in output_files
    )
    assert len(written) < len(output_files)
    audit_df = lake.read_audit(batch_audit_name(inbox.COMPACTED_TABLE)).select(
        "batch", "file_path"
    )
    assert audit_df.collect() == [(15, "businesses/batch/31.parquet")]


@pytest.mark.parametrize(
    "module, step", [(sinks, "seal"), (filesystem, "move_data_files")]
)
def test_inbox_resumes_after_failure_within_batch_group(waiting, drain, module, step):
    def fail_on_third_batch(
        *args, original=getattr(module, step), call_counter=itertools.count()
    ):
        if next(call_counter) == 2:
            raise InterruptedError("made-up crash")
        return original(*args)

    # The first batch is empty, so it produces no output file.
    for name in "bcdefghijk":
        (waiting / f"{name}.parquet").write_bytes(
            shard_bytes([]) if name in "bc" else SAMPLE_SHARD
        )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, step, fail_on_third_batch)
        drain()
    (waiting / "a.parquet").write_bytes(SAMPLE_SHARD)
    resumed_result = drain()
    assert resumed_result[0] == [f"{name}.parquet" for name in "adefghijk"]
    assert drain() == resumed_result
