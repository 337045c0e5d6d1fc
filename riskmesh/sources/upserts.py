"""A keyed Parquet table that supports upserts in versioned batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from riskmesh.operators.frames import first_per_key, create_small_dataframe
from riskmesh.sources import filesystem
from riskmesh.sources.lake import Lake

_COMMIT_MARKER = "_receipt.json"


@dataclass(frozen=True, eq=False)
class UpsertTable:
    """A merge-on-read table with one row per key, chosen by `precedence`, then latest version.

    Each merge writes to a directory that the current version does not use, so an interrupted
    merge leaves the table unchanged. A directory holds only its batch's rows, except that a full
    snapshot is written every `snapshot_every` merges to bound read amplification.

    Merges rotate through `2 * snapshot_every` directories, so storage does not grow with the
    version count. A running query's files are retained for at least `snapshot_every` more merges.
    """

    lake: Lake
    name: str
    schema: str
    keys: Sequence[str]
    precedence: Sequence[Column] = ()
    snapshot_every: int = 16

    def next_version(self) -> int:
        """Return the next version, which equals the number of committed merges."""
        spark = self.lake.spark
        table_path = self.lake.path(self.name)
        slots = filesystem.list_dir(spark, table_path)
        markers = (
            filesystem.read_commit_marker(
                spark, f"{table_path}/{slot}/{_COMMIT_MARKER}"
            )
            for slot in slots
        )
        return max((marker.get("merges", 0) for marker in markers), default=0)

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert a batch. Replaying a `version`, e.g. after a stream restart, is a no-op."""
        next_version = self.next_version()
        if version is not None and version < next_version:
            # A stateful stream commits its state only when the batch is consumed.
            changes.write.save(format="noop", mode="overwrite")
            return
        if version is not None and version > next_version:
            raise RuntimeError(
                f"{self.name} lacks the batches from {next_version} to {version - 1}"
            )
        version_column = {"version": lit(next_version).cast("bigint")}
        if next_version and next_version % self.snapshot_every == 0:
            existing_df = self._since_snapshot(next_version - 1)
            changes = self._current(
                existing_df.unionByName(changes.withColumns(version_column))
            )
        slot_dir = self._folder(next_version)
        self.lake.write(slot_dir, changes.withColumns(version_column))
        marker_path = self.lake.path(f"{slot_dir}/{_COMMIT_MARKER}")
        filesystem.write_json(
            self.lake.spark, marker_path, {"merges": next_version + 1}
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        commit_count = self.next_version()
        if not commit_count:
            return create_small_dataframe(self.lake.spark, [], self.schema)
        return self._current(self._since_snapshot(commit_count - 1))

    def _folder(self, version: int) -> str:
        return f"{self.name}/slot={version % (2 * self.snapshot_every)}"

    def _since_snapshot(self, version: int) -> DataFrame:
        versions = range(version - version % self.snapshot_every, version + 1)
        reader = self.lake.spark.read.schema(f"{self.schema}, version bigint")
        return reader.parquet(*(self.lake.path(self._folder(v)) for v in versions))

    def _current(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, [*self.precedence, -col("version")]).drop(
            "version"
        )
