"""Blue-green releases that replace published tables without modifying files in use by readers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from riskmesh.sources import filesystem
from riskmesh.sources.lake import Lake

_SLOTS = ("even", "odd")


@dataclass(frozen=True)
class ReleaseStore:
    """Versioned releases that alternate between two lake folders to keep storage bounded."""

    lake: Lake
    name: str

    def current(self) -> str | None:
        """Return the lake-relative path of the latest committed release, if there is one."""
        version = self._latest()
        return self._folder(version) if version else None

    @contextmanager
    def upcoming(self) -> Iterator[str]:
        """Yield the next release's lake-relative path. It becomes `current` on a clean exit."""
        version = self._latest() + 1
        filesystem.write_json(self.lake.spark, self._receipt(version), {})
        yield self._folder(version)
        filesystem.write_json(
            self.lake.spark, self._receipt(version), {"release": version}
        )

    def _latest(self) -> int:
        spark = self.lake.spark
        markers = map(self._receipt, range(len(_SLOTS)))
        return max(
            filesystem.read_commit_marker(spark, path).get("release", 0)
            for path in markers
        )

    def _folder(self, version: int) -> str:
        return f"{self.name}/{_SLOTS[version % len(_SLOTS)]}"

    def _receipt(self, version: int) -> str:
        return self.lake.path(f"{self._folder(version)}/release.json")
