"""Timestamps and duration of each job's latest run, stored as an audit in the lake."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import UTC, datetime
from functools import wraps

from pyspark.sql import DataFrame, Row

from riskmesh.sources.lake import Lake, audit

TIMINGS_TABLE = "timings"


def timed(stage: str) -> Callable[[Callable], Callable]:
    """Decorate a job to write its UTC timings to its `lake` argument after each successful run."""

    def decorator(job: Callable) -> Callable:
        @wraps(job)
        def wrapper(*args: object, **kwargs: object) -> object:
            lake = inspect.signature(job).bind(*args, **kwargs).arguments["lake"]
            started_at = _now()
            result = job(*args, **kwargs)
            finished_at = _now()
            metrics = Row(
                stage=stage,
                started_at=started_at.isoformat(timespec="milliseconds"),
                finished_at=finished_at.isoformat(timespec="milliseconds"),
                duration_s=(finished_at - started_at).total_seconds(),
            )
            lake.write_figures(f"{TIMINGS_TABLE}/{stage}", [metrics])
            return result

        return wrapper

    return decorator


def read_timings(lake: Lake) -> DataFrame:
    """Read `stage`, `started_at` and `finished_at` for each job's latest successful run."""
    schema = "stage string, started_at timestamp_ntz, finished_at timestamp_ntz"
    return lake.spark.read.json(
        lake.path(audit(TIMINGS_TABLE)), schema, recursiveFileLookup=True
    )


def _now() -> datetime:
    now = datetime.now(UTC)
    return now.replace(microsecond=now.microsecond // 1000 * 1000, tzinfo=None)
