"""Load the incident table incrementally, rebuilding only the years that have new workbooks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskmesh.functions.hexgrid import RESOLUTION
from riskmesh.plans import incidents
from riskmesh.plans.geocoding import Geocoder
from riskmesh.plans.incidents import INCIDENT_SCHEMA, INCIDENTS, YEAR
from riskmesh.sources import filesystem, workbooks
from riskmesh.sources.lake import Lake
from riskmesh.sources.scratch import materialize_observed, scratch_scope

LOADED_WORKBOOKS = "loads/workbooks"
RECEIPTS = "loads/receipts"
RUNS = "loads/runs"

_WORKBOOK_SCHEMA = f"file_path string, landed_at timestamp_ntz, {YEAR} int"


def load_changed_years(
    files: DataFrame,
    geocoder: Geocoder | None,
    lake: Lake,
    pepper: str,
    force: bool = False,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Rebuild each year partition that has a new or updated workbook, or missing data files.

    Only those years' workbooks are read, and other partitions are left untouched. A year's receipt
    (its commit marker) is cleared before the load and written after it, so an interrupted load is
    retried on the next run. Returns the full table, with the run that last loaded each row's year.
    """
    spark = lake.spark
    run_no = len(filesystem.list_dir(spark, lake.path(RUNS))) + 1
    with scratch_scope(spark):
        landed_files, metrics = materialize_observed(
            files.filter(workbooks.is_workbook()).select(
                "file_path", "landed_at", workbooks.delivery_year().alias(YEAR)
            ),
            f"collect_set({YEAR}) AS years",
        )
        years = sorted(metrics["years"])
        years_to_rebuild = (
            years if force else _find_years_to_rebuild(landed_files, years, lake)
        )
        _record_run(lake, run_no, years, years_to_rebuild, "unfinished")
        if years_to_rebuild:
            for year in years_to_rebuild:
                filesystem.write_json(spark, _receipt(lake, year), {})
            incidents.ingest_workbooks(
                files, geocoder, lake, pepper, years_to_rebuild, resolution
            )
            lake.replace_partitions(
                LOADED_WORKBOOKS, landed_files, [YEAR], years_to_rebuild
            )
            for year in years_to_rebuild:
                receipt = {
                    YEAR: year,
                    "loaded_in_run": run_no,
                    "files": _get_stored_file_sizes(lake, year),
                }
                filesystem.write_json(spark, _receipt(lake, year), receipt)
            _record_run(lake, run_no, years, years_to_rebuild, "rebuilt")
    return _read_loaded_table(lake)


def read_load_history(lake: Lake) -> DataFrame:
    """Read each year's outcome (`rebuilt`, `skipped` or `unfinished`) for every run."""
    return lake.spark.read.schema(f"run_no int, {YEAR} int, outcome string").json(
        lake.path(RUNS)
    )


def _find_years_to_rebuild(
    landed_files: DataFrame, years: Iterable[int], lake: Lake
) -> list[int]:
    filesystem.make_folder(lake.spark, lake.path(LOADED_WORKBOOKS))
    changed_files = landed_files.subtract(lake.read(LOADED_WORKBOOKS, _WORKBOOK_SCHEMA))
    changed_years = {
        year for (year,) in changed_files.select(YEAR).distinct().collect()
    }

    def is_partition_intact(year: int) -> bool:
        expected_sizes = filesystem.read_commit_marker(
            lake.spark, _receipt(lake, year)
        ).get("files")
        return (
            expected_sizes is not None
            and expected_sizes.items() <= _get_stored_file_sizes(lake, year).items()
        )

    return [
        year for year in years if year in changed_years or not is_partition_intact(year)
    ]


def _get_stored_file_sizes(lake: Lake, year: int) -> dict[str, int]:
    partition_path = lake.path(f"{INCIDENTS}/{YEAR}={year}")
    return {
        file.path: file.size
        for file in filesystem.list_files(lake.spark, partition_path)
    }


def _receipt(lake: Lake, year: int) -> str:
    return lake.path(f"{RECEIPTS}/{year}.json")


def _record_run(
    lake: Lake, run_no: int, years: list[int], years_to_rebuild: list[int], outcome: str
) -> None:
    records = [
        {
            "run_no": run_no,
            YEAR: year,
            "outcome": outcome if year in years_to_rebuild else "skipped",
        }
        for year in years
    ]
    filesystem.write_json(lake.spark, lake.path(f"{RUNS}/{run_no:06}.json"), records)


def _read_loaded_table(lake: Lake) -> DataFrame:
    for name in (INCIDENTS, RECEIPTS):
        filesystem.make_folder(lake.spark, lake.path(name))
    lineage_schema = "file_path string, sheet string, row_no int"
    table = lake.read(INCIDENTS, f"{lineage_schema}, {INCIDENT_SCHEMA}").drop("row_id")
    # Safe to broadcast: at most one row per four-digit year.
    runs = lake.spark.read.schema(f"{YEAR} int, loaded_in_run int").json(
        lake.path(RECEIPTS)
    )
    return table.join(broadcast(runs), YEAR, "left").select(
        *table.columns, "loaded_in_run"
    )
