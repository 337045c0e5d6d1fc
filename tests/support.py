"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskmesh.operators.frames import create_small_dataframe
from riskmesh.sources.tables import SCHEMAS


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema; omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def raw_table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_reports(*reports: dict, first_id: int = 1) -> list[dict]:
    """Build synthetic police reports with defaults for the non-nullable columns."""
    return [
        {
            "row_id": row_id,
            "ano_arquivo": 2024,
            "published_at": datetime(2024, 6, 1),
            **report,
        }
        for row_id, report in enumerate(reports, first_id)
    ]


def geom(kind: str, *paths: Iterable[tuple]) -> dict:
    return {
        "kind": kind,
        "paths": [[{"x": x, "y": y} for x, y in path] for path in paths],
    }


def square(west: float, south: float, side: float) -> list[tuple]:
    """Return a square as a closed counter-clockwise ring."""
    east, north = west + side, south + side
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def evaluate(
    spark: SparkSession, expression: Column, rows: Iterable, schema="v string"
) -> list:
    """Evaluate the expression for each row. Single-column rows may be passed as scalars."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(statement: str, folder: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert list(got) == list(
            wanted
        ), f"columns {list(got)} instead of {list(wanted)}"
        assert all(
            map(_is_close, got.values(), wanted.values())
        ), f"{got} instead of {wanted}"


def _sort_key(row: dict) -> tuple:
    floats = [value for value in row.values() if isinstance(value, float)]
    masked_values = [
        0.0 if isinstance(value, float) else value for value in row.values()
    ]
    return repr(masked_values), [round(value, 6) for value in floats]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted and type(got) is type(wanted)
