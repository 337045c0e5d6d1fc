"""Reader for census CSV files, whose encoding, delimiter and column order vary by file."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, when

from riskmesh.functions.text import UNKNOWN
from riskmesh.sources.landing import (
    MAX_TASKS_PER_FILE,
    FileFormat,
    FilePart,
    single_files,
)

CENSUS_COLUMNS = (
    "cd_setor",
    "nm_mun",
    "nm_bairro",
    "nm_subdist",
    "nm_distr",
    "v0001",
    "v0002",
)

# Candidate delimiters. The most frequent one in the header is used, with ties broken in this order.
DELIMITERS = ";,\t|"

# Default values the mesh uses for columns that are missing from a file's header.
MISSING_COLUMN_DEFAULTS = {"nm_mun": UNKNOWN, "v0001": "0", "v0002": "0"}

_BYTES_PER_STRIPE = 4 << 20

# The csv module treats a bare carriage return as a record terminator. During parsing, a surrogate
# code point, which cannot occur in decoded text, is used as a placeholder for it.
_BARE_RETURN = re.compile(r"\r(?!\n)")
_STAND_IN = chr(0xD800)


def _detect_encoding(content: bytes) -> str:
    try:
        content.decode("utf-8")
    except UnicodeDecodeError:
        return "latin-1"
    return "utf-8-sig"


def _read_records(content: bytes, stripe: int, stripes: int) -> Iterator[tuple]:
    """Yield every `stripes`-th record, starting at offset `stripe`.

    Quoted fields may span lines, so each stripe must parse the whole file.
    """
    first_line = io.BytesIO(content).readline().decode("latin-1")
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    text = io.TextIOWrapper(
        io.BytesIO(content), _detect_encoding(content), newline="\n"
    )
    escaped_lines = map(partial(_BARE_RETURN.sub, _STAND_IN), text)
    reader = csv.reader(escaped_lines, delimiter=max(DELIMITERS, key=first_line.count))
    header = [
        name.replace(_STAND_IN, "\r").strip().lower() for name in next(reader, [])
    ]
    column_indices = [
        header.index(name) if name in header else -1 for name in CENSUS_COLUMNS
    ]
    missing_cols = [name for name in CENSUS_COLUMNS if name not in header]
    for record_no, fields in islice(
        enumerate(filter(None, reader), 1), stripe, None, stripes
    ):
        values = (
            fields[index] if 0 <= index < len(fields) else ""
            for index in column_indices
        )
        yield record_no, *(
            value.replace(_STAND_IN, "\r") or None for value in values
        ), missing_cols


def _open_csv(content: bytes) -> list[FilePart]:
    stripes = min(len(content) // _BYTES_PER_STRIPE + 1, MAX_TASKS_PER_FILE)
    return [
        FilePart.of_rows(None, _read_records, content, stripe, stripes)
        for stripe in range(stripes)
    ]


CENSUS_FILES = FileFormat(
    "census",
    f"record_no bigint, {' string, '.join(CENSUS_COLUMNS)} string, absent_columns array<string>",
    partial(single_files, folder="census", rest=r"[^/]*\.csv"),
    _open_csv,
)


def fill_missing_columns(df: DataFrame) -> DataFrame:
    """Fill in defaults for columns missing from the source file. Empty fields stay null."""
    return df.withColumns(
        {
            name: when(array_contains("absent_columns", name), default).otherwise(
                col(name)
            )
            for name, default in MISSING_COLUMN_DEFAULTS.items()
        }
    )
