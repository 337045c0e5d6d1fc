"""Read report workbooks with inconsistent sheet headers into a table with a fixed schema."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, regexp_extract, row_number

from riskmesh.operators.frames import first_per_key
from riskmesh.operators.joins import lookup_join
from riskmesh.sources.landing import (
    MAX_TASKS_PER_FILE,
    DecodeResult,
    FileFormat,
    FilePart,
    decode,
    named,
    single_files,
)
from riskmesh.sources.scratch import materialize
from riskmesh.sources.xlsx import Workbook

# Sheets whose names contain any of these keywords hold no reports.
NON_DATA_SHEETS = ("CAPA", "DICIONARIO", "LEGENDA", "CAMPOS", "SPDADOS")

# Known header aliases per column. A header matching several maps to the last unassigned column.
HEADER_PATTERNS = {
    "num_bo": "NUM.*BO|BO_NUMERO",
    "municipio": "MUNIC.PIO|CIDADE|NM_MUN",
    "bairro": "BAIRRO",
    "logradouro": "LOGRADOURO|RUA|DESCR_LOG|ENDERECO",
    "dataocorrencia": "DATA_OCORRENCIA|DT_OCORR",
    "dataregistro": "DATA_REGISTRO|DT_REGISTRO",
    "horaocorrencia": "HORA_OCORRENCIA|HR_OCORR",
    "rubrica": "RUBRICA|NATUREZA",
    "latitude": "LATITUD|COORDENADA_X",
    "longitude": "LONGITUD|COORDENADA_Y",
    "descr_tipolocal": "TIPOLOCAL|LOCAL_OCORR",
    "periodo_nativo": "PERIODO",
}
HEADER_ANCHOR = "latitude"
HEADER_SEARCH_ROWS = 20

SHEET_KEY = ["file_path", "sheet"]

_PATH_FILTER = {"folder": "reports", "rest": r"[0-9]{4}/[^/]*\.xlsx"}
_BYTES_PER_SPAN = 4 << 20


def _read_sheet_rows(workbook: Workbook, sheet: str, span: range) -> Iterator[tuple]:
    for position, (row_no, cells) in enumerate(workbook.rows(sheet, span)):
        yield sheet, row_no, cells, position <= HEADER_SEARCH_ROWS


def _split_sheet(size: int) -> list[range]:
    """Split a sheet into byte ranges that separate tasks can read."""
    num_spans = min(size // _BYTES_PER_SPAN + 1, MAX_TASKS_PER_FILE)
    return [
        range(size * n // num_spans, size * (n + 1) // num_spans)
        for n in range(num_spans)
    ]


def _open_workbook(content: bytes) -> list[FilePart]:
    workbook = Workbook(content)
    return [
        FilePart.of_rows(sheet, _read_sheet_rows, workbook, sheet, span)
        for sheet in workbook.sheets
        if not any(keyword in sheet.upper() for keyword in NON_DATA_SHEETS)
        for span in _split_sheet(workbook.size(sheet))
    ]


WORKBOOKS = FileFormat(
    "workbook",
    "sheet string, row_no int, cells array<string>, may_be_header boolean",
    partial(single_files, **_PATH_FILTER),
    _open_workbook,
)


def is_workbook() -> Column:
    """Return whether a landing file's path matches `WORKBOOKS`, even if the file is unreadable."""
    return named(**_PATH_FILTER)


def delivery_year() -> Column:
    """Extract the year from a workbook's parent directory name."""
    return regexp_extract("file_path", "^reports/([0-9]{4})/", 1).try_cast("int")


def find_headers(sheets: DecodeResult) -> DecodeResult:
    """Find each sheet's `header_row`, its `titles`, and the `columns` holding the report fields.

    The first row is the header if it matches any field. Otherwise, leading rows are treated as a
    preamble and the header is the first row matching the anchor field. Sheets without a header
    are skipped.
    """
    when_clauses = " ".join(
        f"WHEN title RLIKE '{pattern}' AND NOT array_contains(taken, '{name}') THEN '{name}'"
        for name, pattern in reversed(HEADER_PATTERNS.items())
    )
    struct_fields = ", ".join(
        f"'{name}', int(array_position(taken, '{name}'))" for name in HEADER_PATTERNS
    )
    columns_expr = rf"""aggregate(
        transform(cells, cell -> regexp_replace(upper(cell), r'[^\p{{L}}\p{{N}}_]', '')),
        cast(array() AS array<string>),
        (taken, title) -> concat(taken, array(CASE {when_clauses} ELSE '' END)),
        taken -> named_struct({struct_fields}))"""
    matches_any_field = " OR ".join(f"columns.{name} > 0" for name in HEADER_PATTERNS)
    # The window processes only the first few rows of each span.
    sheet_window = Window.partitionBy(*SHEET_KEY).orderBy("header_row")
    candidates = (
        sheets.rows.filter("may_be_header")
        .selectExpr(
            *SHEET_KEY,
            "row_no AS header_row",
            "cells AS titles",
            f"{columns_expr} AS columns",
        )
        .withColumn("position", row_number().over(sheet_window) - 1)
        .filter(col("position") <= HEADER_SEARCH_ROWS)
        .selectExpr(
            "*",
            f"if(position = 0, {matches_any_field}, columns.{HEADER_ANCHOR} > 0) AS is_header",
        )
    )
    best_candidates = materialize(
        first_per_key(candidates, SHEET_KEY, [~col("is_header"), "position"])
    )
    headers = best_candidates.filter("is_header").select(
        *SHEET_KEY, "header_row", "titles", "columns"
    )
    headerless_sheets = best_candidates.filter("NOT is_header").selectExpr(
        *SHEET_KEY, "'no header'"
    )
    return DecodeResult(headers, sheets.skipped.union(headerless_sheets))


def list_header_columns(headers: DataFrame) -> DataFrame:
    """Return one row per sheet and matched field, with its position and header text."""
    map_entries = ", ".join(f"'{name}', columns.{name}" for name in HEADER_PATTERNS)
    return (
        headers.selectExpr(
            "*", f"explode(map({map_entries})) AS (canonical_name, column_no)"
        )
        .filter("column_no > 0")
        .selectExpr(
            *SHEET_KEY,
            "canonical_name",
            "header_row",
            "column_no",
            "titles[column_no - 1] header_text",
        )
    )


def read_reports(files: DataFrame) -> DecodeResult:
    """Read the rows below each header into the twelve report fields. Missing fields are null."""
    sheets = decode(files, WORKBOOKS)
    headers = find_headers(sheets)
    reports = (
        lookup_join(sheets.rows, headers.rows.drop("titles"), SHEET_KEY, "inner")
        .filter("row_no > header_row")
        .withColumn("ano_arquivo", delivery_year())
        .selectExpr(
            *SHEET_KEY,
            "row_no",
            "ano_arquivo",
            *(f"get(cells, columns.{name} - 1) AS {name}" for name in HEADER_PATTERNS),
        )
    )
    return DecodeResult(reports, headers.skipped)
