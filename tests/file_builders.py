"""Builders for small synthetic files in each landing format."""

from __future__ import annotations

import io
import json
import struct
import zipfile
from itertools import accumulate
from typing import NamedTuple
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

_MAIN_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_STYLES = f"""<styleSheet {_MAIN_NAMESPACE}>
    <numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
        <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="21"/><xf numFmtId="164"/>
        <xf numFmtId="165"/></cellXfs></styleSheet>"""
PLAIN, DATE, TIME, CUSTOM_DATE, CUSTOM_NUMBER = range(5)


class NumberCell(NamedTuple):
    """A numeric cell's raw value and style index."""

    stored: str
    style: int = PLAIN


def zip_bytes(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def xlsx_bytes(
    sheets: dict[str, list[list]], inline: bool = False, broken: str | None = None
) -> bytes:
    """Build an XLSX file from rows per sheet. None omits a cell; sheet `broken` is truncated."""
    shared_strings = []

    def render_cell(address: str, value: str | NumberCell) -> str:
        if isinstance(value, NumberCell):
            return f'<c r="{address}" s="{value.style}"><v>{value.stored}</v></c>'
        runs = f"<r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r>"
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t><rPh><t>hint</t></rPh></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, values: list) -> str:
        letters = [*map(chr, range(65, 91)), "AA", "AB"]
        cells = (
            render_cell(f"{column}{row_no}", v)
            for column, v in zip(letters, values)
            if v is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    members, sheets_xml, rels_xml = {}, "", ""
    for index, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - index}.xml"
        body = "".join(
            render_row(row_no, values) for row_no, values in enumerate(rows, 1)
        )
        worksheet_xml = (
            f"<worksheet {_MAIN_NAMESPACE}><sheetData>{body}</sheetData></worksheet>"
        )
        members[f"xl/{target}"] = (
            worksheet_xml[:-20] if name == broken else worksheet_xml
        )
        sheets_xml += f'<sheet name="{name}" r:id="link{index}"/>'
        rels_xml += (
            f'<Relationship Id="link{index}" Target="{"/xl/" * inline}{target}"/>'
        )
    workbook_xml = f'<workbook {_MAIN_NAMESPACE} xmlns:r="links"><sheets>{sheets_xml}</sheets></workbook>'
    return zip_bytes(
        {
            "xl/workbook.xml": workbook_xml,
            "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
            "xl/sharedStrings.xml": f"<sst {_MAIN_NAMESPACE}>{''.join(shared_strings)}</sst>",
            "xl/styles.xml": _STYLES,
            **members,
        }
    )


def feature_collection(*faces: tuple[dict | None, dict | None]) -> str:
    """Build GeoJSON from `(properties, geometry)` pairs that use the tables' geometry schema."""

    def to_geojson(geom: dict) -> dict:
        lines = [
            [[vertex["x"], vertex["y"]] for vertex in path] for path in geom["paths"]
        ]
        if geom["kind"] == "LINESTRING":
            return {"type": "LineString", "coordinates": lines[0]}
        return {"type": "MultiLineString", "coordinates": lines}

    features = [
        {"properties": properties, "geometry": geom and to_geojson(geom)}
        for properties, geom in faces
    ]
    return json.dumps({"type": "FeatureCollection", "features": features})


def shp_bytes(geometries: list[dict | None]) -> bytes:
    body = b""
    for record_no, geom in enumerate(geometries, 1):
        record = struct.pack("<i", 0)
        if geom:
            paths = geom["paths"]
            vertices = b"".join(
                struct.pack("<2d", v["x"], v["y"]) for path in paths for v in path
            )
            *part_offsets, num_points = accumulate(map(len, paths), initial=0)
            polygon_header = struct.pack(
                f"<i32x{2 + len(paths)}i", 5, len(paths), num_points, *part_offsets
            )
            record = (
                struct.pack("<i", 1) if geom["kind"] == "POINT" else polygon_header
            ) + vertices
        body += struct.pack(">2i", record_no, len(record) // 2) + record
    return struct.pack(">i20xi72x", 9994, 50 + len(body) // 2) + body


def dbf_bytes(field_names: list[str], records: list[tuple], width: int = 80) -> bytes:
    header = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(field_names),
        1 + width * len(field_names),
    )
    fields = b"".join(
        struct.pack("11sc4xB15x", name.encode(), b"C", width) for name in field_names
    )
    rows = (
        b" " + b"".join((text or "").encode().ljust(width) for text in row)
        for row in records
    )
    return header + fields + b"\r" + b"".join(rows) + b"\x1a"


def shard_bytes(rows: list[dict]) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(rows), buffer)
    return buffer.getvalue()
