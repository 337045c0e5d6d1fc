"""Read XLSX cell values as strings."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import cached_property
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# IDs of Excel's built-in date and time number formats.
DATE_FORMATS = (14, 15, 16, 17, 22)
TIME_FORMATS = (18, 19, 20, 21, 45, 46, 47)

_SECONDS_PER_DAY = 86_400
_LOOKAHEAD_BYTES = 1 << 16
_ROOT_TAG = re.compile(rb"<(\w+:|)worksheet\b[^>]*>")
_NUMBERED_ROW = re.compile(rb"<(?:\w+:)?row\b[^>]*\sr=")


class Workbook:
    """An open XLSX workbook. `sheets` maps each sheet name to its ZIP archive member."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._book = self._parse("xl/workbook.xml")
        members_by_id = {
            rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[
                1:
            ]
            for rel in self._parse("xl/_rels/workbook.xml.rels")
        }
        self.sheets = {
            sheet.get("name"): members_by_id.get(value)
            for sheet in self._book.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        self._strings = list(
            map(_extract_rich_text, self._parse_optional("xl/sharedStrings.xml"))
        )
        self._styles = self._parse_optional("xl/styles.xml")

    def size(self, sheet: str) -> int:
        """Return the uncompressed size of a sheet's XML in bytes, or 0 if the XML is missing."""
        member = self._archive.NameToInfo.get(self.sheets[sheet])
        return member.file_size if member else 0

    def rows(self, sheet: str, span: range) -> Iterator[tuple[int, list[str | None]]]:
        """Yield `(row number, cells from column A)` for each row with cells in an XML `span`."""
        row_no = 0
        for _, row in ElementTree.iterparse(io.BytesIO(self._excerpt(sheet, span))):
            if not row.tag.endswith("row"):
                continue
            namespace = row.tag.removesuffix("row")
            row_no = int(row.get("r", row_no + 1))
            cells, column_no = {}, 0
            for cell in row.findall(f"{namespace}c"):
                column_no = _column_number(cell.get("r", "")) or column_no + 1
                cells[column_no] = self._text(cell, namespace)
            row.clear()
            if cells:
                yield row_no, [cells.get(number) for number in range(1, max(cells) + 1)]

    def _excerpt(self, sheet: str, span: range) -> bytes:
        """Return a byte range as standalone XML, advancing both ends to the next numbered row.

        As with text file input splits, adjacent spans neither duplicate nor drop rows.
        """
        with self._archive.open(self.sheets[sheet]) as xml_file:
            root = _ROOT_TAG.search(xml_file.read(_LOOKAHEAD_BYTES))
            xml_file.seek(span.start)
            buffer = xml_file.read(len(span))
            while not (end := _NUMBERED_ROW.search(buffer, len(span))):
                if not (
                    chunk := xml_file.read(len(buffer) - len(span) + _LOOKAHEAD_BYTES)
                ):
                    break
                buffer += chunk
        if end:
            buffer = buffer[: end.start()] + b"</%ssheetData></%sworksheet>" % (
                root[1],
                root[1],
            )
        if span.start == 0:
            return buffer
        if start := _NUMBERED_ROW.search(buffer):
            return b"%s<%ssheetData>%s" % (root[0], root[1], buffer[start.start() :])
        return b"<nothing/>"

    def _text(self, cell: Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            return next(map(_extract_rich_text, cell.findall(f"{namespace}is")), None)
        if raw_value and cell_type == "s":
            return self._strings[int(raw_value)]
        if (
            raw_value
            and cell_type == "n"
            and (formatter := self._shown_as.get(cell.get("s", "0")))
        ):
            return formatter(float(raw_value)) or raw_value
        return raw_value

    @cached_property
    def _shown_as(self) -> dict[str, Callable[[float], str | None]]:
        """Formatters for the date and time styles, keyed by style index."""
        format_codes = {
            int(custom_format.get("numFmtId")): custom_format.get(
                "formatCode", ""
            ).lower()
            for custom_format in self._styles.iterfind("{*}numFmts/{*}numFmt")
        }
        formatters = {}
        for index, style in enumerate(self._styles.iterfind("{*}cellXfs/{*}xf")):
            format_id = int(style.get("numFmtId", 0))
            format_chars = set(
                re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", format_codes.get(format_id, ""))
            )
            if format_id in DATE_FORMATS or format_chars & set("dy"):
                formatters[str(index)] = self._as_date
            elif format_id in TIME_FORMATS or format_chars & set("hs"):
                formatters[str(index)] = _format_time
        return formatters

    @cached_property
    def _counts_from_1904(self) -> bool:
        settings = self._book.iterfind("{*}workbookPr")
        return any(setting.get("date1904") in ("1", "true") for setting in settings)

    def _as_date(self, serial: float) -> str | None:
        if self._counts_from_1904:
            epoch = date(1904, 1, 1)
        else:
            # Excel treats 1900 as a leap year, so serial 60 is the nonexistent 1900-02-29.
            epoch = date(1899, 12, 31 if serial < 60 else 30)
        try:
            return (epoch + timedelta(days=serial // 1)).isoformat()
        except (OverflowError, ValueError):
            return None

    def _parse(self, member: str) -> Element:
        return ElementTree.fromstring(self._archive.read(member))

    def _parse_optional(self, member: str) -> Element:
        return (
            self._parse(member)
            if member in self._archive.namelist()
            else Element("absent")
        )


def _format_time(serial: float) -> str:
    minutes, seconds = divmod(
        int(serial % 1 * _SECONDS_PER_DAY + 0.5) % _SECONDS_PER_DAY, 60
    )
    return f"{minutes // 60:02}:{minutes % 60:02}:{seconds:02}"


def _extract_rich_text(item: Element) -> str:
    """Extract a string item's plain text or rich text runs, excluding phonetic hints."""
    nodes = (
        node
        for child in item
        for node in (child if child.tag[-2:] == "}r" else [child])
    )
    return "".join(node.text or "" for node in nodes if node.tag[-2:] == "}t")


def _column_number(address: str) -> int:
    letters = address.rstrip("0123456789")
    if len(letters) > 3:
        raise ValueError(f"no such cell: {address}")
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
