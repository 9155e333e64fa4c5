"""Executor-side decoding of .xlsx bytes into rows of cells.

This module only parses the file format. Cell values are interpreted downstream by Spark expressions.
It is serialized to the executors with each task, so it must not import anything from this package.
"""

from __future__ import annotations

import math
import posixpath
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from io import BytesIO
from itertools import islice
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

import pyarrow as pa

UNREADABLE_FILE = "unreadable_file"
MISSING_SHEET = "missing_sheet"

# Strings treated as a blank cell.
BLANK_TEXTS = frozenset({"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan"})

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2})_")

_BLANK = ("blank", None)
_BATCH_ROWS = 4096

CellValue = tuple[str, str | None]


def decode_files(
    batches: Iterable[pa.RecordBatch],
    sheets: Sequence[str],
    header_row: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Decode batches of (path, content) into batches of (path, sheet, row_no, cells, error, detail).

    Each file's rows are buffered until it has been fully read, so a partially corrupt file
    produces one error row and no partial data.
    """
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                decoded = list(
                    _to_arrow(
                        _decode_file_rows(path, content.as_py(), sheets, header_row),
                        schema,
                    )
                )
            except MemoryError:
                raise
            except Exception as exc:
                decoded = _to_arrow(
                    iter([(path, None, None, None, UNREADABLE_FILE, repr(exc))]), schema
                )
            yield from decoded


def _to_arrow(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))


def _decode_file_rows(
    path: str, content: bytes, sheets: Sequence[str], header_row: int
) -> Iterator[tuple]:
    workbook = _Workbook(content)
    for sheet in sheets:
        if sheet in workbook.sheet_parts:
            for row_no, cells in _attach_headers(workbook.rows(sheet), header_row):
                yield path, sheet, row_no, cells, None, None
        else:
            yield path, sheet, None, None, MISSING_SHEET, "the workbook has no sheet of this name"


def _attach_headers(
    rows: Iterable[tuple[int, dict[int, CellValue]]], header_row: int
) -> Iterator[tuple]:
    """Pair data cells with their headers. A sheet without data yields one blank row to preserve its headers."""
    headers: dict[int, str] = {}

    def build_cells(values: dict[int, CellValue]) -> list[tuple]:
        width = max(max(headers, default=0), max(values, default=0))
        return [
            (headers.get(column), *values.get(column, _BLANK))
            for column in range(1, width + 1)
        ]

    has_data = False
    for row_no, values in rows:
        if row_no == header_row:
            header_counts: Counter[str] = Counter()
            for column, (_, text) in sorted(values.items()):
                headers[column] = (
                    f"{text}.{header_counts[text]}" if header_counts[text] else text
                )
                header_counts[text] += 1
        elif row_no > header_row and values:
            has_data = True
            yield row_no, build_cells(values)
    if not has_data:
        yield header_row + 1, build_cells({})


class _Workbook:
    """Reader for an .xlsx archive."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(BytesIO(content))
        main_part = dict(self._links("").values())["officeDocument"]
        relationships = self._links(main_part)
        parts = dict(relationships.values())
        workbook_xml = fromstring(self._archive.read(main_part))

        self.sheet_parts = {
            sheet.get("name"): relationships[relationship_id][1]
            for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet")
            for attribute, relationship_id in sheet.items()
            if attribute.endswith("}id")
        }
        self._from_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in workbook_xml.iterfind("{*}workbookPr")
        )
        self._date_styles = (
            self._read_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        shared_strings = (
            self._stream(parts["sharedStrings"], "}si")
            if "sharedStrings" in parts
            else ()
        )
        self._shared = [_text_value(_join_text_runs(item)) for item in shared_strings]

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, CellValue]]]:
        """Yield each row's number and its non-blank values, keyed by column number."""
        row_no = 0
        for row in self._stream(self.sheet_parts[sheet], "}row"):
            row_no = int(row.get("r", row_no + 1))
            namespace = row.tag.removesuffix("row")
            values, column = {}, 0
            for cell in row.findall(namespace + "c"):
                address = cell.get("r")
                column = _column_number(address) if address else column + 1
                value = self._value(cell, namespace)
                if value is not _BLANK:
                    values[column] = value
            yield row_no, values

    def _value(self, cell: Element, namespace: str) -> CellValue:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return _text_value(
                "".join(map(_join_text_runs, cell.findall(namespace + "is")))
            )
        stored = cell.findtext(namespace + "v")
        if not stored or cell_type == "e":
            return _BLANK
        if cell_type == "s":
            return self._shared[int(stored)]
        if cell_type == "n":
            return (
                self._serial_date(stored)
                if cell.get("s", "0") in self._date_styles
                else ("number", stored)
            )
        if cell_type == "b":
            return "bool", "TRUE" if stored in ("1", "true") else "FALSE"
        return _parse_iso_date(stored) if cell_type == "d" else _text_value(stored)

    def _serial_date(self, stored: str) -> CellValue:
        """Convert an Excel serial number to a date. Invalid or out-of-range values remain numbers."""
        try:
            days = float(stored)
            # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
            epoch = (
                datetime(1904, 1, 1)
                if self._from_1904
                else datetime(1899, 12, 31 if 0 < days < 60 else 30)
            )
            return _date_value(epoch, days * 86400)
        except (OverflowError, ValueError):
            return "number", stored

    def _read_date_styles(self, part: str) -> set[str]:
        styles = fromstring(self._archive.read(part))
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            codes = _FORMAT_LITERAL_PATTERN.sub(
                "", custom_format.get("formatCode", "")
            ).lower()
            is_date_format[int(custom_format.get("numFmtId"))] = any(
                code in codes for code in "ymdhs"
            )
        format_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(style_index)
            for style_index, format_id in enumerate(format_ids)
            if is_date_format.get(format_id)
        }

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target archive path of each relationship of `part`, keyed by relationship ID."""
        folder, name = posixpath.split(part)
        return {
            relationship.get("Id"): (
                posixpath.basename(relationship.get("Type")),
                posixpath.normpath(
                    posixpath.join(folder, relationship.get("Target"))
                ).lstrip("/"),
            )
            for relationship in fromstring(
                self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
            )
        }

    def _stream(self, part: str, tag_suffix: str) -> Iterator[Element]:
        """Yield matching elements incrementally to avoid holding a large part's full XML tree in memory."""
        with self._archive.open(part) as xml:
            for _, element in iterparse(xml):
                if element.tag.endswith(tag_suffix):
                    yield element
                    element.clear()


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _join_text_runs(item: Element) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic runs."""
    elements = (
        element
        for child in item
        for element in (child if child.tag.endswith("}r") else (child,))
    )
    return "".join(
        element.text or "" for element in elements if element.tag.endswith("}t")
    )


def _text_value(text: str) -> CellValue:
    text = _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return _BLANK if text in BLANK_TEXTS else ("text", text)


def _parse_iso_date(stored: str) -> CellValue:
    try:
        timestamp = datetime.fromisoformat(stored)
        return _date_value(
            timestamp.replace(microsecond=0, tzinfo=None), timestamp.microsecond / 1e6
        )
    except (OverflowError, ValueError):
        return _text_value(stored)


def _date_value(start: datetime, seconds: float) -> CellValue:
    return "date", (start + timedelta(seconds=math.floor(seconds + 0.5))).isoformat(" ")
