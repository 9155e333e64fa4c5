"""Test workbook builders, and a naive reference parser that shares no code with the library.

A sheet is a list of rows, the first of which is the header row. Cells are plain Python values.
"""

import re
from datetime import datetime, timedelta
from html import escape, unescape
from io import BytesIO
from itertools import product, zip_longest
from string import ascii_uppercase
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile

from tallyhouse import schemas
from tests.support.tables import make_df

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
ITEM_HEADER = "项   目"

_COLUMNS = [*ascii_uppercase, *map("".join, product(ascii_uppercase, repeat=2))]
_DATE_STYLES_XML = '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'


def build_xlsx_from_xml(
    sheet_data, *, styles=_DATE_STYLES_XML, strings="", properties=""
):
    """Build an .xlsx file from raw XML for each sheet's rows, the styles and the shared strings."""

    def render_relationships_xml(*targets):
        relationships = (
            f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    sheet_parts = [
        f"worksheets/sheet{index + 1}.xml" for index in range(len(sheet_data))
    ]
    sheets_xml = "".join(
        f'<sheet name="{escape(name)}" r:id="r{index}"/>'
        for index, name in enumerate(sheet_data)
    )
    workbook_xml = f"{properties}<sheets>{sheets_xml}</sheets>"
    parts = {
        "_rels/.rels": render_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships_xml(
            *(("worksheet", part) for part in sheet_parts),
            ("styles", "/xl/styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{workbook_xml}</workbook>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings}</sst>',
    }
    for part, rows in zip(sheet_parts, sheet_data.values()):
        parts[f"xl/{part}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def workbook(sheets):
    """Build an .xlsx file from the given sheets, prepending a title row to each."""

    def render_row_xml(row_no, values):
        cells = (
            _render_cell_xml(f"{column}{row_no}", value)
            for column, value in zip(_COLUMNS, values)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return build_xlsx_from_xml(
        {
            name: "".join(
                render_row_xml(*row) for row in enumerate([["title"], *rows], 1)
            )
            for name, rows in sheets.items()
        }
    )


def make_sheet_records(path, sheets):
    """Convert the sheets to records for the `sheet_rows` table."""
    return [
        {
            "path": path,
            "sheet": name,
            "row_no": row_no,
            "cells": [
                (header, *_get_kind_and_text(value))
                for header, value in zip_longest(headers, values)
            ],
        }
        for name, (headers, *rows) in sheets.items()
        for row_no, values in enumerate(rows, 3)
    ]


def make_sheet_rows_df(spark, sheets, path="share/2022-3/alpha.v2.xlsx"):
    """Build a DataFrame of decoded sheet rows for one workbook."""
    return make_df(spark, schemas.SHEET_ROWS, make_sheet_records(path, sheets))


def make_files_df(spark, contents):
    """Build the `workbook_files` job input from a mapping of path to file content."""
    rows = (
        {"path": path, "modified_at": "2022-01-01", "content": content}
        for path, content in contents.items()
    )
    return make_df(spark, schemas.WORKBOOK_FILES, rows)


def parse_workbook_with_regex(content):
    """Parse each sheet into (headers, {row_no: {col_no: (kind, text)}}) using regexes. Return None if unreadable."""
    try:
        with ZipFile(BytesIO(content)) as archive:
            parts = {name: archive.read(name).decode() for name in archive.namelist()}
    except BadZipFile:
        return None

    def extract_text(xml):
        return unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
        )
    ]
    formats = re.findall(
        r'<xf numFmtId="(\d+)"', parts["xl/styles.xml"].partition("<cellXfs")[2]
    )
    date_formats = {
        "14",
        "22",
        *re.findall(r'numFmtId="(\d+)" formatCode="yyyy', parts["xl/styles.xml"]),
    }
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else datetime(1899, 12, 30)
    )

    def parse_cell(attributes, body):
        raw_value = unescape("".join(re.findall(r"<v>([^<]*)</v>", body)))
        match attributes.get("t"):
            case "s":
                return "text", shared_strings[int(raw_value)]
            case "inlineStr":
                return "text", extract_text(body)
            case "str":
                return "text", raw_value
            case "b":
                return "bool", ("FALSE", "TRUE")[int(raw_value)]
            case "e":
                return "text", ""
        if raw_value and formats[int(attributes.get("s", 0))] in date_formats:
            return "date", str(
                epoch + timedelta(seconds=round(float(raw_value) * 86400))
            )
        return "number", raw_value

    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )
    sheets = {}
    for name, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        grid = {}
        cells = re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>',
            parts[f"xl/{targets[rel_id]}"],
            re.S,
        )
        for column, row_no, attributes, body in cells:
            kind, text = parse_cell(
                dict(re.findall(r'(\w+)="(\w+)"', attributes)), body
            )
            if text not in (
                "",
                "NA",
                "N/A",
                "n/a",
                "#N/A",
                "NULL",
                "null",
                "NaN",
                "nan",
            ):
                grid.setdefault(int(row_no), {})[_COLUMNS.index(column) + 1] = (
                    kind,
                    text,
                )
        width = max((max(row) for row in grid.values()), default=0)
        raw_headers = [
            grid.get(2, {}).get(col_no, (None, None))[1]
            for col_no in range(1, width + 1)
        ]
        headers = [
            f"{h}.{raw_headers[:i].count(h)}" if h and h in raw_headers[:i] else h
            for i, h in enumerate(raw_headers)
        ]
        sheets[unescape(name)] = headers, {
            row_no: row for row_no, row in grid.items() if row_no > 2
        }
    return sheets


def _get_kind_and_text(value):
    if value is None:
        return "blank", None
    if isinstance(value, bool):
        return "bool", str(value).upper()
    return {str: "text", datetime: "date"}.get(type(value), "number"), str(value)


def _render_cell_xml(address, value):
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, str):
        text = escape(value).replace("\r", "&#13;")
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    if isinstance(value, datetime):
        return f'<c r="{address}" s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v></c>'
    return f'<c r="{address}"><v>{value}</v></c>'
