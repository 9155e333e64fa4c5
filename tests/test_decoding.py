"""Tests for decoding hand-written spreadsheet XML. The corrupt files are synthetic test data."""

import os
from datetime import date, datetime

import pytest

from tallyhouse.functions import paths
from tallyhouse.sources.workbooks import (
    MissingPeriodError,
    read_workbooks,
    scan_period_files,
    select_workbooks,
    explode_cells,
    watch_files,
)
from tests.support.compare import get_physical_plan, collect_rows
from tests.support.workbooks import make_files_df, build_xlsx_from_xml, workbook

STYLES_XML = """
    <numFmts>
        <numFmt numFmtId="164" formatCode="[$-804]yyyy&quot;年&quot;m&quot;月&quot;"/>
        <numFmt numFmtId="165" formatCode="#,##0.00;[Red]-#,##0.00"/>
        <numFmt numFmtId="166" formatCode="0 &quot;days&quot;\\m_s"/>
    </numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs>
        <xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/>
        <xf numFmtId="58"/>
    </cellXfs>
"""


def decode(spark, contents, sheets=("s",)):
    return read_workbooks(make_files_df(spark, contents), sheets)


def decode_row_cells(spark, cells, **xml_parts):
    content = build_xlsx_from_xml(
        {"s": f'<row r="3">{"".join(cells)}</row>'}, **xml_parts
    )
    (row,) = decode(spark, {"a": content}).collect()
    return [(cell.kind, cell.text) for cell in row.cells]


def test_decodes_each_cell_type(spark):
    shared_strings = "<si><r><t>rich </t></r><r><rPr><b/></rPr><t>text</t></r><rPh><t>hint</t></rPh></si><si><t>N/A</t></si>"
    expected = {
        "<c><v>1.50E+3</v></c>": ("number", "1.50E+3"),
        "<c><f>1+1</f><v>2</v></c>": ("number", "2"),
        "<c><f>1+1</f></c>": ("blank", None),
        '<c t="s"><v>0</v></c>': ("text", "rich text"),
        '<c t="s"><v>1</v></c>': ("blank", None),
        '<c t="e"><v>#DIV/0!</v></c>': ("blank", None),
        '<c t="b"><v>0</v></c>': ("bool", "FALSE"),
        '<c t="str"><f>A1</f><v>007</v></c>': ("text", "007"),
        '<c t="inlineStr"><is><t xml:space="preserve"> a_x000D_&amp; </t></is></c>': (
            "text",
            " a\r& ",
        ),
        '<c t="d"><v>2022-03-09T10:11:12.6</v></c>': ("date", "2022-03-09 10:11:13"),
    }
    assert decode_row_cells(spark, expected, strings=shared_strings) == list(
        expected.values()
    )


def test_dates_are_detected_from_number_format(spark):
    expected = {
        (0, "44629"): ("number", "44629"),
        (1, "44629"): ("date", "2022-03-09 00:00:00"),
        (2, "44629.999999"): ("date", "2022-03-10 00:00:00"),
        (3, "44629"): ("number", "44629"),
        (4, "44629"): ("number", "44629"),
        (5, "44629.5"): ("date", "2022-03-09 12:00:00"),
        (1, "59"): ("date", "1900-02-28 00:00:00"),
        (1, "61"): ("date", "1900-03-01 00:00:00"),
        (1, "1e12"): ("number", "1e12"),
    }
    cells = [f'<c s="{style}"><v>{raw_value}</v></c>' for style, raw_value in expected]
    assert decode_row_cells(spark, cells, styles=STYLES_XML) == list(expected.values())


def test_supports_1904_date_system(spark):
    values = decode_row_cells(
        spark, ['<c s="1"><v>43167</v></c>'], properties='<workbookPr date1904="true"/>'
    )
    assert values == [("date", "2022-03-09 00:00:00")]


def test_sparse_cells_keep_positions_and_duplicate_headers_are_suffixed(spark):
    content = workbook(
        {"s": [["a", None, "a", "a"], [], [None, 1, None, 2, *[None] * 23, 3]]}
    )
    cells_df = explode_cells(decode(spark, {"f": content})).dropna(subset="text")
    expected = [(4, 2, None, "1"), (4, 4, "a.2", "2"), (4, 28, None, "3")]
    assert collect_rows(cells_df, "row_no", "col_no", "header", "text") == expected


def test_large_sheets_and_long_strings_are_not_truncated(spark):
    memo = "长" * 30_000
    content = workbook({"s": [["n"], *([number] for number in range(10_000)), [memo]]})
    texts = [
        text
        for _, text in collect_rows(
            explode_cells(decode(spark, {"f": content})), "row_no", "text"
        )
    ]
    assert texts == [*map(str, range(10_000)), memo]


def test_corrupt_file_yields_one_error_and_no_data_rows(spark):
    valid_workbook = workbook({"s": [["h"], [1]]})
    contents = {
        "sound": valid_workbook,
        "empty": b"",
        "cut short": valid_workbook[:300],
        "second sheet damaged": build_xlsx_from_xml(
            {"s": '<row r="3"><c><v>1</v></c></row>', "t": "<row>"}
        ),
    }
    assert collect_rows(
        decode(spark, contents, ["s", "t"]), "path", "sheet", "row_no", "error"
    ) == [
        ("cut short", None, None, "unreadable_file"),
        ("empty", None, None, "unreadable_file"),
        ("second sheet damaged", None, None, "unreadable_file"),
        ("sound", "s", 3, None),
        ("sound", "t", None, "missing_sheet"),
    ]


def test_scan_reads_only_requested_period_directories(spark, tmp_path):
    for name in (
        "2022-3/a b.xlsx",
        "2022-3/~$a b.xlsx",
        "2022-3/notes.txt",
        "2022-3/old/c.xlsx",
        "2022-2/d.xlsx",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"x")
        os.utime(tmp_path / name, (86_400 * 19_000, 86_400 * 19_000))

    workbooks_df = select_workbooks(
        scan_period_files(spark, str(tmp_path), [date(2022, 3, 1)])
    )

    assert collect_rows(workbooks_df, "entity", "period", "modified_at") == [
        ("a b", date(2022, 3, 1), datetime(2022, 1, 8))
    ]
    with pytest.raises(MissingPeriodError, match="2022-4"):
        scan_period_files(spark, str(tmp_path), [date(2022, 3, 1), date(2022, 4, 1)])


def test_loads_hidden_workbooks_and_reports_empty_or_deleted_files(spark, tmp_path):
    (tmp_path / "2022-3" / "folder.xlsx").mkdir(parents=True)
    valid_workbook = workbook({"s": [["h"], [1]]})
    for name, content in {
        "甲 %20.xlsx": valid_workbook,
        "empty.xlsx": b"",
        "_hidden.xlsx": valid_workbook,
        "gone.xlsx": valid_workbook,
    }.items():
        (tmp_path / "2022-3" / name).write_bytes(content)

    decoded_df = read_workbooks(
        select_workbooks(scan_period_files(spark, str(tmp_path), [date(2022, 3, 1)])),
        ["s"],
    )
    (tmp_path / "2022-3" / "gone.xlsx").unlink()

    assert (
        get_physical_plan(decoded_df).count(") Exchange") == 1
    ), "only the names are shuffled, never the content"
    expected = [
        ("_hidden", None),
        ("empty", "unreadable_file"),
        ("gone", "unreadable_file"),
        ("甲 %20", None),
    ]
    assert collect_rows(decoded_df, paths.entity(), "error") == expected


def test_rejects_locale_without_non_ascii_filename_support(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        spark.sparkContext, "getSystemProperty", lambda _: "ANSI_X3.4-1968"
    )
    with pytest.raises(ValueError, match="non-ASCII"):
        watch_files(spark, str(tmp_path))
