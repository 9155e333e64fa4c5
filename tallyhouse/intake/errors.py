"""Collect load errors into a table for manual review.

Errors are isolated: an invalid file or sheet is skipped, and an invalid cell affects only its value or row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions import paths
from tallyhouse.functions.dates import parse_date
from tallyhouse.intake import sheets as forms
from tallyhouse.intake.report_grid import (
    line_item,
    get_section_markers,
    unpivot_report,
    has_leading_item_column,
)
from tallyhouse.intake.sheets import (
    BAD_NUMBER,
    ROW_LOCATION_COLUMNS,
    CellParser,
    SheetSchema,
)
from tallyhouse.layout import (
    ACCOUNT_SHEET,
    ALL_SHEETS,
    AMOUNT_HEADER,
    BALANCE_SHEETS,
    CURRENT,
    DATE_HEADER,
    EXPENSE_SHEET,
    LEDGER_SHEETS,
    MEMO_HEADER,
    OPERATIONS_SHEET,
    REPORT_SHEET,
    Layout,
)
from tallyhouse.operators.expenses import find_malformed_memos, is_since_cutover
from tallyhouse.operators.facts import union_by_name
from tallyhouse.operators.projection import evaluate_once
from tallyhouse.schemas import LOAD_ERRORS

WRONG_WIDTH = "wrong_width"
MISSING_HEADER = "missing_header"
MISSING_MARKER = "missing_marker"
AMOUNT_NOT_NUMERIC = "amount_not_numeric"
UNDATED_EXPENSE = "undated_expense"
TEXT_MEASURE = "text_measure"
BAD_DAY_HEADER = "bad_day_header"
MALFORMED_MEMO = "malformed_memo"


def load_errors(
    rows_df: DataFrame, layout: Layout = CURRENT, sheets: Sequence[str] = ALL_SHEETS
) -> DataFrame:
    """Return every rejected file, sheet, row and cell for the given sheets, with the rejection reason."""
    return to_load_errors(
        union_by_name(
            check()
            for check in build_error_checks(rows_df, layout, sheets, lambda: rows_df)
        )
    )


def build_error_checks(
    rows_df: DataFrame,
    layout: Layout,
    sheets: Sequence[str],
    get_report_rows: Callable[[], DataFrame],
) -> Iterator[Callable[[], DataFrame]]:
    """Yield the independent checks for `load_errors`. `get_report_rows` returns sheet rows or stored report lines."""
    yield lambda: find_sheet_errors(rows_df, layout, sheets)
    if _get_schemas_for_sheets(layout, sheets):
        yield lambda: find_cell_errors(rows_df, layout, sheets)
    if REPORT_SHEET in sheets:
        yield lambda: report_errors(get_report_rows(), layout)
    if EXPENSE_SHEET in sheets and not layout.history:
        yield lambda: find_memo_errors(rows_df)


def to_load_errors(errors_df: DataFrame) -> DataFrame:
    """Conform workbook errors to the `LOAD_ERRORS` schema, filling missing columns with null."""
    errors_df = errors_df.withColumns(
        {"entity": paths.entity(), "period": paths.period()}
    )
    columns = set(errors_df.columns)
    return errors_df.selectExpr(
        *(
            c if c in columns else f"cast(null as {t}) as {c}"
            for c, t in LOAD_ERRORS.items()
        )
    )


def decode_errors(rows_df: DataFrame) -> DataFrame:
    """Return unreadable files and missing sheets from decoded rows as (path, sheet, reason, detail)."""
    return rows_df.filter(col("error").isNotNull()).select(
        "path", "sheet", col("error").alias("reason"), "detail"
    )


def find_sheet_errors(
    rows_df: DataFrame, layout: Layout = CURRENT, sheets: Sequence[str] = ALL_SHEETS
) -> DataFrame:
    """Return one (path, sheet, reason, detail) row for each file or sheet that is rejected entirely."""
    sheet = col("sheet")
    schemas = _get_schemas_for_sheets(layout, sheets)
    is_report = sheet == REPORT_SHEET
    if "error" not in rows_df.columns:
        rows_df = rows_df.withColumns(
            dict.fromkeys(("error", "detail"), lit(None).cast("string"))
        )

    checked_df = _with_schema_cells(
        rows_df.filter(sheet.isNull() | sheet.isin(*sheets)), schemas
    ).withColumns(
        {
            "fits": _first_match(
                [
                    (is_report, has_leading_item_column()),
                    *((s.applies(), s.fits()) for s in schemas),
                ]
            ),
            "item": when(is_report, line_item()),
        }
    )
    markers = get_section_markers(layout).values()
    has_markers = reduce(
        and_, (bool_or(col("item").eqNullSafe(marker)) for marker in markers)
    )
    sheet_checks_df = checked_df.groupBy("path", "sheet", "error", "detail").agg(
        bool_and("fits").alias("fits"), has_markers.alias("marked")
    )

    mismatch = ~col("fits")
    error_rules = [
        (isnotnull("error"), col("error"), col("detail")),
        (
            mismatch & (sheet == ACCOUNT_SHEET),
            WRONG_WIDTH,
            f"needs exactly {len(forms.ACCOUNTS.readers)} named columns",
        ),
        (
            mismatch,
            MISSING_HEADER,
            "a needed header is absent, misspelt or out of place",
        ),
        (
            is_report & ~col("marked"),
            MISSING_MARKER,
            "needs the items " + " and ".join(markers),
        ),
    ]
    return sheet_checks_df.select(
        "path",
        "sheet",
        _first_match((condition, reason) for condition, reason, _ in error_rules).alias(
            "reason"
        ),
        _first_match((condition, detail) for condition, _, detail in error_rules).alias(
            "detail"
        ),
    ).dropna(subset="reason")


def find_cell_errors(
    rows_df: DataFrame, layout: Layout = CURRENT, sheets: Sequence[str] = ALL_SHEETS
) -> DataFrame:
    """Find cells that cause a dropped row or a null value, in a single pass over all tabular sheets.

    Returns (path, sheet, row_no, header, text, reason).
    """
    schemas = _get_schemas_for_sheets(layout, sheets)
    parsers = list(
        dict.fromkeys(
            parser
            for schema in schemas
            for parser in schema.readers.values()
            if parser.failure
        )
    )
    cells_df = _explode_valid_sheet_cells(
        rows_df.filter(col("sheet").isin([s for s in sheets if s != REPORT_SHEET])),
        schemas,
    )
    parser_index = _first_match(
        (_uses_parser(parser, schemas), index) for index, parser in enumerate(parsers)
    )
    candidates_df = evaluate_once(cells_df, reader=parser_index).dropna(subset="reader")

    cell = col("cell")
    has_amount = col("has_amount")
    has_text = cell["text"].isNotNull()
    reason = (
        when(
            col("is_record"),
            when(has_text, _get_parse_failure_reason(cell, parsers, col("reader"))),
        )
        .when(
            ~has_amount & has_text & (cell["header"] == AMOUNT_HEADER),
            AMOUNT_NOT_NUMERIC,
        )
        .when(
            has_amount & forms.EXPENSES.applies() & (cell["header"] == DATE_HEADER),
            UNDATED_EXPENSE,
        )
    )
    errors_df = evaluate_once(candidates_df, reason=reason).dropna(subset="reason")
    return errors_df.select(*ROW_LOCATION_COLUMNS, "cell.header", "cell.text", "reason")


def find_rejected_cells(rows_df: DataFrame) -> DataFrame:
    """Find cell errors that affect the accounting data: dropped or undated entries and nulled balances."""
    reason = col("reason")
    affects_accounting = (col("sheet") != OPERATIONS_SHEET) & (reason != BAD_NUMBER)
    errors_df = find_cell_errors(
        rows_df, sheets=(*LEDGER_SHEETS, *BALANCE_SHEETS, OPERATIONS_SHEET)
    )
    return errors_df.filter(affects_accounting | (reason == AMOUNT_NOT_NUMERIC))


def report_errors(rows_df: DataFrame, layout: Layout = CURRENT) -> DataFrame:
    """Find invalid amounts and date headers in the daily report. Each invalid header is listed once per sheet."""
    cell = col("cell")
    amount_error = when(
        cell["text"].isNotNull(),
        _get_parse_failure_reason(cell, [forms.STRICT_NUMBER], lit(0)),
    )
    header_error = when(parse_date(cell["header"]).isNull(), BAD_DAY_HEADER)
    errors = array(
        struct("row_no", cell["text"].alias("text"), amount_error.alias("reason")),
        struct(
            lit(None).alias("row_no"),
            lit(None).alias("text"),
            header_error.alias("reason"),
        ),
    )
    cells_df = unpivot_report(rows_df, layout)
    return (
        cells_df.select("path", "sheet", "cell.header", inline(errors))
        .dropna(subset="reason")
        .distinct()
    )


def find_memo_errors(rows_df: DataFrame) -> DataFrame:
    """Find expense memos since the cutover with missing fields or malformed numbers, listed in `detail`."""
    minimal_schema = replace(
        forms.EXPENSES,
        readers={name: forms.EXPENSES.readers[name] for name in forms.EXPENSES.needed},
    )
    return find_malformed_memos(
        minimal_schema.records(rows_df).filter(is_since_cutover())
    ).select(
        *ROW_LOCATION_COLUMNS,
        lit(MEMO_HEADER).alias("header"),
        col("memo").alias("text"),
        lit(MALFORMED_MEMO).alias("reason"),
        col("faults").alias("detail"),
    )


def _get_schemas_for_sheets(layout: Layout, sheets: Sequence[str]) -> list[SheetSchema]:
    return [
        schema
        for schema in forms.get_sheet_schemas(layout)
        if set(schema.sheets) & set(sheets)
    ]


def _with_schema_cells(rows_df: DataFrame, schemas: list[SheetSchema]) -> DataFrame:
    """Restrict each row's cells to those selected by its sheet's schema."""
    cases = [(schema.applies(), schema.counted_cells()) for schema in schemas]
    return forms.with_cells(rows_df, _first_match([*cases, (lit(True), col("cells"))]))


def _explode_valid_sheet_cells(
    rows_df: DataFrame, schemas: list[SheetSchema]
) -> DataFrame:
    """Explode valid sheets to one row per `cell`, with its `offset` and the `is_record` and `has_amount` row flags."""
    valid_df = _with_schema_cells(rows_df, schemas).filter(
        _first_match((s.applies(), s.fits()) for s in schemas)
    )
    valid_df = evaluate_once(
        valid_df, is_record=_first_match((s.applies(), s.is_record()) for s in schemas)
    )
    valid_df = evaluate_once(
        valid_df, has_amount=col("is_record") | forms.PLAIN_LEDGER.is_record()
    )
    return valid_df.select(
        *ROW_LOCATION_COLUMNS,
        "is_record",
        "has_amount",
        posexplode("cells").alias("offset", "cell"),
    )


def _uses_parser(parser: CellParser, schemas: list[SheetSchema]) -> Column:
    """Check whether `cell` maps to a column that uses the given parser in its sheet's schema."""
    conditions = []
    for schema in schemas:
        if column_names := [
            name
            for name, column_parser in schema.readers.items()
            if column_parser == parser
        ]:
            conditions.append(
                schema.applies()
                & schema.binds(column_names, col("cell.header"), col("offset"))
            )
    return reduce(or_, conditions)


def _get_parse_failure_reason(
    cell: Column, parsers: Sequence[CellParser], parser_index: Column
) -> Column:
    """Return the reason the parser at `parser_index` rejects a non-empty cell, or null if parsing succeeds."""
    strict_indices = [
        index for index, parser in enumerate(parsers) if parser.numbers_only
    ]
    by_rule = defaultdict(list)
    for index, parser in enumerate(parsers):
        by_rule[parser.parse, parser.failure].append(index)
    failures = (
        (parser_index.isin(indices) & parse(cell["text"]).isNull(), reason)
        for (parse, reason), indices in by_rule.items()
    )
    return _first_match(
        [
            (
                parser_index.isin(strict_indices) & (cell["kind"] != "number"),
                TEXT_MEASURE,
            ),
            *failures,
        ]
    )


def _first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, defaulting to null."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))
