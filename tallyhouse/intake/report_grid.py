"""Parse the daily report sheet, a grid of line items by day, excluding its balance section."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    min_by,
    posexplode,
    size,
    when,
)

from tallyhouse import layout as labels
from tallyhouse.functions import paths
from tallyhouse.functions.cells import (
    get_cell_by_header,
    get_cells_through_header,
    is_named_header,
    get_numeric_cell_text,
)
from tallyhouse.functions.dates import parse_date
from tallyhouse.intake.sheets import ROW_LOCATION_COLUMNS, STRICT_NUMBER
from tallyhouse.layout import CURRENT, ITEM_HEADER, REPORT_SHEET, Layout
from tallyhouse.operators.projection import evaluate_once
from tallyhouse.periods import day_header, folder_name


def get_section_markers(layout: Layout) -> dict[str, str]:
    """Return the line items that delimit the balance section, keyed by the column for their row number."""
    if layout.history:
        return {"section_start": labels.BALANCE_SECTION_ITEM}
    return {
        "section_start": labels.DISTRIBUTABLE_CASH_ITEM,
        "section_end": labels.BAD_DEBT_ITEM,
    }


def has_leading_item_column() -> Column:
    """Check whether the first named column is the line item column, as required for a report."""
    leading_cells = F.filter(
        get_cells_through_header(ITEM_HEADER),
        lambda cell: is_named_header(cell["header"]),
    )
    return size(leading_cells) == 1


def line_item() -> Column:
    """Return a report row's line item, or null if it is blank."""
    return get_cell_by_header(ITEM_HEADER)["text"]


def report_lines(sheet_rows: DataFrame, layout: Layout = CURRENT) -> DataFrame:
    """Return the report's data rows as (path, sheet, row_no, cells, headers, item).

    The current layout drops rows strictly between the two markers, or none if they are reversed.
    The history layout drops the marker row and all rows after it. The first occurrence of each
    marker is used, and a sheet with a missing marker yields no rows.

    Marker rows are aggregated and joined back, because a window would sort whole sheets. Input that
    already has an `item` column is returned unchanged, so every transform in this module also
    accepts materialized report lines.
    """
    if "item" in sheet_rows.columns:
        return sheet_rows
    item, row_no = col("item"), col("row_no")
    report_rows = sheet_rows.filter(col("sheet") == REPORT_SHEET).select(
        *ROW_LOCATION_COLUMNS, "cells", col("cells.header").alias("headers")
    )
    lines = evaluate_once(report_rows, item=line_item()).filter(item.isNotNull())

    markers = get_section_markers(layout)
    marker_rows = lines.filter(item.isin(*markers.values()) & has_leading_item_column())
    first_row_exprs = (
        F.min(when(item == marker, row_no)).alias(name)
        for name, marker in markers.items()
    )
    section_bounds = marker_rows.groupBy("path").agg(*first_row_exprs).dropna()

    start = col("section_start")
    end = col("section_end")
    is_outside_section = (
        row_no < start if layout.history else (row_no <= start) | (row_no >= end)
    )
    # A single workbook fits in one task, so the join key does not need salting.
    return lines.join(section_bounds, "path").filter(is_outside_section).drop(*markers)


def unpivot_report(sheet_rows: DataFrame, layout: Layout = CURRENT) -> DataFrame:
    """Unpivot the grid to (path, sheet, row_no, col_no, entity, period, item, cell), including blanks.

    Columns after the layout's cutoff day are dropped. This requires an exact header match; if there
    is none, as in the first days of a month, all columns are kept.
    """
    cells = col("cells")
    if layout.cutoff:
        cutoff_header = day_header(layout.cutoff)
        cells = when(
            array_contains("cells.header", cutoff_header),
            get_cells_through_header(cutoff_header),
        ).otherwise(cells)
    lines = report_lines(sheet_rows, layout).select(
        *ROW_LOCATION_COLUMNS,
        paths.entity(),
        paths.period(),
        "item",
        cells.alias("cells"),
    )
    exploded = lines.select(
        *ROW_LOCATION_COLUMNS,
        "entity",
        "period",
        "item",
        posexplode("cells").alias("offset", "cell"),
    )
    header = col("cell.header")
    day_cells = exploded.filter(is_named_header(header) & (header != ITEM_HEADER))
    return day_cells.select(
        *ROW_LOCATION_COLUMNS,
        (col("offset") + 1).alias("col_no"),
        "entity",
        "period",
        "item",
        "cell",
    )


def clean_daily_report(sheet_rows: DataFrame, layout: Layout = CURRENT) -> DataFrame:
    """Return one record per line item and day. Non-date headers and text amounts parse to null."""
    return unpivot_report(sheet_rows, layout).select(
        *("path", "row_no", "col_no", "entity", "period", "item"),
        parse_date(col("cell.header")).alias("biz_date"),
        STRICT_NUMBER(col("cell")).alias("amount"),
    )


def find_zero_profit_alerts(sheet_rows: DataFrame, cutoff: date) -> DataFrame:
    """Find workbooks that are missing data for the cutoff day.

    The report's formulas show a profit of exactly zero until a day is filled in. Only the first
    profit line is checked, and a blank or text cell there raises no alert.
    """
    lines = report_lines(sheet_rows.filter(paths.folder() == folder_name(cutoff)))
    profit = get_numeric_cell_text(get_cell_by_header(day_header(cutoff))).try_cast(
        "double"
    )
    profit_lines_by_path = lines.filter(col("item") == labels.PROFIT_ITEM).groupBy(
        "path"
    )
    return (
        profit_lines_by_path.agg(min_by(profit, "row_no").alias("profit"))
        .filter(col("profit") == 0)
        .select(
            "path",
            paths.entity(),
            paths.period(),
            lit(cutoff).alias("cutoff_day"),
            lit(labels.FIGURES_NOT_RECEIVED).alias("alert"),
        )
    )
