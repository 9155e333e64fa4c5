"""Convert decoded sheet rows into typed records.

Except for the daily report, each cleaning step only filters and projects, with no shuffle.
Unparseable cells become null and their rows are kept; `errors` reports the rejected data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.dates import truncate_to_day
from tallyhouse.functions.text import null_tokens
from tallyhouse.intake import sheets
from tallyhouse.intake.report_grid import clean_daily_report
from tallyhouse.layout import CURRENT, MEMO_CUTOVER, Layout
from tallyhouse.operators.expenses import is_since_cutover, with_memo_fields
from tallyhouse.schemas import (
    BALANCE_FIELDS,
    BALANCES,
    LEDGER,
    MEMO_FIELDS,
    REPORT,
    Fact,
)


def clean_ledger(rows_df: DataFrame, layout: Layout = CURRENT) -> DataFrame:
    """Parse the plain ledger sheets, keeping rows with a valid numeric amount."""
    entries_df = (
        sheets.HISTORY_LEDGER if layout.history else sheets.PLAIN_LEDGER
    ).records(rows_df)
    return (
        entries_df.withColumn("entry_ts", truncate_to_day(col("entry_ts")))
        if layout.month_end
        else entries_df
    )


def clean_expenses(rows_df: DataFrame, cutover: date = MEMO_CUTOVER) -> DataFrame:
    """Return dated expense entries, parsing memos since the cutover and leaving older ones unchanged."""
    return with_memo_fields(sheets.EXPENSES.records(rows_df), is_since_cutover(cutover))


def clean_balances(rows_df: DataFrame, layout: Layout = CURRENT) -> DataFrame:
    """Parse the dated rows of both balance sheets. Measures are read only from numeric cells."""
    balances_df = sheets.BALANCES.records(rows_df).withColumnRenamed(
        "sheet", "source_sheet"
    )
    if not layout.month_end:
        return balances_df
    string_columns = [
        name for name, dtype in BALANCE_FIELDS.items() if dtype == "string"
    ]
    return balances_df.withColumns(
        {name: null_tokens(col(name)) for name in string_columns}
    )


def clean_operations(rows_df: DataFrame) -> DataFrame:
    """Parse operations records, extracting order counts, stakes and dates from free text."""
    return sheets.OPERATIONS.records(rows_df).drop("sheet")


def clean_accounts(rows_df: DataFrame) -> DataFrame:
    """Parse account register rows that have an alias, mapping their 17 columns by position."""
    return sheets.ACCOUNTS.records(rows_df).drop("sheet")


def clean_fact(fact: Fact, rows_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the cleaned records for a fact table from all of its source sheets."""
    if fact is LEDGER:
        null_memo_fields = {
            name: expr(f"cast(null as {dtype})") for name, dtype in MEMO_FIELDS.items()
        }
        entries_df = clean_ledger(rows_df, layout).withColumns(null_memo_fields)
        return (
            entries_df
            if layout.history
            else entries_df.unionByName(clean_expenses(rows_df))
        )
    if fact is BALANCES:
        return clean_balances(rows_df, layout)
    if fact is REPORT:
        return clean_daily_report(rows_df, layout)
    return clean_operations(rows_df)
