"""Named intake queries over a directory of input tables.

Queries that also write a table save it to `output_dir`, which defaults to a new directory on shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse import layout
from tallyhouse.books import AccountingTables
from tallyhouse.defaults import FIRST_WORKBOOK_PERIOD, RUN_DATE
from tallyhouse.functions import paths
from tallyhouse.functions.dates import entry_day
from tallyhouse.intake import (
    cleaning,
    errors,
    inventory,
    profiling,
    register_history,
    report_grid,
)
from tallyhouse.layout import CURRENT, HISTORY, Layout
from tallyhouse.operators.expenses import structured_expenses
from tallyhouse.periods import closing_period, cutoff_day, period_range
from tallyhouse.schemas import CLOSED, MEMO_FIELDS
from tallyhouse.sources.scratch import ScratchDir, resolve_output_dir
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import Table
from tallyhouse.sources.workbooks import read_workbooks, select_workbooks, explode_cells


def workbook_inventory(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """List and classify the files in the shared folder, with each workbook's entity and load job."""
    return inventory.build_workbook_inventory(
        AccountingTables(spark, data_dir).workbook_files, as_of
    )


def retired_workbooks(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Find the workbooks that have no file of the same name in the following month."""
    return inventory.retired_workbooks(
        AccountingTables(spark, data_dir).workbook_files, as_of
    )


def late_workbook_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks that were modified after their month's last history load and need a reload."""
    tables = AccountingTables(spark, data_dir)
    return inventory.late_workbook_saves(tables.workbook_files, tables.close_log)


def register_sources(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """List the account register's source workbooks, showing which entities still use last month's data."""
    source_paths = inventory.get_latest_snapshot_paths(
        AccountingTables(spark, data_dir).workbook_files, as_of
    )
    return source_paths.select("path", paths.entity(), paths.period())


def decode_workbooks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Decode every workbook into its non-blank cells. Writes `sheet_rows` and `decode_errors`."""
    output_root = resolve_output_dir(spark, output_dir)
    sheet_rows = _materialize(
        output_root / "sheet_rows",
        read_workbooks(
            select_workbooks(AccountingTables(spark, data_dir).workbook_files)
        ),
    )
    _materialize(
        output_root / "decode_errors",
        errors.to_load_errors(errors.decode_errors(sheet_rows)),
    )
    return explode_cells(sheet_rows).dropna(subset="text")


def workbook_load_errors(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate every workbook and list the files and sheets that can't be loaded. Writes `workbook_errors`."""
    sheet_rows = read_workbooks(
        select_workbooks(AccountingTables(spark, data_dir).workbook_files)
    )
    load_errors = errors.to_load_errors(errors.find_sheet_errors(sheet_rows))
    return _materialize(
        resolve_output_dir(spark, output_dir) / "workbook_errors", load_errors
    ).drop("row_no", "header", "text")


def rejected_cells(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List invalid cells that caused a ledger entry or balance value to be dropped.

    Writes `quarantine` so that clerks can correct them.
    """
    invalid_cells = errors.find_rejected_cells(
        AccountingTables(spark, data_dir).sheet_rows
    )
    return _materialize(
        resolve_output_dir(spark, output_dir) / "quarantine", invalid_cells
    )


def zero_profit_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Flag workbooks that still show zero profit for the cutoff day (two days earlier). Writes `alerts`."""
    alerts = report_grid.find_zero_profit_alerts(
        AccountingTables(spark, data_dir).sheet_rows, cutoff_day(as_of)
    )
    return _materialize(resolve_output_dir(spark, output_dir) / "alerts", alerts)


def sheet_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the actual headers of each sheet type to detect renamed and reordered columns."""
    return profiling.profile_header_drift(AccountingTables(spark, data_dir).sheet_rows)


def reload_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = FIRST_WORKBOOK_PERIOD,
    as_of: date = RUN_DATE,
) -> DataFrame:
    """Preview how reloading the closed months' workbooks would change the ledger."""
    tables = AccountingTables(spark, data_dir)
    closed_ledger = tables.ledger.filter(col("tier") == CLOSED)
    return profiling.preview_reload_impact(
        tables.workbook_files, closed_ledger, period_range(first, closing_period(as_of))
    )


def clean_ledger(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the five plain ledger sheets into one typed ledger. Writes `ledger_errors`."""
    sheet_rows = _load_and_validate_rows(
        data_dir,
        layout.PLAIN_LEDGER_SHEETS,
        resolve_output_dir(spark, output_dir) / "ledger_errors",
    )
    return cleaning.clean_ledger(sheet_rows).withColumn("entry_day", entry_day())


def clean_expenses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the expense sheets into typed entries with structured memo fields. Writes `expense_errors`."""
    sheet_rows = _load_and_validate_rows(
        data_dir,
        [layout.EXPENSE_SHEET],
        resolve_output_dir(spark, output_dir) / "expense_errors",
    )
    return cleaning.clean_expenses(sheet_rows).drop("sheet")


def clean_balances(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the bank and provider balance sheets into daily account balances. Writes `balance_errors`."""
    sheet_rows = _load_and_validate_rows(
        data_dir,
        layout.BALANCE_SHEETS,
        resolve_output_dir(spark, output_dir) / "balance_errors",
    )
    return cleaning.clean_balances(sheet_rows)


def clean_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Unpivot daily reports, excluding the balance section and days after the cutoff. Writes `report_errors`."""
    daily_layout = Layout(cutoff=cutoff_day(as_of))
    sheet_rows = _load_and_validate_rows(
        data_dir,
        [layout.REPORT_SHEET],
        resolve_output_dir(spark, output_dir) / "report_errors",
        daily_layout,
    )
    return report_grid.clean_daily_report(sheet_rows, daily_layout)


def clean_daily_report_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Unpivot daily reports using the history layout, which ends at the balance section. Writes `old_report_errors`."""
    error_location = resolve_output_dir(spark, output_dir) / "old_report_errors"
    sheet_rows = _load_and_validate_rows(
        data_dir, [layout.REPORT_SHEET], error_location, HISTORY
    )
    return report_grid.clean_daily_report(sheet_rows, HISTORY)


def clean_accounts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse every month's account sheets into typed register rows. Writes `account_errors`."""
    sheet_rows = _load_and_validate_rows(
        data_dir,
        [layout.ACCOUNT_SHEET],
        resolve_output_dir(spark, output_dir) / "account_errors",
    )
    return cleaning.clean_accounts(sheet_rows)


def clean_operations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the operations sheets into typed order counts, stakes and results. Writes `operations_errors`."""
    sheet_rows = _load_and_validate_rows(
        data_dir,
        [layout.OPERATIONS_SHEET],
        resolve_output_dir(spark, output_dir) / "operations_errors",
    )
    return cleaning.clean_operations(sheet_rows)


def expense_memo_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored expense memos into fields for the purchased item, vendor, duration and currency."""
    expenses = structured_expenses(AccountingTables(spark, data_dir).ledger)
    return expenses.select(
        "entity", "period", "entry_ts", "subject_l3", "amount", "memo", *MEMO_FIELDS
    )


def account_register_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each account's provider, number and status. Writes `account_register_history`.

    Earlier months are backfilled in bulk, then the latest month is upserted as in a monthly run.
    """
    history_table = register_history.get_history_table(
        resolve_output_dir(spark, output_dir)
    )
    accounts = cleaning.clean_accounts(AccountingTables(spark, data_dir).sheet_rows)
    with ScratchDir(spark) as scratch:
        snapshots = scratch.save(register_history.build_monthly_snapshots(accounts))
        latest_period = snapshots.select(F.max("valid_from")).first()[0]
        history_table.overwrite(
            register_history.merge_adjacent_intervals(
                snapshots.filter(col("valid_from") < lit(latest_period))
            )
        )
        if latest_period:
            register_history.upsert_month(history_table, snapshots, latest_period)
    return history_table.read()


def _load_and_validate_rows(
    data_dir: str,
    sheets: Sequence[str],
    error_location: Location,
    sheet_layout: Layout = CURRENT,
) -> DataFrame:
    """Write the given sheets' validation errors to `error_location` and return all sheet rows."""
    sheet_rows = AccountingTables(error_location.spark, data_dir).sheet_rows
    _materialize(error_location, errors.load_errors(sheet_rows, sheet_layout, sheets))
    return sheet_rows


def _materialize(location: Location, df: DataFrame) -> DataFrame:
    """Write the DataFrame as a table and read it back."""
    table = Table(location, dict(df.dtypes))
    table.overwrite(df)
    return table.read()
