"""Full and incremental refreshes of the two open months and the account register from the workbooks."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper

from tallyhouse.functions.text import uppercase_column
from tallyhouse.intake.cleaning import clean_accounts
from tallyhouse.intake.errors import load_errors
from tallyhouse.intake.inventory import (
    get_fallback_workbook_paths,
    get_latest_snapshot_paths,
)
from tallyhouse.intake.report_grid import find_zero_profit_alerts
from tallyhouse.layout import ACCOUNT_SHEET, ALL_SHEETS, Layout
from tallyhouse.operators.conversion import Rates
from tallyhouse.operators.joins import lookup
from tallyhouse.periods import cutoff_day, open_periods
from tallyhouse.plans.loading import decoded_once, load_workbooks
from tallyhouse.schemas import OPEN
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchDir, checkpoint
from tallyhouse.sources.tables import PartitionedTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import (
    WorkbookListing,
    find_workbooks,
    require_workbooks,
)


def daily_refresh(
    files: DataFrame, rates: Rates, warehouse: Warehouse, as_of: date
) -> None:
    """Rebuild the open tier and the account register from this month's and last month's workbooks.

    Both months are fully reloaded because clerks keep correcting them. Report days after the cutoff
    are excluded. The run also overwrites `alerts` and both months of `load_errors`.
    """
    periods = open_periods(as_of)
    cutoff = cutoff_day(as_of)
    listing = find_workbooks(files, periods).required()
    rates.validate()

    with load_workbooks(
        listing.files, ALL_SHEETS, Layout(cutoff=cutoff), rates
    ) as load:
        latest_snapshot_rows = load.rows.join(
            get_latest_snapshot_paths(files, as_of), "path", "semi"
        )
        load.store(
            lambda fact, records: warehouse.table(fact, OPEN).overwrite(records),
            lambda errors: warehouse.load_errors.replace(periods, errors),
            lambda: warehouse.accounts.overwrite(clean_accounts(latest_snapshot_rows)),
            lambda: warehouse.alerts.overwrite(
                find_zero_profit_alerts(load.report_lines, cutoff)
            ),
        )
    _commit_watermark(warehouse, listing)


def preview_errors(files: DataFrame, rates: Rates, as_of: date) -> DataFrame:
    """Return the load errors that `daily_refresh` would write, so that clerks can fix them beforehand."""
    workbooks = find_workbooks(files, open_periods(as_of)).files
    with load_workbooks(
        workbooks, ALL_SHEETS, Layout(cutoff=cutoff_day(as_of)), rates
    ) as load:
        return checkpoint(load.errors())


def refresh_accounts(files: DataFrame, warehouse: Warehouse, as_of: date) -> None:
    """Rebuild only the account register and `register_errors`, from the latest snapshot of each workbook."""
    last_month, this_month = (
        require_workbooks(files, [period]) for period in open_periods(as_of)
    )
    with ScratchDir(warehouse.spark) as scratch:
        # Few workbooks lack a newer snapshot, so their paths can be broadcast to avoid shuffling file content.
        fallback_files = lookup(
            last_month,
            scratch.save(get_fallback_workbook_paths(files, as_of)),
            ["path"],
            "semi",
            spread_by=(),
        )
        with decoded_once(
            this_month.unionByName(fallback_files), [ACCOUNT_SHEET]
        ) as rows:
            writes = [
                lambda: warehouse.accounts.overwrite(clean_accounts(rows)),
                lambda: warehouse.register_errors.overwrite(
                    load_errors(rows, sheets=[ACCOUNT_SHEET])
                ),
            ]
            run_concurrently(warehouse.spark, writes)


def incremental_refresh(
    files: DataFrame,
    rates: Rates,
    warehouse: Warehouse,
    as_of: date,
    last_run: datetime | None = None,
) -> None:
    """Reload only the open entity-months that have a workbook modified at or after `last_run`.

    Rows have no primary key or source file column, so an entity-month is the smallest unit that
    can be replaced: all its workbooks are read, changed or not. Deleted files, the account register
    and the alerts are handled by the next `daily_refresh`.

    Args:
        last_run: Defaults to the watermark (latest modification time) recorded by the previous
            refresh. If there is none, every workbook is treated as changed.
    """
    rates.validate()
    listing = find_workbooks(files, open_periods(as_of))
    watermark = (
        last_run
        or warehouse.refresh_state.read().select(F.max("newest_save")).first()[0]
        or datetime.min
    )
    modified_files = listing.files.filter(
        col("modified_at") >= lit(watermark.isoformat()).cast("timestamp_ntz")
    )
    join_keys = {"entity": upper("entity"), "period": col("period")}

    with ScratchDir(warehouse.spark) as scratch:
        changed_keys = scratch.save(
            modified_files.select(uppercase_column("entity"), "period").distinct()
        )
        periods = [
            row.period for row in changed_keys.select("period").distinct().collect()
        ]
        if not periods:
            return

        def merge_updates(table: PartitionedTable, updates: DataFrame) -> None:
            table.update(
                periods,
                lambda existing: lookup(
                    existing, changed_keys, join_keys, "anti"
                ).unionByName(updates),
            )

        files_to_reload = lookup(
            listing.files, changed_keys, join_keys, "semi", spread_by=["path"]
        )
        with load_workbooks(
            files_to_reload, ALL_SHEETS, Layout(cutoff=cutoff_day(as_of)), rates
        ) as load:
            load.store(
                lambda fact, records: merge_updates(
                    warehouse.table(fact, OPEN), records
                ),
                lambda errors: merge_updates(warehouse.load_errors, errors),
            )
    _commit_watermark(warehouse, listing)


def _commit_watermark(warehouse: Warehouse, listing: WorkbookListing) -> None:
    """Save the watermark. This must be a run's last write, so that a failed run is retried from the old one.

    The watermark is captured before any file is selected or read, so files modified during the run are newer than it.
    """
    watermark = lit(listing.newest_save and listing.newest_save.isoformat()).cast(
        "timestamp_ntz"
    )
    warehouse.refresh_state.overwrite(
        warehouse.spark.range(1, numPartitions=1).select(watermark.alias("newest_save"))
    )
