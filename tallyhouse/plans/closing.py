"""Jobs that maintain the closed tier: month-end close, backfills, reloads and deletions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame

from tallyhouse.layout import HISTORY, MONTH_END, Layout
from tallyhouse.operators.conversion import Rates, explicit_rate_month
from tallyhouse.periods import closing_period, period_range
from tallyhouse.plans.loading import load_workbooks, get_source_sheets
from tallyhouse.schemas import CLOSED, FACTS, HISTORY_FACTS, OPEN
from tallyhouse.session import meanwhile, run_concurrently
from tallyhouse.sources.tables import PartitionedTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import require_workbooks

# A setup step, such as an import, that starts after input validation and finishes before the job's first write.
SetupCallback = Callable[[], None]


def monthly_close(
    files: DataFrame,
    rates: Rates,
    warehouse: Warehouse,
    as_of: date,
    set_up: SetupCallback | None = None,
) -> None:
    """Close the period two months before the run date.

    The period is written to the closed tier before it is deleted from the open tier, so a failure
    in between can duplicate it but never lose it.
    """
    archive_month(files, rates, warehouse, as_of, set_up)
    drop_closing_month(warehouse, as_of)


def archive_month(
    files: DataFrame,
    rates: Rates,
    warehouse: Warehouse,
    as_of: date,
    set_up: SetupCallback | None = None,
) -> None:
    """Load the closing month into the closed tier from its workbooks, which may be newer than the open tier."""
    _load_closed_periods(
        files, rates, warehouse, [closing_period(as_of)], MONTH_END, set_up=set_up
    )


def drop_closing_month(warehouse: Warehouse, as_of: date) -> None:
    """Delete the closing month from the open tier."""
    period = closing_period(as_of)
    delete_periods([warehouse.table(fact, OPEN) for fact in FACTS], period, period)


def backfill_history(
    files: DataFrame,
    rates: Rates,
    warehouse: Warehouse,
    first: date,
    last: date,
    rate_months: Sequence[date] | None = None,
    layout: Layout = HISTORY,
) -> None:
    """Backfill a range of months into the closed tier, overwriting their existing partitions.

    Args:
        rate_months: The exchange rate month for each period in the range, in order. Defaults to the
            month before each period.
        layout: The default legacy layout loads neither operations nor memo fields. Pass `MONTH_END`
            to read the workbooks exactly as a month-end close would.
    """
    periods = _require_period_range(first, last)
    if rate_months is not None and len(rate_months) != len(periods):
        raise ValueError(
            f"{len(periods)} months need as many rate months, not {len(rate_months)}"
        )
    rate_month = (
        None if rate_months is None else explicit_rate_month(zip(rate_months, periods))
    )
    _load_closed_periods(files, rates, warehouse, periods, layout, rate_month)


def reload_periods(
    files: DataFrame,
    rates: Rates,
    warehouse: Warehouse,
    as_of: date,
    first_month: int,
    last_month: int,
    layout: Layout = HISTORY,
    set_up: SetupCallback | None = None,
) -> None:
    """Reload closed periods, given by month number in the run date's year, to pick up corrections.

    Each partition is fully overwritten, so an entity that no longer has a workbook loses its rows.
    """
    first, last = (date(as_of.year, month, 1) for month in (first_month, last_month))
    if last > closing_period(as_of):
        raise ValueError(f"{last:%Y-%m} isn't closed yet on {as_of}")
    _load_closed_periods(
        files,
        rates,
        warehouse,
        _require_period_range(first, last),
        layout,
        set_up=set_up,
    )


def delete_periods(tables: Iterable[PartitionedTable], first: date, last: date) -> None:
    """Delete a range of monthly partitions from the tables without reading or rewriting any others."""
    if tables := list(tables):
        run_concurrently(
            tables[0].spark,
            (partial(table.delete, period_range(first, last)) for table in tables),
        )


def _require_period_range(first: date, last: date) -> list[date]:
    if periods := period_range(first, last):
        return periods
    raise ValueError(f"the range from {first} to {last} holds no month")


def _load_closed_periods(
    files: DataFrame,
    rates: Rates,
    warehouse: Warehouse,
    periods: Sequence[date],
    layout: Layout,
    rate_month: Column | None = None,
    set_up: SetupCallback | None = None,
) -> None:
    workbooks = require_workbooks(files, periods)
    rates.validate()
    facts = HISTORY_FACTS if layout.history else FACTS

    with (
        meanwhile(warehouse.spark, set_up or (lambda: None)) as wait_for_setup,
        load_workbooks(
            workbooks, get_source_sheets(facts), layout, rates, rate_month
        ) as load,
    ):

        def write(table: PartitionedTable, df: DataFrame) -> None:
            wait_for_setup()
            table.replace(periods, df)

        load.store(
            lambda fact, df: write(warehouse.table(fact, CLOSED), df),
            partial(write, warehouse.load_errors),
        )
