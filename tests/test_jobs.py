"""Tests for the load and publish jobs: data written, data preserved, and handling of interruptions."""

import os
from datetime import date

import pytest

from tallyhouse.books import AccountingTables
from tallyhouse.plans.closing import backfill_history, monthly_close, reload_periods
from tallyhouse.plans.refresh import (
    daily_refresh,
    incremental_refresh,
    preview_errors,
    refresh_accounts,
)
from tallyhouse.schemas import BALANCES, CLOSED, FACTS, LEDGER, OPEN, OPERATIONS
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tests.support.compare import connect_duckdb, collect_values
from tests.support.share import APR, FEB, MAR, MAY, RUN_DATE, make_simple_share
from tests.support.tables import make_myr_rates, write_input_tables
from tests.support.workbooks import make_files_df

REFRESHED_TOTALS = {(OPEN, APR): 4 + 40 * 3 + 400, (OPEN, MAY): 505}
ARCHIVED_TOTALS = {(CLOSED, MAR): 3 + 30 * 2}
STORED_TOTALS = {(CLOSED, FEB): 7, (CLOSED, MAR): 7, (OPEN, MAR): 7, (OPEN, APR): 7}


@pytest.fixture
def files(spark):
    return make_files_df(spark, make_simple_share())


@pytest.fixture
def rates(spark):
    """Return exchange rates covering the March and April accounting periods, but not February or May."""
    return make_myr_rates(spark, (FEB, 2), (MAR, 3))


@pytest.fixture
def empty_warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "books"))


@pytest.fixture
def mappings(spark, tmp_path_factory):
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("mappings"),
        entity_map=[{"entity": "HOME", "company": "ours"}],
    )
    return AccountingTables(spark, data_dir).mappings


def inject_write_failures(monkeypatch, path_substring):
    """Fail every write to a matching table to simulate an interruption just before the write."""
    original_write_over = Table._write_over

    def write_or_fail(table, location, *args):
        if path_substring in location.uri:
            raise InterruptedError(location.uri)
        original_write_over(table, location, *args)

    monkeypatch.setattr(Table, "_write_over", write_or_fail)


def test_unreadable_new_workbook_still_supersedes_previous_month_accounts(
    spark, empty_warehouse
):
    files_df = make_files_df(
        spark, {**make_simple_share(), "share/2022-5/gone.xlsx": b""}
    )
    refresh_accounts(files_df, empty_warehouse, RUN_DATE)
    assert collect_values(empty_warehouse.accounts.read(), "account_alias") == [
        "a5",
        "a50",
        "a500",
    ]
    assert collect_values(empty_warehouse.register_errors.read(), "entity") == [
        "broken",
        "gone",
    ]


def test_rejects_invalid_period_ranges(files, rates, empty_warehouse):
    with pytest.raises(ValueError, match="no month"):
        backfill_history(files, rates, empty_warehouse, MAR, FEB)
    with pytest.raises(ValueError, match="rate months"):
        backfill_history(files, rates, empty_warehouse, FEB, MAR, rate_months=[FEB])
    with pytest.raises(ValueError, match="isn't closed"):
        reload_periods(files, rates, empty_warehouse, RUN_DATE, 3, 4)
