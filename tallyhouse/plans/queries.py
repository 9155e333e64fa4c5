"""Entry points that run the batch jobs against a directory of input tables.

Each writes its tables to `output_dir`, which defaults to a new directory on shared storage, and reads
its result back from them. Control totals are row counts and sums per fact, entity and month.
Jobs that modify existing data check that their workbooks exist, then import any stored facts missing
from the output directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.books import AccountingTables
from tallyhouse.defaults import FIRST_WORKBOOK_PERIOD, LAST_RUN, RESTATEMENT, RUN_DATE
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import uppercase_column
from tallyhouse.operators.facts import control_totals, union_by_name
from tallyhouse.periods import closing_period, period_range
from tallyhouse.plans import closing, refresh, repairing, rollover
from tallyhouse.schemas import (
    BALANCE_COUNTS,
    BALANCES,
    CLOSED,
    FACTS,
    HISTORY_FACTS,
    LEDGER,
    OPEN,
    OPERATIONS,
    REPORT,
    Fact,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.database import Database
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.sources.tables import PartitionedTable, Table, repartition_by_month
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import require_workbooks

_AMOUNT_FACTS = (LEDGER, REPORT, OPERATIONS)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the two open months and the account register from the workbooks and return control totals."""
    inputs, warehouse = _open_books_and_warehouse(spark, data_dir, output_dir)
    refresh.daily_refresh(inputs.workbook_files, inputs.rates, warehouse, as_of)
    return control_totals(warehouse.read(tier=OPEN))


def daily_refresh_preview(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the file, sheet, cell and missing-rate errors a daily refresh would log, without modifying any table."""
    inputs = AccountingTables(spark, data_dir)
    return refresh.preview_errors(inputs.workbook_files, inputs.rates, as_of)


def account_register_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the account register from each file's latest workbook and return it."""
    inputs, warehouse = _open_books_and_warehouse(spark, data_dir, output_dir)
    refresh.refresh_accounts(inputs.workbook_files, warehouse, as_of)
    return warehouse.accounts.read()


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = FIRST_WORKBOOK_PERIOD,
    last: date = date(2022, 2, 1),
    rate_months: Sequence[date] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill a range of months from their workbooks into the closed tier and return control totals."""
    inputs, warehouse = _open_books_and_warehouse(spark, data_dir, output_dir)
    closing.backfill_history(
        inputs.workbook_files, inputs.rates, warehouse, first, last, rate_months
    )
    return control_totals(warehouse.read(HISTORY_FACTS, CLOSED))


def delete_closed_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2021, 11, 1),
    last: date = date(2022, 1, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Delete closed months from a copy of the ledger, balances and report, and return row counts before and after."""
    source_dfs = AccountingTables(spark, data_dir).facts()
    folder = resolve_output_dir(spark, output_dir)
    copies = {
        fact: Table(folder / fact.source, fact.source_schema, ["tier", "period"])
        for fact in FACTS
    }
    run_concurrently(
        spark,
        (
            partial(copies[fact].overwrite, repartition_by_month(source_dfs[fact]))
            for fact in FACTS
        ),
    )
    closed_tables = (
        PartitionedTable(copies[fact].location / f"tier={CLOSED}", fact.source_schema)
        for fact in HISTORY_FACTS
    )
    closing.delete_periods(closed_tables, first, last)

    snapshots = {
        "rows_before": source_dfs,
        "rows_after": {fact: copy.read() for fact, copy in copies.items()},
    }
    tagged = union_by_name(
        df.select(
            lit(fact.name).alias("fact"), "tier", "period", lit(label).alias("side")
        )
        for label, facts in snapshots.items()
        for fact, df in facts.items()
    )
    return tagged.groupBy("fact", "tier", "period").agg(
        *(count_if(col("side") == s).alias(s) for s in snapshots)
    )


def repair_double_loads(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate loads repeated by a rerun, quarantine the duplicates and summarize rows kept and removed per batch."""
    repair = repairing.LoadRepair(resolve_output_dir(spark, output_dir))
    repair.repair(AccountingTables(spark, data_dir).facts())
    return repair.summary()


def _open_books_and_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[AccountingTables, Warehouse]:
    return AccountingTables(spark, data_dir), Warehouse(
        spark, resolve_output_dir(spark, output_dir).uri
    )


def _union_fact_amounts(facts: Mapping[Fact, DataFrame]) -> DataFrame:
    """Union the given facts, selecting their original and converted amounts and stakes."""
    tagged = union_by_name(
        df.withColumns(
            {"fact": lit(fact.name), "biz_date": col(fact.dated_by).cast("date")}
        )
        for fact, df in facts.items()
    )
    amount_cols = ("amount", "amount_converted", "stake", "stake_converted")
    return tagged.select("fact", "entity", "period", "biz_date", *amount_cols)


def _select_balance_amounts(facts: Mapping[Fact, DataFrame]) -> DataFrame:
    """Return the balance rows with each converted amount column next to its original."""
    amount_cols = [name for pair in BALANCES.converted.items() for name in pair]
    key_cols = ("entity", "period", "source_sheet", "biz_date", "account_alias")
    return facts[BALANCES].select(*key_cols, *BALANCE_COUNTS, *amount_cols)
