"""Entry points that run the streaming jobs on a folder of input tables.

Each reads its input table as a file stream, processes all available data and returns the current results.
Rerunning with the same `output_dir` resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.books import AccountingTables
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import uppercase_column
from tallyhouse.operators.facts import control_totals
from tallyhouse.schemas import BALANCES, LEDGER, REPORT, WORKBOOK_FILES
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.streaming.intake import WorkbookIngestion
from tallyhouse.streaming.ledger import DailyLedgerTotals, LedgerDeduplicator
from tallyhouse.streaming.monitors import LatestBalances, MissingFigureAlerts


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming workbook exactly once and return control totals."""
    tables = AccountingTables(spark, data_dir)
    job = WorkbookIngestion(
        resolve_output_dir(spark, output_dir) / "workbook_intake", tables.read_rates
    )
    job.catch_up(tables.stream_table("workbook_files", WORKBOOK_FILES))
    return control_totals(job.read())


def stream_daily_ledger_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update converted daily totals per entity and subject, including late-arriving entries."""
    tables = AccountingTables(spark, data_dir)
    job = DailyLedgerTotals(
        resolve_output_dir(spark, output_dir) / "daily_ledger_totals", tables.read_rates
    )
    job.catch_up(tables.stream(LEDGER))
    return job.read()


def stream_distinct_ledger(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming ledger entries and return their count and total amount per entity and period."""
    job = LedgerDeduplicator(resolve_output_dir(spark, output_dir) / "distinct_ledger")
    job.catch_up(AccountingTables(spark, data_dir).stream(LEDGER))
    grouped = job.read().groupBy(uppercase_column("entity"), "period")
    return grouped.agg(count("*").alias("entries"), total("amount").alias("amount"))


def stream_latest_balances(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each account's latest closing balance from incoming balance rows."""
    job = LatestBalances(resolve_output_dir(spark, output_dir) / "latest_balances")
    job.catch_up(AccountingTables(spark, data_dir).stream(BALANCES))
    return job.read()


def stream_missing_figure_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Open an alert when a day's profit is reported as zero, and clear it once a non-zero value arrives."""
    job = MissingFigureAlerts(
        resolve_output_dir(spark, output_dir) / "missing_figure_alerts"
    )
    job.catch_up(AccountingTables(spark, data_dir).stream(REPORT))
    return job.read()
