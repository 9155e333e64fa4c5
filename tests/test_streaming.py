"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or interruptions."""

import os
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq
import pytest

from tallyhouse.books import AccountingTables
from tallyhouse.schemas import BALANCES, LEDGER
from tallyhouse.sources.storage import claim_output_dir
from tallyhouse.sources.streams import file_stream
from tallyhouse.streaming.intake import WorkbookIngestion
from tallyhouse.streaming.ledger import DailyLedgerTotals, LedgerDeduplicator
from tallyhouse.streaming.monitors import LatestBalances, MissingFigureAlerts
from tests.support.compare import connect_duckdb, list_parquet_files, collect_rows
from tests.support.share import FEB, MAR, make_simple_workbook
from tests.support.tables import (
    make_arrow_table,
    fact_rows,
    make_myr_rates,
    write_input_tables,
)
from tests.support.workbooks import make_files_df

JOBS = {
    "stream_workbook_intake": (WorkbookIngestion, "workbook_files"),
    "stream_daily_ledger_totals": (DailyLedgerTotals, "ledger_entries"),
    "stream_distinct_ledger": (LedgerDeduplicator, "ledger_entries"),
    "stream_latest_balances": (LatestBalances, "account_balances"),
    "stream_missing_figure_alerts": (MissingFigureAlerts, "daily_report"),
}


def test_running_job_picks_up_new_exchange_rate(spark, tmp_path):
    tables = AccountingTables(spark, str(tmp_path))
    job = DailyLedgerTotals(
        claim_output_dir(spark, str(tmp_path / "out")), tables.read_rates
    )
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    query = job.start(
        file_stream(spark, LEDGER.source_schema).parquet(str(input_dir)),
        every="100 milliseconds",
    )

    try:
        for rate_month, period, rate in (
            ("2022-02-01", "2022-03-01", 2),
            ("2022-03-01", "2022-04-01", 3),
        ):
            rate_row = {"currency": "MYR", "rate_month": rate_month, "rate": rate}
            write_input_tables(
                tmp_path,
                entity_currency=[{"entity": "a", "currency": "MYR"}],
                fx_rates=[rate_row],
            )
            entries = make_arrow_table(
                LEDGER.source_schema, [{"entity": "a", "period": period, "amount": 100}]
            )
            pq.write_table(entries, tmp_path / "incoming")
            (tmp_path / "incoming").rename(input_dir / f"{period}.parquet")
            # Wait twice: the first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()

    assert collect_rows(job.read(), "entries", "money_in", "unconverted_entries") == [
        (2, 500, 0)
    ]


def test_daily_totals_apply_late_rate_without_double_counting_replayed_batch(
    spark, tmp_path
):
    monthly_rates = []
    job = DailyLedgerTotals(
        claim_output_dir(spark, str(tmp_path)),
        lambda: make_myr_rates(spark, *monthly_rates),
    )
    amounts = [Decimal("0.0001"), Decimal("0.0001"), -10]
    batch_df = fact_rows(
        spark,
        LEDGER,
        [{"entity": "abroad", "period": "2022-03-01", "amount": x} for x in amounts],
    )
    columns = ("entries", "money_in", "money_out", "unconverted_entries")
    job.apply(batch_df, 0)
    assert collect_rows(job.read(), *columns) == [(3, 0, 0, 3)]

    monthly_rates.append((FEB, Decimal("1.5")))
    job.apply(batch_df, 0)
    assert collect_rows(job.read(), *columns) == [(3, Decimal("0.0004"), 15, 0)]
    job.apply(batch_df, 1)
    assert collect_rows(job.read(), *columns) == [(6, Decimal("0.0008"), 30, 0)]


def test_latest_balances_preserves_existing_files_until_all_slots_are_used(
    spark, tmp_path
):
    job = LatestBalances(claim_output_dir(spark, str(tmp_path)), slots=2)

    def apply_batch(batch_id, aliases):
        rows = (
            {
                "account_alias": alias,
                "biz_date": f"2022-03-1{batch_id}",
                "closing": batch_id,
            }
            for alias in aliases
        )
        job.apply(fact_rows(spark, BALANCES, rows), batch_id)
        return list_parquet_files(tmp_path)

    files_after_first = apply_batch(0, "abc")
    files_after_second = apply_batch(1, "bc")
    assert files_after_first < files_after_second
    for _ in range(2):
        assert not files_after_second & apply_batch(2, "c")
        assert collect_rows(job.read(), "account_alias", "closing") == [
            ("A", 0),
            ("B", 1),
            ("C", 2),
        ]


def test_loaded_workbooks_can_be_restated_when_their_rate_arrives(spark, tmp_path):
    monthly_rates = []
    job = WorkbookIngestion(
        claim_output_dir(spark, str(tmp_path)),
        lambda: make_myr_rates(spark, *monthly_rates),
    )
    job.apply(
        make_files_df(spark, {"share/2022-3/abroad.xlsx": make_simple_workbook(10)}), 0
    )
    assert collect_rows(job.read()[LEDGER], "amount", "amount_converted") == [
        (10, None)
    ]
    monthly_rates.append((FEB, 2))
    job.restate([MAR])
    assert [
        df.groupBy().sum(fact.headline).first()[0] for fact, df in job.read().items()
    ] == [20] * 4
