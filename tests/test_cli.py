"""End-to-end CLI tests against workbooks on disk."""

import shlex

import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import discover_queries
from tallyhouse.cli import main
from tallyhouse.sources.database import Database
from tallyhouse.sources.storage import Location
from tests.support.compare import collect_rows, collect_values
from tests.support.share import FEB, MAR, make_simple_share, make_simple_workbook
from tests.support.tables import write_input_tables


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command, expanding {tables}, {share} and {books} to directory options."""
    for path, content in make_simple_share().items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    write_input_tables(
        tmp_path,
        ledger_entries=[
            {"entity": "old", "period": "2022-01-01", "tier": "closed", "amount": 7}
        ],
        entity_currency=[{"entity": "abroad", "currency": "MYR"}],
        fx_rates=[
            {"currency": "MYR", "rate_month": month, "rate": month.month}
            for month in (FEB, MAR)
        ],
    )
    options = {
        "tables": f"--tables {tmp_path}",
        "share": f"--workbooks {tmp_path}/share",
        "books": f"--warehouse {tmp_path}/books",
        "here": tmp_path,
    }
    return lambda command: main(shlex.split(command.format(**options)))


def read_monthly_totals(spark, table_path):
    return dict(
        collect_rows(
            spark.read.parquet(str(table_path))
            .groupBy(F.month("period"))
            .sum("amount_converted")
        )
    )


def test_warehouse_lifecycle(spark, run, tmp_path, settings):
    def run_and_read_totals(command):
        assert run(command) == 0
        return read_monthly_totals(spark, tmp_path / "books" / "ledger")

    load_args = "{tables} {share} {books}"
    assert run_and_read_totals("import-books {tables} {books}") == {1: 7}
    assert run_and_read_totals(f"daily-refresh {load_args} --as-of 2022-03-20") == {
        1: 7,
        2: 2,
        3: 63,
    }
    assert run_and_read_totals(f"monthly-close {load_args} --as-of 2022-04-20") == {
        1: 7,
        2: 2,
        3: 63,
    }
    assert run_and_read_totals(
        f"roll-over {load_args} --as-of 2022-05-20 --run-id may"
    ) == {1: 7, 2: 2, 3: 63, 4: 524, 5: 505}
    assert run_and_read_totals("restate {tables} {books} --pair 2022-3 2022-2") == {
        1: 7,
        2: 62,
        3: 63,
        4: 524,
        5: 505,
    }
    assert run_and_read_totals(
        "delete-periods {books} --first 2022-1 --last 2022-4"
    ) == {4: 524, 5: 505}
    assert run_and_read_totals(
        f"backfill {load_args} --first 2022-2 --last 2022-2 --rate-months 2022-2"
    ) == {2: 42, 4: 524, 5: 505}
    assert run_and_read_totals(
        f"reload {load_args} --as-of 2022-05-20 --months 3 3"
    ) == {2: 42, 3: 63, 4: 524, 5: 505}

    (tmp_path / "share" / "2022-5" / "new.xlsx").write_bytes(make_simple_workbook(1000))
    final_totals = run_and_read_totals(
        f"incremental-refresh {load_args} --as-of 2022-05-20"
    )
    assert final_totals == {2: 42, 3: 63, 4: 524, 5: 1505}
    assert run(f"refresh-accounts {load_args} --as-of 2022-05-20") == 0
    assert "new" in collect_values(
        spark.read.parquet(f"{tmp_path}/books/account_register"), "entity"
    )
    assert run("publish {tables} {books} --to {here}/extracts") == 0
    assert read_monthly_totals(spark, tmp_path / "extracts" / "log") == final_totals

    database = Database.embedded(Location(spark, str(tmp_path)))
    settings({"spark.tallyhouse.database.url": database.url})
    assert run("export-database {books}") == 0
    assert database.row_count("open_ledger") == 7


def test_refresh_and_publish_writes_daily_extract(spark, run, tmp_path):
    assert (
        run(
            "refresh-and-publish {tables} {share} {books} --as-of 2022-05-20 --to {here}/extracts"
        )
        == 0
    )
    assert read_monthly_totals(spark, tmp_path / "extracts" / "daily") == {
        4: 524,
        5: 505,
    }


def test_watch_loads_each_file_once(spark, run, tmp_path):
    assert run("watch {tables} {share} --to {here}/live") == 0
    (tmp_path / "share" / "2022-6").mkdir()
    (tmp_path / "share" / "2022-6" / "new.xlsx").write_bytes(make_simple_workbook(6))
    assert run("watch {tables} {share} --to {here}/live") == 0
    assert read_monthly_totals(spark, tmp_path / "live" / "ledger") == {
        2: 2,
        3: 63,
        4: 524,
        5: 505,
        6: 6,
    }
    errors = collect_rows(
        spark.read.parquet(f"{tmp_path}/live/load_errors"), F.month("period"), "reason"
    )
    assert errors == [(2, "missing_rate"), (5, "missing_rate"), (5, "unreadable_file")]


def test_query_can_be_listed_shown_and_saved(spark, run, tmp_path, capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    assert run("query out_of_period_entries {tables}") == 0
    assert "OLD" in capsys.readouterr().out
    assert run("query out_of_period_entries {tables} --save {here}/result") == 0
    assert collect_values(spark.read.parquet(f"{tmp_path}/result"), "net_amount") == [7]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "daily-refresh {tables} {share} {books} --as-of 2022-06-20",
            "no workbooks for 2022-6",
        ),
        ("import-books {tables} --warehouse {here}/share", "holds other data"),
        ("query tier_overlap {tables} --as-of 2022-05-20", "takes no as_of"),
        ("export-database {books}", "must name the database"),
    ],
)
def test_validation_failure_prints_error_and_exits_nonzero(
    run, capsys, command, message
):
    assert run(command) == 1
    assert message in capsys.readouterr().err
