"""Command-line interface for running jobs and named queries."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.books import AccountingTables
from tallyhouse.catalog import discover_queries
from tallyhouse.layout import HISTORY, MONTH_END
from tallyhouse.periods import closing_period, open_periods, period_range
from tallyhouse.plans import closing, converting, publishing, refresh, rollover, syncing
from tallyhouse.plans.archiving import WorkbookArchive
from tallyhouse.schemas import CLOSED, HISTORY_FACTS, TIERS, WORKBOOK_FILES
from tallyhouse.session import build_session
from tallyhouse.sources.database import SETTING_PREFIX, Database
from tallyhouse.sources.storage import Location, claim_output_dir
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import scan_period_files, watch_files
from tallyhouse.streaming.intake import WorkbookIngestion


def month(text: str) -> date:
    """Parse a month such as ``2022-3`` or ``2022-03``."""
    return datetime.strptime(text, "%Y-%m").date()


_LAYOUTS = {"history": HISTORY, "month-end": MONTH_END}
_OPTIONS = {
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "a query that `list` shows",
    },
    "--tables": {
        "required": True,
        "metavar": "DIR",
        "help": "the folder of input tables",
    },
    "--workbooks": {
        "metavar": "DIR",
        "help": "the shared folder (default: the workbook_files table)",
    },
    "--share": {"required": True, "metavar": "DIR", "help": "the shared folder"},
    "--warehouse": {
        "required": True,
        "metavar": "DIR",
        "help": "the folder that holds the consolidated books",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "the run date (for jobs, by default today)",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "default: the newest save already loaded",
    },
    "--first": {
        "type": month,
        "required": True,
        "metavar": "MONTH",
        "help": "the first month, such as 2021-12",
    },
    "--last": {
        "type": month,
        "required": True,
        "metavar": "MONTH",
        "help": "the last month",
    },
    "--months": {
        "type": int,
        "nargs": 2,
        "required": True,
        "metavar": ("FIRST", "LAST"),
        "help": "month numbers",
    },
    "--rate-months": {
        "type": month,
        "nargs": "+",
        "metavar": "MONTH",
        "help": "one for each month, in order",
    },
    "--layout": {
        "choices": list(_LAYOUTS),
        "default": "history",
        "help": "how the workbooks are read",
    },
    "--pair": {
        "type": month,
        "nargs": 2,
        "action": "append",
        "required": True,
        "metavar": ("RATE_MONTH", "PERIOD"),
        "help": "may be given several times",
    },
    "--tier": {"choices": TIERS, "default": CLOSED, "help": "default: closed"},
    "--run-id": {"required": True, "help": "give the same id again to resume a run"},
    "--stop-after": {"choices": rollover.STEPS, "help": "the last step to run for now"},
    "--to": {"required": True, "metavar": "DIR", "help": "the output folder"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "such as '5 minutes' (default: catch up, then stop)",
    },
    "--output-dir": {
        "metavar": "DIR",
        "help": "where the query keeps the tables that it writes, if any",
    },
    "--save": {
        "metavar": "DIR",
        "help": "a new folder for the result (default: show its first rows)",
    },
}
_COMMANDS: dict[str, tuple[Callable[[_CommandContext], None], Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 if the job rejects its input."""
    parser = ArgumentParser(
        prog="tallyhouse", description="Consolidate the books of many entities."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        handler(_CommandContext(args))
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    return 0


class _CommandContext:
    """Parsed command arguments and the resources lazily initialized from them."""

    def __init__(self, args: Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def books(self) -> AccountingTables:
        return AccountingTables(self.spark, self.args.tables)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @cached_property
    def database(self) -> Database:
        if database := Database.from_settings(self.spark):
            return database
        raise ValueError(f"the setting {SETTING_PREFIX}url must name the database")

    @cached_property
    def as_of(self) -> date:
        return self.args.as_of or date.today()

    def files(self, periods: Sequence[date]) -> DataFrame:
        root = self.args.workbooks
        return (
            scan_period_files(self.spark, root, periods)
            if root
            else self.books.workbook_files
        )


def _register_command(name: str, *options: str) -> Callable:
    def register(
        handler: Callable[[_CommandContext], None],
    ) -> Callable[[_CommandContext], None]:
        _COMMANDS[name] = handler, options
        return handler

    return register


_LOAD_OPTIONS = ("--tables", "--workbooks", "--warehouse")


@_register_command("import-books", "--tables", "--warehouse")
def _import_books(run: _CommandContext) -> None:
    """Initialize a warehouse from the four stored fact tables."""
    converting.import_books(run.books.facts(), run.books.rates, run.warehouse)


@_register_command("daily-refresh", *_LOAD_OPTIONS, "--as-of")
def _daily_refresh(run: _CommandContext) -> None:
    """Rebuild the two open months and the account register."""
    refresh.daily_refresh(
        run.files(open_periods(run.as_of)), run.books.rates, run.warehouse, run.as_of
    )


@_register_command("refresh-and-publish", *_LOAD_OPTIONS, "--as-of", "--to")
def _refresh_and_publish(run: _CommandContext) -> None:
    """Run the daily refresh, then publish the analyst datasets."""
    files_df = run.files(open_periods(run.as_of))
    tables = run.books
    publishing.refresh_and_publish(
        files_df, tables.rates, tables.mappings, run.warehouse, run.as_of, run.args.to
    )


@_register_command("incremental-refresh", *_LOAD_OPTIONS, "--as-of", "--since")
def _incremental_refresh(run: _CommandContext) -> None:
    """Merge only the workbooks modified since the last refresh."""
    files_df = run.files(open_periods(run.as_of))
    refresh.incremental_refresh(
        files_df, run.books.rates, run.warehouse, run.as_of, run.args.since
    )


@_register_command("refresh-accounts", *_LOAD_OPTIONS, "--as-of")
def _refresh_accounts(run: _CommandContext) -> None:
    """Rebuild only the account register."""
    refresh.refresh_accounts(
        run.files(open_periods(run.as_of)), run.warehouse, run.as_of
    )


@_register_command("monthly-close", *_LOAD_OPTIONS, "--as-of")
def _monthly_close(run: _CommandContext) -> None:
    """Move the period two months before the run date into history."""
    closing.monthly_close(
        run.files([closing_period(run.as_of)]),
        run.books.rates,
        run.warehouse,
        run.as_of,
    )


@_register_command("roll-over", *_LOAD_OPTIONS, "--as-of", "--run-id", "--stop-after")
def _roll_over(run: _CommandContext) -> None:
    """Run the monthly close and rebuild the open months, resuming if previously interrupted."""
    files_df = run.files(period_range(closing_period(run.as_of), run.as_of))
    rollover.roll_over(
        files_df,
        run.books.rates,
        run.warehouse,
        run.as_of,
        run.args.run_id,
        run.args.stop_after,
    )


@_register_command(
    "backfill", *_LOAD_OPTIONS, "--first", "--last", "--rate-months", "--layout"
)
def _backfill(run: _CommandContext) -> None:
    """Backfill history for a range of months."""
    first = run.args.first
    last = run.args.last
    layout = _LAYOUTS[run.args.layout]
    files_df = run.files(period_range(first, last))
    closing.backfill_history(
        files_df,
        run.books.rates,
        run.warehouse,
        first,
        last,
        run.args.rate_months,
        layout,
    )


@_register_command("reload", *_LOAD_OPTIONS, "--as-of", "--months", "--layout")
def _reload(run: _CommandContext) -> None:
    """Reload closed months in the run date's year."""
    months = run.args.months
    layout = _LAYOUTS[run.args.layout]
    files_df = run.files(
        period_range(
            *(date(run.as_of.year, month_number, 1) for month_number in months)
        )
    )
    closing.reload_periods(
        files_df, run.books.rates, run.warehouse, run.as_of, *months, layout
    )


@_register_command("delete-periods", "--warehouse", "--first", "--last")
def _delete_periods(run: _CommandContext) -> None:
    """Delete a range of months from the closed ledger, balances and report tables."""
    tables = [run.warehouse.table(fact, CLOSED) for fact in HISTORY_FACTS]
    closing.delete_periods(tables, run.args.first, run.args.last)


@_register_command("restate", "--tables", "--warehouse", "--pair", "--tier")
def _restate(run: _CommandContext) -> None:
    """Restate the given periods using the exchange rates of the given months."""
    converting.restate_periods(
        run.books.rates,
        run.warehouse,
        list(map(tuple, run.args.pair)),
        tier=run.args.tier,
    )


@_register_command("publish", "--tables", "--warehouse", "--to")
def _publish(run: _CommandContext) -> None:
    """Publish the four analyst datasets from the warehouse."""
    publishing.publish_extracts(
        run.warehouse.read(),
        run.warehouse.accounts.read(),
        run.books.mappings,
        run.args.to,
    )


@_register_command("export-database", "--warehouse")
def _export_database(run: _CommandContext) -> None:
    """Export the open months to the database configured in the Spark session."""
    publishing.export_open_tier(run.warehouse.read(), run.database)


@_register_command("copy-lookups", "--tables")
def _copy_lookups(run: _CommandContext) -> None:
    """Seed the database with the rates and mappings, which are then maintained there."""
    syncing.copy_lookups(run.books.rates, run.books.mappings, run.database)


@_register_command("fetch-lookups", "--to")
def _fetch_lookups(run: _CommandContext) -> None:
    """Copy the database's rates and mappings into a folder that can be passed as --tables."""
    syncing.fetch_lookups(run.database, claim_output_dir(run.spark, run.args.to))


@_register_command("sync-history", "--warehouse")
def _sync_history(run: _CommandContext) -> None:
    """Load closed history and the account register into the database, converted at the database's rates."""
    syncing.sync_history(
        run.warehouse.read(), run.warehouse.accounts.read(), run.database
    )


@_register_command("archive", "--share", "--to")
def _archive(run: _CommandContext) -> None:
    """Copy new workbook versions to the archive."""
    WorkbookArchive(claim_output_dir(run.spark, run.args.to)).add_new_saves(
        Location(run.spark, run.args.share)
    )


@_register_command("watch", "--tables", "--workbooks", "--to", "--every")
def _watch(run: _CommandContext) -> None:
    """Ingest each workbook once, as it arrives."""
    root = run.args.workbooks
    files_df = (
        watch_files(run.spark, root)
        if root
        else run.books.stream_table("workbook_files", WORKBOOK_FILES)
    )
    job = WorkbookIngestion(
        claim_output_dir(run.spark, run.args.to), run.books.read_rates
    )
    job.start(files_df, run.args.every).awaitTermination()


@_register_command("list")
def _list_queries(_: _CommandContext) -> None:
    """Show the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")


@_register_command("query", "name", "--tables", "--as-of", "--output-dir", "--save")
def _run_query(run: _CommandContext) -> None:
    """Run a named query over the input tables."""
    query = discover_queries()[run.args.name]
    query_kwargs = {
        name: value
        for name in ("as_of", "output_dir")
        if (value := getattr(run.args, name))
    }
    if (
        unsupported_args := query_kwargs.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise ValueError(
            f"{run.args.name} takes no {', '.join(sorted(unsupported_args))}"
        )
    result_df = query(run.spark, run.args.tables, **query_kwargs)
    if run.args.save:
        result_df.write.parquet(run.args.save)
    else:
        result_df.show(truncate=40)
