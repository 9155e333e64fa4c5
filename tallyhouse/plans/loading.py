"""Ingestion logic shared by all load jobs: decode the workbooks once, then derive every table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    exists,
    format_string,
    get,
    lit,
)

from tallyhouse.functions import paths
from tallyhouse.functions.numbers import extract_decimal
from tallyhouse.intake.cleaning import clean_fact
from tallyhouse.intake.errors import to_load_errors, build_error_checks
from tallyhouse.intake.report_grid import report_lines
from tallyhouse.layout import HEADERS, REPORT_SHEET, Layout
from tallyhouse.operators.conversion import AMOUNT_OVERFLOW, Rates, max_abs_amount
from tallyhouse.operators.facts import preserve_original_amounts, union_by_name
from tallyhouse.schemas import FACTS, MONEY, REPORT, Fact
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.workbooks import read_workbooks


def get_source_sheets(facts: Iterable[Fact]) -> list[str]:
    """Return the source sheet names for the given facts."""
    return [sheet for fact in facts for sheet in fact.sheets]


@contextmanager
def decoded_once(workbooks: DataFrame, sheets: Sequence[str]) -> Iterator[DataFrame]:
    """Yield the decoded workbook rows, staged on shared storage for the duration of the ``with`` block.

    Decoding is the expensive part of a load, and source files can change at any time. Staging the
    rows avoids decoding again and gives all tables in a run a consistent snapshot. The rows are
    partitioned by sheet, so each cleaning step reads only its own partitions. Partition values are
    sheet numbers because some file systems don't support Chinese directory names.
    """
    decoded = read_workbooks(workbooks, sheets)
    sheet_names = lit(list(sheets))
    sheet_no = coalesce(array_position(sheet_names, col("sheet")), lit(0)).cast("int")
    with ScratchDir(workbooks.sparkSession) as scratch:
        staged = scratch.save(
            decoded.withColumn("sheet", sheet_no), partition_by=["sheet"]
        )
        yield staged.withColumn("sheet", get(sheet_names, col("sheet") - 1))


class WorkbookLoad:
    """Decoded workbook rows, with the layout and exchange rates used to parse and convert them."""

    def __init__(
        self,
        rows: DataFrame,
        sheets: Sequence[str],
        layout: Layout,
        rates: Rates,
        rate_month: Column | None,
        scratch: ScratchDir,
    ):
        self.rows = rows
        self.sheets = sheets
        self.layout = layout
        self.rates, self.rate_month = rates, rate_month
        self.facts = [fact for fact in FACTS if set(fact.sheets) <= set(sheets)]
        self._scratch = scratch
        self._lines = None
        self._lines_lock = Lock()

    @property
    def report_lines(self) -> DataFrame:
        """Report rows outside the balance section, computed once and reused for records, errors and alerts."""
        with self._lines_lock:
            if self._lines is None:
                self._lines = self._scratch.save(report_lines(self.rows, self.layout))
        return self._lines

    def records(self, fact: Fact) -> DataFrame:
        """Return a fact's cleaned records with their original and converted amounts."""
        return self.rates.convert(
            self._cleaned(fact), fact.converted, self.rate_month
        ).select(*fact.schema)

    def errors(self) -> DataFrame:
        """Return load errors for unreadable input, workbooks with no exchange rate and converted amounts that overflow."""

        def run_check(check: Callable[[], DataFrame]) -> DataFrame:
            return self._scratch.save(check())

        checks = [
            *build_error_checks(
                self.rows, self.layout, self.sheets, lambda: self.report_lines
            ),
            self._unconverted,
        ]
        return to_load_errors(
            union_by_name(
                run_concurrently(
                    self.rows.sparkSession, (partial(run_check, c) for c in checks)
                )
            )
        )

    def store(
        self,
        write_fact: Callable[[Fact, DataFrame], None],
        write_errors: Callable[[DataFrame], None],
        *other_writes: Callable[[], None],
    ) -> None:
        """Write the load errors and each decoded fact's records concurrently, along with any `other_writes`."""

        def store_fact(fact: Fact) -> None:
            write_fact(fact, self.records(fact))

        fact_writes = (partial(store_fact, fact) for fact in self.facts)
        run_concurrently(
            self.rows.sparkSession,
            [lambda: write_errors(self.errors()), *fact_writes, *other_writes],
        )

    def _cleaned(self, fact: Fact) -> DataFrame:
        return preserve_original_amounts(
            fact,
            clean_fact(
                fact, self.report_lines if fact is REPORT else self.rows, self.layout
            ),
        )

    def _unconverted(self) -> DataFrame:
        workbooks = self.rows.dropna(subset="row_no").select("path").distinct()
        missing_rates = self.rates.without_rate(
            workbooks.select("path", paths.entity(), paths.period()), self.rate_month
        )
        detail = format_string(
            "no %s rate for %s", "currency", col("rate_month").cast("string")
        )
        return union_by_name(
            [missing_rates.withColumn("detail", detail), *self._overflows()]
        )

    def _overflows(self) -> Iterator[DataFrame]:
        """Yield each fact's rows that overflow on conversion. Cleaning reruns only if a money cell reaches `safe_amount`."""
        money_headers = [
            HEADERS[name]
            for fact in self.facts
            for name, dtype in fact.fields.items()
            if dtype == MONEY
        ]

        def may_overflow(cell: Column) -> Column:
            is_money = (col("sheet") == REPORT_SHEET) | cell["header"].isin(
                money_headers
            )
            return is_money & (
                F.abs(extract_decimal(cell["text"], "double")) >= self.rates.safe_amount
            )

        if self.rows.filter(exists("cells", may_overflow)).count():
            for fact in self.facts:
                max_amount = max_abs_amount(fact.converted.values())
                df = self.rates.unconverted(
                    self._cleaned(fact), max_amount, self.rate_month
                )
                df = df.filter(col("reason") == AMOUNT_OVERFLOW).withColumnRenamed(
                    "source_sheet", "sheet"
                )
                sheet_col = (
                    "sheet"
                    if "sheet" in df.columns
                    else lit(fact.sheets[0]).alias("sheet")
                )
                yield df.select(
                    "path",
                    sheet_col,
                    "row_no",
                    max_amount.cast("string").alias("text"),
                    "reason",
                )


@contextmanager
def load_workbooks(
    workbooks: DataFrame,
    sheets: Sequence[str],
    layout: Layout,
    rates: Rates,
    rate_month: Column | None = None,
) -> Iterator[WorkbookLoad]:
    """Yield a `WorkbookLoad` that is valid for the duration of the ``with`` block."""
    with decoded_once(workbooks, sheets) as rows, ScratchDir(
        workbooks.sparkSession
    ) as scratch:
        yield WorkbookLoad(rows, sheets, layout, rates, rate_month, scratch)
