"""Streaming ingestion of workbooks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.layout import CURRENT
from tallyhouse.operators.conversion import Rates
from tallyhouse.plans.loading import load_workbooks, get_source_sheets
from tallyhouse.schemas import FACTS, LOAD_ERRORS, Fact
from tallyhouse.sources.storage import Location
from tallyhouse.sources.workbooks import select_workbooks
from tallyhouse.streaming.jobs import BatchLog, StreamingJob


class WorkbookIngestion(StreamingJob):
    """Appends the converted records of each incoming (path, content) to the four fact tables, exactly once.

    A file is ingested when it first appears. Later changes to the same path are handled by the daily refresh.

    Args:
        read_rates: Called for each batch, so that a long-running job picks up each new month's exchange rate.
    """

    def __init__(self, folder: Location, read_rates: Callable[[], Rates]):
        super().__init__(folder)
        self.read_rates = read_rates
        self.facts = {fact: BatchLog(folder / fact.name, fact.schema) for fact in FACTS}
        self.load_errors = BatchLog(folder / "load_errors", LOAD_ERRORS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        rates = self.read_rates()
        rates.validate()
        with load_workbooks(
            select_workbooks(batch_df), get_source_sheets(FACTS), CURRENT, rates
        ) as load:
            load.store(
                lambda fact, records: self.facts[fact].write(records, batch_id),
                lambda errors: self.load_errors.write(errors, batch_id),
            )

    def restate(self, periods: Sequence[date]) -> None:
        """Reconvert the given periods using the exchange rates now available, e.g. after a rate arrives late.

        Call this only while the stream is stopped. Load errors are left unchanged as a record of each batch.
        """
        rates = self.read_rates()
        rates.validate()
        for fact, table in self.facts.items():
            table.update(periods, partial(rates.convert, columns=fact.converted))

    def read(self) -> dict[Fact, DataFrame]:
        """Return the records ingested so far, keyed by fact."""
        return {fact: table.read() for fact, table in self.facts.items()}
