"""Streaming jobs that track the latest balances and missing figures.

Both merge with a max aggregation, so replayed or duplicate rows don't affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, when

from tallyhouse.functions.text import uppercase_column
from tallyhouse.layout import PROFIT_ITEM
from tallyhouse.reports.cash import latest_balances
from tallyhouse.schemas import ACCOUNT_KEY, MONEY
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import PartitionedTable
from tallyhouse.streaming.jobs import StreamingJob, merge_into


class LatestBalances(StreamingJob):
    """Maintains each account's latest closing balance. A late-arriving older row never replaces a newer one.

    Each batch writes only its own latest rows to the next partition in a ring buffer of size `slots`. Reads
    select the latest row across all partitions. When the buffer is full, it is compacted into partition 0.

    Args:
        slots: Number of batches between compactions. Must not change during the lifetime of the table.
    """

    _COLUMNS = {
        **dict.fromkeys(ACCOUNT_KEY, "string"),
        "biz_date": "date",
        "period": "date",
        "closing": MONEY,
    }

    def __init__(self, folder: Location, slots: int = 64):
        super().__init__(folder)
        self.slots = slots
        self.table = PartitionedTable(
            folder / "balances", {**self._COLUMNS, "slot": "int"}, "slot"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        slot = 1 + batch_id % self.slots
        if slot == 1 and batch_id > 0:
            self.table.update(
                range(self.slots + 1),
                lambda df: latest_balances(df).withColumn("slot", lit(0)),
            )
        self.table.replace(
            [slot], latest_balances(batch_df).withColumn("slot", lit(slot))
        )

    def read(self) -> DataFrame:
        """Return the latest balance for each account."""
        return latest_balances(self.table.read())


class MissingFigureAlerts(StreamingJob):
    """Opens an alert when an entity's daily profit is reported as zero, and clears it on a non-zero value.

    Days with only non-zero values are stored too, because a zero may still arrive out of order.
    """

    _DAY = {"entity": "string", "biz_date": "date", "period": "date"}
    _SEEN = ("seen_zero", "seen_figure")

    def __init__(self, folder: Location):
        super().__init__(folder)
        schema = {
            **self._DAY,
            **dict.fromkeys(self._SEEN, "boolean"),
            "status": "string",
        }
        self.table = PartitionedTable(folder / "alerts", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        amount = col("amount")
        is_in_period = trunc("biz_date", "month") == col("period")
        profits = batch_df.filter(
            (col("item") == PROFIT_ITEM) & amount.isNotNull() & is_in_period
        )
        flags = profits.withColumns(
            {"seen_zero": amount == 0, "seen_figure": amount != 0}
        )
        merge_into(
            self.table,
            self._by_day(flags),
            lambda existing, updates: self._by_day(existing.unionByName(updates)),
        )

    def read(self) -> DataFrame:
        """Return all alerts with their status, either ``open`` or ``cleared``."""
        return (
            self.table.read()
            .dropna(subset="status")
            .select("entity", "biz_date", "status")
        )

    def _by_day(self, flags: DataFrame) -> DataFrame:
        grouped = flags.groupBy(uppercase_column("entity"), "biz_date", "period")
        status = when(
            col("seen_zero"), when(col("seen_figure"), "cleared").otherwise("open")
        )
        return grouped.agg(
            *(F.max(name).alias(name) for name in self._SEEN)
        ).withColumn("status", status)
