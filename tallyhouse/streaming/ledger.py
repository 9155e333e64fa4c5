"""Streaming aggregation and deduplication of ledger entries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    sha2,
    struct,
    to_json,
    trunc,
    unhex,
    when,
    year,
)

from tallyhouse.functions.dates import entry_day
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.text import uppercase_column
from tallyhouse.operators.conversion import Rates
from tallyhouse.schemas import LEDGER, MONEY, TOTAL
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import PartitionedTable
from tallyhouse.streaming.jobs import (
    BatchLog,
    StreamingJob,
    distinct_partition_values,
    merge_into,
)


class DailyLedgerTotals(StreamingJob):
    """Maintains converted inflows and outflows per entity, day and subject. Late entries update their entry day.

    To prevent double counting, each month partition stores the last batch ID applied, and a replayed
    batch is merged only into partitions that don't include it yet. Entries that can't be converted are
    counted by period and original amount, so they are included in the totals once their rate arrives.

    Args:
        read_rates: Called for each batch and each read, so that a long-running job picks up new exchange rates.
    """

    _KEY = {"entity": "string", "entry_day": "date", "subject_l1": "string"}
    _WAITING = {"period": "date", "amount": MONEY}
    _TOTALS = {
        "entries": "bigint",
        "money_in": TOTAL,
        "money_out": TOTAL,
        "unconverted_entries": "bigint",
    }

    def __init__(self, folder: Location, read_rates: Callable[[], Rates]):
        super().__init__(folder)
        self.read_rates = read_rates
        schema = {
            **self._KEY,
            **self._WAITING,
            **self._TOTALS,
            "last_batch": "bigint",
            "entry_month": "string",
        }
        self.table = PartitionedTable(folder / "totals", schema, "entry_month")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        amount = col("amount_converted")
        unconverted_keys = (
            when(amount.isNull(), col(name)).alias(name) for name in self._WAITING
        )
        # Null dates and out-of-range years share one partition, which bounds the partition count.
        month = when(
            year("entry_day").between(2000, 2099),
            trunc("entry_day", "month").cast("string"),
        )
        batch_totals = (
            self.read_rates()
            .convert(batch_df)
            .groupBy(
                uppercase_column("entity"),
                entry_day().alias("entry_day"),
                "subject_l1",
                *unconverted_keys,
            )
            .agg(
                count("*").alias("entries"),
                sum_or_zero(when(amount > 0, amount)).alias("money_in"),
                sum_or_zero(when(amount < 0, -amount)).alias("money_out"),
                count_if(amount.isNull()).alias("unconverted_entries"),
            )
            .withColumns(
                {"last_batch": lit(batch_id), "entry_month": month.otherwise("other")}
            )
        )

        def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
            applied_months = (
                existing.filter(col("last_batch") >= batch_id)
                .select("entry_month")
                .distinct()
            )
            combined = existing.unionByName(
                updates.join(broadcast(applied_months), "entry_month", "anti")
            )
            agg_exprs = [
                *(F.sum(name).alias(name) for name in self._TOTALS),
                F.max("last_batch").alias("last_batch"),
            ]
            return combined.groupBy(*self._KEY, *self._WAITING, "entry_month").agg(
                *agg_exprs
            )

        merge_into(self.table, batch_totals, merge_totals)

    def read(self) -> DataFrame:
        """Return the current totals, including entries whose exchange rate arrived after they were processed."""
        late_amount = col("amount_converted") * col("unconverted_entries")
        grouped = self.read_rates().convert(self.table.read()).groupBy(*self._KEY)
        return grouped.agg(
            F.sum("entries").alias("entries"),
            sum_or_zero(
                when(late_amount > 0, late_amount).otherwise(col("money_in"))
            ).alias("money_in"),
            sum_or_zero(
                when(late_amount < 0, -late_amount).otherwise(col("money_out"))
            ).alias("money_out"),
            F.sum(
                when(late_amount.isNull(), col("unconverted_entries")).otherwise(0)
            ).alias("unconverted_entries"),
        )


class LedgerDeduplicator(StreamingJob):
    """Deduplicates ledger entries, regardless of how far apart the duplicates arrive.

    Month-end close redelivers entries in the other tier and without their time of day, so the
    deduplication key ignores both, as well as the case of the entity. The key is stored as a
    SHA-256 digest. Each batch is anti-joined on that column against only the periods it contains.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.table = BatchLog(
            folder / "entries", {**LEDGER.source_schema, "entry_id": "binary"}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        exact_match_cols = (
            name
            for name in LEDGER.source_schema
            if name not in ("entity", "tier", "entry_ts")
        )
        dedup_key = to_json(
            struct(
                uppercase_column("entity"),
                entry_day().alias("entry_day"),
                *exact_match_cols,
            )
        )
        entries = batch_df.withColumn(
            "entry_id", unhex(sha2(dedup_key, 256))
        ).dropDuplicates(["entry_id"])
        in_scope = (col("batch_id") < batch_id) & col("period").isin(
            distinct_partition_values(batch_df, "period")
        )
        existing_ids = self.table.read().filter(in_scope).select("entry_id")
        self.table.write(entries.join(existing_ids, "entry_id", "anti"), batch_id)

    def read(self) -> DataFrame:
        """Return the deduplicated entries written so far."""
        return self.table.read().select(*LEDGER.source_schema)
