"""Match payments to receipts for transfers between an entity's own accounts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    transform,
    unix_date,
    when,
)

from tallyhouse.functions.dates import entry_day
from tallyhouse.functions.text import uppercase_column
from tallyhouse.layout import INTERNAL_TRANSFER
from tallyhouse.operators.sequences import repeat_rows

SETTLEMENT_DAYS = 3

_TRANSFER_KEY_COLUMNS = ("entity", "from_card", "to_card", "amount")


def transfer_matching(
    ledger: DataFrame, settlement_days: int = SETTLEMENT_DAYS
) -> DataFrame:
    """Return one row per matched pair, unmatched payment and unmatched receipt.

    Entries match only on the same transfer key (entity, cards and amount). Matching is FIFO: each payment
    takes the earliest unmatched receipt dated the same day or up to `settlement_days` later.

    Entries with the same key and day are interchangeable, so matching runs on daily counts, with at
    most one row per key and day. The counts are expanded back into rows at the end.
    """
    day_window = Window.partitionBy(*_TRANSFER_KEY_COLUMNS).orderBy(unix_date("day"))
    allocations = _allocate_receipts(
        _count_daily_transfers(ledger), day_window, settlement_days
    )

    recent_allocations = collect_list(struct("day", "start", "end")).over(
        day_window.rangeBetween(-settlement_days, 0)
    )

    def build_match(allocation: Column) -> Column:
        overlap = least(allocation["end"], "through") - greatest(
            allocation["start"], "before"
        )
        return _build_outcome_struct(
            allocation["day"], col("day"), "matched", greatest(overlap, lit(0))
        )

    with_matches = allocations.withColumn("claims", recent_allocations).withColumn(
        "pairs", transform("claims", build_match)
    )
    matched_receipts = aggregate(
        "pairs", lit(0).cast("bigint"), lambda acc, pair: acc + pair["times"]
    )
    null_date = lit(None).cast("date")
    unmatched = array(
        _build_outcome_struct(
            col("day"),
            null_date,
            "unreceived",
            col("sent") - (col("end") - col("start")),
        ),
        _build_outcome_struct(
            null_date, col("day"), "unsent", col("received") - matched_receipts
        ),
    )
    outcomes = with_matches.select(
        *_TRANSFER_KEY_COLUMNS, inline(concat("pairs", unmatched))
    )
    return repeat_rows(outcomes, "times").drop("copy_no")


def _count_daily_transfers(ledger: DataFrame) -> DataFrame:
    """Count the transfers `sent` and `received` per transfer key and day."""
    is_payment = col("amount") < 0
    own_card = col("own_card")
    other_card = col("other_card")
    return (
        ledger.filter((col("subject_l2") == INTERNAL_TRANSFER) & (col("amount") != 0))
        .dropna(subset=["entry_ts", "own_card", "other_card"])
        .groupBy(
            uppercase_column("entity"),
            when(is_payment, own_card).otherwise(other_card).alias("from_card"),
            when(is_payment, other_card).otherwise(own_card).alias("to_card"),
            F.abs("amount").alias("amount"),
            entry_day().alias("day"),
        )
        .agg(
            count_if(is_payment).alias("sent"), count_if(~is_payment).alias("received")
        )
    )


def _allocate_receipts(
    daily_counts: DataFrame, day_window: WindowSpec, settlement_days: int
) -> DataFrame:
    """Number each transfer key's receipts in date order and allocate a range of them to each day's payments.

    A day's own receipts are numbered (`before`, `through`], and its payments are allocated
    (`start`, `end`]. Each allocation continues from the previous one, skips receipts that predate
    the payments, and is capped at `reach`, the last receipt within the settlement window.
    """
    cumulative_window = day_window.rangeBetween(Window.unboundedPreceding, 0)
    deadline_window = day_window.rangeBetween(
        Window.unboundedPreceding, settlement_days
    )
    receipt_ranges = daily_counts.withColumns(
        {
            "through": F.sum("received").over(cumulative_window),
            "reach": F.sum("received").over(deadline_window),
            "is_first": row_number().over(day_window) == 1,
        }
    ).withColumn("before", col("through") - col("received"))

    # Each day's start depends on the previous day's end. Window functions can't express that, so scan sequentially.
    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_end = 0
        for batch in batches:
            starts, ends = [], []
            columns = (
                batch[name].to_numpy(False).tolist()
                for name in ("is_first", "before", "sent", "reach")
            )
            for is_first, prior_receipts, sent, last_eligible in zip(*columns):
                starts.append(0 if is_first else max(previous_end, prior_receipts))
                ends.append(previous_end := min(starts[-1] + sent, last_eligible))
            yield batch.append_column("start", pa.array(starts)).append_column(
                "end", pa.array(ends)
            )

    schema = f"{receipt_ranges.schema.toDDL()}, start bigint, end bigint"
    return receipt_ranges.sortWithinPartitions(
        *_TRANSFER_KEY_COLUMNS, unix_date("day")
    ).mapInArrow(allocate_partition, schema)


def _build_outcome_struct(
    sent_day: Column, received_day: Column, status: str, row_count: Column
) -> Column:
    return struct(
        sent_day.alias("sent_day"),
        received_day.alias("received_day"),
        lit(status).alias("status"),
        row_count.alias("times"),
    )
