"""SCD Type 2 history of each account's provider, number and status.

The account register keeps only the latest state. Here, each row covers consecutive months with the
same state, from `valid_from` (inclusive) to `valid_to` (exclusive). The table is partitioned by
`valid_to`, so upserting a month does not rewrite intervals that ended before it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    greatest,
    lag,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.text import account_key_columns
from tallyhouse.operators.facts import union_by_name
from tallyhouse.periods import relative_period
from tallyhouse.schemas import ACCOUNT_KEY
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import PartitionedTable

TRACKED_COLUMNS = ("provider", "account_no", "status")
HISTORY_SCHEMA = {
    **dict.fromkeys(ACCOUNT_KEY, "string"),
    "valid_from": "date",
    "valid_to": "date",
    **dict.fromkeys(TRACKED_COLUMNS, "string"),
}


def get_history_table(output_dir: Location) -> PartitionedTable:
    """Return the history table under the given output directory."""
    return PartitionedTable(
        output_dir / "account_register_history",
        HISTORY_SCHEMA,
        partitioned_by="valid_to",
    )


def build_monthly_snapshots(accounts: DataFrame) -> DataFrame:
    """Convert cleaned register rows to one-month validity intervals.

    Deduplicates by account and month, keeping the last row in (`path`, `row_no`) order.
    """
    return (
        accounts.dropna(subset="account_alias")
        .groupBy(*account_key_columns(), col("period").alias("valid_from"))
        .agg(max_by(struct(*TRACKED_COLUMNS), struct("path", "row_no")).alias("state"))
        .select(
            *ACCOUNT_KEY,
            "valid_from",
            add_months("valid_from", 1).alias("valid_to"),
            "state.*",
        )
    )


def merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each account's adjacent intervals that have the same state. Its intervals must not overlap."""
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("valid_from")
    state = struct(*TRACKED_COLUMNS)
    is_adjacent = lag("valid_to").over(account_window) == col("valid_from")
    extends_previous = is_adjacent & state.eqNullSafe(lag(state).over(account_window))
    return (
        intervals.withColumn("starts_run", when(extends_previous, 0).otherwise(1))
        .withColumn("run", F.sum("starts_run").over(account_window))
        .groupBy(*ACCOUNT_KEY, "run", *TRACKED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
        .select(*HISTORY_SCHEMA)
    )


def upsert_month(
    history_table: PartitionedTable, snapshots: DataFrame, period: date
) -> None:
    """Upsert one month of `build_monthly_snapshots` output into the history table.

    The month is first removed from existing intervals, so the operation is idempotent and can also
    apply corrections to an earlier month.
    """
    start, end = period, relative_period(period, 1)
    valid_from = col("valid_from")
    valid_to = col("valid_to")

    def replace_month(intervals: DataFrame) -> DataFrame:
        before = intervals.filter(valid_from < start).withColumn(
            "valid_to", least(valid_to, lit(start))
        )
        after = intervals.filter(valid_to > end).withColumn(
            "valid_from", greatest(valid_from, lit(end))
        )
        return merge_adjacent_intervals(
            union_by_name([before, snapshots.filter(valid_from == start), after])
        )

    history_table.recover()
    later_partitions = [
        value
        for value in map(date.fromisoformat, history_table.partitions())
        if value > end
    ]
    history_table.update([start, end, *later_partitions], replace_month)
