"""Audit sampling of ledger entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, least, lit, when

from tallyhouse.operators.sequences import repeat_rows, total_before
from tallyhouse.schemas import TOTAL

SAMPLING_INTERVAL = 100_000


def monetary_unit_sample(
    ledger: DataFrame, interval: int = SAMPLING_INTERVAL
) -> DataFrame:
    """Deterministically sample currency-converted entries in proportion to their value.

    Entries are ordered by period, entity, time and amount, and their absolute converted amounts form
    a running total. An entry is selected if it takes that total to or past the next multiple of
    `interval`; `hits` is the number of multiples it covers.

    Identical entries are first aggregated into one row so that heavy duplication can't overload a
    task. The selected copies within each group are then derived arithmetically.
    """
    entry_columns = ("period", "entity", "entry_ts", "amount", "weight")
    entry_groups = (
        ledger.withColumn("weight", F.abs("amount_converted"))
        .filter(col("weight") > 0)
        .groupBy(*entry_columns)
        .agg(count("*").alias("copies"))
        .withColumn("span", (col("weight") * col("copies")).cast(TOTAL))
    )
    sort_keys = ["period", "entity", asc_nulls_last("entry_ts"), "amount", "weight"]
    with_offsets = total_before(entry_groups, "span", sort_keys).withColumn(
        "step", lit(interval)
    )

    # A copy with a weight below the interval covers at most one multiple; otherwise every copy is selected.
    num_multiples = expr("(total_before + span) div step - total_before div step")
    sampled = repeat_rows(
        with_offsets.withColumn("draws", least("copies", num_multiples)), "draws"
    )
    copies_to_multiple = expr("to_multiple div weight + int(to_multiple % weight > 0)")
    position_in_group = when(col("weight") >= interval, col("copy_no")).otherwise(
        copies_to_multiple
    )
    return (
        sampled.withColumn("to_multiple", expr("copy_no * step - total_before % step"))
        .withColumn(
            "running_total",
            (col("total_before") + col("weight") * position_in_group).cast(TOTAL),
        )
        .withColumn(
            "hits", expr("running_total div step - (running_total - weight) div step")
        )
        .select("running_total", *entry_columns, "hits")
    )
