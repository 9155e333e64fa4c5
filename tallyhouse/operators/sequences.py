"""Running totals and row replication that distribute large groups across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import checkpoint

ROWS_PER_BLOCK = 10_000


def total_before(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add `total_before`, the running total of `value_col` within each partition, excluding the current row.

    A plain window would sort each partition in a single task. Instead, the rows are split into
    evenly sized ranges. Each range is summed independently and offset by the total of the preceding
    ranges, so only one row per range and partition is needed to combine them.

    `order_by` must be unique within a partition. Intended for a few large partitions, such as
    months, with non-null keys; this bounds the size of the broadcast offsets table.
    """
    ranges = df.repartitionByRange(*partition_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so both uses below must read the same checkpoint.
    ranges = checkpoint(ranges)
    range_keys = [*partition_by, "_range"]

    def sum_preceding(
        column: str, partition_cols: Sequence[str], order_cols: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(column).over(window), lit(0))

    range_totals = ranges.groupBy(*range_keys).agg(F.sum(value_col).alias("_total"))
    offsets = range_totals.select(
        *range_keys, sum_preceding("_total", partition_by, ["_range"]).alias("_offset")
    )
    return (
        ranges.join(broadcast(offsets), range_keys)
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
        .withColumn(
            "total_before",
            col("_offset") + sum_preceding(value_col, range_keys, order_by),
        )
        .select(*df.columns, "total_before")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the value in `count_col`, numbering the copies from 1 in `copy_no`.

    This reverses a pre-aggregation. Large counts are split into blocks and repartitioned first, so
    no single task has to generate all copies of a row.
    """
    num_copies = col(count_col)
    block_starts = explode(sequence(lit(1), num_copies, lit(ROWS_PER_BLOCK)))
    blocks = df.filter(num_copies > 0).withColumn("_first", block_starts)
    # An explicit partition count stops AQE from coalescing the blocks, which are tiny until exploded.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    copy_numbers = sequence(
        "_first", least(col("_first") + (ROWS_PER_BLOCK - 1), num_copies)
    )
    return (
        blocks.repartition(num_partitions, *blocks.columns)
        .withColumn("copy_no", explode(copy_numbers))
        .drop("_first", count_col)
    )
