"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from tallyhouse.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)

_FEWEST_SALTS, _MOST_SALTS = 4, 256
_REPLICATED_BYTES_PER_TASK = 2**20


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column] | Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join `df` to a lookup table, adding the table's non-key columns.

    The result matches a plain equi-join: null keys never match and duplicate lookup keys produce
    one row per match. A table within the broadcast threshold is broadcast to avoid a shuffle. A
    larger one uses a salted join to distribute hot keys across tasks. No downstream step can reuse
    the salted partitioning, so adaptive query execution (AQE) is also free to split any partition
    that is still skewed.

    Args:
        on: A mapping from each join key in `lookup_df` to the matching expression over `df`, or a
            sequence of column names present on both sides.
        how: ``left``, ``inner``, ``semi`` or ``anti``.
        spread_by: Columns of `df` to hash for the salt; they should vary within a join key. Defaults
            to its date and timestamp columns. Unlike a random salt, a hash is deterministic across
            task retries. Pass ``()`` to skip salting when `df` is aggregated enough to have no hot keys.
    """
    if not isinstance(on, Mapping):
        on = {name: col(name) for name in on}
    join_keys = {f"_key_{name}": expr for name, expr in on.items()}
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(on, join_keys)))
    if spread_by is None:
        spread_by = [
            name for name, dtype in df.dtypes if dtype.startswith(("date", "timestamp"))
        ]

    size_bytes = estimate_size_bytes(lookup_df)
    if size_bytes <= get_broadcast_threshold(df.sparkSession):
        lookup_df = broadcast(lookup_df)
    elif spread_by:
        num_salts = _salt_count(size_bytes, get_shuffle_partitions(df.sparkSession))
        lookup_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        join_keys["_salt"] = pmod(F.hash(*spread_by), lit(num_salts))
    # Project the keys to compute them once per row; in the join condition they would be re-evaluated per sort comparison.
    return (
        df.withColumns(join_keys).join(lookup_df, list(join_keys), how).drop(*join_keys)
    )


def lookup_many(
    df: DataFrame, tables: Sequence[DataFrame], on: Mapping[str, Column]
) -> DataFrame:
    """Left join several lookup tables on the same keys, shuffling `df` at most once.

    Tables that are too large to broadcast are joined to each other first.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    small_tables = [
        table for table in tables if estimate_size_bytes(table) <= threshold
    ]
    large_tables = [table for table in tables if table not in small_tables]
    combined = (
        [reduce(lambda left, right: left.join(right, list(on), "full"), large_tables)]
        if large_tables
        else []
    )
    return reduce(
        lambda joined, table: lookup(joined, table, on), [*combined, *small_tables], df
    )


def _salt_count(table_bytes: int, num_partitions: int) -> int:
    """Choose the number of salt buckets. Each replicates the table, and a few per partition are enough to balance load."""
    max_replicas = num_partitions * _REPLICATED_BYTES_PER_TASK // max(table_bytes, 1)
    return max(_FEWEST_SALTS, min(max_replicas, 8 * num_partitions, _MOST_SALTS))
