"""DataFrame helpers for joining computed results back to their rows without needlessly shuffling text."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType, StructType

from tallyhouse.session import get_broadcast_threshold, get_shuffle_partitions
from tallyhouse.sources.scratch import checkpoint

# Far above Spark's default, since the alternative is to shuffle full document text.
BROADCAST_BYTES = 48 * 2**20
ARROW_BATCH_BYTES = 4 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def make_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Column,
    how: str = "left",
    spread_by: Column | None = None,
) -> DataFrame:
    """Join `df` to a materialized lookup table on its unique first column, adding its other columns.

    The lookup table is broadcast if its measured size is at most `BROADCAST_BYTES` and the session
    has not disabled broadcast joins. Otherwise both sides are shuffled.

    Args:
        key: The join key expression over `df`, matched against the lookup table's first column.
        how: ``left``, ``inner``, ``semi`` or ``anti``.
        spread_by: An expression that varies among rows with the same key, used to salt skewed keys.
            A key with more rows than an average shuffle partition is split across as many tasks as
            it needs. If omitted, skew handling is left to adaptive query execution.
    """
    spark = df.sparkSession
    join_keys = [make_unique_column_name(df, "key")]
    lookup_df = lookup_df.toDF(*join_keys, *lookup_df.columns[1:])
    df = df.withColumn(join_keys[0], key)
    if how != "semi":
        df = df.drop(*lookup_df.columns[1:])

    if (
        get_broadcast_threshold(spark) >= 0
        and _measure_size_bytes(lookup_df) <= BROADCAST_BYTES
    ):
        lookup_df = broadcast(lookup_df)
    elif spread_by is not None:
        salt_col = make_unique_column_name(df, "lane")
        rows_per_partition = max(1.0, df.count() / get_shuffle_partitions(spark))
        salt_counts = df.groupBy(*join_keys).agg(
            ceil(count("*") / rows_per_partition).alias(salt_col)
        )
        # Safe to broadcast: there are always fewer skewed keys than shuffle partitions.
        skewed_keys = broadcast(checkpoint(salt_counts.filter(col(salt_col) > 1)))
        num_salts = coalesce(salt_col, lit(1))
        df = df.join(skewed_keys, join_keys, "left").withColumn(
            salt_col, pmod(xxhash64(spread_by), num_salts)
        )
        lookup_df = lookup_df.join(skewed_keys, join_keys, "left").withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )
        join_keys = [*join_keys, salt_col]
    return df.join(lookup_df, join_keys, how).drop(*join_keys)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches sent to Python workers at `ARROW_BATCH_BYTES`.

    Each task holds several off-heap copies of a batch, and Spark's default lets a batch of text reach
    64 MB. The setting is not restored, since DataFrames are evaluated lazily. It does not affect results.
    """
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > ARROW_BATCH_BYTES
    ):
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up the shuffle files of each query in the block as soon as that query ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of numerics, booleans, strings and structs of these."""

    def size_bytes(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return sum(
                (size_bytes(value[field.name], field.dataType) for field in data_type),
                lit(16),
            )
        if isinstance(data_type, StringType):
            return 16 + coalesce(octet_length(value), lit(0))
        if isinstance(data_type, (NumericType, BooleanType)):
            return lit(8)
        raise TypeError(f"can't measure a column of type {data_type.simpleString()}")

    return df.agg(F.sum(size_bytes(struct(*df.columns), df.schema))).first()[0] or 0
