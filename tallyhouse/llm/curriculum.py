"""Mix sources according to target weights that change over the course of training.

Training runs from position 0 to 1. A source's schedule lists its weight at evenly spaced positions,
with linear interpolation between them. The area under the schedule determines how many words the
source supplies in total, and the area up to a position how many it must have supplied by then. Each
source's documents are sampled in the same pseudo-random order every epoch, and each is placed where
the source's cumulative word target reaches the document's midpoint.

Everything is a DataFrame operation, and no step collects a whole source into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from operator import add

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.common.columns import (
    WORD_PATTERN,
    count_matches,
    index_range,
    bind_once,
    null_safe_key,
    prefix_scan,
)
from tallyhouse.llm.common.frames import join_lookup, make_unique_column_name
from tallyhouse.operators.sequences import total_before
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import checkpoint

_RANGES_PER_TASK = 4


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Return (source, schedule), assigning schedules round-robin to sources in code point order, nulls last."""
    sources = checkpoint(docs.select("source").distinct().withColumn("one", lit(1)))
    indexed_sources = total_before(sources, "one", [col("source").asc_nulls_last()])
    schedules = array(
        *(lit([float(weight) for weight in schedule]) for schedule in cycle)
    )
    return indexed_sources.select(
        "source", schedules[col("total_before") % len(cycle)].alias("schedule")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled, and at which training positions.

    Documents are sampled whole, so a source's sampled word count is within half a document of its target.
    A null source is treated like any other. Documents without words and sources without a schedule are
    never sampled. Duplicate rows and rows with a null id count as separate documents. The result
    depends only on the rows and the seed, not on partitioning.

    Args:
        docs: Documents with `doc_id`, `text` and `source`.
        schedules: (source, schedule), an array of weights. A single weight is a constant schedule. Null
            and negative weights count as 0. If a source has several schedules, the greatest is used.
        budget: The number of words to sample, as a multiple of the total word count.
        max_epochs: Caps each target at this multiple of its source's size. The excess is redistributed.

    Returns:
        The documents with `size` in words, their source's `source_size` and `target`, `positions`
        with one entry for each time they are sampled, and `taken`, the resulting word count.
    """
    temp_cols = [
        make_unique_column_name(docs, base_name)
        for base_name in ("source", "size", "place", "stretch", "quota", "middle")
    ]
    source_col, size_col, hash_col, range_col, quota_col, midpoint_col = temp_cols
    # Split each source into ranges by the leading bits of the hash that orders its documents.
    range_bits = (
        _RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    hashed_docs = (
        docs.withColumns(
            {
                source_col: null_safe_key("source"),
                size_col: count_matches("text", WORD_PATTERN),
            }
        )
        .withColumn(hash_col, xxhash64(lit(seed), "doc_id", "text"))
        .withColumn(range_col, shiftright(hash_col, 64 - range_bits))
    )

    range_sizes = checkpoint(
        hashed_docs.groupBy(source_col, range_col)
        .agg(F.sum(size_col))
        .toDF("source", "stretch", "size")
    )
    source_sizes = range_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    quotas = (
        range_sizes.withColumn(
            "ahead", _exclusive_running_sum("size", ["source"], "stretch")
        )
        .join(
            _compute_source_targets(source_sizes, schedules, budget, max_epochs),
            "source",
        )
        .select(
            "source",
            "stretch",
            struct("ahead", "source_size", "target", "schedule", "areas"),
        )
        .toDF(source_col, range_col, quota_col)
    )

    quota = col(quota_col)
    word_count = col(size_col)
    joined_docs = hashed_docs.join(quotas, [source_col, range_col])
    joined_docs = joined_docs.withColumn(
        midpoint_col,
        quota.ahead
        + _exclusive_running_sum(size_col, [source_col, range_col], hash_col)
        + word_count / 2,
    )
    word_offsets = array(
        *(col(midpoint_col) + epoch * quota.source_size for epoch in range(max_epochs))
    )
    word_offsets = F.filter(
        word_offsets, lambda offset: (offset < quota.target) & (word_count > 0)
    )
    plan_columns = {
        "size": word_count,
        "source_size": quota.source_size,
        "target": quota.target,
        "taken": word_count * size(word_offsets),
        "positions": transform(
            word_offsets,
            lambda offset: _invert_schedule_cdf(
                offset / quota.target, quota.schedule, quota.areas
            ),
        ),
    }
    return joined_docs.withColumns(plan_columns).drop(*temp_cols)


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per sample, with `epoch` and `position`, range-sorted by position."""
    samples = plan.drop("epoch", "position").select(
        "*", posexplode("positions").alias("epoch", "position")
    )
    return samples.drop("positions").orderBy("position", "source", "doc_id")


def add_sequence_numbers(df: DataFrame) -> DataFrame:
    """Add a zero-based `sequence_no` in the order in which the rows of a Parquet table were written.

    Spark reads a sorted table's files in arbitrary order, so downstream steps need this to preserve
    the curriculum order. It is null if the rows weren't read directly from files.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn("sequence_no", lit(None).cast("long"))
    file_col = make_unique_column_name(df, "file")
    offset_col = make_unique_column_name(df, "earlier")
    df = df.withColumns(
        {file_col: metadata.file_path, "sequence_no": metadata.row_index}
    )
    file_offsets = total_before(
        df.groupBy(file_col).count(), "count", [file_col]
    ).select(file_col, col("total_before").alias(offset_col))
    joined_df = join_lookup(df, checkpoint(file_offsets), col(file_col))
    return joined_df.withColumn(
        "sequence_no", col("sequence_no") + col(offset_col)
    ).drop(file_col, offset_col)


def _compute_source_targets(
    source_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, schedule, areas and target: its budget share by area, capped by `max_epochs`."""
    deduped_schedules = schedules.groupBy(null_safe_key("source").alias("source")).agg(
        F.max("schedule").alias("schedule")
    )
    weights = transform(
        "schedule", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    constant_schedule = array_repeat(coalesce(get(weights, 0), lit(0.0)), 2)
    sources = checkpoint(
        source_sizes.join(deduped_schedules, "source", "left")
        .withColumn(
            "schedule", when(size(weights) > 1, weights).otherwise(constant_schedule)
        )
        .withColumn("areas", _integrate_schedule(col("schedule")))
    )

    weight = element_at("areas", -1)
    max_words = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        # Redistribute the excess from capped sources to the others, which may cap more of them.
        is_capped = weight * words_per_weight > max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight).cast("decimal(38,18)")),
        ).first()
        next_words_per_weight = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else -math.inf
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _integrate_schedule(schedule: Column) -> Column:
    """Return the cumulative integral of a schedule from 0 to each of its points."""
    num_segments = size(schedule) - 1
    trapezoids = transform(
        index_range(lit(0), num_segments),
        lambda i: (schedule[i] + schedule[i + 1]) / 2 / num_segments,
    )
    return array_prepend(prefix_scan(trapezoids, add), 0.0)


def _invert_schedule_cdf(fraction: Column, schedule: Column, areas: Column) -> Column:
    """Return the position at which a schedule reaches the given fraction of its total area."""
    num_segments = size(schedule) - 1
    target_area = fraction * areas[num_segments]

    def solve_in_segment(segment: Column) -> Column:
        remainder = (target_area - areas[segment]) * num_segments
        weight = schedule[segment]
        # Solve weight * t + slope * t^2 / 2 = remainder, in a form that also holds for zero slope.
        sqrt_discriminant = sqrt(
            greatest(
                weight * weight + 2 * (schedule[segment + 1] - weight) * remainder,
                lit(0.0),
            )
        )
        return (
            segment
            + coalesce(try_divide(2 * remainder, weight + sqrt_discriminant), lit(0.0))
        ) / num_segments

    return bind_once(
        least(size(F.filter(areas, lambda area: area <= target_area)), num_segments)
        - 1,
        solve_in_segment,
    )


def _exclusive_running_sum(
    value_col: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)
