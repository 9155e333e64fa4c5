"""Approximate ledger statistics computed from mergeable sketches, to avoid shuffling individual entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.text import uppercase_column
from tallyhouse.layout import CUSTOMER_FUNDS
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import MONEY
from tallyhouse.sources.scratch import checkpoint

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000
CARD_SKETCH_BITS = 14
FREQUENT_SHARE = 0.002

# A double guarantees 15 significant digits: 11 integer digits plus the four decimal places.
_EXACT_DOUBLE_LIMIT = 1e11


def amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate quantiles of absolute converted amounts by month and first-level subject.

    Each quantile is a value present in the data, with a relative rank error of at most about
    1 / `QUANTILE_ACCURACY`. Spark's sketch uses doubles, so if amounts are large enough to lose
    precision, a second pass recovers the exact decimal values.
    """
    amounts = ledger.dropna(subset="amount_converted").select(
        struct("period", "subject_l1").alias("kind"),
        F.abs("amount_converted").alias("size"),
    )
    amount_double = col("size").cast("double")
    sketch = percentile_approx(
        amount_double, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = checkpoint(
        amounts.groupBy("kind").agg(count("*").alias("entries"), sketch.alias("cuts"))
    )
    quantiles = {name: col("cuts")[i] for i, name in enumerate(QUANTILES)}

    if estimates.filter(array_max("cuts") >= _EXACT_DOUBLE_LIMIT).isEmpty():
        result = estimates.withColumns(
            {name: value.cast(MONEY) for name, value in quantiles.items()}
        )
    else:
        exact_amounts = (
            F.min(when(amount_double == value, col("size"))).alias(name)
            for name, value in quantiles.items()
        )
        result = (
            lookup(amounts, estimates, ["kind"], spread_by=["size"])
            .groupBy("kind", "entries")
            .agg(*exact_amounts)
        )
    return result.select("kind.*", "entries", *QUANTILES)


def distinct_cards(ledger: DataFrame) -> DataFrame:
    """Estimate the number of distinct customer cards per entity and month, with subtotals and a grand total.

    HyperLogLog sketches are built once per entity and month and then merged for the subtotals, in
    which `entity` or `period` is null. The typical error is below one percent.
    """
    sketches = (
        ledger.filter((col("subject_l1") == CUSTOMER_FUNDS) & (col("other_card") != ""))
        .groupBy(uppercase_column("entity"), "period")
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg("other_card", CARD_SKETCH_BITS).alias("sketch"),
        )
    )
    merged = sketches.cube("entity", "period").agg(
        F.sum("entries").alias("entries"), hll_union_agg("sketch").alias("sketch")
    )
    # Union each sketch with itself so that the estimate is deterministic regardless of input order.
    return merged.withColumn(
        "cards", hll_sketch_estimate(hll_union("sketch", "sketch"))
    ).drop("sketch")


def frequent_cards(ledger: DataFrame, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Return the cards that appear in at least `min_share` of all entries with a card, with exact counts.

    With map-side partial aggregation, even the most frequent card shuffles only one row per task.
    """
    card_entries = ledger.filter(col("other_card") != "")
    counts = card_entries.groupBy("other_card").agg(count("*").alias("entries"))
    counts = counts.withColumn(
        "total_entries", lit(card_entries.count()).cast("bigint")
    )
    return counts.filter(try_divide("entries", "total_entries") >= min_share)
