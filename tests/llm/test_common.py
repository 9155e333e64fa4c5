"""Tests for the helpers shared by the corpus operators."""

import math
from itertools import accumulate
from operator import add

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyhouse.llm.common import frames
from tallyhouse.llm.common.beta import beta_cdf, beta_quantile, binomial_cdf
from tallyhouse.llm.common.columns import prefix_scan
from tallyhouse.llm.common.labels import resolve_label_conflicts
from tests.support.compare import get_physical_plan, collect_rows


def test_binomial_cdf_matches_exact_values(spark):
    def reference_cdf(successes, trials):
        return (
            sum(math.comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1))
            / 20**trials
        )

    cases = [
        (0, 0),
        (0, 1),
        (0, 200),
        (3, 200),
        (10, 200),
        (30, 200),
        (200, 200),
        (900, 20_000),
        (1000, 20_000),
    ]
    df = spark.createDataFrame(cases, "hits long, trials long")
    actual = df.select(binomial_cdf(col("hits"), col("trials"), 0.05)).collect()
    assert [cdf for (cdf,) in actual] == pytest.approx(
        [reference_cdf(*case) for case in cases], rel=1e-8
    )


def test_beta_cdf_and_quantile_match_closed_forms(spark):
    result = spark.range(1).select(
        beta_cdf(lit(0.2), lit(0.5), lit(0.5)),
        beta_quantile(0.05, lit(0.3), lit(1.0)),
        beta_quantile(0.5, lit(3e7), lit(7e7)),
    )
    assert result.first() == pytest.approx(
        [2 / math.pi * math.asin(0.2**0.5), 0.05 ** (1 / 0.3), 0.3], abs=1e-8
    )


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(20)]
    totals = spark.createDataFrame(zip(arrays), "values array<int>").select(
        prefix_scan(col("values"), add)
    )
    assert [row[0] for row in totals.collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_join_lookup_salts_skewed_key_above_broadcast_threshold(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") % 3 > 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(8000).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )
    expected = collect_rows(
        skewed_df.join(lookup_df, "key", "left"), "id", "key", "name"
    )
    assert "Broadcast" in get_physical_plan(
        frames.join_lookup(skewed_df, lookup_df, col("key"))
    )

    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)
    joined = frames.join_lookup(skewed_df, lookup_df, col("key"), spread_by=col("id"))
    assert (
        "SortMergeJoin" in get_physical_plan(joined)
        and collect_rows(joined) == expected
    )
    assert (
        len(
            {
                row[1]
                for row in joined.select("key", spark_partition_id()).collect()
                if row.key == 0
            }
        )
        > 2
    )


def test_label_conflicts_resolve_to_worst_label(spark):
    rows = [
        (1, 1, 0),
        (1, 0, 1),
        (2, None, 0),
        (3, 1, None),
        (3, 1, None),
        (None, 1, 0),
    ]
    labels = resolve_label_conflicts(
        spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    )
    assert collect_rows(labels) == [(1, False, True), (2, None, False), (3, True, None)]
