"""Tests that compare the shared operators with plain Python on inputs that are hard to parallelize."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, spark_partition_id

from tallyhouse.operators.graphs import (
    EDGES_PER_TASK,
    connected_components,
    strong_components,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sequences import ROWS_PER_BLOCK, repeat_rows, total_before
from tallyhouse.sources.scratch import ScratchDir
from tests.support.compare import get_physical_plan, collect_rows, collect_values
from tests.support.tables import make_df


def compute_max_partition_fraction(df):
    partition_sizes = collect_values(
        df.select(spark_partition_id().alias("task")).groupBy("task").count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


def make_edges_df(spark, edges):
    return make_df(
        spark,
        {"src": "int", "dst": "int"},
        ({"src": src, "dst": dst} for src, dst in edges),
    )


def collect_multi_node_components(components_df):
    nodes_by_component = defaultdict(set)
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    return {frozenset(nodes) for nodes in nodes_by_component.values() if len(nodes) > 1}


@pytest.fixture
def saved_tables(monkeypatch):
    """Record each intermediate table written so tests can count iterations."""
    tables, original_save = [], ScratchDir.save

    def save_and_record(scratch_dir, df):
        tables.append(original_save(scratch_dir, df))
        return tables[-1]

    monkeypatch.setattr(ScratchDir, "save", save_and_record)
    return tables


@pytest.fixture
def hot_rows(spark):
    keys = [*["hot"] * 997, "cold", "unlisted", None]
    rows = (
        {"key": key, "day": date(2022, 1, 1) + timedelta(days=n % 150)}
        for n, key in enumerate(keys)
    )
    return make_df(spark, {"key": "string", "day": "date"}, rows)


@pytest.fixture
def lookup_table(spark):
    keys = ["hot", "hot", "cold", "unused", None]
    return make_df(
        spark,
        {"key": "string", "value": "int"},
        ({"key": key, "value": n} for n, key in enumerate(keys)),
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(("limit", "is_broadcast"), [("10m", True), ("1b", False)])
def test_lookup_matches_plain_join_with_and_without_broadcast(
    hot_rows, lookup_table, settings, how, limit, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    joined_df = lookup(hot_rows, lookup_table, ["key"], how)
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert collect_rows(joined_df) == collect_rows(
        hot_rows.join(lookup_table, "key", how)
    )


def test_lookup_distributes_hot_key_across_partitions(
    hot_rows, lookup_table, as_if_large
):
    assert (
        compute_max_partition_fraction(hot_rows.join(lookup_table, "key", "left"))
        > 0.99
    )
    assert (
        compute_max_partition_fraction(lookup(hot_rows, lookup_table, ["key"])) < 0.35
    )


@pytest.mark.parametrize("partition_by", [[], ["month"]])
def test_running_totals_are_exact_and_evenly_partitioned(
    spark, as_if_large, partition_by
):
    rng = Random(0)
    rows = [
        {"month": rng.choice([1, 1, 1, 2]), "place": n, "value": rng.randint(-5, 99)}
        for n in range(4000)
    ]
    expected = {}
    for month in [1, 2] if partition_by else [None]:
        values = {
            row["place"]: row["value"]
            for row in reversed(rows)
            if month in (None, row["month"])
        }
        expected.update(zip(values, accumulate(values.values(), initial=0)))

    result_df = total_before(
        make_df(spark, dict.fromkeys(rows[0], "int"), rows),
        "value",
        [desc("place")],
        partition_by,
    )

    assert dict(collect_rows(result_df, "place", "total_before")) == expected
    assert compute_max_partition_fraction(result_df) < 0.2


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts = {
        "none": 0,
        "one": 1,
        "one block": ROWS_PER_BLOCK,
        "huge": 50 * ROWS_PER_BLOCK + 1,
    }
    input_df = make_df(
        spark,
        {"name": "string", "n": "bigint"},
        ({"name": name, "n": n} for name, n in counts.items()),
    )
    repeated_df = repeat_rows(input_df, "n")
    summary_df = repeated_df.groupBy("name").agg(
        count("*"), count_distinct("copy_no"), F.max("copy_no")
    )
    assert collect_rows(summary_df) == sorted(
        (name, n, n, n) for name, n in counts.items() if n
    )
    assert compute_max_partition_fraction(repeated_df) < 0.3


def test_connected_components_converge_quickly_on_long_chain_and_star(
    spark, saved_tables
):
    chain = [(n, n + 1) for n in range(2000)]
    star = [(n, 9000) for n in range(3000, 6000)]
    components_df = connected_components(
        make_edges_df(spark, [*chain, *star, (7000, 7001), (7001, 7000), (8000, 8000)])
    )
    assert collect_multi_node_components(components_df) == set(
        map(frozenset, [range(2001), [*range(3000, 6000), 9000], [7000, 7001]])
    )
    assert len(saved_tables) < 40


def test_strong_components_converge_quickly_on_long_cycle(spark, saved_tables):
    cycle = [(n, (n + 1) % 500) for n in range(500)]
    tail = [(n, n + 1) for n in range(499, 700)]
    assert collect_multi_node_components(
        strong_components(make_edges_df(spark, cycle + tail))
    ) == {frozenset(range(500))}
    assert len(saved_tables) < 40


@pytest.mark.parametrize("edges_per_task", [0, 4, EDGES_PER_TASK])
def test_strong_components_equal_mutual_reachability(spark, edges_per_task):
    rng = Random(edges_per_task)
    edges = [
        (node, node + rng.choice([-2, -1, 0, 1, 1, 3]))
        for node in rng.choices(range(60), k=130)
    ]
    reachable_pairs = set(edges)
    while (
        new_pairs := {(a, d) for a, b in reachable_pairs for c, d in edges if b == c}
        - reachable_pairs
    ):
        reachable_pairs |= new_pairs
    expected_components = {
        frozenset(
            b
            for start, b in reachable_pairs
            if start == a and (b, a) in reachable_pairs
        )
        for a, _ in edges
    }

    actual_components = collect_multi_node_components(
        strong_components(make_edges_df(spark, edges), edges_per_task)
    )

    assert actual_components == {
        component for component in expected_components if len(component) > 1
    }
    assert len(actual_components) > 3
