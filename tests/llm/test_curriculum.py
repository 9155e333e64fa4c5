"""Tests for curriculum mixing with per-source weight schedules."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import plan_default_curriculum
from tallyhouse.llm.curriculum import (
    assign_schedules_round_robin,
    add_sequence_numbers,
    plan_curriculum,
    build_training_order,
)
from tallyhouse.llm.definitions import load_sql_statement
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support.compare import (
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
)


def make_uniform_documents(spark, counts_by_source):
    """Build a DataFrame with the given number of ten-word documents per source."""
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return spark.createDataFrame(
        [(doc_id, "w " * 10, "en", source) for doc_id, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


def make_schedules_df(spark, schedules_by_source):
    return spark.createDataFrame(
        list(schedules_by_source.items()), "source string, schedule array<double>"
    )


def test_sample_mix_meets_source_targets(spark, sample_dir):
    mix_df = queries.curriculum_mix(spark, sample_dir)
    assert "Python" not in get_physical_plan(
        mix_df
    ) and "Arrow" not in get_physical_plan(mix_df)
    targets_df = mix_df.select("doc_id", "size", "source_size", "target")
    assert_matches_sql(
        targets_df, connect_duckdb(sample_dir), load_sql_statement("mix_targets")
    )

    rows = mix_df.collect()
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )


def test_training_order_follows_schedules_at_every_position(spark, tmp_path):
    schedules = {"fading": [3.0, 0.0], "late": [0.0, 0.0, 4.0, 1.0], None: [1.0]}
    docs_df = make_uniform_documents(spark, {"fading": 300, "late": 200, None: 400})
    ordered_df = build_training_order(
        plan_curriculum(
            docs_df, make_schedules_df(spark, schedules), budget=1.0, max_epochs=2
        )
    )
    ordered_df.write.option("maxRecordsPerFile", 100).parquet(str(tmp_path / "mix"))
    rows = [
        row
        for file in sorted(Path(tmp_path).glob("mix/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert [row["position"] for row in rows] == sorted(row["position"] for row in rows)

    grid = np.linspace(0, 1, 30_001)
    for source, schedule in schedules.items():
        cumulative_weights = np.cumsum(
            np.interp(grid, np.linspace(0, 1, len(schedule)), schedule)
        )
        source_rows = [row for row in rows if row["source"] == source]
        scheduled_words = np.interp(
            [row["position"] for row in source_rows],
            grid,
            cumulative_weights / cumulative_weights[-1] * source_rows[0]["target"],
        )
        assert scheduled_words == pytest.approx(
            10 * np.arange(len(source_rows)) + 5, abs=0.5
        )
        assert [row["epoch"] for row in source_rows] == sorted(
            row["epoch"] for row in source_rows
        )

    numbered_df = add_sequence_numbers(spark.read.parquet(str(tmp_path / "mix")))
    assert collect_rows(numbered_df, "sequence_no", "doc_id") == [
        (i, row["doc_id"]) for i, row in enumerate(rows)
    ]
    assert set(collect_rows(add_sequence_numbers(docs_df), "sequence_no")) == {(None,)}


def test_redistributes_excess_budget_and_excludes_zero_weight_sources(spark):
    docs_df = make_uniform_documents(
        spark, {"a": 1, "b": 20, "c": 70, "zero": 3, "empty": 3, "unlisted": 3}
    )
    schedules_df = make_schedules_df(
        spark, {"a": [8.0], "b": [1.0], "c": [1.0], "zero": [None, -1.0], "empty": []}
    )
    zero_targets = {"zero": 0, "empty": 0, "unlisted": 0}
    for budget, expected in (
        (1.0, {"a": 20, "b": 400, "c": 580}),
        (9.0, {"a": 20, "b": 400, "c": 1400}),
    ):
        plan_df = plan_curriculum(docs_df, schedules_df, budget, max_epochs=2)
        assert dict(collect_rows(plan_df, "source", "target")) == pytest.approx(
            expected | zero_targets
        )


def test_assigns_schedules_in_code_point_order_with_nulls_last(spark):
    docs_df = make_uniform_documents(
        spark, {None: 1, "😀": 1, "\uffff": 1, "a": 2, "B": 1, "": 1}
    )
    assignments = dict(
        assign_schedules_round_robin(docs_df, [[5], [2], [1], [7]]).collect()
    )
    assert assignments == {
        "": [5],
        "B": [2],
        "a": [1],
        "\uffff": [7],
        "😀": [5],
        None: [2],
    }


def test_plan_is_independent_of_partitioning_with_edge_cases_and_duplicates(
    spark, settings
):
    rows = [
        (i % 7 or None, text, None, "abc"[i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = spark.createDataFrame(
        [*rows, *rows, (99, "long " * 100_000, None, None)], DOCUMENTS_SCHEMA
    )
    columns = ("doc_id", "size", "target", "taken", "positions")
    plan_rows = collect_rows(plan_default_curriculum(docs_df), *columns)
    assert len(plan_rows) == 2 * len(rows) + 1
    assert Counter(taken for _, size, _, taken, _ in plan_rows if not size) == {0: 8}

    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert (
        collect_rows(
            plan_default_curriculum(with_conflicting_columns(docs_df).repartition(5)),
            *columns,
        )
        == plan_rows
    )
    assert plan_default_curriculum(documents(spark, [])).collect() == []
    assert collect_rows(
        plan_default_curriculum(documents(spark, [None])), "target", "taken"
    ) == [(0.0, 0)]
