"""Tests for cross-polytope LSH nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.search.cross_polytope import CrossPolytopeTables, rotate
from tallyhouse.llm.search.neighbours import SearchOptions, nearest_neighbours
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support.compare import collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def compute_recall(neighbours_df, vectors):
    """Validate ranks and scores, then return recall@5 with every 50th vector as a query."""
    rows, hits = collect_rows(neighbours_df), 0
    query_ids = range(0, len(vectors), 50)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    for query_id in query_ids:
        similarities = units(vectors) @ units(vectors[query_id])
        similarities[query_id] = -2
        neighbour_ids, scores = zip(*(row[2:] for row in rows if row[0] == query_id))
        assert scores == pytest.approx(
            similarities[list(neighbour_ids)], abs=1e-14
        ) and list(scores) == sorted(scores, reverse=True)
        hits += len(
            set(neighbour_ids)
            & set(np.argsort(-similarities.round(13), kind="stable")[:5])
        )
    return hits / len(rows)


def test_pseudo_rotation_preserves_inner_products():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(32, 5))
    rotated = rotate(vectors, rng.choice([-1.0, 1.0], (3, 32, 1)))
    assert rotated.T @ rotated == pytest.approx(vectors.T @ vectors)


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    tables = CrossPolytopeTables(dimensions=6, bits=7, tables=3, seed=0)
    vectors = units(np.random.default_rng(0).normal(size=(20, 6)))
    all_probes = tables.probes(vectors, tables.buckets)
    assert (all_probes[:, :, :1] == tables.probes(vectors, 1)).all()
    assert (np.sort(all_probes.reshape(20, -1)) == np.arange(3 * 128)).all()


def test_recall_on_sample(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    neighbours_df = queries.embedding_neighbours(spark, sample_dir)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(neighbours_df, np.array([row["embedding"] for row in rows]))
        >= 0.9
    )


def test_recall_generalizes_beyond_tuning_queries_with_skewed_buckets(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9000, 24))
    vectors[::3] = vectors[0] + 0.01 * rng.normal(size=(3000, 24))
    vectors[::30] = vectors[0]
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    options = SearchOptions(tuning_queries=50, tile_rows=500)
    assert (
        compute_recall(
            nearest_neighbours(
                embeddings_df, embeddings_df.filter("vec_id % 50 = 0"), 5, options
            ),
            vectors,
        )
        >= 0.9
    )


def test_handles_edge_case_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (4, [3.0, 4.0]),
        (3, [3.0, 4.0]),
        (2, [1e300]),
        (1, [-1e-300, 0.0, 0.0]),
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert collect_rows(neighbours_df) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 0.6),
        (0, 3, 4, 0.6),
        (0, 4, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    neighbours_df = nearest_neighbours(embeddings_df, embeddings_df, 5)
    assert (neighbours_df.columns, neighbours_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
