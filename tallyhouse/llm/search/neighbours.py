"""Approximate nearest-neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Every vector is assigned to one bucket per table, and every query to the buckets it probes. Consecutive
buckets are grouped into cells, the shuffle key for both sides. Within a cell, each query is scored
exactly against the vectors in its probed buckets, and only its top candidates are emitted.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tallyhouse.llm.common.arrays import build_list_array, sizes_to_offsets
from tallyhouse.llm.common.frames import join_lookup
from tallyhouse.llm.search.cross_polytope import CrossPolytopeTables
from tallyhouse.llm.search.vectors import (
    Vectors,
    select_candidate_rows,
    rerank,
    row_slices,
)
from tallyhouse.sources.scratch import ScratchDir, checkpoint

_BUCKETS_PER_CELL = 32
_PILOT_SAMPLE_MODULUS = 16
_PAIRS_SCHEMA = "query_id long, vec_id long, score double"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchOptions:
    """Options for building and searching the index.

    Attributes:
        recall: The target fraction of true neighbours to find, used to tune the number of probes.
        tuning_queries: The number of queries run by brute force against all rows as ground truth for tuning.
        tables: The number of hash tables. More tables need fewer candidates, but each adds a copy of the vectors.
        bucket_rows: The mean bucket size. The number of buckets grows with the number of vectors.
        tile_rows: A cell with more vectors or queries than this is split into tiles of that size.
    """

    recall: float = 0.96
    tuning_queries: int = 200
    tables: int = 4
    bucket_rows: int = 16
    tile_rows: int = 2048
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate k nearest vectors, excluding its own id.

    Both inputs have `vec_id` and `embedding`. The score is the cosine similarity of the original vectors
    in double precision, and ties go to the smaller vec_id. A query whose buckets hold fewer than k vectors
    is retried with more probes, so it gets k rows whenever that many exist.

    A row is ignored if its id or vector is null, or the vector is empty, zero, or has a null or
    non-finite component. Short vectors are zero-padded. Rows with the same id are treated as one query or
    one neighbour, with the maximum score across them.
    """
    items = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_items, max_item_dim = items.agg(count("*"), F.max(size("vector"))).first()
    max_query_dim = queries.agg(F.max(size("vector"))).first()[0]
    if not n_items or not max_query_dim:
        return _rank_top_k(vectors.sparkSession.createDataFrame([], _PAIRS_SCHEMA), k)

    bits = max(1, round(math.log2(n_items / options.bucket_rows)))
    tables = CrossPolytopeTables(
        max(max_item_dim, max_query_dim), bits, options.tables, options.seed
    )
    n_probes = _tune_probe_count(items, queries, tables, k, options)
    log.info(
        "probing %d of %d buckets in each of %d tables",
        n_probes,
        tables.buckets,
        tables.tables,
    )

    with ScratchDir(vectors.sparkSession) as scratch:
        index = scratch.save(_assign_cells(items, tables, 1, contenders_for=k))
        results = []
        while True:
            query_probes = scratch.save(_assign_cells(queries, tables, n_probes))
            top_k = scratch.save(
                _search_index(
                    index,
                    query_probes,
                    tables.dimensions,
                    k,
                    options.tile_rows,
                    scratch,
                )
            )
            completed_ids = top_k.filter(col("rank") == k).select(
                col("query_id").alias("id")
            )
            queries = query_probes.select("id", "vector").join(
                completed_ids, "id", "anti"
            )
            if n_probes == tables.buckets or queries.isEmpty():
                return checkpoint(reduce(DataFrame.union, results, top_k))
            results.append(
                top_k.join(completed_ids.toDF("query_id"), "query_id", "semi")
            )
            n_probes = min(8 * n_probes, tables.buckets)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    return df.filter(
        col("id").isNotNull()
        & is_finite
        & exists("vector", lambda component: component != 0)
    )


def _assign_cells(
    df: DataFrame,
    tables: CrossPolytopeTables,
    n_probes: int,
    contenders_for: int | None = None,
) -> DataFrame:
    """Add a `places` column listing the cells each vector probes, with a bitmask of the probed buckets in each.

    If `contenders_for` is set to k, duplicate vectors within a batch are pruned to those that could
    appear in a top-k result.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if contenders_for:
                batch = batch.take(
                    select_candidate_rows(
                        Vectors.of(batch, tables.dimensions), contenders_for
                    )
                )
            for chunk in (
                batch[rows] for rows in row_slices(len(batch), tables.cost_of(n_probes))
            ):
                buckets = tables.probes(
                    Vectors.of(chunk, tables.dimensions).units, n_probes
                )
                cells, bit_positions = np.divmod(
                    np.sort(buckets.reshape(len(chunk), -1)), _BUCKETS_PER_CELL
                )
                is_new_cell = np.diff(cells, prepend=-1) != 0
                masks = np.bitwise_or.reduceat(
                    1 << bit_positions.ravel(), np.flatnonzero(is_new_cell)
                )
                cell_masks = pa.StructArray.from_arrays(
                    [cells[is_new_cell], masks], ["cell", "mask"]
                )
                yield chunk.append_column(
                    "places",
                    build_list_array(
                        sizes_to_offsets(is_new_cell.sum(axis=1)), cell_masks
                    ),
                )

    return df.mapInArrow(
        hash_batches,
        f"{df.schema.toDDL()}, places array<struct<cell: long, mask: long>>",
    )


def _search_index(
    index: DataFrame,
    query_probes: DataFrame,
    dimensions: int,
    k: int,
    tile_rows: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each query's top k neighbours among the vectors in its probed buckets.

    A query probes more cells as the index grows, and each would emit k rows for it. To limit this, a pilot
    search runs on a small sample of cells first. A query's k-th score there (`floor`) is a lower bound on
    its final neighbours' scores, so the full search emits only the few candidates that meet it.
    """

    def explode_cells(df: DataFrame) -> DataFrame:
        return df.select("*", inline("places")).drop("places")

    search_cells = partial(
        _top_k_in_cells,
        dimensions=dimensions,
        k=k,
        tile_rows=tile_rows,
        scratch=scratch,
    )
    is_pilot_cell = pmod(xxhash64("cell"), lit(_PILOT_SAMPLE_MODULUS)) == 0
    pilot_queries = (
        explode_cells(query_probes)
        .filter(is_pilot_cell)
        .withColumn("floor", lit(None).cast("double"))
    )
    min_scores = search_cells(
        explode_cells(index).filter(is_pilot_cell), pilot_queries
    ).filter(col("rank") == k)
    min_scores = scratch.save(
        min_scores.select("query_id", col("score").alias("floor"))
    )
    return search_cells(
        explode_cells(index),
        explode_cells(join_lookup(query_probes, min_scores, col("id"))),
    )


def _top_k_in_cells(
    members: DataFrame,
    visitors: DataFrame,
    dimensions: int,
    k: int,
    tile_rows: int,
    scratch: ScratchDir,
) -> DataFrame:
    sides = {"item": members, "query": visitors}
    n_blocks = ceil(count("*") / tile_rows)
    counts = [
        df.groupBy("cell").agg(n_blocks.alias(f"{side}_blocks"))
        for side, df in sides.items()
    ]
    block_counts = scratch.save(counts[0].join(counts[1], "cell"))

    def group_by_tile(side: str, other_side: str) -> GroupedData:
        df = join_lookup(
            sides[side], block_counts, col("cell"), "inner", spread_by=col("id")
        )
        df = df.withColumn(
            f"{side}_block", pmod(xxhash64("id", "vector"), col(f"{side}_blocks"))
        )
        df = df.withColumn(
            f"{other_side}_block",
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
        )
        return df.drop("item_blocks", "query_blocks").groupBy(
            "cell", "item_block", "query_block"
        )

    def score_tile(item_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        batches = [_pairs(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if item_rows and query_rows:
            items = Vectors.of(item_rows, dimensions)
            queries = Vectors.of(query_rows, dimensions)
            item_masks = item_rows["mask"].to_numpy()
            query_masks = query_rows["mask"].to_numpy()
            min_scores = query_rows["floor"].fill_null(-math.inf).to_numpy()[:, None]
            for rows in row_slices(len(query_rows), len(item_rows)):
                query_chunk = queries[rows]
                cosines = _bucket_cosines(
                    query_chunk, query_masks[rows], items, item_masks
                )
                query_idx, item_idx, scores = rerank(
                    query_chunk, items, cosines, k, min_scores[rows]
                )
                batches.append(
                    _pairs(query_chunk.ids[query_idx], items.ids[item_idx], scores)
                )
        return pa.Table.from_batches(batches)

    pairs = (
        group_by_tile("item", "query")
        .cogroup(group_by_tile("query", "item"))
        .applyInArrow(score_tile, _PAIRS_SCHEMA)
    )
    return _rank_top_k(
        pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k
    )


def _bucket_cosines(
    queries: Vectors, query_masks: np.ndarray, items: Vectors, item_masks: np.ndarray
) -> np.ndarray:
    """Return the query-by-item cosine similarity matrix, with -inf for items outside a query's probed buckets."""
    cosines = np.full((len(query_masks), len(item_masks)), -np.inf)
    unit_queries = queries.units
    unit_items = items.units
    for bucket_mask in np.unique(item_masks):
        query_idx = np.flatnonzero(query_masks & bucket_mask)
        item_idx = np.flatnonzero(item_masks == bucket_mask)
        cosines[query_idx[:, None], item_idx] = (
            unit_queries[query_idx] @ unit_items[item_idx].T
        )
    return cosines


def _tune_probe_count(
    items: DataFrame,
    queries: DataFrame,
    tables: CrossPolytopeTables,
    k: int,
    options: SearchOptions,
) -> int:
    """Return the minimum number of probes per table that meets the target recall on a bounded sample of queries."""
    sample = (
        queries.orderBy(xxhash64("id", "vector"))
        .limit(options.tuning_queries)
        .toArrow()
    )
    sample = Vectors.of(sample, tables.dimensions)

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = Vectors.of(batch, tables.dimensions)
            vectors = vectors[select_candidate_rows(vectors, k)]
            query_idx, item_idx, scores = rerank(
                sample, vectors, sample.units @ vectors.units.T, k
            )
            if len(item_idx):
                buckets = build_list_array(
                    np.arange(len(item_idx) + 1) * tables.tables,
                    tables.probes(vectors[item_idx].units, 1).ravel(),
                )
                yield _pairs(query_idx, vectors.ids[item_idx], scores).append_column(
                    "homes", buckets
                )

    ground_truth = _rank_top_k(
        items.mapInArrow(search_exact, f"{_PAIRS_SCHEMA}, homes array<long>"), k
    ).collect()
    target_hits = math.ceil(options.recall * len(ground_truth))
    probes_needed = []
    probe_limit = 1
    missed = {}
    for row in ground_truth:
        missed.setdefault(row.query_id, []).append(np.array(row.homes)[:, None])
    while len(probes_needed) < target_hits:
        probe_limit = min(4 * probe_limit, tables.buckets)
        for query_idx, neighbours in missed.items():
            if neighbours:
                probe_sequence = tables.probes(
                    sample[query_idx : query_idx + 1].units, probe_limit
                )[0]
                hits = [
                    (probe_sequence == buckets).any(axis=0) for buckets in neighbours
                ]
                probes_needed += [int(hit.argmax()) + 1 for hit in hits if hit.any()]
                missed[query_idx] = [
                    buckets for buckets, hit in zip(neighbours, hits) if not hit.any()
                ]
    return sorted(probes_needed)[target_hits - 1] if target_hits else tables.buckets


def _pairs(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"query_id": query_ids, "vec_id": vec_ids, "score": scores})


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), *pairs.columns[1:]).filter(
        col("rank") <= k
    )
