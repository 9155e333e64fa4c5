"""Exact cosine similarity between vectors within a single task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.common.arrays import unpack_list_array, rank_in_run

# Rounding in matrix products is not consistent across positions, so all near ties are rescored.
_ROUNDING_TOLERANCE = 1e-12
_MAX_ELEMENTS_PER_SLICE = 2**21


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors: ids, double-precision components and Euclidean norms."""

    ids: np.ndarray
    components: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, dimensions: int) -> Vectors:
        """Build from the `id` and `vector` columns, zero-padding short vectors."""
        column = batch["vector"]
        offsets, values = unpack_list_array(
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        components = np.zeros((len(column), dimensions))
        components[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
        # Scaling by a power of two preserves cosine similarity and keeps the squares from overflowing.
        components = np.ldexp(
            components, -np.frexp(np.abs(components).max(axis=1))[1][:, None]
        )
        return cls(
            batch["id"].to_numpy(),
            components,
            np.sqrt((components * components).sum(axis=1)),
        )

    def __getitem__(self, rows: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.components[rows], self.lengths[rows])

    @property
    def units(self) -> np.ndarray:
        """The vectors normalized to unit length."""
        return self.components / self.lengths[:, None]


def row_slices(n_rows: int, elements_per_row: int) -> list[slice]:
    """Split `n_rows` rows into slices small enough to process in memory."""
    step = max(1, _MAX_ELEMENTS_PER_SLICE // max(1, elements_per_row))
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def select_candidate_rows(vectors: Vectors, k: int) -> np.ndarray:
    """Return indices of rows that can be in a query's top k, keeping the k + 1 smallest ids per distinct vector."""
    as_bytes = vectors.components.view(f"V{vectors.components.strides[0]}").ravel()
    _, group_ids = np.unique(as_bytes, return_inverse=True)
    (group_ids, _), row_idx = np.unique(
        np.stack([group_ids, vectors.ids]), axis=1, return_index=True
    )
    return np.sort(row_idx[rank_in_run(group_ids) <= k])


def rerank(
    queries: Vectors,
    items: Vectors,
    approx_scores: np.ndarray,
    k: int,
    min_scores: np.ndarray | float = -np.inf,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, item index, exact cosine) for each query's top k candidates that meet its minimum score.

    `approx_scores` holds the cosines from a matrix product, with -inf for items that are not candidates.
    Self-matches are excluded and ties go to the smaller id. If there are duplicate ids, enough rows are
    returned to cover k distinct ids.
    """
    approx_scores[queries.ids[:, None] == items.ids] = -np.inf
    limit = min(len(items.ids), k + len(items.ids) - len(np.unique(items.ids)))
    thresholds = np.maximum(
        np.partition(approx_scores, -limit, axis=1)[:, -limit, None], min_scores
    )
    query_idx, item_idx = np.nonzero(
        (approx_scores >= thresholds - _ROUNDING_TOLERANCE) & np.isfinite(approx_scores)
    )

    scores = np.empty(len(query_idx))
    for pairs in row_slices(len(query_idx), items.components.shape[1]):
        left = queries[query_idx[pairs]]
        right = items[item_idx[pairs]]
        scores[pairs] = (left.components * right.components).sum(axis=1) / (
            left.lengths * right.lengths
        )
    order = np.lexsort((items.ids[item_idx], -scores, query_idx))
    top_idx = order[rank_in_run(query_idx[order]) < limit]
    return query_idx[top_idx], item_idx[top_idx], scores[top_idx]
