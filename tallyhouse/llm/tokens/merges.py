"""Vectorized BPE merging over batches of words, using contiguous token and rank arrays."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.common.arrays import sizes_to_offsets

# Scanning is quadratic in word length, so longer words use a min-heap of merge ranks.
SHORT_WORD_THRESHOLD = 96


class MergeTable:
    """BPE merge rules, given in rank order as (left ID, right ID, merged ID) tuples."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._none = len(merges)
        self._merged = np.array([merged for _, _, merged in merges], np.int32)
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        pair_keys = sorted(self._rank_of)
        self._pairs = np.array([*pair_keys, np.iinfo(np.int64).max])
        self._pair_ranks = np.array(
            [*map(self._rank_of.get, pair_keys), self._none], np.int32
        )

    def apply(
        self, offsets: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to each word's per-character IDs and return the new (offsets, ids).

        Within a word, the lowest-ranked pair merges first. Ties go to the leftmost pair.
        """
        lengths = np.diff(offsets)
        ids = np.full(len(symbols), -1, np.int32)
        token_counts = np.zeros(len(lengths), np.int64)
        for i in np.flatnonzero(lengths > SHORT_WORD_THRESHOLD):
            merged_ids = self._merge_long(symbols[offsets[i] : offsets[i + 1]].tolist())
            ids[offsets[i] : offsets[i] + len(merged_ids)], token_counts[i] = (
                merged_ids,
                len(merged_ids),
            )

        # Words with the same token count form a matrix. Each iteration merges one pair per row, and
        # words whose initial length equals the reduced width are added in the next iteration.
        max_width = int(lengths[lengths <= SHORT_WORD_THRESHOLD].max(initial=1))
        word_ids = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_word_ids = np.flatnonzero(lengths == width)
            char_ids = symbols[offsets[new_word_ids, None] + np.arange(width)]
            word_ids = np.concatenate([word_ids, new_word_ids])
            tokens = np.concatenate([tokens, char_ids])
            ranks = np.concatenate(
                [ranks, self._ranks(char_ids[:, :-1], char_ids[:, 1:])]
            )

            done = ranks.min(axis=1, initial=self._none) == self._none
            (
                ids[offsets[word_ids[done], None] + np.arange(width)],
                token_counts[word_ids[done]],
            ) = (tokens[done], width)
            if width > 1:
                word_ids, (tokens, ranks) = word_ids[~done], self._merge_lowest(
                    tokens[~done], ranks[~done]
                )
        return sizes_to_offsets(token_counts), ids[ids >= 0]

    def _merge_lowest(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row and recompute the ranks of the adjacent pairs."""
        n_rows, n_pairs = ranks.shape
        rows = np.arange(n_rows)
        merge_pos = ranks.argmin(axis=1)
        merged_ids = self._merged[ranks[rows, merge_pos]]
        is_before_merge = np.arange(n_pairs) < merge_pos[:, None]
        tokens = np.where(is_before_merge, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        tokens[rows, merge_pos] = merged_ids
        for adjacent_pos, in_bounds in (
            (merge_pos - 1, merge_pos > 0),
            (merge_pos, merge_pos < n_pairs - 1),
        ):
            row = rows[in_bounds]
            col = adjacent_pos[in_bounds]
            ranks[row, col] = self._ranks(tokens[row, col], tokens[row, col + 1])
        return tokens, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self._none
        )

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Merge one word of any length using a heap. Deleted tokens are set to -1, which matches no pair."""
        end = len(tokens)
        tokens.append(-1)
        next_pos = [*range(1, end + 1), end]
        prev_pos = [end, *range(end)]

        def get_pair_rank(pos: int) -> int | None:
            return self._rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(end)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                deleted_pos = next_pos[pos]
                tokens[pos], tokens[deleted_pos] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[deleted_pos]] = (
                    next_pos[deleted_pos],
                    pos,
                )
                for adjacent_pos in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(adjacent_pos)) is not None:
                        heapq.heappush(heap, (rank, adjacent_pos))
        return [token for token in tokens if token >= 0]
