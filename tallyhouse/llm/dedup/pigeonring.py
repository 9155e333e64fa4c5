"""Find 64-bit fingerprints within a small Hamming distance, using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
then the ring has a start from which every chain of l consecutive segments differs in at most
l * d / m bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).
With m = d + 1, these distance budgets are 0, 1, 2, ... bits.

The first segments of each chain become bucket keys, so only fingerprints that can satisfy those budgets
are compared. The longer chains then prune a bucket's candidates, and the rest get the full Hamming check.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.common.frames import join_lookup
from tallyhouse.llm.dedup.components import UnionFind, components
from tallyhouse.sources.scratch import ScratchDir

FINGERPRINT_BITS = 64
BUCKET_ROWS = 512

_PARTS_PER_SEGMENT = 4
_ROWS_PER_CALL = 4096
_RANDOM_COLLISION_BUCKET_ROWS = 64


@dataclass(frozen=True)
class PigeonRing:
    """The segment layout and distance budgets for a Hamming distance of at most `max_distance`."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < FINGERPRINT_BITS // _PARTS_PER_SEGMENT:
            raise ValueError(
                f"the distance must lie between 0 and {FINGERPRINT_BITS // _PARTS_PER_SEGMENT - 1} bits"
            )

    @property
    def segments(self) -> int:
        """The number of segments in the ring."""
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.max_distance // self.segments

    def chain_parts(self, start: int, length: int) -> list[int]:
        """Return the bit masks of the parts (sub-segments) that make up a chain, in order."""
        num_parts = self.segments * _PARTS_PER_SEGMENT
        part_indices = (
            (start * _PARTS_PER_SEGMENT + offset) % num_parts
            for offset in range(length * _PARTS_PER_SEGMENT)
        )
        return [
            (1 << FINGERPRINT_BITS * (i + 1) // num_parts)
            - (1 << FINGERPRINT_BITS * i // num_parts)
            for i in part_indices
        ]

    def key_masks(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs such that fingerprints within a chain's budgets match under one of its masks.

        The number of mismatched parts in a chain is at most its budget. There is one mask of the
        matching parts for each combination of mismatches that also satisfies all shorter chains' budgets.
        """
        mismatch_combinations = [
            mismatched_parts
            for mismatched_parts in combinations(
                range(length * _PARTS_PER_SEGMENT), self.budget(length)
            )
            if all(
                count <= self.budget(part // _PARTS_PER_SEGMENT + 1)
                for count, part in enumerate(mismatched_parts, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    mask
                    for part, mask in enumerate(self.chain_parts(start, length))
                    if part not in mismatched_parts
                ),
            )
            for start in range(self.segments)
            for mismatched_parts in mismatch_combinations
        ]

    def keys_for(self, fingerprints: int) -> list[tuple[int, int]]:
        """Return the key masks of the shortest chains, of two segments or more, with few random collisions per bucket."""
        for length in range(min(2, self.segments), self.segments + 1):
            masks = self.key_masks(length)
            if (
                fingerprints >> min(mask.bit_count() for _, mask in masks)
                <= _RANDOM_COLLISION_BUCKET_ROWS
            ):
                break
        return masks

    def chain_masks(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks by start, budget) for each chain length from 2 up to, but excluding, the whole ring."""
        starts = range(self.segments)
        return [
            (
                np.array(
                    [sum(self.chain_parts(start, length)) for start in starts],
                    np.uint64,
                ),
                self.budget(length),
            )
            for length in range(2, self.segments)
        ]


def spanning_links(
    fingerprints: DataFrame,
    ring: PigeonRing,
    scratch: ScratchDir,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return (src, dst) edges with the same connectivity as all near-duplicate pairs of the distinct `fingerprint` values.

    A bucket with more than `bucket_rows` rows is skewed, and no task processes it whole. It is split into
    blocks that are first compared internally, which already connects most of a large near-duplicate cluster.
    Only rows outside the bucket's largest component are then compared with the other blocks, so no edge
    between two components is lost. Each cell (comparison group) emits at most one edge per row, never all pairs.
    """
    num_fingerprints = fingerprints.count()
    masks = ring.keys_for(num_fingerprints)
    fingerprint = col("fingerprint")
    bucket_keys = (
        struct(
            lit(start).alias("start"),
            xxhash64(
                lit(mask_index), fingerprint.bitwiseAND(_to_signed_int64(mask))
            ).alias("bucket"),
        )
        for mask_index, (start, mask) in enumerate(masks)
    )
    bucketed_df = fingerprints.select(fingerprint, inline(array(*bucket_keys)))
    block_counts = bucketed_df.groupBy("bucket").agg(
        ceil(F.count("*") / bucket_rows).alias("blocks")
    )
    skewed_buckets = scratch.save(block_counts.filter(col("blocks") > 1))
    if skewed_buckets.isEmpty():
        return _find_edges_in_cells(
            _assign_cells(bucketed_df), num_fingerprints * len(masks), ring
        )

    non_skewed_df = join_lookup(
        bucketed_df,
        skewed_buckets.select("bucket"),
        col("bucket"),
        "anti",
        spread_by=fingerprint,
    )
    skewed_df = scratch.save(
        join_lookup(
            bucketed_df, skewed_buckets, col("bucket"), "inner", spread_by=fingerprint
        )
    )
    cells = _assign_cells(non_skewed_df).union(
        _assign_cells(skewed_df, _block(col("blocks")))
    )
    roots = components(
        _find_edges_in_cells(cells, num_fingerprints * len(masks), ring), scratch
    )

    members = join_lookup(skewed_df.drop("blocks"), roots, fingerprint).withColumn(
        "root", coalesce("root", fingerprint)
    )
    non_core_cells = _build_non_core_cells(scratch.save(members), bucket_rows, scratch)
    return roots.toDF("src", "dst").union(
        _find_edges_in_cells(non_core_cells, non_core_cells.count(), ring)
    )


def _build_non_core_cells(
    members: DataFrame, bucket_rows: int, scratch: ScratchDir
) -> DataFrame:
    """Build cells covering every pair in a skewed bucket, except pairs within its largest component, the core.

    Non-core rows fill the bucket's first blocks. Each non-core block shares a cell with every other
    block. Its own rows are compared with each other there too, so it needs no separate cell.
    """
    component_sizes = members.groupBy("bucket", "root").agg(F.count("*").alias("rows"))
    layouts = component_sizes.groupBy("bucket").agg(
        F.max(struct("rows", "root"))["root"].alias("core"),
        ceil(F.max("rows") / bucket_rows).alias("core_blocks"),
        ceil((F.sum("rows") - F.max("rows")) / bucket_rows).alias("stray_blocks"),
    )
    non_core_blocks = col("stray_blocks")
    core_blocks = col("core_blocks")
    layouts = scratch.save(layouts.filter(non_core_blocks > 0))
    members_with_layout = join_lookup(
        members, layouts, col("bucket"), "inner", spread_by=col("fingerprint")
    )

    is_non_core = col("root") != col("core")
    own_block = when(is_non_core, _block(non_core_blocks)).otherwise(
        non_core_blocks + _block(core_blocks)
    )
    num_candidate_blocks = non_core_blocks + when(is_non_core, core_blocks).otherwise(0)
    other_block = col("other")
    block_pairs = members_with_layout.withColumn(
        "other", explode(sequence(lit(0), num_candidate_blocks - 1))
    ).filter(other_block != own_block)
    return _assign_cells(
        block_pairs, least(own_block, other_block), greatest(own_block, other_block)
    )


def _block(num_blocks: Column) -> Column:
    return pmod(xxhash64("fingerprint"), num_blocks)


def _assign_cells(bucketed_df: DataFrame, *block_ids: Column) -> DataFrame:
    return bucketed_df.select(
        "fingerprint", "start", xxhash64("bucket", *block_ids).alias("cell")
    )


def _find_edges_in_cells(
    cells: DataFrame, num_rows: int, ring: PigeonRing
) -> DataFrame:
    """Return the edges within each cell. `num_rows` is the total row count across all cells."""
    chains = ring.chain_masks()
    num_batches = max(1, math.ceil(num_rows / _ROWS_PER_CALL))

    def find_edges(rows: pa.Table) -> pa.Table:
        return _link_cells(rows, chains, ring.max_distance)

    return cells.groupBy(pmod("cell", lit(num_batches)).alias("call")).applyInArrow(
        find_edges, "src long, dst long"
    )


def _link_cells(
    rows: pa.Table, chains: list[tuple[np.ndarray, int]], max_distance: int
) -> pa.Table:
    """Compare each row with those at offsets 1, 2, 3, ... in its cell, vectorized across all cells."""
    rows = rows.sort_by("cell")
    cell_ids, starts, fingerprints = (
        rows[name].to_numpy() for name in ("cell", "start", "fingerprint")
    )
    bits = fingerprints.view(np.uint64)
    union_find = UnionFind(len(fingerprints))
    active_indices = np.arange(len(fingerprints))
    for offset in range(1, len(fingerprints)):
        active_indices = active_indices[active_indices + offset < len(fingerprints)]
        active_indices = active_indices[
            cell_ids[active_indices] == cell_ids[active_indices + offset]
        ]
        if not len(active_indices):
            break
        candidates = active_indices[
            union_find.roots[active_indices]
            != union_find.roots[active_indices + offset]
        ]
        diff_bits = bits[candidates] ^ bits[candidates + offset]
        for masks, budget in chains:
            within_budget = (
                np.bitwise_count(diff_bits & masks[starts[candidates]]) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
        union_find.link(matches, matches + offset)

    component_min = fingerprints.copy()
    np.minimum.at(component_min, union_find.roots, fingerprints)
    component_min = component_min[union_find.roots]
    return pa.table(
        {
            "src": fingerprints[fingerprints != component_min],
            "dst": component_min[fingerprints != component_min],
        }
    )


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)
