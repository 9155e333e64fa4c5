"""Connected components over 64-bit node ids, by contracting bounded edge partitions in parallel."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from tallyhouse.llm.common.frames import join_lookup
from tallyhouse.sources.scratch import ScratchDir

EDGES_PER_PARTITION = 500_000

# Multiplying by an odd number permutes the 64-bit integers; this one is 2^64 over the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class UnionFind:
    """Disjoint sets over ``range(size)``. `roots` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of `left` and `right` elements."""
        while len(left):
            left, right = self.roots[left], self.roots[right]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
            is_unmerged = self.roots[left] != self.roots[right]
            left = left[is_unmerged]
            right = right[is_unmerged]


def components(
    links: DataFrame, scratch: ScratchDir, links_per_piece: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return (node, root) for every endpoint of the (src, dst) edges. Nodes share a root iff they are connected.

    Each pass partitions the edges, merges every node into the lowest-ranked root that any partition
    finds for it, and keeps only the edges between different roots. Nodes are ranked by hash,
    so even a long path shrinks geometrically.
    """
    links = scratch.save(links.filter(col("src") != col("dst")).distinct())
    num_partitions = math.ceil(links.count() / links_per_piece)
    if not num_partitions:
        return links.toDF("node", "root")

    local_roots = links.groupBy(
        pmod(xxhash64("src", "dst"), lit(num_partitions)).alias("piece")
    )
    local_roots = local_roots.applyInArrow(
        _find_local_roots, "node long, root long, rank long"
    )
    roots = scratch.save(
        local_roots.groupBy("node").agg(min_by("root", "rank").alias("root"))
    )
    if num_partitions == 1:
        return roots

    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        links = join_lookup(
            links, roots, col(endpoint), spread_by=col(other_endpoint)
        ).withColumnRenamed("root", f"{endpoint}_root")
    root_cols = ("src_root", "dst_root")
    contracted_edges = links.select(
        greatest(*root_cols).alias("src"), least(*root_cols).alias("dst")
    )
    contracted_roots = components(contracted_edges, scratch, links_per_piece)
    merged_roots = join_lookup(
        roots,
        contracted_roots.toDF("node", "higher"),
        col("root"),
        spread_by=col("node"),
    )
    return scratch.save(
        merged_roots.select("node", coalesce("higher", "root").alias("root"))
    )


def _find_local_roots(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["src"].to_numpy(), links["dst"].to_numpy()])
    hashes = (endpoints.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    union_find = UnionFind(len(ranks))
    union_find.link(*np.split(node_indices, 2))
    return pa.table(
        {
            "node": endpoints[first_indices],
            "root": endpoints[first_indices][union_find.roots],
            "rank": ranks[union_find.roots],
        }
    )
