"""Executor-side step of the strongly connected components search, run on one subgraph of bounded size.

This module is shipped to the executors with the task, so it imports nothing from this package.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa


def components_of_piece(edges: pa.Table) -> pa.Table:
    """Return (id, component) for each node of the (src, dst) edges, using Kosaraju's algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
        successors[src].append(dst)
        predecessors[dst].append(src)

    visited: set[int] = set()
    postorder = [
        node
        for start in successors
        for node in _dfs_postorder(start, successors, visited)
    ]
    visited.clear()
    node_to_root = {
        node: root
        for root in reversed(postorder)
        for node in _dfs_postorder(root, predecessors, visited)
    }
    return pa.table(
        {"id": list(node_to_root), "component": list(node_to_root.values())}
    )


def _dfs_postorder(
    start: int, neighbours: Mapping[int, list[int]], visited: set[int]
) -> Iterator[int]:
    """Yield the unvisited nodes reachable from `start` in depth-first postorder, adding them to `visited`."""
    if start in visited:
        return
    visited.add(start)
    stack = [(start, iter(neighbours.get(start, ())))]
    while stack:
        next_node = next((node for node in stack[-1][1] if node not in visited), None)
        if next_node is None:
            yield stack.pop()[0]
        else:
            visited.add(next_node)
            stack.append((next_node, iter(neighbours.get(next_node, ()))))
