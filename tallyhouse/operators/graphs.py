"""Graph algorithms implemented as iterative joins over (src, dst) edge tables.

Each iteration is checkpointed to shared storage to truncate lineage, so a lost executor costs only
one iteration. To limit skew, neighbours are aggregated only with `min`, which Spark pre-aggregates,
and the edges of a high-degree node are salted by their opposite endpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators import cycles
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import ScratchDir, checkpoint

EDGES_PER_TASK = 500_000

cloudpickle.register_pickle_by_value(cycles)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every edge endpoint, ignoring direction. Component IDs are arbitrary.

    Each iteration contracts every node into its lowest-ID neighbour and drops the resulting
    self-loops. The graph shrinks geometrically, so even a long chain converges in a few iterations.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        nodes, edges = _assign_node_ids(edges, scratch)
        merge_maps = []
        while not edges.isEmpty():
            endpoints = edges.select(
                explode(array("src", "dst")).alias("id"),
                least("src", "dst").alias("into"),
            )
            merge_maps.append(
                scratch.save(endpoints.groupBy("id").agg(F.min("into").alias("into")))
            )
            merged = _join_endpoints(edges, merge_maps[-1]).filter(
                col("src_into") != col("dst_into")
            )
            id_cols = ("src_into", "dst_into")
            edges = scratch.save(
                merged.select(
                    least(*id_cols).alias("src"), greatest(*id_cols).alias("dst")
                ).distinct()
            )

        assignments = nodes
        for merge_map in merge_maps:
            assignments = lookup(assignments, merge_map, ["id"], spread_by=["node"])
            assignments = assignments.select("node", coalesce("into", "id").alias("id"))
        return checkpoint(assignments.withColumnRenamed("id", "component"))


def strong_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the strongly connected components as (node, component).

    A node that is not on a cycle either forms a singleton component or is omitted.

    Each iteration finds every node's lowest-ID ancestor and descendant. If they are equal, the
    node's component is resolved. All members of any other component share both labels, so edges
    between differently labelled nodes cannot be on a cycle. Dropping them leaves independent
    subgraphs. Those with at most `edges_per_task` edges are solved in parallel; larger ones go
    through another iteration.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        nodes, edges = _assign_node_ids(edges, scratch)
        resolved = [nodes.select("id", col("id").alias("component")).limit(0)]
        while not edges.isEmpty():
            min_labels = scratch.save(_propagate_min_labels(edges, scratch))
            is_resolved = col("ancestor") == col("descendant")
            resolved.append(
                min_labels.filter(is_resolved).select(
                    "id", col("ancestor").alias("component")
                )
            )

            unresolved = min_labels.filter(~is_resolved).select(
                "id", struct("ancestor", "descendant").alias("piece")
            )
            internal_edges = _join_endpoints(edges, unresolved).filter(
                col("src_piece") == col("dst_piece")
            )
            internal_edges = scratch.save(
                internal_edges.select(col("src_piece").alias("piece"), "src", "dst")
            )
            large_subgraphs = scratch.save(
                internal_edges.groupBy("piece")
                .count()
                .filter(col("count") > edges_per_task)
            )
            small_subgraphs = lookup(
                internal_edges,
                large_subgraphs,
                ["piece"],
                "anti",
                spread_by=["src", "dst"],
            ).groupBy("piece")
            resolved.append(
                small_subgraphs.applyInArrow(
                    cycles.components_of_piece, "id bigint, component bigint"
                )
            )
            edges = lookup(
                internal_edges,
                large_subgraphs,
                ["piece"],
                "semi",
                spread_by=["src", "dst"],
            ).drop("piece")
        return checkpoint(
            nodes.join(reduce(DataFrame.union, resolved), "id").select(
                "node", "component"
            )
        )


def _propagate_min_labels(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return (id, ancestor, descendant): the lowest ID that reaches each node and the lowest it can reach.

    Labels propagate forward and backward at the same time. When a node's label decreases, a shortcut
    edge is added from the node with that ID. Each node accumulates only logarithmically many shortcuts,
    which let a lower label cross a long chain in a few iterations from any entry point.
    """
    forward_arcs = edges.select(
        lit(True).alias("down"), col("src").alias("giver"), col("dst").alias("id")
    )
    arcs = forward_arcs.union(edges.select(lit(False), "dst", "src"))

    endpoints = edges.select(explode(array("src", "dst")).alias("id"))
    current = endpoints.select(
        explode(array(lit(True), lit(False))).alias("down"),
        "id",
        col("id").alias("label"),
    )
    messages = arcs.select("down", "id", col("giver").alias("label"))
    while True:
        candidates = current.withColumn("previous", col("label")).unionByName(
            messages, allowMissingColumns=True
        )
        min_exprs = [F.min(name).alias(name) for name in ("label", "previous")]
        labels = scratch.save(candidates.groupBy("down", "id").agg(*min_exprs))
        changed = labels.filter(col("label") < col("previous"))
        if changed.isEmpty():
            return labels.groupBy("id").agg(
                F.min(when(col("down"), col("label"))).alias("ancestor"),
                F.min(when(~col("down"), col("label"))).alias("descendant"),
            )
        current = labels.drop("previous")
        arcs = arcs.union(changed.select("down", "label", "id"))
        sender_labels = current.withColumnRenamed("id", "giver")
        messages = lookup(
            arcs, sender_labels, ["down", "giver"], "inner", spread_by=["id"]
        ).drop("giver")


def _assign_node_ids(
    edges: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Assign each node a unique `id` and return the nodes and the deduplicated edges between those IDs.

    IDs are assigned in hash order. In name order, a chain of consecutively named nodes would need
    one iteration per edge.
    """
    edges = scratch.save(edges.select("src", "dst").distinct())
    node_names = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    hash_ordered = node_names.sortWithinPartitions(xxhash64("node"), "node")
    nodes = scratch.save(hash_ordered.withColumn("id", monotonically_increasing_id()))
    id_edges = _join_endpoints(edges, nodes, key="node").select(
        col("src_id").alias("src"), col("dst_id").alias("dst")
    )
    return nodes, scratch.save(id_edges)


def _join_endpoints(edges: DataFrame, nodes: DataFrame, key: str = "id") -> DataFrame:
    """Inner join `nodes` to both edge endpoints, adding node attributes with `src_` and `dst_` prefixes."""
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        prefixed_nodes = nodes.toDF(
            *(
                endpoint if name == key else f"{endpoint}_{name}"
                for name in nodes.columns
            )
        )
        edges = lookup(
            edges, prefixed_nodes, [endpoint], "inner", spread_by=[other_endpoint]
        )
    return edges
