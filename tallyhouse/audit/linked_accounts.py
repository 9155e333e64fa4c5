"""Group accounts linked by a shared account number, login or phone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct

from tallyhouse.functions.text import account_key_columns
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup

LINKING_COLUMNS = ["account_no", "login_name", "phone"]


def linked_account_groups(accounts: DataFrame) -> DataFrame:
    """Assign each account to a group of accounts linked directly or transitively by shared values.

    A group is identified by its smallest account key. An unlinked account forms a group of one.
    """
    nodes = accounts.dropna(subset="account_alias").select(
        struct(*account_key_columns()).alias("node"), *LINKING_COLUMNS
    )
    members = connected_components(_links(nodes))
    groups = members.groupBy("component").agg(
        F.min("node").alias("smallest"),
        count("*").alias("group_accounts"),
        count_distinct("node.entity").alias("group_entities"),
    )
    group_key = coalesce("smallest", "node")
    return (
        nodes.select("node")
        .distinct()
        .join(
            lookup(members, groups, ["component"], spread_by=["node"]), "node", "left"
        )
        .fillna({"group_accounts": 1, "group_entities": 1})
        .select(
            "node.*",
            group_key["entity"].alias("group_entity"),
            group_key["account_alias"].alias("group_alias"),
            "group_accounts",
            "group_entities",
        )
    )


def _links(nodes: DataFrame) -> DataFrame:
    """For each shared value, build an edge from the smallest account key to every other account with that value.

    This gives the same connected components as all-pairs edges with only one edge per account and
    value, even if a third of all accounts share a placeholder phone number.
    """
    node_values = nodes.unpivot("node", LINKING_COLUMNS, "column", "value").filter(
        col("value") != ""
    )
    node_bounds = node_values.groupBy("column", "value").agg(
        F.min("node").alias("src"), F.max("node").alias("last")
    )
    shared_values = node_bounds.filter(col("src") != col("last")).drop("last")
    edges = lookup(
        node_values, shared_values, ["column", "value"], "inner", spread_by=["node"]
    )
    return edges.filter(col("src") != col("node")).select(
        "src", col("node").alias("dst")
    )
