"""Intercompany loan analysis: net positions, reachability and circular lending.

An entity lends to another if it pays a loan to a card that the other has registered. A card can have
many payers and holders, so graph traversals use it as an intermediate node to avoid a many-to-many join.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    count_if,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.numbers import null_to_zero, sum_or_zero
from tallyhouse.functions.text import uppercase_column
from tallyhouse.layout import LOANS
from tallyhouse.operators.graphs import strong_components
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import ScratchDir, checkpoint

_HOPS_PER_MERGE = 8
_MAX_HOLDERS_FOR_DIRECT_JOIN = 8


def compute_intercompany_positions(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Net the converted loans between each pair of entities as booked by each side; `mismatch` should be 0.

    A loan's counterparty is the entity that registered its card. Cards registered by multiple
    entities are ambiguous, so their loans are excluded.
    """
    owners = (
        _get_card_holders(accounts)
        .groupBy("card")
        .agg(F.min("entity").alias("owner"), F.max("entity").alias("last_owner"))
        .filter(col("owner") == col("last_owner"))
        .drop("last_owner")
    )
    loans = (
        ledger.filter(col("subject_l1") == LOANS)
        .groupBy(uppercase_column("entity"), col("other_card").alias("card"))
        .agg(
            F.sum("amount_converted").alias("net"),
            F.count("*").alias("entries"),
            count_if(col("amount_converted").isNull()).alias("unconverted_entries"),
        )
    )
    entity = col("entity")
    counterparty = col("owner")
    net = col("net")
    return (
        _skew_join_on_card(loans, owners)
        .filter(entity != counterparty)
        .groupBy(
            least(entity, counterparty).alias("entity_a"),
            greatest(entity, counterparty).alias("entity_b"),
        )
        .agg(
            sum_or_zero(when(entity < counterparty, net)).alias("net_a"),
            sum_or_zero(when(entity > counterparty, net)).alias("net_b"),
            sum_or_zero(net).alias("mismatch"),
            *(F.sum(name).alias(name) for name in ("entries", "unconverted_entries")),
        )
    )


def get_largest_entity(ledger: DataFrame) -> DataFrame:
    """Return the `entity` with the most ledger rows, breaking ties alphabetically."""
    entry_counts = ledger.groupBy(uppercase_column("entity")).agg(
        F.count("*").alias("entries")
    )
    return entry_counts.orderBy(desc("entries"), "entity").limit(1).select("entity")


def loan_chain_reach(
    ledger: DataFrame, accounts: DataFrame, sources: DataFrame
) -> DataFrame:
    """Find every entity reachable from `sources` through loans, with the minimum number of `hops`.

    `via` is the alphabetically first direct lender on a shortest path. The search is breadth-first:
    each iteration follows only the loans of the current frontier. Results are periodically
    materialized as one table so that the query plan doesn't keep growing on long chains.
    """
    with ScratchDir(ledger.sparkSession) as scratch:
        loans = scratch.save(_get_lender_cards(ledger))
        holders = scratch.save(_get_card_holders(accounts))
        seeds = sources.select(
            uppercase_column("entity"),
            lit(0).alias("hops"),
            lit(None).cast("string").alias("via"),
        )
        visited = frontier = scratch.save(seeds.distinct())
        for hops in count(1):
            paid_cards = (
                _skew_join_on_entity(loans, frontier.select("entity"))
                .groupBy("card")
                .agg(F.min("entity").alias("via"))
            )
            borrowers = (
                _skew_join_on_card(holders, paid_cards)
                .groupBy("entity")
                .agg(F.min("via").alias("via"))
            )
            frontier = scratch.save(
                borrowers.join(visited, "entity", "anti").withColumn("hops", lit(hops))
            )
            if frontier.isEmpty():
                return checkpoint(visited)
            visited = visited.unionByName(frontier)
            if hops % _HOPS_PER_MERGE == 0:
                visited = scratch.save(visited)


def circular_lending_groups(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find entities in lending cycles with other entities, grouped by strongly connected component.

    `borrowers` counts the members of its own group that an entity lends to directly.
    """
    with ScratchDir(ledger.sparkSession) as scratch:
        loans = scratch.save(_get_lender_cards(ledger))
        holders = scratch.save(
            _skew_join_on_card(
                _get_card_holders(accounts), loans.select("card").distinct()
            ).distinct()
        )
        components = strong_components(_build_lending_edges(loans, holders))

        entities = components.filter(~col("node.is_card")).select(
            col("node.name").alias("entity"), "component"
        )
        cyclic_components = (
            entities.groupBy("component")
            .agg(
                F.min("entity").alias("group_entity"), F.count("*").alias("group_size")
            )
            .filter(col("group_size") > 1)
        )
        members = scratch.save(
            lookup(
                entities,
                cyclic_components,
                ["component"],
                "inner",
                spread_by=["entity"],
            )
        )
        groups = members.join(
            _count_direct_borrowers(members, loans, holders, scratch), "entity"
        )
        return checkpoint(
            groups.select("entity", "group_entity", "group_size", "borrowers")
        )


def _get_lender_cards(ledger: DataFrame) -> DataFrame:
    """Return the distinct (entity, card) pairs where the entity paid a loan to the card."""
    outgoing_loans = ledger.filter(
        (col("subject_l1") == LOANS) & (col("amount") < 0) & (col("other_card") != "")
    )
    return outgoing_loans.select(
        uppercase_column("entity"), col("other_card").alias("card")
    ).distinct()


def _get_card_holders(accounts: DataFrame) -> DataFrame:
    """Return (card, entity) for each row of `accounts` that has an account number."""
    return accounts.filter(col("account_no") != "").select(
        col("account_no").alias("card"), uppercase_column("entity")
    )


def _skew_join_on_card(entity_cards: DataFrame, cards: DataFrame) -> DataFrame:
    """Inner join to a table with one row per card, salting by entity to spread skewed cards across tasks."""
    return lookup(entity_cards, cards, ["card"], "inner", spread_by=["entity"])


def _skew_join_on_entity(entity_cards: DataFrame, entities: DataFrame) -> DataFrame:
    """Inner join to a table with one row per entity, salting by card to spread skewed entities across tasks."""
    return lookup(entity_cards, entities, ["entity"], "inner", spread_by=["card"])


def _build_lending_edges(loans: DataFrame, holders: DataFrame) -> DataFrame:
    """Build lender-to-borrower edges, using an intermediate node for each card with multiple holders."""

    def build_node(column_name: str, is_card: bool) -> Column:
        return struct(lit(is_card).alias("is_card"), col(column_name).alias("name"))

    cards = holders.groupBy("card").agg(
        F.min("entity").alias("holder"), (F.count("*") > 1).alias("shared")
    )
    target = when(col("shared"), build_node("card", True)).otherwise(
        build_node("holder", False)
    )
    loan_edges = _skew_join_on_card(loans, cards).select(
        build_node("entity", False).alias("src"), target.alias("dst")
    )
    holder_edges = _skew_join_on_card(holders, cards.filter("shared")).select(
        build_node("card", True), build_node("entity", False)
    )
    return loan_edges.union(holder_edges)


def _count_direct_borrowers(
    members: DataFrame, loans: DataFrame, holders: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return (entity, borrowers), counting the other group members that hold a card the entity pays.

    Lenders are joined directly to holders only for cards with few holders. For "wide" cards, which have
    many, holders are counted instead, excluding those already covered by one of the lender's wider cards.
    That count depends only on the card and those wider cards, so it is computed once per combination,
    against holders grouped in the same way.
    """
    membership = members.select("entity", "component")
    join_keys = ["component", "card"]
    held_cards = _skew_join_on_entity(holders, membership)
    holder_counts = scratch.save(
        held_cards.groupBy(*join_keys).agg(F.count("*").alias("width"))
    )
    held_cards, paid_cards = (
        scratch.save(
            lookup(cards, holder_counts, join_keys, "inner", spread_by=["entity"])
        )
        for cards in (held_cards, _skew_join_on_entity(loans, membership))
    )
    is_wide = col("width") > _MAX_HOLDERS_FOR_DIRECT_JOIN
    ranked_cards = sort_array(collect_list(struct("width", "card")), asc=False)[
        "card"
    ].alias("wide")
    held_wide_cards, paid_wide_cards = (
        scratch.save(
            cards.filter(is_wide).groupBy("entity", "component").agg(ranked_cards)
        )
        for cards in (held_cards, paid_cards)
    )

    # Pair each lender with itself too, so it is subtracted if it was counted as a holder of a wide card.
    direct_holders = held_cards.filter(~is_wide).select(
        *join_keys, col("entity").alias("holder")
    )
    pairs = lookup(
        paid_cards, direct_holders, join_keys, "inner", spread_by=["entity"]
    ).select("entity", "holder")
    pairs = pairs.union(members.select("entity", "entity")).distinct()
    pairs = lookup(
        pairs,
        paid_wide_cards.select("entity", "wide"),
        ["entity"],
        spread_by=["holder"],
    )
    pairs = lookup(
        pairs,
        held_wide_cards.selectExpr("entity as holder", "wide as held"),
        ["holder"],
        spread_by=["entity"],
    )
    count_delta = (col("holder") != col("entity")).cast("int") - null_to_zero(
        arrays_overlap("wide", "held").cast("int")
    )

    counts = _count_incremental_holders(paid_wide_cards, held_wide_cards).union(
        pairs.select("entity", count_delta)
    )
    return counts.groupBy("entity").agg(F.sum("holders").alias("borrowers"))


def _count_incremental_holders(
    paid_wide_cards: DataFrame, held_wide_cards: DataFrame
) -> DataFrame:
    """Return (entity, holders) for each wide card a lender pays, excluding holders of the lender's wider cards."""

    def explode_cards(entities: DataFrame, wider_cards_col: str) -> DataFrame:
        cards = entities.select("*", posexplode("wide").alias("rank", "card"))
        return cards.select(
            "entity",
            "component",
            "card",
            F.slice("wide", 1, col("rank")).alias(wider_cards_col),
        )

    lenders = explode_cards(paid_wide_cards, "paid")
    join_keys = ["component", "card", "paid"]
    holder_counts = (
        explode_cards(held_wide_cards, "held")
        .groupBy("component", "card", "held")
        .count()
    )
    joined = lookup(
        lenders.select(join_keys).distinct(),
        holder_counts,
        join_keys[:2],
        "inner",
        spread_by=["paid"],
    )
    incremental_counts = (
        joined.filter(~arrays_overlap("paid", "held"))
        .groupBy(join_keys)
        .agg(F.sum("count").alias("holders"))
    )
    return lookup(
        lenders, incremental_counts, join_keys, "inner", spread_by=["entity"]
    ).select("entity", "holders")
