"""Transformations shared by all four fact tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import uppercase_column
from tallyhouse.operators.expenses import is_structured_expense, with_memo_fields
from tallyhouse.schemas import CLOSED, LEDGER, MEMO_FIELDS, OPEN, Fact


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tiers(open_df: DataFrame, closed_df: DataFrame) -> DataFrame:
    """Union the open and closed tiers, adding a `tier` column. Months present in both are not deduplicated."""
    return open_df.withColumn("tier", lit(OPEN)).unionByName(
        closed_df.withColumn("tier", lit(CLOSED))
    )


def preserve_original_amounts(fact: Fact, df: DataFrame) -> DataFrame:
    """Copy the amount columns that currency conversion overwrites, unless the copies already exist."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            orig: col(name)
            for name, orig in fact.converted.items()
            if orig not in existing_cols
        }
    )


def prepare_for_conversion(fact: Fact, df: DataFrame) -> DataFrame:
    """Add any missing derived columns to stored rows before currency conversion."""
    if fact is LEDGER and not MEMO_FIELDS.keys() <= set(df.columns):
        df = with_memo_fields(df, is_structured_expense())
    return preserve_original_amounts(fact, df)


def control_totals(
    facts: Mapping[Fact, DataFrame], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute row counts and pre- and post-conversion sums by fact, `group_cols`, entity and period.

    These totals are used to reconcile and sign off a load. Balances sum the `closing` column.
    """
    amounts = union_by_name(
        df.select(
            lit(fact.name).alias("fact"),
            *group_cols,
            uppercase_column("entity"),
            "period",
            col(fact.converted[fact.headline]).alias("amount"),
            col(fact.headline).alias("amount_converted"),
        )
        for fact, df in facts.items()
    )
    return amounts.groupBy("fact", *group_cols, "entity", "period").agg(
        count("*").alias("row_count"),
        total("amount").alias("amount"),
        total("amount_converted").alias("amount_converted"),
    )
