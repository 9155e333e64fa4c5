"""Completeness checks for duplicate, missing and out-of-period records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    nullifzero,
    trunc,
    when,
)

from tallyhouse.functions.dates import entry_day, calendar_months_between
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import uppercase_column
from tallyhouse.layout import PROFIT_ITEM
from tallyhouse.operators.facts import union_by_name
from tallyhouse.schemas import BALANCES, TIERS, TOTAL, Fact


def tier_overlap(facts: Mapping[Fact, DataFrame]) -> DataFrame:
    """Find the months in which an entity has rows in both tiers, and count the rows identical across tiers."""
    tier_counts = [count_if(col("tier") == tier).alias(tier) for tier in TIERS]

    def count_rows_by_tier(fact: Fact, df: DataFrame) -> DataFrame:
        # Compare full rows only for the few months present in both tiers. That list has at most one
        # row per calendar month, so it is safe to broadcast.
        months = (
            df.groupBy("period")
            .agg(*tier_counts)
            .filter(least(*TIERS) > 0)
            .select("period")
        )
        overlapping = df.join(broadcast(months), "period", "semi")
        row_counts = overlapping.groupBy(
            uppercase_column("entity"), "period", *fact.fields
        ).agg(*tier_counts)
        amount = col("closing" if fact is BALANCES else "amount").alias("amount")
        return row_counts.select(
            lit(fact.name).alias("fact"), "entity", "period", amount, *TIERS
        )

    return (
        union_by_name(count_rows_by_tier(fact, df) for fact, df in facts.items())
        .groupBy("fact", "entity", "period")
        .agg(
            *(F.sum(tier).alias(f"{tier}_rows") for tier in TIERS),
            F.sum(least(*TIERS)).alias("shared_rows"),
            *(
                total(col("amount") * nullifzero(tier)).alias(f"{tier}_amount")
                for tier in TIERS
            ),
        )
        .filter(least("open_rows", "closed_rows") > 0)
    )


def find_duplicate_ledger_entries(ledger: DataFrame) -> DataFrame:
    """Find groups of entries with the same entity, day, account, amount, card and memo, across months and tiers."""
    day = entry_day().alias("entry_day")
    return (
        ledger.filter(col("entry_ts").isNotNull() & (col("amount") != 0))
        .groupBy(
            uppercase_column("entity"),
            day,
            uppercase_column("account_alias"),
            "amount",
            "other_card",
            uppercase_column("memo"),
        )
        .agg(count("*").alias("copies"), count_distinct("period").alias("periods"))
        .filter(col("copies") > 1)
        .withColumn("excess_amount", (col("amount") * (col("copies") - 1)).cast(TOTAL))
    )


def out_of_period_entries(ledger: DataFrame) -> DataFrame:
    """Summarize entries that are undated or dated outside their booking period, by entity and month."""
    entry_month = trunc(entry_day(), "month")
    return (
        ledger.filter(~entry_month.eqNullSafe(col("period")))
        .withColumns(
            {
                "entry_month": entry_month,
                "months_late": calendar_months_between(entry_month, "period"),
            }
        )
        .groupBy(uppercase_column("entity"), "period", "entry_month", "months_late")
        .agg(
            count("*").alias("entries"),
            total("amount").alias("net_amount"),
            total(F.abs("amount")).alias("gross_amount"),
        )
    )


def find_missing_report_days(report: DataFrame) -> DataFrame:
    """Find date ranges without a non-zero profit figure between each entity's first and last report dates.

    Each range is the gap between two reported days. The days just outside the entity's date range act
    as sentinels, which bounds leading and trailing gaps without generating a row for every date.
    """
    has_profit_figure = (col("item") == PROFIT_ITEM) & (col("amount") != 0)
    days = (
        report.dropna(subset="biz_date")
        .groupBy(uppercase_column("entity"), "biz_date")
        .agg(bool_or(has_profit_figure).alias("reported"))
    )
    day = col("biz_date")
    day_window = Window.partitionBy("entity").orderBy("biz_date")
    boundary_days = array(
        when(lag(day).over(day_window).isNull(), day - 1),
        when(col("reported"), day),
        when(lead(day).over(day_window).isNull(), day + 1),
    )
    boundaries = (
        days.withColumn("fences", boundary_days)
        .select("entity", explode("fences").alias("biz_date"))
        .dropna()
    )
    return (
        boundaries.select(
            "entity",
            (day + 1).alias("first_day"),
            (lead(day).over(day_window) - 1).alias("last_day"),
        )
        .withColumn("days", datediff("last_day", "first_day") + 1)
        .filter(col("days") > 0)
    )
