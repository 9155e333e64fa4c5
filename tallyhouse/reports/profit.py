"""Profit and margin reports, computed from converted rows.

Each report first aggregates to one row per entity and day or month. An entity's window partition is
therefore bounded by the number of days or months, regardless of its input row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    lag,
    trunc,
    unix_date,
    when,
    year,
)

from tallyhouse.functions.numbers import safe_divide, total
from tallyhouse.functions.text import uppercase_column
from tallyhouse.layout import EXPENSE, PROFIT_ITEM
from tallyhouse.operators.facts import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.mappings import Mappings
from tallyhouse.operators.sequences import total_before
from tallyhouse.reports.statements import monthly_subtotals
from tallyhouse.schemas import TOTAL
from tallyhouse.sources.scratch import checkpoint


def profit_by(report: DataFrame, date_column: str) -> DataFrame:
    """Sum each entity's converted `profit` by ``period`` or ``biz_date``; null where it has no amounts."""
    profit_lines = report.filter(col("item") == PROFIT_ITEM).dropna(subset=date_column)
    return profit_lines.groupBy(uppercase_column("entity"), date_column).agg(
        total("amount_converted").alias("profit")
    )


def profit_to_date(report: DataFrame) -> DataFrame:
    """Return each entity's daily profit with month-to-date, year-to-date and rolling seven-day totals."""
    epoch_day = unix_date("biz_date")
    windows = {
        # Keep this window first so that the two narrower windows reuse its shuffle by entity.
        "last_7_days": Window.partitionBy("entity")
        .orderBy(epoch_day)
        .rangeBetween(-6, Window.currentRow),
        "year_to_date": Window.partitionBy("entity", year("biz_date")).orderBy(
            epoch_day
        ),
        "month_to_date": Window.partitionBy(
            "entity", trunc("biz_date", "month")
        ).orderBy(epoch_day),
    }
    totals = {
        name: F.sum("profit").over(window).cast(TOTAL)
        for name, window in windows.items()
    }
    return (
        profit_by(report, "biz_date")
        .withColumns(totals)
        .select("entity", "biz_date", "profit", *reversed(windows))
    )


def group_profit_rollup(report: DataFrame, mappings: Mappings) -> DataFrame:
    """Roll up monthly profit and entity counts by group, company and entity, with a grand total."""
    levels = ("group_no", "company", "entity")
    enriched = mappings.join_entities(
        profit_by(report, "period"), "group_no", "company", spread_by=()
    )
    grouped, depth = monthly_subtotals(enriched, levels, from_depth=0)
    subtotals = grouped.agg(
        depth,
        total("profit").alias("profit"),
        count_distinct("entity").alias("entities"),
    )
    return subtotals.select("period", "depth", *levels, "profit", "entities")


def entity_profit_ranking(report: DataFrame) -> DataFrame:
    """Rank entities by monthly profit, with the previous month's rank and the month-over-month profit change.

    Ties share a rank. A window partitioned by month would put every entity in one partition, so
    ranks come from a distributed running count over the distinct profit values instead.
    """
    monthly_profit = checkpoint(profit_by(report, "period").dropna(subset="profit"))
    tie_counts = monthly_profit.groupBy("period", "profit").agg(
        count("*").alias("entities")
    )
    rank_offsets = total_before(
        tie_counts, "entities", order_by=[desc("profit")], partition_by=["period"]
    )
    ranked = lookup(
        monthly_profit, rank_offsets, ["period", "profit"], spread_by=["entity"]
    ).select(
        "period", "entity", "profit", (col("total_before") + 1).alias("profit_rank")
    )

    entity_window = Window.partitionBy("entity").orderBy("period")
    has_previous_month = add_months(lag("period").over(entity_window), 1) == col(
        "period"
    )
    return ranked.withColumns(
        {
            "previous_rank": when(
                has_previous_month, lag("profit_rank").over(entity_window)
            ),
            "profit_change": when(
                has_previous_month, col("profit") - lag("profit").over(entity_window)
            ),
        }
    )


def operating_margins(operations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each entity's monthly turnover, result and expenses, with margin, order size and expense ratio."""
    volumes = operations.selectExpr(
        "entity",
        "period",
        "order_count",
        "stake_converted as stake",
        "amount_converted as amount",
    )
    expenses = ledger.filter(col("subject_l1") == EXPENSE).selectExpr(
        "entity", "period", "-amount_converted as expenses"
    )
    return (
        union_by_name([volumes, expenses])
        .groupBy(uppercase_column("entity"), "period")
        .agg(
            *(
                total(name).alias(name)
                for name in ("order_count", "stake", "amount", "expenses")
            )
        )
        .withColumns(
            {
                "margin": safe_divide("amount", "stake"),
                "stake_per_order": safe_divide("stake", "order_count"),
                "expense_ratio": safe_divide("expenses", "stake"),
            }
        )
    )
