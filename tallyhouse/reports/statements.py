"""Daily reports of all entities, aggregated by day, week and subject."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    dayofmonth,
    expr,
    grouping_id,
    lag,
    map_from_entries,
    struct,
    trunc,
    when,
    year,
)

from tallyhouse.functions.dates import week_number
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import uppercase_column
from tallyhouse.operators.mappings import Mappings

_SUBJECT_LEVELS = ("subject_l1", "subject_l2", "subject_l3")
_OTHER_DAYS = 0


def monthly_subtotals(
    df: DataFrame, levels: Sequence[str], from_depth: int
) -> tuple[GroupedData, Column]:
    """Return grouping sets over `period` and each prefix of `levels`, and a `depth` column identifying the set.

    `depth` also distinguishes a subtotal row from a group whose key is actually null.
    """
    grouping_sets = [
        ["period", *levels[:depth]] for depth in range(from_depth, len(levels) + 1)
    ]
    depth = len(levels) - bit_count(grouping_id())
    return df.groupingSets(grouping_sets, "period", *levels), depth.alias("depth")


def daily_report_crosstab(report: DataFrame) -> DataFrame:
    """Pivot converted report rows into the source workbook layout: one row per month and item, one column per day.

    Amounts with a null date or a date outside their period go to `other_days`.
    """
    in_month = trunc("biz_date", "month") == col("period")
    day = when(in_month, dayofmonth("biz_date")).otherwise(_OTHER_DAYS)
    daily_df = report.groupBy("period", "item", day.alias("day")).agg(
        total("amount_converted").alias("amount")
    )
    monthly_df = daily_df.groupBy("period", "item").agg(
        map_from_entries(collect_list(struct("day", "amount"))).alias("by_day"),
        total("amount").alias("total"),
    )
    day_exprs = (f"by_day[{day_no}] as d{day_no:02}" for day_no in range(1, 32))
    return monthly_df.selectExpr(
        "period", "item", *day_exprs, f"by_day[{_OTHER_DAYS}] as other_days", "total"
    )


def consolidated_statement(report: DataFrame, mappings: Mappings) -> DataFrame:
    """Aggregate converted report rows by month, with subtotals at each of the three subject levels.

    `unconverted_rows` counts the rows excluded from a subtotal because of a missing exchange rate.
    """
    item_totals = report.groupBy("period", "item").agg(
        total("amount_converted").alias("amount"),
        count("*").alias("row_count"),
        (count("amount") - count("amount_converted")).alias("unconverted_rows"),
    )
    grouped, depth = monthly_subtotals(
        mappings.join_subjects(item_totals), _SUBJECT_LEVELS, from_depth=1
    )
    count_cols = ("row_count", "unconverted_rows")
    subtotals = grouped.agg(
        depth,
        total("amount").alias("amount_converted"),
        *(F.sum(c).alias(c) for c in count_cols),
    )
    return subtotals.select(
        "period", "depth", *_SUBJECT_LEVELS, "amount_converted", *count_cols
    )


def weekly_item_totals(report: DataFrame) -> DataFrame:
    """Sum converted amounts by entity, item and week, with the change from the previous week that has data."""
    # A weekday bitmask counts distinct days per week without the extra shuffle of a distinct count.
    day_mask = bit_or(expr("shiftleft(1, dayofweek(biz_date))"))
    weekly_df = (
        report.dropna(subset="biz_date")
        .groupBy(
            uppercase_column("entity"),
            "item",
            year("biz_date").alias("cal_year"),
            week_number(col("biz_date")).alias("week_no"),
        )
        .agg(
            total("amount_converted").alias("amount_converted"),
            bit_count(day_mask).cast("bigint").alias("days"),
        )
    )
    prev_amount = lag("amount_converted").over(
        Window.partitionBy("entity", "item").orderBy("cal_year", "week_no")
    )
    return weekly_df.withColumn("week_change", col("amount_converted") - prev_amount)
