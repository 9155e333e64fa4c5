"""Exchange rate coverage and currency translation reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import uppercase_column
from tallyhouse.layout import PROFIT_ITEM
from tallyhouse.operators.conversion import Rates, previous_month
from tallyhouse.operators.facts import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import TOTAL


def rate_coverage(facts: Iterable[DataFrame], rates: Rates) -> DataFrame:
    """Return each rate the facts require, with its status and the number of entities and rows that depend on it."""
    entity_month_counts = (
        union_by_name(df.select(uppercase_column("entity"), "period") for df in facts)
        .groupBy("entity", "period")
        .agg(count("*").alias("fact_rows"))
    )
    required_rates = (
        rates.with_currency(entity_month_counts, "inner")
        .groupBy("currency", "period")
        .agg(count("*").alias("entities"), F.sum("fact_rows").alias("fact_rows"))
        .withColumn("rate_month", previous_month())
    )
    rates_with_status = rates.fx_rates.withColumn(
        "status", when(col("rate").isNull(), "null_rate").otherwise("ok")
    )
    return (
        lookup(
            required_rates, rates_with_status, ["currency", "rate_month"], spread_by=()
        )
        .fillna({"status": "missing"})
        .select(
            "currency",
            "period",
            "rate_month",
            "rate",
            "status",
            "entities",
            "fact_rows",
        )
    )


def currency_translation_effect(report: DataFrame, rates: Rates) -> DataFrame:
    """Compare each foreign entity's monthly profit at the booked (prior-month) rate and at the same-month rate."""
    profit_lines = report.filter(col("item") == PROFIT_ITEM).dropna(subset="amount")
    lines_with_rates = rates.with_rate(
        rates.with_currency(profit_lines, "inner"), previous_month(), "booked_rate"
    )
    lines_with_rates = rates.with_rate(lines_with_rates, col("period"), "own_rate")
    rate_columns = ("booked_rate", "own_rate")
    return (
        lines_with_rates.groupBy(uppercase_column("entity"), "period", "currency")
        .agg(
            total("amount").alias("profit"),
            *(F.max(rate).alias(rate) for rate in rate_columns),
            *(
                total((col("amount") * col(rate)).cast(TOTAL)).alias(f"at_{rate}")
                for rate in rate_columns
            ),
        )
        .withColumn("effect", col("at_own_rate") - col("at_booked_rate"))
    )
