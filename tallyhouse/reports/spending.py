"""Reports on expenses with parsed memos, as returned by `structured_expenses`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    trunc,
    upper,
    when,
)

from tallyhouse.functions.dates import entry_day
from tallyhouse.functions.numbers import safe_divide, total
from tallyhouse.functions.text import uppercase_column
from tallyhouse.operators.conversion import Rates, previous_month
from tallyhouse.schemas import MONEY

MAX_PREPAYMENT_MONTHS = 120


def top_counterparties(expenses: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top `top_n` payees by converted spend for each month and third-level subject.

    Spark applies the rank limit within each partition before the window shuffle, so a subject with
    millions of payees never sends them all to one task.
    """
    payee_totals = (
        expenses.filter(
            (col("counterparty") != "") & col("amount_converted").isNotNull()
        )
        .groupBy("period", "subject_l3", "counterparty")
        .agg(
            total(-col("amount_converted")).alias("spend"),
            count("*").alias("entries"),
            count_distinct(upper("entity")).alias("entities"),
        )
    )
    rank_window = Window.partitionBy("period", "subject_l3").orderBy(
        desc("spend"), "counterparty"
    )
    return (
        payee_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "period",
            "subject_l3",
            "place",
            "counterparty",
            "spend",
            "entries",
            "entities",
        )
    )


def prepaid_amortization(expenses: DataFrame) -> DataFrame:
    """Amortize unconverted prepaid expenses over the months they cover, with each month's remaining balance.

    The last month absorbs the rounding remainder, so the monthly charges sum exactly to the cost.
    Entries with the same start month and duration are aggregated before being exploded into months.
    """
    duration = col("duration")
    cost = -col("amount")
    is_prepaid = (
        (col("prepaid") == "Y")
        & duration.between(1, MAX_PREPAYMENT_MONTHS)
        & (duration % 1 == 0)
    )
    schedules = (
        expenses.filter(is_prepaid)
        .withColumn("months", duration.cast("int"))
        .groupBy(
            uppercase_column("entity"),
            trunc(entry_day(), "month").alias("first_month"),
            "months",
        )
        .agg(
            total(cost).alias("cost"),
            total((cost / col("months")).cast(MONEY)).alias("share"),
            count("*").alias("entries"),
        )
    )
    elapsed_months = col("elapsed")
    monthly_charge = col("share")
    opening_balance = col("cost") - monthly_charge * elapsed_months
    charge = when(elapsed_months == col("months") - 1, opening_balance).otherwise(
        monthly_charge
    )
    return (
        schedules.withColumn("elapsed", explode(sequence(lit(0), col("months") - 1)))
        .groupBy(
            "entity", add_months("first_month", elapsed_months).alias("charge_month")
        )
        .agg(
            total(charge).alias("amortized"),
            F.sum("entries").alias("entries"),
            total(opening_balance - charge).alias("remaining"),
        )
    )


def foreign_expense_rates(expenses: DataFrame, rates: Rates) -> DataFrame:
    """Aggregate foreign-currency expenses by month and currency, comparing memo rates with the official rate."""
    paid_amount = col("foreign_amount").cast("double") * col("memo_rate").cast("double")
    currency_totals = (
        expenses.dropna(subset=["foreign_amount", "memo_rate"])
        .groupBy("period", "memo_currency")
        .agg(
            count("*").alias("entries"),
            F.sum("foreign_amount").cast("decimal(38,6)").alias("foreign_total"),
            F.min("memo_rate").alias("min_rate"),
            F.max("memo_rate").alias("max_rate"),
            F.sum(paid_amount).alias("paid"),
        )
        .withColumn("average_rate", safe_divide("paid", "foreign_total"))
        .drop("paid")
    )
    return rates.with_rate(
        currency_totals, previous_month(), "table_rate", currency="memo_currency"
    )
