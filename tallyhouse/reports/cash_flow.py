"""The monthly cash flow statement of each entity, in the reporting currency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.numbers import null_to_zero, sum_or_zero
from tallyhouse.functions.text import account_key_columns, uppercase_column
from tallyhouse.layout import CUSTOMER_FUNDS, EXPENSE, LOANS, OUTSIDE_LOANS
from tallyhouse.operators.conversion import Rates, previous_month
from tallyhouse.operators.facts import union_by_name
from tallyhouse.schemas import ACCOUNT_KEY, TOTAL

FLOWS = {
    "customer_flow": [CUSTOMER_FUNDS],
    "expense_flow": [EXPENSE],
    "loan_flow": [LOANS, OUTSIDE_LOANS],
}
OTHER_FLOW = "other_flow"


def cash_flow_statement(
    ledger: DataFrame, balances: DataFrame, rates: Rates
) -> DataFrame:
    """From opening to closing cash, for each entity and every month from its first to its last.

    Flows are the ledger's totals by subject. Cash adds up each account's latest closing balance so far.
    `fx_effect` is what the new month's rate does to the old cash, and `unexplained` is the rest of the
    change. Totals are converted, not rows, and a missing rate nulls whatever depends on it.

    Both tables are reduced to months first, so no window holds more rows than the calendar has months.
    """
    flows = [*FLOWS, OTHER_FLOW]
    named = (
        when(col("subject_l1").isin(subjects), name) for name, subjects in FLOWS.items()
    )
    kind = coalesce(*named, lit(OTHER_FLOW))
    amounts = (when(kind == name, col("amount")).alias(name) for name in flows)
    booked = ledger.select(uppercase_column("entity"), "period", *amounts)
    totals = union_by_name([booked, _cash_changes(balances)]).groupBy(
        "entity", col("period").alias("booked_in")
    )
    totals = totals.agg(*(sum_or_zero(name).alias(name) for name in (*flows, "change")))

    # A month without any row keeps the cash of the one before and has no flows.
    by_month = Window.partitionBy("entity").orderBy("booked_in")
    holds_until = coalesce(
        add_months(lead("booked_in").over(by_month), -1), "booked_in"
    )
    months = totals.withColumns(
        {"cash": F.sum("change").over(by_month), "holds_until": holds_until}
    )
    months = months.withColumn(
        "period",
        explode(sequence("booked_in", "holds_until", expr("interval 1 month"))),
    )
    months = rates.with_rate(rates.with_currency(months), previous_month())

    def converted(amount: Column) -> Column:
        return when(col("currency").isNull(), amount).otherwise(
            _apply_rate(amount, col("rate"))
        )

    def previous(amount: Column) -> Column:
        return lag(amount, default=0).over(
            Window.partitionBy("entity").orderBy("period")
        )

    is_booked = col("period") == col("booked_in")
    cash = col("cash")
    statement = months.withColumns(
        {
            "opening_cash": previous(converted(cash)),
            **{
                name: converted(when(is_booked, col(name)).otherwise(0))
                for name in flows
            },
            "fx_effect": converted(previous(cash)) - previous(converted(cash)),
            "closing_cash": converted(cash),
        }
    )
    explained = ["opening_cash", *flows, "fx_effect"]
    unexplained = reduce(
        lambda rest, name: rest - col(name), explained, col("closing_cash")
    )
    return statement.select(
        "entity", "period", *explained, unexplained.alias("unexplained"), "closing_cash"
    )


def _cash_changes(balances: DataFrame) -> DataFrame:
    """(entity, period, change): how far each account's latest balance moved in each month that has rows for it."""
    usable = isnotnull("account_alias") & isnotnull("biz_date") & isnotnull("closing")
    latest = F.max(when(usable, struct("biz_date", "closing")))["closing"]
    earlier = (
        Window.partitionBy(*ACCOUNT_KEY)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    change = col("closing") - null_to_zero(
        last("closing", ignorenulls=True).over(earlier)
    )
    closings = balances.groupBy(*account_key_columns(), "period").agg(
        latest.alias("closing")
    )
    return closings.select("entity", "period", change.alias("change"))


def _apply_rate(total: Column, rate: Column) -> Column:
    """A total times a rate, rounded once. Multiplied whole, so wide a number would first be cut to six places."""
    fraction = total % 1
    whole_part = (total - fraction).cast("decimal(34,0)") * rate
    return (whole_part + (fraction.cast("decimal(5,4)") * rate).cast(TOTAL)).cast(TOTAL)
