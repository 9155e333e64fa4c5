"""Reconciliation checks across the ledger, balances, reports and expense memos."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct, when

from tallyhouse.functions.dates import entry_day
from tallyhouse.functions.numbers import line_total, null_to_zero, total, sum_or_zero
from tallyhouse.functions.text import account_key_columns, uppercase_column
from tallyhouse.layout import DEPOSIT, EXPENSE, WITHDRAWAL
from tallyhouse.operators.facts import union_by_name
from tallyhouse.operators.projection import evaluate_once
from tallyhouse.schemas import ACCOUNT_KEY, TOTAL

PRICE_TOLERANCE = Decimal("0.01")


def find_balance_rollforward_breaks(balances: DataFrame) -> DataFrame:
    """Find rows whose closing balance differs from the opening balance plus the day's net movements."""
    additions = null_to_zero("inflow") + null_to_zero("order_adjustment")
    deductions = (
        null_to_zero("outflow")
        + null_to_zero("inflow_fee")
        + null_to_zero("outflow_fee")
    )
    expected = (col("opening") + additions - deductions).cast(TOTAL)
    return balances.select(
        *(
            "entity",
            "period",
            "tier",
            "account_alias",
            "biz_date",
            "opening",
            "closing",
        ),
        expected.alias("expected_closing"),
        (col("closing") - expected).alias("difference"),
    ).filter(col("difference") != 0)


def find_balance_continuity_breaks(balances: DataFrame) -> DataFrame:
    """Find days on which an account's opening balance differs from its previous closing balance.

    Rows are deduplicated per account and day by latest period, then highest closing and opening balance.
    """
    daily_balances = (
        balances.dropna(subset=["account_alias", "biz_date", "opening", "closing"])
        .groupBy(*account_key_columns(), "biz_date")
        .agg(F.max(struct("period", "closing", "opening")).alias("standing"))
    )
    day_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("biz_date")
    return (
        daily_balances.select(
            *ACCOUNT_KEY,
            "biz_date",
            "standing.opening",
            lag("biz_date").over(day_window).alias("previous_date"),
            lag("standing.closing").over(day_window).alias("previous_closing"),
        )
        .withColumn(
            "difference", (col("opening") - col("previous_closing")).cast(TOTAL)
        )
        .filter(col("difference") != 0)
    )


def reconcile_ledger_to_balances(ledger: DataFrame, balances: DataFrame) -> DataFrame:
    """Compare each account's daily net movement in the ledger and its balance sheet, and assign a match status.

    Both sides are unioned and aggregated together, which needs one shuffle and no outer join.
    """
    ledger_flows = ledger.select(
        *account_key_columns(),
        entry_day().alias("biz_date"),
        col("amount").alias("ledger_net"),
    )
    balance_flows = balances.select(
        *account_key_columns(),
        "biz_date",
        (null_to_zero("inflow") - null_to_zero("outflow")).alias("balance_net"),
    )
    status = (
        when(col("balance_net").isNull(), "ledger_only")
        .when(col("ledger_net").isNull(), "balance_only")
        .when(col("difference") == 0, "matched")
        .otherwise("different")
    )
    return (
        union_by_name([ledger_flows, balance_flows])
        .dropna(subset=["account_alias", "biz_date"])
        .groupBy(*ACCOUNT_KEY, "biz_date")
        .agg(
            total("ledger_net").alias("ledger_net"),
            total("balance_net").alias("balance_net"),
        )
        .withColumn(
            "difference", null_to_zero("ledger_net") - null_to_zero("balance_net")
        )
        .withColumn("status", status)
    )


def reconcile_report_to_ledger(report: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find days on which an entity's reported deposits, withdrawals or expenses differ from its ledger."""
    item = when(col("subject_l1") == EXPENSE, EXPENSE).when(
        col("subject_l2").isin(DEPOSIT, WITHDRAWAL), col("subject_l2")
    )
    booked = ledger.select(
        "entity",
        entry_day().alias("biz_date"),
        item.alias("item"),
        col("amount").alias("booked"),
    )
    reported = report.select(
        "entity", "biz_date", "item", col("amount").alias("reported")
    )
    return (
        union_by_name([reported, booked])
        .filter(
            col("item").isin(DEPOSIT, WITHDRAWAL, EXPENSE) & col("biz_date").isNotNull()
        )
        .groupBy(uppercase_column("entity"), "biz_date", "item")
        .agg(
            sum_or_zero("reported").alias("reported"),
            sum_or_zero("booked").alias("booked"),
        )
        .withColumn("difference", col("reported") - col("booked"))
        .filter(col("difference") != 0)
    )


def find_expense_price_mismatches(expenses: DataFrame) -> DataFrame:
    """Find parsed expenses whose amount differs from the memo's quantity times unit price by more than a cent."""
    line_items = expenses.select(
        "entity", "period", "entry_ts", "subject_l4", "quantity", "unit_price", "amount"
    )
    return (
        evaluate_once(
            line_items, expected=line_total(col("quantity"), col("unit_price"))
        )
        .withColumn("difference", F.abs("amount") - col("expected"))
        .filter(F.abs("difference") > lit(PRICE_TOLERANCE))
    )
