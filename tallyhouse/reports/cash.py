"""Cash reports: positions, flows, fees, frozen funds and idle accounts.

Rows are aggregated to one per account and day before any window function, so even the busiest
account sends at most one row per calendar day to a task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.dates import entry_day
from tallyhouse.functions.numbers import null_to_zero, safe_divide, total, sum_or_zero
from tallyhouse.functions.text import account_key_columns, uppercase_column
from tallyhouse.layout import DEPOSIT, FROZEN_FUNDS, WITHDRAWAL
from tallyhouse.operators.mappings import Mappings, join_accounts
from tallyhouse.schemas import ACCOUNT_KEY, TOTAL
from tallyhouse.sources.scratch import checkpoint

IDLE_AFTER_DAYS = 30


def latest_balances(balances: DataFrame) -> DataFrame:
    """Return each account's latest closing balance, breaking ties by latest period, then highest balance.

    The output is also valid input, so it can be unioned with newer rows and aggregated incrementally.
    """
    return (
        balances.dropna(subset=["account_alias", "biz_date", "closing"])
        .groupBy(*account_key_columns())
        .agg(F.max(struct("biz_date", "period", "closing")).alias("latest"))
        .select(*ACCOUNT_KEY, "latest.*")
    )


def daily_cash_position(balances: DataFrame) -> DataFrame:
    """Return each entity's unconverted cash for every calendar day, forward-filling missing account balances.

    To avoid generating a row per account and day, each reported balance is converted to a delta
    from the account's previous one. An entity's cash is the running sum of those deltas.
    """
    daily_balances = (
        balances.dropna(subset=["account_alias", "biz_date", "closing"])
        .groupBy(*account_key_columns(), "biz_date")
        .agg(F.max(struct("period", "closing"))["closing"].alias("closing"))
    )
    previous_closing = lag("closing").over(
        Window.partitionBy(*ACCOUNT_KEY).orderBy("biz_date")
    )
    daily_changes = (
        daily_balances.withColumn("previous", previous_closing)
        .groupBy("entity", col("biz_date").alias("reported_on"))
        .agg(
            F.sum(col("closing") - null_to_zero("previous")).alias("change"),
            count_if(col("previous").isNull()).alias("opened"),
            count("*").alias("reported"),
        )
    )
    entity_window = Window.partitionBy("entity").orderBy("reported_on")
    positions = daily_changes.withColumns(
        {
            "cash": F.sum("change").over(entity_window).cast(TOTAL),
            "accounts": F.sum("opened").over(entity_window),
            "holds_until": coalesce(
                date_sub(lead("reported_on").over(entity_window), 1), "reported_on"
            ),
        }
    )
    daily_positions = positions.withColumn(
        "biz_date", explode(sequence("reported_on", "holds_until"))
    )
    reported_accounts = when(
        col("biz_date") == col("reported_on"), col("reported")
    ).otherwise(0)
    return daily_positions.select(
        "entity",
        "biz_date",
        "cash",
        "accounts",
        reported_accounts.alias("reported_accounts"),
    )


def idle_accounts(
    accounts: DataFrame, ledger: DataFrame, balances: DataFrame, as_of: date
) -> DataFrame:
    """Return registered accounts with no ledger entry in the last thirty days, and their latest balances."""
    registered_accounts = (
        accounts.dropna(subset="account_alias")
        .select(*account_key_columns())
        .distinct()
    )
    last_entries = (
        ledger.filter(entry_day() <= as_of)
        .groupBy(*account_key_columns())
        .agg(F.max(entry_day()).alias("last_entry_day"))
    )
    last_balances = latest_balances(balances.filter(col("biz_date") <= as_of))
    idle_days = datediff(lit(as_of), "last_entry_day")
    return (
        registered_accounts.join(last_entries, list(ACCOUNT_KEY), "left")
        .filter(idle_days.isNull() | (idle_days >= IDLE_AFTER_DAYS))
        .join(last_balances, list(ACCOUNT_KEY), "left")
        .select(
            *ACCOUNT_KEY,
            "last_entry_day",
            idle_days.alias("idle_days"),
            col("closing").alias("last_closing"),
        )
    )


def frozen_funds_aging(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return each account's outstanding frozen funds, unconverted, by aging bucket. Releases are applied FIFO."""
    amount = col("amount")
    daily_totals = (
        ledger.filter((col("subject_l1") == FROZEN_FUNDS) & (entry_day() <= as_of))
        .dropna(subset="account_alias")
        .groupBy(*account_key_columns(), entry_day().alias("day"))
        .agg(
            sum_or_zero(when(amount < 0, -amount)).alias("frozen"),
            sum_or_zero(when(amount > 0, amount)).alias("released"),
        )
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY)
    cumulative_outstanding = F.sum("frozen").over(
        account_window.orderBy("day")
    ) - F.sum("released").over(account_window)
    remaining = col("remaining")
    outstanding = daily_totals.withColumn(
        "remaining", least("frozen", cumulative_outstanding)
    ).filter(remaining > 0)

    age = datediff(lit(as_of), "day")
    aging_buckets = {
        "days_0_30": age <= 30,
        "days_31_90": age.between(31, 90),
        "days_over_90": age > 90,
    }
    return outstanding.groupBy(*ACCOUNT_KEY).agg(
        total(remaining).alias("outstanding"),
        F.min("day").alias("oldest_day"),
        *(
            sum_or_zero(when(in_bucket, remaining)).alias(name)
            for name, in_bucket in aging_buckets.items()
        ),
    )


def deposit_withdrawal_flows(ledger: DataFrame, mappings: Mappings) -> DataFrame:
    """Aggregate converted ledger entries into daily customer deposits and withdrawals per company."""
    is_deposit = col("subject_l2") == DEPOSIT
    amount = col("amount_converted")
    txn_count = col("txn_count")
    amount_exprs = {
        "deposits": when(is_deposit, amount),
        "withdrawals": when(~is_deposit, -amount),
        "net_flow": amount,
    }
    count_exprs = {
        "deposit_txns": when(is_deposit, txn_count),
        "withdrawal_txns": when(~is_deposit, txn_count),
        "unconverted_entries": amount.isNull().cast("int"),
    }
    daily_entity_totals = (
        ledger.filter(col("subject_l2").isin(DEPOSIT, WITHDRAWAL))
        .groupBy("entity", entry_day().alias("entry_day"))
        .agg(
            *(
                F.sum(expr).alias(name)
                for name, expr in {**amount_exprs, **count_exprs}.items()
            )
        )
    )
    return (
        mappings.join_entities(daily_entity_totals, "company", spread_by=())
        .groupBy("company", "entry_day")
        .agg(
            *(sum_or_zero(name).alias(name) for name in amount_exprs),
            *(null_to_zero(F.sum(name)).alias(name) for name in count_exprs),
        )
    )


def provider_fee_rates(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each registered provider's monthly volume, fees, fee rate and volume share from converted balances."""
    account_totals = balances.groupBy("entity", "account_alias", "period").agg(
        total(null_to_zero("inflow") + null_to_zero("outflow")).alias("volume"),
        total(null_to_zero("inflow_fee") + null_to_zero("outflow_fee")).alias("fees"),
    )
    provider_totals = checkpoint(
        join_accounts(
            account_totals, accounts, uppercase_column("provider"), spread_by=()
        )
        .groupBy("period", "provider")
        .agg(total("volume").alias("volume"), total("fees").alias("fees"))
    )
    monthly_totals = provider_totals.groupBy("period").agg(
        F.sum("volume").alias("all_volume")
    )
    return (
        provider_totals.join(monthly_totals, "period")
        .withColumns(
            {
                "fee_rate": safe_divide("fees", "volume"),
                "volume_share": safe_divide("volume", "all_volume"),
            }
        )
        .drop("all_volume")
    )
