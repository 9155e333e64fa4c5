"""Named views and reports over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.books import AccountingTables
from tallyhouse.defaults import RUN_DATE
from tallyhouse.operators.expenses import structured_expenses
from tallyhouse.reports import (
    cash,
    cash_flow,
    currency,
    profit,
    spending,
    statements,
    views,
)
from tallyhouse.schemas import BALANCES, LEDGER, OPERATIONS, REPORT, Fact


def daily_report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily line items in both currencies, with entity, subjects and week. Also registers a temp view."""
    tables = AccountingTables(spark, data_dir)
    return _publish_view(
        REPORT,
        views.daily_report_view(tables.report, tables.mappings, rates=tables.rates),
    )


def ledger_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries with memo fields, both amounts, account, provider and entity. Also registers a temp view."""
    tables = AccountingTables(spark, data_dir)
    return _publish_view(
        LEDGER,
        views.ledger_view(
            tables.ledger, tables.accounts, tables.mappings, tables.rates
        ),
    )


def balance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily balances in the reporting currency, with account attributes. Also registers a temp view."""
    tables = AccountingTables(spark, data_dir)
    return _publish_view(
        BALANCES,
        views.balance_view(
            tables.balances, tables.accounts, tables.mappings, tables.rates
        ),
    )


def operations_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operations records of both tiers in both currencies. Also registers a temp view."""
    return _publish_view(
        OPERATIONS,
        AccountingTables(spark, data_dir)
        .converted(OPERATIONS)
        .select(views.OPERATIONS_COLUMNS),
    )


def week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last reported day of each week number in the daily view, across all years."""
    return views.week_bounds(AccountingTables(spark, data_dir).report)


def week_bounds_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last reported day of each week, by tier and year."""
    return views.week_bounds(AccountingTables(spark, data_dir).report, by_year=True)


def daily_report_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the daily report across all entities to one row per month and item, and one column per day."""
    return statements.daily_report_crosstab(
        AccountingTables(spark, data_dir).converted(REPORT)
    )


def consolidated_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly statement across all entities, with subtotals at each subject level."""
    tables = AccountingTables(spark, data_dir)
    return statements.consolidated_statement(tables.converted(REPORT), tables.mappings)


def weekly_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals by entity and report item, with the week-over-week change."""
    return statements.weekly_item_totals(
        AccountingTables(spark, data_dir).converted(REPORT)
    )


def group_profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly profit by group, company and entity, with subtotals and a grand total."""
    tables = AccountingTables(spark, data_dir)
    return profit.group_profit_rollup(tables.converted(REPORT), tables.mappings)


def profit_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's daily profit with month-to-date, year-to-date and rolling seven-day totals."""
    return profit.profit_to_date(AccountingTables(spark, data_dir).converted(REPORT))


def entity_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by monthly profit, with the month-over-month change."""
    return profit.entity_profit_ranking(
        AccountingTables(spark, data_dir).converted(REPORT)
    )


def operating_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's monthly turnover, result and expenses, with margin and order size."""
    tables = AccountingTables(spark, data_dir)
    return profit.operating_margins(
        tables.converted(OPERATIONS), tables.rates.convert(tables.ledger)
    )


def daily_cash_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's daily cash position, forward-filling balances on days without a report."""
    return cash.daily_cash_position(AccountingTables(spark, data_dir).balances)


def cash_flow_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile opening to closing cash by entity and month, with the FX effect and unexplained residual."""
    tables = AccountingTables(spark, data_dir)
    return cash_flow.cash_flow_statement(tables.ledger, tables.balances, tables.rates)


def idle_accounts(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return registered accounts with no ledger entry in the last thirty days, and their latest balances."""
    tables = AccountingTables(spark, data_dir)
    return cash.idle_accounts(tables.accounts, tables.ledger, tables.balances, as_of)


def frozen_funds_aging(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each account's outstanding frozen funds by aging bucket."""
    return cash.frozen_funds_aging(AccountingTables(spark, data_dir).ledger, as_of)


def deposit_withdrawal_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's daily customer deposits and withdrawals in the reporting currency."""
    tables = AccountingTables(spark, data_dir)
    return cash.deposit_withdrawal_flows(
        tables.rates.convert(tables.ledger), tables.mappings
    )


def provider_fee_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare banks and payment providers by monthly volume and effective fee rate."""
    tables = AccountingTables(spark, data_dir)
    return cash.provider_fee_rates(tables.converted(BALANCES), tables.accounts)


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten payees by spend for each month and expense subject."""
    tables = AccountingTables(spark, data_dir)
    return spending.top_counterparties(
        tables.rates.convert(structured_expenses(tables.ledger))
    )


def prepaid_amortization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amortize prepaid expenses over the months they cover, with the remaining prepaid balance."""
    return spending.prepaid_amortization(
        structured_expenses(AccountingTables(spark, data_dir).ledger)
    )


def foreign_expense_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the memo rates of foreign-currency expenses with the official rates."""
    tables = AccountingTables(spark, data_dir)
    return spending.foreign_expense_rates(
        structured_expenses(tables.ledger), tables.rates
    )


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each required exchange rate, whether it is missing, and how many rows depend on it."""
    tables = AccountingTables(spark, data_dir)
    return currency.rate_coverage(tables.facts().values(), tables.rates)


def currency_translation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect on reported profit of converting at the prior-month rate instead of the same-month rate."""
    tables = AccountingTables(spark, data_dir)
    return currency.currency_translation_effect(tables.report, tables.rates)


def _publish_view(fact: Fact, view: DataFrame) -> DataFrame:
    view.createOrReplaceTempView(views.VIEW_NAMES[fact])
    return view
