"""Named audit queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.audit import (
    completeness,
    lending,
    linked_accounts,
    lookups,
    reconciliation,
    sampling,
    transfers,
)
from tallyhouse.books import AccountingTables
from tallyhouse.operators.expenses import structured_expenses
from tallyhouse.schemas import BALANCES, CLOSED, LEDGER, REPORT


def unmapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities, accounts, items and providers that are missing from the lookup tables."""
    tables = AccountingTables(spark, data_dir)
    return lookups.find_unmapped_keys(tables.facts(), tables.accounts, tables.mappings)


def repeated_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lookup keys and count the extra rows that each adds to the views."""
    tables = AccountingTables(spark, data_dir)
    return lookups.find_duplicate_lookup_keys(
        tables.facts([LEDGER, BALANCES, REPORT]), tables.accounts, tables.mappings
    )


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely registered account for each unregistered ledger alias."""
    tables = AccountingTables(spark, data_dir)
    return lookups.alias_suggestions(tables.ledger, tables.accounts)


def tier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which an entity has rows in both tiers, which the views double-count."""
    return completeness.tier_overlap(AccountingTables(spark, data_dir).facts())


def repeated_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger entries that appear to have been booked or loaded more than once."""
    return completeness.find_duplicate_ledger_entries(
        AccountingTables(spark, data_dir).ledger
    )


def out_of_period_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize entries that are undated or dated outside their booking period."""
    return completeness.out_of_period_entries(AccountingTables(spark, data_dir).ledger)


def missing_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges for which an entity's profit figure is missing."""
    return completeness.find_missing_report_days(
        AccountingTables(spark, data_dir).report
    )


def balance_rollforward_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose closing balance differs from the opening balance plus net movements."""
    return reconciliation.find_balance_rollforward_breaks(
        AccountingTables(spark, data_dir).balances
    )


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an account's opening balance differs from its previous closing balance."""
    return reconciliation.find_balance_continuity_breaks(
        AccountingTables(spark, data_dir).balances
    )


def ledger_balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's daily ledger movements to the flows on its balance sheet."""
    tables = AccountingTables(spark, data_dir)
    return reconciliation.reconcile_ledger_to_balances(tables.ledger, tables.balances)


def report_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which reported deposits, withdrawals or expenses differ from the ledger."""
    tables = AccountingTables(spark, data_dir)
    return reconciliation.reconcile_report_to_ledger(tables.report, tables.ledger)


def expense_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses whose amount doesn't match the quantity and unit price in their memo."""
    return reconciliation.find_expense_price_mismatches(
        structured_expenses(AccountingTables(spark, data_dir).ledger)
    )


def transfer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match internal transfers one-to-one and flag those booked on only one side."""
    return transfers.transfer_matching(AccountingTables(spark, data_dir).ledger)


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a deterministic audit sample of closed entries, weighted by value."""
    tables = AccountingTables(spark, data_dir)
    return sampling.monetary_unit_sample(
        tables.rates.convert(tables.ledger.filter(col("tier") == CLOSED))
    )


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared account numbers, logins or phones."""
    return linked_accounts.linked_account_groups(
        AccountingTables(spark, data_dir).accounts
    )


def intercompany_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net loans between each pair of entities and the amount not eliminated on consolidation."""
    tables = AccountingTables(spark, data_dir)
    return lending.compute_intercompany_positions(
        tables.rates.convert(tables.ledger), tables.accounts
    )


def loan_chain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities reachable from the largest entity through chains of loans."""
    tables = AccountingTables(spark, data_dir)
    return lending.loan_chain_reach(
        tables.ledger, tables.accounts, lending.get_largest_entity(tables.ledger)
    )


def circular_lending_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of entities whose loans form a cycle."""
    tables = AccountingTables(spark, data_dir)
    return lending.circular_lending_groups(tables.ledger, tables.accounts)
