"""The four denormalized views that analysts query, one per fact, covering both tiers.

The tiers are unioned before the joins, so each lookup runs once. A view takes either converted rows or
stored rows plus `rates`. In the latter case it joins entity currency and attributes in a single lookup and
parses memos last, so even with large lookup tables the rows stay narrow and are shuffled only twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, upper, year

from tallyhouse.functions.dates import week_number
from tallyhouse.functions.text import uppercase_column
from tallyhouse.operators.conversion import Rates
from tallyhouse.operators.facts import preserve_original_amounts, prepare_for_conversion
from tallyhouse.operators.joins import lookup_many
from tallyhouse.operators.mappings import Mappings, join_accounts
from tallyhouse.schemas import BALANCES, LEDGER, OPERATIONS, REPORT, Fact

VIEW_NAMES = {
    REPORT: "daily_report_view",
    LEDGER: "ledger_view",
    BALANCES: "balance_view",
    OPERATIONS: "operations_view",
}

# Output columns of each view. Downstream dashboards depend on this order.
DAILY_REPORT_COLUMNS = """
    item biz_date amount entity period amount_converted division_no office_no subject_l1 subject_l2 subject_l3
    account_code closing_cycle group_no region company week_no week_start week_end
""".split()
LEDGER_COLUMNS = """
    subject_l1 subject_l2 subject_l3 subject_l4 entry_ts period amount entity txn_count account_alias provider memo
    handler entry_type own_card other_card counterparty account_memo group_name provider_code bank_tier division_no
    closing_time closing_cycle entity_code group_no seq_no user_count quantity unit_price duration note prepaid bundle
    memo_currency foreign_amount memo_rate amount_converted company
""".split()
BALANCE_COLUMNS = """
    account_alias entity provider source_sheet period biz_date balance_diff backoffice_income memo order_adjustment
    outflow_fee outflow_count outflow inflow_fee inflow_count inflow opening closing purpose account_memo group_name
    provider_code bank_tier division_no entity_code group_no closing_time closing_cycle leased_card_bank company
""".split()
OPERATIONS_COLUMNS = "tier entity period biz_date order_count stake amount stake_converted amount_converted".split()


def week_bounds(report: DataFrame, by_year: bool = False) -> DataFrame:
    """Return the first and last reported date and the number of reported days for each tier and week.

    Unless `by_year` is set, weeks with the same number are grouped across all years in the tier.
    """
    dates_df = report.select("tier", "biz_date").dropna(subset="biz_date").distinct()
    return (
        _with_week(dates_df)
        .groupBy(*_week_key(by_year))
        .agg(
            F.min("biz_date").alias("week_start"),
            F.max("biz_date").alias("week_end"),
            count("*").alias("days"),
        )
    )


def daily_report_view(
    report: DataFrame,
    mappings: Mappings,
    by_year: bool = False,
    rates: Rates | None = None,
) -> DataFrame:
    """Enrich converted report rows with entity attributes, subjects and week bounds.

    The week bounds use a join rather than a window. There are at most 54 per tier and year, so
    they are broadcast to avoid shuffling the report rows.
    """
    df = mappings.join_subjects(
        _with_entity_attributes(REPORT, report, mappings, DAILY_REPORT_COLUMNS, rates)
    )
    bounds_df = broadcast(week_bounds(report, by_year))
    return (
        _with_week(df)
        .join(bounds_df, _week_key(by_year), "left")
        .select(DAILY_REPORT_COLUMNS)
    )


def ledger_view(
    ledger: DataFrame,
    accounts: DataFrame,
    mappings: Mappings,
    rates: Rates | None = None,
) -> DataFrame:
    """Enrich converted ledger entries with parsed memo fields and account, provider and entity attributes.

    The provider comes from the account register, which is more reliable than the value typed on the entry.
    """
    df = _with_entity_attributes(
        LEDGER, ledger.drop("provider"), mappings, LEDGER_COLUMNS, rates
    )
    df = join_accounts(
        df, accounts, uppercase_column("provider"), uppercase_column("account_memo")
    )
    df = prepare_for_conversion(LEDGER, mappings.join_providers(df))
    return df.withColumns(
        {name: upper(name) for name in ("account_alias", "memo")}
    ).select(LEDGER_COLUMNS)


def balance_view(
    balances: DataFrame,
    accounts: DataFrame,
    mappings: Mappings,
    rates: Rates | None = None,
) -> DataFrame:
    """Enrich converted balances with account, provider and entity attributes.

    Alias and provider come from the account register, so both are null for unregistered accounts.
    """
    account_cols = (
        upper("account_alias").alias("registered"),
        uppercase_column("provider"),
        uppercase_column("account_memo"),
    )
    df = join_accounts(
        balances.drop("provider"), accounts, *account_cols, "leased_card_bank"
    )
    df = _with_entity_attributes(
        BALANCES, mappings.join_providers(df), mappings, BALANCE_COLUMNS, rates
    )
    return df.withColumns(
        {"account_alias": col("registered"), "memo": upper("memo")}
    ).select(BALANCE_COLUMNS)


def build_fact_view(
    fact: Fact,
    df: DataFrame,
    accounts: DataFrame,
    mappings: Mappings,
    rates: Rates | None = None,
) -> DataFrame:
    """Build the denormalized view for the given fact."""
    if fact is REPORT:
        return daily_report_view(df, mappings, rates=rates)
    if fact is LEDGER:
        return ledger_view(df, accounts, mappings, rates)
    if fact is BALANCES:
        return balance_view(df, accounts, mappings, rates)
    return (rates.convert(df, fact.converted) if rates else df).select(
        OPERATIONS_COLUMNS
    )


def register_views(
    facts: Mapping[Fact, DataFrame], accounts: DataFrame, mappings: Mappings
) -> None:
    """Register a temporary view for each fact under its name in `VIEW_NAMES`.

    A view is bound to the files its tables had at read time, so register the views again after each job.
    """
    for fact, df in facts.items():
        build_fact_view(fact, df, accounts, mappings).createOrReplaceTempView(
            VIEW_NAMES[fact]
        )


def _with_entity_attributes(
    fact: Fact,
    df: DataFrame,
    mappings: Mappings,
    view_columns: list[str],
    rates: Rates | None,
) -> DataFrame:
    """Join the entity attributes listed in `view_columns`, and convert amounts if `rates` is given."""
    entity_cols = [
        name
        for name in mappings.entity_map.columns
        if name in view_columns and name != "entity"
    ]
    if not rates:
        return mappings.join_entities(df, *entity_cols)
    lookup_tables = [
        mappings.entity_map.select(uppercase_column("entity"), *entity_cols),
        rates.currencies,
    ]
    df = lookup_many(df, lookup_tables, {"entity": upper("entity")})
    return rates.convert_from_currency(
        preserve_original_amounts(fact, df), fact.converted
    )


def _with_week(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"cal_year": year("biz_date"), "week_no": week_number(col("biz_date"))}
    )


def _week_key(by_year: bool) -> list[str]:
    return ["tier", "cal_year", "week_no"] if by_year else ["tier", "week_no"]
