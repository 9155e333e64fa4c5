"""Tests for query plan properties that affect performance at scale, and for behaviour on empty tables."""

import re
from datetime import date

import pytest

from tallyhouse.books import AccountingTables
from tallyhouse.catalog import discover_queries
from tallyhouse.intake import cleaning
from tallyhouse.intake.errors import find_sheet_errors
from tallyhouse.layout import ALL_SHEETS
from tallyhouse.operators.facts import prepare_for_conversion, union_by_name
from tallyhouse.plans.loading import decoded_once
from tallyhouse.reports.views import build_fact_view
from tallyhouse.schemas import BALANCES, LEDGER
from tallyhouse.sources.workbooks import read_workbooks, require_workbooks
from tests.support.compare import get_physical_plan
from tests.support.tables import write_input_tables

QUERIES = discover_queries()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.M)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "sheets", ["ledger", "expenses", "balances", "operations", "accounts"]
)
def test_list_sheets_are_cleaned_in_one_scan_without_a_shuffle(
    spark, sample_dir, sheets
):
    operators = get_plan_operators(
        getattr(cleaning, f"clean_{sheets}")(
            AccountingTables(spark, sample_dir).sheet_rows
        )
    )
    assert operators.count("Scan") == 1
    assert set(operators) <= {"Scan", "ColumnarToRow", "Filter", "Project", "Generate"}


def test_validation_decodes_each_workbook_once(spark, sample_dir):
    assert (
        get_plan_operators(
            find_sheet_errors(
                read_workbooks(AccountingTables(spark, sample_dir).workbook_files)
            )
        ).count("MapInArrow")
        == 1
    )


@pytest.mark.parametrize("name", ["ledger_view", "balance_view", "operations_extract"])
def test_views_do_not_shuffle_facts_when_lookups_are_small(spark, sample_dir, name):
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+)", get_physical_plan(QUERIES[name](spark, sample_dir))
    )
    assert shuffle_keys == ["currency"]


@pytest.mark.parametrize(
    "name", ["retired_workbooks", "late_workbook_saves", "register_sources"]
)
def test_file_listings_prune_content_column(spark, sample_dir, name):
    assert "content" not in "".join(
        re.findall(
            "ReadSchema: .*", get_physical_plan(QUERIES[name](spark, sample_dir))
        )
    )


def test_load_pushes_down_period_filter_and_cleaning_prunes_sheet_partitions(
    spark, sample_dir
):
    workbooks_df = require_workbooks(
        AccountingTables(spark, sample_dir).workbook_files, [date(2022, 3, 1)]
    )
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(path,share/2022-3/\)",
        get_physical_plan(workbooks_df),
    )
    with decoded_once(workbooks_df, ALL_SHEETS) as decoded_df:
        assert re.search(
            r"PartitionFilters: .*sheet#",
            get_physical_plan(cleaning.clean_operations(decoded_df)),
        )


def test_ledger_view_shuffles_ledger_twice_when_lookups_exceed_broadcast_threshold(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    entity_rows = [{"entity": f"entity {number}"} for number in range(30_000)]
    data_dir = write_input_tables(
        tmp_path,
        entity_map=entity_rows,
        entity_currency=entity_rows,
        account_register=entity_rows,
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)",
        get_physical_plan(QUERIES["ledger_view"](spark, data_dir)),
    )
    assert sum("own_card" in columns for columns in shuffle_inputs) == 2
    assert not any("unit_price" in columns for columns in shuffle_inputs)


def test_frequent_cards_avoids_single_partition_shuffle(spark, sample_dir):
    assert "SinglePartition" not in get_physical_plan(
        QUERIES["frequent_cards"](spark, sample_dir)
    )


def test_every_view_join_splits_skewed_partitions_of_identical_rows(
    spark, tmp_path, settings, as_if_large
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    data_dir = write_input_tables(
        tmp_path,
        ledger_entries=[
            {"entity": "a", "period": "2022-03-01", "tier": "open", "amount": 1}
        ]
        * 5000,
        account_register=[{"entity": "a", "account_alias": "x"}],
        entity_map=[{"entity": "a"}],
        provider_map=[{"provider": "p"}],
        entity_currency=[{"entity": "a", "currency": "MYR"}],
        fx_rates=[{"currency": "MYR", "rate_month": "2022-02-01", "rate": 2}],
    )
    tables = AccountingTables(spark, data_dir)
    ledger_df = tables.rates.convert(
        prepare_for_conversion(LEDGER, union_by_name([tables.ledger] * 4))
    )
    totals_df = (
        build_fact_view(LEDGER, ledger_df, tables.accounts, tables.mappings)
        .groupBy("entity")
        .sum("amount_converted")
    )

    assert totals_df.collect() == [("a", 40_000)]
    assert (
        len(
            re.findall(
                r"^\(\d+\) SortMergeJoin\(skew=true\)",
                get_physical_plan(totals_df),
                re.M,
            )
        )
        == 5
    )


def test_filters_are_pushed_down_through_currency_conversion(
    spark, sample_dir, as_if_large
):
    assert re.search(
        r"PushedFilters: .*EqualTo\(item,",
        get_physical_plan(QUERIES["profit_to_date"](spark, sample_dir)),
    )


def test_top_counterparties_applies_partial_limit_before_ranking_shuffle(
    spark, sample_dir
):
    assert "row_number(), 10, Partial" in get_physical_plan(
        QUERIES["top_counterparties"](spark, sample_dir)
    )
