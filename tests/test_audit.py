"""Stress tests for audits that use custom algorithms, checked against their brute-force reference SQL.

All card and phone numbers are synthetic.
"""

from datetime import datetime, timedelta
from itertools import product
from random import Random

import pytest

from tallyhouse.audit.lending import circular_lending_groups
from tallyhouse.audit.transfers import transfer_matching
from tallyhouse.catalog import discover_queries, load_query_sql
from tests.support.compare import (
    assert_matches_sql,
    connect_duckdb,
    collect_rows,
    collect_values,
)
from tests.support.tables import write_input_tables

BASE_ENTRY = {"entity": "a", "period": "2022-03-01", "tier": "closed"}


@pytest.fixture
def checked(spark, tmp_path):
    """Provide a function that runs a query on the given tables, checks it against its SQL and returns the result."""

    def run_and_verify(name, **tables):
        data_dir = write_input_tables(tmp_path, **tables)
        result = discover_queries()[name](spark, data_dir)
        assert_matches_sql(result, connect_duckdb(data_dir), load_query_sql()[name])
        return result

    return run_and_verify


def make_transfer_entry(day, amount):
    cards = dict(zip(("own_card", "other_card"), "12" if amount < 0 else "21"))
    entry_ts = datetime(2022, 2, 28) + timedelta(days=day)
    return {
        **BASE_ENTRY,
        "subject_l2": "内部转账",
        "entry_ts": entry_ts,
        "amount": amount,
        **cards,
    }


def make_loan_entry(lender, card):
    return {
        **BASE_ENTRY,
        "entity": f"e{lender}",
        "subject_l1": "借入借出",
        "amount": -1,
        "other_card": f"card {card}",
    }


def make_account_row(entity, card):
    return {"entity": f"e{entity}", "account_no": f"card {card}"}


def test_payment_matches_earliest_receipt_within_three_days(checked):
    entries = [
        *(make_transfer_entry(day, -5) for day in (2, 2, 3, 10)),
        *(make_transfer_entry(day, 5) for day in (1, 5, 6, 14)),
    ]
    result = collect_rows(
        checked("transfer_matching", ledger_entries=entries),
        "status",
        "sent_day",
        "received_day",
    )
    assert [
        (status, sent and sent.day, received and received.day)
        for status, sent, received in result
    ] == [
        ("matched", 2, 5),
        ("matched", 3, 6),
        ("unreceived", 2, None),
        ("unreceived", 10, None),
        ("unsent", None, 1),
        ("unsent", None, 14),
    ]


def test_transfer_matching_on_high_volume_routes(checked):
    rng = Random(0)
    amounts = rng.choices([1, -1, 1, -1, 2, 2, -2, 3, -3, -3], k=900)
    checked(
        "transfer_matching",
        ledger_entries=[
            make_transfer_entry(rng.randrange(120), amount) for amount in amounts
        ],
    )


def test_transfer_matching_scales_to_route_spanning_many_days(spark):
    ledger = spark.range(200_000).selectExpr(
        "'a' as entity",
        "'内部转账' as subject_l2",
        "timestampadd(day, id div 2 + id % 2 * 3, timestamp_ntz '1900-01-01') as entry_ts",
        "if(id % 2 = 0, -5, 5) as amount",
        "string(id % 2) as own_card",
        "string(1 - id % 2) as other_card",
    )
    matched = transfer_matching(ledger).selectExpr(
        "status", "datediff(received_day, sent_day) as days"
    )
    assert collect_rows(matched.groupBy("status", "days").count()) == [
        ("matched", 3, 100_000)
    ]


def test_monetary_unit_sample_with_many_duplicate_entries(checked, as_if_large):
    copy_counts = {
        "0.0001": 50,
        "33333.3333": 2000,
        "-50000": 300,
        "100000": 7,
        "250000.5": 9,
        "7": 20_000,
    }
    entries = [
        {**BASE_ENTRY, "amount": amount}
        for amount, count in copy_counts.items()
        for _ in range(count)
    ]
    checked("monetary_unit_sample", ledger_entries=entries)


def test_alias_suggestions_for_all_short_aliases(checked):
    aliases = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab𠀀", repeat=length)
    ]
    registered = Random(0).sample(aliases, 50)
    checked(
        "alias_suggestions",
        ledger_entries=[
            {**BASE_ENTRY, "account_alias": alias} for alias in [*aliases, "x" * 300]
        ],
        account_register=[
            {"entity": "A", "account_alias": alias}
            for alias in [*registered, "x" * 301]
        ],
    )


@pytest.mark.parametrize("name", ["loan_chain_reach", "circular_lending_groups"])
def test_loans_to_cards_shared_by_many_entities(checked, name):
    rng = Random(0)
    shared_cards = {
        "x": range(0, 25),
        "y": range(20, 32),
        "z": range(60, 63),
        "own": range(70, 72),
    }
    accounts = [make_account_row(entity, entity) for entity in range(80)]
    accounts += [
        make_account_row(entity, card)
        for card, entities in shared_cards.items()
        for entity in entities
    ]
    loans = [
        make_loan_entry(lender, lender + rng.choice([-1, 0, 1, 2]))
        for lender in rng.choices(range(68), k=90)
    ]
    loans += [
        make_loan_entry(lender, card)
        for card in "xy"
        for lender in rng.sample(range(35), 15)
    ]
    loans += [
        make_loan_entry(60, "z"),
        make_loan_entry(61, "z"),
        make_loan_entry(70, "own"),
        *[make_loan_entry(3, "x")] * 9,
    ]

    assert checked(name, ledger_entries=loans, account_register=accounts).count() > 20


def test_borrowers_are_counted_once_across_many_overlapping_cards(checked):
    rng = Random(1)
    accounts = [
        make_account_row(entity, card)
        for card in range(12)
        for entity in rng.sample(range(60), 1 + 3 * card)
    ]
    loans = [
        make_loan_entry(lender, card)
        for lender in range(60)
        for card in rng.sample(range(12), 3)
    ]
    assert (
        checked(
            "circular_lending_groups", ledger_entries=loans, account_register=accounts
        ).count()
        > 50
    )


def test_circular_lending_avoids_join_explosion_on_shared_cards(spark):
    # Every entity lends to both cards, and the middle fifth of the entities have both registered.
    cards = spark.range(50_000).selectExpr(
        "id", "string(id) as entity", "explode(array('x', 'y')) as account_no"
    )
    ledger = cards.selectExpr(
        "entity", "'借入借出' as subject_l1", "-1 as amount", "account_no as other_card"
    )
    groups = circular_lending_groups(
        ledger, cards.filter("if(account_no = 'x', id < 30000, id >= 20000)")
    )
    assert collect_rows(groups.groupBy("group_size", "borrowers").count()) == [
        (50_000, 49_999, 50_000)
    ]


def test_long_loan_chain_is_fully_traversed(checked):
    loans = [make_loan_entry(n, n + 1) for n in range(18)]
    accounts = [make_account_row(n, n) for n in range(19)]
    assert (
        max(
            collect_values(
                checked(
                    "loan_chain_reach", ledger_entries=loans, account_register=accounts
                ),
                "hops",
            )
        )
        == 18
    )


def test_account_linking_avoids_join_explosion_on_placeholder_phone(spark, tmp_path):
    accounts = [
        {"entity": f"e{n % 7}", "account_alias": f"a{n}", "phone": "000"}
        for n in range(20_000)
    ]
    accounts += [{"entity": "e0", "account_alias": "alone", "login_name": "000"}]
    groups = discover_queries()["linked_account_groups"](
        spark, write_input_tables(tmp_path, account_register=accounts)
    )
    assert collect_rows(
        groups.groupBy(
            "group_entity", "group_alias", "group_accounts", "group_entities"
        ).count()
    ) == [
        ("E0", "A0", 20_000, 7, 20_000),
        ("E0", "ALONE", 1, 1, 1),
    ]
