"""Tests for currency conversion and the jobs that apply it to stored rows."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tallyhouse.operators.conversion import explicit_rate_month
from tallyhouse.schemas import BALANCES, REPORT
from tallyhouse.sources.warehouse import Warehouse
from tests.support.compare import collect_rows, collect_values
from tests.support.tables import fact_rows, make_myr_rates

RUN_DATE = date(2022, 3, 15)
NOV = date(2021, 11, 1)
DEC = date(2021, 12, 1)
JAN = date(2022, 1, 1)
FEB = date(2022, 2, 1)
MAR = date(2022, 3, 1)


@pytest.fixture
def rates(spark):
    return make_myr_rates(spark, (DEC, "1.5"), (JAN, "1.51"), (FEB, "1.52"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def make_foreign_currency_balances(spark, tier, *periods):
    rows = (
        {
            "entity": "ABROAD",
            "period": p,
            "tier": tier,
            "closing": 100,
            "inflow_count": 7,
        }
        for p in periods
    )
    return {BALANCES: fact_rows(spark, BALANCES, rows)}


def read_closing_balances(warehouse, tier):
    return dict(
        collect_rows(warehouse.table(BALANCES, tier).read(), "period", "closing")
    )


def test_converted_amounts_are_rounded_half_away_from_zero(spark, rates):
    df = fact_rows(
        spark,
        REPORT,
        (
            {"entity": "abroad", "period": JAN, "amount": a}
            for a in ("-0.0001", "0.0003")
        ),
    )
    assert collect_values(rates.convert(df), "amount_converted") == [
        Decimal("-0.0002"),
        Decimal("0.0005"),
    ]


def test_missing_rate_does_not_fall_back_to_another_month(spark, rates):
    df = fact_rows(
        spark,
        REPORT,
        (
            {"entity": e, "period": "2022-04-01", "amount": 100}
            for e in ("abroad", "home")
        ),
    )
    assert collect_rows(rates.convert(df), "entity", "amount_converted") == [
        ("abroad", None),
        ("home", 100),
    ]
    assert collect_rows(rates.without_rate(df), "entity", "currency", "rate_month") == [
        ("abroad", "MYR", MAR)
    ]


def test_duplicate_rate_raises_instead_of_duplicating_report_rows(spark):
    duplicate_rates = make_myr_rates(spark, (FEB, "1.5"), (FEB, "1.6"))
    with pytest.raises(PySparkException, match="more than one row"):
        duplicate_rates.convert(
            fact_rows(spark, REPORT, [{"entity": "abroad", "amount": 1}])
        ).collect()


@pytest.mark.parametrize(
    "pairs", [[(DEC, JAN), (NOV, JAN)], [(DEC, date(2022, 1, 15))]]
)
def test_explicit_rate_month_rejects_ambiguous_pairs(spark, pairs):
    with pytest.raises(ValueError):
        explicit_rate_month(pairs)
