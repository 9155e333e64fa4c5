"""Conversion of amounts to the reporting currency.

A foreign entity's amounts are converted at the previous month's rate, which is the latest available
at the start of the month. If that rate is missing, the converted amount is null: there is no
fallback to another month's rate or to a rate of 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    format_string,
    greatest,
    lit,
    raise_error,
    struct,
    upper,
    when,
)

from tallyhouse.functions.text import uppercase_column
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import MONEY, MONEY_LIMIT

AMOUNT_COLUMNS = {"amount_converted": "amount"}
MISSING_RATE = "missing_rate"
AMOUNT_OVERFLOW = "amount_overflow"

_DUPLICATE_RATE_MESSAGE = "the rate table has more than one row for %s in %s"


class DuplicateRateError(ValueError):
    """The rate table has multiple rows for the same currency and month, so the rate is ambiguous."""


def previous_month() -> Column:
    """Return the default rate month: the month before the row's period."""
    return add_months("period", -1)


def explicit_rate_month(pairs: Iterable[tuple[date, date]]) -> Column:
    """Map a row's period to its rate month using (rate month, period) pairs; unmapped periods give null."""
    pairs = set(pairs)
    if len({period for _, period in pairs}) < len(pairs):
        raise ValueError("a period can have only one rate month")
    if any(month.day != 1 for pair in pairs for month in pair):
        raise ValueError("rate months and periods are given by their first day")
    cases = (
        when(col("period") == period, rate_month)
        for rate_month, period in sorted(pairs)
    )
    return coalesce(*cases, lit(None).cast("date"))


@dataclass(frozen=True, eq=False)
class Rates:
    """Lookup tables for currency conversion.

    Attributes:
        entity_currency: (entity, currency) for each entity that books in a foreign currency.
        fx_rates: (currency, rate_month, rate), in reporting currency per unit.
    """

    entity_currency: DataFrame
    fx_rates: DataFrame

    def validate(self) -> None:
        """Eagerly raise `DuplicateRateError` on duplicate rates, so that a job fails before its first write."""
        if self._summary.duplicate:
            raise DuplicateRateError(
                _DUPLICATE_RATE_MESSAGE % tuple(self._summary.duplicate)
            )

    @property
    def currencies(self) -> DataFrame:
        """The `currency` of each upper-cased foreign `entity`."""
        return self.entity_currency.select(uppercase_column("entity"), "currency")

    @property
    def safe_amount(self) -> float:
        """An absolute amount below which conversion cannot overflow the money type at any of the rates."""
        return 0.99 * MONEY_LIMIT / max(1.0, float(self._summary.highest or 0))

    def with_currency(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the `currency` of each row's entity. Domestic rows get null, or are dropped by an ``inner`` join."""
        return lookup(df, self.currencies, {"entity": upper("entity")}, how)

    def with_rate(
        self,
        df: DataFrame,
        month: Column,
        output_col: str = "rate",
        currency: str = "currency",
    ) -> DataFrame:
        """Add the rate for the `currency` column as `output_col`, requiring an exact match on `month`."""
        duplicate_error = raise_error(
            format_string(
                _DUPLICATE_RATE_MESSAGE, "currency", col("rate_month").cast("string")
            )
        )
        rate = when(col("copies") > 1, duplicate_error).otherwise(col("rate"))
        rates = self._by_month.select("currency", "rate_month", rate.alias(output_col))
        return lookup(df, rates, {"currency": col(currency), "rate_month": month})

    def convert(
        self,
        df: DataFrame,
        columns: Mapping[str, str] = AMOUNT_COLUMNS,
        rate_month: Column | None = None,
    ) -> DataFrame:
        """Convert local-currency columns to the reporting currency, rounding half up to four decimal places.

        Source columns are not modified, so conversion is idempotent. A result that overflows the money
        type becomes null, so that one mistyped amount can't fail a load; `unconverted` reports such rows.

        Args:
            columns: Mapping of output column to source column.
            rate_month: Each row's rate month; defaults to `previous_month`. Rows where it is null
                are out of scope and, like domestic rows, keep their original amounts.
        """
        return self.convert_from_currency(self.with_currency(df), columns, rate_month)

    def convert_from_currency(
        self,
        df: DataFrame,
        columns: Mapping[str, str] = AMOUNT_COLUMNS,
        rate_month: Column | None = None,
    ) -> DataFrame:
        """Like `convert`, for a DataFrame that already has a `currency` column."""
        month = previous_month() if rate_month is None else rate_month
        with_rates = self.with_rate(df, month)
        needs_conversion = col("currency").isNotNull() & month.isNotNull()
        rate = col("rate")

        def convert_amount(amount: Column) -> Column:
            return when(needs_conversion, (amount * rate).try_cast(MONEY)).otherwise(
                amount
            )

        converted_cols = {
            output_col: convert_amount(col(source_col))
            for output_col, source_col in columns.items()
        }
        return with_rates.withColumns(converted_cols).drop("currency", "rate")

    def unconverted(
        self, df: DataFrame, max_amount: Column, rate_month: Column | None = None
    ) -> DataFrame:
        """Return the rows where `convert` fails to convert an amount, with `currency`, `rate_month` and `reason`.

        Args:
            max_amount: The largest absolute source amount in each row.
        """
        month = previous_month() if rate_month is None else rate_month
        rate = col("rate")
        foreign_rows = (
            self.with_currency(df, "inner")
            .withColumn("rate_month", month)
            .dropna(subset="rate_month")
        )
        overflows = F.abs(F.round(max_amount * rate, 4)) >= MONEY_LIMIT
        reason = when(rate.isNull(), MISSING_RATE).when(overflows, AMOUNT_OVERFLOW)
        with_rates = self.with_rate(foreign_rows, col("rate_month"))
        return (
            with_rates.withColumn("reason", reason).dropna(subset="reason").drop("rate")
        )

    def without_rate(
        self, df: DataFrame, rate_month: Column | None = None
    ) -> DataFrame:
        """Return the rows that `convert` has no rate for, with the missing rate's `currency` and `rate_month`."""
        return self.unconverted(df, lit(0), rate_month)

    @cached_property
    def _summary(self) -> Row:
        first_duplicate = F.min(
            when(col("copies") > 1, struct("currency", "rate_month"))
        )
        return self._by_month.agg(
            first_duplicate.alias("duplicate"), F.max(F.abs("rate")).alias("highest")
        ).first()

    @cached_property
    def _by_month(self) -> DataFrame:
        grouped = self.fx_rates.groupBy("currency", "rate_month")
        return grouped.agg(count("*").alias("copies"), F.max("rate").alias("rate"))


def max_abs_amount(amount_cols: Iterable[str]) -> Column:
    """Return the largest absolute value across the given columns, or 0 if all are null."""
    return greatest(*map(F.abs, amount_cols), lit(0))
