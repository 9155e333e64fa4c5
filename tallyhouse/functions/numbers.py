"""Expressions for number parsing and exact decimal arithmetic on monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    try_divide,
    when,
)

from tallyhouse.functions.text import normalize_digits
from tallyhouse.schemas import MEMO_NUMBER, MONEY, TOTAL

# Validate the format before casting: Spark's cast accepts tabs and non-ASCII digits, and hangs or
# throws on exponents in the millions. A cell holds at most 32,767 characters, so a non-zero value
# with an exponent longer than five digits always overflows or underflows.
_MANTISSA = r"(?:\d+(?:\.\d*)?|\.\d+)"
_DECIMAL_PATTERN = rf"^ *[+-]?{_MANTISSA}(?:[eE][+-]?0*\d{{1,5}})? *\z"
_ZERO_MANTISSA_PATTERN = r"^ *[+-]?(?:0+(?:\.0*)?|\.0+)[eE][+-]?\d+ *\z"
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"{_ZERO_MANTISSA_PATTERN}|^ *[+-]?{_MANTISSA}[eE]-0*+\d{{6,}} *\z"
)


def parse_number(text: Column, dtype: str = MONEY) -> Column:
    """Parse a plain decimal such as ``-12.5`` or ``1e3``, rounding half up to `dtype`.

    Return null on invalid input or overflow.
    """
    parsed = when(text.rlike(_DECIMAL_PATTERN), text.try_cast(dtype))
    return coalesce(
        parsed, when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), lit(0).cast(dtype))
    )


def parse_whole_number(text: Column) -> Column:
    """Parse an integer such as ``12``, ``12.0`` or ``1e3``. Return null for any non-zero fraction, however small."""
    integer_part = text.try_cast("decimal(38,19)").try_cast("bigint")
    # A number is an integer if truncation preserves all of its non-zero digits.
    is_integer = regexp_replace(text, "[eE].*|[^1-9]", "") == translate(
        integer_part.cast("string"), "-0", ""
    )
    # Nearly all counts contain only digits, so the first branch skips the decimal arithmetic for them.
    fast_path = when(text.rlike(r"^\d+\z"), text.try_cast("bigint"))
    return fast_path.when(text.rlike(_ZERO_MANTISSA_PATTERN), 0).when(
        text.rlike(_DECIMAL_PATTERN) & is_integer, integer_part
    )


def parse_grouped_number(text: Column, dtype: str = MEMO_NUMBER) -> Column:
    """Parse a decimal with optional thousands separators, such as ``1,500``."""
    return parse_number(replace(text, lit(",")), dtype)


def first_number(text: Column, dtype: str = MEMO_NUMBER) -> Column:
    """Extract the first unsigned number in the text, such as 12.5 from ``USD12.5``."""
    return regexp_extract(text, r"\d+(?:\.\d+)?", 0).try_cast(dtype)


def extract_decimal(text: Column, dtype: str = MONEY) -> Column:
    """Extract a decimal from text that may include separators or a unit, such as ``1,234.50元``.

    If the whole string is numeric, parse it with its sign. Otherwise, require digits on both sides
    of a decimal point, because integers in free text are often unrelated to the amount.
    """
    normalized = normalize_digits(replace(text, lit(",")))
    embedded = regexp_extract(normalized, r"(?<!\d)\d+\.\d+", 0)
    number = when(normalized.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "0").when(
        normalized.rlike(_DECIMAL_PATTERN), normalized
    )
    return number.otherwise(embedded).try_cast(dtype)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Multiply a memo's quantity by its unit price, rounding half up to four decimal places exactly once.

    The full product needs 40 digits, so Spark would first round it to nine places. Multiplying
    the integer and fractional parts of the quantity separately avoids this double rounding.
    """
    fraction = quantity % 1
    integer_product = (quantity - fraction).cast("decimal(14,0)") * unit_price
    fraction_product = fraction.cast("decimal(7,6)") * unit_price
    truncated_fraction_product = (
        fraction_product - fraction_product % lit(Decimal("0.000001"))
    ).cast(MEMO_NUMBER)
    return (integer_product + truncated_fraction_product).cast(TOTAL)


def total(amount: Column | str) -> Column:
    """Aggregate amounts to an exact sum, or null if there are none."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate amounts to an exact sum, or 0 if there are none."""
    return null_to_zero(F.sum(amount)).cast(TOTAL)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_divide(dividend: str, divisor: str) -> Column:
    """Divide two columns as doubles. Return null if either is null or the divisor is 0."""
    return try_divide(col(dividend).cast("double"), col(divisor).cast("double"))
