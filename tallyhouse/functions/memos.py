"""Expressions for parsing structured expense memos.

The full format is ``item/quantity/unit price/months/payee/note`` and the short format is
``item/payee/note``. A full memo's note may end in foreign-currency details: ``*100USD*6.35``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, regexp_replace, split, upper, when

from tallyhouse.functions.numbers import first_number, parse_grouped_number
from tallyhouse.functions.text import normalize_digits, keyword_flag
from tallyhouse.layout import BUNDLE_KEYWORD, PREPAID_KEYWORD

FULL_MEMO_FIELDS = (
    "subject_l4",
    "quantity",
    "unit_price",
    "duration",
    "counterparty",
    "note",
)
SHORT_MEMO_FIELDS = ("subject_l4", "counterparty", "note")
NUMERIC_FIELDS = ("quantity", "unit_price", "duration")


def split_memo(memo: Column) -> Column:
    """Uppercase a memo and split it on slashes. Any text after the last field is left unsplit."""
    return split(upper(memo), "/", len(FULL_MEMO_FIELDS) + 1)


def parse_short_memo(parts: Column) -> dict[str, Column]:
    """Parse the fields of a short memo. Missing fields are null and empty strings are preserved."""
    return {name: get(parts, index) for index, name in enumerate(SHORT_MEMO_FIELDS)}


def parse_full_memo(parts: Column) -> dict[str, Column]:
    """Parse the fields of a full memo and derive flags from its note. Malformed numbers become null."""
    fields = {name: get(parts, index) for index, name in enumerate(FULL_MEMO_FIELDS)}
    return {
        **fields,
        **{name: parse_grouped_number(fields[name]) for name in NUMERIC_FIELDS},
        "prepaid": keyword_flag(fields["note"], PREPAID_KEYWORD),
        "bundle": keyword_flag(fields["note"], BUNDLE_KEYWORD),
    }


def split_note(note: Column) -> Column:
    """Normalize a note's digits to ASCII and split it on asterisks. Return null if it has no asterisk."""
    return when(note.contains("*"), split(normalize_digits(note), r"\*"))


def parse_foreign_payment(parts: Column) -> dict[str, Column]:
    """Currency, foreign amount and rate from the pieces of a note such as ``预付*100USD*6.35``.

    These describe the payment and feed no conversion. Thousands separators aren't understood
    here: ``*1,200USD`` gives the amount 1 in the currency ``,USD``.
    """
    payment, rate = get(parts, 1), get(parts, 2)
    return {
        "memo_currency": regexp_replace(payment, r"[0-9().+?:]", ""),
        "foreign_amount": first_number(payment),
        "memo_rate": first_number(rate),
    }
