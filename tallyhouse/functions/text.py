"""Expressions for normalizing manually entered text."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, translate, upper, when

from tallyhouse.layout import NULL_TOKENS


def uppercase_column(name: str) -> Column:
    """Uppercase a column for case-insensitive key comparison, preserving its name."""
    return upper(name).alias(name)


def account_key_columns() -> list[Column]:
    """Return the case-insensitive account key columns: entity and alias."""
    return [uppercase_column("entity"), uppercase_column("account_alias")]


def strip_identifier(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks from a pasted account or phone number."""
    return btrim(text, lit(" \t\n\r"))


def null_tokens(text: Column) -> Column:
    """Replace placeholders such as ``nan`` with null. Only exact matches count, so ``finance`` is unchanged."""
    return when(~text.isin(*NULL_TOKENS), text)


def normalize_digits(text: Column) -> Column:
    """Convert full-width digits from Chinese input methods to ASCII."""
    return translate(text, "０１２３４５６７８９", "0123456789")


def keyword_flag(text: Column, keyword: str) -> Column:
    """Return ``Y`` if the text contains the keyword, otherwise null."""
    return when(text.contains(keyword), "Y")


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords. Return false for null input."""
    return coalesce(reduce(or_, map(text.contains, keywords)), lit(False))
