"""Regex matchers for definite PII and for candidates that need classification.

Quantifiers are possessive, and no pattern retries inside a run it has already failed to match. A long
run of letters or digits is therefore scanned in linear time without growing the stack.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    lit,
    regexp_extract_all,
    reverse,
    size,
    split,
    transform,
    when,
)

from tallyhouse.llm.privacy.spans import SpanMatcher


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    checksum = aggregate(
        transform(reverse(_extract_digits(value)), luhn_term), lit(0), add
    )
    return size(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return size(_extract_digits(value)).between(9, 15)


_LOCAL = r"[A-Za-z0-9._%+-]"
_LABEL = r"[A-Za-z0-9-]++"

# Matches that pass validation are always treated as PII.
BASE_MATCHERS = (
    SpanMatcher(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
        needs=("@",),
    ),
    SpanMatcher("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", valid=_is_ip),
    SpanMatcher("card", r"[0-9](?:[ -]?[0-9])++", valid=_is_card),
    SpanMatcher("phone", r"\+[0-9][ ().0-9-]+[0-9]", needs=("+",), valid=_is_phone),
)

_ANY_LOCAL = r"[\p{L}0-9._%+-]"
_ANY_LABEL = r"[\p{L}0-9-]++"
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at (?=[\p{L}0-9-]++ dot ))"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_KEY = r"[A-Za-z0-9_+/-]"

# High-recall matchers whose candidates may overlap. The classifier decides which ones are PII.
CANDIDATE_MATCHERS = (
    SpanMatcher("number", r"[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+"),
    SpanMatcher("number", r"[0-9](?:[./-]?[0-9]){6,}+"),
    SpanMatcher(
        "number",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?[0-9]{3,4}[ .-][0-9]{4}",
        needs=("(",),
    ),
    SpanMatcher("number", r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ -][0-9]{4}){3}(?![0-9])"),
    SpanMatcher(
        "account",
        r"[A-Z]{2}[0-9]{2}(?<!\w{5})(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    SpanMatcher(
        "secret",
        rf"(?<!{_KEY})(?={_KEY}{{16}})(?![A-Za-z][a-z]*+(?!{_KEY})){_KEY}++={{0,2}}",
    ),
    SpanMatcher("secret", r"""(?<=[=:] ?["']?)[^\s"']{6,}+""", needs=("=", ":")),
    SpanMatcher(
        "device",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,}+(?!\w)",
        needs=(":",),
    ),
    SpanMatcher(
        "contact",
        rf"(?<!{_ANY_LOCAL}){_ANY_LOCAL}++{_AT}{_ANY_LABEL}(?:{_DOT}{_ANY_LABEL})++",
        needs=("@", "(at", "[at", " dot "),
    ),
)

BASE_KINDS = [matcher.kind for matcher in BASE_MATCHERS]
CANDIDATE_KINDS = list(dict.fromkeys(matcher.kind for matcher in CANDIDATE_MATCHERS))
