"""Parse structured expense memos into columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    lit,
    upper,
    when,
)

from tallyhouse.functions import memos
from tallyhouse.functions.text import contains_any
from tallyhouse.layout import EXPENSE, MEMO_CUTOVER, SHORT_MEMO_SUBJECTS
from tallyhouse.operators.projection import evaluate_once
from tallyhouse.schemas import MEMO_FIELDS


def is_since_cutover(cutover: date = MEMO_CUTOVER) -> Column:
    """Return whether an entry is dated on or after the structured memo cutover, or null if it has no date."""
    return col("entry_ts") >= lit(cutover).cast("timestamp_ntz")


def is_structured_expense() -> Column:
    """Return whether a ledger row is an expense whose memo should use the structured format."""
    return (col("subject_l1") == EXPENSE) & is_since_cutover()


def with_memo_fields(entries: DataFrame, is_structured: Column) -> DataFrame:
    """Add the eleven memo fields and uppercase the memo for rows matching `is_structured`.

    Other rows keep their memo and get null fields. `subject_l3` selects the full or short format.
    All three cases are branches of one projection, so the entries are scanned once.
    """
    memo = when(is_structured, upper("memo")).otherwise(col("memo"))
    parsed = _split_memos(entries, is_structured).withColumns(
        {"memo": memo, **_memo_fields()}
    )
    return parsed.drop("_short", "_full", "_note")


def structured_expenses(ledger: DataFrame) -> DataFrame:
    """Return ledger expenses dated on or after the cutover, with parsed memo fields."""
    return with_memo_fields(ledger.filter(is_structured_expense()), lit(True))


def find_malformed_memos(expenses: DataFrame) -> DataFrame:
    """Return structured expenses with missing or unparseable memo fields, listing those fields in `faults`.

    Intentionally empty fields and missing notes are valid.
    """
    fields = _memo_fields()
    raw_values = {
        name: get("_full", memos.FULL_MEMO_FIELDS.index(name))
        for name in memos.NUMERIC_FIELDS
    }
    required_when = {
        **{
            name: isnotnull("_full") & ~text.eqNullSafe("")
            for name, text in raw_values.items()
        },
        "counterparty": lit(True),
        **dict.fromkeys(("foreign_amount", "memo_rate"), isnotnull("_note")),
    }
    faults = concat_ws(
        ", ",
        *(
            when(required & fields[name].isNull(), name)
            for name, required in required_when.items()
        ),
    )
    checked = evaluate_once(_split_memos(expenses, lit(True)), faults=faults)
    return checked.filter(col("faults") != "").select(*expenses.columns, "faults")


def _split_memos(entries: DataFrame, is_structured: Column) -> DataFrame:
    """Split each structured memo into `_short` or `_full`, and a full memo's note into `_note`."""
    parts = memos.split_memo(col("memo"))
    is_short = contains_any(col("subject_l3"), SHORT_MEMO_SUBJECTS)
    split_cols = {
        "_short": when(is_structured & is_short, parts),
        "_full": when(is_structured & ~is_short, parts),
    }
    note = get("_full", memos.FULL_MEMO_FIELDS.index("note"))
    return entries.withColumns(split_cols).withColumn("_note", memos.split_note(note))


def _memo_fields() -> dict[str, Column]:
    """Build the memo field expressions from the columns added by `_split_memos`."""
    fields = {
        **memos.parse_full_memo(col("_full")),
        **memos.parse_foreign_payment(col("_note")),
    }
    for name, value in memos.parse_short_memo(col("_short")).items():
        fields[name] = coalesce(fields[name], value)
    return {name: fields[name] for name in MEMO_FIELDS}
