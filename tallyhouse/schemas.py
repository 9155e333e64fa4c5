"""Schemas of all tables that the library reads or writes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from tallyhouse import layout

Schema = Mapping[str, str]

MONEY = "decimal(20,4)"
MONEY_LIMIT = 10**16
TOTAL = "decimal(38,4)"
RATE = "decimal(16,4)"
MEMO_NUMBER = "decimal(20,6)"

OPEN = "open"
CLOSED = "closed"
TIERS = (OPEN, CLOSED)


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def _string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


WORKBOOK_FILES = {"path": "string", "modified_at": "timestamp_ntz", "content": "binary"}
SHEET_ROWS = {
    **_string_fields("path", "sheet"),
    "row_no": "int",
    "cells": "array<struct<header: string, kind: string, text: string>>",
}
DECODED_ROWS = {**SHEET_ROWS, **_string_fields("error", "detail")}

ACCOUNT_KEY = ("entity", "account_alias")
BOOKING_FIELDS = {"entity": "string", "period": "date"}
LEDGER_FIELDS = {
    "seq_no": "bigint",
    "entry_ts": "timestamp_ntz",
    **_string_fields(
        "subject_l1",
        "subject_l2",
        "subject_l3",
        "entry_type",
        "account_alias",
        "provider",
    ),
    "amount": MONEY,
    "txn_count": "bigint",
    "user_count": "bigint",
    **_string_fields("own_card", "other_card", "handler", "memo"),
}
MEMO_FIELDS = {
    "subject_l4": "string",
    **dict.fromkeys(("quantity", "unit_price", "duration"), MEMO_NUMBER),
    **_string_fields("counterparty", "note", "prepaid", "bundle", "memo_currency"),
    **dict.fromkeys(("foreign_amount", "memo_rate"), MEMO_NUMBER),
}
BALANCE_MONEY = (
    "opening",
    "closing",
    "inflow",
    "outflow",
    "inflow_fee",
    "outflow_fee",
    "order_adjustment",
    "backoffice_income",
    "balance_diff",
)
BALANCE_COUNTS = ("inflow_count", "outflow_count")
BALANCE_FIELDS = {
    "biz_date": "date",
    **_string_fields("account_alias", "provider", "purpose"),
    **dict.fromkeys(BALANCE_MONEY, MONEY),
    **dict.fromkeys(BALANCE_COUNTS, "bigint"),
    "memo": "string",
}
REPORT_FIELDS = {"item": "string", "biz_date": "date", "amount": MONEY}
OPERATIONS_FIELDS = {
    "biz_date": "date",
    "order_count": MONEY,
    "stake": MONEY,
    "amount": MONEY,
}
ACCOUNT_FIELDS = {
    "seq_no": "bigint",
    **_string_fields(
        "account_type",
        "account_alias",
        "provider",
        "holder",
        "account_no",
        "login_name",
    ),
    **_string_fields("phone", "province", "city", "credit_grade"),
    "price": MONEY,
    "purchase_date": "date",
    **_string_fields("status", "leased_card_bank", "handler", "account_memo"),
}

ACCOUNT_REGISTER = {"entity": "string", **ACCOUNT_FIELDS}
ENTITY_MAP = {
    **_string_fields(
        "entity", "entity_code", "company", "region", "division_no", "office_no"
    ),
    **_string_fields("group_no", "group_name", "closing_time", "closing_cycle"),
}
PROVIDER_MAP = _string_fields("provider", "provider_code", "bank_tier")
SUBJECT_MAP = _string_fields(
    "item", "subject_l1", "subject_l2", "subject_l3", "account_code"
)
ENTITY_CURRENCY = _string_fields("entity", "currency")
FX_RATES = {"currency": "string", "rate_month": "date", "rate": RATE}
CLOSE_LOG = {
    "period": "date",
    **_string_fields("job", "status"),
    **dict.fromkeys(("started_at", "finished_at"), "timestamp_ntz"),
}

LOAD_ERRORS = {
    **_string_fields("path", "sheet"),
    "row_no": "int",
    **BOOKING_FIELDS,
    **_string_fields("header", "text", "reason", "detail"),
}
ALERTS = {"path": "string", **BOOKING_FIELDS, "cutoff_day": "date", "alert": "string"}
MISSING_RATES = {
    **BOOKING_FIELDS,
    "currency": "string",
    "rate_month": "date",
    "row_count": "bigint",
    "reason": "string",
}
REFRESH_STATE = {"newest_save": "timestamp_ntz"}


@dataclass(frozen=True, eq=False)
class Fact:
    """Definition of one of the four fact tables.

    Attributes:
        name: Name used in results and as the fact's warehouse directory.
        source: Input table containing the unconverted rows.
        sheets: Workbook sheets that the fact is read from.
        fields: Schema of the columns entered in the source workbooks.
        converted: Mapping from each reporting-currency column to its local-currency source column.
        headline: Converted column summed for control totals.
        dated_by: Column containing each row's business date.
    """

    name: str
    source: str
    sheets: tuple[str, ...]
    fields: Schema
    converted: Mapping[str, str]
    headline: str = "amount_converted"
    dated_by: str = "biz_date"

    def __repr__(self) -> str:
        return self.name

    @property
    def own_amount(self) -> str:
        """The local-currency input column that `headline` is derived from."""
        return (
            self.headline
            if self.headline in self.fields
            else self.converted[self.headline]
        )

    @property
    def source_schema(self) -> Schema:
        """The schema of the unconverted input table."""
        return {**BOOKING_FIELDS, "tier": "string", **self.fields}

    @property
    def schema(self) -> Schema:
        """The schema of the warehouse table, including source and derived columns."""
        memo_fields = MEMO_FIELDS if layout.EXPENSE_SHEET in self.sheets else {}
        money_fields = dict.fromkeys([*self.converted, *self.converted.values()], MONEY)
        return {**BOOKING_FIELDS, **self.fields, **memo_fields, **money_fields}


LEDGER = Fact(
    name="ledger",
    source="ledger_entries",
    sheets=layout.LEDGER_SHEETS,
    fields=LEDGER_FIELDS,
    converted={"amount_converted": "amount"},
    dated_by="entry_ts",
)
BALANCES = Fact(
    name="balances",
    source="account_balances",
    sheets=layout.BALANCE_SHEETS,
    fields={"source_sheet": "string", **BALANCE_FIELDS},
    converted={name: f"{name}_orig" for name in BALANCE_MONEY},
    headline="closing",
)
REPORT = Fact(
    name="report",
    source="daily_report",
    sheets=(layout.REPORT_SHEET,),
    fields=REPORT_FIELDS,
    converted={"amount_converted": "amount"},
)
OPERATIONS = Fact(
    name="operations",
    source="operating_stats",
    sheets=(layout.OPERATIONS_SHEET,),
    fields=OPERATIONS_FIELDS,
    converted={"stake_converted": "stake", "amount_converted": "amount"},
)
FACTS = (LEDGER, BALANCES, REPORT, OPERATIONS)
HISTORY_FACTS = (LEDGER, BALANCES, REPORT)
