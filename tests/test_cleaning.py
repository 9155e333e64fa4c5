"""Tests for cleaning rules and their error reporting, using sheets with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from tallyhouse.intake.cleaning import clean_balances, clean_expenses, clean_fact
from tallyhouse.intake.errors import load_errors
from tallyhouse.intake.report_grid import clean_daily_report, find_zero_profit_alerts
from tallyhouse.layout import (
    BALANCE_SHEETS,
    CURRENT,
    HISTORY,
    MONTH_END,
    PLAIN_LEDGER_SHEETS,
    Layout,
)
from tallyhouse.schemas import LEDGER, MEMO_FIELDS
from tests.support.compare import collect_rows, collect_values
from tests.support.workbooks import ITEM_HEADER, make_sheet_rows_df

REPORT_ROWS = [
    [ITEM_HEADER, "2022/3/1", "2022/3/2", "2022/3/3"],
    ["收入", 100, None, 0],
    ["三、利润", 40, 0, 5],
    [None],
    ["九、可分配现金", 10, 10, 0],
    ["余额表"],
    ["三、利润", 0, 5, 0],
    ["坏帐", 1, 2, 0],
]
EXPENSE_HEADERS = ["日期", "三级科目", "金额", "摘要"]


def collect_load_errors(sheet_rows, layout=CURRENT):
    return collect_rows(
        load_errors(sheet_rows, layout), "row_no", "header", "text", "reason"
    )


@pytest.mark.parametrize(
    ("layout", "rows", "days"),
    [
        (Layout(cutoff=date(2022, 3, 2)), [3, 4, 6, 9], [1, 2]),
        (Layout(cutoff=date(2022, 2, 28)), [3, 4, 6, 9], [1, 2, 3]),
        (MONTH_END, [3, 4, 6, 9], [1, 2, 3]),
        (HISTORY, [3, 4, 6], [1, 2, 3]),
    ],
)
def test_daily_report_filters_rows_and_days_by_layout(spark, layout, rows, days):
    report = clean_daily_report(
        make_sheet_rows_df(spark, {"日报": REPORT_ROWS}), layout
    )
    assert collect_rows(report, "row_no", "biz_date") == [
        (row, date(2022, 3, day)) for row in rows for day in days
    ]


def test_report_with_missing_marker_is_rejected(spark):
    sheet_rows = make_sheet_rows_df(spark, {"日报": REPORT_ROWS[:-1]})
    assert clean_daily_report(sheet_rows).isEmpty()
    assert collect_load_errors(sheet_rows) == [(None, None, None, "missing_marker")]
    assert collect_load_errors(sheet_rows, HISTORY) == []


def test_zero_profit_alert_checks_only_first_profit_line_on_cutoff_day(spark):
    sheet_rows = make_sheet_rows_df(spark, {"日报": REPORT_ROWS})
    assert [
        find_zero_profit_alerts(sheet_rows, date(2022, 3, day)).count()
        for day in (1, 2, 3, 4)
    ] == [0, 1, 0, 0]


@pytest.mark.parametrize(
    ("day", "subject", "memo", "expected"),
    [
        (
            "2022/3/9",
            "服务器",
            "vps/2/1,500/12/acme/预付*100usd*6.35",
            {
                **{
                    "subject_l4": "VPS",
                    "quantity": 2,
                    "unit_price": 1500,
                    "duration": 12,
                    "counterparty": "ACME",
                },
                **{"note": "预付*100USD*6.35", "prepaid": "Y"},
                **{
                    "memo_currency": "USD",
                    "foreign_amount": 100,
                    "memo_rate": Decimal("6.35"),
                },
            },
        ),
        ("2022/3/8 23:59:59", "服务器", "vps/2/1,500/12/acme/预付", {}),
        ("2022/3/9", None, "rent/1", {"subject_l4": "RENT", "quantity": 1}),
        (
            "2022/3/9",
            "推广",
            "预付/x//1//套餐/预付",
            {
                "subject_l4": "预付",
                "duration": 1,
                "counterparty": "",
                "note": "套餐",
                "bundle": "Y",
            },
        ),
        (
            "2022/3/9",
            "租房保证金",
            "a/2/预付*1*2",
            {"subject_l4": "A", "counterparty": "2", "note": "预付*1*2"},
        ),
    ],
)
def test_parses_memo_fields(spark, day, subject, memo, expected):
    expense = clean_expenses(
        make_sheet_rows_df(spark, {"费用": [EXPENSE_HEADERS, [day, subject, -1, memo]]})
    ).first()
    assert {
        name: expense[name] for name in MEMO_FIELDS if expense[name] is not None
    } == expected
    assert expense.memo == (memo.upper() if expected else memo)


@pytest.mark.parametrize(
    ("layout", "expected"),
    [
        (
            CURRENT,
            [(1, datetime(2022, 3, 9, 8), None), (2, datetime(2022, 3, 9, 8), "A")],
        ),
        (
            MONTH_END,
            [(1, datetime(2022, 3, 9), None), (2, datetime(2022, 3, 9, 8), "A")],
        ),
        (
            HISTORY,
            [
                (1, datetime(2022, 3, 9, 8), None),
                (2, datetime(2022, 3, 9, 8), None),
                (3, None, None),
            ],
        ),
    ],
)
def test_layout_controls_timestamp_truncation_memo_parsing_and_undated_expenses(
    spark, layout, expected
):
    entry_ts = datetime(2022, 3, 9, 8)
    sheets = {
        "冻结": [EXPENSE_HEADERS, [entry_ts, "s", 1, "a/1"]],
        "费用": [EXPENSE_HEADERS, [entry_ts, "s", 2, "a/1"], [None, "s", 3, "a/1"]],
    }
    entries = clean_fact(LEDGER, make_sheet_rows_df(spark, sheets), layout)
    assert collect_rows(entries, "amount", "entry_ts", "subject_l4") == expected


def test_only_month_end_layout_nulls_placeholder_strings_in_balances(spark):
    sheet_rows = make_sheet_rows_df(
        spark,
        {"余额表-银行": [["日期", "简称", "摘要"], ["2022/3/1", "None", "finance"]]},
    )
    assert collect_rows(clean_balances(sheet_rows), "account_alias", "memo") == [
        ("None", "finance")
    ]
    assert collect_rows(
        clean_balances(sheet_rows, MONTH_END), "account_alias", "memo"
    ) == [(None, "finance")]


@pytest.mark.parametrize(
    ("sheet", "rows", "expected"),
    [
        (
            "冻结",
            [
                ["序号", "日期", "金额"],
                ["补", "月底", 1],
                ["补", "月底", "合计"],
                ["补", "月底", None],
                [1, None, 1],
            ],
            [
                (3, "序号", "补", "bad_number"),
                (3, "日期", "月底", "bad_date"),
                (4, "金额", "合计", "amount_not_numeric"),
            ],
        ),
        (
            "冻结",
            [[None, "金额 "], [1, "x"], [2, "y"]],
            [(None, None, None, "missing_header")],
        ),
        (
            "费用",
            [EXPENSE_HEADERS, [None, "s", 1, "m"], [None, "s"]],
            [(3, "日期", None, "undated_expense")],
        ),
        (
            "余额表-三方",
            [
                ["日期", "期末金额", "收入笔数", "摘要", "余额差"],
                ["2022/3/1", "12.5", 1.5, "m", "x"],
                [None, "x"],
            ],
            [
                (3, "收入笔数", "1.5", "bad_number"),
                (3, "期末金额", "12.5", "text_measure"),
            ],
        ),
        (
            "余额表-三方",
            [["摘要", "日期"], ["m", "2022/3/1"]],
            [(None, None, None, "missing_header")],
        ),
        (
            "运营信息",
            [["日期", "单量", "投注额", "金额"], ["不详", "120单", "1,234.50元", 1]],
            [(3, "单量", "120单", "bad_number"), (3, "日期", "不详", "bad_date")],
        ),
        (
            "三方与银行资料",
            [
                [None, *"abcdefghijklmnopq"],
                ["x", "1", "x", "alias", *[None] * 8, 5, "5月3日"],
            ],
            [(3, "a", "1", "text_measure"), (3, "m", "5月3日", "bad_date")],
        ),
        ("三方与银行资料", [[*"abc"], [1, 2, 3]], [(None, None, None, "wrong_width")]),
        (
            "日报",
            [
                [ITEM_HEADER, "2022/3/1", "合计"],
                ["九、可分配现金", "-", 1],
                ["hidden", "-", 1],
                ["坏帐", 1, 1],
            ],
            [
                (None, "合计", None, "bad_day_header"),
                (3, "2022/3/1", "-", "text_measure"),
            ],
        ),
        ("草稿", [["金额"], ["x"]], []),
    ],
)
def test_data_dropped_by_cleaning_is_reported_as_load_errors(
    spark, sheet, rows, expected
):
    assert collect_load_errors(make_sheet_rows_df(spark, {sheet: rows})) == expected


def test_malformed_memos_are_reported_with_invalid_fields(spark):
    memos = [
        ("推广", "a/1/2/3/payee/*5usd*6"),
        ("推广", "a////payee"),
        ("保证金", "a/payee"),
        ("推广", "a/1/2/1个月/payee/*5usd"),
        ("推广", "a/1"),
        ("保证金", "a"),
    ]
    expenses = [["2022/3/9", subject, -1, memo] for subject, memo in memos]
    sheet_rows = make_sheet_rows_df(spark, {"费用": [EXPENSE_HEADERS, *expenses]})
    assert collect_rows(load_errors(sheet_rows), "row_no", "detail") == [
        (6, "duration, memo_rate"),
        (7, "unit_price, duration, counterparty"),
        (8, "counterparty"),
    ]
    assert collect_values(clean_expenses(sheet_rows), "row_no") == [3, 4, 5, 6, 7, 8]
