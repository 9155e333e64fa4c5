"""Source workbook layout: sheet names, headers, section markers and bookkeeping labels.

All values are matched exactly, including whitespace and case.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# The eleven sheets of a workbook.
REPORT_SHEET = "日报"
PLAIN_LEDGER_SHEETS = ("充值提现", "收支调整", "冻结", "借入借出", "借出台湾")
EXPENSE_SHEET = "费用"
BALANCE_SHEETS = ("余额表-银行", "余额表-三方")
OPERATIONS_SHEET = "运营信息"
ACCOUNT_SHEET = "三方与银行资料"
LEDGER_SHEETS = (*PLAIN_LEDGER_SHEETS, EXPENSE_SHEET)
ALL_SHEETS = (
    REPORT_SHEET,
    *LEDGER_SHEETS,
    *BALANCE_SHEETS,
    OPERATIONS_SHEET,
    ACCOUNT_SHEET,
)

# Headers used to validate that a sheet can be loaded.
ITEM_HEADER = "项   目"
DATE_HEADER = "日期"
AMOUNT_HEADER = "金额"
MEMO_HEADER = "摘要"
SCRATCH_HEADER_PREFIX = "Unnamed"

# Maps each table column to its source header.
HEADERS = {
    "seq_no": "序号",
    "entry_ts": DATE_HEADER,
    "biz_date": DATE_HEADER,
    "subject_l1": "一级科目",
    "subject_l2": "二级科目",
    "subject_l3": "三级科目",
    "entry_type": "类型",
    "account_alias": "简称",
    "provider": "三方名/银行名",
    "amount": AMOUNT_HEADER,
    "txn_count": "充提笔数",
    "user_count": "充提人数",
    "own_card": "本方卡号",
    "other_card": "对方卡号",
    "handler": "经手人",
    "memo": MEMO_HEADER,
    "purpose": "用途",
    "opening": "期初金额",
    "closing": "期末金额",
    "inflow": "收入金额",
    "outflow": "支出金额",
    "inflow_fee": "收入手续费",
    "outflow_fee": "支出手续费",
    "inflow_count": "收入笔数",
    "outflow_count": "支出笔数",
    "order_adjustment": "掉补单",
    "backoffice_income": "后台收入",
    "balance_diff": "余额差",
    "order_count": "单量",
    "stake": "投注额",
}

# Daily report line items used as section markers or in business rules.
PROFIT_ITEM = "三、利润"
DISTRIBUTABLE_CASH_ITEM = "九、可分配现金"
BALANCE_SECTION_ITEM = "余额表"
BAD_DEBT_ITEM = "坏帐"
FIGURES_NOT_RECEIVED = "未到帐"

# First-level ledger subjects.
CUSTOMER_FUNDS = "充值提现"
EXPENSE = "费用"
FROZEN_FUNDS = "冻结"
LOANS = "借入借出"
OUTSIDE_LOANS = "借出台湾"

# Second-level ledger subjects; the first two are also line items of the daily report.
DEPOSIT = "充值"
WITHDRAWAL = "提现"
INTERNAL_TRANSFER = "内部转账"

# Expense memos: the cutover date for structured memos, the third-level subjects that use the short
# format (commission, card fraud, security deposit), and the note keywords for prepaid and bundle.
MEMO_CUTOVER = date(2022, 3, 9)
SHORT_MEMO_SUBJECTS = ("系统佣金", "被盗刷", "保证金")
PREPAID_KEYWORD = "预付"
BUNDLE_KEYWORD = "套餐"

# Placeholder strings that earlier exports wrote for missing values.
NULL_TOKENS = ("nan", "NaT", "None")


@dataclass(frozen=True)
class Layout:
    """Workbook parsing options for a load.

    Attributes:
        history: Use the legacy workbook format. The report ends at its balance section and the
            expense sheet is parsed like any other ledger sheet.
        cutoff: The last day with complete data. Report columns after it are excluded.
        month_end: Normalize rows for archiving. Timestamps on plain ledger sheets are truncated to
            the day, and placeholder strings on balance sheets become null.
    """

    history: bool = False
    cutoff: date | None = None
    month_end: bool = False


CURRENT = Layout()
MONTH_END = Layout(month_end=True)
HISTORY = Layout(history=True)
