"""A minimal file share for end-to-end job tests."""

from datetime import date, datetime

from tallyhouse import layout
from tests.support.workbooks import ITEM_HEADER, workbook

RUN_DATE = date(2022, 5, 20)
FEB, MAR, APR, MAY = (date(2022, month, 1) for month in range(2, 6))


def make_simple_workbook(amount):
    """Build a valid workbook in which each fact sums to `amount`, with one account named after that amount."""
    noon = datetime(2022, 5, 1, 12)
    alias = f"a{amount}"
    return workbook(
        {
            **{sheet: [["金额"]] for sheet in layout.PLAIN_LEDGER_SHEETS},
            "日报": [
                [ITEM_HEADER, "2022/5/17", "2022/5/18"],
                ["三、利润", amount, 0],
                *([marker] for marker in ("九、可分配现金", "余额表", "坏帐")),
            ],
            "费用": [
                ["日期", "三级科目", "简称", "金额", "摘要"],
                [noon, "推广", alias, amount, "ad/1/2/3/acme/预付"],
            ],
            "余额表-银行": [
                ["日期", "简称", "期末金额", "摘要"],
                [noon, alias, amount],
            ],
            "余额表-三方": [["日期", "摘要"]],
            "运营信息": [["日期", "单量", "投注额", "金额"], [noon, 1, 10, amount]],
            "三方与银行资料": [[*"abcdefghijklmnopq"], [1, "bank", alias, "some bank"]],
        }
    )


def make_simple_share():
    """Build four months of workbooks keyed by path. Entity ``gone`` stops after April, and one May file is corrupt."""
    amounts = {
        **{
            "2022-2/home": 2,
            "2022-3/home": 3,
            "2022-4/home": 4,
            "2022-5/home": 5,
            "2022-5/HOME.desk": 500,
        },
        **{
            "2022-2/abroad": 20,
            "2022-3/abroad": 30,
            "2022-4/abroad": 40,
            "2022-5/abroad": 50,
            "2022-4/gone": 400,
        },
    }
    files = {
        f"share/{name}.xlsx": make_simple_workbook(amount)
        for name, amount in amounts.items()
    }
    return {**files, "share/2022-5/broken.xlsx": b"not a workbook"}
