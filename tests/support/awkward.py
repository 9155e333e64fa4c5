"""Random test data drawn from small pools of edge-case values, so that ties, duplicates and nulls are common.

All names, card numbers, logins, phone numbers and corrupt file contents are synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyhouse import schemas
from tests.support.workbooks import ITEM_HEADER, workbook

ENTITIES = [
    "Big",
    "BIG",
    "big",
    "Big",
    "Éa",
    "éA",
    "甲 b",
    "c",
    "d",
    "e",
    "f",
    "𠀀",
    "ｚ",
]
PERIODS = [date(2021, month, 1) for month in (3, 11, 12)] + [
    date(2022, month, 1) for month in range(1, 6)
]
ALIASES = [
    "ab",
    "AB",
    "aab",
    "abb",
    "ba",
    "a",
    "",
    "ab ",
    "甲b",
    "乙b",
    "𠀀b",
    "abc",
    "xyz",
    None,
]
CARDS = ["001", "002", "003", "004", "005", "006", "007", "008", "1", "", None]
PROVIDERS = ["Pay", "PAY", "bank", "其他", "", None]
ITEMS = [
    "三、利润",
    "三、利润",
    "三、利润",
    "充值",
    "提现",
    "费用",
    "vip",
    "VIP",
    "利息 ",
]
AMOUNTS = [
    "0",
    "100",
    "-100",
    "100",
    "-100",
    "0.0001",
    "-0.0005",
    "33.3333",
    "-250000",
    "99999.9999",
    "100000",
]
SUBJECTS = [
    *[
        ("充值提现", "充值"),
        ("充值提现", "提现"),
        ("费用", "技术"),
        ("费用", "行政"),
        ("费用", "充值"),
        ("费用", None),
    ],
    *[
        ("收支调整", "内部转账"),
        ("收支调整", "内部转账"),
        ("冻结", "冻结"),
        ("借入借出", "借出"),
        (None, "费用"),
        (None, None),
    ],
]
MEMO_NUMBERS = [
    "1",
    "2",
    "3",
    "12",
    "120",
    "121",
    "1,500",
    "1.5",
    " 7 ",
    "1e2",
    "-2",
    "0.000049",
    "",
    "x",
    "１２",
]
NOTES = [
    "预付",
    "预付",
    "套餐预付*100usd*6.35",
    "*１２MYR*１.５",
    "*1,200usd*@6.3",
    "a*100usd",
    "*(0)*7",
    "*myr*待定",
    "*",
    "",
]

NUMBER_CELLS = [
    *[
        0,
        7,
        -3,
        100,
        Decimal("12.5"),
        Decimal("12.0"),
        Decimal("0.00005"),
        Decimal("-1.23456"),
        Decimal("1E+17"),
    ],
    *[
        "12.5",
        " 4 ",
        "+.5",
        "1e3",
        "1,200",
        "12d",
        "合计",
        "１２",
        "\t5",
        "5\n",
        "-5.5元",
        "1,234.50元",
        True,
        None,
    ],
]
DATE_CELLS = [
    *[
        datetime(2022, 3, 8, 23, 59, 59),
        datetime(2022, 3, 9),
        datetime(2022, 3, 13, 2, 30),
        datetime(2022, 4, 2, 8),
    ],
    *[
        "2022/3/9",
        "2022-03-10 07:08:09",
        "2022/3-9",
        "2022/2/30",
        " 2022/3/9",
        "2022-3",
    ],
    *["2021年5月3日", "月底", 44630, None],
]
TEXT_CELLS = [
    "x",
    "Ab",
    "ab",
    " 007\t",
    "　007",
    "NaT",
    " None ",
    "None",
    "finance",
    12,
    False,
    None,
]
PERIOD_CLOSES = [
    ("2021-12-01", "2022-02-05", "done"),
    ("2021-12-01", "2022-05-19", "done"),
    ("2022-01-01", "2022-03-05", "done"),
    ("2022-01-01", "2022-05-20", None),
    ("2022-03-01", "2022-05-02", "failed"),
]


class _RandomDataGenerator(Random):
    """Seeded generator of test rows, sheets and files."""

    def repeated(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5)

    def mapping(self, schema, keys):
        key, *attributes = schema
        values = ["p", "q", None]
        return [
            {
                key: self.choice([*keys, None]),
                **{a: self.choice(values) for a in attributes},
            }
            for _ in keys
        ]

    def fact(self, make_fields, count):
        rows = []
        for _ in range(count):
            period = self.choice(PERIODS)
            day = period + timedelta(
                days=self.choice([-40, -1, 0, 0, 1, 2, 4, 7, 8, 9, 12, 19, 20, 30])
            )
            key_fields = {"entity": self.choice(ENTITIES), "period": period}
            rows.append(
                {**key_fields, **make_fields(day if self.random() > 0.05 else None)}
            )
        return [
            {**row, "tier": self.choice(schemas.TIERS)}
            for row in self.repeated(rows) + [rows[0]] * (count // 10)
        ]

    def entry(self, day):
        subject_l1, subject_l2 = self.choice(SUBJECTS)
        cards = ["001", "001", "002", None] if subject_l2 == "内部转账" else CARDS
        if subject_l1 == "借入借出" and self.random() < 0.7:
            cards = ["unregistered"]
        return {
            "seq_no": self.choice([1, None]),
            "entry_ts": day
            and f"{day} {self.choice(['00:00:00', '02:30:00', '23:59:59'])}",
            "subject_l1": subject_l1,
            "subject_l2": subject_l2,
            "subject_l3": self.subject_l3(),
            "account_alias": self.choice(ALIASES),
            "provider": self.choice(PROVIDERS),
            "amount": self.choice(AMOUNTS),
            "txn_count": self.choice([0, 3, None]),
            "own_card": self.choice(cards),
            "other_card": self.choice(cards),
            "memo": self.memo(),
        }

    def subject_l3(self):
        return self.choice(["服务器", "服务器", "推广", "租房保证金", None])

    def memo(self):
        numbers = self.choices(MEMO_NUMBERS, k=3)
        fields = [
            self.choice(["vps", "café", ""]),
            *numbers,
            self.choice("abcdefghijklmnAé"),
            self.choice(NOTES),
            "z",
        ]
        return (
            "/".join(fields[: self.choice([1, 2, 3, 5, 6, 6, 6, 6, 7])])
            if self.random() > 0.1
            else None
        )

    def balance(self, day):
        measures = {
            name: self.choice([*AMOUNTS[:7], "0", "0", None])
            for name in schemas.BALANCE_MONEY
        }
        attributes = {
            "account_alias": self.choice(ALIASES),
            "provider": "typed",
            "memo": self.choice(["m", None]),
        }
        return {
            "source_sheet": "余额表-银行",
            "biz_date": day,
            "inflow_count": 2,
            **attributes,
            **measures,
        }

    def report_line(self, day):
        return {
            "item": self.choice(ITEMS),
            "biz_date": day,
            "amount": self.choice([*AMOUNTS, "0", None]),
        }

    def operation(self, day):
        volumes = {
            name: self.choice(["0", "2.5", "100", None])
            for name in ("order_count", "stake")
        }
        return {"biz_date": day, "amount": self.choice(AMOUNTS), **volumes}

    def account(self):
        identifiers = [*map(str, range(40)), "001", "", "", None, None]
        return {
            "entity": self.choice(ENTITIES),
            "account_alias": self.choice(ALIASES),
            "provider": self.choice(PROVIDERS),
            "account_no": self.choice(CARDS if self.random() < 0.5 else identifiers),
            "login_name": self.choice(identifiers),
            "phone": self.choice(identifiers[20:]) if self.random() < 0.3 else None,
            "leased_card_bank": self.choice(["b", None]),
            "account_memo": self.choice(["note", None]),
        }

    def paths(self):
        names = [
            "Big.xlsx",
            "BIG.desk.xlsx",
            "big.xlsx",
            "Éa.xlsx",
            "甲 b.xlsx",
            "cxlsx",
        ]
        folders = ["2021-12", *(f"2022-{month}" for month in range(1, 7))]
        return [
            f"share/{folder}/{name}"
            for folder in folders
            for name in self.sample(names, 4)
        ]

    def files(self):
        invalid_paths = "2022-05/d.xlsx 2022-13/d.xlsx 2022-5/old/d.xlsx 2022-5/d.XLSX 2022-4/~$Big.xlsx d.xlsx".split()
        contents = {
            path: workbook(self.sheets())
            for path in [*self.paths(), *(f"share/{p}" for p in invalid_paths)]
        }
        contents["share/2022-4/f.xlsx"] = workbook(self.sheets())
        contents["share/2022-5/f.xlsx"] = contents["share/2022-4/f.xlsx"][:500]
        contents["share/2022-3/f.xlsx"] = b""
        mtimes = ["2022-05-01", "2022-05-18 23:59:59", "2022-05-19"]
        return [
            {"path": p, "modified_at": self.choice(mtimes), "content": content}
            for p, content in contents.items()
        ]

    def sheets(self):
        ledger = {
            **dict.fromkeys(["序号", "金额", "充提笔数"], NUMBER_CELLS),
            **dict.fromkeys(["一级科目", "简称", "本方卡号"], TEXT_CELLS),
            "日期": DATE_CELLS,
            "三级科目": [self.subject_l3() for _ in range(5)],
            "摘要": [self.memo() or None for _ in range(9)],
        }
        balances = {
            "日期": DATE_CELLS,
            **dict.fromkeys(
                ["期初金额", "期末金额", "收入笔数", "掉补单"], NUMBER_CELLS
            ),
            **dict.fromkeys(["简称", "摘要"], TEXT_CELLS),
            "余额差": NUMBER_CELLS,
        }
        operations = {
            "日期": DATE_CELLS,
            **dict.fromkeys(["单量", "投注额", "金额"], NUMBER_CELLS),
        }
        accounts = {f"column {position}": TEXT_CELLS for position in range(1, 18)}
        accounts.update(
            {
                "column 1": NUMBER_CELLS,
                "column 12": NUMBER_CELLS,
                "column 13": DATE_CELLS,
            }
        )
        accounts.update(
            {
                "column 4": ["p", "p", None],
                "column 6": ["007", " 007\r\n"],
                "column 14": ["on"],
            }
        )
        sheets = {
            "日报": self.report_sheet(),
            **{
                name: self.list_sheet(ledger)
                for name in (
                    "充值提现",
                    "收支调整",
                    "冻结",
                    "借入借出",
                    "借出台湾",
                    "费用",
                    "草稿",
                )
            },
            **{
                name: self.list_sheet(balances)
                for name in ("余额表-银行", "余额表-三方")
            },
            "运营信息": self.list_sheet(operations),
            "三方与银行资料": self.list_sheet(accounts),
        }
        return {name: rows for name, rows in sheets.items() if self.random() > 0.05}

    def list_sheet(self, value_pools):
        columns = list(value_pools.items())
        defect_type = self.randrange(8)
        if defect_type == 0:
            self.shuffle(columns)
        elif defect_type == 1:
            columns.pop(self.randrange(len(columns)))
        elif defect_type == 2:
            columns.append(("金额 ", NUMBER_CELLS))
        for unnamed_header in self.sample([None, "Unnamed: 3"], self.randrange(3)):
            columns.insert(
                self.randrange(len(columns) + 1), (unnamed_header, NUMBER_CELLS)
            )
        rows = [
            [self.choice(pool) for _, pool in columns]
            for _ in range(self.choice([0, 6, 9, 12]))
        ]
        return [[header for header, _ in columns], *self.repeated(rows)]

    def report_sheet(self):
        items = [
            "充值",
            "三、利润",
            None,
            "九、可分配现金",
            "余额表",
            "三、利润",
            "bank",
            "坏帐",
            5,
            "九、可分配现金",
            "vip",
        ]
        days = [
            "2022/5/17",
            "2022/5/18",
            None,
            "2022-05-19",
            "2022/05/18",
            "2022/5/20 00:00:00",
            "合计",
        ]
        leading_headers = self.choice(
            [[ITEM_HEADER]] * 6
            + [
                [None, ITEM_HEADER],
                ["Unnamed: 0", ITEM_HEADER],
                ["序号", ITEM_HEADER],
                ["项目"],
            ]
        )
        if self.random() < 0.4:
            items = self.sample(items, 9)
        if self.random() < 0.3:
            days = self.sample(days, 5)
        values = [*NUMBER_CELLS, *[0] * 12, "0", Decimal("0.00001")]
        return [
            [*leading_headers, *days],
            *(
                [*[item] * len(leading_headers), *self.choices(values, k=len(days))]
                for item in items
            ),
        ]
