"""Tests for scalar expressions and calendar helpers, using hand-picked cases."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col

from tallyhouse import periods
from tallyhouse.functions import dates, numbers, paths, text
from tallyhouse.schemas import MEMO_NUMBER
from tests.support.tables import make_df

MAY_3 = date(2021, 5, 3)

CASES = {
    numbers.parse_number: {
        **{
            "0": 0,
            "-3": -3,
            " 12.5 ": Decimal("12.5"),
            "1e3": 1000,
            "+.5": Decimal("0.5"),
            "7.": 7,
        },
        **{
            "0.00005": Decimal("0.0001"),
            "-0.00005": Decimal("-0.0001"),
            "9" * 16: 10**16 - 1,
        },
        **dict.fromkeys(
            [
                "",
                "合计",
                "1,200",
                "NaN",
                "12d",
                "１２",
                "\t5",
                "5\n",
                "1e16",
                "1e999999999",
                None,
            ]
        ),
        **dict.fromkeys(["1e-1000", "0e1000", "1e-999999999", "-.0E999999999"], 0),
        **{"1" + "0" * 1000 + "e-1000": 1, "1e1000": None},
    },
    numbers.parse_whole_number: {
        **{
            "12": 12,
            "012": 12,
            "12.0": 12,
            "-4": -4,
            "1e3": 1000,
            str(2**63 - 1): 2**63 - 1,
        },
        **dict.fromkeys(["12.5", "-0.5", str(2**63), "1e-999999999", "补", None]),
        **{
            "0e1000": 0,
            "-1050.000": -1050,
            "1.00000000000000000001": None,
            "0." + "9" * 25: None,
            "1e-30": None,
        },
    },
    numbers.parse_grouped_number: {
        "1,500": 1500,
        "1,2,3.5": Decimal("123.5"),
        ",": None,
        "1个月": None,
    },
    numbers.first_number: {
        "USD12.5": Decimal("12.5"),
        "-7.": 7,
        "1,200": 1,
        "待定": None,
    },
    numbers.extract_decimal: {
        **{
            "1,234.50元": Decimal("1234.5"),
            "-5.5": Decimal("-5.5"),
            "-5.5元": Decimal("5.5"),
            "１２０": 120,
        },
        **dict.fromkeys(["120单", "abc", "1.5E+17", None]),
    },
    dates.parse_timestamp: {
        "2022/3/9": datetime(2022, 3, 9),
        "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
        **dict.fromkeys(
            [
                "2022/3-9",
                "2022/2/30",
                "2022-3",
                " 2022/3/9",
                "2022/3/9 24:00:00",
                "0000-1-1",
            ]
        ),
    },
    dates.parse_loose_date: {
        **dict.fromkeys(
            ["2021/5/3", "bought 2021.5.3", "2021年5月3日", "2021-05-03 10:00:00"],
            MAY_3,
        ),
        **dict.fromkeys(
            ["unknown", "2021/2/30", "5月3日", "2021/2/30 or 2021/5/3", "２０２１/5/3"]
        ),
    },
    text.strip_identifier: {
        "\t00123\n": "00123",
        " 1 2\r": "1 2",
        "　1": "　1",
        " ": "",
    },
    text.null_tokens: {
        "nan": None,
        "NaT": None,
        "None": None,
        "finance": "finance",
        "none": "none",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parsing_is_independent_of_ansi_mode(spark, settings, function, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    input_df = make_df(
        spark, {"text": "string"}, ({"text": value} for value in CASES[function])
    )
    assert (
        dict(input_df.select("text", function(col("text"))).collect())
        == CASES[function]
    )


def test_line_total_is_rounded_only_once(spark):
    max_value = "99999999999999.999999"
    pairs = [
        ("4.999999", "0.00001"),
        ("-0.5", "0.0001"),
        ("3", "-0.333333"),
        (max_value, max_value),
    ]
    input_df = make_df(
        spark,
        {"a": MEMO_NUMBER, "b": MEMO_NUMBER},
        ({"a": a, "b": b} for a, b in pairs),
    )
    with localcontext(prec=60):
        for a, b, product in input_df.withColumn(
            "product", numbers.line_total(col("a"), col("b"))
        ).collect():
            assert product == (a * b).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_week_number_increments_on_sunday_and_resets_on_january_first(spark):
    expected, week = {}, 0
    for day in (date(2000, 1, 1) + timedelta(days=offset) for offset in range(366 * 8)):
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.isoweekday() == 7)
        expected[day] = week
    days_df = make_df(spark, {"day": "date"}, ({"day": day} for day in expected))

    assert (
        dict(days_df.select("day", dates.week_number(col("day"))).collect()) == expected
    )
    assert expected[date(2000, 12, 31)] == 54


def test_classify_file_distinguishes_workbooks_from_other_files(spark):
    expected = {
        "/mnt/books/2022-3/甲 a.xlsx": "workbook",
        "2022-12/oddxlsx": "workbook",
        "share/2022-3/~$a.xlsx": "lock_file",
        "share/2022-3/~$a.XLSX": "not_xlsx",
        **dict.fromkeys(
            ["2022-03/a.xlsx", "2022-13/a.xlsx", "2022-3/old/a.xlsx", "2022-3"],
            "other_folder",
        ),
    }
    files_df = make_df(spark, {"path": "string"}, ({"path": path} for path in expected))
    assert dict(files_df.select("path", paths.classify_file()).collect()) == expected


def test_entity_is_the_file_name_up_to_its_first_dot(spark):
    files_df = make_df(
        spark, {"path": "string"}, [{"path": "a.b/2022-3/甲 Gamma.v2.xlsx"}]
    )
    assert tuple(files_df.select(paths.entity(), paths.period()).first()) == (
        "甲 Gamma",
        date(2022, 3, 1),
    )


def test_period_helpers_handle_year_boundary():
    run_date = date(2022, 1, 1)
    assert periods.open_periods(run_date) == [date(2021, 12, 1), date(2022, 1, 1)]
    assert periods.closing_period(run_date) == date(2021, 11, 1)
    assert periods.day_header(periods.cutoff_day(run_date)) == "2021/12/30"


def test_period_range_is_inclusive_and_empty_when_reversed():
    months = periods.period_range(date(2020, 11, 30), date(2021, 2, 1))
    assert list(map(periods.folder_name, months)) == [
        "2020-11",
        "2020-12",
        "2021-1",
        "2021-2",
    ]
    assert periods.period_range(months[-1], months[0]) == []
