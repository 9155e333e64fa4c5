"""Tests that compare approximations with exact results and evaluate trained models on held-out data."""

import re
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, substring_index, upper

from tallyhouse.books import AccountingTables
from tallyhouse.catalog import load_sql_statements
from tallyhouse.models import queries
from tallyhouse.models.anomalies import BookingBaselines
from tallyhouse.models.forecast import deposit_forecast
from tallyhouse.models.segments import entity_cost_segments
from tallyhouse.models.sketches import distinct_cards, frequent_cards
from tallyhouse.models.subjects import SubjectModel
from tallyhouse.operators.facts import prepare_for_conversion
from tallyhouse.schemas import LEDGER, REPORT
from tallyhouse.sources.storage import Location, claim_output_dir
from tests.support.compare import (
    connect_duckdb,
    get_physical_plan,
    collect_rows,
    collect_values,
)
from tests.support.tables import fact_rows, make_myr_rates, write_input_tables

BASE_ENTRY = {"entity": "a", "period": "2022-03-01", "tier": "open"}
MAY_10 = date(2022, 5, 10)


def fetch_sql_rows(data_dir, statement):
    return connect_duckdb(data_dir).execute(statement).fetchall()


def assert_quantiles_are_close(spark, data_dir):
    groups = fetch_sql_rows(
        data_dir,
        f"""SELECT period, subject_l1, list_sort(list(abs(amount_converted)))
            FROM ({load_sql_statements()["converted_ledger"]}) WHERE amount_converted IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row
        for row in queries.approx_amount_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for period, subject, abs_amounts in groups:
        row = estimates[period, subject]
        assert row.entries == len(abs_amounts)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in abs_amounts
            assert (
                bisect_left(abs_amounts, estimate)
                <= (quantile + 0.001) * len(abs_amounts) + 1
            )
            assert (
                bisect_right(abs_amounts, estimate)
                >= (quantile - 0.001) * len(abs_amounts) - 1
            )


def test_quantiles_preserve_precision_of_large_amounts(spark, tmp_path):
    amounts = [
        Decimal("9999999999999999.9999") - Decimal("12345.6789") * n
        for n in range(30_000)
    ]
    assert_quantiles_are_close(
        spark,
        write_input_tables(
            tmp_path, ledger_entries=({**BASE_ENTRY, "amount": a} for a in amounts)
        ),
    )


def test_card_sketches_are_accurate_at_high_cardinality(spark):
    card_expr = "case when id % 3 = 0 then 'hot' when id % 375 = 1 then 'just frequent' else string(id) end"
    ledger_df = spark.range(0, 600_000, 1, 6).selectExpr(
        "'a' as entity",
        "date '2022-03-01' as period",
        "'充值提现' as subject_l1",
        f"{card_expr} as other_card",
    )
    estimates = collect_values(distinct_cards(ledger_df.coalesce(1)), "cards")
    assert estimates == pytest.approx([398_402] * 4, rel=0.03)
    assert (
        collect_values(distinct_cards(ledger_df.union(ledger_df)), "cards") == estimates
    )
    assert collect_rows(frequent_cards(ledger_df)) == [
        ("hot", 200_000, 600_000),
        ("just frequent", 1600, 600_000),
    ]


def test_subject_classifier_is_accurate_on_held_out_months_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    result_df = queries.expense_subject_classifier(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    predictions = dict(collect_rows(result_df, "memo", "suggested_subject"))
    holdout_df = AccountingTables(spark, sample_dir).ledger.filter(
        "subject_l1 = '费用' and period >= '2022-04-01' and memo is not null"
    )
    actuals = collect_rows(holdout_df, upper("memo"), "subject_l3")

    assert predictions.keys() == {memo for memo, _ in actuals}
    assert sum(collect_values(result_df, "entries")) == len(actuals)
    assert (
        np.mean([predictions[memo] == subject for memo, subject in actuals if subject])
        > 0.8
    )
    assert all(
        0 < confidence <= 1 for confidence in collect_values(result_df, "confidence")
    )
    (model_dir,) = (tmp_path / "subject_models").iterdir()
    assert collect_rows(
        SubjectModel(Location(spark, str(model_dir))).suggest(holdout_df.select("memo"))
    ) == collect_rows(result_df)


@pytest.mark.parametrize(
    ("learned", "expected"),
    [
        ({}, None),
        ({"": "only"}, "only"),
        ({"paid vps": "hosting", "付午餐给某人": "meals"}, "meals"),
    ],
)
def test_predictions_use_earlier_labels_and_full_memo_text(
    spark, tmp_path, learned, expected
):
    expense = {**BASE_ENTRY, "subject_l1": "费用", "amount": -1}
    entries = [
        {**expense, "memo": memo, "subject_l3": subject}
        for memo, subject in learned.items()
    ]
    entries += [
        {
            **expense,
            "period": "2022-04-01",
            "memo": "1/" * 5000 + "午餐",
            "subject_l3": "a later label",
        }
    ] * 9
    result_df = queries.expense_subject_classifier(
        spark, write_input_tables(tmp_path, ledger_entries=entries)
    )
    assert collect_rows(result_df, "entries", "suggested_subject") == [(9, expected)]


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir):
    last_values = dict(
        fetch_sql_rows(
            sample_dir,
            """SELECT upper(entity), last(amount ORDER BY biz_date, amount) FROM daily_report
               WHERE item = '充值' AND amount IS NOT NULL AND biz_date BETWEEN '2022-04-13' AND '2022-05-10'
               GROUP BY ALL HAVING count(DISTINCT biz_date) >= 14""",
        )
    )
    result = collect_rows(queries.deposit_forecast(spark, sample_dir))
    rows_with_actuals = [
        (entity, forecast, actual)
        for entity, _, forecast, actual in result
        if actual is not None
    ]
    history_only_result = collect_rows(
        deposit_forecast(
            AccountingTables(spark, sample_dir).report.filter(
                col("biz_date") <= MAY_10
            ),
            MAY_10,
        )
    )

    assert [row[:2] for row in result] == [
        (e, date(2022, 5, d)) for e in sorted(last_values) for d in range(11, 18)
    ]
    total_abs_error = sum(
        abs(forecast - float(actual)) for _, forecast, actual in rows_with_actuals
    )
    assert total_abs_error < 0.8 * float(
        sum(
            abs(last_values[entity] - actual) for entity, _, actual in rows_with_actuals
        )
    )
    assert [row[2] for row in history_only_result] == pytest.approx(
        [row[2] for row in result]
    )


def test_forecasts_require_fourteen_days_of_history_and_are_non_negative(spark):
    series = {
        "steady": (14, 100),
        "brief": (13, 100),
        "idle": (28, 0),
        "refunds": (28, -5),
    }
    rows = [
        {
            "entity": entity,
            "item": "充值",
            "biz_date": MAY_10 - timedelta(days=days_ago),
            "amount": amount,
        }
        for entity, (history_days, amount) in series.items()
        for days_ago in range(history_days)
    ]
    forecasts = collect_rows(
        deposit_forecast(fact_rows(spark, REPORT, rows * 2), MAY_10),
        "entity",
        "forecast",
    )
    assert forecasts == [
        *[("IDLE", 0)] * 7,
        *[("REFUNDS", 0)] * 7,
        *[("STEADY", 100)] * 7,
    ]


def test_history_older_than_four_weeks_affects_forecast(spark):
    def compute_forecasts(history_days):
        # Until four weeks ago, Tuesday deposits were three times the usual amount.
        amounts = {
            days_ago: 300 if days_ago >= 28 and days_ago % 7 == 0 else 100
            for days_ago in range(history_days)
        }
        rows = [
            {"item": "充值", "biz_date": MAY_10 - timedelta(days=days_ago), "amount": a}
            for days_ago, a in amounts.items()
        ]
        return dict(
            collect_rows(
                deposit_forecast(fact_rows(spark, REPORT, rows), MAY_10),
                "biz_date",
                "forecast",
            )
        )

    assert compute_forecasts(28)[date(2022, 5, 17)] == 100
    assert compute_forecasts(280)[date(2022, 5, 17)] > 200


def test_segmentation_handles_high_cardinality_subjects(spark):
    ledger_df = spark.range(40_000).selectExpr(
        "string(id % 8) as entity",
        "'费用' as subject_l1",
        "string(id div 2) as subject_l2",
        "-1.0 as amount",
    )
    entities, spends, segments, distances = zip(
        *collect_rows(entity_cost_segments(ledger_df))
    )
    assert segments[::2] == segments[1::2] and sorted(segments[::2]) == [0, 1, 2, 3]
    assert (len(entities), set(spends), set(distances)) == (8, {5000}, {0})


@pytest.mark.parametrize(("mixes", "sizes"), [(1, 1), (1, 6), (3, 1), (3, 20), (4, 2)])
def test_entities_with_same_cost_mix_share_a_segment_regardless_of_total_spend(
    spark, mixes, sizes
):
    rows = [
        {
            "entity": f"{mix} {size}",
            "subject_l1": "费用",
            "subject_l2": subject,
            "amount": Decimal(amount) * size,
        }
        for mix in range(mixes)
        for size in range(1, sizes + 1)
        for subject, amount in (
            ("a.`b`", "-0.1"),
            ("entity", "-0.7"),
            ("ENTITY", -(20**mix)),
        )
    ]
    result_df = entity_cost_segments(fact_rows(spark, LEDGER, rows))
    mix_segment_pairs = set(
        collect_rows(result_df, substring_index("entity", " ", 1), "segment")
    )
    assert sorted(segment for _, segment in mix_segment_pairs) == list(range(mixes))
    assert collect_values(result_df, "distance") == pytest.approx([0] * mixes * sizes)


def test_injected_anomalies_score_highest_with_expected_reasons(spark, tmp_path):
    rng = Random(0)

    def make_entry(**overrides):
        return {
            **BASE_ENTRY,
            "entry_ts": datetime(2022, 3, rng.randint(7, 11), 10),
            "subject_l1": "充值提现",
            "other_card": rng.choice("123"),
            "amount": rng.randint(80, 120),
            **overrides,
        }

    anomalies = {
        "amount": {"amount": 1_000_000},
        "subject": {"subject_l1": "借出台湾"},
        "timing": {"entry_ts": datetime(2022, 3, 6, 3)},
        "counterparty": {"other_card": "9"},
    }
    combined_overrides = {
        name: value
        for overrides in anomalies.values()
        for name, value in overrides.items()
    }
    entries = [make_entry() for _ in range(400)] + [
        make_entry(entity="where that is normal", **combined_overrides)
    ] * 400
    entries += [
        make_entry(account_alias=reason, **overrides)
        for reason, overrides in anomalies.items()
    ]

    scores_df = queries.unusual_entry_scores(
        spark, write_input_tables(tmp_path, ledger_entries=entries)
    )

    assert collect_rows(
        scores_df.filter("score > 2"), "account_alias", "main_reason"
    ) == [(r, r) for r in sorted(anomalies)]


def test_amount_outlier_is_detected_when_exchange_rate_is_missing(spark, tmp_path):
    entries = [
        {**BASE_ENTRY, "amount": amount} for amount in (*range(80, 120), 10_000_000)
    ]
    data_dir = write_input_tables(
        tmp_path,
        ledger_entries=entries,
        entity_currency=[{"entity": "a", "currency": "MYR"}],
    )
    anomalies_df = queries.unusual_entry_scores(spark, data_dir).filter("score > 2")
    assert collect_rows(anomalies_df, "amount", "amount_converted", "main_reason") == [
        (10_000_000, None, "amount")
    ]


def test_saved_baselines_score_unseen_entries(spark, tmp_path):
    def make_converted_entries(*rows):
        ledger_df = fact_rows(
            spark,
            LEDGER,
            ({"subject_l1": "费用", "amount": -100, **row} for row in rows),
        )
        return make_myr_rates(spark).convert(prepare_for_conversion(LEDGER, ledger_df))

    BookingBaselines(claim_output_dir(spark, str(tmp_path))).learn(
        make_converted_entries(*[{}] * 100)
    )
    scores_df = BookingBaselines(claim_output_dir(spark, str(tmp_path))).score(
        make_converted_entries({}, {"amount": 100}, {"entity": "new"})
    )

    expected = [("a", 0, None), ("a", 4.6052, "subject"), ("new", 0, None)]
    assert collect_rows(scores_df, "entity", "score", "main_reason") == expected


def test_entries_are_shuffled_once_without_baseline_columns_at_high_cardinality(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    entries = [
        {
            **BASE_ENTRY,
            "subject_l1": f"subject {n}",
            "other_card": f"card {n}",
            "amount": n,
        }
        for n in range(10_000)
    ]
    scores_df = queries.unusual_entry_scores(
        spark, write_input_tables(tmp_path, ledger_entries=entries * 2)
    )
    operators = re.findall(
        r"\) (Exchange|Sort)\nInput \[\d+\]: (.*account_alias.*)",
        get_physical_plan(scores_df),
    )
    assert [operator for operator, _ in operators] == ["Exchange"]
    assert not re.search("timing|typical|size", operators[0][1])


def test_each_counterparty_of_a_high_volume_subject_is_scored_by_its_frequency(
    spark, tmp_path
):
    counts = {f"card {number}": 1 + number % 5 for number in range(1000)}
    cards = [card for card, count in counts.items() for _ in range(count)] + [None] * 50
    entries = [
        {**BASE_ENTRY, "other_card": card, "amount": 1 + index}
        for index, card in enumerate(cards)
    ]
    scores_df = queries.unusual_entry_scores(
        spark, write_input_tables(tmp_path, ledger_entries=entries)
    )

    weighted_mean_count = sum(count**2 for count in counts.values()) / sum(
        counts.values()
    )
    expected = [
        (card, round(max(np.log(weighted_mean_count / counts[card]), 0), 4), 0)
        for card in sorted(filter(None, cards))
    ]
    assert (
        collect_rows(scores_df, "counterparty", "counterparty_score", "subject_score")
        == [(None, 0, 0)] * 50 + expected
    )
