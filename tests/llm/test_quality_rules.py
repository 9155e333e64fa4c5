"""Tests for text quality signals and rule cutoffs calibrated on labelled data."""

import math

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.definitions import load_sql_statement
from tallyhouse.llm.quality.rules import (
    QualityRule,
    apply_quality_rules,
    certify_cutoffs,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, connect_duckdb

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, good boolean"


def test_sample_signals_match_sql_and_good_documents_are_kept(spark, sample_dir):
    verdicts_df = queries.quality_rule_verdicts(spark, sample_dir)
    assert_matches_sql(
        verdicts_df.select(*BASE_COLUMNS),
        connect_duckdb(sample_dir),
        load_sql_statement("text_signals"),
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    kept_by_id = collect_by_doc_id(verdicts_df.filter("NOT base_failed"), "kept")
    good_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"]
    }
    assert np.mean(
        [kept_by_id[doc_id] for doc_id in good_ids & kept_by_id.keys()]
    ) >= 0.95 and not all(kept_by_id.values())


def test_handles_edge_case_long_and_duplicate_rows_without_labels(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b\n \na b\n \na b\r\n#<|",
    ]
    docs_df = documents(spark, [*texts, "x y " * 30_000, generate_text(1, 50)])
    docs_df = docs_df.union(docs_df).union(
        spark.createDataFrame(
            [(None, generate_text(2, 80), None, None)], DOCUMENTS_SCHEMA
        )
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    verdicts_df = apply_quality_rules(
        with_conflicting_columns(docs_df), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert_matches_sql(
        verdicts_df.select(*BASE_COLUMNS),
        connect_duckdb(tmp_path),
        load_sql_statement("text_signals"),
    )
    assert verdicts_df.filter(
        "kept = base_failed OR kept IS NULL OR risk_bound IS NOT NULL"
    ).isEmpty()
    assert (
        apply_quality_rules(
            documents(spark, []), spark.createDataFrame([(1, True)], LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_calibrates_cutoffs_per_stratum(spark, as_if_large):
    def generate_symbol_text(seed):
        return generate_text(seed, 90).replace(" ", "# ")

    # Symbols indicate low quality in the null stratum but are normal in "code". "rare" has too few labels to calibrate.
    examples = [(None, generate_text(n, 90), True) for n in range(250)] + [
        (None, generate_symbol_text(n), False) for n in range(20)
    ]
    examples += [("code", generate_symbol_text(n), n >= 20) for n in range(270)]
    examples += [("rare", generate_text(n, 90), True) for n in range(30)] + [
        ("rare", generate_symbol_text(n), False) for n in range(20)
    ]
    labelled_rows = [
        (doc_id, text, lang, None) for doc_id, (lang, text, _) in enumerate(examples)
    ]
    unlabelled_rows = [
        (-i, generate_symbol_text(999), lang, None)
        for i, lang in enumerate([None, "code", "rare"], 1)
    ]
    docs_df = spark.createDataFrame(
        labelled_rows + unlabelled_rows + 10 * labelled_rows[-50:], DOCUMENTS_SCHEMA
    )
    labels_df = spark.createDataFrame(
        [(doc_id, is_good) for doc_id, (_, _, is_good) in enumerate(examples)]
        + [(-1, None)],
        LABELS_SCHEMA,
    )

    verdicts = {
        row.doc_id: row for row in apply_quality_rules(docs_df, labels_df).collect()
    }
    assert [verdicts[doc_id].kept for doc_id in (-1, -2, -3)] == [
        False,
        True,
        True,
    ] and verdicts[-1].failed_rules == "symbols"
    assert all(
        verdicts[doc_id].kept
        for doc_id, (_, _, is_good) in enumerate(examples)
        if is_good
    )
    assert verdicts[-1].risk_bound == pytest.approx(1 - (0.1 / (3 * 4**4)) ** (1 / 250))
    assert verdicts[-3].risk_bound is None


def test_false_rejection_bound_holds_simultaneously_across_strata(spark):
    # Good values are uniform, so cutoff c has a true false rejection rate of 1 - c. Bad values favour lower cutoffs.
    rng = np.random.default_rng(3)
    rows = [
        (stratum, is_good, float(value), 1)
        for stratum in range(40)
        for is_good, values in (
            (True, rng.random(400)),
            (False, rng.uniform(0.8, 1, 400)),
        )
        for value in values
    ]
    holdout_df = spark.createDataFrame(
        rows, "stratum int, good boolean, value double, one int"
    )
    rules = {
        "high": QualityRule(
            "value", "one", tuple(percent / 100 for percent in range(80, 100))
        )
    }
    cutoff_rows = certify_cutoffs(
        holdout_df, rules, max_false_rejection=0.1, confidence=0.95
    ).collect()
    assert len(cutoff_rows) == 40
    assert all(
        0.9 <= row.cutoffs.high < math.inf and row.risk_bound <= 0.1
        for row in cutoff_rows
    )
