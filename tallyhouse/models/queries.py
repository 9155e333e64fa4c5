"""Named queries that run approximate statistics and models on a directory of input tables."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.books import AccountingTables
from tallyhouse.defaults import RUN_DATE
from tallyhouse.layout import EXPENSE
from tallyhouse.models import anomalies, forecast, segments, sketches, subjects
from tallyhouse.periods import closing_period
from tallyhouse.schemas import LEDGER
from tallyhouse.sources.scratch import resolve_output_dir


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of absolute entry amounts per month and subject."""
    tables = AccountingTables(spark, data_dir)
    return sketches.amount_quantiles(tables.rates.convert(tables.ledger))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active customer cards per entity and month, with subtotals."""
    return sketches.distinct_cards(AccountingTables(spark, data_dir).ledger)


def frequent_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counterparty cards that appear in at least 0.2% of entries with a card."""
    return sketches.frequent_cards(AccountingTables(spark, data_dir).ledger)


def expense_subject_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Train an expense subject classifier on the closed months and predict a subject for each later memo.

    Each run saves its model to a new directory under `subject_models`, from which `SubjectModel` can load it.
    """
    expenses = AccountingTables(spark, data_dir).ledger.filter(
        col("subject_l1") == EXPENSE
    )
    training_cutoff = closing_period(as_of)
    version = f"through-{training_cutoff:%Y-%m}-{uuid4().hex[:8]}"
    model = subjects.SubjectModel(
        resolve_output_dir(spark, output_dir) / "subject_models" / version
    )
    model.learn(expenses.filter(col("period") <= training_cutoff))
    return model.suggest(expenses.filter(col("period") > training_cutoff))


def deposit_forecast(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2022, 5, 10)
) -> DataFrame:
    """Return each entity's forecast and actual deposits for the seven days after `as_of`."""
    return forecast.deposit_forecast(AccountingTables(spark, data_dir).report, as_of)


def entity_cost_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities into four segments by expense mix."""
    return segments.entity_cost_segments(AccountingTables(spark, data_dir).ledger)


def unusual_entry_scores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score each entry for anomalies in amount, subject, timing and counterparty. Writes `booking_norms`."""
    ledger = AccountingTables(spark, data_dir).converted(LEDGER)
    baselines = anomalies.BookingBaselines(
        resolve_output_dir(spark, output_dir) / "booking_norms"
    )
    baselines.learn(ledger)
    return baselines.score(ledger)
