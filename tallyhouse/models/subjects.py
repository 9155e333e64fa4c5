"""Text classifier that predicts an expense's third-level subject from its memo."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    log1p,
    max_by,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
)

from tallyhouse.functions.text import uppercase_column
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import ScratchDir, checkpoint
from tallyhouse.sources.storage import Location
from tallyhouse.sources.tables import Table

_WORD_OR_HAN_CHARACTER = r"[\p{L}&&[^\p{IsHan}]]+|\p{IsHan}"
_HAN_BIGRAM = r"(?=(\p{IsHan}{2}))"


def extract_memo_terms(memo: Column) -> Column:
    """Tokenize a memo into distinct terms. Chinese has no spaces, so it yields character unigrams and bigrams."""
    unigrams = regexp_extract_all(memo, lit(_WORD_OR_HAN_CHARACTER), 0)
    return array_union(unigrams, regexp_extract_all(memo, lit(_HAN_BIGRAM), 1))


class SubjectModel:
    """A naive Bayes classifier of `subject_l3` given `memo`, persisted as tables for reuse in later months.

    Uses complement naive Bayes to avoid bias towards the majority classes. Weights are stored only for
    observed (term, subject) pairs, so high-cardinality, manually entered subjects are supported.
    """

    def __init__(self, model_dir: Location):
        weights_schema = {
            "term": "string",
            "subject": "string",
            "weight": "double",
            "base": "double",
        }
        self._weights = Table(model_dir / "weights", weights_schema)
        self._subjects = Table(
            model_dir / "subjects", {"subject": "string", "entries": "bigint"}
        )

    def learn(self, expenses: DataFrame) -> None:
        """Fit on expenses with a memo and subject, overwriting the model. Duplicate memos are tokenized once."""
        entry_count = F.sum("entries")
        with ScratchDir(expenses.sparkSession) as scratch:
            labelled = expenses.withColumn("subject", col("subject_l3")).dropna(
                subset="subject"
            )
            examples = scratch.save(_distinct_memos(labelled, "subject"))
            self._subjects.overwrite(
                examples.groupBy("subject").agg(entry_count.alias("entries"))
            )

            counts = examples.withColumn("term", explode("terms")).groupBy(
                "term", "subject"
            )
            counts = scratch.save(counts.agg(entry_count.alias("entries")))
            term_totals, subject_totals = (
                scratch.save(counts.groupBy(key).agg(entry_count.alias(f"{key}_uses")))
                for key in ("term", "subject")
            )
            smoothed_total = (
                term_totals.agg(F.sum(col("term_uses") + 1)).first()[0] or 0
            )
            counts = lookup(counts, term_totals, ["term"], spread_by=["subject"])
            counts = lookup(counts, subject_totals, ["subject"], spread_by=["term"])
            # Split a term's negative log-likelihood in the subject's complement into per-pair and per-subject parts.
            weight = -log1p(-col("entries") / (col("term_uses") + 1))
            base = log(smoothed_total - col("subject_uses"))
            self._weights.overwrite(
                counts.withColumns({"weight": weight, "base": base})
            )

    def suggest(self, expenses: DataFrame) -> DataFrame:
        """Predict a subject and its probability for each distinct memo, among subjects that share a term with it.

        A memo with no known terms falls back to the most frequent subject, with its relative frequency as
        confidence. Input subject labels are ignored. If the model is empty, both columns are null.
        """
        most_frequent = max_by("subject", struct("entries", "subject"))
        default_subject, default_confidence = (
            self._subjects.read()
            .agg(most_frequent, F.max("entries") / F.sum("entries"))
            .first()
        )
        memos = checkpoint(
            _distinct_memos(expenses).withColumn("memo_id", unhex(sha2("memo", 256)))
        )

        terms = memos.select(
            "memo_id", size("terms").alias("length"), explode("terms").alias("term")
        )
        weighted_terms = lookup(
            terms, self._weights.read(), ["term"], "inner", spread_by=["memo_id"]
        )
        # Sum as decimals so that the result is independent of row order.
        score = F.sum(col("weight").cast("decimal(18,12)")).cast("double") + F.max(
            col("length") * col("base")
        )
        scores = weighted_terms.groupBy("memo_id", "subject").agg(score.alias("score"))
        odds = exp(
            col("score") - F.max("score").over(Window.partitionBy("memo_id"))
        ).cast("decimal(18,12)")
        best = scores.withColumn("odds", odds).groupBy("memo_id")
        best = best.agg(
            max_by("subject", struct("score", "subject")).alias("subject"),
            F.sum("odds").alias("odds"),
        )
        return memos.join(best, "memo_id", "left").select(
            "memo",
            "entries",
            coalesce("subject", lit(default_subject)).alias("suggested_subject"),
            coalesce(1 / col("odds").cast("double"), lit(default_confidence)).alias(
                "confidence"
            ),
        )


def _distinct_memos(expenses: DataFrame, *extra_keys: str) -> DataFrame:
    memos = (
        expenses.dropna(subset="memo")
        .groupBy(uppercase_column("memo"), *extra_keys)
        .agg(count("*").alias("entries"))
    )
    return memos.withColumn("terms", extract_memo_terms(col("memo")))
