"""Classify documents by their perplexity under a language model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.llm.common.columns import WORD_PATTERN, null_safe_key, null_to_empty
from tallyhouse.llm.common.frames import join_lookup, releasing_shuffles
from tallyhouse.llm.quality.ngrams import score_texts, train_ngram_model
from tallyhouse.sources.scratch import ScratchDir, checkpoint


@dataclass(frozen=True)
class ThresholdConfig:
    """Settings for calibrating cutoffs on held-out trusted documents.

    Attributes:
        holdout_one_in: One in this many trusted texts is held out from training to calibrate the cutoffs.
        quantile: Fraction of a language's held-out documents that pass each cutoff before applying the margin.
        margin: Factor by which a score must be worse than the quantile for the document to be rejected.
        allowance: Total surprisal, in nats, by which a document may exceed its cutoff. Prevents a few rare
            words from getting a one-sentence text rejected; the effect on long texts is negligible.
        min_documents: Languages with fewer held-out documents get cutoffs no stricter than the global ones.
    """

    holdout_one_in: int = 5
    quantile: float = 0.99
    margin: float = 1.5
    allowance: float = 40.0
    min_documents: int = 100


def classify_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    thresholds: ThresholdConfig = ThresholdConfig(),
) -> DataFrame:
    """Train a Kneser-Ney model on the trusted documents, score each full `text`, and apply per-`lang` cutoffs.

    A document is kept unless its perplexity exceeds its language's cutoff by more than the allowance.
    Repetitive text can have low perplexity, so a minimum ratio of distinct trigrams is also enforced.
    The holdout is selected by text hash, which keeps exact duplicates in the same split.

    Null or blank texts have no scores and are rejected. A null `lang` is treated as its own language.
    A language without held-out documents has no cutoffs, and its documents are kept. Cutoffs are
    inclusive. Rows that share a doc_id are scored as one document, so duplicating a row changes no ratio;
    rows without an id are keyed by text hash.

    Args:
        trusted_ids: DataFrame whose `doc_id` column identifies the known high-quality documents.

    Returns:
        The documents with n_tokens, perplexity, diversity, max_perplexity, min_diversity and kept columns added.
    """
    spark = docs.sparkSession
    has_words = null_to_empty("text").rlike(WORD_PATTERN)
    key = when(has_words, coalesce(col("doc_id").cast("long"), xxhash64("text")))
    texts = (
        docs.filter(has_words)
        .select("doc_id", key, null_safe_key("lang"), "text")
        .toDF("doc_id", "key", "lang", "text")
    )

    with releasing_shuffles(spark):
        with ScratchDir(spark) as scratch:
            ids = scratch.save(trusted_ids.select("doc_id").distinct())
            trusted = scratch.save(join_lookup(texts, ids, col("doc_id"), "semi"))
            is_held_out = pmod(xxhash64("text"), lit(thresholds.holdout_one_in)) == 0
            held_out = checkpoint(
                trusted.filter(is_held_out).select("key", "lang").distinct()
            )
            model = train_ngram_model(trusted.filter(~is_held_out))
    scores = score_texts(texts, model)
    cutoffs = checkpoint(
        _compute_cutoffs(checkpoint(held_out.join(scores, "key")), thresholds)
    )

    scored_docs = join_lookup(
        join_lookup(docs, scores, key),
        cutoffs,
        null_safe_key("lang"),
        spread_by=col("doc_id"),
    )
    excess_nats = col("n_tokens") * log(col("perplexity") / col("max_perplexity"))
    fails_cutoffs = (excess_nats > thresholds.allowance) | (
        col("diversity") < col("min_diversity")
    )
    return scored_docs.withColumn(
        "kept", col("perplexity").isNotNull() & ~coalesce(fails_cutoffs, lit(False))
    )


def _compute_cutoffs(held_out: DataFrame, thresholds: ThresholdConfig) -> DataFrame:
    """Compute (lang, max_perplexity, min_diversity) from the scores of all held-out documents."""
    # Rounding leaves a few thousand distinct values, so exact quantiles need only a small histogram per task.
    max_perplexity = (
        exp(percentile(F.round(log("perplexity"), 2), thresholds.quantile))
        * thresholds.margin
    )
    min_diversity = (
        percentile(F.round("diversity", 3), 1 - thresholds.quantile) / thresholds.margin
    )
    global_max_perplexity, global_min_diversity = held_out.agg(
        max_perplexity, min_diversity
    ).first()
    has_too_few_docs = count("*") < thresholds.min_documents
    return held_out.groupBy("lang").agg(
        greatest(max_perplexity, when(has_too_few_docs, global_max_perplexity)).alias(
            "max_perplexity"
        ),
        least(min_diversity, when(has_too_few_docs, global_min_diversity)).alias(
            "min_diversity"
        ),
    )
