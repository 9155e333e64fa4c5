"""Pipeline that converts raw documents to token ids in training order.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and processes
the full output of the previous stage. All stages except the last preserve the document columns. Every stage
accepts null and empty values, very long texts, duplicate rows and empty input; the underlying operator
defines the result in those cases.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallyhouse.llm.corpus import (
    WORD_TOKENIZER,
    CorpusTables,
    plan_default_curriculum,
    resolve_tokenizer_path,
)
from tallyhouse.llm.curriculum import add_sequence_numbers, build_training_order
from tallyhouse.llm.dedup.simhash import drop_near_duplicates
from tallyhouse.llm.privacy.detector import fit_detector, redact
from tallyhouse.llm.privacy.examples import generate_synthetic_examples
from tallyhouse.llm.quality.perplexity import classify_by_perplexity
from tallyhouse.llm.tokens import bpe
from tallyhouse.sources.scratch import resolve_output_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality documents using a perplexity model trained on the trusted documents."""
    trusted_ids = CorpusTables(spark, sf_dir).trusted_ids
    return _apply_preserving_columns(
        docs, lambda df: classify_by_perplexity(df, trusted_ids).filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders, and update `n_chars` for redacted documents."""
    detector = fit_detector(generate_synthetic_examples(docs))
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return _apply_preserving_columns(
        docs, lambda df: redact(df, detector).withColumn("n_chars", n_chars)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the default curriculum and sort them into training order."""
    return _apply_preserving_columns(
        docs, lambda df: build_training_order(plan_default_curriculum(df))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's training sequence number, BPE token ids and decoded text."""
    encoded = bpe.round_trip(
        add_sequence_numbers(docs), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return encoded.select(
        "doc_id", "sequence_no", "lang", "source", "n_tokens", "token_ids", "decoded"
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the final stage's output.

    Each stage writes a Parquet table named after it under `output_dir`, which the next stage reads.
    `output_dir` defaults to a new directory on shared storage.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = CorpusTables(spark, sf_dir).documents
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet((output_root / name).uri)
        docs = spark.read.parquet((output_root / name).uri)
    return docs


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator and return only the input columns, aliasing extra ones to avoid name collisions."""
    safe_names = [
        name if name in DOCUMENT_COLUMNS else f"further_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*safe_names)).select(*safe_names).toDF(*docs.columns)
