"""Queries that apply each corpus operator to a whole table, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.corpus import CorpusTables, resolve_tokenizer_path
from tallyhouse.llm.dedup.simhash import find_near_duplicate_groups
from tallyhouse.llm.privacy.detector import detect_pii, fit_detector
from tallyhouse.llm.privacy.examples import generate_synthetic_examples
from tallyhouse.llm.privacy.patterns import BASE_KINDS
from tallyhouse.llm.privacy.spans import format_spans
from tallyhouse.llm.quality.perplexity import classify_by_perplexity
from tallyhouse.llm.quality.rules import apply_quality_rules
from tallyhouse.llm.search.neighbours import nearest_neighbours
from tallyhouse.llm.tokens import bpe
from tallyhouse.llm.tokens.files import read_token_files, write_token_files
from tallyhouse.llm.tokens.unigram import UnigramVocabulary, count_tokens
from tallyhouse.llm.urls.outcomes import page_outcomes
from tallyhouse.llm.urls.reputation import filter_urls
from tallyhouse.sources.scratch import resolve_output_dir


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document, to budget a training run without tokenizing the corpus."""
    tokenizer_path = resolve_tokenizer_path(corpus.PIECE_TOKENIZER, tokenizer_dir)
    vocabulary = UnigramVocabulary.from_sentencepiece(tokenizer_path, ranked=True)
    return count_tokens(CorpusTables(spark, data_dir).documents, vocabulary).select(
        "doc_id", "n_tokens"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Hash each document's BPE ids and their decoded text, to compare tokenizations between systems."""
    tokenizer_path = resolve_tokenizer_path(corpus.WORD_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(
        CorpusTables(spark, data_dir).documents, tokenizer_path, packed=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, ordered by first position."""
    plan = corpus.plan_default_curriculum(CorpusTables(spark, data_dir).documents)
    first = array_min("positions").alias("first_position")
    last = array_max("positions").alias("last_position")
    mix = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first, last
    )
    return mix.orderBy(asc_nulls_last("first_position"), "doc_id")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the k nearest neighbours of each one whose id is a multiple of `query_every`."""
    embeddings = CorpusTables(spark, data_dir).embeddings
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % query_every == 0), k
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the standard rules, falling back to host reputation."""
    tables = CorpusTables(spark, data_dir)
    verdicts = filter_urls(
        tables.pages,
        page_outcomes(tables.pages, tables.documents, tables.labels),
        corpus.URL_RULES,
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "criterion",
        "bad_rate",
        "bad_rate_bound",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(CorpusTables(spark, data_dir).documents)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the cutoffs certified for its language."""
    tables = CorpusTables(spark, data_dir)
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = apply_quality_rules(tables.documents, tables.labels)
    return verdicts.select(
        "doc_id", *signals, "base_failed", "kept", "failed_rules", "risk_bound"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the `BASE_KINDS` spans, plus all spans."""
    docs = CorpusTables(spark, data_dir).documents

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detect_pii(docs, fit_detector(generate_synthetic_examples(docs))).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files, then read them back for each document's offset and checksum."""
    output_uri = resolve_output_dir(spark, output_dir).uri
    tokenizer_path = resolve_tokenizer_path(corpus.BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        CorpusTables(spark, data_dir).documents,
        output_uri,
        tokenizer_path,
        corpus.EOS_TOKEN_ID,
    )
    stored = read_token_files(spark, output_uri, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on documents labelled good, and whether it is kept."""
    tables = CorpusTables(spark, data_dir)
    verdicts = classify_by_perplexity(tables.documents, tables.trusted_ids)
    return verdicts.select(
        "doc_id",
        "lang",
        "perplexity",
        "max_perplexity",
        "diversity",
        "min_diversity",
        "kept",
    )
