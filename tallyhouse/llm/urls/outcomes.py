"""Per-page outcomes for crawled pages, derived from document labels and unwanted-topic keywords."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)

from tallyhouse.llm.common.frames import join_lookup
from tallyhouse.sources.scratch import checkpoint

# Gambling, pornography and drug spam keywords. One matching page may be a false positive; most of a site won't be.
UNWANTED_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "escort",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_ARTICLE_PATTERN = r"(?is)<article\b[^<>]*+>(.*?)(?:</article>|\z)"
_BOILERPLATE_PATTERN = r"(?is)<(head|script|style|nav|header|footer|h1)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"


def page_outcomes(
    pages: DataFrame,
    documents: DataFrame,
    labels: DataFrame,
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
) -> DataFrame:
    """Return (url, low_quality, toxic, unwanted_topic) per page, with nulls where unknown (e.g. no `html`).

    Documents have no URL, so labels are joined to pages on a hash of the alphanumeric characters in the
    main text. If duplicate documents have conflicting labels, the worse label is used.

    Args:
        labels: (doc_id, good, toxic).
    """
    labelled_docs = documents.select(
        "doc_id", _content_hash(col("text")).alias("digest")
    ).join(labels, "doc_id")
    labels_by_digest = labelled_docs.groupBy("digest").agg(
        bool_or(~col("good")).alias("low_quality"), bool_or("toxic").alias("toxic")
    )

    html = col("html")
    article = when(
        html.rlike(r"(?i)<article\b"), regexp_extract(html, _ARTICLE_PATTERN, 1)
    ).otherwise(html)
    has_keyword = html.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, unwanted_words)) or '(?!)'})(?!\p{{L}})"
    )
    digest = _content_hash(regexp_replace(article, _BOILERPLATE_PATTERN, ""))
    page_features = checkpoint(
        pages.select("url", digest.alias("digest"), has_keyword.alias("unwanted_topic"))
    )
    joined = join_lookup(
        page_features, checkpoint(labels_by_digest), col("digest"), spread_by=col("url")
    )
    return joined.select("url", "low_quality", "toxic", "unwanted_topic")


def _content_hash(text: Column) -> Column:
    """Hash the alphanumeric characters of the text, or return null if there are none."""
    return when(
        text.rlike(r"[\p{L}\p{N}]"),
        xxhash64(regexp_replace(text, r"[^\p{L}\p{N}]++", "")),
    )
