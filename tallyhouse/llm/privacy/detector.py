"""Detect PII with validated patterns and gradient-boosted trees.

Email addresses, IPv4 addresses, card numbers and international phone numbers are always reported if they
pass validation. Other matchers generate overlapping candidates, boosted trees score each by its format
and context, and a threshold calibrated for each kind on held-out examples selects among them.

The trees are fitted by Spark ML and compiled to SQL, so a corpus is scanned in one pass of built-in
expressions, without a shuffle. Names and postal addresses are not detected.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.common.columns import bind_once, null_to_empty
from tallyhouse.llm.common.frames import make_unique_column_name
from tallyhouse.llm.privacy.features import features
from tallyhouse.llm.privacy.patterns import (
    BASE_MATCHERS,
    BASE_KINDS,
    CANDIDATE_MATCHERS,
    CANDIDATE_KINDS,
)
from tallyhouse.llm.privacy.spans import drop_nested_spans, replace_spans
from tallyhouse.sources.scratch import checkpoint

GBT_PARAMS = {
    "maxIter": 12,
    "maxDepth": 6,
    "stepSize": 0.5,
    "minInstancesPerNode": 3,
    "minInfoGain": 1e-9,
    "seed": 0,
}
HOLDOUT_MODULUS = 4

_OVERLAP_THRESHOLD = 0.8


@dataclass(frozen=True)
class PiiDetector:
    """A fitted model: a SQL scoring expression over ``candidate.features``, and a score threshold for each kind."""

    score: str
    thresholds: dict[str, float]


def fit_detector(
    annotations: DataFrame,
    max_annotations: int = 20_000,
    false_negative_cost: float = 2.0,
) -> PiiDetector:
    """Fit the trees on three quarters of the annotations, and calibrate the thresholds on the rest.

    A candidate is labelled positive if it closely matches a private span, and negative if it overlaps a
    non-private one. A kind without any positive held-out candidate is never selected.

    Args:
        annotations: Rows of (text, start, end, private), each marking one span. Rows with nulls are ignored.
        max_annotations: The maximum number of annotations to use, sampled by hash.
        false_negative_cost: The cost of a missed redaction relative to an unnecessary one.
    """
    sample_df = annotations.select("text", "start", "end", "private").dropna()
    sample_df = (
        sample_df.withColumn("draw", xxhash64("text"))
        .orderBy("draw", *sample_df.columns)
        .limit(max_annotations)
    )
    candidate = col("candidate")
    start = col("start")
    end = col("end")
    overlap_length = least(candidate.end, end) - greatest(candidate.start, start)
    union_length = greatest(candidate.end, end) - least(candidate.start, start)
    labelled_df = checkpoint(
        sample_df.withColumn("candidate", explode(_extract_candidates(col("text"))))
        .filter(
            when(
                col("private"), overlap_length >= _OVERLAP_THRESHOLD * union_length
            ).otherwise(overlap_length > 0)
        )
        .select("candidate", col("private").cast("int").alias("label"), "draw")
    )
    is_holdout = pmod("draw", lit(HOLDOUT_MODULUS)) == 0
    train_df = labelled_df.filter(~is_holdout).select(
        array_to_vector(candidate.features).alias("features"), "label"
    )
    if train_df.isEmpty():
        return PiiDetector("0D", {})

    score_sql = _model_to_sql(GBTClassifier(**GBT_PARAMS).fit(train_df))
    scored_df = labelled_df.filter(is_holdout).select(
        candidate.kind.alias("kind"), expr(score_sql).alias("score"), "label"
    )
    return PiiDetector(score_sql, _calibrate_thresholds(scored_df, false_negative_cost))


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add `spans`: structs of kind, start, end and score over the full `text`, ordered by kind and start.

    Base matcher spans have a null score and are always kept, even if they overlap. A selected candidate is
    kept unless another span contains it; among equal spans, the first matcher's is kept. A null or empty
    text has no spans. Each row is processed independently, including duplicates.
    """
    text = null_to_empty("text")
    candidates_col = make_unique_column_name(docs, "spans")
    fields = (
        f"candidate.kind, candidate.start, candidate.end, {detector.score} AS score"
    )
    scored_spans = expr(f"transform({candidates_col}, candidate -> struct({fields}))")

    def meets_threshold(span: Column) -> Column:
        thresholds = (
            when(span.kind == kind, threshold)
            for kind, threshold in detector.thresholds.items()
        )
        return span.score >= coalesce(*thresholds, lit(math.inf))

    def add_null_score(span: Column) -> Column:
        return struct(*_get_span_fields(span), lit(None).cast("double").alias("score"))

    def add_sort_key(span: Column) -> Column:
        rank = array_position(lit(BASE_KINDS + CANDIDATE_KINDS), span.kind)
        return struct(rank.alias("rank"), span.alias("span"))

    def add_selected_candidates(base_spans: Column) -> Column:
        selected_spans = F.filter(
            drop_nested_spans(
                concat(base_spans, F.filter(scored_spans, meets_threshold))
            ),
            lambda span: span.score.isNotNull(),
        )
        return sort_array(transform(concat(base_spans, selected_spans), add_sort_key))[
            "span"
        ]

    spans = bind_once(
        transform(
            concat(*(matcher.find(text) for matcher in BASE_MATCHERS)), add_null_score
        ),
        add_selected_candidates,
    )
    return (
        docs.withColumn(candidates_col, _extract_candidates(text))
        .withColumn("spans", spans)
        .drop(candidates_col)
    )


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each span in `text` with its kind, as in ``[EMAIL]``, and add the `spans` of the original text.

    No rows are dropped. A text without spans is unchanged, and a null text stays null.
    """
    return detect_pii(docs, detector).withColumn(
        "text", replace_spans(col("text"), col("spans"))
    )


def _extract_candidates(text: Column) -> Column:
    candidates = concat(*(matcher.find(text) for matcher in CANDIDATE_MATCHERS))
    return transform(
        candidates,
        lambda span: struct(*_get_span_fields(span), features(span).alias("features")),
    )


def _get_span_fields(span: Column) -> list[Column]:
    return [span[name].alias(name) for name in ("kind", "start", "end")]


def _model_to_sql(model: GBTClassificationModel) -> str:
    """Compile the ensemble's margin to SQL. A tree's debug string lists each split, its left branch, an else line and its right branch."""

    def subtree_to_sql(lines: Iterator[str], weight: float) -> str:
        line = next(lines).strip()
        if line.startswith("Predict: "):
            return f"{weight * float(line.removeprefix('Predict: '))!r}D"
        feature, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (.+)\)", line
        ).groups()
        left = subtree_to_sql(lines, weight)
        _ = next(lines)
        right = subtree_to_sql(lines, weight)
        return f"if(candidate.features[{feature}] <= {threshold}D, {left}, {right})"

    tree_lines = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return " + ".join(map(subtree_to_sql, tree_lines, model.treeWeights))


def _calibrate_thresholds(
    scored_df: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Return each kind's lowest-cost threshold between adjacent held-out scores, preferring values near 0."""
    score_desc_window = Window.partitionBy("kind").orderBy(desc("score"))
    cost_reduction = F.sum("label") * false_negative_cost - F.sum(1 - col("label"))
    score = col("score")
    next_lower_score = lead("score", default=-math.inf).over(score_desc_window)
    candidate_thresholds = scored_df.groupBy("kind", "score").agg(
        cost_reduction.alias("saving")
    )
    candidate_thresholds = candidate_thresholds.select(
        "kind",
        F.sum("saving").over(score_desc_window).alias("saved"),
        when(next_lower_score < 0, least(score, lit(0.0)))
        .otherwise((score + next_lower_score) / 2)
        .alias("threshold"),
    )
    best_thresholds = (
        candidate_thresholds.filter(col("saved") > 0)
        .groupBy("kind")
        .agg(max_by("threshold", struct("saved", "threshold")))
    )
    return dict(sorted(best_thresholds.collect()))
