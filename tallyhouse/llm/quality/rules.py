"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Each rule has a few candidate cutoffs, fixed before any label is seen, so all labelled documents serve
as a holdout set. In each stratum, every combination of cutoffs gets an exact binomial test of the null
hypothesis that its false rejection rate is too high. After a Bonferroni correction, the guarantee holds
simultaneously for all combinations whose null is rejected, and the best of them is applied
(Angelopoulos et al., "Learn then Test", 2021).

Everything is a DataFrame operation. Texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    max_by,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallyhouse.llm.common.beta import binomial_cdf, binomial_upper_bound
from tallyhouse.llm.common.columns import (
    WORD_PATTERN,
    count_matches,
    index_range,
    bind_once,
    null_safe_key,
    null_to_empty,
    words,
)
from tallyhouse.llm.common.frames import join_lookup
from tallyhouse.sources.scratch import checkpoint

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document if the ratio `signal` / `per` exceeds the cutoff selected from `cutoffs`."""

    signal: str
    per: str
    cutoffs: tuple[float, ...]

    def exceeds(self, cutoff: Column) -> Column:
        """Return whether the ratio exceeds `cutoff`, or false if either is undefined."""
        return coalesce(try_divide(self.signal, self.per) > cutoff, lit(False))


RULES = {
    "symbols": QualityRule("n_symbols", "n_words", (0.03, 0.1, 0.3)),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", (0.3, 0.5, 0.7)),
    "repeated_words": QualityRule("n_repeat_words", "n_words", (0.2, 0.3, 0.4)),
    "word_length": QualityRule("word_chars", "n_words", (7.0, 10.0, 14.0)),
    "capitals": QualityRule("n_capitals", "word_chars", (0.1, 0.25, 0.5)),
}


def text_signals(text: Column | str) -> Column:
    """Return a struct of quality signals for a text, all 0 if it is null or blank.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`, `n_lines`
    (lines containing a word), `n_dup_lines` (such lines that duplicate an earlier one) and
    `n_repeat_words` (words covered by three-word windows that occur more than once).
    """

    def compute_signals(parts: Column) -> Column:
        signals = {
            "n_words": size(parts.words),
            "word_chars": length(concat_ws("", parts.words)),
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_lines": size(parts.lines),
            "n_capitals": count_matches(text, r"\p{Lu}"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    lines = F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        struct(words(text).alias("words"), lines.alias("lines")), compute_signals
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Mapping[str, QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
) -> DataFrame:
    """Evaluate every row against the base rules and the cutoffs certified for its stratum.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or more
    than half of its words are in repeated windows. The guarantee applies to documents that pass them.
    Null is treated as its own stratum. A stratum with too few good labels to certify anything gets no
    cutoffs, so only the base rules apply to it. A ratio equal to its cutoff passes. Duplicate rows are
    all evaluated but count once in calibration; a row with a null id is evaluated but has no label.

    Args:
        labels: (doc_id, good) with unique ids, for a random sample of the documents.

    Returns:
        doc_id, the `text_signals`, stratum, base_failed, kept, failed_rules (comma-separated) and
        risk_bound, the certified upper bound on the stratum's false rejection rate.
    """
    signals = docs.select(
        "doc_id", inline(array(text_signals("text"))), col(stratum).alias("stratum")
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    signals = checkpoint(
        signals.withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )

    valid_labels = labels.filter(col("good").isNotNull()).select("doc_id", "good")
    holdout = (
        signals.filter(~col("base_failed")).join(valid_labels, "doc_id").distinct()
    )
    cutoffs = certify_cutoffs(holdout, rules, max_false_rejection, confidence)
    cutoffs = checkpoint(
        cutoffs.select(null_safe_key("stratum"), "cutoffs", "risk_bound")
    )

    failed = concat_ws(
        ",",
        *(
            when(rule.exceeds(col("cutoffs")[name]), name)
            for name, rule in rules.items()
        ),
    )
    with_cutoffs = join_lookup(
        signals, cutoffs, null_safe_key("stratum"), spread_by=col("doc_id")
    )
    passed = ~col("base_failed") & (failed == "")
    return with_cutoffs.select(
        *signals.columns,
        passed.alias("kept"),
        failed.alias("failed_rules"),
        "risk_bound",
    )


def certify_cutoffs(
    holdout: DataFrame,
    rules: Mapping[str, QualityRule],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Select cutoffs for each stratum from labelled rows with `stratum`, `good` and the rules' signals.

    With probability `confidence`, no stratum's combined cutoffs reject more than `max_false_rejection`
    of its good documents. The certified combination with the fewest holdout errors is selected, with
    ties broken in favour of the most lenient.

    Returns:
        stratum, cutoffs (a struct with infinity for a disabled rule), n_good, good_rejected,
        bad_rejected and risk_bound. Strata with no certified combination are omitted.
    """
    # Documents that exceed the same cutoffs get the same verdicts, so aggregate them into a small histogram.
    highest_exceeded = [
        array_max(F.filter(lit(list(rule.cutoffs)), rule.exceeds)).alias(name)
        for name, rule in rules.items()
    ]
    histogram = checkpoint(
        holdout.groupBy("stratum", struct(*highest_exceeded).alias("exceeded")).agg(
            count_if("good").alias("good"), count_if(~col("good")).alias("bad")
        )
    )
    # Combinations that differ in only one rule reject nested sets, so falsely certifying any of them
    # implies falsely certifying the most lenient unsafe one. Each such chain counts as one test.
    option_counts = sorted(len(rule.cutoffs) + 1 for rule in rules.values())
    n_tests = max(1, histogram.select("stratum").distinct().count()) * math.prod(
        option_counts[:-1]
    )
    alpha = (1 - confidence) / n_tests

    grid = histogram.withColumn("cutoffs", struct())
    for name, rule in rules.items():
        grid = grid.withColumn(
            "cutoff", explode(lit([*map(float, rule.cutoffs), math.inf]))
        )
        grid = grid.withColumn("cutoffs", col("cutoffs").withField(name, col("cutoff")))
    rejected = reduce(
        or_, (col("exceeded")[name] >= col("cutoffs")[name] for name in rules)
    )
    outcomes = grid.groupBy("stratum", "cutoffs").agg(
        F.sum("good").alias("n_good"),
        *(
            F.sum(when(rejected, col(label)).otherwise(0)).alias(f"{label}_rejected")
            for label in ("good", "bad")
        ),
    )

    good_rejected = col("good_rejected")
    n_good = col("n_good")
    certified = outcomes.filter(
        binomial_cdf(good_rejected, n_good, max_false_rejection) <= alpha
    )
    ranking_key = struct(col("bad_rejected") - good_rejected, -good_rejected, "cutoffs")
    best = certified.groupBy("stratum").agg(
        max_by(struct(*outcomes.columns[1:]), ranking_key).alias("best")
    )
    return best.select("stratum", "best.*").withColumn(
        "risk_bound", binomial_upper_bound(good_rejected, n_good, alpha)
    )


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by repeated windows, sorting the windows to make duplicates adjacent."""

    def build_window(start: Column) -> Column:
        window_words = [text_words[start + offset] for offset in range(WINDOW_WORDS)]
        return struct(concat_ws(" ", *window_words).alias("words"), start.alias("at"))

    def find_repeated_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.words == get(ordered, i - 1).words) | (
                window.words == get(ordered, i + 1).words
            )

        return sort_array(F.filter(ordered, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    windows = transform(
        index_range(lit(0), size(text_words) - (WINDOW_WORDS - 1)), build_window
    )
    return bind_once(
        bind_once(sort_array(windows), find_repeated_starts), count_covered_words
    )
